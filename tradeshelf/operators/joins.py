"""Many-to-one joins used for all lookups."""

from collections.abc import Sequence
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, struct

from tradeshelf.operators.shape import quoted
from tradeshelf.storage import materialize, size_in_bytes

BROADCAST_FILE_BYTES = 8 * 2**20


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have at most one row per key, using null-safe equality.

    Spark broadcasts the lookup when its size is under the session's threshold. Otherwise both sides are
    shuffled and adaptive query execution splits skewed partitions. That requires each side to come directly
    from a shuffle, which a plain equi-join omits for a lookup that was just grouped by the same
    keys. Null-safe keys hash differently, so the shuffle is preserved.

    With no join keys, the lookup's single row is added to every row through a scalar subquery.
    """
    if not keys:
        lookup_row = lookup_df.select(struct("*")).scalar()
        return df.withColumn("_lookup", lookup_row).selectExpr(
            "* EXCEPT (_lookup)", "_lookup.*"
        )
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(
            f"{quoted(key)} <=> {quoted(alias)}" for key, alias in aliases.items()
        )
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def join_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like :func:`join_lookup` to an aggregate of a large table, whose size the planner cannot estimate.

    The summary is materialized first. If it turns out to be small, it is broadcast before any row is shuffled.
    """
    return join_lookup(
        df,
        broadcast_if_small(materialize(summary_df, "summary")) if keys else summary_df,
        keys,
        how,
    )


def join_run_metadata(df: DataFrame, run_metadata_df: DataFrame) -> DataFrame:
    """Join run log columns on ``run_id``, broadcasting them if small. Low cardinality makes it a poor shuffle key."""
    return join_lookup(df, broadcast_if_small(run_metadata_df), ["run_id"])


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if it passes :func:`has_small_files`."""
    return broadcast(df) if has_small_files(df) else df


def has_small_files(df: DataFrame) -> bool:
    """Return whether the input files of ``df`` are small enough to broadcast. Assumes ``df`` is no larger than them."""
    files = df.inputFiles()
    cumulative_sizes = accumulate(
        size_in_bytes(df.sparkSession, unquote(file)) for file in files
    )
    return bool(files) and all(
        size <= BROADCAST_FILE_BYTES for size in cumulative_sizes
    )
