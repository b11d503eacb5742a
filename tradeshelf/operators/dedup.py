"""Order-aware deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    collect_list,
    expr,
    map_from_entries,
    struct,
    try_element_at,
    xxhash64,
)

from tradeshelf.operators.bloom import split_candidates
from tradeshelf.operators.shape import quoted

# The row bitmap takes under two bits per row, so it can still be broadcast at this row count.
MAX_MARKED_ROWS = 2**28


def keep_first(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row in ascending ``order``. Null keys are treated as equal.

    Spark applies a rank filter on both sides of the shuffle, so each map task emits at most one row
    per key and a heavily duplicated key does not cause skew. Unlike ``min_by`` over a struct,
    this form also lets unused columns be pruned from the scan.
    """
    return _keep_first_per_key(rows, keys, order, "ASC")


def keep_first_of_few_repeats(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate like :func:`keep_first`, optimized for a wide stored table in which most keys are unique.

    Key hashes are counted first, and only the potential duplicates are shuffled. ``rows`` is scanned three
    times and must return the same data each time.
    """
    key_hash = xxhash64(*map(quoted, keys))
    duplicate_hashes_df = (
        rows.groupBy(key_hash.alias("_hash"))
        .count()
        .filter("count > 1")
        .select("_hash")
    )
    candidates_df, unique_df = split_candidates(rows, key_hash, duplicate_hashes_df)
    return unique_df.union(keep_first(candidates_df, keys, order))


def keep_first_in_place(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate like :func:`keep_first`, for a wide table read directly from Parquet, at any duplicate rate.

    Only the keys, the order columns and each row's file position are shuffled. The positions to keep are broadcast
    as a bitmap that filters a second scan. Tables over :data:`MAX_MARKED_ROWS` rows fall back to a full shuffle.
    """
    if rows.count() > MAX_MARKED_ROWS:
        return keep_first(rows, keys, order)
    indexed_df = rows.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _row"
    )
    block = expr("_row DIV 4096")
    word = expr("int(_row DIV 64 % 64)")
    bit = expr("shiftleft(1L, int(_row % 64))")
    # Break ties by file position so that a retried task selects the same rows.
    bitmap_df = (
        keep_first(indexed_df, keys, [*order, "_file", "_row"])
        .groupBy("_file", block.alias("_block"), word.alias("_word"))
        .agg(bit_or(bit).alias("_bits"))
        .groupBy("_file", "_block")
        .agg(map_from_entries(collect_list(struct("_word", "_bits"))).alias("_marks"))
    )
    joined_df = indexed_df.withColumn("_block", block).join(
        broadcast(bitmap_df), ["_file", "_block"]
    )
    return joined_df.filter(try_element_at("_marks", word).bitwiseAND(bit) != 0).select(
        *map(quoted, rows.columns)
    )


def keep_last(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate like :func:`keep_first`, keeping the row with the greatest values in the ``order`` columns."""
    return _keep_first_per_key(rows, keys, order, "DESC")


def _keep_first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], direction: str
) -> DataFrame:
    partition_by = ", ".join(map(quoted, keys))
    order_by = ", ".join(f"{quoted(name)} {direction}" for name in order)
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS _place"
    )
    return rows.selectExpr("*", row_number_expr).filter("_place = 1").drop("_place")
