"""Exact quantiles without sorting a group or collecting its values in one task.

Spark's ``percentile`` and ``median`` hold all distinct values of a group in one buffer, which fails when
a few groups share billions of rows. This module finds the target ranks by radix selection instead: count
the values in coarse buckets (``cells`` in the SQL), keep the buckets that contain a target rank, count finer
buckets within those, and only then rank individual values. The input is scanned twice, and only bucket counts and
the values near a target rank are shuffled. A bucket has at most a few million sub-buckets regardless of the data,
which bounds the size of every window below. The result is a single lazy plan, so it can back a view.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tradeshelf.operators.joins import join_lookup
from tradeshelf.operators.shape import quoted

# A monotonically non-decreasing signed log scale. The offset makes the base-2 logarithm
# of every non-zero double positive.
_SIGNED_LOG_SCALE = "signum(value) * coalesce(log2(abs(value)) + 1100, 0)"
# Two nested bucket levels on that scale, which split the 64 bits of a double into three roughly equal steps.
_COARSE = f"floor({_SIGNED_LOG_SCALE} * {2**10}) AS _coarse"
_FINE = f"floor({_SIGNED_LOG_SCALE} * {2**31}) AS _fine"


def select_non_null_values(
    rows: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Select the keys and ``value`` as a double, dropping null values. Callers must remove NaN beforehand."""
    return rows.select(*keys, value.cast("double").alias("value")).filter(
        "value IS NOT NULL"
    )


def exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value: Column, fractions: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with non-null values, and one quantile column per entry in ``fractions``.

    Each quantile is linearly interpolated at position ``(n - 1) * fraction`` of the sorted non-null values.
    """
    return rows.sparkSession.sql(
        quantiles_sql("{rows}", keys, fractions),
        rows=select_non_null_values(rows, keys, value),
    )


def quantiles_sql(
    source: str, keys: Sequence[str], fractions: Mapping[str, float]
) -> str:
    """Build the query for :func:`exact_quantiles` over a relation with the keys and a non-null double ``value``."""
    positions = {
        name: f"((_total - 1) * {float(fraction)}D)"
        for name, fraction in fractions.items()
    }
    # A bucket or value covers the zero-based ranks from _before to _before + n - 1 within its group.
    contains_target_rank = " OR ".join(
        f"{pos} > _before - 1 AND {pos} < _before + n" for pos in positions.values()
    )

    def with_keys(*exprs: str) -> str:
        return ", ".join([*map(quoted, keys), *exprs])

    def filter_buckets(buckets: str, bucket_col: str) -> str:
        """Advance ``_before`` from the parent's first rank to each bucket's own; keep buckets with a target rank."""
        rank_offset = f"_before + sum(n) OVER (PARTITION BY {with_keys('_total', '_before')} ORDER BY {bucket_col}) - n AS _before"
        return f"SELECT * FROM (SELECT {with_keys(bucket_col, 'n', '_total', rank_offset)} FROM {buckets}) WHERE {contains_target_rank}"

    def join_candidates(buckets: str, bucket_col: str) -> str:
        join_condition = " AND ".join(
            f"c.{name} <=> w.{name}" for name in [*map(quoted, keys), bucket_col]
        )
        return f"SELECT c.*, w._total, w._before FROM candidates c JOIN {buckets} w ON {join_condition}"

    bound_exprs = [
        f"max(if(_before <= {pos}, value, NULL)) AS _low{i}, min(if(_before + n - 1 >= {pos}, value, NULL)) AS _high{i},"
        f" max({pos} % 1) AS _way{i}"
        for i, pos in enumerate(positions.values())
    ]
    quantile_exprs = [
        f"if(_low{i} = _high{i}, _low{i}, _low{i} + (_high{i} - _low{i}) * _way{i}) AS {quoted(name)}"
        for i, name in enumerate(positions)
    ]
    # There are only 4.3 million possible coarse buckets, which bounds the broadcast for any number of groups.
    return f"""
        WITH located AS (SELECT *, {_COARSE} FROM {source}),
        coarse_cells AS (
            SELECT {with_keys("_coarse")}, count(*) AS n, 0 AS _before,
                   sum(count(*)) OVER ({f"PARTITION BY {with_keys()}" if keys else ""}) AS _total
            FROM located GROUP BY {with_keys("_coarse")}
        ),
        coarse AS ({filter_buckets("coarse_cells", "_coarse")}),
        candidates AS (
            SELECT /*+ BROADCAST(near) */ {with_keys("value")}, count(*) AS n, {_COARSE}, {_FINE}
            FROM located SEMI JOIN (SELECT DISTINCT _coarse FROM coarse) near USING (_coarse)
            GROUP BY {with_keys("value")}
        ),
        fine_cells AS (
            SELECT {with_keys("_total", "_before", "_fine")}, sum(n) AS n
            FROM ({join_candidates("coarse", "_coarse")}) GROUP BY ALL
        ),
        fine AS ({filter_buckets("fine_cells", "_fine")}),
        in_fine_cells AS ({join_candidates("fine", "_fine")})
        SELECT {with_keys(*quantile_exprs)}
        FROM (SELECT {with_keys(*bound_exprs)} FROM ({filter_buckets("in_fine_cells", "value")}) GROUP BY ALL)
    """


def summarize(
    rows: DataFrame,
    keys: Sequence[str],
    column: str,
    fractions: Mapping[str, float],
    **aggregates: Column,
) -> DataFrame:
    """Compute the named ``aggregates`` and exact quantiles of ``column`` per group (null if it has no values)."""
    aggregated_df = rows.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return join_lookup(
        aggregated_df, exact_quantiles(rows, keys, col(column), fractions), keys
    )
