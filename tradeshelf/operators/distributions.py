"""Histograms, box plot statistics and null percentages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    map_from_entries,
    struct,
)

from tradeshelf.operators.joins import join_summary
from tradeshelf.operators.quantiles import exact_quantiles, select_non_null_values
from tradeshelf.operators.ranking import count_by
from tradeshelf.operators.shape import quoted


def histogram(
    df: DataFrame, keys: Sequence[str], value: Column, bins: int
) -> DataFrame:
    """Count each group's non-null values in ``bins`` equal-width bins over the group's own range.

    Returns the keys, ``bin_no``, ``bin_low``, ``bin_high``, ``n`` and the group's ``mean``, including rows for
    empty bins. As in NumPy, the last bin includes the maximum and the range of a constant group is widened
    by 0.5 on each side.
    """
    values_df = select_non_null_values(df, keys, value)
    margin = "if(min(value) = max(value), 0.5D, 0)"
    low = f"(min(value) - {margin})"
    high = f"(max(value) + {margin})"
    ranges_df = values_df.groupBy(*keys).agg(
        expr(f"{low} AS _low"), expr(f"({high} - {low}) / {bins} AS _width")
    )

    def bin_edge_sql(index: int | str) -> str:
        return f"_low + {index} * _width"

    # Compare against each edge, since dividing by the width would put some boundary values in the previous bin.
    edge_count_expr = " + ".join(
        f"int({bin_edge_sql(index)} <= value)" for index in range(bins)
    )
    group_cols = [*keys, "_low", "_width"]
    # A group's map has at most one entry per bin.
    bin_counts_df = (
        join_summary(values_df, ranges_df, keys)
        .groupBy(*group_cols, expr(f"{edge_count_expr} - 1 AS bin_no"))
        .agg(count("*").alias("n"), F.sum("value").alias("_sum"))
        .groupBy(*group_cols)
        .agg(
            map_from_entries(collect_list(struct("bin_no", "n"))).alias(
                "_count_of_bin"
            ),
            (F.sum("_sum") / F.sum("n")).alias("mean"),
        )
    )
    return bin_counts_df.selectExpr(
        "*", f"explode(sequence(0, {bins - 1})) AS bin_no"
    ).selectExpr(
        *map(quoted, keys),
        "bin_no",
        f"{bin_edge_sql('bin_no')} AS bin_low",
        f"{bin_edge_sql('(bin_no + 1)')} AS bin_high",
        "coalesce(try_element_at(_count_of_bin, bin_no), 0) AS n",
        "mean",
    )


def with_outlier_fences(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Add a ``value`` column and call :func:`apply_iqr_fences` with each group's exact quartiles, dropping nulls."""
    quartiles_df = exact_quantiles(
        df, keys, value, {"q1": 0.25, "median": 0.5, "q3": 0.75}
    )
    return apply_iqr_fences(df.withColumn("value", value), keys, quartiles_df)


def apply_iqr_fences(
    df: DataFrame, keys: Sequence[str], quartiles_df: DataFrame, iqr_factor: float = 1.5
) -> DataFrame:
    """Add the group's quartiles, outlier fences and ``side`` to each row with a non-null ``value``.

    The fences lie ``iqr_factor`` times the interquartile range below ``q1`` and above ``q3``.
    ``side`` is ``low`` or ``high`` for a value strictly outside a fence, and null otherwise.
    """
    margin = (col("q3") - col("q1")) * iqr_factor
    fences_df = quartiles_df.withColumns(
        {"fence_low": col("q1") - margin, "fence_high": col("q3") + margin}
    )
    side = expr(
        "CASE WHEN value < fence_low THEN 'low' WHEN value > fence_high THEN 'high' END"
    )
    return join_summary(df.filter("value IS NOT NULL"), fences_df, keys).withColumn(
        "side", side
    )


def box_plot_stats(fenced_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts per group from the output of :func:`with_outlier_fences`."""
    inlier = "if(side IS NULL, value, NULL)"
    agg_exprs = (
        "count(*) AS n",
        *(f"max({quartile}) AS {quartile}" for quartile in ("q1", "median", "q3")),
        f"least(min({inlier}), max(q1)) AS whisker_low",
        f"greatest(max({inlier}), max(q3)) AS whisker_high",
        "count_if(side = 'low') AS outliers_low",
        "count_if(side = 'high') AS outliers_high",
    )
    return fenced_df.groupBy(*keys).agg(*map(expr, agg_exprs))


def box_plot_outliers(fenced_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct outliers flagged by :func:`with_outlier_fences`, with their ``side`` and count ``n``."""
    return count_by(fenced_df.filter("side IS NOT NULL"), [*keys, "side", "value"], "n")


def null_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name`` and the unrounded ``null_pct`` for each column, in one pass. NaN counts as null."""
    float_cols = {name for name, dtype in df.dtypes if dtype in ("float", "double")}

    def null_pct_sql(name: str) -> str:
        value = f"nanvl({quoted(name)}, NULL)" if name in float_cols else quoted(name)
        return f"try_divide((count(*) - count({value})) * 100D, count(*)) AS {quoted(name)}"

    return df.selectExpr(*map(null_pct_sql, columns)).unpivot(
        [], None, "column_name", "null_pct"
    )
