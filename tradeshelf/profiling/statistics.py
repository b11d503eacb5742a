"""Sections of the statistical report. Each takes a cleaned batch or its summaries and returns a small DataFrame.

Per-category statistics exclude listings with a null category. Values are rounded half to even.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, row_number

from tradeshelf.cleaning.steps import get_arrival_order_columns
from tradeshelf.functions.numbers import percent, round_half_even
from tradeshelf.profiling.summaries import PERCENTILES, Batch, Summaries


def filter_categorized(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null category."""
    return df.filter("category_label IS NOT NULL")


def compute_kpis(batch: Batch) -> DataFrame:
    """Return one row of run KPIs: counts, price coverage, mean quality score and whether the batch was enriched."""
    summaries = Summaries.of(batch)
    count_exprs = (
        f"{name} AS n_{name}" for name in ("records", "categories", "suppliers")
    )
    enriched_expr = f"{'price_usd' in summaries.fields} AS api_enriched"
    return summaries.totals().selectExpr(
        *count_exprs, "price_coverage_pct", "avg_quality_score", enriched_expr
    )


def dataset_overview(batch: Batch) -> DataFrame:
    """Return one row with the number of records, listing fields, categories, suppliers and cities."""
    summaries = Summaries.of(batch)
    column_count_expr = f"{len(summaries.fields)} AS column_count"
    return summaries.totals().selectExpr(
        "records", column_count_expr, "categories", "suppliers", "cities"
    )


def null_profile(batch: Batch) -> DataFrame:
    """Return the null percentage of each listing field that has nulls, highest first."""
    summaries = Summaries.of(batch)
    null_pcts = _round_columns(summaries.null_shares(summaries.fields), ["null_pct"], 2)
    return null_pcts.filter("null_pct > 0").orderBy(desc("null_pct"), "column_name")


def price_describe(batch: Batch) -> DataFrame:
    """Return one row with the count, mean, sample standard deviation, min, max and exact percentiles of prices."""
    return _describe(batch, "price", list(PERCENTILES), places=2)


def quality_describe(batch: Batch) -> DataFrame:
    """Return one row of summary statistics for completeness scores, with the price anomaly count."""
    anomaly_count = Summaries.of(batch).totals().select("price_anomalies").scalar()
    return _describe(batch, "quality", ["p25", "p50", "p75"], places=1).withColumn(
        "price_anomalies", anomaly_count
    )


def price_by_category(batch: Batch) -> DataFrame:
    """Return the count, mean, exact median, min and max of prices per category."""
    stats = Summaries.of(batch).distribution("category_price")
    stats = stats.selectExpr(
        "category_label", "n", "mean", "p50 AS median", "min", "max"
    )
    return _round_columns(stats, ["mean", "median", "min", "max"], 2)


def usd_by_category(batch: Batch) -> DataFrame:
    """Return the mean and exact median USD price per category, with ``place`` as the rank by ascending median."""
    stats = Summaries.of(batch).distribution("category_usd")
    stats = stats.selectExpr("category_label", "mean AS mean_usd", "p50 AS median_usd")
    # An unpartitioned window is safe here because there is only one row per category.
    rank_window = Window.orderBy(asc_nulls_last("median_usd"), "category_label")
    return _round_columns(stats, ["mean_usd", "median_usd"], 4).withColumn(
        "place", row_number().over(rank_window)
    )


def keyword_sample(batch: Batch, k: int = 10) -> DataFrame:
    """Return the first ``k`` listings that have related keywords, as a spot check of enrichment."""
    cleaned = Summaries.of(batch).cleaned
    order_cols = get_arrival_order_columns(cleaned)
    enriched = cleaned.filter("related_keywords <> ''").select(
        *order_cols, "title", "related_keywords"
    )
    return enriched.orderBy(*order_cols).limit(k)


def region_share(batch: Batch) -> DataFrame:
    """Return the count and percentage of listings per region, descending. The window spans only one row per region."""
    share = percent(col("listings"), F.sum("listings").over(Window.partitionBy()))
    shares = (
        Summaries.of(batch)
        .counts("region")
        .select("region", "listings", share.alias("share_pct"))
    )
    return _round_columns(shares, ["share_pct"], 1).orderBy(desc("listings"), "region")


def top_cities(batch: Batch, k: int = 15) -> DataFrame:
    """Return the top ``k`` cities by listing count."""
    return Summaries.of(batch).top_cities(k)


def top_title_keywords(batch: Batch, k: int = 30) -> DataFrame:
    """Return the ``k`` most frequent title keywords, counting repeats within a title."""
    return Summaries.of(batch).top_tokens(k)


def _describe(
    batch: Batch, measure: str, percentiles: Sequence[str], places: int
) -> DataFrame:
    """Return summary statistics for a measure. The global aggregation yields one row even for an empty batch."""
    stat_cols = ["mean", "std", "min", *percentiles, "max"]
    stats = Summaries.of(batch).distribution(measure)
    summary_df = stats.selectExpr(
        "coalesce(max(n), 0) AS n", *(f"max({name}) AS {name}" for name in stat_cols)
    )
    return _round_columns(summary_df, stat_cols, places)


def _round_columns(df: DataFrame, columns: Sequence[str], places: int) -> DataFrame:
    return df.withColumns(
        {name: round_half_even(col(name), places) for name in columns}
    )
