"""Chart datasets. Each function takes a cleaned batch or its summaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, when

from tradeshelf.cleaning.rules import PRICE_BUCKETS
from tradeshelf.functions.numbers import log_price
from tradeshelf.operators.distributions import apply_iqr_fences, box_plot_stats
from tradeshelf.profiling.statistics import filter_categorized, top_title_keywords
from tradeshelf.profiling.summaries import Batch, Summaries

KEY_FIELDS = (
    "price",
    "rating",
    "response_rate_pct",
    "years_in_business",
    "city",
    "price_usd",
)
MAX_CHART_KEYWORDS = 20
# Column aliases for the default price buckets, whose labels are awkward to use as SQL identifiers.
BUCKET_COLUMNS = dict(
    zip(
        PRICE_BUCKETS.labels, ("under_1k", "from_1k", "from_10k", "from_1l", "from_10l")
    )
)
_BIN_COLUMNS = ("bin_no", "bin_low", "bin_high", "n AS listings")


def category_counts(batch: Batch) -> DataFrame:
    """Count listings per category, in descending order."""
    counts = filter_categorized(Summaries.of(batch).counts("category_label")).drop(
        "priced"
    )
    return counts.orderBy(desc("listings"), "category_label")


def maturity_counts(batch: Batch) -> DataFrame:
    """Count listings (not suppliers) per years-in-business bucket, in descending order."""
    counts = (
        Summaries.of(batch)
        .counts("supplier_maturity")
        .drop("priced")
        .fillna({"supplier_maturity": "Unknown"})
    )
    return counts.orderBy(desc("listings"), "supplier_maturity")


def price_bucket_crosstab(
    batch: Batch, buckets: tuple[str, ...] = PRICE_BUCKETS.labels
) -> DataFrame:
    """Count priced listings per category, pivoted to one column per price bucket."""
    counts = filter_categorized(
        Summaries.of(batch).counts("category_label", "price_bucket")
    ).filter("priced > 0")
    pivot_cols = {
        label: when(F.col("price_bucket") == label, F.col("priced")).otherwise(0)
        for label in buckets
    }
    sums = (
        F.sum(col).alias(BUCKET_COLUMNS.get(label, label))
        for label, col in pivot_cols.items()
    )
    return counts.groupBy("category_label").agg(*sums)


def log_price_histogram(batch: Batch, bins: int = 25) -> DataFrame:
    """Return an equal-width histogram of log prices per category, binned over each category's own range."""
    return (
        Summaries.of(batch)
        .histogram(bins, "log_price")
        .selectExpr("category_label", *_BIN_COLUMNS)
    )


def rating_histogram(batch: Batch, bins: int = 20) -> DataFrame:
    """Return an equal-width histogram of ratings, with the mean rating."""
    return (
        Summaries.of(batch)
        .histogram(bins, "rating")
        .selectExpr(*_BIN_COLUMNS, "mean AS mean_rating")
    )


def quality_histogram(batch: Batch, bins: int = 20) -> DataFrame:
    """Return an equal-width histogram of completeness scores, with the mean score."""
    return (
        Summaries.of(batch)
        .histogram(bins, "quality")
        .selectExpr(*_BIN_COLUMNS, "mean AS mean_score")
    )


def flag_response_rate_outliers(batch: Batch) -> DataFrame:
    """Return each finite response rate with its category's quartiles and, for outliers, which IQR fence it crosses."""
    summaries = Summaries.of(batch)
    stats = summaries.distribution("response_rate")
    quartiles = stats.selectExpr(
        "category_label", "p25 AS q1", "p50 AS median", "p75 AS q3"
    )
    return apply_iqr_fences(
        summaries.values("response_rate"), ["category_label"], quartiles
    )


def response_box_stats(batch: Batch) -> DataFrame:
    """Return box plot statistics for response rates per category."""
    return box_plot_stats(flag_response_rate_outliers(batch), ["category_label"])


def key_null_profile(batch: Batch) -> DataFrame:
    """Return the null percentage and severity of each key field in the batch that has nulls, highest first."""
    summaries = Summaries.of(batch)
    null_pcts = summaries.null_shares(
        [name for name in KEY_FIELDS if name in summaries.fields]
    ).filter("null_pct > 0")
    severity = expr(
        "CASE WHEN null_pct > 20 THEN 'high' WHEN null_pct > 10 THEN 'medium' ELSE 'low' END"
    )
    return null_pcts.withColumn("severity", severity).orderBy(
        desc("null_pct"), "column_name"
    )


def charted_keywords(batch: Batch) -> DataFrame:
    """Return the report's top ``MAX_CHART_KEYWORDS`` title keywords."""
    return top_title_keywords(batch).filter(F.col("place") <= MAX_CHART_KEYWORDS)


def price_rating_points(batch: Batch) -> DataFrame:
    """Return all points for the price vs. rating scatter plot. The result is not sampled and stays distributed."""
    points = filter_categorized(Summaries.of(batch).cleaned).filter(
        "price IS NOT NULL AND rating IS NOT NULL"
    )
    return points.select(
        "id", "category_label", log_price(F.col("price")).alias("log_price"), "rating"
    )
