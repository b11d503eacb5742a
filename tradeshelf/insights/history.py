"""Listing and price history across runs, which the warehouse upserts do not retain."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    expr,
    lag,
    struct,
    trunc,
    try_divide,
    when,
)

from tradeshelf.functions.numbers import log_price, percent
from tradeshelf.functions.text import parse_iso_date
from tradeshelf.operators.distributions import with_outlier_fences
from tradeshelf.operators.quantiles import summarize
from tradeshelf.operators.ranking import count_by
from tradeshelf.storage import materialize


def compute_monthly_trend(cleaned_df: DataFrame) -> DataFrame:
    """Compute listing counts, exact median price and its month-over-month ratio by category and listing month."""
    month = trunc(parse_iso_date(col("listed_date")), "month").alias("listed_month")
    prices_df = materialize(cleaned_df.select("category", month, "price"), "months")
    monthly_df = summarize(
        prices_df.filter("listed_month IS NOT NULL"),
        ["category", "listed_month"],
        "price",
        {"median_price": 0.5},
        listings=count("*"),
        priced_listings=count("price"),
    )
    month_window = Window.partitionBy("category").orderBy("listed_month")
    is_consecutive = add_months(lag("listed_month").over(month_window), 1) == col(
        "listed_month"
    )
    ratio = try_divide("median_price", lag("median_price").over(month_window))
    return monthly_df.withColumn("price_ratio", when(is_consecutive, ratio))


def find_price_changes(cleaned_runs_df: DataFrame) -> DataFrame:
    """Return each listing's price changes between runs, skipping runs where its price is null.

    The input is deduplicated per run, so each id's window partition has at most one row per run.
    """
    run_window = Window.partitionBy("id").orderBy("run_id")
    lagged_df = cleaned_runs_df.filter("price IS NOT NULL").select(
        "id",
        "run_id",
        lag("run_id").over(run_window).alias("previous_run_id"),
        lag("price").over(run_window).alias("old_price"),
        col("price").alias("new_price"),
    )
    change_pct = percent(col("new_price") - col("old_price"), col("old_price"))
    return lagged_df.filter("new_price <> old_price").withColumn(
        "change_pct", change_pct
    )


def compute_turnover(raw_df: DataFrame) -> DataFrame:
    """Count the distinct, new, continuing, returned and dropped listings in each run.

    Listings are counted by the run in which they previously appeared. All metrics derive from those
    counts, which avoids a self-join and leaves one row per run for the final unpartitioned window.
    """
    last_seen = lag("run_id").over(Window.partitionBy("id").orderBy("run_id"))
    listing_runs_df = (
        raw_df.select("id", "run_id").distinct().withColumn("last_seen", last_seen)
    )
    run_counts_df = (
        count_by(listing_runs_df, ["run_id", "last_seen"], "ids")
        .groupBy("run_id")
        .agg(
            F.sum("ids").alias("listings"),
            expr("sum(if(last_seen IS NULL, ids, 0))").alias("new_listings"),
            F.max(struct("last_seen", "ids")).alias("most_recent"),
        )
    )
    run_window = Window.orderBy("run_id")
    is_from_previous_run = col("most_recent.last_seen") == lag("run_id").over(
        run_window
    )
    return run_counts_df.withColumns(
        {
            "continuing": when(is_from_previous_run, col("most_recent.ids")).otherwise(
                0
            ),
            "previous_listings": lag("listings", default=0).over(run_window),
        }
    ).selectExpr(
        "run_id",
        "listings",
        "new_listings",
        "continuing",
        "listings - new_listings - continuing AS returned",
        "previous_listings - continuing AS dropped",
    )


def find_price_outliers(cleaned_df: DataFrame) -> DataFrame:
    """Return listings whose log price is outside the IQR fences of their category."""
    prices_df = materialize(
        cleaned_df.select("id", "category", "price").filter("category IS NOT NULL"),
        "prices",
    )
    outliers_df = with_outlier_fences(
        prices_df, ["category"], log_price(col("price"))
    ).filter("side IS NOT NULL")
    crossed_fence = expr("if(side = 'low', fence_low, fence_high)")
    return outliers_df.select(
        "id", "category", "price", "side", crossed_fence.alias("log_fence")
    )
