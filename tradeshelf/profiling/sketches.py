"""Single-pass approximations using fixed-size, mergeable sketches, for when exact aggregates are too expensive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    concat,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from tradeshelf.functions.text import strip_space, title_tokens
from tradeshelf.profiling.statistics import filter_categorized


def price_quantiles(
    cleaned: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate price percentiles per category. Each is an observed price with a rank error of about ``n / accuracy``."""
    estimates = percentile_approx("price", [pct / 100 for pct in percentiles], accuracy)
    agg_df = (
        filter_categorized(cleaned)
        .groupBy("category_label")
        .agg(count("price").alias("n"), estimates.alias("price"))
    )
    pairs = arrays_zip(lit(list(percentiles)).alias("pct"), "price")
    return agg_df.select("category_label", "n", inline(pairs)).select(
        "category_label", "pct", "n", "price"
    )


def distinct_counts(raw: DataFrame, lg_config_k: int = 15) -> DataFrame:
    """Estimate distinct listings, suppliers and cities per run, plus an overall row with a null ``run_id``.

    The overall row merges the per-run HyperLogLog sketches instead of rescanning the records. The
    standard error is about ``1.04 / sqrt(2 ** lg_config_k)``, 0.6 percent by default.
    """
    distinct_cols = {
        "listings": F.col("id"),
        "suppliers": F.col("supplier"),
        "cities": strip_space("city"),
    }

    def build_sketch(col: Column) -> Column:
        # The sketch ignores empty strings, which count as values here. The prefix keeps them while nulls stay null.
        return hll_sketch_agg(concat(lit("="), col), lg_config_k)

    per_run = raw.groupBy("run_id").agg(
        count("*").alias("records"),
        *(build_sketch(col).alias(name) for name, col in distinct_cols.items()),
    )
    overall = per_run.agg(
        coalesce(F.sum("records"), lit(0)).alias("records"),
        *(hll_union_agg(name, True).alias(name) for name in distinct_cols),
    )
    sketches = per_run.unionByName(overall, allowMissingColumns=True)
    return sketches.withColumns(
        {name: hll_sketch_estimate(name) for name in distinct_cols}
    )


def frequent_keywords(listings: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Return the title tokens whose relative frequency within their category is about ``min_support`` or higher.

    The frequent-items sketch is sized so that the count error is less than a tenth of ``min_support`` times the
    total. A threshold of ``0.75 * min_support`` therefore returns every frequent token and none whose frequency is
    below half of ``min_support``.
    """
    top_k = round(2 / min_support)
    max_tracked = round(40 / min_support)
    tokens = listings.filter("category IS NOT NULL").select(
        "category", explode(title_tokens("title")).alias("token")
    )
    return (
        tokens.groupBy("category")
        .agg(
            count("*").alias("total_tokens"),
            expr(f"approx_top_k(token, {top_k}, {max_tracked})").alias("top"),
        )
        .select("category", inline("top").alias("token", "occurrences"), "total_tokens")
        .filter(F.col("occurrences") >= F.col("total_tokens") * (0.75 * min_support))
    )
