"""Profiling jobs that read a directory of input tables and treat the feed as a single cleaned batch.

Each job reads only the service logs that its metrics depend on.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, lit

from tradeshelf.cleaning.steps import clean_rows, deduplicate
from tradeshelf.enrichment.enrich import add_related_keywords, convert_prices
from tradeshelf.enrichment.lookups import exchange_rates, related_words
from tradeshelf.operators.distributions import box_plot_outliers
from tradeshelf.operators.shape import conform_to_schema
from tradeshelf.plans.prepare import clean_feed
from tradeshelf.profiling import charts, exports, sketches, statistics
from tradeshelf.schemas import CLEAN_LISTINGS
from tradeshelf.sources.csv_files import read_csv, write_csv
from tradeshelf.sources.tables import Tables
from tradeshelf.storage import materialize, output_folder, release


def profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full statistical report and return its numeric metrics in long format."""
    cleaned = materialize(clean_feed(spark, data_dir, enriched=True), "clean")
    report = _write_report_metrics(cleaned, output_dir)
    release(cleaned)
    return report


def report_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the cleaned CSV and write the report from that CSV alone. Empty strings are read back as null."""
    csv_dir = output_folder(spark, "clean_csv", output_dir)
    write_csv(clean_feed(spark, data_dir, enriched=True), csv_dir)
    published = materialize(read_csv(spark, csv_dir), "published")
    report = _write_report_metrics(published, output_dir)
    release(published)
    return report


def chart_data_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all 13 chart datasets and return the row count of each."""
    cleaned = _stored(
        _clean_with_usd_prices(spark, data_dir), *exports.CHART_FIELDS.names
    )
    paths = exports.Profile(cleaned).write_chart_data(
        output_folder(spark, "charts", output_dir)
    )
    release(cleaned)
    # Counting rows needs no data columns. A null marker row per dataset makes empty datasets appear with a count of 0.
    written = spark.read.schema("no_column int").parquet(*paths.values())
    rows = written.selectExpr(
        "split_part(_metadata.file_path, '/', -2) AS folder", "true AS is_row"
    )
    markers = spark.range(1).select(
        explode(lit([path.rpartition("/")[2] for path in paths.values()])), lit(None)
    )
    row_counts = (
        rows.union(markers).groupBy("folder").agg(count("is_row").alias("row_count"))
    )
    return row_counts.selectExpr(
        "int(left(folder, 2)) AS chart_no",
        "substring(folder, 4) AS dataset",
        "row_count",
    )


def summary_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs for the unenriched feed without landing or loading it."""
    return statistics.compute_kpis(clean_feed(spark, data_dir))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records, categories, suppliers and cities, and the columns of the enriched, cleaned table."""
    return statistics.dataset_overview(
        conform_to_schema(clean_feed(spark, data_dir), CLEAN_LISTINGS)
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null percentage of each column that has nulls."""
    return statistics.null_profile(clean_feed(spark, data_dir, enriched=True))


def price_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for cleaned prices, with exact percentiles."""
    return statistics.price_describe(_stored(clean_feed(spark, data_dir), "price"))


def price_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price statistics per category."""
    return statistics.price_by_category(
        _stored(clean_feed(spark, data_dir), "category_label", "price")
    )


def usd_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and median USD price per category, ranked by ascending median."""
    return statistics.usd_by_category(
        _stored(_clean_with_usd_prices(spark, data_dir), "category_label", "price_usd")
    )


def region_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of listings per region."""
    return statistics.region_share(clean_feed(spark, data_dir))


def quality_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for completeness scores, with the price anomaly count."""
    return statistics.quality_describe(
        _stored(clean_feed(spark, data_dir), "quality_score", "price_anomaly")
    )


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 cities by listing count."""
    return statistics.top_cities(clean_feed(spark, data_dir))


def top_title_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most frequent title keywords."""
    return statistics.top_title_keywords(_read_deduplicated_listings(spark, data_dir))


def keyword_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten listings enriched with related keywords."""
    keyword_lookup = related_words(Tables(spark, data_dir).read("keyword_responses"))
    return statistics.keyword_sample(
        add_related_keywords(
            _read_deduplicated_listings(spark, data_dir), keyword_lookup
        )
    )


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per category."""
    return charts.category_counts(clean_feed(spark, data_dir))


def log_price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 25-bin histogram of log prices per category."""
    return charts.log_price_histogram(
        _stored(clean_feed(spark, data_dir), "category_label", "price")
    )


def price_bucket_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings by category and price bucket."""
    return charts.price_bucket_crosstab(clean_feed(spark, data_dir))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 20-bin histogram of ratings, with the mean rating."""
    return charts.rating_histogram(_stored(clean_feed(spark, data_dir), "rating"))


def response_box_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return box plot statistics for response rates per category and write the outliers to ``output_dir``."""
    outliers_dir = output_folder(spark, "response_outliers", output_dir)
    return exports.write_response_outliers(
        _materialize_response_rates(spark, data_dir), outliers_dir
    )


def response_rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response rates outside each category's box plot whiskers, with their counts."""
    return box_plot_outliers(
        charts.flag_response_rate_outliers(
            _materialize_response_rates(spark, data_dir)
        ),
        ["category_label"],
    )


def key_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls in the six key columns. Whether the USD price is null does not depend on the exchange rate."""
    return charts.key_null_profile(
        clean_rows(convert_prices(_read_deduplicated_listings(spark, data_dir)))
    )


def quality_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 20-bin histogram of completeness scores, with the mean score."""
    return charts.quality_histogram(
        _stored(clean_feed(spark, data_dir), "quality_score")
    )


def price_rating_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points for the price vs. rating scatter plot."""
    return charts.price_rating_points(clean_feed(spark, data_dir))


def maturity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings by their supplier's years-in-business bucket."""
    return charts.maturity_counts(clean_feed(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate price percentiles per category."""
    return sketches.price_quantiles(clean_feed(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of listings, suppliers and cities, per run and overall."""
    return sketches.distinct_counts(Tables(spark, data_dir).read("raw_listings"))


def approx_frequent_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent title keywords per category, with approximate counts."""
    return sketches.frequent_keywords(_read_deduplicated_listings(spark, data_dir))


def _write_report_metrics(cleaned: DataFrame, output_dir: str | None) -> DataFrame:
    report = exports.Profile(cleaned).write_report(
        output_folder(cleaned.sparkSession, "report", output_dir)
    )
    return report.filter("section <> 'keyword_sample'").drop("text")


def _stored(cleaned: DataFrame, *columns: str) -> DataFrame:
    """Materialize only the given columns so that multi-pass statistics clean the feed just once."""
    return materialize(cleaned.select(*columns), "columns")


def _materialize_response_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(clean_feed(spark, data_dir), "category_label", "response_rate_pct")


def _clean_with_usd_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    rates = exchange_rates(Tables(spark, data_dir).read("scrape_runs"))
    return clean_rows(
        convert_prices(_read_deduplicated_listings(spark, data_dir), rates)
    )


def _read_deduplicated_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate(Tables(spark, data_dir).read("raw_listings"))
