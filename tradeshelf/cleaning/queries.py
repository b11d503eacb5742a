"""Cleaning jobs that read from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tradeshelf.cleaning import checks, display, steps
from tradeshelf.functions.text import parse_price
from tradeshelf.plans.prepare import BY_RUN, clean_feed
from tradeshelf.sources.array_files import read_array_files
from tradeshelf.sources.tables import Tables
from tradeshelf.storage import materialize, output_folder


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and materialize the enriched feed, validate id uniqueness and log the cleaning metrics."""
    cleaned_df = materialize(clean_feed(spark, data_dir, enriched=True), "clean")
    checks.validate_cleaned(_read_raw_listings(spark, data_dir), cleaned_df)
    return cleaned_df


def clean_landed_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean each landed file as a separate batch, scoring quality only on the fields present in that file."""
    records_df = read_array_files(
        Tables(spark, data_dir).read("landed_files"),
        output_folder(spark, "quarantined_files", output_dir),
        track_keys=steps.get_optional_scored_fields(),
    )
    return steps.clean(records_df, per=["file_id"]).select(
        *(
            "file_id",
            "record_no",
            "id",
            "price",
            "price_anomaly",
            "price_bucket",
            "currency",
            "category_label",
        ),
        *(
            "city",
            "region",
            "rating",
            "response_tier",
            "supplier_maturity",
            "quality_score",
        ),
    )


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's repaired price, anomaly flag, bucket, currency and price parsed from the raw text."""
    repaired_df = steps.repair_prices(_read_raw_listings(spark, data_dir)).withColumn(
        "parsed_price", parse_price("price_raw")
    )
    return repaired_df.select(
        "seq", "parsed_price", "price", "price_anomaly", "price_bucket", "currency"
    )


def label_and_locate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's category label, trimmed location fields and region."""
    labelled_df = steps.label_and_locate(_read_raw_listings(spark, data_dir))
    return labelled_df.select(
        "seq", "category_label", "city", "state", "location", "region"
    )


def grade_supplier_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's clamped rating, response tier and supplier maturity."""
    graded_df = steps.grade_supplier_signals(
        steps.coerce_numbers(_read_raw_listings(spark, data_dir))
    )
    return graded_df.select(
        "seq",
        "rating",
        "response_rate_pct",
        "response_tier",
        "years_in_business",
        "supplier_maturity",
    )


def cleaning_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cleaning metrics per run: input and output row counts, price coverage and mean quality score."""
    return checks.compute_cleaning_metrics(
        _read_raw_listings(spark, data_dir),
        clean_feed(spark, data_dir, per=BY_RUN),
        BY_RUN,
    )


def duplicate_id_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids in the feed and report whether their records conflict."""
    return checks.find_duplicate_ids(_read_raw_listings(spark, data_dir))


def rekey_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey each feed record with the content key used by search page extraction."""
    return display.add_page_key(_read_raw_listings(spark, data_dir)).select(
        "seq", "clean_title", "clean_supplier", "page_key"
    )


def listing_display_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return display text and dates for each deduplicated listing."""
    return display.build_display_fields(
        steps.clean(_read_raw_listings(spark, data_dir)),
        Tables(spark, data_dir).read("scrape_runs"),
    )


def _read_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("raw_listings")
