"""Landing and export jobs over a folder of input tables. Each returns its output as read back from storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit

from tradeshelf.collection.queries import cards_to_listings
from tradeshelf.enrichment.enrich import Lookups
from tradeshelf.plans.prepare import BY_RUN, clean_feed, prepare
from tradeshelf.schemas import CLEAN_LISTINGS, RAW_LISTINGS
from tradeshelf.sources import array_files, csv_files, feeds, lake, landing
from tradeshelf.sources.tables import Tables
from tradeshelf.storage import materialize, output_folder
from tradeshelf.warehouse.queries import supplier_dimension


def land_raw_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every run to the landing zone as JSON, then rewrite the latest run to simulate a retry."""
    raw_df = Tables(spark, data_dir).read("raw_listings")
    folder = output_folder(spark, "landing", output_dir)
    landing.land_batches(raw_df, folder, col("run_id"))
    landing.land_batches(_filter_latest_run(raw_df), folder, col("run_id"))
    return landing.read_landed(spark, RAW_LISTINGS, folder)


def read_landed_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the landed files into typed records, quarantining malformed files."""
    files_df = Tables(spark, data_dir).read("landed_files")
    folder = output_folder(spark, "quarantined_files", output_dir)
    return array_files.read_array_files(files_df, folder).drop("file_keys")


def combine_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the feed records, landed file records and page listings."""
    raw_df = Tables(spark, data_dir).read("raw_listings")
    return feeds.combine_feeds(
        raw_df, read_landed_files(spark, data_dir), cards_to_listings(spark, data_dir)
    )


def csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the clean table as CSV, then overwrite the export to simulate the next run."""
    clean_df = materialize(clean_feed(spark, data_dir, enriched=True), "clean")
    folder = output_folder(spark, "clean_csv", output_dir)
    csv_files.write_csv(clean_df, folder)
    csv_files.write_csv(clean_df, folder)
    return csv_files.read_csv(spark, folder, CLEAN_LISTINGS)


def category_lake_write(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every run's clean batch to the lake, rewrite the latest run, and return totals per partition."""
    tables = Tables(spark, data_dir)
    folder = output_folder(spark, "lake", output_dir)
    raw_df = tables.read("raw_listings")
    lookups = Lookups.from_logs(tables)
    for df in (raw_df, _filter_latest_run(raw_df)):
        lake.write_lake(prepare(df, lookups, per=BY_RUN), folder)
    return (
        lake.read_lake(spark, folder)
        .groupBy("category", "run_id")
        .agg(
            count("*").alias("listings"),
            count("price").alias("priced_listings"),
            coalesce(F.sum("price"), lit(0.0)).alias("price_total"),
            count_if(isnull("price_bucket")).alias("null_buckets"),
        )
    )


def category_lake_read(
    spark: SparkSession, data_dir: str, category: str = "textile-fabric"
) -> DataFrame:
    """Build the lake and read one category's history using partition pruning."""
    folder = output_folder(spark, "lake")
    lake.write_lake(clean_feed(spark, data_dir, enriched=True, per=BY_RUN), folder)
    history_df = lake.read_category(spark, folder, category)
    return history_df.select(
        "run_id", "id", "category", "title", "supplier", "price", "quality_score"
    )


def plain_parquet_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the supplier dimension. It has no category column, so it is written as unpartitioned Parquet."""
    suppliers_df = supplier_dimension(spark, data_dir)
    folder = output_folder(spark, "lake", output_dir)
    lake.write_lake(suppliers_df, folder)
    return lake.read_lake(spark, lake.unpartitioned_folder(folder), suppliers_df.schema)


def _filter_latest_run(df: DataFrame) -> DataFrame:
    """Filter to the latest run. The run ID is collected first, since predicate pushdown needs a literal to skip files."""
    [(latest_run_id,)] = df.agg(F.max("run_id")).collect()
    return df.filter(col("run_id") == latest_run_id)
