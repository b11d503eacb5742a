"""Entry points that run the streaming jobs on a directory of input tables.

Each processes all available files, stops and returns its table. When called again with the same
``output_dir``, it resumes from its checkpoint; by default it starts from scratch in a temporary directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tradeshelf.sources.tables import Tables
from tradeshelf.storage import output_folder
from tradeshelf.streaming.jobs import HourlyQuality, ListingIngest, PageCollect
from tradeshelf.streaming.loads import LandedFileLoad, ProductUpsert
from tradeshelf.warehouse.store import open_warehouse


def stream_listing_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the stream of raw records and return the cleaned listings of each run."""
    job = ListingIngest(spark, output_folder(spark, "listing_ingest", output_dir))
    job.catch_up(Tables(spark, data_dir).stream("raw_listings"))
    return job.listings().select(
        *(
            "run_id",
            "id",
            "seq",
            "title",
            "supplier",
            "category_label",
            "city",
            "region",
        ),
        *("price", "price_anomaly", "price_bucket", "quality_score"),
    )


def stream_product_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the stream of raw records into the warehouse and return product prices and quality scores."""
    tables = Tables(spark, data_dir)
    warehouse = open_warehouse(tables, output_folder(spark, "warehouse", output_dir))
    ProductUpsert(
        warehouse, output_folder(spark, "product_upsert", output_dir)
    ).catch_up(tables.stream("raw_listings"))
    return warehouse.table("products").select(
        "id", "title", "category", "price", "quality_score", "ingested_at"
    )


def stream_landed_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the stream of landed JSON files into the warehouse and return the product table."""
    tables = Tables(spark, data_dir)
    warehouse = open_warehouse(tables, output_folder(spark, "warehouse", output_dir))
    job = LandedFileLoad(
        warehouse, tables, output_folder(spark, "landed_load", output_dir)
    )
    job.catch_up(tables.stream("landed_files"))
    return warehouse.table("products")


def stream_page_collect(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the listings of each unseen URL from the stream of fetched pages."""
    tables = Tables(spark, data_dir)
    job = PageCollect(
        tables.read("seen_pages"), output_folder(spark, "page_collect", output_dir)
    )
    job.catch_up(tables.stream("fetched_pages"))
    return job.listings().drop("run_id")


def stream_hourly_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute volume and quality metrics per hour and source from the stream of raw records."""
    job = HourlyQuality(spark, output_folder(spark, "hourly_quality", output_dir))
    job.catch_up(Tables(spark, data_dir).stream("raw_listings"))
    return job.hours()
