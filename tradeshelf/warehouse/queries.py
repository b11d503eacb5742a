"""Warehouse jobs that run on a directory of input tables. Jobs that write are seeded from its stored tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tradeshelf.cleaning.steps import deduplicate
from tradeshelf.enrichment.enrich import Lookups
from tradeshelf.operators.shape import union_by_name
from tradeshelf.plans.prepare import clean_feed
from tradeshelf.sources.tables import Tables
from tradeshelf.storage import materialize, output_folder, release
from tradeshelf.warehouse import checks, views
from tradeshelf.warehouse.load import Batches, Merge, load_batches, format_run_id
from tradeshelf.warehouse.model import product_rows, rejected, supplier_rows
from tradeshelf.warehouse.refresh import refreshed
from tradeshelf.warehouse.store import TABLES, Warehouse, open_warehouse

# The default load time is fixed so that job results are reproducible.
DEFAULT_LOAD_TIME = datetime(2026, 8, 1)

USD_BY_CATEGORY_AND_REGION = """
SELECT category_label, region, count(*) AS listings,
       round(round(avg(nanvl(price_usd, NULL)) * 100, 5)) / 100 AS avg_usd
FROM {products}
WHERE nanvl(price, NULL) IS NOT NULL
GROUP BY ALL
ORDER BY listings DESC, category_label, region
"""

SUPPLY_BY_CATEGORY_AND_HOME_REGION = """
WITH offers AS (
    SELECT category_label, supplier_id, count(*) AS listings FROM products GROUP BY ALL
), supply AS (
    SELECT o.category_label, s.region AS supplier_region, count(*) AS suppliers, sum(o.listings) AS listings
    FROM offers o JOIN suppliers s USING (supplier_id)
    GROUP BY ALL
)
SELECT s.*, 100e0 * s.listings / c.total_listings AS category_share_pct, c.median_price_inr AS category_median_inr
FROM supply s JOIN v_category_summary c ON s.category_label <=> c.category_label
"""

LISTINGS_BY_VIEW = """
SELECT 'v_category_summary' AS view_name, category_label AS item, total_listings AS listings, avg_price_inr AS avg_price
FROM {namespace}.v_category_summary
UNION ALL SELECT 'v_region_summary', region, total_listings, avg_price_inr FROM {namespace}.v_region_summary
UNION ALL SELECT 'v_top_suppliers', name, listing_count, avg_price FROM {namespace}.v_top_suppliers
"""


def supplier_dimension(
    spark: SparkSession, data_dir: str, loaded_at: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Build the supplier dimension from the cleaned feed: one keyed row per name, taken from its first listing."""
    return supplier_rows(_single_batch(clean_feed(spark, data_dir), loaded_at).listings)


def product_fact(
    spark: SparkSession,
    data_dir: str,
    loaded_at: datetime = DEFAULT_LOAD_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Build product fact rows from the cleaned feed. Listings without a title or supplier are quarantined."""
    batch = _single_batch(
        materialize(clean_feed(spark, data_dir, enriched=True), "clean"), loaded_at
    )
    rejected(batch.listings).write.mode("overwrite").parquet(
        output_folder(spark, "quarantined_listings", output_dir)
    )
    return product_rows(batch.listings)


def upsert_suppliers(
    spark: SparkSession,
    data_dir: str,
    loaded_at: datetime = DEFAULT_LOAD_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert the feed's suppliers into the stored table, then validate and publish the result."""
    return _upsert_and_read(
        Tables(spark, data_dir),
        "suppliers",
        _single_batch(clean_feed(spark, data_dir), loaded_at),
        output_dir,
    )


def upsert_products(
    spark: SparkSession,
    data_dir: str,
    loaded_at: datetime = DEFAULT_LOAD_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert the feed's products into the stored table, then validate and publish the result."""
    batch = _single_batch(clean_feed(spark, data_dir, enriched=True), loaded_at)
    return _upsert_and_read(Tables(spark, data_dir), "products", batch, output_dir)


def refresh_stored_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute stale product buckets, flags and converted prices, backfill missing enrichment, and publish."""
    tables = Tables(spark, data_dir)
    warehouse = open_warehouse(
        tables, output_folder(spark, "warehouse", output_dir), seeded=["products"]
    )
    warehouse.import_tables(
        products=refreshed(warehouse.table("products"), Lookups.from_logs(tables))
    )
    return warehouse.table("products")


def warehouse_catalog(
    spark: SparkSession,
    data_dir: str,
    namespace: str = "marketplace",
    output_dir: str | None = None,
) -> DataFrame:
    """Register the warehouse in the catalog and query its views by name from new sessions before and after a load."""
    root = output_folder(spark, "warehouse", output_dir)
    results_dir = output_folder(spark, "answers")
    warehouse = open_warehouse(Tables(spark, data_dir), root, namespace=namespace)

    def snapshot_views(stage: str) -> DataFrame:
        result_df = spark.newSession().sql(LISTINGS_BY_VIEW.format(namespace=namespace))
        result_df.write.parquet(f"{results_dir}/{stage}")
        return (
            spark.read.schema(result_df.schema)
            .parquet(f"{results_dir}/{stage}")
            .select(lit(stage).alias("stage"), "*")
        )

    before_df = snapshot_views("before")
    cleaned_df = materialize(clean_feed(spark, data_dir, enriched=True), "clean")
    load_batches(warehouse, _single_batch(cleaned_df, DEFAULT_LOAD_TIME))
    release(cleaned_df)
    return before_df.union(snapshot_views("after"))


def warehouse_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a warehouse, import the stored tables, reopen it and list its tables and views."""
    tables = Tables(spark, data_dir)
    root = output_folder(spark, "warehouse")
    suppliers, products = _stored(tables)
    Warehouse(spark, root).import_tables(suppliers=suppliers, products=products)
    return union_by_name(
        df.select(
            lit(name).alias("object_name"),
            lit("table" if name in TABLES else "view").alias("object_type"),
            lit(len(df.columns)).alias("column_count"),
            count("*").alias("row_count"),
        )
        for name, df in Warehouse(spark, root).refresh_views().items()
    )


def warehouse_sql(
    spark: SparkSession, data_dir: str, sql: str = SUPPLY_BY_CATEGORY_AND_HOME_REGION
) -> DataFrame:
    """Run Spark SQL over the four tables and three views. Defaults to supply by category and supplier region."""
    return open_warehouse(
        Tables(spark, data_dir), output_folder(spark, "warehouse")
    ).sql(sql)


def category_region_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean USD price of priced products per category and region using SQL."""
    return spark.sql(
        USD_BY_CATEGORY_AND_REGION,
        products=Tables(spark, data_dir).read("stored_products"),
    )


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize listing counts, prices and completeness of the stored products by category."""
    return views.category_summary(Tables(spark, data_dir).read("stored_products"))


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize suppliers, listings, prices and completeness of the stored products by region."""
    return views.region_summary(Tables(spark, data_dir).read("stored_products"))


def supplier_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored supplier with its listing count and mean price."""
    return views.supplier_ranking(*_stored(Tables(spark, data_dir)))


def top_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten stored suppliers with the most listings."""
    return views.top_suppliers(*_stored(Tables(spark, data_dir)))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report warehouse constraint violations in the feed and the stored tables."""
    tables = Tables(spark, data_dir)
    return checks.build_violation_report(
        deduplicate(tables.read("raw_listings")), *_stored(tables)
    )


def stale_price_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored products whose bucket or anomaly flag no longer matches their price."""
    return checks.find_stale_prices(Tables(spark, data_dir).read("stored_products"))


def _stored(tables: Tables) -> tuple[DataFrame, DataFrame]:
    return tables.read("stored_suppliers"), tables.read("stored_products")


def _single_batch(cleaned_df: DataFrame, loaded_at: datetime) -> Batches:
    return Batches.single(cleaned_df, format_run_id(loaded_at), loaded_at)


def _upsert_and_read(
    tables: Tables, table_name: str, batch: Batches, output_dir: str | None
) -> DataFrame:
    warehouse = open_warehouse(
        tables,
        output_folder(tables.spark, "warehouse", output_dir),
        seeded=[table_name],
    )
    merge = Merge(warehouse, batch)
    merge.merge(table_name)
    merge.publish()
    return warehouse.table(table_name)
