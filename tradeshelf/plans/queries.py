"""End-to-end runs and backfills over a directory of input tables.

Each job writes to ``output_dir`` (a new scratch directory by default) and returns results read back from it.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, explode, lit

from tradeshelf.enrichment.enrich import Lookups
from tradeshelf.operators.joins import join_lookup, broadcast_if_small
from tradeshelf.operators.shape import union_by_name
from tradeshelf.plans.backfill import backfill, find_pending_runs, prepare_runs
from tradeshelf.plans.extensions import code_lookup, quarantine_step
from tradeshelf.plans.run import OutputPaths, RunOptions, run
from tradeshelf.schemas import CLEAN_LISTINGS, ENRICHMENT, RAW_LISTINGS, TEXT, columns
from tradeshelf.sources.csv_files import read_csv
from tradeshelf.sources.lake import LAKE_LISTINGS, read_lake
from tradeshelf.sources.landing import batch_folder, read_landed
from tradeshelf.sources.tables import Tables
from tradeshelf.storage import scratch_folder
from tradeshelf.warehouse.load import Load
from tradeshelf.warehouse.queries import DEFAULT_LOAD_TIME
from tradeshelf.warehouse.store import Warehouse, open_warehouse

log = logging.getLogger(__name__)

# The customs (HSN) heading of each category.
HSN_CODES = {
    "industrial-machinery": "8479",
    "electronics-components": "8542",
    "textile-fabric": "5208",
    "agriculture-equipment": "8432",
    "construction-materials": "6810",
}


def full_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land, enrich, clean, load and profile the feed; return its summary metrics and table row counts."""
    outputs = _resolve_outputs(spark, output_dir)
    state = run(
        Tables(spark, data_dir),
        outputs,
        RunOptions("full", loaded_at=DEFAULT_LOAD_TIME),
    )
    warehouse = Warehouse(spark, outputs.warehouse)
    row_counts = {
        f"{name}_total": warehouse.table(name).agg(count("*")).scalar()
        for name in ("products", "suppliers")
    }
    return state.profile.headline().withColumns(row_counts)


def extended_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline, adding customs codes and quarantining price anomalies; return the outcome per id."""
    outputs = _resolve_outputs(spark, output_dir)
    validation_step = quarantine_step("validate", "price_anomaly")
    lookups = [code_lookup("hsn_code", "category", HSN_CODES)]
    options = RunOptions(
        "full", loaded_at=DEFAULT_LOAD_TIME, lookups=lookups, steps=[validation_step]
    )
    state = run(Tables(spark, data_dir), outputs, options)
    quarantined_df = spark.read.schema(state.cleaned.schema).parquet(
        outputs.held_rows(options.run_id, validation_step.name)
    )
    lake_df = read_lake(spark, outputs.lake, columns(LAKE_LISTINGS, hsn_code=TEXT))
    outcomes_df = union_by_name(
        df.select(
            "id",
            lit(outcome).alias("outcome"),
            "hsn_code",
            "price",
            "price_usd",
            "quality_score",
        )
        for outcome, df in (
            ("held", quarantined_df),
            ("passed", lake_df.filter(col("run_id") == options.run_id)),
        )
    )
    products_df = Warehouse(spark, outputs.warehouse).table("products")
    return outcomes_df.join(
        products_df.selectExpr("id", "price AS warehouse_price", "ingested_at"),
        "id",
        "left",
    )


def etl_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land, enrich, clean and load the feed; return row counts, distinct key counts and price totals per sink."""
    outputs = _resolve_outputs(spark, output_dir)
    options = RunOptions("etl", loaded_at=DEFAULT_LOAD_TIME)
    run(Tables(spark, data_dir), outputs, options)
    warehouse = Warehouse(spark, outputs.warehouse)
    is_current_run = col("run_id") == options.run_id
    sinks = {
        "raw_json": read_landed(
            spark, RAW_LISTINGS, batch_folder(outputs.landing, options.run_id)
        ),
        "csv": read_csv(spark, outputs.csv, CLEAN_LISTINGS),
        "lake": read_lake(spark, outputs.lake).filter(is_current_run),
        "rejected": warehouse.quarantined().filter(is_current_run),
        "products": warehouse.table("products"),
        "suppliers": warehouse.table("suppliers").selectExpr(
            "supplier_id AS id", "double(NULL) AS price"
        ),
    }
    metric_exprs = ("id", "nanvl(price, NULL) AS price", "true AS is_row")
    combined_df = union_by_name(
        df.selectExpr(f"'{name}' AS sink", *metric_exprs) for name, df in sinks.items()
    )
    # Placeholder rows keep empty sinks in the result without affecting the counts.
    placeholders_df = spark.range(1).select(explode(lit(list(sinks))).alias("sink"))
    return (
        union_by_name([combined_df, placeholders_df])
        .groupBy("sink")
        .agg(
            count("is_row").alias("row_count"),
            count_distinct("id").alias("distinct_keys"),
            count("price").alias("priced_rows"),
            coalesce(F.sum("price"), lit(0.0)).alias("price_total"),
        )
    )


def etl_from_landed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the feed in one run, then load the landed files in a second run; return the products."""
    tables = Tables(spark, data_dir)
    outputs = _resolve_outputs(spark, output_dir)
    run(tables, outputs, RunOptions("scrape", loaded_at=DEFAULT_LOAD_TIME))
    run(
        tables,
        outputs,
        RunOptions("etl", from_landed=True, loaded_at=DEFAULT_LOAD_TIME),
    )
    return Warehouse(spark, outputs.warehouse).whole_table("products")


def etl_run_unenriched(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the feed without reading any lookups; return the products' prices and enrichment columns."""
    outputs = _resolve_outputs(spark, output_dir)
    run(
        Tables(spark, data_dir),
        outputs,
        RunOptions("etl", enrich=False, loaded_at=DEFAULT_LOAD_TIME),
    )
    products_df = Warehouse(spark, outputs.warehouse).table("products")
    return products_df.select(
        "id", "price", *ENRICHMENT.names, "quality_score", "ingested_at"
    )


def live_etl_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Collect listings from fetched pages, enrich, clean and load them; return the product table."""
    outputs = _resolve_outputs(spark, output_dir)
    run(
        Tables(spark, data_dir),
        outputs,
        RunOptions("etl", live=True, loaded_at=DEFAULT_LOAD_TIME),
    )
    return Warehouse(spark, outputs.warehouse).table("products")


def load_runs_suppliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill every run of the feed and return the supplier table."""
    return _backfill_warehouse(
        Tables(spark, data_dir), "suppliers", None, output_dir
    ).table("suppliers")


def load_runs_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill every run of the feed and return the product table."""
    tables = Tables(spark, data_dir)
    return _backfill_warehouse(
        tables, "products", Lookups.from_logs(tables), output_dir
    ).table("products")


def load_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the products and return the audit log, with each run's ingested rows and resulting table size."""
    tables = Tables(spark, data_dir)
    return _backfill_warehouse(
        tables, "products", Lookups.from_logs(tables), output_dir
    ).table("ingestion_runs")


def late_rows_backfill(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Simulate late-arriving rows by replaying the feed in arrival order and backfilling after each delivery.

    Returns the final products with their supplier's rating and dates.
    """
    tables = Tables(spark, data_dir)
    warehouse_dir = scratch_folder(spark, "warehouse")
    raw_df = tables.read("raw_listings")
    run_log_df = tables.read("scrape_runs")
    lookups = Lookups.from_logs(tables)
    min_seq, max_seq = (
        seq or 0 for seq in raw_df.agg(F.min("seq"), F.max("seq")).first()
    )
    for delivery in range(1, deliveries + 1):
        received_df = raw_df.filter(
            col("seq") <= min_seq + delivery * (max_seq - min_seq) // deliveries
        )
        backfill(
            open_warehouse(tables, warehouse_dir), received_df, run_log_df, lookups
        )
    warehouse = Warehouse(spark, warehouse_dir)
    if backfill(warehouse, raw_df, run_log_df, lookups):
        raise RuntimeError("a backfill without new rows found runs to load")
    return _join_supplier(
        warehouse.whole_table("products"),
        warehouse,
        "rating",
        "first_seen",
        "last_seen",
    )


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: interrupt the latest run's load between suppliers and products, then restart twice.

    Returns the final products with their supplier's rating and last-seen date.
    """
    tables = Tables(spark, data_dir)
    warehouse_dir = scratch_folder(spark, "warehouse")
    raw_df = tables.read("raw_listings")
    run_log_df = tables.read("scrape_runs")
    lookups = Lookups.from_logs(tables)
    [(latest_run_id,)] = raw_df.agg(F.max("run_id")).collect()

    warehouse = open_warehouse(tables, warehouse_dir)
    backfill(
        warehouse, raw_df.filter(col("run_id") != latest_run_id), run_log_df, lookups
    )
    Load(
        warehouse,
        prepare_runs(raw_df, find_pending_runs(warehouse, raw_df), run_log_df, lookups),
    ).merge("suppliers")
    _log_warehouse_state("after the stop", warehouse)

    backfill(Warehouse(spark, warehouse_dir), raw_df, run_log_df, lookups)
    if backfill(Warehouse(spark, warehouse_dir), raw_df, run_log_df, lookups):
        raise RuntimeError("the restart left runs unfinished")
    _log_warehouse_state("after the restart", warehouse)

    products_df = warehouse.table("products").select(
        "id", "supplier_id", "price", "price_usd", "quality_score", "ingested_at"
    )
    return _join_supplier(products_df, warehouse, "rating", "last_seen")


def _join_supplier(
    products_df: DataFrame, warehouse: Warehouse, *supplier_cols: str
) -> DataFrame:
    prefixed_cols = (f"{name} AS supplier_{name}" for name in supplier_cols)
    suppliers_df = warehouse.table("suppliers").selectExpr(
        "supplier_id", *prefixed_cols
    )
    return join_lookup(products_df, broadcast_if_small(suppliers_df), ["supplier_id"])


def _log_warehouse_state(label: str, warehouse: Warehouse) -> None:
    status_counts = dict(
        warehouse.table("ingestion_runs").groupBy("status").count().collect()
    )
    log.info(
        "Warehouse %s: %d products readable, runs %s",
        label,
        warehouse.table("products").count(),
        status_counts,
    )


def _resolve_outputs(spark: SparkSession, output_dir: str | None) -> OutputPaths:
    return OutputPaths(output_dir or scratch_folder(spark, "run"))


def _backfill_warehouse(
    tables: Tables, table_name: str, lookups: Lookups | None, output_dir: str | None
) -> Warehouse:
    warehouse = open_warehouse(
        tables,
        _resolve_outputs(tables.spark, output_dir).warehouse,
        seeded=[table_name],
    )
    backfill(
        warehouse,
        tables.read("raw_listings"),
        tables.read("scrape_runs"),
        lookups,
        tables=[table_name],
    )
    return warehouse
