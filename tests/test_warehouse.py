"""Tests for warehouse loads, the audit log, and read isolation when a load is interrupted or fails."""

import random
import shutil
from datetime import date, datetime
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from tests.awkward import RUN_IDS, awkward_tables, key, listing
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    records,
    run_reference_sql,
    session_settings,
    count_shuffle_rows,
    values,
    write_tables,
)
from tradeshelf.enrichment.enrich import Lookups
from tradeshelf.operators.constraints import ConstraintError
from tradeshelf.plans.backfill import backfill, find_pending_runs, prepare_runs
from tradeshelf.plans.prepare import prepare
from tradeshelf.schemas import PRODUCTS, RAW_LISTINGS, SCRAPE_RUNS, SUPPLIERS
from tradeshelf.sources.tables import Tables
from tradeshelf.warehouse.load import Batches, Load, load_batches
from tradeshelf.warehouse.store import Warehouse, open_warehouse


def batch(spark, day, *rows):
    return Batches.single(
        prepare(make_df(spark, RAW_LISTINGS, rows)), f"run{day}", datetime(2026, 8, day)
    )


@pytest.fixture(scope="module")
def template(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("template")
    Warehouse(spark, str(root)).import_tables(
        suppliers=make_df(
            spark,
            SUPPLIERS,
            [{"supplier_id": key("Borealis"), "name": "Borealis", "rating": 4.0}],
        ),
        products=make_df(
            spark,
            PRODUCTS,
            [{"id": "a", "title": "Old", "price": 900.0, "price_bucket": "<1K"}],
        ),
    )
    return root


@pytest.fixture
def warehouse(spark, template, tmp_path):
    return Warehouse(spark, str(shutil.copytree(template, tmp_path / "warehouse")))


def test_load_updates_only_specified_columns_and_is_idempotent(spark, warehouse):
    updated_listing = listing(1, "a", price=2000.0, certification="CE")
    changes = batch(
        spark, 2, updated_listing, listing(2, "b"), listing(3, "c", title=None)
    )
    for _ in range(2):
        load_batches(warehouse, changes)
        products = values(
            warehouse.table("products"),
            "id",
            "title",
            "price",
            "price_bucket",
            "supplier_id",
        )
        assert products == [
            ("a", "Old", 2000.0, "<1K", None),
            ("b", "Gate Valve", None, None, key("Borealis")),
        ]
        suppliers = values(
            warehouse.table("suppliers"),
            "rating",
            "certification",
            "first_seen",
            "last_seen",
        )
        assert suppliers == [(4.0, None, None, date(2026, 8, 2))]
        audit_rows = values(
            warehouse.table("ingestion_runs"),
            "run_id",
            "records_in",
            "records_out",
            "status",
        )
        assert audit_rows == [("run2", 3, 2, "success")]
        assert values(warehouse.quarantined(), "id", "run_id") == [("c", "run2")]


def test_corrected_rerun_clears_only_its_own_quarantined_rows(spark, warehouse):
    load_batches(warehouse, batch(spark, 1, listing(1, "b", title=None)))
    load_batches(warehouse, batch(spark, 2, listing(2, "c", supplier=None)))
    load_batches(warehouse, batch(spark, 2, listing(2, "c")))
    assert values(warehouse.quarantined(), "id", "run_id") == [("b", "run1")]


def test_small_load_does_not_shuffle_or_rewrite_existing_rows(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.import_tables(
        products=spark.range(100_000).selectExpr("string(id) AS id", "'Old' AS title")
    )
    existing_files = set(warehouse.table("products").inputFiles())
    changes = batch(
        spark, 1, *(listing(n, str(n), price=5.0) for n in range(99_950, 100_050))
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            count_shuffle_rows(spark, lambda: load_batches(warehouse, changes)) < 1000
        )
    products_df = warehouse.table("products")
    assert existing_files < set(products_df.inputFiles())
    assert (
        spark.read.parquet(*set(products_df.inputFiles()) - existing_files).count()
        == 100
    )
    counts = values(products_df.groupBy("title", "price").count())
    assert counts == [("Gate Valve", 5.0, 50), ("Old", None, 99_950), ("Old", 5.0, 50)]
    assert values(warehouse.table("ingestion_runs"), "records_in", "records_out") == [
        (100, 100_050)
    ]


def test_merge_does_not_shuffle_bucketed_products(spark, tmp_path):
    root = str(tmp_path / "trader's warehouse")
    existing_rows = [{"id": f"{n:03d}", "title": "Old"} for n in range(20, 60)]
    tables = Tables(spark, write_tables(tmp_path / "in", stored_products=existing_rows))
    for day, num_buckets in enumerate([None, 3, 4, None], 1):
        warehouse = open_warehouse(tables, root, buckets=num_buckets)
        changes = batch(
            spark,
            day,
            *(
                listing(n, f"{n:03d}", price=float(day))
                for n in range(20 * day, 20 * day + 40)
            ),
        )
        load_batches(warehouse, changes)
    products_df = warehouse.table("products")
    assert values(products_df, "id", "price") == [
        (f"{n:03d}", min(n // 20, 4)) for n in range(20, 120)
    ]
    assert values(Warehouse(spark, root).table("products")) == values(products_df)
    assert values(warehouse.sql("SELECT median_price_inr FROM v_category_summary")) == [
        (3.0,)
    ]
    assert sum("-4-buckets-of-id/" in file for file in products_df.inputFiles()) == 4
    assert (
        "Bucketed: true" in get_physical_plan(products_df)
        and get_physical_plan(products_df).count("Exchange") == 1
    )


def test_constraint_violation_is_audited_and_publishes_nothing(spark, warehouse):
    cleaned_df = prepare(
        make_df(spark, RAW_LISTINGS, [listing(1, "b", supplier="New")])
    )
    with pytest.raises(ConstraintError, match="repeated_id"):
        load_batches(
            warehouse,
            Batches.single(cleaned_df.union(cleaned_df), "bad", datetime(2026, 8, 1)),
        )
    assert values(warehouse.table("products"), "id") == [("a",)]
    assert values(warehouse.table("suppliers"), "name") == [("Borealis",)]
    assert values(
        warehouse.table("ingestion_runs"), "run_id", "records_out", "status"
    ) == [("bad", 0, "failed")]


def test_publish_rejects_products_with_unknown_supplier(spark, warehouse):
    load = Load(warehouse, batch(spark, 1, listing(1, "b", supplier="New")))
    load.merge("products")
    load.batches = batch(spark, 1, listing(1, "b", supplier="Other"))
    load.merge("suppliers")
    with pytest.raises(ConstraintError, match="unknown_supplier"):
        load.publish()


def test_import_rejects_null_supplier_name(spark, warehouse):
    with pytest.raises(ConstraintError, match="null_name"):
        warehouse.import_tables(
            suppliers=make_df(spark, SUPPLIERS, [{"supplier_id": "x"}])
        )
    assert values(warehouse.table("suppliers"), "name") == [("Borealis",)]


def test_reopening_preserves_data_and_sql_reads_latest_load(spark, warehouse, tmp_path):
    query = "SELECT sum(total_listings) FROM v_category_summary WHERE total_listings >= :least"
    assert values(warehouse.sql(query, least=1)) == [(1,)]
    reopened = Warehouse(spark, str(tmp_path / "warehouse"))
    load_batches(reopened, batch(spark, 1, listing(1, "b")))
    assert values(warehouse.sql(query, least=1)) == [(2,)]
    assert values(reopened.table("schema_migrations"), "version", "description") == [
        ("v2", "Initial schema")
    ]


def backfill_rows(warehouse, rows, **options):
    spark = warehouse.spark
    return backfill(
        warehouse,
        make_df(spark, RAW_LISTINGS, rows),
        make_df(spark, SCRAPE_RUNS, []),
        None,
        **options,
    )


def test_late_arriving_run_is_applied_before_newer_runs(warehouse):
    newer_rows = [
        listing(1, "a", RUN_IDS[1], price=20.0),
        listing(2, "b", RUN_IDS[1], title="Newer"),
        listing(3, "c", RUN_IDS[1]),
    ]
    older_rows = [
        listing(4, "a", RUN_IDS[0], price=10.0),
        listing(5, "b", RUN_IDS[0], title="Older", price=5.0),
    ]
    for received_rows in (newer_rows, newer_rows + older_rows):
        backfill_rows(warehouse, received_rows)
    products = values(warehouse.table("products"), "id", "title", "price")
    assert products == [
        ("a", "Old", 20.0),
        ("b", "Older", 5.0),
        ("c", "Gate Valve", None),
    ]
    audit_rows = values(
        warehouse.table("ingestion_runs"), "run_id", "records_in", "records_out"
    )
    assert audit_rows == [(RUN_IDS[0], 2, 2), (RUN_IDS[1], 3, 3)]


def test_late_arriving_row_can_retract_rows_loaded_by_its_run(warehouse):
    loaded_rows = [
        listing(5, "b", RUN_IDS[0], supplier="Gone", price=7.0),
        listing(6, "c", RUN_IDS[1]),
    ]
    backfill_rows(warehouse, loaded_rows)
    assert backfill_rows(
        warehouse, [*loaded_rows, listing(1, "b", RUN_IDS[0], title=None)]
    )
    assert values(warehouse.table("products"), "id") == [("a",), ("c",)]
    assert values(warehouse.table("suppliers"), "name") == [("Borealis",)]
    assert values(warehouse.quarantined(), "seq") == [(1,)]
    assert values(warehouse.table("ingestion_runs"), "run_id", "records_out") == [
        (RUN_IDS[0], 1),
        (RUN_IDS[1], 2),
    ]


def test_tables_can_be_backfilled_one_at_a_time(warehouse):
    rows = [
        listing(1, "b", RUN_IDS[0], supplier="New"),
        listing(2, "c", RUN_IDS[0], title=None),
    ]
    assert backfill_rows(warehouse, rows, tables=["suppliers"])
    assert backfill_rows(warehouse, rows, tables=["products"])
    assert not backfill_rows(warehouse, rows)
    assert values(warehouse.table("products"), "id") == [("a",), ("b",)]
    assert values(warehouse.table("suppliers"), "name") == [("Borealis",), ("New",)]
    assert values(warehouse.quarantined(), "id") == [("c",)]


@pytest.mark.parametrize("arrival", ["by seq", "whole runs first"])
def test_incremental_backfills_match_full_backfill(spark, tmp_path, arrival):
    inputs = awkward_tables()
    rows = sorted(inputs["raw_listings"], key=lambda row: row["seq"])
    chunks = [
        rows[start : start + len(rows) // 3 + 1]
        for start in range(0, len(rows), len(rows) // 3 + 1)
    ]
    if arrival == "whole runs first":
        # Successive loads compact the runs into one directory, which late-arriving rows then force to be split.
        late_rows = random.Random(3).sample(
            [row for row in rows if row["run_id"] == RUN_IDS[2]], 20
        )
        chunks = [
            *(
                [
                    row
                    for row in rows
                    if row["run_id"] == run_id and row not in late_rows
                ]
                for run_id in RUN_IDS[::-1]
            ),
            late_rows,
        ]
    specs = {
        "suppliers": "load_runs_suppliers",
        "products": "load_runs_products",
        "ingestion_runs": "load_audit",
    }
    for index, received_rows in enumerate(accumulate(chunks)):
        tables = Tables(
            spark,
            write_tables(
                tmp_path / f"in{index}", **inputs | {"raw_listings": received_rows}
            ),
        )
        warehouse = open_warehouse(tables, str(tmp_path / "warehouse"))
        assert backfill(
            warehouse,
            tables.read("raw_listings"),
            tables.read("scrape_runs"),
            Lookups.from_logs(tables),
        )
        for name, spec in specs.items():
            assert_same_rows(
                records(warehouse.table(name)), run_reference_sql(spec, tables.folder)
            )


def test_sql_in_new_session_reads_only_successfully_loaded_data(spark, warehouse):
    def run_query(query):
        return values(spark.newSession().sql(query))

    Warehouse(spark, warehouse.store.root, namespace="shop")
    assert run_query(
        "SELECT total_listings, median_price_inr FROM shop.v_category_summary"
    ) == [(1, 900.0)]
    reopened = Warehouse(spark, warehouse.store.root)
    load_batches(reopened, batch(spark, 1, listing(1, "b", price=100.0)))
    cleaned_df = prepare(make_df(spark, RAW_LISTINGS, [listing(2, "c")]))
    with pytest.raises(ConstraintError):
        load_batches(
            reopened,
            Batches.single(
                cleaned_df.union(cleaned_df), "it's {bad}", datetime(2026, 8, 2)
            ),
        )
    assert run_query("SELECT id, price FROM shop.products") == [
        ("a", 900.0),
        ("b", 100.0),
    ]
    assert run_query("SELECT name, listing_count FROM shop.v_top_suppliers") == [
        ("Borealis", 1)
    ]
    assert run_query("SELECT sum(total_listings) FROM shop.v_region_summary") == [(2,)]
    assert run_query("SELECT run_id, status FROM shop.ingestion_runs") == [
        ("it's {bad}", "failed"),
        ("run1", "success"),
    ]
    assert run_query("SELECT version FROM shop.schema_migrations") == [("v2",)]


@pytest.mark.parametrize(
    "merged_before_stop", [[], ["suppliers"], ["suppliers", "products"]]
)
def test_interrupted_load_is_invisible_and_completes_on_restart(
    spark, tmp_path, merged_before_stop
):
    tables = Tables(spark, write_tables(tmp_path / "in", **awkward_tables()))
    raw_df = tables.read("raw_listings")
    run_log_df = tables.read("scrape_runs")
    lookups = Lookups.from_logs(tables)
    root = str(tmp_path / "warehouse")
    interrupted_run_id = RUN_IDS[1 + len(merged_before_stop)]
    initial_warehouse = open_warehouse(tables, root)
    backfill(
        initial_warehouse,
        raw_df.filter(col("run_id") < interrupted_run_id),
        run_log_df,
        lookups,
    )
    published_rows = {
        name: records(initial_warehouse.table(name))
        for name in ("suppliers", "products")
    }

    pending_runs = find_pending_runs(
        initial_warehouse, raw_df.filter(col("run_id") == interrupted_run_id)
    )
    interrupted_load = Load(
        initial_warehouse, prepare_runs(raw_df, pending_runs, run_log_df, lookups)
    )
    for table in merged_before_stop:
        interrupted_load.merge(table)

    restarted = Warehouse(spark, root)
    for name, rows in published_rows.items():
        assert_same_rows(records(restarted.table(name)), rows)
    unfinished_runs_df = restarted.table("ingestion_runs").filter("status <> 'success'")
    assert values(
        unfinished_runs_df, "run_id", "status", "records_out", "finished_at"
    ) == [(interrupted_run_id, "running", 0, None)]
    assert (
        list(find_pending_runs(restarted, raw_df))
        == RUN_IDS[RUN_IDS.index(interrupted_run_id) :]
    )

    assert backfill(restarted, raw_df, run_log_df, lookups)
    assert not backfill(restarted, raw_df, run_log_df, lookups)
    successful_runs_df = restarted.table("ingestion_runs").filter("status = 'success'")
    assert values(successful_runs_df, "run_id") == [(run_id,) for run_id in RUN_IDS]
    specs = {
        "suppliers": "load_runs_suppliers",
        "products": "load_runs_products",
        "ingestion_runs": "load_audit",
    }
    for name, spec in specs.items():
        assert_same_rows(
            records(restarted.table(name)), run_reference_sql(spec, tables.folder)
        )
