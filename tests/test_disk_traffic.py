"""Test that runs limit disk writes and shuffle volume, and that these I/O optimizations do not change results."""

import gzip
import json
from datetime import datetime
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, col, explode, spark_partition_id

from tests.awkward import RUN_IDS, awkward_tables, listing
from tests.support import (
    JOBS,
    make_arrow_table,
    assert_same_rows,
    make_df,
    records,
    run_reference_sql,
    session_settings,
    count_shuffle_bytes,
    count_shuffle_rows,
    values,
    write_tables,
)
from tradeshelf.operators import dedup
from tradeshelf.plans.prepare import prepare
from tradeshelf.plans.run import OutputPaths, RunOptions, run
from tradeshelf.schemas import PRODUCTS, RAW_LISTINGS
from tradeshelf.sources import lake, landing
from tradeshelf.sources.tables import Tables
from tradeshelf.warehouse.checks import find_orphan_products
from tradeshelf.warehouse.load import Batches, load_batches
from tradeshelf.warehouse.store import Warehouse


@pytest.fixture
def nothing_is_small(monkeypatch):
    monkeypatch.setattr("tradeshelf.operators.joins.BROADCAST_FILE_BYTES", 0)


@pytest.fixture
def long_feed(tmp_path):
    return write_tables(
        tmp_path / "in", raw_listings=[listing(seq, str(seq)) for seq in range(5000)]
    )


@pytest.fixture
def bulky_feed(tmp_path):
    """Write the edge-case tables plus a large category with 1 MB of random URLs that compress poorly."""
    tables = awkward_tables()
    large_rows = [
        listing(10**6 + n, f"bulky {n % 1200}", url=Random(n).randbytes(400).hex())
        for n in range(1300)
    ]
    return write_tables(
        tmp_path / "in",
        **tables | {"raw_listings": [*tables["raw_listings"], *large_rows]},
    )


def test_batch_lands_as_gzipped_json_and_is_read_with_uncompressed_batches(
    spark, tmp_path
):
    feed_df = make_df(
        spark, RAW_LISTINGS, [listing(seq, str(seq), title="पंप") for seq in range(500)]
    ).coalesce(1)
    landing.land_batch(feed_df, str(tmp_path), "new")
    [file] = tmp_path.glob("batch=new/part-*")
    text = gzip.decompress(file.read_bytes()).decode()
    assert [json.loads(line)["title"] for line in text.splitlines()] == ["पंप"] * 500
    assert file.stat().st_size < len(text) / 5
    landing.land_batches(
        make_df(spark, RAW_LISTINGS, [listing(500, "a", RUN_IDS[0])]),
        str(tmp_path),
        col("run_id"),
    )
    assert values(landing.read_all_batches(spark, str(tmp_path)), "seq") == [
        (seq,) for seq in range(501)
    ]


def test_full_table_read_shuffles_only_rows_with_duplicate_keys(
    spark, tmp_path, monkeypatch, nothing_is_small
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.import_tables(
        products=make_df(
            spark, PRODUCTS, [{"id": str(n), "title": "Old"} for n in range(300)]
        )
    )
    for day, ids in ((2, range(280, 600)), (1, range(290, 600)), (2, range(580, 900))):
        rows = [
            listing(
                n,
                str(n),
                title=f"Day {day}",
                price=None if n % 3 == day else 10.0 * day,
            )
            for n in ids
        ]
        cleaned_df = prepare(make_df(spark, RAW_LISTINGS, rows))
        load_batches(
            warehouse,
            Batches.single(cleaned_df, f"run{day}", datetime(2026, 8, day)),
            ["products"],
        )
    expected = records(warehouse.table("products"))
    full_table_df = warehouse.whole_table("products")
    assert count_shuffle_rows(spark, full_table_df.collect) < 300 < len(expected)
    assert_same_rows(records(full_table_df), expected)
    monkeypatch.setattr("tradeshelf.operators.bloom.WORDS", 1)
    assert_same_rows(records(warehouse.whole_table("products")), expected)


def test_lake_write_shuffles_only_small_categories_of_stored_batch(spark, tmp_path):
    category_expr = "CASE WHEN id % 100 = 0 THEN 'rare' WHEN id % 2 = 0 THEN 'common' END AS category"
    df = spark.range(0, 20_000, numPartitions=4).selectExpr(
        "string(id) AS id", category_expr, "'one' AS run_id"
    )
    df.write.parquet(str(tmp_path / "batch"))
    batch_df = spark.read.parquet(str(tmp_path / "batch"))
    lake_dir = str(tmp_path / "lake")
    assert (
        count_shuffle_rows(
            spark, lambda: lake.write_lake(batch_df, lake_dir, stored=True)
        )
        < 250
    )
    assert values(lake.read_lake(spark, lake_dir, batch_df.schema)) == values(batch_df)
    assert len(list(tmp_path.glob("lake/category=rare/*/*.parquet"))) == 1


def test_rows_with_unique_keys_stay_in_their_partition(spark, monkeypatch):
    key_expr = "CASE WHEN id % 1000 = 7 THEN NULL WHEN id % 50 = 0 THEN id % 2000 ELSE id END AS key"
    df = spark.range(0, 4000, numPartitions=4).selectExpr("id AS seq", key_expr)
    expected = values(dedup.keep_first(df, ["key"], ["seq"]))
    deduplicate = dedup.keep_first_of_few_repeats
    assert values(deduplicate(df, ["key"], ["seq"])) == expected
    partition_assignments = values(
        deduplicate(df, ["key"], ["seq"]).select("seq", spark_partition_id())
    )
    assert (
        sum(seq // 1000 != partition for seq, partition in partition_assignments) < 50
    )
    monkeypatch.setattr("tradeshelf.operators.bloom.WORDS", 1)
    assert values(deduplicate(df, ["key"], ["seq"])) == expected


@pytest.mark.parametrize("name", ["late_rows_backfill", "etl_from_landed"])
def test_large_table_code_paths_match_reference_sql(
    spark, tmp_path, nothing_is_small, name
):
    data_dir = write_tables(tmp_path, **awkward_tables())
    assert_same_rows(
        records(JOBS[name](spark, data_dir)), run_reference_sql(name, data_dir)
    )


def test_parquet_sinks_use_zstd_compression(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", raw_listings=[listing(1, "a")])
    JOBS["etl_run"](spark, data_dir, str(tmp_path / "out"))
    for sink in ("clean", "lake", "warehouse/products_changes"):
        footers = [
            pq.read_metadata(file)
            for file in (tmp_path / "out" / sink).rglob("*.parquet")
        ]
        assert {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        } == {"ZSTD"}


def test_full_run_landing_files_are_smaller_than_csv_output(spark, tmp_path, long_feed):
    output_dir = tmp_path / "out"
    assert values(
        JOBS["full_run"](spark, long_feed, str(output_dir)),
        "n_records",
        "products_total",
    ) == [(5000, 5000)]
    landing_sizes, csv_sizes = (
        [file.stat().st_size for file in (output_dir / sink).rglob("part-*")]
        for sink in ("landing", "clean_csv")
    )
    assert 0 < sum(landing_sizes) < sum(csv_sizes)


def test_unenriched_run_does_not_shuffle_batch_for_sinks(spark, long_feed):
    # Allow one shuffle for deduplication, plus key-only shuffles for two checks and the new product count.
    assert (
        count_shuffle_rows(spark, lambda: JOBS["etl_run_unenriched"](spark, long_feed))
        < 4.1 * 5000
    )


def test_full_run_does_not_shuffle_full_records(spark, bulky_feed, nothing_is_small):
    actual = []
    assert (
        count_shuffle_bytes(
            spark, lambda: actual.extend(records(JOBS["full_run"](spark, bulky_feed)))
        )
        < 400_000
    )
    assert_same_rows(actual, run_reference_sql("full_run", bulky_feed))


def test_in_place_deduplication_handles_ties_and_nulls_across_files_and_splits(
    spark, tmp_path, monkeypatch
):
    for name, count in (("a b", 9000), ("copy", 9000), ("short", 70), ("empty", 0)):
        randrange = Random(count).randrange
        rows = [
            {
                "id": str(randrange(7000)) if n % 99 else None,
                "seq": randrange(50) or None,
            }
            for n in range(count)
        ]
        pq.write_table(
            make_arrow_table(RAW_LISTINGS, rows),
            tmp_path / f"{name}.parquet",
            row_group_size=1000,
        )
    stored_df = spark.read.parquet(str(tmp_path))
    expected_df = dedup.keep_first(stored_df, ["id"], ["seq"])
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        deduplicated_df = dedup.keep_first_in_place(stored_df, ["id"], ["seq"])
        assert (deduplicated_df.schema, values(deduplicated_df)) == (
            expected_df.schema,
            values(expected_df),
        )
    monkeypatch.setattr(dedup, "MAX_MARKED_ROWS", 100)
    assert values(dedup.keep_first_in_place(stored_df, ["id"], ["seq"])) == values(
        expected_df
    )


def test_custom_feed_supports_multiple_records_per_source_row(
    spark, tmp_path, nothing_is_small
):
    tables = Tables(
        spark,
        write_tables(tmp_path / "in", raw_listings=[listing(1, "a"), listing(2, "b")]),
    )
    feed_df = tables.read("raw_listings").withColumn(
        "seq", explode(array(col("seq") + 10, "seq"))
    )
    state = run(
        tables,
        OutputPaths(str(tmp_path / "out")),
        RunOptions("etl", enrich=False),
        feed_df,
    )
    assert values(state.cleaned, "seq", "id") == [(1, "a"), (2, "b")]


def test_unenriched_run_does_not_shuffle_full_records(
    spark, bulky_feed, nothing_is_small
):
    actual = []
    assert (
        count_shuffle_bytes(
            spark,
            lambda: actual.extend(
                records(JOBS["etl_run_unenriched"](spark, bulky_feed))
            ),
        )
        < 400_000
    )
    assert_same_rows(actual, run_reference_sql("etl_run_unenriched", bulky_feed))


def test_orphan_product_check_shuffles_only_distinct_foreign_keys(spark):
    supplier_id_expr = "CASE WHEN id < 2 THEN 'gone' WHEN id > 2 THEN string(id % 10) END AS supplier_id"
    products_df = spark.range(0, 5000, numPartitions=4).selectExpr(
        "string(id) AS id", supplier_id_expr
    )
    suppliers_df = spark.range(22).selectExpr(
        "string(nullif(id % 11, 10)) AS supplier_id"
    )
    orphans = []
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            count_shuffle_rows(
                spark,
                lambda: orphans.extend(
                    values(find_orphan_products(products_df, suppliers_df))
                ),
            )
            < 100
        )
    assert orphans == [
        ("unknown_supplier", "0", "gone"),
        ("unknown_supplier", "1", "gone"),
    ]
