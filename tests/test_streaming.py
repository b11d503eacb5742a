"""Streams end with the batch result, however the rows are split, ordered, stopped and replayed."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import awkward_tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    get_physical_plan,
    records,
    run_reference_sql,
    values,
    write_tables,
)
from tradeshelf.sources.table_store import Draft, count_folders_to_skip_compaction
from tradeshelf.sources.tables import INPUT_SCHEMAS, Tables
from tradeshelf.streaming import queries
from tradeshelf.streaming.jobs import PageCollect
from tradeshelf.streaming.loads import LandedFileLoad, ProductUpsert
from tradeshelf.warehouse.store import open_warehouse


@pytest.fixture(scope="module")
def whole_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("whole"), **awkward_tables())


def write_input_file(folder, table, number, rows):
    path = folder / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(INPUT_SCHEMAS[table], rows), path / f"{number}.parquet"
    )


@pytest.mark.parametrize(
    ("job", "source"),
    [
        (queries.stream_listing_ingest, "raw_listings"),
        (queries.stream_product_upsert, "raw_listings"),
        (queries.stream_hourly_quality, "raw_listings"),
        (queries.stream_page_collect, "fetched_pages"),
        (queries.stream_landed_load, "landed_files"),
    ],
)
def test_reversed_arrival_with_stops_and_crashes(
    spark, tmp_path, monkeypatch, whole_tables, job, source
):
    tables = awkward_tables()
    arriving = tmp_path / "in"
    for name in ("stored_products", "seen_pages", "scrape_runs", "keyword_responses"):
        write_input_file(arriving, name, 0, tables[name])
    latest_first = sorted(
        tables[source], key=lambda row: -row[INPUT_SCHEMAS[source].names[0]]
    )
    third = len(latest_first) // 3 + 1
    commit = Draft.commit

    def catch_up():
        return job(spark, str(arriving), str(tmp_path / "out"))

    def crash(after_publishing):
        def stop(draft):
            has_rows = draft.changed.keys() - {"unreadable"}
            if after_publishing or not has_rows:
                commit(draft)
            if has_rows:
                raise OSError("crash made up for the test")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Draft, "commit", stop)
            catch_up()

    write_input_file(arriving, source, 0, latest_first[:third])
    catch_up()
    write_input_file(arriving, source, 1, latest_first[third : 2 * third])
    crash(after_publishing=False)
    crash(after_publishing=True)
    write_input_file(arriving, source, 2, latest_first[2 * third :])
    assert_same_rows(records(catch_up()), run_reference_sql(job.__name__, whole_tables))


def test_many_increments_keep_the_whole_product_table_in_few_folders(
    spark, tmp_path, whole_tables
):
    rows = awkward_tables()["raw_listings"]
    for number in range(8):
        write_input_file(tmp_path, "raw_listings", number, rows[number::8])
    warehouse = open_warehouse(Tables(spark, whole_tables), str(tmp_path / "warehouse"))
    job = ProductUpsert(warehouse, str(tmp_path / "out"))
    job.catch_up(
        Tables(spark, str(tmp_path)).stream("raw_listings", files_per_increment=1)
    )

    expected = run_reference_sql("stream_product_upsert", whole_tables)
    assert_same_rows(
        records(warehouse.table("products").select(*expected[0])), expected
    )
    assert len(warehouse.store.draft().folders("products_changes")) <= 4
    unloadable = sorted(
        (row["seq"],) for row in rows if row["title"] is None or row["supplier"] is None
    )
    assert values(warehouse.quarantined(), "seq") == unloadable
    audit = values(warehouse.table("ingestion_runs"), "records_out", "status")
    assert len(audit) == 8 and audit[-1] == (len(expected), "success")


def test_files_that_are_delivered_twice_change_nothing(spark, tmp_path, whole_tables):
    inputs, results = Tables(spark, whole_tables), []
    job = LandedFileLoad(
        open_warehouse(inputs, str(tmp_path / "warehouse")),
        inputs,
        str(tmp_path / "out"),
    )
    for number in range(2):
        write_input_file(
            tmp_path, "landed_files", number, awkward_tables()["landed_files"]
        )
        job.catch_up(Tables(spark, str(tmp_path)).stream("landed_files"))
        tables = (
            *map(job.warehouse.table, ("products", "suppliers")),
            job.warehouse.quarantined(),
            job.unreadable(),
        )
        results.append(list(map(records, tables)))
    for once, twice in zip(*results):
        assert once
        assert_same_rows(twice, once)


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_seen_pages_are_dropped_before_they_are_parsed(
    spark, tmp_path, monkeypatch, whole_tables, broadcast_bytes
):
    monkeypatch.setattr(
        "tradeshelf.operators.joins.BROADCAST_FILE_BYTES", broadcast_bytes
    )
    tables = Tables(spark, whole_tables)
    pages = PageCollect(tables.read("seen_pages"), str(tmp_path)).changes(
        tables.read("fetched_pages"), 0
    )["pages"]
    after_parsing, before_parsing = get_physical_plan(pages).split("MapInArrow")
    assert "LeftAnti" in before_parsing and "LeftAnti" not in after_parsing
    listings = queries.stream_page_collect(spark, whole_tables)
    assert_same_rows(
        records(listings), run_reference_sql("stream_page_collect", whole_tables)
    )


def test_folders_and_rewrites_grow_logarithmically():
    draw, sizes, written = random.Random(1), [], 0
    for _ in range(10_000):
        settled = count_folders_to_skip_compaction(sizes)
        sizes[settled:] = [sum(sizes[settled:]) + draw.randrange(1, 100)]
        written += sizes[-1]
        assert len(sizes) <= 16
    assert written <= 16 * sum(sizes)
