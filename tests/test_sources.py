"""Round-trip tests for every sink, and tests for table commits."""

import csv
import json
import shutil
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from tests import synthetic
from tests.awkward import INF, NAN, RUN_IDS, listing
from tests.support import (
    JOBS,
    make_df,
    get_physical_plan,
    records,
    values,
    write_tables,
)
from tradeshelf import storage
from tradeshelf.schemas import CRAWL_TARGETS, INT, RAW_LISTINGS, TEXT, columns
from tradeshelf.sources import array_files, csv_files, lake, landing
from tradeshelf.sources.table_store import TableStore

EDGE_CASE_STRINGS = [
    "a,b",
    'say "hi"',
    "back\\",
    '\\"',
    "a\r\nb",
    "a\rb",
    "\n",
    " padded ",
    "#x",
    "007",
    "1e5",
    "₹ पंप 🔥",
    "null",
]
LAKE_SCHEMA = columns(id=TEXT, category=TEXT, run_id=TEXT)
NUMBERS_SCHEMAS = {"numbers": columns(n=INT)}


def test_landing_overwrites_only_the_rerun_batch(spark, tmp_path):
    initial_rows = [
        listing(1, "a", RUN_IDS[0], title="पंप", price=NAN),
        listing(2, "b", RUN_IDS[1]),
        listing(3, "c", RUN_IDS[1]),
    ]
    rerun_rows = [listing(4, "d", RUN_IDS[1], title="", price=INF)]
    for rows in (initial_rows, rerun_rows):
        landing.land_batches(
            make_df(spark, RAW_LISTINGS, rows), str(tmp_path), col("run_id")
        )
    landed_df = landing.read_landed(spark, RAW_LISTINGS, str(tmp_path))
    assert values(landed_df, "seq", "title", "price") == [
        (1, "पंप", None),
        (4, "", None),
    ]
    json_lines = "".join(
        path.read_text("utf-8") for path in tmp_path.glob(f"batch={RUN_IDS[0]}/*.json")
    )
    assert "पंप" in json_lines and json.loads(json_lines)["price"] is None


def test_reads_json_array_files_and_quarantines_malformed_files(spark, tmp_path):
    (tmp_path / "good.json").write_text(
        json.dumps([{"id": "é", "rating": None}, {"price": " 4.5 "}], indent=2)
    )
    # Simulate a truncated file.
    (tmp_path / "cut.json").write_text('[{"id": "a"}, {"id"')
    quarantine_dir = str(tmp_path / "quarantine")
    files_df = array_files.list_array_files(spark, str(tmp_path))
    parsed_df = array_files.read_array_files(
        files_df, quarantine_dir, ["rating", "supplier"]
    )
    assert values(parsed_df, "record_no", "id", "price") == [
        (1, "é", None),
        (2, None, 4.5),
    ]
    assert values(parsed_df, "file_keys") == [(["rating"],)] * 2
    assert values(spark.read.parquet(quarantine_dir), "file_name", "payload") == [
        ("cut.json", '[{"id": "a"}, {"id"')
    ]


def test_csv_round_trips_with_spark_and_stdlib_readers(spark, tmp_path):
    schema = columns(moq=INT, title=TEXT)
    csv_files.write_csv(make_df(spark, schema, [(99, "replaced")]), str(tmp_path))
    csv_files.write_csv(
        make_df(spark, schema, enumerate([*EDGE_CASE_STRINGS, "", None])), str(tmp_path)
    )
    assert values(csv_files.read_csv(spark, str(tmp_path))) == list(
        enumerate([*EDGE_CASE_STRINGS, None, None])
    )
    stdlib_rows = []
    for path in tmp_path.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            stdlib_rows += [
                (int(row["moq"]), row["title"]) for row in csv.DictReader(file)
            ]
    assert sorted(stdlib_rows) == list(enumerate([*EDGE_CASE_STRINGS, "", ""]))


def test_csv_null_marker_distinguishes_null_from_empty_string(spark, tmp_path):
    df = make_df(spark, columns(moq=INT, title=TEXT), [(1, ""), (2, None), (None, "a")])
    csv_files.write_csv(df, str(tmp_path), null_marker="\\N")
    assert values(
        csv_files.read_csv(spark, str(tmp_path), df.schema, null_marker="\\N")
    ) == values(df)


def test_lake_appends_new_runs_overwrites_reruns_and_prunes_partitions(spark, tmp_path):
    lake_dir = str(tmp_path / "lake")
    first_run_rows = [
        ("1", "a/b", "01"),
        ("2", "A/b", "01"),
        ("3", "", "01"),
        ("4", None, "01"),
    ]
    lake.write_lake(make_df(spark, LAKE_SCHEMA, first_run_rows), lake_dir)
    lake.write_lake(make_df(spark, LAKE_SCHEMA, [("5", "a/b", "02")]), lake_dir)
    lake.write_lake(make_df(spark, LAKE_SCHEMA, [("6", "a/b", "02")]), lake_dir)
    assert values(lake.read_category(spark, lake_dir, None, LAKE_SCHEMA)) == [
        ("3", None, "01"),
        ("4", None, "01"),
    ]

    # Corrupt the other category partitions so the read succeeds only if they are pruned.
    for path in (tmp_path / "lake").glob("category=[A_]*/*/*.parquet"):
        path.write_text("not Parquet")
    assert values(lake.read_category(spark, lake_dir, "a/b", LAKE_SCHEMA)) == [
        ("1", "a/b", "01"),
        ("6", "a/b", "02"),
    ]


def test_rerun_removes_its_rows_from_stale_category_partitions(spark, tmp_path):
    lake_dir = str(tmp_path / "lake")
    other_run_row = ("2", "wrong/one", "02")
    lake.write_lake(
        make_df(spark, LAKE_SCHEMA, [("1", "wrong/one", "run 1:a"), other_run_row]),
        lake_dir,
    )
    lake.write_lake(make_df(spark, LAKE_SCHEMA, [("1", "right", "run 1:a")]), lake_dir)
    assert values(spark.read.schema(LAKE_SCHEMA).parquet(lake_dir)) == [
        ("1", "right", "run 1:a"),
        other_run_row,
    ]
    lake.write_lake(make_df(spark, LAKE_SCHEMA, []), lake_dir, run_ids=["run 1:a"])
    assert values(spark.read.schema(LAKE_SCHEMA).parquet(lake_dir)) == [other_run_row]


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    input_df = spark.read.parquet(str(tmp_path / "given"))
    scratch_df = storage.materialize(spark.range(3), "numbers")
    storage.release(input_df, scratch_df.select("id"))
    assert input_df.count() == scratch_df.count() == 3
    storage.release(scratch_df)
    assert not any(storage.exists(spark, file) for file in scratch_df.inputFiles())


def test_json_validation_is_independent_of_session_config(spark, tmp_path):
    # Synthetic payloads. The last one tries to break out of the JSON envelope used for parsing.
    payloads = [
        '[{"word": "old"}]',
        '[{"word": "first", "word": "last"}]',
        '[{"word": "bad"}]],"x":[1',
    ]
    responses = [
        {"response_id": n, "phrase": "pump", "payload": payload}
        for n, payload in enumerate(payloads)
    ]
    files = [
        {
            "file_id": 1,
            "file_name": "crafted.json",
            "payload": '[{"id": "bad"}]],"x":[[{}]',
        }
    ]
    data_dir = write_tables(tmp_path, keyword_responses=responses, landed_files=files)
    session = spark.newSession()
    assert session.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    assert values(JOBS["keywords_from_json"](session, data_dir), "word") == [("last",)]
    assert JOBS["read_landed_files"](session, data_dir).isEmpty()


def test_table_without_category_overwrites_unpartitioned_directory(spark, tmp_path):
    lake_dir = str(tmp_path / "lake")
    lake.write_lake(make_df(spark, LAKE_SCHEMA, [("0", "a", "01")]), lake_dir)
    for row_id in "12":
        lake.write_lake(make_df(spark, columns(id=TEXT), [(row_id,)]), lake_dir)
    assert values(spark.read.parquet(lake.unpartitioned_folder(lake_dir))) == [("2",)]
    assert values(lake.read_lake(spark, lake_dir, LAKE_SCHEMA)) == [("0", "a", "01")]


def test_drafts_are_invisible_until_commit_and_old_snapshots_stay_readable(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path / "store"), NUMBERS_SCHEMAS)
    draft = store.draft()
    draft.append("numbers", make_df(spark, NUMBERS_SCHEMAS["numbers"], [(1,)]))
    assert values(store.read("numbers")) == []
    draft.commit()
    old_snapshot_df = store.read("numbers")
    draft = store.draft()
    draft.replace("numbers", make_df(spark, NUMBERS_SCHEMAS["numbers"], [(2,)]))
    draft.append("numbers", make_df(spark, NUMBERS_SCHEMAS["numbers"], [(3,)]))
    draft.commit()
    assert values(old_snapshot_df) == [(1,)]
    assert values(store.read_folders("numbers", store.unused_folders())) == [(1,)]

    copied_df = TableStore(
        spark,
        str(shutil.copytree(tmp_path / "store", tmp_path / "copy")),
        NUMBERS_SCHEMAS,
    ).read("numbers")
    assert values(copied_df) == [(2,), (3,)]
    assert all("/copy/" in path for path in copied_df.inputFiles())


def test_store_finds_latest_version_and_rejects_stale_draft(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), NUMBERS_SCHEMAS)
    for version in range(1, 20):
        draft, stale_draft = store.draft(), store.draft()
        assert draft.version == version
        draft.assign("numbers", [])
        draft.commit()
    stale_draft.assign("numbers", [])
    with pytest.raises(FileExistsError):
        stale_draft.commit()


def test_scratch_tables_are_written_to_shared_directory(spark):
    materialized_df = storage.materialize(spark.range(3), "test")
    shared_dir = (
        spark.conf.get(storage.SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        shared_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert values(materialized_df) == [
        (0,),
        (1,),
        (2,),
    ] and "Range" not in get_physical_plan(materialized_df)


def test_scratch_folder_requires_shared_directory_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=storage.SHARED_FOLDER_SETTING):
        storage.scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")


def test_synthetic_listings_are_deterministic_and_match_null_rates(spark):
    searches = [("yarn", "textile-fabric")] * 2 + [
        ("hoe", "agriculture-equipment"),
        ("x", "other"),
    ]
    targets_df = make_df(spark, CRAWL_TARGETS, searches)
    as_of = datetime(2026, 8, 1)
    generated_df = synthetic.generate_listings(targets_df, as_of, per_search=10_001)
    rows = records(generated_df)
    assert generated_df.dtypes == make_df(spark, RAW_LISTINGS, []).dtypes
    assert len(rows) == len({row["seq"] for row in rows}) == 20_002
    for name, null_rate in synthetic.NULL_RATES.items():
        assert sum(row[name] is None for row in rows) / len(rows) == pytest.approx(
            null_rate, abs=0.015
        )
    for row in rows:
        min_price, max_price = synthetic.CATEGORY_PROFILES[row["category"]].price_range
        assert row["price"] is None or min_price <= row["price"] <= max_price
        assert (row["price"] is None) == (row["price_raw"] == "Get Latest Price")
        assert "2025-08-01" <= row["listed_date"] <= "2026-08-01"
    assert (
        synthetic.generate_listings(targets_df.repartition(3), as_of, per_search=10_001)
        .exceptAll(generated_df)
        .isEmpty()
    )
    assert (
        synthetic.generate_listings(targets_df, as_of, per_search=5, seed=1)
        .intersect(generated_df)
        .isEmpty()
    )
    assert synthetic.generate_listings(targets_df, as_of, per_search=0).isEmpty()
