"""End-to-end pipeline tests covering run modes, options, reruns, failures and the CLI."""

import json
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from tests.awkward import awkward_tables
from tests.support import (
    JOBS,
    ROUNDING_TOLERANCES,
    assert_same_rows,
    records,
    run_reference_sql,
    values,
    write_tables,
)
from tests.synthetic import generate_listings
from tradeshelf.cli import main
from tradeshelf.plans import queries
from tradeshelf.plans.manifest import Step
from tradeshelf.plans.run import OutputPaths, RunOptions, run
from tradeshelf.sources.csv_files import read_csv
from tradeshelf.sources.lake import read_lake
from tradeshelf.sources.tables import Tables
from tradeshelf.warehouse.store import Warehouse


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return Tables(
        spark, write_tables(tmp_path_factory.mktemp("in"), **awkward_tables())
    )


@pytest.fixture
def outputs(tmp_path):
    return OutputPaths(str(tmp_path / "out"))


def manifest(outputs, run_id):
    return json.loads(Path(outputs.manifest(run_id)).read_text("utf-8"))


def get_step_statuses(outputs, run_id):
    return {
        name: step["status"]
        for name, step in manifest(outputs, run_id)["steps"].items()
    }


def sections(spark, outputs):
    return {
        section for (section,) in values(spark.read.parquet(outputs.report), "section")
    }


def test_scrape_mode_runs_only_collect_and_land_steps(tables, outputs):
    assert (
        run(
            tables, outputs, RunOptions("scrape", loaded_at=datetime(2026, 8, 1, 9, 5))
        ).cleaned
        is None
    )
    assert get_step_statuses(outputs, "20260801_090500") == {
        "collect": "success",
        "land": "success",
    }
    assert sorted(path.name for path in Path(outputs.root).iterdir()) == [
        "landing",
        "manifests",
    ]


def test_etl_run_is_idempotent(spark, tables, outputs):
    queries.etl_run(spark, tables.folder, outputs.root)
    assert_same_rows(
        records(queries.etl_run(spark, tables.folder, outputs.root)),
        run_reference_sql("etl_run", tables.folder),
    )


def test_run_without_enrichment_skips_lookups_and_overwrites_report(
    spark, tables, outputs, tmp_path
):
    run(tables, outputs, RunOptions("full", run_id="first"))
    assert len(sections(spark, outputs)) == 10
    for chart_dir in Path(outputs.charts).iterdir():
        job_name = chart_dir.name.partition("_")[2]
        expected = [
            row
            for row in run_reference_sql(job_name, tables.folder)
            if "token" not in row or row["place"] <= 20
        ]
        assert_same_rows(
            records(spark.read.parquet(str(chart_dir))),
            expected,
            ROUNDING_TOLERANCES.get(job_name),
        )
    full_run_report = records(spark.read.parquet(outputs.report))
    run(tables, outputs, RunOptions("report", run_id="again"))
    assert_same_rows(records(spark.read.parquet(outputs.report)), full_run_report)

    missing_tables = Tables(spark, str(tmp_path / "nothing here"))
    run(
        missing_tables,
        outputs,
        RunOptions("eda", enrich=False, run_id="second"),
        feed=tables.read("raw_listings"),
    )
    assert (
        len(sections(spark, outputs) - {"usd_by_category", "keyword_sample"})
        == len(sections(spark, outputs))
        == 8
    )
    assert len(list(Path(outputs.charts).iterdir())) == 13
    assert "price_usd" not in read_csv(spark, outputs.csv).columns
    assert set(values(read_lake(spark, outputs.lake), "run_id")) == {
        ("first",),
        ("second",),
    }
    assert (
        manifest(outputs, "second")["steps"]["measure"]["output"]["api_enriched"]
        is False
    )


@pytest.mark.parametrize("next_id", ["", "a-new-id"])
def test_failed_live_run_skips_downstream_steps_and_retry_loses_no_pages(
    spark, tables, outputs, monkeypatch, next_id
):
    def raise_disk_full(*_):
        raise OSError("no space left")

    options = RunOptions("full", live=True, loaded_at=datetime(2026, 8, 1))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("tradeshelf.warehouse.load.Merge.merge", raise_disk_full)
        run(tables, outputs, options)
    failed_manifest = manifest(outputs, options.run_id)
    assert (failed_manifest["status"], failed_manifest["steps"]["load"]["error"]) == (
        "failed",
        "OSError: no space left",
    )
    assert get_step_statuses(outputs, options.run_id) == {
        **dict.fromkeys(["collect", "land", "prepare", "measure"], "success"),
        "load": "failed",
        "profile": "skipped",
    }
    assert not Path(outputs.report).exists()
    warehouse = Warehouse(spark, outputs.warehouse)
    assert values(warehouse.table("ingestion_runs"), "status") == [("failed",)]

    options = replace(options, run_id=next_id)
    run(tables, outputs, options)
    assert manifest(outputs, options.run_id)["status"] == "success"
    assert (
        run(
            tables, outputs, RunOptions("etl", live=True, run_id="nothing-new")
        ).cleaned_rows
        == 0
    )
    assert_same_rows(
        records(warehouse.table("products")),
        run_reference_sql("live_etl_run", tables.folder),
    )


def test_restart_from_landed_files_needs_no_feed_and_does_not_modify_them(
    spark, tables, outputs, tmp_path
):
    run(tables, outputs, RunOptions("scrape", run_id="collected"))
    landed_mtimes = {
        path: path.stat().st_mtime_ns for path in Path(outputs.landing).rglob("*")
    }
    empty_feed_tables = Tables(
        spark, write_tables(tmp_path / "in", **awkward_tables() | {"raw_listings": []})
    )
    run(
        empty_feed_tables,
        outputs,
        RunOptions("etl", from_landed=True, loaded_at=datetime(2026, 8, 1)),
    )
    products = Warehouse(spark, outputs.warehouse).table("products")
    assert_same_rows(
        records(products), run_reference_sql("etl_from_landed", tables.folder)
    )
    assert {
        path: path.stat().st_mtime_ns for path in Path(outputs.landing).rglob("*")
    } == landed_mtimes


def test_failed_custom_step_skips_only_downstream_steps(tables, outputs):
    steps = [
        Step("validate", lambda state: 1 / 0, needs=["prepare"], before=["load"]),
        Step("count", lambda state: state.cleaned.count(), needs=["prepare"]),
        Step("notify", lambda state: "sent", needs=["count"]),
    ]
    with pytest.raises(ZeroDivisionError):
        run(tables, outputs, RunOptions("full", run_id="own", steps=steps))
    assert get_step_statuses(outputs, "own") == {
        **dict.fromkeys(["collect", "land", "prepare", "count", "notify"], "success"),
        **dict.fromkeys(["load", "measure", "profile"], "skipped"),
        "validate": "failed",
    }
    assert (
        manifest(outputs, "own")["steps"]["validate"]["error"]
        == "ZeroDivisionError: division by zero"
    )
    with pytest.raises(ValueError, match="may depend only on"):
        run(tables, outputs, RunOptions("scrape", steps=steps))


@pytest.mark.parametrize("options", [{"mode": "unknown"}, {"run_id": "../elsewhere"}])
def test_invalid_options_are_rejected(options):
    with pytest.raises(ValueError):
        RunOptions(**options)


def test_cli_loads_files_and_synthetic_listings_and_runs_sql(
    tables, outputs, tmp_path, capsys
):
    (tmp_path / "batch.json").write_text(
        '[{"id": "f", "title": "Pump", "supplier": "S", "years_in_business": "3.7"}]'
    )
    path_args = ["--data", tables.folder, "--output", outputs.root]
    assert (
        main(
            [
                "run",
                *path_args,
                "--mode",
                "etl",
                "--run-id",
                "files",
                "--files",
                str(tmp_path / "batch.json"),
            ]
        )
        == 0
    )
    feed = generate_listings(
        tables.read("crawl_targets"), datetime(2026, 8, 1), per_search=4
    )
    feed.write.parquet(f"{tmp_path}/feed/raw_listings.parquet")
    path_args = ["--data", f"{tmp_path}/feed", "--output", outputs.root]
    assert (
        main(["run", *path_args, "--mode", "etl", "--run-id", "made-up", "--no-enrich"])
        == 0
    )
    lake_rows = values(
        read_lake(tables.spark, outputs.lake),
        "run_id",
        "years_in_business",
        "quality_score",
    )
    assert ("files", 4, 66.7) in lake_rows
    query = "SELECT (SELECT years_in_business FROM suppliers WHERE name = 'S') || '/' || count(*) AS n FROM products"
    assert main(["sql", "--output", outputs.root, query]) == 0
    stored_count = len(awkward_tables()["stored_products"])
    imported_count = 1
    synthetic_count = 3 * 4
    assert (
        f"|4/{stored_count + imported_count + synthetic_count}|"
        in capsys.readouterr().out
    )
    assert main(["summary", "--output", outputs.root]) == 0
    assert "Textile & Fabric" in capsys.readouterr().out
    assert (
        main(
            ["backfill", "--data", str(tmp_path / "missing"), "--output", outputs.root]
        )
        == 1
    )


def test_cli_rejects_synthetic_flag(tables, outputs, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "run",
                "--data",
                tables.folder,
                "--output",
                outputs.root,
                "--mode",
                "scrape",
                "--synthetic",
                "4",
            ]
        )
    assert "unrecognized arguments: --synthetic" in capsys.readouterr().err


def test_cli_lists_and_runs_built_in_jobs(spark, tables, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    assert main(["job", "top_cities", "--data", tables.folder]) == 0
    assert "Pune" in capsys.readouterr().out

    assert (
        main(["job", "top_cities", "--data", tables.folder, "--output", str(tmp_path)])
        == 1
    )
    assert (
        main(
            [
                "job",
                "upsert_suppliers",
                "--data",
                tables.folder,
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    suppliers = Warehouse(spark, str(tmp_path / "warehouse")).table("suppliers")
    assert_same_rows(
        records(suppliers), run_reference_sql("upsert_suppliers", tables.folder)
    )

    save_path = str(tmp_path / "records")
    assert (
        main(
            [
                "job",
                "read_landed_files",
                "--data",
                tables.folder,
                "--output",
                str(tmp_path),
                "--save",
                save_path,
            ]
        )
        == 0
    )
    assert_same_rows(
        records(spark.read.parquet(save_path)),
        run_reference_sql("read_landed_files", tables.folder),
    )
    assert spark.read.parquet(str(tmp_path / "quarantined_files")).count() == 9
