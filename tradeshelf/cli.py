"""Command-line interface. Cluster settings come from ``spark-submit`` or ``spark-defaults.conf``."""

import argparse
import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql.functions import lit

from tradeshelf import catalog
from tradeshelf.cleaning.steps import get_optional_scored_fields
from tradeshelf.enrichment.enrich import Lookups
from tradeshelf.plans.backfill import backfill
from tradeshelf.plans.run import MODE_STEPS, OutputPaths, RunOptions, run
from tradeshelf.session import build_session
from tradeshelf.sources.array_files import list_array_files, read_array_files
from tradeshelf.sources.tables import Tables
from tradeshelf.warehouse.store import Warehouse, open_warehouse

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code: 0 on success, 1 on failure."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tradeshelf").setLevel(logging.INFO)
    try:
        args.command(args)
    except Exception:
        log.exception("The job failed")
        return 1
    return 0


def _cmd_run(given: argparse.Namespace) -> None:
    tables = Tables(build_session(), given.data)
    outputs = OutputPaths(given.output)
    time_kwargs = {"loaded_at": given.loaded_at} if given.loaded_at else {}
    flags = given.mode, given.live, given.enrich, given.from_landed
    options = RunOptions(
        *flags,
        run_id=given.run_id,
        buckets=given.buckets,
        namespace=given.namespace,
        **time_kwargs,
    )
    feed_df = None
    if given.files:
        files = list_array_files(tables.spark, given.files)
        records_df = read_array_files(
            files,
            outputs.unreadable_files(options.run_id),
            get_optional_scored_fields(),
        )
        feed_df = records_df.withColumn("run_id", lit(options.run_id))
    run(tables, outputs, options, feed_df)


def _cmd_backfill(given: argparse.Namespace) -> None:
    tables = Tables(build_session(), given.data)
    root = OutputPaths(given.output).warehouse
    warehouse = open_warehouse(
        tables, root, buckets=given.buckets, namespace=given.namespace
    )
    lookups = Lookups.from_logs(tables) if given.enrich else None
    if not backfill(
        warehouse, tables.read("raw_listings"), tables.read("scrape_runs"), lookups
    ):
        log.info("Every run is loaded already")


def _cmd_sql(given: argparse.Namespace) -> None:
    _open_warehouse(given).sql(given.statement).show(given.rows, truncate=False)


def _cmd_summary(given: argparse.Namespace) -> None:
    relations = _open_warehouse(given).refresh_views()
    for name, num_rows in (
        ("v_category_summary", 50),
        ("v_region_summary", 50),
        ("v_top_suppliers", 10),
    ):
        print(name)
        relations[name].show(num_rows, truncate=False)


def _cmd_list_jobs(given: argparse.Namespace) -> None:
    print(
        "\n".join(
            f"{name:26}{catalog.get_job_description(job)}"
            for name, job in catalog.jobs().items()
        )
    )


def _cmd_job(given: argparse.Namespace) -> None:
    job = catalog.jobs()[given.name]
    if given.output and not catalog.accepts_output_dir(job):
        raise ValueError(f"{given.name} keeps no files; use --save to keep its result")
    job_kwargs = {"output_dir": given.output} if given.output else {}
    result_df = job(build_session(), given.data, **job_kwargs)
    if given.save:
        result_df.write.parquet(given.save)
    else:
        result_df.show(given.rows, truncate=False)


def _open_warehouse(given: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), OutputPaths(given.output).warehouse)


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output",
        required=True,
        help="folder of the results, shared by successive runs",
    )
    input_parser = argparse.ArgumentParser(add_help=False, parents=[output_parser])
    input_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    input_parser.add_argument(
        "--no-enrich", dest="enrich", action="store_false", help="read no lookups"
    )
    input_parser.add_argument(
        "--buckets",
        type=int,
        help="store products in this many buckets, so reads don't shuffle them",
    )
    input_parser.add_argument(
        "--namespace",
        help="publish the tables and views under this name in Spark's catalog",
    )

    parser = argparse.ArgumentParser(
        prog="tradeshelf", description="Load and profile marketplace listings."
    )
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", parents=[input_parser], help="collect, clean, load and profile one batch"
    )
    run_parser.add_argument("--mode", choices=MODE_STEPS, default="full")
    run_parser.add_argument(
        "--run-id",
        default="",
        help="repeat an id to redo that run (default: the load time)",
    )
    run_parser.add_argument(
        "--loaded-at",
        type=datetime.fromisoformat,
        help="ISO load time (default: now, in UTC)",
    )
    run_parser.add_argument(
        "--from-landed",
        action="store_true",
        help="collect nothing; start from what was landed",
    )
    source_group = run_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--live",
        action="store_true",
        help="collect from fetched pages instead of the feed",
    )
    source_group.add_argument(
        "--files", metavar="FOLDER", help="collect from a folder of JSON array files"
    )
    run_parser.set_defaults(command=_cmd_run)

    backfill_parser = subparsers.add_parser(
        "backfill",
        parents=[input_parser],
        help="load the runs that are new or have late rows",
    )
    backfill_parser.set_defaults(command=_cmd_backfill)

    sql_parser = subparsers.add_parser(
        "sql", parents=[output_parser], help="query the warehouse's tables and views"
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--rows", type=int, default=50, help="how many rows to show"
    )
    sql_parser.set_defaults(command=_cmd_sql)

    summary_parser = subparsers.add_parser(
        "summary",
        parents=[output_parser],
        help="show the warehouse's three summary views",
    )
    summary_parser.set_defaults(command=_cmd_summary)

    subparsers.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        command=_cmd_list_jobs
    )

    job_parser = subparsers.add_parser("job", help="run one ready-made job")
    job_parser.add_argument("name", choices=catalog.jobs(), metavar="NAME")
    job_parser.add_argument("--data", required=True, help="folder of the input tables")
    job_parser.add_argument(
        "--output",
        help="where a job that keeps files, such as a stream, puts them (default: scratch)",
    )
    job_parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to this new Parquet folder, not the screen",
    )
    job_parser.add_argument(
        "--rows", type=int, default=50, help="how many rows to show"
    )
    job_parser.set_defaults(command=_cmd_job)
    return parser
