"""End-to-end pipeline that collects, prepares, loads and profiles one batch."""

import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from tradeshelf import storage
from tradeshelf.cleaning.checks import validate_cleaned
from tradeshelf.cleaning.rules import DEFAULT_RULES, CleaningRules
from tradeshelf.collection.crawl import Crawl
from tradeshelf.collection.site import DEFAULT_SITE, SiteConfig
from tradeshelf.enrichment.enrich import Lookups
from tradeshelf.operators.joins import has_small_files
from tradeshelf.plans.manifest import Manifest, Step
from tradeshelf.plans.prepare import prepare
from tradeshelf.profiling.exports import Profile
from tradeshelf.session import run_concurrently
from tradeshelf.sources.csv_files import write_csv
from tradeshelf.sources.lake import write_lake
from tradeshelf.sources.landing import batch_folder, land_batch, read_all_batches
from tradeshelf.sources.tables import Tables
from tradeshelf.warehouse.audit import deliveries_loaded_by_other_runs
from tradeshelf.warehouse.load import Batches, load_batches, format_run_id
from tradeshelf.warehouse.store import Warehouse, open_warehouse

log = logging.getLogger(__name__)

MODE_STEPS = {
    "scrape": ("collect", "land"),
    "etl": ("collect", "land", "prepare", "load"),
    "eda": ("collect", "land", "prepare", "load", "measure", "profile"),
    "full": ("collect", "land", "prepare", "load", "measure", "profile"),
    "report": ("measure", "profile"),
}


class OutputPaths:
    """Output locations of the pipeline. Successive runs share the same ``root``."""

    def __init__(self, root: str) -> None:
        self.root = root
        self.landing = f"{root}/landing"
        self.crawl = f"{root}/crawl"
        self.csv = f"{root}/clean_csv"
        self.lake = f"{root}/lake"
        self.warehouse = f"{root}/warehouse"
        self.report = f"{root}/report"
        self.charts = f"{root}/charts"
        self.last_loaded = f"{root}/clean/last_loaded"

    def clean_batch(self, run_id: str, step: str) -> str:
        """Return the Parquet path of a run's cleaned batch as written by ``step``."""
        return f"{self.root}/clean/{run_id}/{step}"

    def held_rows(self, run_id: str, step: str) -> str:
        """Return the path of the rows quarantined by a step of a run."""
        return f"{self.root}/held/{run_id}/{step}"

    def manifest(self, run_id: str) -> str:
        """Return the path of a run's manifest file."""
        return f"{self.root}/manifests/{run_id}.json"

    def unreadable_files(self, run_id: str) -> str:
        """Return the quarantine path for input files that a run could not read."""
        return f"{self.root}/unreadable_files/{run_id}"


@dataclass(frozen=True)
class RunOptions:
    """Configuration for a pipeline run.

    ``mode`` is a key of :data:`MODE_STEPS`; ``report`` re-profiles the last loaded batch. ``live`` collects from
    fetched pages instead of the feed, and ``from_landed`` reprocesses data landed by earlier runs. ``run_id``
    defaults to the formatted ``loaded_at`` timestamp. ``buckets`` and ``namespace`` are passed to the warehouse.

    ``lookups`` are custom functions that add columns during enrichment, and ``steps`` are custom pipeline steps; see
    :mod:`tradeshelf.plans.extensions`.
    """

    mode: str = "full"
    live: bool = False
    enrich: bool = True
    from_landed: bool = False
    loaded_at: datetime = field(
        default_factory=lambda: datetime.now(UTC).replace(tzinfo=None)
    )
    run_id: str = ""
    buckets: int | None = None
    namespace: str | None = None
    rules: CleaningRules = DEFAULT_RULES
    site: SiteConfig = DEFAULT_SITE
    lookups: Sequence[Callable[[DataFrame], DataFrame]] = ()
    steps: Sequence[Step] = ()

    def __post_init__(self) -> None:
        if not self.run_id:
            object.__setattr__(self, "run_id", format_run_id(self.loaded_at))
        if self.mode not in MODE_STEPS:
            raise ValueError(f"mode must be one of {', '.join(MODE_STEPS)}")
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", self.run_id):
            raise ValueError(
                "run_id names folders, so it may hold only letters, digits, '_', '.' and '-'"
            )


@dataclass
class RunState:
    """State shared by the steps of a run. Steps upstream of ``load`` may replace the batch with :meth:`keep`."""

    tables: Tables
    outputs: OutputPaths
    options: RunOptions
    raw: DataFrame | None = None
    crawl_batches: Sequence[str] = ()
    cleaned: DataFrame | None = None
    cleaned_by: str = ""
    cleaned_rows: int | None = None
    profile: Profile | None = None
    stored_feed: DataFrame | None = None

    def keep(self, cleaned: DataFrame, step: str) -> None:
        """Write ``cleaned`` to Parquet and use it as the run's batch for downstream steps."""
        path = self.outputs.clean_batch(self.options.run_id, step)
        cleaned.write.mode("overwrite").parquet(path, compression=storage.BATCH_CODEC)
        self.cleaned = self.tables.spark.read.schema(cleaned.schema).parquet(path)
        self.cleaned_by, self.cleaned_rows = step, None


def run(
    tables: Tables,
    outputs: OutputPaths,
    options: RunOptions,
    feed: DataFrame | None = None,
) -> RunState:
    """Run the built-in steps for the selected mode, plus any custom steps.

    ``feed`` is the input batch and defaults to all of ``raw_listings``. A manifest is always written. If a step fails,
    its downstream steps are skipped and its error is raised. Rerunning with the same options is idempotent.
    """
    state = RunState(tables, outputs, options, feed)
    manifest = Manifest(options.run_id, options.mode, _build_steps(options))
    try:
        manifest.execute(tables.spark, state)
    finally:
        storage.write_text(
            tables.spark, outputs.manifest(options.run_id), manifest.to_json()
        )
    return state


def _build_steps(options: RunOptions) -> list[Step]:
    # "measure" runs concurrently with "load", so it must also wait for the custom steps upstream of "load".
    pre_load_steps = [step.name for step in options.steps if "load" in step.before]
    builtin_steps = {
        "collect": (_collect, []),
        "land": (_land, ["collect"]),
        "prepare": (_prepare, ["collect"]),
        "load": (_load, ["land", "prepare"]),
        "measure": (_compute_kpis, ["prepare", *pre_load_steps]),
        "profile": (_profile, ["load", "measure"]),
    }
    excluded = builtin_steps.keys() - MODE_STEPS[options.mode]
    steps = [
        Step(name, action, sorted({*deps} - excluded))
        for name, (action, deps) in builtin_steps.items()
    ]
    return [*(step for step in steps if step.name not in excluded), *options.steps]


def _collect(state: RunState) -> dict:
    """Read the run's raw records from the configured source."""
    if state.options.live:
        return _collect_pages(state)
    if state.options.from_landed:
        state.raw = read_all_batches(state.tables.spark, state.outputs.landing)
        return {"source": state.outputs.landing}
    if state.raw is None:
        state.raw = state.stored_feed = state.tables.read("raw_listings")
    return {"source": "feed"}


def _land(state: RunState) -> dict:
    """Write the feed to the landing zone. Crawled pages were already landed before being marked as seen."""
    outputs, options = state.outputs, state.options
    if options.live or options.from_landed:
        return {"landed": outputs.crawl if options.live else outputs.landing}
    land_batch(state.raw, outputs.landing, options.run_id)
    return {"landed": batch_folder(outputs.landing, options.run_id)}


def _collect_pages(state: RunState) -> dict:
    """Read every crawl batch not successfully loaded by another run, since landed pages are never re-collected."""
    tables = state.tables
    outputs = state.outputs
    options = state.options
    crawl = Crawl(tables.spark, outputs.crawl, tables.path("seen_pages"), options.site)
    counts = {}
    if not options.from_landed:
        counts = crawl.collect(
            tables.read("crawl_targets"),
            tables.read("fetched_pages"),
            label=options.run_id,
        )
    loaded = deliveries_loaded_by_other_runs(
        Warehouse(tables.spark, outputs.warehouse).store.draft(), options.run_id
    )
    state.crawl_batches = [
        batch for batch in crawl.landed_batches() if batch not in loaded
    ]
    state.raw = crawl.read_batches(state.crawl_batches)
    return counts | {"batches": state.crawl_batches}


def _prepare(state: RunState) -> dict:
    options = state.options
    lookups = Lookups.from_logs(state.tables) if options.enrich else None
    # Records supplied or modified by the caller are not guaranteed to have a unique file position.
    in_place = state.raw is state.stored_feed and not has_small_files(state.raw)
    state.keep(
        prepare(
            state.raw,
            lookups,
            options.rules,
            own_lookups=options.lookups,
            in_place=in_place,
        ),
        "prepare",
    )
    metrics = validate_cleaned(state.raw, state.cleaned)
    state.cleaned_rows = metrics["rows_out"]
    return metrics


def _load(state: RunState) -> dict:
    """Write the cleaned batch to CSV, the data lake and the warehouse concurrently."""
    tables = state.tables
    outputs = state.outputs
    options = state.options
    batch_metadata = {"records_in": state.cleaned_rows, "consumes": state.crawl_batches}
    batch = Batches.single(
        state.cleaned, options.run_id, options.loaded_at, **batch_metadata
    )
    lake_df = batch.listings.drop("loaded_at", "position")

    def load_warehouse() -> None:
        warehouse = open_warehouse(
            tables,
            outputs.warehouse,
            buckets=options.buckets,
            namespace=options.namespace,
        )
        load_batches(warehouse, batch)
        warehouse.refresh_views()

    run_concurrently(
        tables.spark,
        [
            load_warehouse,
            lambda: write_csv(state.cleaned, outputs.csv),
            lambda: write_lake(
                lake_df, outputs.lake, run_ids=[options.run_id], stored=True
            ),
        ],
    )
    storage.write_text(
        tables.spark, outputs.last_loaded, f"{options.run_id}\n{state.cleaned_by}"
    )
    return {"csv": outputs.csv, "lake": outputs.lake, "warehouse": outputs.warehouse}


def _compute_kpis(state: RunState) -> dict:
    spark, outputs = state.tables.spark, state.outputs
    if state.cleaned is None:
        run_id, step = storage.read_text(spark, outputs.last_loaded).splitlines()
        state.cleaned = spark.read.parquet(outputs.clean_batch(run_id, step))
    state.profile = Profile(state.cleaned, state.options.rules)
    state.profile.measure()
    kpis = state.profile.headline().first().asDict()
    log.info("Run %s: %s", state.options.run_id, kpis)
    return kpis


def _profile(state: RunState) -> dict:
    profile, outputs = state.profile, state.outputs
    writes = [
        lambda: profile.write_report(outputs.report),
        lambda: profile.write_chart_data(outputs.charts),
    ]
    run_concurrently(state.tables.spark, writes)
    return {"report": outputs.report, "charts": outputs.charts}
