"""Backfill historical runs, resume interrupted loads and pick up late-arriving rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tradeshelf.enrichment.enrich import Lookups
from tradeshelf.operators.joins import join_run_metadata, has_small_files
from tradeshelf.plans.prepare import BY_RUN, prepare
from tradeshelf.storage import BATCH_CODEC, materialize, release
from tradeshelf.warehouse.audit import Run
from tradeshelf.warehouse.changes import MergedTable
from tradeshelf.warehouse.load import Batches, load_batches
from tradeshelf.warehouse.model import MERGED_TABLES
from tradeshelf.warehouse.store import Warehouse


def backfill(
    warehouse: Warehouse,
    raw_df: DataFrame,
    run_log_df: DataFrame,
    lookups: Lookups | None,
    tables: Sequence[str] = tuple(MERGED_TABLES),
) -> bool:
    """Load the pending runs of ``raw_df`` into ``tables``, as if in run id order; return whether any were pending.

    ``raw_df`` must contain all rows received so far for each of its runs. Safe to rerun after a failure or a new
    delivery: it relies only on persisted state, and cleans only the runs that are new, incomplete or changed.
    """
    pending_runs = find_pending_runs(warehouse, raw_df, tables)
    if pending_runs:
        batches = prepare_runs(raw_df, pending_runs, run_log_df, lookups)
        try:
            load_batches(warehouse, batches, tables)
        finally:
            release(batches.listings)
    return bool(pending_runs)


def find_pending_runs(
    warehouse: Warehouse,
    raw_df: DataFrame,
    tables: Sequence[str] = tuple(MERGED_TABLES),
) -> dict[str, str]:
    """Return fingerprints by run id for the runs that are missing or out of date in any of ``tables``.

    A fingerprint is a run's row count plus a checksum of its ``seq`` values, so only two columns are scanned.
    """
    snapshot = warehouse.store.draft()
    loaded_runs = [MergedTable(snapshot, table).runs for table in tables]
    fingerprints_df = raw_df.groupBy("run_id").agg(
        expr("concat(count(*), ':', hex(bit_xor(xxhash64(seq))))")
    )
    return {
        run_id: fingerprint
        for run_id, fingerprint in sorted(fingerprints_df.collect())
        if any(
            runs.get(run_id, {}).get("fingerprint") != fingerprint
            for runs in loaded_runs
        )
    }


def prepare_runs(
    raw_df: DataFrame,
    pending_runs: dict[str, str],
    run_log_df: DataFrame,
    lookups: Lookups | None,
) -> Batches:
    """Clean each pending run as a separate batch, in one pass, and materialize the result.

    Timestamps come from the run log and are null for runs missing from it.
    """
    # Literal ids are pushed down to the scan, which can then skip the files of other runs.
    is_pending = F.col("run_id").isin(*pending_runs)
    # Listings recur across runs, but duplicates within a run are rare.
    prepared_df = prepare(
        raw_df.filter(is_pending),
        lookups,
        per=BY_RUN,
        few_repeats=not has_small_files(raw_df),
    )
    cleaned_df = join_run_metadata(
        prepared_df, run_log_df.select("run_id", "loaded_at")
    )
    listings_df = materialize(
        cleaned_df.withColumn("position", F.col("run_id")), "runs", BATCH_CODEC
    )
    run_times_df = run_log_df.selectExpr(
        "run_id",
        *(f"replace(string({col}), ' ', 'T')" for col in ("started_at", "loaded_at")),
    )
    run_stats = join_run_metadata(
        listings_df.groupBy("run_id").count(), run_times_df
    ).collect()
    return Batches(
        listings_df,
        [
            Run(run_id, run_id, start, end, count, pending_runs[run_id])
            for run_id, count, start, end in run_stats
        ],
    )
