"""Audited, restartable loads of cleaned batches into the warehouse."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tradeshelf.operators.constraints import require_none
from tradeshelf.operators.merge import merge_changes, add_change_stamps
from tradeshelf.operators.shape import conform_to_schema
from tradeshelf.session import run_concurrently
from tradeshelf.warehouse import audit
from tradeshelf.warehouse.audit import Run
from tradeshelf.warehouse.changes import Change, MergedTable
from tradeshelf.warehouse.checks import find_key_violations, find_orphan_products
from tradeshelf.warehouse.model import MERGED_TABLES, rejected
from tradeshelf.warehouse.store import QUARANTINE_SCHEMA, TABLES, Warehouse

log = logging.getLogger(__name__)


def format_run_id(started_at: datetime) -> str:
    """Format a start time as a run id. Sorting these ids as strings gives chronological order."""
    return f"{started_at:%Y%m%d_%H%M%S}"


@dataclass(frozen=True)
class Batches:
    """Cleaned listings ready to load, with their run metadata.

    ``listings`` include ``run_id``, ``loaded_at`` and ``position``, a string sort key that sets the order in which
    they are applied. Ids are unique within a position. Each run has a single position unless it is ``streamed``.
    """

    listings: DataFrame
    runs: Sequence[Run]
    streamed: bool = False

    @classmethod
    def single(
        cls,
        cleaned_df: DataFrame,
        run_id: str,
        loaded_at: datetime,
        **run_fields: object,
    ) -> "Batches":
        """Create a single batch, ordered among other runs by load time. ``run_fields`` are passed to its ``Run``."""
        timestamp = loaded_at.isoformat()
        position = f"{format_run_id(loaded_at)}.{loaded_at:%f} {run_id}"
        run_columns = {
            "run_id": lit(run_id),
            "loaded_at": lit(timestamp).cast("timestamp_ntz"),
            "position": lit(position),
        }
        return cls(
            cleaned_df.withColumns(run_columns),
            [Run(run_id, position, timestamp, audit.AT_COMPLETION, **run_fields)],
        )

    def changes(self, table: str) -> DataFrame:
        """Build the changes to ``suppliers`` or ``products``: one stamped row per key and run."""
        _, policy, make_rows = MERGED_TABLES[table]
        changes_df = add_change_stamps(
            make_rows(self.listings, per=["run_id", "position"]),
            col("position"),
            policy,
        )
        return merge_changes(changes_df, policy) if self.streamed else changes_df


class Merge:
    """Stages batch changes to the warehouse tables. They are not visible to readers until :meth:`publish`."""

    def __init__(self, warehouse: Warehouse, batches: Batches) -> None:
        self.warehouse = warehouse
        self.batches = batches
        self.draft = warehouse.store.draft()
        self.changes: dict[str, Change] = {}

    def merge(self, table: str) -> None:
        """Write the batches' changes to a table without reading or rewriting its base rows."""
        fingerprints = {run.run_id: run.fingerprint for run in self.batches.runs}
        self.changes[table] = MergedTable(self.draft, table).add(
            self.batches.changes(table), fingerprints
        )

    def publish(self) -> None:
        """Validate the new rows' primary and foreign keys, then publish all tables in one commit.

        Existing orphan products do not block the commit; ``checks.build_violation_report`` lists those.
        """
        added_rows = {table: change.added for table, change in self.changes.items()}
        checks = [
            find_key_violations(table, df, per=["run_id"])
            for table, df in added_rows.items()
        ]
        if added_rows.keys() == MERGED_TABLES.keys():
            checks.append(
                find_orphan_products(added_rows["products"], added_rows["suppliers"])
            )
        count_tasks = (
            [self.changes["products"].count_new_keys]
            if "products" in added_rows
            else []
        )
        run_concurrently(
            self.warehouse.spark, [partial(require_none, checks), *count_tasks]
        )
        self._commit()

    def _commit(self) -> None:
        self.warehouse.publish(self.draft, TABLES)


class Load(Merge):
    """An audited merge. Creating it records its runs as ``running``.

    The tables and the ``success`` entries are published in one atomic commit, so readers never see a partial
    load, even after a crash.
    """

    def __init__(self, warehouse: Warehouse, batches: Batches) -> None:
        self.warehouse = warehouse
        self.runs = [_with_input_count(run, batches.listings) for run in batches.runs]
        self._record_now("running", finished_at=None)
        super().__init__(warehouse, batches)

    def quarantine(self) -> None:
        """Write rejected listings to the quarantine table, which is published with the other tables."""
        draft = self.draft
        rejected_df = rejected(self.batches.listings).withColumn(
            "version", lit(draft.version)
        )
        draft.append(
            "quarantine",
            conform_to_schema(rejected_df, QUARANTINE_SCHEMA).hint("rebalance"),
        )
        draft.notes.setdefault("quarantine", {}).update(
            {run.run_id: draft.version for run in self.runs}
        )

    def fail(self) -> None:
        """Record the runs as ``failed``, leaving the tables unchanged."""
        self._record_now("failed", finished_at=audit.now())

    def starting_size(self) -> int:
        """Return the base row count of ``products``, computed once and cached in the commit metadata."""
        cache_key = " ".join(self.draft.folders("products"))
        cached_counts = self.draft.notes.setdefault("starting_sizes", {})
        if cache_key not in cached_counts:
            cached_counts[cache_key] = self.draft.read("products").count()
        return cached_counts[cache_key]

    def _record_now(self, status: str, finished_at: str | None) -> None:
        draft = self.warehouse.store.draft()
        for run in self.runs:
            audit.record(draft, run, status, finished_at)
        self.warehouse.publish(draft, ["ingestion_runs"])

    def _commit(self) -> None:
        """Mark the runs successful and set ``records_out`` on these and later runs to the running product count."""
        for run in self.runs:
            finished_at = (
                max(run.started_at, audit.now())
                if run.finished_at == audit.AT_COMPLETION
                else run.finished_at
            )
            audit.record(self.draft, run, "success", finished_at)
        loaded_runs = MergedTable(self.draft, "products").runs
        current_run_ids = {run.run_id for run in self.runs}
        product_count = self.starting_size()
        for run_id, entry in sorted(
            audit.get_audit_entries(self.draft).items(),
            key=lambda item: item[1]["position"],
        ):
            product_count += loaded_runs.get(run_id, {}).get("new_keys", 0)
            if entry["status"] == "success" and (
                run_id in loaded_runs or run_id in current_run_ids
            ):
                entry["records_out"] = product_count
        super()._commit()


def load_batches(
    warehouse: Warehouse, batches: Batches, tables: Sequence[str] = tuple(MERGED_TABLES)
) -> None:
    """Run an audited load: quarantine rejected listings, merge the rest into ``tables`` and publish.

    The tables are written concurrently but committed together, so readers never see a product before its supplier.
    """
    load = Load(warehouse, batches)
    try:
        merge_tasks = [partial(load.merge, table) for table in tables]
        run_concurrently(
            warehouse.spark, [*merge_tasks, load.quarantine, load.starting_size]
        )
        load.publish()
    except Exception:
        load.fail()
        raise
    log.info("Published %s as version %d", ", ".join(tables), load.draft.version)


def _with_input_count(run: Run, listings: DataFrame) -> Run:
    if run.records_in is not None:
        return run
    return replace(run, records_in=listings.filter(col("run_id") == run.run_id).count())
