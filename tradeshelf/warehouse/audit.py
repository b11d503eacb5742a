"""Audit log and schema history. Both hold only a few values per run, so they are stored as commit metadata.

An entry is therefore updated atomically with the tables it describes, and writing one needs no Spark job. The commit
files retain the full history.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from tradeshelf import schemas
from tradeshelf.operators.shape import sql_literal
from tradeshelf.sources.table_store import Draft

SOURCE = "etl_loader"
# Sentinel end time for a live run, as opposed to a historical run whose timestamps are already known.
AT_COMPLETION = "when done"
METADATA_TABLES = {
    "ingestion_runs": schemas.INGESTION_RUNS,
    "schema_migrations": schemas.SCHEMA_MIGRATIONS,
}


@dataclass(frozen=True)
class Run:
    """Metadata for one batch of a load, with timestamps as ISO strings.

    Runs are applied in lexicographic order of ``position``. ``fingerprint`` changes whenever the run's input does,
    and ``consumes`` lists the landed deliveries that later runs can skip once this one has succeeded.
    """

    run_id: str
    position: str
    started_at: str | None
    finished_at: str | None
    records_in: int | None = None
    fingerprint: str | None = None
    consumes: Sequence[str] = ()


def now() -> str:
    """Return the current UTC time as an ISO string without an offset."""
    return datetime.now(UTC).replace(tzinfo=None).isoformat()


def get_audit_entries(draft: Draft) -> dict[str, dict]:
    """Return the latest audit entry of each run. Mutating the result updates the draft."""
    return draft.notes.setdefault("ingestion_runs", {})


def record(draft: Draft, run: Run, status: str, finished_at: str | None) -> None:
    """Record a run's new status and reset its ``records_out`` to zero."""
    entry = get_audit_entries(draft).setdefault(
        run.run_id, {"run_id": run.run_id, "source": SOURCE, "consumed": []}
    )
    entry.update(
        position=run.position, started_at=run.started_at, records_in=run.records_in
    )
    entry.update(status=status, finished_at=finished_at, records_out=0)
    if status == "success":
        entry["consumed"] = list(run.consumes)


def deliveries_loaded_by_other_runs(draft: Draft, run_id: str) -> set[str]:
    """Return the deliveries already loaded by runs other than ``run_id``."""
    return {
        name
        for other_id, entry in get_audit_entries(draft).items()
        if other_id != run_id
        for name in entry["consumed"]
    }


def record_schema_version(draft: Draft) -> None:
    """Add the current schema version to the migration history if it is missing."""
    entry = {
        "version": schemas.SCHEMA_VERSION,
        "applied_at": now(),
        "description": "Initial schema",
    }
    draft.notes.setdefault("schema_migrations", {}).setdefault(
        schemas.SCHEMA_VERSION, entry
    )


def table_sql(draft: Draft, table_name: str) -> str:
    """Build a SQL query that returns the rows of one of the ``METADATA_TABLES``."""
    schema = METADATA_TABLES[table_name]
    rows = [
        {column: entry[column] for column in schema.names}
        for entry in draft.notes.get(table_name, {}).values()
    ]
    return f"SELECT inline(from_json({sql_literal(json.dumps(rows))}, 'array<{schema.simpleString()}>'))"
