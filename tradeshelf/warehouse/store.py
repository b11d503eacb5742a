"""Warehouse interface: four tables committed together, three summary views, and SQL access to all of them."""

from collections.abc import Iterable
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws

from tradeshelf import schemas
from tradeshelf.operators.constraints import require_none
from tradeshelf.operators.dedup import keep_first
from tradeshelf.operators.shape import sql_literal, quoted
from tradeshelf.session import run_concurrently
from tradeshelf.sources.buckets import Buckets
from tradeshelf.sources.table_store import Draft, TableStore
from tradeshelf.sources.tables import Tables
from tradeshelf.warehouse import audit
from tradeshelf.warehouse.changes import MergedTable, stored_schemas
from tradeshelf.warehouse.checks import find_key_violations
from tradeshelf.warehouse.model import MERGED_TABLES
from tradeshelf.warehouse.views import VIEWS

TABLES = (*MERGED_TABLES, *audit.METADATA_TABLES)
# The quarantine table is append-only; ``version`` is the commit that added the row.
QUARANTINE_SCHEMA = schemas.columns(
    schemas.CLEAN_LISTINGS,
    run_id=schemas.TEXT,
    position=schemas.TEXT,
    version=schemas.LONG,
)
_STORED_SCHEMAS = {
    **stored_schemas("suppliers"),
    **stored_schemas("products"),
    "quarantine": QUARANTINE_SCHEMA,
}


class Warehouse:
    """A warehouse stored under ``root``. Opening it creates anything missing and preserves existing data.

    If ``buckets`` is set, the base rows of ``products`` are hash-bucketed and sorted by id into that many buckets,
    so reads shuffle only the changes. Aim for a few hundred megabytes per bucket. If ``namespace`` is set, the tables
    and views are registered under it in the Spark catalog, for SQL access from any session. Both settings are persisted.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        buckets: int | None = None,
        namespace: str | None = None,
    ) -> None:
        self.spark = spark
        self.store = TableStore(spark, root, _STORED_SCHEMAS)
        draft = self.store.draft()
        settings = draft.notes.setdefault("settings", {})
        settings.update(
            {
                name: value
                for name, value in (("buckets", buckets), ("namespace", namespace))
                if value
            }
        )
        if "buckets" in settings:
            self.store.buckets = {"products": Buckets("id", settings["buckets"])}
        audit.record_schema_version(draft)
        self.publish(draft)

    def table(self, name: str) -> DataFrame:
        """Read a table as of the latest commit. ``ingestion_runs`` returns the latest state of each run."""
        return _read_table(self.store.draft(), name)

    def whole_table(self, name: str) -> DataFrame:
        """Read ``suppliers`` or ``products`` like :meth:`table`, with less shuffle when most columns are needed."""
        return MergedTable(self.store.draft(), name).whole_rows()

    def quarantined(self) -> DataFrame:
        """Return the deduplicated listings quarantined by the last successful load of each run."""
        snapshot = self.store.draft()
        load_keys = [
            f"{version} {run_id}"
            for run_id, version in snapshot.notes.get("quarantine", {}).items()
        ]
        current_df = snapshot.read("quarantine").filter(
            concat_ws(" ", "version", "run_id").isin(load_keys)
        )
        return keep_first(current_df, ["position", "id"], ["version"]).drop(
            "position", "version"
        )

    def import_tables(self, **tables: DataFrame) -> None:
        """Overwrite ``suppliers``, ``products`` or both with the given rows, validating keys before the commit."""
        draft = self.store.draft()
        for name, df in tables.items():
            MergedTable(draft, name).start_from(df)
        require_none([find_key_violations(name, draft.read(name)) for name in tables])
        self.publish(draft)

    def publish(self, draft: Draft, names: Iterable[str] = (*TABLES, *VIEWS)) -> None:
        """Commit a draft and, if a namespace is configured, create or replace the catalog views for ``names``."""
        draft.commit()
        if namespace := draft.notes["settings"].get("namespace"):
            prefix = ".".join(map(quoted, namespace.split(".")))
            location = sql_literal(f"{self.store.root}/catalog")
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {prefix} LOCATION {location}"
            )
            for name in names:
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {prefix}.{name} AS {_table_definition_sql(draft, name, f'{prefix}.')}"
                )

    def refresh_views(self) -> dict[str, DataFrame]:
        """Create or replace temporary views for all tables and summaries from a single snapshot."""
        snapshot = self.store.draft()

        def create_view(name: str) -> tuple[str, DataFrame]:
            df = _read_table(snapshot, name)
            df.createOrReplaceTempView(name)
            return name, df

        tables = run_concurrently(
            self.spark, [partial(create_view, name) for name in TABLES]
        )
        return dict(
            tables
            + run_concurrently(
                self.spark, [partial(create_view, name) for name in VIEWS]
            )
        )

    def sql(self, sql_text: str, **parameters: Any) -> DataFrame:
        """Run Spark SQL against the current tables and views, binding ``parameters`` to ``:name`` markers."""
        self.refresh_views()
        return self.spark.sql(sql_text, args=parameters)


def open_warehouse(
    inputs: Tables, root: str, seeded: Iterable[str] = MERGED_TABLES, **settings: Any
) -> Warehouse:
    """Open a warehouse, initializing any unwritten ``seeded`` tables from the stored tables in ``inputs``.

    Seed data is read in place, unless it needs a one-time rewrite to match the warehouse's bucketing.
    """
    warehouse = Warehouse(inputs.spark, root, **settings)
    store = warehouse.store
    store.adopt(
        **{
            name: inputs.path(f"stored_{name}")
            for name in seeded
            if not MergedTable(store.draft(), name).runs
        }
    )
    if bucket_spec := store.buckets.get("products"):
        draft = store.draft()
        if any(
            Buckets.of_folder(folder) != bucket_spec
            for folder in draft.folders("products")
        ):
            draft.replace("products", draft.read("products"))
            draft.commit()
    warehouse.publish(store.draft(), MERGED_TABLES)
    return warehouse


def _read_table(snapshot: Draft, name: str) -> DataFrame:
    if name in MERGED_TABLES:
        return MergedTable(snapshot, name).rows()
    return snapshot.store.spark.sql(_table_definition_sql(snapshot, name))


def _table_definition_sql(snapshot: Draft, name: str, prefix: str = "") -> str:
    if name in VIEWS:
        return VIEWS[name].format(**{table: prefix + table for table in MERGED_TABLES})
    return (
        MergedTable(snapshot, name).sql()
        if name in MERGED_TABLES
        else audit.table_sql(snapshot, name)
    )
