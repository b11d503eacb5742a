"""Streaming jobs that write directly to the warehouse, making their data visible to batch loads, views and SQL.

Each micro-batch is an audited run. Replaying it after a crash overwrites the same run. Every record carries its own
``position`` sort key, so the tables are independent of arrival order, micro-batching and duplicate deliveries.
"""

import json
from abc import abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, expr, lit

from tradeshelf.cleaning.rules import DEFAULT_RULES, CleaningRules
from tradeshelf.cleaning.steps import clean_rows, get_optional_scored_fields
from tradeshelf.enrichment.enrich import Lookups
from tradeshelf.operators.dedup import keep_first
from tradeshelf.operators.joins import join_run_metadata
from tradeshelf.plans.prepare import prepare
from tradeshelf.schemas import LANDED_FILES, select_fields
from tradeshelf.sources.array_files import (
    extract_records,
    parse_files,
    unreadable_files,
)
from tradeshelf.sources.table_store import TableStore
from tradeshelf.sources.tables import Tables
from tradeshelf.storage import materialize, read_text, release
from tradeshelf.streaming.base import Stream
from tradeshelf.warehouse import audit
from tradeshelf.warehouse.load import Batches, load_batches
from tradeshelf.warehouse.store import Warehouse


class WarehouseStream(Stream):
    """A streaming job that loads ``warehouse`` and keeps its checkpoint under ``root``."""

    def __init__(
        self, warehouse: Warehouse, root: str, rules: CleaningRules = DEFAULT_RULES
    ) -> None:
        super().__init__(root)
        self.warehouse = warehouse
        self.rules = rules

    @abstractmethod
    def listings(self, batch_df: DataFrame) -> DataFrame:
        """Return a micro-batch's cleaned listings with ``loaded_at`` and ``position``. They are read several times."""

    def merge_increment(self, batch_df: DataFrame, batch_id: int) -> None:
        started_at = audit.now()
        listings = self.listings(batch_df)
        # The query id is stored in the checkpoint, so a stream with a new checkpoint never overwrites earlier runs.
        stream_id = json.loads(
            read_text(self.warehouse.spark, f"{self.checkpoint_dir}/metadata")
        )["id"]
        run_id = f"stream-{stream_id[:8]}-{batch_id}"
        try:
            row_count, max_position = listings.agg(
                count("*"), F.max("position")
            ).first()
            run = audit.Run(
                run_id, max_position or "", started_at, audit.AT_COMPLETION, row_count
            )
            load_batches(
                self.warehouse,
                Batches(
                    listings.withColumn("run_id", lit(run_id)), [run], streamed=True
                ),
            )
        finally:
            release(listings)


class ProductUpsert(WarehouseStream):
    """Upserts raw records into the warehouse as if they were applied one at a time in ``seq`` order.

    Relative to batch loads, all records are ordered directly after the run ``after_run``, or first by default.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        root: str,
        rules: CleaningRules = DEFAULT_RULES,
        after_run: str = "",
    ) -> None:
        super().__init__(warehouse, root, rules)
        self.after_run = after_run

    def listings(self, batch_df: DataFrame) -> DataFrame:
        load_columns = {
            "loaded_at": col("scraped_at"),
            "position": _sort_key(lit(self.after_run), "seq"),
        }
        return clean_rows(batch_df, self.rules).withColumns(load_columns)


class LandedFileLoad(WarehouseStream):
    """Enriches and cleans landed JSON array files and loads them into the warehouse.

    Each file is a batch, and files are applied in order of ``run_id``, then ``file_id``. The run log and the service
    responses are reloaded from ``inputs`` for each micro-batch.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        inputs: Tables,
        root: str,
        rules: CleaningRules = DEFAULT_RULES,
    ) -> None:
        super().__init__(warehouse, root, rules)
        self.inputs = inputs
        schemas = {
            "unreadable": select_fields(LANDED_FILES, "file_id", "file_name", "payload")
        }
        self.store = TableStore(warehouse.spark, f"{root}/tables", schemas)

    def listings(self, batch_df: DataFrame) -> DataFrame:
        parsed = materialize(
            parse_files(
                batch_df, get_optional_scored_fields(self.rules), carry=["run_id"]
            ),
            "files",
        )
        draft = self.store.draft()
        draft.append("unreadable", unreadable_files(parsed))
        draft.commit()
        cleaned = prepare(
            extract_records(parsed),
            Lookups.from_logs(self.inputs),
            self.rules,
            per=["run_id", "file_id"],
        )
        with_load_time = join_run_metadata(
            cleaned, self.inputs.read("scrape_runs").select("run_id", "loaded_at")
        )
        listings = materialize(
            with_load_time.withColumn("position", _sort_key(col("run_id"), "file_id")),
            "increment",
        )
        release(parsed)
        return listings

    def unreadable(self) -> DataFrame:
        """Return the files that are not valid JSON arrays of objects, deduplicated by ``file_id``."""
        return keep_first(self.store.read("unreadable"), ["file_id"], ["file_name"])


def _sort_key(run_id: Column, sequence_column: str) -> Column:
    """Build a string key that sorts by run id, then by a signed 64-bit integer column."""
    return concat(
        run_id,
        lit(" "),
        expr(f"lpad(hex({sequence_column} ^ shiftleft(1L, 63)), 16, '0')"),
    )
