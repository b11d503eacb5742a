"""Base classes for streaming jobs that merge each micro-batch into stored tables.

These jobs must not drop late data, so a watermark cannot bound their state. State is kept in the table itself
instead. Each table has a merge function, ``fold``, that reduces rows to one per key and is commutative,
associative and idempotent. This makes it safe to replay a micro-batch after a failure, and allows a
micro-batch to be written without rewriting the whole table.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tradeshelf.operators.shape import select_columns
from tradeshelf.sources.table_store import (
    Draft,
    TableStore,
    count_folders_to_skip_compaction,
)
from tradeshelf.storage import size_in_bytes


@dataclass(frozen=True)
class KeyedTable:
    """A table's storage schema and the merge function that reduces its rows to one per key."""

    schema: StructType
    fold: Callable[[DataFrame], DataFrame]


class Stream(ABC):
    """A streaming job that checkpoints under ``root`` and resumes from the checkpoint on restart."""

    output_mode = "append"

    def __init__(self, root: str) -> None:
        self.checkpoint_dir = f"{root}/checkpoint"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming plan whose output is passed to :meth:`merge_increment`."""
        return stream_df

    @abstractmethod
    def merge_increment(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. Must be idempotent, since a batch may be replayed after a failure."""

    def start(self, stream_df: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the job. ``trigger`` options are passed to Spark, e.g. ``processingTime="1 minute"``."""
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.merge_increment)
        )
        writer = writer.option("checkpointLocation", self.checkpoint_dir)
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last checkpoint, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()


class TableStream(Stream):
    """A streaming job that maintains its own keyed tables under ``root``."""

    def __init__(
        self, spark: SparkSession, root: str, tables: Mapping[str, KeyedTable]
    ) -> None:
        super().__init__(root)
        self.tables = tables
        self.store = TableStore(
            spark,
            f"{root}/tables",
            {name: table.schema for name, table in tables.items()},
        )

    @abstractmethod
    def changes(self, batch_df: DataFrame, batch_id: int) -> Mapping[str, DataFrame]:
        """Return the rows to merge into each table for a micro-batch."""

    def table(self, name: str) -> DataFrame:
        """Read a table as of the last committed micro-batch, merging on read if it has multiple folders."""
        snapshot = self.store.draft()
        df = snapshot.read(name)
        return self.tables[name].fold(df) if len(snapshot.folders(name)) > 1 else df

    def merge_increment(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the recent folders of each table, then commit all tables atomically."""
        draft = self.store.draft()
        for name, changes_df in self.changes(batch_df, batch_id).items():
            self._merge(draft, name, changes_df)
        draft.commit()

    def _merge(self, draft: Draft, name: str, changes_df: DataFrame) -> None:
        table = self.tables[name]
        folders = draft.folders(name)
        num_skipped = count_folders_to_skip_compaction(
            [size_in_bytes(self.store.spark, folder) for folder in folders]
        )
        recent_df = self.store.read_folders(name, folders[num_skipped:])
        draft.replace(
            name,
            table.fold(select_columns(changes_df, table.schema.names).union(recent_df)),
            keep=folders[:num_skipped],
        )
