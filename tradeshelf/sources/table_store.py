"""Atomic commits across a group of Parquet tables.

Parquet tables cannot be updated in place, and an overwrite deletes the old data before the new data exists.
Data is therefore always written to new folders, and a small versioned commit file lists each table's folders,
along with any metadata that must change atomically with them. Readers use the latest commit, so uncommitted
writes are never visible. Nothing is deleted. Only one writer at a time is supported.
"""

import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tradeshelf import storage
from tradeshelf.operators.shape import empty_table, select_columns
from tradeshelf.sources.buckets import Buckets

_METADATA_NAME = "_notes"


class TableStore:
    """Versioned tables stored under ``root``. A table that has never been written reads as empty.

    Tables listed in ``buckets`` are written bucketed. Any store can still read them as plain Parquet.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: Mapping[str, StructType],
        buckets: Mapping[str, Buckets] | None = None,
    ) -> None:
        self.spark = spark
        self.root = storage.qualify_path(spark, root)
        self.schemas = schemas
        self.buckets = dict(buckets or {})

    def read(self, table: str) -> DataFrame:
        """Read the latest committed snapshot of a table. Later commits don't affect the returned DataFrame."""
        return self.draft().read(table)

    def draft(self) -> "Draft":
        """Start a transaction based on the latest committed version."""
        version = self._last_version()
        manifest = (
            json.loads(storage.read_text(self.spark, self._commit_path(version)))
            if version
            else {}
        )
        metadata = manifest.pop(_METADATA_NAME, {})
        folders = {
            table: [
                self.root + path[1:] if path.startswith("./") else path
                for path in paths
            ]
            for table, paths in manifest.items()
        }
        return Draft(self, version + 1, folders, metadata)

    def adopt(self, **paths: str) -> None:
        """Initialize unwritten tables from existing Parquet data without copying it.

        Missing paths are ignored. The data is never modified and must remain in place until the table is replaced.
        """
        draft = self.draft()
        for table, path in paths.items():
            if not draft.folders(table) and storage.exists(self.spark, path):
                draft.assign(table, [storage.qualify_path(self.spark, path)])
        draft.commit()

    def unused_folders(self) -> list[str]:
        """List folders left by old versions and aborted writes, for a retention job to delete while no job is running."""
        snapshot = self.draft()
        referenced_folders = {
            folder for table in self.schemas for folder in snapshot.folders(table)
        }
        return [
            folder
            for table in self.schemas
            for folder in storage.list_children(self.spark, f"{self.root}/{table}")
            if folder not in referenced_folders
        ]

    def read_folders(self, table: str, folders: Sequence[str]) -> DataFrame:
        """Read the given folders of a table."""
        schema = self.schemas[table]
        bucket_spec = self.buckets.get(table)
        if not folders:
            return empty_table(self.spark, schema)
        if (
            bucket_spec
            and len(folders) == 1
            and Buckets.of_folder(folders[0]) == bucket_spec
        ):
            return bucket_spec.read(self.spark, schema, folders[0])
        return self.spark.read.schema(schema).parquet(*folders)

    def write_folder(self, table: str, df: DataFrame, version: int) -> str:
        """Write ``df`` to a new, uncommitted folder of the table and return its path."""
        bucket_spec = self.buckets.get(table)
        folder = f"{self.root}/{table}/{version:010d}-{uuid.uuid4().hex[:8]}{bucket_spec.suffix if bucket_spec else ''}"
        df = select_columns(df, self.schemas[table].names)
        if bucket_spec:
            bucket_spec.write(bucket_spec.arrange(df), folder)
        else:
            df.write.parquet(folder, compression=storage.BATCH_CODEC)
        return folder

    def write_commit(
        self, version: int, folders: Mapping[str, Sequence[str]], metadata: dict
    ) -> None:
        """Write a version's commit file. Paths under the root are stored as relative paths so the store can be moved."""
        manifest = {
            table: [
                (
                    f".{path[len(self.root) :]}"
                    if path.startswith(f"{self.root}/")
                    else path
                )
                for path in paths
            ]
            for table, paths in folders.items()
        }
        storage.create_text_atomically(
            self.spark,
            self._commit_path(version),
            json.dumps(manifest | {_METADATA_NAME: metadata}, indent=1),
        )

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/commits/{version:010d}.json"

    def _last_version(self) -> int:
        """Find the latest version. Versions are contiguous, so exponential search avoids listing every commit."""
        version, step = 0, 1
        while step:
            if storage.exists(self.spark, self._commit_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


class Draft:
    """A transaction whose changes are invisible to readers until :meth:`commit`. ``notes`` holds arbitrary JSON metadata."""

    def __init__(
        self,
        store: TableStore,
        version: int,
        committed_folders: Mapping[str, list[str]],
        metadata: dict,
    ) -> None:
        self.store = store
        self.version = version
        self.changed: dict[str, list[str]] = {}
        self.notes = metadata
        self._published = committed_folders
        self._published_notes = json.dumps(metadata)

    def folders(self, table: str) -> list[str]:
        """Return the table's folders in this draft, oldest first."""
        return self.changed.get(table, self._published.get(table, []))

    def read(self, table: str) -> DataFrame:
        """Read the table, including this draft's uncommitted changes."""
        return self.store.read_folders(table, self.folders(table))

    def assign(self, table: str, folders: Sequence[str]) -> None:
        """Set the folders that make up the table."""
        self.changed[table] = list(folders)

    def replace(self, table: str, df: DataFrame, keep: Sequence[str] = ()) -> None:
        """Write ``df`` to a new folder that replaces all of the table's folders except ``keep``."""
        self.assign(table, [*keep, self.store.write_folder(table, df, self.version)])

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self.replace(table, df, keep=self.folders(table))

    def commit(self) -> None:
        """Commit all changes atomically. Raises ``FileExistsError`` if another writer committed first."""
        if self.changed or json.dumps(self.notes) != self._published_notes:
            self.store.write_commit(
                self.version, {**self._published, **self.changed}, self.notes
            )


def version_of(folder: str) -> int:
    """Parse the version from a folder path returned by :meth:`TableStore.write_folder`."""
    return int(folder.rpartition("/")[2].partition("-")[0])


def count_folders_to_skip_compaction(sizes: Sequence[int]) -> int:
    """Return how many of a table's oldest folders to exclude from compaction, given all folder sizes, oldest first.

    A folder is compacted once the newer folders together reach half its size. This keeps both the number of
    folders and the number of rewrites per row logarithmic.
    """
    return next(
        (i for i, size in enumerate(sizes) if size <= 2 * sum(sizes[i + 1 :])),
        len(sizes),
    )
