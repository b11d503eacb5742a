"""Merge-on-read storage for suppliers and products: base rows plus per-run changes, so load cost scales with the batch.

A load writes one folder with a row per key and run. Rows are stamped with their position in the run order and merged
into the base rows at read time, so runs can be loaded in any order. Reloading a run supersedes its earlier rows.
As folders accumulate, recent ones are compacted based on their size. The originals are retained as a change log,
which is used to undo a compaction if one of its runs has to be replaced.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, struct, when, xxhash64
from pyspark.sql.types import StructType

from tradeshelf.operators.bloom import flag_candidates, split_candidates
from tradeshelf.operators.joins import has_small_files
from tradeshelf.operators.merge import merge_changes_sql, upsert_sql
from tradeshelf.operators.shape import (
    conform_to_schema,
    sql_literal,
    select_columns,
    quoted,
)
from tradeshelf.schemas import LONG, TEXT, columns
from tradeshelf.sources.table_store import (
    Draft,
    count_folders_to_skip_compaction,
    version_of,
)
from tradeshelf.storage import materialize, size_in_bytes
from tradeshelf.warehouse.model import MERGED_TABLES


def stored_schemas(name: str) -> dict[str, StructType]:
    """Return the schemas of a merged table's three parts: base rows, changes merged on read, and the change log."""
    table = MERGED_TABLES[name]
    changes_schema = columns(
        table.schema,
        run_id=TEXT,
        version=LONG,
        **dict.fromkeys(table.policy.stamps, TEXT),
    )
    return {
        name: table.schema,
        f"{name}_changes": changes_schema,
        f"{name}_log": changes_schema,
    }


class MergedTable:
    """The merge-on-read ``suppliers`` or ``products`` table as of a draft."""

    def __init__(self, draft: Draft, name: str) -> None:
        self.draft = draft
        self.store = draft.store
        self.policy = MERGED_TABLES[name].policy
        self.name, self._changes, self._log = stored_schemas(name)

    @property
    def runs(self) -> dict[str, dict]:
        """Metadata for each loaded run: its input ``fingerprint``, the ``version`` that loaded it, and ``new_keys``."""
        return self.draft.notes.get(self.name, {})

    def rows(self) -> DataFrame:
        """Return the current table, with all changes merged into the base rows."""
        base_df = self.draft.read(self.name)
        if not self.runs:
            return base_df
        changes_df = self.draft.read(self._changes)
        bucketing = self.store.buckets.get(self.name)
        query = self._query("{start}", "{changes}")
        return self.store.spark.sql(
            query,
            start=base_df,
            changes=bucketing.arrange(changes_df) if bucketing else changes_df,
        )

    def whole_rows(self) -> DataFrame:
        """Return the same result as :meth:`rows`, optimized for wide reads where an extra pass over the keys pays off.

        Rows whose key occurs only once skip the shuffle. For repeated keys, every row after the first carries
        only the columns it can update.
        """
        base_df = self.draft.read(self.name)
        changes_df = self.draft.read(self._changes).filter(self._in_force())
        if (
            not self.runs
            or self.name in self.store.buckets
            or has_small_files(changes_df)
        ):
            return self.rows()
        policy = self.policy
        column_names = self.store.schemas[self.name].names
        base_keys = base_df.select(policy.key, lit("").alias("_first_at"))
        key_groups = base_keys.union(changes_df.select(*base_keys.columns)).groupBy(
            policy.key
        )
        key_stats = key_groups.agg(
            F.min("_first_at").alias("_first_at"), expr("count(*) > 1 AS shared")
        )
        key_hash = xxhash64(policy.key)
        row_hash = xxhash64(policy.key, "_first_at")
        hashed_keys = materialize(
            key_stats.select(
                key_hash.alias("key"), row_hash.alias("first_row"), "shared"
            ),
            "keys",
        )

        duplicate_keys = hashed_keys.filter("shared").select("key")
        existing_df, unchanged_df = split_candidates(base_df, key_hash, duplicate_keys)
        incoming_df, inserted_df = split_candidates(
            changes_df, key_hash, duplicate_keys
        )
        # Include Bloom filter false positives: their first rows must also keep all columns.
        candidate_keys, _ = split_candidates(hashed_keys, col("key"), duplicate_keys)
        incoming_df = flag_candidates(
            incoming_df, row_hash, candidate_keys.select("first_row"), "_leads"
        )
        insert_only_columns = [
            name
            for name in column_names
            if name not in (policy.key, *policy.replace, *policy.replace_unless_null)
        ]
        incoming_df = incoming_df.withColumns(
            {name: when(col("_leads"), col(name)) for name in insert_only_columns}
        ).drop("_leads")
        merged_df = self.store.spark.sql(
            self._query("{start}", "{changes}"), start=existing_df, changes=incoming_df
        )
        return merged_df.union(unchanged_df).union(
            select_columns(inserted_df, column_names)
        )

    def sql(self) -> str:
        """Build a SQL query that reads the current table directly from its files, so any session can run it."""
        return self._query(*(self._files(part) for part in (self.name, self._changes)))

    def start_from(self, base_df: DataFrame) -> None:
        """Overwrite the base rows with a copy of ``base_df`` and clear all loaded runs."""
        self.draft.replace(
            self.name, conform_to_schema(base_df, self.store.schemas[self.name])
        )
        self.draft.assign(self._changes, [])
        self.draft.assign(self._log, [])
        self.draft.notes[self.name] = {}

    def add(
        self, stamped_df: DataFrame, fingerprints: Mapping[str, str | None]
    ) -> "Change":
        """Write stamped change rows, one per key and run, superseding any earlier loads of the same runs."""
        draft = self.draft
        runs = self.draft.notes.setdefault(self.name, {})
        reloaded_run_ids = sorted(runs.keys() & fingerprints.keys())
        if reloaded_run_ids:
            self._unfold(
                since=min(runs[run_id]["version"] for run_id in reloaded_run_ids)
            )
        else:
            self._compact()
        previous_df = draft.read(self._changes).filter(self._in_force())
        versioned_df = stamped_df.withColumn("version", lit(draft.version).cast(LONG))
        folder = self.store.write_folder(self._changes, versioned_df, draft.version)
        for part in (self._changes, self._log):
            draft.assign(part, [*draft.folders(part), folder])
        for run_id, fingerprint in fingerprints.items():
            run_metadata = {
                "fingerprint": fingerprint,
                "version": draft.version,
                "replaces": run_id in runs,
            }
            runs.setdefault(run_id, {"new_keys": 0}).update(run_metadata)
        return Change(
            self,
            self.store.read_folders(self._changes, [folder]),
            previous_df,
            reloaded_run_ids,
        )

    def _query(self, base_sql: str, changes_sql: str) -> str:
        column_names = self.store.schemas[self.name].names
        changes_sql = f"(SELECT * FROM {changes_sql} WHERE {self._in_force()})"
        if len(self.runs) > 1:
            changes_sql = (
                f"({merge_changes_sql(changes_sql, column_names, self.policy)})"
            )
        return upsert_sql(base_sql, changes_sql, column_names, self.policy)

    def _files(self, part: str) -> str:
        schema = self.store.schemas[part]
        select_list = ", ".join(map(quoted, schema.names))
        scans = [
            f"SELECT {select_list} FROM parquet.{quoted(folder)}"
            for folder in self.draft.folders(part)
        ]
        empty_query = (
            f"SELECT inline(CAST(NULL AS array<{schema.simpleString()}>)) LIMIT 0"
        )
        return f"({' UNION ALL '.join(scans) or empty_query})"

    def _in_force(self) -> str:
        """Build a SQL predicate that excludes rows superseded by a reload of their run."""
        cases = [
            f"WHEN {sql_literal(run_id)} THEN {run['version']}"
            for run_id, run in self.runs.items()
            if run["replaces"]
        ]
        return (
            f"version >= CASE run_id {' '.join(cases)} ELSE 0 END" if cases else "true"
        )

    def _compact(self) -> None:
        folders = self.draft.folders(self._changes)
        spark = self.store.spark
        skip_count = count_folders_to_skip_compaction(
            [size_in_bytes(spark, folder) for folder in folders]
        )
        if recent_folders := folders[skip_count:]:
            query = merge_changes_sql(
                "{recent}", self.store.schemas[self._changes].names, self.policy
            )
            compacted_df = spark.sql(
                query,
                recent=self.store.read_folders(self._changes, recent_folders).filter(
                    self._in_force()
                ),
            )
            folder = self.store.write_folder(
                self._changes, compacted_df, version_of(recent_folders[-1])
            )
            self.draft.assign(self._changes, [*folders[:skip_count], folder])

    def _unfold(self, since: int) -> None:
        """Undo compaction from version ``since`` using the log. Compacted folders are named by their latest version."""
        retained_folders = [
            folder
            for folder in self.draft.folders(self._changes)
            if version_of(folder) < since
        ]
        max_retained_version = max(map(version_of, retained_folders), default=0)
        log_folders = [
            folder
            for folder in self.draft.folders(self._log)
            if version_of(folder) > max_retained_version
        ]
        self.draft.assign(self._changes, retained_folders + log_folders)


@dataclass(frozen=True)
class Change:
    """The rows a load ``added`` to a table, the changes that existed ``before`` it, and the runs it ``replaced``."""

    table: MergedTable
    added: DataFrame
    before: DataFrame
    replaced: Sequence[str]

    def count_new_keys(self) -> None:
        """Update the number of keys first inserted by each run. A late-arriving run can take keys from a later one.

        Only keys affected by this load matter. If there are few, a broadcast semi join filters the stored keys.
        Otherwise filtering would need an extra shuffle, so all keys are counted and the unaffected ones cancel out.
        """
        table = self.table
        key = self.table.policy.key
        is_superseded = col("run_id").isin(*self.replaced)
        affected_keys = self.added.select(key)
        if self.replaced:
            affected_keys = affected_keys.union(
                self.before.filter(is_superseded).select(key)
            )
        run_origin = struct("_first_at", "run_id")
        base_origin = expr("('' AS _first_at, string(NULL) AS run_id)")
        stored_keys = self.before.select(
            key, run_origin.alias("was"), when(~is_superseded, run_origin).alias("now")
        ).union(table.draft.read(table.name).select(key, base_origin, base_origin))
        if has_small_files(affected_keys):
            stored_keys = stored_keys.join(broadcast(affected_keys), key, "left_semi")
        key_occurrences = stored_keys.union(
            self.added.select(key, lit(None), run_origin)
        )
        first_runs = key_occurrences.groupBy(key).agg(
            *(F.min(column)["run_id"].alias(column) for column in ("was", "now"))
        )
        count_deltas = first_runs.selectExpr(
            "stack(2, was, -1, now, 1) AS (run_id, gain)"
        ).filter("run_id IS NOT NULL")
        for run_id, delta in count_deltas.groupBy("run_id").sum("gain").collect():
            table.runs[run_id]["new_keys"] += delta
