"""Upserts with per-column merge rules. The variants that return SQL can also define a catalog view."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tradeshelf.operators.shape import select_columns, quoted


@dataclass(frozen=True)
class MergePolicy:
    """How a later row updates an existing key. Unlisted columns keep their first value, even if it is null."""

    key: str
    replace: tuple[str, ...] = ()
    replace_unless_null: tuple[str, ...] = ()

    @property
    def stamps(self) -> list[str]:
        """The names of the columns added by :func:`add_change_stamps`."""
        return ["_first_at", "_last_at", *map(_set_at, self.replace_unless_null)]


def upsert_sql(
    target: str, source: str, columns: Sequence[str], policy: MergePolicy
) -> str:
    """Build a query that inserts rows with new keys and updates existing ones according to ``policy``.

    Both relations must have the given ``columns`` and one row per key, so the join has no key skew.
    """
    key = quoted(policy.key)

    def merge_column_sql(name: str) -> str:
        old = f"stored.{quoted(name)}"
        new = f"incoming.{quoted(name)}"
        if name in policy.replace_unless_null:
            return f"coalesce({new}, {old})"
        if name in policy.replace:
            return f"if(incoming.{key} IS NULL, {old}, {new})"
        return f"if(stored.{key} IS NULL, {new}, {old})"

    select_list = ", ".join(
        f"{merge_column_sql(name)} AS {quoted(name)}" for name in columns
    )
    return f"SELECT {select_list} FROM {target} stored FULL JOIN {source} incoming ON stored.{key} = incoming.{key}"


def add_change_stamps(
    changes_df: DataFrame, order: Column, policy: MergePolicy
) -> DataFrame:
    """Add stamp columns recording when each row's values were set, which :func:`merge_changes` uses for ordering."""
    stamps = {"_first_at": order, "_last_at": order}
    for name in policy.replace_unless_null:
        stamps[_set_at(name)] = when(col(name).isNotNull(), order)
    return changes_df.withColumns(stamps)


def merge_changes(stamped_df: DataFrame, policy: MergePolicy) -> DataFrame:
    """Merge stamped rows into one per key, as if each had been upserted in stamp order.

    The result keeps the stamp columns, so it can be merged again with late, out-of-order or duplicate
    rows. This is a single aggregation with a map-side combine, regardless of the number of changes per key.
    """
    non_null_groups = [(_set_at(name), name) for name in policy.replace_unless_null]
    latest_groups = [("_last_at", *policy.replace), *non_null_groups]
    excluded_cols = {
        policy.key,
        "_first_at",
        *(name for group in latest_groups for name in group),
    }
    insert_only_cols = (
        "_first_at",
        *(name for name in stamped_df.columns if name not in excluded_cols),
    )

    def min_max_by_sql(min_or_max: str, stamp_col: str, *columns: str) -> str:
        """Build an aggregate that takes ``stamp_col`` and ``columns`` from the row with the min or max stamp."""
        return f"{min_or_max}_by(struct({', '.join(map(quoted, (stamp_col, *columns)))}), {quoted(stamp_col)})"

    agg_exprs = [
        min_max_by_sql("min", *insert_only_cols),
        *(min_max_by_sql("max", *group) for group in latest_groups),
    ]
    merged_df = stamped_df.groupBy(policy.key).agg(
        *(F.expr(f"{expr} AS _{i}") for i, expr in enumerate(agg_exprs))
    )
    return select_columns(
        merged_df.select(policy.key, *(f"_{i}.*" for i in range(len(agg_exprs)))),
        stamped_df.columns,
    )


def merge_changes_sql(source: str, columns: Sequence[str], policy: MergePolicy) -> str:
    """Build the SQL equivalent of :func:`merge_changes` for a relation with few rows per key, such as one per run.

    A map-side combine would not help there. This form sorts once, and a join on the key reuses its partitioning.
    """
    stamp_by_col = dict.fromkeys(("_last_at", *policy.replace), "_last_at")
    for name in policy.replace_unless_null:
        stamp_by_col |= dict.fromkeys((name, _set_at(name)), _set_at(name))
    window = f"PARTITION BY {quoted(policy.key)} ORDER BY _first_at"
    full_window = f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    aliases = {
        name: quoted(f"_latest_{name}") for name in columns if name in stamp_by_col
    }
    latest_exprs = [
        f"max_by({quoted(name)}, {quoted(stamp_by_col[name])}) OVER ({full_window}) AS {aliases[name]}"
        for name in aliases
    ]
    ranked_sql = f"SELECT {', '.join(['*', *latest_exprs])}, row_number() OVER ({window}) AS _place FROM {source}"
    select_list = ", ".join(
        f"{aliases.get(name, quoted(name))} AS {quoted(name)}" for name in columns
    )
    return f"SELECT {select_list} FROM ({ranked_sql}) WHERE _place = 1"


def _set_at(name: str) -> str:
    return f"_{name}_set_at"
