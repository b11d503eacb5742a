"""Unique key, not-null and foreign key constraints, which Parquet does not enforce.

Each check returns its violations as ``rule``, the violating row's key as ``id``, and ``bad_value``.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from tradeshelf.operators.joins import join_lookup, join_summary, has_small_files
from tradeshelf.operators.shape import union_by_name


class ConstraintError(ValueError):
    """Raised when data violates a constraint and must not be published."""


@dataclass(frozen=True)
class RowRule:
    """A named row-level rule: the condition that flags a violation and the column to report as ``bad_value``."""

    name: str
    broken: Column
    bad_value: str | None = None


def not_null(column: str) -> RowRule:
    """Return a rule that requires ``column`` to be non-null."""
    return RowRule(f"null_{column}", col(column).isNull())


def find_rule_violations(
    df: DataFrame, key: str, rules: Sequence[RowRule]
) -> DataFrame:
    """Return one row per input row and violated rule, evaluating all rules in a single scan."""

    def build_violation(rule: RowRule) -> Column:
        bad_value = col(rule.bad_value) if rule.bad_value else lit(None)
        fields = struct(
            lit(rule.name).alias("rule"),
            col(key).alias("id"),
            bad_value.cast("string").alias("bad_value"),
        )
        return when(rule.broken, fields)

    invalid_df = df.filter(reduce(operator.or_, (rule.broken for rule in rules)))
    return invalid_df.select(inline(array(*map(build_violation, rules)))).filter(
        "rule IS NOT NULL"
    )


def find_duplicate_keys(df: DataFrame, key: str, per: Sequence[str] = ()) -> DataFrame:
    """Return one row per duplicate key within each ``per`` group, with its row count as ``bad_value``."""
    rule = RowRule(
        f"repeated_{key}", (col("count") > 1) & col(key).isNotNull(), "count"
    )
    return find_rule_violations(df.groupBy(key, *per).count(), key, [rule])


def find_foreign_key_violations(
    df: DataFrame, key: str, foreign_key: str, parent_df: DataFrame, name: str
) -> DataFrame:
    """Return a violation for each row whose non-null ``foreign_key`` is missing from the stored table ``parent_df``.

    Many rows share a foreign key, so only the distinct values are shuffled when the parent is too large to broadcast.
    """
    child_df = df.select(key, foreign_key).filter(isnotnull(foreign_key))
    parent_keys_df = parent_df.select(foreign_key)
    if has_small_files(parent_keys_df):
        orphans_df = join_lookup(
            child_df, broadcast(parent_keys_df), [foreign_key], "left_anti"
        )
    else:
        missing_keys_df = (
            child_df.select(foreign_key)
            .distinct()
            .join(parent_keys_df, foreign_key, "left_anti")
        )
        orphans_df = join_summary(child_df, missing_keys_df, [foreign_key], "left_semi")
    return find_rule_violations(
        orphans_df, key, [RowRule(name, lit(True), foreign_key)]
    )


def require_none(violations: Sequence[DataFrame]) -> None:
    """Run the checks as one job and raise :class:`ConstraintError` if there are any violations."""
    if not violations:
        return
    summary_df = union_by_name(violations).groupBy("rule").agg(count("*"), F.min("id"))
    messages = [
        f"{rule}: {row_count} (such as {example_id!r})"
        for rule, row_count, example_id in summary_df.collect()
    ]
    if messages:
        raise ConstraintError("; ".join(sorted(messages)))
