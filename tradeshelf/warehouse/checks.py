"""Warehouse constraint checks and detection of stale derived columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tradeshelf.cleaning.rules import DEFAULT_RULES, CleaningRules
from tradeshelf.functions.numbers import clamp, nan_to_null
from tradeshelf.functions.text import parse_iso_date
from tradeshelf.operators.constraints import (
    RowRule,
    find_rule_violations,
    find_foreign_key_violations,
    not_null,
    find_duplicate_keys,
)
from tradeshelf.operators.shape import union_by_name

# Non-nullable columns of each table, with the primary key first.
REQUIRED_COLUMNS = {"suppliers": ("supplier_id", "name"), "products": ("id", "title")}


def find_key_violations(
    table_name: str, df: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Find duplicate or null keys, and null names or titles, in ``suppliers`` or ``products`` rows."""
    required = REQUIRED_COLUMNS[table_name]
    key = required[0]
    return find_duplicate_keys(df, key, per).unionByName(
        find_rule_violations(df, key, [not_null(name) for name in required])
    )


def find_orphan_products(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Find products that reference a supplier missing from ``suppliers``."""
    return find_foreign_key_violations(
        products, "id", "supplier_id", suppliers, "unknown_supplier"
    )


def find_batch_violations(batch: DataFrame) -> DataFrame:
    """Find listings with a null title or supplier, or an unparseable ``listed_date``."""
    listed_date = col("listed_date")
    invalid_date_rule = RowRule(
        "bad_listed_date",
        listed_date.isNotNull() & parse_iso_date(listed_date).isNull(),
        "listed_date",
    )
    return find_rule_violations(
        batch, "id", [not_null("title"), not_null("supplier"), invalid_date_rule]
    )


def build_violation_report(
    batch: DataFrame, suppliers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return all constraint violations in a staged batch and the stored tables, labeled by ``table_name``."""
    violations = [
        ("batch", find_batch_violations(batch)),
        ("stored_suppliers", find_key_violations("suppliers", suppliers)),
        ("stored_products", find_key_violations("products", products)),
        ("stored_products", find_orphan_products(products, suppliers)),
    ]
    return union_by_name(
        df.select(lit(table_name).alias("table_name"), "*")
        for table_name, df in violations
    )


def find_stale_prices(
    products: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Find products whose bucket or anomaly flag no longer matches their price. Merges update neither column."""
    return products.select(
        "id",
        "price",
        "price_bucket",
        due_bucket(rules).alias("due_bucket"),
        (~due_bucket(rules).eqNullSafe(col("price_bucket"))).alias("stale_bucket"),
        stale_flag(rules).alias("stale_flag"),
    ).filter("stale_bucket OR stale_flag")


def due_bucket(rules: CleaningRules) -> Column:
    """Return the expected bucket for a stored price. Out-of-range prices are clamped to the nearest bucket."""
    buckets = rules.price_buckets
    return buckets.label(
        clamp(nan_to_null("price"), buckets.edges[0], buckets.edges[-2])
    )


def stale_flag(rules: CleaningRules) -> Column:
    """Return whether a product is flagged as an anomaly although its price is now in range. Never null."""
    return (col("price_anomaly") & col("price").between(*rules.price_range)).eqNullSafe(
        True
    )
