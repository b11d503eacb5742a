"""The star schema: mappings from cleaned listings to supplier and product rows, and their merge policies."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tradeshelf.cleaning.steps import get_arrival_order_columns
from tradeshelf.functions.text import parse_iso_date, short_hash
from tradeshelf.operators.dedup import keep_first
from tradeshelf.operators.merge import MergePolicy
from tradeshelf.operators.shape import conform_to_schema
from tradeshelf.schemas import PRODUCTS, SUPPLIERS, columns, select_fields

SUPPLIER_POLICY = MergePolicy(
    "supplier_id",
    replace=("last_seen",),
    replace_unless_null=("rating", "response_rate_pct"),
)
PRODUCT_POLICY = MergePolicy(
    "id",
    replace=("quality_score", "ingested_at"),
    replace_unless_null=("price", "price_usd"),
)

_LOADABLE_CONDITION = "id IS NOT NULL AND title IS NOT NULL AND supplier IS NOT NULL"


def filter_loadable(listings: DataFrame) -> DataFrame:
    """Return the listings with a non-null id, title and supplier. Empty strings are allowed."""
    return listings.filter(_LOADABLE_CONDITION)


def rejected(listings: DataFrame) -> DataFrame:
    """Return the listings to quarantine: those with a null id, title or supplier."""
    return listings.filter(f"NOT ({_LOADABLE_CONDITION})")


def supplier_rows(listings: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Build one supplier row per exact name and batch, taking all attributes from its first loadable listing.

    ``listings`` must be cleaned and include ``loaded_at``. The ``per`` columns identify a batch.
    """
    first_listings = keep_first(
        filter_loadable(listings),
        ["supplier", *per],
        get_arrival_order_columns(listings),
    )
    load_date = col("loaded_at").cast("date")
    derived = {
        "supplier_id": short_hash("supplier"),
        "name": col("supplier"),
        "first_seen": load_date,
        "last_seen": load_date,
    }
    return conform_to_schema(
        first_listings.withColumns(derived),
        columns(SUPPLIERS, select_fields(listings.schema, *per)),
    )


def product_rows(listings: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Build one product row per loadable listing, filling columns missing from the batch with null.

    The supplier key is a hash of the name, so the foreign key is derived without a join.
    """
    derived = {"supplier_id": short_hash("supplier"), "ingested_at": col("loaded_at")}
    if "listed_date" in listings.columns:
        derived["listed_date"] = parse_iso_date(col("listed_date"))
    return conform_to_schema(
        filter_loadable(listings).withColumns(derived),
        columns(PRODUCTS, select_fields(listings.schema, *per)),
    )


class TableModel(NamedTuple):
    """A merged table's schema, its merge policy, and the function that builds its rows from listings."""

    schema: StructType
    policy: MergePolicy
    make_rows: Callable[..., DataFrame]


MERGED_TABLES = {
    "suppliers": TableModel(SUPPLIERS, SUPPLIER_POLICY, supplier_rows),
    "products": TableModel(PRODUCTS, PRODUCT_POLICY, product_rows),
}
