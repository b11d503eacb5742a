"""Listing cleaning transformations. Only deduplication shuffles; all other steps also support streaming."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    from_json,
    isnan,
    isnotnull,
    lit,
    rint,
    try_element_at,
    when,
)

from tradeshelf.cleaning.rules import DEFAULT_RULES, CleaningRules
from tradeshelf.functions.numbers import clamp, nan_to_null
from tradeshelf.functions.text import parse_number, parse_price, strip_space
from tradeshelf.operators.dedup import (
    keep_first,
    keep_first_in_place,
    keep_first_of_few_repeats,
)
from tradeshelf.operators.shape import conform_to_schema
from tradeshelf.schemas import (
    CLEAN_FIELDS,
    LISTING,
    SCHEMA_VERSION,
    columns,
    select_fields,
)

# Columns added during cleaning if missing from a batch. Other missing columns are not added.
CORE_FIELDS = (
    "category",
    "price_raw",
    "price",
    "currency",
    "city",
    "state",
    "location",
)
NUMERIC_FIELDS = ("price", "rating", "response_rate_pct", "years_in_business")
# Sort keys for records from the feed, search pages and input files, respectively.
_ARRIVAL_ORDER_KEYS = (("seq",), ("fetch_id", "card_no"), ("file_id", "record_no"))


def get_arrival_order_columns(listings: DataFrame) -> tuple[str, ...]:
    """Return the columns that define arrival order, since DataFrames have no inherent row order."""
    available_columns = set(listings.columns)
    for order_columns in _ARRIVAL_ORDER_KEYS:
        if available_columns.issuperset(order_columns):
            return order_columns
    raise ValueError(
        f"listings need one of these sets of ordering columns: {_ARRIVAL_ORDER_KEYS}"
    )


def deduplicate(
    listings: DataFrame,
    per: Sequence[str] = (),
    few_repeats: bool = False,
    in_place: bool = False,
) -> DataFrame:
    """Keep the first full record for each id within each batch identified by the ``per`` columns.

    ``few_repeats`` and ``in_place`` are performance hints: both trade extra scans for a smaller shuffle without
    changing the result. ``in_place`` requires listings read directly from Parquet files.
    """
    dedup_fn = (
        keep_first_in_place
        if in_place
        else keep_first_of_few_repeats if few_repeats else keep_first
    )
    return dedup_fn(listings, ["id", *per], get_arrival_order_columns(listings))


def add_core_fields(listings: DataFrame) -> DataFrame:
    """Add any missing :data:`CORE_FIELDS` as null columns."""
    missing_fields = [name for name in CORE_FIELDS if name not in listings.columns]
    return listings.withColumns(
        {name: lit(None).cast(LISTING[name].dataType) for name in missing_fields}
    )


def coerce_numbers(
    listings: DataFrame, fields: Sequence[str] = NUMERIC_FIELDS
) -> DataFrame:
    """Convert ``fields`` to numbers, replacing NaN and unparseable strings with null."""
    converters = {"string": parse_number, "double": nan_to_null, "float": nan_to_null}
    to_convert = [
        (name, dtype)
        for name, dtype in listings.dtypes
        if name in fields and dtype in converters
    ]
    return listings.withColumns(
        {name: converters[dtype](col(name)) for name, dtype in to_convert}
    )


def repair_prices(
    listings: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Parse missing prices from ``price_raw``, flag and null out-of-range prices, and bucket the rest."""
    price = col("price")
    in_range = price.between(*rules.price_range)
    return (
        listings.withColumn(
            "price", coalesce(nan_to_null(price), parse_price("price_raw"))
        )
        .withColumns(
            {
                "price": when(in_range, price),
                "price_anomaly": coalesce(~in_range, lit(False)),
                "currency": coalesce("currency", lit(rules.default_currency)),
            }
        )
        .withColumn("price_bucket", rules.price_buckets.label(price))
    )


def label_and_locate(
    listings: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Label the category (unknown slugs pass through), trim place names and map the state to a region."""
    state_to_region = {
        state: region
        for region, states in rules.region_states.items()
        for state in states
    }
    return listings.withColumns(
        {name: strip_space(name) for name in ("city", "state", "location")}
    ).withColumns(
        {
            "category_label": coalesce(
                map_lookup("category", rules.category_labels), "category"
            ),
            "region": coalesce(
                map_lookup("state", state_to_region), lit(rules.default_region)
            ),
        }
    )


def grade_supplier_signals(
    listings: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Clamp the rating and bucket the response rate and years in business, skipping missing columns."""
    updates = {}
    if "rating" in listings.columns:
        updates["rating"] = when(
            ~isnan("rating"), clamp(col("rating"), *rules.rating_range)
        )
    if "response_rate_pct" in listings.columns:
        updates["response_tier"] = rules.response_tiers.label(col("response_rate_pct"))
    if "years_in_business" in listings.columns:
        updates["supplier_maturity"] = rules.maturity_bands.label(
            col("years_in_business")
        )
    return listings.withColumns(updates)


def get_optional_scored_fields(rules: CleaningRules = DEFAULT_RULES) -> list[str]:
    """Return the fields that count towards the quality score only when present in the batch."""
    return [name for name in rules.scored_fields if name not in CORE_FIELDS]


def score_completeness(
    listings: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``quality_score``: the percentage of scored fields that are non-null, to one decimal place.

    Records are not penalised for fields their source never provides. This covers columns missing from the
    DataFrame and, for records read from input files, optional fields not listed in ``file_keys``.
    """
    fields = [name for name in rules.scored_fields if name in listings.columns]
    optional_fields = (
        get_optional_scored_fields(rules) if "file_keys" in listings.columns else []
    )
    expected_flags = (
        array_contains("file_keys", name).cast("int") if name in optional_fields else 1
        for name in fields
    )
    non_null_count = sum(isnotnull(name).cast("int") for name in fields)
    scored_df = listings.withColumn(
        "quality_score", rint(non_null_count * 1000.0 / sum(expected_flags)) / 10
    )
    return scored_df.drop("file_keys") if "file_keys" in listings.columns else scored_df


def tag_schema(listings: DataFrame) -> DataFrame:
    """Add ``schema_version`` and conform listing fields to the schema's order and types, after any extra columns.

    This lets batches from every source share one data lake and one CSV layout.
    """
    updates = {"schema_version": lit(SCHEMA_VERSION)}
    if ("years_in_business", "double") in listings.dtypes:
        updates["years_in_business"] = rint("years_in_business")
    extra_columns = [
        name for name in listings.columns if name not in CLEAN_FIELDS.names
    ]
    fields = [
        name
        for name in CLEAN_FIELDS.names
        if name in updates or name in listings.columns
    ]
    return conform_to_schema(
        listings.withColumns(updates),
        columns(
            select_fields(listings.schema, *extra_columns),
            select_fields(CLEAN_FIELDS, *fields),
        ),
    )


def clean_rows(listings: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Apply every cleaning step except deduplication. Columns outside the listing schema pass through."""
    return (
        listings.transform(add_core_fields)
        .transform(coerce_numbers)
        .transform(repair_prices, rules)
        .transform(label_and_locate, rules)
        .transform(grade_supplier_signals, rules)
        .transform(score_completeness, rules)
        .transform(tag_schema)
    )


def clean(
    listings: DataFrame, rules: CleaningRules = DEFAULT_RULES, per: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate and clean one batch, or multiple batches identified by the ``per`` columns."""
    return clean_rows(deduplicate(listings, per), rules)


def map_lookup(column: str, mapping: Mapping[str, str]) -> Column:
    """Look up a column's values in a small map literal, which Spark parses once during query planning."""
    return try_element_at(
        from_json(lit(json.dumps(dict(mapping))), "map<string, string>"), column
    )
