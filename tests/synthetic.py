"""Synthetic test listings, generated on the executors to avoid transferring data from the driver."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    expr,
    format_string,
    get,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from tradeshelf.functions.text import content_key, format_price, format_location
from tradeshelf.operators.shape import conform_to_schema
from tradeshelf.schemas import RAW_LISTINGS


@dataclass(frozen=True)
class CategoryProfile:
    """Products, units and price range (INR) for a category."""

    products: tuple[str, ...]
    units: tuple[str, ...]
    price_range: tuple[int, int]


# Synthetic products and units, with each category's price range in INR.
CATEGORY_PROFILES = {
    "industrial-machinery": CategoryProfile(
        ("Jaw Crusher", "Boiler", "Hoist"), ("pc", "line"), (15_000, 4_500_000)
    ),
    "electronics-components": CategoryProfile(
        ("Relay Board", "Toroid Coil", "Heat Sink"), ("pc", "reel"), (50, 85_000)
    ),
    "textile-fabric": CategoryProfile(
        ("Jute Canvas", "Poplin Bolt", "Fleece Lining"), ("mtr", "bale"), (80, 1_500)
    ),
    "agriculture-equipment": CategoryProfile(
        ("Disc Harrow", "Hay Baler", "Milk Chiller"), ("pc", "rig"), (2_500, 850_000)
    ),
    "construction-materials": CategoryProfile(
        ("Purlin", "Paver Brick", "Wall Putty"), ("sack", "tonne"), (120, 95_000)
    ),
}
# Fraction of listings in which each field is null.
NULL_RATES = {
    "price": 0.08,
    "rating": 0.30,
    "response_rate_pct": 0.15,
    "response_time": 0.20,
    "certification": 0.375,
    "years_in_business": 0.20,
}
_CITY_TO_STATE = {
    "Panaji": "Goa",
    "Udaipur": "Rajasthan",
    "Amritsar": "Punjab",
    "Dehradun": "Uttarakhand",
    "Mysuru": "Karnataka",
    "Madurai": "Tamil Nadu",
    "Cuttack": "Odisha",
    "Raipur": "Chhattisgarh",
}


def generate_listings(
    searches_df: DataFrame,
    as_of: datetime,
    per_search: int = 120,
    seed: int = 42,
    profiles: Mapping[str, CategoryProfile] = CATEGORY_PROFILES,
) -> DataFrame:
    """Generate ``per_search`` raw records for each distinct ``term`` whose ``category`` is in ``profiles``.

    Random values are derived from a hash of the seed, term, record index and field name, so the output is
    deterministic across partitionings and task retries.
    """

    def random_int(field: str, low: int, high: int) -> Column:
        return expr(f"pmod(xxhash64(seq, '{field}'), {high - low + 1}) + {low}")

    def random_choice(field: str, options: Sequence) -> Column:
        return get(
            lit(list(options)), random_int(field, 0, len(options) - 1).cast("int")
        )

    def build_offer(profile: CategoryProfile) -> Column:
        price_paise = random_int(
            "price", profile.price_range[0] * 100, profile.price_range[1] * 100
        )
        product = random_choice("product", profile.products)
        unit = random_choice("unit", profile.units)
        return struct(
            product.alias("product"),
            unit.alias("unit"),
            (price_paise / 100).alias("price"),
        )

    offers = [
        when(col("category") == name, build_offer(profile))
        for name, profile in profiles.items()
    ]
    random_columns = {
        "title": format_string("%s Mk %d", "offer.product", random_int("mark", 1, 999)),
        "price": col("offer.price"),
        "unit": col("offer.unit"),
        "moq": random_choice("moq", (1, 5, 10, 25, 50, 100, 500)),
        "supplier": format_string(
            "Sample Trader %04d", random_int("supplier", 1, 2000)
        ),
        "city": random_choice("place", list(_CITY_TO_STATE)),
        "state": random_choice("place", list(_CITY_TO_STATE.values())),
        "rating": random_int("rating", 30, 50) / 10,
        "response_rate_pct": random_int("response_rate_pct", 50, 100),
        "response_time": random_choice(
            "response_time", ("Same day", "Next day", "About a week")
        ),
        "certification": random_choice(
            "certification", ("LabPass", "SafeMark", "GreenSeal")
        ),
        "years_in_business": random_int("years_in_business", 1, 35),
        "listed_date": date_sub(
            lit(as_of.date()), random_int("age", 0, 365).cast("int")
        ),
    }
    for name, null_rate in NULL_RATES.items():
        random_columns[name] = when(
            random_int(f"lacks {name}", 0, 999) >= null_rate * 1000,
            random_columns[name],
        )
    derived_columns = {
        "id": content_key("title", "supplier", "city"),
        "price_raw": format_price(col("price"), col("unit")),
        "location": format_location("city", "state"),
        "url": format_string("https://sample.example/item/%016x", "seq"),
        "currency": lit("INR"),
        "source": lit("synthetic"),
        "run_id": lit("synthetic"),
        "scraped_at": lit(as_of.isoformat()),
    }
    indices_df = _generate_record_indices(
        searches_df.filter(col("category").isin(list(profiles))), per_search, seed
    )
    listings_df = (
        indices_df.withColumn("offer", coalesce(*offers))
        .withColumns(random_columns)
        .withColumns(derived_columns)
    )
    return conform_to_schema(listings_df, RAW_LISTINGS)


def _generate_record_indices(
    searches_df: DataFrame, per_search: int, seed: int, block_size: int = 10_000
) -> DataFrame:
    """Return one row per record to generate. Blocks are repartitioned first so a few large searches still use all executors."""
    block_starts = explode(sequence(lit(0), lit(per_search), lit(block_size)))
    blocks_df = (
        searches_df.select("term", "category")
        .distinct()
        .withColumn("start", block_starts)
    )
    return (
        blocks_df.repartition(
            searches_df.sparkSession.sparkContext.defaultParallelism, "term", "start"
        )
        .withColumn(
            "record_no",
            expr(
                f"explode(sequence(start, least(start + {block_size - 1}L, {per_search})))"
            ),
        )
        .filter(col("record_no") < per_search)
        .select("category", xxhash64(lit(seed), "term", "record_no").alias("seq"))
    )
