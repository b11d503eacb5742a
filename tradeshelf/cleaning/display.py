"""Text formatting and normalisation for displaying listings and matching them across sources."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, substring, translate

from tradeshelf.functions.text import (
    collapse_space,
    content_key,
    format_price,
    format_location,
    parse_iso_date,
)
from tradeshelf.operators.joins import join_run_metadata


def add_page_key(listings_df: DataFrame) -> DataFrame:
    """Normalise title and supplier as page extraction does, and add the same content key as ``page_key``."""
    normalised_df = listings_df.withColumns(
        {
            "clean_title": collapse_space("title"),
            "clean_supplier": collapse_space("supplier"),
        }
    )
    return normalised_df.withColumn(
        "page_key", content_key("clean_title", "clean_supplier", "category")
    )


def build_display_fields(cleaned_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return each cleaned listing's formatted price and location, listing date, load timestamp and age at load."""
    listed_on = parse_iso_date(col("listed_date"))
    # Format via a string cast so DST gaps in the session time zone cannot shift the timezone-naive timestamp.
    load_timestamp = translate(
        substring(col("loaded_at").cast("string"), 1, 19), " -:", "_"
    )
    return join_run_metadata(cleaned_df, runs_df.select("run_id", "loaded_at")).select(
        "id",
        format_price(col("price"), col("unit")).alias("price_text"),
        format_location("city", "state").alias("place_text"),
        listed_on.alias("listed_on"),
        load_timestamp.alias("load_stamp"),
        datediff(col("loaded_at").cast("date"), listed_on).alias("age_days"),
    )
