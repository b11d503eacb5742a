"""Enrichment jobs that read from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from tradeshelf.cleaning.steps import coerce_numbers, deduplicate
from tradeshelf.enrichment import enrich, lookups
from tradeshelf.sources.tables import Tables


def fx_rates_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's exchange rates, with flags marking fallback rates."""
    return lookups.exchange_rates(Tables(spark, data_dir).read("scrape_runs"))


def country_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's country attributes, with defaults for missing fields."""
    return lookups.country_facts(Tables(spark, data_dir).read("scrape_runs"))


def keywords_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the related-words lookup to one row per word, numbered from 1 within each phrase."""
    words_df = lookups.related_words(Tables(spark, data_dir).read("keyword_responses"))
    exploded_df = words_df.select("*", posexplode("words").alias("position", "word"))
    return exploded_df.selectExpr(
        "phrase", "position + 1 AS word_no", "word", "response_id"
    )


def convert_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raw price to USD and EUR using its run's exchange rates."""
    raw_df = Tables(spark, data_dir).read("raw_listings")
    return enrich.convert_prices(raw_df, fx_rates_from_json(spark, data_dir)).select(
        "seq", "price_usd", "price_eur"
    )


def attach_related_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup phrase and related keywords for each raw record."""
    tables = Tables(spark, data_dir)
    words_df = lookups.related_words(tables.read("keyword_responses"))
    return enrich.add_related_keywords(tables.read("raw_listings"), words_df).select(
        "seq", "phrase", "related_keywords"
    )


def enrich_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each raw record with foreign-currency prices, related keywords and country attributes."""
    tables = Tables(spark, data_dir)
    raw_df = coerce_numbers(tables.read("raw_listings").drop("scraped_at"))
    return enrich.enrich(raw_df, enrich.Lookups.from_logs(tables))


def keyword_lookup_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct title phrases that still need a related-words request."""
    tables = Tables(spark, data_dir)
    return enrich.find_pending_lookups(
        deduplicate(tables.read("raw_listings")), tables.read("keyword_responses")
    )
