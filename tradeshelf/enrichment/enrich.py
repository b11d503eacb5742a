"""Join lookup tables to listings. No enrichment step drops or duplicates rows."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    lit,
    struct,
    when,
)

from tradeshelf.cleaning.steps import coerce_numbers
from tradeshelf.enrichment.lookups import (
    COUNTRY_DEFAULTS,
    FALLBACK_RATES,
    country_facts,
    exchange_rates,
    summarize_phrase_lookups,
    related_words,
)
from tradeshelf.functions.numbers import finite, round_exact
from tradeshelf.functions.text import lookup_phrase
from tradeshelf.operators.joins import (
    join_lookup,
    join_run_metadata,
    join_summary,
    has_small_files,
)
from tradeshelf.operators.ranking import count_by
from tradeshelf.session import run_concurrently
from tradeshelf.sources.tables import Tables


@dataclass(frozen=True)
class Lookups:
    """Exchange rate, related word and country lookup tables, as returned by :mod:`tradeshelf.enrichment.lookups`."""

    rates: DataFrame
    words: DataFrame
    countries: DataFrame

    @classmethod
    def from_logs(cls, tables: Tables) -> "Lookups":
        """Build the lookup tables from logged API responses."""
        runs = tables.read("scrape_runs")
        tasks = [
            (exchange_rates, runs),
            (related_words, tables.read("keyword_responses")),
            (country_facts, runs),
        ]
        return cls(*run_concurrently(tables.spark, [partial(*task) for task in tasks]))


def convert_prices(listings: DataFrame, rates: DataFrame | None = None) -> DataFrame:
    """Add ``price_usd`` and ``price_eur`` using each run's exchange rates, or fallback rates if unavailable.

    ``price`` is converted as is. Call this before cleaning to keep converted amounts for out-of-range
    prices, or after cleaning to include prices parsed from text.
    """
    fallback_rates = {code.lower(): rate for code, rate in FALLBACK_RATES.items()}
    rate_columns = [f"{code}_rate" for code in fallback_rates]
    if rates is None:
        with_rates_df = listings.withColumns(dict.fromkeys(rate_columns, lit(None)))
    else:
        with_rates_df = join_run_metadata(
            listings, rates.select("run_id", *rate_columns)
        )
    price = finite(col("price"))
    amounts = {
        f"price_{code}": price * coalesce(f"{code}_rate", lit(rate))
        for code, rate in fallback_rates.items()
    }
    rounded_amounts = {name: round_exact(col(name), 2) for name in amounts}
    return (
        with_rates_df.withColumns(amounts)
        .withColumns(rounded_amounts)
        .drop(*rate_columns)
    )


def add_related_keywords(listings: DataFrame, words: DataFrame) -> DataFrame:
    """Add the title's lookup ``phrase`` and its ``related_keywords``, which default to an empty string."""
    keywords_df = words.select(
        "phrase", array_join("words", ", ").alias("related_keywords")
    )
    with_phrase_df = listings.withColumn("phrase", lookup_phrase("title"))
    if has_small_files(keywords_df):
        joined_df = join_lookup(with_phrase_df, broadcast(keywords_df), ["phrase"])
    else:
        # A large log may still aggregate to only a few phrases, which avoids shuffling the listings.
        joined_df = join_summary(with_phrase_df, keywords_df, ["phrase"])
    return joined_df.fillna({"related_keywords": ""})


def add_country(listings: DataFrame, countries: DataFrame) -> DataFrame:
    """Add ``country_region`` and ``country_subregion`` by run, using defaults for unmatched runs."""
    fields = ("region", "subregion")
    country = col("_country")
    joined_df = join_run_metadata(
        listings, countries.select("run_id", struct(*fields).alias("_country"))
    )
    return joined_df.withColumns(
        {
            f"country_{name}": when(country.isNull(), COUNTRY_DEFAULTS[name]).otherwise(
                country[name]
            )
            for name in fields
        }
    ).drop("_country")


def enrich(listings: DataFrame, lookups: Lookups) -> DataFrame:
    """Add foreign-currency prices, related keywords and country attributes."""
    return (
        listings.transform(coerce_numbers, ["price"])
        .transform(convert_prices, lookups.rates)
        .transform(add_related_keywords, lookups.words)
        .transform(add_country, lookups.countries)
        .drop("phrase")
    )


def find_pending_lookups(listings: DataFrame, responses: DataFrame) -> DataFrame:
    """Return title phrases without a valid response, with counts of affected listings and failed responses."""
    phrase_counts_df = count_by(
        listings, [lookup_phrase("title").alias("phrase")], "listings"
    )
    return (
        phrase_counts_df.join(summarize_phrase_lookups(responses), "phrase", "left")
        .filter("phrase IS NOT NULL AND answered IS NOT TRUE")
        .selectExpr("phrase", "listings", "coalesce(responses, 0) AS failed_responses")
    )
