"""Lookup tables parsed from logged API responses. Failed or malformed responses fall back instead of raising."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_join,
    bool_or,
    coalesce,
    col,
    count_distinct,
    explode,
    explode_outer,
    get,
    lit,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from tradeshelf.functions.payloads import (
    ANY_JSON,
    allow_duplicate_json_keys,
    is_json_object,
    get_json_path,
    json_number,
    json_text,
    parse_json_strict,
)
from tradeshelf.operators.dedup import keep_last
from tradeshelf.schemas import TEXT, columns

# Units of foreign currency per rupee, used when a run has no valid rate.
FALLBACK_RATES = {"USD": 0.012, "EUR": 0.011}
# Defaults for the marketplace's country, used for fields missing from the API response.
COUNTRY_DEFAULTS = {
    "region": "Asia",
    "subregion": "Southern Asia",
    "population": 1_400_000_000,
    "area": 3_287_263,
    "timezones": ["UTC+05:30"],
}

# Leaf fields are variants so that a value of the wrong type is skipped instead of coerced.
RATES_RESPONSE_SCHEMA = columns(
    result=TEXT, rates=columns(**dict.fromkeys(FALLBACK_RATES, ANY_JSON))
)
COUNTRY_RESPONSE_SCHEMA = ArrayType(ANY_JSON)
WORDS_RESPONSE_SCHEMA = ArrayType(ANY_JSON)


def exchange_rates(runs: DataFrame) -> DataFrame:
    """Return each run's ``usd_rate`` and ``eur_rate``, with flags marking fallback rates."""
    allow_duplicate_json_keys(runs.sparkSession)
    response = col("answer")
    rate_cols, fallback_flags = [], []
    for currency, fallback_rate in FALLBACK_RATES.items():
        quoted_rate = when(
            response["result"] == "success", json_number(response["rates"][currency])
        )
        rate_cols.append(
            coalesce(quoted_rate, lit(fallback_rate)).alias(f"{currency.lower()}_rate")
        )
        fallback_flags.append(
            quoted_rate.isNull().alias(f"{currency.lower()}_fallback")
        )
    parsed_df = runs.withColumn(
        "answer", explode_outer(parse_json_strict("fx_payload", RATES_RESPONSE_SCHEMA))
    )
    return parsed_df.select("run_id", *rate_cols, *fallback_flags)


def country_facts(runs: DataFrame) -> DataFrame:
    """Return each run's country attributes, parsed from the first element of its response.

    A missing key takes its default and an explicit null stays null. An invalid response yields only the default
    region and subregion.
    """
    allow_duplicate_json_keys(runs.sparkSession)
    country = get("answer", 0)

    def get_or_default(key: str, data_type: str) -> Column:
        value = get_json_path(country, f"$.{key}")
        return when(value.isNull(), lit(COUNTRY_DEFAULTS[key])).otherwise(
            value.try_cast(data_type)
        )

    is_valid = is_json_object(country)
    return runs.withColumn(
        "answer",
        explode_outer(parse_json_strict("country_payload", COUNTRY_RESPONSE_SCHEMA)),
    ).select(
        "run_id",
        get_or_default("region", "string").alias("region"),
        get_or_default("subregion", "string").alias("subregion"),
        when(is_valid, get_or_default("population", "bigint")).alias("population"),
        when(is_valid, get_or_default("area", "double")).alias("area_km2"),
        when(
            is_valid, array_join(get_or_default("timezones", "array<string>"), ", ")
        ).alias("timezones"),
    )


def related_words(responses: DataFrame) -> DataFrame:
    """Return the ``words`` and ``response_id`` of the latest valid JSON array response for each ``phrase``."""
    allow_duplicate_json_keys(responses.sparkSession)
    words = array_compact(
        transform("answer", lambda item: json_text(get_json_path(item, "$.word")))
    )
    valid_df = responses.withColumn(
        "answer", explode(parse_json_strict("payload", WORDS_RESPONSE_SCHEMA))
    )
    words_df = valid_df.select("phrase", words.alias("words"), "response_id")
    return keep_last(words_df, ["phrase"], ["response_id"])


def summarize_phrase_lookups(responses: DataFrame) -> DataFrame:
    """Count the logged ``responses`` for each ``phrase`` and set ``answered`` if any of them is valid."""
    allow_duplicate_json_keys(responses.sparkSession)
    is_valid = parse_json_strict("payload", WORDS_RESPONSE_SCHEMA).isNotNull()
    return responses.groupBy("phrase").agg(
        count_distinct("response_id").alias("responses"),
        bool_or(is_valid).alias("answered"),
    )
