"""Strict JSON parsing for payloads that may be truncated, malformed or not match the expected schema."""

import secrets

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_keys,
    schema_of_variant,
    size,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, VariantType

from tradeshelf.schemas import TEXT, columns

ANY_JSON = VariantType()

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_OPENING = secrets.token_hex(16)
_CLOSING = secrets.token_hex(16)


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in JSON objects parsed as variants, as the standard does. The last value is kept.

    Spark reads this setting at execution time, so it has to stay set in the session.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_strict(text: Column | str, schema: DataType) -> Column:
    """Parse ``text`` into a one-element array, or return null unless it is exactly one JSON value of ``schema``.

    ``from_json`` alone ignores trailing text, returns partial results and accepts a single object as an
    array. Wrapping the text in an envelope prevents all three: the parsed envelope must have exactly its two
    random sentinel keys, which input that closes it early cannot forge. Pass the result to ``explode`` to keep
    only valid documents or to ``explode_outer`` to keep every row; either way the text is parsed once.
    """
    envelope = from_json(
        concat(
            lit(f'{{"envelope":{{"{_OPENING}":['), text, lit(f'],"{_CLOSING}":[]}}}}')
        ),
        columns(envelope=MapType(TEXT, ArrayType(schema)), corrupt=TEXT),
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_envelope(parsed: Column) -> Column:
        documents = parsed["envelope"][_OPENING]
        is_intact = (
            map_keys(parsed["envelope"]) == lit([_OPENING, _CLOSING])
        ) & parsed["corrupt"].isNull()
        return when(
            is_intact & (size(documents) == 1) & get(documents, 0).isNotNull(),
            documents,
        )

    return get(transform(array(envelope), unwrap_envelope), 0)


def get_json_path(document: Column | str, path: str) -> Column:
    """Return the variant at a case-sensitive path. A missing path gives SQL null; a JSON null is preserved."""
    return try_variant_get(document, path, "variant")


def json_text(value: Column) -> Column:
    """Cast a JSON string to a Spark string. Return null for any other value."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_number(value: Column) -> Column:
    """Cast a JSON number to a double. Return null for any other value, including numeric strings."""
    return when(
        schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast("double"),
    )


def json_integer(value: Column) -> Column:
    """Cast a JSON integer that fits in 32 bits to an int. Return null for any other value."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("int"))


def is_json_object(value: Column) -> Column:
    """Return whether the value is a JSON object, or false if it is missing."""
    return coalesce(schema_of_variant(value).startswith("OBJECT"), lit(False))
