"""Read batch files that each contain one JSON array of listing records, with varying schemas."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    exists,
    explode_outer,
    forall,
    lit,
    posexplode_outer,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tradeshelf.functions.payloads import (
    ANY_JSON,
    allow_duplicate_json_keys,
    json_integer,
    parse_json_strict,
)
from tradeshelf.functions.text import parse_number
from tradeshelf.schemas import LISTING, TEXT, columns
from tradeshelf.storage import materialize

# Fields that may arrive as either JSON numbers or strings.
_NUMERIC_FIELDS = ("price", "rating", "response_rate_pct", "years_in_business")


def list_array_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load each ``*.json`` file in a folder as a row of ``file_id``, ``file_name`` and ``payload``."""
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.json").load(folder)
    )
    return files_df.select(
        xxhash64("path").alias("file_id"),
        col("_metadata.file_name"),
        col("content").cast("string").alias("payload"),
    )


def read_array_files(
    files_df: DataFrame, quarantine_dir: str, track_keys: Sequence[str] = ()
) -> DataFrame:
    """Parse files into typed records with a 1-based ``record_no``, and quarantine malformed files.

    A file is valid if its entire content is a JSON array of objects. Other files are written to ``quarantine_dir``
    with their name and payload. ``file_keys`` lists the ``track_keys`` present anywhere in the record's
    source file, even with a null value. Each file is parsed once, without a shuffle.
    """
    parsed_df = materialize(parse_files(files_df, track_keys), "files")
    unreadable_files(parsed_df).write.mode("overwrite").parquet(quarantine_dir)
    return extract_records(parsed_df)


def unreadable_files(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed files to quarantine from the output of :func:`parse_files`."""
    return parsed_df.filter("NOT readable").select("file_id", "file_name", "payload")


def extract_records(parsed_df: DataFrame) -> DataFrame:
    """Return the listing records from the output of :func:`parse_files`."""
    return parsed_df.filter("record_no IS NOT NULL").drop(
        "file_name", "readable", "payload"
    )


def parse_files(
    files_df: DataFrame, track_keys: Sequence[str] = (), carry: Sequence[str] = ()
) -> DataFrame:
    """Explode files into one row per record, passing through the ``carry`` columns.

    An empty or malformed file yields a single row with a null ``record_no``.
    """
    allow_duplicate_json_keys(files_df.sparkSession)
    # Only an untyped JSON value distinguishes a missing key from a null, and the number 5 from the string "5".
    untyped_fields = {"moq", *track_keys}
    schema = ArrayType(
        columns(
            **{
                name: ANY_JSON if name in untyped_fields else TEXT
                for name in LISTING.names
            }
        )
    )
    records = col("records")
    is_readable = col("readable")
    all_objects = coalesce(
        forall(records, lambda record: record.isNotNull()), lit(False)
    )
    present_keys = [
        when(exists(records[key], lambda value: value.isNotNull()), key)
        for key in track_keys
    ]
    return (
        files_df.withColumn(
            "records", explode_outer(parse_json_strict("payload", schema))
        )
        .withColumn("readable", all_objects)
        .withColumns(
            {
                "payload": when(~is_readable, col("payload")),
                "file_keys": array_compact(array(*present_keys).cast("array<string>")),
            }
        )
        .select(
            "*",
            posexplode_outer(when(is_readable, records)).alias("position", "record"),
        )
        .select(
            "file_id",
            "file_name",
            "readable",
            "payload",
            (col("position") + 1).alias("record_no"),
            *(_parse_field(name).alias(name) for name in LISTING.names),
            "file_keys",
            *carry,
        )
    )


def _parse_field(name: str) -> Column:
    value = col("record")[name]
    if name == "moq":
        return json_integer(value)
    text = value.cast("string")
    return parse_number(text) if name in _NUMERIC_FIELDS else text
