"""Read and write the clean table as RFC 4180 CSV files compatible with standard parsers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tradeshelf.schemas import CLEAN_LISTINGS, PAGE_LISTINGS, TEXT, columns

# Escape quotes by doubling them instead of with a backslash, and preserve whitespace and line breaks
# in field values.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Multiline CSV files are not splittable and are read by a single task, so cap the file size.
ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, folder: str, null_marker: str = "") -> None:
    """Overwrite ``folder`` with ``df`` as CSV. Null and ``''`` are indistinguishable without a ``null_marker``."""
    options = {
        "nullValue": null_marker,
        "emptyValue": '""' if null_marker else "",
        **_CSV_OPTIONS,
    }
    df.write.mode("overwrite").options(maxRecordsPerFile=ROWS_PER_FILE, **options).csv(
        folder
    )


def read_csv(
    spark: SparkSession,
    folder: str,
    schema: StructType | None = None,
    null_marker: str = "",
) -> DataFrame:
    """Read CSV written by :func:`write_csv`. The schema defaults to the header columns with their clean-table types."""
    options = {
        "nullValue": null_marker,
        "multiLine": "true",
        "mode": "FAILFAST",
        **_CSV_OPTIONS,
    }
    if schema is None:
        known_types = {
            field.name: field.dataType for field in (*CLEAN_LISTINGS, *PAGE_LISTINGS)
        }
        header = spark.read.options(**options).csv(folder).columns
        schema = columns(**{name: known_types.get(name, TEXT) for name in header})
    return spark.read.schema(schema).options(**options).csv(folder)
