"""The landing zone: raw records stored as UTF-8 JSON Lines, one folder per batch.

Uncompressed files are splittable and gzipped files are capped in size, so batches of any size are written and read
in parallel. The readers support both formats.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.readwriter import DataFrameWriter
from pyspark.sql.types import StructType

from tradeshelf import storage
from tradeshelf.functions.numbers import finite
from tradeshelf.schemas import RAW_LISTINGS, TEXT, columns

_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}
# Every record repeats its field names, so uncompressed JSON would be by far the largest output of a run.
_GZIP_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "200000"}
_SCHEMA_FILE = "_columns"


def batch_folder(landing_dir: str, batch: str) -> str:
    """Return the partition path of a batch."""
    return f"{landing_dir}/batch={batch}"


def land_batch(df: DataFrame, landing_dir: str, batch: str) -> None:
    """Write ``df`` as one batch of gzipped JSON files, overwriting the batch if it exists."""
    folder = batch_folder(landing_dir, batch)
    _json_writer(df).options(**_GZIP_OPTIONS).json(folder)
    storage.write_text(
        df.sparkSession, f"{folder}/{_SCHEMA_FILE}", df.schema.toNullable().toDDL()
    )


def land_batches(df: DataFrame, landing_dir: str, batch: Column) -> None:
    """Write multiple batches in one pass, overwriting only those present in ``df``."""
    writer = _json_writer(df.withColumn("batch", batch))
    writer.partitionBy("batch").option("partitionOverwriteMode", "dynamic").json(
        landing_dir
    )


def read_landed(spark: SparkSession, schema: StructType, *folders: str) -> DataFrame:
    """Read an entire landing zone or individual batch folders."""
    return (
        spark.read.schema(columns(schema, batch=TEXT))
        .options(**_JSON_OPTIONS)
        .json(list(folders))
        .drop("batch")
    )


def read_all_batches(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read all landed batches, which must share a schema. Batches without a schema file use ``RAW_LISTINGS``."""
    folders = [
        folder
        for folder in storage.list_children(spark, landing_dir)
        if "/batch=" in folder[len(landing_dir) :]
    ]
    schema_paths = (f"{folder}/{_SCHEMA_FILE}" for folder in folders)
    default_ddl = RAW_LISTINGS.toDDL()
    ddls = {
        storage.read_text(spark, path) if storage.exists(spark, path) else default_ddl
        for path in schema_paths
    }
    if len(ddls) != 1:
        raise ValueError(
            f"{landing_dir} must hold batches of exactly one kind, not of {len(ddls)}"
        )
    return read_landed(spark, StructType.fromDDL(ddls.pop()), *folders)


def _json_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that replaces NaN and infinity with null, since JSON cannot represent them."""
    finite_columns = {
        name: finite(col(name)) for name, dtype in df.dtypes if dtype == "double"
    }
    return (
        df.withColumns(finite_columns).write.mode("overwrite").options(**_JSON_OPTIONS)
    )
