"""Shared storage utilities for small control files, scratch folders and materialized intermediate tables.

Paths are resolved through the Hadoop FileSystem API, so they can point to any storage the cluster can access.
"""

import tempfile
import uuid
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Codec for the Parquet copies of a batch. It compresses IDs and text much better than the default, Snappy.
BATCH_CODEC = "zstd"

# Maps each DataFrame materialized by this process to its scratch folder.
_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves the same way in later sessions."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted paths of a folder's direct children, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(f"{folder}/{status.getPath().getName()}" for status in statuses)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files under a path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 control file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 control file, overwriting it if it exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a control file atomically by renaming a temporary file. Raises ``FileExistsError`` if it already exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_text(spark, temp_path, text)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve_hadoop_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(path)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder under the shared checkpoint directory. It is deleted when the application exits."""
    folder = f"{_get_checkpoint_dir(spark)}/tradeshelf-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def output_folder(spark: SparkSession, name: str, parent: str | None = None) -> str:
    """Return a job's output path under ``parent`` (default: a scratch folder). Nothing else in ``parent`` is modified."""
    return f"{parent or scratch_folder(spark, name)}/{name}"


def materialize(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a temporary Parquet table and return a DataFrame that reads it back.

    This truncates the lineage and survives executor loss. Unlike caching, it also allows column pruning
    for each consumer and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, label)
    df.write.parquet(f"{folder}/{label}", compression=compression)
    materialized_df = spark.read.schema(df.schema).parquet(f"{folder}/{label}")
    _MATERIALIZED_FOLDERS[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the scratch folders of DataFrames returned by :func:`materialize`. They must not be read afterwards.

    Other DataFrames are ignored, so only data created by this process can be deleted.
    """
    for df in dfs:
        if folder := _MATERIALIZED_FOLDERS.pop(df, None):
            fs, hadoop_path = _resolve_hadoop_path(df.sparkSession, folder)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tradeshelf-"))
    return sc.getCheckpointDir()


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
