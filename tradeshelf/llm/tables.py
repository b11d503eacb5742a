"""The corpus tables, and the intermediate tables that the operators keep on shared storage."""

from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tradeshelf.storage import materialize, release, size_in_bytes

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ROW_GROUP_BYTES = 128 * 2**20

_intermediates: ContextVar[list[DataFrame]] = ContextVar("intermediates")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``NAME.parquet`` of a folder, with whatever columns it has."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_texts(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """As :func:`read_table`, for rows that are costly to work on.

    A lone file of one row group would be read by one task, so its rows are dealt out to all cores.
    """
    rows = read_table(spark, folder, name)
    if (
        len(rows.inputFiles()) == 1
        and size_in_bytes(spark, f"{folder}/{name}.parquet") <= ROW_GROUP_BYTES
    ):
        return rows.repartition(spark.sparkContext.defaultParallelism)
    return rows


def store(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the cluster's shared folder and return that table.

    Nothing is ever recomputed from the shuffles behind a written table, so Spark is told to free their files
    when the write ends. Otherwise every pass over the corpus would stay on the executors' disks.
    """
    settings = rows.sparkSession.conf
    before = settings.get(SHUFFLE_CLEANUP_SETTING)
    settings.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        table = materialize(rows, label)
    finally:
        settings.set(SHUFFLE_CLEANUP_SETTING, before)
    _intermediates.get([]).append(table)
    return table


def stores_its_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let a step :func:`store` what it returns, and then free the tables that it stored on the way."""

    @wraps(step)
    def run(*arguments: object, **named: object) -> DataFrame:
        own: list[DataFrame] = []
        outer = _intermediates.set(own)
        try:
            result = store(step(*arguments, **named), step.__name__.strip("_"))
            own.pop()
        finally:
            _intermediates.reset(outer)
            release(*own)
        _intermediates.get([]).append(result)
        return result

    return run
