"""Spark session defaults and concurrent submission of independent jobs."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Lookup joins rely on AQE to choose broadcast joins from runtime sizes and to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep batches small: a row can contain an entire page or file, and each task holds a full batch in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1024",
    # The JVM does not JIT-compile larger methods, so fall back to per-operator codegen above this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A run has a few hundred stages, and later runs and micro-batches can reuse their compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The jobs add no JARs, and a per-session class loader slows down every compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TRANSFER_BYTES = 4 * 2**20


def build_session(
    app_name: str = "tradeshelf", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults, overridden by ``settings``.

    Cluster size, shuffle partitions and ``spark.checkpoint.dir`` are left to the deployment.
    """
    options = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Cap the byte size of Arrow batches sent to Python, unless the session already sets a limit."""
    if spark.conf.get(TRANSFER_SETTING, None) is None:
        spark.conf.set(TRANSFER_SETTING, TRANSFER_BYTES)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], at_once: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle.

    Waits for all actions, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
