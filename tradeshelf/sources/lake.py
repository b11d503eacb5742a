"""The data lake: the history of clean batches, stored as Parquet partitioned by ``category`` and ``run_id``."""

from collections.abc import Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import StructType

from tradeshelf.schemas import CLEAN_LISTINGS, TEXT, columns
from tradeshelf.storage import BATCH_CODEC, list_children

LAKE_LISTINGS = columns(CLEAN_LISTINGS, run_id=TEXT)
# Files with at least this many rows don't need to be merged with others in their partition.
MIN_ROWS_PER_FILE = 1000


def write_lake(
    df: DataFrame,
    lake_dir: str,
    partition_column: str = "category",
    run_ids: Collection[str] | None = None,
    stored: bool = False,
) -> None:
    """Write clean rows with a ``run_id`` to the lake. Rewriting a run replaces all of its rows and no others.

    ``run_ids`` are the runs to overwrite, by default those in ``df``. Rows with a null or empty category go to
    Spark's default partition. A DataFrame without the partition column overwrites :func:`unpartitioned_folder`
    instead, leaving the lake unchanged.

    Set ``stored`` if ``df`` is cheap to rescan. Rows are then counted first so large partitions can skip the shuffle.
    """
    if partition_column not in df.columns:
        df.write.mode("overwrite").parquet(unpartitioned_folder(lake_dir))
        return
    spark = df.sparkSession
    partitions = [
        folder
        for category in list_children(spark, lake_dir)
        for folder in list_children(spark, category)
    ]
    if partitions and run_ids is None:
        run_ids = {row.run_id for row in df.select("run_id").distinct().collect()}
    previous_files = {
        path: list_children(spark, path)
        for path in partitions
        if unquote(path.rpartition("/run_id=")[2]) in run_ids
    }

    # Rebalancing writes one file per small partition and splits skewed partitions across tasks.
    keys = (partition_column, "run_id")
    rebalanced_df = (
        _rebalance_small_partitions(df, keys) if stored else df.hint("rebalance", *keys)
    )
    writer = rebalanced_df.write.partitionBy(*keys)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
        lake_dir, compression=BATCH_CODEC
    )
    for folder, files in previous_files.items():
        if list_children(spark, folder) == files:
            # The run no longer has rows in this category, so truncate the stale partition.
            df.drop(partition_column, "run_id").limit(0).write.mode(
                "overwrite"
            ).parquet(folder)


def unpartitioned_folder(lake_dir: str) -> str:
    """Return the sibling path that :func:`write_lake` uses for tables without the partition column."""
    return f"{lake_dir.rstrip('/')}_plain"


def read_lake(
    spark: SparkSession, lake_dir: str, schema: StructType = LAKE_LISTINGS
) -> DataFrame:
    """Read all batches. Columns missing from a batch are null; filters on partition columns prune partitions."""
    return spark.read.schema(schema).parquet(lake_dir)


def read_category(
    spark: SparkSession,
    lake_dir: str,
    category: str | None,
    schema: StructType = LAKE_LISTINGS,
) -> DataFrame:
    """Read one category's history using partition pruning. ``None`` and ``''`` select uncategorised rows."""
    return read_lake(spark, lake_dir, schema).filter(
        col("category").eqNullSafe(category or None)
    )


def _rebalance_small_partitions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Shuffle only the partitions that average fewer than ``MIN_ROWS_PER_FILE`` rows per input file.

    The average input file size bounds the number of large partitions, so they are safe to collect.
    """
    partition_hash = xxhash64(*keys)
    min_rows = MIN_ROWS_PER_FILE * max(len(df.inputFiles()), 1)
    large_partitions = (
        df.groupBy(partition_hash).count().filter(col("count") >= min_rows).collect()
    )
    is_large = partition_hash.isin([hash_value for hash_value, _ in large_partitions])
    return df.filter(is_large).union(df.filter(~is_large).hint("rebalance", *keys))
