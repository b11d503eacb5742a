"""Bucketed Parquet tables, which Spark can join and aggregate on the bucket key without a shuffle."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tradeshelf.operators.shape import sql_literal, quoted


@dataclass(frozen=True)
class Buckets:
    """A bucket spec: ``count`` hash buckets on the column ``key``."""

    key: str
    count: int

    @property
    def suffix(self) -> str:
        """The folder name suffix that encodes this bucket spec."""
        return f"-{self.count}-buckets-of-{self.key}"

    @classmethod
    def of_folder(cls, folder: str) -> "Buckets | None":
        """Parse the bucket spec from a folder name, or return ``None`` if it has none."""
        match = re.search(r"-(\d+)-buckets-of-(\w+)$", folder)
        return cls(match[2], int(match[1])) if match else None

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket. Spark skips the shuffle for DataFrames from :meth:`read`."""
        return df.repartition(self.count, self.key)

    def write(self, df: DataFrame, folder: str) -> None:
        """Write ``df`` to a new folder. Calling :meth:`arrange` first yields one sorted file per bucket."""
        with _temporary_catalog_table(df.sparkSession) as name:
            df.write.bucketBy(self.count, self.key).sortBy(self.key).saveAsTable(
                name, format="parquet", path=folder
            )

    def read(self, spark: SparkSession, schema: StructType, folder: str) -> DataFrame:
        """Read a folder that was written with this bucket spec."""
        with _temporary_catalog_table(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet "
                f"CLUSTERED BY ({quoted(self.key)}) INTO {self.count} BUCKETS LOCATION {sql_literal(folder)}"
            )
            return spark.table(name)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only through the catalog. The table is external, so dropping it keeps the files.
    """
    name = f"tradeshelf_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
