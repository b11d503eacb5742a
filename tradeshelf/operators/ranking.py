"""Counts and top-k reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc


def count_by(df: DataFrame, keys: Sequence[Column | str], count_col: str) -> DataFrame:
    """Return the row count per key in a column named ``count_col``."""
    return df.groupBy(*keys).agg(count("*").alias(count_col))


def top_k(df: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order``, ranked from 1 in ``place``. Each task keeps only ``k`` rows."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(row_number.alias("place"), "*")


def most_frequent(df: DataFrame, column: str, count_col: str, k: int) -> DataFrame:
    """Return the ``k`` most frequent values of ``column`` with their counts, breaking ties by ascending value."""
    return top_k(count_by(df, [column], count_col), [desc(count_col), column], k)
