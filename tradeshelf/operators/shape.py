"""Helpers for selecting columns by name and aligning DataFrames to a declared schema."""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "{": r"\u007B", "}": r"\u007D"})


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal. Braces are escaped to prevent variable substitution."""
    return "'" + text.translate(_ESCAPES) + "'"


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select columns by exact name. On wide tables this builds the plan much faster than ``select``."""
    return df.selectExpr(*map(quoted, columns))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns by name. Missing columns and values that fail to cast become null."""
    source_types = {field.name: field.dataType for field in df.schema}

    def cast_field_sql(field: StructField) -> str:
        name = quoted(field.name)
        if source_types.get(field.name) == field.dataType:
            return name
        value = name if field.name in source_types else "NULL"
        return f"try_cast({value} AS {field.dataType.simpleString()}) AS {name}"

    return df.selectExpr(*map(cast_field_sql, schema))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
