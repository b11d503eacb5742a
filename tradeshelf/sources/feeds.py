"""Combine listing records from sources with different schemas."""

from pyspark.sql import DataFrame

from tradeshelf.functions.numbers import nan_to_null
from tradeshelf.operators.shape import select_columns, union_by_name
from tradeshelf.schemas import LISTING


def combine_feeds(
    feed_df: DataFrame, file_records_df: DataFrame, page_listings_df: DataFrame
) -> DataFrame:
    """Union the three sources by column name, filling missing columns with null.

    ``feed``, ``origin_id`` and ``record_no`` record each row's provenance. Rows are not deduplicated.
    """
    table_df = feed_df.selectExpr(
        "'table' AS feed", "seq AS origin_id", "1 AS record_no", "*"
    )
    files_df = file_records_df.selectExpr("'file' AS feed", "file_id AS origin_id", "*")
    pages_df = page_listings_df.selectExpr(
        "'page' AS feed", "fetch_id AS origin_id", "card_no AS record_no", "*"
    )
    combined_df = select_columns(
        union_by_name([table_df, files_df, pages_df]),
        ["feed", "origin_id", "record_no", *LISTING.names],
    )
    return combined_df.withColumns(
        {
            name: nan_to_null(name)
            for name, dtype in combined_df.dtypes
            if dtype == "double"
        }
    )
