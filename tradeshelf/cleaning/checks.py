"""Cleaning metrics and id uniqueness checks."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    sha2,
    struct,
    to_json,
    unhex,
)

from tradeshelf.cleaning.steps import coerce_numbers
from tradeshelf.functions.numbers import percent, round_half_even
from tradeshelf.operators.constraints import ConstraintError
from tradeshelf.operators.joins import join_lookup
from tradeshelf.operators.ranking import count_by
from tradeshelf.schemas import LISTING
from tradeshelf.session import run_concurrently

log = logging.getLogger(__name__)


def priced_pct() -> Column:
    """Return an aggregate for the percentage of rows with a non-null price, rounded to one decimal place."""
    return round_half_even(percent(count("price"), count("*")), 1)


def mean_quality_score() -> Column:
    """Return an aggregate for the mean quality (completeness) score, rounded to one decimal place."""
    return round_half_even(avg("quality_score"), 1)


def compute_cleaning_metrics(
    raw_df: DataFrame, cleaned_df: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Compute input and output row counts, duplicates removed, price coverage and mean quality score per batch."""
    output_metrics_df = cleaned_df.groupBy(*per).agg(
        count("*").alias("rows_out"),
        priced_pct().alias("priced_pct"),
        mean_quality_score().alias("avg_quality_score"),
    )
    duplicates_removed = (col("rows_in") - col("rows_out")).alias("duplicates_removed")
    joined_df = join_lookup(output_metrics_df, count_by(raw_df, per, "rows_in"), per)
    return joined_df.select(
        *per,
        "rows_in",
        "rows_out",
        duplicates_removed,
        "priced_pct",
        "avg_quality_score",
    )


def validate_cleaned(
    raw_df: DataFrame, cleaned_df: DataFrame, per: Sequence[str] = ()
) -> dict[str, float | None]:
    """Raise :class:`ConstraintError` on duplicate ids within a batch; otherwise log and return overall metrics."""
    distinct_key_count = count_distinct(struct("id", *per))
    metrics_df = cleaned_df.agg(
        count("*"), distinct_key_count, priced_pct(), mean_quality_score()
    )
    rows_in, [(rows_out, distinct_keys, price_coverage, avg_score)] = run_concurrently(
        raw_df.sparkSession, [raw_df.count, metrics_df.collect]
    )
    if distinct_keys != rows_out:
        raise ConstraintError(f"{rows_out - distinct_keys} cleaned rows repeat an id")
    metrics = {
        "rows_in": rows_in,
        "rows_out": rows_out,
        "duplicates_removed": rows_in - rows_out,
        "priced_pct": price_coverage,
        "avg_quality_score": avg_score,
    }
    log.info("Cleaned listings: %s", metrics)
    return metrics


def find_duplicate_ids(raw_df: DataFrame) -> DataFrame:
    """Return the row count, distinct run and version counts, and ``seq`` range for each duplicate id.

    Versions are compared by a SHA-256 hash of the listing fields, so each record shuffles a 32-byte digest
    instead of its full text.
    """
    # Adding zero normalises -0.0 to 0.0, which would otherwise serialise and hash differently.
    hash_columns = [
        (col(name) + 0.0).alias(name) if dtype == "double" else name
        for name, dtype in raw_df.dtypes
        if name in LISTING.names
    ]
    row_hash = unhex(sha2(to_json(struct(*hash_columns)), 256))
    return (
        coerce_numbers(raw_df)
        .groupBy("id")
        .agg(
            count("*").alias("copies"),
            count_distinct("run_id").alias("runs"),
            count_distinct(row_hash).alias("versions"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .filter("copies > 1")
    )
