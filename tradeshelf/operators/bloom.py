"""A broadcast Bloom filter for pre-filtering rows, so that most of them can skip a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
)

# Maximum number of 64-bit words in the filter, so it can be broadcast regardless of the member count.
WORDS = 2**20


def flag_candidates(
    df: DataFrame, hash_col: Column, member_hashes: DataFrame, output_col: str
) -> DataFrame:
    """Add a boolean ``output_col`` indicating whether a row's 64-bit hash may be in the single-column ``member_hashes``.

    There are no false negatives, but false positives are possible, so flagged rows still need an exact check. A larger
    member set only increases the number of flagged rows.
    """
    member_hash = member_hashes[0]
    bloom_filter = member_hashes.groupBy(_word(member_hash).alias("_word")).agg(
        bit_or(_bits(member_hash)).alias("_bits")
    )
    probed = df.join(broadcast(bloom_filter), _word(hash_col) == col("_word"), "left")
    might_contain = col("_bits").bitwiseAND(_bits(hash_col)).eqNullSafe(_bits(hash_col))
    return probed.withColumn(output_col, might_contain).drop("_word", "_bits")


def split_candidates(
    df: DataFrame, hash_col: Column, member_hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows flagged by :func:`flag_candidates` and the rest. Each output scans ``df`` separately."""
    flagged = flag_candidates(df, hash_col, member_hashes, "_candidate")
    return flagged.filter("_candidate").drop("_candidate"), flagged.filter(
        "NOT _candidate"
    ).drop("_candidate")


def _word(hash_col: Column) -> Column:
    return shiftrightunsigned(hash_col, 12) % WORDS


def _bits(hash_col: Column) -> Column:
    bit_positions = (
        shiftright(hash_col, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    first_mask, second_mask = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    return first_mask.bitwiseOR(second_mask)
