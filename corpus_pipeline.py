"""Convert raw documents to token ids: quality filtering, near-duplicate and substring deduplication, decontamination and encoding.

Each stage takes the session, the output of the previous stage, and the input table directory. All but the last preserve
the input columns. See the operators' docstrings for how nulls, empty texts and duplicate rows are handled. Extra columns
pass through regardless of their names, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tradeshelf.llm.bpe import Tokenizer, encode_and_verify
from tradeshelf.llm.decontamination import drop_contaminated
from tradeshelf.llm.near_duplicates import drop_near_duplicates
from tradeshelf.llm.quality import drop_low_quality
from tradeshelf.llm.repeats import remove_repeats
from tradeshelf.llm.tables import read_table, read_texts, store
from tradeshelf.storage import release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or do not match any language in the corpus."""
    return drop_low_quality(docs)


def merge_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, drop documents left empty, and recompute ``n_chars``."""
    return remove_repeats(docs).withColumn("n_chars", length("text").cast("long"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips``, which is true if the ids decode to the original text."""
    return encode_and_verify(docs, Tokenizer())


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", merge_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage's output is written as Parquet and read by the next."""
    docs = read_texts(spark, sf_dir, "documents")
    for name, stage in STAGES:
        previous_docs = docs
        docs = store(stage(spark, docs, sf_dir), name)
        release(previous_docs)
    return docs
