"""Predefined corpus jobs. Each applies one operator to a whole table and returns a flat report of the results."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from tradeshelf.llm.bpe import Tokenizer, decode, encode
from tradeshelf.llm.decontamination import find_contamination
from tradeshelf.llm.extraction import extract_main_text
from tradeshelf.llm.licenses import scan_licenses
from tradeshelf.llm.near_duplicates import find_near_duplicates
from tradeshelf.llm.quality import fit_language_profiles, score_quality
from tradeshelf.llm.repeats import find_repeats
from tradeshelf.llm.tables import read_table, read_texts, store
from tradeshelf.llm.toxicity import score_toxicity, train_toxicity
from tradeshelf.llm.warc import Archive
from tradeshelf.operators.joins import join_lookup
from tradeshelf.storage import output_folder

HOLDOUT_CONDITION = "crc32(string(doc_id)) % 5 = 0"


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, with a count and digest of the matched items."""
    contamination = find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of a 20% holdout set."""
    train_labels = read_table(spark, data_dir, "labels").filter(
        f"NOT ({HOLDOUT_CONDITION})"
    )
    model = train_toxicity(read_table(spark, data_dir, "documents"), train_labels)
    scored = score_toxicity(_read_documents(spark, data_dir), model)
    return scored.selectExpr(
        "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "score", "predicted"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded bytes."""
    tokenizer = Tokenizer()
    decoded = decode(
        encode(_read_documents(spark, data_dir), tokenizer).drop("text"), tokenizer
    )
    digests = sha2("token_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return decoded.select("doc_id", "n_tokens", *digests)


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, read each back through the index, and report its record metadata."""
    pages = read_texts(spark, data_dir, "pages")
    archive = Archive.write(
        pages, output_folder(spark, "archive", output_dir), datetime.now(UTC)
    )
    records = archive.read_captures(pages).withColumn(
        "payload_bytes", length("payload").cast("long")
    )
    records = store(
        records.select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        ),
        "records",
    )
    responses = records.filter("refers_to IS NULL")
    revisits = records.filter("refers_to IS NOT NULL")
    sizes = responses.selectExpr(
        "page_id AS refers_to", "payload_digest", "payload_bytes"
    ).distinct()
    return responses.unionByName(
        join_lookup(
            revisits.drop("payload_bytes"), sizes, ["refers_to", "payload_digest"]
        )
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's declared licenses, the most restrictive one, and the matching sentences."""
    list_columns = (
        array_join(name, ",").alias(name) for name in ("licenses", "license_sentences")
    )
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id", "license", "license_family", *list_columns
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition counts, distances to the nearest language profile, and whether it is kept."""
    documents = read_texts(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    return score_quality(documents, fit_language_profiles(documents)).drop(
        "text", "lang"
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    return extract_main_text(read_texts(spark, data_dir, "pages"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many bytes of each document duplicate an earlier one, with a digest of the remaining bytes."""
    byte_count = coalesce(octet_length("text"), lit(0)).cast("long")
    return find_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        byte_count.alias("n_bytes"),
        (byte_count - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group and whether it is the retained representative."""
    return find_near_duplicates(_read_documents(spark, data_dir))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_texts(spark, data_dir, "documents").select("doc_id", "text")
