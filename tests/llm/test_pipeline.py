"""Test the corpus pipeline stages in sequence, and the predefined query jobs."""

import base64
import hashlib
import html
import re

import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpus import (
    edited,
    normalize_rows,
    edge_case_documents,
    generate_text,
    normalize_table_rows,
    with_conflicting_columns,
)
from tradeshelf.llm import queries

QUESTION = generate_text("question", 30)
PASSAGE = generate_text("passage", 60)


def write_inputs(spark, data_dir, rows):
    full_rows = [
        (doc_id, text, None if doc_id == 3 else "xx", None, -1) for doc_id, text in rows
    ]
    docs_df = spark.createDataFrame(
        full_rows, "doc_id long, text string, lang string, source string, n_chars long"
    )
    with_conflicting_columns(docs_df).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    clean_texts = {n: generate_text(n) for n in range(10)}
    dirty_texts = {
        10: "$$$ ".join(generate_text(10).split()),
        11: edited(clean_texts[1], 0, 1),
        12: f"{generate_text(12)}\n{PASSAGE}",
        13: f"{generate_text(13)} {PASSAGE}",
        14: f"{generate_text(14)} {QUESTION}",
    }
    data_dir = write_inputs(
        spark,
        tmp_path,
        [*clean_texts.items(), *dirty_texts.items(), *edge_case_documents()],
    )
    docs_df, dropped_ids_per_stage = (
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        [],
    )
    for name, stage in corpus_pipeline.STAGES:
        assert (
            docs_df.columns
            == spark.read.parquet(f"{data_dir}/documents.parquet").columns
        )
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        previous_df, docs_df = docs_df, spark.read.parquet(f"{data_dir}/{name}")
        dropped_ids_per_stage.append(
            sorted(
                doc_id
                for (doc_id,) in set(normalize_table_rows(previous_df, "doc_id"))
                - set(normalize_table_rows(docs_df, "doc_id"))
            )
        )
    assert dropped_ids_per_stage == [[-5, 10, 900, 901], [11, 905], [], [14], []]
    output_by_id = {row.doc_id: row for row in docs_df.collect()}
    assert {
        doc_id: output_by_id[doc_id].text for doc_id in [*clean_texts, 12, 13]
    } == clean_texts | {12: dirty_texts[12], 13: f"{generate_text(13)} "}
    assert all(
        row.round_trips and row.n_tokens and row.n_chars == len(row.text)
        for row in output_by_id.values()
    )


def test_empty_input_returns_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [])).isEmpty()


@pytest.fixture(scope="module")
def sample(sample_data):
    return str(sample_data / "sf0.01")


def read(spark, data_dir, table_name, *columns):
    return [
        tuple(row)
        for row in spark.read.parquet(f"{data_dir}/{table_name}.parquet")
        .select(*columns)
        .collect()
    ]


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_document_jobs_match_brute_force(spark, sample):
    rows = read(spark, sample, "documents", "doc_id", "text")
    items = read(spark, sample, "benchmark", "item_id", "text")
    ids, texts = zip(*rows)
    assert normalize_table_rows(
        queries.near_duplicate_groups(spark, sample)
    ) == normalize_rows(brute_force.find_near_duplicates_naive(rows))
    assert normalize_table_rows(
        queries.repeated_passages(spark, sample)
    ) == normalize_rows(
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining_bytes),
            len(spans),
            sha256(remaining_bytes),
        )
        for (doc_id, text), (spans, remaining_bytes) in zip(
            rows, brute_force.repeats(rows)
        )
    )
    assert normalize_table_rows(
        queries.benchmark_contamination(spark, sample)
    ) == normalize_rows(
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids).encode()),
            20 * n_hit >= n_words and n_hit > 0,
        )
        for doc_id, (n_words, n_hit, item_ids) in zip(
            ids, brute_force.contamination(texts, items)
        )
    )
    decoded_rows = normalize_table_rows(
        queries.token_round_trip(spark, sample), "doc_id", "decoded_sha256"
    )
    assert decoded_rows == normalize_rows(
        (doc_id, sha256(text.encode())) for doc_id, text in rows
    )
    licensed_rows = normalize_table_rows(
        queries.document_licenses(spark, sample).filter("license IS NOT NULL"), "doc_id"
    )
    assert licensed_rows == normalize_rows(
        (doc_id,)
        for doc_id, text in rows
        if re.search("(?i)license|rights reserved", text)
    )


def test_page_jobs_extract_articles_and_preserve_payloads(spark, sample):
    def extract_article_text(page):
        blocks = re.split("<p>|<h1>", re.search("(?s)<article>(.*)</article>", page)[1])
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", text)).split())
                    for text in blocks
                ),
            )
        )

    pages = read(spark, sample, "pages", "page_id", "html")
    extracted_rows = normalize_table_rows(
        queries.page_main_text(spark, sample), "page_id", "text"
    )
    assert extracted_rows == normalize_rows(
        (page_id, extract_article_text(page)) for page_id, page in pages
    )
    archived_rows = normalize_table_rows(
        queries.archive_pages(spark, sample),
        "page_id",
        "payload_bytes",
        "payload_digest",
    )
    assert archived_rows == normalize_rows(
        (
            page_id,
            len(page.encode()),
            base64.b32encode(hashlib.sha1(page.encode()).digest()).decode(),
        )
        for page_id, page in pages
    )
