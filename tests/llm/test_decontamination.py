"""Test that benchmark passages are matched exactly, whether the benchmark takes one broadcast or several."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    normalize_rows,
    edge_case_documents,
    generate_text,
    normalize_table_rows,
    with_conflicting_columns,
)
from tradeshelf.llm import decontamination
from tradeshelf.llm.decontamination import (
    ContaminationRule,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tradeshelf.llm.words import ALPHANUMERIC, Words

BENCHMARK_ITEMS = [
    (2, generate_text(1, 40)),
    (10, generate_text(1, 20)),
    (10, generate_text(1, 20)),
    (3, "Été, two words"),
    (4, "single"),
]
BENCHMARK_ITEMS += [(5, None), (6, ""), (7, "?!"), (None, "nameless item")]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("broadcast_bytes", [2**20, 100])
def test_contamination_matches_brute_force(spark, broadcast_bytes):
    passage = generate_text(1, 40).split()
    texts = [
        f"{generate_text(2)} {' -- '.join(passage[5:30])} {generate_text(3)}",
        " ".join(passage[:12]),
        " ".join(passage[12:24]),
        " ".join(passage[:13] * 2),
        "ÉTÉ two words, Été_TWO\nwords; a SINGLE nameless item",
    ]
    rows = [*enumerate(texts), *edge_case_documents()]
    result_df = find_contamination(
        with_conflicting_columns(documents(spark, rows).coalesce(2)),
        benchmark(spark),
        ContaminationRule(broadcast_bytes=broadcast_bytes),
    )
    expected = zip(
        rows, brute_force.contamination([text for _, text in rows], BENCHMARK_ITEMS)
    )
    assert normalize_table_rows(
        result_df, "doc_id", "n_words", "n_hit", "item_ids", "`a.b`"
    ) == normalize_rows((doc_id, *metrics, "mine") for (doc_id, _), metrics in expected)


def test_drops_documents_at_five_percent_contamination(spark):
    rows = [(1, "single" + " x" * 19), (2, "single" + " x" * 20), (3, None), (3, None)]
    input_df = with_conflicting_columns(documents(spark, rows), "contaminated")
    assert normalize_table_rows(
        drop_contaminated(input_df, benchmark(spark))
    ) == normalize_table_rows(input_df.filter("doc_id > 1"))


def test_removes_contaminated_spans_from_text(spark):
    rows = [(1, "ü (Été two-words) ü Single."), (2, "clean"), (3, None), (4, "")]
    cleaned_df = remove_contaminated_spans(documents(spark, rows), benchmark(spark))
    assert normalize_table_rows(cleaned_df, "doc_id", "clean_text") == [
        (1, "ü () ü ."),
        (2, "clean"),
        (3, None),
        (4, ""),
    ]


def test_handles_empty_tables(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).isEmpty()
    result_df = find_contamination(
        documents(spark, [(1, "single")]), benchmark(spark, [])
    )
    assert normalize_table_rows(result_df, "n_words", "n_hit", "contaminated") == [
        (1, 0, False)
    ]


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        Words,
        "vocabulary_hashes",
        lambda words: np.zeros(len(words.vocabulary), np.uint64),
    )
    windows = decontamination._WindowSet(
        pa.table({"item_id": ["1", "2"], "text": ["a b", "c d"]}), 13
    )
    [(table, positions, entries)] = windows.occurrences(
        Words.split(pa.array(["x c d a x"]), ALPHANUMERIC)
    )
    assert positions.tolist() == [1] and table.items_of(entries[0]).tolist() == [1]
