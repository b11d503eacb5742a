"""Test suffix array construction and substring deduplication against brute-force implementations."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    edited,
    normalize_rows,
    edge_case_documents,
    generate_text,
    normalize_table_rows,
    with_conflicting_columns,
)
from tradeshelf.llm.passages import _OCCURRENCE_DTYPE, _plan_merge_group_sizes, _report
from tradeshelf.llm.repeats import RepeatConfig, find_repeats, remove_repeats
from tradeshelf.llm.suffix_array import suffix_array


@settings(max_examples=1000, deadline=None)
@given(symbols=st.lists(st.integers(0, 2), max_size=30), copies=st.integers(1, 4))
def test_suffix_array_matches_naive_suffix_sort(symbols, copies):
    text = symbols * copies
    assert suffix_array(np.array(text, np.uint8)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def make_test_documents():
    rng = random.Random(2)
    base = generate_text("base", 300)
    digits = "".join(map(str, range(100, 200)))
    texts = [
        generate_text("own", 30) * 3,
        base,
        base,
        *(edited(base, seed, 6) for seed in range(25)),
    ]
    texts += [
        digits,
        f"<{digits[:49]}>",
        f"<{digits[100:150]}>",
        digits[200:230],
        digits[230:260],
    ]
    texts += [
        "a" * 9000,
        "a" * 60,
        "\0" * 70,
        "\0" * 49 + "x",
        "\0" * 50,
        "ab" * 3000 + "c",
        "ba" * 40,
    ]
    texts += ["".join(rng.choices(["a" * 9, "b" * 11], k=60)) for _ in range(15)]
    return [
        *zip(rng.sample(range(-100, 100), len(texts)), texts),
        *edge_case_documents(),
        (950, generate_text("long", 2000)),
    ]


@pytest.mark.parametrize(
    "rule",
    [
        pytest.param(RepeatConfig(), id="default"),
        pytest.param(
            RepeatConfig(shard_bytes=50_000, block_bytes=1500),
            id="many shards and crowded blocks",
        ),
        pytest.param(
            RepeatConfig(shard_bytes=5000, fan_in=4), id="several rounds of reports"
        ),
        pytest.param(RepeatConfig(window_bytes=14), id="short window"),
    ],
)
def test_removed_bytes_match_brute_force(spark, rule):
    rows = make_test_documents()
    actual = find_repeats(
        with_conflicting_columns(documents(spark, rows), "row_key"), rule
    ).collect()
    expected = zip(rows, brute_force.repeats(rows, rule.window_bytes))
    assert normalize_rows(
        (row.doc_id, list(map(tuple, row.removed_spans)), row.kept_bytes, row["a.b"])
        for row in actual
    ) == normalize_rows(
        (doc_id, spans, kept_bytes, "mine")
        for (doc_id, _), (spans, kept_bytes) in expected
    )


@pytest.mark.parametrize(("shards", "fan_in"), [(1, 2), (9, 3), (10, 3), (1000, 32)])
def test_anchor_in_every_shard_merges_to_one_receiver_with_bounded_fan_in(
    shards, fan_in
):
    occurrence, active_shards = np.array(
        [(123_456_789, 0, False)], _OCCURRENCE_DTYPE
    ), range(shards)
    for group_size in _plan_merge_group_sizes(shards, fan_in):
        active_shards = Counter(
            _report(occurrence, shard, group_size)["receiver"][0].as_py()
            for shard in active_shards
        )
        assert max(active_shards.values()) <= fan_in
    assert len(active_shards) == 1


def test_preserves_valid_utf8_and_drops_fully_duplicated_documents(spark):
    shared = "x" * 60
    rows = [(1, f"é{shared}é"), (2, f"a©{shared}èb"), (3, shared), (4, None), (5, "")]
    input_df = with_conflicting_columns(documents(spark, rows))
    result_df = remove_repeats(input_df)
    assert result_df.columns == input_df.columns
    assert normalize_table_rows(result_df, "doc_id", "text") == [
        rows[0],
        (2, "ab"),
        (4, None),
        (5, ""),
    ]
    assert set(normalize_table_rows(result_df, "removed_spans", "others")) == {
        ("mine", "mine")
    }


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "short"), (2, "short")]])
def test_input_without_removable_repeats_is_unchanged(spark, rows):
    assert normalize_table_rows(remove_repeats(documents(spark, rows))) == rows
