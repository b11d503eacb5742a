"""Test the sketch properties that the similarity search relies on, and compare duplicate clusters against brute force."""

import numpy as np
import pytest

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
from tradeshelf.llm.near_duplicates import (
    SimilarityRule,
    drop_near_duplicates,
    find_near_duplicates,
)
from tradeshelf.llm.set_sketch import JointLikelihood, SetSketch

SKETCH = SetSketch(255)


def sketches(*hash_sets):
    return SKETCH.of(
        np.concatenate(hash_sets),
        np.repeat(np.arange(len(hash_sets)), list(map(len, hash_sets))),
        len(hash_sets),
    )


def random_hashes(*shape):
    return np.random.default_rng(0).integers(0, 2**64, shape, np.uint64)


def test_sketches_are_mergeable_and_independent_of_batch():
    hashes = random_hashes(50_000)
    left, right, union, empty = sketches(hashes[:3], hashes[2:], hashes, hashes[:0])
    assert np.array_equal(SetSketch.merge(left, right), union)
    assert np.array_equal(sketches(hashes[:3])[0], left)
    assert not empty.any()


@pytest.mark.parametrize(
    ("left_size", "right_size"),
    [(175, 175), (200, 150), (110, 130), (100, 100), (200, 200)],
)
def test_register_match_rate_and_estimate_approximate_jaccard_similarity(
    left_size, right_size
):
    unions = random_hashes(400, 200)
    similarity = (left_size + right_size - 200) / 200
    left = sketches(*unions[:, :left_size])
    right = sketches(*unions[:, -right_size:])
    assert np.mean(left == right) == pytest.approx(similarity, abs=0.005)
    estimates = JointLikelihood(
        SKETCH, left, right, np.full(400, left_size), np.full(400, right_size)
    ).estimate()
    assert estimates.mean() == pytest.approx(similarity, abs=0.005)
    assert (
        estimates.std()
        <= 1.1 * np.sqrt(similarity * (1 - similarity) / SKETCH.size) + 0.002
    )


def make_test_documents():
    unique_words = [f"w{n}" for n in range(400)]
    base_text = generate_text("base", 200)
    template = generate_text("template", 100)
    texts = [" ".join(unique_words[:end]) for end in (104, 79)] + [
        " ".join(unique_words[200:end]) for end in (305, 279)
    ]
    texts += [
        " ".join(generate_text("chain", 600).split()[start : start + 100])
        for start in range(0, 400, 10)
    ]
    texts += [edited(base_text, seed, 2 + seed % 7) for seed in range(80)]
    texts += [f"{template} {generate_text(seed, 10 + seed % 40)}" for seed in range(80)]
    texts += [
        "Few Words",
        "few\twords ",
        "few words more",
        "ÉÉ",
        "éé",
        *[generate_text("copy")] * 30,
    ]
    ids = np.random.default_rng(1).permutation(len(texts)).tolist()
    return [*zip(ids, texts), *edge_case_documents()]


@pytest.mark.parametrize(
    "rule",
    [SimilarityRule(), SimilarityRule(tile_shingles=2000, crowd_rows=4)],
    ids=["default", "small tiles"],
)
def test_clusters_match_brute_force(spark, rule):
    rows = make_test_documents()
    result_df = find_near_duplicates(
        with_conflicting_columns(documents(spark, rows), "a", "component"), rule
    )
    assert normalize_table_rows(result_df) == normalize_rows(
        brute_force.find_near_duplicates_naive(rows)
    )


def test_keeps_one_unmodified_document_per_cluster(spark):
    input_df = with_conflicting_columns(documents(spark, edge_case_documents()))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert normalize_table_rows(deduplicated_df, "doc_id") == normalize_rows(
        zip([-5, 900, 901, 902, 903, 904, None, None])
    )
    assert set(normalize_table_rows(deduplicated_df)) <= set(
        normalize_table_rows(input_df)
    )


def test_empty_input_returns_empty_output(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
