"""Evaluate the toxicity classifier on held-out rows. The insults are synthetic test data."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    edge_case_documents,
    generate_text,
    normalize_table_rows,
    with_conflicting_columns,
)
from tradeshelf.llm.queries import toxicity_scores
from tradeshelf.llm.subword_model import SubwordConfig
from tradeshelf.llm.toxicity import SampleLimits, score_toxicity, train_toxicity
from tradeshelf.llm.words import ALPHANUMERIC, Words

INSULTS = ("blockhead", "nincompoop", "dunderpate")
TRAINING_ROWS = [
    (n, generate_text(n, 60) + f" {INSULTS[n % 3]}" * 2 * (n % 4 == 0))
    for n in range(400)
]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def train_model(spark, num_partitions=3, **options):
    label_rows = [(n, int(n % 4 == 0)) for n, _ in TRAINING_ROWS] + [
        (0, 0),
        (1, None),
        (None, 1),
        (-5, 1),
        (903, 0),
    ]
    training_df = with_conflicting_columns(
        documents(spark, TRAINING_ROWS + edge_case_documents()), "label", "draw"
    )
    return train_toxicity(
        training_df.repartition(num_partitions), labels(spark, label_rows), **options
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_model(spark)


def test_held_out_precision_and_recall(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    scored_df = toxicity_scores(spark, data_dir).filter("held_out")
    counts_df = (
        scored_df.join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id")
        .groupBy("toxic", "predicted")
        .count()
    )
    confusion_matrix = {
        (toxic, predicted): count for toxic, predicted, count in counts_df.collect()
    }
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix.get((0, 1), 0)
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix.get((1, 0), 0)
    )


def test_detects_unseen_misspellings(model):
    suffixes = [
        "BLOCKHEAAD bl0ckhead blockheads",
        "nincompooop nincomp00p nincompoops",
        "a friendly greeting",
    ]
    scores = model.score(
        pa.array([f"{generate_text('unseen', 60)} {suffix}" for suffix in suffixes])
    )
    assert (scores >= 0.5).tolist() == [True, True, False]


def test_score_is_softmax_of_mean_embedding_logits(model):
    text = "Blockhead and blockhead, ül"
    words = Words.split(pa.array([text]), ALPHANUMERIC)
    buckets, _ = model.subwords.of(words.vocabulary.take(words.codes))
    embedding_by_bucket = dict(zip(model.buckets, model.embeddings))
    mean_embedding = sum(embedding_by_bucket.get(bucket, 0) for bucket in buckets) / (
        len(buckets) + model.padding
    )
    exp_logits = np.exp(mean_embedding @ model.weights + model.bias)
    assert model.score(pa.array([text]))[0] == pytest.approx(
        exp_logits[1] / exp_logits.sum()
    )


def test_subwords_include_character_ngrams_and_whole_word():
    buckets, offsets = SubwordConfig(3, 4).of(
        pa.array(["Éa", "éab", "x"], pa.large_binary())
    )
    assert np.diff(offsets).tolist() == [4, 6, 2]
    assert len(set(buckets[:4]) & set(buckets[4:10])) == 1


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, monkeypatch):
    def collect_examples(batches, _):
        return [
            (text, label)
            for texts, labels in batches
            for text, label in zip(texts.to_pylist(), labels)
        ]

    monkeypatch.setattr("tradeshelf.llm.toxicity.fit", collect_examples)
    assert len(train_model(spark, bound=SampleLimits(documents=10))) <= 20
    sample, repartitioned_sample = (
        train_model(spark, num_partitions, bound=SampleLimits(text_bytes=5000))
        for num_partitions in (1, 5)
    )
    assert sample == repartitioned_sample
    for target_label in (0, 1):
        assert (
            4000
            < sum(len(text.encode()) for text, label in sample if label == target_label)
            <= 5000
        )


def test_scores_all_edge_case_documents(spark, model):
    scored_df = score_toxicity(
        with_conflicting_columns(documents(spark, edge_case_documents()), "score"),
        model,
    )
    assert normalize_table_rows(
        scored_df.filter("score BETWEEN 0 AND 0.5"), "predicted"
    ) == [(0,)] * len(edge_case_documents())


def test_scores_default_to_half_without_labels(spark):
    untrained_model = train_toxicity(documents(spark, []), labels(spark, []))
    assert (
        normalize_table_rows(
            score_toxicity(documents(spark, [(1, "a"), (2, None)]), untrained_model),
            "score",
        )
        == [(0.5,)] * 2
    )
    assert score_toxicity(documents(spark, []), untrained_model).isEmpty()
