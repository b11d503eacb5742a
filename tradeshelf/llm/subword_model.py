"""A bag-of-subwords text classifier (Joulin et al., "Bag of tricks for efficient text classification", 2017).

A word's subwords are its character n-grams and the word itself. Each text is represented by the mean of its subword
embeddings, which feeds a linear softmax layer. The embeddings and the softmax layer are trained jointly. An unseen
misspelling still shares n-grams, and therefore embeddings, with the correctly spelled word.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tradeshelf.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_bounds,
    mix64,
    segment_ids,
    concat_ranges,
    remaining_in_segment,
    segment_sums,
)
from tradeshelf.llm.words import ALPHANUMERIC, Words, text_bytes


@dataclass(frozen=True)
class SubwordConfig:
    """Feature hashing settings: the range of character n-gram lengths and the number of hash buckets."""

    shortest: int = 3
    longest: int = 6
    bucket_bits: int = 20

    def of(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hash each word's subwords and return the flattened bucket ids with their per-word bounds."""
        delimited = pc.binary_join_element_wise(
            "<", pc.utf8_lower(vocabulary.cast(pa.string())), ">", ""
        )
        codepoints = np.frombuffer(
            text_bytes(delimited)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        ).astype(np.uint64)
        bounds = sizes_to_bounds(pc.utf8_length(delimited).to_numpy())
        remaining = remaining_in_segment(bounds)
        buckets = np.empty(
            (len(codepoints), self.longest - self.shortest + 2), np.int32
        )
        is_valid = remaining[:, None] >= np.arange(self.shortest, self.longest + 2)
        hashes = np.zeros(len(codepoints), np.uint64)
        padded = np.append(codepoints, np.zeros(self.longest, np.uint64))
        for length in range(1, self.longest + 1):
            hashes ^= hashes >> 32
            hashes += padded[length - 1 : length - 1 + len(codepoints)]
            hashes *= GOLDEN_RATIO_64
            if length >= self.shortest:
                buckets[:, length - self.shortest] = hashes >> (64 - self.bucket_bits)
        word_hashes = np.add.reduceat(
            mix64(codepoints + (remaining.view(np.uint64) << 32)), bounds[:-1]
        )
        is_valid[:, -1] = False
        buckets[bounds[:-1], -1], is_valid[bounds[:-1], -1] = (
            word_hashes >> (64 - self.bucket_bits),
            True,
        )
        sizes = 1 + sum(
            np.maximum(np.diff(bounds) - n + 1, 0)
            for n in range(self.shortest, self.longest + 1)
        )
        return buckets[is_valid], sizes_to_bounds(sizes)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    With few labels and very many subwords, unconstrained embeddings would overfit to each text's rare words. A subword
    is therefore trained only if its odds of occurring in a positive text exceed ``min_lift`` times the baseline odds by
    ``deviations`` standard errors, and its learning rate grows with that excess. All other embeddings stay zero. Every
    mean includes ``padding`` zero vectors, so that a single word in a very short text is only weak evidence.
    """

    subwords: SubwordConfig = SubwordConfig()
    dimensions: int = 8
    padding: int = 1000
    min_lift: float = 2.0
    deviations: float = 4.0
    steps: int = 400
    embedding_rate: float = 1.0
    softmax_rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class SubwordModel:
    """A trained model: sorted ``buckets``, their ``embeddings``, and the ``weights`` and ``bias`` of a two-class softmax."""

    subwords: SubwordConfig
    padding: int
    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @cached_property
    def _margins(self) -> np.ndarray:
        """Each bucket's contribution to the logit difference, precomputed because the output layer is linear."""
        margins = np.zeros(2**self.subwords.bucket_bits, np.float32)
        margins[self.buckets] = self.embeddings @ np.diff(self.weights)[:, 0]
        return margins

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of class 1 for each full text. Texts with no words are scored from the bias alone."""
        words = Words.split(texts, ALPHANUMERIC)
        buckets, bounds = self.subwords.of(words.vocabulary)
        word_margins = segment_sums(self._margins.take(buckets), bounds).astype(float)
        sizes = segment_sums(np.diff(bounds)[words.codes], words.bounds) + self.padding
        return _two_class_softmax(
            segment_sums(word_margins[words.codes], words.bounds) / sizes.clip(1)
            + np.diff(self.bias)
        )


def fit(
    examples: Sequence[tuple[pa.Array, np.ndarray]],
    config: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Train on chunks of texts and their 0/1 labels, using full-batch Adam with balanced class weights.

    With no examples, every text scores 0.5. With only one class, every text is predicted as that class.
    """
    bucket_scores = _score_buckets(examples, config)
    buckets = np.flatnonzero(bucket_scores > 0)
    rows, columns, values = _build_sparse_features(examples, buckets, config)
    labels = np.concatenate([np.zeros(0, int), *(labels for _, labels in examples)])
    sample_weights = 0.5 / np.bincount(labels)[labels]

    embeddings = np.zeros((len(buckets), config.dimensions))
    bias = np.zeros(2)
    weights = np.random.default_rng(config.seed).normal(size=(config.dimensions, 2))
    update_embeddings = _make_adam_optimizer(
        embeddings, config.embedding_rate * bucket_scores[buckets, None]
    )
    update_weights = _make_adam_optimizer(weights, config.softmax_rate)
    update_bias = _make_adam_optimizer(bias, config.softmax_rate)
    class_signs = np.array([-1.0, 1.0])
    for _ in range(config.steps):
        weight_diff = weights @ class_signs
        margins = (
            np.bincount(rows, (embeddings @ weight_diff)[columns] * values, len(labels))
            + bias @ class_signs
        )
        errors = (_two_class_softmax(margins) - labels) * sample_weights
        bucket_gradients = np.bincount(columns, errors[rows] * values, len(buckets))
        update_weights(np.outer(bucket_gradients @ embeddings, class_signs))
        update_embeddings(np.outer(bucket_gradients, weight_diff))
        update_bias(errors.sum() * class_signs)
    return SubwordModel(
        config.subwords, config.padding, buckets, embeddings, weights, bias
    )


def _score_buckets(
    examples: Sequence[tuple[pa.Array, np.ndarray]], config: TrainingConfig
) -> np.ndarray:
    """Return, for each bucket, the log ratio of the Wilson lower bound on its class 1 odds to the required odds."""
    class_counts = np.zeros((2, 2**config.subwords.bucket_bits))
    for texts, labels in examples:
        words = Words.split(texts, ALPHANUMERIC)
        buckets, bounds = config.subwords.of(words.vocabulary)
        rows, codes, _ = _word_counts(words)
        for label in (0, 1):
            doc_frequencies = np.bincount(
                codes, labels[rows] == label, len(words.vocabulary)
            )
            np.add.at(
                class_counts[label],
                buckets,
                np.repeat(doc_frequencies, np.diff(bounds)),
            )
    negatives, positives = class_counts.sum(axis=1)
    if not negatives or not positives:
        return np.zeros(class_counts.shape[1])
    total = class_counts.sum(axis=0).clip(1)
    z = config.deviations
    lower_bound = (
        (
            class_counts[1]
            + z * z / 2
            - z * np.sqrt(class_counts[0] * class_counts[1] / total + z * z / 4)
        )
        / (total + z * z)
    ).clip(1e-12)
    return np.log(
        lower_bound / (1 - lower_bound) * negatives / positives / config.min_lift
    )


def _build_sparse_features(
    examples: Sequence[tuple[pa.Array, np.ndarray]],
    selected_buckets: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, ...]:
    """Return each text's normalized counts of the selected buckets as a sparse COO matrix (rows, columns, values)."""
    bucket_to_column = np.full(2**config.subwords.bucket_bits, -1)
    bucket_to_column[selected_buckets] = np.arange(len(selected_buckets))
    parts = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    row_offset = 0
    for texts, _ in examples:
        words = Words.split(texts, ALPHANUMERIC)
        buckets, bounds = config.subwords.of(words.vocabulary)
        sizes = (
            segment_sums(np.diff(bounds)[words.codes], words.bounds) + config.padding
        )
        columns = bucket_to_column[buckets]
        features_per_word = segment_sums(columns >= 0, bounds)
        rows, codes, counts = _word_counts(words)
        columns = columns[columns >= 0][
            concat_ranges(
                sizes_to_bounds(features_per_word)[codes], features_per_word[codes]
            )
        ]
        cells, cell_indices = np.unique(
            np.repeat(rows, features_per_word[codes]) << 32 | columns,
            return_inverse=True,
        )
        values = (
            np.bincount(cell_indices, np.repeat(counts, features_per_word[codes]))
            / sizes[cells >> 32]
        )
        parts.append((row_offset + (cells >> 32), cells & 0xFFFFFFFF, values))
        row_offset += len(texts)
    return tuple(map(np.concatenate, zip(*parts)))


def _word_counts(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pairs, counts = np.unique(
        segment_ids(words.bounds) << 32 | words.codes, return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _two_class_softmax(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _make_adam_optimizer(
    parameters: np.ndarray, learning_rate: np.ndarray | float
) -> Callable[[np.ndarray], None]:
    """Return a function that takes a gradient and applies one Adam update to ``parameters`` in place."""
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    step_counter = count(1)

    def update(gradient: np.ndarray) -> None:
        step = next(step_counter)
        first_moment[...] += 0.1 * (gradient - first_moment)
        second_moment[...] += 0.01 * (gradient**2 - second_moment)
        parameters[...] -= (
            learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-14)
        )

    return update
