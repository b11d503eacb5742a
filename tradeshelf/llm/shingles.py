"""Word shingling and exact overlap between shingle sets."""

import numpy as np
import pyarrow as pa

from tradeshelf.llm.arrays import (
    sizes_to_bounds,
    concat_ranges,
    find_segment_bounds,
    segment_sums,
)
from tradeshelf.llm.words import NOT_SPACE, Words, window_codes, window_hashes


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles.

    Texts are split on ASCII whitespace and ASCII letters are lowercased. A text with fewer than ``width`` words yields
    a single shingle, and a text with no words yields none.
    """
    words = Words.split(texts, NOT_SPACE)
    padded, starts, bounds = _pad_and_index_shingles(
        words.vocabulary_hashes()[words.codes], words.counts, width
    )
    return [
        _distinct(hashes)
        for hashes in np.split(window_hashes(padded, width)[starts], bounds[1:-1])
    ]


class ExactShingleSets:
    """Shingle sets for a batch of texts, dictionary-encoded rather than hashed so that there are no collisions."""

    def __init__(self, texts: pa.Array, width: int):
        encoded = texts.fill_null("").dictionary_encode()
        words = Words.split(encoded.dictionary, NOT_SPACE)
        padded, starts, bounds = _pad_and_index_shingles(
            words.codes + 1, words.counts, width
        )
        sets = [
            _distinct(codes)
            for codes in np.split(window_codes(padded, width)[starts], bounds[1:-1])
        ]
        bounds, set_ids = (
            sizes_to_bounds([len(codes) for codes in sets]),
            encoded.indices.to_numpy(),
        )
        self._codes = np.concatenate(sets)
        self._starts = bounds[set_ids]
        self._sizes = np.diff(bounds)[set_ids]
        self._marks = np.zeros(len(padded), bool)

    def overlaps(
        self, text_index: int, other_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes between one text's shingle set and those of the other texts."""
        query_codes = self._codes[self._starts[text_index] :][: self._sizes[text_index]]
        sizes = self._sizes[other_indices]
        self._marks[query_codes] = True
        intersections = segment_sums(
            self._marks[self._codes[concat_ranges(self._starts[other_indices], sizes)]],
            sizes_to_bounds(sizes),
        )
        self._marks[query_codes] = False
        return intersections, len(query_codes) + sizes - intersections


def _pad_and_index_shingles(
    values: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Zero-pad short texts. Return the padded values, the shingle start offsets and each text's bounds in those offsets."""
    padded_bounds = sizes_to_bounds(np.maximum(word_counts, width))
    padded = np.zeros(padded_bounds[-1], values.dtype)
    padded[concat_ranges(padded_bounds[:-1], word_counts)] = values
    shingle_counts = np.where(word_counts > 0, np.diff(padded_bounds) - width + 1, 0)
    return (
        padded,
        concat_ranges(padded_bounds[:-1], shingle_counts),
        sizes_to_bounds(shingle_counts),
    )


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[find_segment_bounds(values)[:-1]]
