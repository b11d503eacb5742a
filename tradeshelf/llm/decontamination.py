"""Detect and remove benchmark contamination in training documents.

The benchmark's word n-grams are hashed into an index that is broadcast. Each task slides a window over its documents,
looks up the n-gram hashes and verifies every hit word by word, so the corpus is never shuffled and hash collisions
cannot cause false positives. A benchmark too large for a single broadcast is processed in chunks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tradeshelf.llm.arrays import (
    SPANS_TYPE,
    flatten_spans,
    segment_ids,
    concat_ranges,
    remaining_in_segment,
    find_segment_bounds,
    segment_sums,
    merge_spans_by_row,
)
from tradeshelf.llm.batches import add_computed_columns, broadcast
from tradeshelf.llm.tables import store
from tradeshelf.llm.words import (
    ALPHANUMERIC,
    Words,
    split_outside_spans,
    window_codes,
    window_hashes,
)


@dataclass(frozen=True)
class ContaminationRule:
    """The n-gram size for benchmark matching and the overlap threshold at which a document is contaminated.

    ``broadcast_bytes`` limits the benchmark text per broadcast. The broadcast index is about eight times that size.
    """

    window_words: int = 13
    hit_percent: int = 5
    broadcast_bytes: int = 16 * 2**20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Flag the words in each document's ``text`` that match an n-gram of a benchmark item (``item_id``, ``text``).

    Words are runs of letters and digits, with ASCII letters lowercased. An item shorter than the n-gram size is
    treated as a single n-gram. Adds or overwrites ``n_words``, ``n_hit``, ``hit_spans`` (UTF-8 byte ranges),
    ``item_ids`` (distinct, as sorted strings) and ``contaminated``.

    Rows are evaluated independently, including duplicates. Null and empty texts have no words in either input. An item
    with a null id still flags words but is omitted from ``item_ids``. An empty benchmark flags nothing, and empty
    ``documents`` returns an empty DataFrame.
    """
    annotated_df = documents.withColumns(
        {
            "hit_spans": array().cast(SPANS_TYPE),
            "item_ids": array().cast("array<string>"),
        }
    )
    for i, chunk in enumerate(_iter_benchmark_chunks(benchmark, rule.broadcast_bytes)):
        # Materialize intermediate results so that only one broadcast is in use at a time.
        annotated_df = _accumulate_hits(
            store(annotated_df, "contamination") if i else annotated_df,
            _WindowSet(chunk, rule.window_words),
        )
    return annotated_df.withColumn(
        "contaminated",
        expr(f"n_hit > 0 AND 100 * n_hit >= {rule.hit_percent} * n_words"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop the documents that :func:`find_contamination` flags as contaminated, leaving all columns unchanged."""
    annotated_df = find_contamination(
        documents.select(struct("*").alias("row"), "text"), benchmark, rule
    )
    return annotated_df.filter("NOT contaminated").select("row.*")


def remove_contaminated_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Run :func:`find_contamination` and add ``clean_text``, the text with hit spans removed. Nulls are preserved."""

    def remove_spans(texts: pa.Array, spans: pa.Array) -> dict:
        pairs = zip(texts.cast(pa.large_binary()).to_pylist(), spans.to_pylist())
        return {
            "clean_text": [
                text and b"".join(split_outside_spans(text, hits))
                for text, hits in pairs
            ]
        }

    return add_computed_columns(
        find_contamination(documents, benchmark, rule),
        ["text", "hit_spans"],
        remove_spans,
        "clean_text string",
    )


def _iter_benchmark_chunks(benchmark: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Split the benchmark into chunks of at most ``max_bytes`` plus one item, checking sizes before collecting."""
    items_df = (
        benchmark.filter("text <> ''")
        .select(col("item_id").cast("string"), "text")
        .distinct()
    )
    item_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    num_chunks = 1
    while True:
        chunk_id = pmod(xxhash64("item_id", "text"), lit(num_chunks))
        chunk_sizes_df = items_df.groupBy(chunk_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("size")
        )
        largest_size = chunk_sizes_df.agg(F.max("size")).first()[0] or 0
        if largest_size <= max_bytes:
            return (items_df.filter(chunk_id == i).toArrow() for i in range(num_chunks))
        num_chunks = math.ceil(1.2 * num_chunks * largest_size / max_bytes)


def _accumulate_hits(annotated_df: DataFrame, windows: "_WindowSet") -> DataFrame:
    """Merge the hits from one benchmark chunk with those from previous chunks."""
    windows_bc = broadcast(annotated_df.sparkSession, windows)

    def scan_batch(
        texts: pa.Array, prev_spans: pa.Array, prev_item_ids: pa.Array
    ) -> dict:
        words = Words.split(texts, ALPHANUMERIC)
        word_to_row = segment_ids(words.bounds)
        hits = [flatten_spans(prev_spans)]
        item_ids = [set(ids) for ids in prev_item_ids.to_pylist()]
        for index, positions, entries in windows_bc.value.occurrences(words):
            rows = word_to_row[positions]
            row_offsets = words.byte_bounds[rows]
            hits.append(
                (
                    rows,
                    words.starts[positions] - row_offsets,
                    words.ends[positions + index.width - 1] - row_offsets,
                )
            )
            for row, entry in set(zip(rows.tolist(), entries.tolist())):
                item_ids[row].update(windows_bc.value.item_ids[index.items_of(entry)])
        spans = merge_spans_by_row(*map(np.concatenate, zip(*hits)), len(texts))
        rows, starts, ends = flatten_spans(spans)
        word_starts, word_ends = (
            np.searchsorted(words.starts, offsets + words.byte_bounds[rows])
            for offsets in (starts, ends)
        )
        return {
            "n_words": words.counts,
            "n_hit": segment_sums(word_ends - word_starts, spans.offsets.to_numpy()),
            "hit_spans": spans,
            "item_ids": [sorted(ids - {None}) for ids in item_ids],
        }

    result_schema = (
        f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, item_ids array<string>"
    )
    return add_computed_columns(
        annotated_df, ["text", "hit_spans", "item_ids"], scan_batch, result_schema
    )


class _NgramIndex:
    """Index of the distinct benchmark n-grams of one width, storing one position and the containing items for each."""

    def __init__(
        self, words: Words, hashes: np.ndarray, item_indices: np.ndarray, width: int
    ):
        word_indices = concat_ranges(
            words.bounds[item_indices], words.counts[item_indices]
        )
        valid_starts = np.flatnonzero(
            remaining_in_segment(words.bounds)[word_indices] >= width
        )
        keys = window_hashes(hashes[word_indices], width)[valid_starts]
        codes = window_codes(words.codes[word_indices], width)[valid_starts]
        order = np.lexsort((codes, keys))
        positions = word_indices[valid_starts[order]]
        self.width = width
        self.item_bounds = find_segment_bounds(codes[order])
        self.items = segment_ids(words.bounds)[positions].astype(np.int32)
        self.keys, self.places = (
            keys[order][self.item_bounds[:-1]],
            positions[self.item_bounds[:-1]],
        )
        # Prefilter on the high bits of the hash, which rejects most corpus n-grams with a single array lookup.
        self.shift = 64 - (8 * len(self.keys)).bit_length()
        self.occupied = np.zeros(2 ** (64 - self.shift), bool)
        self.occupied[self.keys >> self.shift] = True

    def lookup(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return every pair of a position in ``keys`` and an index entry with the same hash, as parallel arrays."""
        positions = np.flatnonzero(self.occupied[keys >> self.shift])
        starts, ends = (
            np.searchsorted(self.keys, keys[positions], side)
            for side in ("left", "right")
        )
        return np.repeat(positions, ends - starts), concat_ranges(starts, ends - starts)

    def items_of(self, entry: int) -> np.ndarray:
        """Return the indices of the benchmark items that contain an entry's n-gram."""
        return self.items[self.item_bounds[entry] : self.item_bounds[entry + 1]]


class _WindowSet:
    """The n-grams of a chunk of benchmark items, with one index per n-gram width."""

    def __init__(self, items: pa.Table, window_words: int):
        words = Words.split(items["text"], ALPHANUMERIC)
        hashes = words.vocabulary_hashes()[words.codes]
        widths = np.minimum(words.counts, window_words)
        self.item_ids = np.array(items["item_id"].to_pylist(), object)
        self.codes = words.codes.astype(np.int32)
        self.vocabulary = words.vocabulary
        self.tables = [
            _NgramIndex(words, hashes, np.flatnonzero(widths == width), width)
            for width in set(widths.tolist()) - {0}
        ]

    def occurrences(
        self, words: Words
    ) -> Iterator[tuple[_NgramIndex, np.ndarray, np.ndarray]]:
        """Yield each index with the start positions of its verified matches in ``words`` and the matched entries."""
        hashes = words.vocabulary_hashes()[words.codes]
        remaining_words = remaining_in_segment(words.bounds)
        for index in self.tables:
            positions, entries = index.lookup(window_hashes(hashes, index.width))
            is_match = remaining_words[positions] >= index.width
            for offset in range(index.width):
                actual = words.vocabulary.take(words.codes[positions + offset])
                expected = self.vocabulary.take(
                    self.codes[index.places[entries] + offset]
                )
                is_match &= pc.equal(actual, expected).to_numpy(zero_copy_only=False)
            yield index, positions[is_match], entries[is_match]
