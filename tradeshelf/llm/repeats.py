"""Exact substring deduplication across documents, using suffix arrays.

No corpus-wide suffix array is built. :mod:`tradeshelf.llm.passages` partitions the corpus into small blocks so that all
copies of a window land in the same block, and identical passages are deduplicated map-side. Suffix-sorting each block
makes equal windows adjacent, and a window is removed if its run of suffixes includes an earlier document.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    inline,
    length,
    lit,
    struct,
    xxhash64,
)

from tradeshelf.llm.arrays import (
    SPANS_TYPE,
    coverage_mask,
    flatten_spans,
    segment_ids,
    remaining_in_segment,
    find_segment_bounds,
    merge_spans_by_row,
)
from tradeshelf.llm.batches import add_computed_columns, map_groups
from tradeshelf.llm.passages import find_shared_passages, hash_substrings
from tradeshelf.llm.suffix_array import suffix_array
from tradeshelf.llm.tables import store, stores_its_result
from tradeshelf.llm.words import split_outside_spans, text_bytes
from tradeshelf.operators.dedup import keep_first
from tradeshelf.operators.joins import join_lookup, broadcast_if_small

# Small blocks are batched into one suffix array of up to about this size, which fits in the CPU cache.
MAX_SORT_BATCH_SIZE = 2**14


@dataclass(frozen=True)
class RepeatConfig:
    """The minimum repeat length, and three limits on task memory that do not affect the result.

    ``fan_in`` is the maximum number of senders that one receiver merges. The default gives about 64 anchors per message.
    """

    window_bytes: int = 50
    shard_bytes: int = 6 * 2**20
    block_bytes: int = 2**19
    fan_in: int = 2**13


def find_repeats(
    documents: DataFrame, rule: RepeatConfig = RepeatConfig()
) -> DataFrame:
    """Find the bytes of each ``text`` covered by a window that also occurs in a document with a smaller ``doc_id``.

    Adds ``removed_spans`` (maximal UTF-8 byte ranges), ``kept_bytes`` (the remaining bytes, concatenated) and
    ``kept_text`` (the same, without characters split by a span boundary), replacing input columns of the same name.
    Windows are matched against the original input and never cross document boundaries.

    All input rows are returned. A null text has no bytes and a null ``kept_text``. Rows with the same id are not
    deduplicated against each other, and rows with a null id are excluded from matching. Empty input produces empty
    output.
    """
    keyed = documents.select(
        col("doc_id").cast("long"),
        xxhash64("doc_id", "text").alias("row_key"),
        struct("*").alias("row"),
    )
    texts = keyed.filter("doc_id IS NOT NULL").select(
        "doc_id", "row_key", col("row.text").alias("text")
    )
    spans = _removed_spans(texts, rule)
    joined = join_lookup(keyed, spans, ["doc_id", "row_key"])
    with_spans = joined.select(
        inline(array(col("row").withField("removed_spans", col("spans"))))
    )
    added_schema = f"removed_spans {SPANS_TYPE}, kept_bytes binary, kept_text string"
    return add_computed_columns(
        with_spans, ["text", "removed_spans"], _remove_spans, added_schema
    )


def remove_repeats(
    documents: DataFrame, rule: RepeatConfig = RepeatConfig()
) -> DataFrame:
    """Replace ``text`` with the ``kept_text`` from :func:`find_repeats`, leaving all other columns unchanged.

    Documents whose text is entirely removed are dropped; those whose text was already null or empty are kept.
    """
    other_columns = struct("*").withField("text", lit("")).alias("others")
    with_spans = find_repeats(documents.select("doc_id", "text", other_columns), rule)
    retained = with_spans.filter("kept_text <> '' OR size(removed_spans) = 0")
    return retained.select(
        inline(array(col("others").withField("text", col("kept_text"))))
    )


@stores_its_result
def _removed_spans(texts: DataFrame, rule: RepeatConfig) -> DataFrame:
    """Return the ``spans`` to remove from each document that has duplicate content. Spans may overlap."""
    passages = store(
        find_shared_passages(texts, rule.window_bytes, rule.shard_bytes, rule.fan_in),
        "passages",
    )
    distinct = keep_first(
        passages.select("passage", "home", "doc_id", "bytes"), ["passage"], ["doc_id"]
    )
    distinct = store(
        distinct.withColumnRenamed("doc_id", "first_doc"), "distinct-passages"
    )
    block_sizes = distinct.groupBy("home").agg(
        F.sum(length("bytes")).alias("block_bytes")
    )
    skewed_homes = store(
        block_sizes.filter(col("block_bytes") > rule.block_bytes), "crowded-homes"
    )
    blocks = join_lookup(
        distinct, broadcast_if_small(skewed_homes), ["home"], "left_anti"
    )
    passage_spans = map_groups(
        blocks,
        ["home"],
        lambda batch: _find_spans_in_blocks(batch, rule.window_bytes),
        f"passage binary, first_doc long, spans {SPANS_TYPE}",
    )
    if not skewed_homes.isEmpty():
        oversized = join_lookup(
            distinct, broadcast_if_small(skewed_homes), ["home"], "left_semi"
        )
        passage_spans = passage_spans.unionByName(
            _find_spans_distributed(oversized, rule.window_bytes)
        )

    locations = passages.select(
        "doc_id", "row_key", "passage", "start", length("bytes").alias("size")
    )
    removed_sql = (
        "IF(doc_id > first_doc, array(named_struct('start', 0, 'end', size)), spans)"
    )
    spans = join_lookup(locations, passage_spans, ["passage"], "inner").selectExpr(
        "*", f"explode({removed_sql}) AS span"
    )
    document_span = expr(
        "named_struct('start', start + span.start, 'end', start + span.end)"
    )
    return spans.groupBy("doc_id", "row_key").agg(
        collect_list(document_span).alias("spans")
    )


def _find_spans_in_blocks(passages: pa.RecordBatch, window: int) -> Iterator[dict]:
    """Yield, for each distinct passage, the spans to remove even from the first document that contains it."""
    block_bounds = find_segment_bounds(passages["home"].to_numpy())
    block_starts = text_bytes(passages["bytes"])[1][block_bounds[:-1]]
    for start, end in pairwise(
        block_bounds[find_segment_bounds(block_starts // MAX_SORT_BATCH_SIZE)]
    ):
        batch = passages[start:end]
        data, bounds = text_bytes(batch["bytes"])
        rows = segment_ids(bounds)
        positions = _find_duplicate_windows(
            data,
            remaining_in_segment(bounds) >= window,
            batch["first_doc"].to_numpy()[rows],
            window,
        )
        starts = positions - bounds[rows[positions]]
        spans = merge_spans_by_row(rows[positions], starts, starts + window, len(batch))
        yield {
            "passage": batch["passage"],
            "first_doc": batch["first_doc"],
            "spans": spans,
        }


def _find_duplicate_windows(
    data: np.ndarray, is_window_start: np.ndarray, doc_ids: np.ndarray, window: int
) -> np.ndarray:
    """Return the positions of windows that also occur in a document with a smaller id. ``doc_ids`` is per byte."""
    # A window with a unique hash has no duplicate, so only sort the bytes covered by the remaining windows.
    positions = np.flatnonzero(is_window_start)
    _, hash_ids, hash_counts = np.unique(
        hash_substrings(data, window)[positions],
        return_inverse=True,
        return_counts=True,
    )
    positions = positions[hash_counts[hash_ids] > 1]
    covered_positions = np.flatnonzero(
        coverage_mask(positions, positions + window, len(data))
    )

    suffixes = covered_positions[suffix_array(data[covered_positions])]
    suffixes = suffixes[np.isin(suffixes, positions)]
    group_bounds = find_segment_bounds(
        np.ndarray(len(data) - window + 1, f"S{window}", data, strides=(1,))[suffixes]
    )
    min_doc_ids = np.minimum.reduceat(doc_ids[suffixes], group_bounds[:-1])
    return suffixes[doc_ids[suffixes] > np.repeat(min_doc_ids, np.diff(group_bounds))]


def _find_spans_distributed(passages: DataFrame, window: int) -> DataFrame:
    """Find the spans to remove for blocks too large for one task, by shuffling their windows across the cluster."""
    starts = passages.selectExpr(
        "*", f"explode(sequence(0, length(bytes) - {window})) AS start"
    )
    windows = starts.selectExpr(
        "passage",
        "first_doc",
        "start",
        f"substring(bytes, start + 1, {window}) AS content",
    )
    min_doc_ids = windows.groupBy("content").agg(F.min("first_doc").alias("earliest"))
    removed_span = expr(
        f"IF(earliest < first_doc, named_struct('start', start, 'end', start + {window}), NULL)"
    )
    joined = join_lookup(windows, min_doc_ids, ["content"], "inner")
    return joined.groupBy("passage", "first_doc").agg(
        collect_list(removed_span).alias("spans")
    )


def _remove_spans(texts: pa.Array, found: pa.ListArray) -> dict:
    spans = merge_spans_by_row(*flatten_spans(found), len(texts))
    kept_bytes, kept_text = [], []
    for text, removed in zip(
        texts.cast(pa.large_binary()).to_pylist(), spans.to_pylist()
    ):
        fragments = split_outside_spans(text or b"", removed)
        kept_bytes.append(b"".join(fragments))
        kept_text.append(
            text and "".join(fragment.decode(errors="ignore") for fragment in fragments)
        )
    return {"removed_spans": spans, "kept_bytes": kept_bytes, "kept_text": kept_text}
