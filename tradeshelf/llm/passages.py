"""Partition a corpus into small independent blocks so that all copies of a byte window land in the same block.

A window's *anchor* is its minimizer: the minimum hash of its fixed-length substrings. Equal windows have equal anchors,
and adjacent windows usually share one. An anchor's *home* is the block key, and identifies a byte range of one document
that contains it. Windows whose anchor occurs in only one document cannot repeat across documents; all others are routed
to their anchor's home. Consecutive windows of a copied text share a home, so they are shuffled as one *passage*.

Documents are hash-partitioned into shards of bounded size, and a shard emits each anchor once. These occurrences are
merged by a multi-round tree aggregation with bounded fan-in, and replies propagate back along the same path. This
avoids task skew even for a text found in a third of all documents, and keeps messages well batched at any shard count.
"""

import hashlib
import math
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod

from tradeshelf.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    segment_ids,
    concat_ranges,
    find_segment_bounds,
)
from tradeshelf.llm.batches import pack_records, unpack_records
from tradeshelf.llm.words import text_bytes

# Anchor length as a fraction of the window. Longer substrings repeat less often by chance but need more anchors.
ANCHOR_LENGTH_RATIO = 0.58
HOME_BLOCK_BYTES = 256
MAX_PASSAGE_WINDOWS = 4096
_HASH_BATCH_SIZE = 2**15

# The low bits of a home hold the block index within its document; the high bits are a hash of the document.
_STRETCH_BITS = 20
_OCCURRENCE_DTYPE = np.dtype([("anchor", "<u8"), ("home", "<i8"), ("repeats", "?")])
_MESSAGE_SCHEMA = "receiver long, sender long, parcel binary"


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows with one anchor. ``start`` and ``end`` are offsets into the concatenated texts."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray


def find_shared_passages(
    texts: DataFrame, window: int, shard_bytes: int, fan_in: int
) -> DataFrame:
    """Find the passages of ``texts`` (``doc_id``, ``text`` and their hash ``row_key``) that other documents may share.

    Each row has the document's keys, the passage's ``start`` and ``bytes``, its ``home``, and a digest of the last two
    as ``passage``. If a window occurs in two documents, all of its occurrences are in passages with the same home.
    """
    if window < 14:
        raise ValueError("a window must have at least 14 bytes")
    if fan_in < 2:
        raise ValueError("a receiver must merge at least 2 reports")
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    shard_count = math.ceil(total_bytes / shard_bytes)
    first_group_size, *group_sizes = _plan_merge_group_sizes(shard_count, fan_in)
    # Truncate anchors to just enough bits to keep hash collisions rare. A collision only adds a redundant passage.
    dropped_bits = max(64 - total_bytes.bit_length() - 10, 1)

    def compute_runs(shard: pa.Table) -> tuple[np.ndarray, np.ndarray, _AnchorRuns]:
        data, bounds = text_bytes(shard["text"])
        runs = _find_anchor_runs(data, bounds, window)
        return data, bounds, runs._replace(anchor=mix64(runs.anchor) >> dropped_bits)

    def emit_anchors(key: tuple, shard: pa.Table) -> pa.Table:
        _, bounds, runs = compute_runs(shard)
        block_indices = (runs.start - bounds[runs.row]) // HOME_BLOCK_BYTES
        homes = (
            shard["row_key"].to_numpy()[runs.row] >> _STRETCH_BITS << _STRETCH_BITS
        ) + block_indices
        return _report(
            _aggregate_by_anchor(runs.anchor, homes, runs.row),
            key[0].as_py(),
            first_group_size,
        )

    def extract(shard: pa.Table, replies: pa.Table) -> pa.Table:
        return _extract_passages(
            shard, *compute_runs(shard), _unpack_messages(replies)[0], window
        )

    def assign_shards() -> DataFrame:
        return texts.withColumn("shard", pmod("row_key", lit(shard_count))).toDF(
            *texts.columns, "shard"
        )

    replies = _resolve_repeated_anchors(
        assign_shards().groupBy("shard").applyInArrow(emit_anchors, _MESSAGE_SCHEMA),
        group_sizes,
    )
    schema = (
        "doc_id long, row_key long, start int, home long, passage binary, bytes binary"
    )
    return (
        assign_shards()
        .groupBy("shard")
        .cogroup(replies.groupBy("receiver"))
        .applyInArrow(extract, schema)
    )


def _find_anchor_runs(data: np.ndarray, bounds: np.ndarray, window: int) -> _AnchorRuns:
    """Return the run-length encoded anchors of all windows that do not cross a text boundary."""
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for offset in range(0, len(data) - window + 1, _HASH_BATCH_SIZE):
        minimizers = _compute_window_anchors(
            data[offset : offset + _HASH_BATCH_SIZE + window - 1], window
        )
        is_run_start = np.append(True, minimizers[1:] != minimizers[:-1])
        first, last = np.searchsorted(bounds, [offset, offset + len(minimizers)])
        is_run_start[bounds[first:last] - offset] = True
        positions = np.flatnonzero(is_run_start)
        starts.append(positions + offset)
        anchors.append(minimizers[positions])
    start = np.concatenate(starts)
    anchor = np.concatenate(anchors)
    row = segment_ids(np.searchsorted(start, bounds))
    end = np.minimum(np.append(start, len(data))[1:], bounds[row + 1] - window + 1)
    is_valid = start < end
    return _AnchorRuns(row[is_valid], start[is_valid], end[is_valid], anchor[is_valid])


def hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of the ``length`` bytes starting at each position. ``length`` must be at least 8."""
    chunk_hashes = (
        np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) * GOLDEN_RATIO_64
    )
    chunk_hashes ^= chunk_hashes >> 32
    hashes = chunk_hashes[length - 8 :].copy()
    for offset in range(0, length - 8, 8):
        hashes *= GOLDEN_RATIO_64
        hashes += chunk_hashes[offset : offset + len(hashes)]
    return hashes


def _compute_window_anchors(data: np.ndarray, window: int) -> np.ndarray:
    length = round(ANCHOR_LENGTH_RATIO * window)
    min_hashes = hash_substrings(data, length)
    substring_count, covered = window - length + 1, 1
    while covered < substring_count:
        step = min(covered, substring_count - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered += step
    return min_hashes


def _aggregate_by_anchor(
    anchors: np.ndarray, homes: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return one record per anchor in a shard, with its minimum home and whether multiple documents contain it."""
    order = np.argsort(anchors)
    group_starts = find_segment_bounds(anchors[order])[:-1]
    first_idx = np.minimum.reduceat(order, group_starts)
    last_idx = np.maximum.reduceat(order, group_starts)
    # Sort by text position: adjacent occurrences then have nearly the same home and compress well.
    text_order = np.argsort(first_idx)
    occurrences = np.empty(len(group_starts), _OCCURRENCE_DTYPE)
    occurrences["anchor"] = anchors[first_idx[text_order]]
    occurrences["home"] = np.minimum.reduceat(homes[order], group_starts)[text_order]
    occurrences["repeats"] = (rows[first_idx] != rows[last_idx])[text_order]
    return occurrences


def _plan_merge_group_sizes(shard_count: int, fan_in: int) -> list[int]:
    """Return the number of shards per merge group after each round, using as few rounds as ``fan_in`` allows."""
    rounds = next(n for n in count(1) if fan_in**n >= shard_count)
    branching_factor = next(
        factor for factor in count(1) if factor**rounds >= shard_count
    )
    return [branching_factor**level for level in range(1, rounds + 1)]


def _report(occurrences: np.ndarray, sender: int, group_size: int) -> pa.Table:
    """Partition occurrences by anchor across the ``group_size`` consecutive receivers in the sender's merge group."""
    return _pack_messages(
        occurrences,
        sender // group_size * group_size + occurrences["anchor"] % group_size,
        sender,
    )


def _resolve_repeated_anchors(messages: DataFrame, group_sizes: list[int]) -> DataFrame:
    """Return replies that give each sender of ``messages`` its repeated anchors and their homes."""

    def merge_and_reply(key: tuple, received: pa.Table) -> pa.Table:
        occurrences, senders = _unpack_messages(received)
        merged = _merge_occurrences(occurrences)
        return _build_replies(
            occurrences, senders, merged[merged["repeats"]], key[0].as_py()
        )

    def merge_and_forward(key: tuple, received: pa.Table) -> pa.Table:
        return _report(
            _merge_occurrences(_unpack_messages(received)[0]),
            key[0].as_py(),
            group_sizes[0],
        )

    def relay_replies(key: tuple, received: pa.Table, replies: pa.Table) -> pa.Table:
        return _build_replies(
            *_unpack_messages(received), _unpack_messages(replies)[0], key[0].as_py()
        )

    def group_by_receiver() -> GroupedData:
        return messages.toDF(*messages.columns).groupBy("receiver")

    if not group_sizes:
        return group_by_receiver().applyInArrow(merge_and_reply, _MESSAGE_SCHEMA)
    parent_replies = _resolve_repeated_anchors(
        group_by_receiver().applyInArrow(merge_and_forward, _MESSAGE_SCHEMA),
        group_sizes[1:],
    )
    return (
        group_by_receiver()
        .cogroup(parent_replies.groupBy("receiver"))
        .applyInArrow(relay_replies, _MESSAGE_SCHEMA)
    )


def _merge_occurrences(occurrences: np.ndarray) -> np.ndarray:
    """Merge occurrences into one record per anchor. Assumes that the senders cover disjoint sets of documents."""
    anchors = np.ascontiguousarray(occurrences["anchor"])
    order = np.argsort(anchors)
    bounds = find_segment_bounds(anchors[order])
    merged = occurrences.take(order[bounds[:-1]])
    merged["home"] = np.minimum.reduceat(occurrences["home"][order], bounds[:-1])
    merged["repeats"] |= np.diff(bounds) > 1
    return merged


def _build_replies(
    occurrences: np.ndarray, senders: np.ndarray, repeated: np.ndarray, receiver: int
) -> pa.Table:
    """Reply to the sender of each occurrence with the record for its anchor in ``repeated``, if any."""
    matched_indices, records = _lookup_anchors(occurrences["anchor"], repeated)
    return _pack_messages(records, senders[matched_indices], receiver)


def _lookup_anchors(
    anchors: np.ndarray, occurrences: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the anchors present in ``occurrences``, and the matching records."""
    positions = (
        pc.index_in(anchors.copy(), pa.array(occurrences["anchor"].copy()))
        .fill_null(-1)
        .to_numpy()
    )
    matched_indices = np.flatnonzero(positions >= 0)
    return matched_indices, occurrences.take(positions[matched_indices])


def _unpack_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize messages into occurrence records and the sender of each record."""
    occurrences, counts = unpack_records(
        messages["parcel"].to_pylist(), _OCCURRENCE_DTYPE
    )
    return occurrences, np.repeat(messages["sender"].to_numpy(), counts)


def _pack_messages(
    occurrences: np.ndarray, receivers: np.ndarray, sender: int
) -> pa.Table:
    receiver_ids, payloads = pack_records(
        occurrences, receivers.astype(np.min_scalar_type(receivers.max(initial=0)))
    )
    senders = np.full(len(payloads), sender, np.int64)
    return pa.table(
        {
            "receiver": receiver_ids.astype(np.int64),
            "sender": senders,
            "parcel": pa.array(payloads, "binary"),
        }
    )


def _extract_passages(
    shard: pa.Table,
    data: np.ndarray,
    bounds: np.ndarray,
    runs: _AnchorRuns,
    repeated: np.ndarray,
    window: int,
) -> pa.Table:
    """Merge adjacent runs with the same home into passages of at most ``MAX_PASSAGE_WINDOWS`` windows."""
    run_indices, occurrences = _lookup_anchors(runs.anchor, repeated)
    homes = occurrences["home"]
    group_bounds = find_segment_bounds(
        homes, runs.row[run_indices], run_indices - np.arange(len(run_indices))
    )
    first = run_indices[group_bounds[:-1]]
    last = run_indices[group_bounds[1:] - 1]
    splits = -((runs.start[first] - runs.end[last]) // MAX_PASSAGE_WINDOWS)
    rows, homes = np.repeat(runs.row[first], splits), np.repeat(
        homes[group_bounds[:-1]], splits
    )
    starts = np.repeat(runs.start[first], splits) + MAX_PASSAGE_WINDOWS * concat_ranges(
        np.zeros_like(splits), splits
    )
    ends = (
        np.minimum(starts + MAX_PASSAGE_WINDOWS, np.repeat(runs.end[last], splits))
        + window
        - 1
    )
    contents = [
        data[start:end].tobytes() for start, end in zip(starts.tolist(), ends.tolist())
    ]
    digests = [
        hashlib.sha256(home.tobytes() + content).digest()[:16]
        for home, content in zip(homes, contents)
    ]
    return pa.table(
        {
            "doc_id": shard["doc_id"].take(rows),
            "row_key": shard["row_key"].take(rows),
            "start": (starts - bounds[rows]).astype(np.int32),
            "home": homes,
            "passage": pa.array(digests, "binary"),
            "bytes": pa.array(contents, "binary"),
        }
    )
