"""NumPy array utilities. *Bounds* are the n + 1 offsets that split an array into n contiguous segments."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_FACTOR = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_FACTOR = np.uint64(0x94D049BB133111EB)

SPANS_TYPE = "array<struct<start: int, end: int>>"


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * _FIRST_FACTOR
    values = (values ^ (values >> 27)) * _SECOND_FACTOR
    return values ^ (values >> 31)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to segment bounds."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_segment_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of the segments in which every column is constant."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def remaining_in_segment(bounds: np.ndarray) -> np.ndarray:
    """Return the number of elements from each position to the end of its segment, inclusive."""
    return np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    sums = np.zeros(
        len(bounds) - 1, values.dtype if values.dtype.kind == "f" else np.int64
    )
    is_nonempty = bounds[1:] > bounds[:-1]
    sums[is_nonempty] = np.add.reduceat(
        values, bounds[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def coverage_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a boolean mask of size ``length`` marking positions covered by at least one half-open range."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


def merge_spans_by_row(
    row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, row_count: int
) -> pa.ListArray:
    """Merge each row's overlapping or adjacent half-open spans and return them sorted, as ``SPANS_TYPE``."""
    row_offsets = row_ids.astype(np.int64) << 32
    starts = np.sort(starts + row_offsets)
    ends = np.sort(ends + row_offsets)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_gap[:-1]]
    ends = ends[is_gap[1:]]
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts >> 32, np.arange(row_count + 1)).astype(np.int32), spans
    )


def flatten_spans(
    span_lists: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of every span in a ``SPANS_TYPE`` column."""
    spans = span_lists.flatten()
    row_ids = np.repeat(
        np.arange(len(span_lists)), span_lists.value_lengths().fill_null(0).to_numpy()
    )
    return row_ids, spans.field("start").to_numpy(), spans.field("end").to_numpy()
