"""Vectorized tokenization of text columns, with hashing and dictionary encoding of sliding word windows."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tradeshelf.llm.arrays import GOLDEN_RATIO_64, sizes_to_bounds, mix64

_BYTES = [bytes([value]) for value in range(256)]

# Lookup tables marking which UTF-8 bytes are part of a word. Non-ASCII bytes always are.
NOT_SPACE = np.array([not byte.isspace() for byte in _BYTES])
ALPHANUMERIC = np.array([byte.isalnum() or not byte.isascii() for byte in _BYTES])


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary column and its value bounds. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_outside_spans(text: bytes, spans: list[dict]) -> list[bytes]:
    """Return the segments of ``text`` before, between and after the given sorted byte spans."""
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(text)]
    return [text[start:end] for start, end in zip(starts, ends)]


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, in order.

    ``codes`` index the distinct words in ``vocabulary``, and ``bounds`` delimit the words of each text.
    ``starts``, ``ends`` and ``byte_bounds`` are byte offsets into the concatenated texts.
    """

    codes: np.ndarray
    vocabulary: pa.LargeBinaryArray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    byte_bounds: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, word_byte_mask: np.ndarray, lower: bool = True
    ) -> "Words":
        """Tokenize texts into maximal runs of the bytes in ``word_byte_mask``, lowercasing ASCII letters if ``lower``."""
        data, byte_bounds = text_bytes(texts)
        in_word = word_byte_mask.take(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[byte_bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        word_data = data[in_word].tobytes()
        buffers = [
            None,
            pa.py_buffer(sizes_to_bounds(ends - starts)),
            pa.py_buffer(word_data.lower() if lower else word_data),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.int64)
        return cls(
            codes,
            encoded.dictionary,
            np.searchsorted(starts, byte_bounds),
            starts,
            ends,
            byte_bounds,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word. The hashes are stable across tasks."""
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` consecutive hashes."""
    window_count = max(len(hashes) - width + 1, 0)
    combined = hashes[:window_count].copy()
    for offset in range(1, width):
        combined ^= combined >> 29
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + window_count]
    return mix64(combined)


def window_codes(codes: np.ndarray, width: int) -> np.ndarray:
    """Dictionary-encode each sliding window of ``width`` codes. Two windows share a code if and only if they are equal."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        codes = pair_codes(codes[:-step], codes[step:])
        current_width += step
    return codes


def pair_codes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dictionary-encode pairs of 31-bit codes. Two pairs share a code if and only if they are equal."""
    return (
        pa.array(left << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
