"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

Token ids are packed into one binary value per text as little-endian unsigned 32-bit integers, the layout that
training data loaders memory-map. Encoding and decoding are row-wise operations and require no shuffle.
"""

import base64
import heapq
import os
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from tradeshelf.llm.batches import add_computed_columns, broadcast

TOKEN_ID_DTYPE = np.dtype("<u4")
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
_ENCODED_SCHEMA = "token_ids binary, n_tokens long"

# Pre-tokenization pattern for the rank files: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# SPLIT_PATTERN never matches or looks ahead across a non-whitespace to whitespace boundary, so splitting there is safe.
_LAST_SAFE_SPLIT_RE = regex.compile(r"(?r)\S[ \t\r\n]")
_SPLIT_RE = regex.compile(SPLIT_PATTERN)


class Tokenizer:
    """BPE tokenizer backed by a ``.tiktoken`` rank file, by default the 50k vocabulary in TOKENIZER_DIR.

    The file is read once, on the driver. At most ``segment_chars`` characters are passed to tiktoken per call, because
    its regex engine overflows on very long runs and its merge loop is quadratic in the length of a match.
    """

    def __init__(self, rank_file: str | None = None, segment_chars: int = 16_384):
        lines = (
            Path(rank_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
            .read_bytes()
            .splitlines()
        )
        self.ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, filter(None, lines))
        }
        self.segment_chars = segment_chars

    def __getstate__(self) -> dict:
        """Exclude the cached encoder from pickling; tasks rebuild it from the ranks."""
        return {"ranks": self.ranks, "segment_chars": self.segment_chars}

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    def encode(self, text: str) -> bytes:
        """Encode a text of any length into packed token ids."""
        return b"".join(
            np.array(ids, TOKEN_ID_DTYPE).tobytes()
            for ids in self._encode_segments(text)
        )

    def decode(self, packed_ids: bytes) -> bytes:
        """Decode packed token ids into raw bytes."""
        ids = np.frombuffer(packed_ids, TOKEN_ID_DTYPE)
        step = self.segment_chars
        return b"".join(
            self._encoding.decode_bytes(ids[i : i + step].tolist())
            for i in range(0, len(ids), step)
        )

    def _encode_segments(self, text: str) -> Iterator[list[int]]:
        start = 0
        while (limit := start + self.segment_chars) < len(text):
            if boundary := _LAST_SAFE_SPLIT_RE.search(text, start, limit):
                yield self._encoding.encode_ordinary(text[start : boundary.start() + 1])
                start = boundary.start() + 1
                continue
            while start < limit:
                piece = _SPLIT_RE.match(text, start)[0]
                is_short = len(piece) <= self.segment_chars
                yield (
                    self._encoding.encode_ordinary(piece)
                    if is_short
                    else self._merge_long_match(piece.encode())
                )
                start += len(piece)
        yield self._encoding.encode_ordinary(text[start:])

    def _merge_long_match(self, piece: bytes) -> list[int]:
        """Apply BPE merges using a min-heap, in the same order as tiktoken: lowest rank first, then leftmost."""
        size = len(piece)
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        merge_heap: list[tuple[int, int, int, int]] = []

        def push_candidate(start: int) -> None:
            if start >= 0 and (middle := ends[start]) < size:
                if (rank := self.ranks.get(piece[start : ends[middle]])) is not None:
                    heapq.heappush(merge_heap, (rank, start, middle, ends[middle]))

        for start in range(size):
            push_candidate(start)
        while merge_heap:
            _, start, middle, end = heapq.heappop(merge_heap)
            if ends[start] == middle and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_candidate(start)
                push_candidate(prev_starts[start])
        return [self.ranks[piece[start:end]] for start, end in enumerate(ends) if end]


def encode(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize ``text`` without truncation and add or overwrite ``token_ids`` (packed) and ``n_tokens``.

    Special-token strings are encoded as ordinary text. Null and empty texts produce no ids. Rows are encoded
    independently, including duplicates. Empty input returns an empty DataFrame.
    """
    tokenizer_bc = broadcast(documents.sparkSession, tokenizer)
    return add_computed_columns(
        documents,
        ["text"],
        lambda texts: _encode_batch(texts, tokenizer_bc.value),
        _ENCODED_SCHEMA,
    )


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into raw bytes and add or overwrite the ``decoded`` column.

    The bytes are not decoded as UTF-8, so a sequence truncated mid-character loses no data. Null ids produce empty
    bytes. An out-of-vocabulary id fails the job, since it means the ids were written by a different tokenizer.
    """
    tokenizer_bc = broadcast(encoded_df.sparkSession, tokenizer)

    def decode_batch(token_ids: pa.Array) -> dict:
        return {
            "decoded": [
                tokenizer_bc.value.decode(packed_ids or b"")
                for packed_ids in token_ids.to_pylist()
            ]
        }

    return add_computed_columns(
        encoded_df, ["token_ids"], decode_batch, "decoded binary"
    )


def encode_and_verify(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize like :func:`encode` and add ``round_trips``, which is true if the ids decode to the original text.

    This uses one Python worker per task, whereas :func:`encode` followed by :func:`decode` uses two.
    """
    tokenizer_bc = broadcast(documents.sparkSession, tokenizer)

    def encode_and_verify_batch(texts: pa.Array) -> dict:
        encoded = _encode_batch(texts, tokenizer_bc.value)
        pairs = zip(
            map(tokenizer_bc.value.decode, encoded["token_ids"]),
            texts.cast(pa.large_binary()).to_pylist(),
        )
        return encoded | {
            "round_trips": [decoded == (text or b"") for decoded, text in pairs]
        }

    return add_computed_columns(
        documents,
        ["text"],
        encode_and_verify_batch,
        f"{_ENCODED_SCHEMA}, round_trips boolean",
    )


def _encode_batch(texts: pa.Array, tokenizer: Tokenizer) -> dict:
    packed_ids = [tokenizer.encode(text or "") for text in texts.to_pylist()]
    return {
        "token_ids": packed_ids,
        "n_tokens": [len(ids) // TOKEN_ID_DTYPE.itemsize for ids in packed_ids],
    }
