"""Test that segmented encoding matches tiktoken on whole texts and that decoding restores the original bytes."""

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    normalize_rows,
    edge_case_documents,
    normalize_table_rows,
    with_conflicting_columns,
)
from tradeshelf.llm.bpe import SPLIT_PATTERN, Tokenizer, decode, encode

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\xa0",
    "\x1c",
    "\x85",
    "'",
    "s",
    "'ll",
    "word",
    "42",
    "!?",
    "é",
    "漢字",
    "🔥",
]


@pytest.fixture(scope="module")
def short_segments():
    return Tokenizer(segment_chars=5)


@pytest.fixture(scope="module")
def whole_text_ids(short_segments):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=short_segments.ranks,
        special_tokens={},
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@settings(max_examples=1000, deadline=None)
@given(text=st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_segmented_encoding_matches_whole_text_encoding(
    short_segments, whole_text_ids, text
):
    assert short_segments.encode(text) == whole_text_ids(text)
    assert short_segments.decode(short_segments.encode(text)) == text.encode()


def test_whitespace_run_exceeding_regex_limit_round_trips(short_segments):
    text = " " * 1_200_000 + "end"
    assert short_segments.decode(short_segments.encode(text)) == text.encode()


def test_dataframe_round_trips(spark, whole_text_ids):
    rows = [(1, "<|endoftext|>"), (2, "ab" * 20_000), *edge_case_documents()]
    tokenizer = Tokenizer()
    input_df = with_conflicting_columns(documents(spark, rows), "token_ids", "decoded")
    result_df = decode(encode(input_df, tokenizer), tokenizer)
    assert normalize_table_rows(
        result_df, "doc_id", "token_ids", "n_tokens", "decoded"
    ) == normalize_rows(
        (doc_id, ids := whole_text_ids(text), len(ids) // 4, (text or "").encode())
        for doc_id, text in rows
    )
    assert decode(encode(documents(spark, []), tokenizer), tokenizer).isEmpty()


def test_ids_split_mid_character_decode_to_raw_bytes(spark, whole_text_ids):
    ids = whole_text_ids("🔥")
    split_ids_df = spark.createDataFrame(
        [(1, ids[:4]), (2, None), (3, ids[4:])], "part int, token_ids binary"
    )
    decoded = [
        chunk
        for _, chunk in normalize_table_rows(
            decode(split_ids_df, Tokenizer()), "part", "decoded"
        )
    ]
    assert decoded[0] != "🔥".encode() and b"".join(decoded) == "🔥".encode()


def test_tokenizer_is_serializable_after_use_on_driver(spark, short_segments):
    expected = short_segments.encode("some text")
    assert normalize_table_rows(
        encode(documents(spark, [(1, "some text")]), short_segments), "token_ids"
    ) == [(expected,)]
