"""Tests for byte-level BPE: parity with tiktoken and lossless round trips."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from fenscope.llm import bpe
from fenscope.llm.queries import MULTILINGUAL_RANKS
from fenscope.llm.tokens import ID_TYPE, WordEncoder, tokenizer_file
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_prose,
    with_extra_columns,
)

RANKS = bpe.read_ranks(tokenizer_file(MULTILINGUAL_RANKS))
MODEL = bpe.serialise_model(RANKS)
CODEC = bpe.BpeCodec(MODEL)
REFERENCE_ENCODING = tiktoken.Encoding(
    "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)


def expected_ids(text: str | None) -> bytes:
    return np.array(REFERENCE_ENCODING.encode_ordinary(text or ""), ID_TYPE).tobytes()


def test_edge_case_and_long_texts_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        make_prose(1, 200_000, "bb"),
        "a" * 5000,
        " " * 999 + "x",
    ]
    docs_df = with_extra_columns(
        make_documents_df(spark, texts), "token_ids", "decoded", "other"
    )
    actual = collect_sorted_rows(
        bpe.decode(bpe.encode(docs_df, MODEL), MODEL),
        "doc_id",
        "n_tokens",
        "token_ids",
        "decoded",
        "other",
    )
    for text, (_, n_tokens, ids, decoded, other) in zip(texts, actual, strict=True):
        assert (ids, 4 * n_tokens, decoded.decode(), other) == (
            expected_ids(text),
            len(ids),
            text or "",
            "other",
        )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(st.text(" \n\t.,'sdlvA1é語😀  　\x85\x1c", max_size=25), max_size=6))
def test_per_word_encoding_matches_tiktoken(texts):
    encoded = WordEncoder(CODEC.encode_words)(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == list(map(expected_ids, texts))


def test_vocabulary_token_encoding_matches_tiktoken():
    texts = [token.decode(errors="ignore") for token in RANKS]
    assert WordEncoder(CODEC.encode_words)(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_code_point_splitting_matches_tiktoken():
    # The apostrophe is grouped with the preceding character only if that is not a letter, digit or whitespace.
    code_points = [
        code_point for code_point in range(0x40000) if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(
            f"{chr(code_point)}'s" for code_point in code_points[start : start + 64]
        )
        for start in range(0, len(code_points), 64)
    ]
    assert WordEncoder(CODEC.encode_words)(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_whole_word_match_uses_token_unreachable_by_merges():
    codec = bpe.BpeCodec(
        bpe.serialise_model({bytes([n]): n for n in range(256)} | {b"abc": 300})
    )
    assert [
        np.frombuffer(ids, ID_TYPE).tolist()
        for ids in codec.encode_words(["abc", "abcd"])
    ] == [
        [300],
        [97, 98, 99, 100],
    ]


def test_null_and_unknown_ids_decode_to_empty_bytes(spark):
    rows = [
        (None,),
        (np.array([RANKS[b"a"], 50256, 2**32 - 1, RANKS[b"\xc3"]], ID_TYPE).tobytes(),),
    ]
    decoded_df = bpe.decode(spark.createDataFrame(rows, "token_ids binary"), MODEL)
    assert collect_sorted_rows(decoded_df, "decoded") == [(b"",), (b"a\xc3",)]


def test_empty_input_returns_empty_output(spark):
    assert bpe.decode(bpe.encode(make_documents_df(spark, []), MODEL), MODEL).isEmpty()


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every single byte"):
        bpe.serialise_model({b"a": 0})
