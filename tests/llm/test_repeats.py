"""Test exact substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import random
import re
from collections import Counter
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fenscope.llm.repeats import find_repeats, remove_repeats
from fenscope.llm.suffix_sort import sort_strings
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    make_prose,
    with_extra_columns,
)


def brute_force_repeats(texts: list[str | None], window_size: int) -> list[tuple]:
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[start : start + window_size]
        for data in encoded
        for start in range(len(data) - window_size + 1)
    )
    results = []
    for data in encoded:
        removed_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if window_counts[data[start : start + window_size]] > 1:
                removed_mask[start : start + window_size] = b"\1" * window_size
        spans = [match.span() for match in re.finditer(b"\1+", removed_mask)]
        results.append(
            (
                len(data),
                sum(removed_mask),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removed_mask)
                    if not is_removed
                ),
            )
        )
    return results


def assert_matches_reference(spark, texts, window_size: int, **options) -> None:
    rows = (
        find_repeats(make_documents_df(spark, texts), window_size, **options)
        .orderBy("doc_id")
        .collect()
    )
    for row, expected in zip(
        rows, brute_force_repeats(texts, window_size), strict=True
    ):
        assert (
            row.n_bytes,
            row.n_removed,
            list(map(tuple, row.spans)),
            row.kept_bytes,
        ) == expected, row.doc_id


@pytest.mark.parametrize("bucket_rows", [40_000, 25])
def test_repeats_near_length_threshold(spark, bucket_rows):
    passage = make_prose(1, 200)
    original = make_prose(2, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        original,
        original,
        *(apply_random_edits(original, 3, n) for n in range(8)),
    ]
    texts += [
        f"{make_prose(10 + n, 60)}{passage[n : 700 - n]}{make_prose(50 + n, 60)}"
        for n in range(30)
    ]
    for length in range(397, 404):
        shared = make_prose(length, 100)[:length]
        texts += [
            f"{make_prose(length + 10)}<{shared}>",
            f"[{shared}]{make_prose(length + 20)}",
        ]
    texts += [
        "a" * 400,
        "b" * 401,
        "\x00" * 900,
        "é😀 " * 300,
        f"{make_prose(3)}|{make_prose(4)}/{make_prose(3)}",
    ]
    texts += [make_prose(5)[:300], make_prose(5)[300:], make_prose(5)]
    assert_matches_reference(spark, texts, 400, bucket_rows=bucket_rows)


@pytest.mark.parametrize(
    ("alphabet", "size"),
    [("abcdefé😀", 1), ("abcdé", 6), ("a\x00", 14), ("aaaaaab", 30)],
)
def test_random_texts_with_small_buckets(spark, alphabet, size):
    rng = random.Random(size)
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(120))) for _ in range(60)]
    assert_matches_reference(spark, [*texts, "z"], size, bucket_rows=40)


def test_very_long_text(spark):
    long_text = make_prose(1, 170_000)
    assert_matches_reference(
        spark,
        [
            long_text + long_text[65_500:65_600],
            long_text[131_000:131_200],
            long_text[-70:],
        ],
        60,
    )


def test_rows_with_duplicate_or_null_ids_are_separate_documents(spark):
    texts = [make_prose(1), make_prose(1), make_prose(2), make_prose(3), make_prose(4)]
    docs_df = with_extra_columns(
        make_documents_df(spark, texts, [1, 1, 1, None, None]),
        "runs",
        "key_id",
        "doc",
        "spans",
    )
    actual = collect_sorted_rows(
        find_repeats(docs_df), "text", "n_removed", "runs", "key_id", "doc"
    )
    assert actual == sorted(
        (text, len(text) * (text == make_prose(1)), "runs", "key_id", "doc")
        for text in texts
    )


def test_removal_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    texts = [
        "1é shared passage é1",
        "2ũ shared passage è2",
        " shared passage ",
        None,
        "",
    ]
    docs_df = with_extra_columns(make_documents_df(spark, texts), "n_bytes")
    expected = [(0, "1éé1"), (1, "2ũè2"), (3, None), (4, "")]
    assert collect_sorted_rows(remove_repeats(docs_df, 10)) == [
        (*row, "n_bytes") for row in expected
    ]


@pytest.mark.parametrize("texts", [[], [None], [make_prose(1)]])
def test_input_without_repeats(spark, texts):
    assert_matches_reference(spark, texts, 400)


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(0, 20), st.text("abé", max_size=5)),
        min_size=1,
        max_size=40,
    )
)
def test_multikey_quicksort_returns_sort_order_and_lcp_lengths(string_specs):
    strings = [
        b"a" * prefix_length + suffix.encode() for prefix_length, suffix in string_specs
    ]
    order, lcp_lengths = sort_strings(pa.array(strings), 32)
    padded = sorted(string.ljust(32, b"\0") for string in strings)
    assert [strings[i] for i in order] == sorted(strings)
    assert lcp_lengths.tolist() == [
        len(commonprefix(pair)) for pair in zip(padded, padded[1:])
    ]
