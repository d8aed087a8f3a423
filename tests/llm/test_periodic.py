"""Test periodic run detection and collapsing against a brute-force reference, using synthetic texts."""

from __future__ import annotations

import re
from itertools import count

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fenscope.llm import periodic
from fenscope.llm.periodic import collapse_runs
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_prose,
    with_extra_columns,
)
from tests.llm.plain import WORD, get_dropped_positions, find_periodic_runs

RESULT_COLUMNS = ("n_words", "n_dropped", "runs", "collapsed")
REPEATS_STRATEGY = st.lists(
    st.tuples(st.text("abc", min_size=1, max_size=9), st.integers(1, 5)), max_size=4
)


def compute_expected_result(
    text: str | None, single_spaced: bool, *thresholds: int
) -> tuple:
    words = WORD.findall(text or "")
    runs = find_periodic_runs(words, *thresholds)
    dropped = get_dropped_positions(runs)
    positions = count()
    collapsed = re.sub(
        rf"[\x20\x09-\x0D]*{WORD.pattern}",
        lambda match: "" if next(positions) in dropped else match[0],
        text or "",
    )
    return (
        len(words),
        len(dropped),
        runs,
        " ".join(WORD.findall(collapsed)) if single_spaced else collapsed,
    )


def assert_matches_reference(
    texts: list, single_spaced: bool, min_words: int, min_periods: int
) -> None:
    result = pa.table(
        periodic._collapse_batch(
            pa.array(texts, pa.string()), min_words, min_periods, single_spaced
        )
    )
    for text, row in zip(texts, result.to_pylist(), strict=True):
        row["runs"] = [tuple(run.values()) for run in row["runs"]]
        assert tuple(row.values()) == compute_expected_result(
            text, single_spaced, min_words, min_periods
        )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(REPEATS_STRATEGY, st.integers(1, 4)), min_size=1, max_size=3),
    st.booleans(),
    st.integers(1, 24),
    st.integers(3, 4),
)
def test_nested_and_overlapping_runs(text_specs, single_spaced, min_words, min_periods):
    sequences = (
        "".join(unit * n_inner for unit, n_inner in repeats) * n_outer
        for repeats, n_outer in text_specs
    )
    assert_matches_reference(
        [" ".join(sequence).replace("b ", "b\n\t") for sequence in sequences],
        single_spaced,
        min_words,
        min_periods,
    )


def test_fibonacci_word_with_many_distinct_periods():
    previous, word = "a", "ab"
    while len(word) < 1500:
        previous, word = word, word + previous
    assert len({period for *_, period in find_periodic_runs(word)}) > 6
    assert_matches_reference([" ".join(word)], True, 24, 3)


def test_run_lengths_at_and_just_below_thresholds():
    cases = (
        (period, max(24, 3 * period) - shortfall)
        for period in range(1, 70)
        for shortfall in (0, 1)
    )
    assert_matches_reference(
        [" ".join(f"w{n % period}" for n in range(length)) for period, length in cases],
        False,
        24,
        3,
    )


@pytest.mark.parametrize("single_spaced", [False, True])
def test_edge_case_and_duplicate_texts(spark, single_spaced):
    texts = [
        *EDGE_CASE_TEXTS,
        " é 😀\n" * 15,
        "a " * 12,
        "a " * 12,
        "a A " * 11 + "a a",
        f"{make_prose(1, 30)}\n" * 4,
    ] * 2
    result_df = collapse_runs(
        make_documents_df(spark, texts), single_spaced=single_spaced
    )
    assert collect_sorted_rows(result_df, "doc_id", *RESULT_COLUMNS) == [
        (n, *compute_expected_result(text, single_spaced))
        for n, text in enumerate(texts)
    ]


def test_very_long_texts(spark):
    unit = " ".join(f"w{n}" for n in range(70_001))
    result_df = collapse_runs(
        make_documents_df(
            spark, ["x " + "a " * 400_000, f"{unit} {unit} {unit} w0 end"]
        )
    )
    assert collect_sorted_rows(result_df, "doc_id", "runs", "collapsed") == [
        (0, [(1, 400_000, 1)], "x a "),
        (1, [(0, 210_004, 70_001)], f"{unit} end"),
    ]


def test_column_name_collisions_null_ids_and_empty_input(spark):
    docs_df = with_extra_columns(
        make_documents_df(spark, ["a " * 30], [None]),
        "runs",
        "COLLAPSED",
        "period",
        "a.b",
    )
    row = collapse_runs(docs_df).first()
    assert (row.doc_id, row.runs, row.collapsed, row.period, row["a.b"]) == (
        None,
        [(0, 30, 1)],
        "a ",
        "period",
        "a.b",
    )
    assert collapse_runs(docs_df.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="min_periods"):
        collapse_runs(docs_df, min_periods=2)
