"""Tests for conversation repair, checked against an exhaustive edit search. All chat turns are synthetic."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fenscope.llm.conversations import (
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from fenscope.llm.tables import save
from fenscope.llm.turn_edits import EditCosts, EditPlanner, iter_edited_turns
from tests.builders import collect_sorted_rows
from tests.llm import plain
from tests.llm.corpus import with_extra_columns

SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "o": "tool", "-": "user"}
COSTS_STRATEGY = st.builds(
    EditCosts,
    st.integers(0, 7),
    st.integers(0, 7),
    st.integers(1, 7),
    st.integers(0, 7),
)


def make_random_conversation(rng: random.Random, num_turns: int) -> list[tuple]:
    roles = [*["user", "assistant"] * 5, "system", "tool", "admin", "User", "", None]
    endings = [*".!?" * 3, ".\n\x0b ", "", ". ", "。", '."']
    texts = [
        f"line {rng.randrange(num_turns)}{rng.choice(endings)}"
        for _ in range(8 * num_turns)
    ] + [None, "", " \t\r\n\x0c"] * num_turns
    return [
        (
            rng.choice([None, *range(-2, 2 * num_turns)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for _ in range(num_turns)
    ]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from("suaoSUAO-"), st.integers(1, 7)), max_size=6),
    st.just(EditCosts()) | COSTS_STRATEGY,
)
def test_edit_plan_minimises_cost_and_breaks_ties_lexicographically(runs, costs):
    symbols = "".join(symbol * run_length for symbol, run_length in runs)
    turns = [
        (
            ROLES[s.lower()],
            "blank" if s == "-" else "truncated" if s.isupper() else None,
        )
        for s in symbols
    ]
    cost, audit, _ = EditPlanner(costs).plan(symbols)
    edited_turns = tuple(
        (role or turns[index][0], index)
        for _, index, role in iter_edited_turns(symbols, audit)
    )
    assert (cost, audit, edited_turns) == plain.find_min_cost_edits(turns, costs)


def test_million_turn_run_uses_few_cache_entries():
    planner = EditPlanner(EditCosts())
    assert planner.plan("s" + "u" * 1_000_001)[:2] == (
        1_500_003,
        "KKI" + "KR" * 500_000,
    )
    assert (
        planner._power.cache_info().currsize <= 21
        and planner._unroll.cache_info().currsize < 200
    )


@pytest.mark.parametrize("part_bytes", [4 << 20, 400])
def test_edge_case_conversations_match_reference_with_and_without_splitting(
    spark, part_bytes
):
    rng = random.Random(0)
    conversations = {
        n: make_random_conversation(rng, 1 + n % 12) for n in range(48)
    } | {
        50: make_random_conversation(rng, 90),
        51: [(0, "user", "Again?")] * 40
        + [(1, "assistant", "very " * 300_000 + "long.")],
        52: [(None, None, None)],
        53: [(None, "user", f"{'one opening ' * 8}{n % 4}.") for n in range(6)],
        None: make_random_conversation(rng, 9),
    }
    rows = [
        (conv_id, *row)
        for conv_id, conv_rows in conversations.items()
        for row in conv_rows
    ]
    turns_df = with_extra_columns(
        spark.createDataFrame(rng.sample(rows, len(rows)), SCHEMA),
        "part",
        "size",
        "cost",
        "place",
    )
    parts_df = save(repair_conversations(turns_df, part_bytes=part_bytes))
    expected = {
        conv_id: plain.repair_conversation(conv_rows)
        for conv_id, conv_rows in conversations.items()
    }
    assert collect_sorted_rows(build_repair_report(parts_df)) == [
        (conv_id, *repair[:-1]) for conv_id, repair in expected.items()
    ]
    repaired_turns = collect_sorted_rows(
        explode_repaired_turns(parts_df), "conv_id", "part", "place", "role", "text"
    )
    assert [(row[0], *row[3:]) for row in repaired_turns] == [
        (n, *turn) for n, repair in expected.items() for turn in repair[-1]
    ]
    max_edits = parts_df.selectExpr("max(length(replace(audit, 'I')))").first()[0]
    assert (
        max_edits <= 7 if part_bytes == 400 else parts_df.filter("NOT whole").isEmpty()
    )


def test_repair_matches_known_result_with_single_shuffle(spark):
    rows = [
        (0, "system", "Be brief."),
        (1, "user", "Hi."),
        (1, "user", "Hi."),
        (4, "user", "Hello"),
        (5, "user", "Bye."),
    ]
    parts_df = repair_conversations(
        spark.createDataFrame([(7, *row) for row in rows], SCHEMA)
    )
    assert (
        parts_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    expected_turns = [
        (0, "system", "Be brief.", "K"),
        (1, "user", "Hi.", "K"),
        (5, "assistant", "Bye.", "R"),
    ]
    assert collect_sorted_rows(parts_df) == [
        (7, 0, True, 2, 0, 1, 1, 3, 11, "KKDDR", expected_turns)
    ]


def test_handles_empty_input_and_rejects_zero_insert_cost(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert repair_conversations(empty_df).isEmpty()
    with pytest.raises(ValueError, match="insert"):
        repair_conversations(empty_df, EditCosts(insert=0))
