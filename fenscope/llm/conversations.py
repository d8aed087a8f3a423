"""Validate chat transcripts and repair them into alternating turns at minimum edit cost.

Spark orders the turns and detects their faults. Python receives one symbol per turn and returns the
planned edits (see ``turn_edits``), so the texts stay in the JVM and are shuffled once.

A conversation too large for one task is split into *parts*, each summarised by a transition matrix. These
determine every part's start state and the remaining costs after it, so parts can be edited independently.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fenscope.llm.tables import ColumnBatch, with_kernel_columns, arrow_schema, save
from fenscope.llm.turn_edits import (
    OTHER_ROLE_SYMBOL,
    START,
    STATES,
    UNUSABLE_SYMBOL,
    EditCosts,
    EditPlanner,
    iter_edited_turns,
    relative_costs_before,
)
from fenscope.operators.frames import (
    broadcast_if_small,
    derive_columns,
    null_safe_join,
    project,
    summarise,
)
from fenscope.operators.groups import SlicedGroupWindows, GroupWindows

FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal")

_CONVERSATION_KEYS = ("conv_id",)
_PART_KEYS = ("conv_id", "part")

# Fixed size overhead per turn, so that a part made of empty turns is also bounded.
_TURN_BYTES = 64

# Range partitioning samples the sort keys, so a key holds only a text prefix of this length plus a digest.
_PREFIX_CHARS = 64
_WHITESPACE_SQL = r"' \u0009\u000A\u000B\u000C\u000D'"


def _split_into_parts(
    windows: GroupWindows, turns: DataFrame, order_by: list[str], part_bytes: int
) -> DataFrame:
    """Return a row per conversation and ``part`` with ``COUNT_COLUMNS``, the ordered ``given`` turns and their ``symbols``."""
    preceding_aggs = {
        "place": ("sum", "1L"),
        "offset": ("sum", "size"),
        "previous": ("max", "struct(turn, role)"),
    }
    keyed = derive_columns(
        windows.gather(turns),
        opening=f"left(text, {_PREFIX_CHARS})",
        digest="unhex(sha2(text, 256))",
    )
    indexed = derive_columns(
        windows.with_preceding(keyed, order_by, **preceding_aggs),
        place="coalesce(place, 0)",
    )
    classified = derive_columns(
        windows.within("role", "digest").with_totals(indexed, first_place="min(place)"),
        part=f"coalesce(offset, 0) DIV {part_bytes}",
        ending=f"right(trim(TRAILING {_WHITESPACE_SQL} FROM text), 1)",
        fault="""CASE WHEN ending = '' THEN 'blank' WHEN first_place < place THEN 'duplicate'
                      WHEN ending NOT IN ('.', '!', '?') THEN 'truncated' END""",
        initial=f"IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), '{OTHER_ROLE_SYMBOL}')",
        symbol=f"IF(fault IS NULL, initial, IF(fault = 'truncated', upper(initial), '{UNUSABLE_SYMBOL}'))",
    )
    parts = summarise(
        classified,
        _PART_KEYS,
        gaps="try_sum(greatest(try_subtract(turn, previous.turn) - 1, 0))",
        **{fault: f"count_if(fault = '{fault}')" for fault in FAULT_TYPES},
        illegal="count_if(left(previous.role, 1) || left(role, 1) NOT IN ('su', 'ua', 'au'))",
        given="sort_array(collect_list(struct(place, symbol, turn, role, text)))",
    )
    return derive_columns(parts, symbols="array_join(given.symbol, '')")


def _apply_editor(
    df: DataFrame,
    costs: EditCosts,
    row_fn: Callable[..., tuple],
    output_ddl: str,
    *input_cols: str,
) -> DataFrame:
    """Call ``row_fn(editor, *values)`` on each row's ``input_cols`` and add the results as the ``output_ddl`` columns."""
    schema = arrow_schema(output_ddl)

    def make_kernel() -> Callable[..., ColumnBatch]:
        editor = EditPlanner(costs)

        def kernel(*columns: pa.Array) -> ColumnBatch:
            results = zip(
                *(
                    row_fn(editor, *row)
                    for row in zip(*(column.to_pylist() for column in columns))
                )
            )
            return {
                field.name: pa.array(values, field.type)
                for field, values in zip(schema, results)
            }

        return kernel

    return with_kernel_columns(df, make_kernel, output_ddl, *input_cols)


def _scan_parts(
    parts: DataFrame,
    input_col: str,
    scan_fn: Callable[[list], list],
    output_col: str,
    output_type: str,
) -> DataFrame:
    """Compute ``output_col`` by applying ``scan_fn`` to each conversation's ordered list of small ``input_col`` values."""
    collected = summarise(
        parts,
        _CONVERSATION_KEYS,
        parts=f"sort_array(collect_list(struct(part, {input_col})))",
    )
    scanned = derive_columns(
        collected,
        scanned=F.udf(scan_fn, f"array<{output_type}>", useArrow=False)(
            f"parts.{input_col}"
        ),
    )
    return scanned.selectExpr(
        "conv_id", f"inline(arrays_zip(parts.part, scanned)) AS (part, {output_col})"
    )


def _compute_transition(editor: EditPlanner, symbols: str) -> tuple:
    return (editor.transition(symbols),)


def _compute_exit_costs(editor: EditPlanner, symbols: str, after: list | None) -> tuple:
    return ([editor.plan(symbols, state, after)[2] for state in STATES],)


def _with_boundary_states(parts: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each part's start ``state`` and the remaining costs ``after`` it (null for the last part)."""
    terminal_costs = EditPlanner(costs).at_end

    def scan_remaining_costs(transitions: list) -> list:
        suffix_costs = accumulate(
            transitions[:0:-1],
            lambda after, transition: relative_costs_before(transition, after),
            initial=terminal_costs,
        )
        return [*list(suffix_costs)[:0:-1], None]

    def scan_start_states(exits: list) -> list:
        return list(
            accumulate(
                exits[:-1], lambda state, exit_states: exit_states[state], initial=START
            )
        )

    part_symbols = parts.select(*_PART_KEYS, "symbols")
    with_transitions = _apply_editor(
        part_symbols,
        costs,
        _compute_transition,
        "transition array<array<double>>",
        "symbols",
    )
    remaining_costs = save(
        _scan_parts(
            with_transitions,
            "transition",
            scan_remaining_costs,
            "after",
            "array<double>",
        )
    )
    with_exits = _apply_editor(
        null_safe_join(part_symbols, remaining_costs, _PART_KEYS),
        costs,
        _compute_exit_costs,
        "exits array<int>",
        "symbols",
        "after",
    )
    boundaries = null_safe_join(
        remaining_costs,
        _scan_parts(with_exits, "exits", scan_start_states, "state", "int"),
        _PART_KEYS,
    )
    return null_safe_join(parts, broadcast_if_small(boundaries), _PART_KEYS)


def _repair_part(
    editor: EditPlanner, symbols: str, state: int, after: list | None
) -> tuple:
    cost, audit, _ = editor.plan(symbols, state, after)
    return cost, audit, list(iter_edited_turns(symbols, audit, state))


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_bytes: int = 4 << 20
) -> DataFrame:
    """Repair rows of ``conv_id``, ``turn``, ``role`` and ``text``; return a row per ``part`` of a conversation.

    A conversation of up to ``part_bytes`` is a single part, flagged ``whole``; part size does not affect edits or counts.
    Only a turn's first matching fault is counted: ``blank`` (only whitespace), ``duplicate`` (role and text seen earlier)
    or ``truncated`` (not ending in ``.``, ``!`` or ``?``). ``gaps`` counts skipped turn numbers, and ``illegal`` counts
    adjacent pairs other than system-user, user-assistant or assistant-user. Roles are identified by their first letter.

    ``audit`` is the edit script, one letter per edit: Keep, Rerole, Delete (required for blank and duplicate turns) or
    Insert an empty turn. It has the minimum ``cost``, with ties broken lexicographically. ``turns`` holds
    the repaired turns: the original ``turn`` number, ``role``, ``text`` and ``edit``.

    Turns are ordered by number, nulls first, then by role, the text's first 64 characters and its SHA-256, so a
    repeated row follows its original as a duplicate. A null role or text is treated as empty, and null ids form one
    conversation. Texts of any length are checked and kept in full.
    Empty input gives empty output, and other columns are ignored regardless of their names.
    """
    if min(costs) < 0 or min(costs.insert, part_bytes) < 1:
        raise ValueError(
            "costs must not be negative, and the cost of an insert and part_bytes must be positive"
        )
    rows = project(
        turns,
        "conv_id",
        turn="bigint(turn)",
        role="coalesce(role, '')",
        text="coalesce(text, '')",
    )
    rows = derive_columns(
        rows, size=f"{_TURN_BYTES}L + octet_length(role) + octet_length(text)"
    )
    large_convs = broadcast_if_small(
        summarise(rows, _CONVERSATION_KEYS, total="sum(size)").filter(
            f"total > {part_bytes}"
        )
    )
    order_by = ["turn", "role", "opening", "digest"]
    has_large_convs = not large_convs.isEmpty()

    small_conv_rows = (
        null_safe_join(rows, large_convs, _CONVERSATION_KEYS, "left_anti")
        if has_large_convs
        else rows
    )
    parts = _split_into_parts(
        GroupWindows(_CONVERSATION_KEYS), small_conv_rows, order_by, part_bytes
    )
    parts = derive_columns(
        parts, whole="true", state=str(START), after="CAST(NULL AS array<double>)"
    )
    if has_large_convs:
        # Duplicates of a turn are interchangeable. A unique tiebreaker lets the sort spread them across tasks.
        large_conv_rows = save(
            derive_columns(
                null_safe_join(rows, large_convs, _CONVERSATION_KEYS, "left_semi"),
                copy="monotonically_increasing_id()",
            )
        )
        large_conv_parts = save(
            _split_into_parts(
                SlicedGroupWindows(_CONVERSATION_KEYS),
                large_conv_rows,
                [*order_by, "copy"],
                part_bytes,
            )
        )
        parts = parts.unionByName(
            derive_columns(
                _with_boundary_states(large_conv_parts, costs), whole="false"
            )
        )

    output_ddl = "cost long, audit string, steps array<struct<edit: string, place: int, role: string>>"
    repaired_turns_sql = """transform(steps, step -> struct(
        get(given, step.place).turn AS turn, coalesce(step.role, get(given, step.place).role) AS role,
        coalesce(get(given, step.place).text, '') AS text, step.edit AS edit))"""
    edited = _apply_editor(
        parts, costs, _repair_part, output_ddl, "symbols", "state", "after"
    )
    return project(
        edited,
        *_PART_KEYS,
        "whole",
        *COUNT_COLUMNS,
        "cost",
        "audit",
        turns=repaired_turns_sql,
    )


def explode_repaired_turns(parts: DataFrame) -> DataFrame:
    """Explode the output of ``repair_conversations`` into a row per turn; ``part`` and ``place`` give the turn order."""
    exploded = parts.selectExpr(*_PART_KEYS, "posexplode(turns) AS (place, kept)")
    return exploded.select(*_PART_KEYS, "place", "kept.*")


def build_repair_report(parts: DataFrame) -> DataFrame:
    """Aggregate the output of ``repair_conversations`` per conversation: ``COUNT_COLUMNS``, ``cost`` and ``audit``."""
    totals = {name: f"try_sum({name})" for name in (*COUNT_COLUMNS, "cost")}
    audit_sql = "array_join(sort_array(collect_list(struct(part, audit))).audit, '')"
    return summarise(parts, _CONVERSATION_KEYS, **totals, audit=audit_sql)
