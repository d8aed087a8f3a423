"""Naive reference implementations of selected operators, written directly from their definitions."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cache
from hashlib import sha256
from itertools import pairwise

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def subword_buckets(word: str, bits: int) -> list[int]:
    """Return the hash buckets of a word and of the character 2- to 4-grams of its space-padded form."""
    hashes = [xxhash.xxh3_64_intdigest(word.encode())]
    padded = f" {word} "
    for ngram_size in (2, 3, 4):
        for start in range(len(padded) - ngram_size + 1):
            value = 0
            for character in padded[start : start + ngram_size]:
                value = (value + ord(character)) * 0x9E3779B97F4A7C15 % 2**64
            hashes.append(value)
    return [value >> 64 - bits for value in hashes] if word else []


def find_periodic_runs(
    words: Sequence, min_words: int = 24, min_periods: int = 3
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for every periodic run, by brute force over all periods."""
    periods = {}
    for period in range(1, len(words) // min_periods + 1):
        match_mask = bytes(a == b for a, b in zip(words, words[period:]))
        for match in re.finditer(
            b"\x01{%d,}" % (max(min_words, min_periods * period) - period), match_mask
        ):
            periods.setdefault((match.start(), len(match[0]) + period), period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def get_dropped_positions(runs: Sequence[tuple[int, int, int]]) -> set[int]:
    return {
        position
        for start, length, period in runs
        for position in range(start + period, start + length)
    }


def find_min_cost_edits(
    turns: Sequence[tuple[str, str | None]], costs: tuple = (3, 4, 3, 3)
) -> tuple[int, str, tuple]:
    """Return the minimum cost, audit string and output (role, source index) pairs for (role, defect) turns."""
    rerole_cost, delete_cost, insert_cost, truncated_cost = costs

    @cache
    def search(index: int, role_initials: str, consecutive_inserts: int) -> tuple:
        if not re.fullmatch("s?(ua)*u?", role_initials):
            return float("inf"), "", ()
        transitions = [
            (insert_cost, "I", role)
            for role in ("user", "assistant")
            if consecutive_inserts < 4
        ]
        if index < len(turns):
            role, defect = turns[index]
            transitions.append((delete_cost, "D", None))
            if defect in (None, "truncated"):
                penalty = truncated_cost if defect else 0
                transitions += [
                    (penalty, "K", role),
                    (penalty + rerole_cost, "R", "user"),
                    (penalty + rerole_cost, "R", "assistant"),
                ]
        candidates = [
            (
                (
                    0
                    if index == len(turns) and re.fullmatch("(s?(ua)+)?", role_initials)
                    else float("inf")
                ),
                "",
                (),
            )
        ]
        for cost, edit, role in transitions:
            next_initials = (
                role_initials + ("" if role is None else role[:1] or "?")
            ).replace("uaua", "ua")
            suffix = search(
                index + (edit != "I"),
                next_initials,
                consecutive_inserts + 1 if edit == "I" else 0,
            )
            emitted = () if role is None else ((role, None if edit == "I" else index),)
            candidates.append((cost + suffix[0], edit + suffix[1], emitted + suffix[2]))
        return min(candidates, key=lambda candidate: candidate[:2])

    return search(0, "", 0)


def repair_conversation(rows: Sequence[tuple]) -> tuple:
    """Repair one conversation's (turn, role, text) rows, returning five defect counts, cost, audit and turns."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(
        key=lambda row: (
            row[0] is not None,
            row[0] or 0,
            row[1],
            row[2][:64],
            sha256(row[2].encode()).digest(),
        )
    )
    defects, seen = [], set()
    for _, role, text in rows:
        words = WORD.findall(text)
        ending_defect = "truncated" if words and words[-1][-1] not in ".!?" else None
        defects.append(
            "blank"
            if not words
            else "duplicate" if (role, text) in seen else ending_defect
        )
        seen.add((role, text))
    turn_numbers = {turn for turn, *_ in rows} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal_transitions = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
    )
    cost, audit, edited_turns = find_min_cost_edits(
        [(row[1], defect) for row, defect in zip(rows, defects)]
    )
    turns = [
        (role, "" if index is None else rows[index][2]) for role, index in edited_turns
    ]
    return (
        gaps,
        *map(defects.count, ("blank", "duplicate", "truncated")),
        illegal_transitions,
        cost,
        audit,
        turns,
    )
