"""Minimum-cost edits that make conversation roles alternate, by dynamic programming over runs of equal symbols.

A valid conversation is either empty or an optional system turn followed by user/assistant turn pairs.
A four-state automaton accepts these. Each turn is encoded as a *symbol*, whose *transition* matrix holds the
minimum cost of consuming it for each pair of start and end states. Transitions compose by the min-plus product,
so a run of n equal symbols needs one cached matrix power per set bit of n, and a whole conversation
segment can be summarised as a single transition for the tasks that process the other segments.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache, reduce
from itertools import groupby
from math import inf
from operator import add
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)

# A symbol is the first letter of a known role or OTHER_ROLE_SYMBOL, uppercased if the turn is truncated.
# Unusable turns are encoded as UNUSABLE_SYMBOL.
OTHER_ROLE_SYMBOL = "o"
UNUSABLE_SYMBOL = "-"

Vector = tuple[float, ...]
Matrix = tuple[Vector, ...]

# Indexed by state: the role expected next, and the state reached after a turn with that role.
_EXPECTED_ROLE = ("user", "user", "assistant", "user")
_NEXT_STATE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
_IDENTITY = tuple(
    tuple(0 if row == column else inf for column in STATES) for row in STATES
)


class EditCosts(NamedTuple):
    """The cost of each edit operation, and the penalty for keeping a ``truncated`` turn under any role."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


def _min_plus_matvec(transition: Matrix, costs_after: Vector) -> Vector:
    """Return the minimum remaining cost per state before ``transition``, given the remaining costs after it."""
    return tuple(min(map(add, row, costs_after)) for row in transition)


def _min_plus_matmul(first: Matrix, second: Matrix) -> Matrix:
    return tuple(zip(*(_min_plus_matvec(first, column) for column in zip(*second))))


def relative_costs_before(transition: Matrix, costs_after: Vector) -> Vector:
    """Return the remaining costs before ``transition``, normalised by subtracting their minimum.

    Only cost differences affect the choice of edits. They take few distinct values, which keeps the caches small.
    """
    costs = _min_plus_matvec(transition, costs_after)
    return tuple(cost - min(costs) for cost in costs)


def _power_of_two_blocks(symbols: str) -> list[tuple[str, int]]:
    """Split each run of equal symbols into blocks of ``2 ** level`` turns, as ``(symbol, level)`` pairs."""
    runs = ((symbol, sum(1 for _ in run)) for symbol, run in groupby(symbols))
    return [
        (symbol, level)
        for symbol, size in runs
        for level in range(size.bit_length())
        if size >> level & 1
    ]


class EditPlanner:
    """Plans minimum-cost edits for the given ``costs``. Use one planner per task so that its caches are reused."""

    def __init__(self, costs: EditCosts) -> None:
        self.costs = costs
        self.closing = ("", "II", "I", "")
        self.at_end = tuple(costs.insert * len(inserts) for inserts in self.closing)
        self._power, self._advance, self._unroll = map(
            cache, (self._power, self._advance, self._unroll)
        )

    def _choices(self, symbol: str, state: int) -> Iterator[tuple[int, str, int]]:
        """Yield ``(cost, edits, next_state)`` for each way to consume a turn. A third insert would revisit a state."""
        penalty = self.costs.truncated * symbol.isupper()
        for inserts in ("", "I", "II"):
            insert_cost = self.costs.insert * len(inserts)
            yield insert_cost + self.costs.delete, inserts + "D", state
            if symbol.lower() == _EXPECTED_ROLE[state][0]:
                yield insert_cost + penalty, inserts + "K", _NEXT_STATE[state]
            elif symbol != UNUSABLE_SYMBOL:
                yield insert_cost + penalty + self.costs.rerole, inserts + "R", _NEXT_STATE[
                    state
                ]
            if symbol.lower() == "s" and state == START:
                yield penalty, "K", AFTER_SYSTEM
            state = _NEXT_STATE[state]

    def _power(self, symbol: str, level: int) -> Matrix:
        """Return the transition matrix for ``2 ** level`` repetitions of ``symbol``."""
        if level:
            half = self._power(symbol, level - 1)
            return _min_plus_matmul(half, half)
        choices_by_state = [list(self._choices(symbol, state)) for state in STATES]
        return tuple(
            tuple(
                min(
                    (cost for cost, _, next_state in choices if next_state == end),
                    default=inf,
                )
                for end in STATES
            )
            for choices in choices_by_state
        )

    def _advance(self, symbol: str, level: int, costs_after: Vector) -> Vector:
        return relative_costs_before(self._power(symbol, level), costs_after)

    def _unroll(
        self, symbol: str, level: int, state: int, costs_after: Vector
    ) -> tuple[int, str, int]:
        """Return a block's best ``(cost, edits, next_state)`` including remaining costs, breaking ties by edit string."""
        if not level:
            return min(
                self._choices(symbol, state),
                key=lambda choice: (choice[0] + costs_after[choice[2]], choice[1]),
            )
        left_cost, left_edits, state = self._unroll(
            symbol, level - 1, state, self._advance(symbol, level - 1, costs_after)
        )
        right_cost, right_edits, state = self._unroll(
            symbol, level - 1, state, costs_after
        )
        return left_cost + right_cost, left_edits + right_edits, state

    def transition(self, symbols: str) -> Matrix:
        """Return the combined transition matrix for a segment of turns."""
        return reduce(
            _min_plus_matmul,
            (self._power(*block) for block in _power_of_two_blocks(symbols)),
            _IDENTITY,
        )

    def plan(
        self,
        symbols: str,
        state: int = START,
        costs_after: Sequence[float] | None = None,
    ) -> tuple[int, str, int]:
        """Return the cost, edit script and final state for a segment of turns that starts in ``state``.

        ``costs_after`` holds the remaining cost per state after the segment. If omitted, the segment ends the conversation.
        """
        blocks = _power_of_two_blocks(symbols)
        remaining_costs = [self.at_end if costs_after is None else tuple(costs_after)]
        for block in blocks[:0:-1]:
            remaining_costs.append(self._advance(*block, remaining_costs[-1]))
        total_cost, edit_script = 0, []
        for block in blocks:
            cost, edits, state = self._unroll(*block, state, remaining_costs.pop())
            total_cost += cost
            edit_script.append(edits)
        if costs_after is None:
            return (
                total_cost + self.at_end[state],
                "".join(edit_script) + self.closing[state],
                state,
            )
        return total_cost, "".join(edit_script), state


def iter_edited_turns(
    symbols: str, edit_script: str, state: int = START
) -> Iterator[tuple[str, int | None, str | None]]:
    """Yield ``(edit, source_index, new_role)`` for each output turn of ``edit_script``."""
    source_index = 0
    for edit in edit_script:
        if edit != "D":
            yield edit, None if edit == "I" else source_index, (
                None if edit == "K" else _EXPECTED_ROLE[state]
            )
            state = (
                AFTER_SYSTEM
                if edit == "K" and symbols[source_index] in "sS"
                else _NEXT_STATE[state]
            )
        source_index += edit != "I"
