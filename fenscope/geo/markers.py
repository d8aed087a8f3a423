"""Resolve map marker overlaps by moving each marker to the nearest free grid position.

Markers at the same grid position form a *marker group* (``piles`` in column names), represented by a count.
A group with no preceding neighbour keeps one marker in place, which resolves most of a map with joins alone.
The remaining markers search outwards, with one task handling all the groups in a map tile (a *tile group*).

Two tile groups conflict if their search areas could overlap. A chequerboard pattern over the tiles colours
this conflict graph, so tiles of one colour are processed in parallel and later colours see their placements.
Markers that find no free position are retried in further *sweeps*, each over an annulus of bounded area.
A task therefore holds only a bounded part of a panel, and never the individual markers of a group.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import filterfalse, islice
from math import hypot, isqrt

import numpy as np
from pyspark.sql import DataFrame

from fenscope.operators.frames import (
    array_udf,
    derive_columns,
    null_safe_join,
    project,
    drop_null_rows,
    summarise,
    union_all,
)
from fenscope.operators.groups import Groups, GroupWindows
from fenscope.runtime import checkpoint, scratch_table

STEP_DEGREES = 0.001

_HOME_COLUMNS = ("home_x", "home_y")
_TILE_KEYS = ("tile_x", "tile_y")

# Maximum increase in the squared search radius per sweep, equivalent to about a million positions.
_SWEEP_GROWTH = 1 << 18

# An (east, north) offset is packed into one integer as east * _PACKED_EAST_STEP + north.
_PACKED_EAST_STEP = 1 << 32
_OVERLAP_OFFSETS = tuple(
    east * _PACKED_EAST_STEP + north for east in (-1, 0, 1) for north in (-1, 0, 1)
)


def _unpack_offset(move: int) -> tuple[int, int]:
    east = (move + _PACKED_EAST_STEP // 2) // _PACKED_EAST_STEP
    return east, move - east * _PACKED_EAST_STEP


def _offset_length(move: int) -> float:
    return hypot(*_unpack_offset(move))


def _iter_sweep_ranges(tile_steps: int) -> Iterator[tuple[int, int]]:
    """Yield successive squared-distance ranges indefinitely. The first is the widest that needs only four colours."""
    low, high = 0, (tile_steps // 2 - 1) ** 2
    while True:
        yield low, high
        low = high
        high = high + min(15 * high, _SWEEP_GROWTH)


def _offsets_in_range(low: int, high: int) -> list[int]:
    """Return all packed offsets with squared length in ``[low, high)``, shortest first."""
    offsets = set()
    for east in range(isqrt(high - 1) + 1):
        min_north = isqrt(low - east**2 - 1) + 1 if low > east**2 else 0
        for north in range(min_north, isqrt(high - 1 - east**2) + 1):
            offsets.update(
                (east**2 + north**2, north, x * _PACKED_EAST_STEP + y)
                for x in (east, -east)
                for y in (north, -north)
            )
    return [offset for *_, offset in sorted(offsets)]


def _assign_free_positions(
    moves: list[int],
    x: np.ndarray,
    y: np.ndarray,
    wanted: np.ndarray,
    taken_x: np.ndarray,
    taken_y: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Greedily assign free positions to each marker group. Return arrays of group index, marker number and east/north offset."""
    origins, occupied = (
        (east - x[0]) * _PACKED_EAST_STEP + north - y[0]
        for east, north in ((x, y), (taken_x, taken_y))
    )
    origins = origins.tolist()
    blocked = set(np.add.outer(occupied, _OVERLAP_OFFSETS).ravel().tolist())
    assignments = []
    previous_origin, filled_radius = origins[0], 0.0
    for group_index, (origin, count) in enumerate(zip(origins, wanted.tolist())):
        # Skip offsets inside the disc that the previous group's search showed to be full.
        start = bisect_left(
            moves,
            filled_radius - _offset_length(origin - previous_origin) - 1,
            key=_offset_length,
        )
        free_positions = filterfalse(
            blocked.__contains__, (origin + moves[i] for i in range(start, len(moves)))
        )
        previous_origin = origin
        filled_radius = _offset_length(moves[-1])
        for number, position in enumerate(islice(free_positions, count), start=1):
            blocked.update(position + offset for offset in _OVERLAP_OFFSETS)
            assignments.append(
                (group_index, number, *_unpack_offset(position - origin))
            )
            if number == count:
                filled_radius = _offset_length(position - origin)
    return tuple(np.array(assignments, np.int64).reshape(-1, 4).T.copy())


def _group_and_colour_tiles(
    pending: DataFrame, keys: Sequence[str], tile_steps: int, search_radius: int
) -> DataFrame:
    """Collect each tile's marker groups into ``piles`` and assign the tile a 1-based ``colour``.

    Tiles of the same colour are more than twice ``search_radius`` apart.
    """
    period = -(-2 * search_radius // tile_steps) + 1
    tile_exprs = {
        tile_col: f"({home_col} - pmod({home_col}, {tile_steps})) DIV {tile_steps}"
        for tile_col, home_col in zip(_TILE_KEYS, _HOME_COLUMNS)
    }
    groups_expr = "sort_array(collect_list(struct(n - n_placed AS wanted, home_x, home_y, n_placed)))"
    tile_groups = summarise(
        derive_columns(pending, **tile_exprs), (*keys, *_TILE_KEYS), piles=groups_expr
    )
    tile_groups = derive_columns(
        tile_groups, shade=f"pmod(tile_x, {period}) * {period} + pmod(tile_y, {period})"
    )
    raw_colours = tile_groups.select(*keys, "shade").distinct()
    colours = derive_columns(
        raw_colours,
        colour=f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY shade)",
    )
    return checkpoint(null_safe_join(tile_groups, colours, (*keys, "shade")))


def _place_tile_groups(
    tile_groups: DataFrame,
    placed: DataFrame,
    keys: Sequence[str],
    tile_steps: int,
    sweep: tuple[int, int],
    moves: list[int],
) -> DataFrame:
    """Run one sweep for non-conflicting tile groups and return their new positions, avoiding markers already ``placed``."""
    inner_radius = isqrt(sweep[0]) - tile_steps - 2
    outer_radius = isqrt(sweep[1]) + tile_steps + 2
    tile_radius = -(-(isqrt(sweep[1]) + 1) // tile_steps)
    neighbour_tiles = tile_groups.select(*keys, *_TILE_KEYS)
    occupied = placed.select(*keys, "at_x", "at_y")
    for axis in "xy":
        neighbour_tiles = derive_columns(
            neighbour_tiles,
            **{
                f"near_{axis}": f"explode(sequence(tile_{axis} - {tile_radius}, tile_{axis} + {tile_radius}))"
            },
        )
        occupied = derive_columns(
            occupied,
            **{
                f"near_{axis}": f"(at_{axis} - pmod(at_{axis}, {tile_steps})) DIV {tile_steps}"
            },
        )
    dx, dy = (
        f"at_{axis} - tile_{axis} * {tile_steps} - {tile_steps // 2}" for axis in "xy"
    )
    nearby = null_safe_join(occupied, neighbour_tiles, (*keys, "near_x", "near_y"))
    in_search_area = nearby.filter(
        f"hypot({dx}, {dy}) BETWEEN {inner_radius} AND {outer_radius}"
    )
    obstacles = summarise(
        in_search_area, (*keys, *_TILE_KEYS), taken="collect_list(struct(at_x, at_y))"
    )
    search_inputs = derive_columns(
        null_safe_join(tile_groups, obstacles, (*keys, *_TILE_KEYS), "left"),
        taken="coalesce(taken, array())",
    )

    fields = ("pile", "number", "east", "north")
    search_udf = array_udf(
        partial(_assign_free_positions, moves),
        ", ".join(f"{name} array<long>" for name in fields),
    )
    search_results = derive_columns(
        search_inputs,
        found=search_udf(
            "piles.home_x", "piles.home_y", "piles.wanted", "taken.at_x", "taken.at_y"
        ),
    )
    zip_expr = "arrays_zip(transform(found.pile, i -> piles[int(i)]), found.number, found.east, found.north)"
    return project(
        search_results.selectExpr(
            *keys, f"inline({zip_expr}) AS ({', '.join(fields)})"
        ),
        *keys,
        "pile.home_x",
        "pile.home_y",
        number="pile.n_placed + number",
        at_x="pile.home_x + east",
        at_y="pile.home_y + north",
    )


def _group_coincident_markers(
    markers: DataFrame, keys: Sequence[str], tile_steps: int
) -> DataFrame:
    """Count the markers ``n`` at each position, setting ``n_placed`` to 1 if no preceding group is adjacent, else 0.

    Markers are shuffled once, to the tiles containing their own position and the later positions they overlap.
    """
    forward_offsets = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))

    def tile_hash_sql(x: str, y: str) -> str:
        return f"xxhash64({x} - pmod({x}, {tile_steps}), {y} - pmod({y}, {tile_steps}))"

    def count_markers(windows: GroupWindows, df: DataFrame) -> DataFrame:
        stack_args = ", ".join(
            f"home_x + {east}, home_y + {north}, {not (east or north)}"
            for east, north in forward_offsets
        )
        overlapped_positions = windows.gather(df, n_rows).selectExpr(
            *windows.keys,
            f"stack({len(forward_offsets)}, {stack_args}) AS (home_x, home_y, own)",
        )
        in_tile = overlapped_positions.filter(f"tile = {tile_hash_sql(*_HOME_COLUMNS)}")
        return summarise(
            in_tile,
            (*windows.keys, *_HOME_COLUMNS),
            n="count_if(own)",
            n_placed="bigint(bool_and(own))",
        )

    n_rows = len(forward_offsets) * markers.count()
    tile_hashes = ", ".join(
        tile_hash_sql(f"home_x + {east}", f"home_y + {north}")
        for east, north in forward_offsets
    )
    tiled = project(
        markers,
        *keys,
        *_HOME_COLUMNS,
        tile=f"explode(array_distinct(array({tile_hashes})))",
    )
    return checkpoint(
        Groups.measure(tiled, (*keys, "tile"))
        .apply(tiled, count_markers)
        .filter("n > 0")
        .drop("tile")
    )


def _place_marker_groups(
    marker_groups: DataFrame, keys: Sequence[str], tile_steps: int
) -> DataFrame:
    """Return the position ``at_x``, ``at_y`` for each marker ``number`` from ``n_placed + 1`` to ``n`` in each group."""
    group_keys = (*keys, *_HOME_COLUMNS)
    placed_dfs = [
        project(
            marker_groups.filter("n_placed = 1"),
            *group_keys,
            number="1L",
            at_x="home_x",
            at_y="home_y",
        )
    ]

    for sweep in _iter_sweep_ranges(tile_steps):
        pending = marker_groups.filter("n_placed < n")
        if pending.isEmpty():
            return union_all([placed_dfs[0].limit(0), *placed_dfs[1:]])
        tile_groups = _group_and_colour_tiles(
            pending, keys, tile_steps, isqrt(sweep[1]) + 1
        )
        offsets = _offsets_in_range(*sweep)
        sweep_dfs = []
        for colour in range(tile_groups.selectExpr("max(colour)").first()[0]):
            colour_batch = tile_groups.filter(f"colour = {colour + 1}")
            occupied = union_all(placed_dfs + sweep_dfs)
            sweep_dfs.append(
                scratch_table(
                    _place_tile_groups(
                        colour_batch, occupied, keys, tile_steps, sweep, offsets
                    )
                )
            )
        placed_dfs += sweep_dfs
        progress = null_safe_join(
            pending,
            summarise(union_all(sweep_dfs), group_keys, last="max(number)"),
            group_keys,
            "left",
        )
        marker_groups = scratch_table(
            derive_columns(progress, n_placed="coalesce(last, n_placed)").drop("last")
        )


def place_markers(
    markers: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    step: float = STEP_DEGREES,
    tile_steps: int = 128,
) -> DataFrame:
    """Add ``placed_x`` and ``placed_y`` to markers whose ``x`` and ``y`` are multiples of ``step``.

    Within each panel, identified by ``keys``, markers end up at least two steps apart on at least one axis.
    Markers with no overlap stay in place; displaced markers move to the nearest free position. Coincident
    markers are placed in ``order_by`` order, which must break all ties. The result then depends only on
    the panel's own markers and ``tile_steps``. Markers with a null coordinate get a null position.
    """
    if not 4 <= tile_steps <= 1024:
        raise ValueError("tile_steps must be from 4 to 1024")
    group_keys = (*keys, *_HOME_COLUMNS)
    steps_per_degree = f"{1 / step}D"
    grid_exprs = {
        f"home_{axis}": f"IF(abs({axis} * {steps_per_degree}) < 1e18, bigint(rint({axis} * {steps_per_degree})), NULL)"
        for axis in "xy"
    }
    gridded = checkpoint(derive_columns(markers, **grid_exprs))
    placements = _place_marker_groups(
        _group_coincident_markers(
            drop_null_rows(gridded, *_HOME_COLUMNS), keys, tile_steps
        ),
        keys,
        tile_steps,
    )
    numbered = Groups.measure(gridded, group_keys).apply(
        gridded, lambda windows, df: windows.with_position(df, order_by, "number")
    )
    position_exprs = {
        f"placed_{axis}": f"IF(at_{axis} != home_{axis}, at_{axis} / {steps_per_degree}, IF(x + y IS NULL, NULL, {axis}))"
        for axis in "xy"
    }
    return project(
        null_safe_join(numbered, placements, (*group_keys, "number"), "left"),
        *markers.columns,
        **position_exprs,
    )
