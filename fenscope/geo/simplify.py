"""Douglas-Peucker simplification of outline rings of any length.

The algorithm recursively splits a chain at its farthest vertex. Chains too long for one task are
split with Spark aggregations; once short enough, each is simplified in numpy within a single task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from fenscope.functions.plane import segment_distance
from fenscope.operators.frames import (
    array_udf,
    derive_columns,
    null_safe_join,
    repartition_by_hash,
    summarise,
    union_all,
)
from fenscope.operators.groups import Groups
from fenscope.runtime import checkpoint, get_max_group_rows
from fenscope.schema import RING_KEY

_CHAIN_KEYS = (*RING_KEY, "chain")
_VERTEX_STRUCT_SQL = "struct(vertex_seq, lon, lat)"

# Each split removes only a few vertices from a spiral. To keep the number of passes low, the maximum
# chain length per task doubles with each pass up to this factor, by default 75 MB of vertices.
_LIMIT_GROWTH = 64


def simplify_outlines(
    outlines: DataFrame, tolerance_degrees: float = 0.0002
) -> DataFrame:
    """Return the vertices needed to keep every ring within the tolerance of its original shape."""
    row_limit = max(get_max_group_rows(outlines.sparkSession), 2)
    max_row_limit = _LIMIT_GROWTH * row_limit
    chains = outlines.selectExpr(*RING_KEY, "vertex_seq", "lon", "lat", "0L AS chain")
    short_chains = []
    while Groups.measure(chains, _CHAIN_KEYS).largest > row_limit:
        endpoints = summarise(
            chains,
            _CHAIN_KEYS,
            n="count(*)",
            first=f"min({_VERTEX_STRUCT_SQL})",
            last=f"max({_VERTEX_STRUCT_SQL})",
        )
        long_chains = checkpoint(endpoints.filter(f"n > {row_limit}"))
        short_chains.append(
            null_safe_join(chains, long_chains, _CHAIN_KEYS, "left_anti")
        )
        subchains = _split_chains(
            null_safe_join(chains, long_chains, _CHAIN_KEYS), tolerance_degrees
        )
        chains = checkpoint(subchains.select(*chains.columns))
        row_limit = min(2 * row_limit, max_row_limit)

    chain_points = summarise(
        repartition_by_hash(union_all([*short_chains, chains]), *_CHAIN_KEYS),
        _CHAIN_KEYS,
        points=f"sort_array(collect_list({_VERTEX_STRUCT_SQL}))",
    )
    simplify_udf = array_udf(
        lambda x, y: (douglas_peucker_indices(x, y, tolerance_degrees),),
        "places array<long>",
    )
    simplified = derive_columns(
        chain_points, kept=simplify_udf("points.lon", "points.lat")
    ).selectExpr(*RING_KEY, "inline(transform(kept.places, place -> points[place]))")
    # Deduplicate the pivots: a vertex where Spark split a chain belongs to both subchains.
    return simplified.distinct() if short_chains else simplified


def _split_chains(chains: DataFrame, tolerance: float) -> DataFrame:
    """Split each chain at its farthest vertex, or keep only its endpoints if that vertex is within the tolerance."""
    offsets = derive_columns(
        chains,
        px="lon - first.lon",
        py="lat - first.lat",
        dx="last.lon - first.lon",
        dy="last.lat - first.lat",
    )
    distance = segment_distance("px", "py", "dx", "dy")
    pivots = summarise(
        derive_columns(offsets, distance=distance).filter(f"distance > {tolerance}D"),
        _CHAIN_KEYS,
        pivot="min(struct(-distance, vertex_seq)).vertex_seq",
    )
    subchain_ids_sql = """CASE WHEN vertex_seq = pivot THEN array(first.vertex_seq, pivot)
                     WHEN vertex_seq > pivot THEN array(pivot)
                     WHEN vertex_seq < pivot OR vertex_seq IN (first.vertex_seq, last.vertex_seq)
                     THEN array(first.vertex_seq) END"""
    return derive_columns(
        null_safe_join(chains, pivots, _CHAIN_KEYS, "left"),
        chain=f"explode({subchain_ids_sql})",
    )


def douglas_peucker_indices(
    x: np.ndarray, y: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return the indices of the vertices retained when simplifying one chain."""
    keep_mask = np.zeros(len(x), bool)
    keep_mask[[0, -1]] = True
    spans = [(0, len(x) - 1)]
    while spans:
        first, last = spans.pop()
        if last - first < 2:
            continue
        px = x[first + 1 : last] - x[first]
        py = y[first + 1 : last] - y[first]
        dx, dy = x[last] - x[first], y[last] - y[first]
        length_sq = dx * dx + dy * dy
        fraction = np.clip((px * dx + py * dy) / length_sq, 0, 1) if length_sq else 0.0
        distance = np.sqrt((px - fraction * dx) ** 2 + (py - fraction * dy) ** 2)
        if distance.max() > tolerance:
            pivot = first + 1 + distance.argmax()
            keep_mask[pivot] = True
            spans += [(first, pivot), (pivot, last)]
    return np.flatnonzero(keep_mask)
