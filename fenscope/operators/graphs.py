"""Component, path, tree and cycle algorithms for graphs stored as edge lists with integer node ids.

A path can be as long as the edge list, so paths are never traversed one edge at a time: each iteration
either doubles the distance that an edge spans (pointer jumping) or contracts a fraction of the nodes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from fenscope.geo.clusters import components
from fenscope.operators.frames import (
    array_udf,
    derive_columns,
    null_safe_join,
    project,
    drop_null_rows,
    summarise,
)
from fenscope.operators.groups import Groups, SlicedGroupWindows, GroupWindows
from fenscope.runtime import get_max_group_rows, scratch_table


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` with ``root``, the smallest node id in its connected component.

    ``links`` holds undirected edges between ``a`` and ``b``. Nodes with only self-loops are omitted.
    """
    leaders = _contract_components(links, seed=0)
    return null_safe_join(
        leaders, summarise(leaders, ["leader"], root="min(node)"), ["leader"]
    ).drop("leader")


def _contract_components(links: DataFrame, seed: int) -> DataFrame:
    """Assign the same ``leader`` to all nodes in a component, using randomised graph contraction.

    While there are too many edges for one task, each node merges into the node with the smallest hash among
    itself and its neighbours. This needs only aggregations, so high-degree nodes are not a bottleneck.
    """
    links = scratch_table(
        project(links.filter("a != b"), a="least(a, b)", b="greatest(a, b)").distinct()
    )
    if links.count() <= get_max_group_rows(links.sparkSession):
        collected = summarise(links, [], links="collect_list(struct(a, b))").filter(
            "size(links) > 0"
        )
        components_col = array_udf(components, "nodes array<long>, roots array<long>")(
            "links.a", "links.b"
        )
        return scratch_table(
            project(collected, found=components_col).selectExpr(
                "inline(arrays_zip(found.nodes, found.roots)) AS (node, leader)"
            )
        )

    def relabel(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
        joined = null_safe_join(
            df, project(leaders, **{column: "node", "new": "leader"}), [column], "left"
        )
        return derive_columns(joined, **{column: f"coalesce(new, {column})"}).drop(
            "new"
        )

    neighbours = links.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, other)")
    leaders = scratch_table(
        summarise(
            neighbours, ["node"], leader=f"min_by(other, xxhash64({seed}, other))"
        )
    )
    contracted = relabel(relabel(links, "a", leaders), "b", leaders)
    return scratch_table(
        relabel(leaders, "leader", _contract_components(contracted, seed + 1))
    )


def reachable_nodes(
    start_nodes: DataFrame, links: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return every ``node`` reachable from each group's start. ``links`` maps nodes to ``next`` and must be acyclic."""
    node_key, visited = (*keys, "node"), start_nodes
    while True:
        # Invariant: each path has been visited for as many nodes as one edge currently spans.
        frontier = scratch_table(
            project(
                null_safe_join(links, visited, node_key, "left_semi"),
                *keys,
                node="next",
            )
        )
        if frontier.isEmpty():
            return visited
        visited = visited.unionByName(frontier)
        two_hop_links = null_safe_join(
            links, project(links, *keys, next="node", further="next"), (*keys, "next")
        )
        links = scratch_table(project(two_hop_links, *node_key, next="further"))


def tree_depths(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``depth``, the number of ancestors, for each ``node`` that has a ``parent``."""
    depths = project(links, *keys, "node", above="parent", depth="1L")
    while not drop_null_rows(depths, "above").isEmpty():
        ancestors = project(depths, *keys, above="node", further="above", more="depth")
        joined = null_safe_join(depths, ancestors, (*keys, "above"), "left")
        depths = scratch_table(
            project(
                joined,
                *keys,
                "node",
                above="further",
                depth="depth + coalesce(more, 0)",
            )
        )
    return depths.drop("above")


def rank_cycles(links: DataFrame, grouping: Groups) -> DataFrame:
    """Rank nodes within their cycles. Each ``node`` must be the ``previous`` of exactly one node in its group.

    Replaces ``previous`` with ``cycle``, the smallest node id in the cycle, and ``place``, the distance from it.
    """

    def rank_group(windows: GroupWindows, df: DataFrame) -> DataFrame:
        return (
            _rank_by_joins
            if isinstance(windows, SlicedGroupWindows)
            else _rank_in_tasks
        )(df, windows.keys)

    return grouping.apply(links, rank_group)


def _rank_by_joins(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    ranks = project(links, *keys, "node", "previous", cycle="node", place="0L")
    span = 1
    while True:
        predecessors = project(
            ranks, *keys, previous="node", behind="struct(previous, cycle, place)"
        )
        ranks = project(
            ranks.drop("improved").join(predecessors, [*keys, "previous"]),
            *keys,
            "node",
            previous="behind.previous",
            improved="behind.cycle < cycle",
            cycle="least(behind.cycle, cycle)",
            place=f"IF(improved, behind.place + {span}L, place)",
        )
        ranks, span = scratch_table(ranks), 2 * span
        if ranks.filter("improved").isEmpty():
            return links.drop("previous").join(
                ranks.drop("previous", "improved"), [*keys, "node"]
            )


def _rank_in_tasks(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    value_cols = ", ".join(name for name in links.columns if name not in keys)
    collected = summarise(links, keys, links=f"collect_list(struct({value_cols}))")
    ranks_col = array_udf(_rank_cycle_nodes, "cycle array<long>, place array<long>")(
        "links.node", "links.previous"
    )
    ranked = derive_columns(collected, found=ranks_col).selectExpr(
        *keys,
        "inline(arrays_zip(links, found.cycle, found.place)) AS (link, cycle, place)",
    )
    return ranked.select(*keys, "link.*", "cycle", "place").drop("previous")


def _rank_cycle_nodes(
    nodes: np.ndarray, previous: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sort_idx = np.argsort(nodes)
    prev_idx = sort_idx[np.searchsorted(nodes, previous, sorter=sort_idx)]
    cycle_ids = nodes
    positions = np.zeros_like(nodes)
    span = 1
    while (improved := cycle_ids[prev_idx] < cycle_ids).any():
        positions = np.where(improved, positions[prev_idx] + span, positions)
        cycle_ids = np.minimum(cycle_ids[prev_idx], cycle_ids)
        prev_idx = prev_idx[prev_idx]
        span = 2 * span
    return cycle_ids, positions
