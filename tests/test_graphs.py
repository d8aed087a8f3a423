"""Test components, paths, trees and cycles on worst-case graphs for edge-by-edge traversal."""

from __future__ import annotations

import random
from itertools import pairwise

from fenscope.operators import graphs
from fenscope.operators.groups import Groups
from tests.builders import collect_sorted_rows


def test_connected_components_of_long_chain_star_and_cycle(spark, either_route):
    nodes = random.Random(0).sample(range(-500, 500), 103)
    chain = nodes[:50]
    star = nodes[50:100]
    cycle = nodes[100:]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *pairwise(cycle + cycle),
        (900, 900),
    ]
    result_df = graphs.connected_components(
        spark.createDataFrame(edges, "a long, b long")
    )
    assert collect_sorted_rows(result_df, "node", "root") == sorted(
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
    )


def test_cycles_are_ranked_from_minimum_node(spark, either_route):
    rng, edges, expected = random.Random(0), [], []
    for group, sizes in (("large", [1, 2, 4, 13]), ("small", [3, 1])):
        nodes = iter(rng.sample(range(40), sum(sizes)))
        for size in sizes:
            cycle = sorted(next(nodes) for _ in range(size))
            cycle[1:] = rng.sample(cycle[1:], size - 1)
            edges += [
                (group, node, cycle[rank - 1], -node) for rank, node in enumerate(cycle)
            ]
            expected += [
                (group, node, -node, cycle[0], rank) for rank, node in enumerate(cycle)
            ]
    edges_df = spark.createDataFrame(
        edges, "name string, node long, previous long, carried long"
    )
    assert collect_sorted_rows(
        graphs.rank_cycles(edges_df, Groups.measure(edges_df, ["name"]))
    ) == sorted(expected)


def test_reachable_nodes_exclude_incoming_branches(spark):
    edges = [("a", n, n + 3) for n in range(20)] + [("a", 100, 6), ("b", 1, 2)]
    start_nodes_df = spark.createDataFrame(
        [("a", 0), ("b", 0)], "name string, node long"
    )
    result_df = graphs.reachable_nodes(
        start_nodes_df,
        spark.createDataFrame(edges, "name string, node long, next long"),
        ["name"],
    )
    assert collect_sorted_rows(result_df) == [
        *(("a", n) for n in range(0, 22, 3)),
        ("b", 0),
    ]
