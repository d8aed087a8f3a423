"""Connected components of a graph of any size and shape."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fenscope.llm.tables import ColumnBatch, join_null_safe, map_batches, save
from fenscope.operators.frames import project, summarise


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    """Run vectorised union-find: attach roots to smaller roots and compress paths until no edges remain."""
    if edge_batches := [np.column_stack([batch["a"], batch["b"]]) for batch in batches]:
        nodes, edges = np.unique(np.concatenate(edge_batches), return_inverse=True)
        roots = np.arange(len(nodes))
        while len(edges := edges[edges[:, 0] != edges[:, 1]]):
            np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
            while (roots != (compressed := roots[roots])).any():
                roots = compressed
            edges = roots[edges]
        yield {"node": nodes, "component": nodes[roots]}


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component from ``labels``, leaving unmatched nodes unchanged."""
    joined = join_null_safe(
        df, {"old": df[column]}, project(labels, old="node", new="component")
    )
    return joined.withColumn(column, F.coalesce("new", column)).drop("new")


def connected_components(
    edges: DataFrame, max_task_edges: int = 500_000, seed: int = 0
) -> DataFrame:
    """Label each ``node`` in ``edges`` (``a``, ``b``) with a ``component``, the id of a representative node.

    While there are more than ``max_task_edges`` edges, the graph is contracted: every node is mapped to
    whichever of itself and its neighbours comes first in a random order. Each round removes a fraction of the
    nodes, even on a long chain, and uses only aggregations and lookup joins, so high-degree nodes are not a
    bottleneck. Once the edge count is within the limit, the remaining graph is solved in one task.
    """
    edges = save(
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    if edges.count() <= max_task_edges:
        return save(map_batches(edges.coalesce(1), _solve, "node long, component long"))
    neighbours = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, other)")
    labels = save(
        summarise(
            neighbours, ["node"], component=f"min_by(other, xxhash64({seed}, other))"
        )
    )
    contracted = relabel(relabel(edges, "a", labels), "b", labels)
    return save(
        relabel(
            labels,
            "component",
            connected_components(contracted, max_task_edges, seed + 1),
        )
    )
