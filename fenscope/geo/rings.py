"""Recover rings from outlines stored as a flat vertex list, and classify them as outer rings or holes.

Drawn as a single path, such a list has a spurious edge from each ring to the next. A ring ends where it returns
to its start, and the next one begins there, so the rings form a linked list. The list is traversed by pointer
jumping, so no outline or ring has to fit in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fenscope.geo.outlines import EDGE_ENDPOINT_COLUMNS, OUTLINE_KEYS, build_ring_edges
from fenscope.operators.frames import (
    derive_columns,
    null_safe_join,
    project,
    drop_null_rows,
    summarise,
)
from fenscope.operators.graphs import reachable_nodes, tree_depths
from fenscope.operators.groups import Groups, GroupWindows
from fenscope.runtime import checkpoint
from fenscope.schema import VERTEX_KEY

OUTLINE_RING_KEYS = (*OUTLINE_KEYS, "ring_id")

# Distance in degrees within which a point counts as on an edge: a few times a coordinate's rounding error.
_ON_EDGE_TOLERANCE = 1e-13


def join_edges_by_latitude(points: DataFrame, edges: DataFrame) -> DataFrame:
    """Join each point ``x``, ``y`` to the edges of its outline that span its latitude.

    Adds ``on_edge`` (the point lies on the edge) and ``to_east`` (an eastward ray crosses the edge, counting its
    southern endpoint but not its northern one). The join is bucketed into bands of the outline's mean edge height.
    """
    band_heights = summarise(
        edges, OUTLINE_KEYS, height="greatest(avg(abs(lat_end - lat)), 1e-9)"
    )
    spanned_bands_sql = (
        "explode(sequence(floor(lat / height), floor(lat_end / height)))"
    )
    banded_edges = derive_columns(
        null_safe_join(edges, band_heights, OUTLINE_KEYS), band=spanned_bands_sql
    ).drop("height")
    banded_points = derive_columns(
        null_safe_join(points, band_heights, OUTLINE_KEYS), band="floor(y / height)"
    ).drop("height")
    point_edge_pairs = null_safe_join(
        banded_points, banded_edges, (*OUTLINE_KEYS, "band")
    ).filter("y BETWEEN least(lat, lat_end) AND greatest(lat, lat_end)")
    return derive_columns(
        point_edge_pairs,
        cross="(lon_end - lon) * (y - lat) - (lat_end - lat) * (x - lon)",
        on_edge=f"""x BETWEEN least(lon, lon_end) AND greatest(lon, lon_end)
            AND abs(`cross`) <= {_ON_EDGE_TOLERANCE}D * (abs(lon_end - lon) + abs(lat_end - lat))""",
        to_east="y < greatest(lat, lat_end) AND `cross` * sign(lat_end - lat) > 0",
    ).drop("band", "cross")


def find_smallest_enclosing_ring(
    points: DataFrame, edges: DataFrame, rings: DataFrame
) -> DataFrame:
    """Find each ``inner`` ring's ``parent``: the smallest strictly larger ring that contains its test point.

    ``points`` must have ``inner_area``, ``rings`` must have ``area``, and ``edges`` must have ``ring_id``.
    Containment uses the even-odd rule and includes the boundary. Ties go to the lowest ``ring_id``.
    """
    containment = summarise(
        join_edges_by_latitude(
            points, edges.select(*OUTLINE_RING_KEYS, *EDGE_ENDPOINT_COLUMNS)
        ).filter("ring_id != `inner`"),
        (*OUTLINE_RING_KEYS, "inner", "inner_area"),
        contains="bool_or(on_edge) OR count_if(to_east) % 2 = 1",
    )
    enclosing_rings = null_safe_join(
        containment.filter("contains"),
        rings.select(*OUTLINE_RING_KEYS, "area"),
        OUTLINE_RING_KEYS,
    )
    return summarise(
        enclosing_rings.filter("area > inner_area"),
        (*OUTLINE_KEYS, "inner"),
        parent="min(struct(area, ring_id)).ring_id",
    )


def _with_ring_ids(vertices: DataFrame, group_sizes: Groups) -> DataFrame:
    """Add ``ring_id`` and ``is_closed``. Each run of consecutive duplicate vertices is identified by its last vertex."""
    descending_order = [F.desc("vertex_seq")]

    def link_vertex_runs(windows: GroupWindows, df: DataFrame) -> DataFrame:
        with_next = windows.with_preceding(
            df, descending_order, next=("min", "struct(vertex_seq, lon, lat)")
        )
        runs = with_next.filter("next IS NULL OR next.lon != lon OR next.lat != lat")
        runs = windows.with_preceding(
            runs, descending_order, next=("min", "vertex_seq")
        )
        return windows.within("lon", "lat").with_preceding(
            runs, descending_order, back=("min", "struct(vertex_seq, next)")
        )

    runs = checkpoint(group_sizes.apply(vertices, link_vertex_runs))
    candidate_rings = project(
        drop_null_rows(runs, "back"),
        *OUTLINE_KEYS,
        node="vertex_seq",
        last="back.vertex_seq",
        next="back.next",
    )
    first_nodes = summarise(runs, OUTLINE_KEYS, node="min(vertex_seq)")
    ring_starts = reachable_nodes(
        first_nodes, drop_null_rows(candidate_rings, "next").drop("last"), OUTLINE_KEYS
    )
    ring_ends = project(
        null_safe_join(
            candidate_rings, ring_starts, (*OUTLINE_KEYS, "node"), "left_semi"
        ),
        *OUTLINE_KEYS,
        vertex_seq="last",
        closes="1L",
    )

    def number_rings(windows: GroupWindows, df: DataFrame) -> DataFrame:
        running_counts = windows.with_preceding(
            df, ["vertex_seq"], ring_id=("sum", "closes")
        )
        return windows.with_totals(
            derive_columns(running_counts, ring_id="coalesce(ring_id, 0)"),
            n_closed="count(closes)",
        )

    numbered = group_sizes.apply(
        vertices.join(ring_ends, [*OUTLINE_KEYS, "vertex_seq"], "left"), number_rings
    )
    return derive_columns(numbered, is_closed="ring_id < n_closed").drop(
        "closes", "n_closed"
    )


def _find_parent_rings(rings: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the ``parent`` of each ring (``node``) that has one. Duplicate rings are represented by their first copy."""
    dedup_keys = (*OUTLINE_KEYS, "shape", "area", "x", "y")
    distinct_rings = summarise(rings, dedup_keys, ring_id="min(ring_id)")
    probes = project(distinct_rings, *dedup_keys, inner="ring_id", inner_area="area")
    parents = find_smallest_enclosing_ring(
        probes,
        null_safe_join(edges, distinct_rings, OUTLINE_RING_KEYS, "left_semi"),
        distinct_rings,
    )
    return project(
        null_safe_join(
            rings, probes.join(parents, [*OUTLINE_KEYS, "inner"]), dedup_keys
        ),
        *OUTLINE_KEYS,
        "parent",
        node="ring_id",
    )


def recover_rings(vertices: DataFrame) -> DataFrame:
    """Add ``ring_id``, ``is_closed``, ``parent_ring`` and ``is_hole`` to each outline's ordered vertices.

    A ring ends at its first exact return to its start vertex, including any consecutive duplicates. A ring that never
    closes takes all remaining vertices. Its parent is the smallest strictly larger ring containing its first vertex,
    and it is a hole if it has a parent that is not a hole.
    """
    vertices = checkpoint(vertices.select(*OUTLINE_KEYS, "vertex_seq", "lon", "lat"))
    group_sizes = Groups.measure(vertices, OUTLINE_KEYS)
    numbered = checkpoint(_with_ring_ids(vertices, group_sizes))
    edges = checkpoint(
        build_ring_edges(derive_columns(numbered, feature_id="0L"), group_sizes)
    )

    # Decimal sums are exact, so duplicate rings get the same area regardless of start vertex or winding order.
    x, y, x_end, y_end = (
        f"try_cast({name} AS DECIMAL(18, 14))" for name in EDGE_ENDPOINT_COLUMNS
    )
    float_cross_product_sql = "(lon - start.lon) * (lat_end - start.lat) - (lon_end - start.lon) * (lat - start.lat)"
    rings = summarise(
        derive_columns(edges, exact=f"{x} * {y_end} - {x_end} * {y}"),
        OUTLINE_RING_KEYS,
        area=f"abs(coalesce(IF(count(exact) = count(*), double(try_sum(exact)), NULL), sum({float_cross_product_sql}))) / 2",
        x="min(start.lon)",
        y="min(start.lat)",
        shape=f"sum(CAST(xxhash64({', '.join(EDGE_ENDPOINT_COLUMNS)}) AS DECIMAL(20)))",
    )
    parent_links = checkpoint(_find_parent_rings(checkpoint(rings), edges))
    hierarchy = parent_links.join(
        tree_depths(parent_links, OUTLINE_KEYS), [*OUTLINE_KEYS, "node"]
    )
    hierarchy = project(
        hierarchy, *OUTLINE_KEYS, "depth", ring_id="node", parent_ring="parent"
    )
    return project(
        null_safe_join(numbered, hierarchy, OUTLINE_RING_KEYS, "left"),
        *vertices.columns,
        "ring_id",
        "is_closed",
        "parent_ring",
        is_hole="coalesce(depth, 0) % 2 = 1",
    )


def rings_to_features(recovered: DataFrame) -> DataFrame:
    """Convert recovered rings to an outline table. Each outer ring and its holes form a feature, numbered from 1."""
    rings = project(
        recovered,
        *OUTLINE_RING_KEYS,
        "is_hole",
        shore="IF(is_hole, parent_ring, ring_id)",
    ).distinct()

    def number_rings(windows: GroupWindows, df: DataFrame) -> DataFrame:
        sort_keys = ["shore", "is_hole", "ring_id"]
        running_counts = windows.with_preceding(
            df, sort_keys, shores=("sum", "bigint(NOT is_hole)")
        )
        return windows.within("shore").with_position(
            running_counts, sort_keys[1:], "place"
        )

    numbered = (
        Groups.measure(rings, OUTLINE_KEYS).apply(rings, number_rings).drop("is_hole")
    )
    renumbered = derive_columns(
        null_safe_join(recovered, numbered, OUTLINE_RING_KEYS),
        feature_id="coalesce(shores, 0) + int(NOT is_hole)",
        ring_id="place - 1",
    )
    return renumbered.select(*VERTEX_KEY, "lon", "lat")


def open_rings(recovered: DataFrame) -> DataFrame:
    """Return the unclosed recovered rings, with the ``gap`` in degrees between their first and last vertices."""
    lon_delta, lat_delta = (
        f"max_by({axis}, vertex_seq) - min_by({axis}, vertex_seq)"
        for axis in ("lon", "lat")
    )
    return summarise(
        recovered.filter("NOT is_closed"),
        OUTLINE_RING_KEYS,
        first_vertex="min(vertex_seq)",
        n_vertices="count(*)",
        gap=f"hypot({lon_delta}, {lat_delta})",
    )
