"""Rebuild invalid outlines as valid polygons with the same interior under the even-odd rule.

1. Node the rings into segments that meet only at their endpoints (``intersections.build_noded_boundary``).
2. Split every segment into two *half-edges*, one per direction. Taking the sharpest right turn at each
   vertex links them into *cycles*, each of which has one face of the planar graph on its right.
3. Cast one ray per cycle to test whether that face is interior, and drop the other cycles.
4. Split cycles that visit a vertex twice, such as where a hole touches the outer ring, into simple rings.
5. Treat clockwise rings as outer rings, and assign every other ring as a hole of the smallest one enclosing it.

Each step is a join, a per-vertex window or a cycle ranking, so outlines of any size are supported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fenscope.geo.intersections import build_noded_boundary
from fenscope.geo.outlines import (
    BOUNDS_EXPRS,
    EDGE_ENDPOINT_COLUMNS,
    OUTLINE_KEYS,
    build_ring_edges,
)
from fenscope.geo.rings import (
    OUTLINE_RING_KEYS,
    join_edges_by_latitude,
    find_smallest_enclosing_ring,
)
from fenscope.operators.frames import derive_columns, null_safe_join, project, summarise
from fenscope.operators.graphs import rank_cycles
from fenscope.operators.groups import Groups, GroupWindows
from fenscope.runtime import checkpoint, scratch_table
from fenscope.schema import RING_KEY, VERTEX_KEY

# Minimum ring area in square degrees (about a square decimetre). Smaller rings are dropped.
MIN_AREA = 1e-12

RING_METRIC_COLUMNS = ("area", "perimeter", *BOUNDS_EXPRS)

_CYCLE_KEYS = (*OUTLINE_KEYS, "cycle")

# Midpoint of the cycle's half-edge with the largest latitude span. It lies on no other segment.
_PROBE_POINT_SQL = """max(struct(
    abs(lat_end - lat), (lon + lon_end) / 2 AS x, (lat + lat_end) / 2 AS y, node, lat_end > lat AS north))"""


def _trace_cycles(
    half_edges: DataFrame, group_sizes: Groups, turn: str, within: tuple[str, ...] = ()
) -> DataFrame:
    """Link half-edges into ranked cycles by the sharpest ``turn`` (``right`` or ``left``), partitioned by ``within``."""
    sign = {"right": "", "left": "-"}[turn]
    endpoints_sql = f"""stack(2, lon, lat, {sign}atan2(lat_end - lat, lon_end - lon), false,
        lon_end, lat_end, {sign}atan2(lat - lat_end, lon - lon_end), true) AS (x, y, angle, arrives)"""
    incoming_sql = "IF(arrives, struct(angle, node), NULL)"

    def with_previous_incoming(windows: GroupWindows, df: DataFrame) -> DataFrame:
        ordered = windows.with_preceding(
            df, ["angle", "segment", "arrives"], before=("max", incoming_sql)
        )
        return windows.with_totals(ordered, last=f"max({incoming_sql})")

    incident_edges = half_edges.selectExpr("*", "node DIV 2 AS segment", endpoints_sql)
    outgoing = (
        group_sizes.within(*within, "x", "y")
        .apply(incident_edges, with_previous_incoming)
        .filter("NOT arrives")
    )
    links = project(
        outgoing,
        *OUTLINE_KEYS,
        "node",
        *EDGE_ENDPOINT_COLUMNS,
        previous="coalesce(before, last).node",
    )
    return scratch_table(rank_cycles(links, group_sizes))


def _filter_interior_cycles(cycles: DataFrame) -> DataFrame:
    """Keep the cycles that have the polygon interior on their right."""
    probes = summarise(cycles, _CYCLE_KEYS, probe=_PROBE_POINT_SQL)
    probes = project(
        probes,
        *_CYCLE_KEYS,
        "probe.x",
        "probe.y",
        "probe.north",
        own="probe.node DIV 2",
    )
    segments = project(
        cycles.filter("node % 2 = 0"),
        *OUTLINE_KEYS,
        *EDGE_ENDPOINT_COLUMNS,
        segment="node DIV 2",
    )
    crossing_parity = summarise(
        join_edges_by_latitude(probes, segments),
        (*_CYCLE_KEYS, "north"),
        odd="count_if(to_east AND segment != own) % 2 = 1",
    )
    return checkpoint(
        null_safe_join(
            cycles, crossing_parity.filter("odd = north"), _CYCLE_KEYS, "left_semi"
        )
    )


def _split_into_simple_rings(cycles: DataFrame, group_sizes: Groups) -> DataFrame:
    """Split self-touching cycles by retracing their own half-edges with left turns."""
    self_touching = checkpoint(
        cycles.groupBy(*_CYCLE_KEYS, "lon", "lat")
        .count()
        .filter("count > 1")
        .select(*_CYCLE_KEYS)
        .distinct()
    )
    if self_touching.isEmpty():
        return cycles
    split_cycles = _trace_cycles(
        null_safe_join(cycles, self_touching, _CYCLE_KEYS, "left_semi"),
        group_sizes,
        "left",
        within=("cycle",),
    )
    return null_safe_join(cycles, self_touching, _CYCLE_KEYS, "left_anti").unionByName(
        split_cycles
    )


def _compute_ring_metrics(half_edges: DataFrame) -> DataFrame:
    """Compute ``RING_METRIC_COLUMNS`` for each ring of at least ``MIN_AREA``.

    Also returns the half-edge count (``n_darts``) and the position of the minimum (lon, lat) vertex (``first``).
    """
    ring_stats = summarise(
        half_edges,
        OUTLINE_RING_KEYS,
        **BOUNDS_EXPRS,
        n_darts="count(*)",
        first="min(struct(lon, lat, place)).place",
    )
    cross_product_sql = (
        "(lon - lon_min) * (lat_end - lat_min) - (lon_end - lon_min) * (lat - lat_min)"
    )
    rings = summarise(
        null_safe_join(half_edges, ring_stats, OUTLINE_RING_KEYS),
        ring_stats.columns,
        area=f"abs(sum({cross_product_sql})) / 2",
        is_hole=f"sum({cross_product_sql}) > 0",
        perimeter="sum(hypot(lon_end - lon, lat_end - lat))",
        probe=_PROBE_POINT_SQL,
    )
    return checkpoint(rings.filter(f"area >= {MIN_AREA}D"))


def _assign_feature_ids(
    rings: DataFrame, half_edges: DataFrame, group_sizes: Groups
) -> DataFrame:
    """Add each ring's ``feature_id`` and its ``number`` within that feature, both ordered west to east."""
    holes = project(
        rings.filter("is_hole"),
        *OUTLINE_KEYS,
        "probe.x",
        "probe.y",
        inner="ring_id",
        inner_area="0D",
    )
    parents = find_smallest_enclosing_ring(
        holes, half_edges, rings.filter("NOT is_hole")
    ).withColumnRenamed("inner", "ring_id")
    nested = derive_columns(
        rings.join(parents, list(OUTLINE_RING_KEYS), "left"),
        shore="IF(is_hole, parent, ring_id)",
    )

    def number_rings(windows: GroupWindows, df: DataFrame) -> DataFrame:
        # Round the bounds, as equal values from different intersections can differ by floating-point error.
        sort_keys = [
            F.rint(F.col(bound) * 1e10) for bound in ("lon_min", "lat_min")
        ] + ["area", "probe.x", "probe.y"]
        ranked = windows.within("is_hole", "parent").with_position(
            windows.gather(df), sort_keys, "number"
        )
        return windows.within("shore").with_totals(
            ranked, feature_id="max(IF(is_hole, NULL, number))"
        )

    numbered = group_sizes.apply(nested.filter("shore IS NOT NULL"), number_rings)
    return checkpoint(derive_columns(numbered, number="IF(is_hole, number, 0L)"))


def repair_outlines(outlines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the repaired outlines as a vertex table, and the ``RING_METRIC_COLUMNS`` of each ring.

    Open rings are closed, spikes and zero-area rings are removed, and parts that touch only at points become
    separate features. Features are numbered from 1 and rings from 0, the outer ring. Each ring starts and ends
    at its minimum (lon, lat) vertex; outer rings run clockwise and holes counter-clockwise.
    """
    segments = build_noded_boundary(
        build_ring_edges(outlines, Groups.measure(outlines, OUTLINE_KEYS)), OUTLINE_KEYS
    )
    segments = scratch_table(
        derive_columns(segments, segment="monotonically_increasing_id()")
    )
    half_edges_sql = f"""stack(2, 2 * segment, x0, y0, x1, y1, 2 * segment + 1, x1, y1, x0, y0)
        AS (node, {", ".join(EDGE_ENDPOINT_COLUMNS)})"""
    group_sizes = Groups.measure(segments, OUTLINE_KEYS).grown(lambda n: 2 * n)
    cycles = _filter_interior_cycles(
        _trace_cycles(
            segments.selectExpr(*OUTLINE_KEYS, half_edges_sql), group_sizes, "right"
        )
    )
    half_edges = _split_into_simple_rings(cycles, group_sizes).withColumnRenamed(
        "cycle", "ring_id"
    )
    rings = _assign_feature_ids(
        _compute_ring_metrics(half_edges), half_edges, group_sizes
    )

    ring_edges = null_safe_join(
        half_edges,
        rings.select(*OUTLINE_RING_KEYS, "feature_id", "number", "first", "n_darts"),
        OUTLINE_RING_KEYS,
    )
    closed_vertex_seq_sql = "explode(IF(place = first, array(0L, n_darts), array(pmod(place - first, n_darts))))"
    return (
        derive_columns(
            ring_edges, ring_id="number", vertex_seq=closed_vertex_seq_sql
        ).select(*VERTEX_KEY, "lon", "lat"),
        derive_columns(rings, ring_id="number").select(*RING_KEY, *RING_METRIC_COLUMNS),
    )
