"""Find line segments that cross or touch, treating longitude and latitude as planar coordinates.

Segments are indexed in a grid with cells a few times the average segment size, and dense cells are
subdivided recursively. A segment is assigned only to the cells it passes through, so a very long
outlier segment and a detailed shoreline can be compared without either dictating the cell size.
Only segments that share a cell are compared, and a whole outline is never collected in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fenscope.geo.outlines import build_ring_edges
from fenscope.geo.scanlines import SLIVER_DEGREES
from fenscope.operators.frames import (
    derive_columns,
    null_safe_join,
    project,
    summarise,
    union_all,
)
from fenscope.operators.graphs import connected_components
from fenscope.operators.groups import Groups, GroupWindows
from fenscope.runtime import checkpoint, get_max_group_rows, scratch_table

ENDPOINT_COLUMNS = ("x0", "y0", "x1", "y1")

_SEGMENT_STRUCT_SQL = f"struct({', '.join(ENDPOINT_COLUMNS)})"
_SEGMENTS_PER_CELL = 48
_GRID_COLUMNS = 4096

# Cells that subdivision cannot thin out (e.g. segments radiating from a point) are salted into blocks of about this size.
_SEGMENTS_PER_BLOCK = 512
_SLIVER_TOLERANCE_SQL = f"{SLIVER_DEGREES}D"


def to_undirected_segments(edges: DataFrame) -> DataFrame:
    """Normalise edges to ``ENDPOINT_COLUMNS``, with the smaller endpoint first. Zero-length edges are dropped."""
    is_forward = "(lon < lon_end OR lon = lon_end AND lat < lat_end)"
    column_pairs = (
        ("lon", "lon_end"),
        ("lat", "lat_end"),
        ("lon_end", "lon"),
        ("lat_end", "lat"),
    )
    # Adding zero normalises -0.0 to 0.0.
    endpoint_exprs = {
        name: f"IF({is_forward}, {forward_col}, {reverse_col}) + 0D"
        for name, (forward_col, reverse_col) in zip(ENDPOINT_COLUMNS, column_pairs)
    }
    return derive_columns(
        edges.filter("lon != lon_end OR lat != lat_end"), **endpoint_exprs
    ).drop("lon", "lat", "lon_end", "lat_end")


def _subdivide_cells(cell_segments: DataFrame) -> DataFrame:
    """Split each bounding box along its cell's subgrid, keeping the subcells within tolerance of the segment."""
    strips = derive_columns(
        cell_segments,
        across="explode(sequence(floor((west - x) / side), floor((east - x) / side)))",
    )
    strips = derive_columns(
        strips,
        west="greatest(west, x + across * side)",
        east="least(east, x + (across + 1) * side)",
    )
    entry_y, exit_y = (
        f"y0 + (y1 - y0) * least(greatest(coalesce(try_divide({x} - x0, x1 - x0), {vertical_fallback}), 0D), 1D)"
        for x, vertical_fallback in (
            (f"west - {_SLIVER_TOLERANCE_SQL}", "0D"),
            (f"east + {_SLIVER_TOLERANCE_SQL}", "1D"),
        )
    )
    clipped = derive_columns(
        derive_columns(strips, entry=entry_y, leaving=exit_y),
        south=f"greatest(south, least(entry, leaving) - {_SLIVER_TOLERANCE_SQL})",
        north=f"least(north, greatest(entry, leaving) + {_SLIVER_TOLERANCE_SQL})",
    )
    row_indices = "IF(south <= north, sequence(floor((south - y) / side), floor((north - y) / side)), NULL)"
    return derive_columns(
        derive_columns(clipped, up=f"explode({row_indices})"),
        south="greatest(south, y + up * side)",
        north="least(north, y + (up + 1) * side)",
        cell="xxhash64(cell, across, up)",
    )


def _build_grid_index(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per segment and ``cell``, with the cell's segment count ``n``. Single-segment cells are dropped."""
    cell_segments = derive_columns(
        segments,
        cell=f"xxhash64({', '.join(('0', *keys))})",
        west=f"x0 - {_SLIVER_TOLERANCE_SQL}",
        east=f"x1 + {_SLIVER_TOLERANCE_SQL}",
        south=f"least(y0, y1) - {_SLIVER_TOLERANCE_SQL}",
        north=f"greatest(y0, y1) + {_SLIVER_TOLERANCE_SQL}",
    )
    split_threshold = min(_SEGMENTS_PER_CELL, get_max_group_rows(segments.sparkSession))
    leaf_dfs = []
    while True:
        cell_segments = scratch_table(cell_segments)
        cells = summarise(
            cell_segments,
            ["cell"],
            n="count(*)",
            x="min(west)",
            y="min(south)",
            width="greatest(max(east) - min(west), max(north) - min(south))",
            usual="avg(greatest(east - west, north - south))",
        )
        subcell_size = f"greatest(3 * usual, width / {_GRID_COLUMNS}, 100 * {_SLIVER_TOLERANCE_SQL})"
        cells = checkpoint(
            derive_columns(
                cells.filter("n > 1"),
                side=subcell_size,
                divided=f"n > {split_threshold} AND 2 * side < width",
            )
        )
        with_cell_stats = null_safe_join(cell_segments, cells, ["cell"])
        leaf_dfs.append(
            with_cell_stats.filter("NOT divided").select(*segments.columns, "cell", "n")
        )
        if cells.filter("divided").isEmpty():
            return union_all(leaf_dfs)
        cell_segments = _subdivide_cells(with_cell_stats.filter("divided")).select(
            cell_segments.columns
        )


def _signed_offset_sql(line: str, segment: str, endpoint: int) -> str:
    """Return SQL for the signed distance from an endpoint of ``segment`` to ``line``, positive on the left."""
    dx = f"({line}.x1 - {line}.x0)"
    dy = f"({line}.y1 - {line}.y0)"
    cross_product = f"{dx} * ({segment}.y{endpoint} - {line}.y0) - {dy} * ({segment}.x{endpoint} - {line}.x0)"
    return f"try_divide({cross_product}, sqrt({dx} * {dx} + {dy} * {dy}))"


def find_candidate_pairs(segments: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return pairs ``a``, ``b`` of distinct segments with equal ``keys`` that may intersect.

    Every intersecting pair is included, possibly more than once. ``a0`` to ``b1`` hold the signed
    distance from each endpoint to the other segment's line, positive on the left.
    """
    block_size = min(_SEGMENTS_PER_BLOCK, get_max_group_rows(segments.sparkSession))
    indexed = checkpoint(
        project(
            _build_grid_index(segments, keys),
            *keys,
            "cell",
            ends=_SEGMENT_STRUCT_SQL,
            blocks=f"ceil(n / {block_size})",
        )
    )
    salted = project(
        indexed, *keys, "cell", a="ends", block="pmod(xxhash64(ends), blocks)"
    )
    replicated = project(
        indexed, *keys, "cell", b="ends", block="explode(sequence(0, blocks - 1))"
    )
    bbox_overlaps = f"""a.x0 <= b.x0 AND b.x0 <= a.x1 + {_SLIVER_TOLERANCE_SQL} AND a < b
        AND least(a.y0, a.y1) <= greatest(b.y0, b.y1) + {_SLIVER_TOLERANCE_SQL}
        AND least(b.y0, b.y1) <= greatest(a.y0, a.y1) + {_SLIVER_TOLERANCE_SQL}"""
    offsets = {
        f"{segment}{endpoint}": _signed_offset_sql(line, segment, endpoint)
        for segment, line in ("ab", "ba")
        for endpoint in (0, 1)
    }
    return project(
        null_safe_join(salted, replicated, (*keys, "cell", "block")).filter(
            bbox_overlaps
        ),
        *keys,
        "a",
        "b",
        **offsets,
    )


# Whether a candidate pair crosses in the interior of both segments, and the crossing point.
# A vertical or horizontal segment gives its constant coordinate exactly.
_CROSSES_SQL = f"a0 * a1 < 0 AND b0 * b1 < 0 AND least(abs(a0), abs(a1), abs(b0), abs(b1)) > {_SLIVER_TOLERANCE_SQL}"
_CROSSING_POINT_EXPRS = {
    axis: f"IF(b.{axis}0 = b.{axis}1, b.{axis}0, a.{axis}0 + (a.{axis}1 - a.{axis}0) * try_divide(a0, a0 - a1))"
    for axis in "xy"
}


def find_outline_crossings(vertices: DataFrame) -> DataFrame:
    """Return one row per pair of segments that cross in their interiors, across all rings and outlines.

    ``vertices`` is an outline table with a ``source``; all rings are closed first. A segment is identified by its start
    vertex, and the smaller identifier comes first. Segments that only touch or overlap collinearly do not cross.
    Identical segments are deduplicated for the search and joined back afterwards.
    """
    edges = build_ring_edges(
        vertices, Groups.measure(vertices, ("source", "outline_name"))
    )
    segment_id = "struct(source, outline_name AS outline, feature_id AS feature, ring_id AS ring, vertex_seq AS vertex)"
    segments = checkpoint(
        project(to_undirected_segments(edges), *ENDPOINT_COLUMNS, name=segment_id)
    )
    pairs = find_candidate_pairs(segments.select(*ENDPOINT_COLUMNS).distinct()).filter(
        _CROSSES_SQL
    )
    crossings = project(
        pairs, "a", "b", lon=_CROSSING_POINT_EXPRS["x"], lat=_CROSSING_POINT_EXPRS["y"]
    ).distinct()
    for side in "ab":
        id_lookup = project(
            segments, **{side: _SEGMENT_STRUCT_SQL, f"name_{side}": "name"}
        )
        crossings = crossings.join(id_lookup, side)
    ordered = project(
        crossings, "lon", "lat", a="least(name_a, name_b)", b="greatest(name_a, name_b)"
    )
    id_fields = ("source", "outline", "feature", "ring", "vertex")
    kind_expr = """CASE WHEN a.source != b.source OR a.outline != b.outline THEN 'other_outline'
                   WHEN a.feature = b.feature AND a.ring = b.ring THEN 'same_ring' ELSE 'same_outline' END AS kind"""
    return ordered.selectExpr(
        *(f"{side}.{field} AS {field}_{side}" for side in "ab" for field in id_fields),
        kind_expr,
        "lon",
        "lat",
    )


def _keep_odd_count_segments(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row for each segment that occurs an odd number of times in its group."""
    return (
        segments.groupBy(*keys, *ENDPOINT_COLUMNS)
        .count()
        .filter("count % 2 = 1")
        .drop("count")
    )


def _find_split_points(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the points ``x``, ``y`` where each segment is crossed, or touched by another segment's endpoint."""
    split_exprs = [f"crosses, {side}, x, y" for side in "ab"]
    for segment, line in ("ab", "ba"):
        dx, dy = f"({line}.x1 - {line}.x0)", f"({line}.y1 - {line}.y0)"
        for endpoint in (0, 1):
            x, y = f"{segment}.x{endpoint}", f"{segment}.y{endpoint}"
            dot_from_start, dot_from_end = (
                f"({x} - {line}.x{i}) * {dx} + ({y} - {line}.y{i}) * {dy}"
                for i in (0, 1)
            )
            split_exprs.append(
                f"abs({segment}{endpoint}) <= {_SLIVER_TOLERANCE_SQL} AND {dot_from_start} > 0 AND {dot_from_end} < 0, {line}, {x}, {y}"
            )
    stack_expr = (
        f"stack({len(split_exprs)}, {', '.join(split_exprs)}) AS (met, segment, x, y)"
    )
    intersections = (
        derive_columns(pairs, crosses=_CROSSES_SQL, **_CROSSING_POINT_EXPRS)
        .selectExpr(*keys, stack_expr)
        .filter("met")
    )
    return intersections.select(*keys, "segment.*", "x", "y").distinct()


def _snap_close_points(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Snap together points that differ only by rounding error, e.g. where three segments cross at one point."""
    tiny_edges = edges.filter(
        f"greatest(abs(lon_end - lon), abs(lat_end - lat)) <= 4 * {_SLIVER_TOLERANCE_SQL}"
    )
    if tiny_edges.isEmpty():
        return edges
    start_id, end_id = (
        f"xxhash64({', '.join(keys)}, lon{suffix}, lat{suffix})"
        for suffix in ("", "_end")
    )
    points = tiny_edges.selectExpr(
        f"stack(2, {start_id}, lon, lat, {end_id}, lon_end, lat_end) AS (node, lon, lat)"
    ).distinct()
    points = points.join(
        connected_components(project(tiny_edges, a=start_id, b=end_id)), "node"
    )
    snap_targets = checkpoint(
        null_safe_join(
            points, summarise(points, ["root"], to="min(struct(lon, lat))"), ["root"]
        )
    )
    for suffix, node_id in (("", start_id), ("_end", end_id)):
        snapped_exprs = {
            f"{axis}{suffix}": f"coalesce(to.{axis}, {axis}{suffix})"
            for axis in ("lon", "lat")
        }
        with_targets = null_safe_join(
            derive_columns(edges, node=node_id),
            snap_targets.select("node", "to"),
            ["node"],
            "left",
        )
        edges = derive_columns(with_targets, **snapped_exprs).drop("node", "to")
    return edges


def build_noded_boundary(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the boundary of closed rings under the even-odd rule, as segments that meet only at endpoints.

    Edges are split wherever another edge in their group crosses or touches them. Duplicate segments,
    such as spikes and shared borders, have the same fill on both sides and cancel in pairs.
    """
    segments = checkpoint(_keep_odd_count_segments(to_undirected_segments(edges), keys))
    split_points = derive_columns(
        _find_split_points(find_candidate_pairs(segments, keys), keys),
        along="(x - x0) * (x1 - x0) + (y - y0) * (y1 - y0)",
    )
    endpoints = segments.selectExpr(
        "*", "stack(2, x0, y0, double('-inf'), x1, y1, double('inf')) AS (x, y, along)"
    )
    nodes = checkpoint(split_points).unionByName(endpoints)

    def add_previous_node(windows: GroupWindows, df: DataFrame) -> DataFrame:
        return windows.with_preceding(
            df, ["along", "x", "y"], last=("max", "struct(along, x, y)")
        )

    node_pairs = (
        Groups.measure(nodes, (*keys, *ENDPOINT_COLUMNS))
        .apply(nodes, add_previous_node)
        .filter("last.x != x OR last.y != y")
    )
    split_edges = checkpoint(
        project(node_pairs, *keys, lon="last.x", lat="last.y", lon_end="x", lat_end="y")
    )
    return _keep_odd_count_segments(
        to_undirected_segments(_snap_close_points(split_edges, keys)), keys
    )
