"""Compute exact intersection areas between outlines without constructing the intersection geometry.

Along a line of latitude, an outline's interior is bounded by *signed edges*: 1 if the interior is to the west, else -1.
Two outlines overlap on that line for a length of ``-1/2 * sum(sign_a * sign_b * |x_a - x_b|)``, summed over all pairs
of one edge from each. Each term has a closed-form integral over latitude, so the area takes one join and one sum.
Touching outlines, shared borders and containment need no special handling, and no outline has to fit in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fenscope.functions.sphere import METRES_PER_DEGREE
from fenscope.geo.intersections import (
    ENDPOINT_COLUMNS,
    build_noded_boundary,
    to_undirected_segments,
)
from fenscope.geo.outlines import OUTLINE_KEYS, build_ring_edges
from fenscope.geo.polygons import MIN_AREA
from fenscope.geo.rings import join_edges_by_latitude
from fenscope.operators.frames import derive_columns, null_safe_join, project, summarise
from fenscope.operators.groups import Groups
from fenscope.runtime import scratch_table

_BBOX_COLUMNS = ("west", "south", "east", "north")


def _build_signed_edges(edges: DataFrame) -> DataFrame:
    """Return non-horizontal boundary edges with their ``sign``, oriented north from ``x0``, ``y0`` to ``x1``, ``y1``."""
    boundary = build_noded_boundary(edges, OUTLINE_KEYS).filter("y0 != y1")
    northward_exprs = {
        f"{axis}{end}": f"IF(y0 < y1, {axis}{end}, {axis}{1 - end})"
        for end in (0, 1)
        for axis in "xy"
    }
    oriented_edges = scratch_table(
        derive_columns(
            boundary, **northward_exprs, side="monotonically_increasing_id()"
        )
    )
    midpoints = project(
        oriented_edges, *OUTLINE_KEYS, own="side", x="(x0 + x1) / 2", y="(y0 + y1) / 2"
    )
    point_edge_pairs = join_edges_by_latitude(
        midpoints,
        project(
            oriented_edges,
            *OUTLINE_KEYS,
            "side",
            lon="x0",
            lat="y0",
            lon_end="x1",
            lat_end="y1",
        ),
    )
    signs = summarise(
        point_edge_pairs,
        ["own"],
        sign="1 - 2 * (count_if(to_east AND side != own) % 2)",
    )
    return scratch_table(
        oriented_edges.join(signs.withColumnRenamed("own", "side"), "side").drop("side")
    )


def _compute_outline_stats(signed_edges: DataFrame) -> DataFrame:
    """Compute the bounding box, area, edge count and mean edge height of each outline of at least ``MIN_AREA``."""
    return summarise(
        signed_edges,
        OUTLINE_KEYS,
        west="min(least(x0, x1))",
        south="min(y0)",
        east="max(greatest(x0, x1))",
        north="max(y1)",
        area="sum(sign * (x0 + x1) / 2 * (y1 - y0))",
        n_sides="count(*)",
        height="greatest(avg(y1 - y0), 1e-9)",
    ).filter(f"area >= {MIN_AREA}D")


def find_overlapping_boxes(bounds: DataFrame) -> DataFrame:
    """Return each pair of rows ``a`` and ``b`` with overlapping bounding boxes once, with the boxes' intersection.

    Each box is indexed in the finest grid whose cells are at least its size, and probes that grid and all coarser
    ones. A pair can match in several cells, so it is deduplicated to the cell with the overlap's south-west corner.
    """
    boxes = project(
        bounds,
        box="struct(*)",
        level="int(ceil(log2(greatest(east - west, north - south))))",
    )
    # Safe to collect: cell sizes are powers of two, so there are a few dozen levels at most.
    levels = F.lit(
        [row.level for row in boxes.select("level").distinct().collect()]
    ).cast("array<int>")

    def cell_index_sql(coordinate: str) -> str:
        return f"floor({coordinate} / pow(2, grid))"

    def explode_cells(df: DataFrame, alias: str) -> DataFrame:
        grid_columns = derive_columns(
            df,
            across=f"explode(sequence({cell_index_sql('box.west')}, {cell_index_sql('box.east')}))",
        )
        cells = derive_columns(
            grid_columns,
            up=f"explode(sequence({cell_index_sql('box.south')}, {cell_index_sql('box.north')}))",
        )
        return cells.withColumnsRenamed({"box": alias, "level": f"level_{alias}"})

    probes = explode_cells(
        derive_columns(boxes, grid=F.explode(levels)).filter("grid >= level"), "a"
    )
    candidates = null_safe_join(
        probes,
        explode_cells(derive_columns(boxes, grid="level"), "b"),
        ["grid", "across", "up"],
    )
    intersection_exprs = {
        bound: f"{'greatest' if bound in _BBOX_COLUMNS[:2] else 'least'}(a.{bound}, b.{bound})"
        for bound in _BBOX_COLUMNS
    }
    intersections = derive_columns(
        candidates.filter("level_a < level_b OR a.outline_name < b.outline_name"),
        **intersection_exprs,
    )
    is_unique_overlap = f"west < east AND south < north AND across = {cell_index_sql('west')} AND up = {cell_index_sql('south')}"
    return intersections.filter(is_unique_overlap).select("a", "b", *_BBOX_COLUMNS)


def _compute_intersection_areas(pairs: DataFrame, signed_edges: DataFrame) -> DataFrame:
    """Compute the ``shared`` area per ``pair``. The outline with fewer edges probes the other's latitude bands."""
    edge_structs = project(
        signed_edges, *OUTLINE_KEYS, side=f"struct({', '.join(ENDPOINT_COLUMNS)}, sign)"
    )
    ordered_pairs = derive_columns(
        pairs,
        fine="IF(a.n_sides < b.n_sides, b, a)",
        coarse="IF(a.n_sides < b.n_sides, a, b)",
    )
    indexed_edges = project(
        null_safe_join(
            edge_structs,
            ordered_pairs.select("fine.outline_name", "fine.height").distinct(),
            OUTLINE_KEYS,
        ),
        target="outline_name",
        q="side",
        band="explode(sequence(floor(side.y0 / height), floor(side.y1 / height)))",
    )
    probe_outlines = project(
        ordered_pairs,
        "pair",
        "south",
        "north",
        "coarse.outline_name",
        "fine.height",
        target="fine.outline_name",
    )
    probes = project(
        null_safe_join(edge_structs, probe_outlines, OUTLINE_KEYS).filter(
            "side.y0 < north AND side.y1 > south"
        ),
        "pair",
        "target",
        "height",
        p="side",
        band="explode(sequence(floor(greatest(side.y0, south) / height), floor(least(side.y1, north) / height)))",
    )
    edge_pairs = derive_columns(
        null_safe_join(probes, indexed_edges, ["target", "band"]),
        low="greatest(p.y0, q.y0)",
        high="least(p.y1, q.y1)",
    )

    def x_gap_sql(y: str) -> str:
        p_offset, q_offset = (
            f"({edge}.x1 - {edge}.x0) * ({y} - {edge}.y0) / ({edge}.y1 - {edge}.y0)"
            for edge in "pq"
        )
        return f"(p.x0 - q.x0) + {p_offset} - {q_offset}"

    gaps = derive_columns(
        edge_pairs.filter("low < high AND band = floor(low / height)"),
        below=x_gap_sql("low"),
        above=x_gap_sql("high"),
    )
    mean_gap_sql = "IF(below * above < 0, (below * below + above * above) / abs(below - above), abs(below + above)) / 2"
    return summarise(
        gaps,
        ["pair"],
        shared=f"-sum(p.sign * q.sign * (high - low) * {mean_gap_sql}) / 2",
    )


def _find_canonical_outlines(edges: DataFrame) -> DataFrame:
    """Map each outline to its ``original``, the first by name among outlines with identical segments."""
    fingerprint_sql = (
        f"sum(CAST(xxhash64({', '.join(ENDPOINT_COLUMNS)}) AS DECIMAL(20)))"
    )
    fingerprints = scratch_table(
        summarise(
            to_undirected_segments(edges),
            OUTLINE_KEYS,
            shape=fingerprint_sql,
            n="count(*)",
        )
    )
    canonical_names = summarise(
        fingerprints, ["shape", "n"], original="min(outline_name)"
    )
    return null_safe_join(fingerprints, canonical_names, ["shape", "n"]).select(
        *OUTLINE_KEYS, "original"
    )


def outline_overlaps(outlines: DataFrame) -> DataFrame:
    """Return one row per pair of outlines ``a`` < ``b`` whose interiors overlap under the even-odd rule.

    ``shared_ha`` is the intersection area, and ``share_a`` and ``share_b`` are its fraction of each outline. An exact
    duplicate is paired only with its original, which represents it in all other pairs, so n duplicates yield n rows.
    """
    edges = scratch_table(
        build_ring_edges(outlines, Groups.measure(outlines, OUTLINE_KEYS))
    )
    duplicates = scratch_table(
        _find_canonical_outlines(edges).filter("outline_name != original")
    )
    signed_edges = _build_signed_edges(
        null_safe_join(edges, duplicates, OUTLINE_KEYS, "left_anti")
    )
    outline_stats = scratch_table(_compute_outline_stats(signed_edges))
    pairs = scratch_table(
        derive_columns(
            find_overlapping_boxes(outline_stats), pair="monotonically_increasing_id()"
        )
    )

    overlapping = project(
        pairs.join(
            _compute_intersection_areas(pairs, signed_edges).filter(
                f"shared >= {MIN_AREA}D"
            ),
            "pair",
        ),
        "shared",
        "south",
        "north",
        first="least(a, b)",
        second="greatest(a, b)",
    )
    hectares_per_sq_degree = (
        f"{METRES_PER_DEGREE**2 / 10_000}D * cos(radians((south + north) / 2))"
    )
    share_exprs = {
        "share_a": "least(shared / first.area, 1D)",
        "share_b": "least(shared / second.area, 1D)",
    }
    overlaps = project(
        overlapping,
        a="first.outline_name",
        b="second.outline_name",
        shared_ha=f"shared * {hectares_per_sq_degree}",
        **share_exprs,
    )
    duplicate_pairs = null_safe_join(
        project(duplicates, b="outline_name", a="original"),
        derive_columns(outline_stats, a="outline_name"),
        ["a"],
    )
    return overlaps.union(
        project(
            duplicate_pairs,
            "a",
            "b",
            shared_ha=f"area * {hectares_per_sq_degree}",
            share_a="1D",
            share_b="1D",
        )
    )
