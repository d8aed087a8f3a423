"""Contour polygons of sparse, moderate and dense cover, clipped to the region's outline.

Cover is smoothed onto a fine lattice and each class boundary is traced between the nodes, one survey and
tile at a time. Where a boundary follows the outline, its vertices are the outline's exact intersections with
the lattice lines. Polygons of a region larger than one tile are split along the tile borders.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame

from fenscope.geo.lattice import TILE_KEYS, Lattice, build_support_points
from fenscope.geo.outlines import OUTLINE_KEYS, build_ring_edges
from fenscope.geo.patterns import NEIGHBOUR_RADIUS_M
from fenscope.geo.scanlines import EdgeIndex
from fenscope.operators.frames import (
    array_udf,
    broadcast_if_small,
    derive_columns,
    null_safe_join,
    project,
    repartition_by_hash,
    repartition_by_range,
    summarise,
    union_all,
)
from fenscope.operators.groups import Groups
from fenscope.runtime import checkpoint
from fenscope.schema import SURVEY_KEY

# Minimum total cover of each class. Below the lowest threshold, ground counts as bare and is not mapped.
COVER_CLASSES = {"sparse": 0.5, "moderate": 1.5, "dense": 2.5}

# Standard deviation of the Gaussian kernel, less than half the typical site spacing.
SMOOTHING_M = 175

# The polygon WKT per point takes about as much memory as this many ordinary rows. Only used to size partitions.
_ROWS_PER_POINT = 8

_COVER_UPPER_BOUND = 1e9
_BLOCK_COLUMNS = (
    "east_m",
    "north_m",
    "corner",
    "points.lon",
    "points.lat",
    "points.cover",
    "points.n_visits",
)
_POLYGON_SCHEMA = (
    "cover_class string, polygon_id int, area_ha double, polygon_wkt string"
)

# Unit (x, y) offsets for east, north, west and south.
_COMPASS_DIRECTIONS = np.array([(1, 0), (0, 1), (-1, 0), (0, -1)])


def cover_contours(
    visits: DataFrame,
    catalog: DataFrame,
    outlines: DataFrame,
    classes: Mapping[str, float] = COVER_CLASSES,
    lattice: Lattice = Lattice(step=0.0005, tile_nodes=128),
    order: Sequence[Column | str] = (),
) -> DataFrame:
    """Return one row per polygon of each survey and class, with its area and its geometry as WKT.

    Ground more than about 500 m from every visit of the survey is left unclassified. Tiles are range-partitioned
    by ``order`` and then by survey before contouring, so a downstream writer does not have to shuffle the WKT.
    """
    points = checkpoint(build_support_points(visits))
    regions = broadcast_if_small(lattice.regions(points, catalog, outlines))
    tile_points = lattice.points_by_tile(
        null_safe_join(points, regions, ["region"]), str(6 * SMOOTHING_M)
    )
    east_m, north_m = lattice.metres_per_step
    blocks = derive_columns(
        null_safe_join(tile_points, regions, ["region"]),
        east_m=east_m,
        north_m=north_m,
        corner=f"array(tile_x * {lattice.tile_nodes}, tile_y * {lattice.tile_nodes})",
        origin="array(origin_x, origin_y)",
    )
    runs = _compute_tile_runs(lattice.local_outlines(outlines, regions), lattice)
    tiles = null_safe_join(
        _merge_blocks(checkpoint(blocks), lattice), runs, (*OUTLINE_KEYS, *TILE_KEYS)
    )
    tiles = repartition_by_range(
        tiles, *order, *SURVEY_KEY, *TILE_KEYS, n_rows=_ROWS_PER_POINT * points.count()
    )
    contour_udf = array_udf(
        partial(_contour_tile, classes, lattice),
        f"polygons array<struct<{_POLYGON_SCHEMA}>>",
    )
    contours = derive_columns(
        tiles, found=contour_udf("runs", "origin", "summed", *_BLOCK_COLUMNS)
    )
    return contours.selectExpr(
        *SURVEY_KEY, *TILE_KEYS, "inline(found.polygons)"
    ).select(
        *SURVEY_KEY, "cover_class", *TILE_KEYS, "polygon_id", "area_ha", "polygon_wkt"
    )


def _merge_blocks(blocks: DataFrame, lattice: Lattice) -> DataFrame:
    """Return one row per survey and tile, with its ``points`` or, for multi-block tiles, their ``summed`` grids.

    The smoother is a ratio of two sums over points, so adding per-block partial sums gives exactly the same surface.
    """
    tile_cols = [name for name in blocks.columns if name not in ("points", "block")]
    shape = (lattice.tile_nodes + 3,) * 2
    sums_udf = array_udf(
        lambda *block: (_compute_gaussian_sums(shape, *block).ravel(),),
        "sums array<double>",
    )
    partial_sums = derive_columns(
        repartition_by_hash(
            blocks.filter("n_blocks > 1"), *SURVEY_KEY, *TILE_KEYS, "block"
        ),
        found=sums_udf(*_BLOCK_COLUMNS),
    )
    node_sums = summarise(
        partial_sums.selectExpr(*tile_cols, "posexplode(found.sums)"),
        (*tile_cols, "pos"),
        total="sum(col)",
    )
    merged = summarise(
        node_sums,
        tile_cols,
        summed="sort_array(collect_list(struct(pos, total))).total",
    )
    all_tiles = union_all([blocks.filter("n_blocks = 1"), merged])
    return derive_columns(
        all_tiles,
        points="coalesce(points, array())",
        summed="coalesce(summed, array())",
    )


def _compute_tile_runs(outlines: DataFrame, lattice: Lattice) -> DataFrame:
    """Compute each tile's interior runs along lattice rows (axis 0) and columns (axis 1), four values per run.

    Columns are computed as rows of the transposed outline. Every run contains a node of the
    tile, which bounds the number of runs. Adjacent tiles share the nodes on their border.
    """
    grouping = Groups.measure(outlines, OUTLINE_KEYS)
    edges_by_axis = build_ring_edges(outlines, grouping).selectExpr(
        "outline_name",
        "stack(2, 0, lon, lat, lon_end, lat_end, 1, lat, lon, lat_end, lon_end)"
        " AS (axis, lon, lat, lon_end, lat_end)",
    )
    runs = lattice.runs(EdgeIndex.of_edges(edges_by_axis, grouping.within("axis")))
    runs = derive_columns(
        runs, along=lattice.tiles_between("ceil(west) - 1", "ceil(east) - 1")
    )
    runs = derive_columns(runs, across=lattice.tiles_between("y - 1", "y"))
    tile_size = lattice.tile_nodes
    tile_runs = project(
        runs,
        "outline_name",
        tile_x="IF(axis = 0, along, across)",
        tile_y="IF(axis = 0, across, along)",
        run=f"array(axis, y - across * {tile_size}, west - along * {tile_size}, east - along * {tile_size})",
    )
    return summarise(
        tile_runs, (*OUTLINE_KEYS, *TILE_KEYS), runs="flatten(collect_list(run))"
    )


def _contour_tile(
    classes: Mapping[str, float],
    lattice: Lattice,
    runs: np.ndarray,
    origin: np.ndarray,
    summed: np.ndarray,
    east_m: float,
    north_m: float,
    corner: np.ndarray,
    *points: np.ndarray,
) -> tuple[list[tuple]]:
    """Return the polygons of all classes for one survey and tile, as rows matching ``_POLYGON_SCHEMA``."""
    boundary_dist = _distances_to_boundary(runs.reshape(-1, 4), lattice.tile_nodes)
    width, height = boundary_dist.shape[1:]
    if len(summed):
        weight, weighted_cover = summed.reshape(2, lattice.tile_nodes + 3, -1)[
            :, :width, :height
        ]
    else:
        weight, weighted_cover = _compute_gaussian_sums(
            (width, height), east_m, north_m, corner, *points
        )
    surface = weighted_cover / weight
    support = np.log(weight) + 0.5 * (NEIGHBOUR_RADIUS_M / SMOOTHING_M) ** 2
    # The epsilon stops floating-point noise from fragmenting a plateau that lies exactly on a class threshold.
    levels = np.array([*classes.values(), _COVER_UPPER_BOUND]) - 1e-9
    rows = []
    for cover_class, low, high in zip(classes, levels, levels[1:]):
        class_rings = _trace_rings(
            np.stack([surface - low, high - surface, support]), boundary_dist
        )
        for polygon_id, (area, rings) in enumerate(
            _assemble_polygons(list(class_rings))
        ):
            wkt = _to_polygon_wkt(
                [(ring + corner + origin) * lattice.step for ring in rings]
            )
            rows.append(
                (cover_class, polygon_id, area * east_m * north_m / 10_000, wkt)
            )
    return (rows,)


def _distances_to_boundary(runs: np.ndarray, tile_nodes: int) -> np.ndarray:
    """Return each node's distance in lattice steps to the outline or tile border, per direction; -1 if outside.

    The grid is indexed [direction, x + 1, y + 1] and padded with outside nodes.
    """
    distances = np.full((4, tile_nodes + 3, tile_nodes + 3), -1.0)
    for axis, line, start, end in runs:
        nodes = np.arange(
            max(np.ceil(start), 0), min(np.ceil(end), tile_nodes + 1)
        ).astype(int)
        x, y = (int(line), nodes) if axis else (nodes, int(line))
        distances[int(axis), x + 1, y + 1] = min(end, tile_nodes) - nodes
        distances[int(axis) + 2, x + 1, y + 1] = nodes - max(start, 0)
    last_x, last_y = np.argwhere(distances.max(axis=0) >= 0).max(axis=0, initial=0)
    return distances[:, : last_x + 2, : last_y + 2]


def _compute_gaussian_sums(
    shape: tuple[int, int],
    east_m: float,
    north_m: float,
    corner: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
    cover: np.ndarray,
    n_visits: np.ndarray,
) -> np.ndarray:
    """Return two grids over a padded tile: the total Gaussian weight of all visits, and their weighted cover."""

    def gaussian_weights(size: int, centres: np.ndarray, step_m: float) -> np.ndarray:
        offsets = np.subtract.outer(np.arange(size) - 1, centres) * step_m / SMOOTHING_M
        return np.exp(-0.5 * np.minimum(offsets**2, 200))

    x_weights = gaussian_weights(shape[0], x - corner[0], east_m)
    y_weights = gaussian_weights(shape[1], y - corner[1], north_m)
    return np.stack([x_weights * n_visits, x_weights * n_visits * cover]) @ y_weights.T


def _trace_rings(
    margins: np.ndarray, boundary_dist: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the rings enclosing the interior nodes where all margins are positive, with the area on the left.

    Each lattice edge that exits the area contributes one vertex, at the nearest zero crossing of a margin or
    intersection with the outline. From there the boundary turns left, continues straight or turns right.
    """
    height = boundary_dist.shape[2]
    margins = margins.reshape(len(margins), -1)
    boundary_dist = boundary_dist.reshape(4, -1)
    inside = (margins > 0).all(axis=0) & (boundary_dist >= 0).all(axis=0)
    strides = _COMPASS_DIRECTIONS @ (height, 1)
    exit_nodes = [
        np.flatnonzero(inside & ~np.roll(inside, -stride)) for stride in strides
    ]
    node = np.concatenate(exit_nodes)
    direction = np.repeat(range(4), [len(nodes) for nodes in exit_nodes])
    outward_stride = strides[direction]
    forward_stride = strides[(direction + 1) % 4]

    inner_margins = margins[:, node]
    outer_margins = margins[:, node + outward_stride]
    crossing_dist = np.minimum(
        (inner_margins / (inner_margins - np.minimum(outer_margins, 0))).min(axis=0),
        boundary_dist[direction, node],
    )
    vertices = (
        np.stack(np.divmod(node, height), axis=1)
        - 1
        + crossing_dist[:, None] * _COMPASS_DIRECTIONS[direction]
    )

    ahead_inside = inside[node + forward_stride]
    turns_right = ahead_inside & inside[node + forward_stride + outward_stride]
    next_edge = (
        (direction + 1 - ahead_inside - turns_right) % 4 * len(inside)
        + node
        + ahead_inside * forward_stride
        + turns_right * outward_stride
    )
    successor = np.searchsorted(direction * len(inside) + node, next_edge)
    unvisited = dict(enumerate(successor.tolist()))
    while unvisited:
        ring = [next(iter(unvisited))]
        while ring[-1] in unvisited:
            ring.append(unvisited.pop(ring[-1]))
        yield vertices[ring]


def _assemble_polygons(rings: list[np.ndarray]) -> list[tuple[float, list[np.ndarray]]]:
    """Group closed rings into polygons, as (area, rings) pairs with the exterior ring followed by its holes."""

    def signed_area(ring: np.ndarray) -> float:
        return (ring[:-1, 0] @ ring[1:, 1] - ring[1:, 0] @ ring[:-1, 1]) / 2

    def contains_point(ring: np.ndarray, point: np.ndarray) -> bool:
        (x0, y0), (x1, y1) = (ring[:-1] - point).T, (ring[1:] - point).T
        return bool(
            (((y0 > 0) != (y1 > 0)) & ((x0 * y1 > x1 * y0) == (y1 > y0))).sum() % 2
        )

    rings_by_area = sorted(
        ((signed_area(ring), ring) for ring in rings), key=lambda entry: entry[0]
    )
    polygons = [[ring] for area, ring in rings_by_area if area > 1e-6]
    for hole in (ring for area, ring in rings_by_area if area < -1e-6):
        next(
            (p for p in polygons if contains_point(p[0], hole[0])), polygons[-1]
        ).append(hole)
    return [(sum(map(signed_area, polygon)), polygon) for polygon in polygons]


def _to_polygon_wkt(rings: list[np.ndarray]) -> str:
    ring_strings = (
        ", ".join(["%.7f %.7f"] * len(ring)) % tuple(ring.ravel().tolist())
        for ring in rings
    )
    return f"POLYGON (({'), ('.join(ring_strings)}))"
