"""Spatial joins of visits to outlines, and overlay comparisons between outlines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fenscope.functions.scores import is_vegetated
from fenscope.geo.outlines import (
    EDGE_ENDPOINT_COLUMNS,
    OUTLINE_KEYS,
    compute_outline_areas,
    build_ring_edges,
)
from fenscope.geo.scanlines import SLIVER_DEGREES, EdgeIndex
from fenscope.operators.catalog import attach_catalog, latest_catalog_entries
from fenscope.operators.frames import (
    derive_columns,
    null_safe_join,
    project,
    summarise,
    union_all,
)
from fenscope.operators.groups import Groups
from fenscope.operators.succession import aggregate_by_site_survey
from fenscope.schema import SURVEY_KEY


def find_containing_outlines(points: DataFrame, outlines: DataFrame) -> DataFrame:
    """Pair the ``row_id`` of each point (``long_dd``, ``lat_dd``) with every outline that contains it.

    Each outline's bounding box is indexed in a grid just coarse enough for it to span at most four cells.
    Points probe their cell in each grid in use, and candidates are tested by casting a ray to the east.
    """
    index = EdgeIndex.of_outlines(outlines)
    extent_sql = "greatest(lon_max - lon_min, lat_max - lat_min, 1e-3)"
    boxes = derive_columns(
        index.frames, cell_size=f"pow(4, ceil(log(4, {extent_sql})))"
    )
    # Safe to collect: cell sizes are powers of four from 0.001 degrees upwards, so about ten values.
    cell_sizes = [
        row.cell_size for row in boxes.select("cell_size").distinct().collect()
    ] or [1.0]

    for axis in ("lon", "lat"):
        cell_range_sql = (
            f"sequence(floor({axis}_min / cell_size), floor({axis}_max / cell_size))"
        )
        boxes = boxes.selectExpr("*", f"explode({cell_range_sql}) AS {axis}_cell")
    cell_sizes_sql = (
        f"explode(array({', '.join(f'{size}D' for size in cell_sizes)})) AS cell_size"
    )
    probes = derive_columns(
        points.selectExpr("row_id", "long_dd", "lat_dd AS y", cell_sizes_sql),
        lon_cell="floor(long_dd / cell_size)",
        lat_cell="floor(y / cell_size)",
    )
    candidates = probes.join(boxes, ["cell_size", "lon_cell", "lat_cell"]).filter(
        "long_dd BETWEEN lon_min AND lon_max AND y BETWEEN lat_min AND lat_max"
    )
    east_crossings = index.crossings(candidates).filter("x > long_dd")
    return (
        east_crossings.groupBy("row_id", "outline_name")
        .count()
        .filter("count % 2 = 1")
        .drop("count")
    )


def visits_in_outlines(
    visits: DataFrame, catalog: DataFrame, outlines: DataFrame
) -> DataFrame:
    """Left-join visits with coordinates to their containing outlines; ``is_own`` flags the region's own outline."""
    points = visits.filter("lat_dd IS NOT NULL AND long_dd IS NOT NULL")
    visit_outlines = points.select("row_id", "region").join(
        find_containing_outlines(points, outlines), "row_id", "left"
    )
    region_outlines = project(
        latest_catalog_entries(catalog), "region", own_outline="outline_name"
    )
    return project(
        null_safe_join(visit_outlines, region_outlines, ["region"], "left"),
        "row_id",
        "outline_name",
        "region",
        is_own="coalesce(outline_name = own_outline, false)",
    )


def vegetated_area(
    visits: DataFrame, catalog: DataFrame, outlines: DataFrame
) -> DataFrame:
    """Estimate vegetated hectares per survey as the region's area times its fraction of vegetated sites."""
    sites = aggregate_by_site_survey(visits, vegetated=F.bool_or(is_vegetated()))
    shares = summarise(
        sites, SURVEY_KEY, vegetated_share="count_if(vegetated) / count(*)"
    )
    return project(
        null_safe_join(
            attach_catalog(shares, catalog),
            compute_outline_areas(outlines),
            OUTLINE_KEYS,
        ),
        *SURVEY_KEY,
        "area_ha",
        "vegetated_share",
        vegetated_ha="area_ha * vegetated_share",
    )


def compute_outline_change(
    old: DataFrame, new: DataFrame, min_lines: int = 128
) -> DataFrame:
    """For outlines in both tables, compute the area gained and lost as fractions of the union of both versions."""
    combined = union_all(
        [derive_columns(old, is_new="false"), derive_columns(new, is_new="true")]
    )
    group_sizes = Groups.measure(combined, OUTLINE_KEYS)
    edges = build_ring_edges(combined, group_sizes.within("is_new")).select(
        *OUTLINE_KEYS, "is_new", *EDGE_ENDPOINT_COLUMNS
    )
    index = EdgeIndex.of_edges(edges, group_sizes)

    running_aggs = {
        "west": ("max", "x"),
        "old_crossed": ("sum", "int(NOT is_new)"),
        "new_crossed": ("sum", "int(is_new)"),
    }
    crossings = group_sizes.within("y").apply(
        index.crossings(index.slabs(min_lines)),
        lambda windows, df: windows.with_preceding(df, ["x"], **running_aggs),
    )
    intervals = derive_columns(
        crossings.filter(f"x - west > {SLIVER_DEGREES}"),
        area="(x - west) * height",
        in_old="old_crossed % 2 = 1",
        in_new="new_crossed % 2 = 1",
    )
    shares = summarise(
        intervals.filter("in_old OR in_new"),
        OUTLINE_KEYS,
        gained_share="sum(IF(in_old, 0D, area)) / sum(area)",
        lost_share="sum(IF(in_new, 0D, area)) / sum(area)",
    )
    group_sizes = summarise(
        index.edges,
        OUTLINE_KEYS,
        old_vertices="count_if(NOT is_new)",
        new_vertices="count_if(is_new)",
    )
    return group_sizes.filter("old_vertices > 0 AND new_vertices > 0").join(
        shares, "outline_name", "left"
    )
