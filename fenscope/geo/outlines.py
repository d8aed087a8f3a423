"""Build vertex and edge tables from polygon features and compute their geometry metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fenscope.functions.sphere import METRES_PER_DEGREE
from fenscope.geo.projection import DEFAULT_CRS, reproject_to_lonlat, with_crs
from fenscope.operators.catalog import listed_outline_names
from fenscope.operators.frames import (
    derive_columns,
    project,
    drop_null_rows,
    repartition_by_hash,
    summarise,
)
from fenscope.operators.groups import Groups, GroupWindows
from fenscope.runtime import checkpoint
from fenscope.schema import RING_KEY, VERTEX_KEY

OUTLINE_KEYS = ("outline_name",)
EDGE_ENDPOINT_COLUMNS = ("lon", "lat", "lon_end", "lat_end")
BOUNDS_EXPRS = {
    "lon_min": "min(lon)",
    "lon_max": "max(lon)",
    "lat_min": "min(lat)",
    "lat_max": "max(lat)",
}

_VERTICES_PER_SLICE = 4096


def filter_catalogued_features(features: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep only features whose layer is listed in the catalog."""
    return features.join(listed_outline_names(catalog), "outline_name", "left_semi")


def _explode_rings(features: DataFrame) -> DataFrame:
    rings = features.selectExpr("*", "posexplode(rings) AS (ring_id, ring)").drop(
        "rings"
    )
    return derive_columns(rings, ring_id="bigint(ring_id)")


def explode_vertices(features: DataFrame) -> DataFrame:
    """Explode ``rings`` into one row per stored vertex, with zero-based ring and vertex indices.

    Rings are sliced and repartitioned first, so a very large feature does not skew downstream tasks.
    """
    slice_starts_sql = f"sequence(1, greatest(size(ring), 1), {_VERTICES_PER_SLICE})"
    slices_sql = f"posexplode(transform({slice_starts_sql}, i -> slice(ring, i, {_VERTICES_PER_SLICE}))) AS (part, slice)"
    repartitioned = repartition_by_hash(
        _explode_rings(features).selectExpr("*", slices_sql).drop("ring"),
        *RING_KEY,
        "part",
    )
    exploded = derive_columns(
        repartitioned.selectExpr("*", "posexplode(slice) AS (place, vertex)"),
        vertex_seq=f"part * {_VERTICES_PER_SLICE}L + place",
        x="vertex.x",
        y="vertex.y",
    )
    return exploded.drop("part", "slice", "place", "vertex")


def build_outlines(
    features: DataFrame, default_crs: str = DEFAULT_CRS
) -> tuple[DataFrame, DataFrame]:
    """Return the vertices reprojected to lon/lat, and the features rejected for an unsupported CRS."""
    features_with_crs = checkpoint(with_crs(features, default_crs))
    vertices = explode_vertices(
        drop_null_rows(features_with_crs, "crs").drop("crs_wkt")
    )
    unsupported = derive_columns(
        features_with_crs.filter("crs IS NULL").drop("crs"), reason="'unsupported_crs'"
    )
    return reproject_to_lonlat(vertices), unsupported


def with_feature_extents(features: DataFrame) -> DataFrame:
    """Add each feature's ring count, vertex count and bounding box in the layer's native units."""
    return derive_columns(
        derive_columns(features, vertices="flatten(rings)"),
        n_rings="size(rings)",
        n_vertices="size(vertices)",
        x_min="array_min(vertices.x)",
        x_max="array_max(vertices.x)",
        y_min="array_min(vertices.y)",
        y_max="array_max(vertices.y)",
    ).drop("vertices")


def audit_rings(features: DataFrame) -> DataFrame:
    """Compute per-ring metrics for detecting invalid geometry, without a shuffle.

    Areas are computed relative to a ring's first vertex to avoid losing precision on large grid offsets.
    Distinct vertices are counted by sorting, as ``array_distinct`` is quadratic on structs.
    """

    def sum_over_edges_sql(term: str) -> str:
        return f"aggregate(zip_with(ring, following, (a, b) -> {term}), 0D, (sum, v) -> sum + v)"

    rings = derive_columns(
        _explode_rings(features),
        following="concat(slice(ring, 2, size(ring)), slice(ring, 1, 1))",
        sorted="sort_array(ring)",
        origin="get(ring, 0)",
    )
    cross_product_sql = (
        "(a.x - origin.x) * (b.y - origin.y) - (b.x - origin.x) * (a.y - origin.y)"
    )
    return project(
        rings,
        *RING_KEY,
        n_vertices="size(ring)",
        n_distinct="size(filter(sorted, (v, i) -> i = 0 OR v != sorted[i - 1]))",
        is_closed="size(ring) > 1 AND origin = try_element_at(ring, -1)",
        perimeter=sum_over_edges_sql("hypot(b.x - a.x, b.y - a.y)"),
        signed_area=f"IF(n_distinct < 3, 0D, {sum_over_edges_sql(cross_product_sql)} / 2)",
    )


_VERTEX_STRUCT_SQL = "struct(vertex_seq, lon, lat)"


def _with_next_vertex(rings: GroupWindows, vertices: DataFrame) -> DataFrame:
    return rings.with_preceding(
        vertices, [F.desc("vertex_seq")], next=("min", _VERTEX_STRUCT_SQL)
    )


def build_ring_segments(outlines: DataFrame) -> DataFrame:
    """Return the segments between consecutive vertices of each ring, without closing open rings."""
    linked = drop_null_rows(
        Groups.measure(outlines, RING_KEY).apply(outlines, _with_next_vertex), "next"
    )
    return project(
        linked, *VERTEX_KEY, "lon", "lat", lon_end="next.lon", lat_end="next.lat"
    )


def build_ring_edges(outlines: DataFrame, group_sizes: Groups) -> DataFrame:
    """Return one edge per vertex, closing each ring with an edge back to its first vertex, ``start``.

    ``group_sizes`` is ``Grouping.measure(outlines, OUTLINE_KEYS)``, passed in so callers can reuse it.
    """

    def with_next_and_start(rings: GroupWindows, vertices: DataFrame) -> DataFrame:
        return rings.with_totals(
            _with_next_vertex(rings, vertices), start=f"min({_VERTEX_STRUCT_SQL})"
        )

    linked = group_sizes.within("feature_id", "ring_id").apply(
        outlines, with_next_and_start
    )
    return derive_columns(
        linked,
        lon_end="coalesce(next.lon, start.lon)",
        lat_end="coalesce(next.lat, start.lat)",
    ).drop("next")


def compute_outline_areas(outlines: DataFrame) -> DataFrame:
    """Compute ``area_ha`` per outline on a local plane, as each feature's first ring minus its holes."""
    cross_product_sql = "(lon - start.lon) * (lat_end - start.lat) - (lon_end - start.lon) * (lat - start.lat)"
    ring_areas = summarise(
        build_ring_edges(outlines, Groups.measure(outlines, OUTLINE_KEYS)),
        RING_KEY,
        area=f"abs(sum({cross_product_sql})) / 2",
        south="min(lat)",
        north="max(lat)",
    )
    feature_areas = summarise(
        ring_areas,
        RING_KEY[:2],
        area="2 * min_by(area, ring_id) - sum(area)",
        south="min(south)",
        north="max(north)",
    )
    hectares_per_sq_degree = f"{METRES_PER_DEGREE**2 / 10_000}D * cos(radians((min(south) + max(north)) / 2))"
    return summarise(
        feature_areas, OUTLINE_KEYS, area_ha=f"sum(area) * {hectares_per_sq_degree}"
    )


def summarise_refresh(
    before: DataFrame, after: DataFrame, rebuilt_names: DataFrame
) -> DataFrame:
    """Report each outline in ``after`` as kept, replaced or added, with its vertex counts and bounds."""
    old_counts = summarise(before, OUTLINE_KEYS, old_vertices="count(*)")
    compared = (
        summarise(after, OUTLINE_KEYS, n_vertices="count(*)", **BOUNDS_EXPRS)
        .join(old_counts, "outline_name", "left")
        .join(derive_columns(rebuilt_names, rebuilt="true"), "outline_name", "left")
    )
    return compared.selectExpr(
        "outline_name",
        """CASE WHEN rebuilt IS NULL THEN 'kept'
                WHEN old_vertices IS NULL THEN 'added'
                ELSE 'replaced' END AS outcome""",
        "coalesce(old_vertices, 0) AS old_vertices",
        "n_vertices",
        *BOUNDS_EXPRS,
    )
