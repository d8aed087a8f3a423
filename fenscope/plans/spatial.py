"""Jobs that analyse site positions, outlines and spatial patterns of cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fenscope.geo import (
    catchments,
    contours,
    distances,
    kriging,
    lattice,
    outlines,
    overlay,
    patterns,
    positions,
    simplify,
)
from fenscope.runtime import checkpoint
from fenscope.schema import SURVEY_KEY
from fenscope.sources.store import Store
from fenscope.sources.tables import read_catalog, read_outlines, read_table, read_visits


def _read_map_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_visits(spark, data_dir),
        read_catalog(spark, data_dir),
        read_outlines(spark, data_dir),
    )


def fill_missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing coordinates from the same site's nearest visit in time."""
    return positions.fill_missing_coordinates(read_visits(spark, data_dir))


def site_position_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag visits recorded far from their site's typical position."""
    return positions.site_position_drift(read_visits(spark, data_dir))


def site_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve renamed or misspelt sites by matching on position."""
    return positions.resolve_site_aliases(read_visits(spark, data_dir))


def boundary_ring_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for every ring in the GIS layers to detect unclosed, reversed or degenerate rings."""
    return outlines.audit_rings(read_table(spark, data_dir, "boundary_features"))


def simplify_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify outlines by dropping vertices that are insignificant at map scale."""
    return simplify.simplify_outlines(read_outlines(spark, data_dir))


def outline_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area gained and lost between each stored outline and its GIS layer."""
    features = read_table(spark, data_dir, "boundary_features")
    catalog = read_catalog(spark, data_dir)
    rebuilt_outlines, _ = outlines.build_outlines(
        outlines.filter_catalogued_features(features, catalog)
    )
    return overlay.compute_outline_change(
        read_outlines(spark, data_dir), rebuilt_outlines
    )


def visits_in_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatially join visits to their containing outlines to detect visits outside their assigned region."""
    return overlay.visits_in_outlines(*_read_map_inputs(spark, data_dir))


def vegetated_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vegetated area of each survey in hectares."""
    return overlay.vegetated_area(*_read_map_inputs(spark, data_dir))


def distance_to_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each visit's distance to its region's boundary, for studying edge effects."""
    return distances.distance_to_outline(*_read_map_inputs(spark, data_dir))


def colonisation_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from each newly colonised site to where the species was last present."""
    return distances.colonisation_distance(read_visits(spark, data_dir))


def area_weighted_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each region's area occupied by each species."""
    return catchments.area_weighted_presence(*_read_map_inputs(spark, data_dir))


def cover_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cover into grid cells at three zoom levels per water year."""
    return patterns.cover_grid(read_visits(spark, data_dir))


def interpolated_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate total cover between the sites of every survey."""
    return patterns.interpolated_cover(read_visits(spark, data_dir))


def cover_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spatial autocorrelation of vegetation cover in each survey."""
    return patterns.cover_autocorrelation(read_visits(spark, data_dir))


def vegetation_beds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each survey's neighbouring vegetated sites into contiguous beds."""
    return patterns.vegetation_beds(read_visits(spark, data_dir))


def cover_contours(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build contour polygons for sparse, moderate and dense cover. Writes ``cover_contours`` by region."""
    store = Store(spark, out_dir)
    bucket = store.bucket_of("region")
    polygons = contours.cover_contours(
        *_read_map_inputs(spark, data_dir), order=[bucket]
    )
    return store.write(
        "cover_contours", polygons.withColumn("bucket", bucket), by=SURVEY_KEY
    )


def kriged_cover(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict cover and its uncertainty for each survey by kriging. Writes the fitted ``variograms``."""
    visits, catalog, stored_outlines = _read_map_inputs(spark, data_dir)
    points = checkpoint(lattice.build_support_points(visits))
    variograms = Store(spark, out_dir).write(
        "variograms", kriging.fit_variograms(points)
    )
    return kriging.kriged_cover(points, variograms, catalog, stored_outlines)
