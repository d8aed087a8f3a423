"""Coordinates and distances on a spherical Earth."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000
METRES_PER_DEGREE = 111_195

# True when a visit's coordinates are non-null and in range.
VALID_COORDINATES_SQL = "lat_dd BETWEEN -90 AND 90 AND long_dd BETWEEN -180 AND 180"

# A GPS unit without a fix records (0, 0).
NO_GPS_FIX_SQL = "(lat_dd = 0 AND long_dd = 0)"


def haversine_distance_m(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Compute the haversine distance in metres between two points given in degrees."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2) + cos(radians({lat_a}))"
        f" * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    )
    return F.expr(f"{2 * EARTH_RADIUS_M} * asin(sqrt(least({haversine}, 1D)))")


def to_cartesian(lat: str = "lat_dd", lon: str = "long_dd") -> dict[str, Column]:
    """Convert latitude and longitude to Earth-centred ``x``, ``y``, ``z`` coordinates in metres.

    Euclidean distance in this space orders pairs exactly as great-circle distance does, and a grid
    over these axes has no discontinuity at the poles or the antimeridian.
    """
    parallel_radius = f"{EARTH_RADIUS_M} * cos(radians({lat}))"
    return {
        "x": F.expr(f"{parallel_radius} * cos(radians({lon}))"),
        "y": F.expr(f"{parallel_radius} * sin(radians({lon}))"),
        "z": F.expr(f"{EARTH_RADIUS_M} * sin(radians({lat}))"),
    }


def arc_to_chord_m(arc_m: float) -> float:
    """Convert a great-circle distance to its chord length."""
    return 2 * EARTH_RADIUS_M * math.sin(arc_m / (2 * EARTH_RADIUS_M))


def chord_to_arc_m(chord: str) -> Column:
    """Convert a chord length to its great-circle distance, preserving nulls."""
    diameter = 2 * EARTH_RADIUS_M
    return F.expr(
        f"{diameter} * asin(IF({chord} > {diameter}, 1D, {chord} / {diameter}))"
    )
