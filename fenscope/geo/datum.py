"""Transform coordinates from a layer's source datum to WGS 84, the GPS datum, using native Spark expressions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from fenscope.geo.outlines import explode_vertices
from fenscope.geo.projection import (
    DEFAULT_CRS,
    invert_cassini,
    reproject_to_lonlat,
    with_crs,
)
from fenscope.operators.frames import derive_columns, drop_null_rows
from fenscope.runtime import checkpoint

# Semi-major axis in metres and flattening of WGS 84 and of GRS 1980, the default when a CRS specifies no ellipsoid.
WGS84 = (6378137.0, 1 / 298.257223563)
GRS80 = (6378137.0, 1 / 298.257222101)


class HelmertTransform(NamedTuple):
    """Seven-parameter Helmert transform: translations in metres, rotations in arc-seconds and scale change in ppm.

    Rotations follow the position-vector convention; negate values given in the coordinate-frame convention.
    """

    shift_x: float = 0.0
    shift_y: float = 0.0
    shift_z: float = 0.0
    turn_x: float = 0.0
    turn_y: float = 0.0
    turn_z: float = 0.0
    scale_ppm: float = 0.0


# Transform from the datum of the survey grids to WGS 84.
SURVEY_DATUM_SHIFT = HelmertTransform(-0.991, 1.9072, 0.5129, 0.02579, 0.00965, 0.01166)


def shift_to_wgs84(
    points: DataFrame, helmert: HelmertTransform | str = SURVEY_DATUM_SHIFT
) -> DataFrame:
    """Transform ``lon`` and ``lat`` to WGS 84 from height 0 on each row's ellipsoid (``semi_major``, ``flattening``).

    ``helmert`` is one transform for all rows, or the name of an array column with each row's seven parameters.
    The geocentric-to-geodetic conversion uses Bowring (1976), which is accurate to a micrometre near the surface.
    """
    geocentric = derive_columns(
        points,
        squeeze="pow(1 - flattening, 2)",
        radius="semi_major / sqrt(1 - (1 - squeeze) * pow(sin(radians(lat)), 2))",
        x="radius * cos(radians(lat)) * cos(radians(lon))",
        y="radius * cos(radians(lat)) * sin(radians(lon))",
        z="radius * squeeze * sin(radians(lat))",
    )
    params = [
        f"{helmert}[{i}]" if isinstance(helmert, str) else f"{float(helmert[i])!r}D"
        for i in range(7)
    ]
    shift_x, shift_y, shift_z = params[:3]
    rot_x, rot_y, rot_z = (f"radians({arcsec} / 3600)" for arcsec in params[3:6])
    scale = f"(1 + {params[6]} / 1e6)"
    transformed = derive_columns(
        geocentric,
        x=f"{shift_x} + {scale} * (x - {rot_z} * y + {rot_y} * z)",
        y=f"{shift_y} + {scale} * (y + {rot_z} * x - {rot_x} * z)",
        z=f"{shift_z} + {scale} * (z - {rot_y} * x + {rot_x} * y)",
    )
    semi_major = WGS84[0]
    semi_minor = WGS84[0] * (1 - WGS84[1])
    with_reduced_lat = derive_columns(
        transformed,
        off_axis="sqrt(x * x + y * y)",
        beta=f"atan2({semi_major}D * z, {semi_minor}D * off_axis)",
    )
    lat_numerator = (
        f"z + {(semi_major**2 - semi_minor**2) / semi_minor}D * pow(sin(beta), 3)"
    )
    lat_denominator = f"off_axis - {(semi_major**2 - semi_minor**2) / semi_major}D * pow(cos(beta), 3)"
    geodetic = derive_columns(
        with_reduced_lat,
        lon="degrees(atan2(y, x))",
        lat=f"degrees(atan2({lat_numerator}, {lat_denominator}))",
    )
    return geodetic.select(points.drop("semi_major", "flattening").columns)


def outlines_to_wgs84(
    features: DataFrame,
    helmert: HelmertTransform = SURVEY_DATUM_SHIFT,
    default_crs: str = DEFAULT_CRS,
) -> tuple[DataFrame, DataFrame]:
    """Return WGS 84 vertices of geographic, Transverse Mercator and Cassini features, and the unsupported features."""
    features_with_crs = checkpoint(with_crs(features, default_crs, cassini=True))
    supported = derive_columns(
        drop_null_rows(features_with_crs, "crs").drop("crs_wkt"),
        semi_major=f"coalesce(crs.semi_major, {GRS80[0]}D)",
        flattening=f"IF(crs.semi_major IS NULL, {GRS80[1]}D, 2 * crs.n / (1 + crs.n))",
    )
    source_vertices = reproject_to_lonlat(
        explode_vertices(supported.filter("NOT crs.cassini"))
    ).unionByName(invert_cassini(explode_vertices(supported.filter("crs.cassini"))))
    unsupported = derive_columns(
        features_with_crs.filter("crs IS NULL").drop("crs"), reason="'unsupported_crs'"
    )
    return shift_to_wgs84(source_vertices, helmert), unsupported
