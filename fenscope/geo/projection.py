"""Convert projected coordinates to longitude and latitude using native Spark expressions.

Transverse Mercator is inverted with Krueger's series in the third flattening ``n`` (Karney 2011,
"Transverse Mercator with an accuracy of a few nanometers"). Four terms keep the error far below
a millimetre within any grid zone. Cassini-Soldner is inverted from its definition, using Vincenty's
(1975) geodesic formulas. Both return degrees on the layer's own datum; see ``datum`` for datum shifts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fenscope.operators.frames import derive_columns

# Fallback for layers that declare no CRS: Florida East state plane on GRS 1980, in US survey feet.
DEFAULT_CRS = (
    'PROJCS["Florida_East_Feet",GEOGCS["NAD83",DATUM["NAD83",'
    'SPHEROID["GRS_1980",6378137.0,298.257222101]]],PROJECTION["Transverse_Mercator"],'
    'PARAMETER["False_Easting",656166.6666666665],PARAMETER["False_Northing",0.0],'
    'PARAMETER["Central_Meridian",-81.0],PARAMETER["Scale_Factor",0.9999411764705882],'
    'PARAMETER["Latitude_Of_Origin",24.33333333333333],UNIT["Foot_US",0.3048006096012192]]'
)

# Each series has four terms, and each term lists its coefficients of n, n^2, n^3 and n^4.
_GEODETIC_TO_RECTIFYING = (
    (-3 / 2, 0, 9 / 16, 0),
    (0, 15 / 16, 0, -15 / 32),
    (0, 0, -35 / 48, 0),
    (0, 0, 0, 315 / 512),
)
_RECTIFYING_TO_GEODETIC = (
    (3 / 2, 0, -27 / 32, 0),
    (0, 21 / 16, 0, -55 / 32),
    (0, 0, 151 / 96, 0),
    (0, 0, 0, 1097 / 512),
)
_GRID_TO_SPHERE = (
    (1 / 2, -2 / 3, 37 / 96, -1 / 360),
    (0, 1 / 48, 1 / 15, -437 / 1440),
    (0, 0, 17 / 480, -37 / 840),
    (0, 0, 0, 4397 / 161280),
)
_CONFORMAL_TO_GEODETIC = (
    (2, -2 / 3, -2, 116 / 45),
    (0, 7 / 3, -8 / 5, -227 / 45),
    (0, 0, 56 / 15, -136 / 35),
    (0, 0, 0, 4279 / 630),
)
_AUTHALIC_TO_GEODETIC = (
    (4 / 3, 4 / 45, -16 / 35, -2582 / 14175),
    (0, 46 / 45, 152 / 945, -11966 / 14175),
    (0, 0, 3044 / 2835, 3802 / 14175),
    (0, 0, 0, 6059 / 4725),
)

# Regex for the text that precedes each parameter's value in WKT. The last UNIT is the linear unit.
_PARAMETER_PREFIXES = {
    "semi_major": r'SPHEROID\["[^"]*"',
    "inverse_flattening": r'SPHEROID\["[^"]*"\s*,[^,]*',
    "unit_m": r'^.*PROJECTION.*UNIT\["[^"]*"',
    "false_easting": r'PARAMETER\["False_Easting"',
    "false_northing": r'PARAMETER\["False_Northing"',
    "central_meridian": r'PARAMETER\["Central_Meridian"',
    "scale_factor": r'PARAMETER\["Scale_Factor"',
    "origin_lat": r'PARAMETER\["Latitude_Of_Origin"',
}


def _series_sql(terms: Sequence[Sequence[float]], n: str, harmonic: str) -> str:
    """Return SQL that sums ``terms``, each multiplied by ``harmonic`` with {k} set to 2, 4, 6 and 8 in turn."""
    parts = []
    for index, coefficients in enumerate(terms, start=1):
        polynomial = "0"
        for coefficient in reversed(coefficients):
            polynomial = f"{n} * ({float(coefficient)!r}D + {polynomial})"
        parts.append(f"{polynomial} * {harmonic.format(k=2 * index)}")
    return f"({' + '.join(parts)})"


def conformal_to_geodetic_sql(chi: str, n: str) -> str:
    """Return SQL that converts the conformal latitude ``chi`` to geodetic latitude, in radians."""
    return f"{chi} + {_series_sql(_CONFORMAL_TO_GEODETIC, n, f'sin({{k}} * {chi})')}"


def authalic_to_geodetic_sql(xi: str, n: str) -> str:
    """Return SQL that converts the authalic (equal-area) latitude ``xi`` to geodetic latitude, in radians."""
    return f"{xi} + {_series_sql(_AUTHALIC_TO_GEODETIC, n, f'sin({{k}} * {xi})')}"


# The grid's unit and origin as angles on the rectifying sphere, which preserves meridian length.
MERIDIAN_CONSTANTS = {
    "radians_per_unit": "try_divide(unit_m * (1 + n), scale_factor * semi_major * (1 + n * n / 4 + pow(n, 4) / 64))",
    "origin": f"radians(origin_lat) + {_series_sql(_GEODETIC_TO_RECTIFYING, 'n', 'sin({k} * radians(origin_lat))')}",
}


def with_crs(
    features: DataFrame, default_crs: str = DEFAULT_CRS, cassini: bool = False
) -> DataFrame:
    """Add a ``crs`` struct with each feature's parsed CRS parameters, or null if the CRS is unsupported.

    Geographic and Transverse Mercator systems are always supported. Set ``cassini`` to also accept Cassini grids.
    """
    projection_pattern = (
        "Transverse_Mercator|Cassini|Cassini_Soldner"
        if cassini
        else "Transverse_Mercator"
    )
    parameter_exprs = {
        name: rf"try_cast(regexp_extract(wkt, r'(?is){prefix}\s*,\s*([-+.\deE]+)') AS DOUBLE)"
        for name, prefix in _PARAMETER_PREFIXES.items()
    }
    parsed = derive_columns(
        features.withColumn("wkt", F.coalesce("crs_wkt", F.lit(default_crs))),
        **parameter_exprs,
    )
    with_third_flattening = derive_columns(
        parsed, n="IF(inverse_flattening > 1, 1 / (2 * inverse_flattening - 1), 0)"
    )
    is_supported = rf"""startswith(wkt, 'GEOGCS') OR (
        startswith(wkt, 'PROJCS') AND wkt RLIKE r'(?i)PROJECTION\["({projection_pattern})"'
        AND {" + ".join(parameter_exprs)} IS NOT NULL AND least(semi_major, scale_factor, unit_m) > 0)"""
    crs_struct_sql = rf"""struct(
        startswith(wkt, 'GEOGCS') AS geographic, false_easting, false_northing, central_meridian, n, unit_m,
        wkt RLIKE r'(?i)PROJECTION\["Cassini' AS cassini, semi_major, scale_factor,
        {", ".join(f"{value} AS {name}" for name, value in MERIDIAN_CONSTANTS.items())})"""
    return with_third_flattening.select(
        *features.columns, F.expr(f"IF({is_supported}, {crs_struct_sql}, NULL) AS crs")
    )


def reproject_to_lonlat(vertices: DataFrame) -> DataFrame:
    """Replace ``x``, ``y`` and ``crs`` (see :func:`with_crs`) with ``lon`` and ``lat`` in degrees."""
    on_grid = derive_columns(
        vertices,
        xi="(y - crs.false_northing) * crs.radians_per_unit + crs.origin",
        eta="(x - crs.false_easting) * crs.radians_per_unit",
        n="crs.n",
    )
    on_sphere = derive_columns(
        on_grid,
        north=f"xi - {_series_sql(_GRID_TO_SPHERE, 'n', 'sin({k} * xi) * cosh({k} * eta)')}",
        east=f"eta - {_series_sql(_GRID_TO_SPHERE, 'n', 'cos({k} * xi) * sinh({k} * eta)')}",
    )
    conformal = derive_columns(on_sphere, chi="asin(sin(north) / cosh(east))")
    latitude_sql = conformal_to_geodetic_sql("chi", "n")
    return conformal.selectExpr(
        *(name for name in vertices.columns if name not in ("x", "y", "crs")),
        "IF(crs.geographic, x, crs.central_meridian + degrees(atan2(sinh(east), cos(north)))) AS lon",
        f"IF(crs.geographic, y, degrees({latitude_sql})) AS lat",
    )


def invert_cassini(vertices: DataFrame) -> DataFrame:
    """Reproject vertices on Cassini grids, with the same output as :func:`reproject_to_lonlat`.

    The northing gives a footpoint on the central meridian, and the easting gives the distance along the
    perpendicular geodesic from there. Unlike a series expansion in the easting, this is valid at any distance.
    """
    on_meridian = derive_columns(
        vertices,
        mu="(y - crs.false_northing) * crs.radians_per_unit + crs.origin",
        n="crs.n",
        f="2 * n / (1 + n)",
    )
    footpoint = derive_columns(
        on_meridian,
        phi=f"mu + {_series_sql(_RECTIFYING_TO_GEODETIC, 'n', 'sin({k} * mu)')}",
    )
    geodesic = derive_columns(
        footpoint,
        beta="atan2((1 - f) * sin(phi), cos(phi))",
        tilt="pow(sin(beta), 2)",
        u="tilt * f * (2 - f) / pow(1 - f, 2)",
        stretch="1 + u / 16384 * (4096 + u * (-768 + u * (320 - 175 * u)))",
        wobble="u / 1024 * (256 + u * (-128 + u * (74 - 47 * u)))",
        lag="f / 16 * tilt * (4 + f * (4 - 3 * tilt))",
        tau="(x - crs.false_easting) * crs.unit_m / (crs.scale_factor * crs.semi_major * (1 - f) * stretch)",
        arc="tau",
    )
    for _ in range(3):
        geodesic = derive_columns(
            geodesic,
            arc="tau - wobble / 2 * sin(2 * arc) + wobble * wobble / 16 * sin(4 * arc)",
        )
    lon_offset_sql = """atan2(sin(arc), cos(beta) * cos(arc))
        - (1 - lag) * f * cos(beta) * (arc - lag / 2 * sin(2 * arc) + lag * lag / 4 * sin(4 * arc))"""
    return geodesic.selectExpr(
        *(name for name in vertices.columns if name not in ("x", "y", "crs")),
        f"crs.central_meridian + degrees({lon_offset_sql}) AS lon",
        "degrees(atan2(sin(beta) * cos(arc), (1 - f) * hypot(cos(beta), sin(beta) * sin(arc)))) AS lat",
    )
