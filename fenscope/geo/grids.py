"""Inverse conic, cylindrical and azimuthal map projections, as native Spark expressions.

Formulas follow Snyder (1987, "Map Projections: A Working Manual") and IOGP Guidance Note 7-2. Conformal
projections use the isometric latitude and equal-area projections the authalic latitude. A series expansion
converts either to the geodetic latitude, so no iteration is needed.

Each function replaces ``x``, ``y`` and ``crs`` (see ``systems``) with ``lon`` and ``lat`` on the layer's source datum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fenscope.geo.projection import authalic_to_geodetic_sql, conformal_to_geodetic_sql
from fenscope.operators.frames import derive_columns, project


def _isometric_latitude_sql(phi: str) -> str:
    return f"(atanh(sin({phi})) - e * atanh(e * sin({phi})))"


def _parallel_radius_sql(phi: str) -> str:
    """Build SQL for the radius of the parallel at latitude ``phi``."""
    return f"(cos({phi}) / sqrt(1 - pow(e * sin({phi}), 2)))"


def _zone_area_sql(phi: str) -> str:
    """Build SQL for the area between the equator and latitude ``phi``, divided by pi."""
    atanh_term = f"coalesce(try_divide(atanh(e * sin({phi})), e), sin({phi}))"
    return f"((1 - e * e) * (sin({phi}) / (1 - pow(e * sin({phi}), 2)) + {atanh_term}))"


def _safe_asin_sql(sine: str) -> str:
    """Build SQL for an arcsine that clamps rounding error at the poles but yields NaN for out-of-range points."""
    return f"asin(IF(abs({sine}) BETWEEN 1 AND 1 + 1e-12, sign({sine}), {sine}))"


def _normalise_grid_coordinates(vertices: DataFrame) -> DataFrame:
    """Add ``east`` and ``north`` offsets from the origin in semi-major axes, the eccentricity, and angles in radians."""
    unit_scale = "crs.unit_m / (crs.scale_factor * crs.semi_major)"
    return derive_columns(
        vertices,
        east=f"(x - crs.false_easting) * {unit_scale}",
        north=f"(y - crs.false_northing) * {unit_scale}",
        e="2 * sqrt(crs.n) / (1 + crs.n)",
        phi0="radians(crs.origin_lat)",
        phi1="radians(crs.parallel_1)",
        phi2="radians(crs.parallel_2)",
    )


def _to_lon_lat_degrees(
    vertices: DataFrame, unprojected: DataFrame, latitude: str
) -> DataFrame:
    """Convert ``latitude`` and ``turn`` (longitude east of the central meridian) from radians to ``lat`` and ``lon``."""
    passthrough_cols = vertices.drop("x", "y", "crs").columns
    return project(
        unprojected,
        *passthrough_cols,
        lon="crs.central_meridian + degrees(turn)",
        lat=f"degrees({latitude})",
    )


def invert_geographic(vertices: DataFrame) -> DataFrame:
    """Convert unprojected coordinates, in any angular unit and from any prime meridian, to degrees."""
    in_degrees = derive_columns(
        vertices, lon="crs.central_meridian + x * crs.degrees", lat="y * crs.degrees"
    )
    return in_degrees.drop("x", "y", "crs")


def _with_conic_polar_coordinates(df: DataFrame, apex_northing: str) -> DataFrame:
    """Add the scaled radius ``reach`` and longitude offset ``turn`` about the cone's apex at ``apex_northing``."""
    return derive_columns(
        derive_columns(df, to_apex=f"{apex_northing} - north"),
        reach="hypot(east, to_apex) * abs(cone)",
        turn="try_divide(atan2(sign(cone) * east, sign(cone) * to_apex), cone)",
    )


def _cone_constant_sql(secant_sql: str) -> str:
    """Build SQL for the cone constant: ``secant_sql`` for two standard parallels, or the tangent case for one."""
    return f"IF(abs(phi1 - phi2) < 1e-7, sin((phi1 + phi2) / 2), {secant_sql})"


def invert_conformal_conic(vertices: DataFrame) -> DataFrame:
    """Invert the Lambert conformal conic projection with one or two standard parallels, used by most wide states."""
    secant_sql = f"try_divide(ln({_parallel_radius_sql('phi1')} / {_parallel_radius_sql('phi2')}), {_isometric_latitude_sql('phi2')} - psi1)"
    with_cone = derive_columns(
        derive_columns(
            _normalise_grid_coordinates(vertices),
            psi1=_isometric_latitude_sql("phi1"),
            radius1=_parallel_radius_sql("phi1"),
        ),
        cone=_cone_constant_sql(secant_sql),
    )
    polar = _with_conic_polar_coordinates(
        with_cone,
        f"try_divide(radius1, cone) * exp(cone * (psi1 - {_isometric_latitude_sql('phi0')}))",
    )
    psi = "psi1 - try_divide(coalesce(ln(reach / radius1), double('-inf')), cone)"
    return _to_lon_lat_degrees(
        vertices,
        derive_columns(polar, chi=f"atan(sinh({psi}))"),
        conformal_to_geodetic_sql("chi", "crs.n"),
    )


def invert_equal_area_conic(vertices: DataFrame) -> DataFrame:
    """Invert the Albers equal-area conic projection, commonly used for statewide and national land cover data."""
    secant_sql = f"try_divide(square1 - pow({_parallel_radius_sql('phi2')}, 2), {_zone_area_sql('phi2')} - zone1)"
    with_cone = derive_columns(
        _normalise_grid_coordinates(vertices),
        zone1=_zone_area_sql("phi1"),
        square1=f"pow({_parallel_radius_sql('phi1')}, 2)",
        cone=_cone_constant_sql(secant_sql),
    )
    polar = _with_conic_polar_coordinates(
        with_cone,
        f"try_divide(sqrt(square1 + cone * (zone1 - {_zone_area_sql('phi0')})), cone)",
    )
    sin_xi = f"(zone1 + try_divide(square1 - reach * reach, cone)) / {_zone_area_sql('pi() / 2')}"
    return _to_lon_lat_degrees(
        vertices,
        derive_columns(polar, sine=sin_xi, xi=_safe_asin_sql("sine")),
        authalic_to_geodetic_sql("xi", "crs.n"),
    )


def invert_mercator(vertices: DataFrame) -> DataFrame:
    """Invert the ellipsoidal Mercator projection, defined by a scale factor or a standard parallel."""
    unprojected = derive_columns(
        _normalise_grid_coordinates(vertices),
        radius1=_parallel_radius_sql("phi1"),
        turn="east / radius1",
        chi="atan(sinh(north / radius1))",
    )
    return _to_lon_lat_degrees(
        vertices, unprojected, conformal_to_geodetic_sql("chi", "crs.n")
    )


def invert_web_mercator(vertices: DataFrame) -> DataFrame:
    """Invert the Web Mercator projection, which treats geodetic latitudes as spherical."""
    return _to_lon_lat_degrees(
        vertices,
        derive_columns(_normalise_grid_coordinates(vertices), turn="east"),
        "atan(sinh(north))",
    )


def _with_spherical_destination(points: DataFrame) -> DataFrame:
    """Add the longitude offset ``turn`` and latitude ``sine`` of the point at ``arc`` and ``bearing`` from ``centre``."""
    return derive_columns(
        points,
        sine="sin(centre) * cos(arc) + cos(centre) * sin(arc) * cos(bearing)",
        turn="atan2(sin(arc) * sin(bearing), cos(centre) * cos(arc) - sin(centre) * sin(arc) * cos(bearing))",
    )


def invert_equal_area_azimuthal(vertices: DataFrame) -> DataFrame:
    """Invert the Lambert azimuthal equal-area projection for any centre, including the poles."""
    authalic_sphere = derive_columns(
        _normalise_grid_coordinates(vertices),
        half=_zone_area_sql("pi() / 2"),
        centre=_safe_asin_sql(f"{_zone_area_sql('phi0')} / half"),
    )
    with_bearing = derive_columns(
        authalic_sphere,
        squeeze=f"IF(cos(phi0) < 1e-7, 1D, {_parallel_radius_sql('phi0')} / (sqrt(half / 2) * cos(centre)))",
        arc="2 * asin(hypot(east / squeeze, north * squeeze) / sqrt(2 * half))",
        bearing="atan2(east / squeeze, north * squeeze)",
    )
    return _to_lon_lat_degrees(
        vertices,
        derive_columns(
            _with_spherical_destination(with_bearing), xi=_safe_asin_sql("sine")
        ),
        authalic_to_geodetic_sql("xi", "crs.n"),
    )


def _with_gauss_sphere(vertices: DataFrame) -> DataFrame:
    """Add the ``radius`` of the best-fitting conformal sphere at the origin, and the origin's latitude ``centre`` on it.

    ``pace`` is the factor that scales longitudes and isometric latitudes from the ellipsoid to the sphere.
    """
    return derive_columns(
        _normalise_grid_coordinates(vertices),
        radius="sqrt(1 - e * e) / (1 - pow(e * sin(phi0), 2))",
        pace="sqrt(1 + e * e * pow(cos(phi0), 4) / (1 - e * e))",
        centre="asin(sin(phi0) / pace)",
    )


def _gauss_sphere_to_geodetic(vertices: DataFrame, on_sphere: DataFrame) -> DataFrame:
    psi = (
        f"{_isometric_latitude_sql('phi0')} + (atanh(sine) - atanh(sin(centre))) / pace"
    )
    on_ellipsoid = derive_columns(
        on_sphere, turn="turn / pace", chi=f"atan(sinh({psi}))"
    )
    return _to_lon_lat_degrees(
        vertices, on_ellipsoid, conformal_to_geodetic_sql("chi", "crs.n")
    )


def invert_oblique_stereographic(vertices: DataFrame) -> DataFrame:
    """Invert the double stereographic projection: from the plane to the conformal sphere, then to the ellipsoid."""
    with_bearing = derive_columns(
        _with_gauss_sphere(vertices),
        arc="2 * atan(hypot(east, north) / (2 * radius))",
        bearing="atan2(east, north)",
    )
    return _gauss_sphere_to_geodetic(
        vertices, _with_spherical_destination(with_bearing)
    )


def invert_oblique_mercator(vertices: DataFrame) -> DataFrame:
    """Invert the Hotine oblique Mercator projection, defined by a great circle through the centre at a given azimuth.

    Coordinates are measured from the centre or from the node, where that circle crosses the equator.
    """
    with_central_line = derive_columns(
        _with_gauss_sphere(vertices),
        heading="radians(crs.azimuth)",
        skew="radians(crs.grid_angle)",
        tilt="asin(sin(heading) * cos(centre))",
        lead="atan2(sin(centre), cos(centre) * cos(heading))",
    )
    rotated = derive_columns(
        with_central_line,
        along="(north * cos(skew) + east * sin(skew)) / radius + IF(crs.from_centre, lead, 0D)",
        aside="sinh((east * cos(skew) - north * sin(skew)) / radius)",
    )
    on_sphere = derive_columns(
        rotated,
        sine="(sin(along) * cos(tilt) - aside * sin(tilt)) / hypot(1, aside)",
        turn="atan2(sin(along) * sin(tilt) + aside * cos(tilt), cos(along)) - atan2(sin(lead) * sin(tilt), cos(lead))",
    )
    return _gauss_sphere_to_geodetic(vertices, on_sphere)
