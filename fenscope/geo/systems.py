"""Reproject layers from any agency to WGS 84, using the coordinate system each declares in well-known text (WKT).

Each distinct WKT string is parsed once into constants. The matching inverse projection and datum shift are then
applied to the vertices, entirely in the JVM. There is no CRS database: an underspecified system is rejected with
a reason rather than guessed, because a wrong datum moves an outline by up to hundreds of metres.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fenscope.geo import grids
from fenscope.geo.datum import (
    GRS80,
    SURVEY_DATUM_SHIFT,
    HelmertTransform,
    shift_to_wgs84,
)
from fenscope.geo.outlines import explode_vertices
from fenscope.geo.projection import (
    DEFAULT_CRS,
    MERIDIAN_CONSTANTS,
    invert_cassini,
    reproject_to_lonlat,
)
from fenscope.operators.frames import (
    broadcast_if_small,
    derive_columns,
    null_safe_join,
    project,
    drop_null_rows,
    union_all,
)
from fenscope.runtime import checkpoint, scratch_table


class _ProjectionMethod(NamedTuple):
    """A projection method: a regex matching its ``names`` in GIS software, and its inverse transform."""

    names: str
    invert: Callable[[DataFrame], DataFrame]


PROJECTION_METHODS = {
    "geographic": _ProjectionMethod("geographic", grids.invert_geographic),
    "transverse_mercator": _ProjectionMethod(
        "transverse_mercator|gauss_kruger", reproject_to_lonlat
    ),
    "cassini": _ProjectionMethod("cassini(_soldner)?", invert_cassini),
    "conformal_conic": _ProjectionMethod(
        "lambert_conformal_conic(_[12]sp)?", grids.invert_conformal_conic
    ),
    "equal_area_conic": _ProjectionMethod(
        "albers(_conic_equal_area)?", grids.invert_equal_area_conic
    ),
    "mercator": _ProjectionMethod("mercator(_[12]sp)?", grids.invert_mercator),
    "web_mercator": _ProjectionMethod(
        "mercator_auxiliary_sphere|.*pseudo_mercator", grids.invert_web_mercator
    ),
    "equal_area_azimuthal": _ProjectionMethod(
        "lambert_azimuthal_equal_area", grids.invert_equal_area_azimuthal
    ),
    "oblique_stereographic": _ProjectionMethod(
        "(oblique|double)_stereographic", grids.invert_oblique_stereographic
    ),
    "oblique_mercator": _ProjectionMethod(
        "(hotine_oblique_mercator(_azimuth)?|rectified_skew_orthomorphic)(_center|_natural_origin)?",
        grids.invert_oblique_mercator,
    ),
}

_NUMBER_PATTERN = r"\s*,\s*([^,\]\s]*)"
_NAMED_NODE_PATTERN = r'\s*\[\s*"[^"]*"'


def _extract_number_sql(prefix: str, default: str) -> str:
    """Build SQL that extracts the number after ``prefix`` in the WKT: ``default`` if absent, null if malformed."""
    pattern = f"r'{prefix}{_NUMBER_PATTERN}'"
    return f"IF(wkt RLIKE {pattern}, try_cast(regexp_extract(wkt, {pattern}) AS DOUBLE), {default})"


def _extract_parameter_sql(name_pattern: str, default: str = "0D") -> str:
    return _extract_number_sql(rf'parameter\s*\[\s*"(?:{name_pattern})"', default)


def _with_crs_constants(wkt_df: DataFrame) -> DataFrame:
    """Parse the lower-case ``wkt`` column and add ``method``, the ``crs`` constants and the validity flag ``sound``."""
    projection_sql = r"""CASE WHEN wkt RLIKE r'^\W*geogcs' THEN 'geographic'
        WHEN wkt RLIKE r'^\W*projcs\s*\[\s*"[^"]*pseudo.mercator' THEN 'pseudo_mercator'
        WHEN wkt RLIKE r'^\W*projcs' THEN regexp_extract(wkt, r'projection\s*\[\s*"([^"]*)"') END"""
    method_cases = " ".join(
        f"WHEN projection RLIKE '^({method.names})$' THEN '{name}'"
        for name, method in PROJECTION_METHODS.items()
    )
    parsed = derive_columns(
        wkt_df,
        projection=projection_sql,
        method=rf"CASE WHEN wkt RLIKE r'axis{_NAMED_NODE_PATTERN}\s*,\s*(south|west)' THEN NULL {method_cases} END",
        units=f"transform(regexp_extract_all(wkt, r'unit{_NAMED_NODE_PATTERN}{_NUMBER_PATTERN}'), unit -> try_cast(unit AS DOUBLE))",
        n_angular="least(size(units) - int(projection != 'geographic'), 1)",
        inverse_flattening=_extract_number_sql(
            rf"spheroid{_NAMED_NODE_PATTERN}\s*,[^,]*", f"{1 / GRS80[1]}D"
        ),
    )
    base_params = {
        "degrees": "IF(n_angular = 1, round(degrees(get(units, 0)), 9), 1D)",
        "unit_m": "IF(method = 'geographic', 1D, get(units, n_angular))",
        "semi_major": _extract_number_sql(
            f"spheroid{_NAMED_NODE_PATTERN}", f"{GRS80[0]}D"
        ),
        "n": "IF(inverse_flattening > 1, 1 / (2 * inverse_flattening - 1), IF(inverse_flattening = 0, 0D, NULL))",
        "false_easting": _extract_parameter_sql("false_easting"),
        "false_northing": _extract_parameter_sql("false_northing"),
        "scale_factor": _extract_parameter_sql("scale_factor", "1D"),
    }
    angles = {
        "central_meridian": _extract_parameter_sql(
            "central_meridian|longitude_of_center",
            "IF(method = 'geographic', 0D, NULL)",
        ),
        "origin_lat": _extract_parameter_sql("latitude_of_origin|latitude_of_center"),
        "parallel_1": _extract_parameter_sql("standard_parallel_1", "origin_lat"),
        "parallel_2": _extract_parameter_sql("standard_parallel_2", "parallel_1"),
        "azimuth": _extract_parameter_sql(
            "azimuth", "IF(method = 'oblique_mercator', NULL, 0D)"
        ),
        "grid_angle": _extract_parameter_sql(
            "rectified_grid_angle|xy_plane_rotation", "azimuth"
        ),
    }
    # Parameters use the angular unit of the CRS, but GIS software writes the prime meridian in degrees.
    in_degrees = {name: f"{name} * degrees" for name in angles}
    in_degrees[
        "central_meridian"
    ] += f" + {_extract_number_sql(f'primem{_NAMED_NODE_PATTERN}', '0D')}"
    constants = derive_columns(
        derive_columns(derive_columns(parsed, **base_params, **angles), **in_degrees),
        **MERIDIAN_CONSTANTS,
    )
    is_valid_sql = f"""abs({" + ".join([*base_params, *angles])}) < double('inf')
        AND least(degrees, unit_m, semi_major, scale_factor) > 0
        AND greatest(abs(origin_lat), abs(parallel_1), abs(parallel_2)) <= 90
        AND NOT (endswith(method, 'conic') AND parallel_1 = -parallel_2)
        AND cos(radians(azimuth)) > -1e-12 AND {_extract_parameter_sql("auxiliary_sphere_type")} = 0"""
    flags = (
        "method = 'geographic' AS geographic",
        "endswith(projection, '_center') AS from_centre",
    )
    fields = [*base_params, *angles, *MERIDIAN_CONSTANTS, *flags]
    return project(
        constants,
        *wkt_df.columns,
        "method",
        sound=is_valid_sql,
        crs=f"struct({', '.join(fields)})",
    )


def _helmert_to_array(helmert: HelmertTransform) -> Column:
    return F.lit([float(value) for value in helmert])


def parse_coordinate_systems(
    features: DataFrame,
    helmert: HelmertTransform = SURVEY_DATUM_SHIFT,
    datums: Mapping[str, HelmertTransform] | None = None,
    default_crs: str = DEFAULT_CRS,
) -> DataFrame:
    """Parse each distinct ``crs_wkt`` into a row of ``method``, ``datum``, ``crs``, ``helmert`` and any rejection ``reason``.

    ``shift`` records the source of the seven Helmert parameters. In order of precedence: ``given`` in ``datums`` under
    the datum's name (case-insensitive); ``stated`` in the WKT's TOWGS84 node; ``none`` for WGS 84 itself; ``default``,
    which uses ``helmert``, for any other datum on the GRS 1980 spheroid. A null WKT falls back to ``default_crs``.
    """
    wkt_df = derive_columns(
        features.select("crs_wkt").distinct(),
        wkt=F.lower(F.coalesce("crs_wkt", F.lit(default_crs))),
    )
    with_datum = derive_columns(
        _with_crs_constants(wkt_df),
        datum=r"""nullif(regexp_extract(wkt, r'datum\s*\[\s*"([^"]*)"'), '')""",
        listed=r"split(nullif(regexp_extract(wkt, r'towgs84\s*\[([^\]]*)'), ''), ',')",
    )
    overrides = [
        F.when(F.col("datum") == name.lower(), _helmert_to_array(values))
        for name, values in (datums or {}).items()
    ]
    is_grs80_sql = f"crs.semi_major = {GRS80[0]} AND abs(2 * crs.n / (1 + crs.n) - {GRS80[1]}D) < 1e-10"
    shifts = {
        "given": F.coalesce(*overrides, F.lit(None).cast("array<double>")),
        "stated": F.expr(
            "transform(IF(size(listed) = 3, listed || array_repeat('0', 4), listed), v -> try_cast(v AS DOUBLE))"
        ),
        "none": F.when(
            F.col("datum").rlike("^(d_)?wgs.?(19)?84$"),
            _helmert_to_array(HelmertTransform()),
        ),
        "default": F.when(F.expr(is_grs80_sql), _helmert_to_array(helmert)),
    }
    with_shift = derive_columns(
        with_datum,
        helmert=F.coalesce(*shifts.values()),
        shift=F.coalesce(
            *(F.when(values.isNotNull(), name) for name, values in shifts.items())
        ),
    )
    valid_helmert_sql = (
        "size(helmert) = 7 AND forall(helmert, v -> abs(v) < double('inf'))"
    )
    reason_sql = f"""CASE WHEN method IS NULL THEN 'unsupported_crs' WHEN sound IS NOT TRUE THEN 'bad_parameters'
        WHEN ({valid_helmert_sql}) IS NOT TRUE THEN 'unknown_datum' END"""
    # Materialise as a table so that later joins do not infer constraints from the parsing expressions.
    return scratch_table(
        project(
            with_shift,
            "crs_wkt",
            "method",
            "datum",
            "shift",
            "crs",
            "helmert",
            reason=reason_sql,
        )
    )


class ConversionResult(NamedTuple):
    """The ``vertices`` in WGS 84, and the ``layers`` with their coordinate system and any rejection ``reason``."""

    vertices: DataFrame
    layers: DataFrame


def layers_to_wgs84(
    features: DataFrame, systems: DataFrame, layer: str = "outline_name"
) -> ConversionResult:
    """Reproject features using ``systems`` from :func:`parse_coordinate_systems`. ``layer`` names the layer key column.

    Conversion is all-or-nothing per layer. A layer with an out-of-range vertex, as when metres are
    labelled as degrees, is rejected as ``off_the_map``. Output longitudes are between -180 and 180.
    """
    systems = broadcast_if_small(systems)
    with_crs = scratch_table(
        null_safe_join(features, systems, ["crs_wkt"]).drop("crs_wkt")
    )
    valid_features = derive_columns(
        with_crs.filter("reason IS NULL"),
        semi_major="crs.semi_major",
        flattening="2 * crs.n / (1 + crs.n)",
    )

    def invert_projection(method: str) -> DataFrame:
        method_features = valid_features.filter(F.col("method") == method).drop(
            "method", "datum", "shift", "reason"
        )
        return PROJECTION_METHODS[method].invert(explode_vertices(method_features))

    used_methods = sorted(
        row.method for row in valid_features.select("method").distinct().collect()
    ) or ["geographic"]
    points = derive_columns(
        union_all(map(invert_projection, used_methods)),
        on_earth="(abs(lat) <= 90 AND abs(lon) <= 540) IS TRUE",
    )
    points = scratch_table(shift_to_wgs84(points, "helmert").drop("helmert"))

    out_of_range = project(points.filter("NOT on_earth"), layer, reason="'off_the_map'")
    errors_by_layer = out_of_range.union(
        drop_null_rows(with_crs, "reason").select(layer, "reason")
    ).groupBy(layer)
    rejected_layers = checkpoint(errors_by_layer.agg(F.min("reason").alias("reason")))
    return ConversionResult(
        null_safe_join(points.drop("on_earth"), rejected_layers, [layer], "left_anti"),
        null_safe_join(
            with_crs.select(layer, "method", "datum", "shift").distinct(),
            rejected_layers,
            [layer],
            "left",
        ),
    )
