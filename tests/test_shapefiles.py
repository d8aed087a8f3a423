"""Tests for shapefile ingestion and the conversion of projected coordinates to longitude and latitude."""

from __future__ import annotations

import numpy as np
from pytest import approx

from fenscope.geo.outlines import build_outlines, explode_vertices
from fenscope.geo.projection import DEFAULT_CRS
from fenscope.plans import ingest, steps
from fenscope.schema import TABLE_SCHEMAS, check_schema
from fenscope.sources.store import Store
from tests.builders import append_rows, make_box, make_df, collect_sorted_rows
from tests.file_builders import write_files, make_shapefile

_RINGS = [make_box(0, 0, 4, 3), make_box(1, 1, 2, 2)[:-1]]
_LAYER = make_shapefile([_RINGS, None, [[(7, 8)]]])

# Several of these layers are deliberately malformed.
_FILES = {
    "a b/marsh.shp": _LAYER,
    "a b/marsh.prj": b'GEOGCS["degrees"]',
    "feet.shp": make_shapefile([[[(830_000, 835_000)]]], shape_type=15) + b"trailing",
    "other.shp": make_shapefile([[[(1, 1)]]], shape_type=25),
    "other.prj": DEFAULT_CRS.replace("Transverse_Mercator", "Cassini").encode(),
    "cut.shp": _LAYER[:-8],
    "lines.shp": make_shapefile([_RINGS], shape_type=3),
    "overrun.shp": _LAYER[:148] + b"\xff" + _LAYER[149:],
    "orphan.dbf": b"table",
}
_EXPECTED_REJECTIONS = [
    ("cut.shp", "cut_off"),
    ("lines.shp", "not_polygon"),
    ("orphan.shp", "missing_shp"),
    ("overrun.shp", "malformed"),
]


def test_features_round_trip(spark, tmp_path):
    out_dir = str(tmp_path / "out")
    result_df = ingest.read_polygon_layers(
        spark, write_files(tmp_path / "in", _FILES), out_dir
    )
    assert collect_sorted_rows(result_df.drop("file_path", "crs_wkt")) == [
        ("feet", 1, 1, 1, 830_000, 830_000, 835_000, 835_000),
        ("marsh", 1, 2, 9, 0, 4, 0, 3),
        ("marsh", 2, 0, 0, None, None, None, None),
        ("marsh", 3, 1, 1, 7, 7, 8, 8),
        ("other", 1, 1, 1, 1, 1, 1, 1),
    ]
    features_df = check_schema(
        Store(spark, out_dir).read("polygon_features"),
        TABLE_SCHEMAS["boundary_features"],
        "",
    )
    first_feature = features_df.filter(
        "outline_name = 'marsh' AND feature_id = 1"
    ).first()
    assert [
        [tuple(vertex) for vertex in ring] for ring in first_feature.rings
    ] == _RINGS
    assert first_feature.crs_wkt == 'GEOGCS["degrees"]'
    assert (
        collect_sorted_rows(Store(spark, out_dir).read("rejected_layers"))
        == _EXPECTED_REJECTIONS
    )


def test_layers_convert_to_outlines_in_drawing_order(spark, tmp_path):
    out_dir = str(tmp_path / "out")
    result_df = ingest.shapefile_outlines(
        spark, write_files(tmp_path / "in", _FILES), out_dir
    )
    assert collect_sorted_rows(
        result_df.filter("outline_name != 'marsh_11'"), "outline_name", "lon", "lat"
    ) == [("feet_11", approx(-80.46788156, abs=1e-8), approx(26.62989162, abs=1e-8))]
    vertices = Store(spark, out_dir).lookup("shapefile_outlines", "marsh_11").collect()
    assert [(row.lon, row.lat) for row in vertices] == [*_RINGS[0], *_RINGS[1], (7, 8)]
    rejected = collect_sorted_rows(Store(spark, out_dir).read("rejected_layers"))
    assert rejected == sorted([*_EXPECTED_REJECTIONS, ("other.shp", "unsupported_crs")])

    updated_files = {
        "marsh.shp": make_shapefile([[[(1, 2)]]]),
        "marsh.prj": _FILES["a b/marsh.prj"],
    }
    updated_df = ingest.shapefile_outlines(
        spark, write_files(tmp_path / "later", updated_files), out_dir
    )
    assert collect_sorted_rows(updated_df, "outline_name", "file_path") == [
        ("feet_11", "feet.shp"),
        ("marsh_11", "marsh.shp"),
    ]


def test_vertex_points_include_crs_and_unit(spark, tmp_path):
    crs_cases = enumerate([None, 'GEOGCS["degrees"]', "unknown"])
    features = [
        {"outline_name": "o", "feature_id": n, "rings": [[(n, 5)]], "crs_wkt": crs}
        for n, crs in crs_cases
    ]
    points_df = steps.vertex_points(
        spark, append_rows(tmp_path, boundary_features=features)
    )
    assert collect_sorted_rows(
        points_df, "x", "y", "crs_kind", "central_meridian", "unit_m"
    ) == [
        (0, 5, "transverse_mercator", -81, approx(1200 / 3937)),
        (1, 5, "geographic", None, None),
        (2, 5, None, None, None),
    ]


def test_explode_vertices_preserves_sequence_in_long_ring(spark):
    feature = {
        "outline_name": "o",
        "feature_id": 1,
        "rings": [[], [(i, -i) for i in range(9000)]],
    }
    vertices_df = explode_vertices(make_df(spark, "boundary_features", [feature]))
    assert collect_sorted_rows(vertices_df, "ring_id", "vertex_seq", "x", "y") == [
        (1, i, i, -i) for i in range(9000)
    ]


def _exact_grid_position(
    lon: float, lat: float, semi_major: float, flattening: float
) -> complex:
    """Return transverse Mercator ``northing + i * easting``, computed as the meridian arc at complex latitude."""
    e = np.sqrt(flattening * (2 - flattening))
    phi = np.radians(lat)
    isometric = (
        np.arctanh(np.sin(phi)) - e * np.arctanh(e * np.sin(phi)) + 1j * np.radians(lon)
    )
    for _ in range(20):
        phi = np.arcsin(np.tanh(isometric + e * np.arctanh(e * np.sin(phi))))
    nodes, weights = np.polynomial.legendre.leggauss(40)
    curvature = (1 - (e * np.sin(phi * (nodes + 1) / 2)) ** 2) ** -1.5
    return semi_major * (1 - e * e) * phi / 2 * (weights @ curvature)


def test_inverse_projection_uses_per_layer_crs_parameters(spark):
    coordinates = [(lon, lat) for lon in (-7, 0.5, 6) for lat in (-60, -0.1, 27, 75)]
    features = []
    for feature_id, (semi_major, inverse_flattening, unit_m) in enumerate(
        [(6378206.4, 294.9786982, 0.3048), (6371000, 0, 1)]
    ):
        crs = f"""PROJCS["grid", GEOGCS["g", DATUM["d", SPHEROID["s, 1866", {semi_major}, {inverse_flattening}]],
            UNIT["Degree", 0.0174532925199433]], PROJECTION["Transverse_Mercator"],
            PARAMETER["latitude_of_origin", -12.5], PARAMETER["central_meridian", 21],
            PARAMETER["scale_factor", 0.9996], PARAMETER["false_easting", 5E5],
            PARAMETER["false_northing", -2000], UNIT["u", {unit_m}]]"""
        ellipsoid = (semi_major, inverse_flattening and 1 / inverse_flattening)
        origin = _exact_grid_position(0, -12.5, *ellipsoid)
        projected = [
            (_exact_grid_position(*lon_lat, *ellipsoid) - origin) * 0.9996 / unit_m
            for lon_lat in coordinates
        ]
        ring = [(z.imag + 500_000, z.real - 2000) for z in projected]
        features.append(
            {
                "outline_name": "o",
                "feature_id": feature_id,
                "rings": [ring],
                "crs_wkt": crs,
            }
        )
    features.append(
        {
            **features[0],
            "feature_id": 9,
            "crs_wkt": crs.replace("scale_factor", "other"),
        }
    )

    vertices_df, unsupported_df = build_outlines(
        make_df(spark, "boundary_features", features)
    )
    actual = [
        row[2:]
        for row in collect_sorted_rows(
            vertices_df, "feature_id", "vertex_seq", "lon", "lat"
        )
    ]
    np.testing.assert_allclose(
        actual, np.add(coordinates * 2, (21, 0)), rtol=0, atol=1e-10
    )
    assert collect_sorted_rows(unsupported_df, "feature_id") == [(9,)]
