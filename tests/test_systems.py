"""Test CRS parsing and reprojection against published examples and each projection's defining properties."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pytest import approx

from fenscope.geo import datum, systems
from fenscope.operators.frames import null_safe_join, union_all
from fenscope.plans import ingest
from fenscope.runtime import checkpoint
from fenscope.sources.store import Store
from fenscope.sources.tables import read_table
from tests.builders import assert_same_rows, make_box, make_df, collect_sorted_rows
from tests.file_builders import write_files, make_shapefile

CLARKE = "6378206.4,294.9787"
BESSEL = "6377397.155,299.15281"
GRS = "6378137,298.257222101"
WGS = "6378137,298.257223563"
US_FOOT = 1200 / 3937


def dms_to_degrees(degrees, minutes=0, seconds=0.0):
    return degrees + minutes / 60 + seconds / 3600


def make_geographic_wkt(
    spheroid=WGS, name="d", shift="", meridian=0, unit=math.pi / 180
):
    return f'GEOGCS["g",DATUM["{name}",SPHEROID["s",{spheroid}]{shift}],PRIMEM["p",{meridian}],UNIT["u",{unit}]]'


def make_projected_wkt(
    projection, spheroid, lon, lat, false_origin=(0, 0), unit=1, base=None, **others
):
    params = {"Central_Meridian": lon, "Latitude_Of_Origin": lat, **others}
    params |= dict(zip(("False_Easting", "False_Northing"), false_origin))
    params_wkt = "".join(
        f'PARAMETER["{name}",{value}],' for name, value in params.items()
    )
    return f'PROJCS["p",{base or make_geographic_wkt(spheroid)},PROJECTION["{projection}"],{params_wkt}UNIT["u",{unit}]]'


def make_conic_wkt(projection, spheroid, lon, lat, parallel_1, parallel_2, *args):
    return make_projected_wkt(
        projection,
        spheroid,
        lon,
        lat,
        *args,
        Standard_Parallel_1=parallel_1,
        Standard_Parallel_2=parallel_2,
    )


def make_borneo_wkt(projection, false_origin):
    angles = {
        "azimuth": dms_to_degrees(53, 18, 56.9537),
        "rectified_grid_angle": dms_to_degrees(53, 7, 48.3685),
    }
    return make_projected_wkt(
        projection,
        "6377298.556,300.8017",
        115,
        4,
        false_origin,
        scale_factor=0.99984,
        **angles,
    )


AMERSFOORT = (dms_to_degrees(5, 23, 15.5), dms_to_degrees(52, 9, 22.178))

# Worked examples from IOGP Guidance Note 7-2 and, for Albers, Snyder (1987): (WKT, projected point, expected lon/lat).
PUBLISHED_EXAMPLES = {
    "two parallels": (
        make_conic_wkt(
            "Lambert_Conformal_Conic",
            CLARKE,
            -99,
            dms_to_degrees(27, 50),
            dms_to_degrees(28, 23),
            dms_to_degrees(30, 17),
            (2e6, 0),
            US_FOOT,
        ),
        (2963503.91, 254759.80),
        (-96, 28.5),
    ),
    "one parallel": (
        make_projected_wkt(
            "Lambert_Conformal_Conic_1SP", CLARKE, -77, 18, (250000, 150000)
        ),
        (255966.58, 142493.51),
        (-dms_to_degrees(76, 56, 37.26), dms_to_degrees(17, 55, 55.8)),
    ),
    "albers": (
        make_conic_wkt("Albers", CLARKE, -96, 23, 29.5, 45.5),
        (1885472.7, 1535925.0),
        (-75, 35),
    ),
    "scaled mercator": (
        make_projected_wkt(
            "Mercator_1SP", BESSEL, 110, 0, (3900000, 900000), scale_factor=0.997
        ),
        (5009726.58, 569150.82),
        (120, -3),
    ),
    "secant mercator": (
        make_projected_wkt("Mercator", "6378245,298.3", 51, 0, Standard_Parallel_1=42),
        (165704.29, 5171848.07),
        (53, 53),
    ),
    "web": (
        make_projected_wkt("Mercator_Auxiliary_Sphere", WGS, 0, 0),
        (-11169055.58, 2.8e6),
        (-dms_to_degrees(100, 20), dms_to_degrees(24, 22, 54.433)),
    ),
    "web by name": (
        make_projected_wkt("Mercator_1SP", WGS, 0, 0).replace(
            'PROJCS["p"', 'PROJCS["WGS 84 / Pseudo-Mercator"'
        ),
        (-11169055.58, 2.8e6),
        (-dms_to_degrees(100, 20), dms_to_degrees(24, 22, 54.433)),
    ),
    "azimuthal": (
        make_projected_wkt(
            "Lambert_Azimuthal_Equal_Area", GRS, 10, 52, (4321000, 3210000)
        ),
        (3962799.45, 2999718.85),
        (5, 50),
    ),
    "stereographic": (
        make_projected_wkt(
            "Double_Stereographic",
            BESSEL,
            *AMERSFOORT,
            (155000, 463000),
            scale_factor=0.9999079,
        ),
        (196105.283, 557057.739),
        (6, 53),
    ),
    "oblique from the centre": (
        make_borneo_wkt(
            "Hotine_Oblique_Mercator_Azimuth_Center", (590476.87, 442857.65)
        ),
        (679245.73, 596562.78),
        (dms_to_degrees(115, 48, 19.8196), dms_to_degrees(5, 23, 14.1129)),
    ),
    "oblique from the node": (
        make_borneo_wkt("Hotine_Oblique_Mercator", (0, 0)),
        (679245.73, 596562.78),
        (dms_to_degrees(115, 48, 19.8196), dms_to_degrees(5, 23, 14.1129)),
    ),
    "transverse": (
        make_projected_wkt(
            "Gauss_Kruger",
            "6377563.396,299.32496",
            -2,
            49,
            (400000, -100000),
            Scale_Factor=0.9996012717,
        ),
        (577274.99, 69740.50),
        (0.5, 50.5),
    ),
}

# Projection aspects not covered by the published examples. All use WGS 84 with the origin at 20 degrees east.
CONFORMAL_SYSTEMS = {
    "southern cone": make_conic_wkt(
        "Lambert_Conformal_Conic_2SP", WGS, 20, -32, -28, -36
    ),
    "southern stereographic": make_projected_wkt("Oblique_Stereographic", WGS, 20, -40),
    "westward oblique": make_projected_wkt(
        "Hotine_Oblique_Mercator_Azimuth_Center", WGS, 20, -57, azimuth=323.13
    ),
    "eastward oblique": make_projected_wkt(
        "Hotine_Oblique_Mercator_Azimuth_Center", WGS, 20, 47, azimuth=90
    ),
}
EQUAL_AREA_SYSTEMS = {
    "southern albers": make_conic_wkt("Albers_Conic_Equal_Area", WGS, 20, 0, -18, -36),
    "tangent albers": make_conic_wkt("Albers", WGS, 20, 30, 40, 40),
    "polar azimuthal": make_projected_wkt("Lambert_Azimuthal_Equal_Area", WGS, 20, -90),
    "equatorial azimuthal": make_projected_wkt(
        "Lambert_Azimuthal_Equal_Area", WGS, 20, 0
    ),
}
STEP = 50.0
STENCIL_POINTS = [
    (7e5 + dx, -9e5 + dy)
    for dx, dy in ((0, 0), (STEP, 0), (-STEP, 0), (0, STEP), (0, -STEP))
]

GRADS_WKT = make_geographic_wkt(meridian=2.33722917, unit=math.pi / 200)
ORIGIN_CASES = {
    "grads": (GRADS_WKT, (10, 50), (11.33722917, 45)),
    "grid in grads": (
        make_projected_wkt(
            "Lambert_Conformal_Conic", WGS, 0, 52, (6, 2), base=GRADS_WKT
        ),
        (6, 2),
        (2.33722917, 46.8),
    ),
    "sphere": (
        make_projected_wkt("Lambert_Azimuthal_Equal_Area", "1,0", 0, 0),
        (0, 1),
        (0, 60),
    ),
    "spaced": (
        "\ufeff"
        + make_projected_wkt("Albers", WGS, 7, 9).replace(",", " ,\n ")
        + ',VERTCS["v",UNIT["u",0]]',
        (0, 0),
        (7, 9),
    ),
    "apex": (
        make_conic_wkt("Lambert_Conformal_Conic", WGS, 4, 90, 49, 51),
        (0, 0),
        (4, 90),
    ),
}


@pytest.fixture(scope="module")
def inverted(spark):
    """Return each case's points inverse-projected to lon/lat degrees on the source datum."""
    cases = {
        name: (wkt, [point])
        for name, (wkt, point, _) in (PUBLISHED_EXAMPLES | ORIGIN_CASES).items()
    }
    cases |= {
        name: (wkt, [*STENCIL_POINTS, (0, 0)])
        for name, wkt in (CONFORMAL_SYSTEMS | EQUAL_AREA_SYSTEMS).items()
    }
    rows = [
        (name, i, wkt, *map(float, xy))
        for name, (wkt, points) in cases.items()
        for i, xy in enumerate(points)
    ]
    points_df = spark.createDataFrame(
        rows, "name string, place int, crs_wkt string, x double, y double"
    )
    joined_df = checkpoint(
        null_safe_join(
            points_df, systems.parse_coordinate_systems(points_df), ["crs_wkt"]
        )
    )
    assert joined_df.filter("reason != 'unknown_datum'").isEmpty()
    lon_lat_df = union_all(
        method.invert(joined_df.filter(joined_df.method == name))
        for name, method in systems.PROJECTION_METHODS.items()
    )
    assert "Python" not in lon_lat_df._jdf.queryExecution().executedPlan().toString()
    rows = collect_sorted_rows(lon_lat_df, "name", "place", "lon", "lat")
    return {
        name: np.array([row[2:] for row in rows if row[0] == name]) for name in cases
    }


@pytest.mark.parametrize("name", PUBLISHED_EXAMPLES)
def test_inverse_projection_matches_published_examples(inverted, name):
    # Snyder's Albers example is rounded to a decimetre and the others to a centimetre, so it needs a looser tolerance.
    assert inverted[name][0] == approx(
        PUBLISHED_EXAMPLES[name][2], abs=1e-6 if name == "albers" else 1e-7
    )


@pytest.mark.parametrize("name", ORIGIN_CASES)
def test_handles_units_prime_meridians_and_edge_cases(inverted, name):
    assert inverted[name][0] == approx(ORIGIN_CASES[name][2], abs=1e-9)


@pytest.mark.parametrize("name", CONFORMAL_SYSTEMS | EQUAL_AREA_SYSTEMS)
def test_projections_preserve_angles_or_areas(inverted, name):
    (_, phi), east, west, north, south, origin = np.radians(inverted[name])
    eccentricity_sq = 1 - (1 - datum.WGS84[1]) ** 2
    w = math.sqrt(1 - eccentricity_sq * math.sin(phi) ** 2)
    jacobian_scale = (
        datum.WGS84[0]
        * np.array([math.cos(phi) / w, (1 - eccentricity_sq) / w**3])
        / (2 * STEP)
    )
    (a, c), (b, d) = (east - west) * jacobian_scale, (north - south) * jacobian_scale
    assert math.degrees(origin[0]) == approx(20)
    if name in CONFORMAL_SYSTEMS:
        assert (a, b) == approx((d, -c), abs=1e-8) and a == approx(1, abs=0.05)
    else:
        assert a * d - b * c == approx(1, abs=1e-8)


def test_each_crs_gets_datum_shift_or_rejection_reason(spark):
    expected_shifts = {
        None: ("default", list(datum.SURVEY_DATUM_SHIFT), None),
        make_geographic_wkt(name="D_WGS_1984"): ("none", [0] * 7, None),
        make_geographic_wkt(CLARKE, shift=",TOWGS84[-8, 160,176]"): (
            "stated",
            [-8, 160, 176, 0, 0, 0, 0],
            None,
        ),
        make_geographic_wkt(GRS, shift=",TOWGS84[1,2,3,4,5,6,7]"): (
            "stated",
            [1, 2, 3, 4, 5, 6, 7],
            None,
        ),
        make_geographic_wkt(CLARKE, "O'Hara", ",TOWGS84[1,2,3]"): (
            "given",
            [9, 0, 0, 0, 0, 0, 0],
            None,
        ),
        make_geographic_wkt(CLARKE): (None, None, "unknown_datum"),
        make_geographic_wkt(shift=",TOWGS84[1,2]"): ("stated", [1, 2], "unknown_datum"),
    }
    expected_rejections = {
        "": "unsupported_crs",
        make_projected_wkt("Krovak", WGS, 0, 0): "unsupported_crs",
        make_projected_wkt("Transverse_Mercator", WGS, 0, 0)[:-1]
        + ',AXIS["Y",WEST],AXIS["X",SOUTH]]': "unsupported_crs",
        'PROJCS["p",PROJECTION["Albers"]]': "bad_parameters",
        make_conic_wkt("Albers", WGS, 0, 0, 30, -30): "bad_parameters",
        make_projected_wkt("Mercator", WGS, 0, 0, scale_factor=0): "bad_parameters",
        make_projected_wkt("Mercator", WGS, 0, 0, ("five", 0)): "bad_parameters",
        make_projected_wkt("Cassini", WGS, 0, 91): "bad_parameters",
    }
    wkt_df = spark.createDataFrame(
        [(wkt,) for wkt in [*expected_shifts, *expected_rejections] * 2],
        "crs_wkt string",
    )
    crs_rows = systems.parse_coordinate_systems(
        wkt_df, datums={"o'HARA": datum.HelmertTransform(9)}
    ).collect()
    assert len(crs_rows) == len(expected_shifts | expected_rejections)
    assert {
        row.crs_wkt: (row.shift, row.helmert, row.reason)
        for row in crs_rows
        if row.crs_wkt in expected_shifts
    } == expected_shifts
    assert {
        row.crs_wkt: row.reason
        for row in crs_rows
        if row.crs_wkt in expected_rejections
    } == expected_rejections


def test_survey_crs_reprojection_matches_outlines_to_wgs84(spark, sample_dir):
    features_df = read_table(spark, sample_dir, "boundary_features")
    reprojected = systems.layers_to_wgs84(
        features_df, systems.parse_coordinate_systems(features_df)
    )
    assert_same_rows(
        reprojected.vertices, datum.outlines_to_wgs84(features_df)[0].toArrow()
    )
    empty_df = make_df(spark, "boundary_features", [])
    assert all(
        df.isEmpty()
        for df in systems.layers_to_wgs84(
            empty_df, systems.parse_coordinate_systems(empty_df)
        )
    )


@pytest.mark.parametrize("split_bytes", [1 << 20, 300])
def test_reprojects_folder_of_mixed_crs_shapefiles(spark, tmp_path, split_bytes):
    line = [(0, 0), (111319.49079327357, 0)]
    layers = {
        "shore": (
            make_shapefile([[line]] * 5, shape_type=3),
            make_projected_wkt(
                "Mercator", WGS, 179.5, 0, base=make_geographic_wkt(name="WGS_1984")
            ),
        ),
        "older": (
            make_shapefile([[[(4, 55)]]]),
            make_geographic_wkt("6378135,298.26", "WGS_1972"),
        ),
        "mislabelled": (
            make_shapefile([[make_box(0, 0, 1, 1)], [make_box(5e5, 2e6, 6e5, 3e6)]]),
            make_geographic_wkt(),
        ),
        "unknown": (make_shapefile([[line]]), make_geographic_wkt(CLARKE)),
        "points": (make_shapefile([], shape_type=1), make_geographic_wkt()),
    }
    files = {f"{name}.shp": shp_bytes for name, (shp_bytes, _) in layers.items()}
    input_dir = write_files(
        tmp_path / "in",
        files | {f"{name}.prj": wkt.encode() for name, (_, wkt) in layers.items()},
    )
    store = Store(spark, str(tmp_path / "out"))
    datum_shifts = ["WGS_1972=0,0,4.5,0,0,0.554,0.219"]
    result_df = ingest.layers_to_wgs84(
        spark, input_dir, store.folder, datums=datum_shifts, split_bytes=split_bytes
    )

    assert result_df.count() == 11
    assert [
        row.lon for row in store.lookup("wgs84_layers", "shore").collect()
    ] == approx([179.5, -179.5] * 5)
    shifted_points = collect_sorted_rows(
        store.lookup("wgs84_layers", "older"), "lon", "lat"
    )
    assert shifted_points == [
        approx(
            (dms_to_degrees(4, 0, 0.554), dms_to_degrees(55, 0, 0.090)),
            abs=dms_to_degrees(0, 0, 0.0005),
        )
    ]
    expected_rejections = {
        "mislabelled.shp": "off_the_map",
        "points.shp": "not_polygon",
        "unknown.shp": "unknown_datum",
    }
    assert (
        dict(collect_sorted_rows(store.read("rejected_layers"))) == expected_rejections
    )
    valid_systems = collect_sorted_rows(
        store.read("layer_systems").filter("reason IS NULL"), "method", "shift"
    )
    assert valid_systems == [("geographic", "given"), ("mercator", "none")]


def test_malformed_datum_shift_fails_fast(spark):
    with pytest.raises(ValueError, match="three or seven"):
        ingest.layers_to_wgs84(spark, "nowhere", datums=["old=1,2"])
