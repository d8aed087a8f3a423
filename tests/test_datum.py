"""Test the Cassini projection and Helmert datum shift against published examples and numerical integration."""

from __future__ import annotations

import math

import numpy as np
from pytest import approx

from fenscope.geo import datum
from fenscope.plans import ingest
from fenscope.sources.store import Store
from tests.builders import append_rows, make_box, make_df, collect_sorted_rows


def _make_cassini_wkt(
    semi_major, inverse_flattening, lon, lat, false_origin=(0, 0), scale=1.0, unit=1.0
):
    return (
        f'PROJCS["grid",GEOGCS["g",DATUM["d",SPHEROID["s",{semi_major},{inverse_flattening}]],UNIT["Degree",0.01745]],'
        f'PROJECTION["Cassini"],PARAMETER["False_Easting",{false_origin[0]}],'
        f'PARAMETER["False_Northing",{false_origin[1]}],PARAMETER["Central_Meridian",{lon}],'
        f'PARAMETER["Scale_Factor",{scale}],PARAMETER["Latitude_Of_Origin",{lat}],UNIT["u",{unit}]]'
    )


def _convert_to_wgs84(spark, crs, points, helmert=datum.HelmertTransform()):
    features_df = make_df(
        spark,
        "boundary_features",
        [{"outline_name": "a", "feature_id": 1, "rings": [points], "crs_wkt": crs}],
    )
    return datum.outlines_to_wgs84(features_df, helmert)[0]


def _collect_positions(vertices_df):
    return np.array(collect_sorted_rows(vertices_df, "vertex_seq", "lon", "lat"))[:, 1:]


def _geodesic_destination(lon, lat, bearing, distance_m):
    """Return the endpoint of a WGS 84 geodesic using Runge-Kutta (RK4) integration. Angles are in degrees."""
    semi_major = datum.WGS84[0]
    ecc_squared = 1 - (1 - datum.WGS84[1]) ** 2

    def compute_derivatives(state):
        _, phi, azimuth = state
        w = math.sqrt(1 - ecc_squared * math.sin(phi) ** 2)
        lon_rate = math.sin(azimuth) * w / (semi_major * math.cos(phi))
        return np.array(
            [
                lon_rate,
                math.cos(azimuth) * w**3 / (semi_major * (1 - ecc_squared)),
                lon_rate * math.sin(phi),
            ]
        )

    state, step = np.radians([lon, lat, bearing]), distance_m / 200
    for _ in range(200):
        k1 = compute_derivatives(state)
        k2 = compute_derivatives(state + step / 2 * k1)
        k3 = compute_derivatives(state + step / 2 * k2)
        state = state + step / 6 * (
            k1 + 2 * k2 + 2 * k3 + compute_derivatives(state + step * k3)
        )
    return np.degrees(state[:2])


def test_inverse_cassini_matches_geodesic_integration(spark):
    offsets_m = [
        (0, 0),
        (57_000, 180_000),
        (-300_000, -4_000_000),
        (2_000_000, 3_500_000),
    ]
    crs = _make_cassini_wkt(
        6378137, 298.257223563, -81, 24.5, (1000, -50), scale=0.9999, unit=0.3048
    )
    result_df = _convert_to_wgs84(
        spark,
        crs,
        [(1000 + x * 0.9999 / 0.3048, -50 + y * 0.9999 / 0.3048) for x, y in offsets_m],
    )
    assert _collect_positions(result_df) == approx(
        np.array(
            [
                _geodesic_destination(*_geodesic_destination(-81, 24.5, 0, y), 90, x)
                for x, y in offsets_m
            ]
        ),
        abs=1e-8,
    )
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_wgs72_datum_shift_matches_published_example(spark):
    # Worked example of the position-vector convention from IOGP Guidance Note 7-2, published to 0.001 arcseconds.
    crs = 'GEOGCS["WGS 72",DATUM["d",SPHEROID["s",6378135,298.26]]]'
    result_df = _convert_to_wgs84(
        spark,
        crs,
        [(4, 55)],
        datum.HelmertTransform(shift_z=4.5, turn_z=0.554, scale_ppm=0.219),
    )
    assert _collect_positions(result_df)[0] == approx(
        [4 + 0.554 / 3600, 55 + 0.090 / 3600], abs=0.0005 / 3600
    )


def test_helmert_translations_and_rotations_at_equator(spark):
    degrees_per_metre = math.degrees(1 / datum.WGS84[0])
    lat_scale = 1 / (1 - datum.WGS84[1]) ** 2
    result_df = _convert_to_wgs84(
        spark,
        'GEOGCS["degrees"]',
        [(0, 0), (90, 0)],
        datum.HelmertTransform(1, 2, 3, 0.4, -0.5, 0.6),
    )
    expected = [
        (
            2 * degrees_per_metre + 0.6 / 3600,
            (3 * degrees_per_metre + 0.5 / 3600) * lat_scale,
        ),
        (
            90 - degrees_per_metre + 0.6 / 3600,
            (3 * degrees_per_metre + 0.4 / 3600) * lat_scale,
        ),
    ]
    assert _collect_positions(result_df) == approx(np.array(expected), abs=1e-9)


def test_features_with_unsupported_crs_are_quarantined(spark, tmp_path):
    crs_wkts = [
        None,
        _make_cassini_wkt(6378137, 298.257222101, -81, 24),
        'PROJCS["p",PROJECTION["Albers"]]',
    ]
    features = [
        {
            "outline_name": "a",
            "feature_id": n,
            "rings": [make_box(0, 0, 9, 9)],
            "crs_wkt": crs,
        }
        for n, crs in enumerate(crs_wkts)
    ]
    store = Store(spark, str(tmp_path / "out"))
    ingest.outlines_to_wgs84(
        spark, append_rows(tmp_path, boundary_features=features), store.folder
    )
    vertex_keys = [
        (row.feature_id, row.vertex_seq)
        for row in store.lookup("wgs84_outlines", "a").collect()
    ]
    assert vertex_keys == [
        (feature_id, vertex_seq) for feature_id in (0, 1) for vertex_seq in range(5)
    ]
    assert collect_sorted_rows(
        store.read("unshifted_features"), "feature_id", "reason"
    ) == [(2, "unsupported_crs")]
