"""Test spatial operators against brute-force references and shapes with known results."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pytest import approx

from fenscope.geo import contours, kriging, overlay, simplify
from fenscope.geo.lattice import Lattice, build_support_points
from fenscope.plans import spatial
from fenscope.runtime import checkpoint
from tests.builders import (
    SMALL_GROUP_SETTINGS,
    append_rows,
    assert_same_rows,
    make_irregular_ring,
    make_box,
    run_sql_definition,
    make_catalog_entry,
    make_df,
    points_in_polygon,
    make_ring_rows,
    collect_sorted_rows,
    settings,
    make_visit,
    make_visits_df,
)

_HECTARES_PER_SQUARE_DEGREE = 111_195**2 / 10_000


def _make_map_inputs(spark, rows, rings):
    vertices = [
        v
        for ring_id, points in enumerate(rings)
        for v in make_ring_rows("o", points, number=ring_id)
    ]
    return (
        make_visits_df(spark, rows),
        make_df(spark, "region_catalog", [make_catalog_entry(1, "QA1_1", "o")]),
        make_df(spark, "outline_points", vertices),
    )


def test_vegetation_beds_connect_across_antimeridian(spark, tmp_path, either_route):
    positions = np.random.default_rng(2).permutation(400).tolist()
    rows = [
        make_visit(
            i,
            "1",
            lat_dd=0.001 * (position % 2),
            long_dd=(359.5 + 0.004 * position) % 360 - 180,
        )
        for i, position in enumerate(positions)
        if position != 300
    ]
    beds_df = spatial.vegetation_beds(spark, append_rows(tmp_path, site_visits=rows))
    assert collect_sorted_rows(beds_df.groupBy("bed_size").count()) == [
        (99, 99),
        (300, 300),
    ]


@pytest.mark.parametrize(
    "name", ["distance_to_outline", "visits_in_outlines", "colonisation_distance"]
)
def test_multilevel_tree_search_matches_sql_definition(spark, tmp_path, name):
    rng = np.random.default_rng(3)
    rows = [
        make_visit(
            i, [rng.integers(2), i % 97 == 0], site=f"S{i // 2}", survey_number=i % 2
        )
        | {"lat_dd": 60 + rng.normal(0, 0.3), "long_dd": rng.normal(0, 0.3)}
        for i in range(1400)
    ]
    outlines = make_ring_rows(
        "o", make_irregular_ring(0, 60, 0.4, 700)
    ) + make_ring_rows("o", make_irregular_ring(0, 60, 0.1, 9) * 3, number=1)
    outlines += make_ring_rows("o", make_irregular_ring(0.2, 60, 0.05, 7) * 2, number=2)
    data_dir = append_rows(
        tmp_path,
        site_visits=rows,
        region_catalog=[make_catalog_entry(1, "QA1_1", "o")],
        outline_points=outlines,
    )
    assert_same_rows(
        getattr(spatial, name)(spark, data_dir), run_sql_definition(name, data_dir)
    )


def _douglas_peucker(points: list[complex], first: int, last: int) -> set[int]:
    def distance_to_segment(i: int) -> float:
        segment = points[last] - points[first]
        offset = points[i] - points[first]
        return abs(
            offset
            - (min(max((offset / segment).real, 0), 1) * segment if segment else 0)
        )

    pivot = max(range(first + 1, last), key=distance_to_segment, default=None)
    if pivot is None or distance_to_segment(pivot) <= 0.0002:
        return {first, last}
    return _douglas_peucker(points, first, pivot) | _douglas_peucker(
        points, pivot, last
    )


def test_simplification_matches_recursive_douglas_peucker(spark, either_route):
    irregular_ring = make_irregular_ring(-80, 26, 0.002, 30)
    plateau = [(0, 0), (1, 2**-12), (2, 2**-12), (3, 0)]
    shapes = [
        irregular_ring,
        [*irregular_ring, irregular_ring[0]],
        [(1, 1)],
        [(1, 1)] * 9,
        [(i, 0) for i in range(20)],
        plateau,
    ]
    shapes.append(irregular_ring[::4] * 12)
    vertices = [
        v
        for n, points in enumerate(shapes)
        for v in make_ring_rows("o", points, number=n, stride=3)
    ]
    simplified_df = simplify.simplify_outlines(
        make_df(spark, "outline_points", vertices[::-1])
    )
    assert collect_sorted_rows(
        simplified_df, "ring_id", "vertex_seq", "lon", "lat"
    ) == [
        (n, 3 * i, *points[i])
        for n, points in enumerate(shapes)
        for i in sorted(
            _douglas_peucker([complex(*p) for p in points], 0, len(points) - 1)
        )
    ]


def test_outline_change_of_known_shapes(spark, either_route):
    square = make_box(0, 0, 1, 1)
    line = [(0.1, 0.1), (0.4, 0.7), (0.2, 0.3)]
    old_shapes = {
        "shifted": [square],
        "holed": [square],
        "redrawn": [square],
        "flat": [line],
        "far apart": [make_box(0, 0, 0.01, 0.01), make_box(50, 50, 50.01, 50.01)],
        "ragged": [make_irregular_ring(0, 0, 1, 50)],
        "only old": [square],
    }
    new_shapes = {
        "shifted": [make_box(0.5, 0, 1.5, 1)],
        "holed": [square, make_box(0.25, 0.25, 0.75, 0.75)],
        "redrawn": [[*square[::-1], square[0]]],
        "flat": [line[:1]],
        "far apart": [make_box(0, 0, 0.01, 0.01)],
        "ragged": [make_irregular_ring(0.1, 0, 1, 9, seed=1)],
    }
    x, y = np.meshgrid(*[np.linspace(-1.1, 1.1, 1000)] * 2)
    old_mask = points_in_polygon(old_shapes["ragged"], x, y)
    new_mask = points_in_polygon(new_shapes["ragged"], x, y)
    gained_share, lost_share = (
        (a & ~b).sum() / (a | b).sum()
        for a, b in [(new_mask, old_mask), (old_mask, new_mask)]
    )

    def make_outlines_df(shapes):
        rows = [
            v
            for name in shapes
            for n, r in enumerate(shapes[name])
            for v in make_ring_rows(name, r, number=n)
        ]
        return make_df(spark, "outline_points", rows)

    assert collect_sorted_rows(
        overlay.compute_outline_change(
            make_outlines_df(old_shapes), make_outlines_df(new_shapes)
        )
    ) == [
        ("far apart", 10, 5, 0, approx(0.5)),
        ("flat", 3, 1, None, None),
        ("holed", 5, 10, 0, approx(0.25)),
        ("ragged", 50, 9, approx(gained_share, abs=5e-4), approx(lost_share, abs=5e-4)),
        ("redrawn", 5, 6, 0, 0),
        ("shifted", 5, 5, approx(1 / 3), approx(1 / 3)),
    ]


def test_outline_change_detects_thin_strip_despite_outlier_vertex(spark):
    strip = [(0.004, 0.00031), (0.06, 0.00031), (0.06, 0.000365), (0.004, 0.000365)]
    shapes = [
        make_box(0, 0, 0.004, 0.002),
        [(0, 0), (0.004, 0), *strip, (0.004, 0.002), (0, 0.002)],
    ]
    old_rows, new_rows = (
        make_ring_rows("o", [(x - 80.4, y + 26.6) for x, y in shape])
        for shape in shapes
    )
    outline_dfs = (
        make_df(spark, "outline_points", rows)
        for rows in (old_rows, new_rows + make_ring_rows("o", [(0, 0)], feature=1))
    )
    gained_share = 0.056 * 0.000055 / (0.056 * 0.000055 + 0.004 * 0.002)
    assert collect_sorted_rows(
        overlay.compute_outline_change(*outline_dfs), "gained_share", "lost_share"
    ) == [(approx(gained_share), 0)]


@pytest.mark.parametrize("tile_nodes", [128, 24])
def test_contours_partition_outline_by_cover_class(spark, tile_nodes):
    rings = [[(0.0001, 0.0001), (0.0241, 0.0001), (0.0201, 0.0181), (0.0001, 0.0181)]]
    rings.append(make_box(0.0042, 0.0042, 0.0082, 0.0082))
    total_area = (0.022 * 0.018 - 0.004**2) * _HECTARES_PER_SQUARE_DEGREE
    score_fns = {
        1: lambda grid_col: 3,
        2: lambda grid_col: 0,
        3: lambda grid_col: 1 + (grid_col > 2),
    }
    score_fns[5] = lambda grid_col: contours.COVER_CLASSES["moderate"]
    rows = [
        make_visit(
            0,
            [score_fn(grid_col)],
            survey_number=survey_number,
            long_dd=0.004 * grid_col,
            lat_dd=0.004 * grid_row,
        )
        for survey_number, score_fn in score_fns.items()
        for grid_col in range(7)
        for grid_row in range(6)
    ]
    rows.append(make_visit(0, "3", survey_number=4, long_dd=0.014, lat_dd=0.012))
    lattice = Lattice(0.0005, tile_nodes)
    polygons_pdf = contours.cover_contours(
        *_make_map_inputs(spark, rows, rings), lattice=lattice
    ).toPandas()

    west_area = (0.0099 * 0.018 - 0.004**2) * _HECTARES_PER_SQUARE_DEGREE
    assert polygons_pdf.groupby(["survey_number", "cover_class"])[
        "area_ha"
    ].sum().to_dict() == {
        (1, "dense"): approx(total_area, rel=0.003),
        (3, "sparse"): approx(west_area, rel=0.01),
        (3, "moderate"): approx(total_area - west_area, rel=0.01),
        (4, "dense"): approx(np.pi * 500**2 / 10_000, rel=0.01),
        (5, "moderate"): approx(total_area, rel=0.003),
    }
    x, y = (
        np.array(re.findall(r"[-\d.]+", " ".join(polygons_pdf["polygon_wkt"])), float)
        .reshape(-1, 2)
        .T
    )
    tolerance_offsets = [(dx, dy) for dx in (-2e-7, 2e-7) for dy in (-2e-7, 2e-7)]
    assert np.any(
        [points_in_polygon(rings, x + dx, y + dy) for dx, dy in tolerance_offsets],
        axis=0,
    ).all()
    assert (
        polygons_pdf.query("survey_number == 1")["polygon_wkt"]
        .str.count(r"\), \(")
        .sum()
        == 1
    )


def test_support_points_keep_nearby_sites_distinct_and_aggregate_repeat_visits(spark):
    rows = [
        make_visit(
            n, [3 * (n % 2)], site=f"S{n}", long_dd=179.5 + 0.0005 * n, lat_dd=85.0
        )
        for n in range(4)
    ]
    rows += [rows[0] | {"chara": 1.0, "lat_dd": 85.00002}, rows[1] | {"site": None}]
    points = collect_sorted_rows(
        build_support_points(make_visits_df(spark, rows)), "site", "n_visits", "cover"
    )
    assert points == [
        ("S0", 2, 0.5),
        ("S1", 1, 3),
        ("S2", 1, 0),
        ("S3", 1, 3),
        (None, 1, 3),
    ]


def test_splitting_skewed_tile_preserves_all_sites(spark):
    cluster_coords = np.random.default_rng(9).normal(0.003, 0.0002, (40, 2)).tolist()
    rows = [
        make_visit(0, "1", site=None, long_dd=lon, lat_dd=lat)
        for lon, lat in cluster_coords
    ]
    rows += [
        make_visit(0, "3", long_dd=0.016, lat_dd=0.016),
        make_visit(0, "3", site="pole", lat_dd=90.0),
    ]
    visits_df, *region_dfs = _make_map_inputs(
        spark, rows, [make_box(0.0001, 0.0001, 0.0201, 0.0201)]
    )
    variogram_df = spark.createDataFrame(
        [("QA1_1", 1.0, 0.02, 500.0)], ["region", "sill", "nugget", "range_m"]
    )
    unsplit_areas = collect_sorted_rows(
        contours.cover_contours(visits_df, *region_dfs), "cover_class", "area_ha"
    )
    with settings(spark, SMALL_GROUP_SETTINGS):
        split_areas = collect_sorted_rows(
            contours.cover_contours(visits_df, *region_dfs), "cover_class", "area_ha"
        )
        kriged_df = kriging.kriged_cover(
            build_support_points(visits_df), variogram_df, *region_dfs
        )
    assert (
        split_areas
        == [(cover_class, approx(area)) for cover_class, area in unsplit_areas]
        and len(unsplit_areas) == 2
    )
    site_nodes_df = kriged_df.where("node_x = node_y AND node_x IN (2, 8)")
    assert collect_sorted_rows(site_nodes_df, "cover") == [
        (approx(1, abs=0.05),),
        (approx(3, abs=0.05),),
    ]


def test_kriging_predicts_simulated_field_with_calibrated_errors(spark):
    rng = np.random.default_rng(5)
    nodes = np.array([(x, y) for x in range(31) for y in range(31)])
    distances_m = np.linalg.norm(nodes[:, None] - nodes, axis=2) * 0.002 * 111_195
    cholesky_factor = np.linalg.cholesky(
        3.6 * np.exp(-distances_m / 750) + 0.4 * np.eye(len(nodes))
    )
    ground_truth = {
        (survey_number, x, y): value
        for survey_number in range(6)
        for (x, y), value in zip(
            nodes.tolist(), 12 + cholesky_factor @ rng.normal(size=len(nodes))
        )
    }
    rows = [
        make_visit(
            0,
            [value / 8] * 8,
            survey_number=survey_number,
            long_dd=x * 0.002 + 1e-9,
            lat_dd=y * 0.002 + 1e-9,
        )
        for (survey_number, x, y), value in ground_truth.items()
        if x % 2 == 0 and y % 2 == 0
    ]
    rings = [
        make_box(-0.001, -0.001, 0.061, 0.061),
        make_box(0.009, 0.009, 0.015, 0.015),
    ]
    rings.append(make_box(0.199, 0.001, 0.201, 0.003))
    visits_df, catalog_df, outlines_df = _make_map_inputs(spark, rows, rings)
    points_df = checkpoint(build_support_points(visits_df))
    variograms_df = checkpoint(kriging.fit_variograms(points_df))
    fit = variograms_df.first()
    assert (
        fit.sill == approx(4, rel=0.2)
        and 500 <= fit.range_m <= 1100
        and fit.nugget < 1.2
    )

    predictions = kriging.kriged_cover(
        points_df, variograms_df, catalog_df, outlines_df
    ).collect()
    assert len(predictions) == 6 * (31 * 31 - 9 + 1)
    held_out = [row for row in predictions if row.node_x % 2 == 1]
    errors = np.array(
        [
            row.cover - ground_truth[row.survey_number, row.node_x, row.node_y]
            for row in held_out
        ]
    )
    assert errors.std() < 0.7 * np.std(list(ground_truth.values()))
    assert np.std(errors / [row.standard_error for row in held_out]) == approx(
        1, abs=0.15
    )
    assert all(
        row.standard_error**2 > fit.sill for row in predictions if row.node_x == 100
    )


def test_kriging_of_dense_sites_is_independent_of_block_size(spark):
    x, y, noise = np.random.default_rng(2).uniform(0, 0.02, (3, 3000))
    cover = 1.5 + np.sin(300 * x) * np.cos(200 * y) + 20 * (noise - 0.01)
    rows = [
        make_visit(n, [cover[n]], site=f"S{n}", long_dd=x[n], lat_dd=y[n])
        for n in range(3000)
    ]
    visits_df, catalog_df, outlines_df = _make_map_inputs(
        spark, rows, [make_box(0.001, 0.001, 0.019, 0.019)]
    )
    points_df = checkpoint(build_support_points(visits_df))
    variograms_df = checkpoint(kriging.fit_variograms(points_df))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("fenscope.geo.lattice._BLOCK_POINTS", 5000)
        unsplit_table = kriging.kriged_cover(
            points_df, variograms_df, catalog_df, outlines_df
        ).toArrow()
    assert_same_rows(
        kriging.kriged_cover(points_df, variograms_df, catalog_df, outlines_df),
        unsplit_table,
    )
    lon, lat, predictions = (
        unsplit_table[name].to_numpy() for name in ("lon", "lat", "cover")
    )
    assert (
        len(predictions) == 81
        and np.std(predictions - np.sin(300 * lon) * np.cos(200 * lat)) < 0.08
    )


@pytest.mark.parametrize(
    "name", ["cover_contours", "kriged_cover", "area_weighted_presence"]
)
def test_edge_case_rows_are_mapped_only_within_their_outlines(spark, awkward_dir, name):
    result_pdf = getattr(spatial, name)(spark, awkward_dir).toPandas()
    assert set(result_pdf.region) == {"QA1_1", "QA5_1_B", "Z"}
    assert np.isfinite(result_pdf.select_dtypes("number")).all(axis=None)
