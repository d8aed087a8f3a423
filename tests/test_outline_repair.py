"""Test crossings, polygon repair and ring recovery against hand-computed values and exact-arithmetic references."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from pytest import approx

from fenscope.geo import intersections, polygons, rings
from fenscope.operators.frames import derive_columns
from fenscope.plans import repairs
from fenscope.runtime import MAX_GROUP_ROWS, checkpoint
from fenscope.schema import VERTEX_KEY
from fenscope.sources.store import Store
from fenscope.sources.tables import read_outlines
from tests.builders import (
    append_rows,
    assert_same_rows,
    make_irregular_ring,
    make_box,
    run_sql_definition,
    make_df,
    points_in_polygon,
    make_ring_rows,
    collect_sorted_rows,
    settings,
)
from tests.file_builders import write_files, make_workbook


def _edges(points):
    return list(pairwise([*points, points[0]]))


def _cross_product(a, b, c):
    (ax, ay), (bx, by), (cx, cy) = (map(Fraction, point) for point in (a, b, c))
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def _signed_area(points):
    return sum(_cross_product(points[0], a, b) for a, b in _edges(points)) / 2


def _segments_cross(a, b):
    return (
        _cross_product(*a, b[0]) * _cross_product(*a, b[1]) < 0
        and _cross_product(*b, a[0]) * _cross_product(*b, a[1]) < 0
    )


def _make_random_ring(seed, n_points, size=6):
    """Return a random ring on a grid small enough to cause self-intersections, touches and overlapping edges."""
    rng = random.Random(seed)
    return [(rng.randrange(size), rng.randrange(size)) for _ in range(n_points)]


def _make_vertex_rows(outlines):
    return [
        row
        for name, outline in outlines.items()
        for n, points in enumerate(outline)
        for row in make_ring_rows(name, points, n // 2, n)
    ]


def _write_outline_workbooks(folder, outlines):
    files = {
        f"{name} .xlsx": make_workbook(
            {"S": [("long", "lat"), *np.array(points).tolist()]}
        )
        for name, points in outlines.items()
    }
    catalog_rows = [("code", "outline"), *((name, name) for name in outlines)]
    return write_files(
        folder, files | {"Outline Names.xlsx": make_workbook({"S": catalog_rows})}
    )


def test_crossings_match_brute_force(spark, tmp_path, either_route):
    stored = {
        "scribble": [
            _make_random_ring(1, 12),
            _make_random_ring(2, 8),
            _make_random_ring(3, 5),
        ],
        "copy": [_make_random_ring(1, 12)],
        "shore": [make_irregular_ring(2.5, 2.5, 0.001, 70)],
        "stray": [[(-170.0, -80.3), (2.5, 2.5), (2.5, 2.5), (2.5001, 2.6)]],
    }
    delivered = {"shore": make_irregular_ring(2.5004, 2.5, 0.001, 50, seed=1)}
    segments = {
        ("delivered", name, 0, 0, n): edge
        for name, points in delivered.items()
        for n, edge in enumerate(_edges(points))
    }
    for name, outline in stored.items():
        segments |= {
            ("stored", name, ring_id // 2, ring_id, n): edge
            for ring_id, points in enumerate(outline)
            for n, edge in enumerate(_edges(points))
        }
    expected = [
        (a, b)
        for a, b in combinations(sorted(segments), 2)
        if _segments_cross(segments[a], segments[b])
    ]

    data_dir = append_rows(tmp_path / "data", outline_points=_make_vertex_rows(stored))
    actual = collect_sorted_rows(
        repairs.outline_crossings(
            spark, data_dir, _write_outline_workbooks(tmp_path / "files", delivered)
        )
    )
    assert [(row[:5], row[5:10]) for row in actual] == expected
    for *_, kind, lon, lat, (a, b) in (
        row + (pair,) for row, pair in zip(actual, expected)
    ):
        assert kind == (
            "same_ring"
            if a[:4] == b[:4]
            else "same_outline" if a[:2] == b[:2] else "other_outline"
        )
        assert all(
            abs(_cross_product(*segments[key], (lon, lat)))
            < 1e-12 * math.dist(*segments[key])
            for key in (a, b)
        )
    assert {row[10] for row in actual} == {"same_ring", "same_outline", "other_outline"}


def test_stored_outline_crossings_match_sql_definition(spark, awkward_dir):
    crossings_df = intersections.find_outline_crossings(
        derive_columns(read_outlines(spark, awkward_dir), source="'stored'")
    )
    assert_same_rows(
        crossings_df, run_sql_definition("stored_outline_crossings", awkward_dir)
    )


def test_grid_index_avoids_skew_with_dense_ring_and_outlier_segment(spark):
    angle_template = "2 * pi() * {} / 20000"
    trig_by_axis = {"lon": "cos", "lat": "sin"}
    ring_df = spark.range(20_000).selectExpr(
        *(
            f"0.1 * {func}({angle_template.format('id')}) AS {axis}"
            for axis, func in trig_by_axis.items()
        ),
        *(
            f"0.1 * {func}({angle_template.format('(id + 1)')}) AS {axis}_end"
            for axis, func in trig_by_axis.items()
        ),
    )
    segments_df = intersections.to_undirected_segments(
        ring_df.union(spark.sql("SELECT -170D, -80D, 160D, 75.3D"))
    )
    max_per_cell, n_index_rows = (
        intersections._build_grid_index(segments_df, ())
        .selectExpr("max(n)", "count(*)")
        .first()
    )
    assert max_per_cell <= 48 and n_index_rows < 2 * 20_000


DIAMOND = [(2, 0), (3, 1), (2, 2), (1, 1)]
INVALID_OUTLINES = {
    "open": [make_box(0, 0, 2, 1)[:-1]],
    "bow-tie": [[(0, 0), (4, 2), (4, 0), (0, 2)]],
    "spikes": [[(0, 0), (3, 0), (2, 0), (2, 2), (2, 2), (1, 1), (2, 2), (0, 2)]],
    "hole at the shore": [make_box(0, 0, 4, 4), DIAMOND],
    "cut in two": [make_box(0, 0, 5, 2), DIAMOND],
    "holes that touch": [
        make_box(0, 0, 4, 4),
        make_box(2, 2, 3, 3),
        make_box(1, 1, 2, 2),
    ],
    "nested": [make_box(n, n, 9 - n, 9 - n) for n in (2, 0, 3, 1)],
    "shared border": [make_box(0, 0, 2, 2), make_box(2, 1, 4, 3)],
    "overlap": [make_box(0, 0, 2, 2), make_box(1, 1, 3, 3)],
    "three through a point": [
        [
            (-80.1, 26.1),
            (-79.9, 26.3),
            (-79.9, 26.2),
            (-80.1, 26.2),
            (-80.1, 26.3),
            (-79.9, 26.1),
        ]
    ],
    "twice": [make_box(0, 0, 1, 1), make_box(0, 0, 1, 1)[::-1]],
    "line": [[(-80.1, 26.1), (-80.4, 26.7), (-80.2, 26.3)], [(1, 1)]],
    "speck": [make_box(0, 0, 9e-7, 9e-7)],
}
RANDOM_OUTLINES = {
    f"scribble {n}": [_make_random_ring(n, 6 + n), _make_random_ring(-n - 1, 5)]
    for n in range(12)
}
RANDOM_OUTLINES |= {
    f"{name} in degrees": [
        [(round(-80.41 + 0.003 * x, 3), round(26.65 + 0.007 * y, 3)) for x, y in points]
        for points in outline
    ]
    for name, outline in RANDOM_OUTLINES.items()
}


def _collect_outline_rings(vertices_df):
    outlines = defaultdict(lambda: defaultdict(list))
    for name, feature_id, ring_id, _, lon, lat in collect_sorted_rows(
        vertices_df, *VERTEX_KEY, "lon", "lat"
    ):
        outlines[name][feature_id, ring_id].append((lon, lat))
    return outlines


@pytest.fixture(scope="module")
def repaired(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("repair")
    store = Store(spark, str(folder / "out"))
    data_dir = append_rows(
        folder, outline_points=_make_vertex_rows(INVALID_OUTLINES | RANDOM_OUTLINES)
    )
    return repairs.repair_outlines(spark, data_dir, store.folder), store


def test_repaired_rings_match_hand_computed_values(repaired):
    metrics_df, store = repaired
    actual = defaultdict(list)
    for name, *values in collect_sorted_rows(
        metrics_df, *VERTEX_KEY[:3], "area", "lon_min"
    ):
        actual[name].append(tuple(round(value, 9) for value in values))
    assert {name: actual[name] for name in INVALID_OUTLINES if actual[name]} == {
        "open": [(1, 0, 2, 0)],
        "bow-tie": [(1, 0, 2, 0), (2, 0, 2, 2)],
        "spikes": [(1, 0, 4, 0)],
        "hole at the shore": [(1, 0, 16, 0), (1, 1, 2, 1)],
        "cut in two": [(1, 0, 3, 0), (2, 0, 5, 2)],
        "holes that touch": [(1, 0, 16, 0), (1, 1, 1, 1), (1, 2, 1, 2)],
        "nested": [(1, 0, 81, 0), (1, 1, 49, 1), (2, 0, 25, 2), (2, 1, 9, 3)],
        "shared border": [(1, 0, 8, 0)],
        "overlap": [(1, 0, 3, 0), (2, 0, 3, 1)],
        "three through a point": [
            (1, 0, 0.01, -80.1),
            (2, 0, 0.005, -80.1),
            (3, 0, 0.005, -80.0),
        ],
    }
    assert collect_sorted_rows(metrics_df.filter("outline_name = 'spikes'")) == [
        ("spikes", 1, 0, 4, 8, 0, 2, 0, 2)
    ]
    assert collect_sorted_rows(store.read("outlines_without_ground")) == [
        ("line", 4),
        ("speck", 5),
        ("twice", 10),
    ]
    assert [
        (row.lon, row.lat)
        for row in store.lookup("repaired_outlines", "open").collect()
    ] == make_box(0, 0, 2, 1)[::-1]


def test_repaired_polygons_are_valid_and_cover_the_same_area(repaired):
    outlines = _collect_outline_rings(repaired[1].read("repaired_outlines"))
    rng = np.random.default_rng(0)
    for name, input_rings in RANDOM_OUTLINES.items():
        vertices = np.array([point for points in input_rings for point in points])
        x, y = rng.uniform(vertices.min(axis=0), vertices.max(axis=0), (2000, 2)).T
        coverage_by_feature = defaultdict(int)
        for (feature_id, ring_id), points in outlines[name].items():
            assert points[0] == points[-1] and len(set(points)) == len(points) - 1, name
            assert (_signed_area(points) > 0) == (ring_id > 0), name
            coverage_by_feature[feature_id] += points_in_polygon([points], x, y) * (
                -1 if ring_id else 1
            )
        assert all(
            np.isin(coverage, (0, 1)).all() for coverage in coverage_by_feature.values()
        ), name
        assert (
            sum(coverage_by_feature.values()) == points_in_polygon(input_rings, x, y)
        ).all(), name
        edges = [
            edge for points in outlines[name].values() for edge in pairwise(points)
        ]
        assert not any(_segments_cross(a, b) for a, b in combinations(edges, 2)), name
        assert len(outlines[name]) == len(
            outlines[name.removesuffix(" in degrees")]
        ), name


def test_repair_is_idempotent_with_outlines_split_across_tasks(spark, repaired):
    metrics_df, store = repaired
    with settings(spark, {MAX_GROUP_ROWS: "40"}):
        vertices_df, rerun_metrics_df = polygons.repair_outlines(
            store.read("repaired_outlines")
        )
        assert_same_rows(rerun_metrics_df, metrics_df.toArrow())
        assert_same_rows(vertices_df, store.read("repaired_outlines").toArrow())


def test_repair_returns_no_rings_for_empty_input(spark):
    assert all(
        df.isEmpty()
        for df in polygons.repair_outlines(make_df(spark, "outline_points", []))
    )


def _recover_rings_reference(points):
    """Return (ring index, is closed, parent ring, is hole) for each vertex, using a sequential scan."""
    recovered, start = [], 0
    while start < len(points):
        matches_start = [point == points[start] for point in points[start:]] + [
            False,
            True,
            False,
        ]
        closing_offset = matches_start.index(True, matches_start.index(False))
        stop = min(start + matches_start.index(False, closing_offset), len(points))
        recovered.append((points[start:stop], start + closing_offset < len(points)))
        start = stop

    def contains(ring, point):
        on_boundary = any(
            _cross_product(a, b, point) == 0 and min(a, b) <= point <= max(a, b)
            for a, b in _edges(ring)
        )
        return on_boundary or bool(points_in_polygon([ring], *map(np.array, point)))

    areas = [abs(_signed_area(ring)) for ring, _ in recovered]
    parents = [
        min(
            (
                (area, n)
                for n, area in enumerate(areas)
                if area > ring_area and contains(recovered[n][0], ring[0])
            ),
            default=(0, None),
        )[1]
        for (ring, _), ring_area in zip(recovered, areas)
    ]

    def is_hole(n):
        return parents[n] is not None and not is_hole(parents[n])

    return [
        (n, is_closed, parents[n], is_hole(n))
        for n, (ring, is_closed) in enumerate(recovered)
        for _ in ring
    ]


def test_recovered_rings_match_reference_implementation(spark, either_route):
    ring = make_irregular_ring(-80.4, 26.6, 0.01, 30)
    paths = {
        f"scribble {n}": _make_random_ring(n, 40, size=3 + n % 2) for n in range(8)
    } | {
        "nested": [
            point for n in (3, 0, 4, 1, 2) for point in make_box(n, n, 10 - n, 10 - n)
        ],
        "copies": [*ring, ring[0], *ring[7:], *ring[:8], *ring[::-1], ring[-1]],
        "on the edge": [
            *make_box(0, 0, 4, 4),
            *make_box(2, 4, 3, 5),
            *make_box(4, 4, 5, 5),
            *make_box(5, 4, 6, 5),
        ],
        "pasted": make_box(1, 1, 2, 2) * 3
        + make_box(0, 0, 4, 4) * 3
        + make_box(0, 0, 8, 2)
        + make_box(5, 1, 6, 2),
        "standing still": [(1, 1)] * 3,
        "stutter": [(0, 0), *make_box(0, 0, 1, 1), (-0.0, 0), (5, 5)],
    }
    input_df = make_df(
        spark,
        "outline_points",
        [
            row
            for name, path in paths.items()
            for row in make_ring_rows(name, path, stride=3)
        ],
    )
    expected = [
        (name, 3 * n, *point, *ring_fields)
        for name in sorted(paths)
        for n, (point, ring_fields) in enumerate(
            zip(paths[name], _recover_rings_reference(paths[name]))
        )
    ]
    assert collect_sorted_rows(rings.recover_rings(input_df)) == expected


def test_stored_outlines_are_recovered_without_feature_and_ring_ids(spark, sample_dir):
    valid_outlines = {
        name: outline
        for name, outline in _collect_outline_rings(
            read_outlines(spark, sample_dir)
        ).items()
        if all(
            points[0] == points[-1]
            and points.count(points[0]) == 2
            and _signed_area(points)
            for points in outline.values()
        )
    }
    valid_outlines["islands"] = {
        (1, 0): make_box(0, 0, 9, 9),
        (1, 1): make_box(1, 1, 5, 5),
        (2, 0): make_box(2, 2, 4, 4),
    }
    flattened_rows = [
        row
        for name, outline in valid_outlines.items()
        for row in make_ring_rows(name, sum(outline.values(), []))
    ]
    recovered = _collect_outline_rings(
        rings.rings_to_features(
            checkpoint(
                rings.recover_rings(make_df(spark, "outline_points", flattened_rows))
            )
        )
    )

    def group_by_feature(outline):
        return [
            [points for key, points in outline.items() if key[0] == feature_id]
            for feature_id in sorted({key[0] for key in outline})
        ]

    assert {name: group_by_feature(outline) for name, outline in recovered.items()} == {
        name: group_by_feature(outline) for name, outline in valid_outlines.items()
    }


def test_leading_hole_is_written_after_its_exterior_ring(spark, tmp_path):
    open_ring = [(20, 0), (21, 0), (23, 4)]
    store = Store(spark, str(tmp_path / "out"))
    folder = _write_outline_workbooks(
        tmp_path / "files",
        {"marsh": [*make_box(1, 1, 2, 2), *make_box(0, 0, 9, 9), *open_ring]},
    )
    assert repairs.recover_outline_rings(spark, folder, store.folder).count() == 13
    assert _collect_outline_rings(store.read("recovered_outlines")) == {
        "marsh": {
            (1, 0): make_box(0, 0, 9, 9),
            (1, 1): make_box(1, 1, 2, 2),
            (2, 0): open_ring,
        }
    }
    assert collect_sorted_rows(store.read("open_rings")) == [
        ("marsh", 2, 10, 3, approx(5))
    ]
