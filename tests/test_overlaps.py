"""Test outline overlap areas against hand-computed values and a slab decomposition reference."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pytest import approx

from fenscope.geo.overlaps import find_overlapping_boxes
from fenscope.plans import repairs
from fenscope.runtime import checkpoint
from tests.builders import (
    append_rows,
    assert_same_rows,
    make_irregular_ring,
    make_box,
    run_sql_definition,
    make_ring_rows,
    collect_sorted_rows,
)

HANDCRAFTED_OUTLINES = {
    "lake": [make_box(10, 0, 14, 4), make_box(11, 1, 13, 3)],
    "lake again": [make_box(11, 1, 13, 3)[::-1], make_box(10, 0, 14, 4)[:-1]],
    "island": [make_box(11, 1, 13, 3)],
    "cove": [make_box(10.25, 1, 10.75, 2)],
    "neighbour": [make_box(14, 0, 15, 4)],
    "bow-tie": [[(20, 0), (22, 2), (22, 0), (20, 2)]],
    "half": [make_box(20, 0, 21, 2)],
    "line": [[(10, 0), (22, 2)]],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    rng = random.Random(0)
    random_outlines = {
        f"s{n}": [
            [(rng.randrange(6), rng.randrange(6)) for _ in range(9)] for _ in range(2)
        ]
        for n in range(5)
    }
    irregular_outlines = {
        f"t{n}": [make_irregular_ring(2.5 + n / 10, 2.5, 0.01 * 5**n, 40 * n + 5, n)]
        for n in range(4)
    }
    outlines = (HANDCRAFTED_OUTLINES | random_outlines | irregular_outlines).items()
    vertex_rows = [
        row
        for name, rings in outlines
        for n, points in enumerate(rings)
        for row in make_ring_rows(name, points, 0, n)
    ]
    feature_rows = [
        {
            "outline_name": "renamed",
            "feature_id": 1,
            "rings": [make_box(14.5, 0, 15.5, 2)],
            "crs_wkt": 'GEOGCS["g"]',
        }
    ]
    data_dir = append_rows(
        tmp_path_factory.mktemp("overlaps"),
        outline_points=vertex_rows,
        boundary_features=feature_rows,
    )
    return data_dir, checkpoint(repairs.outline_overlaps(spark, data_dir))


def test_overlaps_handle_holes_shared_borders_duplicates_and_containment(run):
    _, overlaps_df = run
    assert collect_sorted_rows(
        overlaps_df.filter(overlaps_df.outline_b.isin(*HANDCRAFTED_OUTLINES)),
        "outline_a",
        "outline_b",
        "share_a",
        "share_b",
    ) == [
        ("bow-tie", "half", approx(0.5), approx(0.5)),
        ("cove", "lake", approx(1), approx(0.5 / 12)),
        ("lake", "lake again", 1, 1),
        ("renamed", "neighbour", approx(0.5), approx(0.25)),
    ]


def test_overlaps_of_self_intersecting_rings_match_sql_definition(run):
    data_dir, overlaps_df = run
    assert overlaps_df.count() > 25
    assert_same_rows(overlaps_df, run_sql_definition("outline_overlaps", data_dir))


def test_overlapping_boxes_of_any_size_are_paired_exactly_once(spark):
    rng = random.Random(1)
    corners = [(rng.uniform(-3, 3), rng.uniform(-3, 3)) for _ in range(300)]
    boxes = [
        (n, x, y, x + 10 ** rng.uniform(-4, 1), y + 10 ** rng.uniform(-4, 1))
        for n, (x, y) in enumerate(corners)
    ]
    boxes_df = spark.createDataFrame(
        boxes, "outline_name int, west double, south double, east double, north double"
    )
    pairs_df = find_overlapping_boxes(boxes_df).selectExpr(
        "least(a, b).outline_name AS a", "greatest(a, b).outline_name AS b"
    )
    assert collect_sorted_rows(pairs_df) == [
        (a[0], b[0])
        for a, b in combinations(boxes, 2)
        if all(a[i] < b[i + 2] and b[i] < a[i + 2] for i in (1, 2))
    ]
