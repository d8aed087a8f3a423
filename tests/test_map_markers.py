"""Test marker placement invariants and check map layouts against hand-computed values."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import islice, product

import numpy as np
from pytest import approx

from fenscope.geo import markers
from fenscope.plans import report
from fenscope.sources.store import Store
from tests.builders import (
    append_rows,
    assert_same_rows,
    run_sql_definition,
    make_catalog_entry,
    collect_sorted_rows,
    make_visit,
)

NEIGHBOUR_OFFSETS = list(product((-1, 0, 1), repeat=2))


def _assert_valid_placement(rows):
    """Assert the placement invariants for rows of (panel, x, y, placed_x, placed_y)."""
    markers_by_panel = defaultdict(list)
    for panel, *coords in rows:
        if coords[0] is None:
            assert coords[2:] == [None, None]
        else:
            grid_coords = [round(coord * 1000) for coord in coords]
            assert coords == approx(
                [grid_coord / 1000 for grid_coord in grid_coords], abs=1e-9
            )
            markers_by_panel[panel].append(
                (tuple(grid_coords[:2]), tuple(grid_coords[2:]))
            )
    for panel_markers in markers_by_panel.values():
        occupancy_before, occupancy_after = (
            Counter(
                (x + dx, y + dy) for x, y in positions for dx, dy in NEIGHBOUR_OFFSETS
            )
            for positions in zip(*panel_markers)
        )
        for (x, y), (placed_x, placed_y) in panel_markers:
            assert occupancy_after[placed_x, placed_y] == 1
            assert occupancy_before[x, y] > 1 or (x, y) == (placed_x, placed_y)
            squared_distance = (placed_x - x) ** 2 + (placed_y - y) ** 2
            search_range = range(
                -int(squared_distance**0.5), int(squared_distance**0.5) + 1
            )
            for dx, dy in product(search_range, search_range):
                if dx * dx + dy * dy < squared_distance:
                    assert occupancy_after[x + dx, y + dy] > (
                        max(abs(x + dx - placed_x), abs(y + dy - placed_y)) < 2
                    )


def test_placement_is_valid_for_clustered_and_coincident_markers_across_tiles(
    spark, tiny_tasks
):
    rng = random.Random(3)
    cluster = [(rng.randrange(-14, 10), rng.randrange(-9, 12)) for _ in range(130)] + [
        (-1, 0)
    ] * 25
    positions = [
        *(("a", *position) for position in cluster),
        *((None, *position) for position in cluster),
        ("a", 40, 40),
        ("b", 0, 0),
    ]
    rows = [
        (n, panel, x / 1000, y / 1000) for n, (panel, x, y) in enumerate(positions)
    ] + [(-1, "a", None, 0.0)]
    input_df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "id long, panel string, x double, y double"
    )
    placed_rows = collect_sorted_rows(
        markers.place_markers(input_df.repartition(5), ["panel"], ["id"], tile_steps=12)
    )
    assert [row[:4] for row in placed_rows] == sorted(rows)
    _assert_valid_placement([row[1:] for row in placed_rows])
    # Both panels contain the same cluster, so placement must match despite different partitioning and row order.
    assert [row[4:] for row in placed_rows[1:156]] == [
        row[4:] for row in placed_rows[156:311]
    ]


def test_placement_is_valid_when_marker_density_far_exceeds_grid_capacity():
    x, y = np.array([*product(range(12), range(-6, 6))]).T
    marker_counts = np.random.default_rng(0).integers(1, 5, len(x))
    occupied = np.array([15])
    origin_idx, _, dx, dy = markers._assign_free_positions(
        markers._offsets_in_range(0, 1600), x, y, marker_counts, occupied, occupied
    )
    assert len(origin_idx) == marker_counts.sum()
    grid_coords = np.array(
        [
            [15] * 4,
            *zip(x[origin_idx], y[origin_idx], x[origin_idx] + dx, y[origin_idx] + dy),
        ]
    )
    _assert_valid_placement([("panel", *row) for row in (grid_coords / 1000).tolist()])


def test_sweep_ranges_are_bounded_and_cover_each_offset_once_nearest_first():
    sweep_ranges = list(islice(markers._iter_sweep_ranges(8), 12))
    assert max(high - low for low, high in sweep_ranges) == markers._SWEEP_GROWTH
    offsets = [
        divmod(packed_offset + 2**31, 2**32)
        for sweep_range in sweep_ranges[:3]
        for packed_offset in markers._offsets_in_range(*sweep_range)
    ]
    squared_distances = [dx**2 + (biased_dy - 2**31) ** 2 for dx, biased_dy in offsets]
    all_squared_distances = (
        x * x + y * y for x, y in product(range(-50, 51), repeat=2)
    )
    assert len(set(offsets)) == len(offsets) and squared_distances == sorted(
        d for d in all_squared_distances if d < sweep_ranges[2][1]
    )


def test_places_all_markers_in_edge_case_dataset(spark, awkward_dir, tmp_path):
    placed_df = report.place_map_markers(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        placed_df.select(placed_df.columns[:6]),
        run_sql_definition("codominant_map_points", awkward_dir).select(
            placed_df.columns[:6]
        ),
    )
    _assert_valid_placement(
        [(row[2:4], *row[4:]) for row in collect_sorted_rows(placed_df)]
    )
    assert (
        Store(spark, str(tmp_path)).lookup("placed_markers", "Z").count()
        == placed_df.filter("region = 'Z'").count()
        > 0
    )


def test_map_layout_matches_hand_computed_values(spark, tmp_path):
    scores = ["1", "0", "2", "12", "5"]
    visits = [
        make_visit(n, score, f"2023-0{n}-10", survey_number=n)
        for n, score in enumerate(scores, start=1)
    ]
    visits += [
        make_visit(6, "2", region="B", long_dd=None),
        make_visit(7, "2", None, region="B", survey_number=2),
    ]
    layout_df = report.map_layout(
        spark,
        append_rows(
            tmp_path,
            site_visits=visits,
            region_catalog=[make_catalog_entry(1, "QA1_1"), make_catalog_entry(2, "B")],
        ),
    )
    columns = (
        "region",
        "grid_rows",
        "grid_columns",
        "panel_row",
        "panel_column",
        "marker_size",
    )
    midrange_size = approx(1 + 5 * 0.5**0.5)
    region_b_rows = [("B", 1, 2, 1, 1, midrange_size), ("B", 1, 2, 1, 2, midrange_size)]
    assert collect_sorted_rows(
        layout_df.filter("figure = 'SAV_Over_Time'"), *columns
    ) == [
        *region_b_rows,
        ("QA1_1", 2, 3, 1, 1, 1.0),
        ("QA1_1", 2, 3, 1, 3, 3.5),
        ("QA1_1", 2, 3, 2, 1, 3.5),
        ("QA1_1", 2, 3, 2, 2, 6.0),
    ]
    assert collect_sorted_rows(
        layout_df.filter("figure = 'Total_SAV_Over_Time'"), *columns
    ) == [
        *region_b_rows,
        ("QA1_1", 2, 2, 1, 1, 1.0),
        ("QA1_1", 2, 2, 1, 2, 3.5),
        ("QA1_1", 2, 2, 2, 1, midrange_size),
        ("QA1_1", 2, 2, 2, 2, 6.0),
    ]
