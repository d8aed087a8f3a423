"""Check that jobs avoid operations that scale poorly while keeping results exact. All data is synthetic."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pytest import approx

from fenscope.geo import distances, kriging, markers
from fenscope.geo.lattice import build_support_points
from fenscope.models import presence, reentries
from fenscope.operators import dominance, frames
from fenscope.operators.groups import Groups
from fenscope.plans import report, sheet, spatial, steps
from fenscope.runtime import MAX_GROUP_ROWS, TASK_ROWS
from fenscope.sources.store import Store
from tests.builders import (
    append_rows,
    assert_same_rows,
    make_irregular_ring,
    make_box,
    run_sql_definition,
    make_catalog_entry,
    make_df,
    make_ring_rows,
    collect_sorted_rows,
    settings,
    make_visit,
    make_visits_df,
)


def _make_square_region(spark, side: float) -> tuple[DataFrame, DataFrame]:
    outline = make_ring_rows(
        "o", make_box(0.0001, 0.0001, side + 0.0001, side + 0.0001)
    )
    return make_df(
        spark, "region_catalog", [make_catalog_entry(1, "QA1_1", "o")]
    ), make_df(spark, "outline_points", outline)


def _spy_on_first_argument(monkeypatch, target, name: str) -> list:
    """Patch ``target.name`` and return a list that records the first argument of each call."""
    captured, original = [], getattr(target, name)

    def spy(first_arg, *args, **kwargs):
        captured.append(first_arg)
        return original(first_arg, *args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return captured


def test_kriging_skips_solving_empty_tiles(spark, monkeypatch):
    solver_inputs = _spy_on_first_argument(monkeypatch, kriging, "_predicted")
    rows = [
        make_visit(n, [n], site=f"S{n}", long_dd=0.004 * n, lat_dd=0.004)
        for n in (1, 3)
    ]
    variogram = spark.createDataFrame(
        [("QA1_1", 2.0, 0.5, 500.0)], ["region", "sill", "nugget", "range_m"]
    )
    kriged_df = kriging.kriged_cover(
        build_support_points(make_visits_df(spark, rows)),
        variogram,
        *_make_square_region(spark, 0.06),
    )
    nodes = collect_sorted_rows(kriged_df, "node_x", "cover", "standard_error")
    assert len(nodes) == 900 and solver_inputs[0].count() == 1
    assert [node[1:] for node in nodes if node[0] == 30] == [(2, approx(3**0.5))] * 30


def test_tile_factorisation_is_reused_across_surveys(monkeypatch):
    cholesky_inputs = _spy_on_first_argument(monkeypatch, np.linalg, "cholesky")
    rng = np.random.default_rng(1)
    for n in (1, 9, 80):
        tile = kriging._Tile(*np.divmod(np.arange(30), 5), 0.31, 0.37, 0.9, n / 40, n)
        points = (*rng.uniform(0, 5, (3, n)), rng.integers(1, 4, n))
        expected = tile.predict(tile.knots(), tile.evidence(tile.knots(), *points))
        np.testing.assert_allclose(tile.predict_from(*points), expected, atol=1e-10)
    assert len(cholesky_inputs) == 1


def _write_sixty_visits(directory) -> str:
    return append_rows(
        directory,
        site_visits=[
            make_visit(n, [n % 4, n % 3], site=f"S{n % 40}") for n in range(60)
        ],
    )


def _assert_tasks_sized_by_score_count(spark, directory, job) -> None:
    data_dir = _write_sixty_visits(directory)
    with settings(spark, {TASK_ROWS: "48"}):
        ranked_df = job(spark, data_dir)
    assert ranked_df.rdd.getNumPartitions() == 10
    assert_same_rows(ranked_df, run_sql_definition(job.__name__, data_dir))


def test_cover_min_rank_partitions_scale_with_score_count(spark, tmp_path):
    _assert_tasks_sized_by_score_count(spark, tmp_path, steps.cover_min_rank)


def test_site_cover_ranks_partitions_scale_with_score_count(spark, tmp_path):
    _assert_tasks_sized_by_score_count(spark, tmp_path, report.site_cover_ranks)


def test_distance_to_outline_joins_each_visit_to_one_edge(spark, monkeypatch, tmp_path):
    summarise_inputs = _spy_on_first_argument(monkeypatch, distances, "summarise")
    coordinates = (
        np.random.default_rng(5).uniform((-1.2, 58.8), (1.2, 61.2), (4000, 2)).tolist()
    )
    data_dir = append_rows(
        tmp_path,
        site_visits=[
            make_visit(n, "1", long_dd=lon, lat_dd=lat)
            for n, (lon, lat) in enumerate(coordinates)
        ],
        region_catalog=[make_catalog_entry(1, "QA1_1", "o")],
        outline_points=make_ring_rows("o", make_irregular_ring(0, 60, 1, 700)),
    )
    assert_same_rows(
        spatial.distance_to_outline(spark, data_dir),
        run_sql_definition("distance_to_outline", data_dir),
    )
    assert summarise_inputs[-1].count() == 4000


def test_contours_are_stored_for_lookup_without_shuffling_geometry_text(
    spark, monkeypatch, tmp_path
):
    bucketed_calls = _spy_on_first_argument(monkeypatch, Store, "bucketed")
    data_dir = append_rows(
        tmp_path,
        site_visits=[
            make_visit(n, "3", region=f"R{n}", long_dd=0.002, lat_dd=0.002)
            for n in range(4)
        ],
        region_catalog=[make_catalog_entry(n, f"R{n}", "o") for n in range(4)],
        outline_points=make_ring_rows("o", make_box(0.0001, 0.0001, 0.0041, 0.0041)),
    )
    assert (
        spatial.cover_contours(spark, data_dir, f"{tmp_path}/out").count() == 4
        and not bucketed_calls
    )
    lookup_df = Store(spark, f"{tmp_path}/out").lookup("cover_contours", "R2")
    assert collect_sorted_rows(lookup_df, "region", "cover_class") == [("R2", "dense")]


def test_only_markers_needing_relocation_are_joined_back(spark):
    home_positions = [
        (0, -1, -1),
        (0, 0, 0),
        (0, 20, 20),
        (0, 20, 20),
        (0, 40, 40),
        (1, 0, 0),
    ]
    groups_df = markers._group_coincident_markers(
        spark.createDataFrame(home_positions, ["panel", "home_x", "home_y"]),
        ["panel"],
        16,
    )
    expected = [(0, -1, 1, 1), (0, 0, 1, 0), (0, 20, 2, 1), (0, 40, 1, 1), (1, 0, 1, 1)]
    assert (
        collect_sorted_rows(groups_df, "panel", "home_x", "n", "n_placed") == expected
    )
    assert collect_sorted_rows(
        markers._place_marker_groups(groups_df, ["panel"], 16), "home_x", "number"
    ) == [(0, 1), (20, 2)]


def test_split_by_ids_avoids_shuffle_above_broadcast_row_limit(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 10)
    row_ids = [-(2**63), *range(-1500, 1500), 2**63 - 1, None]
    df = spark.createDataFrame([(n,) for n in row_ids], "row_id long")
    matched_df, unmatched_df = frames.split_by_ids(
        df, df.filter("row_id % 3 != 0 OR row_id IS NULL")
    )
    unmatched_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert collect_sorted_rows(matched_df) == [
        (n,) for n in row_ids if n is not None and n % 3
    ]
    assert collect_sorted_rows(unmatched_df) == [
        (n,) for n in row_ids if n is None or n % 3 == 0
    ]


def test_singleton_blocks_are_not_sorted_for_comparison(spark, monkeypatch):
    measure_inputs = _spy_on_first_argument(monkeypatch, Groups, "measure")
    rows = [make_visit(n, site=f"S{n % 9}", lat_dd=float(n)) for n in range(10)]
    pairs_df = reentries.compare_candidate_pairs(make_df(spark, "site_visits", rows))
    assert {frozenset(pair) for pair in collect_sorted_rows(pairs_df, "a", "b")} == {
        frozenset((0, 9))
    }
    assert collect_sorted_rows(measure_inputs[0], "row_id") == [(0,), (9,)]


def test_each_colonisation_joins_to_one_earlier_observation(
    spark, monkeypatch, tmp_path
):
    summarise_inputs = _spy_on_first_argument(monkeypatch, distances, "summarise")
    rows = [make_visit(n, [n > 0], site=f"S{n}", long_dd=0.004 * n) for n in range(50)]
    rows.append(make_visit(50, "11", site="S0", survey_number=2, long_dd=0.0))
    expected = run_sql_definition(
        "colonisation_distance", append_rows(tmp_path, site_visits=rows)
    )
    assert_same_rows(
        distances.colonisation_distance(make_visits_df(spark, rows)), expected
    )
    assert summarise_inputs[-1].count() == expected.num_rows == 2


def test_history_features_store_rates_as_integer_tenths(spark):
    features_df = presence._history_features(
        make_visits_df(
            spark, [make_visit(n, [n == 2], survey_number=n) for n in range(4)]
        )
    )
    assert {dtype for _, dtype in features_df.dtypes if dtype.startswith("array")} == {
        "array<tinyint>"
    }
    rates_df = features_df.selectExpr(
        "survey_number", "site_rates[0] AS of_site", "region_rates[0] AS of_region"
    )
    assert collect_sorted_rows(rates_df) == [
        (0, None, None),
        (1, 0, 0),
        (2, 0, 0),
        (3, 4, 10),
    ]


def test_cover_row_number_partitions_scale_with_score_count(spark, tmp_path):
    _assert_tasks_sized_by_score_count(spark, tmp_path, steps.cover_row_number)


def test_species_long_sorts_one_region_across_multiple_tasks(spark, tmp_path):
    data_dir = _write_sixty_visits(tmp_path)
    with settings(spark, {TASK_ROWS: "48"}):
        stored_df = sheet.species_long(spark, data_dir, f"{tmp_path}/out")
    assert len(stored_df.inputFiles()) == 10
    assert (
        Store(spark, f"{tmp_path}/out").lookup("observations", "QA1_1").count() == 480
    )
    assert_same_rows(stored_df, run_sql_definition("species_long", data_dir))


_NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def _count_plan_nodes_reading(
    df: DataFrame, capsys, node_pattern: str, column: str
) -> int:
    """Count the physical plan nodes that match the regex ``node_pattern`` and have ``column`` in their input."""
    df.select("*").explain("formatted")
    inputs = re.findall(
        rf"\(\d+\) (?:{node_pattern})\b.*\nInput (.*)", capsys.readouterr().out
    )
    assert inputs
    return sum(
        bool(re.search(rf"\b{column}#", input_columns)) for input_columns in inputs
    )


def _assert_only_visits_shuffled_once(spark, directory, capsys, job) -> None:
    data_dir = _write_sixty_visits(directory)
    with settings(spark, _NO_BROADCASTS):
        ranked_df = job(spark, data_dir)
        assert _count_plan_nodes_reading(ranked_df, capsys, "Exchange", "row_id") == 1
        assert (
            _count_plan_nodes_reading(
                ranked_df, capsys, "Exchange|Sort|Window|ObjectHashAggregate", "cover"
            )
            == 0
        )
        assert_same_rows(ranked_df, run_sql_definition(job.__name__, data_dir))


def test_site_cover_ranks_shuffles_visits_once_without_sorting_score_rows(
    spark, tmp_path, capsys
):
    _assert_only_visits_shuffled_once(spark, tmp_path, capsys, report.site_cover_ranks)


def test_ranks_are_exact_in_multi_block_region_with_skewed_site(spark, tmp_path):
    scores = (
        np.random.default_rng(6).choice([None, 0, -1, 0.5, 1, 3], (150, 8)).tolist()
    )
    sites = ["crowded"] * 70 + [None] * 32 + [f"S{n % 12}" for n in range(48)]
    surveys = [
        (None, "2022-05-01"),
        (1, "2023-01-10"),
        (2, "2023-01-20"),
        (3, None),
        (-1, "2021-03-01"),
    ]
    rows = [
        make_visit(
            n, scores[n], surveys[n % 5][1], site=site, survey_number=surveys[n % 5][0]
        )
        for n, site in enumerate(sites)
    ]
    visits_df = make_visits_df(spark, rows)
    expected = run_sql_definition(
        "site_cover_ranks", append_rows(tmp_path, site_visits=rows)
    )
    with settings(spark, {MAX_GROUP_ROWS: "256"}):
        assert_same_rows(dominance.site_cover_ranks(visits_df), expected)
        assert_same_rows(
            dominance.site_cover_ranks(dominance.display_date(visits_df)), expected
        )


def test_colonisation_distance_handles_survey_number_gaps_and_skewed_site(
    spark, tmp_path
):
    rng = np.random.default_rng(7)
    survey_numbers = [-(2**31), 1, 2, 5, 6, 2**31 - 1]
    site_surveys = [("crowded", number) for number in survey_numbers * 4]
    site_surveys += [
        (f"S{n}", number)
        for n in range(30)
        for number in survey_numbers
        if number == 2 or rng.random() < 0.4
    ]
    rows = [
        make_visit(
            n,
            (rng.random(3) < 0.3).tolist(),
            site=site,
            survey_number=number,
            long_dd=rng.random(),
        )
        for n, (site, number) in enumerate(site_surveys)
    ]
    expected = run_sql_definition(
        "colonisation_distance", append_rows(tmp_path, site_visits=rows)
    )
    assert "crowded" in expected["site"].to_pylist()
    with settings(spark, {MAX_GROUP_ROWS: "16"}):
        assert_same_rows(
            distances.colonisation_distance(make_visits_df(spark, rows)), expected
        )


def test_cover_row_number_shuffles_visits_once_without_sorting_score_rows(
    spark, tmp_path, capsys
):
    _assert_only_visits_shuffled_once(spark, tmp_path, capsys, steps.cover_row_number)


def _write_skewed_visits(directory, n_crowded: int) -> str:
    """Write one region of 60 visits, ``n_crowded`` of them at one site, and two single-site regions of 32 visits each."""
    scores = (
        np.random.default_rng(8).choice([None, 0, -1, 0.5, 1, 3], (124, 8)).tolist()
    )
    region_sites = [
        ("large", "crowded" if n < n_crowded else f"S{n}") for n in range(60)
    ]
    region_sites += [("small", "S1"), ("unnamed sites", None)] * 32
    rows = [
        make_visit(n, scores[n], region=region, site=site)
        for n, (region, site) in enumerate(region_sites)
    ]
    return append_rows(directory, site_visits=rows)


def test_site_sizes_are_measured_only_in_regions_large_enough_for_skew(
    spark, monkeypatch, tmp_path
):
    measure_inputs = _spy_on_first_argument(monkeypatch, Groups, "measure")
    data_dir = _write_skewed_visits(tmp_path, n_crowded=0)
    with settings(spark, {MAX_GROUP_ROWS: "256"}):
        for job in (steps.cover_row_number, steps.cover_min_rank, steps.tie_order):
            assert_same_rows(
                job(spark, data_dir), run_sql_definition(job.__name__, data_dir)
            )
            assert (
                collect_sorted_rows(measure_inputs.pop(), "region") == [("large",)] * 60
            )


def test_skewed_site_is_split_without_recomputing_survey_dates(
    spark, monkeypatch, tmp_path, capsys
):
    species_long_inputs = _spy_on_first_argument(monkeypatch, dominance, "species_long")
    data_dir = _write_skewed_visits(tmp_path, n_crowded=33)
    with settings(spark, {MAX_GROUP_ROWS: "256"}):
        ranked_df = steps.cover_row_number(spark, data_dir)
        assert (
            collect_sorted_rows(species_long_inputs[0], "site") == [("crowded",)] * 33
        )
        assert (
            _count_plan_nodes_reading(ranked_df, capsys, "HashAggregate", "visit_date")
            == 0
        )
        assert_same_rows(ranked_df, run_sql_definition("cover_row_number", data_dir))
