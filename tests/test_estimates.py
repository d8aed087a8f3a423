"""Test sketches, bootstrap intervals, trends and similarity search against exact results."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from fenscope.operators import estimates, similarity, trends
from fenscope.sources.tables import read_visits
from tests.builders import (
    append_rows,
    run_sql_definition,
    collect_sorted_rows,
    make_visit,
    make_visits_df,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_occupied_sites_within_five_percent(spark, data_dir):
    observations = (
        run_sql_definition("observations", data_dir).to_pandas().query("present")
    )
    observations = observations.dropna(subset=["region", "site", "water_year"])
    result = estimates.approx_occupied_sites(read_visits(spark, data_dir)).collect()
    assert len(result) == observations.groupby(["species", "water_year"]).ngroups
    for row in result:
        to_date = observations[
            (observations.species == row.species)
            & (observations.water_year <= row.water_year)
        ]
        in_year = to_date[to_date.water_year == row.water_year]
        assert row.n_records == len(in_year)
        assert row.sites_in_year == approx(
            in_year.groupby(["region", "site"]).ngroups, rel=0.05
        )
        assert row.sites_to_date == approx(
            to_date.groupby(["region", "site"]).ngroups, rel=0.05
        )


def test_approx_depth_quantiles_within_one_percent_rank_error(spark, data_dir):
    observations = (
        run_sql_definition("observations", data_dir)
        .to_pandas()
        .query("present and water_depth_cm >= 0")
    )
    groups = dict(
        list(observations.groupby(["species", "water_year"])["water_depth_cm"])
    )
    result = estimates.approx_depth_quantiles(read_visits(spark, data_dir)).collect()
    assert len(result) == len(groups)
    for row in result:
        depths = groups[row.species, row.water_year]
        assert row.n_depths == len(depths)
        for quantile, value in zip((0.1, 0.5, 0.9), row[3:]):
            assert (
                (depths < value).mean() - 0.01
                <= quantile
                <= (depths <= value).mean() + 0.01
            )
            assert value in depths.values


def test_intervals_match_exact_bootstrap_distribution(spark, data_dir):
    observations = (
        run_sql_definition("observations", data_dir).to_pandas().fillna({"cover": 0})
    )
    groups = dict(
        list(observations.groupby(["region", "survey_number", "species"])["cover"])
    )
    visits_df = read_visits(spark, data_dir)
    result = collect_sorted_rows(estimates.coverage_intervals(visits_df))
    assert result == collect_sorted_rows(
        estimates.coverage_intervals(visits_df.repartition(5))
    )
    assert len(result) == len(groups)

    within_tolerance = []
    for *key, n_visits, coverage, low, high in result:
        doubled_scores = (2 * groups[tuple(key)]).astype(int).to_numpy()
        assert (n_visits, coverage) == (
            len(doubled_scores),
            approx(doubled_scores.mean() / 6 * 100),
        )
        score_pmf = np.bincount(doubled_scores - doubled_scores.min()) / n_visits
        sum_cdf = reduce(np.convolve, [score_pmf] * n_visits).cumsum()
        sum_quantiles = np.searchsorted(sum_cdf, [0.005, 0.06, 0.94, 0.995])
        low_min, low_max, high_min, high_max = (
            (sum_quantiles / n_visits + doubled_scores.min()) / 6 * 100
        )
        within_tolerance.append(
            low_min - 1e-9 <= low <= low_max + 1e-9
            and high_min - 1e-9 <= high <= high_max + 1e-9
        )
        assert len(score_pmf) > 1 or low == coverage == high
    assert np.mean(within_tolerance) >= 0.99


@pytest.mark.parametrize(
    ("scores", "counts"),
    [([0, 3], [10**9, 10**9]), ([0.1, 0.37], [200, 200]), ([1.001, 1.002], [200, 200])],
)
def test_bootstrap_simulates_huge_or_fractional_histograms(scores, counts):
    histogram = pd.DataFrame(
        {
            "region": "R",
            "survey_number": 1,
            "species": "CHARA",
            "cover": scores,
            "n": counts,
        }
    )
    low, high = estimates.bootstrap_intervals(histogram, 0.95, 2000).loc[
        0, ["low", "high"]
    ]
    standard_error = np.std(scores) / np.sqrt(sum(counts))
    assert (np.array([low, high]) - np.mean(scores)) / standard_error == approx(
        [-1.96, 1.96], abs=0.2
    )


def test_close_fractional_scores_remain_distinct(spark):
    intervals_df = estimates.coverage_intervals(
        make_visits_df(spark, [make_visit(1, [0.003]), make_visit(2, [0.0003])])
    )
    assert collect_sorted_rows(
        intervals_df.where("species = 'CHARA'"), "ci_low", "ci_high"
    ) == [(approx(0.01), approx(0.1))]


@pytest.mark.parametrize("n_surveys", [5, 301])
def test_trends_match_brute_force_pairwise_slopes(n_surveys):
    rng = np.random.default_rng(n_surveys)
    days = rng.integers(16_000, 16_000 + 2 * n_surveys, n_surveys)
    increasing = rng.binomial(20, (days - days.min()) / np.ptp(days)) / 20
    series = np.array(
        [increasing, 1 - increasing, np.zeros(n_surveys), rng.random(n_surveys)]
    )
    pairs = [
        (i, j) for i in range(n_surveys) for j in range(n_surveys) if days[i] < days[j]
    ]
    slopes = np.array(
        [(series[:, j] - series[:, i]) / (days[j] - days[i]) * 365.25 for i, j in pairs]
    )

    sign_sums, median_slopes = trends.robust_trends(days, series.T.ravel())
    assert sign_sums.tolist() == np.sign(slopes).sum(axis=0).tolist()
    assert median_slopes == approx(np.median(slopes, axis=0), abs=1e-12)


def test_similar_surveys_returns_exact_nearest_neighbours(
    spark, tmp_path, either_route
):
    rng = np.random.default_rng(6)
    rows = [
        make_visit(
            0, rng.random(8) < 0.3 * (n % 3), region=f"R{n % 7 // 3}", survey_number=n
        )
        for n in range(300)
        for _ in range(1 + n % 5)
    ]
    input_dir = append_rows(
        tmp_path,
        site_visits=[
            *rows,
            make_visit(0, region=None),
            make_visit(0, survey_number=None),
        ],
    )
    profiles = (
        run_sql_definition("survey_statistics", input_dir)
        .to_pandas()
        .dropna(subset="survey_number")
    )
    profiles = profiles.pivot(
        index=["region", "survey_number"], columns="species", values="frequency"
    )

    result = similarity.similar_surveys(
        read_visits(spark, input_dir), leaf_size=8
    ).toPandas()
    assert (
        len(result.drop_duplicates(["survey_number", "match_survey"]))
        == len(result)
        == 1500
    )
    for (region, survey_number), matches in result.sort_values("match_rank").groupby(
        ["region", "survey_number"]
    ):
        distances = (
            (profiles.drop(region) - profiles.loc[region, survey_number]) ** 2
        ).sum(axis=1) ** 0.5
        match_distances = distances[
            list(zip(matches.match_region, matches.match_survey))
        ]
        assert matches.distance.tolist() == approx(sorted(distances)[:5])
        assert matches.distance.tolist() == approx(match_distances.tolist())


def test_similarity_task_size_stays_bounded_as_input_grows(spark, monkeypatch):
    max_group_sizes = []
    original_fn = similarity._meetings

    def record_group_sizes(*args):
        join_sides = original_fn(*args)
        max_group_sizes.append(
            [
                max(collect_sorted_rows(df.groupBy("node", "block").count(), "count"))[
                    0
                ]
                for df in join_sides
            ]
        )
        return join_sides

    monkeypatch.setattr(similarity, "_meetings", record_group_sizes)
    rng = np.random.default_rng(7)
    for n_surveys in (200, 2000):
        rows = [
            make_visit(0, rng.random(8) < 0.5, region=f"R{n % n_surveys}")
            for n in range(4 * n_surveys)
        ]
        similarity.similar_surveys(make_visits_df(spark, rows), leaf_size=16)
    assert all(
        n_queries <= 100 and n_candidates <= 16
        for n_queries, n_candidates in max_group_sizes
    )


def test_finds_neighbours_among_many_all_zero_surveys(spark):
    rows = [make_visit(0, "0", region=f"bare {n}") for n in range(240)]
    rows += [make_visit(0, "1", survey_number=n) for n in range(12)]
    rows += [make_visit(0, "1111", region=f"rich {n}") for n in range(12)]
    result_df = similarity.similar_surveys(make_visits_df(spark, rows), leaf_size=12)
    assert (
        collect_sorted_rows(result_df.where("region = 'QA1_1'"), "distance")
        == [(1,)] * 60
    )


def test_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        make_visit(1, "1"),
        make_visit(2, "11", survey_number=2),
        make_visit(3, "1", region="Z"),
    ]
    result_df = similarity.similar_surveys(make_visits_df(spark, rows))
    assert collect_sorted_rows(result_df) == [
        ("QA1_1", 1, 1, "Z", 1, 0),
        ("QA1_1", 2, 1, "Z", 1, 1),
        ("Z", 1, 1, "QA1_1", 1, 0),
        ("Z", 1, 2, "QA1_1", 2, 1),
    ]
