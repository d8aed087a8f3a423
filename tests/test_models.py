"""Test models against reference calculations, for holdout accuracy and for target leakage."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pytest import approx

from fenscope.models import communities, depth, plausibility
from fenscope.plans import modelling
from fenscope.schema import SITE_SURVEY_KEY, SPECIES, SURVEY_KEY
from fenscope.sources.store import Store
from tests.builders import (
    append_rows,
    run_sql_definition,
    collect_sorted_rows,
    parse_utc,
    make_visit,
    make_visits_df,
)


@pytest.fixture(scope="module")
def sheet(sample_dir):
    return pq.read_table(f"{sample_dir}/site_visits.parquet").to_pylist()


def _clamped_scores(data_dir):
    visits = (
        run_sql_definition("visited", data_dir)
        .to_pandas()
        .set_index(["region", "survey_number", "row_id"])
    )
    scores = visits[list(SPECIES)].fillna(0).clip(0, 3)
    return scores[scores.sum(axis=1) > 0]


def _copy_with_modified_scores(folder, visit_rows, predicate):
    """Write a copy of the visits with all scores set to 3 in rows that match the predicate."""
    max_scores = dict.fromkeys((*SPECIES, "total_sav"), 3.0)
    return append_rows(
        folder,
        site_visits=[row | max_scores if predicate(row) else row for row in visit_rows],
    )


def test_community_clusters_are_compact_and_reproducible(
    spark, sample_dir, sheet, tmp_path
):
    result = (
        modelling.community_types(spark, sample_dir, str(tmp_path))
        .toPandas()
        .set_index("row_id")
    )
    scores = _clamped_scores(sample_dir).droplevel([0, 1])
    assert sorted(result.index) == sorted(scores.index) and set(
        result.community
    ) == set(range(6))
    squared_distances = (
        (scores - scores.groupby(result.community).transform("mean")) ** 2
    ).sum(axis=1)
    np.testing.assert_allclose(
        result.distance[scores.index], np.sqrt(squared_distances), atol=1e-7
    )
    assert squared_distances.sum() <= 0.55 * ((scores - scores.mean()) ** 2).sum().sum()

    reordered_df = make_visits_df(spark, sheet[::-1])
    saved_model = communities.CommunityModel.from_table(
        Store(spark, str(tmp_path)).read("community_centres")
    )
    np.testing.assert_array_equal(
        saved_model.centres, communities.fit_communities(reordered_df).centres
    )
    reclassified_df = communities.classify(reordered_df, saved_model)
    assert (
        dict(collect_sorted_rows(reclassified_df, "row_id", "community"))
        == result.community.to_dict()
    )


@pytest.mark.parametrize("n_vectors", [2, 6])
def test_each_distinct_vector_gets_its_own_cluster(spark, n_vectors):
    visits_df = make_visits_df(
        spark, [make_visit(i, [1 + i % n_vectors / 100]) for i in range(20)]
    )
    result = communities.classify(
        visits_df, communities.fit_communities(visits_df)
    ).collect()
    assert len({row.community for row in result}) == n_vectors
    assert max(row.distance for row in result) < 1e-8


def test_ordination_matches_svd(spark, awkward_dir, tmp_path):
    scores = _clamped_scores(awkward_dir).query(
        "region.notna() and survey_number.notna()"
    )
    vectors = np.sqrt(scores.div(scores.sum(axis=1), axis=0))
    centred = vectors - vectors.mean()
    _, singular_values, axes = np.linalg.svd(centred, full_matrices=False)
    axes = np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:2]])
    expected = (centred @ axes.T).groupby(level=[0, 1]).mean()

    actual = collect_sorted_rows(
        modelling.community_ordination(spark, awkward_dir, str(tmp_path))
    )
    assert [row[:2] for row in actual] == list(expected.index)
    np.testing.assert_allclose([row[3:] for row in actual], expected, atol=1e-10)
    variance_shares = dict(
        collect_sorted_rows(
            Store(spark, str(tmp_path)).read("ordination_axes"),
            "axis",
            "variance_share",
        )
    )
    assert list(variance_shares.values()) == approx(
        singular_values[:2] ** 2 / (singular_values**2).sum()
    )


def test_depth_response_solves_the_likelihood_equations(spark):
    rng = np.random.default_rng(8)
    depths = rng.uniform(0, 160, 5000)
    present = rng.random(5000) < 1 / (1 + np.exp(((depths - 70) / 30) ** 2 - 1))
    rows = [
        make_visit(0, [-1 * is_present, 1], water_depth_cm=d)
        for d, is_present in zip(depths, present)
    ]
    rows += [make_visit(0, "101", water_depth_cm=d) for d in (None, -999, 500.1)]
    fits_df = depth.fit_depth_response(make_visits_df(spark, rows))

    fit = fits_df.where("species = 'CHARA'").first()
    assert (fit.n_visits, fit.n_present) == (5000, present.sum())
    logit = np.polynomial.Polynomial(fit[3:])
    residuals = present - 1 / (1 + np.exp(-logit(depths)))
    assert np.abs(residuals @ np.vander(depths / 100, 3)).max() < 1e-5
    probs_at_60cm = dict(
        collect_sorted_rows(
            depth.response_curves(fits_df).where("depth_cm = 60"),
            "species",
            "probability",
        )
    )
    assert probs_at_60cm.pop("CHARA") == approx(1 / (1 + np.exp(-logit(60)))) and set(
        probs_at_60cm.values()
    ) == {None}


def test_depth_response_fits_nearly_identical_depths_exactly(spark):
    presence_counts = {50.001: 1, 50.002: 3, 50.003: 2}
    rows = [
        make_visit(0, [n < n_present], water_depth_cm=cm)
        for cm, n_present in presence_counts.items()
        for n in range(4)
    ]
    fit = (
        depth.fit_depth_response(make_visits_df(spark, rows))
        .where("species = 'CHARA'")
        .first()
    )
    assert np.polynomial.Polynomial(fit[3:])(np.array([*presence_counts])) == approx(
        np.log([1 / 3, 3, 1]), abs=1e-4
    )


def test_presence_forecast_beats_base_rate_without_leakage(
    spark, sample_dir, sheet, tmp_path
):
    result = modelling.presence_forecast(
        spark, sample_dir, str(tmp_path / "out")
    ).toPandas()
    result = result.set_index(["row_id", "species"]).sort_index()
    observations = (
        run_sql_definition("site_observations", sample_dir)
        .to_pandas()
        .set_index(["row_id", "species"])
    )
    base_rates = (
        observations[observations.visit_ts < parse_utc("2023-01-01")]
        .groupby("species")
        .present.mean()
    )
    holdout = observations[
        observations.visit_ts >= parse_utc("2023-01-01")
    ].sort_index()
    assert (
        result.observed.equals(holdout.present)
        and result.probability.between(0, 1).all()
    )
    brier_score = ((result.probability - result.observed) ** 2).mean()
    baseline_score = (holdout.present.sub(base_rates, level="species") ** 2).mean()
    assert brier_score <= 0.8 * baseline_score
    reported_metrics = (
        Store(spark, str(tmp_path / "out")).read("presence_errors").first()
    )
    assert tuple(reported_metrics) == approx(
        (len(holdout), brier_score, baseline_score)
    )

    is_first_survey = (
        holdout.groupby("region").survey_number.transform("min")
        == holdout.survey_number
    )
    modified_dir = _copy_with_modified_scores(
        tmp_path, sheet, lambda row: row["visit_ts"] and row["visit_ts"].year >= 2023
    )
    modified_result = (
        modelling.presence_forecast(spark, modified_dir)
        .toPandas()
        .set_index(["row_id", "species"])
    )
    assert modified_result.probability.sort_index()[is_first_survey].equals(
        result.probability[is_first_survey]
    )


def test_frequency_forecast_beats_mean_baseline_without_leakage(
    spark, sample_dir, sheet, tmp_path
):
    key_cols = ["region", "species"]
    result = (
        modelling.frequency_forecast(spark, sample_dir)
        .toPandas()
        .set_index(key_cols)
        .sort_index()
    )
    surveys = (
        run_sql_definition("survey_statistics", sample_dir)
        .to_pandas()
        .dropna(subset="survey_number")
    )
    series = (
        surveys.query("n_visits >= 5")
        .sort_values("survey_number")
        .groupby(key_cols)
        .frequency.agg(list)
    )
    series = series[series.map(len) >= 4]
    assert (
        result.observed.to_dict() == series.str[-1].to_dict()
        and result.forecast.between(0, 1).all()
    )
    baseline_mae = series.map(
        lambda values: abs(np.mean(values[:-1]) - values[-1])
    ).mean()
    assert (result.forecast - result.observed).abs().mean() < baseline_mae

    holdout_surveys = result.groupby("region").survey_number.max()
    modified_dir = _copy_with_modified_scores(
        tmp_path,
        sheet,
        lambda row: (row["survey_number"] or 0)
        >= holdout_surveys.get(row["region"], np.inf),
    )
    modified_result = (
        modelling.frequency_forecast(spark, modified_dir)
        .toPandas()
        .set_index(key_cols)
        .sort_index()
    )
    assert modified_result.forecast.equals(result.forecast)


def test_skipped_site_estimates_are_accurate_without_leakage(
    spark, sample_dir, sheet, tmp_path
):
    key_cols = list(SITE_SURVEY_KEY)
    result = (
        modelling.estimate_skipped_sites(spark, sample_dir)
        .toPandas()
        .set_index(key_cols)
        .sort_index()
    )
    input_keys = {tuple(row[name] for name in key_cols) for row in sheet}
    assert set(result.index) == {
        site_key for site_key in input_keys if None not in site_key
    }
    assert result.estimate.between(0, 24).all() and result.observed.isna().any()
    assert (
        (result.estimate - result.observed) ** 2
    ).mean() ** 0.5 <= 0.75 * result.observed.std()

    site_key = result.dropna().index[100]
    modified_dir = _copy_with_modified_scores(
        tmp_path,
        sheet,
        lambda row: tuple(row[k] for k in key_cols) == site_key
        or "not visited" in str(row["sav_status"]).lower(),
    )
    modified_result = (
        modelling.estimate_skipped_sites(spark, modified_dir)
        .toPandas()
        .set_index(key_cols)
    )
    assert (modified_result.observed[site_key], modified_result.estimate[site_key]) == (
        24,
        result.estimate[site_key],
    )


def test_occupancy_model_recovers_simulated_parameters(spark, tmp_path):
    rng = np.random.default_rng(9)
    detection_probs = {"keen": 0.9, "hasty": 0.5}
    rows = []
    for site in range(700):
        for survey_number in range(8):
            if survey_number == 0 or rng.random() < 0.2:
                occupied = rng.random() < 0.6
            for day in range(1, 2 + (rng.random() < 0.25)):
                crew = str(rng.choice(list(detection_probs)))
                scores = [occupied and rng.random() < detection_probs[crew]]
                visit_fields = {
                    "site": str(site),
                    "survey_number": survey_number,
                    "crew": crew,
                }
                rows.append(make_visit(0, scores, f"2023-01-0{day}", **visit_fields))
    data_dir = append_rows(tmp_path, site_visits=rows + rows[::2])
    result = modelling.occupancy_detection(spark, data_dir).toPandas()

    chara = result.query("species == 'CHARA'")
    assert chara.groupby("crew").detection_probability.mean().to_dict() == approx(
        detection_probs, abs=0.04
    )
    assert (
        chara.occupancy.mean() == approx(0.6, abs=0.04)
        and chara.observed_occupancy.mean() < 0.5
    )
    assert set(result.n_sites) == {700} and set(
        result.query("species != 'CHARA'").occupancy
    ) == {0}


def test_injected_errors_get_highest_anomaly_scores(spark):
    rows = [
        make_visit(
            site * 100 + survey_number,
            "30" if site < 50 else "02",
            site=str(site),
            survey_number=survey_number,
        )
        | {"lat_dd": site // 10 * 0.0036, "long_dd": 1 + site % 10 * 0.0036}
        for site in range(100)
        for survey_number in range(20)
    ]
    injected_errors = {
        1205: {"chara": 33.0},
        8810: {"chara": 2.0, "ceratophyllum": 0.0},
        7003: {"hydrilla": 3.0},
    }
    rows = [row | injected_errors.get(row["row_id"], {}) for row in rows] + [
        make_visit(-1, "30", site=None, lat_dd=None)
    ]
    result = (
        plausibility.unusual_visits(make_visits_df(spark, rows))
        .toPandas()
        .set_index("row_id")
    )
    assert len(result) == len(rows)
    assert (
        set(result.surprise_bits.nlargest(3).index)
        == set(result.query("needs_check").index)
        == set(injected_errors)
    )
    assert (result.species[1205], result.cover[1205], result.history_cover[1205]) == (
        "CHARA",
        33,
        3,
    )


@pytest.mark.parametrize(
    ("name", "definition", "wanted", "key", "column", "highest"),
    [
        ("community_types", "observations", "cover > 0", ["row_id"], "community", 5),
        ("unusual_visits", "visited", "row_id.notna()", ["row_id"], "chance", 1),
        (
            "presence_forecast",
            "site_observations",
            "visit_ts.dt.year >= 2023",
            ["row_id"],
            "probability",
            1,
        ),
        (
            "occupancy_detection",
            "site_observations",
            "row_id.notna()",
            ["region", "crew"],
            "occupancy",
            1,
        ),
        (
            "estimate_skipped_sites",
            "survey_completeness",
            "n_listed > 0",
            [*SURVEY_KEY],
            "estimate",
            24,
        ),
    ],
)
def test_models_return_in_range_values_for_all_edge_case_keys(
    spark, awkward_dir, name, definition, wanted, key, column, highest
):
    actual = getattr(modelling, name)(spark, awkward_dir).toPandas()
    expected = run_sql_definition(definition, awkward_dir).to_pandas().query(wanted)
    assert set(actual[key].itertuples(index=False)) == set(
        expected[key].itertuples(index=False)
    )
    assert actual[column].between(0, highest).all()
