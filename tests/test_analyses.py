"""Test the fieldwork and environment analyses on small inputs with hand-computed expected values."""

from __future__ import annotations

from datetime import date

from pytest import approx

from fenscope.operators import environment, fieldwork, trends
from tests.builders import collect_sorted_rows, make_visit, make_visits_df


def test_entered_labels_are_validated_against_date_and_region(spark):
    valid_labels = {"wetland": "QA1", "cell": "1"}
    rows = [
        make_visit(1, when="2023-04-30", water_year=2023, **valid_labels),
        make_visit(2, when="2023-05-01", water_year=2023, **valid_labels),
        make_visit(3, when=None, water_year=1999, wetland="qa1"),
        make_visit(4, water_year=2023, region="plain", wetland="any"),
    ]
    assert collect_sorted_rows(
        fieldwork.entered_label_audit(make_visits_df(spark, rows)).drop("region")
    ) == [
        (2, "water_year", "2023", "2024"),
        (3, "cell", None, "1"),
        (3, "wetland", "qa1", "QA1"),
    ]


def test_crew_scoring_bias_controls_for_cover(spark):
    crew_scores = [
        ("a", "1", 2),
        ("a", "1", 2),
        ("b", "1", 1),
        ("a", "2", 3),
        ("b", "11", 1),
        ("a", "3", 0),
        ("b", "1", 22),
    ]
    rows = [
        make_visit(0, scores, crew=crew, total_sav=float(total))
        for crew, scores, total in crew_scores
    ]
    assert collect_sorted_rows(
        fieldwork.crew_scoring_bias(make_visits_df(spark, rows))
    ) == [
        ("a", 3, approx(7 / 3), 1, approx(4 / 3)),
        ("b", 2, 1, 2.5, -1.5),
    ]


def test_sampling_sufficiency_uses_chao2_richness_estimate(spark):
    rows = [
        make_visit(1, "111"),
        make_visit(2, "111"),
        make_visit(3, "1101", site="B"),
        make_visit(4, "1", site="C", typha=1.0),
    ]
    # Five observed taxa, three found at exactly one site and one at exactly two: 5 + (2 / 3) * (3 * 2) / (2 * 2) = 6.
    result_df = fieldwork.sampling_sufficiency(make_visits_df(spark, rows))
    assert collect_sorted_rows(result_df) == [
        ("QA1_1", 1, 3, 5, 3, 1, approx(6), approx(5 / 6))
    ]


def test_taxon_arrivals_count_surveys_before_first_and_after_last_detection(spark):
    scores_by_survey = {1: "10", 4: "01", 5: "00", 7: "11", 9: "10"}
    rows = [
        make_visit(n, scores, f"2023-0{n}-01", survey_number=n)
        for n, scores in scores_by_survey.items()
    ]
    assert collect_sorted_rows(
        trends.taxon_arrivals(make_visits_df(spark, rows)).drop("region")
    ) == [
        ("CERATOPHYLLUM", 4, date(2023, 4, 1), 7, 2, 1, 1),
        ("CHARA", 1, date(2023, 1, 1), 9, 3, 0, 0),
    ]


def test_seasonal_contrast_is_paired_by_water_year(spark):
    scores = {
        (2021, "Wet"): "11",
        (2021, "Dry"): "10",
        (2022, "Wet"): "1",
        (2022, "Dry"): "0",
        (2023, "Dry"): "1",
    }
    rows = [
        make_visit(0, score, water_year=key[0], season=key[1])
        for key in scores
        for score in scores[key]
    ]
    result_df = environment.seasonal_contrast(make_visits_df(spark, rows)).filter(
        "species = 'CHARA'"
    )
    assert collect_sorted_rows(result_df) == [
        ("QA1_1", "CHARA", 2, 1, 0.25, 0.75, approx(0.25))
    ]


def test_water_quality_association_is_computed_within_surveys(spark):
    # Pooled across surveys, cover would rise with pH. Within each survey it falls by 0.5 per pH unit.
    readings = [(1, 5, "1"), (1, 7, "0"), (2, 8, "3"), (2, 10, "2"), (2, -999, "0")]
    rows = [
        make_visit(0, scores, survey_number=survey_number, ph=float(ph))
        for survey_number, ph, scores in readings
    ]
    result_df = environment.water_quality_association(make_visits_df(spark, rows))
    assert collect_sorted_rows(result_df) == [
        ("QA1_1", "ph", 4, approx(-1), approx(-0.5))
    ]
