"""Test statistics, markers and figure data against hand-calculated results for twelve visits."""

from __future__ import annotations

from datetime import date

import pytest
from pytest import approx

from fenscope.functions.dates import date_parts
from fenscope.functions.labels import format_cell_name
from fenscope.operators import dominance, figures, statistics, tidy
from fenscope.schema import SPECIES
from tests.builders import (
    make_box,
    make_catalog_entry,
    make_df,
    make_ring_rows,
    collect_sorted_rows,
    make_visit,
    make_visits_df,
)

_LATITUDES = {"A": 26.6504, "B": 26.6544, "C": 26.6584, "D": 26.6624, "E": None}
_VISIT_ROWS = [
    ("A", "2023-01-31", 1, None, "310-0000"),
    ("B", "2023-02-01", 1, "Visited", "22000000"),
    ("C", "2023-02-01", 1, "Visited", "00--0000"),
    ("D", "2023-01-29", 1, "site NOT visited", "33333333"),
    ("E", "2023-01-30", 1, "Visited", "00100000"),
    ("A", "2023-07-10", 2, "Visited", "11100000"),
    ("B", "2023-07-10", 2, "Visited", "22220000"),
    ("C", "2023-07-11", 2, "Visited", "11111000"),
    ("A", "2024-01-15", 3, "Visited", "30000000"),
    ("A", "2024-01-15", 3, "Visited", "3-------"),
    ("B", "2024-01-15", 3, "Visited", "00000000"),
    ("A", "2024-07-01", 4, "Visited", "--------"),
]


@pytest.fixture(scope="module")
def visits(spark):
    rows = [
        make_visit(
            row_id,
            scores,
            day,
            site=site,
            survey_number=survey_number,
            sav_status=status,
        )
        | {"lat_dd": _LATITUDES[site], "long_dd": -80.4106}
        for row_id, (site, day, survey_number, status, scores) in enumerate(
            _VISIT_ROWS, start=1
        )
    ]
    return make_visits_df(spark, rows)


@pytest.fixture(scope="module")
def catalog(spark):
    return make_df(
        spark, "region_catalog", [make_catalog_entry(1, "QA1_1", "marsh", "Marsh 1")]
    )


def test_statistics_count_duplicates_but_presence_deduplicates(visits):
    result_df = statistics.abundance_and_frequency(visits).filter("species = 'CHARA'")
    assert collect_sorted_rows(result_df.drop("region", "species")) == [
        (1, date(2023, 1, 30), 4, 2, 0.5, 5, approx(41.666667), 0.75),
        (2, date(2023, 7, 10), 3, 3, 1, 4, approx(44.444444), 1),
        (3, date(2024, 1, 15), 3, 2, approx(2 / 3), 6, approx(66.666667), 0.5),
        (4, date(2024, 7, 1), 1, 0, 0, 0, 0, 0),
    ]


def test_species_list_and_max_score_are_configurable(visits):
    result_df = statistics.survey_statistics(visits, species=["hydrilla"], max_score=5)
    assert collect_sorted_rows(
        result_df.filter("survey_number = 1"), "species", "relative_coverage"
    ) == [("HYDRILLA", 5)]


def test_dominant_species_picks_highest_or_lowest_per_site(visits):
    columns = ("display_date", "site", "total_cover", "species", "row_id")
    assert collect_sorted_rows(
        dominance.dominant_species(visits, "lowest"), *columns
    ) == [
        ("2023 Jan", "A", 4, "CERATOPHYLLUM", 1),
        ("2023 Jan", "B", 4, "CERATOPHYLLUM", 2),
        ("2023 Jul", "A", 3, "HYDRILLA", 6),
        ("2023 Jul", "B", 8, "NAJAS_GUADALUPENSIS", 7),
        ("2023 Jul", "C", 5, "NAJAS_MARINA", 8),
        ("2024 Jan", "A", 6, "CHARA", 10),
    ]
    highest_rows = collect_sorted_rows(
        dominance.dominant_species(visits), "row_id", "species"
    )
    assert highest_rows == [(row_id, "CHARA") for row_id in (1, 2, 6, 7, 8, 9)]
    with pytest.raises(ValueError, match="pick"):
        dominance.dominant_species(visits, "middle")


def test_tied_markers_are_offset_and_unvegetated_sites_keep_placeholder(visits):
    markers = (
        dominance.codominant_species(visits).orderBy("row_id", "tie_order").collect()
    )
    assert len(markers) == 20
    assert [(m.row_id, m.species) for m in markers if m.cover is None] == [
        (3, "CHARA"),
        (11, "CHARA"),
        (12, "CHARA"),
    ]
    coords_by_row_id = {
        row_id: [(round(m.x, 6), round(m.y, 6)) for m in markers if m.row_id == row_id]
        for row_id in (2, 6, 7, 8)
    }
    assert coords_by_row_id == {
        2: [(-80.409, 26.654), (-80.413, 26.654)],
        6: [(-80.411, 26.65), (-80.413, 26.65), (-80.409, 26.65)],
        7: [(-80.411, 26.652), (-80.413, 26.654), (-80.411, 26.656), (-80.409, 26.654)],
        8: [(-80.411, 26.658)] * 5,
    }


def test_bars_stack_in_reverse_alphabetical_order(visits, catalog):
    bars_df = figures.bar_series(
        statistics.survey_statistics(visits), catalog, figures.ABUNDANCE
    )
    first_bar_df = bars_df.filter("x_position = 1 AND abundance > 0")
    title = "SAV Abundance by Species in Marsh 1"
    assert collect_sorted_rows(first_bar_df, "ymin", "ymax", "species", "title") == [
        (0, 1, "HYDRILLA", title),
        (1, 6, "CHARA", title),
        (6, 9, "CERATOPHYLLUM", title),
    ]


def test_coarser_date_format_merges_bars_in_date_order(visits):
    axis_df = figures.survey_axis_order(statistics.survey_statistics(visits), "yyyy")
    assert set(collect_sorted_rows(axis_df, "survey_number", "x_position")) == {
        (1, 1),
        (2, 1),
        (3, 2),
        (4, 2),
    }


def test_unvegetated_survey_has_no_outline(spark, visits, catalog):
    outlines_df = make_df(
        spark, "outline_points", make_ring_rows("marsh", make_box(0, 0, 1, 1))
    )
    facet_outlines_df = figures.facet_outlines(
        figures.site_markers(visits), catalog, outlines_df
    )
    assert collect_sorted_rows(facet_outlines_df.groupBy("survey_number").count()) == [
        (1, 5),
        (2, 5),
        (3, 5),
    ]


def test_frequency_and_coverage_bars_for_first_survey(visits, catalog):
    def collect_first_bar(figure, *columns):
        bars_df = figures.figure_data(figure, visits, catalog).filter(
            "x_position = 1 AND ymax > ymin"
        )
        return collect_sorted_rows(bars_df, "ymax", "species", *columns)

    assert collect_first_bar(figures.FREQUENCY) == [
        (0.25, "HYDRILLA"),
        (0.75, "CHARA"),
        (1.25, "CERATOPHYLLUM"),
    ]
    assert collect_first_bar(
        figures.FREQUENCY_WITH_PRESENCE, "presence_frequency", "title"
    )[-1] == ((1.25, "CERATOPHYLLUM", 0.75, "SAV Frequency by Species in QA1_1"))
    assert [ymax for ymax, _ in collect_first_bar(figures.RELATIVE_COVERAGE)] == approx(
        [100 / 12, 50, 75]
    )


def test_dominance_map_excludes_unvegetated_sites(visits, catalog):
    points_df = figures.codominant_map_points(visits, catalog)
    facet_counts_df = points_df.groupBy("facet_position", "display_date").count()
    assert collect_sorted_rows(facet_counts_df) == [
        (1, "2023 Jan", 1 + 2),
        (2, "2023 Jul", 3 + 4 + 5),
        (3, "2024 Jan", 2),
    ]


def test_total_cover_is_min_max_scaled_per_region(visits, catalog):
    points_df = figures.figure_data(figures.TOTAL_COVER_MAP, visits, catalog)
    assert collect_sorted_rows(
        points_df, "facet_position", "site", "total_cover", "scaled_cover", "y"
    ) == [
        (1, "A", 4, 0.2, 26.65),
        (1, "B", 4, 0.2, 26.654),
        (2, "A", 3, 0, 26.65),
        (2, "B", 8, 1, 26.654),
        (2, "C", 5, 0.4, 26.658),
        (3, "A", 6, 0.6, 26.65),
    ]


def test_facets_are_ordered_by_mean_survey_number_not_by_date(spark):
    surveys_by_label = {
        "2020 Jan": [1, 9, 9],
        "2021 Mar": [5],
        "2021 Apr": [4, 6],
        "2019 Dec": [None],
        None: [0],
    }
    rows = [
        ("R", label, survey_number)
        for label in surveys_by_label
        for survey_number in surveys_by_label[label]
    ]
    facets_df = figures.facet_order(
        spark.createDataFrame(
            rows, "region string, display_date string, survey_number int"
        )
    )
    ordered_labels = [
        label
        for _, label in collect_sorted_rows(facets_df, "facet_position", "display_date")
    ]
    assert ordered_labels == ["2021 Apr", "2021 Mar", "2020 Jan", "2019 Dec", None]


def test_outline_paths_do_not_close_or_connect_rings(spark, visits, catalog):
    vertices = make_ring_rows("marsh", [(0, 59), (1, 59), (1, 61)]) + make_ring_rows(
        "marsh", [(2, 60), (3, 60)], number=1
    )
    segments_df = figures.outline_segments(make_df(spark, "outline_points", vertices))
    paths_df = figures.map_outline_paths(
        figures.vegetated_surveys(visits), catalog, segments_df
    )
    assert collect_sorted_rows(
        paths_df, "display_date", "lon", "lat", "lon_end", "lat_end", "aspect"
    ) == [
        (display_date, *segment, approx(2))
        for display_date in ("2023 Jan", "2023 Jul", "2024 Jan")
        for segment in [(0, 59, 1, 59), (1, 59, 1, 61), (2, 60, 3, 60)]
    ]


def test_ties_share_rank_and_absent_species_rank_last(spark):
    ranks_df = dominance.site_cover_ranks(
        make_visits_df(spark, [make_visit(1, "130"), make_visit(2, "3-1")]), SPECIES[:3]
    )
    assert collect_sorted_rows(
        ranks_df, "cover_rank", "cover_order", "row_id", "species"
    ) == [
        (1, 1, 2, "CHARA"),
        (1, 2, 1, "CERATOPHYLLUM"),
        (3, 3, 1, "CHARA"),
        (3, 4, 2, "HYDRILLA"),
        (5, None, 2, "CERATOPHYLLUM"),
        (6, None, 1, "HYDRILLA"),
    ]


def test_audit_flags_date_with_two_survey_numbers(spark):
    rows = [
        make_visit(1, "1"),
        make_visit(2, "0", "2023-01-11"),
        make_visit(3, "3", "2023-01-11", survey_number=4),
    ]
    audit_df = statistics.survey_audit(make_visits_df(spark, rows)).filter(
        "species = 'CHARA'"
    )
    assert collect_sorted_rows(
        audit_df,
        "grain",
        "first_date",
        "survey_mismatch",
        "n_visits",
        "frequency",
        "abundance",
    ) == [
        ("day", date(2023, 1, 10), 0, 1, 1, 1),
        ("day", date(2023, 1, 11), 3, 2, 0.5, 3),
        ("survey", date(2023, 1, 10), 0, 2, 0.5, 1),
        ("survey", date(2023, 1, 11), 0, 1, 1, 3),
    ]


def test_deduplication_treats_null_scores_as_zero(visits):
    counts_by_row_id = dict(
        collect_sorted_rows(tidy.deduplicate_visits(visits), "row_id", "n_copies")
    )
    assert counts_by_row_id == dict.fromkeys([1, 2, 3, 5, 6, 7, 8, 11, 12], 1) | {9: 2}


def test_total_sav_is_excluded_from_species(spark):
    scores_df = tidy.species_long(
        make_visits_df(spark, [make_visit(1, "2", total_sav=3.0)]),
        ["total_sav", "chara"],
    )
    assert collect_sorted_rows(tidy.exclude_species(scores_df), "species", "cover") == [
        ("CHARA", 2)
    ]


def test_date_parts(visits):
    date_parts_df = visits.filter("row_id = 1").withColumns(date_parts())
    assert collect_sorted_rows(
        date_parts_df, "visit_year", "visit_month", "visit_day"
    ) == [(2023, 1, 31)]


def test_artifact_names_and_species_legend(visits, catalog):
    assert collect_sorted_rows(
        figures.artifact_names(catalog, figures.MAPS), "artifact", "title"
    ) == [
        ("QA1_1_SAV_Over_Time", "Dominant SAV Over Time in Marsh 1"),
        ("QA1_1_Total_SAV_Over_Time", "Vegetation Over Time in Marsh 1"),
    ]
    legend_df = figures.species_legend(statistics.survey_statistics(visits))
    assert collect_sorted_rows(
        legend_df, "legend_position", "label", "colour", "recorded"
    )[4:6] == [
        (5, "Najas marina", "#0072B2", True),
        (6, "Potamogeton", "#D55E00", False),
    ]


def test_pivot_reverses_unpivot_and_rejects_conflicting_or_missing_scores(spark):
    rows = [
        make_visit(1, "1-2"),
        make_visit(2, "102"),
        make_visit(3, "11", site="B"),
        make_visit(4, "12", site="B"),
    ]
    observations_df = tidy.species_long(
        make_visits_df(spark, [*rows, make_visit(5, "3", site="C")])
    )
    wide_df, rejected_df = tidy.pivot_species(
        observations_df.filter("site != 'C' OR species = 'CHARA'")
    )
    assert collect_sorted_rows(
        wide_df, "site", *SPECIES[:4], "n_visits", "present"
    ) == [("A", 1, 0, 2, 0, 2, 1)]
    assert collect_sorted_rows(rejected_df, "row_id", "species", "reason") == [
        (3, "CERATOPHYLLUM", "scores_disagree"),
        (4, "CERATOPHYLLUM", "scores_disagree"),
        (5, "CHARA", "species_missing"),
    ]


def test_same_value_in_different_column_is_not_a_duplicate(spark):
    long_note = "x" * 30_000
    rows = [
        make_visit(1, typha=1.0),
        make_visit(2, cladium=1.0),
        make_visit(3, typha=0.0),
        make_visit(4, typha=-0.0),
    ]
    rows += [
        make_visit(5, field_notes=long_note + "a"),
        make_visit(6, field_notes=long_note + "b"),
        make_visit(7),
    ]
    assert collect_sorted_rows(
        statistics.presence_frequency(make_visits_df(spark, rows)), "n_distinct"
    ) == [(6,)]


def test_format_cell_name_replaces_only_first_matches(spark):
    expected_names = {
        "QA1W_3": "QA-1W C3",
        "QA34_1B": "QA-34 C1B",
        "QA5_1_B": "QA-56 C1_B",
        "QA2_A2": "QA-2 CA2",
    }
    regions_df = spark.createDataFrame(
        [(code,) for code in expected_names], "region string"
    )
    assert (
        dict(regions_df.select("region", format_cell_name()).collect())
        == expected_names
    )


def test_snap_coordinates_rounds_half_to_even(spark):
    points_df = spark.createDataFrame(
        [(-80.4105, 26.6505), (None, 26.6515)], "lon double, lat double"
    )
    assert collect_sorted_rows(dominance.snap_coordinates(points_df), "x", "y") == [
        (-80.41, 26.65),
        (None, 26.652),
    ]


@pytest.fixture(scope="module")
def with_unnumbered(spark, visits):
    rows = [
        make_visit(20 + i, scores, "2024-09-02", site=site, survey_number=None)
        for i, (site, scores) in enumerate(zip("ABC", "200"))
    ]
    return visits.unionByName(make_visits_df(spark, rows))


def test_presence_deduplicates_rows_and_keeps_null_survey_number_group(with_unnumbered):
    presence_df = statistics.presence_frequency(with_unnumbered)
    assert collect_sorted_rows(
        presence_df, "survey_number", "n_distinct", "n_vegetated", "presence_frequency"
    ) == [
        (1, 4, 3, 0.75),
        (2, 3, 3, 1.0),
        (3, 2, 1, 0.5),
        (4, 1, 0, 0.0),
        (None, 3, 1, approx(1 / 3)),
    ]
    joined_df = statistics.attach_presence(
        statistics.survey_statistics(with_unnumbered), presence_df
    )
    assert collect_sorted_rows(
        joined_df.filter("species = 'CHARA'"),
        "survey_number",
        "frequency",
        "presence_frequency",
    ) == [
        (1, 0.5, 0.75),
        (2, 1.0, 1.0),
        (3, approx(2 / 3), 0.5),
        (4, 0.0, 0.0),
        (None, approx(1 / 3), approx(1 / 3)),
    ]


def test_total_cover_includes_duplicates_and_is_zero_for_unvegetated_sites(
    with_unnumbered,
):
    assert collect_sorted_rows(
        dominance.site_total_cover(with_unnumbered),
        "display_date",
        "site",
        "total_cover",
    ) == [
        *(("2023 Jan", *site_cover) for site_cover in zip("ABC", (4, 4, 0))),
        *(("2023 Jul", *site_cover) for site_cover in zip("ABC", (3, 8, 5))),
        *(("2024 Jan", *site_cover) for site_cover in zip("AB", (6, 0))),
        ("2024 Jul", "A", 0),
        *(("2024 Sep", *site_cover) for site_cover in zip("ABC", (2, 0, 0))),
    ]
