"""End-to-end report tests: export for plotting, refresh after revisions and build from raw workbooks."""

from __future__ import annotations

import pytest
from pytest import approx

from fenscope.operators import figures
from fenscope.plans import report, steps
from fenscope.schema import SPECIES
from fenscope.sources.store import Store
from tests.builders import (
    append_rows,
    make_box,
    make_catalog_entry,
    make_ring_rows,
    collect_sorted_rows,
    make_visit,
)
from tests.file_builders import write_files, make_survey_workbook, make_workbook

_DEFINITIONS = {
    "figures/Abundance": "abundance_series",
    "figures/Frequency": "frequency_series",
    "figures/Frequency_with_total_SAV": "frequency_with_presence_series",
    "figures/Relative_SAV": "relative_coverage_series",
    "figures/SAV_Over_Time": "codominant_map_points",
    "figures/Total_SAV_Over_Time": "total_cover_map_points",
    "figures/map_outlines": "facet_outlines",
    "figures/outline_paths": "map_outline_paths",
    "figures/legend": "species_legend",
    "manifest": "region_report",
}


def _write_report_inputs(folder, visits, **tables):
    catalog = [
        make_catalog_entry(number, region, "marsh")
        for number, region in enumerate("ABCD")
    ]
    outline = make_ring_rows("marsh", make_box(0, 59, 1, 61))
    return append_rows(
        folder,
        site_visits=visits,
        region_catalog=catalog,
        outline_points=outline,
        **tables,
    )


def test_drawable_report_lists_bars_and_panels(spark, tmp_path):
    visits = [
        make_visit(1, "12", region="A"),
        make_visit(2, "3", "2023-01-20", region="A", survey_number=2, lat_dd=26.66),
    ]
    store = Store(spark, str(tmp_path / "out"))
    summary_df = report.drawable_report(
        spark,
        _write_report_inputs(tmp_path / "old", visits),
        store.folder,
        file_format="csv",
    )
    filtered_df = summary_df.filter("figure != 'Frequency_with_total_SAV'").drop(
        "region", "y_title"
    )
    assert collect_sorted_rows(filtered_df) == [
        ("Abundance", 1, "2023-01-10", "Survey Date", 8, 0, 3, 0, None),
        ("Abundance", 2, "2023-01-20", "Survey Date", 8, 0, 3, 0, None),
        ("Frequency", 1, "2023 Jan 10", "Date", 8, 0, 2, 0, None),
        ("Frequency", 2, "2023 Jan 20", "Date", 8, 0, 1, 0, None),
        ("Relative_SAV", 1, "2023 Jan", "Survey Date", 16, 0, approx(200), 0, None),
        ("SAV_Over_Time", 1, "2023 Jan", None, 1, 26.66, 26.66, 4, approx(2)),
        ("Total_SAV_Over_Time", 1, "2023 Jan", None, 1, 26.65, 26.65, 4, approx(2)),
    ]
    titles_df = store.read("figures/titles").filter("artifact = 'B_Relative_SAV'")
    assert titles_df.first()[3:] == (
        "Relative SAV Coverage by Species in B",
        "Survey Date",
        "Relative SAV Coverage (%)",
    )
    legend_df = store.read("figures/legend").filter("recorded")
    assert collect_sorted_rows(legend_df, "label", "colour") == [
        ("Ceratophyllum", "#E69F00"),
        ("Chara", "#56B4E9"),
    ]

    refreshed_df = report.drawable_report(
        spark,
        _write_report_inputs(tmp_path / "new", visits[:1]),
        store.folder,
        ["A"],
        ["Abundance"],
    )
    assert collect_sorted_rows(refreshed_df, "figure", "label") == [
        ("Abundance", "2023-01-10")
    ]
    assert (store.read("bars_and_panels").count(), store.read("manifest").count()) == (
        8,
        24,
    )
    assert [
        store.lookup(f"figures/{name}", "A").count()
        for name in ("Abundance", "Frequency")
    ] == [8, 16]


def test_builds_report_from_raw_workbooks(spark, tmp_path):
    def make_workbook_with_coords(*rows):
        headers = ["DATE", "SITE", "REGION", "Survey Number", "LAT_DD", "LONG_DD"]
        return make_workbook(
            {"Data": [[*headers, *(name.upper() for name in SPECIES)], *rows]}
        )

    duplicate_row = [45000, "P", "A", 1, 0.5, 0.5, 2, 2]
    survey_files = {
        "b.xlsx": make_workbook_with_coords(
            duplicate_row, [45000, "Q", "A", 1, 0.6, 0.5, 0]
        ),
        "a.xlsx": make_workbook_with_coords(duplicate_row),
        "other region.xlsx": make_survey_workbook([45000, "P", "unlisted", 1, 3]),
        "broken.xlsx": b"deliberately not a workbook",
    }
    outline_files = {
        "Outline Names.xlsx": make_workbook(
            {"any": [["header"], ["A", "marsh", "Marsh"], ["B", "pond"]]}
        ),
        "marsh .xlsx": make_workbook(
            {"any": [["long", "lat"], [0, 0], [1, 0], [1, 1]]}
        ),
        "pond .xlsx": b"deliberately not a workbook",
    }
    store = Store(spark, str(tmp_path / "out"))
    source_dir = write_files(tmp_path / "surveys", survey_files)
    manifest_df = report.workbooks_to_report(
        spark,
        source_dir,
        store.folder,
        write_files(tmp_path / "outlines", outline_files),
    )

    assert collect_sorted_rows(
        manifest_df.filter("region = 'A'"),
        "artifact",
        "row_count",
        "outline_rows",
        "value_sum",
    ) == [
        ("A_Abundance", 8, 0, 8),
        ("A_Frequency", 8, 0, approx(4 / 3)),
        ("A_Frequency_with_total_SAV", 8, 0, 8 * 0.5),
        ("A_Relative_SAV", 8, 0, approx(800 / 9)),
        ("A_SAV_Over_Time", 4, 3, 8),
        ("A_Total_SAV_Over_Time", 1, 3, 8),
    ]
    assert (
        collect_sorted_rows(
            manifest_df.filter("region != 'A'"), "region", "row_count", "value_sum"
        )
        == [("B", 0, 0)] * 6
    )
    ordered_source_rows = [
        row[1:]
        for row in collect_sorted_rows(
            store.read("delivered_tidy_visits"), "row_id", "file_path", "sheet_row"
        )
    ]
    assert ordered_source_rows == [
        ("a.xlsx", 2),
        ("b.xlsx", 2),
        ("b.xlsx", 3),
        ("other region.xlsx", 2),
    ]
    assert collect_sorted_rows(
        store.read("rejected_workbooks"), "file_path", "reason"
    ) == [("broken.xlsx", "unreadable")]
    assert collect_sorted_rows(store.read("unreadable_outlines"), "file_path") == [
        ("pond .xlsx",)
    ]
    assert collect_sorted_rows(store.read("regions_without_outline")) == [("B", "pond")]


def test_unknown_figure_raises_error_listing_valid_choices(spark, awkward_dir):
    with pytest.raises(ValueError, match="choose from Abundance"):
        steps.write_figure_data(spark, awkward_dir, chart="abundance")


def test_bar_chart_jobs_accept_a_date_label_pattern(spark, tmp_path):
    bars_df = report.frequency_series(
        spark,
        _write_report_inputs(tmp_path, [make_visit(1, "1", region="A")]),
        pattern="yyyy MMM",
    )
    assert set(collect_sorted_rows(bars_df, "date_label")) == {("2023 Jan",)}
