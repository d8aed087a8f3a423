"""Test job outputs and rerun behaviour."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from fenscope import cli
from fenscope.operators import figures
from fenscope.plans import ingest, repairs, report, sheet, steps, surveys
from fenscope.schema import SHEET_SCHEMA, TABLE_SCHEMAS, SchemaError
from fenscope.sources.store import Store
from fenscope.sources.tables import read_sheet
from tests.builders import (
    append_rows,
    assert_same_rows,
    make_box,
    run_sql_definition,
    make_catalog_entry,
    make_ring_rows,
    collect_sorted_rows,
    make_visit,
)


def test_region_report_overwrites_only_selected_regions(spark, tmp_path):
    def write_inputs(folder, visits):
        catalog = [
            make_catalog_entry(1, "A", "marsh"),
            make_catalog_entry(2, "B"),
            make_catalog_entry(3, "C"),
        ]
        outline = make_ring_rows("marsh", make_box(0, 0, 1, 1))
        return append_rows(
            tmp_path / folder,
            site_visits=visits,
            region_catalog=catalog,
            outline_points=outline,
        )

    store = Store(spark, str(tmp_path / "out"))
    old_dir = write_inputs(
        "old", [make_visit(i, "1", region=region) for i, region in enumerate("ABC")]
    )
    new_dir = write_inputs("new", [make_visit(1, "22", region="A")])
    report.region_report(spark, old_dir, store.folder)
    manifest_df = report.region_report(spark, new_dir, store.folder, regions=["A", "B"])

    columns = ("region", "row_count", "outline_rows")
    assert collect_sorted_rows(
        manifest_df.filter("figure = 'SAV_Over_Time'"), *columns
    ) == [("A", 2, 5), ("B", 0, 0)]
    assert store.read("manifest").count() == 18
    assert collect_sorted_rows(
        store.read("figures/SAV_Over_Time"), "region", "cover"
    ) == [("A", 2), ("A", 2), ("C", 1)]
    assert store.lookup("figures/Abundance", "C").count() == 8
    assert collect_sorted_rows(store.read("regions_without_outline"), "region") == [
        ("B",),
        ("C",),
    ]


def test_work_area_statistics_overwrites_only_selected_region(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    data_dir = append_rows(
        tmp_path,
        site_visits=[make_visit(1, "1", region="A"), make_visit(2, "1", region="a")],
    )
    surveys.work_area_statistics(spark, data_dir, output_dir)
    surveys.work_area_statistics(spark, data_dir, output_dir, region="a")
    append_rows(
        tmp_path,
        site_visits=[make_visit(3, "2", region="A"), make_visit(4, "2", region="a")],
    )
    assert (
        surveys.work_area_statistics(spark, data_dir, output_dir, region="A").count()
        == 8
    )
    stored_df = (
        Store(spark, output_dir)
        .read(surveys.STATISTICS_TABLE)
        .filter("species = 'CHARA'")
    )
    assert collect_sorted_rows(stored_df, "region", "abundance") == [("A", 3), ("a", 1)]


def test_filter_region_defaults_to_region_with_most_visits(spark, tmp_path):
    data_dir = append_rows(
        tmp_path,
        site_visits=[make_visit(i, region=region) for i, region in enumerate("ABBb")],
    )
    assert collect_sorted_rows(steps.filter_region(spark, data_dir), "row_id") == [
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(
        steps.filter_region(spark, data_dir, ["A", "b"]), "row_id"
    ) == [(0,), (3,)]


def test_incremental_statistics_refresh_matches_full_recomputation(
    spark, awkward_dir, tmp_path
):
    output_dir = str(tmp_path / "out")
    surveys.refresh_statistics(spark, awkward_dir, output_dir)
    assert surveys.refresh_statistics(spark, awkward_dir, output_dir).isEmpty()
    revised_dir = append_rows(
        tmp_path,
        site_visits=run_sql_definition(
            "merge_visit_revisions", awkward_dir
        ).to_pylist(),
    )
    stored_df = Store(spark, output_dir).read(surveys.REVISED_TABLE)
    assert_same_rows(stored_df, run_sql_definition("survey_statistics", revised_dir))


def test_merge_visit_revisions_is_idempotent(spark, awkward_dir, tmp_path):
    sheet.merge_visit_revisions(spark, awkward_dir, str(tmp_path))
    rerun_df = sheet.merge_visit_revisions(spark, awkward_dir, str(tmp_path))
    assert_same_rows(rerun_df, run_sql_definition("merge_visit_revisions", awkward_dir))
    assert set(SHEET_SCHEMA) < set(
        Store(spark, str(tmp_path)).read("revised_visits").columns
    )


def test_refresh_outlines_is_idempotent(spark, awkward_dir, tmp_path):
    store = Store(spark, str(tmp_path))
    ingest.refresh_outlines(spark, awkward_dir, store.folder)
    first_run_rows = collect_sorted_rows(store.read("outlines"))
    rerun_df = ingest.refresh_outlines(spark, awkward_dir, store.folder)
    assert (
        rerun_df.filter("old_vertices != n_vertices").isEmpty()
        and collect_sorted_rows(store.read("outlines")) == first_run_rows
    )


def test_build_outlines_reports_unsupported_features_and_missing_layers(
    spark, awkward_dir, tmp_path
):
    store = Store(spark, str(tmp_path))
    outlines_df = ingest.build_outlines(
        spark, awkward_dir, store.folder, file_format="csv"
    )
    assert_same_rows(outlines_df, run_sql_definition("build_outlines", awkward_dir))
    assert collect_sorted_rows(
        store.read("unsupported_features"), "outline_name", "feature_id"
    ) == [("sliver", 1)]
    assert collect_sorted_rows(store.read("outlines_without_layer")) == [("nowhere",)]


def test_union_of_valid_and_invalid_rows_equals_input(spark, awkward_dir, tmp_path):
    store = Store(spark, str(tmp_path))
    sheet.validate_visits(spark, awkward_dir, store.folder)
    combined_df = store.read("valid_visits").unionByName(
        store.read("faulty_visits").drop("broken_rules")
    )
    assert_same_rows(combined_df, read_sheet(spark, awkward_dir).toArrow())


def test_schema_error_lists_all_mismatches(spark, awkward_dir, tmp_path):
    invalid_df = (
        read_sheet(spark, awkward_dir)
        .drop("chara", "site")
        .withColumnRenamed("ph", "site")
    )
    invalid_df.write.parquet(str(tmp_path / "site_visits.parquet"))
    with pytest.raises(
        SchemaError, match="site should be string but is double.*chara .* missing"
    ):
        sheet.tidy_survey(spark, str(tmp_path))


def test_cli_runs_job_with_options(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "dominant_species",
            awkward_dir,
            "--regions",
            "Z",
            "qa1_1",
            "--save",
            output_path,
        ]
    )
    assert set(collect_sorted_rows(spark.read.parquet(output_path), "region")) == {
        ("Z",),
        ("qa1_1",),
    }
    assert (
        cli.build_parser()
        .parse_args(["declining_sites", "d", "--per-region", "3"])
        .per_region
        == 3
    )
    assert "region_report" in cli.build_parser().format_help()


@pytest.mark.parametrize(
    "name",
    ["community_types", "depth_response", "frequent_assemblages", "stream_site_status"],
)
def test_job_handles_empty_sheet(spark, tmp_path, name):
    result_df = cli.JOBS[name](spark, append_rows(tmp_path, site_visits=[]))
    assert result_df.dropna().isEmpty()


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in cli.JOBS if f"`{name}`" not in job_docs] == []


def test_repair_and_layout_jobs_return_no_rows_for_empty_input(spark, tmp_path):
    data_dir = append_rows(tmp_path, **dict.fromkeys(TABLE_SCHEMAS, []))
    jobs = [
        ingest.read_layer_attributes,
        ingest.outlines_to_wgs84,
        report.place_map_markers,
        report.map_layout,
    ]
    with ThreadPoolExecutor(4) as pool:
        assert all(
            pool.map(
                lambda job: job(spark, data_dir).isEmpty(),
                [*cli.discover_jobs(repairs).values(), *jobs],
            )
        )
