"""Integration tests for the workbook jobs, using synthetic files written to disk."""

from __future__ import annotations

import io
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from fenscope.plans import ingest, sheet, streams
from fenscope.schema import SHEET_SCHEMA
from fenscope.sources import ooxml, xlsx
from fenscope.sources.store import Store
from fenscope.sources.survey_workbooks import HEADERS
from tests.builders import (
    append_rows,
    assert_same_rows,
    run_sql_definition,
    collect_sorted_rows,
    parse_utc,
    make_visit,
)
from tests.file_builders import (
    REQUIRED_HEADERS,
    write_files,
    make_survey_workbook,
    make_workbook,
)

_VALID_WORKBOOK = make_survey_workbook([45000, "A", "R", 1, 3])

# Synthetic files that are deliberately corrupt or invalid.
_INVALID_FILES = {
    "notes.txt": b"not a workbook",
    "~$lock.xlsx": b"\x05owner",
    "cut.xlsx": _VALID_WORKBOOK[: len(_VALID_WORKBOOK) // 2],
    "broken late.xlsx": make_survey_workbook(
        [45000, "A", "R", 1], [("s", "<v>999</v>")]
    ),
    "other sheet.xlsx": make_workbook({"data": [REQUIRED_HEADERS]}),
    "few columns.xlsx": make_workbook({"Data": [REQUIRED_HEADERS[1:], ["A"]]}),
}
_EXPECTED_OUTCOMES = {
    "notes.txt": "ignored",
    "~$lock.xlsx": "unreadable",
    "cut.xlsx": "unreadable",
    "broken late.xlsx": "unreadable",
    "other sheet.xlsx": "no_sheet",
    "few columns.xlsx": "missing_column",
}


def test_casts_cells_and_reports_failures(spark, tmp_path):
    rich_text_cell = (
        "inlineStr",
        "<is><r><t>R_x000D_</t></r><r><t>2</t></r><rPh><t>sound</t></rPh></is>",
    )
    rows = [
        [
            45000.5 + 0.6 / 86400,
            " \tA\n ",
            12,
            " 7 ",
            "1.5",
            "<Null>",
            ("e", "<v>#N/A</v>"),
            "2d",
        ],
        [],
        ["see notes", "", rich_text_cell, 2.5, " ", "NaN", "-.5", ("b", "<v>1</v>")],
        [59, 1.25, ("str", "<f>A1</f><v>F</v>"), 3e10],
    ]
    date1904_sheets = {
        "Read me": [["x"]],
        "Data": [["EXTRA", *REQUIRED_HEADERS[::-1]], ["x", *[None] * 11, 1]],
    }
    files = {
        "a b/1900.xlsx": make_survey_workbook(*rows),
        "a b/c/1904.xlsx": make_workbook(date1904_sheets, shared=False, date1904=True),
        **_INVALID_FILES,
    }
    input_dir = write_files(tmp_path / "in", files)
    output_dir = str(tmp_path / "out")
    ingest.read_survey_workbooks(spark, input_dir, output_dir)
    result_df = ingest.read_survey_workbooks(spark, input_dir, output_dir)

    columns = (
        "site",
        "region",
        "survey_number",
        "chara",
        "ceratophyllum",
        "hydrilla",
        "lat_dd",
    )
    assert collect_sorted_rows(
        result_df.selectExpr(
            "file_path", "sheet_row", "string(visit_ts) AS t", *columns
        )
    ) == [
        (
            "a b/1900.xlsx",
            2,
            "2023-03-15 12:00:01",
            "A\n",
            "12",
            7,
            1.5,
            None,
            None,
            None,
        ),
        ("a b/1900.xlsx", 4, None, None, "R\r2", None, None, None, -0.5, None),
        (
            "a b/1900.xlsx",
            5,
            "1900-02-28 00:00:00",
            "1.25",
            "F",
            None,
            None,
            None,
            None,
            None,
        ),
        (
            "a b/c/1904.xlsx",
            2,
            "1904-01-02 00:00:00",
            None,
            None,
            None,
            None,
            None,
            None,
            None,
        ),
    ]
    store = Store(spark, output_dir)
    assert (
        dict(
            collect_sorted_rows(store.read("rejected_workbooks"), "file_path", "reason")
        )
        == _EXPECTED_OUTCOMES
    )
    assert collect_sorted_rows(
        store.read("unconverted_cells"), "sheet_row", "column_name", "content"
    ) == [
        (2, "ceratophyllum", "<Null>"),
        (2, "hydrilla", "#N/A"),
        (2, "najas_guadalupensis", "2d"),
        (4, "ceratophyllum", "NaN"),
        (4, "najas_guadalupensis", "TRUE"),
        (4, "survey_number", "2.5"),
        (4, "visit_ts", "see notes"),
        (5, "survey_number", "30000000000"),
    ]


def test_large_workbook_is_parsed_in_chunks_and_loaded_atomically(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(xlsx, "PIECE_BYTES", 500)
    rows = [
        [45000, f"site {row_number}", "R", row_number] for row_number in range(2, 200)
    ]
    # The last row of bad.xlsx deliberately references a shared string that does not exist.
    files = {
        "good.xlsx": make_survey_workbook(*rows),
        "bad.xlsx": make_survey_workbook(*rows, [("s", "<v>999</v>")]),
    }
    result_df = ingest.read_survey_workbooks(spark, write_files(tmp_path, files))
    assert collect_sorted_rows(
        result_df, "file_path", "sheet_row", "site", "survey_number"
    ) == [
        ("good.xlsx", row_number, f"site {row_number}", row_number)
        for row_number in range(2, 200)
    ]


def test_sheet_split_across_workbooks_gives_same_statistics(
    spark, sample_dir, tmp_path
):
    def trim_to_null(value):
        return value.strip(" \t") or None if isinstance(value, str) else value

    def row_to_cells(row):
        serial_date = row["visit_ts"] and (
            row["visit_ts"] - parse_utc("1899-12-30")
        ) / timedelta(days=1)
        return [serial_date, *(row[name] for name in list(SHEET_SCHEMA)[1:])]

    rows = pq.read_table(f"{sample_dir}/site_visits.parquet").to_pylist()
    files = {
        f"{part}.xlsx": make_workbook(
            {"Data": [[*HEADERS.values()], *map(row_to_cells, rows[part::3])]}, part > 0
        )
        for part in range(3)
    }
    result_df = ingest.workbooks_to_statistics(
        spark, write_files(tmp_path / "in", files)
    )
    reference_dir = append_rows(
        tmp_path,
        site_visits=[{k: trim_to_null(v) for k, v in row.items()} for row in rows],
    )
    assert_same_rows(
        result_df, run_sql_definition("abundance_and_frequency", reference_dir)
    )


def test_merge_upserts_redelivered_visits(spark, tmp_path):
    existing_visits = [
        make_visit(1, "1", region="R"),
        make_visit(2, "1", region="R"),
        make_visit(3, "1", region="R", site=None),
    ]
    data_dir = append_rows(tmp_path, site_visits=existing_visits)
    older_workbook = make_survey_workbook(
        [45000, "A", "R", 1, 2], [45000, "B", "R", 1, 2], [45000, None, "R", 1, 2]
    )
    newer_workbook = make_survey_workbook(
        [45000, "A", "R", 1, 3], [45000, "A", "R", 1, 3]
    )
    write_files(tmp_path / "in", {"z.xlsx": older_workbook}, modified=1000)
    input_dir = write_files(
        tmp_path / "in",
        {"a.xlsx": newer_workbook, "b.xlsx": newer_workbook},
        modified=2000,
    )

    output_dir = str(tmp_path / "out")
    for _ in range(2):
        merged_df = sheet.merge_workbook_deliveries(
            spark, data_dir, output_dir, workbooks=input_dir
        )
        assert collect_sorted_rows(
            merged_df, "row_id", "file_path", "sheet_row", "site", "chara"
        ) == [
            (3, None, None, None, 1),
            (None, "b.xlsx", 2, "A", 3),
            (None, "b.xlsx", 3, "A", 3),
            (None, "z.xlsx", 3, "B", 2),
        ]
    assert set(SHEET_SCHEMA) < set(
        Store(spark, output_dir).read("merged_visits").columns
    )
    assert collect_sorted_rows(
        Store(spark, output_dir).read("deliveries_without_key"), "sheet_row"
    ) == [(4,)]


def test_older_delivery_does_not_overwrite_newer_rows(spark, tmp_path):
    data_dir = append_rows(
        tmp_path, site_visits=[make_visit(1, "1", region="R", site="B")]
    )
    output_dir = str(tmp_path / "out")
    newer_dir = write_files(
        tmp_path / "first",
        {"a.xlsx": make_survey_workbook([45000, "A", "R", 1, 3])},
        modified=2000,
    )
    two_site_workbook = make_survey_workbook(
        [45000, "A", "R", 1, 2], [45000, "B", "R", 1, 2]
    )
    older_dir = write_files(
        tmp_path / "second", {"z.xlsx": two_site_workbook}, modified=1000
    )
    sheet.merge_workbook_deliveries(spark, data_dir, output_dir, newer_dir)
    merged_df = sheet.merge_workbook_deliveries(spark, data_dir, output_dir, older_dir)
    assert collect_sorted_rows(merged_df, "site", "file_path", "chara") == [
        ("A", "a.xlsx", 3),
        ("B", "z.xlsx", 2),
    ]


def test_decodes_escaped_surrogate_pairs_and_replaces_lone_surrogates(spark, tmp_path):
    escaped_to_decoded = {
        "_xD83D__xDC0A_!": "\U0001f40a!",
        "a_xD83D_b": "a\ufffdb",
        "_xDC0A__x0041_": "\ufffdA",
        "_x005F_x0041_": "_x0041_",
    }
    sheets = {
        "Data": [
            REQUIRED_HEADERS,
            *([45000, site, "R", 1] for site in escaped_to_decoded),
        ]
    }
    files = {
        "shared.xlsx": make_workbook(sheets),
        "inline.xlsx": make_workbook(sheets, shared=False),
    }
    result_df = ingest.read_survey_workbooks(spark, write_files(tmp_path, files))
    assert [
        row[-1]
        for row in collect_sorted_rows(result_df, "file_path", "sheet_row", "site")
    ] == [*escaped_to_decoded.values()] * 2


def test_failure_during_chunking_rejects_entire_file(spark, tmp_path, monkeypatch):
    original_pieces = ooxml.Workbook.pieces

    def yield_chunks_then_fail(workbook, member, size):
        yield from original_pieces(workbook, member, size)
        if "doomed" in workbook.strings.values():
            raise ValueError("made-up damage")

    monkeypatch.setattr(ooxml.Workbook, "pieces", yield_chunks_then_fail)
    input_dir = write_files(
        tmp_path / "in",
        {
            "good.xlsx": _VALID_WORKBOOK,
            "bad.xlsx": make_survey_workbook([45000, "doomed", "R", 1]),
        },
    )
    store = Store(spark, str(tmp_path / "out"))
    assert collect_sorted_rows(
        ingest.read_survey_workbooks(spark, input_dir, store.folder), "file_path"
    ) == [("good.xlsx",)]
    assert collect_sorted_rows(
        store.read("rejected_workbooks"), "file_path", "reason"
    ) == [("bad.xlsx", "unreadable")]


def test_intake_loads_each_file_once_across_restarts(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    input_dir = write_files(
        tmp_path / "in", {"one.xlsx": _VALID_WORKBOOK, **_INVALID_FILES}
    )
    streams.stream_workbook_intake(spark, input_dir, output_dir)
    write_files(
        tmp_path / "in",
        {"old/copy.xlsx": _VALID_WORKBOOK, "empty.xlsx": make_survey_workbook()},
        modified=1000,
    )
    log_df = streams.stream_workbook_intake(spark, input_dir, output_dir)

    expected_loaded = [
        ("empty.xlsx", "loaded", 0),
        ("old/copy.xlsx", "loaded", 1),
        ("one.xlsx", "loaded", 1),
    ]
    assert collect_sorted_rows(log_df) == sorted(
        expected_loaded + [(*item, 0) for item in _EXPECTED_OUTCOMES.items()]
    )
    assert Store(spark, output_dir).read("intake_visits").count() == 2
    assert Store(spark, output_dir).read("intake_rejected").count() == len(
        _INVALID_FILES
    )


def test_catalog_and_vertex_files_resolve_to_latest_readable_version(spark, tmp_path):
    def make_single_sheet_workbook(*rows):
        return make_workbook({"any": rows})

    older_files = {
        "z/Outline Names.xlsx": make_single_sheet_workbook(
            ["R0"], ["R1", "gone", "Old"], [], [None, "pond"]
        ),
        "z/marsh .xlsx": make_single_sheet_workbook(["long", "lat"], [9, 9]),
        "z/pond .xlsx": make_single_sheet_workbook(["long", "lat"], [5, 6]),
        "z/Pond .xlsx": make_single_sheet_workbook(["long", "lat"], [9, 9]),
    }
    # Two of these files are deliberately not workbooks.
    newer_files = {
        "a/Outline Names.xlsx": make_single_sheet_workbook(
            ["x"], ["R1", "x"], [" R1\t", " marsh ", "", "remark"], [7]
        ),
        "a/ marsh .xlsx": make_single_sheet_workbook(
            ["id", "lat", "long"], [1, 2, 1], [2, "<Null>", 1], [], [4, 4, 3]
        ),
        "a/pond .xlsx": b"cut off",
        "b/Outline Names.xlsx": b"cut off",
    }
    write_files(tmp_path / "in", older_files, modified=1000)
    input_dir = write_files(tmp_path / "in", newer_files, modified=2000)
    output_dir = str(tmp_path / "out")

    assert collect_sorted_rows(
        ingest.read_region_catalog(spark, input_dir, output_dir)
    ) == [
        ("7", None, None, "a/Outline Names.xlsx", 4),
        ("R1", "marsh", None, "a/Outline Names.xlsx", 3),
    ]
    assert collect_sorted_rows(ingest.load_outlines(spark, input_dir, output_dir)) == [
        ("marsh", 0, 1, 2, "a/ marsh .xlsx"),
        ("marsh", 3, 3, 4, "a/ marsh .xlsx"),
        ("pond", 0, 5, 6, "z/pond .xlsx"),
    ]
    store = Store(spark, output_dir)
    assert collect_sorted_rows(store.read("unreadable_lists"), "file_path") == [
        ("b/Outline Names.xlsx",)
    ]
    assert collect_sorted_rows(store.read("outlines_without_file")) == [
        ("gone",),
        ("x",),
    ]


def test_sheet_with_comments_and_cdata_splits_on_row_boundaries():
    cdata_cell = (
        "inlineStr",
        '<!-- <row r="9"> --><is><t><![CDATA[<row r="9"> & <!-- -->]]></t></is>',
    )
    workbook = ooxml.Workbook(make_workbook({"Data": [[cdata_cell]] * 3}))
    chunks = [
        list(ooxml.rows(io.BytesIO(xml), {}, False))
        for xml, _ in workbook.pieces(workbook.sheet_member(None), 1)
    ]
    assert chunks == [
        [(row_number, {0: (None, '<row r="9"> & <!-- -->', None)})]
        for row_number in (1, 2, 3)
    ]


def test_invalid_cell_reference_raises_corrupt_file_error():
    # A deliberately corrupted sheet.
    sheet_xml = b'<worksheet xmlns="x"><row r="1"><c r="AAAAAAAAAAAA1"><v>1</v></c></row></worksheet>'
    with pytest.raises(ooxml.CORRUPT_FILE_ERRORS):
        list(ooxml.rows(io.BytesIO(sheet_xml), {}, date1904=False))
