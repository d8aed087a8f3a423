"""Test row version history and point-in-time queries for the master sheet."""

from __future__ import annotations

from pyspark.sql import functions as F

from fenscope.plans import sheet
from tests.builders import append_rows, collect_sorted_rows, parse_utc, make_visit


def test_version_history_and_point_in_time_snapshots(spark, tmp_path, either_route):
    def make_revision(
        revision_id: int, day: int, row: dict, change_kind: str = "upsert"
    ) -> dict:
        return row | {
            "revision_id": revision_id,
            "change_kind": change_kind,
            "revised_ts": parse_utc(f"2023-01-{day:02}"),
        }

    revisions = [
        make_revision(7, 5, make_visit(1, "2", crew="x")),
        make_revision(3, 15, make_visit(1, "2", crew="x")),
        make_revision(4, 15, make_visit(1), "delete"),
        make_revision(1, 20, make_visit(1, "3")),
        *(make_revision(10 + n, 21 + n, make_visit(1, [3, n])) for n in range(3)),
        make_revision(2, 18, make_visit(9, "1")),
    ]
    data_dir = append_rows(
        tmp_path,
        site_visits=[make_visit(1, "1"), make_visit(2, "1")],
        visit_revisions=revisions + revisions[:2],
    )
    output_dir = str(tmp_path / "out")
    day_columns = {name: F.day(name) for name in ("valid_from", "valid_to")}
    history_df = (
        sheet.visit_history(spark, data_dir, output_dir)
        .withColumns(day_columns)
        .drop("region", "survey_number")
    )
    assert collect_sorted_rows(history_df) == [
        (1, 1, None, "insert", 11, 11, None, "A"),
        (1, 2, 7, "update", 11, 15, "chara,crew", "A"),
        (1, 3, 3, "update", 15, 15, "", "A"),
        (1, 4, 4, "delete", 15, 20, None, None),
        (1, 5, 1, "insert", 20, 21, None, "A"),
        (1, 6, 10, "update", 21, 22, "ceratophyllum", "A"),
        (1, 7, 11, "update", 22, 23, "ceratophyllum", "A"),
        (1, 8, 12, "update", 23, None, "ceratophyllum", "A"),
        (2, 1, None, "insert", 11, None, None, "A"),
        (9, 1, 2, "insert", 18, None, None, "A"),
    ]
    for day, expected in {
        10: [],
        11: [(1, 2), (2, 1)],
        15: [(2, 1)],
        20: [(1, 3), (2, 1), (9, 1)],
    }.items():
        assert (
            collect_sorted_rows(
                sheet.visits_as_of(spark, data_dir, output_dir, f"2023-01-{day}"),
                "row_id",
                "chara",
            )
            == expected
        )
