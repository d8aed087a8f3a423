"""Test reassigning visits to regions by location and date, using synthetic data with injected errors."""

from __future__ import annotations

from fenscope.plans import repairs
from fenscope.sources.store import Store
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

WEST, EAST, BOTH, OUTSIDE = 0.5, 2.5, 1.5, 9.0
DAY = "2023-01-10"
LATER = "2023-06-10"
IDLE = "2023-03-03"

# Each case is (region code, longitude, date, expected), where expected is (proposed_region, finding, sure) or None.
CASES = [
    ("QA1_1", WEST, DAY, None),
    ("QA1_1", BOTH, DAY, None),
    ("QA1_1", WEST, LATER, None),
    ("QA1_2", EAST, DAY, None),
    (None, WEST, DAY, ("QA1_1", "missing", True)),
    (None, WEST, LATER, ("QA1_1", "missing", True)),
    (None, BOTH, DAY, ("QA1_1", "missing", False)),
    ("qa1_2 ", EAST, DAY, ("QA1_2", "misspelt", True)),
    ("QA1_é", EAST, DAY, ("QA1_2", "misspelt", True)),
    ("QA1-2", BOTH, DAY, ("QA1_2", "misspelt", False)),
    ("QA1_2", WEST, DAY, ("QA1_1", "misfiled", True)),
    ("ON_THE_EDGE", WEST, DAY, ("QA1_1", "misfiled", False)),
    ("ON_THE_EDGE", WEST, LATER, ("QA1_1", "misfiled", False)),
    (None, WEST, IDLE, None),
    (None, WEST, None, None),
    (None, OUTSIDE, DAY, None),
    (None, None, DAY, None),
]


def test_corrects_region_errors_and_flags_uncertain_ones_for_review(spark, tmp_path):
    rows = [
        make_visit(n, "12", day, region=code, long_dd=lon, lat_dd=0.5)
        for n, (code, lon, day, _) in enumerate(CASES)
    ]
    data_dir = append_rows(
        tmp_path,
        site_visits=[
            *rows,
            make_visit(
                99, region=None, long_dd=WEST, lat_dd=0.5, sav_status="Not visited"
            ),
        ],
        region_catalog=[
            make_catalog_entry(1, "QA1_1", "east"),
            make_catalog_entry(2, "QA1_2", " east"),
            make_catalog_entry(3, "QA1_1", "west"),
        ],
        outline_points=make_ring_rows("west", make_box(0, 0, 2, 1))
        + make_ring_rows("east", make_box(1, 0, 3, 1)),
    )
    store = Store(spark, str(tmp_path / "out"))
    proposals_df = repairs.refile_visits(spark, data_dir, store.folder)

    expected = [(n, *outcome) for n, (*_, outcome) in enumerate(CASES) if outcome]
    assert (
        collect_sorted_rows(
            proposals_df, "row_id", "proposed_region", "finding", "sure"
        )
        == expected
    )
    assert_same_rows(proposals_df, run_sql_definition("refile_visits", data_dir))
    confident_proposals = [
        (n, region) for n, region, _, is_confident in expected if is_confident
    ]
    revisions = collect_sorted_rows(
        store.read("region_revisions"),
        "revision_id",
        "row_id",
        "region",
        "survey_number",
        "chara",
    )
    assert revisions == [
        (revision_id, *row, 1, 1)
        for revision_id, row in enumerate(confident_proposals, start=1)
    ]
    assert store.read("regions_to_review").count() == len(expected) - len(
        confident_proposals
    )
