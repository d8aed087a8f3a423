"""Tests for cleaning the master sheet. The synthetic rows contain deliberate data entry errors."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from fenscope.models import reentries
from fenscope.operators import linkage, numbering
from fenscope.plans import repairs, report
from fenscope.runtime import checkpoint
from fenscope.schema import OTHER_TAXA, TABLE_SCHEMAS
from fenscope.sources.store import Store
from tests.builders import (
    append_rows,
    make_box,
    make_catalog_entry,
    make_df,
    make_ring_rows,
    collect_sorted_rows,
    parse_utc,
    make_visit,
)


@examples(max_examples=400, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 5), st.sampled_from([-(2**31), 1, 2, 4, 7])),
        min_size=1,
        max_size=14,
    )
)
def test_label_days_matches_brute_force(rows):
    counts = Counter(rows)
    labellings = combinations_with_replacement(
        sorted({number for _, number in rows}), 6
    )
    expected = min(
        labellings,
        key=lambda labels: (
            -sum(counts[day_label] for day_label in enumerate(labels)),
            labels,
        ),
    )
    days, survey_numbers = np.array(list(counts), np.int32).T
    assert (
        tuple(
            numbering.label_days(
                np.arange(6), days, survey_numbers, np.array(list(counts.values()))
            )[0]
        )
        == expected
    )


def _make_revision(revision_id, row, change_kind="upsert"):
    return {
        **row,
        "revision_id": revision_id,
        "change_kind": change_kind,
        "revised_ts": parse_utc("2024-01-01"),
    }


def test_links_reentries_transitively_and_keeps_revisits_separate(spark):
    long_note = "reed " * 5000
    chained_rows = [
        make_visit(100 - n, "1", "2023-05-01", **dict.fromkeys(OTHER_TAXA[:n], 1.0))
        for n in range(4)
    ]
    visits = [
        make_visit(1, "20", field_notes=long_note),
        make_visit(2, "2-", field_notes=long_note),
        make_visit(3, "2", field_notes=f"{long_note}."),
        make_visit(4, "2", field_notes=long_note, region=None),
        make_visit(5, "2", "2023-01-10 00:00:01", field_notes=long_note),
        make_visit(6, "02", field_notes=long_note),
        make_visit(7, "1", None, crew="north"),
        make_visit(8, "1", None, crew="North"),
        make_visit(9, "1", None, platform="north", typha=0.0),
        *chained_rows,
    ]
    assert collect_sorted_rows(
        linkage.link_reentries(make_df(spark, "site_visits", visits))
    ) == [
        (1, 1, 4, ""),
        (2, 1, 4, ""),
        (3, 1, 4, "field_notes"),
        (4, 1, 4, "region"),
        (5, 5, 1, ""),
        (6, 6, 1, ""),
        (7, 7, 2, ""),
        (8, 7, 2, "crew"),
        (9, 9, 1, ""),
        (97, 97, 4, ""),
        (98, 97, 4, "eleocharis"),
        (99, 97, 4, "cladium,eleocharis"),
        (100, 97, 4, "cladium,eleocharis,typha"),
    ]


def test_fit_match_weights_recovers_known_mixture_probabilities():
    rng = np.random.default_rng(0)
    m_probs = np.array([0.99, 0.9, 0.8, 0.95, 0.7])
    u_probs = np.array([0.01, 0.3, 0.1, 0.6, 0.2])
    agreements = rng.random((40_000, 5)) < np.where(
        rng.random((40_000, 1)) < 0.25, m_probs, u_probs
    )
    patterns = np.where(agreements, 1, -1) * (rng.random(agreements.shape) > 0.2)
    fitted = reentries.fit_match_weights(
        *np.unique(patterns, axis=0, return_counts=True)
    )
    assert np.hstack(fitted) == pytest.approx([0.25, *m_probs, *u_probs], abs=0.015)


def test_links_reentries_with_two_errors_and_keeps_revisits_separate(spark):
    rng = random.Random(0)

    def make_random_visit(site_index):
        readings = {
            name: rng.randrange(300) / 10
            for name in ("water_depth_cm", "ph", "gps_error_m")
            if rng.random() < 0.8
        }
        position = {
            "lat_dd": 26 + site_index / 250 + rng.randrange(60) / 1e6,
            "long_dd": -80 + rng.randrange(60) / 1e6,
        }
        visit_ts = parse_utc("2023-01-10") + timedelta(days=rng.randrange(3))
        return make_visit(
            0,
            f"{site_index % 3}{rng.choice('0001')}",
            site=f"S{site_index}",
            visit_ts=visit_ts,
            **position,
            **readings,
        )

    typos = {
        "site": "s",
        "survey_number": 11,
        "lat_dd": 62.0,
        "chara": 22.0,
        "ph": 71.0,
        "crew": "?",
    }
    originals = [
        make_random_visit(site_index)
        for site_index in (*range(500), *range(200), *[0] * 60)
    ]
    source_ids = [*rng.sample(range(len(originals)), 200), *[3] * 500]
    visits = [
        *originals,
        *(
            originals[n] | dict(rng.sample(list(typos.items()), n % 3))
            for n in source_ids
        ),
    ]
    identical_revisit = originals[0] | {"visit_ts": parse_utc("2023-02-01")}
    visits_df = make_df(
        spark,
        "site_visits",
        [row | {"row_id": n} for n, row in enumerate([*visits, identical_revisit])],
    )
    result = reentries.link_by_probability(visits_df)
    *visit_ids, revisit_id = (
        visit_id
        for _, visit_id in collect_sorted_rows(result.groups, "row_id", "visit_id")
    )
    assert visit_ids[: len(originals)] == list(
        range(len(originals))
    ) and revisit_id == len(visits)
    assert np.equal(visit_ids[len(originals) :], source_ids)[
        :200
    ].mean() >= 0.9 and set(visit_ids[-500:]) == {3}
    assert collect_sorted_rows(result.links.filter("NOT same_time"), "b") == [
        (revisit_id,)
    ]


def test_cleaning_accounts_for_every_row_recovers_from_failure_and_feeds_report(
    spark, tmp_path
):
    visits = [
        make_visit(1, "1"),
        make_visit(2, "2", region="qa1_1 "),
        make_visit(3, "1", site="B", survey_number=None, lat_dd=None),
        make_visit(4, "1", site="C", sav_status="Not visited", region="qa1_1"),
        make_visit(5, "9", site="D", lat_dd=None, long_dd=200.0),
        make_visit(6, "1", site="E", region="QA1_2"),
        make_visit(7, "1", site="F"),
        make_visit(8, "9", site="G"),
    ]
    revisions = [
        _make_revision(1, make_visit(7), "delete"),
        _make_revision(2, make_visit(8, "3", site="G")),
        _make_revision(3, make_visit(20), "delete"),
    ]
    tables = {
        "region_catalog": [make_catalog_entry(1, "QA1_1", "marsh")],
        "outline_points": make_ring_rows("marsh", make_box(0, 0, 1, 1)),
    }
    data_dir = append_rows(
        tmp_path, site_visits=visits, visit_revisions=revisions + revisions, **tables
    )
    store = Store(spark, str(tmp_path / "out"))
    original_write = Store.write

    def fail_on_audit_log_write(self, name, *args, **kwargs):
        if name == "mended_values":
            raise RuntimeError("stopped")
        return original_write(self, name, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patcher, pytest.raises(RuntimeError):
        patcher.setattr(Store, "write", fail_on_audit_log_write)
        repairs.clean_master_sheet(spark, data_dir, store.folder)
    assert not store.exists("clean_visits") and not store.exists("row_outcomes")

    assert collect_sorted_rows(
        repairs.clean_master_sheet(spark, data_dir, store.folder)
    ) == [
        (1, "kept", 1, "QA1_1", 1, False),
        (2, "reentered", 1, "QA1_1", 1, True),
        (3, "kept", 3, "QA1_1", 1, True),
        (4, "unvisited", None, "QA1_1", 1, True),
        (5, "quarantined", None, "QA1_1", 1, False),
        (6, "quarantined", None, "QA1_2", 1, False),
        (7, "deleted", None, None, None, False),
        (8, "kept", 8, "QA1_1", 1, False),
        (20, "deleted", None, None, None, False),
    ]
    assert collect_sorted_rows(store.read("mended_values")) == [
        (2, "region", "qa1_1 ", "QA1_1"),
        (3, "survey_number", None, "1"),
        (4, "region", "qa1_1", "QA1_1"),
    ]
    expected_violations = [
        (5, ["bad_position", "score_range"]),
        (6, ["unknown_region"]),
    ]
    assert (
        collect_sorted_rows(store.read("quarantined_visits"), "row_id", "broken_rules")
        == expected_violations
    )
    assert store.read("clean_visits").dtypes == list(
        TABLE_SCHEMAS["site_visits"].items()
    )

    report.region_report(spark, data_dir, store.folder, clean_dir=store.folder)
    assert collect_sorted_rows(
        store.read("figures/Abundance").filter("abundance > 0"), "species", "abundance"
    ) == [("CHARA", 5)]
