"""Streaming jobs must converge to the batch result regardless of micro-batch boundaries, crashes and replays."""

from __future__ import annotations

import random
import threading
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fenscope.plans import streams
from fenscope.sources.store import Store
from tests.builders import (
    append_rows,
    assert_same_rows,
    run_sql_definition,
    collect_sorted_rows,
    parse_utc,
    make_visit,
)


def _run_with_crash_and_replay(
    spark, monkeypatch, job, directory, table_name, first_batch, second_batch
):
    """Run ``job`` on two input batches, crashing the second just after its first upsert and then replaying it."""
    data_dir = str(directory)
    out_dir = str(directory / "out")
    append_rows(directory, **{table_name: first_batch})
    job(spark, data_dir, out_dir)
    append_rows(directory, **{table_name: second_batch})

    original_upsert = Store.upsert

    def upsert_then_fail(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
        patcher.setattr(Store, "upsert", upsert_then_fail)
        job(spark, data_dir, out_dir)
    return job(spark, data_dir, out_dir)


@pytest.mark.parametrize(
    "name",
    [
        "stream_survey_statistics",
        "stream_presence_frequency",
        "stream_site_status",
        "stream_survey_campaigns",
        "stream_weekly_progress",
        "stream_vegetation_loss",
    ],
)
def test_visit_streams_recover_from_crash(
    spark, sample_dir, tmp_path, monkeypatch, name
):
    rows = pq.read_table(f"{sample_dir}/site_visits.parquet").to_pylist()
    random.Random(0).shuffle(rows)
    job = getattr(streams, name)
    result_df = _run_with_crash_and_replay(
        spark, monkeypatch, job, tmp_path, "site_visits", rows[:900], rows[900:]
    )
    expected = run_sql_definition(name, sample_dir)
    assert_same_rows(result_df, expected)

    if name == "stream_presence_frequency":
        deduplicated_df = spark.read.parquet(str(tmp_path / "out/first_entries"))
        assert deduplicated_df.count() == sum(expected["n_distinct"].to_pylist())
    if name == "stream_weekly_progress":
        excluded_df = spark.read.parquet(str(tmp_path / "out/set_aside"))
        assert excluded_df.count() + sum(expected["n_rows"].to_pylist()) == len(rows)


@pytest.mark.parametrize("name", ["stream_weekly_progress", "stream_vegetation_loss"])
def test_result_is_independent_of_file_order(spark, sample_dir, tmp_path, name):
    rows = pq.read_table(f"{sample_dir}/site_visits.parquet").to_pylist()
    rows.sort(key=lambda row: (row["received_ts"], row["row_id"]))
    for quarter in (2, 3, 0, 1):
        append_rows(
            tmp_path,
            site_visits=rows[quarter * len(rows) // 4 : (quarter + 1) * len(rows) // 4],
        )
    result_df = getattr(streams, name)(
        spark, str(tmp_path), str(tmp_path / "out"), files_per_batch=1
    )
    assert_same_rows(result_df, run_sql_definition(name, sample_dir))
    if name == "stream_weekly_progress":
        excluded_df = spark.read.parquet(str(tmp_path / "out/set_aside"))
        assert excluded_df.count() + result_df.selectExpr("sum(n_rows)").first()[
            0
        ] == len(rows)


def test_out_of_order_visit_can_raise_or_retract_alert(spark, tmp_path):
    def append_and_get_alerts(row):
        data_dir = append_rows(tmp_path, site_visits=[row])
        return collect_sorted_rows(
            streams.stream_vegetation_loss(spark, data_dir, str(tmp_path / "out")),
            "row_id",
            "previous_row_id",
        )

    assert append_and_get_alerts(make_visit(3, "0", "2023-03-01")) == []
    assert append_and_get_alerts(make_visit(1, "3", "2023-01-01")) == [(3, 1)]
    assert append_and_get_alerts(make_visit(2, "1", "2023-02-01")) == []


def test_tombstones_persist_across_restarts(spark, tmp_path, monkeypatch):
    def make_revision(revision_id, row_id, change_kind, day):
        metadata = {
            "revision_id": revision_id,
            "change_kind": change_kind,
            "revised_ts": parse_utc(f"2024-01-0{day}"),
        }
        return make_visit(row_id, [revision_id]) | metadata

    append_rows(tmp_path, site_visits=[make_visit(row_id, "0") for row_id in (1, 2, 3)])
    first_batch = [
        make_revision(1, 1, "delete", 5),
        make_revision(2, 2, "delete", 5),
        make_revision(3, 9, "upsert", 5),
    ]
    second_batch = [
        make_revision(4, 1, "upsert", 4),
        make_revision(5, 2, "upsert", 5),
        *first_batch,
    ]
    job = streams.stream_visit_revisions
    result_df = _run_with_crash_and_replay(
        spark, monkeypatch, job, tmp_path, "visit_revisions", first_batch, second_batch
    )
    assert collect_sorted_rows(result_df, "row_id", "revision_id", "chara") == [
        (2, 5, 5),
        (3, None, 0),
        (9, 3, 3),
    ]


def test_running_stream_picks_up_new_files(spark, tmp_path):
    data_dir = append_rows(tmp_path, site_visits=[make_visit(1, "1")])
    store = Store(spark, str(tmp_path / "out"))
    stream_thread = threading.Thread(
        target=streams.stream_site_status,
        args=(spark, data_dir, store.folder, "1 second"),
    )

    def wait_for_row(row_id):
        deadline = time.monotonic() + 120
        while time.monotonic() < deadline:
            if store.exists("site_status") and collect_sorted_rows(
                store.read("site_status"), "row_id"
            ) == [(row_id,)]:
                return True
            time.sleep(0.5)
        return False

    stream_thread.start()
    try:
        assert wait_for_row(1)
        append_rows(tmp_path, site_visits=[make_visit(2, "2", "2023-02-01")])
        assert wait_for_row(2)
    finally:
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        stream_thread.join()
