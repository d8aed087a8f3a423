"""Test query plan and runtime properties that cannot be verified from results alone."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest

from fenscope.operators import dominance, frames
from fenscope.operators.frames import null_safe_join, summarise
from fenscope.plans import ecology, report, steps, surveys
from fenscope.runtime import TABLE_BUCKETS, checkpoint, scratch_table, get_shared_folder
from fenscope.sources.store import Store
from tests.builders import settings


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_species_frequency_prunes_columns_and_shuffles_once(spark, sample_dir, plan_of):
    plan = plan_of(steps.species_frequency(spark, sample_dir))
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    assert "field_notes" not in plan and "Python" not in plan


def test_abundance_and_frequency_uses_one_scan_and_no_join(spark, sample_dir, plan_of):
    plan = plan_of(surveys.abundance_and_frequency(spark, sample_dir))
    assert [
        len(re.findall(rf"\(\d+\) \w*{node}", plan))
        for node in ("Scan", "Exchange", "Join")
    ] == [1, 2, 0]


def test_report_computes_survey_months_once_for_both_maps(
    spark, awkward_dir, monkeypatch
):
    calls = []
    original_survey_months = dominance.survey_months
    monkeypatch.setattr(
        dominance,
        "survey_months",
        lambda visits: calls.append(visits) or original_survey_months(visits),
    )
    report.region_report(spark, awkward_dir)
    assert len(calls) == 1


def test_bucket_count_is_configurable(spark, tmp_path):
    with settings(spark, {TABLE_BUCKETS: "5"}):
        Store(spark, str(tmp_path)).write("numbers", spark.range(100), ["id"])
    assert len(list(tmp_path.glob("numbers/rows/*/bucket=*"))) == 5


def test_region_filter_is_pushed_down_to_every_scan(spark, sample_dir, plan_of):
    plan = plan_of(report.dominant_species(spark, sample_dir, regions=["QA1_1"]))
    pushed_filters = re.findall(r"PushedFilters: .*", plan)
    assert pushed_filters and all(
        "EqualTo(region,QA1_1)" in filters for filters in pushed_filters
    )
    assert "Window" not in plan


def test_top_sites_are_limited_before_the_shuffle(spark, sample_dir, plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial",
        plan_of(ecology.declining_sites(spark, sample_dir)),
    )


def test_join_with_aggregate_splits_skewed_partition(spark, plan_of):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    with settings(spark, skew_join_conf):
        skewed_df = spark.range(60_000).selectExpr(
            "xxhash64(id) AS v", "IF(id % 3 = 0, NULL, id % 1000) AS k"
        )
        joined_df = null_safe_join(
            skewed_df, summarise(skewed_df, ["k"], n="count(*)"), ["k"]
        )
        assert joined_df.toArrow().num_rows == 60_000
        assert "skew=true" in plan_of(joined_df)


def test_only_tables_within_row_limit_are_broadcast(spark, plan_of, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 5)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_dfs = [
            null_safe_join(
                spark.range(9), frames.broadcast_if_small(spark.range(n)), ["id"]
            )
            for n in (5, 6)
        ]
        assert ["Broadcast" in plan_of(df) for df in joined_dfs] == [True, False]


def test_only_scans_with_too_few_partitions_are_repartitioned(spark):
    single_partition_df, parallel_df = (
        spark.range(100, numPartitions=n)
        for n in (1, spark.sparkContext.defaultParallelism)
    )
    assert (
        frames.repartition_scan_if_needed(
            single_partition_df, "id"
        ).rdd.getNumPartitions()
        > 1
    )
    assert frames.repartition_scan_if_needed(parallel_df, "id") is parallel_df


def test_checkpoints_are_reliable_and_use_the_shared_folder(spark):
    lineage = checkpoint(spark.range(3)).rdd.toDebugString().decode()
    assert "ReliableCheckpointRDD" in lineage
    assert spark.conf.get("spark.checkpoint.dir", "") in get_shared_folder(spark)


def test_scratch_table_does_not_inherit_join_size_estimate(spark):
    df = spark.range(1000)
    for _ in range(3):
        df = scratch_table(df.join(df, "id"))
    assert (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        < 100_000
    )
    assert all(
        get_shared_folder(spark).removeprefix("file:") in file
        for file in df.inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
