"""Test that grouped results do not depend on whether a group is split across partitions."""

from __future__ import annotations

import statistics

from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from fenscope.operators import groups as groups_module
from fenscope.operators.groups import Groups
from tests.builders import collect_sorted_rows

_ROWS_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "cold", None]),
        st.none() | st.integers(-5, 5),
    ),
    min_size=10,
    max_size=60,
)


@settings(
    max_examples=2,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(_ROWS_STRATEGY)
@example(
    [(None, None)] * 20 + [(None, 3), (None, None), (None, -1)] * 9 + [("cold", 1)]
)
def test_running_aggregates_match_python_reference(spark, either_route, pairs):
    input_df = spark.createDataFrame(
        [(i, *pair) for i, pair in enumerate(pairs)], "i int, k string, v int"
    )
    aggregations = {"total": ("sum", "v"), "low": ("min", "v"), "high": ("max", "v")}
    result_df = Groups.measure(input_df, ["k"]).apply(
        input_df,
        lambda grouping, df: grouping.with_totals(
            grouping.with_preceding(df, ["i"], **aggregations), size="count(*)"
        ),
    )

    expected = []
    for i, (key, _) in enumerate(pairs):
        preceding_values = [v for k, v in pairs[:i] if k == key and v is not None]
        agg_values = [
            agg_fn(preceding_values) if preceding_values else None
            for agg_fn in (sum, min, max)
        ]
        expected.append((i, *agg_values, sum(k == key for k, _ in pairs)))
    assert collect_sorted_rows(result_df, "i", *aggregations, "size") == expected


def test_medians_are_exact(spark, either_route):
    values_by_key = {
        "odd": [*range(31)],
        "even": [*range(40)],
        None: [1] * 9 + [7] * 9,
        "one": [2.5],
    }
    rows = [
        (key, float(v), float(-v * v))
        for key, values in values_by_key.items()
        for v in values
    ]
    input_df = spark.createDataFrame(rows, "k string, a double, b double")
    result_df = Groups.measure(input_df, ["k"]).apply(
        input_df, lambda grouping, df: grouping.medians(df, a="a", b="b")
    )
    assert {row.k: (row.a, row.b) for row in result_df.collect()} == {
        key: (statistics.median(values), statistics.median(-v * v for v in values))
        for key, values in values_by_key.items()
    }


def test_skew_is_flagged_only_above_group_size_limit(spark, tiny_tasks):
    grouping = Groups.measure(spark.range(12).selectExpr("id % 2 AS k"), ["k"])
    assert (
        grouping.largest,
        grouping.crowded,
        grouping.grown(lambda n: n + 1).crowded,
    ) == (6, False, True)


def test_handles_more_skewed_groups_than_tracking_limit(spark, tiny_tasks, monkeypatch):
    monkeypatch.setattr(groups_module, "_TRACKED_GROUPS", 2)
    input_df = spark.range(50).selectExpr("id", "id % 5 AS k")
    result_df = Groups.measure(input_df, ["k"]).apply(
        input_df, lambda grouping, df: grouping.with_position(df, ["id"], "n")
    )
    assert collect_sorted_rows(result_df, "id", "n") == [
        (i, i // 5 + 1) for i in range(50)
    ]


def test_skewed_group_is_distributed_across_partitions(spark, tiny_tasks):
    input_df = spark.range(3000).selectExpr("id", "IF(id % 3 = 0, NULL, id) AS k")
    result_df = Groups.measure(input_df, ["k"]).apply(
        input_df, lambda grouping, df: grouping.with_position(df, ["id"], "n")
    )
    null_key_pdf = (
        result_df.selectExpr("*", "spark_partition_id() AS task")
        .toPandas()
        .query("k.isna()")
    )
    assert (
        sorted(null_key_pdf.n) == list(range(1, 1001))
        and null_key_pdf.task.value_counts().max() < 500
    )
