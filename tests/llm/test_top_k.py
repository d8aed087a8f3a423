"""Test exact top-k search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from fenscope.llm.top_k import SortedListIndex, quantise, top_k
from tests.builders import collect_sorted_rows
from tests.llm.corpus import with_extra_columns


def search(spark, rows, wanted: str, **options):
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors_df = with_extra_columns(
        quantise(with_extra_columns(embeddings_df, "vector")),
        "score",
        "rank",
        "shard",
        "row_hash",
    )
    return collect_sorted_rows(top_k(vectors_df.filter(wanted), vectors_df, **options))


@pytest.mark.parametrize("tiles", [{}, {"shard_rows": 70, "block_rows": 9}])
def test_results_match_brute_force_with_ties(spark, tiles):
    vectors = np.random.default_rng(0).integers(-3, 4, (300, 5)) / 1000
    vectors[100:200], vectors[10] = vectors[0], 0
    quantised = np.floor(1024 * vectors).astype(int)
    expected = []
    for query_id in range(0, 300, 10):
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate((quantised @ quantised[query_id]).tolist())
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:10], 1)
        ]
    assert (
        search(spark, list(enumerate(vectors.tolist())), "vec_id % 10 = 0", **tiles)
        == expected
    )


def test_threshold_terminates_search_early():
    vectors = np.random.default_rng(0).integers(-1000, 1000, (50_000, 3))
    query = np.array([5, -3, 0])
    result = SortedListIndex(np.arange(50_000), vectors).search(
        query[None], np.array([-1]), 10
    )
    assert (
        result.ids[0].tolist()
        == np.argsort(-vectors @ query, kind="stable")[:10].tolist()
    )
    assert result.looked_at[0] < 5000


@pytest.mark.parametrize("score_type", [np.float64, np.int64, object])
def test_batched_queries_return_independent_results(score_type):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-9, 10, (7000, 6))
    ids = rng.permutation(7000) - 3000
    vectors[::3], vectors[1] = vectors[0], 0
    typed_vectors = vectors.astype(score_type)
    result = SortedListIndex(ids, typed_vectors).search(
        typed_vectors[:300], ids[:300], 10
    )
    for query_idx, scores in enumerate(vectors[:300] @ vectors.T):
        top_rows = [row for row in np.lexsort((ids, -scores))[:11] if row != query_idx][
            :10
        ]
        assert (result.ids[query_idx].tolist(), result.scores[query_idx].tolist()) == (
            ids[top_rows].tolist(),
            scores[top_rows].tolist(),
        )


def test_scores_beyond_double_precision_are_exact(spark):
    large, step = 2.0**19, 2.0**-10
    rows = [(0, [large, step]), (1, [large, 0.0]), (2, [large, step])]
    assert search(spark, rows, "vec_id = 0") == [(0, 1, 2, 2**58 + 1), (0, 2, 1, 2**58)]


def test_invalid_duplicate_and_edge_case_rows(spark):
    invalid_rows = [
        (2, None),
        (3, [1.0, None]),
        (4, [math.nan, 1.0]),
        (5, [-math.inf, 1.0]),
        (None, [1.0, 1.0]),
    ]
    rows = [
        (0, [1.0, 1.0]),
        (0, [1.0, 1.0]),
        (1, [-0.0001]),
        (1, [-0.0001]),
        (6, []),
        (7, [1e300, 1e300]),
        *invalid_rows,
    ]
    assert search(spark, rows, "vec_id IN (0, 2)") == [
        (0, 1, 7, 2**63 - 1),
        (0, 2, 6, 0),
        (0, 3, 1, -1024),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0])]])
def test_result_is_empty_without_queries_or_candidates(spark, rows):
    assert search(spark, rows, "vec_id = 0") == []
