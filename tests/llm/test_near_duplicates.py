"""Tests for near-duplicate clustering, checked against brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from fenscope.llm import near_duplicates as module
from fenscope.llm.components import connected_components
from fenscope.llm.minhash import MinHash
from fenscope.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    make_prose,
    with_extra_columns,
)


def label_connected_components(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def brute_force_clusters(
    texts: list[str | None], shingle_size: int, threshold_percent: int
) -> list[tuple]:
    shingle_sets = []
    for words in ((text or "").encode().lower().split() for text in texts):
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]
    return [
        (n, len(shingle_sets[n]), label, n == label)
        for n, label in enumerate(label_connected_components(len(shingle_sets), edges))
    ]


def make_near_duplicate_texts() -> list[str | None]:
    """Generate copies at varying edit distances, a transitive chain, a cluster without its original, and edge cases."""
    original = make_prose(1, 150)
    words = [f"w{n}" for n in range(400)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "WORD",
        "Two words",
        "É",
        "é",
        original,
        original,
        original.upper(),
    ]
    texts += [apply_random_edits(original, n % 9, n) for n in range(90)] + [
        original[: 800 + 9 * n] for n in range(20)
    ]
    texts += [apply_random_edits(make_prose(2, 150), 2 + n % 2, n) for n in range(50)]
    texts += [" ".join(words[7 * n : 7 * n + 100]) for n in range(30)]
    texts += [
        f"{make_prose(3, 100)} {make_prose(100 + n, 4 + n)}" for n in range(30)
    ] + [make_prose(n) for n in range(10, 30)]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "percent", "crowded"),
    [(3, 85, 16), (3, 85, 1), (5, 80, 16), (5, 80, 1000)],
)
def test_components_match_brute_force(spark, monkeypatch, width, percent, crowded):
    monkeypatch.setattr(module, "_BLOCK_NODES", 8)
    texts = make_near_duplicate_texts()
    clusters_df = find_near_duplicates(
        make_documents_df(spark, texts), MinHash(width, percent), crowded
    )
    assert collect_sorted_rows(clusters_df) == brute_force_clusters(
        texts, width, percent
    )


def test_threshold_is_exact_and_long_texts_are_not_truncated(spark):
    def make_text(prefix: str, num_shingles: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(num_shingles + 2))

    texts = [
        make_text("a", 100),
        make_text("a", 85),
        make_text("b", 200_000),
        make_text("b", 169_999),
    ]
    clusters_df = find_near_duplicates(make_documents_df(spark, texts), MinHash(3, 85))
    assert collect_sorted_rows(clusters_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


@pytest.mark.parametrize("fewest_edits", [0, 1], ids=["with its original", "without"])
def test_large_cluster_verifies_few_candidate_pairs(spark, monkeypatch, fewest_edits):
    pair_counts = []
    original_verify = module._confirmed

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(module, "_confirmed", verify_spy)
    texts = [
        apply_random_edits(make_prose(1, 150), fewest_edits + n % 8, n)
        for n in range(2000)
    ]
    find_near_duplicates(make_documents_df(spark, texts), MinHash(3, 85))
    assert sum(pair_counts) < 3 * len(texts)


def test_templated_pages_are_compared_in_single_bucket(spark, monkeypatch):
    rng = random.Random(0)
    template = make_prose(1, 400).split()
    searched_dfs = []
    texts = [
        " ".join(
            f"slot{i}{rng.choice('abc')}" if i % 13 == 6 else word
            for i, word in enumerate(template)
        )
        for _ in range(500)
    ]
    original_search = module._pairs_across_components
    monkeypatch.setattr(
        module,
        "_pairs_across_components",
        lambda *args: searched_dfs.append(args[0]) or original_search(*args),
    )
    actual = collect_sorted_rows(
        find_near_duplicates(make_documents_df(spark, texts), MinHash(3, 85))
    )
    assert actual == brute_force_clusters(texts, 3, 85) and not all(
        kept for *_, kept in actual
    )
    assert searched_dfs[0].count() == len(texts)


def test_search_in_large_template_cluster_stops_once_pages_are_connected(
    spark, monkeypatch
):
    rng = random.Random(0)
    template = make_prose(1, 400).split()
    comparison_counts = []
    texts = [
        " ".join(
            f"slot{i}{rng.choice('ab')}" if i % 13 == 6 else word
            for i, word in enumerate(template)
        )
        for _ in range(800)
    ]
    original_search = module._pairs_across_components

    def search_spy(mixed_buckets_df, candidates, minhash, max_partners):
        comparison_counts.append(
            sum(
                max_partners or size
                for size, in collect_sorted_rows(
                    mixed_buckets_df.filter("component <> main"), "size"
                )
            )
        )
        return original_search(mixed_buckets_df, candidates, minhash, max_partners)

    monkeypatch.setattr(module, "_pairs_across_components", search_spy)
    monkeypatch.setattr(module, "_FIRST_PARTNERS", 32)
    assert collect_sorted_rows(
        find_near_duplicates(make_documents_df(spark, texts), MinHash(3, 85))
    ) == brute_force_clusters(texts, 3, 85)
    assert len(comparison_counts) > 1 and sum(comparison_counts) < 120 * len(texts)


def test_deduplication_keeps_exactly_one_row_per_cluster(spark):
    texts = [
        make_prose(1),
        make_prose(1),
        apply_random_edits(make_prose(1), 1, 0),
        make_prose(2),
        make_prose(3),
        make_prose(3),
        make_prose(4),
        None,
        "",
    ]
    docs_df = with_extra_columns(
        make_documents_df(spark, texts, [1, 1, 2, 2, None, 3, None, 4, 5]),
        "doc",
        "key_id",
        "node",
        "kept",
    )
    expected_rows = [
        (1, make_prose(1)),
        (2, make_prose(2)),
        (3, make_prose(3)),
        (4, None),
        (5, ""),
        (None, make_prose(4)),
    ]
    assert collect_sorted_rows(drop_near_duplicates(docs_df)) == [
        (*row, "doc", "key_id", "node", "kept") for row in expected_rows
    ]
    expected_components = [
        (1, 1),
        (1, 1),
        (2, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 5),
        (None, 3),
        (None, None),
    ]
    actual = collect_sorted_rows(
        find_near_duplicates(docs_df), "doc_id", "component_id", "kept"
    )
    assert actual == [
        (doc_id, component_id, doc_id == component_id)
        for doc_id, component_id in expected_components
    ]


@pytest.mark.parametrize("texts", [[], [None, None], [make_prose(1), make_prose(2)]])
def test_handles_input_without_near_duplicates(spark, texts):
    assert collect_sorted_rows(
        find_near_duplicates(make_documents_df(spark, texts))
    ) == brute_force_clusters(texts, 5, 80)


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_jaccard_estimates_are_corrected_for_hash_collisions(spark, bits):
    minhash = MinHash(1, 80, bits)
    text_batches = (
        [" ".join(f"{n}.{k}" for k in range(start, start + 60)) for n in range(200)]
        for start in (0, 20)
    )
    left, right = (
        np.array(minhash.sketch(pa.array(texts))["signature"]).tolist()
        for texts in text_batches
    )
    pairs_df = spark.createDataFrame(
        list(zip(left, right)), "a array<long>, b array<long>"
    )
    assert len(left[0]) == 4 * bits
    assert np.mean(
        collect_sorted_rows(
            pairs_df.select(minhash.estimate("a", "b").alias("estimate"))
        )
    ) == pytest.approx(0.5, abs=0.012)


@pytest.mark.parametrize("task_links", [10_000, 20])
def test_connected_components_of_chain_and_star_graphs(spark, task_links):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(200, n) for n in range(201, 300)]
        + [(301, 300), (300, 301)]
    )
    actual = dict(
        collect_sorted_rows(
            connected_components(
                spark.createDataFrame(edges, "a long, b long"), task_links
            )
        )
    )
    expected = label_connected_components(302, edges)
    assert (
        set(actual) == {node for edge in edges for node in edge}
        and len(set(actual.values())) == 3
    )
    assert all(
        expected[node] == expected[component] for node, component in actual.items()
    )
