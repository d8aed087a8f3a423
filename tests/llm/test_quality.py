"""Test the text quality rules and the rule ensemble classifier."""

from __future__ import annotations

import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fenscope.llm import quality_rules, rule_ensemble, training
from fenscope.llm.rule_ensemble import Condition, RuleEnsemble, classify_quality
from fenscope.llm.texts import hash_values, mix64
from fenscope.models.regression import sigmoid
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_low_quality_text,
    make_labelled_documents,
    make_prose,
    with_extra_columns,
)
from tests.llm.plain import WORD, subword_buckets

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
HOLDOUT_TEXTS = [
    make_prose(1000 + n, 90) if n % 2 else make_low_quality_text(1000 + n, 90)
    for n in range(60)
]


def compute_expected_counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = sum(c in "#*$%&|<>" for c in text), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


@pytest.fixture(scope="module")
def ngram_model(spark):
    return quality_rules.train_ngram_model(*make_labelled_documents(spark), steps=60)


@pytest.fixture(scope="module")
def ensemble(spark):
    return rule_ensemble.train_rule_ensemble(*make_labelled_documents(spark))


def test_counts_match_reference(spark, ngram_model):
    unique_words = [f"w{n}" for n in range(60)]
    boundary_cases = [
        unique_words[:49],
        unique_words[:50],
        unique_words[:45] + unique_words[:15],
        unique_words[:44] + unique_words[:16],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *map(" ".join, boundary_cases),
        "a b",
        "c a b c",
        "a a a a",
        make_prose(1, 200_000),
    ]
    result_df = quality_rules.apply_quality_rules(
        make_documents_df(spark, texts), ngram_model
    )
    assert collect_sorted_rows(result_df, "doc_id", *COUNT_COLUMNS) == [
        (n, *compute_expected_counts(text)) for n, text in enumerate(texts)
    ]
    assert result_df.filter(
        "base_failed AND kept OR probability NOT BETWEEN 0 AND 1"
    ).isEmpty()


def test_ngram_model_classifies_holdout_texts(spark, ngram_model):
    actual = collect_sorted_rows(
        quality_rules.apply_quality_rules(
            make_documents_df(spark, HOLDOUT_TEXTS), ngram_model
        ),
        "doc_id",
        "kept",
    )
    assert actual == [(n, n % 2 == 1) for n in range(len(HOLDOUT_TEXTS))]


def test_ngram_probabilities_match_reference(spark):
    model = quality_rules.NgramModel(
        np.random.default_rng(0).normal(0, 0.1, (2, 1 << 18)), 0.7, -0.2
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a b a b a",
        make_prose(1),
        make_prose(2, 15_000).replace(" ", ""),
    ]
    actual = collect_sorted_rows(
        quality_rules.apply_quality_rules(make_documents_df(spark, texts), model),
        "doc_id",
        "probability",
    )
    for text, (_, probability) in zip(texts, actual, strict=True):
        words = WORD.findall(text or "")
        weight_sum = sum(
            model.weights[row, subword_buckets(w, 18)].sum()
            for row, row_words in enumerate((words, set(words)))
            for w in row_words
        )
        for bigram in set(pairwise(words)):
            hashes = hash_values(word.encode() for word in bigram)
            weight_sum += model.weights[1, (mix64(hashes[:1]) + hashes[1:])[0] >> 46]
        assert probability == pytest.approx(
            sigmoid(0.7 * weight_sum / max(len(words), 1) - 0.2)
        )


def test_training_does_not_truncate_long_texts():
    sample = pa.table(
        {
            "text": [f"{make_prose(1, 20_000)} zzqx", make_low_quality_text(1)],
            "label": [1, 0],
        }
    )
    assert (
        quality_rules._fit(sample, steps=1)
        .weights[:, subword_buckets("zzqx", 18)]
        .all()
    )


def test_statistics_match_hand_computed_values(spark):
    stats_col = rule_ensemble._build_statistics_column(
        rule_ensemble.STATISTICS, lambda stats: F.array(*stats.values())
    )
    actual = (
        make_documents_df(spark, ["Él 42 #1, ok!\nno?\nno?"])
        .select(stats_col)
        .first()[0]
    )
    assert dict(zip(rule_ensemble.STATISTICS, actual)) == pytest.approx(
        {
            "n_words": 6,
            "chars_per_word": 21 / 6,
            "vocabulary_richness": 5 / 6**0.8,
            "chars_per_line": 7,
            "distinct_line_share": 2 / 3,
            "capital_share": 1 / 21,
            "digit_share": 3 / 21,
            "symbol_share": 1 / 21,
            "stop_share": 1 / 21,
            "exclamation_share": 3 / 21,
        }
    )


def test_probabilities_are_calibrated_when_labels_are_noise(spark):
    docs_df = make_documents_df(spark, [make_prose(n, 30) for n in range(1500)])
    labels_df = docs_df.selectExpr("doc_id", "int(doc_id % 10 < 7) AS quality")
    model = quality_rules.train_ngram_model(docs_df, labels_df)
    holdout_df = quality_rules.apply_quality_rules(
        make_documents_df(spark, [make_prose(9000 + n, 30) for n in range(200)]), model
    )
    mean, stddev = holdout_df.selectExpr(
        "avg(probability)", "stddev(probability)"
    ).first()
    assert abs(mean - 0.7) < 0.04 and stddev < 0.08


def test_ensemble_is_sparse_and_classifies_holdout_texts(spark, ensemble):
    assert 0 < len(ensemble.weights) <= 10 and " if " in str(ensemble)
    result_df = classify_quality(make_documents_df(spark, HOLDOUT_TEXTS), ensemble)
    assert collect_sorted_rows(result_df, "doc_id", "predicted") == [
        (n, n % 2) for n in range(len(HOLDOUT_TEXTS))
    ]


def test_rules_compile_to_native_expression_without_udf_or_shuffle(spark, capsys):
    is_short = Condition("n_words", False, 2)
    is_mostly_uppercase = Condition("capital_share", True, 0.5)
    model = RuleEnsemble(
        1.0, {(is_short,): -1.0, (is_short, is_mostly_uppercase): -2.0}
    )
    result_df = classify_quality(
        make_documents_df(spark, ["A B C", "a b", "AA B", None, ""]), model
    )
    expected = sigmoid(np.array([1.0, 0, -2, 0, 0]))
    assert [
        score for _, score in collect_sorted_rows(result_df, "doc_id", "score")
    ] == pytest.approx(expected)
    assert [
        predicted
        for _, predicted in collect_sorted_rows(result_df, "doc_id", "predicted")
    ] == [1, 1, 0, 1, 1]
    result_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_lasso_converges_to_optimum():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 12)) < 0.4
    labels = rng.random(3000) < sigmoid(features[:, :3] @ [2.0, -1.5, 1.0])
    intercept, weights = rule_ensemble._fit_lasso_logistic(features, labels, 0.02)
    residuals = (sigmoid(intercept + features @ weights) - labels) / 3000
    assert np.flatnonzero(weights).tolist() == [0, 1, 2] and abs(residuals.sum()) < 1e-3
    assert residuals @ features[:, :3] == pytest.approx(
        -0.02 * np.sign(weights[:3]), abs=1e-3
    )


def test_scores_edge_case_and_duplicate_texts(spark, ensemble):
    texts = [*EDGE_CASE_TEXTS, make_prose(1, 200_000)]
    rows = collect_sorted_rows(
        classify_quality(make_documents_df(spark, texts * 2), ensemble),
        "doc_id",
        "score",
    )
    scores = [score for _, score in rows]
    assert (
        all(0 <= score <= 1 for score in scores)
        and scores[: len(texts)] == scores[len(texts) :]
    )


def test_output_columns_overwrite_input_columns_with_same_name(
    spark, ngram_model, ensemble
):
    docs_df = with_extra_columns(
        make_documents_df(spark, [make_prose(1)], [None]),
        "KEPT",
        "score",
        "predicted",
        "a.b",
        "label",
        "label",
    )
    rules_row = quality_rules.apply_quality_rules(docs_df, ngram_model).first()
    ensemble_row = classify_quality(docs_df, ensemble).first()
    assert (rules_row.kept, rules_row.score, rules_row["a.b"]) == (True, "score", "a.b")
    assert (ensemble_row.KEPT, ensemble_row.predicted) == ("KEPT", 1)


def test_empty_training_set_gives_probability_of_one_half(spark):
    docs_df, labels_df = make_labelled_documents(spark, 4)
    docs_df = with_extra_columns(docs_df, "label", "size", "quality", "key_hash")
    empty_ngram_model = quality_rules.train_ngram_model(docs_df.limit(0), labels_df)
    empty_ensemble = rule_ensemble.train_rule_ensemble(docs_df, labels_df.limit(0))
    assert (
        collect_sorted_rows(
            quality_rules.apply_quality_rules(docs_df, empty_ngram_model),
            "probability",
            "kept",
        )
        == [(0.5, True)] * 4
    )
    assert (
        collect_sorted_rows(
            classify_quality(docs_df, empty_ensemble), "score", "predicted"
        )
        == [(0.5, 1)] * 4
    )
    assert quality_rules.apply_quality_rules(
        docs_df.limit(0), empty_ngram_model
    ).isEmpty()
    assert classify_quality(docs_df.limit(0), empty_ensemble).isEmpty()


def test_single_class_training_set_always_predicts_that_class(spark):
    docs_df, labels_df = make_labelled_documents(spark, 40)
    for quality in (0, 1):
        model = rule_ensemble.train_rule_ensemble(
            docs_df, labels_df.filter(f"quality = {quality}")
        )
        assert set(
            collect_sorted_rows(classify_quality(docs_df, model), "predicted")
        ) == {(quality,)}


def test_null_and_conflicting_labels_are_ignored(spark):
    rows = [
        (1, 1),
        (1, 1),
        (1, None),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (4, 0),
        (5, 7),
    ]
    assert collect_sorted_rows(
        training.quality_labels(spark.createDataFrame(rows, "doc_id long, quality int"))
    ) == [(1, 1), (4, 0)]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df, labels_df = make_labelled_documents(spark)
    samples = [
        training.fit_in_task(
            training.sample_texts(
                df, training.quality_examples(df, labels_df), 30, 20_000
            ),
            pa.table,
        )
        for df in (docs_df, docs_df.union(docs_df).repartition(7))
    ]
    assert samples[0].equals(samples[1]) and 5 < len(samples[0]) <= 30
    assert sum(len(text.encode()) for text in samples[0]["text"].to_pylist()) <= 20_000
