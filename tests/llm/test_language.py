"""Tests for language identification."""

from __future__ import annotations

import random

import numpy as np
import pytest

from fenscope.llm.language import LanguageModel, identify_language, train_language_model
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    make_prose,
    with_extra_columns,
)
from tests.llm.plain import WORD, subword_buckets


def make_multilingual_df(spark, start_id: int, num_docs: int, num_words: int):
    languages = [list(SYLLABLES)[n % 3] for n in range(num_docs)]
    rows = [
        (start_id + n, make_prose(start_id + n, num_words, lang), lang)
        for n, lang in enumerate(languages)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_multilingual_df(spark, 0, 450, 50)
    rows = [
        (None, None, "dd"),
        (1, make_prose(1), None),
        (None, "12 34", "aa"),
        (2, make_prose(2, 200_000), "aa"),
    ]
    edge_cases_df = spark.createDataFrame(rows, docs_df.schema)
    return train_language_model(
        with_extra_columns(docs_df.union(edge_cases_df), "label", "size"), steps=80
    )


def test_identifies_language_of_unseen_texts(spark, model):
    assert model.languages == tuple(SYLLABLES)
    predictions_df = identify_language(make_multilingual_df(spark, 1000, 90, 30), model)
    assert (
        predictions_df.filter(
            "lang = lang_pred AND score > 0.9 AND NOT rejected"
        ).count()
        == 90
    )


def test_single_word_scores_are_calibrated(spark, model):
    predictions_df = identify_language(
        make_multilingual_df(spark, 2000, 1500, 1), model
    )
    mean_score, accuracy = predictions_df.selectExpr(
        "avg(score)", "avg(int(lang = lang_pred))"
    ).first()
    assert accuracy > 0.9 and abs(mean_score - accuracy) < 0.06


def test_rejects_unknown_script(spark, model):
    cyrillic_df = make_documents_df(
        spark, ["совсем другие слова написаны здесь совсем иными буквами"]
    )
    row = identify_language(cyrillic_df, model).first()
    assert row.rejected and row.lang_pred in SYLLABLES


def test_single_language_model_rejects_other_languages_and_noise(spark):
    train_df = make_multilingual_df(spark, 0, 900, 50).filter("lang = 'aa'")
    noise = [
        "".join(random.Random(n).choices("abcdefghijklmnopqrstuvwxyz    ", k=300))
        for n in range(20)
    ]
    texts = [
        *(make_prose(5000 + n, 5 + n) for n in range(30)),
        "совсем другие слова написаны здесь",
        "全然違う言葉です",
        *noise,
    ]
    predictions_df = identify_language(
        make_documents_df(spark, texts), train_language_model(train_df)
    )
    assert collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "rejected") == [
        (n, "aa", n >= 30) for n in range(len(texts))
    ]


def test_scores_match_reference_forward_pass(spark, model):
    texts = ["Ma", "to, MA!", "ré-ün 12", f"ma to {'tama' * 20_000}"]
    predictions = collect_sorted_rows(
        identify_language(make_documents_df(spark, texts), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    for text, (_, lang, score) in zip(texts, predictions, strict=True):
        words = (
            "".join(filter(str.isalpha, word.lower())) for word in WORD.findall(text)
        )
        buckets = [bucket for word in words for bucket in subword_buckets(word, 17)]
        logits = model.embeddings[:, buckets].mean(axis=1, dtype=float) @ model.output
        exp_logits = np.exp(
            logits * model.sharpness * len(buckets) / (len(buckets) + model.half_at)
        )
        assert (lang, score) == (
            model.languages[exp_logits[:-1].argmax()],
            pytest.approx(exp_logits[:-1].max() / exp_logits.sum()),
        )


def test_tie_resolves_to_first_language_and_is_rejected(spark):
    uniform_model = LanguageModel(
        ("aa", "bb"), np.zeros((1, 1 << 17)), np.zeros((1, 3))
    )
    assert collect_sorted_rows(
        identify_language(make_documents_df(spark, ["word"]), uniform_model),
        "lang_pred",
        "rejected",
    ) == [("aa", True)]


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "12 + 34 = ½ Ⅷ",
        "😀 ́",
        "7é",
        "語",
        make_prose(1, 200_000),
    ]
    predictions = collect_sorted_rows(
        identify_language(make_documents_df(spark, texts * 2), model),
        "doc_id",
        "lang_pred",
        "score",
        "rejected",
    )
    for text, (_, lang, score, rejected), duplicate_row in zip(
        texts, predictions, predictions[len(texts) :]
    ):
        assert (lang, score, rejected) == pytest.approx(
            duplicate_row[1:]
        ) and 0 <= score <= 1
        assert ((lang, score, rejected) == ("und", 0, True)) == (
            not any(map(str.isalpha, text or ""))
        )


def test_output_columns_overwrite_existing_columns(spark, model):
    row = identify_language(
        with_extra_columns(
            make_documents_df(spark, [make_prose(1)], [None]), "score", "lang"
        ),
        model,
    ).first()
    assert (row.lang, row.lang_pred) == ("lang", "aa") and row.score > 0.9


def test_small_training_sample_includes_rare_languages(spark):
    docs_df = make_multilingual_df(spark, 0, 300, 10).filter(
        "lang = 'aa' OR doc_id < 3"
    )
    assert train_language_model(docs_df, max_rows=6, steps=1).languages == tuple(
        SYLLABLES
    )


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    docs_df = make_multilingual_df(spark, 0, 1, 10)
    model = train_language_model(docs_df.limit(0))
    assert collect_sorted_rows(
        identify_language(docs_df, model), "lang_pred", "rejected"
    ) == [("und", False)]
    assert identify_language(docs_df.limit(0), model).isEmpty()
