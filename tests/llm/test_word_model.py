"""Test the log-bilinear language model against reference implementations and a known synthetic grammar."""

from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from fenscope.llm.log_bilinear import LogBilinearNetwork
from fenscope.llm.word_model import WordModelConfig, score_texts, train_word_model
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_prose,
    with_extra_columns,
)

SMALL_SETTINGS = WordModelConfig(
    words=6, endings=5, dimensions=8, waves=2, shard_tokens=5000, cached_words=20
)


def sentences(seed: int, number: int = 12) -> str:
    """Generate article-noun-verb-article-noun sentences whose nouns and verbs are identifiable only by suffix."""
    rng = random.Random(seed)
    make_noun = lambda: f"n{rng.randrange(400)}on"
    make_verb = lambda: f"v{rng.randrange(400)}es"
    return " ".join(
        f"{rng.choice(['The', 'a'])} {make_noun()} {make_verb()} the {make_noun()}."
        for _ in range(number)
    )


def tokenize_text(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


TEXTS = [*map(sentences, range(500)), *EDGE_CASE_TEXTS, *[f"{'long' * 20} x"] * 40]
IDS = [*range(len(TEXTS) - 40), *[7, None] * 20]
TOKEN_COUNTS = Counter(token for text in TEXTS for token in tokenize_text(text))


@pytest.fixture(scope="module")
def model(spark):
    return train_word_model(
        with_extra_columns(
            make_documents_df(spark, TEXTS, IDS), "units", "n", "token", "wave"
        ),
        SMALL_SETTINGS,
    )


def probability(model, token: bytes, context: list[bytes]) -> float:
    """Compute the probability of a token given its context, directly from the model definition."""
    words = model.units.words.to_pylist()
    suffixes = model.units.endings.to_pylist()

    def get_unit_id(word: bytes) -> int:
        return (
            words.index(word)
            if word in words
            else len(words) + [*suffixes, word[-2:]].index(word[-2:])
        )

    input_embeddings, context_weights, output_embeddings, biases = (
        layer.astype(float) for layer in model.network.layers()
    )
    matrices = np.split(context_weights, model.network.context)
    predicted = sum(
        input_embeddings[get_unit_id(word)] @ matrix
        for word, matrix in zip([*context[::-1], b"", b"", b""], matrices)
    )
    unnormalised = np.exp(output_embeddings @ predicted + biases) * model.network.prior
    return (
        unnormalised[get_unit_id(token)]
        / unnormalised.sum()
        * (TOKEN_COUNTS[token] + 1)
        / model.units.mass[get_unit_id(token)]
    )


def test_counts_and_scores_match_reference(spark, model):
    assert dict(collect_sorted_rows(model.vocabulary)) == TOKEN_COUNTS
    assert (model.n_tokens, model.n_distinct) == (
        TOKEN_COUNTS.total(),
        len(TOKEN_COUNTS),
    )
    texts = [
        *EDGE_CASE_TEXTS,
        sentences(1),
        sentences(1),
        sentences(900),
        make_prose(1),
        TEXTS[-1],
        "THE É é",
    ]
    actual = collect_sorted_rows(score_texts(make_documents_df(spark, texts), model))
    for text, (_, n_tokens, n_known, base_score, score, perplexity) in zip(
        texts, actual, strict=True
    ):
        tokens = tokenize_text(text)
        assert (n_tokens, n_known) == (
            len(tokens),
            sum(token in TOKEN_COUNTS for token in tokens),
        )
        assert base_score == approx(
            sum(
                math.log10(
                    (TOKEN_COUNTS[t] + 1)
                    / (TOKEN_COUNTS.total() + len(TOKEN_COUNTS) + 1)
                )
                for t in tokens
            ),
            1e-12,
        )
        assert score == approx(
            sum(
                math.log10(probability(model, t, tokens[:n]))
                for n, t in enumerate(tokens)
            ),
            1e-5,
        )
        assert perplexity == approx(10 ** (-score / n_tokens))


@pytest.mark.parametrize("before", [[], [b"the"], [b"a", b"unheard", b"v1es", b"the"]])
def test_probabilities_sum_to_one_over_vocabulary(model, before):
    oov_tokens = [
        b"unheard-" + suffix
        for suffix in [*model.units.endings.to_pylist(), b"zz"]
        if len(suffix) == 2
    ]
    assert len(set(model.units.of(pa.array(oov_tokens)))) == SMALL_SETTINGS.endings + 1
    assert sum(
        probability(model, token, before) for token in [*TOKEN_COUNTS, *oov_tokens]
    ) == approx(1)


def test_learned_word_order_generalises_to_holdout_texts(spark, model):
    grammatical = [sentences(seed) for seed in range(1000, 1020)]
    shuffled = [
        " ".join(random.Random(0).sample(text.split(), 60)) for text in grammatical
    ]
    _, n_tokens, base_score, score = np.array(
        collect_sorted_rows(
            score_texts(make_documents_df(spark, grammatical + shuffled), model),
            "doc_id",
            "n_tokens",
            "base_score",
            "score",
        )
    ).T
    gain = (score - base_score) / n_tokens
    assert (
        base_score[:20] == approx(base_score[20:])
        and gain[:20].min() > 0.45
        and gain[20:].max() < 0
    )


def test_training_is_independent_of_row_order_and_partitioning(spark, model):
    retrained = train_word_model(
        make_documents_df(spark, TEXTS[::-1], IDS[::-1]).repartition(7), SMALL_SETTINGS
    )
    assert (retrained.network.weights == model.network.weights).all()


def test_gradient_matches_finite_differences_of_nce_loss():
    rng = np.random.default_rng(0)
    network = LogBilinearNetwork.untrained(np.full(5, 0.2), context=2, dimensions=3)
    network = replace(network, weights=rng.normal(size=len(network.weights)))
    contexts, targets, noise, counts = (
        rng.integers(5, size=shape) for shape in ((8, 2), (2, 4), (2, 3), (2, 4))
    )

    def compute_loss(weights: np.ndarray) -> float:
        (input_embeddings, context_weights, output_embeddings, biases), total = (
            network.layers(weights),
            0.0,
        )
        for i, (target, count) in enumerate(zip(targets.ravel(), counts.ravel())):
            unnormalised = (
                np.exp(
                    output_embeddings
                    @ (input_embeddings[contexts[i]].ravel() @ context_weights)
                    + biases
                )
                * network.prior
            )
            data_posterior = unnormalised / (unnormalised + 3 * network.prior)
            total -= count * (
                np.log(data_posterior[target])
                + np.log(1 - data_posterior[noise[i // 4]]).sum()
            )
        return total

    steps = 1e-6 * np.eye(len(network.weights))
    numerical_gradient = [
        (compute_loss(network.weights + step) - compute_loss(network.weights - step))
        / 2e-6
        for step in steps
    ]
    assert network.gradient(contexts, targets, noise, counts) == approx(
        numerical_gradient, abs=1e-4
    )


def test_long_texts_duplicate_rows_and_column_name_collisions(spark, model):
    texts = [sentences(1, 40_000), "x" * 3_000_000, "the", "the"]
    docs_df = with_extra_columns(
        make_documents_df(spark, texts, [1, 1, None, None]),
        "score",
        "rare",
        "row",
        "doc",
        "a.b",
    )
    result_df = score_texts(docs_df, model)
    assert result_df.columns[:5] == ["doc_id", "rare", "row", "doc", "a.b"]
    rows = collect_sorted_rows(result_df, "doc_id", "n_tokens", "row", "perplexity")
    assert [row[:3] for row in rows] == [
        (1, 2, "row"),
        (1, 200_001, "row"),
        (None, 2, "row"),
        (None, 2, "row"),
    ]
    assert rows[1][3] < 100 and rows[2] == approx(rows[3])


def test_empty_input(spark):
    docs_df = make_documents_df(spark, ["any two"])
    model = train_word_model(docs_df.limit(0), replace(SMALL_SETTINGS, waves=1))
    assert collect_sorted_rows(score_texts(docs_df, model)) == [
        (0, 3, 0, 0, approx(3 * math.log10(0.5)), approx(2))
    ]
    assert score_texts(docs_df.limit(0), model).isEmpty()
