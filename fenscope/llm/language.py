"""Language identification using mean-pooled embeddings of hashed subwords and a linear softmax classifier."""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from fenscope.llm import texts as tx
from fenscope.llm import training
from fenscope.llm.features import SparseVector, SubwordFeatures
from fenscope.llm.tables import ColumnBatch, with_kernel_columns, row_key
from fenscope.operators.frames import project

UNDETERMINED = "und"

_HASH_BITS = 17
_EMBEDDING_DIM = 16
_MAX_NGRAM_LENGTH = 4
_BATCH_SIZE = 16
_BACKGROUND_ROWS = 4
_BACKGROUND_SUBWORDS = 4096
_MAX_EXCERPT_WORDS = 40
_EXCERPT_BYTES = 1024
_WORD_PATTERN = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def _extract_subwords(
    texts: pa.Array,
) -> tuple[SubwordFeatures, np.ndarray, np.ndarray]:
    """Return subword features of the lowercased, letters-only words, plus word codes and per-text offsets."""
    words = tx.split_words(*tx.flatten(texts))
    lowercased = (word.decode(errors="replace").lower() for word in words.vocabulary)
    normalized = [
        word if word.isalpha() else "".join(_WORD_PATTERN.findall(word))
        for word in lowercased
    ]
    return (
        SubwordFeatures.of(normalized, _MAX_NGRAM_LENGTH, _HASH_BITS),
        words.codes,
        words.bounds,
    )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier made up of hash bucket embeddings, an output layer and calibration parameters.

    ``embeddings`` has one row per dimension and takes at most 8 MB. ``output`` has one column per
    language, plus a final background column for text that matches none of them.

    Mean pooling discards the input length, so logits are scaled by a factor that grows with the
    subword count. The factor approaches ``sharpness`` and reaches half of it at ``half_at`` subwords.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    half_at: float = 1.0

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the uncalibrated per-language logits and the subword count for each text."""
        subwords, codes, offsets = _extract_subwords(texts)
        subword_counts = tx.sums(np.diff(subwords.bounds)[codes], offsets)
        embedding_sums = np.column_stack(
            [subwords.totals(row, codes, offsets) for row in self.embeddings]
        )
        return (
            embedding_sums / np.maximum(subword_counts, 1)[:, None] @ self.output,
            subword_counts,
        )

    def log_probabilities(
        self, logits: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        """Convert the output of ``logits`` to calibrated log probabilities."""
        return _log_softmax(
            logits
            * (self.sharpness * subword_counts / (subword_counts + self.half_at))[
                :, None
            ]
        )


def _sample_excerpt(text: bytes, rng: np.random.Generator) -> bytes:
    """Sample a short span of words, used to augment the training data so the model handles short inputs."""
    start = text.rfind(b" ", 0, rng.integers(len(text))) + 1
    return b" ".join(
        text[start : start + _EXCERPT_BYTES].split()[
            : int(_MAX_EXCERPT_WORDS ** rng.random())
        ]
    )


def _count_subwords(text: bytes) -> SparseVector:
    subwords, codes, _ = _extract_subwords(pa.array([text]))
    return subwords.counted(np.bincount(codes))


def _sample_background(rng: np.random.Generator) -> SparseVector:
    """Simulate the subword counts of an unknown language by sampling hash buckets uniformly."""
    size = int(_BACKGROUND_SUBWORDS ** rng.uniform(0.5, 1))
    return SparseVector.total(
        [(rng.integers(1 << _HASH_BITS, size=size), np.ones(size))]
    )


def _compute_subword_frequencies(
    vectors: list[SparseVector],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets used by a batch of count vectors and each vector's relative frequencies in them."""
    active_buckets, col_indices = np.unique(
        np.concatenate([vec.buckets for vec in vectors]), return_inverse=True
    )
    counts = np.zeros((len(vectors), len(active_buckets)), np.float32)
    row_indices = np.repeat(
        np.arange(len(vectors)), [len(vec.buckets) for vec in vectors]
    )
    counts[row_indices, col_indices] = np.concatenate([vec.values for vec in vectors])
    return active_buckets, counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _calibrate(
    model: LanguageModel, texts: pa.Array, labels: np.ndarray
) -> LanguageModel:
    """Grid search the logit scaling that maximises holdout likelihood, smoothed to allow for one wrong label."""
    logits, counts = map(
        np.concatenate,
        zip(*(model.logits(texts[chunk]) for chunk in tx.iter_text_slices(texts))),
    )

    def log_likelihood(candidate: LanguageModel) -> float:
        log_probs = candidate.log_probabilities(logits, counts)
        return log_probs[np.arange(len(labels)), labels].sum() + log_probs.mean()

    grid = product(np.geomspace(0.1, 10, 21), np.geomspace(1, 1000, 13))
    return max(
        (replace(model, sharpness=scale, half_at=midpoint) for scale, midpoint in grid),
        key=log_likelihood,
    )


def _fit(sample: pa.Table, steps: int) -> LanguageModel:
    if not len(sample):
        return LanguageModel(
            (UNDETERMINED,),
            np.zeros((1, 1 << _HASH_BITS), np.float32),
            np.zeros((1, 1)),
        )
    texts = sample["text"].cast(pa.binary()).to_pylist()
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    is_holdout = training.holdout_mask(labels)
    rng = np.random.default_rng(0)
    doc_vectors = {
        row: _count_subwords(texts[row]) for row in np.flatnonzero(~is_holdout)
    }
    # Initialise embeddings to zero so that subwords unseen in training don't bias the prediction.
    embeddings = training.Adagrad(
        np.zeros((1 << _HASH_BITS, _EMBEDDING_DIM), np.float32), rate=0.5, damping=1e-8
    )
    initial_weights = rng.normal(0, 0.5, (_EMBEDDING_DIM, len(languages) + 1)).astype(
        np.float32
    )
    output = training.Adagrad(initial_weights, rate=0.1, damping=1e-8)
    for rows in training.minibatches(
        np.flatnonzero(~is_holdout), _BATCH_SIZE, steps, rng
    ):
        batch = [doc_vectors[row] for row in rows] + [
            _count_subwords(_sample_excerpt(texts[row], rng)) for row in rows
        ]
        active_buckets, frequencies = _compute_subword_frequencies(
            batch + [_sample_background(rng) for _ in range(_BACKGROUND_ROWS)]
        )
        hidden = frequencies @ embeddings.values[active_buckets]
        grad_logits = np.exp(_log_softmax(hidden @ output.values))
        grad_logits[
            np.arange(len(grad_logits)),
            [*labels[rows], *labels[rows], *[len(languages)] * _BACKGROUND_ROWS],
        ] -= 1
        grad_logits /= len(grad_logits)
        embeddings.step(frequencies.T @ (grad_logits @ output.values.T), active_buckets)
        output.step(hidden.T @ grad_logits)
    # Project the embeddings onto the output layer's column space; other directions don't affect the logits.
    basis, reduced_output = np.linalg.qr(output.values)
    model = LanguageModel(
        tuple(languages), basis.T @ embeddings.values.T, reduced_output
    )
    if holdout_texts := [texts[row] for row in np.flatnonzero(is_holdout)]:
        return _calibrate(
            model,
            pa.array(
                holdout_texts + [_sample_excerpt(text, rng) for text in holdout_texts]
            ),
            np.tile(labels[is_holdout], 2),
        )
    return model


def train_language_model(
    docs: DataFrame, max_rows: int = 5000, max_bytes: int = 16 << 20, steps: int = 250
) -> LanguageModel:
    """Train a classifier to predict ``lang`` from ``text`` using stochastic gradient descent.

    Training uses a class-balanced sample of untruncated texts, capped at ``max_rows`` rows and ``max_bytes``
    in total, with 20% held out for calibration. Rows missing either column are ignored. If there are no
    training examples, the model only predicts ``und``.
    """
    examples = project(
        docs, **row_key(docs), size="octet_length(text)", label="string(lang)"
    )
    examples = examples.filter("label IS NOT NULL AND size > 0")
    sample = training.sample_texts(docs, examples, max_rows, max_bytes, balanced=True)
    return LanguageModel(
        **training.fit_in_task(sample, lambda table: vars(_fit(table, steps)))
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.6
) -> DataFrame:
    """Predict the language of each full ``text`` in a single pass, without a shuffle.

    Adds ``lang_pred``, its calibrated probability ``score``, and ``rejected``, which is true when the score
    is below ``min_score``. Scripts unseen in training are rejected, even by a single-language model. Null
    texts and texts without letters are labelled ``und``, scored 0 and rejected. Ties are broken
    alphabetically. Rows are scored independently, so duplicate rows get identical results and empty input
    gives empty output. Other columns are preserved unless they share a name with an output column.
    """

    def predict(texts: pa.Array) -> ColumnBatch:
        logits, counts = model.logits(texts)
        log_probs = model.log_probabilities(logits, counts)[:, : len(model.languages)]
        has_letters = counts > 0
        score = np.where(has_letters, np.exp(log_probs.max(axis=1)), 0.0)
        language_indices = np.where(
            has_letters, log_probs.argmax(axis=1), len(model.languages)
        )
        return {
            "lang_pred": pa.array([*model.languages, UNDETERMINED]).take(
                language_indices
            ),
            "score": score,
            "rejected": ~has_letters | (score < min_score),
        }

    return with_kernel_columns(
        docs,
        lambda: predict,
        "lang_pred string, score double, rejected boolean",
        "text",
    )
