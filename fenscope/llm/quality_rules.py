"""Quality filtering with length and repetition heuristics and a logistic regression on hashed n-grams."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fenscope.llm import texts as tx
from fenscope.llm import training
from fenscope.llm.features import SparseVector, SubwordFeatures, to_buckets
from fenscope.llm.tables import ColumnBatch, with_kernel_columns
from fenscope.models.regression import fit_logistic, sigmoid

SYMBOLS = b"#*$%&|<>"

_HASH_BITS = 18
_MAX_NGRAM_LENGTH = 4
_BATCH_SIZE = 16
_QUALITY_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, probability double"
)


class _NgramFeatures:
    """Word, word bigram and character n-gram features, normalised by each text's word count.

    The weight matrix has two rows. The first applies to every word occurrence. The second applies once
    per distinct word and bigram, so it contributes little to the score of a repetitive text.
    """

    def __init__(self, words: tx.TokenizedTexts) -> None:
        doc_indices = tx.parent_indices(words.bounds)
        doc_edges = np.arange(len(words.bounds))
        self.scale = 1 / np.maximum(np.diff(words.bounds), 1)
        self.subwords = SubwordFeatures.of(
            [word.decode(errors="replace") for word in words.vocabulary],
            _MAX_NGRAM_LENGTH,
            _HASH_BITS,
        )
        is_first = tx.is_first_occurrence(tx.factorize_rows(doc_indices, words.codes))
        self.views = (words.codes, words.bounds), (
            words.codes[is_first],
            np.searchsorted(doc_indices[is_first], doc_edges),
        )
        starts = np.flatnonzero(doc_indices[1:] == doc_indices[:-1])
        starts = starts[
            tx.is_first_occurrence(
                tx.factorize_rows(
                    doc_indices[starts], words.codes[starts], words.codes[starts + 1]
                )
            )
        ]
        hashes = tx.hash_values(words.vocabulary)[words.codes]
        self.pairs = to_buckets(
            tx.mix64(hashes[starts]) + hashes[starts + 1], _HASH_BITS
        )
        self.pair_bounds = np.searchsorted(doc_indices[starts], doc_edges)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        word_scores = sum(
            self.subwords.totals(row, *view) for row, view in zip(weights, self.views)
        )
        return self.scale * (
            word_scores + tx.sums(weights[1][self.pairs], self.pair_bounds)
        )

    def as_vector(self) -> SparseVector:
        """Return a single text's features as a sparse vector indexed into the flattened weight matrix."""
        all_words, distinct_words = (
            self.subwords.counted(np.bincount(codes)) for codes, _ in self.views
        )
        distinct_features = SparseVector.total(
            [distinct_words, (self.pairs, np.ones(len(self.pairs)))]
        )
        values = np.append(all_words.values, distinct_features.values) * np.float32(
            self.scale[0]
        )
        return SparseVector(
            np.append(all_words.buckets, distinct_features.buckets + (1 << _HASH_BITS)),
            values,
        )


@dataclass(frozen=True)
class NgramModel:
    """Two weights per hash bucket (2 MB in total), plus the slope and intercept that map margins to log-odds."""

    weights: np.ndarray
    slope: float
    intercept: float

    def probabilities(self, words: tx.TokenizedTexts) -> np.ndarray:
        """Return the probability that each text is high quality."""
        return sigmoid(
            self.slope * _NgramFeatures(words).dot(self.weights) + self.intercept
        )


def _extract_ngrams(texts: pa.Array) -> _NgramFeatures:
    return _NgramFeatures(tx.split_words(*tx.flatten(texts)))


def _calibrate(model: NgramModel, texts: pa.Array, labels: np.ndarray) -> NgramModel:
    """Refit slope and intercept on held-out texts (Platt scaling). A small ridge penalty keeps them finite."""
    margins = np.concatenate(
        [
            _extract_ngrams(texts[chunk]).dot(model.weights)
            for chunk in tx.iter_text_slices(texts)
        ]
    )
    ones = np.ones(len(labels))
    slope, offset = fit_logistic(
        np.column_stack([margins + model.intercept, ones]), labels, ones, ridge=0.5
    )
    return replace(model, slope=slope, intercept=slope * model.intercept + offset)


def _fit(sample: pa.Table, steps: int) -> NgramModel:
    texts = sample["text"].combine_chunks()
    labels = sample["label"].to_numpy() == 1
    is_holdout = training.holdout_mask(labels)
    rng = np.random.default_rng(0)
    vectors = {
        row: _extract_ngrams(texts[row : row + 1]).as_vector()
        for row in np.flatnonzero(~is_holdout)
    }
    weights = training.Adagrad(
        np.zeros(2 << _HASH_BITS, np.float32), rate=1.0, damping=1e-4
    )
    bias = training.Adagrad(np.zeros(1), rate=1.0, damping=1e-4)
    for rows in training.minibatches(
        np.flatnonzero(~is_holdout), _BATCH_SIZE, steps, rng
    ):
        batch = [vectors[row] for row in rows]
        margins = np.array(
            [values @ weights.values[buckets] for buckets, values in batch]
        )
        errors = (sigmoid(margins + bias.values) - labels[rows]) / len(rows)
        active_buckets, gradient = SparseVector.total(
            (buckets, error * values) for (buckets, values), error in zip(batch, errors)
        )
        weights.step(gradient, active_buckets)
        bias.step(errors.sum())
    model = NgramModel(weights.values.reshape(2, -1), 1.0, bias.values[0])
    return (
        _calibrate(model, texts.filter(is_holdout), labels[is_holdout])
        if len(set(labels[is_holdout])) == 2
        else model
    )


def train_ngram_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 5000,
    max_bytes: int = 16 << 20,
    steps: int = 250,
) -> NgramModel:
    """Fit and calibrate the logistic regression on ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Trains on a sample of untruncated texts, capped at ``max_rows`` rows and ``max_bytes`` in total, with
    20% held out for calibration. Calibration is skipped if either class has fewer than five examples.
    With no examples at all, the model predicts 0.5 for every text.
    """
    sample = training.sample_texts(
        docs, training.quality_examples(docs, labels), max_rows, max_bytes
    )
    return NgramModel(
        **training.fit_in_task(sample, lambda table: vars(_fit(table, steps)))
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    line_lists = pc.split_pattern(texts.cast(pa.large_binary()).fill_null(b""), b"\n")
    lines = line_lists.flatten().dictionary_encode()
    bounds = line_lists.offsets.to_numpy()
    data, line_bounds = tx.flatten(lines.dictionary)
    has_word = tx.sums(~tx.is_space(data), line_bounds) > 0
    codes = lines.indices.to_numpy()
    return tx.sums(
        has_word[codes]
        & ~tx.is_first_occurrence(tx.factorize_rows(tx.parent_indices(bounds), codes)),
        bounds,
    )


def _count_repeated_words(words: tx.TokenizedTexts) -> np.ndarray:
    """Count the words in each text covered by a trigram that occurs more than once in that text."""
    doc_indices = tx.parent_indices(words.bounds)
    starts = np.flatnonzero(doc_indices[2:] == doc_indices[:-2])
    trigram_ids = tx.factorize_rows(
        doc_indices[starts], *(words.codes[starts + offset] for offset in range(3))
    )
    is_repeated = np.zeros(len(doc_indices), bool)
    is_repeated[
        starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)
    ] = True
    return tx.sums(is_repeated, words.bounds)


def apply_quality_rules(
    docs: DataFrame,
    model: NgramModel,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_probability: float = 0.5,
) -> DataFrame:
    """Compute quality metrics and a keep flag for each full ``text``, in one pass without a shuffle.

    Words are split on ASCII whitespace. Adds ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols`` (characters in ``SYMBOLS``), ``n_dup_lines``, ``n_repeat_words``, ``base_failed``
    (too few words or too many repeated words), ``probability`` (the model's quality prediction), and
    ``kept`` (passes the base rules and meets ``min_probability``). Null or empty text has zero counts and
    fails. Rows are processed independently, so duplicate rows get identical results and empty input
    returns no rows. Other columns are preserved unless they share a name with an output column.
    """

    def evaluate_batch(texts: pa.Array) -> ColumnBatch:
        data, bounds = tx.flatten(texts)
        words = tx.split_words(data, bounds)
        n_words = np.diff(words.bounds)
        n_repeated = _count_repeated_words(words)
        failed = (n_words < min_words) | (
            100 * n_repeated > max_repeat_percent * n_words
        )
        probability = model.probabilities(words)
        return {
            "n_words": n_words,
            "word_chars": tx.sums(
                ~tx.is_space(data) & ~tx.is_continuation(data), bounds
            ),
            "n_symbols": tx.sums(
                np.logical_or.reduce([data == symbol for symbol in SYMBOLS]), bounds
            ),
            "n_dup_lines": _count_duplicate_lines(texts),
            "n_repeat_words": n_repeated,
            "base_failed": failed,
            "kept": ~failed & (probability >= min_probability),
            "probability": probability,
        }

    return with_kernel_columns(docs, lambda: evaluate_batch, _QUALITY_SCHEMA, "text")
