"""Score texts with a class-based neural language model over the full vocabulary of a corpus.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token.
A token's probability is the product of two factors:

- the probability of its *unit* (word class) given the preceding units, from a log-bilinear network. The most
  frequent words each have their own unit. All other words are grouped into units by suffix.
- its probability within that unit, from add-one smoothed counts. A shared unit reserves one count for unseen words.

Both factors are normalised, so their product is too. The network has a fixed size and is sent to the executors,
while the vocabulary grows with the corpus and stays in a DataFrame. All tokens are used for counting and training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate
from math import ceil, log, log10, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fenscope.llm import texts as tx
from fenscope.llm.log_bilinear import LogBilinearNetwork, get_context_windows
from fenscope.llm.tables import (
    ColumnBatch,
    with_kernel_columns,
    join_null_safe,
    map_batches,
    save,
)
from fenscope.operators.frames import derive_columns, project, summarise
from fenscope.runtime import scratch_scope, get_shuffle_partitions

SCORES = ("n_tokens", "n_known", "base_score", "score", "perplexity")

# Words are never empty, so the empty string is a safe end-of-text sentinel.
_END_TOKEN = b""
_WORD_SUFFIX_BYTES = 2

# Longer words are never collected or broadcast, which bounds the broadcast size in bytes as well as rows.
_MAX_BROADCAST_WORD_BYTES = 32
_MERGE_BUFFER_BYTES = 16 << 20
_SCORE_BATCH_TOKENS = 1 << 15

# Weight updates are summed as fixed-point integers at this scale, so the result is independent of order.
_WEIGHT_SCALE = 2.0**48


@dataclass(frozen=True)
class WordModelConfig:
    """Network size and training hyperparameters.

    The units are the top ``words`` words, the top ``endings`` suffixes of the remaining words, the end-of-text
    token, and one catch-all. Scoring time is proportional to the number of units. The corpus is hash-partitioned
    into shards of about ``shard_tokens`` tokens, which are trained in ``waves`` rounds. All shards in a wave start
    from the same weights, and their results are averaged. Counts for up to ``cached_words`` frequent words are
    broadcast and the rest are looked up with a join; this setting affects only performance.
    """

    words: int = 254
    endings: int = 256
    context: int = 3
    dimensions: int = 16
    noise_samples: int = 16
    rate: float = 0.2
    waves: int = 4
    shard_tokens: int = 1 << 21
    cached_words: int = 1 << 17

    def __post_init__(self) -> None:
        must_be_positive = (
            self.context,
            self.dimensions,
            self.noise_samples,
            self.waves,
            self.shard_tokens,
        )
        if (
            min(must_be_positive) < 1
            or min(self.words, self.endings, self.cached_words) < 0
        ):
            raise ValueError(
                "words, endings and cached_words must not be negative, and other sizes must be positive"
            )
        if self.words + self.endings + 2 > 1 << 16 or self.cached_words > 1 << 20:
            raise ValueError(
                "there can be at most 65,536 units and 1,048,576 cached words"
            )


class _Tokens(NamedTuple):
    """Dictionary-encoded tokens: ``codes`` index into ``distinct``, and ``bounds`` holds the text offsets."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Tokens:
        data, offsets = tx.flatten(texts)
        data = np.frombuffer(data.tobytes().lower(), np.uint8)
        starts, stops = tx.word_spans(data, offsets)
        words, codes = tx.dictionary_encode_words(data, starts, stops)
        offsets = np.searchsorted(starts, offsets)
        distinct = pa.concat_arrays([words.cast(pa.binary()), pa.array([_END_TOKEN])])
        return cls(
            distinct,
            np.insert(codes, offsets[1:], len(words)),
            offsets + np.arange(len(offsets)),
        )


def _lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or ``len(value_set)`` if it is missing."""
    return pc.index_in(values, value_set).fill_null(len(value_set)).to_numpy()


class UnitVocabulary(NamedTuple):
    """The ``words`` and suffixes (``endings``) in unit id order, and each unit's smoothed count (``mass``)."""

    words: pa.Array
    endings: pa.Array
    mass: np.ndarray

    @classmethod
    def choose(cls, vocabulary: DataFrame, settings: WordModelConfig) -> UnitVocabulary:
        """Select the most frequent words and suffixes as units, breaking ties by byte order."""
        short_tokens = vocabulary.filter(
            f"length(token) <= {_MAX_BROADCAST_WORD_BYTES}"
        )
        top_tokens = short_tokens.orderBy(
            F.length("token") > 0, F.desc("n"), "token"
        ).limit(settings.words + 1)
        word_counts = {_END_TOKEN: 1} | {
            bytes(token): n + 1 for token, n in top_tokens.collect()
        }
        remaining_words = project(
            vocabulary.filter(~F.col("token").isin(list(word_counts))),
            ending=f"substr(token, greatest(length(token) - {_WORD_SUFFIX_BYTES - 1}, 1))",
            mass="n + 1",
        )
        # The rollup's grand total has a null ending and the largest mass, so it sorts first.
        suffix_totals = (
            remaining_words.rollup("ending")
            .agg(F.sum("mass").alias("mass"))
            .orderBy(F.desc("mass"), "ending")
        )
        total, *top_suffixes = suffix_totals.limit(settings.endings + 1).collect() or [
            (None, 0)
        ]
        suffix_counts = [count for _, count in top_suffixes]
        unit_counts = [
            *word_counts.values(),
            *(count + 1 for count in suffix_counts),
            (total[1] or 0) - sum(suffix_counts) + 1,
        ]
        return cls(
            pa.array(word_counts),
            pa.array([bytes(suffix) for suffix, _ in top_suffixes], pa.binary()),
            np.array(unit_counts),
        )

    def of(self, tokens: pa.Array) -> np.ndarray:
        """Return the unit id of each token."""
        data, offsets = tx.flatten(tokens)
        sizes = np.minimum(np.diff(offsets), _WORD_SUFFIX_BYTES)
        suffixes = tx.to_binary_array(
            data[tx.ranges(offsets[1:] - sizes, sizes)], tx.sizes_to_offsets(sizes)
        ).cast(pa.binary())
        word_ids = _lookup_indices(tokens, self.words)
        return (
            word_ids
            + (word_ids == len(self.words)) * _lookup_indices(suffixes, self.endings)
        ).astype(np.uint16)


@dataclass(frozen=True)
class WordModel:
    """A trained model. ``vocabulary`` holds the count ``n`` of ``n_distinct`` tokens, summing to ``n_tokens``."""

    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    units: UnitVocabulary
    network: LogBilinearNetwork
    settings: WordModelConfig


def _token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    """Yield partial token counts for a partition, pre-aggregated across slices in a bounded buffer."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        counts = (
            pa.concat_tables(tables)
            .group_by("token", use_threads=False)
            .aggregate([("n", "sum")])
        )
        return counts.rename_columns({"n_sum": "n"})

    buffer: list[pa.Table] = []
    for tokens in (
        _Tokens.of(batch["text"][text_slice])
        for batch in batches
        for text_slice in tx.iter_text_slices(batch["text"])
    ):
        buffer.append(
            pa.table({"token": tokens.distinct, "n": np.bincount(tokens.codes)})
        )
        if sum(table.nbytes for table in buffer) > _MERGE_BUFFER_BYTES:
            yield from merge_counts(buffer).to_batches(1 << 16)
            buffer = []
    if buffer:
        yield from merge_counts(buffer).to_batches(1 << 16)


def _train(
    docs: DataFrame, units: UnitVocabulary, n_tokens: int, settings: WordModelConfig
) -> LogBilinearNetwork:
    """Run one epoch of gradient descent. The result is independent of document order and partitioning."""

    def encode(texts: pa.Array) -> ColumnBatch:
        tokens = _Tokens.of(texts)
        return {
            "units": tx.to_binary_array(
                units.of(tokens.distinct)[tokens.codes].view(np.uint8),
                2 * tokens.bounds,
            )
        }

    shards_per_wave = max(ceil(n_tokens / settings.shard_tokens / settings.waves), 1)
    encoded = summarise(
        with_kernel_columns(docs, lambda: encode, "units binary", "text"),
        ["doc_id", "units"],
        copies="count(*)",
    )
    partition_exprs = {
        "wave": f"pmod(lot, {settings.waves})",
        "shard": f"int(pmod(xxhash64(lot), {shards_per_wave}))",
    }
    sharded = save(
        project(
            encoded, "units", "copies", lot="xxhash64(doc_id, units)", **partition_exprs
        ),
        by="wave",
    )
    network = LogBilinearNetwork.untrained(
        units.mass / units.mass.sum(), settings.context, settings.dimensions
    )
    n_partitions = min(shards_per_wave, get_shuffle_partitions(docs.sparkSession))
    for wave in range(settings.waves):
        shards = sharded.filter(F.col("wave") == wave).repartitionById(
            n_partitions, "shard"
        )
        network = _train_and_average(shards, network, wave, n_tokens, settings)
    return network


def _train_and_average(
    shards: DataFrame,
    network: LogBilinearNetwork,
    wave: int,
    n_tokens: int,
    settings: WordModelConfig,
) -> LogBilinearNetwork:
    """Train a copy of the network on each shard, then average the copies weighted by token count."""

    def train_shard(key: tuple, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("lot", "ascending"), ("copies", "ascending")])
        data, offsets = tx.flatten(shard["units"].combine_chunks())
        sample_weights = np.repeat(
            shard["copies"].to_numpy().astype(np.float32), np.diff(offsets) // 2
        )
        rng = np.random.default_rng([wave, key[0].as_py()])
        learning_rate = settings.rate / sqrt(1 + 3 * wave)
        trained = network.trained(
            data.view(np.uint16),
            sample_weights,
            settings.noise_samples,
            learning_rate,
            rng,
        )
        # The last element holds the shard's averaging weight, used to normalise the summed deltas.
        delta = np.append(trained.weights - network.weights, 1.0) * (
            len(sample_weights) / n_tokens * _WEIGHT_SCALE
        )
        return pa.table(
            {"place": np.arange(len(delta)), "change": delta.round().astype(np.int64)}
        )

    deltas = shards.groupBy("shard").applyInArrow(
        train_shard, "place long, change long"
    )
    total_delta = (
        summarise(deltas, ["place"], change="sum(change)")
        .toArrow()
        .sort_by("place")["change"]
        .to_numpy()
    )
    if not total_delta.any():
        return network
    return replace(
        network,
        weights=network.weights
        + (total_delta[:-1] / total_delta[-1]).astype(np.float32),
    )


def train_word_model(
    docs: DataFrame, settings: WordModelConfig = WordModelConfig()
) -> WordModel:
    """Build the vocabulary and train the network on every token of the ``text`` column, without truncation.

    A null or empty text contributes only the end-of-text token. Duplicate texts are each counted; those that
    also share a ``doc_id`` are merged into one weighted row before the shuffle. Empty input gives a model in
    which end-of-text and the unseen word are the only, equally likely, tokens. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    partial_counts = map_batches(
        docs.select("text"), _token_counts, "token binary, n long"
    )
    vocabulary = save(summarise(partial_counts, ["token"], n="sum(n)"))
    n_tokens, n_distinct = vocabulary.selectExpr(
        "coalesce(sum(n), 0)", "count(*)"
    ).first()
    units = UnitVocabulary.choose(vocabulary, settings)
    with scratch_scope(docs.sparkSession):
        network = _train(docs, units, n_tokens, settings)
    return WordModel(vocabulary, n_tokens, n_distinct, units, network, settings)


def _most_frequent_tokens(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` of the most frequent short tokens, using a histogram cutoff to avoid a sort."""
    bucketed = derive_columns(
        vocabulary.filter(f"length(token) <= {_MAX_BROADCAST_WORD_BYTES}"),
        grade="floor(8 * log2(n))",
    )
    histogram = dict(sorted(bucketed.groupBy("grade").count().collect(), reverse=True))
    top_buckets = [
        bucket
        for bucket, total in zip(histogram, accumulate(histogram.values()))
        if total <= limit
    ]
    return (
        bucketed.filter(F.col("grade").isin(top_buckets))
        .drop("grade")
        .toArrow()
        .combine_chunks()
    )


def _score_batch(
    texts: pa.Array,
    units: UnitVocabulary,
    network: LogBilinearNetwork,
    cached_counts: pa.Table,
) -> ColumnBatch:
    """Compute partial scores for a batch, and list the ``rare`` tokens missing from ``cached_counts``."""
    tokens = _Tokens.of(texts)
    unit_ids = units.of(tokens.distinct)[tokens.codes]
    log_per_count = -np.log(units.mass)[unit_ids]
    for start in range(0, len(unit_ids), _SCORE_BATCH_TOKENS):
        positions = np.arange(start, min(start + _SCORE_BATCH_TOKENS, len(unit_ids)))
        log_per_count[positions] += network.log_probabilities(
            get_context_windows(unit_ids, positions, network.context),
            unit_ids[positions],
        )
    counts = np.append(cached_counts["n"], 0)[
        _lookup_indices(tokens.distinct, cached_counts["token"].combine_chunks())
    ]
    is_rare = (counts == 0)[tokens.codes]
    rare_offsets = tx.sizes_to_offsets(tx.sums(is_rare, tokens.bounds)).astype(np.int32)
    return {
        "n_tokens": np.diff(tokens.bounds),
        "log_per_count": tx.sums(log_per_count, tokens.bounds) / log(10),
        "log_counts": tx.sums(np.log10(counts + 1)[tokens.codes], tokens.bounds),
        "rare": pa.ListArray.from_arrays(
            rare_offsets, tokens.distinct.take(tokens.codes[is_rare])
        ),
    }


def score_texts(docs: DataFrame, model: WordModel) -> DataFrame:
    """Score each ``text`` in full and replace it with the ``SCORES`` columns. The text is never shuffled.

    ``n_known`` is how many of the ``n_tokens`` are in the vocabulary. ``score`` is the model's log10 probability of
    the text, and ``perplexity`` the inverse probability per token. ``base_score`` is the log10 probability under an
    add-one unigram model: (n + 1) / (n_tokens + n_distinct + 1) for each token, using the model's totals.

    A null or empty text has only the end-of-text token. Rows are scored independently, including duplicates and rows
    without an id, and empty input gives no rows. Other columns pass through unless they collide with ``SCORES``.
    """
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        _most_frequent_tokens(model.vocabulary, model.settings.cached_words)
    )
    units, network = model.units, model.network

    def score(texts: pa.Array) -> ColumnBatch:
        return _score_batch(texts, units, network, broadcast_counts.value)

    passthrough = F.struct(
        F.lit(0).alias("text"),
        *(docs[f"`{name}`"] for name in docs.drop("text", *SCORES).columns),
    )
    schema = (
        "n_tokens long, log_per_count double, log_counts double, rare array<binary>"
    )
    partial_scores = with_kernel_columns(
        project(docs, "text", doc=passthrough), lambda: score, schema, "text"
    ).drop("text")
    partial_scores = save(
        derive_columns(
            partial_scores, n_rare="size(rare)", row="monotonically_increasing_id()"
        )
    )

    rare_tokens = project(partial_scores, "row", token="explode(rare)")
    rare_counts = join_null_safe(
        rare_tokens, {"token": rare_tokens["token"]}, model.vocabulary, "inner"
    )
    rare_counts = summarise(
        rare_counts, ["row"], n_found="count(*)", log_found="sum(log10(n + 1))"
    )
    combined = derive_columns(
        partial_scores.drop("rare").join(rare_counts, "row", "left"),
        log_counts="log_counts + coalesce(log_found, 0)",
    )
    scores = project(
        combined,
        "doc",
        "n_tokens",
        n_known="n_tokens - n_rare + coalesce(n_found, 0)",
        base_score=f"log_counts - n_tokens * {log10(model.n_tokens + model.n_distinct + 1)}D",
        score="log_counts + log_per_count",
        perplexity="pow(10, -score / n_tokens)",
    )
    return scores.select("doc.*", *SCORES).drop("text")
