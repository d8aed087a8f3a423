"""Bounded, deterministic sampling of training data, and numerical routines shared by the classifiers."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from itertools import chain, count, islice
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from fenscope.llm.tables import (
    ROW_KEY_COLUMNS,
    ColumnBatch,
    join_null_safe,
    map_batches,
    row_key,
    save,
)
from fenscope.operators.frames import project, summarise


def quality_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` per ``doc_id`` from ``quality`` values of 0 or 1, dropping ids with conflicting labels."""
    valid_df = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
    return summarise(
        valid_df,
        ["doc_id"],
        label="IF(min(quality) = max(quality), int(min(quality)), NULL)",
    ).dropna()


def quality_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the row key, ``size`` in bytes and ``label`` of each document labelled by ``quality_labels``."""
    sizes_df = project(
        docs, "doc_id", **row_key(docs), size="coalesce(octet_length(text), 0)"
    )
    return join_null_safe(
        sizes_df, {"doc_id": sizes_df["doc_id"]}, quality_labels(labels), "inner"
    ).drop("doc_id")


def _within_budget(
    batches: Iterator[pa.RecordBatch], budget: float
) -> Iterator[ColumnBatch]:
    """Yield examples in order, skipping any whose ``size`` exceeds the remaining byte ``budget``."""
    for batch in batches:
        within_budget = np.zeros(len(batch), bool)
        for row, size in enumerate(batch["size"].to_pylist()):
            if size <= budget:
                within_budget[row], budget = True, budget - size
        yield batch.filter(within_budget)


def sample_texts(
    docs: DataFrame,
    examples: DataFrame,
    max_rows: int,
    max_bytes: float = np.inf,
    balanced: bool = False,
) -> DataFrame:
    """Sample the ``text`` and ``label`` of at most ``max_rows`` examples, totalling at most ``max_bytes``.

    ``examples`` holds each document's row key, ``size`` and ``label``. Sampling is hash-based, so the
    result does not depend on partitioning; ``balanced`` samples evenly across labels. Texts that exceed
    the remaining byte budget are skipped rather than truncated. Rows are deduplicated. Only keys are
    shuffled to select the sample, and only the selected keys are broadcast.
    """
    examples = examples.select(*ROW_KEY_COLUMNS, "size", "label").distinct()
    sort_keys = [F.col("key_hash"), F.col("label")]
    if balanced:
        examples = join_null_safe(
            examples,
            {"label": examples["label"]},
            summarise(examples, ["label"], n="count(*)"),
        )
        # Approximate each example's rank within its label, to avoid shuffling a whole label to one task.
        sort_keys.insert(0, (F.col("key_hash") / 2.0**64 + 0.5) * F.col("n"))
    sampled_df = examples.orderBy(*sort_keys).limit(max_rows)
    selected_df = map_batches(
        sampled_df,
        _within_budget,
        sampled_df.select(*ROW_KEY_COLUMNS, "label").schema.toDDL(),
        max_bytes,
    )
    texts_df = project(docs, **row_key(docs), text="coalesce(text, '')")
    return texts_df.join(F.broadcast(selected_df), ROW_KEY_COLUMNS).distinct()


def fit_in_task(sample: DataFrame, fit: Callable[[pa.Table], Any]) -> Any:
    """Run ``fit`` on the deterministically sorted ``sample`` in a single task and collect its picklable result.

    ``sample`` must derive from ``sample_texts``, so it is small enough for one task. Only the fitted
    parameters are sent to the driver.
    """
    schema = to_arrow_schema(sample.schema)

    def fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        table = pa.concat_tables([*map(pa.table, batches)] or [schema.empty_table()])
        yield {
            "fitted": [
                pickle.dumps(
                    fit(
                        table.sort_by(
                            [("key_hash", "ascending"), ("label", "ascending")]
                        )
                    )
                )
            ]
        }

    result_rows = map_batches(
        save(sample).coalesce(1), fit_sample, "fitted binary"
    ).collect()
    return (
        pickle.loads(result_rows[0].fitted)
        if result_rows
        else fit(schema.empty_table())
    )


def holdout_mask(labels: np.ndarray) -> np.ndarray:
    """Return a mask that holds out every fifth example of each label for model calibration."""
    mask = np.zeros(len(labels), bool)
    for label in np.unique(labels):
        mask[np.flatnonzero(labels == label)[4::5]] = True
    return mask


def minibatches(
    rows: np.ndarray, batch_size: int, steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield ``steps`` minibatches of ``rows``, reshuffling at each epoch."""
    stream = chain.from_iterable(rng.permutation(rows) for _ in count())
    for _ in range(steps if len(rows) else 0):
        yield np.fromiter(islice(stream, min(batch_size, len(rows))), np.int64)


class Adagrad:
    """An Adagrad optimiser that updates ``values`` in place, taking smaller steps where past gradients were large."""

    def __init__(self, values: np.ndarray, rate: float, damping: float) -> None:
        self.values = values
        self.rate = rate
        self.squares = np.full_like(values, damping)

    def step(
        self, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)
    ) -> None:
        """Apply one gradient descent step to the selected ``rows`` of ``values``."""
        self.squares[rows] += gradient**2
        self.values[rows] -= self.rate * gradient / np.sqrt(self.squares[rows])
