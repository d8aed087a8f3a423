"""Exact substring deduplication with a distributed, sparse suffix array.

A *window* is a substring of ``min_bytes`` bytes, and it is *unique* if it occurs at only one position. The
job finds all unique windows and removes the bytes covered by the rest. Duplicate windows need no location,
so they can be pre-aggregated into counts at any stage, which avoids skew from frequent passages.

Sorting one suffix per byte would shuffle hundreds of times the corpus size. Instead, each window selects a
minimizer, its *head*: the quarter-length substring with the smallest hash, which starts at the *anchor*. Equal
windows have the same relative anchor, and long runs of adjacent windows share one. Only suffixes at
anchors are sorted, each with its *flank*: the left context covered by its windows.

1. If a head occurs only once, its windows are unique and their suffix is not shuffled.
2. The remaining suffixes are range-partitioned into buckets using sampled splitters.
3. Each bucket sorts its suffixes and flanks. Two windows are equal if both their suffixes and their flanks
   share a long enough prefix, as determined from the longest common prefix (LCP) arrays.
4. A window whose suffix portion matches the bucket's first or last suffix may have a duplicate in an adjacent
   bucket. These windows are sorted again with suffix and flank swapped (*mirrored*), which distributes the
   many contexts of a frequent passage. The few still on a boundary are then compared byte for byte.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fenscope.llm import texts as tx
from fenscope.llm.suffix_sort import sort_strings
from fenscope.llm.tables import (
    ROW_KEY_COLUMNS,
    ROW_KEY_SCHEMA,
    ColumnBatch,
    with_kernel_columns,
    join_null_safe,
    map_batches,
    row_key,
    save,
)
from fenscope.operators.frames import project, summarise, union_all

_WINDOWS_PER_CHUNK = 1 << 16
_MERGE_ROWS = 1 << 15

# A run is the set of windows whose start offsets lie in the half-open range [first, stop).
_SAMPLES_PER_BUCKET = 128
_SAMPLES_PER_TASK = 200_000
_RUN_SCHEMA = "first int, stop int"
# Flanks are stored reversed so that, like suffixes, they read outward from the head.
_SUFFIX_SCHEMA = "anchor int, suffix binary, flank binary, copies long"


class _WindowConfig(NamedTuple):
    """Window and head (minimizer) lengths in bytes."""

    window: int
    head: int

    @property
    def reach(self) -> int:
        """Number of window bytes outside the head."""
        return self.window - self.head


def _sliding_reduce(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``combine``, in O(log width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:], current_width)
        current_width += step
    return values


def _select_anchors(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, shape: _WindowConfig
) -> Iterator[tuple]:
    """Split runs of windows by anchor and yield (start, stop, anchor, head hash) arrays.

    Long runs are processed in chunks, so memory use does not grow with text length.
    """
    n_segments = -(-(stops - starts) // _WINDOWS_PER_CHUNK)
    starts = np.repeat(starts, n_segments) + _WINDOWS_PER_CHUNK * tx.ranges(
        np.zeros_like(n_segments), n_segments
    )
    window_counts = np.minimum(
        np.repeat(stops, n_segments) - starts, _WINDOWS_PER_CHUNK
    )
    sizes = window_counts + shape.window - 1
    hash_constants = tx.mix64(np.arange(1, 257 + shape.head, dtype=np.uint64)) | 1
    for chunk in tx.slices_by_size(sizes, _WINDOWS_PER_CHUNK):
        text = np.concatenate(
            [
                data[start : start + size]
                for start, size in zip(starts[chunk], sizes[chunk])
            ]
        )
        segment_starts = tx.sizes_to_offsets(sizes[chunk])[:-1]
        segment_stops = segment_starts + window_counts[chunk]
        hashes = _sliding_reduce(
            hash_constants[text],
            shape.head,
            lambda a, b, size: a * hash_constants[256 + size] + b,
        )
        packed_keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        minimizers = _sliding_reduce(
            packed_keys, shape.reach + 1, lambda a, b, _: np.minimum(a, b)
        )
        splits = np.unique(
            np.concatenate(
                [
                    np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1,
                    segment_starts,
                    segment_stops,
                ]
            )
        )
        segment = np.searchsorted(segment_starts, splits[:-1], "right") - 1
        in_segment = splits[:-1] < segment_stops[segment]
        start, stop, offset = (
            splits[:-1][in_segment],
            splits[1:][in_segment],
            (starts[chunk] - segment_starts)[segment[in_segment]],
        )
        anchor = (minimizers[start] & 0xFFFFFFFF).view(np.int64)
        yield start + offset, stop + offset, anchor + offset, hashes[anchor].view(
            np.int64
        )


def _complement_runs(
    bounds: np.ndarray, runs: pa.ListArray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch-relative start and stop offsets of the window runs not covered by ``runs``."""
    doc_offsets = bounds[
        tx.parent_indices(tx.sizes_to_offsets(runs.value_lengths().fill_null(0)))
    ]
    run_starts, run_stops = (
        column.to_numpy() + doc_offsets for column in runs.flatten().flatten()
    )
    start_limits = np.maximum(bounds[:-1], bounds[1:] - window + 1)
    gap_starts = np.sort(np.append(run_stops, bounds[:-1]))
    gap_stops = np.sort(np.append(run_starts, start_limits))
    return gap_starts[gap_starts < gap_stops], gap_stops[gap_starts < gap_stops]


def _take_row_keys(rows: pa.RecordBatch | pa.Table, indices: np.ndarray) -> ColumnBatch:
    return {name: rows[name].take(indices) for name in ROW_KEY_COLUMNS}


def _heads(
    batches: Iterator[pa.RecordBatch], shape: _WindowConfig
) -> Iterator[ColumnBatch]:
    for batch in batches:
        data, bounds = tx.flatten(batch["text"])
        for start, stop, _, head_hash in _select_anchors(
            data, bounds[:-1], bounds[1:] - shape.window + 1, shape
        ):
            doc_indices = np.searchsorted(bounds, start, "right") - 1
            yield {
                **_take_row_keys(batch, doc_indices),
                "first": start - bounds[doc_indices],
                "stop": stop - bounds[doc_indices],
                "head": head_hash,
            }


def _merge_duplicate_suffixes(tables: Iterable[pa.Table]) -> pa.Table:
    """Group by suffix and flank, summing ``copies``. The row key and anchor are only meaningful for unique rows."""
    aggregations = {
        **dict.fromkeys([*ROW_KEY_COLUMNS, "anchor"], "min"),
        "copies": "sum",
    }
    merged = (
        pa.concat_tables(tables)
        .group_by(["suffix", "flank"], use_threads=False)
        .aggregate(list(aggregations.items()))
    )
    return merged.rename_columns(
        {f"{name}_{agg}": name for name, agg in aggregations.items()}
    )


def _iter_merged_blocks(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """Pre-aggregate duplicate suffixes in a stream, buffering a bounded number of rows at a time."""
    buffer, n_rows = [], 0
    for table in tables:
        buffer.append(table)
        n_rows += len(table)
        if n_rows >= _MERGE_ROWS:
            yield _merge_duplicate_suffixes(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield _merge_duplicate_suffixes(buffer)


def _suffixes(
    batches: Iterator[pa.RecordBatch], shape: _WindowConfig
) -> Iterator[ColumnBatch]:
    """Yield the suffixes of all windows not yet known to be unique."""

    def extract_suffixes(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        data, bounds = tx.flatten(batch["text"])
        text = data.tobytes()
        for start, stop, anchor, _ in _select_anchors(
            data, *_complement_runs(bounds, batch["runs"], shape.window), shape
        ):
            doc_indices, end = (
                np.searchsorted(bounds, start, "right") - 1,
                stop + shape.window - 1,
            )
            columns = {
                "anchor": anchor - bounds[doc_indices],
                "suffix": [text[a:b] for a, b in zip(anchor.tolist(), end.tolist())],
                "flank": [
                    text[a:b][::-1] for a, b in zip(start.tolist(), anchor.tolist())
                ],
                "copies": np.ones_like(doc_indices),
            }
            yield pa.table({**_take_row_keys(batch, doc_indices), **columns})

    return _iter_merged_blocks(
        table for batch in batches for table in extract_suffixes(batch)
    )


def _start(
    anchor: np.ndarray, flank_len: np.ndarray, shape: _WindowConfig, mirrored: bool
) -> np.ndarray:
    """Return the start offset of the window that includes ``flank_len`` bytes of its anchor's flank."""
    return anchor - (shape.reach - flank_len if mirrored else flank_len)


def _find_unique_windows(
    bucket: pa.Table,
    suffix_lcp: np.ndarray,
    min_flank: np.ndarray,
    max_flank: np.ndarray,
    shape: _WindowConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the unique windows among those with ``min_flank`` to ``max_flank`` bytes of each row's flank.

    ``bucket`` must be sorted by suffix, with ``suffix_lcp`` as its LCP array. Returns runs as arrays of
    row index, minimum flank length and maximum flank length.
    """
    flank_order, flank_lcp = sort_strings(bucket["flank"].combine_chunks(), shape.reach)
    flank_rank = np.argsort(flank_order)
    is_singleton = bucket["copies"].to_numpy() == 1
    is_unique = np.zeros((len(bucket), shape.reach + 3), bool)
    for flank_len in range(shape.reach + 1):
        rows = np.flatnonzero((min_flank <= flank_len) & (flank_len <= max_flank))
        suffix_groups = tx.sizes_to_offsets(suffix_lcp < shape.window - flank_len)[rows]
        flank_groups = tx.sizes_to_offsets(flank_lcp < flank_len)[flank_rank[rows]]
        _, first_indices, counts = np.unique(
            suffix_groups * len(bucket) + flank_groups,
            return_index=True,
            return_counts=True,
        )
        unmatched_rows = rows[first_indices[counts == 1]]
        is_unique[unmatched_rows[is_singleton[unmatched_rows]], flank_len + 1] = True
    rows, transitions = np.nonzero(is_unique[:, 1:] != is_unique[:, :-1])
    return rows[::2], transitions[::2], transitions[1::2] - 1


def _sort_bucket(
    batches: Iterator[pa.RecordBatch], shape: _WindowConfig, mirrored: bool
) -> Iterator[ColumnBatch]:
    """Yield a bucket's runs of unique windows, then its unresolved boundary windows as mirrored suffixes."""
    if not (blocks := list(_iter_merged_blocks(map(pa.table, batches)))):
        return
    bucket = pa.concat_tables(blocks)
    order, lcp = sort_strings(bucket["suffix"].combine_chunks(), shape.window)
    bucket = bucket.take(order)
    lcp_with_first = np.minimum.accumulate(np.append(shape.window, lcp))
    lcp_with_last = np.minimum.accumulate(np.append(shape.window, lcp[::-1]))[::-1]
    min_flank = shape.window - tx.byte_lengths(bucket["suffix"])
    max_flank = tx.byte_lengths(bucket["flank"])
    min_unresolved = np.maximum(
        min_flank, shape.window - np.maximum(lcp_with_first, lcp_with_last)
    )

    rows, *flank_range = _find_unique_windows(
        bucket, lcp, min_flank, np.minimum(max_flank, min_unresolved - 1), shape
    )
    starts = _start(
        bucket["anchor"].to_numpy()[rows], np.array(flank_range), shape, mirrored
    )
    null_columns = dict.fromkeys(
        ["anchor", "suffix", "flank", "copies"], pa.nulls(len(rows))
    )
    yield {
        **_take_row_keys(bucket, rows),
        "first": starts.min(axis=0),
        "stop": starts.max(axis=0) + 1,
        **null_columns,
    }

    rows = np.flatnonzero(min_unresolved <= max_flank)
    suffixes, flanks = (
        bucket[name].take(rows).to_pylist() for name in ("suffix", "flank")
    )
    yield {
        **{
            name: bucket[name].take(rows)
            for name in [*ROW_KEY_COLUMNS, "anchor", "copies"]
        },
        **dict.fromkeys(["first", "stop"], pa.nulls(len(rows))),
        "suffix": [
            suffix[: shape.head] + flank for suffix, flank in zip(suffixes, flanks)
        ],
        "flank": [
            suffix[shape.head : end]
            for suffix, end in zip(suffixes, shape.window - min_unresolved[rows])
        ],
    }


def _single_windows(
    batches: Iterator[pa.RecordBatch], shape: _WindowConfig
) -> Iterator[ColumnBatch]:
    """Explode suffix rows into one row per window."""

    def explode_row(row: dict) -> pa.Table:
        flank_lens = range(shape.window - len(row["suffix"]), len(row["flank"]) + 1)
        window_columns = {
            "suffix": [
                row["suffix"][: shape.window - flank_len] for flank_len in flank_lens
            ],
            "flank": [row["flank"][:flank_len] for flank_len in flank_lens],
        }
        return pa.table(
            {
                name: np.full(len(flank_lens), row[name])
                for name in [*ROW_KEY_COLUMNS, "anchor", "copies"]
            }
            | window_columns
        )

    return _iter_merged_blocks(
        explode_row(row) for batch in batches for row in batch.to_pylist()
    )


def _filter_singletons(df: DataFrame, keys: list[str], count_expr: str) -> DataFrame:
    """Keep rows whose ``keys`` have a total count of 1, using map-side aggregation to reduce the shuffle."""
    aggregations = {
        name: f"min({name})" for name in df.columns if name not in (*keys, "copies")
    }
    return summarise(df, keys, **aggregations, total=f"sum({count_expr})").filter(
        "total = 1"
    )


def _range_partition_suffixes(suffixes: DataFrame, bucket_rows: int) -> DataFrame:
    """Range-partition suffixes. The sample is sorted on the executors, so the driver collects only the splitters."""
    sc = suffixes.sparkSession.sparkContext
    n_rows = suffixes.count()
    n_partitions = max(n_rows // bucket_rows + 1, sc.defaultParallelism)
    stride = min(_SAMPLES_PER_BUCKET, max(n_rows // n_partitions, 1))
    sample = suffixes.select("suffix", "flank").sample(
        min(stride * n_partitions / max(n_rows, 1), 1.0), seed=0
    )
    partitioned_sample = sample.repartitionByRange(
        stride * n_partitions // _SAMPLES_PER_TASK + 1, "suffix", "flank"
    )
    # Offset the row counter per partition so that small partitions still contribute their share of splitters.
    is_splitter = f"pmod(monotonically_increasing_id() + hash(spark_partition_id()), {stride}) = 0"
    splitter_rows = partitioned_sample.sortWithinPartitions("suffix", "flank").filter(
        is_splitter
    )
    splitters = sc.broadcast(
        sorted(
            {(bytes(suffix), bytes(flank)) for suffix, flank in splitter_rows.collect()}
        )
    )

    def assign_buckets(suffix: pa.Array, flank: pa.Array) -> ColumnBatch:
        return {
            "bucket": [
                bisect_left(splitters.value, key)
                for key in zip(*map(tx.as_objects, (suffix, flank)))
            ]
        }

    bucketed = with_kernel_columns(
        suffixes, lambda: assign_buckets, "bucket int", "suffix", "flank"
    )
    return bucketed.repartitionById(len(splitters.value) + 1, "bucket").drop("bucket")


def _find_unique_runs(
    docs: DataFrame, shape: _WindowConfig, bucket_rows: int
) -> DataFrame:
    """Return the row key and ``runs`` of unique windows for each document that has any."""
    texts = project(docs, "text", **row_key(docs)).filter(
        F.octet_length("text") >= shape.window
    )
    heads = map_batches(
        texts, _heads, f"{ROW_KEY_SCHEMA}, {_RUN_SCHEMA}, head long", shape
    )
    unique_head_runs = save(
        summarise(
            _filter_singletons(heads, ["head"], "1"),
            ROW_KEY_COLUMNS,
            runs="collect_list(struct(first, stop))",
        )
    )

    schema = f"{ROW_KEY_SCHEMA}, {_SUFFIX_SCHEMA}"
    texts_with_runs = join_null_safe(
        texts, {name: texts[name] for name in ROW_KEY_COLUMNS}, unique_head_runs
    )
    suffixes = save(map_batches(texts_with_runs, _suffixes, schema, shape))
    resolved_dfs = []
    for mirrored in (False, True):
        buckets = _range_partition_suffixes(suffixes, bucket_rows)
        bucket_results = save(
            map_batches(
                buckets, _sort_bucket, f"{schema}, {_RUN_SCHEMA}", shape, mirrored
            )
        )
        resolved_dfs.append(bucket_results.filter("first IS NOT NULL"))
        suffixes = bucket_results.filter("first IS NULL").drop("first", "stop")
    unique_boundary_windows = _filter_singletons(
        map_batches(suffixes, _single_windows, schema, shape),
        ["suffix", "flank"],
        "copies",
    )
    start = _start(F.col("anchor"), F.length("flank"), shape, mirrored=False)
    resolved_dfs.append(
        project(unique_boundary_windows, *ROW_KEY_COLUMNS, first=start, stop=start + 1)
    )

    run_dfs = [
        unique_head_runs,
        *(
            project(df, *ROW_KEY_COLUMNS, runs="array(struct(first, stop))")
            for df in resolved_dfs
        ),
    ]
    return save(
        summarise(
            union_all(run_dfs), ROW_KEY_COLUMNS, runs="flatten(collect_list(runs))"
        )
    )


def _remove_repeated_spans(
    texts: pa.Array, unique_runs: pa.ListArray, window: int, whole_characters: bool
) -> ColumnBatch:
    data, bounds = tx.flatten(texts)
    starts, stops = _complement_runs(bounds, unique_runs, window)
    ends, doc_indices = stops + window - 1, np.searchsorted(bounds, starts, "right") - 1
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (doc_indices[1:] != doc_indices[:-1])
    starts, ends, doc_indices = (
        starts[is_boundary[:-1]],
        ends[is_boundary[1:]],
        doc_indices[is_boundary[:-1]],
    )
    if whole_characters:
        is_continuation = np.append(tx.is_continuation(data), False)
        for _ in range(3):
            starts, ends = (
                starts + is_continuation[starts],
                ends - is_continuation[ends],
            )
        starts, ends, doc_indices = (
            column[starts < ends] for column in (starts, ends, doc_indices)
        )
    lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    span_bounds = np.searchsorted(doc_indices, np.arange(len(bounds)))
    n_removed = tx.sums(ends - starts, span_bounds)
    spans = pa.StructArray.from_arrays(
        [starts - bounds[doc_indices], ends - bounds[doc_indices]], ["start", "stop"]
    )
    kept_bytes = data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
    return {
        "n_bytes": np.diff(bounds),
        "n_removed": n_removed,
        "spans": pa.ListArray.from_arrays(span_bounds.astype(np.int32), spans),
        "kept_bytes": tx.to_binary_array(
            kept_bytes, bounds - tx.sizes_to_offsets(n_removed)
        ),
    }


def find_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    whole_characters: bool = False,
    bucket_rows: int = 40_000,
) -> DataFrame:
    """Find all bytes of ``text`` covered by a substring of ``min_bytes`` bytes that occurs more than once.

    Adds ``n_bytes``, ``n_removed``, ``spans`` (maximal duplicated byte ranges, as ``start`` and ``stop``), and
    ``kept_bytes`` (the remaining bytes). All occurrences count, including overlapping ones and those within one
    document, but matches never cross document boundaries. With ``whole_characters``, partially covered
    characters are kept so that the output is valid UTF-8. Null text is treated as empty. Each row is a separate
    document regardless of ``doc_id``, so duplicate rows match each other. Empty input returns no rows. Other
    columns are preserved unless they share a name with an output column. Each task sorts about ``bucket_rows``
    suffixes.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    unique_runs = _find_unique_runs(
        docs, _WindowConfig(min_bytes, -(-min_bytes // 4)), bucket_rows
    )
    keyed_docs = project(
        docs.drop("n_bytes", "n_removed", "spans", "kept_bytes"),
        **row_key(docs),
        doc="struct(*)",
    )
    keyed_docs = join_null_safe(
        keyed_docs, {name: keyed_docs[name] for name in ROW_KEY_COLUMNS}, unique_runs
    )

    def remove_spans(texts: pa.Array, runs: pa.ListArray) -> ColumnBatch:
        return _remove_repeated_spans(texts, runs, min_bytes, whole_characters)

    schema = "n_bytes long, n_removed long, spans array<struct<start: long, stop: long>>, kept_bytes binary"
    return with_kernel_columns(
        keyed_docs, lambda: remove_spans, schema, "doc.text", "runs"
    ).select("doc.*", "n_bytes", "n_removed", "spans", "kept_bytes")


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, bucket_rows: int = 40_000
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from ``text``, respecting character boundaries.

    Fully duplicated documents are dropped. Null texts, empty texts and other columns are unchanged.
    """
    nested_docs = project(docs, "doc_id", "text", doc="struct(*)")
    deduplicated = find_repeats(nested_docs, min_bytes, True, bucket_rows).filter(
        "n_removed = 0 OR n_removed < n_bytes"
    )
    text = F.when(F.col("doc.text").isNotNull(), F.col("kept_bytes").cast("string"))
    return deduplicated.select(
        F.col("doc").withField("text", text).alias("doc")
    ).select("doc.*")
