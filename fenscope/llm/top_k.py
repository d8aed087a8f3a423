"""Exact top-k inner product search using Fagin's threshold algorithm."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fenscope.llm.tables import arrow_schema, to_record_batch, save
from fenscope.operators.frames import project, repartition_by_hash

# Queries per shared list scan and vectors scored per step. Together they give a 4 MB score matrix.
_QUERY_BATCH_SIZE = 256
_VECTORS_PER_STEP = 2048
_HIT_FIELDS = "query_id long, query_hash long, vec_id long, score long"
_LONG = np.iinfo(np.int64)


def quantise(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` of ``floor(scale * x)`` for each ``x`` in ``embedding``.

    Integer scores are exact, so ties are detected exactly. Rows with a null id or embedding are dropped,
    as are embeddings with a null or non-finite component.
    """
    all_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('Infinity'))"
    )
    valid_df = embeddings.filter(f"vec_id IS NOT NULL AND {all_finite}")
    return project(
        valid_df,
        vec_id="bigint(vec_id)",
        vector=f"transform(embedding, x -> floor({scale} * double(x)))",
    )


class TopKState:
    """The running top ``k`` ids and scores for each query. ``looked_at`` counts the vectors scored per query."""

    def __init__(self, query_ids: np.ndarray, k: int, score_type: np.dtype) -> None:
        self.own_ids = query_ids
        self.vacant = -_LONG.max if score_type == np.int64 else -np.inf
        self.ids = np.zeros((len(query_ids), k), np.int64)
        self.scores = np.full(self.ids.shape, self.vacant, score_type)
        self.looked_at = np.zeros(len(query_ids), np.int64)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge the candidates ``ids`` into the top k. ``scores`` has one row per query in ``query_indices``."""
        kth_score = self.scores[query_indices, -1]
        kth_id = self.ids[query_indices, -1]
        k = self.ids.shape[1]
        self.looked_at[query_indices] += len(ids)
        rows, columns = np.divmod(
            np.flatnonzero(scores >= kth_score[:, None]), len(ids)
        )
        ids, scores = ids[columns], scores[rows, columns]
        is_better = (ids != self.own_ids[query_indices[rows]]) & (
            (scores > kth_score[rows]) | (ids < kth_id[rows])
        )
        rows = np.append(np.arange(len(query_indices)).repeat(k), rows[is_better])
        ids = np.append(self.ids[query_indices], ids[is_better])
        scores = np.append(self.scores[query_indices], scores[is_better])
        order = np.lexsort((ids, -scores, rows))
        top_indices = order[
            np.searchsorted(rows[order], np.arange(len(query_indices)))[:, None]
            + np.arange(k)
        ]
        self.ids[query_indices], self.scores[query_indices] = (
            ids[top_indices],
            scores[top_indices],
        )

    def hits(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, candidate id and score of every filled top-k slot."""
        filled = self.scores > self.vacant
        return (
            np.nonzero(filled)[0],
            self.ids[filled],
            self.scores[filled].clip(_LONG.min, _LONG.max).astype(np.int64),
        )


class SortedListIndex:
    """A vector index with one list per dimension, ordering the vectors by that component, ascending."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids = ids
        self.vectors = vectors
        self.lists = np.argsort(vectors.T, axis=1)

    def search(self, queries: np.ndarray, query_ids: np.ndarray, k: int) -> TopKState:
        """Find the top ``k`` vectors for each query, excluding vectors with the query's own id.

        The lists are scanned in lockstep, each from the end that maximises the query's score, and every
        vector encountered is fully scored. The last components read give an upper bound on the score of
        any unseen vector. A query stops once that bound is strictly below its k-th score, since a tie could
        still win on id. Queries with similar sign patterns share a scan, so scoring is a matrix product.
        """
        state = TopKState(query_ids, k, self.vectors.dtype)
        sign_order = np.lexsort(queries.T > 0)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            self._read_for(
                sign_order[start : start + _QUERY_BATCH_SIZE], queries, state
            )
        return state

    def _components_at(self, position: int) -> np.ndarray:
        """Return the component value at ``position`` in each sorted list."""
        return self.vectors[self.lists[:, position], np.arange(len(self.lists))]

    def _read_for(
        self, active_indices: np.ndarray, queries: np.ndarray, state: TopKState
    ) -> None:
        size = len(self.ids)
        seen, depth = np.zeros(size, bool), 0
        while len(active_indices) and not seen.all():
            start, depth = depth, min(size, 2 * depth + 1)
            active_queries = queries[active_indices]
            scanned = np.zeros(size, bool)
            scanned[
                self.lists[
                    (active_queries > 0).any(axis=0), size - depth : size - start
                ]
            ] = True
            scanned[self.lists[(active_queries <= 0).any(axis=0), start:depth]] = True
            new_rows = np.flatnonzero(scanned & ~seen)
            seen |= scanned
            for offset in range(0, len(new_rows), _VECTORS_PER_STEP):
                rows = new_rows[offset : offset + _VECTORS_PER_STEP]
                state.offer(
                    active_indices,
                    self.ids[rows],
                    active_queries @ self.vectors[rows].T,
                )
            last_read = np.where(
                active_queries > 0,
                self._components_at(size - depth),
                self._components_at(depth - 1),
            )
            active_indices = active_indices[
                (active_queries * last_read).sum(axis=1)
                >= state.scores[active_indices, -1]
            ]


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to zero-padded matrices of equal width, in the fastest dtype that keeps scores exact."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(int(length.max(initial=1)) for length in lengths)
    matrices = [np.zeros((len(length), width), np.int64) for length in lengths]
    score_bound = width
    for matrix, column, length in zip(matrices, columns, lengths):
        matrix[np.arange(width) < length[:, None]] = pc.list_flatten(column).to_numpy()
        score_bound *= max(int(matrix.max()), -int(matrix.min()), 1)
    exact_dtype = (
        np.float64
        if score_bound <= 2**53
        else np.int64 if score_bound < _LONG.max else object
    )
    return [matrix.astype(exact_dtype, copy=False) for matrix in matrices]


def _replicate_to_tiles(
    vectors: DataFrame, hash_axis: tuple[str, int], replica_axis: tuple[str, int]
) -> DataFrame:
    """Hash-partition vectors along ``hash_axis`` of the tile grid and replicate them along ``replica_axis``."""
    tile_exprs = {
        hash_axis[0]: f"int(pmod(row_hash, {hash_axis[1]}))",
        replica_axis[0]: f"explode(sequence(0, {replica_axis[1] - 1}))",
    }
    return repartition_by_hash(
        project(vectors, "vec_id", "vector", "row_hash", **tile_exprs), "shard", "block"
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    shard_rows: int = 16_384,
    block_rows: int = 16_384,
) -> DataFrame:
    """Find each query's top ``k`` candidates by inner product. Both inputs must come from ``quantise``.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. A task searches one shard of
    about ``shard_rows`` candidates for one block of about ``block_rows`` queries, and only its local top
    ``k`` per query are shuffled. Ties go to the smaller ``vec_id``, and a query never matches its own id.
    Input rows are deduplicated, shorter vectors are zero-padded, and scores are clamped to the int64
    range. If there are fewer than ``k`` candidates, all are returned, so empty input gives
    empty output. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive")
    schema = arrow_schema(_HIT_FIELDS)

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        if not len(query_table) or not len(candidate_table):
            return schema.empty_table()
        query_matrix, candidate_matrix = _to_padded_matrices(
            query_table["vector"], candidate_table["vector"]
        )
        index = SortedListIndex(candidate_table["vec_id"].to_numpy(), candidate_matrix)
        query_indices, ids, scores = index.search(
            query_matrix, query_table["vec_id"].to_numpy(), k
        ).hits()
        hits = {
            "query_id": query_table["vec_id"].take(query_indices),
            "query_hash": query_table["row_hash"].take(query_indices),
            "vec_id": ids,
            "score": scores,
        }
        return pa.table(to_record_batch(hits, schema))

    queries, candidates = (
        save(
            project(
                df, "vec_id", "vector", row_hash="xxhash64(vec_id, vector)"
            ).distinct()
        )
        for df in (queries, candidates)
    )
    block_axis = ("block", queries.count() // block_rows + 1)
    shard_axis = ("shard", candidates.count() // shard_rows + 1)
    tiled_queries = _replicate_to_tiles(queries, block_axis, shard_axis)
    tiled_candidates = _replicate_to_tiles(candidates, shard_axis, block_axis)
    tiles = tiled_queries.groupBy("shard", "block").cogroup(
        tiled_candidates.groupBy("shard", "block")
    )
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked_df = tiles.applyInArrow(search_tile, _HIT_FIELDS).withColumn(
        "rank", F.row_number().over(rank_window)
    )
    return ranked_df.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
