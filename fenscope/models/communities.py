"""Cluster visits into plant community types by running k-means on their cover scores.

Initial centres come from multiple restarts on at most 4^8 weighted points, obtained by binning scores
to the nearest integer. Lloyd iterations in Spark then refine the centres on the exact scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from fenscope.functions.scores import (
    CLAMPED_SQL,
    join_species_sql,
    per_species_exprs,
    species_array_sql,
)
from fenscope.models.regression import parameter_table
from fenscope.operators.frames import derive_columns, project, summarise
from fenscope.runtime import checkpoint
from fenscope.schema import MAX_SCORE, SPECIES

_RESTARTS = 24
_MAX_ITERATIONS = 50

# Lloyd iterations in Spark stop once no centre coordinate moves by more than this, in score units.
_CONVERGENCE_TOLERANCE = 0.01


@dataclass(frozen=True)
class CommunityModel:
    """A fitted k-means model. ``centres`` assign visits to clusters; ``means`` and ``sizes`` summarise them."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model as a DataFrame with one row per community and species."""
        rows = [
            (community, name.upper(), float(centre[i]), float(mean[i]), int(size))
            for community, (centre, mean, size) in enumerate(
                zip(self.centres, self.means, self.sizes)
            )
            for i, name in enumerate(SPECIES)
        ]
        schema = "community int, species string, centre double, mean_score double, n_visits bigint"
        return parameter_table(spark, rows, schema)

    @classmethod
    def from_table(cls, table: DataFrame) -> CommunityModel:
        """Load a model from the output of :meth:`to_table`."""
        rows = sorted(
            table.collect(),
            key=lambda r: (r.community, SPECIES.index(r.species.lower())),
        )
        values = np.array([(r.centre, r.mean_score, r.n_visits) for r in rows])
        values = values.reshape(-1, len(SPECIES), 3)
        return cls(values[..., 0], values[..., 1], values[:, 0, 2])


def _score_vectors(visits: DataFrame) -> DataFrame:
    vegetated = visits.filter(join_species_sql("{s} > 0", " OR "))
    return project(vegetated, "row_id", **per_species_exprs("{s}", CLAMPED_SQL))


def _squared_distances(centres: np.ndarray) -> str:
    def squared_distance_sql(centre: np.ndarray) -> str:
        return " + ".join(
            f"({s} - {c!r}D) * ({s} - {c!r}D)" for s, c in zip(SPECIES, centre.tolist())
        )

    return (
        f"CAST(array({', '.join(map(squared_distance_sql, centres))}) AS ARRAY<DOUBLE>)"
    )


def _assign_clusters(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    return derive_columns(
        vectors,
        squared=_squared_distances(centres),
        least="array_min(squared)",
        community="int(array_position(squared, least)) - 1",
    )


def classify(visits: DataFrame, model: CommunityModel) -> DataFrame:
    """Assign each vegetated visit to a community and compute its distance from that community's mean."""
    assigned = _assign_clusters(_score_vectors(visits), model.centres)
    distance_sql = f"sqrt({_squared_distances(model.means)}[community])"
    return project(assigned, "row_id", "community", distance=distance_sql)


def fit_communities(visits: DataFrame, n_clusters: int = 6) -> CommunityModel:
    """Fit ``n_clusters`` communities, or fewer if there are not enough distinct score vectors."""
    vectors = checkpoint(summarise(_score_vectors(visits), SPECIES, n="count(*)"))
    weighted_mean_exprs = {
        "weight": "sum(n)",
        "mean": species_array_sql("sum(n * {s}) / sum(n)"),
    }

    cell_id_sql = join_species_sql(f"rint({{s}}) * pow({MAX_SCORE + 1}, {{i}})", " + ")
    cells = (
        summarise(
            derive_columns(vectors, cell=cell_id_sql), ["cell"], **weighted_mean_exprs
        )
        .toArrow()
        .sort_by("cell")
    )
    points = np.array(cells["mean"].to_pylist()).reshape(-1, len(SPECIES))
    if not len(points):
        return CommunityModel(points, points, np.zeros(0))
    centres = _best_initial_centres(
        points.round(9), cells["weight"].to_numpy(), n_clusters
    )

    outlier_sql = f"max(struct(least, {species_array_sql('{s}')} AS scores))"
    for _ in range(_MAX_ITERATIONS):
        cluster_stats = summarise(
            _assign_clusters(vectors, centres),
            ["community"],
            **weighted_mean_exprs,
            outlier=outlier_sql,
        )
        rows = sorted(cluster_stats.collect())
        model = CommunityModel(
            centres[[row.community for row in rows]],
            np.array([row.mean for row in rows]).round(9),
            np.array([row.weight for row in rows]),
        )
        max_squared_distance, farthest_point = max(row.outlier for row in rows)
        if len(rows) < n_clusters and max_squared_distance > 1e-16:
            centres = np.vstack([model.means, farthest_point])
        elif np.abs(model.means - model.centres).max() > _CONVERGENCE_TOLERANCE:
            centres = model.means
        else:
            break
    return model


def _best_initial_centres(
    points: np.ndarray, weights: np.ndarray, n_clusters: int
) -> np.ndarray:
    """Return the centres with the lowest inertia across several seeded k-means++ runs on weighted points."""
    rng = np.random.default_rng(0)
    squared_norms = (points**2).sum(axis=1, keepdims=True)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return np.maximum(
            squared_norms - 2 * points @ centres.T + (centres**2).sum(axis=1), 1e-30
        )

    def run_kmeans() -> np.ndarray:
        centres, sampling_weights = points[:0], weights
        for _ in range(min(n_clusters, len(points))):
            centres = np.vstack(
                [
                    centres,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centres).min(axis=1)
        for _ in range(_MAX_ITERATIONS):
            labels = squared_distances(centres).argmin(axis=1)
            member_weights = np.equal.outer(np.unique(labels), labels) * weights
            previous = centres
            centres = (
                member_weights @ points / member_weights.sum(axis=1, keepdims=True)
            )
            if np.array_equal(previous, centres):
                break
        return centres

    return min(
        (run_kmeans() for _ in range(_RESTARTS)),
        key=lambda c: weights @ squared_distances(c).min(axis=1),
    )
