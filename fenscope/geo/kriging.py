"""Interpolate cover maps and their uncertainty by kriging, using each region's spatial correlation.

An exponential variogram with a nugget is fitted per region, pooling all its surveys. Each survey
is then kriged around its own mean onto the lattice nodes inside the outline, one tile at a time.

The field is represented by its values at *knots*: the tile's nodes and a coarse grid around them (the
modified predictive process of Finley et al. 2009). The sufficient statistics are sums over points, so
a dense tile can be split across any number of tasks without changing the result. All surveys of a
region share the same knots, so the knot correlation matrix is factorised once and reused.
"""

from __future__ import annotations

import math
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from fenscope.functions.sphere import METRES_PER_DEGREE, to_cartesian
from fenscope.geo.lattice import TILE_KEYS, Lattice
from fenscope.geo.outlines import OUTLINE_KEYS
from fenscope.geo.scanlines import EdgeIndex
from fenscope.operators.frames import (
    array_udf,
    broadcast_if_small,
    derive_columns,
    max_row_per_key,
    null_safe_join,
    project,
    repartition_by_hash,
    summarise,
)
from fenscope.operators.groups import Groups, GroupWindows
from fenscope.runtime import checkpoint
from fenscope.schema import MAX_SCORE, SPECIES, SURVEY_KEY

# Candidate correlation lengths for the variogram fit, in metres. Anything under half the site
# spacing would be indistinguishable from noise.
CANDIDATE_RANGES_M = (220, 330, 500, 750, 1100, 1700, 2500, 4000)

# Minimum fraction of the variance treated as noise, which keeps the kriging system well posed.
MIN_NUGGET_SHARE = 0.02

# Buffer around a tile from which points are included, in multiples of the region's variogram range.
MARGIN_RANGES = 2

# Number of coarse knots per axis. They extend one range beyond the tile's nodes.
_OUTER_KNOTS = 6

# Added to the diagonal of the knot correlation matrix, since a coarse knot may coincide with a node.
_JITTER = 1e-9


def _compute_empirical_variogram(points: DataFrame) -> DataFrame:
    """Return the within-survey pair count ``n``, ``lag_m`` and ``semivariance`` per region and grid level.

    Levels are nested grids, from half the shortest candidate range to three times the longest. A pair is
    assigned to the finest level at which it shares a cell. Pairwise sums are derived from cell variances,
    so pairs are never materialised. Points are shuffled once, by their coarsest cell, for all levels.
    """
    min_level, max_level = (
        math.log2(metres / METRES_PER_DEGREE)
        for metres in (min(CANDIDATE_RANGES_M) / 2, 3 * max(CANDIDATE_RANGES_M))
    )
    min_level, max_level = math.floor(min_level), math.ceil(max_level)
    n_rows = points.count() * (max_level - min_level + 1)

    def compute_cell_variances(windows: GroupWindows, df: DataFrame) -> DataFrame:
        with_xyz = derive_columns(
            windows.gather(df, n_rows), **to_cartesian("lat", "lon")
        )
        with_cells = derive_columns(
            derive_columns(
                with_xyz, level=f"explode(sequence({min_level}, {max_level}))"
            ),
            cell_x="floor(lon / pow(2, level))",
            cell_y="floor(lat / pow(2, level))",
        )
        return summarise(
            with_cells,
            (*windows.keys, "level", "cell_x", "cell_y"),
            size="double(count(*))",
            in_space="var_pop(x) + var_pop(y) + var_pop(z)",
            in_cover="var_pop(cover)",
        )

    coarse_cell_exprs = {
        f"coarse_{name}": f"floor({name} / {2.0**max_level}D)"
        for name in ("lon", "lat")
    }
    binned_points = project(
        points, *SURVEY_KEY, "lon", "lat", "cover", **coarse_cell_exprs
    )
    cells = Groups.measure(binned_points, (*SURVEY_KEY, *coarse_cell_exprs)).apply(
        binned_points, compute_cell_variances
    )
    pair_sum_exprs = {
        "n": "size * (size - 1) / 2",
        "in_space": "size * size * in_space",
        "in_cover": "size * size * in_cover",
    }
    levels = summarise(
        cells,
        ("region", "level"),
        **{name: f"sum({expr})" for name, expr in pair_sum_exprs.items()},
    )
    delta_exprs = {
        name: f"{name} - lag({name}, 1, 0) OVER (PARTITION BY region ORDER BY level)"
        for name in pair_sum_exprs
    }
    lag_bins = derive_columns(levels, **delta_exprs).filter("n >= 1")
    return project(
        lag_bins,
        "region",
        "n",
        lag_m="sqrt(greatest(in_space, 0) / n)",
        semivariance="in_cover / n / 2",
    )


def fit_variograms(points: DataFrame) -> DataFrame:
    """Fit a variogram to each region's support points, returning ``sill``, ``nugget`` and ``range_m``.

    The sill is the pooled within-survey variance of cover. For each candidate range, the nugget is
    estimated by least squares, weighted towards short lags with many pairs, and the best fit is
    selected. If a region has no nearby pairs, all variance is assigned to the nugget.
    """
    surveys = summarise(points, SURVEY_KEY, n="count(*)", variance="var_pop(cover)")
    sills = summarise(
        surveys, ["region"], sill="try_divide(sum(n * variance), sum(n - 1))"
    )

    candidates = derive_columns(
        _compute_empirical_variogram(points)
        .join(sills, "region")
        .selectExpr("*", f"explode(array{CANDIDATE_RANGES_M}) AS range_m"),
        weight=f"n / (lag_m * lag_m + {min(CANDIDATE_RANGES_M) ** 2})",
        shape="exp(-lag_m / range_m)",
        covariance="sill - semivariance",
    )
    fits = summarise(
        candidates,
        ("region", "sill", "range_m"),
        n_pairs="bigint(sum(n))",
        shared="sum(weight * shape * covariance)",
        norm="sum(weight * shape * shape)",
    )
    fits = derive_columns(
        fits,
        spatial=f"least(greatest(shared / norm, 0D), {1 - MIN_NUGGET_SHARE}D * sill)",
        misfit="spatial * spatial * norm - 2 * spatial * shared",
    )
    best_fits = summarise(
        fits, ["region"], fit="min(struct(misfit, range_m, spatial, n_pairs))"
    )
    return project(
        sills.join(best_fits, "region", "left"),
        "region",
        "sill",
        nugget="sill - coalesce(fit.spatial, 0D)",
        range_m="double(fit.range_m)",
        n_pairs="coalesce(fit.n_pairs, 0)",
    )


def kriged_cover(
    points: DataFrame,
    variograms: DataFrame,
    catalog: DataFrame,
    outlines: DataFrame,
    lattice: Lattice = Lattice(step=0.002, tile_nodes=24),
) -> DataFrame:
    """Predict total ``cover`` and its ``standard_error`` per survey and node inside the outline.

    Each prediction uses the points in the node's tile and within ``MARGIN_RANGES`` of that tile; other
    points contribute only through the survey mean. The standard error is for a new visit at the node,
    and is null for a region in which no survey has at least two points.
    """
    regions = checkpoint(lattice.regions(points, catalog, outlines))
    runs = lattice.runs(
        EdgeIndex.of_outlines(lattice.local_outlines(outlines, regions))
    )
    nodes = derive_columns(
        runs.selectExpr("*", "explode(sequence(ceil(west), ceil(east) - 1)) AS x"),
        tile_x=f"x DIV {lattice.tile_nodes}",
        tile_y=f"y DIV {lattice.tile_nodes}",
    )
    tiles = checkpoint(
        summarise(
            nodes,
            (*OUTLINE_KEYS, *TILE_KEYS),
            nodes="sort_array(collect_list(struct(x, y)))",
        )
    )
    regions = broadcast_if_small(regions.join(variograms, "region"))
    surveys = checkpoint(
        summarise(points, SURVEY_KEY, n_points="count(*)", mean="avg(cover)")
    )
    margin_m = f"{MARGIN_RANGES} * coalesce(range_m, 0)"
    tile_points = checkpoint(
        lattice.points_by_tile(null_safe_join(points, regions, ["region"]), margin_m)
    )

    east_m, north_m = lattice.metres_per_step
    tiles = derive_columns(
        null_safe_join(tiles, regions, OUTLINE_KEYS),
        east=f"{east_m} / coalesce(range_m, 1D)",
        north=f"{north_m} / coalesce(range_m, 1D)",
        share="coalesce(1 - try_divide(nugget, sill), 0D)",
    )
    # Co-partition both sides of the join so a tile's nodes are shuffled once rather than once per survey.
    join_keys = ["region", *TILE_KEYS]
    n_rows = points.count() + (tiles.selectExpr("sum(size(nodes))").first()[0] or 0)
    single_block = repartition_by_hash(
        null_safe_join(tile_points.filter("n_blocks = 1"), surveys, SURVEY_KEY),
        *join_keys,
        n_rows=n_rows,
    )
    single_block = single_block.join(
        repartition_by_hash(tiles, *join_keys, n_rows=n_rows).hint("merge"), join_keys
    )
    multi_block = null_safe_join(
        null_safe_join(tile_points.filter("n_blocks > 1"), surveys, SURVEY_KEY),
        tiles,
        join_keys,
    )
    tile_predictions = _predicted(
        single_block,
        checkpoint(repartition_by_hash(multi_block, *SURVEY_KEY, *TILE_KEYS, "block")),
    )
    node_predictions = tile_predictions.union(
        _fill_empty_tiles_with_mean(tiles, surveys, tile_points, n_rows).select(
            tile_predictions.columns
        )
    ).selectExpr(
        "*",
        "inline(arrays_zip(nodes, found.cover, found.variance)) AS (node, estimate, variance)",
    )
    return project(
        node_predictions,
        *SURVEY_KEY,
        node_x="int(origin_x + node.x)",
        node_y="int(origin_y + node.y)",
        lon=f"node_x * {lattice.step}D",
        lat=f"node_y * {lattice.step}D",
        cover=f"least(greatest(estimate, 0D), {MAX_SCORE * len(SPECIES)}D)",
        standard_error="sqrt(variance * sill)",
    )


def _fill_empty_tiles_with_mean(
    tiles: DataFrame, surveys: DataFrame, tile_points: DataFrame, n_rows: int
) -> DataFrame:
    """Use the survey mean as the prediction (``found``) for tiles with no nearby points, skipping the solve."""
    join_keys = ("region", *TILE_KEYS)
    surveys_by_region = summarise(
        surveys,
        ["region"],
        surveys="collect_list(struct(survey_number, n_points, mean))",
    )
    surveys_by_tile = summarise(
        tile_points, join_keys, supported="collect_set(survey_number)"
    )
    joined = repartition_by_hash(
        null_safe_join(
            null_safe_join(tiles, surveys_by_region, ["region"]),
            surveys_by_tile,
            join_keys,
            "left",
        ),
        *join_keys,
        n_rows=n_rows,
    )
    missing_surveys = "filter(surveys, s -> supported IS NULL OR NOT array_contains(supported, s.survey_number))"
    fallback_exprs = {
        "cover": "mean",
        "variance": f"1 + share * {_JITTER}D + 1 / n_points",
    }
    fields = ", ".join(
        f"array_repeat({expr}, size(nodes)) AS {name}"
        for name, expr in fallback_exprs.items()
    )
    return derive_columns(
        joined.selectExpr("*", f"inline({missing_surveys})"), found=f"struct({fields})"
    )


def _correlation_matrix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return pairwise correlations between locations ``a`` and ``b``, given as complex numbers in units of the range."""
    return np.exp(
        -np.sqrt((a.real[:, None] - b.real) ** 2 + (a.imag[:, None] - b.imag) ** 2)
    )


@lru_cache(maxsize=1)
def _build_basis(packed_nodes: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    nodes = np.frombuffer(packed_nodes, complex)
    grid_x, grid_y = (
        np.linspace(axis.min() - 1, axis.max() + 1, _OUTER_KNOTS)
        for axis in (nodes.real, nodes.imag)
    )
    knots = np.append(nodes, np.add.outer(grid_x, 1j * grid_y))
    cholesky = np.linalg.cholesky(
        _correlation_matrix(knots, knots) + _JITTER * np.eye(len(knots))
    )
    return knots, cholesky, np.linalg.inv(cholesky)


class _Tile(NamedTuple):
    """Kriging model for one survey's nodes in one tile.

    ``east`` and ``north`` are the lattice step in units of the range. ``share`` is the spatially
    correlated fraction of the sill.
    """

    x: np.ndarray
    y: np.ndarray
    east: float
    north: float
    share: float
    mean: float
    n_points: int

    def _plane(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return x * self.east + 1j * y * self.north

    def knots(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the knots (complex, nodes first), the Cholesky factor of their correlation matrix, and its inverse."""
        return _build_basis(self._plane(self.x, self.y).tobytes())

    def evidence(
        self,
        basis: tuple,
        x: np.ndarray,
        y: np.ndarray,
        cover: np.ndarray,
        n_visits: np.ndarray,
    ) -> np.ndarray:
        """Return the sufficient statistics: noise-weighted sums of knot loadings times [loadings, residual, 1]."""
        knots, _, cholesky_inv = basis
        loadings = (
            cholesky_inv
            @ _correlation_matrix(knots, self._plane(x, y))
            * math.sqrt(self.share)
        )
        noise = self.share - (loadings**2).sum(axis=0) + (1 - self.share) / n_visits
        return (
            np.vstack([loadings, cover - self.mean, np.ones(len(cover))])
            / noise
            @ loadings.T
        )

    def predict(self, basis: tuple, stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return node predictions and their variances relative to the sill, accounting for the estimated mean."""
        knots, cholesky, _ = basis
        stats = stats.reshape(-1, len(knots))
        loadings = cholesky[: len(self.x)].T * math.sqrt(self.share)
        gains = np.linalg.solve(np.eye(len(knots)) + stats[:-2], loadings)
        residual, weight_sum = stats[-2:] @ gains
        variance = (
            1
            - self.share
            + (loadings * gains).sum(axis=0)
            + (1 - weight_sum) ** 2 / self.n_points
        )
        return self.mean + residual, variance

    def predict_from(
        self, x: np.ndarray, y: np.ndarray, cover: np.ndarray, n_visits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like ``predict``, but from all the tile's points. Solves one equation per point if there are fewer points than knots."""
        knots, _, cholesky_inv = basis = self.knots()
        if len(x) >= len(knots):
            return self.predict(basis, self.evidence(basis, x, y, cover, n_visits))
        knot_point_corr = _correlation_matrix(knots, self._plane(x, y))
        loadings = cholesky_inv @ knot_point_corr
        node_point_cov = self.share * knot_point_corr[: len(self.x)]
        point_cov = self.share * (loadings.T @ loadings)
        np.fill_diagonal(point_cov, self.share + (1 - self.share) / n_visits)
        weights = node_point_cov @ np.linalg.inv(point_cov)
        kriging_variance = (
            1 + self.share * _JITTER - (weights * node_point_cov).sum(axis=1)
        )
        return (
            self.mean + weights @ (cover - self.mean),
            kriging_variance + (1 - weights.sum(axis=1)) ** 2 / self.n_points,
        )


def _predicted(whole: DataFrame, shared: DataFrame) -> DataFrame:
    """Return node predictions (``found``) per survey and tile.

    ``whole`` holds single-block tiles and ``shared`` holds multi-block tiles. Only the latter
    need a shuffle to aggregate their sufficient statistics.
    """

    def predict_from_points(*args) -> tuple:
        return _Tile(*args[4:]).predict_from(*args[:4])

    def compute_partial_stats(*args) -> tuple:
        tile = _Tile(*args[4:])
        return (tile.evidence(tile.knots(), *args[:4]).ravel(),)

    def predict_from_stats(stats: np.ndarray, *args) -> tuple:
        tile = _Tile(*args)
        return tile.predict(tile.knots(), stats)

    point_cols = ("points.lon", "points.lat", "points.cover", "points.n_visits")
    tile_cols = ("nodes.x", "nodes.y", *_Tile._fields[2:])
    keys = (*SURVEY_KEY, *TILE_KEYS)
    prediction_schema = "cover array<double>, variance array<double>"
    whole = derive_columns(
        whole,
        found=array_udf(predict_from_points, prediction_schema)(
            *point_cols, *tile_cols
        ),
    )

    partial_stats = project(
        shared,
        *keys,
        part=array_udf(compute_partial_stats, "sums array<double>")(
            *point_cols, *tile_cols
        ),
    )
    element_sums = summarise(
        partial_stats.selectExpr(*keys, "posexplode(part.sums) AS (place, term)"),
        (*keys, "place"),
        total="sum(term)",
    )
    tile_stats = summarise(
        element_sums, keys, sums="sort_array(collect_list(struct(place, total))).total"
    )
    tiles = null_safe_join(
        max_row_per_key(shared.drop("points"), keys, ["block"]), tile_stats, keys
    )
    multi_block_predictions = derive_columns(
        tiles,
        found=array_udf(predict_from_stats, prediction_schema)("sums", *tile_cols),
    )
    output_cols = (*SURVEY_KEY, "origin_x", "origin_y", "sill", "nodes", "found")
    return whole.select(*output_cols).union(
        multi_block_predictions.select(*output_cols)
    )
