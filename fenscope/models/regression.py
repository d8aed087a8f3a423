"""Linear and logistic regression on aggregated data, with helpers for applying and reporting the fitted models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from fenscope.operators.frames import derive_columns, summarise


def moment_matrices(
    df: DataFrame, columns: Sequence[str], fold: str = "0", n_folds: int = 1
) -> np.ndarray:
    """Compute the Gram matrix (summed pairwise products) of ``columns`` for each zero-based ``fold`` in one pass."""
    row_idx, col_idx = np.triu_indices(len(columns))
    sums_sql = ", ".join(
        f"sum({columns[i]} * {columns[j]})" for i, j in zip(row_idx, col_idx)
    )
    matrices = np.zeros((n_folds, len(columns), len(columns)))
    for row in summarise(
        derive_columns(df, fold=fold), ["fold"], sums=f"array({sums_sql})"
    ).collect():
        matrices[row.fold, row_idx, col_idx] = matrices[row.fold, col_idx, row_idx] = (
            row.sums
        )
    return matrices


def fit_least_squares(
    gram_matrix: np.ndarray, prior: Mapping[str, float], prior_strength: float
) -> dict[str, float]:
    """Fit a ridge regression from a matrix returned by :func:`moment_matrices`, whose last column is the target.

    The weights are shrunk towards ``prior``, and equal it when there are no rows.
    """
    weights = np.linalg.solve(
        gram_matrix[:-1, :-1] + prior_strength * np.eye(len(prior)),
        gram_matrix[:-1, -1] + prior_strength * np.array(list(prior.values())),
    )
    return dict(zip(prior, weights.round(6).tolist()))


def fit_logistic(
    design: np.ndarray, successes: np.ndarray, trials: np.ndarray, ridge: float = 0.0
) -> np.ndarray:
    """Fit maximum-likelihood weights to binomial counts using Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            trials @ np.logaddexp(0, logits)
            - successes @ logits
            + ridge / 2 * weights @ weights
        )

    weights = np.zeros(design.shape[1])
    for _ in range(100):
        probs = sigmoid(design @ weights)
        gradient = design.T @ (successes - trials * probs) - ridge * weights
        hessian = (design.T * (trials * probs * (1 - probs))) @ design
        step = np.linalg.lstsq(hessian + ridge * np.eye(len(weights)), gradient)[0]
        max_loss = loss(weights) * (1 + 1e-12)
        while loss(weights + step) > max_loss and np.abs(step).max() > 1e-10:
            step /= 2
        weights += step
        if np.abs(step).max() <= 1e-10:
            break
    return weights


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def weighted_sum(weights: Mapping[str, float]) -> str:
    """Build the SQL for a weighted sum from a mapping of SQL expressions to weights."""
    return " + ".join(
        f"{float(weight)!r}D * ({formula})" for formula, weight in weights.items()
    )


def parameter_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a small set of model parameters, for storing or joining."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).coalesce(1)
