"""Model each species' probability of presence as a unimodal function of water depth."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fenscope.functions.scores import (
    IS_PRESENT_SQL,
    per_species_exprs,
    species_array_sql,
    explode_species,
)
from fenscope.models.regression import parameter_table
from fenscope.operators.frames import derive_columns, project, summarise
from fenscope.runtime import checkpoint
from fenscope.schema import SPECIES

MAX_DEPTH_CM = 500
REPORTED_DEPTHS_CM = (20, 40, 60, 80, 100, 120)

# Newton's method converges in under ten iterations, except under perfect separation, where no finite fit exists.
_MAX_ITERATIONS = 60


def fit_depth_response(visits: DataFrame) -> DataFrame:
    """Fit a logistic regression of presence on depth (in centimetres) and depth squared for each species.

    Visits are counted per distinct depth, and each iteration is a single aggregation over those counts for
    all species. Coefficients are null for a species that is always or never present.
    """
    valid_visits = derive_columns(
        visits.filter(f"water_depth_cm BETWEEN 0 AND {MAX_DEPTH_CM}"),
        depth="water_depth_cm",
    )
    counts = checkpoint(
        summarise(
            valid_visits,
            ["depth"],
            n="count(*)",
            **per_species_exprs("n_{s}", f"count_if({IS_PRESENT_SQL})"),
        )
    )
    n_visits, n_present, mean, variance = counts.selectExpr(
        "coalesce(sum(n), 0)",
        species_array_sql("coalesce(sum(n_{s}), 0)"),
        "coalesce(sum(n * depth) / sum(n), 0)",
        "greatest(sum(n * depth * depth) / sum(n) - pow(sum(n * depth) / sum(n), 2), 1e-8)",
    ).first()
    stddev = variance**0.5
    species_to_fit = [i for i, count in enumerate(n_present) if 0 < count < n_visits]
    standardised = project(
        counts, "n", explode_species(k="n_{s}"), u=f"(depth - {mean!r}D) / {stddev!r}D"
    )
    a, b, c = (
        _maximise_likelihood(standardised, species_to_fit) / [1, stddev, stddev**2]
    ).T
    coefficients_cm = np.column_stack(
        [a - b * mean + c * mean**2, b - 2 * c * mean, c]
    ).tolist()
    rows = [
        (
            name.upper(),
            n_visits,
            n_present[i],
            *(coefficients_cm[i] if i in species_to_fit else [None] * 3),
        )
        for i, name in enumerate(SPECIES)
    ]
    schema = (
        "species string, n_visits bigint, n_present bigint,"
        " intercept double, per_cm double, per_cm_squared double"
    )
    return parameter_table(visits.sparkSession, rows, schema)


def _newton_sums(counts: DataFrame, weights: np.ndarray) -> dict[int, np.ndarray]:
    """Compute each species' loss, three gradient terms and five distinct Hessian terms at ``weights``."""
    predictions = derive_columns(
        derive_columns(
            counts, w=F.lit(weights.ravel().tolist()), at="3 * (species_ord - 1)"
        ),
        logit="w[at] + u * (w[at + 1] + u * w[at + 2])",
        chance="1 / (1 + exp(-logit))",
    )
    terms = ["n * (greatest(logit, 0) + log1p(exp(-abs(logit)))) - k * logit"]
    terms += [f"(k - n * chance) * pow(u, {power})" for power in range(3)]
    terms += [f"n * chance * (1 - chance) * pow(u, {power})" for power in range(5)]
    sums = summarise(
        predictions,
        ["species_ord"],
        sums=f"array({', '.join(f'sum({term})' for term in terms)})",
    )
    return {row.species_ord - 1: np.array(row.sums) for row in sums.collect()}


def _maximise_likelihood(counts: DataFrame, species_indices: list[int]) -> np.ndarray:
    """Fit logit weights quadratic in ``u`` to ``k`` presences in ``n`` visits, by Newton's method with step halving."""
    weights, steps = np.zeros((2, len(SPECIES), 3))
    active_losses = dict.fromkeys(species_indices, np.inf)
    for _ in range(_MAX_ITERATIONS):
        if not active_losses:
            break
        sums = _newton_sums(counts, weights + steps)
        for i in list(active_losses):
            (loss,), gradient, moments = np.split(sums[i], [1, 4])
            if loss > active_losses[i] * (1 + 1e-12):
                steps[i] /= 2
                continue
            weights[i] += steps[i]
            active_losses[i], steps[i] = (
                loss,
                np.linalg.lstsq([moments[:3], moments[1:4], moments[2:]], gradient)[0],
            )
            if gradient @ steps[i] < 1e-8:
                del active_losses[i]
    return weights + steps


def response_curves(
    coefficients: DataFrame, depths_cm: tuple[int, ...] = REPORTED_DEPTHS_CM
) -> DataFrame:
    """Predict each species' probability of presence at the given depths."""
    depths_sql = f"explode(array({', '.join(map(str, depths_cm))})) AS depth_cm"
    return project(
        coefficients.selectExpr("*", depths_sql),
        "species",
        "depth_cm",
        "n_visits",
        "n_present",
        probability="1 / (1 + exp(-intercept - depth_cm * (per_cm + depth_cm * per_cm_squared)))",
    )
