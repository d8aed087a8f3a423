"""Ordination of species composition by principal component analysis (PCA) of Hellinger-transformed scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from fenscope.functions.scores import CLAMPED_SQL, join_species_sql, per_species_exprs
from fenscope.models.regression import moment_matrices, parameter_table, weighted_sum
from fenscope.operators.frames import derive_columns, project, drop_null_rows, summarise
from fenscope.schema import SPECIES, SURVEY_KEY


def community_ordination(
    visits: DataFrame, n_axes: int = 2
) -> tuple[DataFrame, DataFrame]:
    """Return each survey's mean position on the principal axes, and the loadings of those axes.

    A visit's vector holds the square roots of its species' relative cover, so the result depends on
    composition rather than total cover. Each axis is oriented so that its largest loading is positive.
    """
    vegetated_visits = drop_null_rows(visits, *SURVEY_KEY).filter(
        join_species_sql("{s} > 0", " OR ")
    )
    scores = project(
        vegetated_visits, *SURVEY_KEY, **per_species_exprs("{s}", CLAMPED_SQL)
    )
    vectors = derive_columns(
        derive_columns(scores, total=join_species_sql("{s}", " + ")),
        **per_species_exprs("{s}", "sqrt({s} / total)"),
    )

    (moment_sums,) = moment_matrices(vectors, ("1D", *SPECIES))
    moments = moment_sums / max(moment_sums[0, 0], 1)
    mean = moments[0, 1:]
    variances, eigenvectors = np.linalg.eigh(moments[1:, 1:] - np.outer(mean, mean))
    variances = np.maximum(variances[::-1], 0)
    axes = [
        axis * np.sign(axis[np.abs(axis).argmax()])
        for axis in eigenvectors.T[::-1][:n_axes]
    ]

    centred_exprs = [
        f"avg({name}) - {species_mean!r}D"
        for name, species_mean in zip(SPECIES, mean.tolist())
    ]
    position_exprs = {
        f"axis_{axis_number}": weighted_sum(dict(zip(centred_exprs, axis)))
        for axis_number, axis in enumerate(axes, start=1)
    }
    loadings = [
        (
            axis_number,
            name.upper(),
            float(loading),
            float(variance / (variances.sum() or 1)),
        )
        for axis_number, (axis, variance) in enumerate(zip(axes, variances), start=1)
        for name, loading in zip(SPECIES, axis)
    ]
    schema = "axis int, species string, loading double, variance_share double"
    return (
        summarise(vectors, SURVEY_KEY, n_visits="count(*)", **position_exprs),
        parameter_table(visits.sparkSession, loadings, schema),
    )
