"""Impute total cover at sites that a survey listed but did not visit."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from fenscope.functions.scores import CLAMPED_SQL, join_species_sql
from fenscope.models.regression import fit_least_squares, moment_matrices, weighted_sum
from fenscope.operators.frames import (
    derive_columns,
    null_safe_join,
    project,
    drop_null_rows,
    summarise,
)
from fenscope.operators.succession import SITE_HISTORY_WINDOW, aggregate_by_site_survey
from fenscope.operators.tidy import was_visited
from fenscope.runtime import checkpoint
from fenscope.schema import MAX_SCORE, SITE_SURVEY_KEY, SPECIES, SURVEY_KEY

# Model features and their prior weights.
_PRIOR = {"adjacent": 0.6, "usual": 0.3, "others": 0.1, "shift": 0.5, "1D": 0.0}

_FOLDS = 5


def estimate_skipped_sites(raw: DataFrame) -> DataFrame:
    """Estimate every listed site's cover as if it had been skipped, and return it with the observed value.

    The features are the site's cover in the ``adjacent`` surveys, its mean cover (``usual``), the mean of
    the other sites in the survey (``others``), and their change from their own adjacent surveys (``shift``).
    No feature includes the target value and the weights are trained on other regions, so the visited sites
    provide an out-of-sample test of the estimates for the skipped ones.
    """
    sites = aggregate_by_site_survey(
        derive_columns(raw, visited=was_visited()),
        observed=f"avg(IF(visited, {join_species_sql(CLAMPED_SQL, ' + ')}, NULL))",
    )
    history = derive_columns(
        sites,
        before=f"lag(observed) IGNORE NULLS OVER ({SITE_HISTORY_WINDOW})",
        after=f"lead(observed) IGNORE NULLS OVER ({SITE_HISTORY_WINDOW})",
        site_sum="sum(observed) OVER (PARTITION BY region, site)",
        site_count="count(observed) OVER (PARTITION BY region, site)",
    )

    def leave_one_out_mean(
        value: str, total: str, count: str, smoothing: int = 0
    ) -> str:
        denominator = f"{count} - int({value} IS NOT NULL) + {smoothing}"
        return f"try_divide({total} - coalesce({value}, 0D), {denominator})"

    history = checkpoint(
        project(
            history,
            *SITE_SURVEY_KEY,
            "observed",
            usual=leave_one_out_mean("observed", "site_sum", "site_count"),
            adjacent="coalesce((before + after) / 2, before, after)",
            change="observed - adjacent",
        )
    )
    survey_totals = summarise(
        history,
        SURVEY_KEY,
        survey_sum="sum(observed)",
        survey_count="count(observed)",
        change_sum="sum(change)",
        change_count="count(change)",
    )
    features = derive_columns(
        null_safe_join(history, survey_totals, SURVEY_KEY),
        others=f"coalesce({leave_one_out_mean('observed', 'survey_sum', 'survey_count')}, usual, {MAX_SCORE})",
        shift=f"coalesce({leave_one_out_mean('change', 'change_sum', 'change_count', smoothing=3)}, 0D)",
        fold=f"pmod(hash(region), {_FOLDS})",
    )
    features = derive_columns(
        features, adjacent="coalesce(adjacent, others)", usual="coalesce(usual, others)"
    )

    gram_matrices = moment_matrices(
        drop_null_rows(features, "observed"), (*_PRIOR, "observed"), "fold", _FOLDS
    )
    models = [
        fit_least_squares(np.delete(gram_matrices, fold, 0).sum(0), _PRIOR, 50.0)
        for fold in range(_FOLDS)
    ]
    when_clauses = " ".join(
        f"WHEN {fold} THEN {weighted_sum(model)}" for fold, model in enumerate(models)
    )
    estimate_sql = f"least(greatest(CASE fold {when_clauses} END, 0D), {MAX_SCORE * len(SPECIES)}D)"
    return project(
        features,
        *SITE_SURVEY_KEY,
        "observed",
        estimate=f"rint({estimate_sql} * 65536) / 65536",
    )
