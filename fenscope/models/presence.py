"""Predict species presence at a visit from the earlier surveys of its site and region.

Fits one logistic regression per species. The features are deliberately coarse, so the training
visits aggregate into at most 77,440 groups.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fenscope.functions.scores import (
    IS_PRESENT_SQL,
    NULL_AS_ZERO_SQL,
    presence_mask,
    species_array_sql,
    species_name,
)
from fenscope.models.regression import fit_logistic, parameter_table
from fenscope.operators.frames import (
    ColumnOrSql,
    derive_columns,
    null_safe_join,
    project,
    drop_null_rows,
    summarise,
)
from fenscope.operators.succession import SITE_HISTORY_WINDOW, aggregate_by_site_survey
from fenscope.schema import MAX_SCORE, SITE_SURVEY_KEY, SPECIES, SURVEY_KEY

FIRST_TEST_DATE = "2023-01-01"

# Model terms, as SQL expressions over the feature columns added by _per_species_features.
TERMS = {
    "intercept": "1",
    "found_last": "int(last_score > 0)",
    "score_last": "last_score",
    "found_before_last": "int(score_before > 0)",
    "site_rate": "site_tenths / 10",
    "site_rate_root": "sqrt(site_tenths / 10)",
    "region_rate": "region_tenths / 10",
    "region_rate_root": "sqrt(region_tenths / 10)",
    "depth_unknown": "int(depth_m IS NULL)",
    "depth": "coalesce(depth_m, 0)",
    "depth_squared": "coalesce(depth_m * depth_m, 0)",
}
_INPUTS = ("last_score", "score_before", "site_tenths", "region_tenths", "depth_m")

_PRESENCE_RATE = f"avg(int({IS_PRESENT_SQL}))"
_DEFAULT_RATE = 0.2
_RIDGE = 0.5


def _filter_eligible_visits(visits: DataFrame) -> DataFrame:
    return drop_null_rows(visits, *SITE_SURVEY_KEY, "visit_date")


def _rate_to_tenths(rate_sql: str) -> str:
    return f"tinyint(ceil(10 * {rate_sql}))"


def _history_features(visits: DataFrame, **extra_aggs: ColumnOrSql) -> DataFrame:
    """Compute lag features per site and survey from the lower-numbered surveys of the site and its region.

    Scores and rates are quantised to one byte each before the join, as the model uses no more precision.
    """
    max_grade_sql = f"max(tinyint(least(ceil(abs({NULL_AS_ZERO_SQL})), {MAX_SCORE})))"
    preceding_window = (
        f"({SITE_HISTORY_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    sites = derive_columns(
        aggregate_by_site_survey(
            visits, scores=species_array_sql(max_grade_sql), **extra_aggs
        ),
        last_scores=f"lag(scores) OVER ({SITE_HISTORY_WINDOW})",
        scores_before=f"lag(scores, 2) OVER ({SITE_HISTORY_WINDOW})",
        site_rates=species_array_sql(
            _rate_to_tenths("avg(sign(scores[{i}])) OVER " + preceding_window)
        ),
    )
    surveys = summarise(
        visits, SURVEY_KEY, rates=species_array_sql(_rate_to_tenths(_PRESENCE_RATE))
    )
    previous_rates_sql = "lag(rates) OVER (PARTITION BY region ORDER BY survey_number)"
    return null_safe_join(
        sites,
        project(surveys, *SURVEY_KEY, region_rates=previous_rates_sql),
        SURVEY_KEY,
    )


def _per_species_features(df: DataFrame) -> DataFrame:
    """Explode to one row of ``_INPUTS`` per species index ``i``. New sites fall back to their region's rate."""
    return derive_columns(
        df.selectExpr("*", f"explode(sequence(0, {len(SPECIES) - 1})) AS i"),
        last_score="coalesce(last_scores[i], 0)",
        score_before="least(coalesce(scores_before[i], last_scores[i], 0), 1)",
        region_tenths=f"coalesce(region_rates[i], {_rate_to_tenths(f'{_DEFAULT_RATE}D')})",
        site_tenths="coalesce(site_rates[i], region_tenths)",
        depth_m="IF(water_depth_cm >= 0, least(rint(water_depth_cm / 20), 8) / 5, NULL)",
    )


def fit_presence_model(
    visits: DataFrame, first_test_date: str = FIRST_TEST_DATE
) -> DataFrame:
    """Fit the model and return one row per species with its ``base_rate`` and a weight for each of ``TERMS``.

    Each site counts once per survey, so heavily duplicated rows cannot bias the fit. Visits on or after
    ``first_test_date`` are excluded entirely, including from the history features of other visits.
    """
    training = _filter_eligible_visits(visits).where(
        F.col("visit_date") < date.fromisoformat(first_test_date)
    )
    features = _per_species_features(
        _history_features(training, water_depth_cm="max(water_depth_cm)")
    )
    counts = summarise(
        features, ("i", *_INPUTS), n="count(*)", found="count_if(scores[i] > 0)"
    )
    term_exprs = {name: f"double({formula})" for name, formula in TERMS.items()}
    counts_pdf = project(counts, "i", "n", "found", **term_exprs).toArrow().to_pandas()
    base_rates = training.selectExpr(species_array_sql(_PRESENCE_RATE)).first()[0]

    rows = []
    for index, name in enumerate(SPECIES):
        species_pdf = counts_pdf[counts_pdf["i"] == index].sort_values(list(TERMS))
        weights = fit_logistic(
            species_pdf[list(TERMS)].to_numpy(),
            species_pdf["found"].to_numpy(),
            species_pdf["n"].to_numpy(),
            _RIDGE,
        )
        rows.append((name.upper(), base_rates[index], *np.round(weights, 8)))
    schema = ", ".join(
        ["species string", "base_rate double", *(f"{name} double" for name in TERMS)]
    )
    return parameter_table(visits.sparkSession, rows, schema)


def predict_presence(
    visits: DataFrame, model: DataFrame, first_test_date: str = FIRST_TEST_DATE
) -> DataFrame:
    """Return the predicted and observed presence of each species for visits on or after ``first_test_date``."""
    eligible_visits = _filter_eligible_visits(visits)
    in_test_period = F.col("visit_date") >= date.fromisoformat(first_test_date)
    test_visits = project(
        eligible_visits.where(in_test_period),
        "row_id",
        *SITE_SURVEY_KEY,
        "water_depth_cm",
        mask=presence_mask(),
    )
    histories = _history_features(
        eligible_visits, wanted=F.bool_or(in_test_period)
    ).where("wanted")
    features = _per_species_features(
        null_safe_join(test_visits, histories, SITE_SURVEY_KEY)
    )
    # Safe to broadcast: the model has one row per species.
    with_weights = derive_columns(features, species=species_name("i + 1")).join(
        F.broadcast(model), "species"
    )
    logit_sql = " + ".join(f"{name} * ({formula})" for name, formula in TERMS.items())
    return project(
        with_weights,
        "row_id",
        "species",
        observed="getbit(mask, i) = 1",
        probability=f"1 / (1 + exp(-({logit_sql})))",
    )


def presence_errors(predictions: DataFrame, model: DataFrame) -> DataFrame:
    """Compute the mean squared error of the predictions and of a baseline that always predicts the base rate."""
    residuals = derive_columns(
        predictions.join(F.broadcast(model), "species"),
        miss="probability - int(observed)",
        base_miss="base_rate - int(observed)",
    )
    return project(
        residuals,
        n_rows="count(*)",
        model_mse="avg(miss * miss)",
        baseline_mse="avg(base_miss * base_miss)",
    )
