"""Forecast species frequencies one survey ahead from lagged values and seasonality.

A single linear model is pooled across all regions and species, because an individual series of a
few dozen surveys is too short to train on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fenscope.functions.scores import explode_species
from fenscope.models.regression import fit_least_squares, moment_matrices, weighted_sum
from fenscope.operators.frames import derive_columns, project, drop_null_rows
from fenscope.operators.statistics import aggregate_species_counts
from fenscope.operators.trends import DAYS_PER_YEAR
from fenscope.runtime import checkpoint
from fenscope.schema import SURVEY_KEY

# Model features and their prior weights.
_PRIOR = {
    "lag_1": 0.5,
    "lag_2": 0.25,
    "lag_3": 0.15,
    "baseline": 0.1,
    "sine": 0.0,
    "cosine": 0.0,
}


def frequency_forecast(visits: DataFrame, min_rows: int = 5) -> DataFrame:
    """Hold out and forecast each region's latest survey, with the mean of earlier surveys as the ``baseline``.

    Only surveys with at least ``min_rows`` rows are used, and a region needs at least four of them.
    """
    surveys = aggregate_species_counts(
        drop_null_rows(visits, *SURVEY_KEY),
        SURVEY_KEY,
        day="unix_date(min(visit_date))",
    )
    frequencies = project(
        surveys.filter(f"n_visits >= {min_rows}").repartition("region"),
        *SURVEY_KEY,
        explode_species(observed="n_{s} / n_visits"),
        season=f"2 * pi() * day / {DAYS_PER_YEAR}D",
    )
    window_spec = "PARTITION BY region, species ORDER BY survey_number"

    def seasonal_delta_sql(trig_func: str) -> str:
        lagged_sum = " + ".join(
            f"lag({trig_func}(season), {lag}) OVER ({window_spec})"
            for lag in (1, 1, 2, 3)
        )
        return f"coalesce({trig_func}(season) - ({lagged_sum}) / 4, 0D)"

    features = derive_columns(
        frequencies,
        **{
            f"lag_{lag}": f"lag(observed, {lag}) OVER ({window_spec})"
            for lag in (1, 2, 3)
        },
        baseline=f"avg(observed) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        sine=seasonal_delta_sql("sin"),
        cosine=seasonal_delta_sql("cos"),
        held_out=f"lead(survey_number) OVER ({window_spec}) IS NULL",
    )
    # Scale the seasonal terms by p * (1 - p), since seasonality is strongest at intermediate frequencies.
    amplitude = "(lag_1 + lag_2) / 2 * (1 - (lag_1 + lag_2) / 2)"
    features = checkpoint(
        derive_columns(
            drop_null_rows(features, "lag_3"),
            sine=f"sine * {amplitude}",
            cosine=f"cosine * {amplitude}",
        )
    )

    (moments,) = moment_matrices(features.filter("NOT held_out"), (*_PRIOR, "observed"))
    forecast_sql = f"least(greatest({weighted_sum(fit_least_squares(moments, _PRIOR, 1.0))}, 0D), 1D)"
    return features.filter("held_out").selectExpr(
        "region",
        "species",
        "survey_number",
        "observed",
        f"{forecast_sql} AS forecast",
        "baseline",
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the forecasts and of the baseline."""
    return project(
        forecasts,
        n_rows="count(*)",
        model_mae="avg(abs(forecast - observed))",
        baseline_mae="avg(abs(baseline - observed))",
    )
