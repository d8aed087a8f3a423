"""Jobs that fit, persist and apply models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fenscope.models import (
    communities,
    depth,
    frequency,
    occupancy,
    ordination,
    plausibility,
    presence,
    skipped_sites,
)
from fenscope.runtime import checkpoint
from fenscope.sources.store import Store
from fenscope.sources.tables import read_sheet, read_visits


def community_types(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster vegetated visits into six community types.

    Writes ``community_centres``, which ``communities.classify`` can use to classify new visits.
    """
    visits = read_visits(spark, data_dir)
    model = communities.fit_communities(visits)
    Store(spark, out_dir).write("community_centres", model.to_table(spark))
    return communities.classify(visits, model)


def community_ordination(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Project every survey onto the two main axes of species composition. Writes ``ordination_axes``."""
    positions, axes = ordination.community_ordination(read_visits(spark, data_dir))
    Store(spark, out_dir).write("ordination_axes", axes)
    return positions


def depth_response(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit each species' presence probability against water depth. Writes ``depth_coefficients``."""
    coefficients = depth.fit_depth_response(read_visits(spark, data_dir))
    return depth.response_curves(
        Store(spark, out_dir).write("depth_coefficients", coefficients)
    )


def presence_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_test_date: str = presence.FIRST_TEST_DATE,
) -> DataFrame:
    """Predict species presence for the most recent visits, using a model trained on earlier ones.

    Writes ``presence_model`` and ``presence_errors``.
    """
    store = Store(spark, out_dir)
    visits = read_visits(spark, data_dir)
    model = store.write(
        "presence_model", presence.fit_presence_model(visits, first_test_date)
    )
    predictions = checkpoint(presence.predict_presence(visits, model, first_test_date))
    store.write("presence_errors", presence.presence_errors(predictions, model))
    return predictions


def frequency_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast each region's latest survey from the earlier ones. Writes ``frequency_errors``."""
    forecasts = frequency.frequency_forecast(read_visits(spark, data_dir))
    Store(spark, out_dir).write(
        "frequency_errors", frequency.forecast_errors(forecasts)
    )
    return forecasts.drop("baseline")


def estimate_skipped_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate total cover at unvisited sites, and at visited sites for validation."""
    return skipped_sites.estimate_skipped_sites(read_sheet(spark, data_dir))


def occupancy_detection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate true occupancy and each crew's detection probability. Writes ``crew_detection``."""
    evidence = checkpoint(occupancy.detection_evidence(read_visits(spark, data_dir)))
    detection = Store(spark, out_dir).write(
        "crew_detection", occupancy.crew_detection(evidence)
    )
    return occupancy.occupancy(evidence, detection)


def unusual_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for every visit and flag those that need review."""
    return plausibility.unusual_visits(read_visits(spark, data_dir))
