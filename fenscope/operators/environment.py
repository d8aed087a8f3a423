"""Relate vegetation to season and water quality."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fenscope.functions.scores import CLAMPED_SQL, join_species_sql, explode_species
from fenscope.operators.frames import derive_columns, drop_null_rows, summarise
from fenscope.operators.statistics import aggregate_species_counts
from fenscope.schema import READINGS, SURVEY_KEY

WATER_READINGS = tuple(name for name in READINGS if name != "gps_error_m")


def seasonal_contrast(visits: DataFrame) -> DataFrame:
    """Compare each species' mean wet-season and dry-season frequency per region.

    Only water years with visits in both seasons are included, so a long-term trend is not mistaken
    for a seasonal effect.
    """
    seasonal_visits = drop_null_rows(visits, "region", "water_year").filter(
        "season IN ('Wet', 'Dry')"
    )
    group_keys = ("region", "water_year", "season")
    species_counts = aggregate_species_counts(seasonal_visits, group_keys).repartition(
        "region"
    )
    yearly_frequencies = summarise(
        species_counts.select(
            *group_keys, explode_species(frequency="n_{s} / n_visits")
        ),
        ("region", "species", "water_year"),
        wet="max(frequency) FILTER (WHERE season = 'Wet')",
        dry="max(frequency) FILTER (WHERE season = 'Dry')",
    )
    return summarise(
        drop_null_rows(yearly_frequencies, "wet", "dry"),
        ("region", "species"),
        n_years="count(*)",
        wet_frequency="avg(wet)",
        dry_frequency="avg(dry)",
        wet_minus_dry="avg(wet - dry)",
        standard_error="stddev_samp(wet - dry) / sqrt(count(*))",
    )


def water_quality_association(visits: DataFrame) -> DataFrame:
    """Compute the correlation between each water reading and total cover per region.

    Sites are compared only within the same survey, which controls for seasonal and weather effects
    common to all of them. Negative readings are sentinel values for "not measured".
    """
    reading_structs = ", ".join(
        f"struct('{name}' AS reading, {name} AS value)" for name in WATER_READINGS
    )
    readings = derive_columns(
        drop_null_rows(visits, *SURVEY_KEY), cover=join_species_sql(CLAMPED_SQL, " + ")
    ).selectExpr(*SURVEY_KEY, "cover", f"inline(array({reading_structs}))")
    survey_stats = summarise(
        readings.filter("value >= 0"),
        (*SURVEY_KEY, "reading"),
        n="count(*)",
        covariance="covar_pop(value, cover)",
        value_variance="var_pop(value)",
        cover_variance="var_pop(cover)",
    )
    denominator = "sqrt(sum(n * value_variance) * sum(n * cover_variance))"
    return summarise(
        survey_stats,
        ("region", "reading"),
        n_visits="sum(n)",
        correlation=f"try_divide(sum(n * covariance), {denominator})",
        cover_per_unit="try_divide(sum(n * covariance), sum(n * value_variance))",
    )
