"""Species frequency and abundance statistics, per survey and at coarser grains.

Data is aggregated in wide format and unpivoted to species rows afterwards, so each task emits
a single partial aggregate per survey, regardless of the survey's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fenscope.functions.dates import (
    DAY_LABEL_FORMAT,
    ISO_DATE_FORMAT,
    MONTH_LABEL_FORMAT,
    date_label,
)
from fenscope.functions.scores import is_vegetated, per_species_exprs, explode_species
from fenscope.operators.frames import (
    ColumnOrSql,
    derive_columns,
    null_safe_join,
    project,
    drop_null_rows,
    summarise,
)
from fenscope.operators.tidy import VISIT_DEDUP_KEYS, cover_null_to_zero, fingerprint
from fenscope.schema import MAX_SCORE, SPECIES, SURVEY_KEY

MEASURES = ("n_visits", "n_present", "frequency", "abundance", "relative_coverage")
STATISTICS_COLUMNS = (*SURVEY_KEY, "species", "survey_date", *MEASURES)


def aggregate_species_counts(
    visits: DataFrame,
    keys: Sequence[str],
    species: Sequence[str] = SPECIES,
    **extra_aggs: ColumnOrSql,
) -> DataFrame:
    """Group by ``keys`` and compute ``n_visits`` plus each species' presence count and score sum."""
    return summarise(
        visits,
        keys,
        n_visits="count(*)",
        **per_species_exprs("n_{s}", "count(IF({s} != 0, 1, NULL))", species),
        **per_species_exprs("sum_{s}", "sum({s})", species),
        **extra_aggs,
    )


def _roll_up(
    counts: DataFrame, keys: Sequence[str], **extra_aggs: ColumnOrSql
) -> DataFrame:
    return summarise(
        counts,
        keys,
        n_visits="sum(n_visits)",
        **per_species_exprs("n_{s}", "sum(n_{s})"),
        **per_species_exprs("sum_{s}", "sum(sum_{s})"),
        **extra_aggs,
    )


def species_measures(
    counts: DataFrame,
    id_columns: Sequence[str],
    species: Sequence[str] = SPECIES,
    max_score: float = MAX_SCORE,
) -> DataFrame:
    """Unpivot wide counts to one row per group and species, and compute all ``MEASURES``."""
    unpivot_expr = explode_species(
        species, n_present="n_{s}", abundance="coalesce(sum_{s}, 0D)"
    )
    return derive_columns(
        counts.select(*id_columns, "n_visits", unpivot_expr),
        frequency="n_present / n_visits",
        relative_coverage=f"abundance / {max_score}D / n_visits * 100",
    ).select(*id_columns, "species", *MEASURES)


def survey_statistics(
    visits: DataFrame, species: Sequence[str] = SPECIES, max_score: float = MAX_SCORE
) -> DataFrame:
    """Compute frequency, abundance and relative coverage per survey and species.

    Duplicate visits and null scores are included. The survey date is its earliest visit date.
    """
    counts = aggregate_species_counts(
        drop_null_rows(visits, "region"),
        SURVEY_KEY,
        species,
        survey_date="min(visit_date)",
    )
    return species_measures(
        counts, (*SURVEY_KEY, "survey_date"), species, max_score
    ).select(*STATISTICS_COLUMNS)


def vegetated_share(distinct_visits: DataFrame) -> DataFrame:
    """Count each survey's distinct visits, and the number and share flagged ``vegetated``."""
    counts = summarise(
        distinct_visits,
        SURVEY_KEY,
        n_distinct="count(*)",
        n_vegetated="count_if(vegetated)",
    )
    return derive_columns(counts, presence_frequency="n_vegetated / n_distinct")


def presence_frequency(
    visits: DataFrame, species: Sequence[str] = SPECIES
) -> DataFrame:
    """Compute the share of each survey's distinct visits that recorded any vegetation."""
    filled = cover_null_to_zero(drop_null_rows(visits, "region"), species)
    hashed = project(
        filled,
        *SURVEY_KEY,
        vegetated=is_vegetated(species),
        **fingerprint(VISIT_DEDUP_KEYS),
    )
    return vegetated_share(hashed.distinct())


def attach_presence(statistics: DataFrame, presence: DataFrame) -> DataFrame:
    """Left join each survey's ``presence_frequency`` onto its species rows."""
    return null_safe_join(
        statistics,
        presence.select(*SURVEY_KEY, "presence_frequency"),
        SURVEY_KEY,
        "left",
    )


def abundance_and_frequency(
    visits: DataFrame, species: Sequence[str] = SPECIES, max_score: float = MAX_SCORE
) -> DataFrame:
    """Build the source table for all bar charts: survey statistics plus ``presence_frequency``.

    Only ``presence_frequency`` uses deduplicated visits, so a species' frequency can exceed it.
    Duplicates are counted first, so that both sets of statistics can be derived in one scan.
    """
    filled = cover_null_to_zero(drop_null_rows(visits, "region"), species)
    hashed = project(
        filled, *SURVEY_KEY, "visit_date", *species, **fingerprint(VISIT_DEDUP_KEYS)
    )
    counts = summarise(
        summarise(hashed, hashed.columns, copies="count(*)"),
        SURVEY_KEY,
        n_visits="sum(copies)",
        **per_species_exprs("n_{s}", "sum(IF({s} != 0, copies, 0))", species),
        **per_species_exprs("sum_{s}", "sum({s} * copies)", species),
        survey_date="min(visit_date)",
        presence_frequency=F.count_if(is_vegetated(species)) / F.count("*"),
    )
    measures = species_measures(
        counts, (*SURVEY_KEY, "survey_date", "presence_frequency"), species, max_score
    )
    return measures.select(*STATISTICS_COLUMNS, "presence_frequency")


def survey_audit(visits: DataFrame) -> DataFrame:
    """Compute statistics per survey and per field day, with the range of survey numbers in each.

    A day with ``survey_mismatch`` above 0 was recorded under more than one survey number.
    """
    daily_counts = aggregate_species_counts(visits, (*SURVEY_KEY, "visit_date"))
    by_grain = daily_counts.selectExpr(
        "*",
        "stack(2, 'survey', survey_number, 'day', unix_date(visit_date)) AS (grain, unit)",
    )
    counts = _roll_up(
        by_grain,
        ("grain", "region", "unit"),
        first_date="min(visit_date)",
        survey_min="min(survey_number)",
        survey_max="max(survey_number)",
    )
    keys = ("grain", "region", "first_date", "survey_min")
    return derive_columns(
        species_measures(counts, (*keys, "survey_max")),
        survey_mismatch="CAST(survey_max AS BIGINT) - survey_min",
    ).select(*keys, "species", "survey_max", "survey_mismatch", *MEASURES[:-1])


def wetland_rollup(visits: DataFrame) -> DataFrame:
    """Roll up frequency and relative coverage per water year by region, by wetland and overall."""
    region_counts = aggregate_species_counts(
        drop_null_rows(visits, "region", "water_year"),
        ("wetland", "region", "water_year"),
    )
    by_grain = derive_columns(
        region_counts.selectExpr(
            "*", "explode(array('region', 'wetland', 'all')) AS grain"
        ),
        wetland="IF(grain = 'all', NULL, wetland)",
        region="IF(grain = 'region', region, NULL)",
    )
    keys = ("grain", "wetland", "region", "water_year")
    return species_measures(_roll_up(by_grain, keys), keys).drop("abundance")


def survey_calendar(visits: DataFrame) -> DataFrame:
    """Return each survey's dates, axis labels and map panel, with the panel's survey count."""
    surveys = summarise(
        drop_null_rows(visits, "region"),
        SURVEY_KEY,
        first_date="min(visit_date)",
        last_date="max(visit_date)",
        field_days="count(DISTINCT visit_date)",
        first_mapped="min(visit_date) FILTER (WHERE lat_dd IS NOT NULL)",
    )
    labelled = derive_columns(
        surveys,
        iso_label=date_label("first_date", ISO_DATE_FORMAT),
        day_label=date_label("first_date", DAY_LABEL_FORMAT),
        month_label=date_label("first_date", MONTH_LABEL_FORMAT),
        display_date=date_label("first_mapped", MONTH_LABEL_FORMAT),
    )
    panel_count_sql = (
        "nullif(count(display_date) OVER (PARTITION BY region, display_date), 0)"
    )
    return derive_columns(labelled.drop("first_mapped"), panel_surveys=panel_count_sql)
