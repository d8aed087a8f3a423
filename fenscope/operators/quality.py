"""Data quality checks for the master sheet: rule violations, conflicting entries and coverage gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fenscope.functions.scores import (
    IS_PRESENT_SQL,
    join_species_sql,
    per_species_exprs,
    explode_species,
)
from fenscope.functions.sphere import NO_GPS_FIX_SQL
from fenscope.operators.frames import (
    broadcast_if_small,
    derive_columns,
    null_safe_join,
    project,
    drop_null_rows,
    summarise,
)
from fenscope.operators.tidy import (
    VISIT_DEDUP_KEYS,
    cover_null_to_zero,
    fingerprint,
    was_visited,
)
from fenscope.schema import MAX_SCORE, SITE_SURVEY_KEY, SPECIES, SURVEY_KEY

# Maps each rule name to a SQL predicate that is true when a row violates it.
VALIDATION_RULES = {
    "missing_key": "region IS NULL OR site IS NULL OR survey_number IS NULL OR visit_ts IS NULL",
    "unknown_region": "region IS NOT NULL AND listed IS NULL",
    "no_position": "lat_dd IS NULL OR long_dd IS NULL",
    "bad_position": f"abs(lat_dd) > 90 OR abs(long_dd) > 180 OR {NO_GPS_FIX_SQL}",
    "score_range": f"least({join_species_sql('{s}')}) < 0 OR greatest({join_species_sql('{s}')}) > {MAX_SCORE}",
    "scored_unvisited": f"NOT visited AND ({join_species_sql(IS_PRESENT_SQL, ' OR ')})",
}


def with_rule_violations(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``broken_rules``, the names of the ``VALIDATION_RULES`` that a row violates; empty for valid rows."""
    known_regions = project(
        drop_null_rows(catalog, "region"), "region", listed="true"
    ).distinct()
    enriched = derive_columns(
        null_safe_join(raw, broadcast_if_small(known_regions), ["region"], "left"),
        visited=was_visited(),
    )
    violations_sql = ", ".join(
        f"IF({predicate}, '{name}', NULL)"
        for name, predicate in VALIDATION_RULES.items()
    )
    return derive_columns(
        enriched, broken_rules=f"array_except(array({violations_sql}), array(NULL))"
    ).drop("listed", "visited")


def conflicting_visits(visits: DataFrame) -> DataFrame:
    """Return the species with conflicting scores in rows that match on all non-species deduplication keys."""
    key_fingerprint = fingerprint(
        [name for name in VISIT_DEDUP_KEYS if name not in SPECIES]
    )
    scores = project(
        cover_null_to_zero(visits, SPECIES),
        "row_id",
        *SITE_SURVEY_KEY,
        *SPECIES,
        **key_fingerprint,
    )
    grouped = summarise(
        scores,
        (*SITE_SURVEY_KEY, *key_fingerprint),
        first_row_id="min(row_id)",
        n_rows="count(*)",
        **per_species_exprs("min_{s}", "min({s})"),
        **per_species_exprs("max_{s}", "max({s})"),
    )
    score_ranges = grouped.filter("n_rows > 1").select(
        "*", explode_species(min_cover="min_{s}", max_cover="max_{s}")
    )
    return score_ranges.filter("min_cover < max_cover").select(
        "first_row_id", "species", *SITE_SURVEY_KEY, "n_rows", "min_cover", "max_cover"
    )


def survey_completeness(raw: DataFrame) -> DataFrame:
    """Count each survey's listed, visited, new and omitted sites.

    A site is active from its first survey to its last. Running totals of starts and ends give
    the active count, which avoids joining sites to the surveys that they missed.
    """
    site_surveys = summarise(
        drop_null_rows(raw, *SITE_SURVEY_KEY),
        SITE_SURVEY_KEY,
        visited=F.bool_or(was_visited()),
    )
    flagged = derive_columns(
        site_surveys,
        is_first="survey_number = min(survey_number) OVER (PARTITION BY region, site)",
        is_last="survey_number = max(survey_number) OVER (PARTITION BY region, site)",
    )
    surveys = summarise(
        flagged,
        SURVEY_KEY,
        n_listed="count(*)",
        n_visited="count_if(visited)",
        n_new="count_if(is_first)",
        n_ending="count_if(is_last)",
    )
    n_continuing_sql = (
        "sum(n_new - n_ending) OVER (PARTITION BY region ORDER BY survey_number)"
    )
    return surveys.selectExpr(
        *SURVEY_KEY,
        "n_listed",
        "n_visited",
        "n_visited / n_listed AS visited_share",
        "n_new",
        f"{n_continuing_sql} + n_ending - n_listed AS n_omitted",
    )
