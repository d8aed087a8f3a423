"""Transformations for a stream of visits. Aggregations are combined map-side before the shuffle,
so a skewed region or site costs one state row and little shuffle traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fenscope.functions.dates import visit_date
from fenscope.functions.scores import (
    is_vegetated,
    nonzero_scores,
    species_name,
    total_cover,
)
from fenscope.operators.frames import (
    derive_columns,
    max_row_per_key,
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
from fenscope.schema import SITE, SPECIES

# A row is on time if it is received within this many hours of its visit.
MAX_LATENESS_HOURS = 720

# Number of salt buckets for the first deduplication pass.
_DEDUP_SALT_BUCKETS = 1024


def deduplicate_visits(visits: DataFrame) -> DataFrame:
    """Emit each distinct visit once, no matter how late a duplicate arrives.

    State holds only fingerprints. Streaming deduplication has no map-side combine, so a salted
    pass runs first to keep a heavily duplicated visit from skewing one task.
    """
    fingerprint_exprs = fingerprint(VISIT_DEDUP_KEYS)
    filled = cover_null_to_zero(drop_null_rows(visits, "region"), SPECIES)
    salted = derive_columns(
        filled, salt=f"pmod(hash(row_id), {_DEDUP_SALT_BUCKETS})", **fingerprint_exprs
    )
    partially_deduplicated = salted.dropDuplicates([*fingerprint_exprs, "salt"])
    return partially_deduplicated.dropDuplicates(list(fingerprint_exprs)).selectExpr(
        "row_id", *VISIT_DEDUP_KEYS
    )


def site_status(visits: DataFrame) -> DataFrame:
    """Return each site's latest visit with its dominant species and total cover."""
    scored = derive_columns(
        drop_null_rows(visits, *SITE, "visit_ts"),
        scores=nonzero_scores(),
        cover="array_max(scores)",
    )
    summaries = project(
        scored,
        *SITE,
        "row_id",
        "visit_ts",
        "survey_number",
        "lat_dd",
        "long_dd",
        species=species_name("array_position(scores, cover)"),
        cover="cover",
        total_cover=total_cover(),
    )
    return max_row_per_key(summaries, SITE, ["visit_ts", "row_id"])


def split_by_lateness(raw_visits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split visits into on-time rows and late or invalid rows, the latter with a rejection ``reason``."""
    delay_expr = "unix_micros(received_ts) - unix_micros(visit_ts)"
    classified = derive_columns(
        raw_visits,
        reason=f"""CASE WHEN region IS NULL THEN 'no_region'
                        WHEN visit_ts IS NULL THEN 'no_visit_time'
                        WHEN {delay_expr} < 0 THEN 'dated_ahead'
                        WHEN {delay_expr} > {MAX_LATENESS_HOURS * 3600 * 10**6} THEN 'late' END""",
    )
    return classified.filter("reason IS NULL").drop("reason"), drop_null_rows(
        classified, "reason"
    )


def aggregate_weekly_progress(on_time_visits: DataFrame) -> DataFrame:
    """Count rows, skipped sites and vegetated visits per region and week (starting Monday, UTC).

    Lateness is determined from each row's own timestamps, so there is no watermark that could drop
    rows based on file arrival order. State is one small row per region and week.
    """
    flags = project(
        on_time_visits,
        "region",
        day=visit_date(),
        visited=was_visited(),
        vegetated=is_vegetated(),
    )
    return summarise(
        derive_columns(flags, week_start="date_sub(day, weekday(day))"),
        ("region", "week_start"),
        n_rows="count(*)",
        n_skipped="count_if(NOT visited)",
        n_vegetated="count_if(visited AND vegetated)",
    )
