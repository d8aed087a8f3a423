"""Sessionize visits into survey campaigns by visit time, accepting arbitrarily late data.

Spark's session windows need a watermark to stay incremental, and send a whole region to one
task. Instead, the stream pre-aggregates tumbling periods no longer than the maximum gap, so no
campaign boundary can fall within one. Each region's few hundred periods are then merged into campaigns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fenscope.operators.frames import derive_columns, drop_null_rows, summarise
from fenscope.runtime import checkpoint
from fenscope.sources.store import Store

MAX_GAP_HOURS = 336

PERIODS_TABLE = "field_periods"
CAMPAIGNS_TABLE = "survey_campaigns"


def aggregate_field_periods(visits: DataFrame) -> DataFrame:
    """Aggregate the first and last visit time, visit count and survey number range per region and period."""
    period_expr = f"floor(unix_seconds(visit_ts) / {MAX_GAP_HOURS * 3600})"
    return summarise(
        derive_columns(
            drop_null_rows(visits, "region", "visit_ts"), period=period_expr
        ),
        ("region", "period"),
        first_ts="min(visit_ts)",
        last_ts="max(visit_ts)",
        n_visits="count(*)",
        survey_min="min(survey_number)",
        survey_max="max(survey_number)",
    )


def sessionize_campaigns(periods: DataFrame) -> DataFrame:
    """Merge each region's periods into campaigns, starting a new one after a gap over ``MAX_GAP_HOURS``."""
    window_spec = "OVER (PARTITION BY region ORDER BY period)"
    gap_expr = f"unix_micros(first_ts) - unix_micros(lag(last_ts) {window_spec})"
    flagged = derive_columns(
        periods, starts=f"{gap_expr} > {MAX_GAP_HOURS * 3600 * 10**6}"
    )
    return summarise(
        derive_columns(flagged, campaign=f"count_if(starts) {window_spec}"),
        ("region", "campaign"),
        first_ts="min(first_ts)",
        last_ts="max(last_ts)",
        n_visits="sum(n_visits)",
        survey_min="min(survey_min)",
        survey_max="max(survey_max)",
    ).drop("campaign")


def update_campaigns(store: Store, changed_periods: DataFrame) -> None:
    """Upsert the periods changed by a micro-batch and rebuild the campaigns of the affected regions."""
    updates = checkpoint(changed_periods)
    periods = store.upsert(PERIODS_TABLE, updates, ("region", "period"))
    affected_regions = updates.select("region").distinct()
    campaigns = sessionize_campaigns(
        periods.join(affected_regions, "region", "left_semi")
    )
    store.upsert(
        CAMPAIGNS_TABLE, campaigns, affected_regions, by=("region", "first_ts")
    )
