"""Jobs that compute and maintain species statistics per survey."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fenscope.operators import estimates, revisions, statistics
from fenscope.operators.frames import null_safe_join, key_table
from fenscope.operators.tidy import busiest_region, filter_region, tidy_survey
from fenscope.runtime import checkpoint, run_concurrently
from fenscope.schema import SURVEY_KEY
from fenscope.sources.store import Store
from fenscope.sources.tables import read_sheet, read_table, read_visits

STATISTICS_TABLE = "survey_statistics"
REVISED_TABLE = "revised_statistics"


def abundance_and_frequency(
    spark: SparkSession, data_dir: str, regions: Sequence[str] | None = None
) -> DataFrame:
    """Compute abundance and frequency per survey and species."""
    return statistics.abundance_and_frequency(
        filter_region(read_visits(spark, data_dir), regions)
    )


def work_area_statistics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    region: str | None = None,
) -> DataFrame:
    """Recompute and upsert one region's rows in ``survey_statistics``, leaving other regions unchanged.

    ``region`` defaults to the region with the most rows in the sheet.
    """
    sheet_df = read_sheet(spark, data_dir)
    if region is None:
        region = busiest_region(sheet_df)
    stats_df = statistics.survey_statistics(
        tidy_survey(filter_region(sheet_df, [region]))
    )
    store = Store(spark, out_dir)
    store.upsert(
        STATISTICS_TABLE, stats_df, key_table(spark, "region", [region]), by=SURVEY_KEY
    )
    return store.lookup(STATISTICS_TABLE, region)


def refresh_statistics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh ``revised_statistics`` from the revision log and return the changed values.

    The first run stores baseline statistics for the unrevised sheet, which is then assumed to change
    only through revisions. Only surveys that a revised row has ever belonged to are recomputed.
    """
    store = Store(spark, out_dir)
    sheet_df = read_sheet(spark, data_dir)
    revisions_df = read_table(spark, data_dir, "visit_revisions")

    def get_or_create_statistics() -> DataFrame:
        if store.exists(REVISED_TABLE):
            return store.read(REVISED_TABLE)
        return store.write(
            REVISED_TABLE,
            statistics.survey_statistics(tidy_survey(sheet_df)),
            SURVEY_KEY,
        )

    old_stats_df, affected_keys_df = run_concurrently(
        spark,
        get_or_create_statistics,
        lambda: checkpoint(revisions.touched_surveys(sheet_df, revisions_df)),
    )

    def filter_affected_surveys(df: DataFrame) -> DataFrame:
        return null_safe_join(df, affected_keys_df, SURVEY_KEY, "left_semi")

    change = revisions.revision_change(revisions.winning_revisions(revisions_df))
    revised_df = filter_affected_surveys(change.apply_to(revisions.unrevised(sheet_df)))
    new_stats_df = store.upsert(
        REVISED_TABLE,
        statistics.survey_statistics(tidy_survey(revised_df)),
        affected_keys_df,
    )
    return revisions.statistics_changes(
        filter_affected_surveys(old_stats_df), filter_affected_surveys(new_stats_df)
    )


def survey_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise surveys and field days to identify days recorded under multiple survey numbers."""
    return statistics.survey_audit(read_visits(spark, data_dir))


def survey_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each survey's dates, axis labels and map facet."""
    return statistics.survey_calendar(read_visits(spark, data_dir))


def wetland_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up annual frequency and coverage per region, per wetland and overall."""
    return statistics.wetland_rollup(read_visits(spark, data_dir))


def coverage_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each survey's relative coverage, for error bars."""
    return estimates.coverage_intervals(read_visits(spark, data_dir))


def approx_occupied_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of sites occupied by each species, per water year and cumulatively."""
    return estimates.approx_occupied_sites(read_visits(spark, data_dir))


def approx_depth_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate water depth quantiles per species and water year."""
    return estimates.approx_depth_quantiles(read_visits(spark, data_dir))
