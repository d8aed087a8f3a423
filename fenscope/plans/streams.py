"""Structured Streaming jobs that incrementally update output tables.

Each job processes the data that has arrived since its last run with the same ``out_dir`` and
returns the output table. Set ``every`` to a trigger interval, such as "1 minute", to keep the job
running instead. ``files_per_batch`` limits the number of files per micro-batch.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fenscope.functions.scores import is_vegetated
from fenscope.operators import revisions, statistics
from fenscope.operators.frames import derive_columns
from fenscope.operators.tidy import tidy_survey
from fenscope.runtime import checkpoint, run_concurrently
from fenscope.schema import SITE, SPECIES, SURVEY_KEY
from fenscope.sources.store import Store
from fenscope.sources.survey_workbooks import read_delivery
from fenscope.sources.tables import read_sheet
from fenscope.streaming import campaigns, vegetation_loss, visits
from fenscope.streaming.runner import StreamRunner


def stream_workbook_intake(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest each new survey workbook exactly once and return the ingestion log for all files.

    Upserts into ``intake_visits``, ``intake_rejected`` and ``intake_log``.
    """
    store = Store(spark, out_dir)

    def ingest_batch(files_df: DataFrame) -> None:
        delivery = read_delivery(files_df)
        run_concurrently(
            spark,
            lambda: store.upsert("intake_visits", delivery.visits, ["file_path"]),
            lambda: store.upsert("intake_rejected", delivery.rejected, ["file_path"]),
        )
        store.upsert("intake_log", delivery.log, ["file_path"])

    with StreamRunner(store, every, files_per_batch) as runner:
        runner.for_each_batch(
            "intake_log", runner.files(source, "survey_workbooks"), ingest_batch
        )
    return store.read("intake_log").select("file_path", "outcome", "n_rows")


def stream_survey_statistics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each survey's species statistics into ``live_statistics``."""
    store = Store(spark, out_dir)
    with StreamRunner(store, every, files_per_batch) as runner:
        stats_df = statistics.survey_statistics(
            tidy_survey(runner.table(data_dir, "site_visits"))
        )
        runner.upsert("live_statistics", stats_df, SURVEY_KEY, by=SURVEY_KEY)
    return store.read("live_statistics")


def stream_presence_frequency(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each survey's proportion of vegetated visits, ignoring duplicate visits.

    Appends the deduplicated visits to the Parquet directory ``first_entries`` and upserts the
    proportions into ``live_presence``.
    """
    store = Store(spark, out_dir)
    with StreamRunner(store, every, files_per_batch) as runner:
        deduplicated_df = visits.deduplicate_visits(
            tidy_survey(runner.table(data_dir, "site_visits"))
        )
        flagged_df = derive_columns(
            runner.append("first_entries", deduplicated_df), vegetated=is_vegetated()
        )
        runner.upsert(
            "live_presence", statistics.vegetated_share(flagged_df), SURVEY_KEY
        )
    return store.read("live_presence")


def stream_site_status(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each site's latest visit, dominant species and total cover into ``site_status``."""
    store = Store(spark, out_dir)
    with StreamRunner(store, every, files_per_batch) as runner:
        status_df = visits.site_status(
            tidy_survey(runner.table(data_dir, "site_visits"))
        )
        runner.upsert("site_status", status_df, SITE, by=SITE)
    return store.read("site_status")


def stream_weekly_progress(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each region's weekly aggregates into ``weekly_progress``, handling out-of-order rows.

    Rows that are late or cannot be assigned to a group are appended to the Parquet directory ``set_aside``.
    """
    store = Store(spark, out_dir)
    with StreamRunner(store, every, files_per_batch) as runner:
        on_time_df, quarantined_df = visits.split_by_lateness(
            runner.table(data_dir, "site_visits")
        )
        runner.append("set_aside", quarantined_df)
        runner.upsert(
            "weekly_progress",
            visits.aggregate_weekly_progress(on_time_df),
            ("region", "week_start"),
        )
    return store.read("weekly_progress")


def stream_survey_campaigns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Group incoming visits by date into ``survey_campaigns``, to cross-check survey numbers."""
    store = Store(spark, out_dir)
    with StreamRunner(store, every, files_per_batch) as runner:
        periods_df = campaigns.aggregate_field_periods(
            tidy_survey(runner.table(data_dir, "site_visits"))
        )
        runner.for_each_batch(
            campaigns.CAMPAIGNS_TABLE,
            periods_df,
            partial(campaigns.update_campaigns, store),
        )
    return store.read(campaigns.CAMPAIGNS_TABLE)


def stream_vegetation_loss(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Write an alert to ``vegetation_loss_alerts`` as soon as a well-vegetated site is reported unvegetated."""
    store = Store(spark, out_dir)
    with StreamRunner(store, every, files_per_batch) as runner:
        new_visits_df = vegetation_loss.prepare_arrivals(
            tidy_survey(runner.table(data_dir, "site_visits"))
        )
        process_batch = partial(vegetation_loss.update_alerts, store)
        runner.for_each_batch(
            vegetation_loss.ALERTS_TABLE, new_visits_df, process_batch
        )
    return store.read(vegetation_loss.ALERTS_TABLE)


def stream_visit_revisions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply the revision change feed to ``live_visits``, a full copy of the master sheet.

    The streaming state holds each row's latest revision, including deletes, so stale revisions and
    duplicate deliveries have no effect.
    """
    store = Store(spark, out_dir)
    initial_df = revisions.unrevised(read_sheet(spark, data_dir))

    def upsert_batch(batch_df: DataFrame) -> None:
        change = revisions.revision_change(checkpoint(batch_df))
        store.upsert("live_visits", change.rows, change.keys, start=initial_df)

    with StreamRunner(store, every, files_per_batch) as runner:
        latest_revisions_df = revisions.winning_revisions(
            runner.table(data_dir, "visit_revisions")
        )
        runner.for_each_batch("live_visits", latest_revisions_df, upsert_batch)
    site_survey_columns = ("site", "region", "survey_number")
    return store.read("live_visits").select(
        "row_id",
        "revision_id",
        "visit_ts",
        *site_survey_columns,
        "sav_status",
        *SPECIES,
    )
