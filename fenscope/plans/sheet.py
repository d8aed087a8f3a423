"""Jobs that tidy, reshape, validate and correct the master sheet."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from fenscope.functions.dates import date_parts
from fenscope.operators import catalog, fieldwork, history, quality, revisions, tidy
from fenscope.operators.frames import derive_columns, repartition_by_range
from fenscope.runtime import checkpoint, run_concurrently
from fenscope.schema import SITE_SURVEY_KEY, SPECIES, SURVEY_KEY
from fenscope.sources.store import Store
from fenscope.sources.survey_workbooks import read_delivery
from fenscope.sources.tables import (
    read_catalog,
    read_files,
    read_outlines,
    read_sheet,
    read_table,
    read_visits,
)


def tidy_survey(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Transform the master sheet into the tidy visits used as input to every figure.

    Writes ``tidy_visits`` with all sheet columns, organised for lookup by region. Returns its main columns.
    """
    stored_df = Store(spark, out_dir).write(
        "tidy_visits", read_visits(spark, data_dir), by=SURVEY_KEY
    )
    site_survey_columns = (
        "site",
        "region",
        "cell",
        "cell_name",
        "survey_number",
        "lat_dd",
        "long_dd",
    )
    return stored_df.select(
        "row_id",
        "visit_date",
        *site_survey_columns,
        "water_year",
        "season",
        "sav_status",
        *SPECIES,
    )


def species_long(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Unpivot visits that have coordinates to one row per species. Writes ``observations`` by region."""
    store = Store(spark, out_dir)
    located_df = tidy.select_observations(
        tidy.filter_located(read_visits(spark, data_dir))
    )
    # Size partitions by the unpivoted row count: each task sorts many times more data than its shuffle input.
    bucketed_df = derive_columns(located_df, bucket=store.bucket_of("region"))
    partitioned_df = repartition_by_range(
        bucketed_df,
        "bucket",
        "region",
        "row_id",
        n_rows=located_df.count() * len(SPECIES),
    )
    observations = tidy.species_long(derive_columns(partitioned_df, **date_parts()))
    score_columns = ("row_id", "species", "species_ord", "cover")
    site_survey_columns = (
        "region",
        "site",
        "cell",
        "survey_number",
        "water_year",
        "season",
        "lat",
        "lon",
    )
    date_columns = ("visit_date", "visit_year", "visit_month", "visit_day")
    return store.write("observations", observations, by=["region"]).select(
        *score_columns, *site_survey_columns, *date_columns
    )


def species_wide(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build each survey's site-by-species matrix, writing conflicts to ``refused_observations``."""
    visits = read_visits(spark, data_dir).select("row_id", *SITE_SURVEY_KEY, *SPECIES)
    matrix, conflicts = tidy.pivot_species(tidy.species_long(visits))
    Store(spark, out_dir).write("refused_observations", conflicts)
    return matrix


def distinct_visits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate visits. Writes ``distinct_visits`` with all sheet columns."""
    deduplicated_df = tidy.deduplicate_visits(read_visits(spark, data_dir))
    stored_df = Store(spark, out_dir).write("distinct_visits", deduplicated_df)
    return stored_df.select(
        "row_id", "n_copies", *SITE_SURVEY_KEY, "visit_date", *SPECIES
    )


def validate_visits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the sheet into ``valid_visits`` and ``faulty_visits`` and return one row per rule violation."""
    store = Store(spark, out_dir)
    checked_df = quality.with_rule_violations(
        read_sheet(spark, data_dir), read_catalog(spark, data_dir)
    )
    valid_df = checked_df.filter("size(broken_rules) = 0").drop("broken_rules")
    _, invalid_df = run_concurrently(
        spark,
        lambda: store.write("valid_visits", valid_df),
        lambda: store.write(
            "faulty_visits", checked_df.filter("size(broken_rules) > 0")
        ),
    )
    return invalid_df.selectExpr(
        "row_id", "explode(broken_rules) AS rule_name", "region"
    )


def conflicting_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate visits with conflicting scores."""
    return quality.conflicting_visits(read_visits(spark, data_dir))


def survey_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each survey's visited, skipped, new and omitted sites."""
    return quality.survey_completeness(read_sheet(spark, data_dir))


def typed_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find manually entered water years, wetlands and cells that are inconsistent with the date or region code."""
    return fieldwork.entered_label_audit(read_visits(spark, data_dir))


def crew_scoring_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify crews that score overall cover higher or lower than their peers."""
    return fieldwork.crew_scoring_bias(read_visits(spark, data_dir))


def sampling_sufficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many taxa each survey missed due to undersampling."""
    return fieldwork.sampling_sufficiency(read_visits(spark, data_dir))


def catalog_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify regions with mismatches between their visits, catalog entry and outline."""
    return catalog.catalog_coverage_audit(
        read_sheet(spark, data_dir),
        read_catalog(spark, data_dir),
        read_outlines(spark, data_dir),
    )


def merge_visit_revisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the updates, inserts and deletes in the revision log to the master sheet.

    Writes ``revised_visits`` with all sheet columns. An interrupted run leaves the previous table intact.
    """
    latest_revisions = checkpoint(
        revisions.winning_revisions(read_table(spark, data_dir, "visit_revisions"))
    )
    revised_visits = revisions.revision_change(latest_revisions).apply_to(
        revisions.unrevised(read_sheet(spark, data_dir))
    )
    merged_df = Store(spark, out_dir).write("revised_visits", revised_visits)
    site_survey_columns = ("site", "region", "survey_number", "lat_dd", "long_dd")
    return merged_df.select(
        "row_id",
        "revision_id",
        "visit_ts",
        *site_survey_columns,
        "sav_status",
        *SPECIES,
    )


def visit_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the version history of every master sheet row, with validity intervals (SCD Type 2).

    Writes ``visit_history`` with all sheet columns, storing the version as ``row_version``.
    The table is rebuilt from the sheet and the revision log, so reapplying the same revisions is idempotent.
    """
    versions = history.visit_history(
        read_sheet(spark, data_dir), read_table(spark, data_dir, "visit_revisions")
    )
    stored_df = Store(spark, out_dir).write(
        "visit_history", versions.withColumnRenamed("version", "row_version")
    )
    return stored_df.withColumnRenamed("row_version", "version").select(
        *history.VERSION_COLUMNS, *SITE_SURVEY_KEY
    )


def visits_as_of(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    moment: str = "2024-01-01",
) -> DataFrame:
    """Return a point-in-time snapshot of the master sheet, for reproducing historical figures.

    ``moment`` is an ISO date or timestamp, interpreted as UTC unless it includes an offset. Reads the stored
    ``visit_history``, building it first if it does not exist in ``out_dir``.
    """
    store = Store(spark, out_dir)
    as_of = datetime.fromisoformat(moment)
    if not store.exists("visit_history"):
        visit_history(spark, data_dir, store.folder)
    return history.sheet_as_of(
        store.read("visit_history"),
        as_of if as_of.tzinfo else as_of.replace(tzinfo=UTC),
    )


def merge_workbook_deliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    workbooks: str | None = None,
) -> DataFrame:
    """Upsert delivered workbooks into the master sheet, so that redelivered visits replace existing ones.

    ``workbooks`` is the workbook directory and defaults to ``data_dir``. Maintains ``merged_visits`` with all
    sheet columns: the first run initialises it from the sheet, and later runs write only the delivered data.
    Also writes ``rejected_workbooks`` and ``deliveries_without_key``.
    """
    store = Store(spark, out_dir)
    delivery = read_delivery(
        read_files(spark, workbooks or data_dir, "survey_workbooks")
    )
    initial_df = revisions.undelivered(read_sheet(spark, data_dir))
    target_df = (
        store.read("merged_visits") if store.exists("merged_visits") else initial_df
    )
    changeset, missing_key_df = revisions.delivery_change(delivery.visits, target_df)
    merged_df, *_ = run_concurrently(
        spark,
        lambda: store.upsert(
            "merged_visits", changeset.rows, changeset.keys, start=initial_df
        ),
        lambda: store.write("rejected_workbooks", delivery.rejected),
        lambda: store.write("deliveries_without_key", missing_key_df),
    )
    lineage_columns = ("row_id", "file_path", "sheet_row")
    return merged_df.select(
        *lineage_columns, *SITE_SURVEY_KEY, "visit_ts", "sav_status", *SPECIES
    )
