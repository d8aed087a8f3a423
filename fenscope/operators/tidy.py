"""Cleaning and reshaping of the master sheet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fenscope.functions.dates import visit_date
from fenscope.functions.labels import format_cell_name
from fenscope.functions.scores import (
    NULL_AS_ZERO_SQL,
    join_species_sql,
    is_vegetated,
    per_species_exprs,
    explode_species,
)
from fenscope.operators.frames import (
    derive_columns,
    null_safe_join,
    project,
    drop_null_rows,
    summarise,
)
from fenscope.runtime import checkpoint
from fenscope.schema import SHEET_SCHEMA, SITE_SURVEY_KEY, SPECIES

UNVISITED_MARKER = "Not Visited"

# Deduplication key for visits: every sheet column, with the date in place of the timestamp.
VISIT_DEDUP_KEYS = (
    "visit_date",
    *(name for name in SHEET_SCHEMA if name != "visit_ts"),
)

# Visit attributes included with each score in maps and long-format tables.
VISIT_DETAILS = (
    "survey_number",
    "visit_date",
    "water_year",
    "season",
    "cell",
    "lat",
    "lon",
)


def was_visited(marker: str = UNVISITED_MARKER) -> Column:
    """Return true where the status is null or does not contain ``marker`` (case-insensitive)."""
    return ~F.coalesce(F.lower("sav_status").contains(marker.lower()), F.lit(False))


def drop_unvisited(visits: DataFrame, marker: str = UNVISITED_MARKER) -> DataFrame:
    """Drop rows for sites that the crew listed but could not reach."""
    return visits.filter(was_visited(marker))


def tidy_survey(raw: DataFrame) -> DataFrame:
    """Prepare visits for analysis: drop unvisited sites, add the visit date and cell display name."""
    return derive_columns(
        drop_unvisited(raw), visit_date=visit_date(), cell_name=format_cell_name()
    )


def filter_region(df: DataFrame, regions: Sequence[str] | None) -> DataFrame:
    """Filter to the given region codes by exact match; ``None`` keeps every row."""
    return df if regions is None else df.filter(F.col("region").isin(list(regions)))


def busiest_region(df: DataFrame) -> str | None:
    """Return the region with the most rows, breaking ties by name, or ``None`` if there is none."""
    region_counts = drop_null_rows(df, "region").groupBy("region").count()
    return region_counts.selectExpr("min(struct(-count, region)).region").first()[0]


def filter_located(visits: DataFrame) -> DataFrame:
    """Filter to visits with a numeric latitude, the criterion for inclusion in maps."""
    return visits.filter("try_cast(lat_dd AS DOUBLE) IS NOT NULL")


def select_observations(
    visits: DataFrame, species: Sequence[str] = SPECIES
) -> DataFrame:
    """Select the identifier, location, date and score columns from tidy visits."""
    renamed = visits.withColumnsRenamed({"lat_dd": "lat", "long_dd": "lon"})
    return renamed.select("row_id", "region", "site", *VISIT_DETAILS, *species)


def species_long(visits: DataFrame, species: Sequence[str] = SPECIES) -> DataFrame:
    """Unpivot to one row per visit and species. Null scores are kept, as they count as visits."""
    id_columns = [name for name in visits.columns if name not in species]
    return visits.select(*id_columns, explode_species(species, cover="{s}"))


def exclude_species(
    observations: DataFrame, names: Sequence[str] = ("TOTAL_SAV",)
) -> DataFrame:
    """Drop rows whose ``species`` is in ``names``, by default the crew's overall score."""
    return observations.filter(~F.col("species").isin(list(names)))


def cover_null_to_zero(df: DataFrame, columns: Sequence[str] = ("cover",)) -> DataFrame:
    """Fill null scores with 0, since some crews omit zeros."""
    return derive_columns(df, **per_species_exprs("{s}", NULL_AS_ZERO_SQL, columns))


def cover_zero_to_null(df: DataFrame, columns: Sequence[str] = ("cover",)) -> DataFrame:
    """Replace zero scores with null, so that absences are neither counted nor ranked."""
    return derive_columns(df, **per_species_exprs("{s}", "nullif({s}, 0D)", columns))


def with_presence_flag(
    visits: DataFrame, species: Sequence[str] = SPECIES
) -> DataFrame:
    """Add ``present``: 1 where the scores sum above 0, else 0."""
    return visits.withColumn("present", is_vegetated(species).cast("int"))


def pivot_species(
    observations: DataFrame, species: Sequence[str] = SPECIES
) -> tuple[DataFrame, DataFrame]:
    """Pivot long-format observations into a site-by-species matrix per survey.

    Returns the matrix and the rejected observations. A site is excluded from the matrix if it
    has conflicting scores for a species, or has no observation row for one of the species.
    """
    filled = cover_null_to_zero(drop_null_rows(observations, *SITE_SURVEY_KEY))
    species_filter = "FILTER (WHERE species = upper('{s}'))"
    pivoted = summarise(
        filled,
        SITE_SURVEY_KEY,
        **per_species_exprs("{s}", f"min(cover) {species_filter}", species),
        **per_species_exprs(
            "agreed_{s}",
            f"min(cover) {species_filter} = max(cover) {species_filter}",
            species,
        ),
        n_visits=f"count(*) DIV {len(species)}",
    )
    conflicts_sql = join_species_sql(
        "IF(NOT agreed_{s}, upper('{s}'), NULL)", species=species
    )
    pivoted = checkpoint(
        project(
            pivoted,
            *SITE_SURVEY_KEY,
            *species,
            "n_visits",
            disputed=f"array_compact(array({conflicts_sql}))",
            complete=join_species_sql("{s} IS NOT NULL", " AND ", species),
        )
    )
    is_valid_sql = "complete AND size(disputed) = 0"
    matrix = with_presence_flag(
        pivoted.filter(is_valid_sql).drop("disputed", "complete"), species
    )
    invalid_sites = pivoted.filter(f"NOT ({is_valid_sql})").select(
        *SITE_SURVEY_KEY, "disputed", "complete"
    )
    rejected = derive_columns(
        null_safe_join(filled, invalid_sites, SITE_SURVEY_KEY),
        reason="""CASE WHEN array_contains(disputed, species) THEN 'scores_disagree'
                       WHEN NOT complete THEN 'species_missing' END""",
    )
    return matrix, drop_null_rows(rejected, "reason").drop("disputed", "complete")


def fingerprint(columns: Sequence[str]) -> dict[str, str]:
    """Return two SQL expressions that together form a 128-bit hash of ``columns``.

    Rows can then be compared on all columns, including long notes, while only 16 bytes per row
    are shuffled. Spark's hash functions skip nulls, so null bitmasks are hashed as well.
    """
    null_masks = [
        " + ".join(
            f"IF({name} IS NULL, {1 << bit}L, 0L)" for bit, name in enumerate(chunk)
        )
        for chunk in (
            columns[start : start + 16] for start in range(0, len(columns), 16)
        )
    ]
    hash_inputs = ", ".join((*null_masks, *columns))
    return {
        "print_high": f"xxhash64(1, {hash_inputs})",
        "print_low": f"xxhash64(2, {hash_inputs})",
    }


def deduplicate_visits(
    visits: DataFrame, species: Sequence[str] = SPECIES
) -> DataFrame:
    """Deduplicate visits, keeping the lowest ``row_id`` and the row count in ``n_copies``.

    Null scores are treated as 0 and timestamps are compared by date; all other sheet columns
    must match exactly.
    """
    filled = cover_null_to_zero(visits, species)
    return summarise(
        filled, VISIT_DEDUP_KEYS, row_id="min(row_id)", n_copies="count(*)"
    )
