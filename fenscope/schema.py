"""Column lists, keys and schemas for the input tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

# Species included in statistics and maps, in sheet column order. This order breaks ties in cover.
SPECIES = (
    "chara",
    "ceratophyllum",
    "hydrilla",
    "najas_guadalupensis",
    "najas_marina",
    "potamogeton",
    "vallisneria",
    "utricularia",
)

# Emergent, floating and algal taxa that crews record in addition to the species above.
OTHER_TAXA = tuple("""
    typha cladium eleocharis nymphaea nuphar pistia eichhornia salvinia lemna ludwigia sagittaria
    pontederia panicum polygonum hydrocotyle bacopa nitella myriophyllum azolla scirpus thalia
    nelumbo periphyton filamentous_algae
    """.split())

TAXA = (*SPECIES, *OTHER_TAXA)

READINGS = (
    "water_depth_cm",
    "secchi_cm",
    "water_temp_c",
    "ph",
    "conductivity_us",
    "oxygen_mg_l",
    "floc_cm",
    "gps_error_m",
)

# Cover is scored from 0 (absent) up to this value (dense).
MAX_SCORE = 3

SURVEY_KEY = ("region", "survey_number")
SITE = ("region", "site")
SITE_SURVEY_KEY = ("region", "survey_number", "site")
RING_KEY = ("outline_name", "feature_id", "ring_id")
VERTEX_KEY = (*RING_KEY, "vertex_seq")

# The 59 columns that a crew fills in for one visit.
SHEET_SCHEMA = {
    "visit_ts": "timestamp",
    "site": "string",
    "region": "string",
    "cell": "string",
    "wetland": "string",
    "survey_number": "int",
    "lat_dd": "double",
    "long_dd": "double",
    "water_year": "int",
    "season": "string",
    **dict.fromkeys((*SPECIES, "total_sav", *OTHER_TAXA, *READINGS), "double"),
    "sav_status": "string",
    "crew": "string",
    "platform": "string",
    "crew_size": "double",
    "weather": "string",
    "photo_ref": "string",
    "photo_count": "double",
    "field_notes": "string",
}

FILES_SCHEMA = {
    "file_path": "string",
    "modified_ts": "timestamp",
    "file_bytes": "binary",
}

TABLE_SCHEMAS = {
    "site_visits": {"row_id": "bigint", **SHEET_SCHEMA, "received_ts": "timestamp"},
    "visit_revisions": {
        "revision_id": "bigint",
        "row_id": "bigint",
        "change_kind": "string",
        "revised_ts": "timestamp",
        **SHEET_SCHEMA,
    },
    "region_catalog": {
        "entry_id": "bigint",
        "region": "string",
        "outline_name": "string",
        "display_name": "string",
    },
    "outline_points": {
        "outline_name": "string",
        "feature_id": "bigint",
        "ring_id": "bigint",
        "vertex_seq": "bigint",
        "lon": "double",
        "lat": "double",
    },
    "boundary_features": {
        "outline_name": "string",
        "feature_id": "bigint",
        "rings": "array<array<struct<x:double,y:double>>>",
        "crs_wkt": "string",
    },
    "survey_workbooks": FILES_SCHEMA,
    "outline_workbooks": FILES_SCHEMA,
    "shape_files": FILES_SCHEMA,
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong data type."""


def check_schema(
    df: DataFrame, expected_schema: Mapping[str, str], table_name: str
) -> DataFrame:
    """Validate column names and types and return ``df`` unchanged. Extra columns are allowed."""
    actual_schema = dict(df.dtypes)
    errors = [
        f"{column} should be {dtype} but is {actual_schema.get(column, 'missing')}"
        for column, dtype in expected_schema.items()
        if actual_schema.get(column) != dtype
    ]
    if errors:
        raise SchemaError(f"{table_name}: " + "; ".join(errors))
    return df


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a column-to-type mapping to a DDL schema string for Spark readers."""
    return ", ".join(f"{column} {dtype}" for column, dtype in schema.items())
