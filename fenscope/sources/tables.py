"""Readers for the input tables in a data directory: one ``<name>.parquet`` file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from fenscope.operators.tidy import tidy_survey
from fenscope.runtime import path_exists, qualify_folder_path
from fenscope.schema import TABLE_SCHEMAS, check_schema

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table within a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, failing fast if it does not match its declared schema."""
    return check_schema(
        spark.read.parquet(get_table_path(data_dir, name)), TABLE_SCHEMAS[name], name
    )


def read_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw master sheet."""
    return read_table(spark, data_dir, "site_visits")


def read_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the master sheet as cleaned visit records."""
    return tidy_survey(read_sheet(spark, data_dir))


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog of regions to report on."""
    return read_table(spark, data_dir, "region_catalog")


def read_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored region outlines, one row per vertex."""
    return read_table(spark, data_dir, "outline_points")


def scan_folder(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Scan ``folder`` recursively, returning one row per file with its path relative to the folder."""
    prefix = qualify_folder_path(spark, folder)
    binary_reader = reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return binary_reader.load(folder, recursiveFileLookup=True).selectExpr(
        f"substr(path, {len(prefix) + 1}) AS file_path",
        "modificationTime AS modified_ts",
        "content AS file_bytes",
    )


def read_files(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read delivered files as rows of ``file_path``, ``modified_ts`` and ``file_bytes``.

    ``source`` is either a data directory that stores the files in the table ``name``, or
    a directory containing the files themselves.
    """
    if path_exists(spark, get_table_path(source, name)):
        return read_table(spark, source, name)
    return scan_folder(spark, spark.read, source)
