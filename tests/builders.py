"""Test data builders and helpers for comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fenscope.operators.tidy import tidy_survey
from fenscope.plans import sql
from fenscope.runtime import MAX_GROUP_ROWS
from fenscope.schema import SPECIES, TABLE_SCHEMAS

SMALL_GROUP_SETTINGS = {MAX_GROUP_ROWS: "6"}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    TABLE_SCHEMAS["boundary_features"]["rings"]: pa.list_(
        pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64())]))
    ),
}


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_visit(
    row_id: int, scores: str | Sequence = "", when: str | None = "2023-01-10", **columns
) -> dict:
    """Build a ``site_visits`` row. As a string, ``scores`` has one digit per species, or ``-`` for null."""
    values = [None if score in ("-", None) else float(score) for score in scores]
    return {
        "row_id": row_id,
        "region": "QA1_1",
        "site": "A",
        "survey_number": 1,
        "lat_dd": 26.65,
        "long_dd": -80.41,
        "visit_ts": when and parse_utc(when),
        "received_ts": parse_utc(when or "2023-01-10") + timedelta(days=1),
        **dict(zip(SPECIES, values)),
        **columns,
    }


def make_catalog_entry(
    entry_id: int,
    region: str | None,
    outline: str | None = None,
    name: str | None = None,
) -> dict:
    return {
        "entry_id": entry_id,
        "region": region,
        "outline_name": outline,
        "display_name": name,
    }


def make_ring_rows(
    name: str, points: Iterable, feature: int = 0, number: int = 0, stride: int = 1
) -> list[dict]:
    """Build the vertex rows of one ring; a ``stride`` above 1 leaves gaps in ``vertex_seq``."""
    ring_key = {"outline_name": name, "feature_id": feature, "ring_id": number}
    return [
        {**ring_key, "vertex_seq": stride * i, "lon": float(lon), "lat": float(lat)}
        for i, (lon, lat) in enumerate(points)
    ]


def make_box(
    west: float, south: float, east: float, north: float
) -> list[tuple[float, float]]:
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def make_irregular_ring(
    lon: float, lat: float, radius: float, n_vertices: int, seed: int = 0
) -> list[tuple[float, float]]:
    """Build an unclosed ring whose vertices lie at random distances from the center."""
    radii = radius * np.random.default_rng(seed).uniform(0.7, 1, n_vertices)
    angles = np.linspace(0, 2 * np.pi, n_vertices, endpoint=False)
    return list(zip(lon + radii * np.cos(angles), lat + radii * np.sin(angles)))


def make_arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[data_type])
            for column, data_type in TABLE_SCHEMAS[name].items()
        ]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_visits_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return tidy_survey(make_df(spark, "site_visits", rows))


def append_rows(folder: Path, **tables: Sequence[dict]) -> str:
    """Append one Parquet file of rows to each named table in a data directory."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls last."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def great_circle_metres(a: Mapping, b: Mapping) -> float:
    """Return the haversine distance between two visit rows."""
    lat_a, lon_a, lat_b, lon_b = (
        math.radians(r[c]) for r in (a, b) for c in ("lat_dd", "long_dd")
    )
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


def points_in_polygon(
    rings: Iterable[Sequence], x: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Return a mask of the points inside the polygon, using ray casting with the even-odd rule."""
    inside = np.zeros(np.shape(x), bool)
    for ring in rings:
        for (x0, y0), (x1, y1) in zip(ring, [*ring[1:], ring[0]]):
            if y0 != y1:
                inside ^= ((y0 > y) != (y1 > y)) & (
                    x < x0 + (x1 - x0) * (y - y0) / (y1 - y0)
                )
    return inside


def run_sql_definition(name: str, data_dir: str) -> pa.Table:
    """Run the SQL definition ``name`` in DuckDB against a data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in TABLE_SCHEMAS:
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql.definition(name)).to_arrow_table()


def assert_same_rows(result: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing doubles with a tolerance."""
    actual = result.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    exact_columns = [
        field.name for field in actual.schema if field.type != pa.float64()
    ]
    sort_keys = [(name, "ascending") for name in exact_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        assert actual_col.type.id == expected_col.type.id, name
        if name in exact_columns:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
        else:
            assert actual_col.null_count == expected_col.null_count, name
            np.testing.assert_allclose(
                actual_col.to_numpy(), expected_col.to_numpy(), 1e-9, 1e-8, err_msg=name
            )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
