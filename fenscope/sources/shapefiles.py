"""Read polygon features from folders of shapefiles, decoding them on the executors."""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator, Sequence
from functools import partial
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from fenscope.operators.frames import project, repartition_by_hash
from fenscope.runtime import checkpoint

# Shapefile format constants. Types 5, 15 and 25 are Polygon, PolygonZ and PolygonM;
# 3, 13 and 23 are the corresponding PolyLine types, which share the same record layout.
_FILE_CODE = 9994
HEADER_BYTES = 100
RECORD_HEADER_BYTES = 8
_NULL_SHAPE = 0
_POLYGON_TYPES = (5, 15, 25)
_LINE_TYPES = (3, 13, 23)
_POLYGON_HEADER_BYTES = 44

_VERTEX_TYPE = pa.struct([("x", pa.float64()), ("y", pa.float64())])
RINGS_TYPE = pa.list_(pa.list_(_VERTEX_TYPE))
_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("feature_id", pa.int64()),
        ("rings", RINGS_TYPE),
        ("reason", pa.string()),
    ]
)
_STEM_EXPR = "left(file_path, length(file_path) - 4)"


class InvalidLayerError(Exception):
    """Raised when a layer cannot be used. The message is the rejection reason."""


def read_polygon_layers(
    files_df: DataFrame, lines: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return one row per polygon record, and the rejected layers with their rejection reason.

    Features have the ``boundary_features`` schema plus ``file_path``. The layer's file name is
    the ``outline_name``, and ``crs_wkt`` is the content of its ``.prj`` sidecar file, if any. With
    ``lines``, polyline layers are also accepted, and their parts are treated as rings.
    """
    shp_files_df = files_df.where("endswith(file_path, '.shp')").select(
        "file_path", "file_bytes"
    )
    decode = partial(_decode_batches, lines=lines)
    decoded_df = checkpoint(
        repartition_by_hash(shp_files_df, "file_path").mapInArrow(
            decode, from_arrow_schema(_SCHEMA)
        )
    )
    crs_df = project(
        files_df.where("endswith(file_path, '.prj')"),
        file_path=f"{_STEM_EXPR} || '.shp'",
        crs_wkt="make_valid_utf8(string(file_bytes))",
    )
    features_df = decoded_df.where("reason IS NULL").join(crs_df, "file_path", "left")

    sidecars_df = files_df.where(
        "right(file_path, 4) IN ('.shx', '.dbf', '.prj', '.cpg')"
    )
    expected_shp_df = project(
        sidecars_df, file_path=f"{_STEM_EXPR} || '.shp'", reason="'missing_shp'"
    ).distinct()
    missing_shp_df = expected_shp_df.join(shp_files_df, "file_path", "left_anti")
    outline_name_expr = f"substring_index({_STEM_EXPR}, '/', -1) AS outline_name"
    return (
        features_df.selectExpr(
            "file_path", outline_name_expr, "feature_id", "rings", "crs_wkt"
        ),
        decoded_df.where("reason IS NOT NULL")
        .select("file_path", "reason")
        .unionByName(missing_shp_df),
    )


def _decode_batches(
    batches: Iterator[pa.RecordBatch], lines: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["file_path"].to_pylist(), batch["file_bytes"]):
            try:
                records = _parse_records(content.as_py(), lines)
            except InvalidLayerError as error:
                yield pa.RecordBatch.from_pylist(
                    [{"file_path": path, "reason": str(error)}], _SCHEMA
                )
            else:
                yield _to_record_batch(path, records)


def read_header(header: bytes, file_size: int, lines: bool = False) -> tuple[int, int]:
    """Validate the header and return the shape type and the records' end offset. Lengths are stored in 16-bit words."""
    if file_size < HEADER_BYTES:
        raise InvalidLayerError("cut_off")
    file_code, n_words = struct.unpack_from(">i20xi", header)
    (shape_type,) = struct.unpack_from("<i", header, 32)
    if file_code != _FILE_CODE or 2 * n_words < HEADER_BYTES:
        raise InvalidLayerError("malformed")
    if file_size < 2 * n_words:
        raise InvalidLayerError("cut_off")
    if shape_type not in _POLYGON_TYPES and not (lines and shape_type in _LINE_TYPES):
        raise InvalidLayerError("not_polygon")
    return shape_type, 2 * n_words


def iter_records(file: BinaryIO, start: int, stop: int) -> Iterator[tuple[int, int]]:
    """Yield the number and size of each record between two offsets, leaving ``file`` positioned at its body."""
    while start < stop:
        if start + RECORD_HEADER_BYTES > stop:
            raise InvalidLayerError("malformed")
        file.seek(start)
        record_number, n_words = struct.unpack(">ii", file.read(RECORD_HEADER_BYTES))
        start += RECORD_HEADER_BYTES + 2 * n_words
        if n_words < 0 or start > stop:
            raise InvalidLayerError("malformed")
        yield record_number, 2 * n_words


def read_rings(body: bytes, layer_type: int) -> list[np.ndarray]:
    """Parse a record body into rings, each an array with one (x, y) row per vertex."""
    try:
        return _parse_rings(body, layer_type)
    except (struct.error, ValueError) as error:
        raise InvalidLayerError("malformed") from error


def _parse_records(content: bytes, lines: bool = False) -> dict[int, list[np.ndarray]]:
    """Parse a whole ``.shp`` file into rings keyed by record number."""
    shape_type, end = read_header(content, len(content), lines)
    file, records = io.BytesIO(content), {}
    for record_number, size in iter_records(file, HEADER_BYTES, end):
        if record_number in records:
            raise InvalidLayerError("malformed")
        records[record_number] = read_rings(file.read(size), shape_type)
    return records


def _parse_rings(body: bytes, layer_type: int) -> list[np.ndarray]:
    if struct.unpack_from("<i", body) == (_NULL_SHAPE,):
        return []
    shape_type, n_rings, n_vertices = struct.unpack_from("<i32xii", body)
    if shape_type != layer_type or min(n_rings, n_vertices) < 0:
        raise InvalidLayerError("malformed")
    ring_offsets = np.append(
        np.frombuffer(body, "<i4", n_rings, _POLYGON_HEADER_BYTES), n_vertices
    )
    xy = np.frombuffer(body, "<f8", 2 * n_vertices, _POLYGON_HEADER_BYTES + 4 * n_rings)
    if (
        ring_offsets[0] != 0
        or (np.diff(ring_offsets) < 0).any()
        or not np.isfinite(xy).all()
    ):
        raise InvalidLayerError("malformed")
    return [
        xy[2 * start : 2 * end].reshape(-1, 2)
        for start, end in zip(ring_offsets, ring_offsets[1:])
    ]


def to_geometry_array(features: Sequence[list[np.ndarray]]) -> pa.ListArray:
    """Convert the rings of each feature to a single Arrow array of type ``RINGS_TYPE``."""

    def to_list_array(groups: Sequence, values: pa.Array) -> pa.ListArray:
        offsets = np.cumsum([0, *map(len, groups)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, values)

    rings = [ring for feature in features for ring in feature]
    x, y = np.concatenate([np.empty((0, 2)), *rings]).T
    vertices = pa.StructArray.from_arrays(
        [pa.array(x), pa.array(y)], fields=list(_VERTEX_TYPE)
    )
    return to_list_array(features, to_list_array(rings, vertices))


def _to_record_batch(path: str, records: dict[int, list[np.ndarray]]) -> pa.RecordBatch:
    geometry = to_geometry_array(list(records.values()))
    return pa.record_batch(
        [[path] * len(records), list(records), geometry, [None] * len(records)],
        schema=_SCHEMA,
    )
