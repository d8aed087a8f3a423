"""A Spark data source for folders of shapefile layers that splits large layers across tasks.

The ``.shx`` index stores record offsets, so a few lookups split a large ``.shp`` file into byte ranges, and
each range maps to consecutive records in the ``.dbf`` table. A task streams its range in small batches.

The index is always validated. A range must end exactly where the next begins and contain as many records as
the index reports; if all do, the split points are correct. Otherwise, or when there is no index, a task finds
the split points by scanning the record headers, and the layer is read again using those ranges.
"""

from __future__ import annotations

import io
import json
import struct
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import pairwise
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from fenscope.operators.frames import (
    derive_columns,
    null_safe_join,
    project,
    drop_null_rows,
    summarise,
)
from fenscope.runtime import (
    checkpoint,
    path_exists,
    qualify_folder_path,
    new_scratch_folder,
)
from fenscope.sources import dbase, shapefiles
from fenscope.sources.shapefiles import (
    HEADER_BYTES,
    RECORD_HEADER_BYTES,
    InvalidLayerError,
)
from fenscope.sources.tables import read_files, read_table, get_table_path

LAYER_EXTENSIONS = (".shp", ".shx", ".dbf", ".prj", ".cpg")
SPLIT_BYTES = 32 << 20

_BATCH_BYTES = 2 << 20

# Estimated cost of opening a layer, as a fraction of the cost of reading one split.
_OPEN_COST_FRACTION = 1 / 128
_INDEX_MISMATCH = "index_mismatch"
_NUMBER_PATTERN = r"^[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\z"
_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("feature_id", pa.int64()),
        ("rings", shapefiles.RINGS_TYPE),
        ("crs_wkt", pa.string()),
        ("attributes", pa.list_(dbase.ATTRIBUTE_TYPE)),
        ("table_fault", pa.string()),
        ("reason", pa.string()),
        ("ranges", pa.list_(pa.list_(pa.int64()))),
    ]
)


def _open_filesystem(folder: str) -> fs.FileSystem:
    """Return a filesystem rooted at ``folder``, a fully qualified Spark path including its scheme."""
    scheme, _, location = folder.partition(":")
    base_fs, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )
    return fs.SubTreeFileSystem(root, base_fs)


class _ByteRange(NamedTuple):
    """Bytes ``start`` to ``stop``, containing ``count`` of the layer's ``total`` records from index ``first``."""

    start: int
    stop: int
    first: int
    count: int
    total: int


def _ranges_from_split_points(splits: list[tuple[int, int]]) -> list[_ByteRange]:
    """Return the ranges between split points, each given as (byte offset, number of preceding records)."""
    return [
        _ByteRange(start, stop, first, last - first, splits[-1][1])
        for (start, first), (stop, last) in pairwise(splits)
    ]


@dataclass(frozen=True)
class _Layer:
    """The files that share a path ``stem``, with their ``sizes`` by extension. ``lines`` also allows polylines."""

    files: fs.FileSystem
    stem: str
    sizes: dict[str, int]
    lines: bool

    def _open(self, ending: str) -> BinaryIO:
        return io.BufferedReader(
            self.files.open_input_file(self.stem + ending), _BATCH_BYTES // 8
        )

    def _side_file(self, ending: str) -> bytes | None:
        if ending not in self.sizes:
            return None
        with self.files.open_input_file(self.stem + ending) as file:
            return file.read()

    @property
    def n_bytes(self) -> int:
        return (
            self.sizes[".shp"] + self.sizes.get(".dbf", 0)
            if ".shp" in self.sizes
            else 0
        )

    def indexed_ranges(self, n_ranges: int) -> list[_ByteRange] | None:
        """Return roughly equal ranges from the index, or None if it is missing or clearly invalid."""
        total, remainder = divmod(
            self.sizes.get(".shx", 0) - HEADER_BYTES, RECORD_HEADER_BYTES
        )
        if total < 1 or remainder:
            return None
        with self.files.open_input_file(f"{self.stem}.shx") as shx_file:

            def read_record_bounds(record_idx: int) -> tuple[int, int]:
                entry = shx_file.read_at(
                    RECORD_HEADER_BYTES, HEADER_BYTES + record_idx * RECORD_HEADER_BYTES
                )
                offset, n_words = struct.unpack(">ii", entry)
                return 2 * offset, 2 * (offset + n_words) + RECORD_HEADER_BYTES

            end = read_record_bounds(total - 1)[1]
            targets = ((end * i // n_ranges,) for i in range(1, n_ranges))
            indices = sorted(
                {
                    bisect_left(range(total), target, key=read_record_bounds)
                    for target in targets
                }
                - {0, total}
            )
            splits = [
                (HEADER_BYTES, 0),
                *((read_record_bounds(idx)[0], idx) for idx in indices),
                (end, total),
            ]
        ranges = _ranges_from_split_points(splits)
        return (
            ranges
            if all(part.start < part.stop <= self.sizes[".shp"] for part in ranges)
            else None
        )

    def walked_ranges(self, n_ranges: int) -> list[_ByteRange] | None:
        """Return roughly equal ranges by scanning the record headers, or None if the layer is invalid."""
        try:
            with self._open(".shp") as shp_file:
                _, end = shapefiles.read_header(
                    shp_file.read(HEADER_BYTES), self.sizes[".shp"], self.lines
                )
                splits, offset = [(HEADER_BYTES, 0)], HEADER_BYTES
                for count, (_, size) in enumerate(
                    shapefiles.iter_records(shp_file, offset, end), start=1
                ):
                    offset += RECORD_HEADER_BYTES + size
                    if offset - splits[-1][0] >= end // n_ranges or offset == end:
                        splits.append((offset, count))
        except InvalidLayerError:
            return None
        return _ranges_from_split_points(splits)

    def voided(
        self, reason: str, ranges: list[_ByteRange] | None = None
    ) -> pa.RecordBatch:
        """Return an error row that invalidates all of the layer's rows, with optional ``ranges`` for a retry."""
        row = {"file_path": f"{self.stem}.shp", "reason": reason, "ranges": ranges}
        return pa.RecordBatch.from_pylist([row], _SCHEMA)

    def read(
        self, part: _ByteRange | None, from_index: bool
    ) -> Iterator[pa.RecordBatch]:
        """Yield the features of one range or of the whole layer.

        With ``from_index``, errors are reported as an index mismatch, since a bad index may have caused them.
        """
        try:
            if ".shp" not in self.sizes:
                raise InvalidLayerError("missing_shp")
            with ExitStack() as stack:
                yield from self._features(stack, part)
        except InvalidLayerError as error:
            yield self.voided(_INDEX_MISMATCH if from_index else str(error))

    def _table(
        self, stack: ExitStack, n_features: int
    ) -> tuple[dbase.DbfTable | None, str | None]:
        """Open the attribute table and return ``(table, None)``, or ``(None, reason)`` if it is missing or unusable."""
        if ".dbf" not in self.sizes:
            return None, "missing"
        file = stack.enter_context(self._open(".dbf"))
        encoding = dbase.resolve_encoding(self._side_file(".cpg"))
        try:
            return (
                dbase.DbfTable.open(file, self.sizes[".dbf"], encoding, n_features),
                None,
            )
        except dbase.UnusableTableError as error:
            return None, str(error)

    def _features(
        self, stack: ExitStack, part: _ByteRange | None
    ) -> Iterator[pa.RecordBatch]:
        shp_file = stack.enter_context(self._open(".shp"))
        shape_type, end = shapefiles.read_header(
            shp_file.read(HEADER_BYTES), self.sizes[".shp"], self.lines
        )
        start, stop = part[:2] if part else (HEADER_BYTES, end)
        count = sum(1 for _ in shapefiles.iter_records(shp_file, start, stop))
        part = part or _ByteRange(start, stop, 0, count, count)
        if count != part.count or (stop == end) != (part.first + count == part.total):
            raise InvalidLayerError(_INDEX_MISMATCH)

        (table, table_error), prj_bytes = self._table(
            stack, part.total
        ), self._side_file(".prj")
        wkt = None if prj_bytes is None else prj_bytes.decode(errors="replace")
        row_bytes = (
            len(self.stem)
            + len(wkt or "")
            + (table.header_bytes + table.bounds[-1] if table else 0)
        )
        feature_ids = []
        features = []
        buffered_bytes = 0
        batch_start = part.first
        for n_read, (feature_id, size) in enumerate(
            shapefiles.iter_records(shp_file, start, stop), start=1
        ):
            feature_ids.append(feature_id)
            features.append(shapefiles.read_rings(shp_file.read(size), shape_type))
            buffered_bytes += size + row_bytes
            if buffered_bytes > _BATCH_BYTES or n_read == count:
                n = len(feature_ids)
                geometry = shapefiles.to_geometry_array(features)
                attributes = table.read(batch_start, n) if table else [None] * n
                columns = [
                    [f"{self.stem}.shp"] * n,
                    feature_ids,
                    geometry,
                    [wkt] * n,
                    attributes,
                    [table_error] * n,
                ]
                yield pa.record_batch(
                    [*columns, [None] * n, [None] * n], schema=_SCHEMA
                )
                feature_ids = []
                features = []
                buffered_bytes = 0
                batch_start = batch_start + n


@dataclass
class _LayerReader(DataSourceReader):
    """Reads every layer in a folder, splitting large layers using their index."""

    folder: str
    split_bytes: int
    lines: bool

    def layers(self) -> dict[str, _Layer]:
        filesystem = _open_filesystem(self.folder)
        sizes = defaultdict(dict)
        for file in filesystem.get_file_info(
            fs.FileSelector("", allow_not_found=True, recursive=True)
        ):
            if file.is_file and file.path.endswith(LAYER_EXTENSIONS):
                sizes[file.path[:-4]][file.path[-4:]] = file.size
        return {
            f"{stem}.shp": _Layer(filesystem, stem, sizes[stem], self.lines)
            for stem in sorted(sizes)
        }

    def n_ranges(self, layer: _Layer) -> int:
        return -(-layer.n_bytes // self.split_bytes)

    def partitions(self) -> list[InputPartition]:
        """Create one partition per range of a large layer, and bin-pack small layers up to the split size."""
        range_tasks, packed_tasks, remaining_bytes = [], [[]], self.split_bytes
        for layer in self.layers().values():
            if self.n_ranges(layer) > 1:
                range_tasks += (
                    [(layer, part)]
                    for part in layer.indexed_ranges(self.n_ranges(layer)) or [None]
                )
                continue
            if remaining_bytes < layer.n_bytes:
                packed_tasks.append([])
                remaining_bytes = self.split_bytes
            packed_tasks[-1].append((layer, None))
            remaining_bytes -= layer.n_bytes + _OPEN_COST_FRACTION * self.split_bytes
        return [InputPartition(task) for task in range_tasks + packed_tasks]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for layer, part in partition.value:
            if part is None and self.n_ranges(layer) > 1:
                yield layer.voided(_INDEX_MISMATCH)
            else:
                yield from layer.read(part, from_index=part is not None)


@dataclass
class _RangeFinder(_LayerReader):
    """Computes byte ranges for the layers at ``paths`` without using their index."""

    paths: list[str]

    def partitions(self) -> list[InputPartition]:
        return [*map(InputPartition, map(self.layers().get, self.paths))]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        layer = partition.value
        yield layer.voided(_INDEX_MISMATCH, layer.walked_ranges(self.n_ranges(layer)))


@dataclass
class _RangeReader(_LayerReader):
    """Reads layers using precomputed ``ranges``. A layer whose ranges are None is read unsplit."""

    ranges: dict[str, list | None]

    def partitions(self) -> list[InputPartition]:
        layers = self.layers()
        return [
            InputPartition((layers[path], part))
            for path, parts in self.ranges.items()
            for part in parts or [None]
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        layer, part = partition.value
        yield from layer.read(part and _ByteRange(*part), from_index=False)


class LayerSource(DataSource):
    """The ``shapefile_layers`` format. Use it through :func:`read_layers`, which handles rows with a ``reason``.

    Options are the fully qualified ``folder``, ``split_bytes`` and ``lines``. For layers without a valid index it
    also accepts ``find_ranges`` (a JSON list of paths) or ``ranges`` (a JSON map from path to the ranges to read).
    """

    @classmethod
    def name(cls) -> str:
        return "shapefile_layers"

    def schema(self) -> StructType:
        return from_arrow_schema(_SCHEMA)

    def reader(self, schema: StructType) -> DataSourceReader:
        lines = self.options.get("lines") == "true"
        common_args = (
            self.options["folder"],
            int(self.options.get("split_bytes", SPLIT_BYTES)),
            lines,
        )
        for option, reader_cls in (
            ("find_ranges", _RangeFinder),
            ("ranges", _RangeReader),
        ):
            if option in self.options:
                return reader_cls(*common_args, json.loads(self.options[option]))
        return _LayerReader(*common_args)


def scan_layers(
    spark: SparkSession,
    folder: str,
    split_bytes: int = SPLIT_BYTES,
    lines: bool = False,
) -> DataFrame:
    """Scan a folder with :class:`LayerSource`, re-reading large layers whose index is missing or invalid."""
    spark.dataSource.register(LayerSource)

    def scan(**options: str) -> DataFrame:
        reader = spark.read.format(LayerSource.name())
        return reader.load(
            folder=qualify_folder_path(spark, folder),
            split_bytes=split_bytes,
            lines=lines,
            **options,
        )

    df = checkpoint(scan())
    mismatched_df = (
        df.where(f"reason = '{_INDEX_MISMATCH}'").select("file_path").distinct()
    )
    if paths := [row.file_path for row in mismatched_df.collect()]:
        ranges = dict(
            scan(find_ranges=json.dumps(paths)).select("file_path", "ranges").collect()
        )
        return null_safe_join(df, mismatched_df, ["file_path"], "left_anti").union(
            checkpoint(scan(ranges=json.dumps(ranges)))
        )
    return df


def _scan_packed_files(files_df: DataFrame, split_bytes: int, lines: bool) -> DataFrame:
    """Stage a table of files in shared scratch storage and scan it. Names are hashed so that any path is safe."""
    spark = files_df.sparkSession
    folder = qualify_folder_path(spark, new_scratch_folder(spark))
    staging_df = derive_columns(
        files_df.where(f"right(file_path, 4) IN {LAYER_EXTENSIONS}"),
        stem="left(file_path, length(file_path) - 4)",
        laid_out="sha2(stem, 256) || right(file_path, 4)",
    )

    def stage_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        staging_fs = _open_filesystem(folder)
        staging_fs.base_fs.create_dir(staging_fs.base_path)
        for batch in batches:
            for name, content in zip(
                batch["laid_out"].to_pylist(), batch["file_bytes"]
            ):
                # Write then rename, so the file appears atomically even if another task attempt is writing it too.
                temp_name = f"{uuid.uuid4().hex}.draft"
                with staging_fs.open_output_stream(temp_name) as stream:
                    stream.write(content.as_buffer())
                staging_fs.move(temp_name, name)
            yield batch.select(["stem"])

    stems_df = checkpoint(
        staging_df.select("stem", "laid_out", "file_bytes")
        .mapInArrow(stage_files, "stem string")
        .distinct()
    )
    path_lookup_df = project(
        stems_df, file_path="sha2(stem, 256) || '.shp'", delivered_as="stem || '.shp'"
    )
    df = null_safe_join(
        scan_layers(spark, folder, split_bytes, lines), path_lookup_df, ["file_path"]
    )
    return derive_columns(df, file_path="delivered_as").drop("delivered_as")


class LayerReadResult(NamedTuple):
    """The ``features`` of valid layers, plus the ``rejected`` layers and ``unusable_tables``, each with a reason."""

    features: DataFrame
    rejected: DataFrame
    unusable_tables: DataFrame


def read_layers(
    spark: SparkSession,
    source: str,
    split_bytes: int = SPLIT_BYTES,
    lines: bool = False,
) -> LayerReadResult:
    """Read a folder of shapefiles, or a data folder's ``shape_files`` table, in partitions of about ``split_bytes``.

    Features have the columns of ``shapefiles.read_polygon_layers`` plus ``attributes``: the ``field_name``,
    ``field_type``, ``text_value`` and, for a numeric field, ``number_value`` of each field in stored order.
    Attributes are null if the record is marked as deleted or the attribute table is unusable.
    """
    if split_bytes < 1:
        raise ValueError("split_bytes must be positive")
    if path_exists(spark, get_table_path(source, "shape_files")):
        df = _scan_packed_files(
            read_table(spark, source, "shape_files"), split_bytes, lines
        )
    elif path_exists(spark, source):
        df = scan_layers(spark, source, split_bytes, lines)
    else:
        raise FileNotFoundError(f"no folder at {source}")

    duplicate_ids_df = summarise(
        drop_null_rows(df, "feature_id"), ["file_path", "feature_id"], n="count(*)"
    ).where("n > 1")
    errors_df = drop_null_rows(df, "reason").select("file_path", "reason")
    rejected_df = checkpoint(
        errors_df.union(
            project(duplicate_ids_df, "file_path", reason="'malformed'")
        ).distinct()
    )
    valid_df = null_safe_join(df, rejected_df, ["file_path"], "left_anti")

    value_expr = "try_cast(a.text_value AS DOUBLE)"
    is_number = f"a.field_type IN ('N', 'F') AND a.text_value RLIKE r'{_NUMBER_PATTERN}' AND abs({value_expr}) < double('inf')"
    features_df = valid_df.selectExpr(
        "file_path",
        "substring_index(left(file_path, length(file_path) - 4), '/', -1) AS outline_name",
        "feature_id",
        "rings",
        "crs_wkt",
        f"""transform(attributes, a -> struct(a.field_name AS field_name, a.field_type AS field_type,
            a.text_value AS text_value, IF({is_number}, {value_expr}, NULL) AS number_value)) AS attributes""",
    )
    return LayerReadResult(
        features_df,
        rejected_df,
        project(
            drop_null_rows(valid_df, "table_fault"), "file_path", reason="table_fault"
        ).distinct(),
    )


def read_geometry(
    spark: SparkSession,
    source: str,
    split_bytes: int = SPLIT_BYTES,
    lines: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return the same result as ``shapefiles.read_polygon_layers``.

    A folder containing a ``.shp`` file larger than ``split_bytes`` is read in byte ranges.
    """
    if not path_exists(spark, get_table_path(source, "shape_files")):
        shp_files_df = spark.read.load(
            source, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.shp"
        )
        if not shp_files_df.where(f"length > {split_bytes}").isEmpty():
            result = read_layers(spark, source, split_bytes, lines)
            return result.features.drop("attributes"), result.rejected
    return shapefiles.read_polygon_layers(
        read_files(spark, source, "shape_files"), lines
    )


def explode_attributes(features_df: DataFrame) -> DataFrame:
    """Return one row per feature and field, numbered from 1. A feature without attributes gets one row of nulls."""
    with_counts_df = project(
        features_df,
        "file_path",
        "feature_id",
        "attributes",
        n_vertices="size(flatten(rings))",
    )
    exploded_df = with_counts_df.selectExpr(
        "*", "posexplode_outer(attributes) AS (place, field)"
    )
    return exploded_df.selectExpr(
        "file_path", "feature_id", "n_vertices", "place + 1 AS field_no", "field.*"
    )
