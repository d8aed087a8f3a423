"""Decode workbooks into rows of raw cells on the executors.

A cheap first pass opens each archive and splits its sheet into chunks. After a shuffle, a second
pass parses the chunks, so even one very large workbook is parsed in parallel. Trimming, casting
and date conversion are left to Spark expressions.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from fenscope.operators.frames import (
    broadcast_if_small,
    null_safe_join,
    repartition_by_hash,
    summarise,
)
from fenscope.runtime import checkpoint
from fenscope.sources import ooxml

# Possible outcomes for a file, in order of precedence.
OUTCOMES = ("ignored", "unreadable", "no_sheet", "missing_column", "loaded")

# Approximate size of each XML chunk, roughly a thousand rows.
PIECE_BYTES = 2**20

_CORRUPT_FILE_ERRORS = (*ooxml.CORRUPT_FILE_ERRORS, pa.ArrowCapacityError)

# Both passes emit status records (outcome is set) mixed with data records (outcome is null).
_STATUS_FIELDS = [
    ("file_path", pa.string()),
    ("modified_us", pa.int64()),
    ("outcome", pa.string()),
    ("detail", pa.string()),
    ("n_rows", pa.int64()),
    ("piece", pa.int32()),
    ("date1904", pa.bool_()),
]
_CELL_TYPE = pa.struct(
    [("number", pa.float64()), ("text", pa.string()), ("error", pa.string())]
)
_ROW_SCHEMA = pa.schema(
    [*_STATUS_FIELDS, ("sheet_row", pa.int32()), ("cells", pa.list_(_CELL_TYPE))]
)
_CHUNK_SCHEMA = pa.schema(
    [
        *_STATUS_FIELDS,
        ("xml", pa.binary()),
        ("strings", pa.map_(pa.int32(), pa.string())),
        ("places", pa.list_(pa.int32())),
    ]
)

# SQL templates where {0} is a cell. Text is trimmed of spaces and tabs, and empty text becomes null.
_TRIMMED_TEXT = "nullif(btrim({0}.text, ' \t'), '')"
_DECIMAL_PATTERN = r"r'\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d\d?)?\z'"
NUMBER_AS_TEXT = (
    "coalesce(IF({0}.number = rint({0}.number), string(try_cast({0}.number AS DECIMAL(38))), NULL),"
    " string({0}.number))"
)
CELL_TEXT = f"coalesce({_TRIMMED_TEXT}, {NUMBER_AS_TEXT})"
CELL_NUMBER = f"coalesce({{0}}.number, try_cast(regexp_substr({_TRIMMED_TEXT}, {_DECIMAL_PATTERN}) AS DOUBLE))"


@dataclass(frozen=True)
class SheetRequest:
    """The sheet and columns to read from each workbook, excluding the header row.

    ``sheet`` is a sheet name, or ``None`` for the first sheet. Each of ``columns`` is a header
    or a zero-based index. A file that lacks a ``required`` header is rejected.
    """

    sheet: str | None
    columns: Sequence[str | int]
    required: Sequence[str] = ()


@dataclass(frozen=True)
class SheetReadResult:
    """``log`` has one row per file; ``rows`` has the requested ``cells`` of each loaded row."""

    log: DataFrame
    rows: DataFrame

    @property
    def rejected(self) -> DataFrame:
        """The files that were not loaded, with the rejection reason."""
        return self.log.where("outcome != 'loaded'").selectExpr(
            "file_path", "modified_ts", "outcome AS reason", "detail"
        )


def read_sheets(
    files: DataFrame,
    request: SheetRequest,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> SheetReadResult:
    """Decode every file once. Each file is loaded in full or not at all.

    ``transform`` runs before the checkpoint and may replace ``cells`` with columns derived from it.
    """
    inputs = files.selectExpr(
        "file_path", "unix_micros(modified_ts) AS modified_us", "file_bytes"
    )
    chunks = _flat_map(inputs, partial(_cut, request, PIECE_BYTES), _CHUNK_SCHEMA)
    parsed = _flat_map(
        repartition_by_hash(chunks, "file_path", "piece"), _parse_chunk, _ROW_SCHEMA
    )
    decoded = checkpoint(transform(parsed) if transform else parsed)
    data_columns = [
        name for name in decoded.columns if name not in dict(_STATUS_FIELDS)
    ]
    decoded = decoded.selectExpr("*", "timestamp_micros(modified_us) AS modified_ts")
    file_key = ("file_path", "modified_ts")

    rows = decoded.where("outcome IS NULL").select(*file_key, *data_columns)
    corrupt_files = decoded.where(
        "outcome = 'unreadable' AND piece IS NOT NULL"
    ).select("file_path")
    if not corrupt_files.isEmpty():
        rows = null_safe_join(
            rows, broadcast_if_small(corrupt_files), ["file_path"], "left_anti"
        )

    first_outcome_expr = (
        f"min(struct(array_position(array{OUTCOMES}, outcome), outcome, detail))"
    )
    file_statuses = summarise(
        decoded.where("outcome IS NOT NULL"),
        file_key,
        first=first_outcome_expr,
        n="sum(n_rows)",
    )
    n_rows_expr = "IF(first.outcome = 'loaded', n, 0) AS n_rows"
    return SheetReadResult(
        file_statuses.selectExpr(
            *file_key, "first.outcome", "first.detail", n_rows_expr
        ),
        rows,
    )


def serial_to_timestamp_expr(serial: str) -> str:
    """Return SQL that converts an Excel serial date to a UTC timestamp, rounded to the second.

    The row's ``date1904`` flag selects the date system. The 1900 system includes the nonexistent
    29 February 1900, so earlier serials are off by one day.
    """
    unix_epoch_serial = (
        f"CASE WHEN date1904 THEN 24107 WHEN {serial} < 60 THEN 25568 ELSE 25569 END"
    )
    seconds = f"bigint(round({serial} * 86400)) - {unix_epoch_serial} * 86400L"
    before_year_10000 = f"{serial} + IF(date1904, 1462, 0) < 2958465.99999"
    return (
        f"IF({serial} >= 0 AND {before_year_10000}, timestamp_seconds({seconds}), NULL)"
    )


def _flat_map(
    df: DataFrame, func: Callable[[dict], Iterable[pa.RecordBatch]], schema: pa.Schema
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(batch.num_rows):
                yield from func(batch.slice(index, 1).to_pylist()[0])

    return df.mapInArrow(map_batches, from_arrow_schema(schema))


def _cut(
    request: SheetRequest, piece_bytes: int, file: dict
) -> Iterator[pa.RecordBatch]:
    """Yield a status record from the checks that need no full parse, followed by the sheet's chunks."""

    def make_record(**values: object) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{**file, **values}], _CHUNK_SCHEMA)

    if not file["file_path"].endswith(".xlsx"):
        yield make_record(outcome="ignored", detail="not an .xlsx file")
        return
    chunk_index = None
    try:
        workbook = ooxml.Workbook(file["file_bytes"])
        member = workbook.sheet_member(request.sheet)
        if member is None:
            yield make_record(
                outcome="no_sheet", detail=f"no sheet named {request.sheet}"
            )
            return
        headers = workbook.headers(member)
        missing = ", ".join(name for name in request.required if name not in headers)
        column_indices = (
            None
            if missing
            else [c if isinstance(c, int) else headers.get(c) for c in request.columns]
        )
        yield make_record(
            outcome="missing_column" if missing else "loaded", detail=missing or None
        )
        for chunk_index, (xml, shared_strings) in enumerate(
            workbook.pieces(member, piece_bytes)
        ):
            yield make_record(
                piece=chunk_index,
                xml=xml,
                strings=shared_strings,
                places=column_indices,
                date1904=workbook.date1904,
            )
    except _CORRUPT_FILE_ERRORS as error:
        # A non-null chunk index makes read_sheets drop the rows of the chunks already emitted.
        yield make_record(outcome="unreadable", detail=repr(error), piece=chunk_index)


def _parse_chunk(piece: dict) -> list[pa.RecordBatch]:
    """Parse a chunk into rows and a status record. Without ``places``, only check it for corruption."""

    def make_batch(*records: dict) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [{**piece, **values} for values in records], _ROW_SCHEMA
        )

    if piece["outcome"]:
        return [make_batch({})]
    try:
        parsed = ooxml.rows(
            io.BytesIO(piece["xml"]), dict(piece["strings"]), piece["date1904"]
        )
        records = (
            {
                "sheet_row": row_number,
                "cells": [cells.get(index) for index in piece["places"]],
            }
            for row_number, cells in parsed
            if row_number > 1 and piece["places"]
        )
        rows = make_batch(*records)
    except _CORRUPT_FILE_ERRORS as error:
        return [make_batch({"outcome": "unreadable", "detail": repr(error)})]
    return [rows, make_batch({"outcome": "loaded", "n_rows": rows.num_rows})]
