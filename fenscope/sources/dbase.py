"""Reader for a shapefile's dBASE (.dbf) attribute table, with random access to record ranges."""

from __future__ import annotations

import re
import struct
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa

ATTRIBUTE_TYPE = pa.struct(
    [
        ("field_name", pa.string()),
        ("field_type", pa.string()),
        ("text_value", pa.string()),
    ]
)

# dBASE format constants: header and field descriptor layouts, descriptor terminator and deletion flag.
_HEADER, _HEADER_BYTES = "<4xIHH20x", 32
_FIELD, _FIELD_BYTES = "<11sc4xB15x", 32
_END_OF_FIELDS = b"\r"
_DELETED_FLAG = b"*"

_DEFAULT_ENCODING = "latin-1"


class UnusableTableError(Exception):
    """Raised when a table's records cannot be matched to features. The message is the reason code."""


def resolve_encoding(code_page: bytes | None) -> str:
    """Map ``.cpg`` contents such as ``UTF-8``, ``1252`` or ``88592`` to a codec name, defaulting to Latin-1."""
    encoding = (code_page or b"").decode("utf-8-sig", "replace").strip()
    encoding = re.sub(r"(?i)^(ISO)?[ _-]?8859[ _-]?(?=\d+$)", "iso8859-", encoding)
    encoding = re.sub(r"(?i)^(ANSI|OEM)?\s*(?=\d+$)", "cp", encoding)
    try:
        b" ".decode(encoding, "replace")
    except (LookupError, ValueError):
        return _DEFAULT_ENCODING
    return encoding


@dataclass(frozen=True)
class DbfTable:
    """An open dBASE table. Field ``i`` spans byte offsets ``bounds[i]`` to ``bounds[i + 1]`` of each record."""

    file: BinaryIO
    encoding: str
    names: list[str]
    types: list[str]
    bounds: list[int]
    header_bytes: int

    @classmethod
    def open(
        cls, file: BinaryIO, file_size: int, encoding: str, n_features: int
    ) -> DbfTable:
        """Parse and validate the header of a file of ``file_size`` bytes, requiring one record per feature."""
        if file_size < _HEADER_BYTES:
            raise UnusableTableError("cut_off")
        n_records, header_bytes, record_bytes = struct.unpack(
            _HEADER, file.read(_HEADER_BYTES)
        )
        if file_size < header_bytes:
            raise UnusableTableError("cut_off")
        descriptors = file.read(max(header_bytes - _HEADER_BYTES, 0))
        n_fields = descriptors[::_FIELD_BYTES].find(_END_OF_FIELDS)
        if n_fields <= 0:
            raise UnusableTableError("malformed" if n_fields else "no_fields")
        names, types, widths = zip(
            *struct.iter_unpack(_FIELD, descriptors[: n_fields * _FIELD_BYTES])
        )
        bounds = list(accumulate(widths, initial=len(_DELETED_FLAG)))
        if bounds[-1] != record_bytes:
            raise UnusableTableError("malformed")
        if file_size < header_bytes + n_records * record_bytes:
            raise UnusableTableError("cut_off")
        if n_records != n_features:
            raise UnusableTableError("other_record_count")
        names = [
            name.partition(b"\0")[0].decode(encoding, "replace").rstrip(" ")
            for name in names
        ]
        return cls(
            file,
            encoding,
            names,
            [dtype.decode(_DEFAULT_ENCODING) for dtype in types],
            bounds,
            header_bytes,
        )

    def read(self, start_index: int, count: int) -> pa.ListArray:
        """Read ``count`` records from ``start_index`` as lists of ``ATTRIBUTE_TYPE``; deleted records are null."""
        self.file.seek(self.header_bytes + start_index * self.bounds[-1])
        records = [self.file.read(self.bounds[-1]) for _ in range(count)]
        deleted_mask = np.array(
            [record.startswith(_DELETED_FLAG) for record in records]
        )
        texts = [
            record[start:stop].decode(self.encoding, "replace").strip(" ") or None
            for record, is_deleted in zip(records, deleted_mask)
            if not is_deleted
            for start, stop in pairwise(self.bounds)
        ]
        n_active = count - int(deleted_mask.sum())
        columns = [
            pa.array(column, pa.string())
            for column in (self.names * n_active, self.types * n_active, texts)
        ]
        offsets = np.cumsum([0, *(~deleted_mask * len(self.names))], dtype=np.int32)
        values = pa.StructArray.from_arrays(columns, fields=list(ATTRIBUTE_TYPE))
        return pa.ListArray.from_arrays(offsets, values, mask=pa.array(deleted_mask))
