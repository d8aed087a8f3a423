"""A minimal xlsx parser for reading cell values. Runs inside Spark tasks."""

from __future__ import annotations

import io
import lzma
import math
import posixpath
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator, Mapping
from datetime import datetime, timedelta
from typing import IO
from xml.etree import ElementTree

# A cell holds a number, a string or an error code such as #N/A.
Cell = tuple[float | None, str | None, str | None]

# Exceptions that reading a corrupt workbook can raise.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_ESCAPED_RUN = re.compile(r"(?:_x[0-9A-Fa-f]{4}_)+")
_ROWS_START = re.compile(rb"<(\w+:|)sheetData>")
_NUMBERED_ROW = re.compile(rb'<(?:\w+:)?row r="')
_COMMENT_OR_CDATA = re.compile(rb"<!--.*?-->|<!\[CDATA\[(.*?)\]\]>", re.DOTALL)
_INTEGER_VALUE = re.compile(rb"v>\s*(\d{1,9})\s*<")


class Workbook:
    """An open xlsx archive, with its date system and shared string table."""

    def __init__(self, content: bytes) -> None:
        self.archive = zipfile.ZipFile(io.BytesIO(content))
        if corrupt_member := self.archive.testzip():
            raise zipfile.BadZipFile(f"checksum of {corrupt_member} does not match")
        self.root = ElementTree.fromstring(self.archive.read("xl/workbook.xml"))
        self.date1904 = any(
            p.get("date1904") in ("1", "true")
            for p in self.root.findall("{*}workbookPr")
        )
        self.members: dict[str, str] = {}
        self.strings: dict[int, str] = {}
        for rel in ElementTree.fromstring(
            self.archive.read("xl/_rels/workbook.xml.rels")
        ):
            member = posixpath.normpath(
                posixpath.join("/xl", rel.attrib["Target"])
            ).lstrip("/")
            self.members[rel.attrib["Id"]] = member
            if rel.attrib["Type"].endswith("/sharedStrings"):
                items = _iter_elements(self.archive.open(member), "si")
                self.strings = dict(
                    enumerate(
                        _extract_text(item, namespace) for item, namespace in items
                    )
                )

    def sheet_member(self, name: str | None) -> str | None:
        """Return the archive member of the named sheet, or of the first sheet if ``name`` is None."""
        for sheet in self.root.findall("{*}sheets/{*}sheet"):
            if name is None or sheet.get("name") == name:
                attributes = {
                    key.rpartition("}")[2]: value for key, value in sheet.items()
                }
                return self.members[attributes["id"]]
        return None

    def headers(self, member: str) -> dict[str, int]:
        """Map each header in row 1 to the column index of its first occurrence."""
        row_number, cells = next(
            rows(self.archive.open(member), self.strings, self.date1904), (0, {})
        )
        return {
            cell[1]: col_idx
            for col_idx, cell in reversed(cells.items())
            if cell and row_number == 1
        }

    def pieces(
        self, member: str, chunk_bytes: int
    ) -> Iterator[tuple[bytes, dict[int, str]]]:
        """Split a sheet at row boundaries into XML documents of about ``chunk_bytes``, without parsing it.

        Each chunk is yielded with the shared strings it may reference. Comments are removed and CDATA is
        escaped first, so that their content cannot be mistaken for tags. A sheet that declares entities is not split.
        """
        xml = _COMMENT_OR_CDATA.sub(_escape_cdata, self.archive.read(member))
        open_tag = None if b"<!" in xml else _ROWS_START.search(xml)
        prefix, start = b"", 0
        while open_tag and (
            boundary := _NUMBERED_ROW.search(
                xml, max(start, open_tag.end()) + chunk_bytes
            )
        ):
            suffix = b"</%ssheetData></%sworksheet>" % (open_tag[1], open_tag[1])
            yield self._with_strings(prefix + xml[start : boundary.start()] + suffix)
            prefix = xml[: open_tag.end()]
            start = boundary.start()
        yield self._with_strings(prefix + xml[start:]) if start else (xml, self.strings)

    def _with_strings(self, xml: bytes) -> tuple[bytes, dict[int, str]]:
        candidate_indices = map(int, set(_INTEGER_VALUE.findall(xml)))
        return xml, {
            idx: self.strings[idx] for idx in candidate_indices if idx in self.strings
        }


def rows(
    sheet: IO[bytes], shared_strings: Mapping[int, str], date1904: bool
) -> Iterator[tuple[int, dict[int, Cell | None]]]:
    """Yield the row number and the cells, keyed by column index, of each row that has cells."""
    col_idx_cache: dict[str, int] = {}
    row_number = 0
    for row, namespace in _iter_elements(sheet, "row"):
        row_number = int(row.get("r", row_number + 1))
        cells, col_idx = {}, -1
        for cell in row.findall(f"{namespace}c"):
            letters = cell.get("r", "").rstrip("0123456789")
            if letters not in col_idx_cache:
                col_idx_cache[letters] = _parse_column_index(letters)
            col_idx = col_idx_cache[letters] if letters else col_idx + 1
            cells[col_idx] = _parse_cell(cell, namespace, shared_strings, date1904)
        if cells:
            yield row_number, cells


def _escape_cdata(section: re.Match) -> bytes:
    return (
        (section[1] or b"")
        .replace(b"&", b"&amp;")
        .replace(b"<", b"&lt;")
        .replace(b">", b"&gt;")
    )


def _parse_column_index(letters: str) -> int:
    if not re.fullmatch("[A-Z]{0,3}", letters):
        raise ValueError(f"{letters!r} is not a column")
    return (
        sum(
            (ord(letter) - ord("A") + 1) * 26**i
            for i, letter in enumerate(reversed(letters))
        )
        - 1
    )


def _iter_elements(
    stream: IO[bytes], local_name: str
) -> Iterator[tuple[ElementTree.Element, str]]:
    tag_suffix = "}" + local_name
    for _, element in ElementTree.iterparse(stream):
        if element.tag.endswith(tag_suffix):
            yield element, element.tag.removesuffix(local_name)
            element.clear()


def _extract_text(item: ElementTree.Element, namespace: str) -> str:
    runs = (item, *item.findall(f"{namespace}r"))
    text = "".join(run.findtext(f"{namespace}t", "") for run in runs)
    return _ESCAPED_RUN.sub(_unescape_utf16, text)


def _unescape_utf16(run: re.Match) -> str:
    """Decode escaped UTF-16 code units, combining surrogate pairs. An unpaired surrogate becomes U+FFFD."""
    return bytes.fromhex(run[0].replace("_x", "").replace("_", "")).decode(
        "utf-16-be", errors="replace"
    )


def _parse_cell(
    cell: ElementTree.Element,
    namespace: str,
    shared_strings: Mapping[int, str],
    date1904: bool,
) -> Cell | None:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        item = cell.find(f"{namespace}is")
        return None if item is None else (None, _extract_text(item, namespace), None)
    raw = cell.findtext(f"{namespace}v")
    if not raw:
        return None
    if cell_type == "n" and math.isfinite(number := float(raw)):
        return number, None, None
    if cell_type == "s":
        return None, shared_strings[int(raw)], None
    if cell_type == "str":
        return None, _ESCAPED_RUN.sub(_unescape_utf16, raw), None
    if cell_type == "b":
        return None, "TRUE" if raw == "1" else "FALSE", None
    if cell_type == "d":
        epoch = datetime(1904, 1, 1) if date1904 else datetime(1899, 12, 30)
        timestamp = datetime.fromisoformat(raw).replace(tzinfo=None)
        return (timestamp - epoch) / timedelta(days=1), None, None
    return None, None, raw
