"""Builders for synthetic workbooks and shapefiles, used in round-trip tests of the readers."""

from __future__ import annotations

import io
import os
import struct
import zipfile
from collections.abc import Mapping, Sequence
from pathlib import Path
from xml.sax.saxutils import escape

from fenscope.schema import SPECIES

REQUIRED_HEADERS = [
    "DATE",
    "SITE",
    "REGION",
    "Survey Number",
    *(name.upper() for name in SPECIES),
]

_MAIN_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_workbook(
    sheets: Mapping[str, Sequence[Sequence]],
    shared: bool = True,
    date1904: bool = False,
) -> bytes:
    """Build an xlsx file. Each cell is None (skipped), a number, a string, or a (type, inner XML) tuple."""
    shared_strings: dict[str, int] = {}

    def render_cell(row_number: int, col_index: int, value: object) -> str:
        if isinstance(value, str) and shared:
            value = (
                "s",
                f"<v>{shared_strings.setdefault(value, len(shared_strings))}</v>",
            )
        elif isinstance(value, str):
            value = ("inlineStr", f"<is><t>{escape(value)}</t></is>")
        elif not isinstance(value, tuple):
            value = ("n", f"<v>{value!r}</v>")
        col_letters = (chr(64 + col_index // 26) if col_index > 25 else "") + chr(
            65 + col_index % 26
        )
        return f'<c r="{col_letters}{row_number}" t="{value[0]}">{value[1]}</c>'

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        sheet_entries, relationships = "", ""
        for index, (name, rows) in enumerate(sheets.items()):
            body = ""
            for row_number, values in enumerate(rows, start=1):
                cells = (
                    render_cell(row_number, i, value)
                    for i, value in enumerate(values)
                    if value is not None
                )
                body += f'<row r="{row_number}">{"".join(cells)}</row>'
            sheet_xml = f'<worksheet xmlns="{_MAIN_NAMESPACE}"><sheetData>{body}</sheetData></worksheet>'
            archive.writestr(f"xl/worksheets/s{index}.xml", sheet_xml)
            sheet_entries += f'<sheet name="{name}" r:id="r{index}"/>'
            target = f"worksheets/s{index}.xml"
            relationships += f'<Relationship Id="r{index}" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="{target}"/>'
        if shared:
            items = "".join(
                f"<si><t>{escape(text)}</t></si>" for text in shared_strings
            )
            archive.writestr(
                "xl/texts.xml", f'<sst xmlns="{_MAIN_NAMESPACE}">{items}</sst>'
            )
            relationships += f'<Relationship Id="t" Type="{_RELATIONSHIPS_NAMESPACE}/sharedStrings" Target="/xl/texts.xml"/>'
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{_MAIN_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><workbookPr date1904="{int(date1904)}"/>'
            f"<sheets>{sheet_entries}</sheets></workbook>",
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships}</Relationships>",
        )
    return buffer.getvalue()


def make_survey_workbook(*rows: Sequence) -> bytes:
    """Build a workbook with only the required columns: date, site, region, survey number and scores."""
    return make_workbook({"Data": [REQUIRED_HEADERS, *rows]})


def make_shapefile(features: Sequence[Sequence | None], shape_type: int = 5) -> bytes:
    """Build a .shp file. Each feature is a list of rings, or None for a null shape."""
    records = b""
    for record_number, rings in enumerate(features, start=1):
        body = struct.pack("<i", 0)
        if rings is not None:
            points = [point for ring in rings for point in ring]
            ring_offsets = [sum(map(len, rings[:i])) for i in range(len(rings))]
            body = struct.pack(
                f"<i32xii{len(rings)}i",
                shape_type,
                len(rings),
                len(points),
                *ring_offsets,
            )
            body += b"".join(struct.pack("<dd", *point) for point in points)
            body += bytes(16 + 8 * len(points)) if shape_type > 10 else b""
        records += struct.pack(">ii", record_number, len(body) // 2) + body
    header = struct.pack(">i20xi", 9994, 50 + len(records) // 2)
    return header + struct.pack("<ii64x", 1000, shape_type) + records


def make_shape_index(shp_bytes: bytes) -> bytes:
    """Build the .shx index for a .shp file."""
    entries, offset = b"", 100
    while offset < len(shp_bytes):
        (length_in_words,) = struct.unpack_from(">i", shp_bytes, offset + 4)
        entries += struct.pack(">ii", offset // 2, length_in_words)
        offset += 8 + 2 * length_in_words
    return (
        shp_bytes[:24]
        + struct.pack(">i", 50 + len(entries) // 2)
        + shp_bytes[28:100]
        + entries
    )


def make_attribute_table(
    fields: Sequence[tuple[str, str, int]],
    records: Sequence[Sequence[str] | None],
    encoding: str = "latin-1",
) -> bytes:
    """Build a .dbf file. Each field is a (name, type code, width) tuple; None records are marked as deleted."""
    record_length = 1 + sum(width for *_, width in fields)
    content = struct.pack(
        "<B3xIHH20x", 3, len(records), 33 + 32 * len(fields), record_length
    )
    for name, type_code, width in fields:
        content += struct.pack(
            "<11sc4xB15x", name.encode(encoding), type_code.encode(), width
        )
    content += b"\r"
    for record in records:
        cells = (
            text.encode(encoding).rjust(width)
            for text, (*_, width) in zip(record or (), fields)
        )
        content += (
            b"*".ljust(record_length) if record is None else b" " + b"".join(cells)
        )
    return content + b"\x1a"


def write_files(
    folder: Path, files: Mapping[str, bytes], modified: int | None = None
) -> str:
    """Write files under a folder, optionally setting their mtime to ``modified`` (Unix epoch seconds)."""
    for name, content in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        if modified is not None:
            os.utime(path, (modified, modified))
    return str(folder)
