"""Read typed visit records from the workbooks delivered by field crews."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from fenscope.operators.frames import (
    derive_columns,
    null_safe_join,
    project,
    repartition_scan_if_needed,
)
from fenscope.operators.groups import SlicedGroupWindows
from fenscope.schema import SHEET_SCHEMA, SPECIES
from fenscope.sources import xlsx

# Headers are the column names in upper case, except for these two.
_HEADER_OVERRIDES = {"visit_ts": "DATE", "survey_number": "Survey Number"}
HEADERS = {name: _HEADER_OVERRIDES.get(name, name.upper()) for name in SHEET_SCHEMA}

REQUIRED_COLUMNS = ("visit_ts", "site", "region", "survey_number", *SPECIES)
DATA_SHEET = "Data"


@dataclass(frozen=True)
class Delivery:
    """The result of ingesting a set of workbooks.

    ``visits`` has the sheet columns plus ``file_path``, ``modified_ts`` and ``sheet_row``.
    ``log`` has every file's outcome, ``rejected`` the files that were not loaded, and
    ``bad_cells`` the non-empty cells that were cast to null.
    """

    visits: DataFrame
    log: DataFrame
    rejected: DataFrame
    bad_cells: DataFrame

    def numbered_visits(self) -> DataFrame:
        """Return the visits with a ``row_id`` ordered by ``file_path`` and then ``sheet_row``.

        Only the files are ranked, in sorted slices, so ids are deterministic for a given set of files.
        """
        files = project(self.log.filter("n_rows > 0"), "file_path", delivery="0")
        file_positions = (
            SlicedGroupWindows(("delivery",))
            .with_position(files, ["file_path"], "place")
            .drop("delivery")
        )
        joined = null_safe_join(self.visits, file_positions, ["file_path"])
        return project(
            joined, *self.visits.columns, row_id="shiftleft(place, 31) + sheet_row"
        )


def _cast_cell_expr(index: int, data_type: str) -> str:
    cell = f"cells[{index}]"
    number = f"numbers[{index}]"
    return {
        "string": xlsx.CELL_TEXT.format(cell),
        "double": number,
        "int": f"IF({number} = rint({number}), try_cast({number} AS INT), NULL)",
        "timestamp": xlsx.serial_to_timestamp_expr(f"{cell}.number"),
    }[data_type]


def read_delivery(files: DataFrame, sheet: str = DATA_SHEET) -> Delivery:
    """Read the data sheet of every workbook, mapping columns by header and casting them to the schema."""
    request = xlsx.SheetRequest(
        sheet, list(HEADERS.values()), [HEADERS[c] for c in REQUIRED_COLUMNS]
    )
    sheets = xlsx.read_sheets(
        repartition_scan_if_needed(files, "file_path"), request, _apply_types
    )
    bad_cells = sheets.rows.selectExpr("file_path", "sheet_row", "inline(bad_cells)")
    return Delivery(
        sheets.rows.drop("bad_cells"), sheets.log, sheets.rejected, bad_cells
    )


def _apply_types(rows: DataFrame) -> DataFrame:
    """Replace ``cells`` with typed sheet columns and a ``bad_cells`` array of values that failed to cast."""
    rows = derive_columns(
        rows, numbers=f"transform(cells, c -> {xlsx.CELL_NUMBER.format('c')})"
    )
    typed = derive_columns(
        rows,
        **{
            name: _cast_cell_expr(index, data_type)
            for index, (name, data_type) in enumerate(SHEET_SCHEMA.items())
        },
    )
    null_names = ", ".join(
        f"IF({name} IS NULL, '{name}', NULL)" for name in SHEET_SCHEMA
    )
    content_expr = f"coalesce(raw.error, {xlsx.CELL_TEXT.format('raw')})"
    nulled_cells_expr = f"""zip_with(array({null_names}), cells, (column_name, raw) ->
        IF(column_name IS NULL OR raw IS NULL, NULL, struct(column_name AS column_name, {content_expr} AS content)))"""
    return derive_columns(
        typed, bad_cells=f"filter({nulled_cells_expr}, c -> c.content IS NOT NULL)"
    ).drop("cells", "numbers")
