"""Read region lists and outline vertices from Excel workbooks.

A folder contains a list called ``Outline Names.xlsx`` and one vertex workbook per outline. Duplicate
files or entries are resolved by latest modification time, with ties broken by the greatest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fenscope.operators.frames import (
    derive_columns,
    max_row_per_key,
    project,
    drop_null_rows,
)
from fenscope.sources import xlsx

OUTLINE_LIST_FILE = "Outline Names.xlsx"

_LIST_COLUMNS = ("region", "outline_name", "display_name")
_FILE_NAME_EXPR = "substring_index(file_path, '/', -1)"
_OUTLINE_NAME_EXPR = (
    f"trim(left({_FILE_NAME_EXPR}, length({_FILE_NAME_EXPR}) - length('.xlsx')))"
)


def _read_outline_lists(files_df: DataFrame) -> xlsx.SheetReadResult:
    request = xlsx.SheetRequest(None, range(len(_LIST_COLUMNS)))
    return xlsx.read_sheets(
        files_df.filter(f"{_FILE_NAME_EXPR} = '{OUTLINE_LIST_FILE}'"), request
    )


def read_region_catalog(files_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the latest entry for each region across all lists, and the lists that could not be read."""
    outline_lists = _read_outline_lists(files_df)
    column_exprs = {
        name: xlsx.CELL_TEXT.format(f"cells[{i}]")
        for i, name in enumerate(_LIST_COLUMNS)
    }
    order_cols = ("modified_ts", "file_path", "sheet_row")
    entries_df = drop_null_rows(
        project(outline_lists.rows, *order_cols, **column_exprs), "region"
    )
    latest_df = max_row_per_key(entries_df, ["region"], order_cols)
    return (
        latest_df.select(*_LIST_COLUMNS, "file_path", "sheet_row"),
        outline_lists.rejected,
    )


def load_outlines(files_df: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the vertices of every listed outline, the names without a readable file, and the unreadable files.

    Workbooks that are not referenced by any list are never opened.
    """
    listed_name_expr = f"coalesce(nullif(trim(cells[1].text), ''), {xlsx.NUMBER_AS_TEXT.format('cells[1]')})"
    names_df = (
        project(_read_outline_lists(files_df).rows, outline_name=listed_name_expr)
        .dropna()
        .distinct()
    )

    workbooks_df = derive_columns(
        files_df.filter("endswith(file_path, '.xlsx')"), outline_name=_OUTLINE_NAME_EXPR
    )
    sheets = xlsx.read_sheets(
        workbooks_df.join(names_df, "outline_name", "left_semi"),
        xlsx.SheetRequest(None, ("long", "lat")),
    )
    loaded_files_df = project(
        sheets.log.filter("outcome = 'loaded'"),
        "modified_ts",
        "file_path",
        outline_name=_OUTLINE_NAME_EXPR,
    )
    latest_files_df = max_row_per_key(
        loaded_files_df, ["outline_name"], ["modified_ts", "file_path"]
    )

    vertices_df = project(
        sheets.rows,
        "file_path",
        vertex_seq="sheet_row - 2L",
        lon="cells[0].number",
        lat="cells[1].number",
    )
    outlines_df = drop_null_rows(vertices_df, "lon", "lat").join(
        latest_files_df, "file_path"
    )
    return (
        outlines_df.select("outline_name", "vertex_seq", "lon", "lat", "file_path"),
        names_df.join(latest_files_df, "outline_name", "left_anti"),
        sheets.rejected,
    )
