"""Visit dates and their labels. Dates are in UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_FORMAT = "yyyy-MM-dd"
DAY_LABEL_FORMAT = "yyyy MMM dd"
MONTH_LABEL_FORMAT = "yyyy MMM"


def visit_date(timestamp_col: str = "visit_ts") -> Column:
    """Return the UTC calendar date of a timestamp column."""
    return F.expr(
        f"date_from_unix_date(CAST(floor(unix_seconds({timestamp_col}) / 86400) AS INT))"
    )


def date_label(date_col: Column | str, pattern: str = ISO_DATE_FORMAT) -> Column:
    """Format a date as an axis or panel label, with English month names."""
    return F.date_format(date_col, pattern)


def date_parts(
    date_col: str = "visit_date", prefix: str = "visit"
) -> dict[str, Column]:
    """Return year, month and day-of-month expressions to pass to ``withColumns``."""
    return {
        f"{prefix}_year": F.year(date_col),
        f"{prefix}_month": F.month(date_col),
        f"{prefix}_day": F.dayofmonth(date_col),
    }
