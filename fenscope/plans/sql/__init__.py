"""Reference implementations of the jobs, written in plain DuckDB SQL over the input tables.

These queries favour clarity over performance, and the tests compare the Spark jobs' output
against them. In a SQL file, the placeholder ``{name}`` expands to ``name.sql`` as a subquery.
"""

from __future__ import annotations

import re
from importlib.resources import files


def has_definition(name: str) -> bool:
    """Return whether the job ``name`` has a reference SQL definition."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def definition(name: str) -> str:
    """Return a self-contained query for the job ``name``, with placeholders expanded recursively."""
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{(\w+)\}", lambda match: f"(\n{definition(match[1])})", sql)
