"""Reference SQL definitions of the job results.

Each package stores them in its ``sql`` directory, in DuckDB's dialect. They favour obvious correctness
over scalability, and the tests compare the Spark jobs against them. In a query, ``${name}`` expands
to another definition as a subquery, and ``${start}`` and ``${end}`` to the date window bounds.
"""

from __future__ import annotations

import re
from datetime import date
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether the job ``name`` has a reference SQL definition."""
    return name in _find_sql_files()


def load_sql_definition(
    name: str, start: date | None = None, end: date | None = None
) -> str:
    """Return the SQL for the job ``name``, expanded into a self-contained query over the input tables."""
    bounds = {"start": start, "end": end}

    def expand_placeholder(match: re.Match) -> str:
        if match[1] in bounds:
            return f"DATE '{bounds[match[1]]}'" if bounds[match[1]] else "NULL::DATE"
        return f"(\n{load_sql_definition(match[1], start, end)})"

    return re.sub(
        r"\$\{(\w+)\}",
        expand_placeholder,
        _find_sql_files()[name].read_text(encoding="utf-8"),
    )
