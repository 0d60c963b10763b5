"""Reference implementations of the named queries in plain DuckDB SQL.

The statements live in each package's `sql` directory and are written for clarity, not speed. Tests
compare the Spark results against them. A `-- uses: a, b as c` line declares other statements to be
read as tables; one that is given the name of a raw table shadows that table.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def names() -> list[str]:
    """Return the sorted names of all statements, both queries and their shared dependencies."""
    return sorted(_read_statements())


def load_statement(name: str) -> str:
    """Return the named statement as a self-contained query over the raw tables."""
    return expand_dependencies(_read_statements()[name])


def expand_dependencies(sql: str) -> str:
    """Prepend the direct and transitive dependencies of `sql` as CTEs."""
    ctes = ",\n".join(
        f"{alias} AS (\n{cte_sql})" for alias, cte_sql in _steps(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _steps(sql: str) -> dict[str, str]:
    ctes: dict[str, str] = {}
    for dependency in (
        dependency
        for line in _USES_PATTERN.findall(sql)
        for dependency in line.split(", ")
    ):
        name, _, alias = dependency.partition(" as ")
        ctes |= _steps(_read_statements()[name]) | {
            alias or name: _read_statements()[name]
        }
    return ctes


@cache
def _read_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
