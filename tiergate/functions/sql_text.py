"""SQL quoting of identifiers and literals, for expressions built for every column of every table."""

from __future__ import annotations

from collections.abc import Iterable


def quoted(identifier: str) -> str:
    """Quote a column, view or schema name, escaping any backticks."""
    return "`" + identifier.replace("`", "``") + "`"


def format_string_literals(values: Iterable[str]) -> str:
    """Format values as comma-separated, escaped SQL string literals."""
    return ", ".join(
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    )
