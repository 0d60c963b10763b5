"""Strict casts: a value that does not exactly match the expected format becomes null.

Spark's own casts are far more lenient (`2024-1-5`, `4.5` as an integer, `yes` as a boolean), and
whether they raise depends on the session config. These casts never raise. They take and return SQL
strings, which reach the JVM in one call where the equivalent `Column` would take hundreds.
"""

from __future__ import annotations

from tiergate.functions.money import MONEY_TYPE

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_INTEGER_PATTERN = r"[+-]?[0-9]+"

# The only accepted string format for each type, ignoring leading and trailing spaces.
_PATTERNS_BY_TYPE = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?",
    "boolean": r"(true|false)",
    "date": _DATE_PATTERN,
    "timestamp": _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def safe_cast(value: str, source_type: str, target_type: str) -> str:
    """Cast a value from `source_type` to `target_type`; invalid values become null."""
    if source_type == target_type:
        return value
    if source_type == "string":
        return parse(value, target_type)
    if (source_type, target_type) == ("double", MONEY_TYPE):
        return to_money(value)
    return f"try_cast({value} AS {target_type})"


def parse(text: str, data_type: str) -> str:
    """Parse a string as `data_type`. Timestamps are read as UTC, and decimals are rounded half up."""
    if data_type.startswith("decimal"):
        return f"try_cast({parse(text, 'double')} AS {data_type})"
    pattern = rf"\A *{_PATTERNS_BY_TYPE[data_type]} *\z"
    value = f"concat(trim({text}), 'Z')" if data_type == "timestamp" else text
    return (
        f"CASE WHEN {text} RLIKE r'{pattern}' THEN try_cast({value} AS {data_type}) END"
    )


def to_money(amount: str) -> str:
    """Cast a double to `MONEY_TYPE`, rounding half up to cents; out-of-range values become null.

    Spark's cast converts through a string. Nearly all amounts are whole cents, so a fast path skips that.
    """
    cents = f"rint({amount} * 100)"
    return (
        f"CASE WHEN {cents} / 100 = {amount} AND abs({cents}) < {2**31} "
        f"THEN cast(int({cents}) * 0.01 AS {MONEY_TYPE}) "
        f"ELSE try_cast({amount} AS {MONEY_TYPE}) END"
    )


def normalize_text(text: str) -> str:
    """Lowercase using Unicode rules and trim spaces, but not tabs or line breaks."""
    return f"lower(trim({text}))"
