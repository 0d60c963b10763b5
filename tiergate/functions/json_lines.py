"""Strict parsing of JSON lines into maps of their top-level fields."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiergate.functions.sql_text import format_string_literals

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_SENTINEL_FIELD = "end-of-line"
_SINGLE_OBJECT_SQL = f"CASE WHEN size(fields) = 2 AND map_contains_key(get(fields, 1), '{_SENTINEL_FIELD}') THEN fields[0] END"
_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'

# Maps the first three letters of a variant's Spark type name to its JSON type.
_JSON_TYPES = {
    "BIG": "bigint",
    "DEC": "double",
    "DOU": "double",
    "STR": "string",
    "BOO": "boolean",
    "ARR": "array",
    "OBJ": "struct",
}


def is_row(line: Column | str) -> Column:
    """Return whether a line contains any non-whitespace character."""
    return F.regexp_like(line, F.lit(r"(?U)\S"))


def with_fields(lines_df: DataFrame) -> DataFrame:
    """Parse `line` into a `fields` map of strings, which is null unless the line is exactly one JSON object.

    Unlike a struct, a map preserves undeclared fields and matches names exactly.
    """
    return lines_df.withColumn(
        "fields", F.expr(_parse_with_sentinel("line", "string"))
    ).withColumn("fields", F.expr(_SINGLE_OBJECT_SQL))


def with_typed_fields(lines_df: DataFrame) -> DataFrame:
    """Parse the same lines as `with_fields`, but into variant values that preserve their JSON type.

    A variant cannot hold an object with duplicate keys. The rare line that fails is reparsed as strings,
    with a leading space marking each JSON string, and its nested values become empty objects or arrays.
    """
    marked_line_sql = f"regexp_replace(line, r'(\"{_STRING_TAIL_PATTERN}\\s*:)|(\")({_STRING_TAIL_PATTERN})', '$1$2 $3')"
    to_variant_sql = (
        "CASE left(text, 1) WHEN ' ' THEN cast(substr(text, 2) AS variant) WHEN '{' THEN parse_json('{}') "
        "WHEN '[' THEN parse_json('[]') ELSE try_parse_json(text) END"
    )
    fallback_sql = f"transform({_parse_with_sentinel(marked_line_sql, 'string')}, object -> transform_values(object, (name, text) -> {to_variant_sql}))"
    return (
        lines_df.withColumn("fields", F.expr(_parse_with_sentinel("line", "variant")))
        .withColumn(
            "fields",
            F.expr(
                f"CASE WHEN {_SINGLE_OBJECT_SQL} IS NULL THEN {fallback_sql} ELSE fields END"
            ),
        )
        .withColumn("fields", F.expr(_SINGLE_OBJECT_SQL))
    )


def may_lose_precision(line: str) -> str:
    """Return a SQL predicate for lines that may contain an unquoted number that loses precision as a double."""
    return rf"{line} RLIKE r'[:,\[]\s*+-?+(?:[\d.]{{17}}|[\d.]++[eE])'"


def json_type(value: str) -> str:
    """Return SQL for a variant's type: bigint, double, string, boolean, array or struct; null for a null value.

    Only integers that fit in 64 bits and have no fraction or exponent are bigint.
    """
    return f"map({format_string_literals(chain(*_JSON_TYPES.items()))})[left(schema_of_variant({value}), 3)]"


def _parse_with_sentinel(line: str, value_type: str) -> str:
    """Return SQL that parses the line as the first element of an array, followed by a sentinel object.

    On its own, `from_json` stops after the first value and would accept `{...} junk` or two objects.
    """
    wrapped = f"""concat('[', {line}, ',{{"{_SENTINEL_FIELD}":null}}]')"""
    return f"from_json({wrapped}, 'array<map<string,{value_type}>>', {_STRICT_JSON_OPTIONS})"
