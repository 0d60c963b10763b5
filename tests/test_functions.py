"""Tests for casts, date arithmetic, JSON Lines, fingerprints and ID sets. All malformed input is synthetic."""

from __future__ import annotations

from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from tiergate.functions import id_sets
from tiergate.functions.casts import safe_cast, normalize_text, parse, to_money
from tiergate.functions.dates import utc, utc_day, utc_midnight, week_start
from tiergate.functions.fingerprints import content_fingerprint
from tiergate.functions.json_lines import (
    is_row,
    json_type,
    with_fields,
    with_typed_fields,
)
from tiergate.functions.money import MONEY_TYPE, ONE_CENT
from tiergate.functions.sql_text import quoted, format_string_literals
from tiergate.sources.literals import literal_frame

VALID_CAST_CASES = {
    "int": {"4": 4, " +5 ": 5, "007": 7, "-2147483648": -(2**31)},
    "bigint": {"9223372036854775807": 2**63 - 1},
    "boolean": {"true": True, "false": False},
    MONEY_TYPE: {
        "1.005": Decimal("1.01"),
        "-.5": Decimal("-0.50"),
        "1e2": Decimal("100.00"),
    },
    "date": {" 2024-02-29 ": date(2024, 2, 29), "0001-01-01": date(1, 1, 1)},
    "timestamp": {" 2024-03-10 02:30:00 ": utc("2024-03-10 02:30")},
}
INVALID_CAST_INPUTS = {
    "int": ["", "4.5", "five", "\t3", "3\n", "2147483648", "1 2", "٣"],
    "bigint": ["9223372036854775808", "1.0"],
    "boolean": ["yes", "1", "TRUE"],
    MONEY_TYPE: ["n/a", "NaN", "Infinity", "1d", "100000000"],
    "date": ["2023-02-29", "2024-1-5", "2024", "2024-01-05 10:00:00", "0000-01-01"],
    "timestamp": [
        "2024-03-05",
        "2024-03-05T10:00:00",
        "2024-03-05 24:00:00",
        "2024-03-05 10:00:00Z",
        "now",
    ],
}


def evaluate(spark, build_expr, values, data_type: str = "string") -> list:
    """Evaluate an expression for each value. `build_expr` takes a column name and returns SQL or a `Column`."""
    df = literal_frame(spark, [(value,) for value in values], f"value {data_type}")
    expr = build_expr("value")
    return (
        df.select(F.expr(expr) if isinstance(expr, str) else expr)
        .toArrow()
        .column(0)
        .to_pylist()
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("data_type", VALID_CAST_CASES)
def test_parse_enforces_strict_format(spark, setting, data_type, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    expected = VALID_CAST_CASES[data_type] | dict.fromkeys(
        [*INVALID_CAST_INPUTS[data_type], None]
    )
    assert evaluate(spark, lambda column: parse(column, data_type), expected) == list(
        expected.values()
    )


def test_safe_cast_returns_null_on_integer_overflow(spark):
    actual = evaluate(
        spark,
        lambda column: safe_cast(column, "bigint", "int"),
        [2**31 - 1, 2**31],
        "bigint",
    )
    assert actual == [2**31 - 1, None]


def test_to_money_rounds_decimal_representation_half_up(spark):
    rng = Random(1)
    amounts = [
        round(rng.uniform(-1, 1) * 10 ** (n % 9), n % 4) for n in range(2000)
    ] + [2.675, -0.005]
    expected = [
        Decimal(repr(amount)).quantize(ONE_CENT, ROUND_HALF_UP) for amount in amounts
    ]
    assert evaluate(spark, to_money, amounts, "double") == expected


def test_to_money_returns_null_for_unrepresentable_amounts(spark):
    invalid_amounts = [99999999.995, -1e12, float("inf"), float("nan"), None]
    assert evaluate(spark, to_money, invalid_amounts, "double") == [None] * len(
        invalid_amounts
    )


def test_normalize_text_trims_spaces_but_preserves_tabs(spark):
    assert evaluate(spark, normalize_text, [" ÜBEL\t ", "  ", None]) == [
        "übel\t",
        "",
        None,
    ]


def test_utc_date_functions_ignore_session_time_zone(spark):
    timestamps = [
        utc("2024-03-01 00:00:00"),
        utc("2024-03-01 23:59:59.999999"),
        utc("1969-12-31 23:59:59.5"),
    ]
    expected_dates = ["2024-03-01", "2024-03-01", "1969-12-31"]
    assert evaluate(spark, utc_day, timestamps, "timestamp") == list(
        map(date.fromisoformat, expected_dates)
    )
    assert evaluate(spark, utc_midnight, timestamps, "timestamp") == list(
        map(utc, expected_dates)
    )


def test_weeks_start_on_monday(spark):
    monday = date(2024, 1, 1)
    sunday = date(2024, 1, 7)
    assert evaluate(spark, week_start, [monday, sunday], "date") == [monday, monday]


def test_sql_identifiers_and_literals_escape_special_characters(spark):
    special_text = "it's `a` \\n \\"
    (row,) = (
        spark.range(1)
        .selectExpr(
            f"array({format_string_literals([special_text, ''])}) AS {quoted(special_text)}"
        )
        .collect()
    )
    assert row.asDict() == {special_text: [special_text, ""]}


def test_is_row_rejects_blank_lines(spark):
    assert evaluate(spark, is_row, ["", " \t\r", " ", " x"]) == [
        False,
        False,
        False,
        True,
    ]


def test_with_fields_requires_exactly_one_json_object_per_line(spark):
    fields_by_line = {
        ' {"a": 1, "A": "x", "b": null}\r': {"a": "1", "A": "x", "b": None},
        "{}": {},
    }
    malformed_lines = [
        '{"a": 1',
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "[{}]",
        "{},{}]",
        "null",
        "7",
    ]
    malformed_lines += ["{'a': 1}", '{"a": NaN}']
    lines_df = literal_frame(
        spark, [(line,) for line in [*fields_by_line, *malformed_lines]], "line string"
    )
    assert dict(with_fields(lines_df).collect()) == fields_by_line | dict.fromkeys(
        malformed_lines
    )


def test_json_type_is_inferred_from_literal_syntax(spark):
    expected_types = {
        "-9223372036854775808": "bigint",
        "9223372036854775808": "double",
        "1.0": "double",
        "1e3": "double",
        '"1"': "string",
        "true": "boolean",
        "[]": "array",
        "{}": "struct",
        "null": None,
    }
    lines_df = literal_frame(
        spark,
        [(text, f'{{"a": {text}}}') for text in expected_types],
        "text string, line string",
    )
    assert (
        dict(
            with_typed_fields(lines_df)
            .selectExpr("text", json_type("fields.a"))
            .collect()
        )
        == expected_types
    )


def test_fingerprint_ignores_row_order_but_not_duplicates_or_null_position(spark):
    groups = {
        "original": [("x", None), ("y", "z")],
        "reordered": [("y", "z"), ("x", None)],
        "null moved": [(None, "x"), ("y", "z")],
        "cut elsewhere": [("x", None), ("yz", "")],
        "repeated": [("x", None), ("y", "z"), ("y", "z"), ("y", "z")],
    }
    rows = [(name, *row) for name, group_rows in groups.items() for row in group_rows]
    grouped = literal_frame(spark, rows, "name string, a string, b string").groupBy(
        "name"
    )
    fingerprints = dict(grouped.agg(content_fingerprint(["a", "b"])).collect())
    assert fingerprints["original"] == fingerprints["reordered"]
    assert len(set(fingerprints.values())) == len(groups) - 1


def test_bitmap_agg_counts_distinct_ids(spark):
    ids = [0, 0, 1, 63, 64, -1, -64, -65, 2**63 - 1, -(2**63), None]
    grouped_by_word = literal_frame(spark, [(id,) for id in ids], "id bigint").groupBy(
        id_sets.word("id")
    )
    bit_counts_df = grouped_by_word.agg(
        F.bit_count(id_sets.bitmap_agg("id")).alias("size")
    )
    assert collect_sorted_rows(bit_counts_df.agg(F.sum("size"))) == [
        (len(set(ids) - {None}),)
    ]
