"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from fractions import Fraction
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from tiergate.entities import Entity
from tiergate.sources.literals import literal_frame


def day(offset: float) -> datetime:
    """Return the UTC timestamp `offset` days after the start of 2024."""
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(days=offset)


def make_raw_df(
    spark: SparkSession, entity: Entity, rows_by_day: Mapping[float, Iterable[Sequence]]
) -> DataFrame:
    """Build a raw DataFrame from business rows keyed by load day, adding a load timestamp and file name."""
    raw_rows = [
        (*row, day(offset), f"file_{offset}")
        for offset, rows in rows_by_day.items()
        for row in rows
    ]
    return literal_frame(spark, raw_rows, entity.raw_schema)


def write_files(root: Path, files: Mapping[str, Iterable[dict | str]]) -> str:
    """Write JSON Lines files under `root`, serializing dicts and writing strings verbatim."""
    root.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(
            "".join(f"{x if isinstance(x, str) else json.dumps(x)}\n" for x in lines),
            "utf-8",
        )
    return str(root)


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in `data_dir` and return its column names and sorted rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, _sort_rows(
            [_as_utc(value) for value in row] for row in result.fetchall()
        )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls first and timestamps in UTC."""
    return _sort_rows(
        [
            value.astimezone(timezone.utc) if isinstance(value, datetime) else value
            for value in row
        ]
        for row in df.collect()
    )


def assert_same_rows(actual: Sequence[tuple], expected: Iterable[Sequence]) -> None:
    """Assert that the sorted `actual` rows equal `expected` (in any order), with a small tolerance for floats."""
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, rel=1e-9, nan_ok=True) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert (
                list(actual_row) == approx_row
            ), f"{actual_row} differs from {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(collect_sorted_rows(df), expected)


def brute_force_sigma_clip(values: list[int]) -> tuple:
    """Apply iterative three-sigma clipping by brute force.

    Return the inlier, outlier and iteration counts, followed by the min, max and mean of the inliers.
    """
    inliers, iterations = values, 0
    while True:
        mean = Fraction(sum(inliers), len(inliers))
        variance = sum((value - mean) ** 2 for value in inliers) / len(inliers)
        next_inliers = [
            value for value in inliers if (value - mean) ** 2 <= 9 * variance
        ]
        if next_inliers == inliers:
            return (
                len(inliers),
                len(values) - len(inliers),
                iterations,
                min(inliers),
                max(inliers),
                float(mean),
            )
        inliers, iterations = next_inliers, iterations + 1


def _as_utc(value):
    return value.replace(tzinfo=timezone.utc) if isinstance(value, datetime) else value


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(value):
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, round(value, 6))
        return (0,) if value is None else (1, value)

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])
