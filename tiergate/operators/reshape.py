"""Helpers to union DataFrames and fill in missing groups and dates."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_placeholders(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Add a row of nulls for each value, so that grouping by `column` also reports empty groups."""
    single_row_df = df.sparkSession.range(0, 1, numPartitions=1)
    return union_all(
        [df, single_row_df.select(F.explode(F.lit(list(values))).alias(column))]
    )


def fill_calendar(
    daily_df: DataFrame, date_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a row of null measures for each missing date between a key's first and last date.

    `daily_df` must have one row per key and date, so the date range bounds the size of each sort.
    """
    next_date = F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    spans = daily_df.withColumn(
        "_until", F.coalesce(F.date_sub(next_date, 1), F.col(date_col))
    )
    filled = spans.withColumn("_day", F.explode(F.sequence(date_col, "_until")))
    measures = [
        name for name in daily_df.columns if name != date_col and name not in keys
    ]
    return filled.select(
        *keys,
        F.col("_day").alias(date_col),
        *[
            F.when(F.col("_day") == F.col(date_col), F.col(name)).alias(name)
            for name in measures
        ],
    )
