"""Shuffle partitions (slices) sized by row count, so that per-task memory does not grow with table size.

Spark sizes post-shuffle tasks by compressed bytes and caps their number at the shuffle partition count.
Rows made up of a few ids compress so well that one task can end up sorting and hashing many millions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiergate.operators.reshape import union_all
from tiergate.operators.skew import find_hot_keys

SLICE = "_slice"
ROWS_PER_TASK = 1_000_000


def task_count(tables: Iterable[DataFrame]) -> int:
    """Derive a task count from the total row count, at least one per core. Stored tables are cheap to count."""
    rows = union_all(table.select() for table in tables)
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(rows.count() / ROWS_PER_TASK),
    )


def in_slices(rows: DataFrame, tasks: int, *keys: Column | str) -> DataFrame:
    """Hash-partition `rows` by `keys` and add the partition id as `SLICE`, unless that column exists.

    Grouping by `SLICE` and any other columns then needs no shuffle.
    """
    if SLICE in rows.columns:
        return rows
    return rows.withColumn(
        SLICE, F.pmod(F.xxhash64(*keys), F.lit(tasks)).cast("int")
    ).repartitionById(tasks, SLICE)


def aggregate_within_slices(
    sliced_df: DataFrame, keys: Sequence[str], **agg_funcs: Callable[[str], Column]
) -> DataFrame:
    """Aggregate each column in `agg_funcs` per slice and group, without a shuffle."""
    return sliced_df.groupBy(SLICE, *keys).agg(*_build_agg_exprs(agg_funcs))


def aggregate_groups(
    sliced_df: DataFrame,
    keys: Sequence[str],
    tasks: int,
    **agg_funcs: Callable[[str], Column],
) -> DataFrame:
    """Aggregate each column in `agg_funcs` per group with its function, such as sum or max.

    Each slice is pre-aggregated, so even the largest group shuffles only one row per slice.
    """
    subtotals = aggregate_within_slices(sliced_df, keys, **agg_funcs)
    return (
        subtotals.repartition(tasks, *keys)
        .groupBy(*keys)
        .agg(*_build_agg_exprs(agg_funcs))
    )


def preaggregate_hot_keys(
    rows: DataFrame, key: str, merge: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Pre-aggregate the rows of hot keys with `merge` to avoid skew when shuffling by `key`."""
    hot_keys = find_hot_keys(rows, key)[key]
    if not hot_keys:
        return rows
    is_hot = F.when(F.isnull(key), None in hot_keys).otherwise(
        F.col(key).isin([value for value in hot_keys if value is not None])
    )
    return rows.where(~is_hot).unionByName(merge(rows.where(is_hot)))


def _build_agg_exprs(agg_funcs: Mapping[str, Callable[[str], Column]]) -> list[Column]:
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
