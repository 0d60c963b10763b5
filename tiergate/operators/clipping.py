"""Iterative sigma clipping of outliers per group, in exact integer arithmetic.

Clipping can take dozens of iterations, and a Spark job for each would be slow. Instead, Spark
aggregates each group into blocks of values that share their leading bits, and a task runs as many
iterations as it can from the block statistics. Spark re-aggregates a group's remaining values only
when a bound falls inside a block. The number of blocks depends on the value range, not the row
count: about 330,000 per sign for ten-digit numbers.
"""

from __future__ import annotations

import sys
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate, pairwise
from math import isqrt

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiergate.operators.reshape import union_all
from tiergate.operators.skew import find_hot_keys, salted_join
from tiergate.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEADING_BITS = 15

_CLIP_RESULT_TYPES = {
    "low": "bigint",
    "high": "bigint",
    "given": "bigint",
    "kept": "bigint",
    "steps": "bigint",
    "mean": "double",
    "stable": "boolean",
}


def clip_outliers(
    df: DataFrame,
    key: str,
    value_col: str,
    num_stddevs: int = 3,
    leading_bits: int = LEADING_BITS,
) -> DataFrame:
    """Per key, drop values more than `num_stddevs` standard deviations from the mean until convergence.

    `value_col` must be an integer column; null keys and values are skipped. Bounds are inclusive and
    use the population standard deviation of the retained values. The result has `kept` and `dropped`
    counts, `steps` (iterations that dropped values), and the retained values' `low`, `high` and `mean`.
    """
    pending = df.select(
        key, F.col(value_col).alias("value"), F.lit(1).cast("bigint").alias("rows")
    ).dropna()
    pass_results = []
    while True:
        blocks = _aggregate_blocks(pending, key, leading_bits)
        pass_results.append(
            materialize(_trim_groups(blocks, key, num_stddevs), "clipping")
        )
        unconverged = (
            pass_results[-1].where(~F.col("stable")).select(key, "low", "high")
        )
        if unconverged.isEmpty():
            break
        # Pre-aggregate before the join, since identical rows would all get the same salt.
        value_counts = pending.groupBy(key, "value").agg(F.sum("rows").alias("rows"))
        with_bounds = salted_join(
            value_counts, unconverged, key, find_hot_keys(pending, key)[key], "inner"
        )
        inliers = with_bounds.where(F.col("value").between(F.col("low"), F.col("high")))
        pending = materialize(inliers.select(key, "value", "rows"), "clipping")

    final_stats = [
        F.max_by(name, "stable").alias(name) for name in ("low", "high", "mean")
    ]
    kept_count = F.max_by("kept", "stable")
    return (
        union_all(pass_results)
        .groupBy(key)
        .agg(
            kept_count.alias("kept"),
            (F.max("given") - kept_count).alias("dropped"),
            F.sum("steps").alias("steps"),
            *final_stats,
        )
    )


def _aggregate_blocks(df: DataFrame, key: str, leading_bits: int) -> DataFrame:
    """Return a sorted array of blocks per key, each with its range, count, sum and sum of squares."""
    value = F.col("value")
    trailing_bits = F.greatest(F.length(F.bin(F.abs(value))) - leading_bits, F.lit(0))
    block = value - value % F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), trailing_bits
    )
    decimal_value = value.cast("decimal(14,0)")
    row_count = F.col("rows").cast("decimal(14,0)")
    block_stats = df.groupBy(key, block.alias("block")).agg(
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        F.sum("rows").alias("count"),
        F.sum(decimal_value * row_count).alias("total"),
        F.sum(decimal_value * decimal_value * row_count).alias("squares"),
    )
    stats_struct = F.struct("low", "high", "count", "total", "squares")
    return block_stats.groupBy(key).agg(
        F.sort_array(F.collect_list(stats_struct)).alias("blocks")
    )


def _trim_groups(blocks: DataFrame, key: str, num_stddevs: int) -> DataFrame:
    def trim_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column("blocks")
            stats = [_to_python_ints(stat) for stat in groups.values.flatten()]
            results = [
                _trim_blocks(*(stat[start:end] for stat in stats), num_stddevs)
                for start, end in pairwise(groups.offsets.to_pylist())
            ]
            yield pa.record_batch(
                [batch.column(key), *map(list, zip(*results))],
                [key, *_CLIP_RESULT_TYPES],
            )

    output_types = {key: dict(blocks.dtypes)[key], **_CLIP_RESULT_TYPES}
    return blocks.mapInArrow(
        trim_batches,
        ", ".join(f"{name} {dtype}" for name, dtype in output_types.items()),
    )


def _to_python_ints(numbers: pa.Array) -> list[int]:
    """Convert to arbitrary-precision ints. Casting via string is many times faster than via `Decimal`."""
    return list(map(int, numbers.cast(pa.string()).to_numpy(zero_copy_only=False)))


def _trim_blocks(
    lows: list,
    highs: list,
    counts: list,
    totals: list,
    square_sums: list,
    num_stddevs: int,
) -> tuple:
    """Trim one group until it converges or a bound splits a block; return the `_CLIP_RESULT_TYPES` fields."""
    prefix_sums = [[0, *accumulate(stat)] for stat in (counts, totals, square_sums)]
    input_count = prefix_sums[0][-1]
    start, end, steps = 0, len(lows), 0
    while True:
        count, total, square_sum = (sums[end] - sums[start] for sums in prefix_sums)
        scaled_margin = isqrt(num_stddevs**2 * (count * square_sum - total**2))
        low = max(lows[start], -((scaled_margin - total) // count))
        high = min(highs[end - 1], (total + scaled_margin) // count)
        if (low, high) == (lows[start], highs[end - 1]):
            return low, high, input_count, count, steps, total / count, True
        steps += 1
        start, end = bisect_left(highs, low), bisect_right(lows, high)
        if lows[start] < low or highs[end - 1] > high:
            return low, high, input_count, count, steps, total / count, False
