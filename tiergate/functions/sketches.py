"""Approximate aggregates. Each uses a fixed-size sketch that is partially aggregated before the shuffle."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^15 registers estimate a distinct count with a standard error of 0.6%.
HLL_PRECISION = 15


def distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of a column's non-null values.

    Values are hashed first to support any type and to count empty strings, which the sketch would skip.
    """
    hashed = F.when(F.isnotnull(column), F.xxhash64(column))
    return F.hll_sketch_agg(hashed, HLL_PRECISION)


def frequent_values(column: str, min_share: float) -> Column:
    """Return the `item` and estimated `count` of values found in at least `min_share` of the non-null rows.

    The error in each count is less than `min_share / 5` of the non-null row count.
    """
    max_items = math.ceil(2 / min_share)
    top_items = F.call_function(
        "approx_top_k", F.col(column), F.lit(max_items), F.lit(10 * max_items)
    )
    return F.filter(
        top_items,
        lambda entry: entry["item"].isNotNull()
        & (entry["count"] >= F.count(column) * min_share),
    )
