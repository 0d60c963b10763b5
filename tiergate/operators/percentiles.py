"""Exact percentiles for a few very large groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Values about 0.1% apart fall into different bins.
BINS_PER_LOG_UNIT = 1024


def nearest_rank_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute each named percentile p per group as the value at ascending rank ceil(p * n / 100).

    Keys must not be null; null values are skipped. Spark's exact percentile holds a group's values
    in one task. This instead counts each distinct value and ranks the counts within narrow
    logarithmic bins, so that only one row per bin has to be ranked across the whole group.
    """
    double_value = F.col(value_col).cast("double")
    value_counts = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_rows"))
        .withColumn(
            "_bin",
            F.rint(
                F.signum(double_value)
                * F.log1p(F.abs(double_value))
                * BINS_PER_LOG_UNIT
            ),
        )
    )
    group_window = Window.partitionBy(*keys)
    bin_offsets = (
        value_counts.groupBy(*keys, "_bin")
        .agg(F.sum("_rows").alias("_rows"))
        .select(
            *keys,
            "_bin",
            (F.sum("_rows").over(group_window.orderBy("_bin")) - F.col("_rows")).alias(
                "_below"
            ),
            F.sum("_rows").over(group_window).alias("_total"),
        )
    )
    position = F.col("_below") + F.sum("_rows").over(
        Window.partitionBy(*keys, "_bin").orderBy(value_col)
    )
    ranked = value_counts.join(bin_offsets, [*keys, "_bin"]).withColumn(
        "_position", position
    )
    return ranked.groupBy(*keys).agg(
        *[
            F.min(
                F.when(
                    F.col("_position") * 100 >= F.col("_total") * p, F.col(value_col)
                )
            ).alias(name)
            for name, p in percentiles.items()
        ]
    )
