"""Data profiling and baseline metrics for calibrating checks and thresholds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiergate.entities import ORDER_ITEMS, ORDERS, REVIEWS, TRANSACTIONS, Entity
from tiergate.functions.dates import utc_day
from tiergate.functions.money import MONEY_TYPE, coalesce_zero
from tiergate.functions.sketches import distinct_sketch, frequent_values
from tiergate.operators.clipping import clip_outliers
from tiergate.operators.current import typed_column
from tiergate.operators.reshape import fill_calendar, union_all
from tiergate.operators.slices import in_slices, aggregate_groups, task_count
from tiergate.sources.literals import literal_frame

EVENT_TIMES = {ORDERS: "order_ts", REVIEWS: "created_at", TRANSACTIONS: "transacted_at"}

# Join keys for each fact table.
JOIN_COLUMNS = {
    ORDERS: ("collector_id", "shop_id"),
    ORDER_ITEMS: ("order_id", "card_id"),
    TRANSACTIONS: ("user_id",),
}

BASELINE_LAGS = (7, 14, 21, 28)
VOLUME_TOLERANCE_PCT = 20

# Midpoint between the frequency that must be reported (1%) and the one that must not (0.5%).
DOMINANT_SHARE = 0.0075

# The quantile sketch's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}


def compute_exact_profile(
    tables: Mapping[Entity, DataFrame], num_tasks: int | None = None
) -> DataFrame:
    """Return exact row, null, distinct and most-frequent-value counts for each column of the cleaned tables.

    `num_tasks` sets the parallelism for counting each table's values. By default it is derived from `tables`.
    """
    num_tasks = num_tasks or task_count(tables.values())
    spark = next(iter(tables.values())).sparkSession
    columns = [
        (entity.clean_table, name) for entity in tables for name in entity.columns
    ]
    placeholders_df = literal_frame(
        spark, columns, "table_name string, column_name string"
    )
    row_count = F.col("rows")
    distinct_count = F.col("values")
    return (
        union_all(
            [
                placeholders_df,
                *(
                    _value_counts(df, entity, num_tasks)
                    for entity, df in tables.items()
                ),
            ]
        )
        .groupBy("table_name", "column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(distinct_count == 0, row_count)).alias("null_count"),
            F.sum(distinct_count).alias("distinct_count"),
            F.max(
                F.when(distinct_count == 1, row_count).when(distinct_count > 1, 1)
            ).alias("top_count"),
        )
        .fillna(0)
    )


def compute_approx_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Return row, null and approximate distinct counts for each column. Only sketches are shuffled."""
    column_stats = [
        F.struct(
            F.lit(name), F.count(name), F.hll_sketch_estimate(distinct_sketch(name))
        )
        for name in df.columns
    ]
    return (
        df.agg(F.count("*").alias("row_count"), F.array(*column_stats).alias("columns"))
        .select(
            "row_count",
            F.inline("columns").alias("column_name", "filled", "approx_distinct"),
        )
        .select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            "row_count",
            (F.col("row_count") - F.col("filled")).alias("null_count"),
            "approx_distinct",
        )
    )


def find_frequent_values(
    df: DataFrame,
    table_name: str,
    columns: Sequence[str],
    min_share: float = DOMINANT_SHARE,
) -> DataFrame:
    """Return values that make up at least `min_share` of a column's non-null rows, with approximate counts."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            frequent_values(name, min_share).alias("values"),
        )
        for name in columns
    ]
    return (
        df.agg(F.array(*column_stats).alias("columns"))
        .select(F.inline("columns"))
        .select(
            F.lit(table_name).alias("table_name"), "column_name", F.inline("values")
        )
        .withColumnsRenamed({"item": "key_value", "count": "approx_rows"})
    )


def check_daily_volumes(
    raw_tables: Mapping[Entity, DataFrame], tolerance_pct: int = VOLUME_TOLERANCE_PCT
) -> DataFrame:
    """Compare each table's daily load count with the median for the same weekday over the previous four weeks."""
    loads_df = union_all(
        df.select(F.lit(entity.raw_table), utc_day(entity.load_column)).toDF(
            "table_name", "load_date"
        )
        for entity, df in raw_tables.items()
    )
    counts_df = loads_df.groupBy("table_name", "load_date").agg(
        F.count("*").alias("row_count")
    )
    daily_df = fill_calendar(counts_df, "load_date", ["table_name"]).fillna(0)
    date_window = Window.partitionBy("table_name").orderBy("load_date")
    lagged_counts = F.array(
        *[F.lag("row_count", lag).over(date_window) for lag in BASELINE_LAGS]
    )
    scaled_count = F.col("row_count") * 100
    baseline = F.col("baseline")
    status = (
        F.when(baseline.isNull(), "no_baseline")
        .when(scaled_count < baseline * (100 - tolerance_pct), "shrank")
        .when(scaled_count > baseline * (100 + tolerance_pct), "ballooned")
        .otherwise("ok")
    )
    return (
        daily_df.withColumn("baseline", F.sort_array(F.array_compact(lagged_counts)))
        .withColumn("baseline", _median_of_sorted(baseline))
        .withColumn("status", status)
    )


def compute_arrival_lags(raw_tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Count each raw table's rows by event-to-load lag in days, with the cumulative share each lookback covers."""
    lags_df = union_all(
        df.select(
            F.lit(entity.raw_table).alias("table_name"),
            F.datediff(
                utc_day(entity.load_column),
                utc_day(typed_column(df, entity, EVENT_TIMES[entity])),
            ).alias("lag_days"),
        )
        for entity, df in raw_tables.items()
    )
    table_window = Window.partitionBy("table_name")
    cumulative_share = F.sum("row_count").over(
        table_window.orderBy("lag_days")
    ) / F.sum("row_count").over(table_window)
    # Drop unparseable timestamps by filtering on the aggregated count, so each string is parsed only once.
    counts_df = lags_df.groupBy("table_name", "lag_days").agg(
        F.count("lag_days").alias("row_count")
    )
    return counts_df.where(F.col("row_count") > 0).withColumn(
        "covered_share", cumulative_share
    )


def derive_thresholds(
    orphan_rates_df: DataFrame,
    orphan_tolerance_pct: int = 50,
    volume_tolerance_pct: int = VOLUME_TOLERANCE_PCT,
) -> DataFrame:
    """Derive check thresholds from a profiled delivery, adding a tolerance and rounding the bounds outward.

    `fail_above` limits a foreign key's orphan count and `max_orphan_pct` its orphan rate; a key with
    no orphans gets zero tolerance. `min_rows` and `max_rows` bound the table's row count.
    """
    total_rows = F.col("total_rows").cast("decimal(18,0)")
    scaled_max_orphans = (F.col("orphan_rows") * (100 + orphan_tolerance_pct)).cast(
        "decimal(18,0)"
    )
    max_orphan_pct = F.ceil(F.try_divide(scaled_max_orphans, total_rows), 3)
    return orphan_rates_df.select(
        "table_name",
        "column_name",
        F.ceil(scaled_max_orphans / 100).cast("bigint").alias("fail_above"),
        coalesce_zero(max_orphan_pct, "decimal(9,3)").alias("max_orphan_pct"),
        F.floor(total_rows * (100 - volume_tolerance_pct) / 100)
        .cast("bigint")
        .alias("min_rows"),
        F.ceil(total_rows * (100 + volume_tolerance_pct) / 100)
        .cast("bigint")
        .alias("max_rows"),
    )


def estimate_amount_quantiles(orders_df: DataFrame) -> DataFrame:
    """Return the approximate 1st, 50th and 99th percentile order amounts for each shop."""
    quantiles = F.percentile_approx(
        "amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        orders_df.where(F.col("amount").isNotNull())
        .groupBy("shop_id")
        .agg(
            F.count("*").alias("orders"),
            *[quantiles[i].alias(name) for i, name in enumerate(QUANTILES)],
        )
    )


def compute_clipped_amount_stats(orders_df: DataFrame) -> DataFrame:
    """Return each shop's min, max and mean order amount after iteratively removing three-sigma outliers."""
    cents_df = orders_df.select(
        "shop_id", (F.col("amount") * 100).cast("bigint").alias("cents")
    )
    return clip_outliers(cents_df, "shop_id", "cents").select(
        "shop_id",
        "kept",
        "dropped",
        F.col("steps").cast("int").alias("rounds"),
        (F.col("low").cast("decimal(12,0)") / 100).cast(MONEY_TYPE).alias("min_amount"),
        (F.col("high").cast("decimal(12,0)") / 100)
        .cast(MONEY_TYPE)
        .alias("max_amount"),
        (F.col("mean") / 100).alias("mean_amount"),
    )


def _value_counts(clean_df: DataFrame, entity: Entity, num_tasks: int) -> DataFrame:
    """Count `rows` per value of each column in a single scan; `values` is the distinct count (1, or 0 for null).

    Primary keys are known to be unique, so to avoid shuffling them they are collapsed into one row
    whose `values` is the number of keys.
    """
    columns = entity.columns
    exploded_df = (
        in_slices(clean_df, num_tasks, entity.key)
        .withColumns(
            {entity.key: F.when(F.isnotnull(entity.key), True), "rows": F.lit(1)}
        )
        .withColumn("position", F.explode(F.lit(list(range(len(columns))))))
        .withColumns(
            {
                name: F.when(F.col("position") == i, F.col(name))
                for i, name in enumerate(columns)
            }
        )
    )
    any_not_null_sql = " OR ".join(f"{name} IS NOT NULL" for name in columns)
    return aggregate_groups(
        exploded_df, ["position", *columns], num_tasks, rows=F.sum
    ).select(
        F.lit(entity.clean_table).alias("table_name"),
        F.get(F.lit(columns), "position").alias("column_name"),
        "rows",
        F.expr(
            f"CASE WHEN {entity.key} THEN rows WHEN {any_not_null_sql} THEN 1 ELSE 0 END AS values"
        ),
    )


def _median_of_sorted(values: Column) -> Column:
    size = F.size(values)
    return (
        F.get(values, F.shiftright(size - 1, 1)) + F.get(values, F.shiftright(size, 1))
    ) / 2
