"""Find the rows and values that cause column checks to fail."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiergate.entities import (
    CARDS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    TRANSACTIONS,
    Entity,
)
from tiergate.operators.current import get_latest_records_where, typed_column
from tiergate.operators.reshape import union_all
from tiergate.operators.skew import find_hot_keys
from tiergate.sources.tables import Table

# Allowed values for each categorical column.
ALLOWED_VALUES = (
    (REVIEWS, "rating", (1, 2, 3, 4, 5)),
    (ORDERS, "status", ("completed", "shipped", "returned", "cancelled")),
    (ORDER_ITEMS, "condition", ("mint", "light_wear", "worn", "heavy_wear", "damaged")),
    (PAYMENTS, "method", ("card", "wallet", "voucher")),
)

NON_NEGATIVE_COLUMNS = (
    (CARDS, "market_price"),
    (ORDERS, "amount"),
    (ORDER_ITEMS, "quantity"),
    (PAYMENTS, "paid_amount"),
    (TRANSACTIONS, "amount"),
)


def repeated_keys(
    raw: DataFrame, entity: Entity, hot: Sequence | None = None
) -> DataFrame:
    """Count the `copies`, `loads` and `variants` of each duplicated raw id. A replay has one variant.

    Sorting an id's rows takes a third of the time of two distinct counts, but runs in a single task.
    To avoid skew, the `hot` ids use distinct counts instead. They are detected if not provided.
    """
    if hot is None:
        hot = find_hot_keys(raw, entity.key)[entity.key]
    hot = [value for value in hot if value is not None]
    keyed_rows = raw.where(F.col(entity.key).isNotNull())
    df = keyed_rows.select(
        F.col(entity.key).alias("id"), entity.load_column, *entity.columns[1:]
    )
    is_hot = F.col("id").isin(hot)
    id_window = Window.partitionBy("id")
    duplicates = (
        df.where(~is_hot)
        .withColumn("copies", F.count("*").over(id_window))
        .where(F.col("copies") > 1)
        .withColumn("loads", F.dense_rank().over(id_window.orderBy(entity.load_column)))
        .withColumn(
            "variants", F.dense_rank().over(id_window.orderBy(*entity.columns[1:]))
        )
        .groupBy("id")
        .agg(
            *[
                F.max(name).cast("bigint").alias(name)
                for name in ("copies", "loads", "variants")
            ]
        )
    )
    if hot:
        hot_rows = df.where(is_hot)
        hot_key_counts = hot_rows.groupBy("id").agg(
            F.count("*").alias("copies"),
            F.count_distinct(entity.load_column).alias("loads"),
            F.count_distinct(F.struct(*entity.columns[1:])).alias("variants"),
        )
        duplicates = duplicates.unionByName(hot_key_counts.where(F.col("copies") > 1))
    return duplicates.select(F.lit(entity.raw_table).alias("table_name"), "*")


def rows_with_nulls(raw: DataFrame, entity: Entity) -> DataFrame:
    """Return the id and null column names of each latest record that contains a null."""
    null_checks = {name: F.isnull(name) for name in entity.columns}
    return get_latest_records_where(
        raw, entity, reduce(or_, null_checks.values())
    ).select(
        F.lit(entity.clean_table).alias("table_name"),
        F.col(entity.key).alias("id"),
        F.concat_ws(
            ",", *[F.when(is_null, name) for name, is_null in null_checks.items()]
        ).alias("null_columns"),
    )


def unlisted_values(
    raw: DataFrame, entity: Entity, column: str, allowed: Iterable
) -> DataFrame:
    """Count the latest records for each non-null value of `column` that is not in `allowed`."""
    return (
        get_latest_records_where(raw, entity, ~F.col(column).isin(*allowed), [column])
        .groupBy(
            F.lit(entity.clean_table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("bad_value"),
        )
        .agg(F.count("*").alias("row_count"))
    )


def values_below(
    raw: DataFrame, entity: Entity, column: str, minimum: int = 0
) -> DataFrame:
    """Return the id and value of each latest record where `column` is below `minimum`."""
    return get_latest_records_where(
        raw, entity, F.col(column) < minimum, [column]
    ).select(
        F.lit(entity.clean_table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col(entity.key).alias("id"),
        F.col(column).cast("decimal(12,2)").alias("bad_value"),
    )


def measure_cast_failures(
    raw: Mapping[Entity, DataFrame], failures_table: Table
) -> DataFrame:
    """Write the non-null raw values that cast to null to `failures_table`, and count them per column.

    Casts are evaluated only during the write. Row and null counts use a plain scan of the same columns.
    """
    failures = failures_table.replace(
        union_all(_find_cast_failures(df, entity) for entity, df in raw.items())
    )
    counts = [_count_rows_and_nulls(df, entity) for entity, df in raw.items()]
    return (
        union_all([failures, *counts])
        .groupBy("table_name", "column_name")
        .agg(
            F.max("row_count").alias("row_count"),
            F.max("raw_nulls").alias("raw_nulls"),
            F.count("raw_value").alias("failures"),
        )
    )


def has_casts(entity: Entity) -> bool:
    """Return whether any of the entity's columns is cast and can therefore have cast failures."""
    return bool(_get_columns_to_cast(entity))


def _get_columns_to_cast(entity: Entity) -> list[str]:
    return [field.name for field in entity.fields if field.cast_to]


def _count_rows_and_nulls(raw: DataFrame, entity: Entity) -> DataFrame:
    null_count_exprs = [
        f"count_if({name} IS NULL) AS {name}" for name in _get_columns_to_cast(entity)
    ]
    counts = raw.selectExpr(
        f"'{entity.raw_table}' AS table_name",
        "count(*) AS row_count",
        *null_count_exprs,
    )
    return counts.unpivot(["table_name", "row_count"], None, "column_name", "raw_nulls")


def _find_cast_failures(raw: DataFrame, entity: Entity) -> DataFrame:
    failed_values = [
        F.when(F.isnull(typed_column(raw, entity, name)), F.col(name).cast("string"))
        for name in _get_columns_to_cast(entity)
    ]
    id_cols = ["table_name", "id", "loaded_at"]
    return (
        raw.select(
            F.lit(entity.raw_table),
            typed_column(raw, entity, entity.key),
            entity.load_column,
            *failed_values,
        )
        .toDF(*id_cols, *_get_columns_to_cast(entity))
        .unpivot(id_cols, None, "column_name", "raw_value")
        .dropna(subset="raw_value")
    )
