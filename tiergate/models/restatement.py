"""Restate the stored daily revenue mart for late-arriving and corrected orders and payments."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiergate.entities import ORDERS, PAYMENTS, Entity
from tiergate.functions.dates import utc_day
from tiergate.models.revenue import build_daily_revenue, stage_orders
from tiergate.operators.current import (
    get_old_and_new_versions,
    get_latest_records_for_ids,
    get_latest_records_where,
    pushdown_date_filter,
    cast_raw_rows,
)
from tiergate.operators.narrowing import narrow_to_keys
from tiergate.sources.scratch import materialize
from tiergate.sources.tables import Table


def restate(
    mart: Table, bronze_orders: DataFrame, bronze_payments: DataFrame, since: datetime
) -> DataFrame:
    """Apply loads at or after `since` to a mart built from earlier loads, and return the changed days.

    Only days that these loads move an order or payment into or out of are recomputed, with no lookback
    limit, and the resulting mart matches a full rebuild. Only the orders and payments for those days
    are deduplicated and joined.
    """
    old_mart = materialize(mart.read(), "mart")
    days = _find_affected_days(bronze_orders, bronze_payments, since)
    # An invalid timestamp can be any raw string, so skip the pushdown filter if the null date is affected.
    prefilter = (
        pushdown_date_filter("order_ts", min(days))
        if days and None not in days
        else None
    )
    affected = get_latest_records_where(
        bronze_orders,
        ORDERS,
        _null_safe_isin(utc_day("order_ts"), days),
        among=prefilter,
    )
    orders = materialize(stage_orders(affected), "orders")
    payments = get_latest_records_for_ids(
        bronze_payments, PAYMENTS, narrow_to_keys(bronze_payments, orders, ORDERS.key)
    )
    unaffected = old_mart.where(~_null_safe_isin(F.col("order_date"), days))
    return diff_marts(
        old_mart,
        mart.replace(unaffected.unionByName(build_daily_revenue(orders, payments))),
    )


def diff_marts(old_mart: DataFrame, new_mart: DataFrame) -> DataFrame:
    """Return the days that were added, removed or updated between two snapshots of the mart."""
    measures = F.struct("orders", "collectors", "revenue", "returned_revenue")
    before = old_mart.select(
        F.col("order_date").alias("old_date"), measures.alias("old")
    )
    after = new_mart.select("order_date", measures.alias("new"))
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("updated")
    )
    return (
        before.join(after, F.col("old_date").eqNullSafe(F.col("order_date")), "full")
        .where(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            F.coalesce("order_date", "old_date").alias("order_date"),
            change_type.alias("change"),
            F.col("old.orders").alias("old_orders"),
            F.col("new.orders").alias("new_orders"),
            F.col("old.revenue").alias("old_revenue"),
            F.col("new.revenue").alias("new_revenue"),
        )
    )


def _find_affected_days(
    bronze_orders: DataFrame, bronze_payments: DataFrame, since: datetime
) -> set[date | None]:
    """Return the old and new dates of orders that were loaded, paid or lost a payment at or after `since`."""

    def get_delta_ids(raw: DataFrame, entity: Entity) -> DataFrame:
        return raw.where(F.col(entity.load_column) >= since).select(entity.key)

    paid_ids = _get_old_and_new_values(
        bronze_payments,
        PAYMENTS,
        get_delta_ids(bronze_payments, PAYMENTS),
        ORDERS.key,
        since,
    )
    timestamps = _get_old_and_new_values(
        bronze_orders,
        ORDERS,
        get_delta_ids(bronze_orders, ORDERS).union(paid_ids.dropna()),
        "order_ts",
        since,
    )
    return {
        day for (day,) in timestamps.select(utc_day("order_ts")).distinct().collect()
    }


def _get_old_and_new_values(
    raw: DataFrame, entity: Entity, ids: DataFrame, column: str, since: datetime
) -> DataFrame:
    """Return the values of `column` in each id's latest record before `since` and in its current record."""
    ids = materialize(ids, "ids")
    versions = narrow_to_keys(cast_raw_rows(raw, entity, [column]), ids, entity.key)
    states = get_old_and_new_versions(
        versions.withColumn("earlier", F.col(entity.load_column) < since),
        entity.key,
        "earlier",
    )
    matched = states.join(
        ids.distinct().toDF("_id"),
        F.col(entity.key).eqNullSafe(F.col("_id")),
        "left_semi",
    )
    return matched.select(
        F.explode(
            F.array(F.coalesce("old", "new")[column], F.col("new")[column])
        ).alias(column)
    )


def _null_safe_isin(day: Column, days: set[date | None]) -> Column:
    return F.when(day.isNull(), None in days).otherwise(day.isin(sorted(days - {None})))
