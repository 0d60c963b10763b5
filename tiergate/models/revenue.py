"""The marketplace's daily revenue mart, its staging views and downstream reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiergate.functions.dates import utc_day
from tiergate.functions.money import TOTAL_TYPE, coalesce_zero
from tiergate.functions.sketches import distinct_sketch
from tiergate.operators.reshape import fill_calendar

MART = "fct_daily_revenue"
MART_SCHEMA = f"order_date date, orders bigint, collectors bigint, revenue {TOTAL_TYPE}, returned_revenue {TOTAL_TYPE}"

# The staging views are SQL expressions so that DataFrames and catalog views share one definition.
STG_ORDERS = (
    "order_id",
    "collector_id",
    "order_ts",
    "date_from_unix_date(int(floor(unix_seconds(order_ts) / 86400))) AS order_date",
    "amount",
    "status",
)
STG_PAYMENTS = ("payment_id", "order_id", "method", "paid_amount")

TRAILING_WINDOW_DAYS = (1, 7, 28)


def stage_orders(silver_orders: DataFrame) -> DataFrame:
    """Select the order columns used by the marts and derive the UTC order date."""
    return silver_orders.selectExpr(*STG_ORDERS)


def stage_payments(silver_payments: DataFrame) -> DataFrame:
    """Select the payment columns used by the marts."""
    return silver_payments.selectExpr(*STG_PAYMENTS)


def aggregate_payments_by_order(payments: DataFrame) -> DataFrame:
    """Return the payment count (`payments`) and total amount (`paid`) per order id.

    Pre-aggregating keeps the join to orders one-to-one, even when an order has multiple payments.
    """
    return payments.groupBy("order_id").agg(
        F.count("*").alias("payments"),
        F.sum("paid_amount").alias("paid"),
    )


def build_daily_revenue(stg_orders: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """Compute paid orders, distinct buyers, revenue and returned revenue per order date.

    Unpaid orders and orphaned payments are excluded. Revenue is gross of returns.
    """
    return aggregate_revenue_by_day(
        stg_orders.join(aggregate_payments_by_order(stg_payments), "order_id")
    )


def aggregate_revenue_by_day(paid_orders: DataFrame) -> DataFrame:
    """Aggregate orders into daily mart rows. Expects one row per paid order, with its payment total in `paid`."""
    returned_amount = F.when(F.col("status") == "returned", F.col("paid")).otherwise(0)
    return paid_orders.groupBy("order_date").agg(
        F.count("*").alias("orders"),
        F.count_distinct("collector_id").alias("collectors"),
        F.sum("paid").cast(TOTAL_TYPE).alias("revenue"),
        F.sum(returned_amount).cast(TOTAL_TYPE).alias("returned_revenue"),
    )


def build_dashboard(mart: DataFrame) -> DataFrame:
    """Return revenue for every calendar day with its trailing 7-day total, week-over-week change and return rate.

    The windows run over one row per day, so they need no partitioning.
    """
    dated_rows = mart.where(F.col("order_date").isNotNull())
    days = fill_calendar(
        dated_rows.select("order_date", "revenue", "returned_revenue"), "order_date"
    )
    revenue, returned = (
        coalesce_zero(F.col(name), TOTAL_TYPE)
        for name in ("revenue", "returned_revenue")
    )
    date_window = Window.orderBy("order_date")
    window_7d = date_window.rowsBetween(-6, 0)
    revenue_7d = F.sum(revenue).over(window_7d)
    returned_7d = F.sum(returned).over(window_7d)
    return days.select(
        "order_date",
        revenue.alias("revenue"),
        revenue_7d.alias("revenue_7d"),
        (revenue - F.lag(revenue, 7).over(date_window)).alias("week_change"),
        F.try_divide(returned_7d.cast("double"), revenue_7d.cast("double")).alias(
            "returned_share_7d"
        ),
    )


def estimate_active_collectors(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Estimate distinct buyers of paid orders over the trailing 1, 7 and 28 days.

    Daily distinct counts are not additive, but daily HyperLogLog sketches can be merged, so orders are
    read once and only the sketches are replicated across the trailing windows that include them.
    """
    valid_orders = orders.select(
        "order_id", "collector_id", utc_day("order_ts").alias("order_date")
    ).dropna()
    sketches = (
        valid_orders.join(payments.select("order_id").distinct(), "order_id")
        .groupBy("order_date")
        .agg(distinct_sketch("collector_id").alias("sketch"))
    )
    age = F.col("age")
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age < days, F.col("sketch")))
        ).alias(f"collectors_{days}d")
        for days in TRAILING_WINDOW_DAYS
    ]
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(TRAILING_WINDOW_DAYS) - 1)))
        )
        .groupBy(F.date_add("order_date", age).alias("order_date"))
        .agg(F.min(age).alias("youngest"), *estimates)
        .where(F.col("youngest") == 0)
        .drop("youngest")
    )
