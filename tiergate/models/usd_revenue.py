"""USD conversion of transactions and the daily revenue mart, with full and incremental refresh."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiergate.entities import TRANSACTIONS
from tiergate.functions.dates import utc_midnight
from tiergate.functions.money import USD_TOTAL_TYPE
from tiergate.operators.current import (
    get_latest_records,
    get_latest_records_where,
    deduplicate_by_key,
    pushdown_date_filter,
)
from tiergate.operators.reshape import union_all
from tiergate.sources.literals import collect_single_row
from tiergate.sources.tables import Table


def convert_to_usd(
    transactions: DataFrame, rates: DataFrame, keep_unlisted: bool = False
) -> DataFrame:
    """Add an exact `amount_usd` column.

    Rows with no exchange rate are dropped, or kept with a null `amount_usd` if `keep_unlisted` is set.
    """
    joined = transactions.join(rates, "currency", "left" if keep_unlisted else "inner")
    amount_usd = F.col("amount") * F.col("rate_to_usd")
    return joined.select(*transactions.columns, amount_usd.alias("amount_usd"))


def daily_usd_revenue(
    converted: DataFrame, scores: DataFrame | None = None
) -> DataFrame:
    """Aggregate order count, USD revenue and average buyer review score per UTC day.

    `converted` must have one row per transaction id. The average is weighted by transaction count
    and is null without `scores`. Rows are pre-aggregated by user and day before the join to limit
    skew from high-volume users.
    """
    revenue_date = utc_midnight("transacted_at").alias("revenue_date")
    subtotals = converted.groupBy(
        *([revenue_date] if scores is None else [revenue_date, "user_id"])
    ).agg(
        F.count("*").alias("transactions"),
        F.count("transaction_id").alias("orders"),
        F.sum("amount_usd").alias("gross_revenue"),
    )
    if scores is None:
        scored = subtotals.withColumn("weighted_rating", F.lit(None).cast("double"))
    else:
        scored = subtotals.join(
            scores.select("user_id", "weighted_rating"), "user_id", "left"
        )
    rating = F.col("weighted_rating")
    weight = F.when(rating.isNotNull(), F.col("transactions"))
    return scored.groupBy("revenue_date").agg(
        F.sum("orders").alias("orders"),
        F.sum("gross_revenue").cast(USD_TOTAL_TYPE).alias("gross_revenue"),
        (F.sum(rating * weight) / F.sum(weight)).alias("avg_rating_that_day"),
    )


def update_daily_usd_revenue(
    mart: Table, converted: DataFrame, scores: DataFrame, lookback_days: int = 0
) -> DataFrame:
    """Recompute the mart from its latest date onward, upsert by date, and return the table.

    A mart with no dated rows gets a full refresh. Late-arriving rows for earlier dates are missed
    unless `lookback_days` covers them; use the arrival lag report to size it. The mart has only
    one row per day, so the whole table is overwritten with the merged result.
    """
    since = _first_day_to_recompute(mart, lookback_days)
    if since is None:
        return mart.replace(daily_usd_revenue(converted, scores))
    return _upsert_days(
        mart,
        daily_usd_revenue(converted.where(F.col("transacted_at") >= since), scores),
    )


def update_from_raw(
    mart: Table,
    transactions_raw: DataFrame,
    rates: DataFrame,
    scores: DataFrame,
    lookback_days: int = 0,
) -> DataFrame:
    """Update the mart like `update_daily_usd_revenue`, staging only the raw transactions it needs."""
    since = _first_day_to_recompute(mart, lookback_days)
    if since is None:
        all_transactions = get_latest_records(transactions_raw, TRANSACTIONS)
        return mart.replace(
            daily_usd_revenue(convert_to_usd(all_transactions, rates), scores)
        )
    in_window = F.col("transacted_at") >= since
    pushdown_filter = pushdown_date_filter("transacted_at", since.date())
    recent_transactions = get_latest_records_where(
        transactions_raw, TRANSACTIONS, in_window, among=pushdown_filter
    )
    return _upsert_days(
        mart, daily_usd_revenue(convert_to_usd(recent_transactions, rates), scores)
    )


def _first_day_to_recompute(mart: Table, lookback_days: int) -> datetime | None:
    """Return UTC midnight of the mart's latest date minus the lookback, or None if it has no dates."""
    latest_date = (
        collect_single_row(mart.read().agg(F.max("revenue_date")))[0]
        if mart.exists()
        else None
    )
    return (
        None
        if latest_date is None
        else latest_date.astimezone(timezone.utc) - timedelta(lookback_days)
    )


def _upsert_days(mart: Table, updates: DataFrame) -> DataFrame:
    """Upsert `updates` by `revenue_date`, leaving all other stored rows unchanged."""
    combined = union_all([updates.withColumn("is_new", F.lit(True)), mart.read()])
    versions = combined.select("is_new", *updates.columns)
    return mart.replace(deduplicate_by_key(versions, "revenue_date").drop("is_new"))
