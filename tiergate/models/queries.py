"""Named queries that build cleaned tables and marts from a directory of raw tables.

Queries that persist their result write to the warehouse directory `target`, which defaults to a new
directory under the shared checkpoint directory, and return the stored rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiergate.entities import (
    ACCOUNTS,
    CARDS,
    COLLECTORS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    SHOPS,
    TRANSACTIONS,
    USERS,
    Entity,
)
from tiergate.functions.dates import utc
from tiergate.models import cards, revenue, users
from tiergate.models.cleaned import IncrementalCleanTable, rebuild_clean_table
from tiergate.models.order_lines import denormalize_order_lines
from tiergate.models.restatement import restate
from tiergate.models.usd_revenue import (
    convert_to_usd,
    daily_usd_revenue,
    update_from_raw,
)
from tiergate.operators.current import get_latest_records
from tiergate.operators.skew import find_hot_foreign_keys
from tiergate.operators.slices import SLICE, task_count
from tiergate.sources.dataset import Dataset
from tiergate.sources.scratch import materialize
from tiergate.sources.warehouse import Warehouse


def silver_collectors(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the silver table with the latest typed record per collector."""
    return _build_clean_table(spark, data_dir, COLLECTORS, target)


def silver_shops(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the silver table with the latest record per shop."""
    return _build_clean_table(spark, data_dir, SHOPS, target)


def silver_cards(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the silver table with one typed record per card, at its latest price."""
    return _build_clean_table(spark, data_dir, CARDS, target)


def silver_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the silver table with the latest typed record per order."""
    return _build_clean_table(spark, data_dir, ORDERS, target)


def silver_order_items(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the silver table with the latest typed record per order line."""
    return _build_clean_table(spark, data_dir, ORDER_ITEMS, target)


def silver_payments(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the silver table with one typed record per payment, deduplicated across loads."""
    return _build_clean_table(spark, data_dir, PAYMENTS, target)


def stg_users(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the staging table with the latest typed record per user."""
    return _build_clean_table(spark, data_dir, USERS, target)


def stg_reviews(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage the latest version of each review, with an integer rating, normalised text and parsed timestamp."""
    return _build_clean_table(spark, data_dir, REVIEWS, target)


def stg_transactions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the staging table with the latest typed record per transaction."""
    return _build_clean_table(spark, data_dir, TRANSACTIONS, target)


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current orders with their UTC date and register the temporary view `stg_orders`."""
    orders = revenue.stage_orders(Dataset(spark, data_dir).current(ORDERS))
    orders.createOrReplaceTempView("stg_orders")
    return orders


def stg_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current payments and register the temporary view `stg_payments`."""
    payments = revenue.stage_payments(Dataset(spark, data_dir).current(PAYMENTS))
    payments.createOrReplaceTempView("stg_payments")
    return payments


def silver_orders_merge(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = (utc("2024-03-01"), utc("2024-06-01")),
) -> DataFrame:
    """Build silver orders by upserting three load periods, replaying one to show that the merge is idempotent."""
    bronze = Dataset(spark, data_dir).raw(ORDERS)
    silver = IncrementalCleanTable(
        Warehouse.scratch(spark).table(ORDERS.clean_table), ORDERS
    )
    loaded_at, (first_cutoff, second_cutoff) = F.col(ORDERS.load_column), cutoffs
    middle_period = (loaded_at >= first_cutoff) & (loaded_at < second_cutoff)
    for period in (
        loaded_at < first_cutoff,
        middle_period,
        loaded_at >= second_cutoff,
        middle_period,
    ):
        silver.merge_loads(bronze.where(period))
    return silver.read()


def fct_daily_revenue(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the daily revenue mart: paid orders, buyers, revenue and returned revenue per day."""
    mart = revenue.build_daily_revenue(
        stg_orders(spark, data_dir), stg_payments(spark, data_dir)
    )
    return _overwrite_table(mart, revenue.MART, target)


def revenue_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per calendar day with its trailing 7-day total, week-over-week change and return rate."""
    data = Dataset(spark, data_dir)
    return revenue.build_dashboard(
        _build_daily_revenue(data.raw(ORDERS), data.raw(PAYMENTS))
    )


def daily_revenue_restatement(
    spark: SparkSession, data_dir: str, since: datetime = utc("2024-06-01")
) -> DataFrame:
    """Return the days added, removed or updated in a stored revenue mart by loads at or after `since`."""
    data = Dataset(spark, data_dir)
    orders = data.raw(ORDERS)
    payments = data.raw(PAYMENTS)
    before_cutoff = F.col(ORDERS.load_column) < since
    mart = Warehouse.scratch(spark).table(revenue.MART)
    mart.replace(
        _build_daily_revenue(orders.where(before_cutoff), payments.where(before_cutoff))
    )
    return restate(mart, orders, payments, since)


def approx_active_collectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers over trailing 1-, 7- and 28-day windows."""
    data = Dataset(spark, data_dir)
    orders = data.current(ORDERS, "collector_id", "order_ts")
    return revenue.estimate_active_collectors(
        orders, data.current(PAYMENTS, "order_id")
    )


def order_line_fact(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the fact table with one row per order line, denormalized with its order, card, shop and buyer."""
    data = Dataset(spark, data_dir)
    silver = {
        ORDER_ITEMS: data.current(ORDER_ITEMS, "order_id", "card_id", "quantity"),
        ORDERS: data.current(ORDERS),
        CARDS: data.current(CARDS),
        SHOPS: data.current(SHOPS, "shop_name"),
        COLLECTORS: data.current(COLLECTORS, "state"),
    }
    hot_keys = find_hot_foreign_keys(data.raws([ORDERS, ORDER_ITEMS]))
    return _overwrite_table(
        denormalize_order_lines(silver, hot_keys), "order_line_fact", target
    )


def card_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's price history for point-in-time lookups."""
    return cards.build_price_history(Dataset(spark, data_dir).raw(CARDS))


def pricing_features(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the feature table for dynamic pricing: each card's price, peer price, demand and returns."""
    features = _build_card_features(Dataset(spark, data_dir)).select(
        *cards.PRICING_FEATURES
    )
    return _overwrite_table(features, "pricing_features", target)


def dynamic_price_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a price per card, adjusted for its demand relative to cards of the same set and rarity."""
    features = materialize(_build_card_features(Dataset(spark, data_dir)), "features")
    return cards.recommend_prices(features, tasks=task_count([features]))


def user_sessions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Sessionize each user's transactions, ending a session after more than 30 minutes of inactivity."""
    transactions = Dataset(spark, data_dir).current(
        TRANSACTIONS, "user_id", "transacted_at", "amount"
    )
    return _overwrite_table(users.sessions(transactions), "user_sessions", target)


def review_scores(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute a weighted rating per known user, giving double weight to reviews with text."""
    data = Dataset(spark, data_dir)
    return _overwrite_table(
        _compute_user_scores(data.raw(REVIEWS), data.raw(USERS)),
        "review_scores",
        target,
    )


def user_activity(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the user dimension: sessions, first and last activity and USD spend for every user."""
    data = Dataset(spark, data_dir)
    dimension = users.activity(
        data.current(USERS, "country"), data.current(TRANSACTIONS), data.rates()
    )
    return _overwrite_table(dimension, "user_activity", target)


def fx_normalized(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Convert every current transaction in a listed currency to its exact USD value."""
    data = Dataset(spark, data_dir)
    return _overwrite_table(
        convert_to_usd(data.current(TRANSACTIONS), data.rates()),
        "fx_normalized",
        target,
    )


def daily_revenue_enriched(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Fully rebuild the daily USD mart, including the mean review score of each day's buyers."""
    data = Dataset(spark, data_dir)
    usd_transactions = convert_to_usd(data.current(TRANSACTIONS), data.rates())
    mart = daily_usd_revenue(
        usd_transactions, _compute_user_scores(data.raw(REVIEWS), data.raw(USERS))
    )
    return _overwrite_table(mart, "daily_revenue_enriched", target)


def daily_revenue_incremental(
    spark: SparkSession, data_dir: str, first_run_at: datetime = utc("2024-05-01")
) -> DataFrame:
    """Build the daily USD mart as of `first_run_at`, then update it incrementally with the remaining loads."""
    data = Dataset(spark, data_dir)
    mart = Warehouse.scratch(spark).table("daily_revenue_enriched")
    current_raw = data.raws(ACCOUNTS)
    initial_raw = {
        entity: raw.where(F.col(entity.load_column) < first_run_at)
        for entity, raw in current_raw.items()
    }
    for raw in (initial_raw, current_raw):
        update_from_raw(
            mart,
            raw[TRANSACTIONS],
            data.rates(),
            _compute_user_scores(raw[REVIEWS], raw[USERS]),
        )
    return mart.read()


def _build_clean_table(
    spark: SparkSession, data_dir: str, entity: Entity, target: str | None
) -> DataFrame:
    return rebuild_clean_table(
        Dataset(spark, data_dir).raw(entity), entity, Warehouse.at(spark, target)
    )


def _overwrite_table(rows: DataFrame, name: str, target: str | None) -> DataFrame:
    return Warehouse.at(rows.sparkSession, target).table(name).replace(rows)


def _build_daily_revenue(
    bronze_orders: DataFrame, bronze_payments: DataFrame
) -> DataFrame:
    return revenue.build_daily_revenue(
        revenue.stage_orders(get_latest_records(bronze_orders, ORDERS)),
        revenue.stage_payments(get_latest_records(bronze_payments, PAYMENTS)),
    )


def _compute_user_scores(reviews_raw: DataFrame, users_raw: DataFrame) -> DataFrame:
    return users.compute_user_scores(
        users.assign_raw_review_weights(reviews_raw),
        get_latest_records(users_raw, USERS),
    )


def _build_card_features(data: Dataset) -> DataFrame:
    inputs = {CARDS: [*cards.PEER_GROUP, "market_price"], **cards.DEMAND_INPUTS}
    tasks = data.task_count(inputs)
    silver = data.current_slices(inputs, tasks)
    return cards.with_demand(
        cards.with_peer_price(silver[CARDS].drop(SLICE), tasks),
        silver[ORDER_ITEMS],
        silver[ORDERS],
        cards.find_hot_sales_keys(data.raw(ORDER_ITEMS), data.raw(ORDERS), tasks),
        tasks,
    )
