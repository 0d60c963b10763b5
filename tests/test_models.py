"""Tests for cleaned tables and marts, using inputs small enough to verify by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    day,
    make_raw_df,
    collect_sorted_rows,
    run_sql,
)
from tiergate import plain_sql
from tiergate.entities import CARDS, ORDERS, PAYMENTS, SHOPS
from tiergate.functions.money import MONEY_TYPE
from tiergate.models import cards, queries, revenue
from tiergate.models.cleaned import IncrementalCleanTable, rebuild_clean_table
from tiergate.models.restatement import restate
from tiergate.models.usd_revenue import update_daily_usd_revenue
from tiergate.operators.current import get_latest_records
from tiergate.sources.literals import empty_frame, literal_frame


def make_order(order_id: int, day_of_month: int, status: str = "completed") -> tuple:
    return order_id, 1, 1, f"2024-01-{day_of_month:02} 23:59:59", 1.0, status


def make_payment(payment_id: int, order_id: int | None, amount: float | None) -> tuple:
    return payment_id, order_id, "card", amount


def january_date(day_of_month: int) -> date:
    return date(2024, 1, day_of_month)


def build_revenue_mart(orders_df, payments_df):
    return revenue.build_daily_revenue(
        revenue.stage_orders(get_latest_records(orders_df, ORDERS)),
        revenue.stage_payments(get_latest_records(payments_df, PAYMENTS)),
    )


def test_revenue_counts_each_order_once_and_sums_its_payments(spark):
    orders = [
        make_order(1, 1),
        make_order(2, 1, "returned"),
        make_order(3, 2, "cancelled"),
        make_order(4, 32, "returned"),
    ]
    payments = [
        make_payment(1, 1, 4),
        make_payment(2, 1, 6),
        make_payment(3, 2, 5),
        make_payment(4, 4, None),
        make_payment(5, 9, 7),
    ]
    mart_df = build_revenue_mart(
        make_raw_df(spark, ORDERS, {0: orders}),
        make_raw_df(spark, PAYMENTS, {0: payments}),
    )
    assert collect_sorted_rows(mart_df) == [
        (None, 1, 1, None, None),
        (january_date(1), 2, 1, 15, 5),
    ]


def test_model_overwrites_table_in_given_warehouse(
    spark, messy_dir, empty_dir, warehouse
):
    assert collect_sorted_rows(
        queries.fct_daily_revenue(spark, messy_dir, warehouse.root)
    )
    assert spark.table("stg_orders").count() and spark.table("stg_payments").count()
    queries.fct_daily_revenue(spark, empty_dir, warehouse.root)
    assert warehouse[revenue.MART].isEmpty()


@pytest.mark.parametrize(
    "keep_null_keys, names", [(False, ["b", "c"]), (True, ["a", "b", "c"])]
)
def test_null_keys_are_deduplicated_unless_keep_null_keys_is_set(
    spark, warehouse, keep_null_keys, names
):
    raw_df = make_raw_df(
        spark, SHOPS, {0: [(None, "a", "", ""), (None, "b", "", ""), (1, "c", "", "")]}
    )
    clean_df = rebuild_clean_table(
        raw_df, SHOPS, warehouse, keep_null_keys=keep_null_keys
    )
    assert [row[1] for row in collect_sorted_rows(clean_df)] == names


def test_out_of_order_merge_keeps_latest_record(spark, warehouse):
    silver = IncrementalCleanTable(warehouse.table("shops"), SHOPS)
    for load_day, name in ((5, "latest"), (1, "oldest"), (3, "older"), (1, "oldest")):
        silver.merge_loads(
            make_raw_df(spark, SHOPS, {load_day: [(1, name, None, None)]})
        )
    assert collect_sorted_rows(silver.read()) == [
        (1, "latest", None, None, day(1), day(5))
    ]


def test_restatement_recomputes_only_dates_with_updated_orders_or_payments(
    spark, warehouse
):
    orders = {
        0: [make_order(n, n) for n in (1, 2, 3, 4, 5)],
        9: [make_order(1, 8), make_order(4, 4)],
    }
    payments = {
        0: [make_payment(n, n, n) for n in (1, 2, 3, 4, 5)],
        9: [make_payment(2, 3, 2)],
    }
    bronze_dfs = make_raw_df(spark, ORDERS, orders), make_raw_df(
        spark, PAYMENTS, payments
    )
    initial_df = build_revenue_mart(
        *[df.where(F.col("_loaded_at") < day(9)) for df in bronze_dfs]
    )
    # Set a sentinel value on the only unaffected date to verify that it is not recomputed.
    orders_with_sentinel = F.when(F.col("order_date") == january_date(5), 99).otherwise(
        F.col("orders")
    )
    mart = warehouse.table(revenue.MART)
    mart.replace(initial_df.withColumn("orders", orders_with_sentinel))

    assert collect_sorted_rows(restate(mart, *bronze_dfs, since=day(9))) == [
        (january_date(1), "removed", 1, None, 1, None),
        (january_date(2), "removed", 1, None, 2, None),
        (january_date(3), "updated", 1, 1, 3, 5),
        (january_date(8), "added", None, 1, None, 1),
    ]
    assert collect_sorted_rows(mart.read()) == collect_sorted_rows(
        build_revenue_mart(*bronze_dfs).withColumn("orders", orders_with_sentinel)
    )


@pytest.mark.parametrize("lookback_days, first_day_revenue", [(0, 1), (1, 1), (2, 11)])
def test_incremental_mart_includes_late_rows_within_lookback_window(
    spark, warehouse, lookback_days, first_day_revenue
):
    schema = f"transaction_id bigint, user_id bigint, transacted_at timestamp, amount_usd {MONEY_TYPE}"
    scores_df = empty_frame(spark, "user_id bigint, weighted_rating double")
    initial_rows = [
        (1, 1, day(1.5), Decimal(1)),
        (2, 1, day(3.5), Decimal(2)),
        (3, 1, None, Decimal(3)),
    ]
    late_rows = [
        (4, 1, day(1), Decimal(10)),
        (5, 1, day(3), Decimal(20)),
        (6, 1, day(4), Decimal(30)),
    ]
    mart = warehouse.table("mart")
    for rows in (initial_rows, initial_rows + late_rows, initial_rows + late_rows):
        update_daily_usd_revenue(
            mart, literal_frame(spark, rows, schema), scores_df, lookback_days
        )
    assert collect_sorted_rows(mart.read().select("revenue_date", "gross_revenue")) == [
        (None, 3),
        (day(1), first_day_revenue),
        (day(3), 22),
        (day(4), 30),
    ]


def test_price_history_starts_new_period_when_price_reverts(spark):
    prices = [None, None, 2.0, 2.004, 3.0, 2.0]
    loads = {
        day_offset: [(1, "", "", "", "", "", price)]
        for day_offset, price in enumerate(prices)
    }
    assert collect_sorted_rows(
        cards.build_price_history(make_raw_df(spark, CARDS, loads))
    ) == [
        (1, day(0), day(2), None),
        (1, day(2), day(4), 2),
        (1, day(4), day(5), 3),
        (1, day(5), None, 2),
    ]


def test_recommended_prices_follow_demand_within_policy_limits(spark):
    schema = (
        f"card_id int, set_name string, market_price {MONEY_TYPE}, peer_price double, "
        "units int, returned_units int"
    )
    features = [
        (1, "a", Decimal(100), 100.0, 600, 10),
        (2, "a", Decimal(100), 100.0, 500, 500),
        (3, "a", Decimal(100), 100.0, 313, 0),
        (4, "b", None, 40.0, 5, 0),
        (5, None, Decimal(-1), -1.0, 0, 0),
    ]
    policy = cards.PricingPolicy(elasticity=1, max_change=0.2, prior_units=10)
    features_df = literal_frame(spark, features, schema).withColumn(
        "rarity", F.lit("plain")
    )
    assert collect_sorted_rows(
        cards.recommend_prices(features_df, policy).select(
            "card_id", "basis", "recommended_price"
        )
    ) == [
        (1, "own_price", 120),
        (2, "own_price", 80),
        (3, "own_price", round(Decimal(100) * 323 / 311, 2)),
        (4, "peer_price", 40),
        (5, "none", None),
    ]


def test_price_factors_match_reference_window_query(spark, messy_dir):
    sql = """-- uses: pricing_features, silver_cards
        SELECT card_id, least(1.2, greatest(0.8, (kept / avg(kept) OVER peers) ^ 0.15))
        FROM (SELECT card_id, units - returned_units + 10 AS kept FROM pricing_features)
        JOIN silver_cards USING (card_id)
        WINDOW peers AS (PARTITION BY set_name, rarity)
    """
    factors_df = queries.dynamic_price_recommendation(spark, messy_dir).select(
        "card_id", "price_factor"
    )
    assert_same_rows(
        collect_sorted_rows(factors_df),
        run_sql(messy_dir, plain_sql.expand_dependencies(sql))[1],
    )
