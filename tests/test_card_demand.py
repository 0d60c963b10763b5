"""Tests that card demand shuffles sales once and keeps exact counts and balanced partitions with hot keys."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import day, collect_sorted_rows
from tiergate.models import cards
from tiergate.operators import skew
from tiergate.operators.slices import in_slices
from tiergate.sources.literals import literal_frame

NUM_TASKS = 20


def make_skewed_marketplace(spark, n_rows: int, hot_collector_id: int | None):
    """Build cards, order items and orders where card 0 has half of the orders and one collector has a third."""
    order_id = F.col("order_id")
    ids_df = spark.range(n_rows).toDF("order_id")
    items_df = ids_df.withColumns(
        {
            "card_id": F.when(order_id % 2 == 0, 0).otherwise(order_id),
            "quantity": F.lit(1),
        }
    )
    collector_id = F.when(order_id % 3 == 0, hot_collector_id).otherwise(order_id)
    orders_df = ids_df.withColumns(
        {
            "collector_id": collector_id,
            "order_ts": F.lit(day(0)),
            "status": F.lit("shipped"),
        }
    )
    return spark.range(n_rows).toDF("card_id"), items_df, orders_df


def test_sales_are_shuffled_once_after_join(spark, setting, capsys):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    cards.with_demand(*make_skewed_marketplace(spark, 60, 3), tasks=NUM_TASKS).explain(
        "formatted"
    )
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert (
        sum(
            "card_id" in columns and "collector_id" in columns
            for columns in exchange_inputs
        )
        == 1
    )


@pytest.mark.parametrize("main_buyer, collectors", [(3, 2001), (None, 2000)])
def test_hot_card_and_buyer_keep_partitions_balanced_and_counts_exact(
    spark, monkeypatch, main_buyer, collectors
):
    sliced_dfs = []

    def in_slices_spy(*args):
        sliced_dfs.append(in_slices(*args))
        return sliced_dfs[-1]

    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 100)
    monkeypatch.setattr(cards, "in_slices", in_slices_spy)
    demand_df = cards.with_demand(
        *make_skewed_marketplace(spark, 6000, main_buyer), tasks=NUM_TASKS
    )
    assert collect_sorted_rows(demand_df)[0] == (
        0,
        3000,
        collectors,
        3000,
        0,
        day(0).date(),
    )
    rows_per_partition = Counter(
        sliced_dfs[-1].select(F.spark_partition_id()).collect()
    )
    assert max(rows_per_partition.values()) < 1.5 * 6000 / NUM_TASKS


def test_hot_key_threshold_drops_when_tasks_exceed_shuffle_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 10)
    df = spark.range(5000).select(
        F.when(F.col("id") % 100 == 0, 0).otherwise(F.col("id")).alias("key")
    )
    assert skew.find_hot_keys(df, "key") == {"key": []}
    assert skew.find_hot_keys(df, "key", tasks=50) == {"key": [0]}


@pytest.mark.parametrize(
    "hot_orders, hot_cards, hot_collectors",
    [([], [], []), ([], [1], []), ([1, None], [1, None], [7, 8, None])],
)
def test_hot_keys_do_not_affect_counts_with_nulls_and_duplicates(
    spark, hot_orders, hot_cards, hot_collectors
):
    cards_df = literal_frame(spark, [(1,), (2,), (3,), (4,), (None,)], "card_id bigint")
    sold_items = [
        (1, 1, 1),
        (1, 1, 1),
        (2, 1, 3),
        (3, 1, 1),
        (4, 1, 1),
        (5, 1, 1),
        (1, 2, 1),
        (2, 2, 1),
        (4, 3, 1),
    ]
    ignored_items = [
        (None, 1, 1),
        (1, None, 1),
        (3, 2, 0),
        (3, 2, None),
        (6, 4, 1),
        (99, 4, 1),
    ]
    items_df = literal_frame(
        spark,
        sold_items + ignored_items,
        "order_id bigint, card_id bigint, quantity int",
    )
    orders = [
        (1, 7, day(1), "completed"),
        (2, 7, day(2), "returned"),
        (3, 8, day(3), "shipped"),
        (4, None, None, "shipped"),
        (5, 9, day(0), "shipped"),
        (6, 9, day(9), None),
        (None, 9, day(9), "shipped"),
    ]
    orders_df = literal_frame(
        spark,
        orders,
        "order_id bigint, collector_id bigint, order_ts timestamp, status string",
    )
    hot_keys = {
        "order_id": hot_orders,
        "card_id": hot_cards,
        "collector_id": hot_collectors,
    }
    assert collect_sorted_rows(
        cards.with_demand(cards_df, items_df, orders_df, hot_keys, 5)
    ) == [
        (1, 5, 3, 8, 3, day(3).date()),
        (2, 2, 1, 2, 1, day(2).date()),
        (3, 1, 0, 1, 0, None),
        (4, 0, 0, 0, 0, None),
    ]
