"""Denormalized order line fact table for analysts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiergate.entities import CARDS, COLLECTORS, ORDER_ITEMS, ORDERS, SHOPS, Entity
from tiergate.functions.dates import utc_day
from tiergate.operators.skew import HotKeys, salted_join


def denormalize_order_lines(
    silver: Mapping[Entity, DataFrame], hot_keys: Mapping[Entity, HotKeys]
) -> DataFrame:
    """Return exactly one row per order line, left-joined to its order, card, shop and buyer.

    `hot_keys` holds the skewed foreign keys of orders and order lines. Shops and buyers are joined to
    orders first, because there are fewer orders than lines.
    """
    shops = silver[SHOPS].select("shop_id", "shop_name")
    buyers = silver[COLLECTORS].select(
        "collector_id", F.col("state").alias("collector_state")
    )
    cards = silver[CARDS].select("card_id", "card_name", "rarity", "market_price")

    orders = silver[ORDERS].select(
        "order_id",
        "collector_id",
        "shop_id",
        utc_day("order_ts").alias("order_date"),
        "status",
    )
    for parent_df, join_key in ((buyers, "collector_id"), (shops, "shop_id")):
        orders = salted_join(
            orders, parent_df, join_key, hot_keys[ORDERS][join_key]
        ).drop(join_key)

    lines = silver[ORDER_ITEMS].select(
        "order_item_id", "order_id", "card_id", "quantity"
    )
    for parent_df, join_key in ((orders, "order_id"), (cards, "card_id")):
        lines = salted_join(lines, parent_df, join_key, hot_keys[ORDER_ITEMS][join_key])

    return lines.select(
        "order_item_id",
        "order_id",
        "card_id",
        "quantity",
        "order_date",
        "status",
        "card_name",
        "rarity",
        "shop_name",
        "collector_state",
        (F.col("quantity") * F.col("market_price")).alias("market_value"),
    )
