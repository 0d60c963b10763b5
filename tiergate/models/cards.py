"""Card catalogue models: price history, demand, pricing features and recommended prices."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiergate.entities import CARDS, ORDER_ITEMS, ORDERS, PAYABLE_STATUSES
from tiergate.functions.dates import utc_day
from tiergate.operators.current import cast_raw_rows
from tiergate.operators.skew import HotKeys, find_hot_keys, salted_join, with_group_sums
from tiergate.operators.slices import (
    SLICE,
    in_slices,
    aggregate_groups,
    aggregate_within_slices,
    task_count,
)

DEMAND_INPUTS = {
    ORDER_ITEMS: ["order_id", "card_id", "quantity"],
    ORDERS: ORDERS.columns,
}
DEMAND_COUNTS = ["orders", "collectors", "units", "returned_units"]
PRICING_FEATURES = [
    "card_id",
    "market_price",
    "peer_price",
    *DEMAND_COUNTS,
    "last_order_date",
]
PEER_GROUP = ("set_name", "rarity")


def build_price_history(bronze_cards: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per card and price period; the current row has a null `valid_to`.

    Each load is deduplicated by card first, so a card's window has at most one row per load.
    """
    per_load = (
        cast_raw_rows(bronze_cards, CARDS)
        .where(F.col("card_id").isNotNull())
        .groupBy("card_id", F.col(CARDS.load_column).alias("valid_from"))
        .agg(F.max(F.struct(*CARDS.columns[1:]))["market_price"].alias("market_price"))
    )
    card_window = Window.partitionBy("card_id").orderBy("valid_from")
    same_price = F.col("market_price").eqNullSafe(
        F.lag("market_price").over(card_window)
    )
    return (
        per_load.withColumn(
            "opens", (F.row_number().over(card_window) == 1) | ~same_price
        )
        .where("opens")
        .withColumn("valid_to", F.lead("valid_from").over(card_window))
        .select("card_id", "valid_from", "valid_to", "market_price")
    )


def find_hot_sales_keys(lines: DataFrame, orders: DataFrame, tasks: int) -> HotKeys:
    """Find the order, card and collector ids that would skew a shuffle over `tasks` tasks. Also accepts raw tables."""
    line_hot_keys = find_hot_keys(lines, "order_id", "card_id", tasks=tasks)
    return line_hot_keys | find_hot_keys(orders, "collector_id", tasks=tasks)


def with_demand(
    cards: DataFrame,
    lines: DataFrame,
    orders: DataFrame,
    hot: HotKeys | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add order, buyer, unit and returned unit counts and the last order date, dropping cards with a null id.

    Only lines with a positive quantity in a payable order count. `hot` is the result of `find_hot_sales_keys`
    and `tasks` is the parallelism of each large shuffle; both are computed from the inputs if omitted.
    """
    tasks = tasks or task_count([cards, lines, orders])
    hot = hot or find_hot_sales_keys(lines, orders, tasks)
    valid_lines = lines.where(
        (F.col("quantity") > 0) & F.col("card_id").isNotNull()
    ).withColumnRenamed("quantity", "units")
    if hot["order_id"]:
        sliced = in_slices(valid_lines, tasks, *valid_lines.columns)
        per_order = aggregate_groups(
            sliced, ["order_id", "card_id"], tasks, units=F.sum
        )
    else:
        # Repartition by the join key so the aggregation and the join share one shuffle.
        by_order = valid_lines.repartition(tasks, "order_id")
        per_order = by_order.groupBy("order_id", "card_id").agg(
            F.sum("units").alias("units")
        )
    payable = orders.where(F.col("status").isin(*PAYABLE_STATUSES)).select(
        "order_id",
        "collector_id",
        utc_day("order_ts").alias("order_date"),
        (F.col("status") == "returned").alias("returned"),
    )
    demand = _aggregate_card_demand(
        salted_join(per_order, payable, "order_id", hot["order_id"], "inner", tasks),
        hot,
        tasks,
    )
    valid_cards = cards.where(F.col("card_id").isNotNull())
    return salted_join(valid_cards, demand, "card_id", hot=[], tasks=tasks).fillna(
        0, DEMAND_COUNTS
    )


def with_peer_price(cards: DataFrame, tasks: int | None = None) -> DataFrame:
    """Add the mean price per set and rarity, dropping cards with a null id. `tasks` sets the parallelism."""
    price = F.col("market_price")
    totals = with_group_sums(
        cards.where(F.col("card_id").isNotNull()),
        PEER_GROUP,
        "card_id",
        tasks,
        peer_total=price,
        priced_peers=price.isNotNull().cast("int"),
    )
    peer_price = F.try_divide(F.col("peer_total").cast("double"), "priced_peers")
    return totals.select(*cards.columns, peer_price.alias("peer_price"))


@dataclass(frozen=True)
class PricingPolicy:
    """Parameters that control how strongly prices respond to demand.

    A card with twice the net units of its average peer costs 2 ** `elasticity` times as much, capped
    by `max_change`. `prior_units` is added to both unit counts to smooth the ratio at low sales volumes.
    """

    elasticity: float = 0.15
    max_change: float = 0.2
    prior_units: float = 10.0


def recommend_prices(
    features: DataFrame,
    policy: PricingPolicy = PricingPolicy(),
    tasks: int | None = None,
) -> DataFrame:
    """Recommend a price per card by scaling its market price, or peer price as a fallback, by relative demand.

    Demand is units sold net of returns, relative to the mean for the card's set and rarity. A card
    with no positive price on either basis gets a null recommendation. `tasks` sets the parallelism.
    """
    net_units = F.col("units") - F.col("returned_units")
    totals = with_group_sums(
        features, PEER_GROUP, "card_id", tasks, peer_units=net_units, peers=F.lit(1)
    )
    mean_peer_units = F.col("peer_units") / F.col("peers")
    demand_index = (net_units + policy.prior_units) / (
        mean_peer_units + policy.prior_units
    )
    factor = F.least(
        F.greatest(
            F.pow(demand_index, policy.elasticity), F.lit(1 - policy.max_change)
        ),
        F.lit(1 + policy.max_change),
    )
    has_price = F.col("market_price") > 0
    has_peer_price = F.col("peer_price") > 0
    base_price = F.when(has_price, F.col("market_price")).when(
        has_peer_price, F.col("peer_price")
    )
    price = F.when(base_price.isNotNull(), F.greatest(base_price * factor, F.lit(0.01)))
    return totals.select(
        "card_id",
        "market_price",
        F.when(has_price, "own_price")
        .when(has_peer_price, "peer_price")
        .otherwise("none")
        .alias("basis"),
        demand_index.alias("demand_index"),
        factor.alias("price_factor"),
        price.cast("decimal(12,2)").alias("recommended_price"),
    )


def _aggregate_card_demand(sales: DataFrame, hot: HotKeys, tasks: int) -> DataFrame:
    """Aggregate `sales` (one row per order and card) by card, shuffling the sales rows only once.

    Sales are sliced by card, so distinct buyers can be counted within a slice. Hot cards are salted by buyer to keep
    the counts additive. Their hot and null buyers are also salted by order, and hot buyers are deduplicated at the end.
    """
    hot_cards = [card for card in hot["card_id"] if card is not None]
    is_hot_card = F.col("card_id").isin(*hot_cards)
    collector = F.col("collector_id")
    is_hot_pair = is_hot_card & (
        collector.isNull() | collector.isin(*hot["collector_id"])
    )
    sliced = in_slices(
        sales,
        tasks,
        "card_id",
        F.when(is_hot_card, collector),
        F.when(is_hot_pair, F.col("order_id")),
    )

    keys = ["card_id", "collector_id"]
    aggs = {
        "orders": F.sum,
        "units": F.sum,
        "returned_units": F.sum,
        "last_order_date": F.max,
    }
    card_aggs = dict.fromkeys(DEMAND_COUNTS, F.sum) | aggs
    measures = sliced.withColumns(
        {
            "orders": F.lit(1),
            "returned_units": F.when(F.col("returned"), F.col("units")),
        }
    )
    per_collector = aggregate_within_slices(
        measures.withColumnRenamed("order_date", "last_order_date"), keys, **aggs
    )
    buyers = per_collector.withColumn("collectors", collector.isNotNull().cast("int"))
    if not hot_cards:
        return aggregate_groups(buyers, ["card_id"], tasks, **card_aggs)

    buyers = buyers.withColumn("hot_collector", F.when(is_hot_pair, collector))
    subtotals = aggregate_groups(
        buyers, ["card_id", "hot_collector"], tasks, **card_aggs
    )
    return (
        subtotals.withColumn(
            "collectors",
            F.when(F.isnull("hot_collector"), F.col("collectors")).otherwise(1),
        )
        .repartition(tasks, "card_id")
        .groupBy("card_id")
        .agg(*[agg_func(name).alias(name) for name, agg_func in card_aggs.items()])
    )
