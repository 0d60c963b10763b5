"""Named queries that train a model on raw table data before a cutoff and score the remaining rows."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiergate.entities import CARDS, ORDER_ITEMS, ORDERS, REVIEWS
from tiergate.functions.dates import utc
from tiergate.learning.prices import predict_new_card_prices
from tiergate.learning.ratings import predict_ratings
from tiergate.learning.volume import forecast_volume
from tiergate.models.cards import DEMAND_INPUTS, find_hot_sales_keys, with_demand
from tiergate.operators.current import deduplicate_by_key, cast_raw_rows
from tiergate.sources.dataset import Dataset


def card_price_model(
    spark: SparkSession, data_dir: str, new_from: datetime = utc("2024-05-01")
) -> DataFrame:
    """Predict a price for each card first listed on or after `new_from`."""
    dataset = Dataset(spark, data_dir)
    card_versions = cast_raw_rows(dataset.raw(CARDS), CARDS)
    n_tasks = dataset.task_count([CARDS, *DEMAND_INPUTS])
    silver = dataset.current_slices(DEMAND_INPUTS, n_tasks)
    cards = with_demand(
        deduplicate_by_key(
            card_versions, CARDS.key, listed_at=F.min(CARDS.load_column)
        ),
        silver[ORDER_ITEMS],
        silver[ORDERS],
        find_hot_sales_keys(dataset.raw(ORDER_ITEMS), dataset.raw(ORDERS), n_tasks),
        n_tasks,
    )
    return predict_new_card_prices(cards, F.col("listed_at") >= new_from)


def review_rating_model(
    spark: SparkSession, data_dir: str, trained_before: datetime = utc("2024-05-01")
) -> DataFrame:
    """Predict ratings from text for reviews outside the training period or without a valid rating."""
    return predict_ratings(Dataset(spark, data_dir).current(REVIEWS), trained_before)


def order_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 6, 1),
    days: int = 30,
) -> DataFrame:
    """Forecast daily orders with prediction intervals and flag days whose actual count falls outside them."""
    return forecast_volume(
        Dataset(spark, data_dir).current(ORDERS, "order_ts"), first_day, days
    )
