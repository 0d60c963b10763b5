"""Tests for the ML models, covering holdout accuracy and data leakage."""

from __future__ import annotations

import math
from decimal import Decimal
from statistics import fmean

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tests.support import day, collect_sorted_rows, run_sql
from tiergate import plain_sql
from tiergate.entities import CARDS, REVIEWS
from tiergate.learning import queries
from tiergate.learning.prices import predict_new_card_prices
from tiergate.learning.ratings import predict_ratings
from tiergate.learning.volume import forecast_volume
from tiergate.models.cards import DEMAND_COUNTS
from tiergate.sources.literals import literal_frame


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data_dir(data_root, request) -> str:
    return str(data_root / request.param)


def query_scalar(data_dir: str, sql: str) -> float:
    return float(run_sql(data_dir, plain_sql.expand_dependencies(sql))[1][0][0])


def test_price_model_outperforms_median_baseline(spark, data_dir):
    sql = """-- uses: silver_cards
        SELECT median(market_price) FROM silver_cards
        WHERE market_price > 0
            AND card_id IN (SELECT card_id FROM bronze_cards WHERE _loaded_at < '2024-05-01 00:00:00+00')
    """
    median_price = query_scalar(data_dir, sql)
    cards = [
        c
        for c in queries.card_price_model(spark, data_dir).collect()
        if (c.market_price or 0) > 0
    ]
    log_mae = fmean(
        abs(math.log(card.predicted_price / float(card.market_price))) for card in cards
    )
    assert log_mae <= 0.6 * fmean(
        abs(math.log(median_price / float(card.market_price))) for card in cards
    )


def test_rating_model_outperforms_mean_baseline(spark, data_dir):
    sql = """-- uses: stg_reviews
        SELECT avg(rating) FROM stg_reviews
        WHERE review_id NOTNULL AND review_text != '' AND rating BETWEEN 1 AND 5 AND created_at < '2024-05-01'
    """
    mean_rating = query_scalar(data_dir, sql)
    rated_reviews = (
        queries.review_rating_model(spark, data_dir)
        .where("rating IS NOT NULL")
        .collect()
    )
    mae = fmean(
        abs(review.predicted_rating - review.rating) for review in rated_reviews
    )
    assert mae <= 0.8 * fmean(
        abs(mean_rating - review.rating) for review in rated_reviews
    )


def test_june_forecast_outperforms_mean_baseline_with_adequate_interval_coverage(
    spark, data_dir
):
    sql = """-- uses: stg_orders
        SELECT count(*) / count(DISTINCT order_date) FROM stg_orders WHERE order_date < '2024-06-01'
    """
    mean_orders = query_scalar(data_dir, sql)
    forecast = queries.order_volume_forecast(spark, data_dir).collect()
    assert fmean(abs(d.expected - d.orders) for d in forecast) <= 0.75 * fmean(
        abs(mean_orders - d.orders) for d in forecast
    )
    assert sum(d.flagged for d in forecast) <= 9
    assert fmean(d.high_bound - d.low_bound for d in forecast) <= fmean(
        d.expected for d in forecast
    )


@pytest.mark.parametrize("tables", ["messy_dir", "empty_dir"])
def test_predictions_stay_in_range_for_messy_or_empty_input(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert all(
        0 < price < math.inf
        for *_, price in collect_sorted_rows(queries.card_price_model(spark, data_dir))
    )
    assert all(
        1 <= rating <= 5
        for *_, rating in collect_sorted_rows(
            queries.review_rating_model(spark, data_dir)
        )
    )
    forecast = queries.order_volume_forecast(spark, data_dir).collect()
    assert len(forecast) == 30 and all(
        0 <= d.low_bound <= d.expected <= d.high_bound < math.inf for d in forecast
    )


def test_price_model_uses_card_attributes_without_target_leakage(spark):
    train_rows = [("plain", 1), ("foil", 10)] * 20
    holdout_rows = [
        ("foil", 9999),
        ("foil", None),
        ("plain", 9999),
        ("unheard of", 5),
        (None, 5),
    ]
    rows = [
        (n, None, None, None, category, None, p and Decimal(p))
        for n, (category, p) in enumerate(train_rows + holdout_rows)
    ]
    cards_df = literal_frame(spark, rows, CARDS.clean_schema).withColumns(
        dict.fromkeys(DEMAND_COUNTS, F.lit(0))
    )
    prices = [
        price
        for *_, price in collect_sorted_rows(
            predict_new_card_prices(cards_df, F.col("card_id") >= len(train_rows))
        )
    ]
    assert prices == pytest.approx([10, 10, 1, math.sqrt(10), math.sqrt(10)], rel=0.05)


def test_rating_model_uses_full_text_without_target_leakage(spark):
    # Synthetic reviews.
    train_rows = [(5, "great card", day(0)), (1, "bent card", day(0))] * 20
    holdout_rows = [
        (1, "great card", day(9)),
        (7, "great card", day(0)),
        (5, "? " * 20_000 + "bent card", None),
    ]
    reviews_df = literal_frame(
        spark,
        [(n, 1, *row) for n, row in enumerate(train_rows + holdout_rows)],
        REVIEWS.clean_schema,
    )
    _, ratings, predictions = zip(
        *collect_sorted_rows(predict_ratings(reviews_df, trained_before=day(5)))
    )
    assert ratings == (1, None, 5)
    assert predictions[0] == predictions[1] > 4 and predictions[2] < 2


def forecast_week(spark, counts_by_day: dict[int, int]) -> list[Row]:
    """Return the forecast for days 91 to 97 from the given daily order counts."""
    daily_df = literal_frame(
        spark,
        [(day(n + 0.5), c) for n, c in counts_by_day.items()],
        "order_ts timestamp, n int",
    )
    orders_df = daily_df.withColumn("copy", F.explode(F.sequence(F.lit(1), "n")))
    return forecast_volume(orders_df, day(91).date(), 7).orderBy("order_date").collect()


def test_forecast_captures_trend_and_weekly_seasonality_despite_outlier(spark):
    def baseline_volume(day_offset: int) -> int:
        return (100 + day_offset) * (2 if day_offset % 7 == 5 else 1)

    forecast = forecast_week(
        spark, {n: baseline_volume(n) for n in range(98)} | {80: 2000, 93: 20}
    )
    assert [d.expected for d in forecast] == pytest.approx(
        [baseline_volume(n) for n in range(91, 98)], rel=0.05
    )
    assert [d.order_date for d in forecast if d.flagged] == [day(93).date()]


def test_forecast_does_not_flag_small_deviations_at_high_volume(spark):
    forecast = forecast_week(
        spark, dict.fromkeys(range(70, 98), 20_000) | {92: 19_000, 93: 15_000}
    )
    assert [d.order_date for d in forecast if d.flagged] == [day(93).date()]


def test_price_model_learns_infrequent_rarities_despite_high_cardinality_names(spark):
    price_by_rarity = {"plain": 1, "gilded": 50, "relic": 500}
    rarities = ["plain"] * 12_000 + ["gilded", "relic"] * 4
    train_rows = [(n, f"name{n % 6000}", rarity) for n, rarity in enumerate(rarities)]
    holdout_rows = [
        (-n, "unheard", rarity) for n, rarity in enumerate(price_by_rarity, 1)
    ]
    rows = [
        (*card, "set", "type", Decimal(price_by_rarity[card[2]]))
        for card in train_rows + holdout_rows
    ]
    schema = "card_id long, card_name string, rarity string, set_name string, card_type string, market_price decimal"
    cards_df = literal_frame(spark, rows, schema).withColumns(
        dict.fromkeys(DEMAND_COUNTS, F.lit(0))
    )
    for card in predict_new_card_prices(cards_df, F.col("card_id") < 0).collect():
        assert card.predicted_price == pytest.approx(float(card.market_price), rel=0.3)


def test_rating_model_learns_rare_word_in_large_vocabulary(spark):
    positive_reviews = [(n, 5, f"word{n % 6000}", day(0)) for n in range(24_000)]
    rows = [
        *positive_reviews,
        *[(-n, 1, "counterfeit", day(0)) for n in (2, 3, 4)],
        (-1, None, "counterfeit", day(9)),
    ]
    reviews_df = literal_frame(
        spark,
        rows,
        "review_id long, rating int, review_text string, created_at timestamp",
    )
    assert predict_ratings(reviews_df, day(1)).first().predicted_rating < 2.5
