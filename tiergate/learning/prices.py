"""Predict prices for newly listed cards from the attributes and demand of existing cards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiergate.learning.regression import category_words, fit_and_predict
from tiergate.models.cards import DEMAND_COUNTS
from tiergate.sources.scratch import materialize

FEATURE_COLUMNS = ("set_name", "rarity", "card_type")


def predict_new_card_prices(cards: DataFrame, is_new: Column) -> DataFrame:
    """Return a `predicted_price` for each new card. `cards` must include the demand counts.

    Rarity, set and variant have multiplicative effects on price, so the model is log-linear. It is
    trained on existing cards with a positive price, so new card prices never leak into training.
    """
    name_tokens = F.split(F.coalesce("card_name", F.lit("")), " ")
    # Bucket the demand counts on a log scale.
    demand_tokens = F.array(
        *[
            F.concat_ws(" ", F.lit(name), F.floor(F.log1p(name)))
            for name in DEMAND_COUNTS
        ]
    )
    examples = materialize(
        cards.select(
            "card_id",
            "market_price",
            is_new.alias("is_new"),
            F.concat(
                *map(category_words, FEATURE_COLUMNS), demand_tokens, name_tokens
            ).alias("words"),
        ),
        "cards",
    )
    train_df = examples.where(~F.col("is_new") & (F.col("market_price") > 0))
    predictions = fit_and_predict(
        train_df.withColumn("label", F.log("market_price")), examples.where("is_new")
    )
    return predictions.select(
        "card_id", "market_price", F.exp("prediction").alias("predicted_price")
    )
