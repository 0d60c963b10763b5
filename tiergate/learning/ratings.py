"""Predict ratings from review text, for reviews with a missing or invalid rating."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiergate.learning.regression import fit_and_predict
from tiergate.models.users import HIGHEST_RATING, LOWEST_RATING
from tiergate.sources.scratch import materialize

# Matches a sequence of letters, marks and digits in any script, or a single symbol such as an emoji.
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+|\p{So}"

REG_PARAM = 0.05


def predict_ratings(reviews: DataFrame, trained_before: datetime) -> DataFrame:
    """Return a `predicted_rating` for every review that has text and is not in the training set.

    The model is trained on reviews with a valid rating created before `trained_before`, using
    normalized term frequencies as features.
    """
    valid_rating = F.when(
        F.col("rating").between(LOWEST_RATING, HIGHEST_RATING), F.col("rating")
    )
    is_training = F.coalesce(
        valid_rating.isNotNull() & (F.col("created_at") < trained_before), F.lit(False)
    )
    examples = materialize(
        reviews.where(
            F.col("review_id").isNotNull() & (F.col("review_text") != "")
        ).select(
            "review_id",
            valid_rating.alias("rating"),
            is_training.alias("teaches"),
            F.regexp_extract_all("review_text", F.lit(_WORD_PATTERN), 0).alias("words"),
        ),
        "reviews",
    )
    predictions = fit_and_predict(
        examples.where("teaches").withColumn("label", F.col("rating")),
        examples.where(~F.col("teaches")),
        as_shares=True,
        penalty=REG_PARAM,
        fallback=(LOWEST_RATING + HIGHEST_RATING) / 2,
    )
    return predictions.select(
        "review_id", "rating", F.col("prediction").alias("predicted_rating")
    )
