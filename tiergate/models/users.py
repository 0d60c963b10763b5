"""Models with one row per user or per user session."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiergate.entities import REVIEWS
from tiergate.functions.dates import utc_day
from tiergate.functions.money import TOTAL_TYPE, USD_TOTAL_TYPE, coalesce_zero
from tiergate.models.usd_revenue import convert_to_usd
from tiergate.operators.current import deduplicate_by_key, typed_column
from tiergate.operators.sessions import (
    SESSION_GAP_SECONDS,
    aggregate_event_spans,
    merge_spans,
    assign_session_ids,
)

LOWEST_RATING, HIGHEST_RATING = 1, 5
WRITTEN_REVIEW_WEIGHT = 2


def sessions(
    transactions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return each user's sessions, numbered chronologically, with event count and unconverted revenue."""
    spans = aggregate_event_spans(
        transactions,
        "user_id",
        "transacted_at",
        gap_seconds,
        session_revenue=F.col("amount"),
    )
    merged = merge_spans(spans, "user_id", gap_seconds)
    return merged.drop("session_end").withColumn(
        "session_revenue", F.col("session_revenue").cast(TOTAL_TYPE)
    )


def assign_review_weights(stg_reviews: DataFrame) -> DataFrame:
    """Return `user_id`, `rating` and `weight` for each review; reviews with text count double."""
    return stg_reviews.select("user_id", "rating", _review_weight())


def assign_raw_review_weights(reviews_raw: DataFrame) -> DataFrame:
    """Deduplicate and weight raw reviews without lower-casing or shuffling the review text.

    Equivalent to `assign_review_weights` on the staged rows. Breaking ties by weight gives the same
    result as breaking them by text, since non-empty text sorts above empty or null text.
    """
    key, user_id, rating = (
        typed_column(reviews_raw, REVIEWS, name) for name in REVIEWS.columns[:3]
    )
    versions = reviews_raw.select(
        key, REVIEWS.load_column, user_id, rating, _review_weight()
    )
    return deduplicate_by_key(versions, REVIEWS.key).select(
        "user_id", "rating", "weight"
    )


def compute_user_scores(weighted_reviews: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the weighted average rating per known user, ignoring reviews with an invalid rating."""
    return (
        weighted_reviews.where(F.col("rating").between(LOWEST_RATING, HIGHEST_RATING))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("reviews"),
            F.sum("weight").alias("total_weight"),
            (F.sum(F.col("weight") * F.col("rating")) / F.sum("weight")).alias(
                "weighted_rating"
            ),
        )
        .join(users.select("user_id"), "user_id", "left_semi")
    )


def activity(users: DataFrame, transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Build the user dimension: counts, first and last activity and USD spend, including inactive users.

    Session time buckets never cross midnight, so the same spans yield both sessions and active days.
    """
    converted = convert_to_usd(transactions, rates, keep_unlisted=True)
    spans = aggregate_event_spans(
        converted, "user_id", "transacted_at", revenue_usd=F.col("amount_usd")
    )
    user_metrics = (
        assign_session_ids(spans, "user_id")
        .groupBy("user_id")
        .agg(
            F.sum("events").alias("transactions"),
            F.count_distinct(utc_day("session_start")).alias("active_days"),
            F.max("session_id").alias("sessions"),
            F.min("session_start").alias("first_seen"),
            F.max("session_end").alias("last_seen"),
            F.sum("revenue_usd").alias("revenue_usd"),
        )
    )
    return (
        users.where(F.col("user_id").isNotNull())
        .select("user_id", "country")
        .join(user_metrics, "user_id", "left")
        .fillna(0, ["transactions", "active_days", "sessions"])
        .withColumn("revenue_usd", coalesce_zero(F.col("revenue_usd"), USD_TOTAL_TYPE))
    )


def _review_weight() -> Column:
    return (
        F.when(F.trim("review_text") != "", WRITTEN_REVIEW_WEIGHT)
        .otherwise(1)
        .alias("weight")
    )
