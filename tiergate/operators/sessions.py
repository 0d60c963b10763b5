"""Gap-based sessionization that avoids sorting all of a key's events in one task.

Time is divided into fixed buckets as long as the inactivity gap, so events in the same bucket always
share a session. Events are pre-aggregated into one span per key and bucket, and only the spans are
sorted. With a 30-minute gap, a key has at most 48 spans per day regardless of its event count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiergate.functions.dates import period_number

SESSION_GAP_SECONDS = 1800


def aggregate_event_spans(
    events: DataFrame,
    key: str,
    timestamp_col: str,
    gap_seconds: int = SESSION_GAP_SECONDS,
    **measures: Column,
) -> DataFrame:
    """Compute `session_start`, `session_end`, `events` and the sums of `measures` per key and time bucket.

    Events with a null timestamp are dropped.
    """
    return (
        events.where(F.col(timestamp_col).isNotNull())
        .groupBy(key, period_number(timestamp_col, gap_seconds).alias("_slot"))
        .agg(
            F.min(timestamp_col).alias("session_start"),
            F.max(timestamp_col).alias("session_end"),
            F.count("*").alias("events"),
            *[F.sum(expr).alias(name) for name, expr in measures.items()],
        )
        .drop("_slot")
    )


def assign_session_ids(
    spans: DataFrame, key: str, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Add `session_id`, starting at 1 per key. Only inactivity longer than the gap ends a session.

    Spans may overlap or be nested.
    """
    window = Window.partitionBy(key).orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_seconds = F.unix_seconds("session_start") - F.unix_seconds(max_previous_end)
    flagged = spans.withColumn(
        "_opens", F.when(idle_seconds <= gap_seconds, 0).otherwise(1)
    )
    return flagged.withColumn("session_id", F.sum("_opens").over(window)).drop("_opens")


def merge_spans(
    spans: DataFrame, key: str, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge spans or previously computed sessions into numbered sessions, summing the other columns."""
    measures = [
        name
        for name in spans.columns
        if name not in (key, "session_start", "session_end")
    ]
    return (
        assign_session_ids(spans, key, gap_seconds)
        .groupBy(key, "session_id")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *[F.sum(name).alias(name) for name in measures],
        )
    )
