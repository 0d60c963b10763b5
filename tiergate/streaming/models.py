"""Daily revenue and user sessions, updated incrementally from a stream of raw transactions."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiergate.entities import TRANSACTIONS
from tiergate.functions.dates import utc_day
from tiergate.functions.money import (
    MONEY_TYPE,
    RATE_TYPE,
    USD_TOTAL_TYPE,
    coalesce_zero,
)
from tiergate.operators.current import (
    get_old_and_new_versions,
    deduplicate_by_key,
    typed_column,
    cast_raw_rows,
)
from tiergate.operators.sessions import (
    SESSION_GAP_SECONDS,
    aggregate_event_spans,
    merge_spans,
)
from tiergate.operators.upsert import (
    IDS_PER_RANGE,
    KeyedTable,
    id_range_partition,
    time_range_partition,
)
from tiergate.sources.scratch import materialize
from tiergate.sources.warehouse import Warehouse
from tiergate.streaming.job import StreamJob


class LiveDailyRevenue(StreamJob):
    """Aggregates USD revenue by day and currency, handling replays, corrections and late data.

    The job stores each transaction's current version with the exchange rate applied to it. Each batch
    retracts the contributions of superseded versions and adds the new ones, leaving other days unchanged.
    """

    def __init__(
        self, warehouse: Warehouse, rates: DataFrame, ids_per_range: int = IDS_PER_RANGE
    ):
        super().__init__(warehouse.table("counted_transactions"))
        self.rates = rates
        self.counted = KeyedTable(
            self.table,
            "transaction_id bigint, _ingested_at timestamp, user_id bigint, transacted_at timestamp, "
            f"amount {MONEY_TYPE}, currency string, rate_to_usd {RATE_TYPE}",
            id_range_partition(TRANSACTIONS.key, ids_per_range),
            lambda versions_df: deduplicate_by_key(versions_df, TRANSACTIONS.key),
        )
        self.totals = KeyedTable(
            warehouse.table("live_daily_revenue"),
            f"revenue_date date, currency string, transactions bigint, revenue_usd {USD_TOTAL_TYPE}",
            merge=_sum_by_day,
        )

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return cast_raw_rows(raw_df, TRANSACTIONS)

    def apply(self, batch_df: DataFrame, write_id: str) -> None:
        partitions = self.counted.partitions_of(batch_df)
        incoming_df = batch_df.join(self.rates, "currency", "left").select(
            *batch_df.columns, "rate_to_usd"
        )
        existing_df = self.counted.read(partitions).withColumn("known", F.lit(True))
        versions_df = get_old_and_new_versions(
            existing_df.unionByName(incoming_df, allowMissingColumns=True),
            TRANSACTIONS.key,
            "known",
        )
        changed_df = versions_df.where(~F.col("old").eqNullSafe(F.col("new")))
        deltas_df = changed_df.select(
            F.inline(F.array(_revenue_delta("old", -1), _revenue_delta("new", 1)))
        )
        self.totals.upsert(deltas_df.where("listed").drop("listed"), write_id)
        self.counted.upsert(incoming_df, write_id, partitions)

    def read(self) -> DataFrame:
        return self.totals.read()


class LiveUserSessions(StreamJob):
    """Sessionizes user events with a 30-minute gap. A late event can extend a session or merge two.

    The job stores processed events so that replays and amount corrections are not counted again.
    Sessions are partitioned by the `period` they end in. Partitions that end more than a session gap
    before a batch's earliest event are pruned.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        period: timedelta = timedelta(days=1),
        ids_per_range: int = IDS_PER_RANGE,
    ):
        super().__init__(warehouse.table("session_events"))
        self.periods_per_gap = math.ceil(SESSION_GAP_SECONDS / period.total_seconds())
        self.events = KeyedTable(
            self.table,
            "transaction_id bigint, user_id bigint, transacted_at timestamp",
            id_range_partition(TRANSACTIONS.key, ids_per_range),
        )
        self.sessions = KeyedTable(
            warehouse.table("live_user_sessions"),
            "user_id bigint, session_start timestamp, session_end timestamp, events bigint",
            time_range_partition("session_end", period),
            lambda spans_df: merge_spans(spans_df, "user_id").drop("session_id"),
        )

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return raw_df.select(
            *[
                typed_column(raw_df, TRANSACTIONS, name)
                for name in self.events.empty.columns
            ]
        )

    def apply(self, batch_df: DataFrame, write_id: str) -> None:
        events_df = batch_df.dropna(subset=["user_id", "transacted_at"])
        event_partitions = self.events.partitions_of(events_df)
        new_events_df = materialize(
            self.events.unseen(events_df, event_partitions), "events"
        )
        spans_df = aggregate_event_spans(new_events_df, "user_id", "transacted_at")
        if span_partitions := self.sessions.partitions_of(spans_df):
            candidate_partitions = self.sessions.partitions_from(
                min(map(int, span_partitions)) - self.periods_per_gap
            )
            self.sessions.upsert(
                spans_df, write_id, span_partitions | candidate_partitions
            )
            self.events.add(new_events_df, event_partitions)

    def read(self) -> DataFrame:
        return self.sessions.read()


def _revenue_delta(version_col: str, sign: int) -> Column:
    """Return a transaction version's contribution to its daily totals. A negative `sign` retracts it."""
    version = F.col(version_col)
    amount_usd = coalesce_zero(
        version["amount"] * version["rate_to_usd"], USD_TOTAL_TYPE
    )
    return F.struct(
        utc_day(version["transacted_at"]).alias("revenue_date"),
        version["currency"].alias("currency"),
        F.lit(sign).cast("bigint").alias("transactions"),
        (amount_usd if sign > 0 else -amount_usd).alias("revenue_usd"),
        version["rate_to_usd"].isNotNull().alias("listed"),
    )


def _sum_by_day(entries: DataFrame) -> DataFrame:
    totals_df = entries.groupBy("revenue_date", "currency").agg(
        F.sum("transactions").alias("transactions"),
        F.sum("revenue_usd").cast(USD_TOTAL_TYPE).alias("revenue_usd"),
    )
    return totals_df.where(F.col("transactions") > 0)
