"""Streaming data quality checks for orders and payments."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiergate.operators.current import deduplicate_by_key
from tiergate.operators.narrowing import narrow_to_keys
from tiergate.operators.reshape import union_all
from tiergate.operators.skew import find_hot_keys, salted_join
from tiergate.operators.upsert import (
    IDS_PER_RANGE,
    KeyedTable,
    id_range_partition,
    time_range_partition,
)
from tiergate.quality.checks import exceeds_percentage
from tiergate.sources.scratch import materialize
from tiergate.sources.warehouse import Warehouse
from tiergate.streaming.job import StreamJob

PAYMENT_EVENT_COLUMNS = ["payment_id", "order_id", "loaded_at"]


class OrphanPaymentMonitor(StreamJob):
    """Alerts on each payment whose order was not loaded before it or within `grace_period` after it.

    Either stream may lag, so an alert is written immediately and retracted if an order loaded by the
    deadline is processed later. The job stores each order's earliest load time.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        grace_period: timedelta = timedelta(hours=24),
        ids_per_range: int = IDS_PER_RANGE,
    ):
        super().__init__(warehouse.table("orphan_payment_alerts"))
        self.patience = grace_period
        order_partition = id_range_partition("order_id", ids_per_range)
        self.alerts = KeyedTable(
            self.table,
            "payment_id bigint, order_id bigint, loaded_at timestamp",
            order_partition,
        )
        self.arrivals = KeyedTable(
            warehouse.table("order_arrivals"),
            "order_id bigint, arrived_at timestamp",
            order_partition,
            _get_first_arrival_times,
        )

    def prepare(self, payments: DataFrame, orders: DataFrame) -> DataFrame:
        streams = [
            payments.select(
                "payment_id", "order_id", F.col("_loaded_at").alias("loaded_at")
            ),
            orders.select("order_id", F.col("_loaded_at").alias("arrived_at")),
        ]
        return union_all(streams).where(F.col("order_id").isNotNull())

    def apply(self, batch_df: DataFrame, write_id: str) -> None:
        partitions = self.arrivals.partitions_of(batch_df)
        self.arrivals.upsert(
            batch_df.select("order_id", "arrived_at").dropna(), write_id, partitions
        )
        payments_df = union_all(
            [batch_df.where(F.isnotnull("loaded_at")), self.alerts.read(partitions)]
        ).select(*PAYMENT_EVENT_COLUMNS)
        hot_keys = find_hot_keys(payments_df, "order_id")["order_id"]
        joined_df = salted_join(
            payments_df.distinct(), self.arrivals.read(partitions), "order_id", hot_keys
        )
        is_orphan = F.coalesce(
            F.col("arrived_at") > F.col("loaded_at") + self.patience, F.lit(True)
        )
        self.alerts.rewrite(
            partitions,
            joined_df.where(is_orphan).select(*PAYMENT_EVENT_COLUMNS),
            write_id,
        )

    def read(self) -> DataFrame:
        return self.alerts.read()


class OrderQualityMonitor(StreamJob):
    """Writes one audit row per order load, covering null ids, duplicate ids and the unknown-collector rate.

    A load may span batches, so the job stores counts per load and id, partitioned by `period`. Each batch
    recomputes the audit rows for the affected partitions. Collectors are read only once, at startup.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        collectors: DataFrame,
        max_orphan_pct: Decimal = Decimal("1.5"),
        period: timedelta = timedelta(days=1),
    ):
        super().__init__(warehouse.table("order_load_audit"))
        self.known = materialize(
            collectors.select("collector_id").distinct(), "collectors"
        )
        self.max_orphan_pct = max_orphan_pct
        self.tallies = KeyedTable(
            warehouse.table("order_load_tallies"),
            "loaded_at timestamp, order_id bigint, rows bigint, orphans bigint",
            time_range_partition("loaded_at", period),
            _sum_counts,
        )
        # A load's row count only increases, so the audit row with the highest count is the latest.
        self.audit = KeyedTable(
            self.table,
            "loaded_at timestamp, row_count bigint, null_ids bigint, duplicated_ids bigint, "
            "orphan_rows bigint, orphan_status string",
            merge=lambda df: deduplicate_by_key(df, "loaded_at"),
        )

    def prepare(self, orders: DataFrame) -> DataFrame:
        return orders.select(
            F.col("_loaded_at").alias("loaded_at"), "order_id", "collector_id"
        )

    def apply(self, batch_df: DataFrame, write_id: str) -> None:
        partitions = self.tallies.partitions_of(batch_df)
        row_counts_df = batch_df.select(
            "loaded_at", "order_id", F.lit(1).cast("bigint").alias("rows")
        )
        collectors_df = narrow_to_keys(
            self.known, batch_df.select("collector_id").distinct(), "collector_id"
        )
        orphan_counts_df = (
            batch_df.where(F.col("collector_id").isNotNull())
            .groupBy("loaded_at", "collector_id")
            .agg(F.count("*").alias("orphans"))
            .join(collectors_df, "collector_id", "left_anti")
        )
        self.tallies.upsert(
            union_all([row_counts_df, orphan_counts_df.drop("collector_id")]),
            write_id,
            partitions,
        )
        self.audit.upsert(self._audit_rows(self.tallies.read(partitions)), write_id)

    def read(self) -> DataFrame:
        return self.audit.read()

    def _audit_rows(self, tallies: DataFrame) -> DataFrame:
        has_id = F.col("order_id").isNotNull()
        orphan_count = F.col("orphan_rows")
        load_metrics_df = tallies.groupBy("loaded_at").agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.when(~has_id, F.col("rows"))).alias("null_ids"),
            F.count_if(has_id & (F.col("rows") > 1)).alias("duplicated_ids"),
            F.sum("orphans").alias("orphan_rows"),
        )
        exceeds_threshold = exceeds_percentage(
            orphan_count, F.col("row_count"), F.lit(self.max_orphan_pct)
        )
        status = (
            F.when(exceeds_threshold, "fail")
            .when(orphan_count > 0, "warn")
            .otherwise("pass")
        )
        return load_metrics_df.fillna(0).withColumn("orphan_status", status)


def _get_first_arrival_times(orders: DataFrame) -> DataFrame:
    return orders.groupBy("order_id").agg(F.min("arrived_at").alias("arrived_at"))


def _sum_counts(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy("loaded_at", "order_id").agg(
        F.sum("rows").alias("rows"), F.sum("orphans").alias("orphans")
    )
