"""Named queries that run the streaming jobs over a directory of raw tables, restarting between batches."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiergate.entities import (
    ACCOUNTS,
    COLLECTORS,
    MARKETPLACE,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    TRANSACTIONS,
)
from tiergate.ingest.bronze import file_summary
from tiergate.sources.dataset import Dataset
from tiergate.sources.delivery import Delivery
from tiergate.sources.scratch import scratch_folder
from tiergate.sources.warehouse import Warehouse
from tiergate.streaming.feeds import backfill
from tiergate.streaming.loads import StreamDeduplicator, SilverUpsert, ingest_new_files
from tiergate.streaming.models import LiveDailyRevenue, LiveUserSessions
from tiergate.streaming.monitors import OrderQualityMonitor, OrphanPaymentMonitor

# Every backfill batch spans the full date range, so daily partitions would only produce small files.
BACKFILL_PERIOD = timedelta(days=30)


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a delivery in two halves, rerun with no new files, and return a per-file bronze summary."""
    entities = MARKETPLACE + ACCOUNTS
    lines_df = Dataset(spark, data_dir).landing_lines(entities)
    landing_dir = scratch_folder(spark, "landing")
    warehouse = Warehouse.scratch(spark)
    in_first_half = F.xxhash64("folder", "file_name") < 0
    for file_filter in (in_first_half, ~in_first_half):
        ingest_new_files(
            Delivery.unpack(lines_df.where(file_filter), landing_dir),
            entities,
            warehouse,
        )
    ingest_new_files(Delivery(spark, landing_dir), entities, warehouse)
    return file_summary(
        {entity: warehouse[entity.raw_table] for entity in entities}
    ).drop("filled_values")


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of bronze order items into silver and return the result."""
    job = SilverUpsert(Warehouse.scratch(spark), ORDER_ITEMS)
    return backfill(job, Dataset(spark, data_dir).raws([ORDER_ITEMS])).drop(
        "first_loaded_at"
    )


def stream_replay_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed payments, dropping replayed rows and keeping corrections."""
    job = StreamDeduplicator(Warehouse.scratch(spark), PAYMENTS)
    return backfill(job, Dataset(spark, data_dir).raws([PAYMENTS]))


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate daily USD revenue per currency from a stream of transactions."""
    dataset = Dataset(spark, data_dir)
    return backfill(
        LiveDailyRevenue(Warehouse.scratch(spark), dataset.rates()),
        dataset.raws([TRANSACTIONS]),
    )


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streamed transactions per user with a 30-minute gap, merging sessions bridged by late events."""
    job = LiveUserSessions(Warehouse.scratch(spark), BACKFILL_PERIOD)
    return backfill(job, Dataset(spark, data_dir).raws([TRANSACTIONS]))


def stream_orphan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed payments whose order did not arrive within a day."""
    job = OrphanPaymentMonitor(Warehouse.scratch(spark))
    return backfill(job, Dataset(spark, data_dir).raws([PAYMENTS, ORDERS]))


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each streamed order load for null keys, duplicate keys and orphan rate."""
    dataset = Dataset(spark, data_dir)
    job = OrderQualityMonitor(
        Warehouse.scratch(spark), dataset.raw(COLLECTORS), period=BACKFILL_PERIOD
    )
    return backfill(job, dataset.raws([ORDERS]))
