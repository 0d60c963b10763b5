"""Tests for streaming jobs with crashes, replayed batches and late-arriving rows."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.made_up_data import RATES
from tests.support import (
    assert_matches_sql,
    day,
    make_raw_df,
    collect_sorted_rows,
    write_files,
)
from tiergate import plain_sql
from tiergate.entities import (
    COLLECTORS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    SHOPS,
    TRANSACTIONS,
)
from tiergate.functions.dates import utc
from tiergate.sources.dataset import RATES_SCHEMA, Dataset
from tiergate.sources.delivery import Delivery
from tiergate.sources.literals import literal_frame
from tiergate.sources.tables import Table
from tiergate.sources.warehouse import Warehouse
from tiergate.streaming.loads import StreamDeduplicator, SilverUpsert, ingest_new_files
from tiergate.streaming.models import LiveDailyRevenue, LiveUserSessions
from tiergate.streaming.monitors import OrderQualityMonitor, OrphanPaymentMonitor

# Small enough that the test tables span several partitions.
IDS, PERIOD = 25, timedelta(days=20)

# Maps each job's reference SQL statement name to its source entities and job factory.
JOBS = {
    "stream_silver_upsert": (
        [ORDER_ITEMS],
        lambda sink, data: SilverUpsert(sink, ORDER_ITEMS, IDS),
    ),
    "stream_replay_filter": (
        [PAYMENTS],
        lambda sink, data: StreamDeduplicator(sink, PAYMENTS, IDS),
    ),
    "stream_daily_revenue": (
        [TRANSACTIONS],
        lambda sink, data: LiveDailyRevenue(sink, data.rates(), IDS),
    ),
    "stream_user_sessions": (
        [TRANSACTIONS],
        lambda sink, data: LiveUserSessions(sink, PERIOD, IDS),
    ),
    "stream_orphan_payments": (
        [PAYMENTS, ORDERS],
        lambda sink, data: OrphanPaymentMonitor(sink, ids_per_range=IDS),
    ),
    "stream_quality_monitor": (
        [ORDERS],
        lambda sink, data: OrderQualityMonitor(
            sink, data.raw(COLLECTORS), period=PERIOD
        ),
    ),
}


class Crash(Exception):
    """Simulates a crash of the entire application."""


class CrashingTable(Table):
    """Crashes after committing the second batch, before the stream can checkpoint it."""

    def switch(self, schema, staged, leaving=(), write_id=None) -> None:
        super().switch(schema, staged, leaving, write_id)
        if write_id and write_id.endswith("batch-1"):
            raise Crash


def inject_crash_after_batch(job):
    """Patch the job to crash after a batch's last write, unless a table write crashes first."""
    original_apply = job.apply

    def apply_and_crash(batch_df, write_id):
        original_apply(batch_df, write_id)
        raise Crash

    job.apply = apply_and_crash
    return job


class CrashingWarehouse(Warehouse):
    def table(self, name: str) -> Table:
        return CrashingTable(self.spark, f"{self.root}/{name}")


def feed(job, arrivals: Dataset, raw_dfs: dict) -> None:
    """Append each entity's raw rows to its source table and run the job until it catches up."""
    for entity, df in raw_dfs.items():
        df.coalesce(1).write.parquet(arrivals.path(entity.raw_table), mode="append")
    job.start(*map(arrivals.stream, raw_dfs)).awaitTermination()


def run_with_crashes(data: Dataset, folder: str, name: str):
    """Process newer loads first, then older loads with a crash after each write, and return the result."""
    entities, make_job = JOBS[name]
    arrivals = Dataset(data.spark, folder)
    warehouse = CrashingWarehouse(data.spark, folder)
    is_newer = {
        entity: F.col(entity.load_column) > utc("2024-03-10") for entity in entities
    }
    feed(
        make_job(warehouse, data),
        arrivals,
        {e: data.raw(e).where(is_newer[e]) for e in entities},
    )
    with pytest.raises(StreamingQueryException, match="Crash"):
        feed(
            inject_crash_after_batch(make_job(warehouse, data)),
            arrivals,
            {e: data.raw(e).where(~is_newer[e]) for e in entities},
        )
    for attempts_left in (1, 0):
        job = make_job(warehouse, data)
        try:
            job.start(*map(arrivals.stream, entities)).awaitTermination()
            return job.read().drop("first_loaded_at")
        except StreamingQueryException:
            assert attempts_left, "no job writes more than two tables"


@pytest.fixture(scope="module")
def crashed_runs(spark, messy_dir, tmp_path_factory):
    """Run all jobs concurrently with injected crashes and return their futures by job name."""
    data = Dataset(spark, messy_dir)
    with ThreadPoolExecutor() as pool:
        return {
            n: pool.submit(run_with_crashes, data, str(tmp_path_factory.mktemp(n)), n)
            for n in JOBS
        }


@pytest.fixture
def arrivals(spark, tmp_path) -> Dataset:
    return Dataset(spark, str(tmp_path / "arrivals"))


@pytest.mark.parametrize("name", JOBS)
def test_result_matches_sql_after_crashes_and_out_of_order_loads(
    crashed_runs, messy_dir, name
):
    assert_matches_sql(
        crashed_runs[name].result(), messy_dir, plain_sql.load_statement(name)
    )


@pytest.mark.parametrize("name", JOBS)
def test_batch_of_new_rows_does_not_read_old_partitions(
    spark, arrivals, warehouse, messy_dir, name
):
    entities, make_job = JOBS[name]
    job = make_job(warehouse, Dataset(spark, messy_dir))

    def make_batch(load_day: int, ids: range) -> dict:
        time = f"{day(load_day):%F %T}"
        values = {
            ORDERS: (1, time, 1.0, ""),
            TRANSACTIONS: (time, 1.0, "USD"),
            PAYMENTS: ("", 1.0),
            ORDER_ITEMS: (1, 1, ""),
        }
        return {
            entity: make_raw_df(
                spark, entity, {load_day: [(n, n, *values[entity]) for n in ids]}
            )
            for entity in entities
        }

    feed(job, arrivals, make_batch(0, range(3 * IDS)))
    old_files = list(
        Path(warehouse.root.removeprefix("file:")).glob("*/_part=[0-9]*/*.parquet")
    )
    for file in old_files:
        file.write_text("corrupted for the test, so that reading it fails")
    feed(job, arrivals, make_batch(100, range(3 * IDS, 3 * IDS + 2)))
    assert old_files and all(file.exists() for file in old_files)


def test_retried_ingest_loads_only_new_files(spark, tmp_path, warehouse):
    for files in (
        {"shops/a.json": [{"shop_id": 1}] * 2},
        {},
        {"shops/b.json": [{"shop_id": 2}]},
    ):
        ingest_new_files(
            Delivery(spark, write_files(tmp_path / "landing", files)),
            [SHOPS],
            warehouse,
        )
    assert collect_sorted_rows(warehouse[SHOPS.raw_table].select("shop_id")) == [
        ("1",),
        ("1",),
        ("2",),
    ]


def test_corrected_transaction_removes_revenue_from_original_day(
    spark, arrivals, warehouse
):
    job = LiveDailyRevenue(warehouse, literal_frame(spark, RATES, RATES_SCHEMA))
    for load_day, amount in ((1, 5), (2, 7)):
        sale = (1, 1, f"2024-01-0{load_day} 12:00:00", amount, "USD")
        feed(
            job,
            arrivals,
            {TRANSACTIONS: make_raw_df(spark, TRANSACTIONS, {load_day: [sale, sale]})},
        )
        assert collect_sorted_rows(job.read()) == [
            (day(load_day - 1).date(), "USD", 1, amount)
        ]


def test_late_event_merges_two_sessions(spark, arrivals, warehouse):
    job = LiveUserSessions(warehouse, period=timedelta(minutes=10))
    for times, session_count in ((["00:00", "01:00"], 2), (["00:30", "01:00"], 1)):
        events = [(1, 1, f"2024-01-01 {time}:00", 1.0, "USD") for time in times]
        feed(
            job,
            arrivals,
            {TRANSACTIONS: make_raw_df(spark, TRANSACTIONS, {session_count: events})},
        )
        assert job.read().count() == session_count
    assert collect_sorted_rows(job.read()) == [
        (1, day(0), day(0) + timedelta(hours=1), 3)
    ]


def test_orphan_alert_clears_only_if_order_arrives_within_one_day(
    spark, arrivals, warehouse
):
    job = OrphanPaymentMonitor(warehouse)
    payments_df = make_raw_df(
        spark, PAYMENTS, {0: [(1, 1, "card", 1.0), (2, 2, "card", 1.0)]}
    )
    orders_df = make_raw_df(
        spark, ORDERS, {1: [(1, *[None] * 5)], 1.001: [(2, *[None] * 5)]}
    )
    feed(job, arrivals, {PAYMENTS: payments_df, ORDERS: orders_df.limit(0)})
    assert job.read().count() == 2
    feed(job, arrivals, {PAYMENTS: payments_df, ORDERS: orders_df})
    assert collect_sorted_rows(
        spark.read.parquet(job.table.location).drop("_part")
    ) == [(2, 2, day(0))]
