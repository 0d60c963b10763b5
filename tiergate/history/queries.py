"""Named queries on the load history of a folder of raw tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiergate.entities import MARKETPLACE, ORDERS, PAYMENTS
from tiergate.functions.dates import utc
from tiergate.history import loads, maintenance, versions
from tiergate.sources.dataset import Dataset
from tiergate.sources.scratch import materialize
from tiergate.sources.warehouse import Warehouse

DAYS_PER_IMPORTED_PARTITION = 30


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every load of every bronze table: version, timestamp, rows and files added, and cumulative rows."""
    return loads.history(Dataset(spark, data_dir).raws(MARKETPLACE))


def time_travel_counts(
    spark: SparkSession, data_dir: str, timestamp: datetime = utc("2024-05-01")
) -> DataFrame:
    """Compare each bronze table's current counts with those at version 0 and at `timestamp`.

    All three snapshots are counted in one scan. Use `versions.as_of` to read the rows of a snapshot.
    """
    return loads.snapshot_counts(Dataset(spark, data_dir).raws(MARKETPLACE), timestamp)


def version_diff(
    spark: SparkSession, data_dir: str, timestamp: datetime = utc("2024-03-18 12:00")
) -> DataFrame:
    """Return the orders added or updated after `timestamp`, with their old and new amount and status."""
    return versions.changes_since(
        Dataset(spark, data_dir).raw(ORDERS), ORDERS, timestamp, ["amount", "status"]
    )


def first_bad_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each bronze table first had a duplicate id, a replayed load, and too many rows per id."""
    return loads.first_bad_versions(Dataset(spark, data_dir).raws(MARKETPLACE))


def replayed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files whose content was already loaded, under the same or a different name."""
    return loads.find_duplicate_files(Dataset(spark, data_dir).raws(MARKETPLACE))


def restore_before_bad_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a scratch copy of bronze payments, restored to the last version before the double load.

    `maintenance.restore` rolls back to any given version in the same way.
    """
    table = Warehouse.scratch(spark).table(PAYMENTS.raw_table)
    maintenance.import_history(
        table,
        Dataset(spark, data_dir).raw(PAYMENTS),
        PAYMENTS,
        DAYS_PER_IMPORTED_PARTITION,
    )
    return maintenance.undo_double_load(table, PAYMENTS)


def compact_small_files(
    spark: SparkSession, data_dir: str, target_bytes: int | None = None
) -> DataFrame:
    """Return statistics for a scratch copy of bronze orders, partitioned by load, before and after compaction."""
    table = Warehouse.scratch(spark).table(ORDERS.raw_table)
    rebalanced_df = (
        Dataset(spark, data_dir).raw(ORDERS).hint("rebalance", ORDERS.load_column)
    )
    maintenance.import_history(table, rebalanced_df, ORDERS)
    before_df = materialize(maintenance.table_detail(table, ORDERS), "detail").select(
        F.lit("before").alias("phase"), "*"
    )
    maintenance.compact(table, target_bytes)
    return before_df.unionByName(
        maintenance.table_detail(table, ORDERS).withColumn("phase", F.lit("after"))
    )
