"""Incremental upserts that rewrite only the affected partitions of a stored table."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiergate.functions.dates import period_number
from tiergate.sources.literals import empty_frame
from tiergate.sources.tables import PARTITION, Table

IDS_PER_RANGE = 4_000_000
MAX_RANGES = 4096
NULL_PARTITION = "none"

# Up to this many partitions, every task may write a file to each. Above it, rows are shuffled by partition first.
_FEW_PARTITIONS_THRESHOLD = 8


def id_range_partition(key: str, ids_per_range: int = IDS_PER_RANGE) -> Column:
    """Return a partition number by id range. Numbers wrap around to cap the directory count for sparse ids."""
    return F.pmod(F.expr(f"{key} div {ids_per_range}"), F.lit(MAX_RANGES))


def time_range_partition(timestamp_col: str, interval: timedelta) -> Column:
    """Return a sequential partition number for each fixed-length time interval."""
    return period_number(timestamp_col, int(interval.total_seconds()))


class KeyedTable:
    """A stored table partitioned by a numeric expression, such as `id_range_partition`, and updated per partition.

    `merge` reduces rows with the table's schema to one per key. Files contain only merged rows, so
    reading the directory directly is correct after every write. Small tables can omit `partition`.
    """

    def __init__(
        self,
        table: Table,
        schema: str,
        partition: Column | None = None,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df.distinct(),
    ):
        self.table = table
        self.empty = empty_frame(table.spark, schema)
        self.is_partitioned = partition is not None
        partition_number = partition if self.is_partitioned else F.lit(None)
        self.partition = F.coalesce(
            partition_number.cast("string"), F.lit(NULL_PARTITION)
        )
        self.merge = merge

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the partitions that the rows of `df` belong to, whether or not they exist yet."""
        return (
            set(df.agg(F.collect_set(self.partition)).first()[0])
            if self.is_partitioned
            else {NULL_PARTITION}
        )

    def partitions_from(self, min_partition: int) -> set[str]:
        """Return the stored partitions numbered `min_partition` or higher."""
        return {
            name
            for name in self.table.partitions
            if name.removeprefix("-").isdigit() and int(name) >= min_partition
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        return self.table.read(partitions) if self.table.exists() else self.empty

    def upsert(
        self,
        changes: DataFrame,
        write_id: str | None = None,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Insert new keys and update existing ones, at most once per `write_id`.

        If given, `partitions` must include every partition affected by `changes`.
        """
        partitions = self.partitions_of(changes) if partitions is None else partitions
        self.rewrite(
            partitions, self.merge(self.read(partitions).unionByName(changes)), write_id
        )

    def rewrite(
        self, partitions: Collection[str], df: DataFrame, write_id: str | None = None
    ) -> None:
        """Overwrite `partitions` with `df`, at most once per `write_id`. All rows must belong to those partitions."""
        if self.table.has(write_id):
            return
        self.table.require_schema(df.schema)
        staged = self.table.stage_apart(
            self._clustered(df, partitions), F.col(PARTITION)
        )
        self.table.switch(
            df.schema,
            staged,
            set(partitions).intersection(self.table.partitions),
            write_id,
        )

    def add(self, df: DataFrame, partitions: Collection[str]) -> None:
        """Append `df` to `partitions`. If the write is interrupted, `unseen` still returns the unwritten rows."""
        self.table.create(self.empty.schema)
        self._clustered(df, partitions).write.partitionBy(PARTITION).parquet(
            self.table.location, mode="append"
        )

    def unseen(self, df: DataFrame, partitions: Collection[str]) -> DataFrame:
        """Return the distinct rows of `df` not yet stored in `partitions`, using null-safe equality.

        Uses an aggregation rather than an anti-join so that duplicates are combined before the shuffle.
        """
        combined = df.unionByName(
            self.read(partitions).withColumn("_stored", F.lit(True)),
            allowMissingColumns=True,
        )
        stored_counts = combined.groupBy(*self.empty.columns).agg(
            F.count("_stored").alias("_stored")
        )
        return stored_counts.where(F.col("_stored") == 0).drop("_stored")

    def _clustered(self, df: DataFrame, partitions: Collection[str]) -> DataFrame:
        with_partition = df.withColumn(PARTITION, self.partition)
        return (
            with_partition.hint("rebalance", PARTITION)
            if len(partitions) > _FEW_PARTITIONS_THRESHOLD
            else with_partition
        )
