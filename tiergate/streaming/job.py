"""Base class for streaming jobs that apply each micro-batch to stored tables exactly once."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tiergate.sources.tables import Table


class StreamJob(ABC):
    """A streaming job that keeps `table` up to date and stores its checkpoint in the table's directory.

    State is stored in partitioned tables, and each batch reads and rewrites only the affected
    partitions. After a crash, Spark replays the last batch. Writes that would double-count it are
    tagged with the stream id and batch id, so a table that has already committed the batch skips it.
    """

    def __init__(self, table: Table):
        self.table = table
        self.checkpoint = f"{table.location}/_checkpoint"

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `apply`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, write_id: str) -> None:
        """Write one micro-batch. Must be idempotent, even when retried after a partial failure."""

    def read(self) -> DataFrame:
        """Read the job's current output."""
        return self.table.read()

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint. Trigger at the `every` interval (e.g. "1 minute"), or run until caught up."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .foreachBatch(self._apply_numbered)
            .start()
        )

    def _apply_numbered(self, batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(
            self.table.files.read_text(f"{self.checkpoint}/metadata")
        )["id"]
        self.apply(batch_df, f"{stream_id}-batch-{batch_id}")
