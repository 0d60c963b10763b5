"""Streaming loads into the bronze (raw) and silver (cleaned) layers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiergate.entities import Entity
from tiergate.ingest.bronze import as_received, resolve_layout
from tiergate.models.cleaned import IncrementalCleanTable
from tiergate.operators.upsert import IDS_PER_RANGE, KeyedTable, id_range_partition
from tiergate.session import run_concurrently
from tiergate.sources.delivery import Delivery
from tiergate.sources.warehouse import Warehouse
from tiergate.streaming.job import StreamJob


class BronzeIngest(StreamJob):
    """Appends each delivered file to the raw table exactly once, regardless of retries.

    The same content under a new file name is ingested again. The uniqueness check detects those duplicates.
    """

    def __init__(self, warehouse: Warehouse, entity: Entity):
        super().__init__(warehouse.table(entity.raw_table))
        self.entity = entity

    def prepare(self, lines_df: DataFrame) -> DataFrame:
        self.table.create(
            as_received(lines_df, self.entity, F.current_timestamp()).schema
        )
        return lines_df

    def apply(self, batch_df: DataFrame, write_id: str) -> None:
        loaded_at = datetime.now(timezone.utc)
        self.table.append(
            resolve_layout(self.table, as_received)(
                batch_df, self.entity, F.lit(loaded_at)
            ),
            write_id,
            loaded_at,
        )


def ingest_new_files(
    delivery: Delivery, entities: Sequence[Entity], warehouse: Warehouse
) -> None:
    """Stream the files that have not been loaded yet into bronze, one stream per entity, then stop."""

    def ingest_entity(entity: Entity) -> None:
        BronzeIngest(warehouse, entity).start(
            delivery.stream(entity.name)
        ).awaitTermination()

    run_concurrently(warehouse.spark, ingest_entity, entities)


class StreamDeduplicator(StreamJob):
    """Deduplicates on all raw business columns, dropping replayed rows and keeping corrections.

    The output table is the only state, so duplicates are detected no matter how late they arrive.
    """

    def __init__(
        self, warehouse: Warehouse, entity: Entity, ids_per_range: int = IDS_PER_RANGE
    ):
        super().__init__(warehouse.table(f"distinct_{entity.name}"))
        self.entity = entity
        schema = ", ".join(f"{field.name} {field.raw_type}" for field in entity.fields)
        self.seen = KeyedTable(
            self.table, schema, id_range_partition(entity.key, ids_per_range)
        )

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return raw_df.select(*self.entity.columns)

    def apply(self, batch_df: DataFrame, write_id: str) -> None:
        partitions = self.seen.partitions_of(batch_df)
        self.seen.add(self.seen.unseen(batch_df, partitions), partitions)

    def read(self) -> DataFrame:
        return self.seen.read()


class SilverUpsert(StreamJob):
    """Upserts into an entity's silver table. A late-arriving older row never overwrites a newer one.

    The table name is prefixed with `live_` so that a full rebuild never overwrites it.
    """

    def __init__(
        self, warehouse: Warehouse, entity: Entity, ids_per_range: int = IDS_PER_RANGE
    ):
        super().__init__(warehouse.table(f"live_{entity.clean_table}"))
        self.silver = IncrementalCleanTable(self.table, entity, ids_per_range)

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return raw_df

    def apply(self, batch_df: DataFrame, write_id: str) -> None:
        self.silver.merge_loads(batch_df)

    def read(self) -> DataFrame:
        return self.silver.read()
