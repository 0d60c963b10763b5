"""Cleaned (silver and staging) tables with one typed row per id, built by full refresh or incremental upsert.

Cleaning does not repair data. Orphaned foreign keys, missing emails and invalid codes pass through so
that data quality checks can detect them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiergate.entities import Entity
from tiergate.operators.current import (
    get_latest_records,
    deduplicate_by_key,
    cast_raw_rows,
)
from tiergate.operators.upsert import IDS_PER_RANGE, KeyedTable, id_range_partition
from tiergate.session import run_concurrently
from tiergate.sources.tables import Table
from tiergate.sources.warehouse import Warehouse


def rebuild_clean_table(
    raw: DataFrame,
    entity: Entity,
    warehouse: Warehouse,
    write_id: str | None = None,
    keep_null_keys: bool = False,
) -> DataFrame:
    """Overwrite the entity's cleaned table, including its schema, and return the stored rows.

    Rows with a null key are deduplicated as a single key, so a not-null check finds at most one.
    Set `keep_null_keys` to keep them all.
    """
    records = get_latest_records(raw, entity)
    if keep_null_keys:
        is_null_key = F.col(entity.key).isNull()
        null_key_records = (
            cast_raw_rows(raw, entity).where(is_null_key).select(*entity.columns)
        )
        records = records.where(~is_null_key).unionByName(null_key_records)
    return warehouse.table(entity.clean_table).replace(records, write_id)


def get_or_build_clean_tables(
    raw: Mapping[Entity, DataFrame], warehouse: Warehouse
) -> dict[Entity, DataFrame]:
    """Read each entity's cleaned table from the warehouse, building any that do not exist yet."""

    def get_or_build(entity: Entity) -> DataFrame:
        table = warehouse.table(entity.clean_table)
        return (
            table.read()
            if table.exists()
            else rebuild_clean_table(raw[entity], entity, warehouse)
        )

    return dict(zip(raw, run_concurrently(warehouse.spark, get_or_build, raw)))


class IncrementalCleanTable:
    """A cleaned table that upserts new loads without reprocessing earlier ones.

    Loads may arrive out of order or be replayed: an older row never replaces a newer one. Each id also
    tracks its first and last load timestamps. Only the id range partitions present in a load are rewritten.
    """

    def __init__(
        self, table: Table, entity: Entity, ids_per_range: int = IDS_PER_RANGE
    ):
        self.entity = entity
        key_field, *value_fields = (
            f"{field.name} {field.clean_type}" for field in entity.fields
        )
        schema = ", ".join(
            [
                key_field,
                "last_loaded_at timestamp",
                *value_fields,
                "first_loaded_at timestamp",
            ]
        )
        self.stored = KeyedTable(
            table,
            schema,
            id_range_partition(entity.key, ids_per_range),
            self._one_row_per_id,
        )

    def merge_loads(self, raw: DataFrame) -> None:
        """Upsert raw rows into the table by id."""
        versions = (
            cast_raw_rows(raw, self.entity)
            .withColumnRenamed(self.entity.load_column, "last_loaded_at")
            .withColumn("first_loaded_at", F.col("last_loaded_at"))
        )
        self.stored.upsert(versions)

    def read(self) -> DataFrame:
        """Return the latest record for every id merged so far."""
        return self.stored.read().select(
            *self.entity.columns, "first_loaded_at", "last_loaded_at"
        )

    def _one_row_per_id(self, versions: DataFrame) -> DataFrame:
        return deduplicate_by_key(
            versions, self.entity.key, first_loaded_at=F.min("first_loaded_at")
        )
