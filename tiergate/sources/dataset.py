"""Read raw input tables from a directory of `<name>.parquet` files or a warehouse populated by the jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiergate.entities import ENTITIES, Entity
from tiergate.functions.casts import safe_cast
from tiergate.functions.money import RATE_TYPE
from tiergate.operators.current import get_latest_records, current_slices
from tiergate.operators.slices import task_count
from tiergate.session import run_concurrently
from tiergate.sources.delivery import UNLIMITED_FILE_AGE_OPTIONS, Delivery
from tiergate.sources.filesystem import FileSystem
from tiergate.sources.scratch import scratch_folder
from tiergate.sources.tables import Table

RATES_TABLE = "fx_rates"
RATES_SCHEMA = f"currency string, rate_to_usd {RATE_TYPE}"
LANDING_SCHEMA = "folder string, file_name string, line_no bigint, line_text string"
MAX_BROADCAST_BYTES = 8 * 1024 * 1024


class Dataset:
    """Input tables for the named queries, exposed with their declared schemas regardless of storage layout."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._files = FileSystem(spark, self.folder)

    def path(self, name: str) -> str:
        """Return the path to a table's file or directory."""
        return (
            f"{self.folder}/{name}"
            if self._is_in_warehouse(name)
            else f"{self.folder}/{name}.parquet"
        )

    def read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            self.path(name), recursiveFileLookup=self._is_in_warehouse(name)
        )

    def raw(self, entity: Entity) -> DataFrame:
        """Read an entity's raw rows across all loads."""
        return self._declared(
            self.read(entity.raw_table, self._stored_schema(entity)), entity
        )

    def raws(self, entities: Iterable[Entity]) -> dict[Entity, DataFrame]:
        """Return the `raw` DataFrame for each entity."""
        return {entity: self.raw(entity) for entity in entities}

    def stream(self, entity: Entity) -> DataFrame:
        """Return a streaming version of `raw` that picks up new files under the table directory."""
        reader = self.spark.readStream.options(
            recursiveFileLookup="true", **UNLIMITED_FILE_AGE_OPTIONS
        )
        return self._declared(
            reader.schema(self._stored_schema(entity)).parquet(
                self.path(entity.raw_table)
            ),
            entity,
        )

    def current(self, entity: Entity, *columns: str) -> DataFrame:
        """Return the latest typed record per ID, with the key and `columns` (all columns by default)."""
        return get_latest_records(self.raw(entity), entity, columns or None)

    def currents(self, entities: Iterable[Entity]) -> dict[Entity, DataFrame]:
        """Return the `current` DataFrame for each entity."""
        return {entity: self.current(entity) for entity in entities}

    def task_count(self, entities: Iterable[Entity]) -> int:
        """Return the number of tasks to use for processing these entities' raw tables."""
        return task_count(self.raws(entities).values())

    def current_slices(
        self, columns: Mapping[Entity, Sequence[str]], tasks: int
    ) -> dict[Entity, DataFrame]:
        """Return each entity's latest records, with its key and `columns`, partitioned into `tasks` slices."""

        def build_slices(entity: Entity) -> DataFrame:
            return current_slices(self.raw(entity), entity, tasks, columns[entity])

        return dict(zip(columns, run_concurrently(self.spark, build_slices, columns)))

    def raw_tables(
        self, entities: Iterable[Entity] = ENTITIES.values()
    ) -> dict[str, DataFrame]:
        """Return the raw tables, keyed by the table names used in checks and models."""
        return {entity.raw_table: self.raw(entity) for entity in entities}

    def rates(self) -> DataFrame:
        """Read the exchange rates, in USD per unit of each listed currency."""
        return read_rates(self.spark, self.path(RATES_TABLE))

    def landing_lines(self, entities: Iterable[Entity] | None = None) -> DataFrame:
        """Read the archived delivery lines, optionally filtered to the given entities' folders."""
        lines_df = self.read("landing_lines", LANDING_SCHEMA)
        if entities is None:
            return lines_df
        return lines_df.where(
            F.col("folder").isin([entity.name for entity in entities])
        )

    def delivery(self, entities: Iterable[Entity] | None = None) -> Delivery:
        """Unpack the archived delivery into files under the shared checkpoint directory."""
        return Delivery.unpack(
            self.landing_lines(entities), scratch_folder(self.spark, "landing")
        )

    def _is_in_warehouse(self, name: str) -> bool:
        return not self._files.exists(
            f"{self.folder}/{name}.parquet"
        ) and self._files.exists(f"{self.folder}/{name}")

    def _stored_schema(self, entity: Entity) -> str:
        name = entity.raw_table
        return (
            Table(self.spark, self.path(name)).schema.toDDL()
            if self._is_in_warehouse(name)
            else entity.raw_schema
        )

    def _declared(self, stored_df: DataFrame, entity: Entity) -> DataFrame:
        """Cast a warehouse table to the declared raw schema.

        Tables ingested as-is store their values as strings. Values that fail to cast become null.
        """
        if not self._is_in_warehouse(entity.raw_table):
            return stored_df
        stored_types = dict(stored_df.dtypes)
        lineage_column = entity.feed.lineage_column
        cast_exprs = [
            f"{safe_cast(f.name, stored_types[f.name], f.raw_type)} AS {f.name}"
            for f in entity.fields
        ]
        return stored_df.selectExpr(*cast_exprs, entity.load_column, lineage_column)


def read_rates(spark: SparkSession, path: str) -> DataFrame:
    """Read the exchange rates, adding a broadcast hint if the files are small enough."""
    rates_df = spark.read.schema(RATES_SCHEMA).parquet(path)
    return (
        F.broadcast(rates_df)
        if FileSystem(spark, path).size(path) <= MAX_BROADCAST_BYTES
        else rates_df
    )
