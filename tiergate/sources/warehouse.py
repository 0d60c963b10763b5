"""A directory of tables and the catalog schema that exposes them to SQL users."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tiergate.functions.sql_text import quoted
from tiergate.session import run_concurrently
from tiergate.sources.filesystem import FileSystem
from tiergate.sources.scratch import scratch_folder
from tiergate.sources.tables import Table

RELEASES_FOLDER = "_releases"


class Warehouse:
    """A collection of tables stored under `root`. Use `warehouse[name]` to read one.

    Without a `schema`, no views are created and the catalog is not modified.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str | None = None):
        self.spark = spark
        self.files = FileSystem(spark, root)
        self.root = self.files.qualified(root)
        self.schema = schema
        self._tables: dict[str, Table] = {}

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Warehouse:
        """Return the warehouse at `root`, or a `scratch` warehouse if no root is given."""
        return cls(spark, root) if root else cls.scratch(spark)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared checkpoint directory."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        if name not in self._tables:
            self._tables[name] = Table(self.spark, f"{self.root}/{name}")
        return self._tables[name]

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name).read()

    def create_schema(self) -> None:
        """Create the catalog schema if it does not exist."""
        if self.schema:
            # Give the schema its own location so that dropping it cannot delete the table data.
            statement = (
                f"CREATE SCHEMA IF NOT EXISTS {self._qualified()} LOCATION {{folder}}"
            )
            self.spark.sql(statement, folder=f"{self.root}/_schema")

    def view_name(self, name: str) -> str:
        """Return the qualified name of a table's catalog view."""
        return self._qualified(name)

    def expose(self, names: Iterable[str]) -> None:
        """Create or refresh a catalog view for each named table that exists."""
        run_concurrently(self.spark, lambda name: self.expose_as(name, name), names)

    def expose_as(
        self, view: str, name: str, columns: Sequence[str] | None = None
    ) -> None:
        """Create or refresh a view that selects the `columns` expressions, or all columns by default.

        The view reflects later writes to the table. For a published table, it points to the latest release.
        """
        table = self.table(name)
        if self.schema and table.exists():
            select_list = ", ".join(columns or map(quoted, table.schema.names))
            data_path = (
                self.files.last_match(f"{table.location}/{RELEASES_FOLDER}/*")
                or table.location
            )
            query = f"SELECT {select_list} FROM parquet.{quoted(data_path)}"
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.view_name(view)} AS {query}")

    def publish(self, name: str, df: DataFrame) -> None:
        """Overwrite a table and atomically point its view at an immutable snapshot.

        Readers of the view see either the old or the new data, even in queries running during the publish.
        """
        table = self.table(name)
        snapshot_path = table.stage(table.replace(df))
        releases_dir = f"{table.location}/{RELEASES_FOLDER}"
        self.files.make_folder(releases_dir)
        self.files.move(
            snapshot_path,
            f"{releases_dir}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}",
        )
        self.create_schema()
        self.expose_as(name, name)

    def _qualified(self, *names: str) -> str:
        if not self.schema:
            raise ValueError(
                f"the warehouse at {self.root} was given no catalog schema"
            )
        return ".".join(map(quoted, [*self.schema.split("."), *names]))
