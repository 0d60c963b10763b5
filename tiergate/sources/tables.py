"""Tables stored as plain partitioned Parquet directories, readable by any Spark job.

Each load, run or key range is one partition, `<table>/_part=<name>`. Spark writes rows to a hidden
staging directory, which is then renamed into place, so a failed write leaves the table unchanged.
Removed partitions are archived under `_retired`; nothing is deleted.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Mapping
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tiergate.errors import SchemaMismatch, TableNotFound, WriteConflict
from tiergate.sources.filesystem import FileSystem
from tiergate.sources.literals import empty_frame
from tiergate.sources.scratch import unique_name

PARTITION = "_part"
STAGING_FOLDER = "_staging"
RETIRED_FOLDER = "_retired"

# Sorts before any load timestamp.
UNDATED = "0"

_DONE_FOLDER = "_done"
_PENDING_SWITCH_FILE = "_switching.json"


def time_label(timestamp: datetime | None) -> str:
    """Return the time-sortable name prefix for a partition with no rows loaded before `timestamp`."""
    return (
        timestamp.astimezone(timezone.utc).strftime("%Y%m%dT%H%M%S")
        if timestamp
        else UNDATED
    )


def partition_name(write_id: str | None = None, since: str = UNDATED) -> str:
    return f"{since}_{_escape_write_id(write_id or unique_name('write'))}"


class Table:
    """A partitioned Parquet table stored at `location`.

    A `write_id`, such as a run id, makes a write idempotent. Concurrent appends are safe, but jobs
    that rewrite a table must run serially. A rewrite invalidates any DataFrame that was read
    before it.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.files = FileSystem(spark, location)
        self.location = self.files.qualified(location)
        self._schemas: dict[str, StructType] = {}

    @property
    def partitions(self) -> list[str]:
        """The sorted partition names."""
        names = (
            self.files.names(self.location) if self.files.exists(self.location) else []
        )
        if _PENDING_SWITCH_FILE in names:
            self._finish_switch()
            names = self.files.names(self.location)
        return _parse_partition_names(names)

    @property
    def schema(self) -> StructType:
        partitions = self.partitions
        if not partitions:
            raise TableNotFound(f"there is no table at {self.location}")
        schema_partition = next(
            (name for name in partitions if name in self._schemas), partitions[0]
        )
        if schema_partition not in self._schemas:
            self._schemas = {
                schema_partition: self.spark.read.parquet(
                    self.folder_of(schema_partition)
                ).schema
            }
        return self._schemas[schema_partition]

    def folder_of(self, partition: str) -> str:
        return f"{self.location}/{PARTITION}={partition}"

    def exists(self) -> bool:
        return bool(self.partitions)

    def has(self, write_id: str | None) -> bool:
        """Return whether `write_id` was committed, even if its rows have since been removed."""
        return write_id is not None and (
            self._holds(write_id)
            or self.files.exists(self._receipt(_escape_write_id(write_id)))
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the others."""
        if partitions is None:
            return self.read_partitioned().drop(PARTITION)
        paths = [
            self.folder_of(name)
            for name in sorted(set(partitions).intersection(self.partitions))
        ]
        if not paths:
            return empty_frame(self.spark, self.schema)
        return self.spark.read.schema(self.schema.toDDL()).parquet(*paths)

    def read_partitioned(self) -> DataFrame:
        """Read the whole table, including the partition column."""
        return self.spark.read.schema(
            f"{self.schema.toDDL()}, {PARTITION} string"
        ).parquet(self.location)

    def create(self, schema: StructType | str) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.append(empty_frame(self.spark, schema))

    def append(
        self,
        df: DataFrame,
        write_id: str | None = None,
        loaded_at: datetime | None = None,
    ) -> None:
        """Append `df` as a new partition, creating the table if needed. Raise on a schema mismatch."""
        if not self.has(write_id):
            self.require_schema(df.schema)
            self.switch(
                df.schema,
                {partition_name(write_id, time_label(loaded_at)): self.stage(df)},
            )

    def replace(
        self,
        df: DataFrame,
        write_id: str | None = None,
        loaded_at: datetime | None = None,
    ) -> DataFrame:
        """Overwrite the table, including its schema, and return the stored rows.

        A retry raises `WriteConflict` if another write has since replaced the table. Otherwise a
        resumed run would mistake that data for its own output.
        """
        if not self.has(write_id):
            staged_paths = {
                partition_name(write_id, time_label(loaded_at)): self.stage(df)
            }
            self.switch(df.schema, staged_paths, self.partitions)
        elif not self._holds(write_id):
            raise WriteConflict(
                f"{self.location} has been replaced since {write_id} wrote it"
            )
        return self.read()

    def require_schema(self, schema: StructType) -> None:
        """Raise `SchemaMismatch` if the column names or types differ from the existing table's."""
        if not self.exists():
            return
        expected = _types_by_name(self.schema)
        actual = _types_by_name(schema)
        mismatches = [
            f"{name} is {actual.get(name, 'absent')} but should be {expected.get(name, 'absent')}"
            for name in expected | actual
            if expected.get(name) != actual.get(name)
        ]
        if mismatches:
            raise SchemaMismatch(f"{self.location}: {'; '.join(mismatches)}")

    def stage(self, df: DataFrame) -> str:
        """Write `df` to a new staging directory, hidden from readers, and return its path."""
        staging_dir = self._staging_folder()
        df.write.parquet(staging_dir)
        return staging_dir

    def stage_apart(self, df: DataFrame, partition_expr: Column) -> dict[str, str]:
        """Stage `df` in one pass, one directory per partition value. Values must be numbers or path-safe strings."""
        staging_dir = self._staging_folder()
        df.withColumn(PARTITION, partition_expr).write.partitionBy(PARTITION).parquet(
            staging_dir
        )
        return {
            name: f"{staging_dir}/{PARTITION}={name}"
            for name in _parse_partition_names(self.files.names(staging_dir))
        }

    def switch(
        self,
        schema: StructType,
        staged_paths: Mapping[str, str],
        to_retire: Collection[str] = (),
        write_id: str | None = None,
    ) -> None:
        """Archive the `to_retire` partitions and commit the staged directories under the given partition names.

        A multi-step commit is first recorded in a manifest. If the job stops partway, the next job to
        open the table completes it. If no partitions would remain, an empty one is added.
        """
        existing = set(self.partitions)
        if not existing.issuperset(to_retire) or existing.intersection(
            staged_paths
        ).difference(to_retire):
            raise WriteConflict(f"{self.location} was rewritten by another job")
        if not staged_paths and existing.issubset(to_retire):
            staged_paths = {
                partition_name(): self.stage(empty_frame(self.spark, schema))
            }
        self._schemas |= dict.fromkeys(staged_paths, schema)
        if len(staged_paths) == 1 and not to_retire and not write_id:
            ((name, staged_path),) = staged_paths.items()
            self.files.move(staged_path, self.folder_of(name))
        elif staged_paths or to_retire or write_id:
            committed_ids = [
                *map(_extract_write_id, to_retire),
                _escape_write_id(write_id or ""),
            ]
            retired_dir = f"{self.location}/{RETIRED_FOLDER}/{unique_name('rows')}"
            manifest = {
                "staged": dict(staged_paths),
                "leaving": list(to_retire),
                "retired": retired_dir,
                "done": committed_ids,
            }
            self.files.create_text(
                f"{self.location}/{_PENDING_SWITCH_FILE}", json.dumps(manifest)
            )
            self._finish_switch()

    def _finish_switch(self) -> None:
        manifest = json.loads(
            self.files.read_text(f"{self.location}/{_PENDING_SWITCH_FILE}")
        )
        self.files.make_folder(manifest["retired"])
        for name in manifest["leaving"]:
            if not self.files.exists(
                retired_path := f"{manifest['retired']}/{PARTITION}={name}"
            ):
                self.files.move(self.folder_of(name), retired_path)
        for name, staged_path in manifest["staged"].items():
            if self.files.exists(staged_path):
                self.files.move(staged_path, self.folder_of(name))
        for escaped_write_id in filter(None, manifest["done"]):
            self.files.make_folder(self._receipt(escaped_write_id))
        self.files.move(
            f"{self.location}/{_PENDING_SWITCH_FILE}",
            f"{manifest['retired']}/{_PENDING_SWITCH_FILE}",
        )

    def _holds(self, write_id: str) -> bool:
        return _escape_write_id(write_id) in map(_extract_write_id, self.partitions)

    def _receipt(self, escaped_write_id: str) -> str:
        """Return the path of the commit marker, an empty directory, for a write with no current partition of its own."""
        return f"{self.location}/{_DONE_FOLDER}/{escaped_write_id}"

    def _staging_folder(self) -> str:
        return f"{self.location}/{STAGING_FOLDER}/{unique_name('rows')}"


def _escape_write_id(write_id: str) -> str:
    return re.sub(
        r"[^\w-]", lambda match: f"~{ord(match[0]):x}~", write_id, flags=re.ASCII
    )


def _extract_write_id(partition: str) -> str:
    return partition.partition("_")[2]


def _parse_partition_names(names: list[str]) -> list[str]:
    return [
        name.removeprefix(f"{PARTITION}=")
        for name in names
        if name.startswith(f"{PARTITION}=")
    ]


def _types_by_name(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
