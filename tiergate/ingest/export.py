"""Export cleaned tables in the vendor delivery format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiergate.entities import Entity
from tiergate.sources.scratch import unique_name

_JSON_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
    "timeZone": "UTC",
}


class Export:
    """A new delivery folder under `parent`, with its path in `root`.

    Each export gets a unique folder, so overwriting an entity deletes only files that this export wrote.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self.spark = spark
        self.root = f"{parent}/{unique_name('delivery')}"

    def write(self, entity: Entity, df: DataFrame) -> None:
        """Write typed rows as UTF-8 JSON Lines, overwriting the entity's folder."""
        df.select(*entity.columns).write.options(**_JSON_WRITE_OPTIONS).json(
            self._folder(entity), mode="overwrite"
        )

    def read(self, entity: Entity) -> DataFrame:
        """Read the exported rows with the entity's clean schema, failing on any line that does not match it."""
        reader = self.spark.read.schema(entity.clean_schema).options(
            mode="FAILFAST", **_JSON_WRITE_OPTIONS
        )
        return reader.json(self._folder(entity))

    def _folder(self, entity: Entity) -> str:
        return f"{self.root}/{entity.name}"
