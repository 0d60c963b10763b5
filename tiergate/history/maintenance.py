"""Table maintenance: importing history, restoring a version, and compacting small files.

Each job swaps partitions only as its last step, so an interrupted job is safe to rerun.
Only one row per partition is collected to the driver.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from tiergate.entities import Entity
from tiergate.errors import ContentChanged
from tiergate.functions.dates import SECONDS_PER_DAY, period_number
from tiergate.functions.fingerprints import content_fingerprint, row_hashes
from tiergate.history.loads import find_first_double_load
from tiergate.history.versions import version_filter
from tiergate.operators.reshape import union_all
from tiergate.session import run_concurrently
from tiergate.sources.tables import (
    PARTITION,
    RETIRED_FOLDER,
    STAGING_FOLDER,
    Table,
    partition_name,
)
from tiergate.sources.warehouse import RELEASES_FOLDER, Warehouse

# Spark's default minimum and maximum input split sizes.
MIN_FILE_BYTES = 4 * 1024 * 1024
MAX_FILE_BYTES = 128 * 1024 * 1024


def import_history(
    table: Table, raw_df: DataFrame, entity: Entity, days: int | None = None
) -> None:
    """Overwrite a table with existing raw rows, partitioned by load or, if given, by periods of `days` days."""
    first_day = period_number(entity.load_column, (days or 1) * SECONDS_PER_DAY) * (
        days or 1
    )
    start_date = F.date_format(F.date_from_unix_date(first_day.cast("int")), "yyyyMMdd")
    suffix = (
        F.lit("loads") if days else F.unix_micros(entity.load_column).cast("string")
    )
    table.switch(
        raw_df.schema,
        table.stage_apart(raw_df, F.concat(start_date, F.lit("_imported-"), suffix)),
        table.partitions,
    )


def restore(table: Table, entity: Entity, version: int) -> DataFrame:
    """Roll a table back to the given version and return its rows. Version -1 empties the table."""
    return _retain_rows(table, version_filter(table.read(), entity, version))


def undo_double_load(table: Table, entity: Entity) -> DataFrame:
    """Roll a table back to just before the first double load, if its row counts per id suggest one."""
    bad_load = find_first_double_load(table.read(), entity)
    return (
        table.read()
        if bad_load is None
        else _retain_rows(table, F.col(entity.load_column) < bad_load)
    )


def list_data_files(table: Table) -> DataFrame:
    """Return the `path` and `length` of each of a table's data files without opening them."""
    return table.spark.read.load(
        table.location, "binaryFile", recursiveFileLookup=True
    ).select("path", "length")


def table_detail(table: Table, entity: Entity) -> DataFrame:
    """Return one row of current statistics for a raw table: rows, distinct rows, loads, files and bytes."""
    df = table.read()
    hashes = row_hashes(_hashable_columns(df))
    row_counts_df = (
        df.withColumns(hashes)
        .groupBy(entity.load_column, *hashes)
        .agg(F.count("*").alias("copies"))
    )
    load_stats_df = row_counts_df.groupBy(entity.load_column).agg(
        F.sum("copies").alias("rows"), F.count("*").alias("distinct")
    )
    return (
        union_all([load_stats_df, list_data_files(table)])
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("distinct").alias("distinct_rows"),
            F.count("rows").alias("loads"),
            F.count("path").alias("files"),
            F.sum("length").alias("size_bytes"),
        )
        .fillna(0)
    )


def compact(table: Table, target_bytes: int | None = None) -> None:
    """Merge the partitions whose files average under half the target size into one, without a shuffle.

    Intended for tables partitioned by load or run, not by key.
    The default target is 128 MB, reduced if the table would otherwise have fewer files than cores.
    The new files become visible to readers only after they are verified to contain exactly the same rows.
    """
    if not table.exists():
        return
    partition_col = F.regexp_extract("path", f"/{PARTITION}=([^/]+)/[^/]+$", 1)
    partition_stats = (
        list_data_files(table)
        .groupBy(partition_col)
        .agg(F.count("*"), F.sum("length"))
        .collect()
    )
    if target_bytes is None:
        bytes_per_core = (
            sum(size for *_, size in partition_stats)
            // table.spark.sparkContext.defaultParallelism
        )
        target_bytes = min(max(bytes_per_core, MIN_FILE_BYTES), MAX_FILE_BYTES)
    to_compact = [
        (name, count, size)
        for name, count, size in partition_stats
        if 2 * size < count * target_bytes
    ]
    if sum(count for _, count, _ in to_compact) < 2:
        return
    partition_names, _, sizes = zip(*to_compact)
    df = table.read(partition_names)
    staged_path = table.stage(df.coalesce(math.ceil(sum(sizes) / target_bytes)))
    source_fingerprint, staged_fingerprint = run_concurrently(
        table.spark,
        _fingerprint,
        [df, table.spark.read.schema(df.schema).parquet(staged_path)],
    )
    if source_fingerprint != staged_fingerprint:
        raise ContentChanged(
            f"{staged_path} does not hold the rows of the files it was to replace"
        )
    start_date = min(name.partition("_")[0] for name in partition_names)
    table.switch(
        df.schema, {partition_name(since=start_date): staged_path}, partition_names
    )


def find_unused_folders(warehouse: Warehouse, min_age: timedelta) -> list[str]:
    """Return the folders of superseded or abandoned writes that are at least `min_age` old.

    `min_age` must exceed the runtime of any job that may still be reading or writing.
    """
    fs = warehouse.files
    cutoff = datetime.now(timezone.utc) - min_age
    unused = []
    for table in map(warehouse.table, fs.names(warehouse.root)):
        # Opening a table completes any interrupted partition swap, which still needs its staged folders.
        if table.exists():
            unused += fs.matches(f"{table.location}/{RELEASES_FOLDER}/*")[:-1]
        unused += fs.matches(
            f"{table.location}/{{{RETIRED_FOLDER},{STAGING_FOLDER}}}/*"
        )
    return [folder for folder in unused if fs.modified_at(folder) <= cutoff]


def _retain_rows(table: Table, condition: Column) -> DataFrame:
    """Delete the rows that fail `condition`, rewriting only the affected partitions."""
    df = table.read_partitioned()
    affected_partitions = [
        name for (name,) in df.where(~condition).select(PARTITION).distinct().collect()
    ]
    if affected_partitions:
        retained_df = df.where(F.col(PARTITION).isin(affected_partitions) & condition)
        table.switch(
            table.schema,
            table.stage_apart(retained_df, F.col(PARTITION)),
            affected_partitions,
        )
    return table.read()


def _fingerprint(rows: DataFrame) -> Row:
    return rows.agg(content_fingerprint(_hashable_columns(rows))).first()[0]


def _hashable_columns(rows: DataFrame) -> list[Column]:
    """Return all columns, converting maps to entry arrays because Spark cannot hash maps."""
    return [
        (
            F.map_entries(field.name)
            if isinstance(field.dataType, MapType)
            else F.col(field.name)
        )
        for field in rows.schema
    ]
