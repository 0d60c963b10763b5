"""Time travel and change detection for append-only tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiergate.entities import Entity
from tiergate.errors import InvalidRequest
from tiergate.operators.current import get_old_and_new_versions, cast_raw_rows
from tiergate.sources.literals import collect_single_row
from tiergate.sources.tables import PARTITION, time_label

BEFORE_FIRST_LOAD = -1


def version_filter(
    raw_df: DataFrame, entity: Entity, version_or_ts: int | datetime
) -> Column:
    """Return a predicate that selects a table's rows as of a version number or timestamp.

    If `raw_df` has the partition column, the predicate also prunes the partitions of later loads.
    """
    cutoff = (
        version_or_ts
        if isinstance(version_or_ts, datetime)
        else _get_version_timestamp(raw_df, entity, version_or_ts)
    )
    if cutoff is None:
        return F.lit(False)
    is_loaded = F.col(entity.load_column) <= cutoff
    if PARTITION not in raw_df.columns:
        return is_loaded
    return is_loaded & (F.substring_index(PARTITION, "_", 1) <= time_label(cutoff))


def as_of(
    raw_df: DataFrame, entity: Entity, version_or_ts: int | datetime
) -> DataFrame:
    """Return the table as of a version number or timestamp. The filter is pushed down to the Parquet scan."""
    return raw_df.where(version_filter(raw_df, entity, version_or_ts)).drop(PARTITION)


def changes_since(
    raw_df: DataFrame,
    entity: Entity,
    timestamp: datetime,
    output_columns: Sequence[str],
) -> DataFrame:
    """Return the ids added or updated after `timestamp`, with the old and new values of `output_columns`.

    Ids that were reloaded without changes are excluded.
    """
    versions_df = cast_raw_rows(raw_df, entity).withColumn(
        "earlier", F.col(entity.load_column) <= timestamp
    )
    old, new = F.col("old"), F.col("new")
    changed_columns = [
        F.when(~old[name].eqNullSafe(new[name]), name) for name in entity.columns[1:]
    ]
    return (
        get_old_and_new_versions(versions_df, entity.key, "earlier")
        .select(
            entity.key,
            F.when(old.isNull(), "added").otherwise("updated").alias("change"),
            F.when(old.isNotNull(), F.concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
            *[
                F.col(state)[name].alias(f"{state}_{name}")
                for name in output_columns
                for state in ("old", "new")
            ],
        )
        .where(~F.col("changed_columns").eqNullSafe(""))
    )


def _get_version_timestamp(
    raw_df: DataFrame, entity: Entity, version: int
) -> datetime | None:
    """Return the timestamp of a version's last load, or None if the version has no rows.

    Empty loads are not recorded, so a table that has had only empty loads is at version 0.
    """
    if version == BEFORE_FIRST_LOAD:
        return None
    loads_df = (
        raw_df.select(entity.load_column)
        .distinct()
        .orderBy(entity.load_column)
        .limit(max(version + 1, 0))
    )
    load_count, last_load_ts = collect_single_row(
        loads_df.agg(F.count("*"), F.max(entity.load_column))
    )
    if max(load_count - 1, 0) != version:
        raise InvalidRequest(f"{entity.raw_table} has no version {version}")
    return last_load_ts
