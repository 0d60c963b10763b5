"""Casting and deduplication of append-only loads into one typed row per business key."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiergate.entities import Entity, Field
from tiergate.functions.casts import safe_cast, normalize_text
from tiergate.operators.narrowing import narrow_to_keys
from tiergate.operators.slices import SLICE, in_slices, preaggregate_hot_keys
from tiergate.sources.scratch import materialize


def typed_column(raw_df: DataFrame, entity: Entity, name: str) -> Column:
    """Cast a business column to its clean type, whether it is a string or partially typed in `raw_df`."""
    return F.expr(_build_cast_expr(raw_df, entity.field(name)))


def cast_raw_rows(
    raw_df: DataFrame, entity: Entity, required_columns: Sequence[str] | None = None
) -> DataFrame:
    """Cast all raw rows, selecting the key, the load time, then the other business columns.

    This column order determines how versions of a key are ranked. Columns after the last required
    one cannot affect the values selected for earlier columns, so they are neither read nor shuffled.
    """
    last_index = max(
        entity.columns.index(name) for name in required_columns or entity.columns
    )
    key_expr, *value_exprs = (
        _build_cast_expr(raw_df, field) for field in entity.fields[: last_index + 1]
    )
    return raw_df.selectExpr(key_expr, entity.load_column, *value_exprs)


def deduplicate_by_key(
    rows: DataFrame, *keys: str, **aggregations: Column
) -> DataFrame:
    """Keep the greatest row per key, comparing the other columns in order with nulls lowest.

    Null keys form a single group. Columns named in `aggregations` are excluded from the ranking and
    use the given aggregate instead. Duplicates are reduced map-side before the shuffle, and if only
    the key is used downstream, the scan is pruned to the key.
    """
    max_version = F.max(_version_struct(rows, *keys, *aggregations)).alias("greatest")
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    return (
        rows.groupBy(*keys)
        .agg(max_version, *agg_exprs)
        .select(*keys, "greatest.*", *aggregations)
    )


def get_latest_records(
    raw_df: DataFrame, entity: Entity, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return one typed row per id from its latest load, breaking ties by the greatest values.

    If `columns` is given, return only those columns and the key.
    """
    return _select_latest_versions(
        cast_raw_rows(raw_df, entity, columns), entity, columns
    )


def current_slices(
    raw_df: DataFrame, entity: Entity, tasks: int, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest records, partitioned by id with `in_slices`.

    Only hot ids are deduplicated before the shuffle.
    """
    key = entity.key
    versions = preaggregate_hot_keys(
        cast_raw_rows(raw_df, entity, columns),
        key,
        lambda hot_df: deduplicate_by_key(hot_df, key),
    )
    return _select_latest_versions(
        in_slices(versions, tasks, key), entity, columns, SLICE
    )


def get_latest_records_where(
    raw_df: DataFrame,
    entity: Entity,
    condition: Column,
    columns: Sequence[str] | None = None,
    among: Column | None = None,
) -> DataFrame:
    """Return the latest records that match a `condition` on `columns`, which should be highly selective.

    A latest record can match only if some version of its id does, so other ids are not shuffled.
    `among` is a broader predicate on the raw columns that lets the scan skip row groups.
    """
    candidates = cast_raw_rows(
        raw_df if among is None else raw_df.where(among), entity, columns
    )
    return get_latest_records_for_ids(
        raw_df, entity, candidates.where(condition), columns
    ).where(condition)


def get_latest_records_for_ids(
    raw_df: DataFrame,
    entity: Entity,
    ids: DataFrame,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the latest records for `ids`. The result may also include other ids."""
    target_ids = materialize(ids.select(entity.key), "ids")
    return _select_latest_versions(
        narrow_to_keys(cast_raw_rows(raw_df, entity, columns), target_ids, entity.key),
        entity,
        columns,
    )


def pushdown_date_filter(timestamp_col: str, day: date) -> Column:
    """Build a Parquet pushdown predicate that keeps all raw timestamp strings on or after the UTC `day`."""
    return (F.col(timestamp_col) >= day.isoformat()) | F.col(timestamp_col).startswith(
        " "
    )


def get_old_and_new_versions(
    versions: DataFrame, key: str, is_old_col: str
) -> DataFrame:
    """Return each key's greatest row among those flagged by `is_old_col` (`old`) and overall (`new`).

    Both are structs, computed in a single shuffle. `old` is null for a new key.
    """
    version = _version_struct(versions, key, is_old_col)
    return versions.groupBy(key).agg(
        F.max(F.when(F.col(is_old_col), version)).alias("old"),
        F.max(version).alias("new"),
    )


def _build_cast_expr(raw_df: DataFrame, field: Field) -> str:
    cast_expr = safe_cast(
        field.name, raw_df.schema[field.name].dataType.simpleString(), field.clean_type
    )
    return f"{normalize_text(cast_expr) if field.normalized else cast_expr} AS {field.name}"


def _select_latest_versions(
    versions: DataFrame, entity: Entity, columns: Sequence[str] | None, *extra_keys: str
) -> DataFrame:
    output_columns = dict.fromkeys([entity.key, *(columns or entity.columns)])
    return deduplicate_by_key(versions, entity.key, *extra_keys).select(
        *output_columns, *extra_keys
    )


def _version_struct(rows: DataFrame, *excluded: str) -> Column:
    return F.struct(*[name for name in rows.columns if name not in excluded])
