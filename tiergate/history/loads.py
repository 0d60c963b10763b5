"""Per-load statistics and bad load detection for raw tables.

Ids are aggregated into bitmap words per load before any sort, so each window partition has at most
about one row per load, however often an id occurs.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiergate.entities import Entity
from tiergate.functions.fingerprints import content_fingerprint
from tiergate.functions.id_sets import bitmap_agg, bitmap_difference, word
from tiergate.operators.current import typed_column
from tiergate.operators.reshape import union_all, with_placeholders
from tiergate.quality.reconcile import is_likely_double_load
from tiergate.sources.literals import collect_single_row
from tiergate.sources.scratch import materialize

RawTables = Mapping[Entity, DataFrame]


def history(raw_tables: RawTables) -> DataFrame:
    """Return each load's version, timestamp, row, file and new id counts, and cumulative rows, per table."""
    lineage_df = union_all(
        df.select(
            *_load_key_columns(entity),
            F.col(entity.feed.lineage_column).alias("origin"),
        )
        for entity, df in raw_tables.items()
    )
    loads_df = (
        union_all([_partial_load_counts(raw_tables), lineage_df.distinct()])
        .groupBy("table_name", "loaded_at")
        .agg(
            F.sum("rows").alias("rows_added"),
            F.count("origin").alias("files"),
            *_sums("new_ids"),
        )
    )
    return loads_df.select(
        "table_name",
        _version_number(),
        *loads_df.columns[1:],
        _running_sum("rows_added").alias("total_rows"),
    )


def snapshot_counts(raw_tables: RawTables, timestamp: datetime) -> DataFrame:
    """Return each table's version, row count and distinct id count at version 0, at `timestamp` and now."""
    loads_df = _with_empty_tables(
        _load_counts(raw_tables).select("*", _version_number()), raw_tables
    )
    filters = {
        "version_0": F.col("version") == 0,
        "as_of": F.col("loaded_at") <= timestamp,
        "now": F.lit(True),
    }
    snapshots = [
        F.struct(F.lit(name).alias("snapshot"), condition.alias("held"))
        for name, condition in filters.items()
    ]

    def value_in_snapshot(name: str) -> Column:
        return F.when(F.col("held"), F.col(name))

    return (
        loads_df.select("*", F.inline(F.array(*snapshots)))
        .groupBy("table_name", "snapshot")
        .agg(
            F.max(value_in_snapshot("version")).alias("version"),
            F.sum(value_in_snapshot("rows")).alias("row_count"),
            F.sum(value_in_snapshot("new_ids")).alias("distinct_ids"),
        )
        .fillna(0, ["row_count", "distinct_ids"])
    )


def first_bad_versions(raw_tables: RawTables) -> DataFrame:
    """Return the first version and load timestamp at which each double load indicator appears, per table.

    `duplicate`: an id occurs twice. `replay`: over half of a load's rows have an id from an earlier
    load. `doubled`: the rows-per-id ratio reaches the reconciliation warning threshold.
    """
    loads_df = materialize(_load_counts(raw_tables), "loads")
    # The cheap bounds are nearly always enough to detect a replay. Otherwise, recount the table per id.
    ambiguous_df = loads_df.where(
        _is_over_half("fewest_known") != _is_over_half("most_known")
    )
    if table_names := [
        row.table_name for row in ambiguous_df.select("table_name").distinct().collect()
    ]:
        exact_df = _load_counts(
            {e: raw_tables[e] for e in raw_tables if e.raw_table in table_names},
            count_copies=True,
        )
        loads_df = loads_df.where(~F.col("table_name").isin(table_names)).unionByName(
            exact_df
        )
    indicators = {
        "duplicate": _running_sum("keyed") > _running_sum("new_ids"),
        "replay": _is_over_half("fewest_known"),
        "doubled": _is_double_loaded(),
    }
    flagged_df = loads_df.withColumns({"version": _version_number(), **indicators})
    first_occurrences = [
        F.min(F.when(F.col(indicator), F.col(column))).alias(f"{indicator}_{suffix}")
        for indicator in indicators
        for column, suffix in (("version", "version"), ("loaded_at", "at"))
    ]
    return (
        _with_empty_tables(flagged_df, raw_tables)
        .groupBy("table_name")
        .agg(*first_occurrences)
    )


def find_first_double_load(raw_df: DataFrame, entity: Entity) -> datetime | None:
    """Return the timestamp of the first load after which the rows-per-id ratio suggests a double load, if any."""
    doubled_df = (
        _load_counts({entity: raw_df})
        .withColumn("doubled", _is_double_loaded())
        .where("doubled")
    )
    return collect_single_row(doubled_df.agg(F.min("loaded_at")))[0]


def find_duplicate_files(raw_tables: RawTables) -> DataFrame:
    """Return each file whose content was already loaded under any name, with the earliest matching file."""
    fingerprints_df = union_all(
        df.groupBy(
            *_load_key_columns(entity),
            F.col(entity.feed.lineage_column).alias("source_file"),
        ).agg(content_fingerprint(entity.columns).alias("content"))
        for entity, df in raw_tables.items()
    )
    content_window = Window.partitionBy("table_name", "content").orderBy(
        "loaded_at", "source_file"
    )
    return fingerprints_df.select(
        "table_name",
        "loaded_at",
        "source_file",
        "content.row_count",
        F.first("loaded_at").over(content_window).alias("original_loaded_at"),
        F.first("source_file").over(content_window).alias("original_file"),
    ).where(F.col("original_loaded_at") < F.col("loaded_at"))


def _load_counts(raw_tables: RawTables, count_copies: bool = False) -> DataFrame:
    """Aggregate `_partial_load_counts` to one row per table and load."""
    measures = _sums("rows", "keyed", "new_ids", "fewest_known", "most_known")
    return (
        _partial_load_counts(raw_tables, count_copies)
        .groupBy("table_name", "loaded_at")
        .agg(*measures)
    )


def _partial_load_counts(
    raw_tables: RawTables, count_copies: bool = False
) -> DataFrame:
    """Return partial counts per table and load: `rows`, `keyed` (rows with a non-null id) and `new_ids`.

    A bitmap does not record which ids are duplicated within a load, so `fewest_known` and `most_known`
    are lower and upper bounds on the number of rows with an id from an earlier load. `count_copies`
    makes both exact, at the cost of shuffling every id.
    """

    def get_id_counts(entity: Entity, df: DataFrame) -> DataFrame:
        ids_df = df.select(
            typed_column(df, entity, entity.key).alias("id"), entity.load_column
        )
        id_counts_df = (
            ids_df.groupBy(*ids_df.columns).count()
            if count_copies
            else ids_df.withColumn("count", F.lit(1))
        )
        return id_counts_df.select(
            *_load_key_columns(entity), "id", F.col("count").alias("copies")
        )

    bitmaps_df = (
        union_all(get_id_counts(entity, df) for entity, df in raw_tables.items())
        .groupBy("table_name", "loaded_at", word("id"), "copies")
        .agg(bitmap_agg("id").alias("ids"), F.sum("copies").alias("rows"))
    )
    word_window = Window.partitionBy("table_name", "word").orderBy(
        F.unix_micros("loaded_at")
    )
    previous_ids = F.bit_or("ids").over(
        word_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    counts_df = bitmaps_df.withColumns(
        {
            "keyed": F.when(F.isnull("word"), 0).otherwise(F.col("rows")),
            "new_ids": F.coalesce(
                F.bit_count(bitmap_difference(F.col("ids"), previous_ids)), F.lit(0)
            ),
        }
    )
    keyed_row_count = F.col("keyed")
    new_id_count = F.col("new_ids")
    rows_per_id = F.col("copies")
    known_id_count = F.bit_count("ids") - new_id_count
    return counts_df.withColumns(
        {
            "fewest_known": F.when(new_id_count == 0, keyed_row_count).otherwise(
                known_id_count * rows_per_id
            ),
            "most_known": F.when(known_id_count == 0, 0).otherwise(
                keyed_row_count - new_id_count * rows_per_id
            ),
        }
    )


def _is_over_half(count_column: str) -> Column:
    return F.col(count_column) * 2 > F.col("rows")


def _is_double_loaded() -> Column:
    has_null_id = (_running_sum("rows") > _running_sum("keyed")).cast("int")
    return is_likely_double_load(
        _running_sum("rows"), _running_sum("new_ids") + has_null_id
    )


def _load_key_columns(entity: Entity) -> list[Column]:
    return [
        F.expr(f"'{entity.raw_table}' AS table_name"),
        F.expr(f"{entity.load_column} AS loaded_at"),
    ]


def _sums(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _with_empty_tables(loads_df: DataFrame, raw_tables: RawTables) -> DataFrame:
    return with_placeholders(
        loads_df, "table_name", [entity.raw_table for entity in raw_tables]
    )


def _version_number() -> Column:
    return (_running_sum(F.lit(1)) - 1).alias("version")


def _running_sum(value: Column | str) -> Column:
    return F.sum(value).over(Window.partitionBy("table_name").orderBy("loaded_at"))
