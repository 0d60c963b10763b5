"""Load a delivery folder into a raw table, adding load timestamp and lineage columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiergate.entities import Entity
from tiergate.functions.casts import safe_cast
from tiergate.functions.json_lines import may_lose_precision, with_fields
from tiergate.functions.sql_text import format_string_literals
from tiergate.operators.reshape import union_all
from tiergate.sources.delivery import Delivery, file_name
from tiergate.sources.tables import Table
from tiergate.sources.warehouse import Warehouse

Layout = Callable[[DataFrame, Entity, Column], DataFrame]


def as_received(lines: DataFrame, entity: Entity, loaded_at: Column) -> DataFrame:
    """Parse each line into a row without losing any values; `lines` may be batch or streaming.

    The schema is declared, never inferred: each entity field is a string column, so `"n/a"` in a numeric
    field is preserved, and quoted and unquoted integers read the same. Undeclared fields go into the
    `_extra` map. `_line` keeps the original text of a line that is `_malformed`, has duplicate keys, or has
    an unquoted number with an exponent or too many digits, since those are parsed as doubles.
    """
    parsed_df = with_fields(lines).selectExpr(
        "*", *[f"fields['{name}'] AS {name}" for name in entity.columns]
    )
    # Nearly all lines have only the declared fields, so this guard skips the more expensive checks.
    may_have_extra_fields = f"size(fields) > {_non_null_count_sql(entity)}"
    extra_fields = f"map_filter(fields, (name, value) -> name NOT IN ({format_string_literals(entity.columns)}))"
    has_duplicate_keys = "size(array_distinct(map_keys(fields))) < size(fields)"
    needs_raw_line = f"fields IS NULL OR ({may_have_extra_fields} AND {has_duplicate_keys}) OR {may_lose_precision('line')}"
    bronze_df = parsed_df.selectExpr(
        *entity.columns,
        f"CASE WHEN {may_have_extra_fields} AND size({extra_fields}) > 0 THEN {extra_fields} END AS _extra",
        "fields IS NULL AS _malformed",
        f"CASE WHEN {needs_raw_line} THEN line END AS _line",
        "source_file",
    )
    audit_columns = _audit_columns(entity, loaded_at) | {
        "_source_file": F.col("source_file")
    }
    return bronze_df.withColumns(audit_columns).drop("source_file")


def as_declared(lines: DataFrame, entity: Entity, loaded_at: Column) -> DataFrame:
    """Parse each line into the entity's fixed raw schema; values that cannot be cast become null."""
    columns = {
        f.name: F.expr(safe_cast(f"fields['{f.name}']", "string", f.raw_type))
        for f in entity.fields
    }
    columns |= _audit_columns(entity, loaded_at)
    return with_fields(lines).withColumns(columns).select(*columns)


def resolve_layout(table: Table, default: Layout) -> Layout:
    """Return the layout function matching a raw table's schema, or `default` if the table does not exist."""
    if not table.exists():
        return default
    return as_received if "_malformed" in table.schema.names else as_declared


def load_bronze(
    delivery: Delivery,
    entity: Entity,
    warehouse: Warehouse,
    append: bool = False,
    write_id: str | None = None,
) -> DataFrame:
    """Ingest an entity's folder as one load, overwriting or appending to its table, and return the table."""
    table = warehouse.table(entity.raw_table)
    lines = delivery.rows(entity.name)
    load_ts = datetime.now(timezone.utc)
    if not append:
        return table.replace(
            as_received(lines, entity, F.lit(load_ts)), write_id, load_ts
        )
    table.append(
        resolve_layout(table, as_received)(lines, entity, F.lit(load_ts)),
        write_id,
        load_ts,
    )
    return table.read()


def ingest_source(
    delivery: Delivery,
    entity: Entity,
    warehouse: Warehouse,
    write_id: str | None = None,
) -> datetime:
    """Append an entity's folder to its raw table as one load, and return the load timestamp.

    A new table is created with the entity's fixed schema.
    """
    table = warehouse.table(entity.raw_table)
    load_ts = datetime.now(timezone.utc)
    table.append(
        resolve_layout(table, as_declared)(
            delivery.rows(entity.name), entity, F.lit(load_ts)
        ),
        write_id,
        load_ts,
    )
    return load_ts


def file_summary(bronze_tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Count rows, malformed rows, distinct ids and non-null values per source file of `as_received` tables."""
    combined_df = union_all(
        df.selectExpr(
            f"'{entity.name}' AS entity",
            "_source_file",
            "_malformed",
            f"{entity.key} AS id",
            f"{_non_null_count_sql(entity)} AS filled",
        )
        for entity, df in bronze_tables.items()
    )
    file_stats_df = combined_df.groupBy(
        "entity", F.substring_index("_source_file", "/", -1).alias("file_name")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if("_malformed").alias("malformed_rows"),
        F.count_distinct("id").alias("distinct_ids"),
        F.sum("filled").alias("filled_values"),
    )
    return file_stats_df.withColumn("file_name", file_name("file_name"))


def load_summary(raw_df: DataFrame, entity: Entity, load_ts: datetime) -> DataFrame:
    """Return a one-row summary of what the load at `load_ts` added to a raw table."""
    is_new = F.col(entity.load_column) == load_ts
    loads_df = raw_df.groupBy(entity.load_column).agg(
        F.count("*").alias("rows"),
        F.count_distinct(F.when(is_new, F.col(entity.key))).alias("ids"),
        F.sum(F.when(is_new, F.expr(_non_null_count_sql(entity)))).alias("values"),
    )
    totals_df = loads_df.agg(
        F.lit(entity.name).alias("source"),
        F.sum(F.when(~is_new, F.col("rows"))).alias("rows_before"),
        F.sum(F.when(is_new, F.col("rows"))).alias("rows_added"),
        F.sum("rows").alias("rows_after"),
        F.sum("ids").alias("ids_added"),
        F.sum("values").alias("values_added"),
        F.count("*").alias("loads_after"),
    )
    return totals_df.fillna(0)


def _audit_columns(entity: Entity, loaded_at: Column) -> dict[str, Column]:
    """Return the load timestamp and lineage columns, named according to the entity's feed."""
    lineage_column = entity.feed.lineage_column
    lineage_value = (
        F.lit(entity.name) if lineage_column == "_source" else F.col("source_file")
    )
    return {entity.load_column: loaded_at, lineage_column: lineage_value}


def _non_null_count_sql(entity: Entity) -> str:
    return " + ".join(f"int({name} IS NOT NULL)" for name in entity.columns)
