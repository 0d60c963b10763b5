"""Schema inference and enforcement for delivered JSON files."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiergate.entities import Entity
from tiergate.functions.json_lines import json_type, with_typed_fields
from tiergate.functions.sql_text import format_string_literals
from tiergate.ingest.bronze import as_declared, resolve_layout
from tiergate.operators.reshape import union_all
from tiergate.operators.skew import find_hot_keys_from_counts, salted_join
from tiergate.session import run_concurrently
from tiergate.sources.delivery import Delivery, file_name
from tiergate.sources.warehouse import Warehouse

VERDICTS_TABLE = "file_verdicts"

# JSON types accepted for each column type.
_COMPATIBLE_TYPES = {
    "bigint": ("bigint",),
    "double": ("bigint", "double"),
    "string": ("string",),
    "boolean": ("boolean",),
}


def infer_fields(delivery: Delivery, entities: Sequence[Entity]) -> DataFrame:
    """Profile each folder's top-level fields over all lines: inferred type, counts and whether declared."""
    lines = union_all(
        delivery.rows(e.name).select(F.lit(e.name).alias("folder"), "line")
        for e in entities
    )
    field_names = F.explode_outer(F.array_distinct(F.map_keys("fields")))
    exploded = with_typed_fields(lines).select(
        "folder", "fields", field_names.alias("field_name")
    )
    value_type = F.expr(json_type("fields[field_name]"))
    by_type = exploded.groupBy("folder", "field_name", value_type.alias("type"))
    type_counts = by_type.agg(F.count("field_name").alias("lines")).where(
        F.col("lines") > 0
    )

    types = F.sort_array(F.collect_set("type"))
    line_count = F.col("lines")
    inferred_type = (
        F.when(F.size(types) == 1, F.get(types, 0))
        .when(types == F.lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    declared = format_string_literals(
        f"{entity.name}/{name}" for entity in entities for name in entity.columns
    )
    is_declared = F.expr(f"folder || '/' || field_name IN ({declared})")
    return type_counts.groupBy("folder", "field_name").agg(
        inferred_type.alias("inferred_type"),
        F.sum(F.when(F.col("type").isNotNull(), line_count).otherwise(0)).alias(
            "value_count"
        ),
        F.sum(F.when(F.col("type") == "string", line_count).otherwise(0)).alias(
            "string_count"
        ),
        is_declared.alias("expected"),
    )


def validate_files(delivery: Delivery, entities: Sequence[Entity]) -> DataFrame:
    """Return total rows, rows violating the raw schema and one `reason` per file, including empty files."""
    entity_dfs = []
    for entity in entities:
        lines = delivery.rows(entity.name)
        validated = (
            with_typed_fields(lines)
            .withColumn("problem", _first_schema_violation(entity))
            .drop("fields")
        )
        entity_dfs.append(
            union_all([validated, delivery.listing(lines)]).withColumn(
                "entity", F.lit(entity.name)
            )
        )
    problem_counts = (
        union_all(entity_dfs)
        .groupBy("entity", "source_file", "problem")
        .agg(F.count("line").alias("lines"))
    )
    return problem_counts.groupBy("entity", "source_file").agg(
        F.sum("lines").alias("row_count"),
        F.sum(F.when(F.isnull("problem"), 0).otherwise(F.col("lines"))).alias(
            "bad_rows"
        ),
        (F.count("problem") == 0).alias("accepted"),
        F.min("problem").alias("reason"),
    )


def append_conforming_files(
    delivery: Delivery, entities: Sequence[Entity], warehouse: Warehouse, run_id: str
) -> DataFrame:
    """Append each file to its entity's table, rejecting the entire file if any row violates the schema.

    Validation results, including rejection reasons, are first logged to the `file_verdicts` table.
    Returns the results for this run.
    """
    log_table = warehouse.table(VERDICTS_TABLE)
    log_table.append(
        validate_files(delivery, entities).withColumn("run_id", F.lit(run_id)), run_id
    )
    results = log_table.read().where(F.col("run_id") == run_id)
    hot_keys = find_hot_keys_from_counts(results, "source_file", "row_count")

    def append_accepted_files(entity: Entity) -> None:
        table = warehouse.table(entity.raw_table)
        load_ts = datetime.now(timezone.utc)
        lines = salted_join(
            delivery.rows(entity.name),
            results.where("accepted"),
            "source_file",
            hot_keys,
            "left_semi",
        )
        table.append(
            resolve_layout(table, as_declared)(lines, entity, F.lit(load_ts)),
            run_id,
            load_ts,
        )

    run_concurrently(warehouse.spark, append_accepted_files, entities)
    return results


def with_stored_rows(
    validation_results: DataFrame, entities: Sequence[Entity], warehouse: Warehouse
) -> DataFrame:
    """Return validation results by file name, with each file's current row count in its target table."""
    source_files = union_all(
        warehouse[entity.raw_table].select("_source_file") for entity in entities
    )
    stored_counts = (
        source_files.groupBy("_source_file").count().toDF("source_file", "stored_rows")
    )
    return validation_results.join(stored_counts, "source_file", "left").select(
        "entity",
        file_name("source_file").alias("file_name"),
        "row_count",
        "bad_rows",
        "accepted",
        F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"),
    )


def _first_schema_violation(entity: Entity) -> Column:
    """Return the first violation of the entity's raw schema in a line's `fields`, or null if valid."""
    undeclared = f"array_except(map_keys(fields), array({format_string_literals(entity.columns)}))"
    cases = [
        "WHEN fields IS NULL THEN 'a line is not one JSON object'",
        f"WHEN size({undeclared}) > 0 THEN 'undeclared field ' || array_min({undeclared})",
    ]
    for field in entity.fields:
        actual = json_type(f"fields['{field.name}']")
        allowed = format_string_literals(_COMPATIBLE_TYPES[field.raw_type])
        cases.append(
            f"WHEN {actual} NOT IN ({allowed}) THEN '{field.name} is not a {field.raw_type}'"
        )
    return F.expr(f"CASE {' '.join(cases)} END")
