"""Validate a delivery before spending compute on loading it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiergate.entities import Entity
from tiergate.errors import DeliveryRejected
from tiergate.functions.json_lines import json_type, with_typed_fields
from tiergate.operators.reshape import union_all, with_placeholders
from tiergate.session import run_concurrently
from tiergate.sources.delivery import Delivery
from tiergate.sources.warehouse import Warehouse

MANIFEST_FOLDER = "manifest"
REPORT_TABLE = "manifest_report"
MANIFEST_FIELDS = {"folder": "string", "file_name": "string", "rows": "bigint"}


def delivery_status(delivery: Delivery, entities: Sequence[Entity]) -> DataFrame:
    """Return file count, row count and status (ok, empty, missing) per entity; `released` means all are ok."""
    names = [entity.name for entity in entities]
    file_count = F.count("file_name")
    row_count = F.coalesce(F.sum("row_count"), F.lit(0))
    status = (
        F.when(file_count == 0, "missing").when(row_count == 0, "empty").otherwise("ok")
    )
    return (
        with_placeholders(delivery.files(names), "folder", names)
        .groupBy(F.col("folder").alias("entity"))
        .agg(
            file_count.alias("files"),
            row_count.alias("row_count"),
            status.alias("status"),
        )
        .withColumn(
            "released", F.bool_and(F.col("status") == "ok").over(Window.partitionBy())
        )
    )


def require_delivered(delivery: Delivery, entities: Sequence[Entity]) -> None:
    """Raise `DeliveryRejected`, listing every problem, if any entity is missing or empty.

    Applies the same rule as `delivery_status`, but reads only the first row of each folder to avoid a
    second full scan. Also rejects hidden files, since Spark would silently skip their rows.
    """

    def find_problem(entity: Entity) -> str | None:
        if hidden_files := delivery.hidden_files(entity.name):
            return f"{entity.name} has {len(hidden_files)} hidden files that need other names, such as {hidden_files[0]}"
        rows = delivery.rows(entity.name)
        if not rows.isEmpty():
            return None
        return f"{entity.name} is {'empty' if rows.inputFiles() else 'missing'}"

    problems = list(
        filter(None, run_concurrently(delivery.spark, find_problem, entities))
    )
    if problems:
        raise DeliveryRejected(f"{delivery.root}: {'; '.join(problems)}")


def compare_with_manifest(delivery: Delivery) -> DataFrame:
    """Return expected and actual row counts per file, with status ok, mismatch, missing or unlisted."""
    delivered = delivery.files().withColumnRenamed("row_count", "actual_rows")
    expected = F.col("expected_rows")
    actual = F.col("actual_rows")
    status = (
        F.when(actual.isNull(), "missing")
        .when(expected.isNull(), "unlisted")
        .when(expected != actual, "mismatch")
        .otherwise("ok")
    )
    return (
        union_all([_read_manifest(delivery), delivered])
        .groupBy("folder", "file_name")
        .agg(
            F.max("rows").alias("expected_rows"),
            F.max("actual_rows").alias("actual_rows"),
        )
        .where(
            expected.isNotNull()
            | (actual.isNotNull() & (F.col("folder") != MANIFEST_FOLDER))
        )
        .withColumn("status", status)
    )


def require_manifest_match(delivery: Delivery, warehouse: Warehouse) -> None:
    """Write the comparison to `manifest_report`, then raise `DeliveryRejected` if any file is not ok."""
    report = warehouse.table(REPORT_TABLE)
    problems = report.replace(compare_with_manifest(delivery)).where(
        F.col("status") != "ok"
    )
    status_counts = sorted(problems.groupBy("status").count().collect())
    if status_counts:
        summary = ", ".join(f"{count} {status}" for status, count in status_counts)
        raise DeliveryRejected(
            f"files differ from the manifest ({summary}); see {report.location}"
        )


def _read_manifest(delivery: Delivery) -> DataFrame:
    """Parse the manifest entries; `rows` is null unless all three fields are present and correctly typed.

    A filter here would be pushed down below the parsing and re-parse the JSON for every field it tests.
    """
    entries = with_typed_fields(delivery.rows(MANIFEST_FOLDER))
    field_exprs = []
    for name, data_type in MANIFEST_FIELDS.items():
        value = f"fields['{name}']"
        field_exprs.append(
            f"CASE WHEN {json_type(value)} = '{data_type}' THEN try_cast({value} AS {data_type}) END"
        )
    parsed = entries.selectExpr(*field_exprs).toDF(*MANIFEST_FIELDS)
    return parsed.withColumn(
        "rows", F.when(F.isnotnull("folder") & F.isnotnull("file_name"), F.col("rows"))
    )
