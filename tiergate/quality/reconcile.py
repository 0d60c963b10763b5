"""Bronze-to-silver row count reconciliation, which catches issues that single-table checks cannot."""

from __future__ import annotations

import time
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tiergate.entities import Entity
from tiergate.operators.reshape import union_all
from tiergate.quality.suite import Report, Result
from tiergate.sources.literals import literal_frame

RECONCILE_SOURCE = "reconcile"
RECONCILE_KIND = "count_reconcile"
RECONCILE_CHECK = "bronze_silver_count_reconcile"

# A table with at least this many raw rows per ID is considered double-loaded.
DOUBLE_LOAD_RATIO = 1.5


@dataclass(frozen=True)
class Reconciliation:
    """Row counts (one row per entity) and the corresponding check results for the audit log."""

    counts: DataFrame
    report: Report


def is_likely_double_load(raw_row_count: Column, id_count: Column) -> Column:
    """Return whether the number of rows per ID is high enough to suggest a repeated load."""
    return raw_row_count >= id_count * DOUBLE_LOAD_RATIO


def compare_counts(
    bronze: Mapping[Entity, DataFrame], silver: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Return the bronze and silver row counts, their ratio, a status and a failure count per entity.

    The check fails if the silver table is empty or larger than its bronze table. A suspected double
    load only warns, because the uniqueness check decides whether that is a failure.
    """
    table_counts_df = union_all(
        df.agg(F.count("*").alias(count_column)).withColumn(
            "entity", F.lit(entity.name)
        )
        for count_column, tables in (("bronze_rows", bronze), ("silver_rows", silver))
        for entity, df in tables.items()
    )
    counts_df = table_counts_df.groupBy("entity").agg(
        F.max("bronze_rows").alias("bronze_rows"),
        F.max("silver_rows").alias("silver_rows"),
    )
    bronze_rows = F.col("bronze_rows")
    silver_rows = F.col("silver_rows")
    status = (
        F.when((silver_rows == 0) | (silver_rows > bronze_rows), "fail")
        .when(is_likely_double_load(bronze_rows, silver_rows), "warn")
        .otherwise("pass")
    )
    return counts_df.withColumns(
        {
            "ratio": F.try_divide(bronze_rows, silver_rows),
            "status": status,
            "failures": F.when(status == "pass", 0).otherwise(
                F.abs(bronze_rows - silver_rows)
            ),
        }
    )


def reconcile(
    bronze: Mapping[Entity, DataFrame], silver: Mapping[Entity, DataFrame]
) -> Reconciliation:
    """Evaluate `compare_counts` once and return the collected counts with their report."""
    start_time = time.perf_counter()
    counts_df = compare_counts(bronze, silver)
    rows = counts_df.collect()
    execution_time_s = (time.perf_counter() - start_time) / len(rows)
    report = Report(tuple(_row_to_result(row, execution_time_s) for row in rows))
    return Reconciliation(
        literal_frame(counts_df.sparkSession, rows, counts_df.schema), report
    )


def _row_to_result(row: Row, execution_time_s: float) -> Result:
    return Result(
        check_name=RECONCILE_CHECK,
        stage=RECONCILE_SOURCE,
        kind=RECONCILE_KIND,
        table_name=row.entity,
        column_name="",
        status=row.status,
        failures=row.failures,
        execution_time_s=execution_time_s,
        message=f"{row.bronze_rows} bronze rows, {row.silver_rows} silver rows",
    )
