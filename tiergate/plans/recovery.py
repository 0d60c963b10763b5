"""Diagnose a duplicate load and roll bronze tables back to an earlier version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiergate.entities import Entity
from tiergate.history.maintenance import restore
from tiergate.operators.reshape import union_all
from tiergate.quality.audit import AuditLog
from tiergate.quality.checks import Unique
from tiergate.quality.gate import run_gate, run_reconciliation
from tiergate.session import run_concurrently
from tiergate.sources.warehouse import Warehouse


def diagnose_and_restore(
    warehouse: Warehouse, entities: Sequence[Entity], version: int, run_id: str
) -> DataFrame:
    """Run and log reconciliation and uniqueness checks, then restore every bronze table to `version`.

    Both checks detect a duplicate load, which silver masks because it deduplicates by ID. Returns one
    row per entity with both check results and bronze's row and duplicate ID counts after the restore.
    """
    bronze = {entity: warehouse[entity.raw_table] for entity in entities}
    silver = {entity: warehouse[entity.clean_table] for entity in entities}
    uniqueness_checks = {
        entity: Unique(table=entity.raw_table, column=entity.key) for entity in entities
    }
    audit_log = AuditLog(warehouse)
    counts_df = run_reconciliation(
        bronze, silver, audit_log, run_id, enforce=False
    ).counts
    report = run_gate(
        list(uniqueness_checks.values()), warehouse, audit_log, run_id, enforce=False
    )
    uniqueness_results = dict(zip(entities, report.results))

    def restore_and_count(entity: Entity) -> DataFrame:
        restore(warehouse.table(entity.raw_table), entity, version)
        check = uniqueness_checks[entity]
        return (
            check.probe()
            .frame(warehouse)
            .agg(
                F.lit(entity.name).alias("entity"),
                F.lit(uniqueness_results[entity].failures)
                .cast("bigint")
                .alias("duplicated_ids"),
                F.lit(uniqueness_results[entity].status).alias("unique_status"),
                F.coalesce(F.sum("row_count"), F.lit(0)).alias("restored_rows"),
                check.failures().alias("restored_duplicated_ids"),
            )
        )

    restore_stats_df = union_all(
        run_concurrently(warehouse.spark, restore_and_count, entities)
    )
    return counts_df.join(restore_stats_df, "entity").select(
        "entity",
        "bronze_rows",
        "silver_rows",
        "duplicated_ids",
        F.col("status").alias("reconcile_status"),
        "unique_status",
        "restored_rows",
        "restored_duplicated_ids",
    )
