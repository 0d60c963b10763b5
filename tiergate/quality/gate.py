"""The quality gate and reconciliation steps of a run. Both log all results before failing the job."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tiergate.entities import Entity
from tiergate.quality.audit import AuditLog
from tiergate.quality.checks import Check, Tables
from tiergate.quality.reconcile import RECONCILE_SOURCE, Reconciliation, reconcile
from tiergate.quality.suite import Report, run_checks
from tiergate.session import run_concurrently
from tiergate.sources.warehouse import Warehouse

GATE_SOURCE = "gate"


def run_gate(
    checks: Sequence[Check],
    tables: Tables,
    audit_log: AuditLog,
    invocation_id: str,
    enforce: bool = True,
) -> Report:
    """Run the checks and log the results, then raise `ChecksFailed` on failure if `enforce` is set."""
    report = run_checks(audit_log.table.spark, checks, tables)
    audit_log.record(report, GATE_SOURCE, invocation_id)
    if enforce:
        report.raise_on_failure()
    return report


def run_reconciliation(
    bronze: Mapping[Entity, DataFrame],
    silver: Mapping[Entity, DataFrame],
    audit_log: AuditLog,
    invocation_id: str,
    enforce: bool = True,
) -> Reconciliation:
    """Reconcile and log bronze and silver counts, then raise `ChecksFailed` on failure if `enforce` is set."""
    reconciliation = reconcile(bronze, silver)
    audit_log.record(reconciliation.report, RECONCILE_SOURCE, invocation_id)
    if enforce:
        reconciliation.report.raise_on_failure()
    return reconciliation


def store_failures(
    checks: Sequence[Check], report: Report, tables: Tables, warehouse: Warehouse
) -> list[str]:
    """Write each check's violations to a `failures_<check>` table and return the table names.

    Checks without failures are not queried again. If one has a table from an earlier run, it is truncated.
    """
    violations = {}
    for check, result in zip(checks, report.results, strict=True):
        table_name = f"failures_{check.name}"
        if result.failures:
            violations[table_name] = check.evidence(tables)
        elif result.status != "error" and warehouse.table(table_name).exists():
            violations[table_name] = warehouse[table_name].limit(0)
    run_concurrently(
        warehouse.spark,
        lambda name: warehouse.table(name).replace(violations[name]),
        violations,
    )
    return list(violations)
