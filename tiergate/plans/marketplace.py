"""Daily marketplace pipeline, from delivered files to the published revenue mart."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tiergate.entities import MARKETPLACE, ORDERS, PAYMENTS, Entity
from tiergate.errors import RunStopped
from tiergate.ingest.bronze import load_bronze
from tiergate.ingest.manifest import require_delivered, require_manifest_match
from tiergate.models import revenue
from tiergate.models.cleaned import rebuild_clean_table
from tiergate.plans.publishing import (
    ALERTS_TABLE,
    RunOutcome,
    alerting,
    publish_or_alert,
    store_alert,
)
from tiergate.quality.audit import LOG_TABLE, AuditLog
from tiergate.quality.checks import Check, Tables
from tiergate.quality.gate import GATE_SOURCE, run_gate, run_reconciliation
from tiergate.quality.reconcile import RECONCILE_SOURCE
from tiergate.quality.suite import Report, load_bundled_suite
from tiergate.session import run_concurrently
from tiergate.sources.delivery import Delivery
from tiergate.sources.warehouse import Warehouse

CANDIDATE_MART = f"{revenue.MART}_candidate"
LAYER_TABLES = [
    name for entity in MARKETPLACE for name in (entity.raw_table, entity.clean_table)
]
STEPS = [*LAYER_TABLES, "reconcile", "mart", "gate", "publish"]


@dataclass(frozen=True)
class MarketplaceRun:
    """A pipeline run for a single delivery.

    Writes are idempotent, keyed by run ID. To resume an interrupted run, restart it with the same ID:
    completed steps are skipped, and partially written tables, which are never visible to readers,
    are rewritten. A run cannot be resumed once a later run has overwritten its tables.

    `skip_gate` stops after building the candidate mart, without validating or publishing it.
    `keep_loads` appends to bronze instead of overwriting it. `check_manifest` also validates the files
    against the vendor's manifest. `stop_before` lists the `STEPS` to pause before.
    """

    delivery: Delivery
    warehouse: Warehouse
    run_id: str
    checks: Sequence[Check] = field(
        default_factory=lambda: load_bundled_suite("marketplace")
    )
    skip_gate: bool = False
    keep_loads: bool = False
    check_manifest: bool = False
    stop_before: Collection[str] = ()

    def run(self) -> RunOutcome:
        """Job entry point: call `attempt`, refresh the SQL views, and raise if any check failed."""
        try:
            outcome = self.attempt()
        finally:
            self.expose()
        outcome.report.raise_on_failure()
        return outcome

    def attempt(self) -> RunOutcome:
        """Run the steps until one fails. Every failure stores an alert; all but quality gate failures also raise."""
        with alerting(self.warehouse, self.run_id, "marketplace_run"):
            return self._steps()

    def expose(self) -> None:
        """Register SQL views for the layer tables, staging models, logs and published mart."""
        self.warehouse.expose([*LAYER_TABLES, LOG_TABLE, ALERTS_TABLE, revenue.MART])
        for entity, columns in (
            (ORDERS, revenue.STG_ORDERS),
            (PAYMENTS, revenue.STG_PAYMENTS),
        ):
            self.warehouse.expose_as(f"stg_{entity.name}", entity.clean_table, columns)

    def _steps(self) -> RunOutcome:
        self.warehouse.create_schema()
        audit_log = AuditLog(self.warehouse)
        require_delivered(self.delivery, MARKETPLACE)
        if self.check_manifest:
            require_manifest_match(self.delivery, self.warehouse)

        tables: dict[str, DataFrame] = {}
        for entity_tables in run_concurrently(
            self.warehouse.spark, self._load_and_clean, MARKETPLACE
        ):
            tables |= entity_tables
        report = self._reconcile(tables, audit_log)
        if report.failed:
            store_alert(report, self.warehouse, self.run_id)
            report.raise_on_failure()
        self._begin("mart")
        mart_df = build_candidate(self.warehouse, self.run_id)
        if self.skip_gate:
            return RunOutcome(mart_df, report, published=False)
        self._begin("gate")
        report += resume_gate(
            self.checks, tables | {revenue.MART: mart_df}, audit_log, self.run_id
        )
        self._begin("publish")
        return RunOutcome(
            mart_df, report, publish_candidate(self.warehouse, report, self.run_id)
        )

    def _load_and_clean(self, entity: Entity) -> dict[str, DataFrame]:
        self._begin(entity.raw_table)
        bronze_df = load_bronze(
            self.delivery, entity, self.warehouse, self.keep_loads, self.run_id
        )
        self._begin(entity.clean_table)
        silver_df = rebuild_clean_table(bronze_df, entity, self.warehouse, self.run_id)
        return {entity.raw_table: bronze_df, entity.clean_table: silver_df}

    def _reconcile(self, tables: dict[str, DataFrame], audit_log: AuditLog) -> Report:
        self._begin("reconcile")
        bronze = {entity: tables[entity.raw_table] for entity in MARKETPLACE}
        silver = {entity: tables[entity.clean_table] for entity in MARKETPLACE}
        logged = audit_log.recall(RECONCILE_SOURCE, self.run_id)
        return (
            logged
            if logged.results
            else run_reconciliation(
                bronze, silver, audit_log, self.run_id, enforce=False
            ).report
        )

    def _begin(self, step: str) -> None:
        if step in self.stop_before:
            raise RunStopped(f"run {self.run_id} stopped before {step}")


def build_candidate(warehouse: Warehouse, run_id: str) -> DataFrame:
    """Build the revenue mart from silver into a candidate table, leaving the published mart unchanged."""
    orders_df = revenue.stage_orders(warehouse[ORDERS.clean_table])
    payments_df = revenue.stage_payments(warehouse[PAYMENTS.clean_table])
    return warehouse.table(CANDIDATE_MART).replace(
        revenue.build_daily_revenue(orders_df, payments_df), run_id
    )


def get_tables_to_check(warehouse: Warehouse) -> Tables:
    """Return the warehouse's tables, substituting the candidate mart, if any, for the published one."""
    candidate = warehouse.table(CANDIDATE_MART)
    return ChainMap(
        {revenue.MART: candidate.read()} if candidate.exists() else {}, warehouse
    )


def resume_gate(
    checks: Sequence[Check], tables: Tables, audit_log: AuditLog, run_id: str
) -> Report:
    """Run and log the checks not yet logged for this run, and return both previous and new results."""
    logged = audit_log.recall(GATE_SOURCE, run_id)
    completed = {result.check_name for result in logged.results}
    return logged + run_gate(
        [c for c in checks if c.name not in completed],
        tables,
        audit_log,
        run_id,
        enforce=False,
    )


def publish_candidate(warehouse: Warehouse, report: Report, run_id: str) -> bool:
    """Publish the candidate mart if no check in the report failed; otherwise store an alert."""
    return publish_or_alert(
        {revenue.MART: warehouse.table(CANDIDATE_MART)}, report, warehouse, run_id
    )
