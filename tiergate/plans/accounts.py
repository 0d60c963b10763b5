"""Accounts pipeline: ingest users, reviews and transactions, build and validate models, then publish or alert."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiergate.entities import ACCOUNTS, Entity
from tiergate.ingest.bronze import ingest_source
from tiergate.plans.model_build import (
    DAILY_MART,
    GOLD_MODELS,
    MODEL_NAMES,
    BuildResult,
    build_models,
)
from tiergate.plans.publishing import (
    ALERTS_TABLE,
    RunOutcome,
    alerting,
    publish_or_alert,
)
from tiergate.quality.audit import LOG_TABLE, AuditLog
from tiergate.quality.checks import Check
from tiergate.quality.gate import run_gate
from tiergate.quality.suite import FAILURE_STATUSES, load_bundled_suite
from tiergate.session import run_concurrently
from tiergate.sources.dataset import RATES_TABLE
from tiergate.sources.delivery import Delivery
from tiergate.sources.scratch import unique_name
from tiergate.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Layers:
    """Medallion layers: raw tables in bronze, all built models in silver, and only published tables in gold."""

    bronze: Warehouse
    silver: Warehouse
    gold: Warehouse

    @classmethod
    def create(cls, spark: SparkSession, root: str, schema_prefix: str = "") -> Layers:
        """Set up the three warehouses under `root`, creating any missing catalog schemas."""
        names = ("bronze", "silver", "gold")
        layers = [
            Warehouse(spark, f"{root}/{name}", schema_prefix + name) for name in names
        ]
        for warehouse in layers:
            warehouse.create_schema()
        return cls(*layers)

    def sources(self, rates_df: DataFrame) -> dict[str, DataFrame]:
        """Return the model sources (bronze tables and exchange rates), keyed by table name."""
        return {
            entity.raw_table: self.bronze[entity.raw_table] for entity in ACCOUNTS
        } | {RATES_TABLE: rates_df}

    def models(self) -> dict[str, DataFrame]:
        """Return the models that have been built, keyed by name."""
        return {
            name: self.silver[name]
            for name in MODEL_NAMES
            if self.silver.table(name).exists()
        }

    def expose(self) -> None:
        """Register SQL views for the tables in every layer."""
        self.bronze.expose(entity.raw_table for entity in ACCOUNTS)
        self.silver.expose([*MODEL_NAMES, LOG_TABLE])
        self.gold.expose([*GOLD_MODELS, ALERTS_TABLE])


@dataclass(frozen=True)
class AccountsRun:
    """A pipeline run for a single delivery. Ingestion is idempotent for a given run ID.

    The daily mart is fully refreshed by default. With `lookback_days`, it is updated incrementally,
    starting that many days before its latest date. If the lookback window misses a late-arriving row,
    the revenue conservation check blocks publishing.
    """

    delivery: Delivery
    rates: DataFrame
    layers: Layers
    run_id: str
    checks: Sequence[Check] = field(
        default_factory=lambda: load_bundled_suite("accounts")
    )
    lookback_days: int | None = None

    def run(self) -> RunOutcome:
        """Job entry point: call `attempt`, refresh the SQL views, and raise if any check failed."""
        outcome = self.attempt()
        self.layers.expose()
        outcome.report.raise_on_failure()
        return outcome

    def attempt(self) -> RunOutcome:
        """Ingest, build and validate, then publish the gold models if no check failed. Alert on any failure."""
        with alerting(self.layers.gold, self.run_id, "accounts_run"):
            run_concurrently(self.delivery.spark, self._ingest, ACCOUNTS)
            sources = self.layers.sources(self.rates)
            build = build_models(
                sources, self.layers.silver, lookback_days=self.lookback_days
            )
            return verify_and_publish(build, self.checks, self.layers, self.run_id)

    def _ingest(self, entity: Entity) -> None:
        ingest_source(self.delivery, entity, self.layers.bronze, self.run_id)


def verify_and_publish(
    build: BuildResult, checks: Sequence[Check], layers: Layers, run_id: str
) -> RunOutcome:
    """Validate every stage of a build, log the results, then publish its gold models or alert.

    A rerun rebuilds the models, so each attempt is logged under a unique ID prefixed with the run ID.
    """
    report = run_gate(
        checks,
        build.tables,
        AuditLog(layers.silver),
        unique_name(run_id),
        enforce=False,
    )
    candidates = {
        name: layers.silver.table(name) for name in GOLD_MODELS if name in build.tables
    }
    published = publish_or_alert(candidates, report, layers.gold, run_id)
    return RunOutcome(build.tables[DAILY_MART], report, published)


def summarize_stages(results_df: DataFrame) -> DataFrame:
    """Return the passed and failed check counts and total failures for each stage."""
    return results_df.groupBy("stage").agg(
        F.count_if(F.col("status") == "pass").alias("passed"),
        F.count_if(F.col("status").isin(*FAILURE_STATUSES)).alias("failed"),
        F.sum("failures").alias("failures"),
    )
