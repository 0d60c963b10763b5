"""Named queries that run jobs end to end on a directory of raw tables and return the results.

Each query uses a fresh, isolated warehouse and schema, and reports failed checks instead of raising.
The job entry points, which do raise, are `MarketplaceRun.run` and `AccountsRun.run`, and the commands
`marketplace-run`, `accounts-run`, `build` and `verify`.
"""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiergate.entities import ACCOUNTS, CHILD_ENTITIES, MARKETPLACE
from tiergate.errors import ChecksFailed, DeliveryRejected, RunStopped
from tiergate.models.revenue import MART_SCHEMA
from tiergate.plans.accounts import (
    AccountsRun,
    Layers,
    summarize_stages,
    verify_and_publish,
)
from tiergate.plans.marketplace import MarketplaceRun
from tiergate.plans.model_build import (
    DAILY_MART,
    BuildResult,
    build_models,
    select_model_checks,
    get_downstream_models,
)
from tiergate.plans.publishing import RunOutcome
from tiergate.quality.audit import AuditLog
from tiergate.quality.suite import Report, load_bundled_suite, run_checks, select_stage
from tiergate.sources.dataset import RATES_TABLE, Dataset
from tiergate.sources.literals import empty_frame
from tiergate.sources.scratch import scratch_folder, unique_name
from tiergate.sources.warehouse import Warehouse


def marketplace_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the marketplace job and return its candidate mart with check counts and publish status.

    If delivery validation or reconciliation fails, no mart is built and the result is empty.
    """
    try:
        outcome = _create_marketplace_run(spark, data_dir).attempt()
    except (DeliveryRejected, ChecksFailed):
        outcome = RunOutcome(empty_frame(spark, MART_SCHEMA), Report(), published=False)
    return outcome.mart.withColumns(
        {
            "checks_warned": F.lit(len(outcome.report.warned)).cast("bigint"),
            "checks_failed": F.lit(len(outcome.report.failed)).cast("bigint"),
            "published": F.lit(outcome.published),
        }
    )


def marketplace_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a run during ingestion and after reconciliation, resume it each time, and return its audit log."""
    run = _create_marketplace_run(spark, data_dir)
    for stop_steps in ([entity.raw_table for entity in CHILD_ENTITIES], ["mart"], []):
        with suppress(RunStopped, DeliveryRejected, ChecksFailed):
            reopened_warehouse = Warehouse(
                spark, run.warehouse.root, run.warehouse.schema
            )
            replace(run, warehouse=reopened_warehouse, stop_before=stop_steps).attempt()
    log_df = AuditLog(run.warehouse).results(run.run_id)
    return log_df.select(
        "source", "kind", "table_name", "column_name", "status", "failures"
    )


def verified_publish_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the accounts job and return its candidate mart with the failed check count and publish status."""
    data = Dataset(spark, data_dir)
    outcome = AccountsRun(
        data.delivery(ACCOUNTS), data.rates(), _create_layers(spark), unique_name("run")
    ).attempt()
    return outcome.mart.withColumns(
        {
            "checks_failed": F.lit(len(outcome.report.failed)).cast("bigint"),
            "published": F.lit(outcome.published),
        }
    )


def gated_model_build(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build and validate the eight models and return a summary. A failure blocks only downstream models."""
    checks = select_model_checks(load_bundled_suite("accounts"))
    return build_models(
        _read_sources(spark, data_dir), Warehouse.at(spark, target), checks
    ).summary()


def verify_integrity(
    spark: SparkSession, data_dir: str, stage: str | None = None
) -> DataFrame:
    """Run the staging, intermediate, gold and conservation checks, or only those for `stage`."""
    build = _build_up_to_mart(spark, data_dir, Warehouse.scratch(spark), stage)
    report = run_checks(
        spark, select_stage(load_bundled_suite("accounts"), stage), build.tables
    )
    return report.frame(spark).select(
        "stage", "kind", "table_name", "column_name", "failures", "status"
    )


def publish_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try publishing to an empty mart and return per-stage check results, the action taken and row counts."""
    layers = _create_layers(spark)
    build = _build_up_to_mart(spark, data_dir, layers.silver)
    layers.gold.table(DAILY_MART).create(build.tables[DAILY_MART].schema)
    layers.gold.expose([DAILY_MART])
    outcome = verify_and_publish(
        build, load_bundled_suite("accounts"), layers, unique_name("run")
    )
    published_df = spark.table(layers.gold.view_name(DAILY_MART))
    return summarize_stages(outcome.report.frame(spark)).withColumns(
        {
            "action": F.lit("publish" if outcome.published else "alert"),
            "candidate_rows": F.lit(outcome.mart.count()).cast("bigint"),
            "published_rows": F.lit(published_df.count()).cast("bigint"),
        }
    )


def _create_marketplace_run(spark: SparkSession, data_dir: str) -> MarketplaceRun:
    warehouse = Warehouse(
        spark, scratch_folder(spark, "marketplace"), unique_name("marketplace")
    )
    return MarketplaceRun(
        Dataset(spark, data_dir).delivery(MARKETPLACE), warehouse, unique_name("run")
    )


def _create_layers(spark: SparkSession) -> Layers:
    return Layers.create(
        spark, scratch_folder(spark, "accounts"), unique_name("accounts") + "_"
    )


def _read_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    data = Dataset(spark, data_dir)
    return data.raw_tables(ACCOUNTS) | {RATES_TABLE: data.rates()}


def _build_up_to_mart(
    spark: SparkSession, data_dir: str, warehouse: Warehouse, stage: str | None = None
) -> BuildResult:
    """Build every model that has checks or feeds the daily mart, or only those needed for `stage`."""
    return build_models(
        _read_sources(spark, data_dir),
        warehouse,
        leave_out=["user_activity", *get_downstream_models(stage)],
    )
