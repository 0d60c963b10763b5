"""Named data quality queries that validate and profile a directory of raw tables.

These queries return their results regardless of the verdict. The jobs in `tiergate.plans` and the CLI
run the same code but fail when a check fails.

The audit log and auxiliary tables are written to the `target` warehouse directory, or to a new one by default.
The quality gate, reconciliation and row conservation checks use the cleaned tables stored there, if present.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiergate.entities import (
    CHILD_ENTITIES,
    COLLECTORS,
    ENTITIES,
    FOREIGN_KEYS,
    MARKETPLACE,
    ORDER_ITEMS,
    ORDERS,
    PARENT_ENTITIES,
    PAYMENTS,
    TRANSACTIONS,
    Entity,
    get_parent_entities,
)
from tiergate.models.cleaned import get_or_build_clean_tables
from tiergate.models.revenue import (
    MART,
    build_daily_revenue,
    stage_orders,
    stage_payments,
)
from tiergate.models.usd_revenue import convert_to_usd, daily_usd_revenue
from tiergate.operators.reshape import union_all
from tiergate.operators.skew import find_hot_foreign_keys
from tiergate.quality import baselines, conservation, findings, integrity, log_reports
from tiergate.quality.audit import LOG_SCHEMA, LOG_TABLE, AuditLog
from tiergate.quality.checks import Check, OrphanProportion
from tiergate.quality.duplicates import cluster_accounts
from tiergate.quality.gate import run_gate, run_reconciliation
from tiergate.quality.screen import find_orphan_keys
from tiergate.quality.suite import load_bundled_suite, select_stage
from tiergate.session import run_concurrently
from tiergate.sources.dataset import Dataset
from tiergate.sources.scratch import materialize, unique_name
from tiergate.sources.warehouse import Warehouse


def quality_gate(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run and log the marketplace checks on bronze, silver and the mart, with an overall verdict.

    The checks are defined in `suites/marketplace.toml`. In a job, `gate.run_gate` raises if any check fails.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.at(spark, target)
    checks = load_bundled_suite("marketplace")

    def get_or_build_silver(entity: Entity) -> DataFrame:
        if warehouse.table(entity.clean_table).exists():
            return warehouse[entity.clean_table]
        checked_columns = [
            check.column
            for check in checks
            if check.table == entity.clean_table and check.column
        ]
        required_columns = (
            entity.columns if entity in (ORDERS, PAYMENTS) else checked_columns
        )
        return materialize(
            dataset.current(entity, *required_columns), entity.clean_table
        )

    tables = dataset.raw_tables([ORDERS])
    tables |= zip(
        [e.clean_table for e in MARKETPLACE],
        run_concurrently(spark, get_or_build_silver, MARKETPLACE),
    )
    mart_df = build_daily_revenue(
        stage_orders(tables["silver_orders"]), stage_payments(tables["silver_payments"])
    )
    tables[MART] = materialize(mart_df, MART)
    report = run_gate(
        checks, tables, AuditLog(warehouse), unique_name("gate"), enforce=False
    )
    return report.frame(spark).select(
        "kind",
        "table_name",
        "column_name",
        "failures",
        "status",
        F.lit(report.verdict).alias("verdict"),
    )


def declared_check_suite(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    checks: Sequence[Check] | None = None,
    stage: str | None = None,
) -> DataFrame:
    """Run and log a custom check suite (`house_rules` by default) on the raw and cleaned tables."""
    dataset = Dataset(spark, data_dir)
    tables = dataset.raw_tables() | {
        e.clean_table: dataset.current(e) for e in ENTITIES.values()
    }
    selected_checks = select_stage(
        load_bundled_suite("house_rules") if checks is None else checks, stage
    )
    audit_log = AuditLog(Warehouse.at(spark, target))
    report = run_gate(
        selected_checks, tables, audit_log, unique_name("suite"), enforce=False
    )
    return (
        report.frame(spark)
        .drop("execution_time_s")
        .withColumn("verdict", F.lit(report.verdict))
    )


def counts_reconcile(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Reconcile bronze and silver row counts and log the results.

    Detects missing rows, extra rows and double loads masked by deduplication. In a job,
    `gate.run_reconciliation` raises on failure after all entities have been logged.
    """
    bronze = Dataset(spark, data_dir).raws(MARKETPLACE)
    warehouse = Warehouse.at(spark, target)
    silver = get_or_build_clean_tables(bronze, warehouse)
    return run_reconciliation(
        bronze, silver, AuditLog(warehouse), unique_name("run"), enforce=False
    ).counts


def rows_conserved(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Check that each raw table loses rows only to deduplication, and report how many."""
    raw_tables = Dataset(spark, data_dir).raws(ENTITIES.values())
    warehouse = Warehouse.at(spark, target)
    return conservation.check_row_conservation(
        raw_tables, get_or_build_clean_tables(raw_tables, warehouse)
    )


def revenue_conserved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the daily USD mart reconciles with the raw transactions to within one cent."""
    dataset = Dataset(spark, data_dir)
    rates_df = dataset.rates()
    mart_df = daily_usd_revenue(convert_to_usd(dataset.current(TRANSACTIONS), rates_df))
    return conservation.check_revenue_conservation(
        dataset.raw(TRANSACTIONS), rates_df, mart_df
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account for all raw payment rows and amounts between bronze and the revenue mart."""
    dataset = Dataset(spark, data_dir)
    return conservation.build_payment_bridge(
        dataset.raw(PAYMENTS), dataset.current(ORDERS, "order_ts")
    )


def expected_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected payment for each completed, shipped or returned order."""
    amounts_due_df = conservation.compute_amounts_due(
        Dataset(spark, data_dir).current(ORDERS)
    )
    return amounts_due_df.where("payable").drop("payable")


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with missing, incorrect or unexpected payments."""
    dataset = Dataset(spark, data_dir)
    return conservation.find_payment_issues(
        dataset.current(ORDERS), dataset.current(PAYMENTS)
    )


def cast_failures(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report cast failures per column and save the raw values to the `cast_failures` table."""
    raw_tables = Dataset(spark, data_dir).raws(
        filter(findings.has_casts, ENTITIES.values())
    )
    return findings.measure_cast_failures(
        raw_tables, Warehouse.at(spark, target).table("cast_failures")
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate bronze keys, distinguishing exact duplicates from conflicting versions."""
    return _run_searches(
        Dataset(spark, data_dir),
        findings.repeated_keys,
        [(entity,) for entity in MARKETPLACE],
    )


def incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver rows that would fail a not-null check and list their null columns."""
    return _run_searches(
        Dataset(spark, data_dir),
        findings.rows_with_nulls,
        [(entity,) for entity in MARKETPLACE],
    )


def accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values outside each categorical column's allowed list, with the rows affected."""
    return _run_searches(
        Dataset(spark, data_dir), findings.unlisted_values, findings.ALLOWED_VALUES
    )


def accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows with a negative price, amount or quantity."""
    return _run_searches(
        Dataset(spark, data_dir), findings.values_below, findings.NON_NEGATIVE_COLUMNS
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver rows with a foreign key that has no matching parent."""
    dataset = Dataset(spark, data_dir)
    num_tasks = dataset.task_count(MARKETPLACE)
    return integrity.orphans(
        _get_silver_keys(dataset, MARKETPLACE, num_tasks),
        find_hot_foreign_keys(dataset.raws(CHILD_ENTITIES)),
        num_tasks,
    )


def orphan_proportion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each foreign key's orphan rate with its quality gate threshold (0 if not configured)."""
    max_orphan_pcts = {
        (check.table, check.column): check.max_orphan_pct
        for check in load_bundled_suite("marketplace")
        if isinstance(check, OrphanProportion)
    }
    thresholds = {
        fk: Decimal(str(max_orphan_pcts.get((fk.child.clean_table, fk.column), 0)))
        for fk in FOREIGN_KEYS
    }
    dataset = Dataset(spark, data_dir)
    num_tasks = dataset.task_count(MARKETPLACE)
    return integrity.compute_orphan_rates(
        _get_silver_keys(dataset, CHILD_ENTITIES, num_tasks),
        dataset.raws(PARENT_ENTITIES),
        thresholds,
        num_tasks,
    )


def late_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare temporary orphans (late-arriving parents) with unresolved orphans for each load date."""
    return integrity.compute_parent_delays(Dataset(spark, data_dir).raws(MARKETPLACE))


def quarantine_cascade(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine rows with invalid keys, cascade to their dependent rows, and report the reasons."""
    dataset = Dataset(spark, data_dir)
    bronze = dataset.raws(CHILD_ENTITIES)
    hot_keys = find_hot_foreign_keys(bronze)
    num_tasks = dataset.task_count(MARKETPLACE)
    return integrity.quarantine(
        dataset.currents(MARKETPLACE),
        hot_keys,
        Warehouse.at(spark, target),
        num_tasks,
        bronze,
    )


def approx_orphan_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a low-cost check for unknown order IDs in raw order items and payments, with no false positives."""
    dataset = Dataset(spark, data_dir)
    return find_orphan_keys(
        dataset.raw_tables([ORDER_ITEMS, PAYMENTS]), dataset.raw(ORDERS), ORDERS.key
    )


def duplicate_collector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster collectors that are transitively linked by shared emails or handles."""
    collectors_df = Dataset(spark, data_dir).current(COLLECTORS, "handle", "email")
    return cluster_accounts(collectors_df, COLLECTORS.key, ["email", "handle"])


def baseline_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact null counts, distinct counts and skew for every silver column."""
    dataset = Dataset(spark, data_dir)
    num_tasks = dataset.task_count(MARKETPLACE)
    return baselines.compute_exact_profile(
        dataset.current_slices({e: e.columns for e in MARKETPLACE}, num_tasks),
        num_tasks,
    )


def suggested_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest orphan thresholds and row count bounds for the gate, using the current tables as the baseline."""
    return baselines.derive_thresholds(orphan_proportion(spark, data_dir))


def approx_bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts and approximate distinct counts for every bronze column, before cleaning."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        baselines.compute_approx_profile(dataset.raw(e).select(*e.columns), e.raw_table)
        for e in MARKETPLACE
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hot card, shop, order and account keys in the fact tables."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        baselines.find_frequent_values(dataset.raw(entity), entity.raw_table, columns)
        for entity, columns in baselines.JOIN_COLUMNS.items()
    )


def delivery_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drops and spikes in each fact table's daily delivery volume relative to its baseline."""
    return baselines.check_daily_volumes(Dataset(spark, data_dir).raws(CHILD_ENTITIES))


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival lag to help size the lookback window for incremental builds."""
    return baselines.compute_arrival_lags(
        Dataset(spark, data_dir).raws(baselines.EVENT_TIMES)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lower, median and upper order amount quantiles per shop as a baseline for range checks."""
    return baselines.estimate_amount_quantiles(
        Dataset(spark, data_dir).current(ORDERS, "shop_id", "amount")
    )


def amount_baseline_clipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's accepted order amount range by trimming outliers until convergence."""
    return baselines.compute_clipped_amount_stats(
        Dataset(spark, data_dir).current(ORDERS, "shop_id", "amount")
    )


def qc_not_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all audit log entries that did not pass, newest first."""
    return log_reports.not_clean(_read_audit_log(spark, data_dir))


def qc_orphan_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily count of orders with unknown collectors from the audit log."""
    trend_df = log_reports.daily_peak_failures(
        _read_audit_log(spark, data_dir), ORDERS.clean_table, COLLECTORS.key
    )
    return trend_df.withColumnRenamed("failures", "orphans")


def qc_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the worst daily result per check, so that counts are not mixed with binary (0/1) results."""
    return log_reports.daily_trend(_read_audit_log(spark, data_dir))


def qc_weekly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report week-over-week drift in each check's failure count."""
    return log_reports.weekly_drift(_read_audit_log(spark, data_dir))


def qc_run_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each past run with its verdict, counts by status and check execution time."""
    return log_reports.run_verdicts(_read_audit_log(spark, data_dir))


def qc_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group check failures into incidents with their location, start, recovery and duration."""
    return log_reports.incidents(_read_audit_log(spark, data_dir))


def qc_threshold_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each check's baseline failure count and execution time for threshold tuning."""
    return log_reports.threshold_baseline(_read_audit_log(spark, data_dir))


def _run_searches(
    dataset: Dataset, search_fn: Callable[..., DataFrame], search_args: Iterable[tuple]
) -> DataFrame:
    """Call `search_fn` concurrently for each argument tuple and union the results.

    Each tuple holds an entity and any extra arguments. The entity's raw table is passed ahead of them.
    """
    return union_all(
        run_concurrently(
            dataset.spark,
            lambda args: search_fn(dataset.raw(args[0]), *args),
            search_args,
        )
    )


def _read_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read(LOG_TABLE, LOG_SCHEMA)


def _get_silver_keys(
    dataset: Dataset, entities: Iterable[Entity], num_tasks: int
) -> dict[Entity, DataFrame]:
    """Return the silver tables with only their primary and foreign key columns."""
    return dataset.current_slices(
        {
            e: [e.key, *[parent.key for parent in get_parent_entities(e)]]
            for e in entities
        },
        num_tasks,
    )
