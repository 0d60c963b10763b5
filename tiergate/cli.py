"""The command line: one subcommand per job, for a scheduler to call.

A job that refuses to go on, for a failed check or otherwise, says why and exits with code 1.
"""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import wraps
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tiergate.entities import (
    ACCOUNTS,
    COLLECTORS,
    ENTITIES,
    MARKETPLACE,
    ORDERS,
    PAYMENTS,
    TRANSACTIONS,
    Entity,
)
from tiergate.errors import JobError
from tiergate.functions.dates import utc
from tiergate.history import loads, maintenance, versions
from tiergate.ingest import bronze, manifest, schemas
from tiergate.ingest.export import Export
from tiergate.models.cleaned import rebuild_clean_table
from tiergate.named_queries import named_queries
from tiergate.plans import marketplace
from tiergate.plans.accounts import AccountsRun, Layers
from tiergate.plans.marketplace import STEPS, MarketplaceRun
from tiergate.plans.model_build import build_models, select_model_checks
from tiergate.plans.publishing import ALERTS_TABLE, alerting, store_alert
from tiergate.quality import gate, log_reports
from tiergate.quality.audit import LOG_TABLE, AuditLog
from tiergate.quality.checks import Check
from tiergate.quality.reconcile import RECONCILE_SOURCE
from tiergate.quality.suite import Report, load_bundled_suite, parse_suite, select_stage
from tiergate.session import build_session
from tiergate.sources.dataset import Dataset, read_rates
from tiergate.sources.delivery import Delivery
from tiergate.sources.scratch import unique_name
from tiergate.sources.warehouse import Warehouse
from tiergate.streaming.job import StreamJob
from tiergate.streaming.loads import StreamDeduplicator, SilverUpsert, ingest_new_files
from tiergate.streaming.models import LiveDailyRevenue, LiveUserSessions
from tiergate.streaming.monitors import OrderQualityMonitor, OrphanPaymentMonitor

Job = Callable[[SparkSession, Namespace], None]

MAX_DISPLAY_ROWS = 200

LOG_REPORTS = {
    "not-clean": log_reports.not_clean,
    "verdicts": log_reports.run_verdicts,
    "trend": log_reports.daily_trend,
    "drift": log_reports.weekly_drift,
    "incidents": log_reports.incidents,
    "baseline": log_reports.threshold_baseline,
}


def version_or_time(text: str) -> int | datetime:
    """A version number, or else a moment."""
    return int(text) if text.isdigit() else utc(text)


OPTIONS = {
    "entity": {"choices": ENTITIES},
    "name": {
        "choices": sorted(named_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "report": {"choices": LOG_REPORTS},
    "--as-of": {
        "required": True,
        "type": version_or_time,
        "help": "a version number or a UTC time",
    },
    "--check-manifest": {
        "action": "store_true",
        "help": "also hold the files against the manifest",
    },
    "--data": {
        "required": True,
        "help": "a warehouse, or a folder of raw tables named <table>.parquet",
    },
    "--every": {
        "help": "keep running at an interval such as '1 minute'; otherwise stop when caught up"
    },
    "--keep-failures": {
        "action": "store_true",
        "help": "store what offends in failures_<check> tables",
    },
    "--keep-loads": {
        "action": "store_true",
        "help": "add to bronze instead of replacing it",
    },
    "--keep-null-keys": {
        "action": "store_true",
        "help": "keep all rows without an id, not just one",
    },
    "--landing": {
        "required": True,
        "help": "folder with one folder of JSON-lines files per entity",
    },
    "--lookback-days": {
        "type": int,
        "help": "update the mart from so many days before its latest day",
    },
    "--min-age-days": {
        "type": float,
        "default": 7,
        "help": "spare folders that may still be in use",
    },
    "--output": {
        "help": "new folder for the whole result as Parquet; otherwise its start is shown"
    },
    "--rates": {"required": True, "help": "Parquet list of currency and rate_to_usd"},
    "--run-id": {
        "help": "give the same id again to resume a run; a new one by default"
    },
    "--schema": {
        "help": "catalog schema in which to keep SQL views of the tables, created if absent"
    },
    "--schema-prefix": {
        "default": "",
        "help": "put before the schema names bronze, silver and gold",
    },
    "--skip-gate": {
        "action": "store_true",
        "help": "end with the candidate mart, unpublished",
    },
    "--stage": {"help": "run only the checks of this stage"},
    "--stop-before": {"nargs": "+", "choices": STEPS, "default": (), "metavar": "STEP"},
    "--suite": {"help": "a .toml file of checks, or the name of a bundled suite"},
    "--target-bytes": {
        "type": int,
        "help": "file size to aim at; up to 128 MB by default",
    },
    "--to": {
        "required": True,
        "help": "folder below which a new delivery folder is made",
    },
    "--version": {"required": True, "type": int},
    "--warehouse": {"required": True, "help": "folder of the stored tables"},
}

COMMANDS: dict[Job, list[str]] = {}


def command(options: str) -> Callable[[Job], Job]:
    """Make a function a subcommand that takes these `OPTIONS`; its docstring is the help text."""

    def register(job: Job) -> Job:
        COMMANDS[job] = options.split()
        return job

    return register


def step(job: Job) -> Job:
    """Make a step of a run leave an alert in its warehouse when it fails."""

    @wraps(job)
    def guarded(spark: SparkSession, args: Namespace) -> None:
        with alerting(Warehouse(spark, args.warehouse), args.run_id, job.__name__):
            job(spark, args)

    return guarded


@command(
    "--landing --warehouse --schema --run-id --suite --skip-gate --keep-loads --check-manifest --stop-before"
)
def marketplace_run(spark: SparkSession, args: Namespace) -> None:
    """Load a marketplace delivery, clean and check it, and publish the revenue mart."""
    run = MarketplaceRun(
        Delivery(spark, args.landing),
        _open_warehouse(spark, args),
        args.run_id,
        checks=_load_suite(args.suite or "marketplace"),
        skip_gate=args.skip_gate,
        keep_loads=args.keep_loads,
        check_manifest=args.check_manifest,
        stop_before=args.stop_before,
    )
    _report_check_results(spark, run.run().report)


@command(
    "--landing --warehouse --rates --schema-prefix --run-id --suite --lookback-days"
)
def accounts_run(spark: SparkSession, args: Namespace) -> None:
    """Ingest users, reviews and transactions, build and verify the models, and publish or alert."""
    run = AccountsRun(
        Delivery(spark, args.landing),
        read_rates(spark, args.rates),
        Layers.create(spark, args.warehouse, args.schema_prefix),
        args.run_id,
        checks=_load_suite(args.suite or "accounts"),
        lookback_days=args.lookback_days,
    )
    _report_check_results(spark, run.run().report)


@command("--landing --warehouse --check-manifest --run-id")
@step
def check_delivery(spark: SparkSession, args: Namespace) -> None:
    """Count the files and rows of a marketplace delivery, and fail unless it is complete."""
    delivery = Delivery(spark, args.landing)
    manifest.delivery_status(delivery, MARKETPLACE).show()
    manifest.require_delivered(delivery, MARKETPLACE)
    if args.check_manifest:
        manifest.require_manifest_match(delivery, _open_warehouse(spark, args))


@command("--landing --output")
def fields(spark: SparkSession, args: Namespace) -> None:
    """List the fields of a delivery with their types, which shows new fields and drifting types."""
    _write_or_show(
        schemas.infer_fields(Delivery(spark, args.landing), MARKETPLACE + ACCOUNTS),
        args,
    )


@command("entity --landing --warehouse --schema --keep-loads --run-id")
@step
def load(spark: SparkSession, args: Namespace) -> None:
    """Land one entity's folder in its bronze table, exactly as received."""
    entity = ENTITIES[args.entity]
    warehouse = _open_warehouse(spark, args)
    delivery = Delivery(spark, args.landing)
    manifest.require_delivered(delivery, [entity])
    bronze.load_bronze(delivery, entity, warehouse, args.keep_loads, args.run_id)
    warehouse.expose([entity.raw_table])


@command("entity --landing --warehouse --schema --run-id")
@step
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Append one entity's folder to its fixed-schema raw table."""
    entity = ENTITIES[args.entity]
    warehouse = _open_warehouse(spark, args)
    bronze.ingest_source(Delivery(spark, args.landing), entity, warehouse, args.run_id)
    warehouse.expose([entity.raw_table])


@command("--landing --warehouse --schema --run-id --output")
@step
def append_files(spark: SparkSession, args: Namespace) -> None:
    """Append the marketplace files that fit their table's schema, and list those that do not."""
    warehouse = _open_warehouse(spark, args)
    delivery = Delivery(spark, args.landing)
    verdicts = schemas.append_conforming_files(
        delivery, MARKETPLACE, warehouse, args.run_id
    )
    warehouse.expose(entity.raw_table for entity in MARKETPLACE)
    _write_or_show(verdicts.where("NOT accepted"), args)


@command("--landing --warehouse --schema")
def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Stream every file that has not been loaded yet into bronze, exactly once."""
    warehouse = _open_warehouse(spark, args)
    ingest_new_files(Delivery(spark, args.landing), MARKETPLACE + ACCOUNTS, warehouse)
    warehouse.expose(entity.raw_table for entity in MARKETPLACE + ACCOUNTS)


@command("entity --warehouse --schema --keep-null-keys --run-id")
@step
def clean(spark: SparkSession, args: Namespace) -> None:
    """Rebuild one entity's cleaned table from its raw table."""
    entity = ENTITIES[args.entity]
    warehouse = _open_warehouse(spark, args)
    rebuild_clean_table(
        warehouse[entity.raw_table],
        entity,
        warehouse,
        keep_null_keys=args.keep_null_keys,
    )
    warehouse.expose([entity.clean_table])


@command("--warehouse --rates --schema-prefix --run-id --suite --lookback-days")
def build(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the models of an accounts warehouse; a failed check halts only the branch below it."""
    layers = Layers.create(spark, args.warehouse, args.schema_prefix)
    sources = layers.sources(read_rates(spark, args.rates))
    checks = select_model_checks(_load_suite(args.suite or "accounts"))
    built = build_models(
        sources, layers.silver, checks, lookback_days=args.lookback_days
    )
    AuditLog(layers.silver).record(built.report, gate.GATE_SOURCE, args.run_id)
    layers.expose()
    built.summary().show()
    built.report.raise_on_failure()


@command("--warehouse --rates --schema-prefix --run-id --suite --stage")
def verify(spark: SparkSession, args: Namespace) -> None:
    """Audit the stored models of an accounts warehouse, or one stage of them, and log the results."""
    layers = Layers.create(spark, args.warehouse, args.schema_prefix)
    tables = layers.sources(read_rates(spark, args.rates)) | layers.models()
    checks = select_stage(_load_suite(args.suite or "accounts"), args.stage)
    report = gate.run_gate(
        checks, tables, AuditLog(layers.silver), args.run_id, enforce=False
    )
    layers.silver.expose([LOG_TABLE])
    _report_check_results(spark, report)


@command("--warehouse --schema --run-id")
@step
def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Compare the row counts of the stored bronze and silver tables, and log the results."""
    warehouse = _open_warehouse(spark, args)
    raw = {entity: warehouse[entity.raw_table] for entity in MARKETPLACE}
    cleaned = {entity: warehouse[entity.clean_table] for entity in MARKETPLACE}
    report = gate.run_reconciliation(
        raw, cleaned, AuditLog(warehouse), args.run_id, enforce=False
    ).report
    warehouse.expose([LOG_TABLE])
    _report_check_results(spark, report, warehouse, args.run_id)


@command("--warehouse --run-id")
@step
def mart(spark: SparkSession, args: Namespace) -> None:
    """Build the candidate revenue mart from the stored silver tables."""
    marketplace.build_candidate(_open_warehouse(spark, args), args.run_id)


@command("--warehouse --schema --suite --stage --run-id --keep-failures")
@step
def check(spark: SparkSession, args: Namespace) -> None:
    """Run a suite of checks, or one stage of it, on a warehouse's tables and its candidate mart."""
    warehouse = _open_warehouse(spark, args)
    checks = select_stage(_load_suite(args.suite or "marketplace"), args.stage)
    tables = marketplace.get_tables_to_check(warehouse)
    report = gate.run_gate(
        checks, tables, AuditLog(warehouse), args.run_id, enforce=False
    )
    kept = (
        gate.store_failures(checks, report, tables, warehouse)
        if args.keep_failures
        else []
    )
    warehouse.expose([LOG_TABLE, *kept])
    _report_check_results(spark, report, warehouse, args.run_id)


@command("--warehouse --schema --suite --run-id")
@step
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the candidate mart if the suite passes. Checks that this run has logged are not repeated."""
    warehouse = _open_warehouse(spark, args)
    checks = _load_suite(args.suite or "marketplace")
    audit = AuditLog(warehouse)
    report = audit.recall(RECONCILE_SOURCE, args.run_id)
    report += marketplace.resume_gate(
        checks, marketplace.get_tables_to_check(warehouse), audit, args.run_id
    )
    marketplace.publish_candidate(warehouse, report, args.run_id)
    warehouse.expose([LOG_TABLE, ALERTS_TABLE])
    _report_check_results(spark, report)


@command("report --warehouse --output")
def log(spark: SparkSession, args: Namespace) -> None:
    """Report on a warehouse's audit log."""
    _write_or_show(
        LOG_REPORTS[args.report](_open_warehouse(spark, args)[LOG_TABLE]), args
    )


@command("entity --warehouse --output")
def history(spark: SparkSession, args: Namespace) -> None:
    """List the loads of a raw table, with their version numbers."""
    entity = ENTITIES[args.entity]
    warehouse = _open_warehouse(spark, args)
    _write_or_show(
        loads.history({entity: warehouse[entity.raw_table]}).orderBy(
            "version", ascending=False
        ),
        args,
    )


@command("entity --warehouse --as-of --output")
def read(spark: SparkSession, args: Namespace) -> None:
    """Read a raw table as of a version number or a moment."""
    entity = ENTITIES[args.entity]
    warehouse = _open_warehouse(spark, args)
    _write_or_show(
        versions.as_of(
            warehouse.table(entity.raw_table).read_partitioned(), entity, args.as_of
        ),
        args,
    )


@command("entity --warehouse --schema --version")
def restore(spark: SparkSession, args: Namespace) -> None:
    """Take a raw table back to an earlier version."""
    entity = ENTITIES[args.entity]
    warehouse = _open_warehouse(spark, args)
    maintenance.restore(warehouse.table(entity.raw_table), entity, args.version)
    warehouse.expose([entity.raw_table])


@command("entity --warehouse")
def detail(spark: SparkSession, args: Namespace) -> None:
    """Show the rows, loads, files and bytes of a raw table."""
    entity = ENTITIES[args.entity]
    warehouse = _open_warehouse(spark, args)
    maintenance.table_detail(warehouse.table(entity.raw_table), entity).show()


@command("--warehouse --schema --target-bytes")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the small files of a warehouse's raw tables and of its audit log."""
    warehouse = _open_warehouse(spark, args)
    appended_to = [*(entity.raw_table for entity in ENTITIES.values()), LOG_TABLE]
    for name in appended_to:
        maintenance.compact(warehouse.table(name), args.target_bytes)
    warehouse.expose(appended_to)


@command("--warehouse --min-age-days")
def unused(spark: SparkSession, args: Namespace) -> None:
    """List the folders that no table reads any more. Removing them is left to you."""
    for folder in maintenance.find_unused_folders(
        _open_warehouse(spark, args), timedelta(days=args.min_age_days)
    ):
        print(folder)


@command("entity --warehouse --to")
def export(spark: SparkSession, args: Namespace) -> None:
    """Write a cleaned table as a JSON-lines delivery, and print the folder it is in."""
    entity = ENTITIES[args.entity]
    delivery = Export(spark, args.to)
    delivery.write(entity, _open_warehouse(spark, args)[entity.clean_table])
    print(delivery.root)


@command("entity --data --warehouse --every --output")
def stream_clean(spark: SparkSession, args: Namespace) -> None:
    """Keep one entity's cleaned table current as files are added to its raw table."""
    entity = ENTITIES[args.entity]
    _run_stream(SilverUpsert(_open_warehouse(spark, args), entity), [entity], args)


@command("entity --data --warehouse --every --output")
def stream_distinct(spark: SparkSession, args: Namespace) -> None:
    """Keep a copy of a raw table without its replayed rows."""
    entity = ENTITIES[args.entity]
    _run_stream(
        StreamDeduplicator(_open_warehouse(spark, args), entity), [entity], args
    )


@command("--data --warehouse --rates --every --output")
def stream_revenue(spark: SparkSession, args: Namespace) -> None:
    """Keep daily USD revenue per currency current as transactions arrive."""
    _run_stream(
        LiveDailyRevenue(_open_warehouse(spark, args), read_rates(spark, args.rates)),
        [TRANSACTIONS],
        args,
    )


@command("--data --warehouse --every --output")
def stream_sessions(spark: SparkSession, args: Namespace) -> None:
    """Keep user sessions current as transactions arrive."""
    _run_stream(LiveUserSessions(_open_warehouse(spark, args)), [TRANSACTIONS], args)


@command("--data --warehouse --every --output")
def watch_payments(spark: SparkSession, args: Namespace) -> None:
    """Raise an alert for every arriving payment whose order does not come within a day."""
    _run_stream(
        OrphanPaymentMonitor(_open_warehouse(spark, args)), [PAYMENTS, ORDERS], args
    )


@command("--data --warehouse --every --output")
def watch_orders(spark: SparkSession, args: Namespace) -> None:
    """Audit every arriving load of orders for null ids, repeated ids and unknown collectors."""
    collectors = Dataset(spark, args.data).raw(COLLECTORS)
    _run_stream(
        OrderQualityMonitor(_open_warehouse(spark, args), collectors), [ORDERS], args
    )


@command("name --data --output")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on the raw tables of a warehouse or folder."""
    _write_or_show(named_queries()[args.name](spark, args.data), args)


def build_parser() -> ArgumentParser:
    """The arguments of every registered command."""
    parser = ArgumentParser(prog="tiergate", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for job, options in COMMANDS.items():
        name = job.__name__.replace("_", "-")
        subcommand = subcommands.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for option in options:
            subcommand.add_argument(option, **OPTIONS[option])
        subcommand.set_defaults(job=job, run_id=unique_name("run"), schema=None)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = build_parser().parse_args(argv)
    try:
        args.job(SparkSession.getActiveSession() or build_session(), args)
    except JobError as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    return 0


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    warehouse = Warehouse(spark, args.warehouse, args.schema)
    warehouse.create_schema()
    return warehouse


def _load_suite(name: str) -> list[Check]:
    return (
        parse_suite(Path(name).read_text("utf-8"))
        if name.endswith(".toml")
        else load_bundled_suite(name)
    )


def _report_check_results(
    spark: SparkSession,
    report: Report,
    alerts: Warehouse | None = None,
    run_id: str = "",
) -> None:
    """Show every result and the verdict. If a check failed, end the job, with an alert in `alerts`."""
    if alerts and report.failed:
        store_alert(report, alerts, run_id)
    results = report.frame(spark).select(
        "stage", "kind", "table_name", "column_name", "status", "message"
    )
    results.show(len(report.results), truncate=80)
    print(f"verdict: {report.verdict}")
    report.raise_on_failure()


def _run_stream(job: StreamJob, entities: Sequence[Entity], args: Namespace) -> None:
    data = Dataset(job.table.spark, args.data)
    job.start(*map(data.stream, entities), every=args.every).awaitTermination()
    _write_or_show(job.read(), args)


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=80)
        print(f"{result.count()} rows in all")
