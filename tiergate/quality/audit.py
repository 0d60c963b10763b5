"""Audit log with one row per check result, regardless of which process ran the check."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiergate.functions.dates import utc_day
from tiergate.quality.reconcile import RECONCILE_CHECK, RECONCILE_KIND
from tiergate.quality.suite import Report, Result
from tiergate.sources.warehouse import Warehouse

LOG_TABLE = "qc_log"
LOG_SCHEMA = (
    "logged_at timestamp, run_date date, invocation_id string, source string, check_name string, "
    "table_name string, column_name string, status string, failures bigint, "
    "execution_time_s double, message string"
)
MAX_MESSAGE_LENGTH = 300


class AuditLog:
    """A warehouse's `qc_log` table, created on first use."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table(LOG_TABLE)

    def record(self, report: Report, source: str, invocation_id: str) -> None:
        """Append results in a single write, skipping checks already logged for this source and invocation ID."""
        logged_keys = {
            _get_check_key(result)
            for result in self.recall(source, invocation_id).results
        }
        new_report = Report(
            tuple(
                result
                for result in report.results
                if _get_check_key(result) not in logged_keys
            )
        )
        if not new_report.results:
            return
        log_df = new_report.frame(self.table.spark).select(
            F.current_timestamp().alias("logged_at"),
            utc_day(F.current_timestamp()).alias("run_date"),
            F.lit(invocation_id).alias("invocation_id"),
            F.lit(source).alias("source"),
            "check_name",
            "table_name",
            "column_name",
            "status",
            "failures",
            "execution_time_s",
            F.substring("message", 1, MAX_MESSAGE_LENGTH).alias("message"),
        )
        write_ids = (
            _make_write_id(source, invocation_id, sequence_number)
            for sequence_number in count()
        )
        # There is only one row per check, so write a single file.
        self.table.append(
            log_df.coalesce(1),
            next(write_id for write_id in write_ids if not self.table.has(write_id)),
        )

    def recall(self, source: str, invocation_id: str) -> Report:
        """Return the results logged for this source and invocation ID. `stage` is not stored, so it is empty."""
        if not self.table.has(_make_write_id(source, invocation_id, 0)):
            return Report()
        log_df = (
            self.results(invocation_id).where(F.col("source") == source).drop("source")
        )
        return Report(
            tuple(Result(stage="", **row.asDict()) for row in log_df.collect())
        )

    def results(self, invocation_id: str) -> DataFrame:
        """Return the log rows for an invocation, deriving `kind` from the check name prefix."""
        name_suffix = F.concat_ws(
            "_", F.lit(""), "table_name", F.nullif("column_name", F.lit(""))
        )
        kind = F.when(F.col("check_name") == RECONCILE_CHECK, RECONCILE_KIND).otherwise(
            F.left("check_name", F.length("check_name") - F.length(name_suffix))
        )
        log_df = self.read().where(F.col("invocation_id") == invocation_id)
        return log_df.withColumn("kind", kind).drop(
            "logged_at", "run_date", "invocation_id"
        )

    def read(self) -> DataFrame:
        """Return the full audit log, creating the table if it does not exist."""
        self.table.create(LOG_SCHEMA)
        return self.table.read()


def _make_write_id(source: str, invocation_id: str, sequence_number: int) -> str:
    return f"{invocation_id}-{source}-{sequence_number}"


def _get_check_key(result: Result) -> tuple[str, str, str]:
    return result.check_name, result.table_name, result.column_name
