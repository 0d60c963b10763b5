"""Publish validated tables, or store an alert and leave the published versions unchanged."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiergate.errors import ChecksFailed, RunStopped
from tiergate.quality.audit import MAX_MESSAGE_LENGTH
from tiergate.quality.suite import Report, Result
from tiergate.session import run_concurrently
from tiergate.sources.tables import Table
from tiergate.sources.warehouse import Warehouse

ALERTS_TABLE = "alerts"


@dataclass(frozen=True)
class RunOutcome:
    """A run's candidate mart, its check results, and whether the mart was published."""

    mart: DataFrame
    report: Report
    published: bool


def publish_or_alert(
    candidates: Mapping[str, Table], report: Report, gold: Warehouse, run_id: str
) -> bool:
    """Publish the candidate tables under the given names and return True if no check failed.

    Otherwise store an alert, leave the published tables unchanged and return False.
    """
    if report.failed:
        store_alert(report, gold, run_id)
        return False
    run_concurrently(
        gold.spark, lambda name: gold.publish(name, candidates[name].read()), candidates
    )
    return True


def store_alert(report: Report, warehouse: Warehouse, run_id: str) -> None:
    """Append one row per failed check to `alerts`. Idempotent for the same run ID and failed checks."""
    failed_df = (
        Report(tuple(report.failed)).frame(warehouse.spark).drop("execution_time_s")
    )
    alerts_df = failed_df.select(
        F.current_timestamp().alias("raised_at"), F.lit(run_id).alias("run_id"), "*"
    )
    checksum = zlib.crc32(
        repr(
            sorted((result.check_name, result.table_name) for result in report.failed)
        ).encode()
    )
    # There is only one row per check, so write a single file.
    warehouse.table(ALERTS_TABLE).append(
        alerts_df.coalesce(1), f"{run_id}-{checksum:08x}"
    )


@contextmanager
def alerting(warehouse: Warehouse, run_id: str, step: str) -> Iterator[None]:
    """Store an alert and re-raise if the wrapped block raises.

    No alert is stored for `ChecksFailed` (alerted separately) or `RunStopped` (an intentional pause).
    """
    try:
        yield
    except (ChecksFailed, RunStopped):
        raise
    except Exception as error:
        error_type = type(error).__name__
        message = str(error)[:MAX_MESSAGE_LENGTH]
        result = Result(
            f"{step}_{error_type}", step, error_type, "", "", "error", 0, 0.0, message
        )
        store_alert(Report((result,)), warehouse, run_id)
        raise
