"""Parse check suites from TOML, run them and report an overall verdict."""

from __future__ import annotations

import time
import tomllib
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import astuple, dataclass, fields
from importlib import resources
from typing import Any

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiergate.errors import ChecksFailed, InvalidRequest, TableNotFound
from tiergate.quality.checks import BUILT_IN_KINDS, Check, SqlCheck, Tables
from tiergate.session import run_concurrently
from tiergate.sources.literals import literal_frame

FAILURE_STATUSES = ("fail", "error")

_RESULT_SCHEMA = (
    "check_name string, stage string, kind string, table_name string, column_name string, "
    "status string, failures bigint, execution_time_s double, message string"
)


@dataclass(frozen=True)
class Result:
    """The outcome of one check. Its status is pass, warn, fail, skipped, or error if it could not run."""

    check_name: str
    stage: str
    kind: str
    table_name: str
    column_name: str
    status: str
    failures: int
    execution_time_s: float
    message: str


@dataclass(frozen=True)
class Report:
    """A collection of check results with an overall verdict."""

    results: tuple[Result, ...] = ()

    def __add__(self, other: Report) -> Report:
        return Report(self.results + other.results)

    @property
    def failed(self) -> list[Result]:
        """The results of checks that failed or could not run."""
        return [result for result in self.results if result.status in FAILURE_STATUSES]

    @property
    def warned(self) -> list[Result]:
        return [result for result in self.results if result.status == "warn"]

    @property
    def verdict(self) -> str:
        """The most severe status: fail, warn or pass."""
        return "fail" if self.failed else "warn" if self.warned else "pass"

    def raise_on_failure(self) -> None:
        """Raise `ChecksFailed` listing all failed checks, if any. Warnings do not raise."""
        if self.failed:
            details = [
                f"{r.check_name} on {r.table_name} ({r.message})" for r in self.failed
            ]
            raise ChecksFailed(
                f"{len(details)} of {len(self.results)} checks failed: "
                + "; ".join(details)
            )

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per result."""
        return literal_frame(spark, map(astuple, self.results), _RESULT_SCHEMA)


def parse_suite(
    toml_text: str, kinds: Mapping[str, type[Check]] = BUILT_IN_KINDS
) -> list[Check]:
    """Parse a TOML suite definition into a list of checks.

    Each `[tables.<name>]` has a list of `checks`, plus settings such as `stage` that they inherit.
    Each `[kinds.<name>]` defines a custom check kind with its `sql` and parameter defaults. A
    one-off check can define its `sql` inline. Pass kinds implemented in Python via `kinds`.
    """
    config = tomllib.loads(toml_text)
    checks = []
    for table, section in config["tables"].items():
        table_settings = {
            name: value for name, value in section.items() if name != "checks"
        }
        for entry in section["checks"]:
            defaults = config.get("kinds", {}).get(entry["kind"], {})
            checks.append(
                _build_check(
                    {"table": table, **defaults, **table_settings, **entry}, kinds
                )
            )
    duplicate_names = [
        name
        for name, count in Counter(check.name for check in checks).items()
        if count > 1
    ]
    if duplicate_names:
        raise InvalidRequest(
            f"the audit log could not tell apart the checks named {', '.join(duplicate_names)}"
        )
    return checks


def load_bundled_suite(name: str) -> list[Check]:
    """Load a suite bundled with the package: marketplace, accounts or house_rules."""
    return parse_suite(
        (resources.files(__package__) / "suites" / f"{name}.toml").read_text("utf-8")
    )


def list_stages(checks: Iterable[Check]) -> list[str]:
    """Return the distinct stages of a suite in declaration order."""
    return list(dict.fromkeys(check.stage for check in checks))


def select_stage(checks: Sequence[Check], stage: str | None) -> list[Check]:
    """Return the checks for `stage`, or all if it is None. Unknown stages raise so typos cannot pass silently."""
    if stage is not None and stage not in list_stages(checks):
        raise InvalidRequest(
            f"unknown stage {stage!r}; the suite has {list_stages(checks)}"
        )
    return [check for check in checks if stage in (None, check.stage)]


def run_checks(spark: SparkSession, checks: Sequence[Check], tables: Tables) -> Report:
    """Batch checks that share a probe into a single query and run the queries concurrently."""
    checks_by_probe = defaultdict(list)
    for check in checks:
        checks_by_probe[check.probe()].append(check)
    results_by_check: dict[Check, Result] = {}
    for group_results in run_concurrently(
        spark, lambda group: _run_check_group(group, tables), checks_by_probe.values()
    ):
        results_by_check |= group_results
    return Report(tuple(results_by_check[check] for check in checks))


def skip_checks(checks: Iterable[Check], reason: str) -> Report:
    """Return a report marking the checks as skipped, so that they still appear in the audit log."""
    return Report(
        tuple(_make_result(check, "skipped", 0, 0.0, reason) for check in checks)
    )


def _build_check(settings: dict[str, Any], kinds: Mapping[str, type[Check]]) -> Check:
    settings = {
        name: tuple(v) if isinstance(v, list) else v for name, v in settings.items()
    }
    kind = settings.pop("kind")
    if "sql" in settings:
        field_values = {
            f.name: settings.pop(f.name) for f in fields(SqlCheck) if f.name in settings
        }
        return SqlCheck(label=kind, parameters=tuple(settings.items()), **field_values)
    if kind not in kinds:
        raise InvalidRequest(f"unknown kind of check {kind!r} on {settings['table']}")
    try:
        return kinds[kind](**settings)
    except TypeError as error:
        raise InvalidRequest(
            f"bad settings for {kind} on {settings['table']}: {error}"
        ) from error


def _run_check_group(checks: Sequence[Check], tables: Tables) -> dict[Check, Result]:
    """Run checks that share a probe in one query. If it fails, retry each check separately to isolate the error."""
    start_time = time.perf_counter()
    try:
        agg_exprs = [F.struct(check.failures(), check.message()) for check in checks]
        metrics_row = checks[0].probe().frame(tables).agg(*agg_exprs).first()
    except (PySparkException, KeyError, TableNotFound) as error:
        if len(checks) > 1:
            return {check: _run_check_group([check], tables)[check] for check in checks}
        execution_time_s = time.perf_counter() - start_time
        return {
            checks[0]: _make_result(
                checks[0],
                "error",
                0,
                execution_time_s,
                f"{type(error).__name__}: {error}",
            )
        }
    execution_time_s = (time.perf_counter() - start_time) / len(checks)
    return {
        check: _make_result(
            check,
            check.status(count or 0),
            count or 0,
            execution_time_s,
            message if count else "",
        )
        for check, (count, message) in zip(checks, metrics_row)
    }


def _make_result(
    check: Check, status: str, failures: int, execution_time_s: float, message: str
) -> Result:
    check_metadata = (check.name, check.stage, check.kind, check.table, check.column)
    return Result(*check_metadata, status, failures, execution_time_s, message)
