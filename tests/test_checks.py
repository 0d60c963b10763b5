"""Tests for data quality checks, suites, thresholds, reconciliation and the audit log."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows, run_sql
from tiergate import plain_sql
from tiergate.entities import MARKETPLACE
from tiergate.errors import ChecksFailed
from tiergate.quality import queries
from tiergate.quality.audit import LOG_TABLE, MAX_MESSAGE_LENGTH, AuditLog
from tiergate.quality.checks import (
    BUILT_IN_KINDS,
    AcceptedRange,
    AcceptedValues,
    Check,
    NotNull,
    OrphanProportion,
    Relationships,
    RowCountBetween,
    Unique,
)
from tiergate.quality.gate import run_gate, run_reconciliation, store_failures
from tiergate.quality.suite import (
    load_bundled_suite,
    parse_suite,
    run_checks,
    select_stage,
)
from tiergate.sources.literals import literal_frame

COLUMN_N_KWARGS = {"table": "child", "column": "n"}

# Expected failure counts per check: (on the `tables` fixture, on empty tables).
EXPECTED_FAILURES = {
    NotNull(**COLUMN_N_KWARGS): (2, 0),
    Unique(**COLUMN_N_KWARGS): (2, 0),
    AcceptedValues(**COLUMN_N_KWARGS, values=(1, 2)): (3, 0),
    AcceptedRange(**COLUMN_N_KWARGS, min_value=1): (0, 0),
    AcceptedRange(**COLUMN_N_KWARGS, min_value=2, max_value=3): (5, 0),
    Relationships(**COLUMN_N_KWARGS, parent="parent", parent_column="id"): (3, 0),
    OrphanProportion(
        **COLUMN_N_KWARGS, parent="parent", parent_column="id", max_orphan_pct=30
    ): (0, 0),
    OrphanProportion(
        **COLUMN_N_KWARGS, parent="parent", parent_column="id", max_orphan_pct=29.99
    ): (1, 0),
    RowCountBetween(table="child", min_rows=10, max_rows=10): (0, 1),
    RowCountBetween(table="child", min_rows=0, max_rows=9): (1, 0),
}


@pytest.fixture
def tables(spark):
    return {
        "child": literal_frame(
            spark, zip([None, None, 1, 1, 1, 1, 2, 3, 3, 4]), "n bigint"
        ),
        "parent": literal_frame(spark, zip([None, 1, 1, 2, 9]), "id bigint"),
    }


@pytest.fixture
def log(warehouse) -> AuditLog:
    return AuditLog(warehouse)


def test_built_in_checks_report_expected_failure_counts(spark, tables):
    checks = list(EXPECTED_FAILURES)
    empty_tables = {name: df.limit(0) for name, df in tables.items()}
    results, empty_results = (
        run_checks(spark, checks, inputs).results for inputs in (tables, empty_tables)
    )
    assert "error" not in {result.status for result in results + empty_results}
    assert {
        check: (a.failures, b.failures)
        for check, a, b in zip(checks, results, empty_results)
    } == EXPECTED_FAILURES


@pytest.mark.parametrize(
    "settings, statuses",
    [
        ({}, ["pass", "fail", "fail", "fail"]),
        ({"fail_above": 2}, ["pass", "warn", "warn", "fail"]),
        ({"warn_above": 1, "fail_above": 2}, ["pass", "pass", "warn", "fail"]),
        ({"severity": "warn"}, ["pass", "warn", "warn", "warn"]),
    ],
)
def test_thresholds_and_severity_determine_status(settings, statuses):
    assert [
        NotNull(**COLUMN_N_KWARGS, **settings).status(failures) for failures in range(4)
    ] == statuses


def test_check_error_fails_report_without_affecting_other_checks(spark, tables):
    checks = [
        NotNull(table="child", column="typo"),
        NotNull(**COLUMN_N_KWARGS, severity="warn"),
        Unique(table="lost"),
    ]
    report = run_checks(spark, checks, tables)
    assert [result.status for result in report.results] == ["error", "warn", "error"]
    assert report.verdict == "fail"


def test_suite_supports_custom_sql_and_python_checks(spark, tables):
    @dataclass(frozen=True, kw_only=True)
    class Even(Check):
        kind = "even"

        def offends(self) -> Column:
            return F.col(self.column) % 2 == 1

    suite_toml = """
        [kinds.at_most]
        sql = "SELECT * FROM {table} WHERE {column} > :limit"
        limit = 3

        [tables.child]
        stage = "early"
        checks = [
          { kind = "at_most", column = "n" },
          { kind = "even", column = "n", stage = "late" },
          { kind = "all_used", sql = "SELECT id FROM {parent} EXCEPT SELECT n FROM {table}" },
        ]

        [tables.parent]
        checks = [{ kind = "at_most", column = "id", limit = 0 }]
    """
    checks = parse_suite(suite_toml, BUILT_IN_KINDS | {"even": Even})
    assert [
        (r.check_name, r.stage, r.failures)
        for r in run_checks(spark, checks, tables).results
    ] == [
        ("at_most_child_n", "early", 1),
        ("even_child_n", "late", 6),
        ("all_used_child", "early", 1),
        ("at_most_parent_id", "", 4),
    ]
    assert select_stage(checks, "late") == [checks[1]]


@pytest.mark.parametrize(
    "entries, problem",
    [
        ('{ kind = "uniqe", column = "a" }', "unknown kind"),
        ('{ kind = "unique", colum = "a" }', "bad settings"),
        ('{ kind = "unique", column = "a", severity = "fatal" }', "severity"),
        (
            '{ kind = "unique", column = "a" }, { kind = "unique", column = "a" }',
            "tell apart",
        ),
    ],
)
def test_invalid_suite_is_rejected_at_parse_time(entries, problem):
    with pytest.raises(ValueError, match=problem):
        parse_suite(f"tables.t.checks = [{entries}]")


def test_unknown_stage_raises():
    with pytest.raises(ValueError, match="unknown stage"):
        select_stage(load_bundled_suite("accounts"), "sliver")


def test_marketplace_checks_share_queries():
    checks = load_bundled_suite("marketplace")
    assert Counter(check.kind for check in checks) == {
        "unique": 8,
        "not_null": 10,
        "relationships": 5,
        "ref_orphan_proportion": 2,
        "row_count_between": 2,
    }
    assert len({check.probe() for check in checks}) == 21


def test_gate_logs_all_results_idempotently_before_raising(tables, log):
    checks = [
        Unique(**COLUMN_N_KWARGS),
        NotNull(table="child", column="x" * 400),
        AcceptedRange(**COLUMN_N_KWARGS, min_value=0),
    ]
    for _ in range(2):
        with pytest.raises(ChecksFailed, match="2 of 3 checks failed: unique_child_n"):
            run_gate(checks, tables, log, "monday")
    assert collect_sorted_rows(
        log.read().select("invocation_id", "source", "status", F.length("message"))
    ) == [
        ("monday", "gate", "error", MAX_MESSAGE_LENGTH),
        ("monday", "gate", "fail", len("repeated values: 2")),
        ("monday", "gate", "pass", 0),
    ]
    assert log.read().dropna().count() == 3


def test_warnings_do_not_fail_job_and_can_be_read_from_audit_log(tables, log):
    report = run_gate(
        [NotNull(**COLUMN_N_KWARGS, severity="warn")], tables, log, "monday"
    )
    assert report.verdict == "warn"
    assert log.recall("gate", "monday") == report
    assert log.recall("gate", "tuesday").results == ()


def test_failing_rows_are_stored_and_cleared_once_fixed(spark, tables, warehouse):
    checks = [
        Relationships(**COLUMN_N_KWARGS, parent="parent", parent_column="id"),
        AcceptedRange(**COLUMN_N_KWARGS, min_value=0),
    ]
    (failures_table,) = store_failures(
        checks, run_checks(spark, checks, tables), tables, warehouse
    )
    assert collect_sorted_rows(
        warehouse[failures_table].select("value", "orphan_rows")
    ) == [(3, 2), (4, 1)]
    fixed_tables = tables | {"parent": spark.range(5)}
    store_failures(
        checks, run_checks(spark, checks, fixed_tables), fixed_tables, warehouse
    )
    assert warehouse[failures_table].isEmpty()


def test_reconciliation_logs_all_entities_before_raising(spark, log):
    cases = [
        (0, 0, "fail", 0),
        (2, 5, "fail", 3),
        (4, 0, "fail", 4),
        (10, 10, "pass", 0),
        (149, 100, "pass", 0),
        (150, 100, "warn", 50),
    ]
    bronze = {entity: spark.range(case[0]) for entity, case in zip(MARKETPLACE, cases)}
    silver = {entity: spark.range(case[1]) for entity, case in zip(MARKETPLACE, cases)}
    with pytest.raises(ChecksFailed, match="3 of 6"):
        run_reconciliation(bronze, silver, log, "monday")
    expected = sorted(
        (entity.name, *case[2:]) for entity, case in zip(MARKETPLACE, cases)
    )
    assert (
        collect_sorted_rows(log.read().select("table_name", "status", "failures"))
        == expected
    )


def test_audit_log_reports_are_sorted_by_time(spark, messy_dir):
    timestamps = (
        queries.qc_not_clean(spark, messy_dir).toArrow()["logged_at"].to_pylist()
    )
    run_dates = [
        row.run_date for row in queries.qc_orphan_trend(spark, messy_dir).collect()
    ]
    assert timestamps and timestamps == sorted(timestamps, reverse=True)
    assert run_dates and run_dates == sorted(run_dates)


def test_reconciliation_detects_missing_rows_in_stored_silver_table(
    spark, messy_dir, warehouse
):
    warehouse.table("silver_shops").create("shop_id bigint")
    reconciled_df = queries.counts_reconcile(spark, messy_dir, warehouse.root)
    assert collect_sorted_rows(
        reconciled_df.where("status = 'fail'").select("entity", "silver_rows")
    ) == [("shops", 0)]


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir"])
def test_house_rules_failure_counts_match_reference_sql(
    spark, request, folder, warehouse
):
    data_dir = request.getfixturevalue(folder)
    results = queries.declared_check_suite(spark, data_dir, warehouse.root).collect()
    sql = """-- uses: silver_orders, silver_payments, silver_collectors
        SELECT
            (SELECT count(*) FROM transactions_raw WHERE NOT regexp_full_match(currency, '[A-Z]{3}'))
                AS matches_pattern_transactions_raw_currency,
            (SELECT count(email) FROM (SELECT email FROM silver_collectors GROUP BY 1 HAVING count(*) > 3))
                AS not_shared_silver_collectors_email,
            count(*) AS cancelled_orders_are_unpaid_silver_orders
        FROM silver_orders o
        WHERE status = 'cancelled'
            AND (SELECT sum(paid_amount) FROM silver_payments p WHERE p.order_id = o.order_id) > 0
    """
    check_names, (expected,) = run_sql(data_dir, plain_sql.expand_dependencies(sql))
    failures_by_check = {row.check_name: row.failures for row in results}
    assert tuple(failures_by_check[name] for name in check_names) == expected
    assert "error" not in {row.status for row in results}
    assert warehouse[LOG_TABLE].count() == len(load_bundled_suite("house_rules"))
