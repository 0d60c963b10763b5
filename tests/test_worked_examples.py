"""Boundary tests for named queries, using small synthetic datasets and hand-computed results."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.made_up_data import RATES, write_empty_tables, write_table
from tests.support import day, collect_sorted_rows
from tiergate.entities import ENTITIES
from tiergate.named_queries import named_queries

MARKETPLACE_LOADS = {
    "collectors": {
        0: [(1, "ann", "", "OR", "2024-01-01"), (None, "", "", "XX", "2024-01-01")]
    },
    "shops": {3: [(1, "Corner", "", "")]},
    "cards": {
        0: [
            (1, "Fox", "base", "1/2", "foil", "", 2.0),
            (2, "Owl", "base", "2/2", "foil", "", 5.0),
        ]
    },
    "orders": {
        0: [(1, 9, 1, "2024-01-01 23:59:59", 4.0, "shipped")],
        1: [
            (1, 1, 1, "2024-01-01 23:59:59", 4.0, "returned"),
            (2, 9, None, "soon", 1.0, "shipped"),
        ],
        130: [(3, None, 1, "2024-01-05 00:00:00", 1.0, "cancelled")],
    },
    "order_items": {
        0: [
            (1, 1, 1, 2, ""),
            (2, 2, 1, 3, ""),
            (3, 3, 1, 7, ""),
            (4, 1, 1, -1, ""),
            (5, 8, 7, 1, ""),
        ]
    },
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a query runner that takes each entity's rows by load day; omitted entities are empty."""

    def run_query(
        name: str, *columns: str, log=(), where: str = "true", **loads
    ) -> list[tuple]:
        write_empty_tables(tmp_path)
        write_table(tmp_path, "fx_rates", RATES)
        write_table(tmp_path, "qc_log", list(log))
        for entity, rows_by_day in loads.items():
            rows = [
                (*row, day(load_day), f"file_{load_day}")
                for load_day, batch in rows_by_day.items()
                for row in batch
            ]
            write_table(tmp_path, ENTITIES[entity].raw_table, rows)
        return collect_sorted_rows(
            named_queries()[name](spark, str(tmp_path))
            .where(where)
            .select(*columns or "*")
        )

    return run_query


def january_date(day_of_month: int) -> date:
    return date(2024, 1, day_of_month)


def make_log_row(
    day_offset: float, status: str, failures: int, run_id: str = "run"
) -> tuple:
    return (
        day(day_offset),
        day(day_offset).date(),
        run_id,
        "gate",
        "check",
        "table",
        "",
        status,
        failures,
        0.5,
        "",
    )


def make_order(
    order_id: int,
    amount: float | None,
    status: str = "completed",
    time: str = "2024-01-01 12:00:00",
) -> tuple:
    return order_id, 1, 1, time, amount, status


def test_incident_stays_open_until_next_healthy_observation(run):
    log = [
        make_log_row(1, "fail", 3),
        make_log_row(2, "skipped", 0),
        make_log_row(30, "error", 0),
        make_log_row(30, "warn", 8),
    ]
    log += [
        make_log_row(31, "warn", 1),
        make_log_row(32, "fail", 2),
        make_log_row(32, "fail", 2),
    ]
    assert [row[3:] for row in run("qc_incidents", log=log)] == [
        (day(1), day(30), 2, 8, day(31)),
        (day(32), day(32), 1, 2, None),
    ]


def test_weekly_drift_requires_failures_in_immediately_preceding_week(run):
    log = [
        make_log_row(6, "pass", 0),
        make_log_row(7, "warn", 1),
        make_log_row(7, "warn", 1),
        make_log_row(13, "warn", 3),
    ]
    log += [
        make_log_row(14, "fail", 5),
        make_log_row(21, "error", 9),
        make_log_row(28, "warn", 4),
    ]
    assert [row[3:] for row in run("qc_weekly_drift", log=log)] == [
        (january_date(1), 1, 0, 0, None, None),
        (january_date(8), 2, 2, 3, 0, None),
        (january_date(15), 1, 5, 5, 2, 2.5),
        (january_date(29), 1, 4, 4, None, None),
    ]


def test_run_verdicts_and_daily_trend_report_worst_status(run):
    log = [
        make_log_row(0, "pass", 0, "a"),
        make_log_row(0, "pass", 0, "a"),
        make_log_row(0.5, "warn", 4, "a"),
        make_log_row(0.6, "skipped", 0, "a"),
    ]
    log += [make_log_row(1, "error", 0, "b")]
    assert run("qc_run_verdicts", log=log) == [
        ("gate", "a", day(0), 3, 1, 1, 0, "warn", 1.5),
        ("gate", "b", day(1), 1, 0, 0, 1, "fail", 0.5),
    ]
    assert [row[3:] for row in run("qc_daily_trend", log=log)] == [
        (january_date(1), 4, "warn"),
        (january_date(2), 0, "fail"),
    ]


def test_delivery_volume_allows_exactly_20_percent_deviation_from_baseline(run):
    row_counts = {0: 10, 1: 10, 2: 10, 3: 10, 7: 8, 8: 7, 9: 12, 10: 13}
    payments = {
        load_day: [(1, 1, "card", 1.0)] * row_count
        for load_day, row_count in row_counts.items()
    }
    assert [row[2:] for row in run("delivery_volume", payments=payments)][6:] == [
        (0, None, "no_baseline"),
        (8, 10, "ok"),
        (7, 10, "shrank"),
        (12, 10, "ok"),
        (13, 10, "ballooned"),
    ]


def test_arrival_lag_counts_utc_days_and_skips_malformed_timestamps(run):
    times = [
        "2024-01-03 00:00:00",
        "2024-01-02 00:00:00",
        "2024-01-01 23:59:59",
        " 2024-01-01 00:00:00 ",
        "2024-1-1",
    ]
    orders = {1: [make_order(1, 1.0, time=time) for time in times]}
    assert [row[1:] for row in run("arrival_lag", orders=orders)] == [
        (-1, 1, 0.25),
        (0, 1, 0.5),
        (1, 2, 1),
    ]


def test_revenue_bridge_assigns_each_raw_payment_to_one_bucket(run):
    orders = {0: [make_order(1, 1.0), make_order(2, 1.0, time="")]}
    second_load = [(1, 1, "", 2.0), (1, 1, "", 2.0), (2, 2, "", 4.0), (3, 9, "", None)]
    assert run(
        "revenue_bridge",
        orders=orders,
        payments={0: [(1, None, "", 1.0)], 1: second_load},
    ) == [
        ("no_order_id", 0, 0),
        ("orphan", 1, 0),
        ("reported", 1, 2),
        ("superseded", 2, 3),
        ("undated", 1, 4),
    ]


def test_payment_reconciliation_tolerates_one_cent_difference(run):
    orders = {
        0: [
            *[make_order(n, 10.0) for n in range(1, 6)],
            make_order(6, None, "shipped"),
            make_order(7, 10.0, "Completed"),
        ]
    }
    paid_amounts = {1: 10.01, 2: 9.99, 3: 10.02, 4: 9.98, 6: 1.0, 7: 10.0}
    payments = {0: [(n, n, "card", amount) for n, amount in paid_amounts.items()]}
    assert run(
        "payment_reconciliation", "order_id", "issue", orders=orders, payments=payments
    ) == [
        (3, "overpaid"),
        (4, "underpaid"),
        (5, "unpaid"),
        (6, "unknown_amount"),
        (7, "unexpected"),
    ]
    assert run("expected_payments", orders=orders) == [
        *[(n, 10) for n in range(1, 6)],
        (6, None),
    ]


def test_rolling_revenue_window_spans_exactly_seven_days(run):
    orders = {
        0: [
            make_order(1, 1.0, "returned"),
            *[make_order(n, 1.0, time=f"2024-01-0{n} 00:00:00") for n in (7, 8)],
        ]
    }
    payments = {0: [(1, 1, "", 10.0), (2, 7, "", 30.0), (3, 8, "", 4.0)]}
    assert run("revenue_dashboard", orders=orders, payments=payments)[5:] == [
        (january_date(6), 0, 10, None, 1),
        (january_date(7), 30, 40, None, 0.25),
        (january_date(8), 4, 34, -6, 0),
    ]


def test_order_line_fact_keeps_rows_with_unmatched_foreign_keys(run):
    assert [row[4:] for row in run("order_line_fact", **MARKETPLACE_LOADS)] == [
        (january_date(1), "returned", "Fox", "foil", "Corner", "OR", 4),
        (None, "shipped", "Fox", "foil", None, None, 6),
        (january_date(5), "cancelled", "Fox", "foil", "Corner", None, 14),
        (january_date(1), "returned", "Fox", "foil", "Corner", "OR", -2),
        (None,) * 7,
    ]


def test_demand_counts_positive_lines_of_payable_orders(run):
    assert run("pricing_features", **MARKETPLACE_LOADS) == [
        (1, 2, 3.5, 2, 2, 5, 2, january_date(1)),
        (2, 5, 3.5, 0, 0, 0, 0, None),
    ]


def test_orphans_include_only_current_rows_with_non_null_foreign_keys(run):
    assert run("orphan_rows", **MARKETPLACE_LOADS) == [
        ("silver_order_items", "card_id", 5, 7),
        ("silver_order_items", "order_id", 5, 8),
        ("silver_orders", "collector_id", 2, 9),
    ]
    assert run("orphan_proportion", **MARKETPLACE_LOADS)[2:] == [
        (
            "silver_orders",
            "collector_id",
            1,
            3,
            Decimal("33.333"),
            Decimal("1.5"),
            True,
        ),
        ("silver_orders", "shop_id", 0, 3, 0, 0, False),
        ("silver_payments", "order_id", 0, 0, None, 0, False),
    ]
    assert run("suggested_thresholds", **MARKETPLACE_LOADS)[2] == (
        "silver_orders",
        "collector_id",
        2,
        50,
        2,
        4,
    )


def test_orphan_rate_equal_to_threshold_passes(run):
    orders = {0: [(n, 9 if n < 3 else None, None, "", 1.0, "") for n in range(200)]}
    rate = run(
        "orphan_proportion",
        "orphan_pct",
        "failed",
        where="column_name = 'collector_id'",
        orders=orders,
    )
    assert rate == [(Decimal("1.5"), False)]


def test_parent_is_late_only_if_loaded_on_later_day_than_child(run):
    assert [
        row[1:]
        for row in run(
            "late_parents", where="table_name = 'bronze_orders'", **MARKETPLACE_LOADS
        )
    ] == [
        ("collector_id", january_date(1), 1, 0, 1, None),
        ("collector_id", january_date(2), 2, 0, 1, None),
        ("shop_id", january_date(1), 1, 1, 0, 3),
        ("shop_id", january_date(2), 1, 1, 0, 2),
        ("shop_id", day(130).date(), 1, 0, 0, None),
    ]


def test_failed_cast_counts_as_null_but_empty_string_does_not(run):
    assert run("incomplete_rows", **MARKETPLACE_LOADS) == [
        ("silver_collectors", None, "collector_id"),
        ("silver_orders", 2, "shop_id,order_ts"),
        ("silver_orders", 3, "collector_id"),
    ]
    profile = {row[:2]: row[2:] for row in run("baseline_profile", **MARKETPLACE_LOADS)}
    assert len(profile) == 31
    assert profile["silver_orders", "order_ts"] == (3, 1, 2, 1)
    assert profile["silver_collectors", "email"] == (2, 0, 1, 2)
    assert profile["silver_payments", "method"] == (0, 0, 0, 0)


def test_time_travel_includes_loads_up_to_snapshot_timestamp(run):
    assert [
        row[1:]
        for row in run(
            "time_travel_counts",
            where="table_name = 'bronze_orders'",
            **MARKETPLACE_LOADS,
        )
    ] == [
        ("as_of", 1, 3, 2),
        ("now", 2, 4, 3),
        ("version_0", 0, 1, 1),
    ]


def test_version_diff_ignores_unchanged_reloaded_orders(run):
    orders = {
        77.5: [make_order(1, 1.0), make_order(2, 2.0)],
        78: [make_order(1, 1.004), make_order(2, None, "returned"), make_order(3, 3.0)],
    }
    assert run("version_diff", orders=orders) == [
        (2, "updated", "amount,status", 2, None, "completed", "returned"),
        (3, "added", None, None, 3, None, "completed"),
    ]


def test_replay_detection_requires_same_rows_and_duplicate_counts(run):
    row_a = (1, "a", None, "")
    row_b = (2, "a", "", None)
    shops = {
        0: [row_a, row_a, row_b],
        1: [row_a, row_b, row_b],
        2: [row_b, row_a, row_a],
        3: [row_a, row_b],
    }
    assert run("replayed_files", shops=shops) == [
        ("bronze_shops", day(2), "file_2", 3, day(0), "file_0")
    ]


def test_session_continues_after_gap_of_exactly_30_minutes(run):
    users = {0: [(1, "", "DE", True, ""), (2, "", "FR", True, "")]}
    sales = [
        ("01 23:45:00", "USD"),
        ("02 00:15:00", "EUR"),
        ("02 00:45:01", "usd"),
        ("32 00:00:00", "USD"),
    ]
    transactions = {
        0: [
            (n, 1, f"2024-01-{time}", 10.0, currency)
            for n, (time, currency) in enumerate(sales)
        ]
    }
    assert run("user_activity", users=users, transactions=transactions) == [
        (
            1,
            "DE",
            3,
            2,
            2,
            day(1) - timedelta(minutes=15),
            day(1) + timedelta(seconds=2701),
            Decimal("20.734"),
        ),
        (2, "FR", 0, 0, 0, None, None, 0),
    ]
