"""Tests for the auxiliary tables written by data quality jobs and the accuracy of approximate metrics."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    brute_force_sigma_clip,
    day,
    make_raw_df,
    collect_sorted_rows,
    run_sql,
)
from tiergate import plain_sql
from tiergate.entities import CHILD_ENTITIES, ORDER_ITEMS, ORDERS, PAYMENTS
from tiergate.functions.money import ONE_CENT
from tiergate.models.queries import approx_active_collectors
from tiergate.quality import baselines, findings, queries
from tiergate.quality.screen import find_orphan_keys
from tiergate.sources.dataset import Dataset


@pytest.fixture(params=["sample_dir", "messy_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact) and (estimate == 0) == (
        exact == 0
    )


def test_cast_failures_are_recorded_with_row_id(spark, warehouse):
    orders = {
        0: [
            (1, 1, 1, "yesterday", 1e12, "ok"),
            (2, 1, 1, "2024-01-01 00:00:00", None, "ok"),
        ]
    }
    raw_df = make_raw_df(spark, ORDERS, orders)
    counts_df = findings.measure_cast_failures(
        {ORDERS: raw_df}, warehouse.table("lost")
    )
    assert collect_sorted_rows(counts_df) == [
        ("bronze_orders", "amount", 2, 1, 1),
        ("bronze_orders", "order_ts", 2, 0, 1),
    ]
    assert collect_sorted_rows(warehouse["lost"]) == [
        ("bronze_orders", 1, day(0), "amount", "1.0E12"),
        ("bronze_orders", 1, day(0), "order_ts", "yesterday"),
    ]


def test_every_row_is_either_passed_or_quarantined_unchanged(
    spark, messy_dir, warehouse
):
    queries.quarantine_cascade(spark, messy_dir, warehouse.root)
    passed_rows = {
        child: collect_sorted_rows(warehouse[f"passed_{child.name}"])
        for child in CHILD_ENTITIES
    }
    for child in CHILD_ENTITIES:
        quarantined_rows = collect_sorted_rows(
            warehouse[f"quarantined_{child.name}"].drop("reason")
        )
        _, silver_rows = run_sql(messy_dir, plain_sql.load_statement(child.clean_table))
        assert quarantined_rows and passed_rows[child]
        assert_same_rows(silver_rows, passed_rows[child] + quarantined_rows)
    referenced_order_ids = {
        row[1] for row in passed_rows[ORDER_ITEMS] + passed_rows[PAYMENTS]
    } - {None}
    assert referenced_order_ids <= {row[0] for row in passed_rows[ORDERS]}


def test_hot_key_handling_does_not_change_duplicate_key_results(spark, messy_dir):
    raw_df = Dataset(spark, messy_dir).raw(ORDERS)
    baseline_df, with_hot_keys_df = (
        findings.repeated_keys(raw_df, ORDERS, hot_keys)
        for hot_keys in ([], [None, *range(70)])
    )
    assert collect_sorted_rows(with_hot_keys_df) == collect_sorted_rows(baseline_df)


def test_find_orphan_keys_matches_sql_without_broadcast(spark, messy_dir):
    dataset = Dataset(spark, messy_dir)
    child_tables = dataset.raw_tables([ORDER_ITEMS, PAYMENTS])
    orphans_df = find_orphan_keys(
        child_tables, dataset.raw(ORDERS), ORDERS.key, max_broadcast_words=0
    )
    assert (
        collect_sorted_rows(orphans_df)
        == run_sql(messy_dir, plain_sql.load_statement("approx_orphan_screen"))[1]
    )


def test_bronze_profile_is_exact_except_for_distinct_counts(spark, data_dir):
    profile = collect_sorted_rows(queries.approx_bronze_profile(spark, data_dir))
    exact_sql = " UNION ALL ".join(
        f"SELECT '{table}', '{column}', count(*), count(*) - count({column}), count(DISTINCT {column}) FROM {table}"
        for table, column, *_ in profile
    )
    assert len(profile) == 31
    for actual, expected in zip(profile, run_sql(data_dir, exact_sql)[1], strict=True):
        assert actual[:4] == expected[:4] and is_close(actual[4], expected[4])


def test_sketches_stay_within_error_bounds_when_input_exceeds_capacity(spark):
    num_rows = 300_000
    df = spark.range(num_rows).withColumn(
        "key", F.when(F.col("id") % 100 == 0, -1).otherwise(F.col("id"))
    )
    assert is_close(
        baselines.compute_approx_profile(df.select("id"), "t").first().approx_distinct,
        num_rows,
    )
    ((_, _, value, estimate),) = collect_sorted_rows(
        baselines.find_frequent_values(df, "t", ["key"])
    )
    assert value == -1 and abs(estimate - num_rows / 100) <= 0.005 * num_rows
    quantiles = baselines.estimate_amount_quantiles(
        df.selectExpr("1 AS shop_id", "id AS amount")
    ).first()
    assert all(
        abs(quantiles[name] - q * num_rows) <= 0.005 * num_rows
        for name, q in baselines.QUANTILES.items()
    )


def test_approx_hot_keys_reports_all_above_one_percent_and_none_below_half_percent(
    spark, data_dir
):
    estimates = {
        row[:3]: row[3]
        for row in collect_sorted_rows(queries.approx_hot_keys(spark, data_dir))
    }
    for entity, columns in baselines.JOIN_COLUMNS.items():
        for column in columns:
            _, values = run_sql(
                data_dir,
                f"SELECT {column} FROM {entity.raw_table} WHERE {column} NOTNULL",
            )
            for (value,), count in Counter(values).items():
                estimate = estimates.pop((entity.raw_table, column, value), None)
                if estimate is None:
                    assert count < 0.01 * len(values)
                else:
                    assert abs(estimate - count) <= 0.005 * len(values) <= count
    assert not estimates


def test_approx_quantiles_are_observed_shop_amounts_within_rank_tolerance(
    spark, data_dir
):
    sql = """-- uses: silver_orders
        SELECT shop_id, list(amount ORDER BY amount) FROM silver_orders WHERE amount NOTNULL GROUP BY 1
    """
    actual = collect_sorted_rows(queries.approx_amount_quantiles(spark, data_dir))
    for row, (shop_id, amounts) in zip(
        actual, run_sql(data_dir, plain_sql.expand_dependencies(sql))[1], strict=True
    ):
        assert row[:2] == (shop_id, len(amounts))
        tolerance = 0.005 * len(amounts) + 1
        for estimate, quantile in zip(row[2:], (0.01, 0.5, 0.99), strict=True):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(amounts)
                <= max_rank + tolerance
            )


def test_clipped_baselines_match_brute_force_sigma_clipping_per_shop(spark, data_dir):
    sql = """-- uses: silver_orders
        SELECT shop_id, list((amount * 100)::BIGINT) FROM silver_orders
        WHERE shop_id NOTNULL AND amount NOTNULL GROUP BY 1
    """
    expected = []
    for shop_id, cents in run_sql(data_dir, plain_sql.expand_dependencies(sql))[1]:
        *counts, low, high, mean = brute_force_sigma_clip(cents)
        expected.append((shop_id, *counts, low * ONE_CENT, high * ONE_CENT, mean / 100))
    assert_same_rows(
        collect_sorted_rows(queries.amount_baseline_clipped(spark, data_dir)), expected
    )


def test_approx_active_collectors_are_close_to_exact_counts(spark, data_dir):
    sql = """-- uses: stg_orders, stg_payments
        SELECT order_date, collector_id FROM stg_orders SEMI JOIN stg_payments USING (order_id)
        WHERE order_date NOTNULL AND collector_id NOTNULL
    """
    collectors_by_date = defaultdict(set)
    for order_date, collector_id in run_sql(
        data_dir, plain_sql.expand_dependencies(sql)
    )[1]:
        collectors_by_date[order_date].add(collector_id)
    actual = collect_sorted_rows(approx_active_collectors(spark, data_dir))
    assert [row[0] for row in actual] == sorted(collectors_by_date)
    for order_date, *estimates in actual:
        for estimate, window_days in zip(estimates, (1, 7, 28), strict=True):
            active_ids = set().union(
                *[
                    collectors_by_date[order_date - timedelta(offset)]
                    for offset in range(window_days)
                ]
            )
            assert is_close(estimate, len(active_ids))
