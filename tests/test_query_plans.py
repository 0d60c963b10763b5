"""Tests for query plan properties that matter at scale: pruned scans, few shuffles and no partition skew."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import day
from tiergate.entities import ORDERS, PAYMENTS, TRANSACTIONS
from tiergate.history.versions import as_of
from tiergate.ingest import bronze, manifest, schemas
from tiergate.models import revenue
from tiergate.models.usd_revenue import convert_to_usd, update_from_raw
from tiergate.operators import current
from tiergate.operators.sessions import aggregate_event_spans
from tiergate.operators.skew import find_hot_keys, salted_join
from tiergate.quality.log_reports import not_clean
from tiergate.quality.queries import qc_orphan_trend
from tiergate.sources import dataset
from tiergate.sources.dataset import Dataset
from tiergate.sources.literals import empty_frame


@pytest.fixture(autouse=True)
def as_on_large_tables(setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def data(spark, sample_dir) -> Dataset:
    return Dataset(spark, sample_dir)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def assert_no_skew(df, num_rows: int) -> None:
    partition_counts = Counter(df.select(F.spark_partition_id()).collect())
    assert (
        partition_counts.total() == num_rows
        and max(partition_counts.values()) < num_rows / 5
    )


def test_deduplication_prunes_columns_and_partially_aggregates_before_shuffle(
    data, plan_of
):
    plan = plan_of(data.current(ORDERS, "collector_id"))
    assert (
        "ReadSchema: struct<order_id:bigint,collector_id:bigint,_loaded_at:timestamp>"
        in plan
    )
    assert "partial_max" in plan and steps(plan, "Exchange") == 1


def test_revenue_join_adds_no_shuffle(data, plan_of):
    orders_df = data.current(ORDERS)
    payments_df = revenue.aggregate_payments_by_order(data.current(PAYMENTS))
    input_shuffles = steps(plan_of(orders_df), "Exchange") + steps(
        plan_of(payments_df), "Exchange"
    )
    assert (
        steps(
            plan_of(revenue.stage_orders(orders_df).join(payments_df, "order_id")),
            "Exchange",
        )
        == input_shuffles
    )


@pytest.mark.parametrize(
    "limit, broadcasts", [(dataset.MAX_BROADCAST_BYTES, 1), (10, 0)]
)
def test_rates_are_broadcast_only_within_size_limit(
    data, plan_of, monkeypatch, limit, broadcasts
):
    monkeypatch.setattr(dataset, "MAX_BROADCAST_BYTES", limit)
    plan = plan_of(convert_to_usd(data.current(TRANSACTIONS), data.rates()))
    assert steps(plan, "BroadcastExchange") == broadcasts


def test_filters_are_pushed_down_to_scan(spark, data, plan_of):
    assert "LessThanOrEqual(_loaded_at," in plan_of(as_of(data.raw(ORDERS), ORDERS, 3))
    assert "EqualTo(table_name,silver_orders)" in plan_of(
        qc_orphan_trend(spark, data.folder)
    )


def test_each_json_line_is_parsed_once(deliver, plan_of):
    delivery = deliver({"orders/a.json": [{}], "manifest/a.json": [{}]})
    dfs = [
        bronze.as_received(delivery.rows("orders"), ORDERS, F.current_timestamp()),
        bronze.as_declared(delivery.rows("orders"), ORDERS, F.current_timestamp()),
        manifest.compare_with_manifest(delivery),
        schemas.infer_fields(delivery, [ORDERS]),
        schemas.validate_files(delivery, [ORDERS]),
    ]
    # Parsers that preserve JSON types retry a failed line after rewriting it with regexp_replace.
    parse_calls = [
        re.findall(r"from_json\(.*?concat\(\[, (regexp_replace)?", plan_of(df))
        for df in dfs
    ]
    assert parse_calls == [[""]] * 2 + [["", "regexp_replace"]] * 3


def test_incremental_update_pushes_down_filters_and_shuffles_only_recent_ids(
    data, warehouse, plan_of, monkeypatch
):
    plans, mart = [], warehouse.table("mart")
    inputs = (
        data.raw(TRANSACTIONS),
        data.rates(),
        empty_frame(data.spark, "user_id bigint, weighted_rating double"),
    )
    update_from_raw(mart, *inputs)
    materialize = current.materialize
    monkeypatch.setattr(
        current,
        "materialize",
        lambda ids_df, name: plans.append(plan_of(ids_df)) or materialize(ids_df, name),
    )
    monkeypatch.setattr(mart, "replace", lambda df: plans.append(plan_of(df)))
    update_from_raw(mart, *inputs)
    id_lookup_plan, rebuild_plan = plans
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(transacted_at,", id_lookup_plan
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(transaction_id,", rebuild_plan
    )


@pytest.mark.parametrize("hot_key", [7, None])
def test_salted_join_distributes_hot_key_across_partitions(spark, hot_key):
    num_rows = 90_000
    df = spark.range(num_rows).withColumn(
        "key", F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id"))
    )
    joined_df = salted_join(
        df, spark.range(num_rows).toDF("key"), "key", find_hot_keys(df, "key")["key"]
    )
    assert_no_skew(joined_df, num_rows)


def test_duplicate_log_rows_are_distributed_across_sort_partitions(spark):
    num_rows = 90_000
    seconds = F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id"))
    constant_columns = dict.fromkeys(
        ["source", "table_name", "column_name", "status", "failures"], F.lit("warn")
    )
    log_df = spark.range(num_rows, numPartitions=16).withColumns(
        constant_columns | {"logged_at": F.timestamp_seconds(seconds)}
    )
    assert_no_skew(not_clean(log_df), num_rows)


def test_high_volume_user_is_preaggregated_to_one_row_per_half_hour(spark):
    event_time = F.lit(day(0)) + F.make_dt_interval(secs=F.col("id"))
    events_df = spark.range(86_400).select(
        F.lit(1).alias("user_id"), event_time.alias("at")
    )
    assert aggregate_event_spans(events_df, "user_id", "at").count() == 48
