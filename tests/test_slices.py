"""Tests that shuffle parallelism scales with table size without changing results."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_raw_df,
    collect_sorted_rows,
)
from tiergate import plain_sql
from tiergate.entities import CARDS, MARKETPLACE, ORDER_ITEMS, ORDERS, PAYMENTS
from tiergate.models import queries as models
from tiergate.named_queries import named_queries
from tiergate.operators import skew, slices
from tiergate.operators.current import get_latest_records, current_slices
from tiergate.sources.dataset import Dataset
from tiergate.sources.scratch import materialize, unique_name


@pytest.fixture
def run_as_if_large(spark, messy_dir, monkeypatch):
    """Return a query runner that lowers ROWS_PER_TASK and asserts that the task count exceeds Spark's default."""

    def run_query(name, entities=MARKETPLACE):
        sc = spark.sparkContext
        job_group = unique_name(name)
        num_tasks = max(sc.defaultParallelism, 8) + 5
        num_rows = sum(
            raw_df.count()
            for raw_df in Dataset(spark, messy_dir).raws(entities).values()
        )
        monkeypatch.setattr(slices, "ROWS_PER_TASK", num_rows / (num_tasks - 0.5))
        monkeypatch.setattr(skew, "MIN_HOT_ROWS", 2)
        sc.setJobGroup(job_group, name)
        try:
            result_df = materialize(named_queries()[name](spark, messy_dir), name)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        tracker = sc.statusTracker()
        stage_ids = [
            stage_id
            for job_id in tracker.getJobIdsForGroup(job_group)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        ]
        assert (
            max(
                info.numCompletedTasks
                for info in map(tracker.getStageInfo, stage_ids)
                if info
            )
            >= num_tasks
        )
        return result_df

    return run_query


@pytest.mark.parametrize("hot_id", [7, None])
def test_hot_key_is_preaggregated_before_repartitioning(spark, monkeypatch, hot_id):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 100)
    rows = [
        (hot_id if n % 3 == 0 else n % 1900 or None, n, "card", 1.0)
        for n in range(3000)
    ]
    raw_df = make_raw_df(spark, PAYMENTS, {1: rows[1500:], 2: rows[:1500]})
    preaggregated_df = slices.preaggregate_hot_keys(
        raw_df.select("payment_id"), "payment_id", lambda hot_df: hot_df.distinct()
    )
    partition_counts = Counter(
        slices.in_slices(preaggregated_df, 20, "payment_id")
        .select(F.spark_partition_id())
        .collect()
    )
    assert len(partition_counts) == 20 and max(partition_counts.values()) < 150
    assert collect_sorted_rows(
        current_slices(raw_df, PAYMENTS, 20).drop(slices.SLICE)
    ) == collect_sorted_rows(get_latest_records(raw_df, PAYMENTS))


def test_groups_are_aggregated_within_partitions_without_extra_shuffle(spark, capsys):
    df = spark.range(900).withColumns(
        {"key": F.when(F.col("id") % 3 > 0, F.col("id") % 3), "size": F.lit(1)}
    )
    aggregated_df = slices.aggregate_groups(
        slices.in_slices(df, 20, "id"), ["key"], 20, size=F.sum, id=F.max
    )
    aggregated_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 2
    assert collect_sorted_rows(aggregated_df) == [
        (None, 300, 897),
        (1, 300, 898),
        (2, 300, 899),
    ]


def test_exact_profile_parallelism_scales_with_row_count(run_as_if_large, messy_dir):
    assert_matches_sql(
        run_as_if_large("baseline_profile"),
        messy_dir,
        plain_sql.load_statement("baseline_profile"),
    )


@pytest.mark.parametrize("name", ["orphan_rows", "quarantine_cascade"])
def test_parent_lookup_parallelism_scales_with_row_count(
    run_as_if_large, messy_dir, name
):
    assert_matches_sql(run_as_if_large(name), messy_dir, plain_sql.load_statement(name))


def test_pricing_features_parallelism_scales_with_row_count(run_as_if_large, messy_dir):
    features_df = run_as_if_large("pricing_features", [ORDER_ITEMS, ORDERS])
    assert_matches_sql(
        features_df, messy_dir, plain_sql.load_statement("pricing_features")
    )


def test_price_recommendation_parallelism_scales_with_row_count(
    spark, run_as_if_large, messy_dir
):
    expected = collect_sorted_rows(
        named_queries()["dynamic_price_recommendation"](spark, messy_dir)
    )
    assert_same_rows(
        collect_sorted_rows(
            run_as_if_large("dynamic_price_recommendation", [ORDER_ITEMS, ORDERS])
        ),
        expected,
    )


def test_price_recommendation_parallelism_scales_with_catalogue_size(
    spark, setting, monkeypatch, tmp_path, capsys
):
    num_tasks = max(spark.sparkContext.defaultParallelism, 8) + 5
    catalogue = [
        (n, "name", "one set", "1/1", "plain", "type", 2.0)
        for n in range(100 * num_tasks)
    ]
    for entity, rows in {CARDS: catalogue, ORDER_ITEMS: [], ORDERS: []}.items():
        make_raw_df(spark, entity, {1: rows}).write.parquet(
            str(tmp_path / f"{entity.raw_table}.parquet")
        )
    monkeypatch.setattr(slices, "ROWS_PER_TASK", 100)
    # Disable intermediate materialization so that a single plan shows every shuffle.
    monkeypatch.setattr(models, "materialize", lambda df, label: df)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    prices_df = models.dynamic_price_recommendation(spark, str(tmp_path))
    prices_df.explain()
    assert "ENSURE_REQUIREMENTS" not in capsys.readouterr().out
    price_rows = prices_df.withColumn("task", F.spark_partition_id()).collect()
    partition_counts = Counter(row.task for row in price_rows)
    assert (
        len(partition_counts) > num_tasks / 2
        and max(partition_counts.values()) < len(catalogue) / 4
    )
    assert sorted((row.card_id, row.recommended_price) for row in price_rows) == [
        (n, 2) for n in range(len(catalogue))
    ]


def test_late_parents_parallelism_scales_with_row_count(run_as_if_large, messy_dir):
    assert_matches_sql(
        run_as_if_large("late_parents"),
        messy_dir,
        plain_sql.load_statement("late_parents"),
    )


def test_price_model_parallelism_scales_with_row_count(
    spark, run_as_if_large, messy_dir
):
    expected = collect_sorted_rows(
        named_queries()["card_price_model"](spark, messy_dir)
    )
    actual = collect_sorted_rows(
        run_as_if_large("card_price_model", [ORDER_ITEMS, ORDERS])
    )
    assert actual and actual == [
        (*card, pytest.approx(price, rel=1e-3)) for *card, price in expected
    ]


def test_orphan_rate_parallelism_scales_with_row_count(run_as_if_large, messy_dir):
    assert_matches_sql(
        run_as_if_large("orphan_proportion"),
        messy_dir,
        plain_sql.load_statement("orphan_proportion"),
    )


def test_suggested_thresholds_parallelism_scales_with_row_count(
    run_as_if_large, messy_dir
):
    assert_matches_sql(
        run_as_if_large("suggested_thresholds"),
        messy_dir,
        plain_sql.load_statement("suggested_thresholds"),
    )


def test_suggested_thresholds_avoid_per_id_counts_with_many_partitions(
    spark, setting, monkeypatch, tmp_path
):
    num_items = 200_000
    item_template_df = make_raw_df(
        spark, ORDER_ITEMS, {1: [(0, None, None, 1, "mint")]}
    ).drop(ORDER_ITEMS.key)
    tables = {entity: make_raw_df(spark, entity, {}) for entity in MARKETPLACE}
    tables[ORDER_ITEMS] = (
        spark.range(num_items).toDF(ORDER_ITEMS.key).crossJoin(item_template_df)
    )
    for entity, df in tables.items():
        df.write.parquet(str(tmp_path / f"{entity.raw_table}.parquet"))
    count_dfs, original_count = [], GroupedData.count

    def spy_count(grouped_data):
        count_dfs.append(original_count(grouped_data))
        return count_dfs[-1]

    monkeypatch.setattr(GroupedData, "count", spy_count)
    setting("spark.sql.shuffle.partitions", "300")
    thresholds = collect_sorted_rows(
        named_queries()["suggested_thresholds"](spark, str(tmp_path))
    )
    assert ("silver_order_items", "card_id", 0, 0, 160_000, 240_000) in thresholds
    assert (
        max(
            count_df.count()
            for count_df in count_dfs
            if slices.SLICE not in count_df.columns
        )
        < num_items / 10
    )
