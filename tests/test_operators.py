"""Tests for the generic operators, mostly against brute-force results on random data."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    brute_force_sigma_clip,
    day,
    make_raw_df,
    collect_sorted_rows,
)
from tiergate.entities import PAYMENTS
from tiergate.operators import components, narrowing, skew
from tiergate.operators.clipping import LEADING_BITS, clip_outliers
from tiergate.operators.current import get_latest_records, get_latest_records_where
from tiergate.operators.percentiles import nearest_rank_percentiles
from tiergate.operators.reshape import fill_calendar
from tiergate.operators.sessions import aggregate_event_spans, merge_spans
from tiergate.operators.upsert import KeyedTable, id_range_partition
from tiergate.sources.literals import literal_frame

KEY_VALUE_SCHEMA = "key bigint, value bigint"


def test_deduplication_keeps_latest_load_and_breaks_ties_by_greatest_typed_row(spark):
    loads = {
        0: [(1, 99, "wallet", 50.0), (None, 1, "card", 1.0)],
        1: [
            (1, None, "card", None),
            (None, 2, "card", 1.0),
            (2, 7, "card", 1e12),
            (2, 7, "card", -3.0),
        ],
    }
    assert collect_sorted_rows(
        get_latest_records(make_raw_df(spark, PAYMENTS, loads), PAYMENTS)
    ) == [
        (None, 2, "card", Decimal("1.00")),
        (1, None, "card", None),
        (2, 7, "card", Decimal("-3.00")),
    ]


def test_filter_applies_only_to_latest_records(spark):
    loads = {
        0: [(1, 1, "card", -1.0), (2, 1, "card", 5.0), (3, 1, "card", -1.0)],
        1: [(1, 1, "card", 5.0), (2, 1, "card", -2.0), (None, 1, "card", -3.0)],
    }
    raw_df = make_raw_df(spark, PAYMENTS, loads)
    negative_df = get_latest_records_where(
        raw_df, PAYMENTS, F.col("paid_amount") < 0, ["paid_amount"]
    )
    assert collect_sorted_rows(negative_df) == [(None, -3), (2, -2), (3, -1)]


@pytest.mark.parametrize(
    "wanted, max_broadcast_keys, expected",
    [
        ([2, 4, 4], 3, [2, 4]),
        ([2, 4, 4], 2, [2, 3, 4]),
        ([None, 5], 9, [None, 5]),
        ([], 9, []),
    ],
)
def test_narrow_to_keys_keeps_all_rows_for_requested_keys(
    spark, wanted, max_broadcast_keys, expected
):
    df = literal_frame(
        spark,
        [(key, value) for key in (None, 1, 2, 3, 4, 5) for value in (0, 1)],
        KEY_VALUE_SCHEMA,
    )
    keys_df = literal_frame(spark, [(key,) for key in wanted], "key bigint")
    filtered_df = narrowing.narrow_to_keys(df, keys_df, "key", max_broadcast_keys)
    assert collect_sorted_rows(filtered_df) == [
        (key, value) for key in expected for value in (0, 1)
    ]


def test_hot_keys_require_high_row_count_and_share(spark):
    remainder = F.col("id") % 3
    key = F.when(remainder == 0, 7).when(remainder == 1, F.col("id"))
    df = spark.range(4 * skew.MIN_HOT_ROWS).withColumn("key", key)
    assert skew.find_hot_keys(df, "key", "id") == {"key": [7, None], "id": []}
    assert skew.find_hot_keys(df.limit(100), "key") == {"key": []}


def test_rare_key_is_hot_with_many_partitions_and_salting_distributes_it(
    spark, setting, monkeypatch
):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 100)
    df = spark.range(400_000, numPartitions=1).withColumn(
        "key", F.when(F.col("id") >= 300, F.col("id")).otherwise(7)
    )
    assert skew.find_hot_keys(df, "key") == {"key": []}
    setting("spark.sql.shuffle.partitions", "2000")
    assert skew.find_hot_keys(df, "key") == {"key": [7]}

    setting("spark.sql.shuffle.partitions", "8")
    setting("spark.sql.adaptive.enabled", "false")
    joined_df = skew.salted_join(
        df, spark.range(10).toDF("key").hint("merge"), "key", [7]
    )
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col("key") == 7))
        .collect()
    )
    assert max(count for _, count in partition_counts) < 100


@pytest.mark.parametrize("buckets_per_hot_key", [16, 0.001])
def test_hot_key_counting_is_exact_despite_bucket_collisions(
    spark, setting, monkeypatch, buckets_per_hot_key
):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 100)
    monkeypatch.setattr(skew, "BUCKETS_PER_HOT_KEY", buckets_per_hot_key)
    setting("spark.sql.shuffle.partitions", "300")
    key = (
        F.when(F.col("id") < 100, 7)
        .when(F.col("id") < 199, 8)
        .when(F.col("id") >= 299, F.col("id"))
    )
    hot_keys = skew.find_hot_keys(
        spark.range(100_000).withColumn("key", key), "key", "id"
    )
    assert hot_keys["key"] in ([7, None], [None, 7]) and hot_keys["id"] == []


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = literal_frame(
        spark, [([None, 1, 1, 2, 3, 4][n % 6], n) for n in range(300)], KEY_VALUE_SCHEMA
    )
    lookup_df = literal_frame(
        spark, [(None, "a"), (1, "b"), (1, "c"), (2, "d")], "key bigint, name string"
    )
    salted_df = skew.salted_join(df, lookup_df, "key", [1, 3, None], how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )


def test_group_sums_are_added_to_every_row_including_null_keys(spark):
    rows = [([None, 1, 1, 2][n % 4], n) for n in range(200)]
    summed_df = skew.with_group_sums(
        literal_frame(spark, rows, KEY_VALUE_SCHEMA), ["key"], "value", size=F.lit(1)
    )
    group_sizes = Counter(key for key, _ in rows)
    assert_same_rows(
        collect_sorted_rows(summed_df),
        [(key, value, group_sizes[key]) for key, value in rows],
    )


@pytest.mark.parametrize("gap", [7, 1800])
def test_sessionization_matches_sequential_scan_of_sorted_events(spark, gap):
    rng, events, expected = Random(gap), [], []
    for user in (None, 1, 2):
        event_time, sessions = day(0), [[]]
        for _ in range(150):
            idle_seconds = rng.choice(
                [0, 1, gap - 1, gap, gap + 1, 2 * gap - 1, 50 * gap]
            )
            if idle_seconds > gap and sessions[-1]:
                sessions.append([])
            event_time += timedelta(seconds=idle_seconds)
            sessions[-1].append(event_time)
            events.append((user, event_time))
        expected += [
            (user, n, times[0], times[-1], len(times))
            for n, times in enumerate(sessions, 1)
        ]
    events_df = literal_frame(
        spark, [*reversed(events), (1, None)], "user bigint, at timestamp"
    )
    assert_same_rows(
        collect_sorted_rows(
            merge_spans(
                aggregate_event_spans(events_df, "user", "at", gap), "user", gap
            )
        ),
        expected,
    )


def test_percentiles_match_nearest_rank_of_sorted_values(spark):
    rng = Random(1)
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    choices = [-5, 0, 0, 3, *range(10**15, 10**15 + 9), *range(2000, 2100)]
    groups = {
        size: sorted(rng.choices(choices, k=size)) for size in (1, 2, 20, 100, 333)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    percentiles_df = nearest_rank_percentiles(
        literal_frame(spark, rows, KEY_VALUE_SCHEMA), ["key"], "value", percentiles
    )
    assert collect_sorted_rows(percentiles_df) == [
        (size, *[values[math.ceil(p * size / 100) - 1] for p in percentiles.values()])
        for size, values in groups.items()
    ]


@pytest.mark.parametrize("leading_bits", [LEADING_BITS, 4])
def test_clip_outliers_matches_brute_force_sigma_clipping(spark, leading_bits):
    rng = Random(1)
    groups = {
        1: [5],
        2: [0] * 9 + [10],  # Exactly three standard deviations from the mean
        3: [0] * 10 + [10],
        4: [int(rng.lognormvariate(8, 1)) for _ in range(300)],
        5: [-(10**10) + 1, 10**10 - 1, *(int(rng.gauss(0, 10**6)) for _ in range(200))],
    }
    rows = [(key, value) for key, values in groups.items() for value in values] + [
        (None, 1),
        (6, None),
    ]
    clipped_df = clip_outliers(
        literal_frame(spark, rows, KEY_VALUE_SCHEMA),
        "key",
        "value",
        leading_bits=leading_bits,
    )
    assert_same_rows(
        collect_sorted_rows(clipped_df),
        [(key, *brute_force_sigma_clip(values)) for key, values in groups.items()],
    )


@pytest.mark.parametrize("min_hot_rows", [skew.MIN_HOT_ROWS, 20])
def test_connected_components_match_brute_force(spark, monkeypatch, min_hot_rows):
    for module in (components, skew):
        monkeypatch.setattr(module, "MIN_HOT_ROWS", min_hot_rows)
    chain = Random(1).sample(range(-10, 10), 20)
    edges = [
        *zip(chain, chain[1:]),
        *((150, n) for n in range(100, 200)),
        (300, 301),
        (301, 300),
        (400, 400),
    ]
    component_by_node = defaultdict(set)
    for src, dst in edges:
        members = component_by_node[src] | component_by_node[dst] | {src, dst}
        component_by_node |= dict.fromkeys(members, members)
    expected = [
        (node, min(members))
        for node, members in component_by_node.items()
        if node != min(members)
    ]
    assert_same_rows(
        collect_sorted_rows(
            components.connected_components(
                literal_frame(spark, edges, KEY_VALUE_SCHEMA)
            )
        ),
        expected,
    )


def test_fill_calendar_adds_missing_dates_with_null_values(spark):
    days = [date(2024, 2, 28), date(2024, 2, 29), date(2024, 3, 1)]
    daily_df = literal_frame(
        spark,
        [(1, days[0], 5), (1, days[2], 6), (2, days[1], 7)],
        "k int, d date, n int",
    )
    assert collect_sorted_rows(fill_calendar(daily_df, "d", ["k"])) == [
        (1, days[0], 5),
        (1, days[1], None),
        (1, days[2], 6),
        (2, days[1], 7),
    ]


def test_upsert_stores_one_row_per_key_and_rewrites_only_affected_partitions(
    spark, warehouse
):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("value").alias("value")).where("value != 0")

    totals = KeyedTable(
        warehouse.table("totals"),
        KEY_VALUE_SCHEMA,
        id_range_partition("key", 10),
        sum_by_key,
    )
    totals.upsert(spark.range(121).selectExpr("id AS key", "1L AS value"))
    unaffected_files = totals.read(map(str, range(1, 12))).inputFiles()
    for _ in range(2):
        totals.upsert(
            literal_frame(
                spark,
                [(None, 5), (-1, 4), (0, -1), (1, 2), (120, -1)],
                KEY_VALUE_SCHEMA,
            ),
            "batch",
        )

    stored_df = spark.read.parquet(totals.table.location).select("key", "value")
    assert collect_sorted_rows(stored_df) == [
        (None, 5),
        (-1, 4),
        (1, 3),
        *[(key, 1) for key in range(2, 120)],
    ]
    assert len(unaffected_files) == 11 and set(unaffected_files) < set(
        stored_df.inputFiles()
    )
