"""Tests that quarantine validates only the latest records and shuffles full rows only to deduplicate them."""

from __future__ import annotations

import re
from functools import partial

import pytest

from tests.support import make_raw_df, collect_sorted_rows
from tiergate.entities import (
    CARDS,
    CHILD_ENTITIES,
    COLLECTORS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    SHOPS,
)
from tiergate.operators.current import get_latest_records
from tiergate.operators.narrowing import narrow_to_keys
from tiergate.quality import integrity
from tiergate.quality.queries import quarantine_cascade
from tiergate.session import temporary_setting
from tiergate.sources.tables import Table

UNKNOWN_ID = 99

# Per entity: each row's primary and foreign keys by load day, and the non-key values shared by all rows.
LOADS = {
    COLLECTORS: ({1: [(1,), (1,), (None,)]}, [None] * 4),
    SHOPS: ({1: [(1,)]}, [None] * 3),
    CARDS: ({1: [(1,), (100,)]}, [None] * 6),
    ORDERS: (
        {
            1: [(1, UNKNOWN_ID, 1), (2, 1, 1), (3, None, None), (None, 1, 1)],
            2: [
                (1, 1, 1),
                (2, None, UNKNOWN_ID),
                (2, None, UNKNOWN_ID),
                (4, UNKNOWN_ID, UNKNOWN_ID),
                (None, UNKNOWN_ID, 1),
            ],
        },
        [None, 1.0, "completed"],
    ),
    ORDER_ITEMS: (
        {
            1: [
                (1, 2, UNKNOWN_ID),
                (2, UNKNOWN_ID, 1),
                (3, 2, 1),
                (4, 1, UNKNOWN_ID),
                (4, 1, 100),
                (6, UNKNOWN_ID, None),
            ],
            2: [
                (1, 1, 1),
                (2, 2, 1),
                (3, 2, UNKNOWN_ID),
                (5, 1, 1),
                (5, 1, UNKNOWN_ID),
                (6, None, None),
            ],
        },
        [1, "mint"],
    ),
    PAYMENTS: (
        {1: [(1, 3), (2, 4), (2, 4), (3, UNKNOWN_ID), (4, None), (None, 1)]},
        ["card", 1.0],
    ),
}


@pytest.mark.parametrize(
    "way", ["from raw keys", "too many to filter by", "from cleaned keys"]
)
def test_quarantine_validates_only_latest_record_per_key(
    spark, warehouse, monkeypatch, way
):
    bronze_dfs = {
        entity: make_raw_df(
            spark,
            entity,
            {
                day: [(*keys, *shared_values) for keys in rows]
                for day, rows in loads.items()
            },
        )
        for entity, (loads, shared_values) in LOADS.items()
    }
    silver_dfs = {
        entity: get_latest_records(raw_df, entity)
        for entity, raw_df in bronze_dfs.items()
    }
    hot_keys = dict.fromkeys(
        CHILD_ENTITIES,
        {
            "collector_id": [],
            "shop_id": [1],
            "order_id": [2, None],
            "card_id": [UNKNOWN_ID],
        },
    )
    if way == "too many to filter by":
        monkeypatch.setattr(
            integrity, "narrow_to_keys", partial(narrow_to_keys, max_broadcast_keys=0)
        )
    quarantined_df = integrity.quarantine(
        silver_dfs,
        hot_keys,
        warehouse,
        2,
        None if way == "from cleaned keys" else bronze_dfs,
    )
    assert collect_sorted_rows(quarantined_df) == [
        ("silver_order_items", 2, "parent_quarantined"),
        ("silver_order_items", 3, "orphan"),
        ("silver_order_items", 5, "orphan"),
        ("silver_orders", None, "null_id"),
        ("silver_orders", 2, "orphan"),
        ("silver_orders", 4, "orphan"),
        ("silver_payments", None, "null_id"),
        ("silver_payments", 2, "parent_quarantined"),
        ("silver_payments", 3, "orphan"),
    ]
    passed_ids = [
        [row[0] for row in collect_sorted_rows(warehouse[f"passed_{child.name}"])]
        for child in CHILD_ENTITIES
    ]
    assert passed_ids == [[1, 3], [1, 4, 6], [1, 4]]


def test_full_rows_are_shuffled_only_for_deduplication(
    spark, messy_dir, setting, monkeypatch, capsys
):
    written_dfs = []
    original_stage_apart = Table.stage_apart

    def spy_stage_apart(table, df, partition):
        written_dfs.append(df)
        return original_stage_apart(table, df, partition)

    monkeypatch.setattr(Table, "stage_apart", spy_stage_apart)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    quarantine_cascade(spark, messy_dir)
    for df in written_dfs:
        df.explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert len(written_dfs) == len(CHILD_ENTITIES) and shuffle_inputs
    # Deduplication shuffles values inside the max aggregation buffer, so their column names do not appear.
    assert not [
        columns
        for columns in shuffle_inputs
        if re.search(r"\b(status|condition|method)#", columns)
    ]


def test_temporary_setting_is_restored_after_failed_write(spark):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_value = spark.conf.get(config_key)
    with pytest.raises(OSError), temporary_setting(spark, config_key, "7"):
        assert spark.conf.get(config_key) == "7"
        raise OSError("disk full")
    assert spark.conf.get(config_key) == original_value
