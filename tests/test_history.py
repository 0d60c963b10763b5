"""Tests for time travel, restore and compaction on raw tables."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import day, make_raw_df, collect_sorted_rows, run_sql
from tiergate.entities import SHOPS
from tiergate.errors import ContentChanged
from tiergate.history import loads, maintenance, queries
from tiergate.history.versions import as_of
from tiergate.sources.tables import Table


def shops(spark, ids_by_day: dict[int, list]):
    rows_by_day = {
        day_offset: [(id, "", "", "") for id in ids]
        for day_offset, ids in ids_by_day.items()
    }
    return make_raw_df(spark, SHOPS, rows_by_day).coalesce(1)


def collect_ids(df) -> list:
    return [row[0] for row in collect_sorted_rows(df)]


@pytest.fixture
def table(spark, warehouse) -> Table:
    """Create a table with four loads in three writes. The third load duplicates all earlier rows."""
    table = warehouse.table(SHOPS.raw_table)
    for batch in ({0: [1, 2]}, {1: [3], 2: [1, 2, 3]}, {3: [4]}):
        table.append(shops(spark, batch), loaded_at=day(min(batch)))
    return table


@pytest.mark.parametrize(
    "point, ids", [(0, [1]), (1, [1, 2]), (day(4.9), [1]), (day(5), [1, 2]), (-1, [])]
)
def test_as_of_reads_by_version_or_timestamp(spark, point, ids):
    assert (
        collect_ids(as_of(shops(spark, {9: [3], 0: [1], 5: [2]}), SHOPS, point)) == ids
    )


def test_as_of_prunes_partitions_of_later_loads(table):
    snapshot_df = as_of(table.read_partitioned(), SHOPS, 1)
    assert collect_ids(snapshot_df) == [1, 2, 3]
    scan = snapshot_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        scan.partitionFilters().nonEmpty()
        and scan.metrics().apply("numPartitions").value() == 2
    )


@pytest.mark.parametrize("version", [1, -2])
def test_as_of_raises_for_unknown_version(spark, version):
    with pytest.raises(ValueError, match="no version"):
        as_of(shops(spark, {0: [1]}), SHOPS, version)


@pytest.mark.parametrize(
    "second_load, replay_version",
    [([1, 1, 1, 2], 1), ([1, 2, 2, 2], None), ([1, 2], None)],
)
def test_replay_detection_requires_majority_of_rows_not_ids(
    spark, second_load, replay_version
):
    result = loads.first_bad_versions(
        {SHOPS: shops(spark, {0: [1], 1: second_load})}
    ).first()
    assert (result.duplicate_version, result.replay_version) == (1, replay_version)


def test_restore_is_idempotent_and_rewrites_only_boundary_partition(table):
    (oldest_file,) = table.read(table.partitions[:1]).inputFiles()
    for _ in range(2):
        assert collect_ids(maintenance.restore(table, SHOPS, 1)) == [1, 2, 3]
    assert oldest_file in table.read().inputFiles()


def test_restore_to_first_version_handles_empty_loads(spark, warehouse):
    table = warehouse.table(SHOPS.raw_table)
    table.append(shops(spark, {}))
    assert collect_ids(maintenance.restore(table, SHOPS, 0)) == []


def test_undo_double_load_also_rolls_back_later_loads(table):
    for _ in range(2):
        assert collect_ids(maintenance.undo_double_load(table, SHOPS)) == [1, 2, 3]


def test_compaction_preserves_rows_and_skips_large_files(spark, table):
    large_df = spark.range(100, 20_000, numPartitions=1).select(
        F.xxhash64("id").alias("shop_id")
    )
    table.append(
        table.read().limit(0).unionByName(large_df, allowMissingColumns=True),
        loaded_at=day(9),
    )
    expected_rows, (large_file,) = (
        collect_sorted_rows(table.read()),
        table.read(table.partitions[-1:]).inputFiles(),
    )
    maintenance.compact(table, target_bytes=100_000)
    assert collect_sorted_rows(table.read()) == expected_rows
    assert (
        len(table.read().inputFiles()) == 2 and large_file in table.read().inputFiles()
    )


def test_compaction_is_not_committed_if_content_changes(table, monkeypatch):
    original_partitions = table.partitions
    original_stage = table.stage
    monkeypatch.setattr(table, "stage", lambda df: original_stage(df.replace(4, 5)))
    with pytest.raises(ContentChanged):
        maintenance.compact(table)
    assert table.partitions == original_partitions


@pytest.mark.parametrize("tables", ["messy_dir", "empty_dir"])
def test_compaction_changes_only_file_count_in_table_detail(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = "SELECT count(*), count(DISTINCT o), count(DISTINCT _loaded_at) FROM bronze_orders o"
    _, (expected,) = run_sql(data_dir, sql)
    after, before = (
        queries.compact_small_files(spark, data_dir).orderBy("phase").collect()
    )
    assert before[1:4] == after[1:4] == expected
    assert before.files >= before.loads and after.files == min(before.files, 1)


def test_find_unused_folders_returns_replaced_and_uncommitted_data(
    spark, warehouse, table
):
    uncommitted_folder = table.stage(shops(spark, {8: [8]}))
    for n in (9, 10):
        warehouse.publish(SHOPS.raw_table, shops(spark, {n: [n]}))
    unused_folders = maintenance.find_unused_folders(warehouse, timedelta(0))
    assert uncommitted_folder in unused_folders
    assert set(
        collect_ids(spark.read.parquet(*unused_folders, recursiveFileLookup=True))
    ) == {1, 2, 3, 4, 8, 9}
    assert maintenance.find_unused_folders(warehouse, timedelta(days=1)) == []
