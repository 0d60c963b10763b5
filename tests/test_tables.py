"""Tests for stored tables, their SQL views and the shared scratch directory."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from tiergate.errors import SchemaMismatch, WriteConflict
from tiergate.session import run_concurrently
from tiergate.sources.scratch import CHECKPOINT_SETTING, materialize, scratch_folder
from tiergate.sources.tables import PARTITION, Table


@pytest.fixture
def table(warehouse) -> Table:
    return warehouse.table("numbers")


@pytest.fixture
def number(spark):
    return lambda value: spark.range(value, value + 1, numPartitions=1)


def test_table_is_readable_as_plain_parquet_after_each_write(spark, table, number):
    def read_parquet_rows():
        return collect_sorted_rows(spark.read.parquet(table.location).drop(PARTITION))

    table.create("id bigint")
    assert read_parquet_rows() == []
    for value in (1, 2):
        table.append(number(value))
    assert read_parquet_rows() == [(1,), (2,)]
    table.replace(number(3).selectExpr("string(id) AS text"))
    assert (
        read_parquet_rows()
        == collect_sorted_rows(
            spark.read.parquet(table.location, recursiveFileLookup=True)
        )
        == [("3",)]
    )


def test_failed_write_leaves_table_unchanged(spark, table, number):
    table.replace(number(1))
    failing_df = spark.range(100).select(
        F.when(F.col("id") < 99, F.col("id")).otherwise(F.raise_error("lost"))
    )
    for write in (table.replace, table.append):
        with pytest.raises(Exception, match="lost"):
            write(failing_df.toDF("id"))
    assert collect_sorted_rows(Table(spark, table.location).read()) == [(1,)]


def test_append_with_write_id_is_idempotent_across_table_instances(
    spark, table, number
):
    for batch_id in (0, 1, 1, 0):
        Table(spark, table.location).append(number(batch_id), f"stream/{batch_id}")
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_retried_replace_is_idempotent_but_conflicts_after_newer_replace(table, number):
    table.replace(number(1), "monday")
    assert collect_sorted_rows(table.replace(number(9), "monday")) == [(1,)]
    table.replace(number(2), "tuesday")
    with pytest.raises(WriteConflict):
        table.replace(number(1), "monday")


@pytest.mark.parametrize(
    "columns, problem",
    [
        (["string(id) AS id"], "id is string but should be bigint"),
        (["id", "1 AS extra"], "extra is int but should be absent"),
        (["id AS other"], "id is absent"),
    ],
)
def test_append_rejects_schema_mismatch(table, number, columns, problem):
    table.create("id bigint")
    with pytest.raises(SchemaMismatch, match=problem):
        table.append(number(1).selectExpr(*columns))
    assert table.read().isEmpty()


def test_rewrite_preserves_concurrent_appends(spark, table, number):
    schema = table.replace(number(1)).schema
    old_partitions = table.partitions
    staged = table.stage(number(10))
    Table(spark, table.location).append(number(2))
    table.switch(schema, {"rewritten": staged}, old_partitions)
    assert collect_sorted_rows(table.read()) == [(2,), (10,)]
    with pytest.raises(WriteConflict):
        table.switch(schema, {}, old_partitions)


@pytest.mark.parametrize("renames", range(6))
def test_interrupted_partition_switch_is_atomic(spark, table, monkeypatch, renames):
    df = spark.range(2, numPartitions=1)
    table.switch(df.schema, table.stage_apart(df, F.col("id")))
    staged = table.stage_apart(df.selectExpr("id + 2 AS id"), F.col("id") % 2)
    original_move = table.files.move
    allowed_moves = iter(range(renames))
    monkeypatch.setattr(
        table.files, "move", lambda *paths: (next(allowed_moves), original_move(*paths))
    )
    with pytest.raises(StopIteration):
        table.switch(df.schema, staged, ["0", "1"], "batch")
    reopened = Table(spark, table.location)
    assert reopened.has("batch") == (renames > 0)
    assert collect_sorted_rows(reopened.read()) == (
        [(2,), (3,)] if renames else [(0,), (1,)]
    )


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse["absent"]


def test_view_reflects_appended_rows(spark, warehouse, table, number):
    warehouse.create_schema()
    table.create("id bigint")
    warehouse.expose(["numbers", "absent"])
    assert collect_sorted_rows(spark.table(warehouse.view_name("numbers"))) == []
    for value in (1, 2):
        table.append(number(value))
    assert collect_sorted_rows(spark.table(warehouse.view_name("numbers"))) == [
        (1,),
        (2,),
    ]


def test_publish_preserves_snapshot_for_existing_view_readers(spark, warehouse, number):
    warehouse.publish("numbers", number(1))
    snapshot_df = spark.table(warehouse.view_name("numbers"))
    warehouse.publish("numbers", number(2))
    assert collect_sorted_rows(snapshot_df) == [(1,)]
    assert (
        collect_sorted_rows(spark.table(warehouse.view_name("numbers")))
        == collect_sorted_rows(warehouse["numbers"])
        == [(2,)]
    )


def test_materialize_writes_to_shared_checkpoint_dir(spark, number):
    (file,) = materialize(number(1), "step").inputFiles()
    assert file.startswith(Path(spark.conf.get(CHECKPOINT_SETTING)).as_uri())


def test_scratch_folder_requires_shared_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda self, name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        scratch_folder(spark, "step")


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: finished.append(1 / divisor), range(30))
    assert len(finished) == 29
