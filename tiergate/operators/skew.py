"""Hot key detection and salted joins for skewed data.

Adaptive query execution splits a skewed join only when both sides read directly from a shuffle.
Here the parent side is usually the output of an aggregation, so hot keys are salted explicitly.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiergate.entities import Entity, get_parent_entities
from tiergate.functions.sketches import frequent_values
from tiergate.session import run_concurrently

HotKeys = Mapping[str, Sequence]

MIN_SALTS = 64

# Minimum row count for a key to be considered hot.
MIN_HOT_ROWS = 10_000

# A sketch finds values above this share of rows in one scan. Rarer values need exact counts.
MIN_SKETCHED_SHARE = 0.001

# Exact counting starts with hash buckets, sized so that at most one in this many reaches the hot key threshold.
BUCKETS_PER_HOT_KEY = 16


def find_hot_keys(
    rows: DataFrame, *columns: str, tasks: int | None = None
) -> dict[str, list]:
    """Return the values of each column, including null, that would overload a join task.

    A hot key has at least a quarter of the average rows per task, so there are at most four per
    shuffle partition, or four per task if `tasks` is larger.
    """
    min_share = _hot_key_threshold(rows, tasks)
    if min_share < MIN_SKETCHED_SHARE:
        min_count = max(MIN_HOT_ROWS, min_share * rows.count())
        return {
            name: _find_exact_hot_keys(
                rows, name, min_count, math.ceil(BUCKETS_PER_HOT_KEY / min_share)
            )
            for name in columns
        }

    def build_hot_keys_expr(name: str) -> Column:
        hot = F.filter(
            frequent_values(name, min_share),
            lambda entry: entry["count"] >= MIN_HOT_ROWS,
        )["item"]
        null_count = F.count("*") - F.count(name)
        null_is_hot = (null_count >= MIN_HOT_ROWS) & (
            null_count >= F.count("*") * min_share
        )
        return (
            F.when(null_is_hot, F.concat(hot, F.array(F.lit(None))))
            .otherwise(hot)
            .alias(name)
        )

    return rows.agg(*map(build_hot_keys_expr, columns)).first().asDict()


def find_hot_keys_from_counts(key_counts: DataFrame, key: str, count: str) -> list:
    """Find hot keys like `find_hot_keys`, given one row per key with its row count in column `count`."""
    total = key_counts.agg(F.sum(count)).first()[0] or 0
    return _collect_keys_where(
        key_counts,
        key,
        F.col(count) >= max(MIN_HOT_ROWS, _hot_key_threshold(key_counts) * total),
    )


def find_hot_foreign_keys(
    child_tables: Mapping[Entity, DataFrame],
) -> dict[Entity, HotKeys]:
    """Find the hot values of every foreign key. Accepts raw or cleaned tables."""

    def find_entity_hot_keys(child: Entity) -> HotKeys:
        return find_hot_keys(
            child_tables[child], *[parent.key for parent in get_parent_entities(child)]
        )

    spark = next(iter(child_tables.values())).sparkSession
    return dict(
        zip(child_tables, run_concurrently(spark, find_entity_hot_keys, child_tables))
    )


def salted_join(
    rows: DataFrame,
    parents: DataFrame,
    key: str,
    hot: Sequence,
    how: str = "left",
    tasks: int | None = None,
) -> DataFrame:
    """Join `rows` to `parents` on `key`, salting the `hot` keys to spread them across tasks.

    Only parent rows with hot keys are replicated. The result matches an unsalted join for any `hot`;
    `how` must be inner, left, left_semi or left_anti. Without hot keys this is a regular join, which
    does not shuffle parents already partitioned by the key. `tasks` sets the join parallelism, which
    is otherwise left to Spark.
    """

    def join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
        return _maybe_repartition(left, tasks, *keys).join(
            _maybe_repartition(right, tasks, *keys), list(keys), how
        )

    if not hot:
        return join(rows, parents, key)
    num_salts = _num_salts(rows, tasks)
    is_hot = F.col(key).isin([value for value in hot if value is not None])
    salt = F.when(
        F.col(key).isNull() | is_hot, _salt(rows.columns, num_salts)
    ).otherwise(0)
    max_salt = F.when(is_hot, num_salts - 1).otherwise(0)
    replicated_parents = parents.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), max_salt))
    )
    return join(rows.withColumn("_salt", salt), replicated_parents, key, "_salt").drop(
        "_salt"
    )


def with_salt(rows: DataFrame, row_id: str, tasks: int | None = None) -> DataFrame:
    """Add a `_salt` column that splits any large group into at least as many buckets as there are tasks."""
    return rows.withColumn("_salt", _salt([row_id], _num_salts(rows, tasks)))


def with_group_sums(
    rows: DataFrame,
    keys: Sequence[str],
    row_id: str,
    tasks: int | None = None,
    **values: Column,
) -> DataFrame:
    """Add the per-group sums of `values` to each row, using null-safe key equality.

    A window would sort a whole group in one task. Instead, each group is salted by `row_id` and only
    the per-salt subtotals are combined. `tasks` sets each step's parallelism, which is otherwise left to Spark.
    """
    salted = _maybe_repartition(
        with_salt(rows, row_id, tasks).withColumn("_group", F.struct(*keys)),
        tasks,
        "_group",
        "_salt",
    )
    subtotals = salted.groupBy("_group", "_salt").agg(
        *[F.sum(value).alias(name) for name, value in values.items()]
    )
    totals = _maybe_repartition(subtotals, tasks, "_group").withColumns(
        {name: F.sum(name).over(Window.partitionBy("_group")) for name in values}
    )
    return salted.join(
        _maybe_repartition(totals, tasks, "_group", "_salt"),
        ["_group", "_salt"],
        "left",
    ).drop("_group", "_salt")


def _find_exact_hot_keys(
    rows: DataFrame, key: str, min_count: float, num_buckets: int
) -> list:
    """Return exactly the keys with at least `min_count` rows, without counting every distinct key.

    A key has no more rows than its hash bucket, so only keys in buckets that reach `min_count` are counted.
    """
    bucket = _salt([key], num_buckets)
    is_hot = F.col("count") >= min_count
    hot_buckets = _collect_keys_where(
        rows.groupBy(bucket.alias("bucket")).count(), "bucket", is_hot
    )
    return (
        _collect_keys_where(
            rows.where(bucket.isin(hot_buckets)).groupBy(key).count(), key, is_hot
        )
        if hot_buckets
        else []
    )


def _maybe_repartition(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    return rows.repartition(tasks, *keys) if tasks else rows


def _hot_key_threshold(rows: DataFrame, tasks: int | None = None) -> float:
    return 1 / (4 * max(_shuffle_partitions(rows), tasks or 0))


def _collect_keys_where(key_counts: DataFrame, key: str, condition: Column) -> list:
    return [row[key] for row in key_counts.where(condition).select(key).collect()]


def _salt(columns: Sequence[str], num_salts: int) -> Column:
    """Hash `columns` into a deterministic salt, so that task retries send a row to the same partition."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_salts)).cast("int")


def _num_salts(rows: DataFrame, tasks: int | None) -> int:
    return max(MIN_SALTS, _shuffle_partitions(rows), tasks or 0)


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
