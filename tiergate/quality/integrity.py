"""Referential integrity for the marketplace tables: orphan detection, orphan rates and quarantine.

`tasks` is the number of partitions for each large shuffle. It is derived from the tables if not provided.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiergate.entities import (
    CHILD_ENTITIES,
    FOREIGN_KEYS,
    ORDERS,
    PARENT_ENTITIES,
    Entity,
    ForeignKey,
    get_parent_entities,
)
from tiergate.functions.dates import utc_day
from tiergate.operators.current import deduplicate_by_key, cast_raw_rows
from tiergate.operators.narrowing import narrow_to_keys
from tiergate.operators.reshape import union_all, with_placeholders
from tiergate.operators.skew import HotKeys, find_hot_foreign_keys, salted_join
from tiergate.operators.slices import (
    SLICE,
    in_slices,
    preaggregate_hot_keys,
    task_count,
)
from tiergate.quality.checks import exceeds_percentage, count_parent_matches
from tiergate.session import run_concurrently, temporary_setting
from tiergate.sources.literals import empty_frame
from tiergate.sources.scratch import materialize
from tiergate.sources.tables import PARTITION, partition_name
from tiergate.sources.warehouse import Warehouse

Frames = Mapping[Entity, DataFrame]

# A task falls back to a sort-based write at this many open files. Valid rows plus three quarantine reasons need four.
_CONCURRENT_WRITERS_SETTING = ("spark.sql.maxConcurrentOutputFileWriters", "5")


def orphans(
    silver: Frames, hot: Mapping[Entity, HotKeys], tasks: int | None = None
) -> DataFrame:
    """Return one row per child row and non-null foreign key that has no matching parent."""
    tasks = tasks or task_count(silver.values())
    orphan_dfs = []
    for child in CHILD_ENTITIES:
        fk_cols = [parent.key for parent in get_parent_entities(child)]
        parents = {
            p.key: silver[p].withColumn("passes", F.lit(True))
            for p in get_parent_entities(child)
        }
        joined = _with_parent_states(
            silver[child].select(child.key, *fk_cols), parents, hot[child], tasks
        )
        missing_ids = [
            F.struct(
                F.lit(key).alias("column_name"),
                F.when(_is_orphan(key), F.col(key)).alias("missing_id"),
            )
            for key in fk_cols
        ]
        table_name = F.lit(child.clean_table).alias("table_name")
        orphan_dfs.append(
            joined.select(
                table_name,
                F.col(child.key).alias("child_id"),
                F.inline(F.array(*missing_ids)),
            )
        )
    return (
        union_all(orphan_dfs)
        .where(F.col("missing_id").isNotNull())
        .select("table_name", "column_name", "child_id", "missing_id")
    )


def compute_orphan_rates(
    children: Frames,
    parents: Frames,
    thresholds: Mapping[ForeignKey, Decimal],
    tasks: int | None = None,
) -> DataFrame:
    """Compute each foreign key's orphans as a percentage of all rows and compare it with its threshold.

    Only the ids in `parents` are used, so either raw or cleaned tables can be passed.
    """
    keys = list(thresholds)
    tasks = tasks or task_count([*children.values(), *parents.values()])
    key_metadata = [
        F.struct(
            F.lit(key.child.clean_table).alias("table_name"),
            F.lit(key.column).alias("column_name"),
            F.lit(thresholds[key]).cast("decimal(6,3)").alias("max_orphan_pct"),
        )
        for key in keys
    ]
    totals = _count_orphans(children, parents, keys, tasks).withColumn(
        "key", F.get(F.array(*key_metadata), "number")
    )
    orphan_rows = F.col("orphan_rows")
    total_rows = F.col("total_rows")
    orphan_pct = F.try_divide(
        (orphan_rows * 100).cast("decimal(18,0)"), total_rows.cast("decimal(18,0)")
    )
    return totals.select(
        "key.table_name",
        "key.column_name",
        orphan_rows,
        total_rows,
        orphan_pct.cast("decimal(6,3)").alias("orphan_pct"),
        "key.max_orphan_pct",
        exceeds_percentage(orphan_rows, total_rows, F.col("key.max_orphan_pct")).alias(
            "failed"
        ),
    )


def compute_parent_delays(bronze: Frames) -> DataFrame:
    """Count rows with a late-arriving or missing parent per foreign key and load date, with the maximum delay."""
    spark = bronze[ORDERS].sparkSession
    tasks = task_count(bronze.values())
    hot = find_hot_foreign_keys({child: bronze[child] for child in CHILD_ENTITIES})
    arrivals = dict(
        zip(
            PARENT_ENTITIES,
            run_concurrently(
                spark,
                lambda parent: _get_first_arrival_dates(bronze[parent], parent, tasks),
                PARENT_ENTITIES,
            ),
        )
    )
    delay_days = F.col("wait")
    return (
        union_all(
            _with_parent_delay(
                bronze[key.child], arrivals[key.parent], key, hot[key.child], tasks
            )
            for key in FOREIGN_KEYS
        )
        .groupBy("table_name", "column_name", "load_date")
        .agg(
            F.count("*").alias("child_rows"),
            F.count_if(delay_days > 0).alias("late_rows"),
            F.count_if(delay_days.isNull()).alias("missing_rows"),
            F.max(F.when(delay_days > 0, delay_days)).alias("max_wait_days"),
        )
    )


def quarantine(
    silver: Frames,
    hot: Mapping[Entity, HotKeys],
    warehouse: Warehouse,
    tasks: int | None = None,
    bronze: Frames | None = None,
) -> DataFrame:
    """Split orders, order items and payments into `passed_<entity>` and `quarantined_<entity>` tables.

    A row is quarantined if it has a null id, an orphaned foreign key or a quarantined order, so the passed
    tables contain no null ids or orphans. Returns the table name, id and reason for each quarantined row.

    Violations are found using only the key columns, then joined to the full rows by id. If `silver` is
    deduplicated from raw tables on read, pass those as `bronze` to read the keys without deduplicating again.
    """
    spark, tasks = warehouse.spark, tasks or task_count(silver.values())

    def select_keys(child: Entity) -> DataFrame:
        fk_cols = [parent.key for parent in get_parent_entities(child)]
        return (
            cast_raw_rows(bronze[child], child, fk_cols)
            if bronze
            else silver[child].select(child.key, *fk_cols)
        )

    def find_invalid_keys(parent: Entity) -> DataFrame:
        children = [
            select_keys(key.child) for key in FOREIGN_KEYS if key.parent == parent
        ]
        return _find_invalid_foreign_keys(parent_states[parent], children, parent.key)

    def split_and_write(child: Entity) -> tuple[DataFrame, DataFrame]:
        invalid_by_column = {
            parent.key: invalid_keys[parent] for parent in get_parent_entities(child)
        }
        violations = _find_violations(
            select_keys(child), child, invalid_by_column, hot[child], tasks
        )
        return _write_passed_and_quarantined(
            _with_quarantine_reason(silver[child], child, violations), child, warehouse
        )

    parent_states = {
        parent: silver[parent].withColumn("passes", F.lit(True))
        for parent in PARENT_ENTITIES
        if parent != ORDERS
    }
    invalid_keys = dict(
        zip(parent_states, run_concurrently(spark, find_invalid_keys, parent_states))
    )
    order_children = [child for child in CHILD_ENTITIES if child != ORDERS]
    with temporary_setting(spark, *_CONCURRENT_WRITERS_SETTING):
        passed_orders, quarantined_orders = split_and_write(ORDERS)
        parent_states[ORDERS] = union_all(
            [passed_orders, quarantined_orders]
        ).withColumn("passes", F.isnull("reason"))
        invalid_keys[ORDERS] = find_invalid_keys(ORDERS)
        quarantined_dfs = [
            quarantined_orders,
            *(df for _, df in run_concurrently(spark, split_and_write, order_children)),
        ]
    return union_all(
        df.select(
            F.lit(child.clean_table).alias("table_name"),
            F.col(child.key).alias("id"),
            "reason",
        )
        for child, df in zip([ORDERS, *order_children], quarantined_dfs)
    )


def _count_orphans(
    children: Frames, parents: Frames, keys: Sequence[ForeignKey], tasks: int
) -> DataFrame:
    """Count `orphan_rows` and `total_rows` per foreign key index (`number`). All keys share one shuffle."""

    def explode_keys(entity_keys: Iterable[ForeignKey]) -> Column:
        pairs = [
            F.struct(
                F.lit(keys.index(k)).alias("number"), F.col(k.column).alias("value")
            )
            for k in entity_keys
        ]
        return F.inline(F.array(*pairs))

    def count_child_keys(child: Entity) -> DataFrame:
        df = in_slices(children[child], tasks, child.key).select(
            SLICE, explode_keys(k for k in keys if k.child == child)
        )
        return (
            df.groupBy(SLICE, "number", "value")
            .count()
            .drop(SLICE)
            .withColumn("is_child", F.lit(True))
        )

    def select_parent_keys(parent: Entity) -> DataFrame:
        ids = preaggregate_hot_keys(
            parents[parent].select(parent.key), parent.key, lambda hot: hot.distinct()
        )
        return ids.select(
            explode_keys(k for k in keys if k.parent == parent),
            F.lit(False).alias("is_child"),
        )

    spark = next(iter(parents.values())).sparkSession
    key_values = union_all(
        [count_child_keys(child) for child in dict.fromkeys(key.child for key in keys)]
        + run_concurrently(
            spark, select_parent_keys, dict.fromkeys(key.parent for key in keys)
        )
    )
    match_counts = count_parent_matches(
        key_values.repartition(tasks, "number", "value"), "number", weight="count"
    )
    return (
        with_placeholders(match_counts, "number", range(len(keys)))
        .groupBy("number")
        .agg(
            F.sum("orphan_rows").alias("orphan_rows"),
            F.sum("row_count").alias("total_rows"),
        )
        .fillna(0)
    )


def _find_invalid_foreign_keys(
    parent_states: DataFrame, children: Iterable[DataFrame], key: str
) -> DataFrame:
    """Return the `key` values whose parent is quarantined (`passes` is false) or missing (`passes` is null)."""
    key_values = union_all(
        [parent_states.select(key, "passes"), *(df.select(key) for df in children)]
    ).dropna(subset=key)
    key_states = key_values.groupBy(key).agg(F.max("passes").alias("passes"))
    return materialize(key_states.where("passes IS NOT TRUE"), "broken")


def _find_violations(
    versions: DataFrame,
    child: Entity,
    invalid_keys: Mapping[str, DataFrame],
    hot: HotKeys,
    tasks: int,
) -> DataFrame:
    """Return each id's highest-ranked version among those with an invalid foreign key, with an `is_orphan` flag."""

    def find_invalid_rows(key: str) -> DataFrame:
        candidates = narrow_to_keys(versions, invalid_keys[key], key)
        invalid_rows = _with_parent_states(
            candidates, {key: invalid_keys[key]}, hot, tasks, "inner"
        )
        return invalid_rows.select(
            *versions.columns, _is_orphan(key).alias("is_orphan")
        )

    return deduplicate_by_key(
        union_all(map(find_invalid_rows, invalid_keys)), child.key
    )


def _with_quarantine_reason(
    rows: DataFrame, child: Entity, violations: DataFrame
) -> DataFrame:
    """Add a quarantine `reason` column, which is null for valid rows.

    The latest record ranks above all other versions, so it has an invalid foreign key if and only if
    the violation found for its id has the same foreign keys.
    """
    fk_struct = F.struct(*[parent.key for parent in get_parent_entities(child)])
    is_violation = fk_struct == F.col("offending_keys")
    reason = (
        F.when(F.col(child.key).isNull(), "null_id")
        .when(is_violation & F.col("is_orphan"), "orphan")
        .when(is_violation, "parent_quarantined")
    )
    violation_keys = violations.select(
        child.key, fk_struct.alias("offending_keys"), "is_orphan"
    )
    return rows.join(violation_keys, child.key, "left").select(
        *child.columns, reason.alias("reason")
    )


def _write_passed_and_quarantined(
    rows: DataFrame, child: Entity, warehouse: Warehouse
) -> tuple[DataFrame, DataFrame]:
    """Write the passed and quarantined tables from a single pass, so each row goes to exactly one of them.

    Staged rows are partitioned by reason. The valid partition is moved into place, and only the rest are copied.
    """
    passed_table = warehouse.table(f"passed_{child.name}")
    quarantine_table = warehouse.table(f"quarantined_{child.name}")
    schema = rows.drop("reason").schema
    staged_paths = passed_table.stage_apart(
        rows.withColumnRenamed("reason", PARTITION),
        F.coalesce(PARTITION, F.lit("none")),
    )
    passed_partitions = (
        {partition_name(): staged_paths.pop("none")} if "none" in staged_paths else {}
    )
    reader = warehouse.spark.read.schema(schema.toDDL())
    invalid_dfs = [
        reader.parquet(path).withColumn("reason", F.lit(reason))
        for reason, path in staged_paths.items()
    ]
    quarantined = quarantine_table.replace(
        union_all([empty_frame(warehouse.spark, rows.schema), *invalid_dfs])
    )
    passed_table.switch(schema, passed_partitions, passed_table.partitions)
    return passed_table.read(), quarantined


def _with_parent_states(
    rows: DataFrame,
    parents: Mapping[str, DataFrame],
    hot: HotKeys,
    tasks: int,
    how: str = "left",
) -> DataFrame:
    """Join each parent's `passes` flag as `<key>_passes`, which is null if the parent is missing."""
    for key, parent in parents.items():
        rows = salted_join(
            rows,
            parent.select(key, F.col("passes").alias(f"{key}_passes")),
            key,
            hot[key],
            how,
            tasks,
        )
    return rows


def _is_orphan(key: str) -> Column:
    return F.col(key).isNotNull() & F.col(f"{key}_passes").isNull()


def _get_first_arrival_dates(raw: DataFrame, parent: Entity, tasks: int) -> DataFrame:
    """Return the earliest load date of each id as `arrived`."""

    def aggregate_min_date(rows: DataFrame) -> DataFrame:
        return rows.groupBy(parent.key).agg(F.min("arrived").alias("arrived"))

    load_dates = raw.dropna(subset=parent.key).select(
        parent.key, utc_day(parent.load_column).alias("arrived")
    )
    return aggregate_min_date(
        preaggregate_hot_keys(load_dates, parent.key, aggregate_min_date).repartition(
            tasks, parent.key
        )
    )


def _with_parent_delay(
    raw: DataFrame, arrivals: DataFrame, key: ForeignKey, hot: HotKeys, tasks: int
) -> DataFrame:
    """Return the load date and parent delay in days (`wait`) for each child row with a non-null foreign key."""
    child_rows = raw.dropna(subset=key.column).withColumn(
        "load_date", utc_day(key.child.load_column)
    )
    # Keep the child id so salting can spread a hot key across tasks even within a single load date.
    child_rows = child_rows.select(key.child.key, key.column, "load_date")
    return salted_join(
        child_rows, arrivals, key.column, hot[key.column], tasks=tasks
    ).select(
        F.lit(key.child.raw_table).alias("table_name"),
        F.lit(key.column).alias("column_name"),
        "load_date",
        F.datediff("arrived", "load_date").alias("wait"),
    )
