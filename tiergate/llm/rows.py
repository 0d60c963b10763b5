"""Helpers for keying documents, checkpointing results and joining per-document metadata back to the text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiergate.llm.text import null_to_empty
from tiergate.sources.scratch import materialize, unique_name

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def row_key() -> Column:
    """Return a key that distinguishes documents even with null or non-unique ids. Duplicate rows share a key."""
    return F.struct(
        F.col("doc_id").cast("long").alias("id"),
        F.xxhash64(null_to_empty("text")).alias("digest"),
    )


def row_sort_key(key: Column) -> Column:
    """Return a struct that sorts row keys by id, nulls last. Its `key` field holds the original key."""
    return F.struct(key["id"].isNull().alias("unnamed"), key.alias("key"))


def left_join_as_struct(
    docs: DataFrame, metadata: DataFrame, join_key: Column
) -> tuple[DataFrame, str]:
    """Left-join `metadata`, which has one row per `key`, as a uniquely named struct column.

    Returns the joined DataFrame and the column name. If `metadata` is materialized, Spark knows its size,
    so it broadcasts it only within the session's threshold and otherwise splits skewed join keys.
    """
    struct_col = unique_name("facts")
    packed = metadata.select(F.struct(*metadata.columns).alias(struct_col))
    return docs.join(packed, join_key == F.col(struct_col)["key"], "left"), struct_col


def attach_by_row(docs: DataFrame, metadata: DataFrame) -> tuple[DataFrame, str]:
    """Join metadata whose `key` is a `row_key`, using `left_join_as_struct`.

    The metadata grows with the corpus, so it is never broadcast. It is tiny compared to the text in
    each partition, so a shuffle hash join is used to avoid sorting the text.
    """
    return left_join_as_struct(docs, metadata.hint("shuffle_hash"), row_key())


def checkpoint(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame in the shared checkpoint directory and have Spark clean up its shuffle files.

    Those files are never read again, but would otherwise remain until the next garbage collection.
    """
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_SETTING) == "true":
        return materialize(df, label)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, "false")
