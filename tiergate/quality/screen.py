"""Low-cost orphan key detection for raw tables, intended to run before the full quality gate."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiergate.functions.id_sets import id_bitmask, bitmap_difference, word
from tiergate.operators.narrowing import MAX_BROADCAST_KEYS
from tiergate.operators.reshape import union_all
from tiergate.sources.scratch import materialize


def find_orphan_keys(
    child_tables: Mapping[str, DataFrame],
    parent_df: DataFrame,
    key: str,
    max_broadcast_words: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return each child table's integer keys that are missing from the parent, with their row counts.

    Keys are compared as bitmaps which, unlike a Bloom filter, have no capacity limit and never
    miss an orphan. The child tables are then scanned a second time to count the rows for each
    orphan key.
    """
    child_keys_df = union_all(
        df.select(F.lit(name).alias("table_name"), key)
        for name, df in child_tables.items()
    ).where(F.col(key).isNotNull())
    child_masks_df = child_keys_df.select(word(key), id_bitmask(key).alias("used"))
    all_masks_df = union_all(
        [child_masks_df, parent_df.select(word(key), id_bitmask(key).alias("known"))]
    )
    orphan_mask = bitmap_difference(F.bit_or("used"), F.bit_or("known"))
    orphan_bitmap_df = (
        all_masks_df.groupBy("word")
        .agg(orphan_mask.alias("unknown"))
        .where(F.col("unknown") != 0)
    )
    orphan_bitmap_df = materialize(orphan_bitmap_df, "screen")

    counts_df = child_keys_df.withColumn("row_count", F.lit(1))
    if orphan_bitmap_df.count() <= max_broadcast_words:
        orphan_bitmap_df = F.broadcast(orphan_bitmap_df)
    else:
        counts_df = _sum_row_counts(counts_df, key)
    candidates_df = counts_df.withColumn("word", word(key)).join(
        orphan_bitmap_df, "word"
    )
    return _sum_row_counts(
        candidates_df.where(F.col("unknown").bitwiseAND(id_bitmask(key)) != 0), key
    )


def _sum_row_counts(counts_df: DataFrame, key: str) -> DataFrame:
    return counts_df.groupBy("table_name", key).agg(
        F.sum("row_count").alias("row_count")
    )
