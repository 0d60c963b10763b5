"""Pre-filtering by key, to avoid shuffling a whole table when only some keys are needed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiergate.sources.literals import collect_single_row

# Keys are broadcast as 64-bit hashes, so this limit corresponds to 16 MB.
MAX_BROADCAST_KEYS = 2_000_000


def narrow_to_keys(
    rows: DataFrame,
    wanted: DataFrame,
    key: str,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Pre-filter `rows` to the keys in `wanted`, including null. False positives may remain.

    A min/max filter on the key lets the scan skip row groups. If there are few enough keys, their
    hashes are also applied in a broadcast semi-join. In neither case is `rows` shuffled.
    """
    key_count, non_null_count, min_key, max_key = collect_single_row(
        wanted.agg(F.count("*"), F.count(key), F.min(key), F.max(key))
    )
    in_range = F.col(key).between(min_key, max_key) if non_null_count else F.lit(False)
    candidates = rows.where(
        F.isnull(key) | in_range if non_null_count < key_count else in_range
    )
    if key_count > max_broadcast_keys:
        return candidates
    hashes = F.broadcast(wanted.select(F.xxhash64(key).alias("_hash")))
    return candidates.join(hashes, F.xxhash64(key) == F.col("_hash"), "left_semi")
