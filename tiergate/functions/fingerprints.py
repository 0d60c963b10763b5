"""Fingerprints for checking whether two groups contain the same rows, without a sort or join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hashes(columns: Sequence[Column | str]) -> dict[str, Column]:
    """Return two 64-bit row hashes with different seeds. The chance that both collide is 1 in 2^128.

    Spark's hash skips nulls, so a null flag is hashed along with each column.
    """
    hash_inputs = [part for column in columns for part in (F.isnull(column), column)]
    return {seed: F.xxhash64(F.lit(seed), *hash_inputs) for seed in ("first", "second")}


def content_fingerprint(columns: Sequence[Column | str]) -> Column:
    """Aggregate a group's rows, including duplicates, into an order-independent fingerprint.

    The fingerprint is the row count and the sums of both row hashes. Sums are partially aggregated
    before the shuffle, so a group of any size shuffles one row per task.
    """
    sums = [
        F.sum(hashed.cast("decimal(20,0)")).alias(seed)
        for seed, hashed in row_hashes(columns).items()
    ]
    return F.struct(F.count("*").alias("row_count"), *sums)
