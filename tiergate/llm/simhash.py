"""Near-duplicate document detection using SimHash fingerprints (Charikar, STOC 2002)."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiergate.errors import InvalidRequest
from tiergate.llm.hamming_trie import BITS, link_fingerprints
from tiergate.llm.rows import attach_by_row, checkpoint, row_key, row_sort_key
from tiergate.llm.text import null_to_empty
from tiergate.operators.components import connected_components

SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# Small enough that a batch's per-bit counts fit in a uint16.
_SHINGLE_BATCH_SIZE = 65_535


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's fingerprint: the bits that are set in the XXH64 of more than half its shingles.

    Only ASCII letters are lowercased. Text with fewer than `shingle_words` words is a single shingle.
    Text that is null or has no words has fingerprint 0.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(value.as_py(), shingle_words) for value in texts], pa.int64()
        )

    return F.arrow_udf(hash_batch, "long")(null_to_empty(text).cast("binary"))


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, its `fingerprint` as 16 hex digits, and the `component_id` of its group.

    Groups are the connected components of fingerprints linked by a Hamming distance of at most `max_distance`.
    A group's id is its smallest `doc_id`, or null if all its ids are null. Texts without words form one group.
    """
    return _with_canonical_keys(docs, shingle_words, max_distance).select(
        F.col("key.id").alias("doc_id"),
        F.lpad(F.lower(F.hex("fingerprint")), BITS // 4, "0").alias("fingerprint"),
        F.col("keeper.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `group_near_duplicates` group, with all its columns.

    The row with the smallest id is kept, nulls last. Ties are broken by row content.
    """
    keyed = _with_canonical_keys(docs, shingle_words, max_distance)
    key_counts = keyed.groupBy(
        "key", (F.col("key") == F.col("keeper")).alias("stays")
    ).count()
    duplicate_keys = checkpoint(
        key_counts.where(~F.col("stays") | (F.col("count") > 1)).drop("count"),
        "contested",
    )
    joined, duplicate_col = attach_by_row(docs, duplicate_keys)
    unique = joined.where(F.col(duplicate_col).isNull()).drop(duplicate_col)
    if duplicate_keys.where("stays").isEmpty():
        return unique
    tied = joined.where(F.col(duplicate_col)["stays"]).drop(duplicate_col)
    tied = tied.select(row_key().alias("key"), F.struct("*").alias("row"))
    return unique.union(
        tied.groupBy("key")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )


def _with_canonical_keys(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key` and `fingerprint`, and the key of its group's canonical document as `keeper`."""
    if shingle_words < 1 or not 0 <= max_distance <= BITS // 4:
        raise InvalidRequest(
            f"shingles need a word, and the distance must be from 0 to {BITS // 4} bits"
        )
    rows = checkpoint(
        docs.select(
            row_key().alias("key"), simhash("text", shingle_words).alias("fingerprint")
        ),
        "simhash",
    )
    distinct = checkpoint(
        rows.groupBy("fingerprint").agg(
            F.min(row_sort_key(F.col("key"))).alias("first")
        ),
        "distinct",
    )
    components = connected_components(
        link_fingerprints(distinct.select("fingerprint"), max_distance)
    )
    grouped = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    grouped = grouped.withColumn("component", F.coalesce("component", "fingerprint"))
    canonical_keys = checkpoint(
        grouped.groupBy("component").agg(F.min("first")["key"].alias("keeper")),
        "keepers",
    )
    by_fingerprint = checkpoint(
        grouped.join(canonical_keys, "component").select("fingerprint", "keeper"),
        "keepers",
    )
    return rows.join(by_fingerprint, "fingerprint")


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    ]
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(SEED))
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )
