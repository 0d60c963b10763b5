"""Link 64-bit fingerprints within a Hamming distance threshold, using a self-join of binary tries.

Nodes are traversed in pairs. Once the Hamming distance between their prefixes exceeds the threshold,
the pair is pruned along with all leaf pairs below it.

A single trie allows little pruning near the root, so the bits are split into more blocks than the
maximum distance. By the pigeonhole principle, matching fingerprints are then identical in some blocks.
For each combination of blocks, fingerprints that share those bits form a small, separate trie. Spark
distributes these tries across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiergate.llm.batches import rebatch_by_key
from tiergate.llm.rows import checkpoint

BITS = 64
TYPICAL_TRIE_LEAVES = 16
MAX_TRIE_LEAVES = 20_000
PAIR_BATCH_SIZE = 1 << 16


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_leaves: int = MAX_TRIE_LEAVES
) -> DataFrame:
    """Return edges (`one`, `other`) that connect distinct `fingerprint` values within `max_distance`.

    Each trie emits at most one edge per leaf, giving the same connected components as all matching pairs.
    """
    masks = block_masks(max_distance, fingerprints.count())
    trie_ids = F.array(
        *[
            F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
            for mask in masks
        ]
    )
    leaves = _split_large_tries(
        fingerprints.select(F.explode(trie_ids).alias("trie"), "fingerprint"),
        max_leaves,
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "trie"):
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            src, dst = _Tries(batch["trie"].to_numpy(), values).spanning_links(
                max_distance
            )
            yield pa.record_batch(
                {"one": src.view(np.int64), "other": dst.view(np.int64)}
            )

    return (
        leaves.repartition("trie")
        .sortWithinPartitions("trie")
        .mapInArrow(find_edges, "one long, other long")
    )


def block_masks(max_distance: int, n_fingerprints: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within `max_distance` match under at least one.

    Larger inputs use more and wider masks to keep the tries small.
    """
    n_equal = 2
    while n_equal < 4 and n_fingerprints > TYPICAL_TRIE_LEAVES * 2 ** (
        BITS * n_equal / (n_equal + max_distance)
    ):
        n_equal += 1
    n_blocks = n_equal + max_distance
    boundaries = [BITS * block // n_blocks for block in range(n_blocks + 1)]
    blocks = [2**high - 2**low for low, high in pairwise(boundaries)]
    return [
        (sum(subset) + 2**63) % 2**64 - 2**63
        for subset in combinations(blocks, n_equal)
    ]


def _split_large_tries(leaves: DataFrame, max_leaves: int) -> DataFrame:
    """Hash the leaves of each oversized trie into buckets and create one trie per pair of buckets."""
    sizes = leaves.groupBy("trie").count().where(F.col("count") > max_leaves)
    oversized = checkpoint(
        sizes.select("trie", F.ceil(2 * F.col("count") / max_leaves).alias("slices")),
        "large_tries",
    )
    bucket = F.pmod(F.xxhash64("fingerprint"), F.col("slices"))
    other_buckets = F.array_remove(F.sequence(F.lit(0), F.col("slices") - 1), bucket)
    pair_ids = F.transform(
        other_buckets,
        lambda b: F.xxhash64("trie", F.least(bucket, b), F.greatest(bucket, b)),
    )
    joined = leaves.join(oversized, "trie", "left")
    return joined.select(
        F.explode(F.coalesce(pair_ids, F.array("trie"))).alias("trie"), "fingerprint"
    )


class _Tries:
    """A forest of path-compressed binary tries stored in flat arrays.

    Nodes 0 to n - 1 are the sorted leaves, and node n + i is the lowest common ancestor of leaves i and i + 1.
    All leaves below a node share the bits of its `value` except for the lowest `free_bits`.
    """

    def __init__(self, trie_ids: np.ndarray, values: np.ndarray):
        order = np.lexsort((values, trie_ids))
        trie_ids = trie_ids[order]
        self.leaves = values[order]
        n = len(values)
        splits = np.flatnonzero(trie_ids[:-1] == trie_ids[1:])
        powers = np.uint64(1) << np.arange(BITS, dtype=np.uint64)
        heights = np.searchsorted(
            powers, self.leaves[splits] ^ self.leaves[splits + 1], "right"
        )

        self.forks = n + splits
        self.value = np.tile(self.leaves, 2)
        self.free_bits = np.zeros(2 * n, np.uint64)
        self.free_bits[self.forks] = heights
        self.left, self.right = np.zeros((2, 2 * n), np.int64)
        self.first, self.last = np.tile(np.arange(n), (2, 2))
        root_by_first_leaf = np.arange(n)
        root_by_last_leaf = np.arange(n)
        for height in np.unique(heights):
            split = splits[heights == height]
            parent = n + split
            left = root_by_last_leaf[split]
            right = root_by_first_leaf[split + 1]
            self.left[parent], self.right[parent] = left, right
            self.first[parent], self.last[parent] = self.first[left], self.last[right]
            root_by_first_leaf[self.first[parent]] = root_by_last_leaf[
                self.last[parent]
            ] = parent

    def spanning_links(self, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Return an edge from each leaf to the first leaf of its connected component, excluding self-loops."""
        labels = np.arange(len(self.leaves))
        for src, dst in self._near_leaves(max_distance):
            _union_groups(labels, src, dst)
        linked = np.flatnonzero(self.leaves != self.leaves[labels])
        return self.leaves[linked], self.leaves[labels[linked]]

    def _near_leaves(
        self, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all leaf pairs within `max_distance` by comparing sibling subtrees, depth-first to bound memory."""
        stack = [(self.left[self.forks], self.right[self.forks])]
        while stack:
            src, dst = stack.pop()
            if len(src) > PAIR_BATCH_SIZE:
                stack += zip(np.array_split(src, 2), np.array_split(dst, 2))
                continue
            swap = self.free_bits[src] < self.free_bits[dst]
            higher = np.where(swap, dst, src)
            lower = np.where(swap, src, dst)
            free_bits = self.free_bits[higher]
            within_distance = (
                np.bitwise_count((self.value[src] ^ self.value[dst]) >> free_bits)
                <= max_distance
            )
            is_match = within_distance & (free_bits == 0)
            should_descend = within_distance & (free_bits > 0)
            yield src[is_match], dst[is_match]
            if should_descend.any():
                parent = higher[should_descend]
                stack.append(
                    (
                        np.append(self.left[parent], self.right[parent]),
                        np.tile(lower[should_descend], 2),
                    )
                )


def _union_groups(labels: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Apply union-find to the edges in place; `labels` maps each node to the smallest node in its component."""
    while (is_unmerged := labels[src] != labels[dst]).any():
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels[:] = grandparents
