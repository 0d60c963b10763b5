"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force pairwise reference."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    documents,
    edge_case_rows,
    generate_text,
    read_stored_documents,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tiergate.llm.hamming_trie import block_masks, link_fingerprints
from tiergate.llm.queries import near_duplicate_groups
from tiergate.llm.simhash import drop_near_duplicates, group_near_duplicates
from tiergate.sources.literals import literal_frame


def fingerprint(text):
    tokens = (text or "").encode().lower().split()
    shingle_starts = range(max(len(tokens) - 3, 1) if tokens else 0)
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(b" ".join(tokens[i : i + 4]), 42)
            for i in shingle_starts
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def groups(nodes, edges):
    """Map each node to its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return components


def find_near_pairs(values, max_distance):
    return [
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force_simhash_groups(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text, *_ in rows]
    values = {value for _, value in fingerprints}
    components = groups(values, find_near_pairs(values, 4))
    for doc_id, value in fingerprints:
        ids = [
            other_id
            for other_id, other in fingerprints
            if other in components[value] and other_id is not None
        ]
        yield doc_id, f"{value:016x}", min(ids, default=None)


def flip_random_bits(rng, value, n_bits):
    return (
        (value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))) + 2**63
    ) % 2**64 - 2**63


@pytest.mark.parametrize(
    ("distance", "max_leaves"), [(4, 20_000), (4, 40), (1, 20_000), (0, 20_000)]
)
def test_connected_components_match_brute_force(spark, distance, max_leaves):
    rng = random.Random(distance)
    values = [0, -1, -(2**63), *[flip_random_bits(rng, 0, 32) for _ in range(40)]]
    values += [flip_random_bits(rng, values[5], rng.randint(1, 4)) for _ in range(300)]
    for _ in range(600):
        values.append(flip_random_bits(rng, rng.choice(values), rng.randint(1, 6)))
    values = set(values)
    fingerprints_df = literal_frame(
        spark, [(value,) for value in values], "fingerprint long"
    )
    edges = link_fingerprints(fingerprints_df, distance, max_leaves).collect()
    assert groups(values, edges) == groups(values, find_near_pairs(values, distance))


@pytest.mark.parametrize(
    ("n_fingerprints", "n_masks"), [(10**5, 15), (10**9, 35), (10**11, 70)]
)
def test_any_four_bit_flips_leave_at_least_one_block_mask_unaffected(
    n_fingerprints, n_masks
):
    rng = random.Random(1)
    masks = block_masks(4, n_fingerprints)
    assert len(masks) == n_masks
    for flipped_bits in (flip_random_bits(rng, 0, 4) for _ in range(2000)):
        assert any(flipped_bits & mask == 0 for mask in masks)


def test_edge_case_rows_match_brute_force(spark):
    rows = [
        *edge_case_rows(),
        (20, "A b"),
        (21, "a\tB"),
        (22, "É b"),
        (23, "é b"),
        (24, f"{generate_text(8, 70_000)} more"),
    ]
    assert_same_rows(
        collect_sorted_rows(group_near_duplicates(documents(spark, rows))),
        brute_force_simhash_groups(rows),
    )


def test_sample_matches_brute_force(spark, sample_dir):
    assert_same_rows(
        collect_sorted_rows(near_duplicate_groups(spark, sample_dir)),
        brute_force_simhash_groups(read_stored_documents(sample_dir)),
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    long_text = generate_text(1, 5000)
    short_text = generate_text(2, 30)
    unique_text = generate_text(3, 30)
    rows = [
        (3, long_text, "b"),
        (3, long_text, "a"),
        (4, f"{long_text} more", "a"),
        (None, long_text, "a"),
    ]
    rows += [
        (None, short_text, "a"),
        (None, short_text, "a"),
        (4, unique_text, "a"),
        (6, None, "a"),
        (7, "", "a"),
    ]
    deduplicated_rows = collect_sorted_rows(
        drop_near_duplicates(documents(spark, rows))
    )
    assert deduplicated_rows == [
        (None, short_text, "a"),
        (3, long_text, "a"),
        (4, unique_text, "a"),
        (6, None, "a"),
    ]
