"""Tests for MinHash fingerprints and estimates, against a reference implementation and exact Jaccard similarity."""

from __future__ import annotations

import re
import statistics

import pytest
import xxhash

from tests.llm.support import (
    documents,
    edge_case_rows,
    get_executed_plan,
    generate_text,
    split_words,
)
from tiergate.errors import InvalidRequest
from tiergate.llm.minhash import OnePermutationMinHash
from tiergate.sources.literals import literal_frame


def shingles(text):
    words = split_words((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def chained_hash(*parts):
    digest = 42
    for part in parts:
        digest = xxhash.xxh64_intdigest(part, digest)
    return digest


def brute_force_minhash(text, sketch):
    min_hash_by_bin = {}
    for value in sorted(
        (chained_hash(*map(str.encode, shingle)) | 1 for shingle in shingles(text)),
        reverse=True,
    ):
        min_hash_by_bin[(value ^ 2**63) * sketch.bins >> 64] = value
    packed = 0
    for bin_index in range(sketch.bins):
        bin_hash = chained_hash(bin_index.to_bytes(4, "little"))
        probes = [
            bin_index,
            *(
                (bin_hash + attempt * (bin_hash >> 40 | 1)) % sketch.bins
                for attempt in range(sketch.bins)
            ),
        ]
        value = next(
            min_hash_by_bin[probe] for probe in probes if probe in min_hash_by_bin
        )
        low_bits = (
            chained_hash(value.to_bytes(8, "little"), bin_index.to_bytes(4, "little"))
            % 2**sketch.bits
        )
        packed |= low_bits << bin_index * sketch.bits
    return packed.to_bytes(sketch.bins * sketch.bits // 8, "little").hex()


def estimate_similarities(spark, sketch, pairs):
    pairs_df = literal_frame(spark, pairs, "one string, other string")
    similarity = sketch.similarity(
        sketch.fingerprint("one"), sketch.fingerprint("other")
    )
    return [row[0] for row in pairs_df.select(similarity).collect()]


@pytest.mark.parametrize(
    "sketch",
    [
        OnePermutationMinHash(),
        OnePermutationMinHash(8, 1),
        OnePermutationMinHash(64, 8),
    ],
)
def test_fingerprints_match_brute_force(spark, sketch):
    rows = [*edge_case_rows(), *[(n, generate_text(n, n)) for n in (1, 4, 5, 6, 300)]]
    result = documents(spark, rows).select(sketch.fingerprint("text"))
    assert [row[0] for row in result.collect()] == [
        brute_force_minhash(text, sketch) for _, text, *_ in rows
    ]
    assert not re.search("Exchange|Python", get_executed_plan(result))


@pytest.mark.parametrize(("bits", "n_words"), [(1, 400), (4, 400), (4, 16), (8, 40)])
def test_estimates_are_unbiased_for_long_and_short_texts(spark, bits, n_words):
    texts = [generate_text(n, n_words).split() for n in range(60)]
    prefix_len = n_words * 3 // 4
    pairs = [
        (" ".join(left), " ".join(left[:prefix_len] + right[prefix_len:]))
        for left, right in zip(texts, texts[1:])
    ]
    jaccard = len(shingles(pairs[0][0]) & shingles(pairs[0][1])) / len(
        shingles(pairs[0][0]) | shingles(pairs[0][1])
    )
    estimates = estimate_similarities(spark, OnePermutationMinHash(bits=bits), pairs)
    assert statistics.mean(estimates) == pytest.approx(jaccard, abs=0.02)
    assert statistics.stdev(estimates) < 0.07


def test_similarity_is_one_for_equivalent_texts_and_near_zero_for_unrelated(spark):
    equivalent_pairs = [
        (None, " "),
        ("Two  Words", "two\nwords"),
        (generate_text(1, 500), generate_text(1, 500)),
    ]
    unrelated_pairs = [
        (generate_text(n, size), generate_text(-n - 0.5, size))
        for n in range(20)
        for size in (1, 200)
    ]
    estimates = estimate_similarities(
        spark, OnePermutationMinHash(), equivalent_pairs + unrelated_pairs
    )
    assert estimates[:3] == [1, 1, 1] and all(
        0 <= similarity < 0.08 for similarity in estimates[3:]
    )


def test_bins_must_be_a_power_of_two():
    with pytest.raises(InvalidRequest):
        OnePermutationMinHash(bins=100)
