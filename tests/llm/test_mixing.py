"""Tests for source mixing, against reference implementations of target allocation and Pareto ranking."""

from __future__ import annotations

import statistics
from collections import Counter

import pytest
import xxhash

from tests.llm.support import (
    documents,
    edge_case_rows,
    generate_text,
    read_stored_documents,
    split_words,
)
from tests.support import collect_sorted_rows
from tiergate.llm.mixing import MixConfig, mix_documents, plan_mix
from tiergate.llm.queries import source_mix


def compute_reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        capped_sources = [
            source
            for source, weight in uncapped_weights.items()
            if weight * scale > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * scale for source, weight in uncapped_weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del uncapped_weights[source]


def assert_meets_targets(plan, rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (n, len(split_words(text))) for n, text, _ in rows
    )
    for source, target in compute_reference_targets(sizes).items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(
            row.taken == row.copies * row.size and 0 <= row.copies <= 3
            for row in source_rows
        )


def test_sample_data_meets_targets(spark, sample_dir):
    assert_meets_targets(
        source_mix(spark, sample_dir).collect(), read_stored_documents(sample_dir)
    )


def test_caps_small_sources_and_redistributes_excess(spark):
    doc_counts = {"B": 2, "a": 150, "b": 9, "c": 22, "é": 60, None: 4}
    rows = [
        (n, generate_text(n, 5 + n % 30), source)
        for source, count in doc_counts.items()
        for n in range(count)
    ] + [(1, None, "void")]
    assert_meets_targets(plan_mix(documents(spark, rows)).collect(), rows)


def test_edge_case_mix_matches_plan_regardless_of_partitioning(spark):
    docs = documents(spark, edge_case_rows())
    plan = plan_mix(docs)
    assert_meets_targets(plan.collect(), edge_case_rows())
    assert collect_sorted_rows(plan_mix(docs.repartition(5))) == collect_sorted_rows(
        plan
    )
    expected = Counter(
        (row.doc_id, row.size, row.source)
        for row in plan.collect()
        for _ in range(row.copies)
    )
    assert (
        Counter(
            (n, len(split_words(text)), source)
            for n, text, source in mix_documents(docs).collect()
        )
        == expected
    )


def test_sampling_selects_lowest_pareto_ranks_and_matches_inclusion_probabilities(
    spark,
):
    rows = [(n, "w " * (10, 400)[n % 2], "only") for n in range(4000)] + [
        (0, "left out", "other")
    ]
    plan = plan_mix(documents(spark, rows), MixConfig({"only": 1}, share=1.4)).collect()
    assert [row.copies for row in plan if row.source == "other"] == [0]

    def compute_pareto_rank(row):
        digest = 42
        for part in (bytes(4), row.doc_id.to_bytes(8, "little"), b"w " * row.size):
            digest = xxhash.xxh64_intdigest(part, digest)
        return (
            digest
            / (2**64 - digest)
            / (row.inclusion_probability / (1 - row.inclusion_probability))
        )

    copies = [
        row.copies
        for row in sorted(
            (row for row in plan if row.source == "only"), key=compute_pareto_rank
        )
    ]
    assert copies == sorted(copies, reverse=True) and set(copies) == {1, 2}
    for size, expected in [(10, 0.234), (400, 0.404)]:
        matching_rows = [row for row in plan if row.size == size]
        assert matching_rows[0].inclusion_probability == pytest.approx(
            expected, abs=0.001
        )
        assert statistics.mean(
            row.copies - 1 for row in matching_rows
        ) == pytest.approx(expected, abs=0.03)
