"""Tests for suffix sorting and suffix-array-based passage deduplication."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    documents,
    edge_case_rows,
    generate_text,
    read_stored_documents,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tiergate.llm.queries import passage_removals
from tiergate.llm.repeated_passages import remove_repeated_passages
from tiergate.llm.suffix_array import COVER, PERIOD, SuffixSorter


def brute_force_passage_dedup(rows, min_length=50):
    encoded_docs = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text, *_ in rows
    ]
    min_rank_by_passage = {}
    for _, rank, text in sorted(encoded_docs, key=lambda row: -row[1]):
        min_rank_by_passage.update(
            (text[i : i + min_length], rank) for i in range(len(text) - min_length + 1)
        )
    for doc_id, rank, text in encoded_docs:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - min_length + 1):
            if min_rank_by_passage[text[i : i + min_length]] < rank:
                removal_mask[i : i + min_length] = b"\1" * min_length
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"\1+", removal_mask)
        ], remaining_bytes


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(deadline=None, database=None, max_examples=150)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([b"a", b"ab", b"\0", b"\xff\0b", b"abcabd"]),
            st.integers(1, 70),
        ),
        max_size=6,
    )
)
def test_sorts_suffixes_with_long_common_prefixes(runs):
    text = b"".join(pattern * count for pattern, count in runs)
    buckets = SuffixSorter(text).sorted_buckets(np.arange(len(text)), bucket_size=32)
    assert [start for bucket in buckets for start in bucket] == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_removes_50_byte_duplicates_but_keeps_49_byte_duplicates(spark):
    passage = "".join(random.Random(1).choices("abcdefgh", k=50))
    rows = [
        (1, f"<{passage}>"),
        (2, f"({passage[:49]})"),
        (3, f"[{passage}]"),
        (4, passage[:25]),
        (5, passage[25:]),
    ]
    result = collect_sorted_rows(remove_repeated_passages(documents(spark, rows)))
    assert [removed_spans for _, _, removed_spans, _ in result] == [
        [],
        [],
        [(1, 51)],
        [],
        [],
    ]
    assert result[2][3] == b"[]"


def test_edge_case_rows_match_brute_force(spark):
    rows = [
        *edge_case_rows(),
        (10, "x" * 70),
        (11, generate_text(8, 70_000)[-300:]),
        (12, generate_text(12, 20) * 3),
    ]
    assert_same_rows(
        collect_sorted_rows(remove_repeated_passages(documents(spark, rows))),
        brute_force_passage_dedup(rows),
    )


@pytest.mark.parametrize(
    ("length", "max_runs_per_anchor"), [(50, 50_000), (50, 5), (8, 20), (77, 3)]
)
def test_spliced_texts_match_brute_force_regardless_of_sharding(
    spark, length, max_runs_per_anchor
):
    rng = random.Random(length)
    base_texts = [
        generate_text(1, 60),
        generate_text(2, 300),
        "ab" * 90,
        "=" * 200,
        "🙂é" * 40,
    ]

    def make_spliced_text():
        parts = [
            (text, rng.randrange(len(text)))
            for text in rng.choices(base_texts, k=rng.randint(0, 4))
        ]
        return "".join(
            text[start : start + rng.randint(1, 150)] + generate_text(rng.random(), 1)
            for text, start in parts
        )

    rows = [(rng.randrange(400), make_spliced_text()) for _ in range(300)]
    rows += [(rng.randrange(400), text) for _, text in rows[:40]]
    result = remove_repeated_passages(
        documents(spark, rows), length, 3000, max_runs_per_anchor
    )
    assert_same_rows(
        collect_sorted_rows(result), brute_force_passage_dedup(rows, length)
    )


def test_sample_data_matches_brute_force(spark, sample_dir, monkeypatch):
    monkeypatch.setattr("tiergate.llm.repeated_passages.TEXT_BYTES_PER_SHARD", 400_000)
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, size, spans, remaining_bytes in brute_force_passage_dedup(
            read_stored_documents(sample_dir)
        )
    ]
    assert_same_rows(collect_sorted_rows(passage_removals(spark, sample_dir)), expected)
