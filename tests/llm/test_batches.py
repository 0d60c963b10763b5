"""Tests for rebatching Arrow record batches."""

from __future__ import annotations

from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tiergate.llm.batches import (
    rebatch_by_row_count,
    split_by_text_size,
    rebatch_by_key,
)

batches_strategy = st.lists(st.lists(st.integers(0, 3), max_size=6), max_size=6)


def to_record_batches(batch_values, column, dtype=pa.int64()):
    return [
        pa.record_batch({column: pa.array(values, dtype)}) for values in batch_values
    ]


@settings(deadline=None, database=None)
@given(batches_strategy)
def test_rebatch_by_key_never_splits_a_group(batch_values):
    sorted_keys = iter(sorted(sum(batch_values, [])))
    batch_values = [[next(sorted_keys) for _ in values] for values in batch_values]
    chunks = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(to_record_batches(batch_values, "key"), "key")
    ]
    assert sum(chunks, []) == sum(batch_values, [])
    assert all(left[-1] < right[0] for left, right in pairwise(chunks))


@settings(deadline=None, database=None)
@given(batches_strategy)
def test_rebatch_by_row_count_fills_all_but_last_table(batch_values):
    values = sum(batch_values, [])
    chunks = [
        table["key"].to_pylist()
        for table in rebatch_by_row_count(
            to_record_batches(batch_values, "key"), 4, 1000
        )
    ]
    assert chunks == [values[i : i + 4] for i in range(0, len(values), 4)]


def test_rebatch_by_row_count_flushes_at_byte_threshold():
    tables = rebatch_by_row_count(
        to_record_batches([[1], [2], [3, 4, 5], [6]], "key"), 4, enough_bytes=16
    )
    assert [table["key"].to_pylist() for table in tables] == [[1, 2], [3, 4, 5], [6]]


@settings(deadline=None, database=None)
@given(batches_strategy)
def test_split_by_text_size_exceeds_limit_by_at_most_one_text(batch_values):
    texts = [["x" * size**2 for size in sizes] for sizes in batch_values]
    chunks = [
        batch["text"].to_pylist()
        for batch in split_by_text_size(
            to_record_batches(texts, "text", pa.string()), 5
        )
    ]
    assert sum(chunks, []) == sum(texts, [])
    assert all(len("".join(chunk[1:])) <= 5 for chunk in chunks)
