"""Rebatch a task's Arrow record batches to bound its memory usage."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into evenly sized chunks with at most `max_bytes` of `text`, plus one document."""
    for batch in batches:
        if batch.num_rows:
            end_offsets = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
            )
            n_chunks = int(end_offsets[-1]) // max_bytes + 1
            for start, end in pairwise(
                run_bounds(end_offsets * n_chunks // (end_offsets[-1] + 1))
            ):
                yield batch.slice(start, end - start)
                # The allocator would otherwise retain the chunk's memory, even while the worker is idle.
                pa.default_memory_pool().release_unused()


def rebatch_by_row_count(
    batches: Iterable[pa.RecordBatch], max_rows: int, enough_bytes: int
) -> Iterator[pa.Table]:
    """Yield tables of `max_rows` rows, or fewer when the buffer reaches `enough_bytes` or the input ends."""
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else []), batch]
        )
        del batch
        while buffer and (buffer.num_rows >= max_rows or buffer.nbytes >= enough_bytes):
            yield buffer.slice(0, max_rows)
            # Even an empty slice would keep the underlying Arrow buffers alive.
            buffer = buffer.slice(max_rows) or None
    if buffer:
        yield buffer


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Realign batches sorted by `key` so that all rows with the same key are in one batch."""
    buffer = KeyGroupBuffer(key)
    for batch in batches:
        yield from buffer.add(batch)
    yield from buffer.finish()


class KeyGroupBuffer:
    """Buffers the rows of the last key in a sorted stream until that key's group is complete."""

    def __init__(self, key: str):
        self.key = key
        self.held: list[pa.RecordBatch] = []

    def add(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if not batch.num_rows:
            return
        last_group_start = run_bounds(batch[self.key].to_numpy())[-2]
        if last_group_start or (
            self.held and self.held[-1][self.key][-1] != batch[self.key][0]
        ):
            self.held.append(batch.slice(0, last_group_start))
            yield from self.finish()
        self.held.append(batch.slice(last_group_start))

    def finish(self) -> Iterator[pa.RecordBatch]:
        buffered, self.held = self.held, []
        if buffered:
            yield pa.concat_batches(buffered)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal consecutive values, followed by `len(values)`."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())
