"""Pack documents into compressed byte blocks and compute anchors for matching identical substrings.

A string's anchor is its minimizer: the minimum hash of its shorter substrings (Roberts et al.,
Bioinformatics 2004). Identical strings share an anchor, as do about a dozen consecutive sliding windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiergate.llm.batches import split_by_text_size, concat_ranges, run_bounds
from tiergate.llm.text import null_to_empty

BLOCK_BYTES = 4 * 1024 * 1024
NULL_ID_RANK = 2**63 - 1

_SUBSTRING_BATCH_SIZE = 1 << 15
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def pack_into_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Pack whole documents into one row per `block`, with `doc_ids`, `sizes`, `digests` and compressed `texts`."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_index, batch in enumerate(split_by_text_size(batches, block_bytes)):
            texts = batch["text"].to_pylist()
            yield pa.record_batch(
                {
                    "block": [TaskContext.get().partitionId() << 32 | block_index],
                    "doc_ids": pa.array(
                        [batch["doc_id"].to_pylist()], pa.list_(pa.int64())
                    ),
                    "sizes": [list(map(len, texts))],
                    "digests": [[hashlib.sha256(text).digest() for text in texts]],
                    "texts": [zstandard.compress(b"".join(texts), 1)],
                }
            )

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        null_to_empty("text").cast("binary").alias("text"),
    )
    return texts.mapInArrow(
        pack_batches,
        "block long, doc_ids array<long>, sizes array<long>, digests array<binary>, texts binary",
    )


class AnchorRuns(NamedTuple):
    """Runs of `count` substrings that start at consecutive byte offsets in one document and share an anchor."""

    start: np.ndarray
    count: np.ndarray
    document: np.ndarray
    anchor: np.ndarray

    def where(self, selector: np.ndarray) -> AnchorRuns:
        return AnchorRuns(*[field[selector] for field in self])


class Block:
    """A decompressed row from `pack_into_blocks`. `row` also holds any columns joined to it."""

    def __init__(self, row: dict):
        self.row = row
        self.text = zstandard.decompress(row["texts"])
        self.sizes = np.array(row["sizes"], np.int64)
        self.ends = np.cumsum(self.sizes)
        self.starts = self.ends - self.sizes
        self.id_ranks = np.array(
            [NULL_ID_RANK if doc_id is None else doc_id for doc_id in row["doc_ids"]],
            np.int64,
        )

    @classmethod
    def each(cls, batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
        return (
            cls(batch.slice(i, 1).to_pylist()[0])
            for batch in batches
            for i in range(batch.num_rows)
        )

    def runs(self, length: int, excluded_docs: Iterable[int]) -> AnchorRuns:
        """Return anchor runs for all `length`-byte substrings, skipping the document indices in `excluded_docs`."""
        n_substrings = max(len(self.text) - length + 1, 0)
        # Longer k-grams produce fewer chance matches; shorter ones produce longer runs.
        k = max(8, length * 9 // 16)
        splits = np.unique(
            np.append(self.starts, np.maximum(self.ends - length + 1, self.starts))
        )
        starts = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.uint64)]
        for low, high in pairwise(
            [*range(0, n_substrings, _SUBSTRING_BATCH_SIZE), n_substrings]
        ):
            minimizers = _sliding_minimum(
                _hash_substrings(self.text[low : high + length - 1], k), length - k + 1
            )
            is_start = np.zeros(high - low + 1, bool)
            is_start[run_bounds(minimizers)] = is_start[
                splits[slice(*np.searchsorted(splits, [low, high]))] - low
            ] = True
            run_offsets = np.flatnonzero(is_start[:-1])
            starts.append(low + run_offsets)
            anchors.append(minimizers[run_offsets])
        start = np.concatenate(starts)
        doc_indices = np.searchsorted(self.ends, start, "right")
        runs = AnchorRuns(
            start,
            np.diff(start, append=n_substrings),
            doc_indices,
            _mix_bits(np.concatenate(anchors)),
        )
        return runs.where(
            (start + length <= self.ends[doc_indices])
            & ~np.isin(doc_indices, excluded_docs)
        )

    def singly(self, runs: AnchorRuns, length: int) -> AnchorRuns:
        """Expand `runs` into one run per substring, using the hash of the full substring as its anchor."""
        start = concat_ranges(runs.start, runs.count)
        hashes = _hash_substrings(b"".join(self.bytes_of(runs, length)), length)
        sizes = runs.count + length - 1
        anchor = _mix_bits(hashes[concat_ranges(np.cumsum(sizes) - sizes, runs.count)])
        return AnchorRuns(
            start, np.ones_like(start), np.repeat(runs.document, runs.count), anchor
        )

    def bytes_of(self, runs: AnchorRuns, length: int) -> list[bytes]:
        ends = runs.start + runs.count + length - 1
        return [
            self.text[start:end]
            for start, end in zip(runs.start.tolist(), ends.tolist())
        ]


def _hash_substrings(text: bytes, length: int) -> np.ndarray:
    """Hash every substring of `length` bytes. `length` must be at least 8."""
    count = max(len(text) - length + 1, 0)
    chunk_hashes = _mix_bits(
        np.ndarray(max(len(text) - 7, 0), "<u8", text, strides=1).copy()
    )
    hashes = np.zeros(count, np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        hashes += chunk_hashes[offset : offset + count]
        hashes *= _ODD_MULTIPLIER
    return hashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the values in place to distribute them evenly over all 64 bits."""
    values *= _ODD_MULTIPLIER
    values ^= values >> np.uint64(32)
    return values


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
