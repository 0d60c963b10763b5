"""Exact substring deduplication across documents using suffix arrays.

A single suffix array over the corpus (Lee et al., ACL 2022) would shuffle many times the corpus size.
Instead, it is built in independent partitions, and only over suffixes that could have a match:

1. Exact duplicates of earlier documents are set aside, since all their substrings are repeats.
2. Each substring gets a content-defined anchor. Anchors are counted across the corpus, and a
   substring whose anchor appears in no other document cannot be a repeat.
3. The remaining substrings are shuffled by anchor, in overlapping runs, to co-locate equal substrings.
   Substrings with a hot anchor are partitioned by their own hash instead. Identical runs are
   deduplicated before and after the shuffle, so a passage in millions of documents is sorted only once.
4. Each task sorts its suffixes bucket by bucket. Adjacent suffixes with a common prefix are occurrences
   of the same substring, and all but those with the smallest id are marked for removal.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiergate.errors import InvalidRequest
from tiergate.llm.batches import KeyGroupBuffer, concat_ranges, run_bounds
from tiergate.llm.rows import checkpoint
from tiergate.llm.suffix_array import SuffixSorter
from tiergate.llm.text_blocks import (
    BLOCK_BYTES,
    NULL_ID_RANK,
    Block,
    AnchorRuns,
    pack_into_blocks,
)

MIN_BYTES = 50

# Each shard counts the anchors for this much text, which takes about 100 MB.
TEXT_BYTES_PER_SHARD = 16 * 1024 * 1024

# An anchor with more runs than this is a hot key, too large to send to a single task.
MAX_RUNS_PER_ANCHOR = 50_000

_RUN_BATCH_SIZE = 20_000


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    block_bytes: int = BLOCK_BYTES,
    max_runs_per_anchor: int = MAX_RUNS_PER_ANCHOR,
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, the `removed` spans of its UTF-8 text, and the `kept` bytes.

    A byte is removed if it lies in a substring of `min_bytes` that also occurs in a document with a smaller id.
    Substrings are matched against the original input and never cross documents. Spans are maximal and
    end-exclusive, and may split a multi-byte character. `block_bytes` and `max_runs_per_anchor` only tune
    performance and do not affect the result.

    Null text is treated as empty. Repeats within one document, or between rows with the same id, are
    not removed. Null ids sort last.
    """
    if min_bytes < 8:
        raise InvalidRequest("passages must have at least 8 bytes")
    packed = checkpoint(pack_into_blocks(docs, block_bytes), "blocks")
    doc_index = packed.select(
        "block",
        F.posexplode(F.arrays_zip("doc_ids", "sizes", "digests")).alias("place", "of"),
    )
    n_shards = (
        doc_index.agg(F.sum("of.sizes")).first()[0] or 0
    ) // TEXT_BYTES_PER_SHARD + 1
    blocks = packed.drop("digests").join(
        _find_exact_duplicates(doc_index), "block", "left"
    )
    shared_anchors = checkpoint(
        _find_shared_anchors(blocks, min_bytes, n_shards, max_runs_per_anchor),
        "anchors",
    )
    fragments = _extract_fragments(
        blocks.join(shared_anchors, "block"), min_bytes, n_shards
    )
    repeated_ranges = checkpoint(_find_repeated_ranges(fragments, min_bytes), "repeats")
    return _remove_ranges(blocks.join(repeated_ranges, "block", "left"), min_bytes)


def _find_exact_duplicates(doc_index: DataFrame) -> DataFrame:
    """Return, per block, the positions of documents that exactly duplicate one with a smaller id."""
    id_rank = F.coalesce("of.doc_ids", F.lit(NULL_ID_RANK))
    digests = doc_index.select(
        "block", "place", F.col("of.digests").alias("digest"), id_rank.alias("id_rank")
    )
    rank_ranges = digests.groupBy("digest").agg(
        F.min("id_rank").alias("first"), F.max("id_rank").alias("last")
    )
    duplicate_digests = checkpoint(
        rank_ranges.where(F.col("first") < F.col("last")), "copied"
    )
    duplicates = digests.join(duplicate_digests, "digest").where(
        F.col("id_rank") > F.col("first")
    )
    return checkpoint(
        duplicates.groupBy("block").agg(F.collect_list("place").alias("copies")),
        "copies",
    )


def _anchor_slots(anchors: np.ndarray, n_shards: int) -> np.ndarray:
    """Map anchors to counter slots (high 32 bits: shard, low 32 bits: key). Collisions only add work."""
    return (anchors >> 32) % n_shards << 32 | anchors & 0xFFFFFFFF


def _find_shared_anchors(
    blocks: DataFrame, min_bytes: int, n_shards: int, max_runs: int
) -> DataFrame:
    """Return, per block, the packed slots of cross-document anchors (`shared`) and hot anchors (`common`)."""

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in Block.each(batches):
            runs = block.runs(min_bytes, block.row["copies"] or [])
            if len(runs.start):
                yield _partition_keys_by_shard(
                    block.row["block"],
                    _anchor_slots(runs.anchor, n_shards),
                    runs.document,
                )

    def classify_anchors(partials: pa.Table) -> pa.Table:
        keys = _unpack_array(partials["keys"].to_pylist(), np.uint32)
        counts = _unpack_array(partials["counts"].to_pylist(), np.uint16)
        order, bounds = _sort_and_group_keys(keys)
        totals = np.empty(len(keys), np.int64)
        totals[order] = np.repeat(
            np.add.reduceat(counts[order], bounds[:-1], dtype=np.int64), np.diff(bounds)
        )
        slots = keys.astype(np.uint64) | partials["shard"][0].as_py() << 32
        block_ranges = list(
            pairwise(
                [
                    0,
                    *np.cumsum(
                        pc.binary_length(partials["keys"]).to_numpy() // keys.itemsize
                    ),
                ]
            )
        )
        shared = [
            slots[low:high][totals[low:high] > 1].tobytes()
            for low, high in block_ranges
        ]
        hot = [
            slots[low:high][totals[low:high] > max_runs].tobytes()
            for low, high in block_ranges
        ]
        return pa.table({"block": partials["block"], "shared": shared, "common": hot})

    classified = (
        blocks.mapInArrow(
            emit_partial_counts, "shard long, block long, keys binary, counts binary"
        )
        .groupBy("shard")
        .applyInArrow(classify_anchors, "block long, shared binary, common binary")
        .where(F.length("shared") > 0)
    )
    return classified.groupBy("block").agg(
        *[F.collect_list(name).alias(name) for name in ("shared", "common")]
    )


def _partition_keys_by_shard(
    block_id: int, slots: np.ndarray, doc_indices: np.ndarray
) -> pa.RecordBatch:
    """Group a block's distinct keys by shard, with their run counts (1 for keys found in only one document)."""
    order = np.argsort(slots)
    bounds = run_bounds(slots[order])
    group_starts = bounds[:-1]
    doc_indices = doc_indices[order]
    in_multiple_docs = np.minimum.reduceat(
        doc_indices, group_starts
    ) < np.maximum.reduceat(doc_indices, group_starts)
    counts = np.where(in_multiple_docs, np.minimum(np.diff(bounds), 0xFFFF), 1).astype(
        np.uint16
    )
    distinct_slots = slots[order[group_starts]]
    shards = (distinct_slots >> 32).astype(np.int64)
    keys = distinct_slots.astype(np.uint32)
    shard_bounds = run_bounds(shards)
    return pa.record_batch(
        {
            "shard": shards[shard_bounds[:-1]],
            "block": np.full(len(shard_bounds) - 1, block_id),
            "keys": [keys[low:high].tobytes() for low, high in pairwise(shard_bounds)],
            "counts": [
                counts[low:high].tobytes() for low, high in pairwise(shard_bounds)
            ],
        }
    )


def _sort_and_group_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the 32-bit keys, and the boundaries of each group of equal keys."""
    indexed_keys = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    return (indexed_keys & 0xFFFFFFFF).astype(np.int64), run_bounds(indexed_keys >> 32)


def _unpack_array(buffers: list[bytes], dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(buffers), dtype)


def _extract_fragments(blocks: DataFrame, min_bytes: int, n_shards: int) -> DataFrame:
    """Return the position, `text` and partition key (`route`) of every run with a shared anchor."""

    def to_record_batch(block: Block, runs: AnchorRuns) -> pa.RecordBatch:
        texts = pa.array(block.bytes_of(runs, min_bytes), pa.binary())
        id_ranks = block.id_ranks[runs.document]
        # A known duplicate does not need its text and can go to any partition.
        is_duplicate = _has_earlier_duplicate(texts, id_ranks)
        return pa.record_batch(
            {
                "route": np.where(
                    is_duplicate, runs.start, runs.anchor.astype(np.uint32)
                ).astype(np.int32),
                "text": pc.if_else(is_duplicate, None, texts),
                "id_rank": id_ranks,
                "block": np.full(len(texts), block.row["block"]),
                "start": runs.start,
                "size": runs.count + min_bytes - 1,
            }
        )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in Block.each(batches):
            runs = block.runs(min_bytes, block.row["copies"] or [])
            slots = _anchor_slots(runs.anchor, n_shards)
            is_shared, is_hot = (
                pc.is_in(
                    slots, pa.array(_unpack_array(block.row[name], np.uint64))
                ).to_numpy(zero_copy_only=False)
                for name in ("shared", "common")
            )
            for run_indices in _split_into_batches(np.flatnonzero(is_shared & ~is_hot)):
                yield to_record_batch(block, runs.where(run_indices))
            for run_indices in _split_into_batches(np.flatnonzero(is_hot)):
                yield to_record_batch(
                    block, block.singly(runs.where(run_indices), min_bytes)
                )

    return blocks.mapInArrow(
        extract,
        "route int, text binary, id_rank long, block long, start long, size long",
    )


def _has_earlier_duplicate(texts: pa.Array, id_ranks: np.ndarray) -> np.ndarray:
    """Return a mask of texts that also occur with a smaller id. A null text marks a known duplicate."""
    encoded = texts.dictionary_encode(null_encoding="encode")
    min_ranks = np.full(len(encoded.dictionary), NULL_ID_RANK)
    np.minimum.at(min_ranks, encoded.indices.to_numpy(), id_ranks)
    return (
        id_ranks > min_ranks[encoded.indices.to_numpy()]
    ) | texts.is_null().to_numpy(zero_copy_only=False)


def _split_into_batches(indices: np.ndarray) -> list[np.ndarray]:
    return [
        indices[offset : offset + _RUN_BATCH_SIZE]
        for offset in range(0, len(indices), _RUN_BATCH_SIZE)
    ]


def _find_repeated_ranges(fragments: DataFrame, min_bytes: int) -> DataFrame:
    """Return, per block, the `starts` and `ends` of byte ranges also found under a smaller id. They may overlap."""

    def find_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = KeyGroupBuffer("route")
        for batch in batches:
            is_dup = _has_earlier_duplicate(batch["text"], batch["id_rank"].to_numpy())
            dups = batch.filter(is_dup)
            yield dups.select(["block", "start"]).append_column(
                "end", pc.add(dups["start"], dups["size"])
            )
            yield from (
                _find_repeats_by_suffix_order(group, min_bytes)
                for group in groups.add(batch.filter(~is_dup))
            )
        yield from (
            _find_repeats_by_suffix_order(group, min_bytes) for group in groups.finish()
        )

    partitioned = fragments.repartition("route").sortWithinPartitions("route")
    spans = partitioned.mapInArrow(find_ranges, "block long, start long, end long")
    spans_by_block = spans.groupBy("block").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    return spans_by_block.select(
        "block", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends")
    )


def _find_repeats_by_suffix_order(
    fragments: pa.RecordBatch, min_bytes: int
) -> pa.RecordBatch:
    sizes = pc.binary_length(fragments["text"]).to_numpy().astype(np.int64)
    offsets = np.cumsum(sizes) - sizes
    sorter = SuffixSorter(b"".join(fragments["text"].to_numpy(zero_copy_only=False)))
    row_by_offset = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    id_ranks = fragments["id_rank"].to_numpy()
    is_repeat = np.zeros(sorter.size, bool)
    for suffixes in sorter.sorted_buckets(
        concat_ranges(offsets, sizes - min_bytes + 1)
    ):
        bounds = np.flatnonzero(
            np.append(True, ~sorter.same_prefix(suffixes, min_bytes))
        )
        ranks = id_ranks[row_by_offset[suffixes]]
        is_repeat[suffixes] = ranks > np.repeat(
            np.minimum.reduceat(ranks, bounds), np.diff(bounds, append=len(ranks))
        )
    starts, ends = np.flatnonzero(np.diff(is_repeat, prepend=False)).reshape(-1, 2).T
    row_indices = row_by_offset[starts]
    shifts = (fragments["start"].to_numpy() - offsets)[row_indices]
    return pa.record_batch(
        {
            "block": fragments["block"].take(row_indices),
            "start": starts + shifts,
            "end": ends + min_bytes - 1 + shifts,
        }
    )


def _remove_ranges(blocks: DataFrame, min_bytes: int) -> DataFrame:
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in Block.each(batches):
            removed_spans, cleaned_texts = [], []
            for low, high, spans in zip(
                block.starts.tolist(),
                block.ends.tolist(),
                _spans_by_document(block, min_bytes),
            ):
                removed_spans.append([(start - low, end - low) for start, end in spans])
                gaps = pairwise([(None, low), *spans, (high, None)])
                cleaned_texts.append(
                    b"".join(
                        block.text[prev_span[1] : next_span[0]]
                        for prev_span, next_span in gaps
                    )
                )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(block.row["doc_ids"], pa.int64()),
                    "n_bytes": block.sizes,
                    "removed": pa.array(removed_spans, pa.list_(span_type)),
                    "kept": pa.array(cleaned_texts, pa.binary()),
                }
            )

    return blocks.mapInArrow(
        remove_spans,
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
    )


def _spans_by_document(block: Block, min_bytes: int) -> list[list[tuple[int, int]]]:
    """Return each document's merged ranges to remove, as offsets into the block."""
    duplicate_docs = [
        i for i in block.row["copies"] or [] if block.sizes[i] >= min_bytes
    ]
    starts = np.sort(
        np.append(
            np.array(block.row["starts"] or [], np.int64), block.starts[duplicate_docs]
        )
    )
    ends = np.sort(
        np.append(
            np.array(block.row["ends"] or [], np.int64), block.ends[duplicate_docs]
        )
    )
    doc_indices = np.searchsorted(block.ends, starts, "right")
    is_span_start = np.ones(len(starts) + 1, bool)
    is_span_start[1:-1] = (starts[1:] > ends[:-1]) | (
        doc_indices[1:] != doc_indices[:-1]
    )
    spans = list(
        zip(starts[is_span_start[:-1]].tolist(), ends[is_span_start[1:]].tolist())
    )
    doc_bounds = np.searchsorted(
        doc_indices[is_span_start[:-1]], np.arange(len(block.sizes) + 1)
    )
    return [spans[low:high] for low, high in pairwise(doc_bounds)]
