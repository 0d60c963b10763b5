"""Pack document pieces into training sequences using best-fit decreasing vector bin packing.

Each sequence has limits on tokens, documents and attention cost. Pieces are placed in descending
order of length. Each is assigned to the sequence that satisfies all three limits and minimizes the
weighted norm of the residual capacity (Panigrahy et al., "Heuristics for Vector Bin
Packing", 2011).

Pieces are partitioned into pools of bounded size, which are packed independently. Each pool yields
thousands of sequences, so the overhead of its one partially filled sequence is negligible.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType

from tiergate.errors import InvalidRequest
from tiergate.functions.sql_text import quoted
from tiergate.llm.batches import rebatch_by_row_count
from tiergate.llm.tokens import tokenize_documents

POOL_PIECES = 16_384
POOL_BYTES = 32 * 1024 * 1024


@dataclass(frozen=True)
class Capacity:
    """Per-sequence limits, and the weight of residual capacity in each of the three dimensions.

    Attention does not cross piece boundaries, so a piece costs its length squared. `attention_share` is
    the attention limit as a fraction of the cost of one full-length piece.
    """

    tokens: int = 2048
    documents: int = 256
    attention_share: float = 1.0
    weights: tuple[float, float, float] = (1.0, 0.0001, 0.0001)

    def __post_init__(self):
        if (
            self.tokens < 1
            or self.documents < 1
            or not 1 <= self.attention <= self.tokens**2
        ):
            raise InvalidRequest(
                f"{self} needs room for a token, and an attention share of at most 1"
            )

    @property
    def attention(self) -> int:
        return int(self.attention_share * self.tokens**2)

    @property
    def longest_piece(self) -> int:
        return math.isqrt(self.attention)


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: Capacity = Capacity()
) -> DataFrame:
    """Tokenize and pack documents, returning each piece with its token ids, `sequence_id` and `offset`."""
    return pack_pieces(
        tokenize_documents(docs, tokenizer_file, capacity.longest_piece),
        capacity,
        docs.count(),
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: Capacity = Capacity(),
    expected_pieces: int | None = None,
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length`. Pieces in a sequence are contiguous from offset 0.

    Duplicate rows are separate pieces. A length that is null, non-positive or too large for an empty
    sequence raises an error. Pass `expected_pieces` (an estimate is fine) to skip the count.
    """
    pieces = pieces.drop("sequence_id", "offset")
    n_pieces = pieces.count() if expected_pieces is None else expected_pieces
    max_partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = min(n_pieces // POOL_PIECES + 1, max_partitions)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        n_sequences = 0
        for pool in rebatch_by_row_count(batches, POOL_PIECES, POOL_BYTES):
            sequence_ids, offsets = best_fit(
                pool["length"].fill_null(0).to_numpy(), capacity
            )
            packed = pool.append_column(
                "sequence_id",
                [(n_sequences + sequence_ids) * n_partitions + partition_id],
            )
            yield from packed.append_column("offset", [offsets]).to_batches()
            n_sequences += sequence_ids.max() + 1
            # Release this pool's memory before reading the next one.
            del pool, packed

    # Sorting by hash mixes long and short pieces and keeps pools deterministic across task retries.
    atomic_cols = [
        field.name for field in pieces.schema if isinstance(field.dataType, AtomicType)
    ]
    shuffled = pieces.repartition(n_partitions).sortWithinPartitions(
        F.xxhash64(*map(quoted, atomic_cols))
    )
    return shuffled.mapInArrow(
        pack_partition,
        StructType([*pieces.schema]).add("sequence_id", "long").add("offset", "long"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output into one row per sequence: token `ids`, and piece `doc_ids` and `lengths`."""
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based sequence id and offset of each piece in a pool. Ties go to the earliest sequence."""
    if lengths.min() < 1 or lengths.max() > capacity.longest_piece:
        raise ValueError(f"pieces must have from 1 to {capacity.longest_piece} tokens")
    limits = np.array(
        [capacity.tokens, capacity.documents, capacity.attention], np.float64
    )
    weights = np.array(capacity.weights) / limits**2
    free_capacity = np.repeat(limits[:, None], len(lengths), axis=1)
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    n_sequences = 0
    for piece_idx in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece_idx])
        demand = np.array([length, 1, length**2], np.float64)
        candidates = np.flatnonzero(free_capacity[0, :n_sequences] >= length)
        residual = free_capacity[:, candidates] - demand[:, None]
        fits = (residual >= 0).all(axis=0)
        if fits.any():
            best_idx = candidates[
                np.where(fits, weights @ residual**2, np.inf).argmin()
            ]
        else:
            best_idx = n_sequences
            n_sequences = n_sequences + 1
        sequence_ids[piece_idx], offsets[piece_idx] = (
            best_idx,
            capacity.tokens - free_capacity[0, best_idx],
        )
        free_capacity[:, best_idx] -= demand
    return sequence_ids, offsets
