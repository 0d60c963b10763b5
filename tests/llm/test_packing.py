"""Tests for document tokenization and sequence packing."""

from __future__ import annotations

import math
import os
import subprocess
import sys
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.support import documents, edge_case_rows, read_stored_documents
from tests.support import assert_same_rows, collect_sorted_rows
from tiergate.llm.packing import (
    POOL_PIECES,
    Capacity,
    assemble_sequences,
    best_fit,
    pack_documents,
    pack_pieces,
)
from tiergate.llm.queries import packing_layout, tokenizer_file
from tiergate.llm.tokens import tokenize_documents


def brute_force_pieces(rows, tokenizer_path, max_length):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text, *_ in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), max_length)):
            piece = token_ids[start : start + max_length]
            yield doc_id, piece_index, start, len(piece), piece.tobytes()


def count_valid_sequences(placements, capacity):
    """Check `(sequence_id, offset, length)` rows against every packing constraint and return the sequence count."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in placements:
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert list(offsets) == [0, *accumulate(lengths[:-1])]
        assert sum(lengths) <= capacity.tokens and len(lengths) <= capacity.documents
        assert sum(length**2 for length in lengths) <= capacity.attention
    return len(sequences)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    tokenizer_path = os.path.join(os.path.dirname(tokenizer_file()), name)
    rows = [
        *edge_case_rows(),
        (20, "e ́ é ΟΔΟΣ it 's\x1cx\x85y a<|endoftext|>b"),
        (21, "a " * 98 + "^"),
        (22, "a " * 100),
    ]
    assert_same_rows(
        collect_sorted_rows(
            tokenize_documents(documents(spark, rows), tokenizer_path, 100)
        ),
        brute_force_pieces(rows, tokenizer_path, 100),
    )


def test_sample_data_packing_is_lossless_and_near_optimal(spark, sample_dir):
    layout_df = packing_layout(spark, sample_dir).cache()
    expected = list(
        brute_force_pieces(read_stored_documents(sample_dir), tokenizer_file(), 2048)
    )
    pieces = collect_sorted_rows(
        layout_df.select("doc_id", "piece", "start", "length", "ids_crc32")
    )
    assert_same_rows(pieces, [(*piece[:4], zlib.crc32(piece[4])) for piece in expected])
    n_sequences = count_valid_sequences(
        layout_df.select("sequence_id", "offset", "length").collect(), Capacity()
    )
    assert n_sequences <= math.ceil(sum(piece[3] for piece in expected) / 2048) * 1.005


def test_lower_attention_limit_reduces_max_piece_length(spark):
    capacity = Capacity(tokens=512, documents=3, attention_share=0.25)
    packed_df = pack_documents(
        documents(spark, edge_case_rows()), tokenizer_file(), capacity
    )
    placements = packed_df.select("sequence_id", "offset", "length").collect()
    assert (
        count_valid_sequences(placements, capacity)
        and max(length for *_, length in placements) == 256
    )


def test_assemble_sequences_concatenates_pieces_in_order(spark):
    rows = [(1, "one"), (2, "two two two"), (None, None)]
    short_ids, long_ids, null_text_ids = (
        piece[4] for piece in brute_force_pieces(rows, tokenizer_file(), 2048)
    )
    sequences_df = assemble_sequences(
        pack_documents(documents(spark, rows), tokenizer_file())
    )
    assert collect_sorted_rows(sequences_df) == [
        (0, long_ids + short_ids + null_text_ids, [2, 1, None], [4, 2, 1])
    ]


def test_sequence_ids_are_unique_across_pools_and_tasks(spark, setting):
    setting("spark.sql.shuffle.partitions", "2")
    pieces_df = spark.range(2 * POOL_PIECES + 500).select(
        (F.col("id") % 200 + 1).alias("length")
    )
    placements = (
        pack_pieces(pieces_df).select("sequence_id", "offset", "length").collect()
    )
    assert len(placements) == 2 * POOL_PIECES + 500
    assert (
        count_valid_sequences(placements, Capacity())
        <= sum(length for *_, length in placements) / 2048 * 1.005
    )


@pytest.mark.parametrize(
    "capacity",
    [Capacity(100, 4), Capacity(100, 50, 0.3), Capacity(100, 5, 0.4, (1, 1, 1))],
)
def test_best_fit_satisfies_all_constraints(capacity):
    lengths = np.random.default_rng(1).integers(1, capacity.longest_piece + 1, 500)
    lower_bound = max(
        lengths.sum() / capacity.tokens,
        500 / capacity.documents,
        (lengths**2).sum() / capacity.attention,
    )
    assert (
        count_valid_sequences(zip(*best_fit(lengths, capacity), lengths), capacity)
        <= 11 / 9 * lower_bound
    )


def test_best_fit_uses_weights_to_choose_among_feasible_sequences():
    # Before the last piece, the remaining (token, attention) budget is (30, 5100) in sequence 0 and (20, 6800) in 1.
    lengths = np.array([70, 40, 40, 10])
    assert best_fit(lengths, Capacity(100, weights=(1, 0, 0)))[0].tolist() == [
        0,
        1,
        1,
        1,
    ]
    assert best_fit(lengths, Capacity(100, weights=(0, 0, 1)))[0].tolist() == [
        0,
        1,
        1,
        0,
    ]


def test_best_fit_rejects_oversized_piece():
    with pytest.raises(ValueError):
        best_fit(np.array([101]), Capacity(100))


def test_pickled_task_runs_without_package_installed(tmp_path):
    capacity = Capacity(100)
    pickled_task = cloudpickle.dumps((best_fit, np.array([60, 40]), capacity))
    script = "import pickle, sys; pack, *arguments = pickle.load(sys.stdin.buffer); pack(*arguments)"
    subprocess.run(
        [sys.executable, "-E", "-c", script],
        input=pickled_task,
        cwd=tmp_path,
        check=True,
    )
