"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tiergate.errors import InvalidRequest
from tiergate.llm.batches import split_by_text_size, concat_ranges
from tiergate.llm.text import null_to_empty

TOKEN = np.dtype("<u4")

TEXT_BATCH_BYTES = 4 * 1024 * 1024
MAX_CACHED_WORDS = 1_000_000

_WORD_BATCH_SIZE = 256
_WORD_MARKER = "^"
_WHITESPACE_TEST_TEXT = " It's  one\ttwo,\nthree\r\n4 5 é .\x0b-\x0cend "


def tokenize_documents(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, eos_id: int = 0
) -> DataFrame:
    """Tokenize into one row per piece: `doc_id`, `piece`, `start`, `length`, and `ids` as little-endian uint32.

    `eos_id` is appended to each document, so null or empty text yields one token. Documents longer than
    `max_tokens` are split into pieces of that length plus a remainder. Each input row is a separate document,
    regardless of its id. `tokenizer_file`, in `tokenizers` format, is read once and broadcast to the executors.
    """
    if max_tokens < 1:
        raise InvalidRequest("a piece needs room for at least one token")
    with open(tokenizer_file, encoding="utf-8") as file:
        broadcast = docs.sparkSession.sparkContext.broadcast(
            {"definition": file.read()}
        )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers retain broadcast values between tasks, so storing the encoder there preserves its word cache.
        encoder = broadcast.value.setdefault(
            "encoder", _Encoder(broadcast.value["definition"])
        )
        for batch in split_by_text_size(batches, TEXT_BATCH_BYTES):
            ids, counts = encoder.encode(batch["text"])
            yield _split_into_pieces(
                batch["doc_id"],
                np.insert(ids, np.cumsum(counts), eos_id),
                counts + 1,
                max_tokens,
            )

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        null_to_empty("text").alias("text"),
    )
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, counts: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    n_pieces = -(-counts // max_tokens)
    doc_indices = np.repeat(np.arange(len(counts)), n_pieces)
    piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    lengths = np.minimum(counts[doc_indices] - piece_indices * max_tokens, max_tokens)
    token_bytes = token_ids.tobytes()
    offsets = [0, *(np.cumsum(lengths) * TOKEN.itemsize).tolist()]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_tokens,
            "length": lengths,
            "ids": pa.array(
                [token_bytes[start:end] for start, end in pairwise(offsets)],
                pa.binary(),
            ),
        }
    )


class _Encoder:
    """Encodes texts, caching token ids per distinct word if the tokenizer discards whitespace."""

    def __init__(self, definition: str):
        self.definition = definition
        # The token ids of word n are ids[bounds[n]:bounds[n + 1]]. A dict would take five times the memory.
        self.words = pa.array([], pa.string())
        self.bounds = np.zeros(1, np.int64)
        self.ids = np.empty(0, TOKEN)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def drops_white_space(self) -> bool:
        return np.array_equal(
            self._encode([_WHITESPACE_TEST_TEXT])[0],
            self._encode(_WHITESPACE_TEST_TEXT.split())[0],
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self.drops_white_space:
            return self._encode(texts.to_pylist())
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        cache_indices = self._look_up(dict_encoded.dictionary.cast(pa.string()))[
            dict_encoded.indices.to_numpy()
        ]
        starts = self.bounds[cache_indices]
        sizes = self.bounds[cache_indices + 1] - starts
        return self.ids[concat_ranges(starts, sizes)], np.diff(
            np.append(0, np.cumsum(sizes))[words.offsets.to_numpy()]
        )

    def _look_up(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any that are missing."""
        if len(self.words) > MAX_CACHED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            n_keep = MAX_CACHED_WORDS * 3 // 4
            self.words, self.bounds, self.ids = (
                self.words[:n_keep],
                self.bounds[: n_keep + 1],
                self.ids[: self.bounds[n_keep]],
            )
        matches = pc.index_in(self.words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self.words) + np.arange(len(cache_misses))
        ids, sizes = self._encode_words(distinct_words.take(cache_misses).to_pylist())
        self.words = pa.concat_arrays([self.words, distinct_words.take(cache_misses)])
        self.bounds, self.ids = np.append(
            self.bounds, self.bounds[-1] + np.cumsum(sizes)
        ), np.append(self.ids, ids)
        return cache_indices

    def _encode_words(self, new_words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode like `_encode`, but faster: join each batch into one text with a single-token marker after each word.

        Falls back to encoding words individually if the markers cannot be distinguished from the words' own tokens.
        """
        marker_ids, _ = self._encode([_WORD_MARKER])
        parts = [self._encode([])]
        for start in range(0, len(new_words), _WORD_BATCH_SIZE):
            batch = new_words[start : start + _WORD_BATCH_SIZE]
            ids, _ = self._encode([f" {_WORD_MARKER} ".join([*batch, ""])])
            markers = (
                np.flatnonzero(ids == marker_ids[0]) if len(marker_ids) == 1 else []
            )
            can_split = len(markers) == len(batch)
            parts.append(
                (np.delete(ids, markers), np.diff(markers, prepend=-1) - 1)
                if can_split
                else self._encode(batch)
            )
        return tuple(map(np.concatenate, zip(*parts)))

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            encoding.ids
            for start in range(0, len(texts), 64)
            for encoding in self.tokenizer.encode_batch_fast(
                texts[start : start + 64], add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(encoded), TOKEN), np.fromiter(
            map(len, encoded), np.int64
        )
