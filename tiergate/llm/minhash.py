"""Compact MinHash fingerprints for estimating the Jaccard similarity of text shingles.

One-permutation hashing assigns each shingle to a bin with a single hash (Li, Owen and Zhang, NIPS 2012).
Densification fills each empty bin from the first non-empty bin in its own probe sequence (Shrivastava,
ICML 2017). Only the lowest bits of each bin are stored, and the estimator corrects for random collisions
(Li and König, WWW 2010). Fingerprinting and estimation are column expressions and need no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tiergate.errors import InvalidRequest
from tiergate.llm.text import let, map_windows, index_range, window_at, words

# Enough probes to fill almost every empty bin. The rest occur in sparse signatures and scan the few non-empty bins.
_FIRST_PROBES = 6


@dataclass(frozen=True)
class OnePermutationMinHash:
    """MinHash over lowercased word shingles, producing fingerprints of `bins * bits` bits."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if (
            self.bins < 8
            or self.bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8)
            or self.shingle_words < 1
        ):
            raise InvalidRequest(
                f"{self} needs a power of two from 8 bins on, 1, 2, 4 or 8 bits, and words"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the fingerprint of the full text as a lowercase hex string.

        Text shorter than a shingle is treated as one shingle. Null, empty and blank text share a fingerprint.
        """
        minima = let(let(words(F.lower(text)), self._sorted_hashes), _bin_minima)
        return let(let(minima, self._with_empty_bins_filled), self._packed)

    def similarity(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) from two fingerprints. Return null if either is null."""
        return let(F.array(left, right), lambda pair: self._estimate(pair[0], pair[1]))

    def _estimate(self, left: Column, right: Column) -> Column:
        chunk_digits = min(8, self.bins * self.bits // 4)
        low_bit_mask = sum(1 << bit for bit in range(0, 4 * chunk_digits, self.bits))

        def parse_chunk(fingerprint: Column, start: Column) -> Column:
            return F.conv(
                F.substring(fingerprint, start, F.lit(chunk_digits)), 16, 10
            ).cast("long")

        def count_mismatched_bins(xor_bits: Column) -> Column:
            folded = xor_bits
            for shift in range(1, self.bits):
                folded = folded.bitwiseOR(F.shiftright(xor_bits, shift))
            return F.bit_count(folded.bitwiseAND(low_bit_mask))

        def add_mismatches(acc: Column, start: Column) -> Column:
            return acc + let(
                parse_chunk(left, start).bitwiseXOR(parse_chunk(right, start)),
                count_mismatched_bins,
            )

        chunk_starts = F.sequence(
            F.lit(1), F.lit(self.bins * self.bits // 4), F.lit(chunk_digits)
        )
        match_rate = 1 - F.aggregate(chunk_starts, F.lit(0), add_mismatches) / self.bins
        collision_prob = 0.5**self.bits
        return let(
            (match_rate - collision_prob) / (1 - collision_prob),
            lambda x: F.when(x < 0, 0.0).otherwise(x),
        )

    def _all_bins(self) -> Column:
        return F.sequence(F.lit(0), F.lit(self.bins - 1))

    def _sorted_hashes(self, all_words: Column) -> Column:
        """Return a sorted array of shingle hashes (forced odd) and bin lower boundaries (even)."""

        def hash_shingle(*shingle: Column) -> Column:
            return F.xxhash64(*shingle).bitwiseOR(1)

        short_text_hashes = F.array(
            hash_shingle(*window_at(all_words, F.lit(0), self.shingle_words))
        )
        shingle_hashes = map_windows(all_words, self.shingle_words, hash_shingle)
        hashes = F.when(
            F.size(all_words) < self.shingle_words, short_text_hashes
        ).otherwise(shingle_hashes)
        bin_shift = 65 - self.bins.bit_length()
        boundaries = F.transform(
            self._all_bins(),
            lambda bin_idx: F.shiftleft(bin_idx.cast("long"), bin_shift),
        )
        return F.sort_array(F.concat(hashes, boundaries))

    def _with_empty_bins_filled(self, minima: Column) -> Column:
        """Densify the signature. Each bin probes with its own start and odd stride, so it visits every bin once."""
        bin_hashes = [
            xxhash.xxh64_intdigest(bin_idx.to_bytes(4, "little"), 42)
            for bin_idx in range(self.bins)
        ]
        probe_params = [
            (bin_hash % self.bins, (bin_hash >> 40 | 1) % self.bins)
            for bin_hash in bin_hashes
        ]
        probes = [
            _array_literal(
                (start + n * stride) % self.bins for start, stride in probe_params
            )
            for n in range(_FIRST_PROBES)
        ]
        strides = _array_literal(stride for _, stride in probe_params)
        inverse_strides = _array_literal(
            pow(stride, -1, self.bins) for _, stride in probe_params
        )

        def find_first_nonempty_bin(nonempty_bins: Column, bin_idx: Column) -> Column:
            start, mask = probes[0][bin_idx], self.bins - 1
            probe_steps = F.transform(
                nonempty_bins,
                lambda i: ((i - start) * inverse_strides[bin_idx]).bitwiseAND(mask),
            )
            return (start + F.array_min(probe_steps) * strides[bin_idx]).bitwiseAND(
                mask
            )

        def densify(nonempty_bins: Column) -> Column:
            def fill_bin(min_hash: Column, bin_idx: Column) -> Column:
                return F.coalesce(
                    min_hash,
                    *[minima[probe[bin_idx]] for probe in probes],
                    minima[find_first_nonempty_bin(nonempty_bins, bin_idx)],
                )

            return F.transform(minima, fill_bin)

        return let(
            F.filter(self._all_bins(), lambda bin_idx: minima[bin_idx].isNotNull()),
            densify,
        )

    def _packed(self, signature: Column) -> Column:
        bins_per_byte = 8 // self.bits

        def hash_to_low_bits(bin_idx: Column) -> Column:
            # Salt with the bin index so that bins densified from the same value do not all collide together.
            return F.xxhash64(signature[bin_idx], bin_idx).bitwiseAND(2**self.bits - 1)

        def pack_byte(start_bin: Column) -> Column:
            packed = sum(
                F.shiftleft(hash_to_low_bits(start_bin + slot), slot * self.bits)
                for slot in range(bins_per_byte)
            )
            return F.lpad(F.hex(packed), 2, "0")

        start_bins = F.sequence(F.lit(0), F.lit(self.bins - 1), F.lit(bins_per_byte))
        return F.lower(F.array_join(F.transform(start_bins, pack_byte), ""))


def _bin_minima(ordered: Column) -> Column:
    """Return each bin's minimum hash: the value after its boundary, or null if the bin is empty."""
    boundary_indices = F.filter(
        index_range(F.size(ordered)), lambda i: ordered[i].bitwiseAND(1) == 0
    )
    next_values = F.transform(boundary_indices, lambda i: F.get(ordered, i + 1))
    return F.transform(
        next_values, lambda value: F.when(value.bitwiseAND(1) == 1, value)
    )


def _array_literal(values: Iterable[int]) -> Column:
    return F.expr(f"array({', '.join(map(str, values))})")
