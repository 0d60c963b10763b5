"""Blockwise suffix sorting using a difference cover.

See Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (TCS 2007). First the suffixes
at a sample of positions are ranked. For any two positions there is a shift below `PERIOD` that
moves both into the sample, so two suffixes that share their first `PERIOD` bytes are ordered by one
rank comparison, however long their common prefix is. Besides the text and those ranks, only one
bucket's sort keys are in memory at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Every remainder modulo the period is the difference of two members of the cover.
PERIOD = 32
COVER = (0, 1, 2, 3, 7, 11, 19)

SUFFIXES_PER_BUCKET = 1 << 16

_COVER_MASK = np.isin(np.arange(2 * PERIOD) % PERIOD, COVER)
_SHIFT_TABLE = np.array(
    [
        [
            (_COVER_MASK[i : i + PERIOD] & _COVER_MASK[j : j + PERIOD]).argmax()
            for j in range(PERIOD)
        ]
        for i in range(PERIOD)
    ]
)


class SuffixSorter:
    """Sorts suffixes of `text` bytewise. A suffix that is a prefix of another sorts first."""

    def __init__(self, text: bytes):
        self.size = len(text)
        padded = text + bytes(PERIOD + 8)
        self._eight_bytes = np.ndarray(self.size + PERIOD, ">u8", padded, strides=1)
        self._rank = self._rank_sample()

    def sorted_buckets(
        self, starts: np.ndarray, bucket_size: int = SUFFIXES_PER_BUCKET
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of `starts` in consecutive buckets, range-partitioned by the first 8 bytes."""
        if not len(starts):
            return
        sampled_prefixes = np.sort(self._word(starts[:: max(1, bucket_size // 16)]))
        splitters = np.unique(sampled_prefixes[16::16])
        bucket_ids = np.searchsorted(splitters, self._word(starts)).astype(
            np.min_scalar_type(len(splitters))
        )
        for bucket in np.split(
            starts[np.argsort(bucket_ids, kind="stable")],
            np.cumsum(np.bincount(bucket_ids))[:-1],
        ):
            if len(bucket):
                yield self._break_ties(self._by_prefix(bucket))

    def same_prefix(self, suffixes: np.ndarray, length: int) -> np.ndarray:
        """Return whether each adjacent pair of suffixes shares its first `length` bytes. Requires `length` >= 8."""
        matches_next = np.ones(len(suffixes) - 1, bool)
        for offset in [*range(0, length - 8, 8), length - 8]:
            word = self._word(suffixes + offset)
            matches_next &= word[1:] == word[:-1]
        return matches_next

    def _word(self, starts: np.ndarray) -> np.ndarray:
        return self._eight_bytes[starts].astype(np.uint64)

    def _by_prefix(self, starts: np.ndarray) -> _PartialOrder:
        order = _PartialOrder(starts)
        for offset in range(0, PERIOD, 8):
            order.refine(self._word(order.tied_items() + offset))
        return order

    def _rank_sample(self) -> np.ndarray:
        """Rank the sample by prefix doubling. Past the end of the text, later positions rank lower."""
        rank = -np.arange(self.size + PERIOD, dtype=np.int32)
        order = self._by_prefix(
            np.flatnonzero(np.resize(_COVER_MASK[:PERIOD], self.size))
        )
        depth = PERIOD
        while True:
            rank[order.items] = np.cumsum(order.starts_group)
            if not len(order.tied):
                return rank
            shifted = order.tied_items() + depth
            order.refine(
                np.where(
                    shifted < self.size, rank[np.minimum(shifted, self.size)], -shifted
                )
            )
            depth *= 2

    def _break_ties(self, order: _PartialOrder) -> np.ndarray:
        """Quicksort all groups with a common prefix at once, comparing by sample rank."""
        while len(order.tied):
            suffix, pivot = order.tied_items(), order.pivots()
            shift = _SHIFT_TABLE[suffix % PERIOD, pivot % PERIOD]
            order.refine(
                np.sign(
                    self._rank[suffix + shift].astype(np.int64)
                    - self._rank[pivot + shift]
                )
            )
        return order.items


class _PartialOrder:
    """Items in ordered groups. `tied` holds the indices of items in groups of two or more, which are still unsorted."""

    def __init__(self, items: np.ndarray):
        self.items = items.copy()
        self.starts_group = np.arange(len(items)) == 0
        self.tied = np.arange(len(items) if len(items) > 1 else 0)

    def tied_items(self) -> np.ndarray:
        return self.items[self.tied]

    def pivots(self) -> np.ndarray:
        """Return, for each tied item, the middle item of its group."""
        group_starts = np.flatnonzero(self.starts_group[self.tied])
        sizes = np.diff(group_starts, append=len(self.tied))
        return np.repeat(self.items[self.tied[group_starts + sizes // 2]], sizes)

    def refine(self, keys: np.ndarray) -> None:
        """Sort each tied group by its items' keys, and split it where the keys differ."""
        is_group_start = self.starts_group[self.tied]
        key_changes = (keys[1:] != keys[:-1]) & ~is_group_start[1:]
        if not key_changes.any():
            return
        group_ids = np.cumsum(is_group_start)
        needs_sort = np.zeros(group_ids[-1] + 1, bool)
        needs_sort[group_ids[1:][key_changes]] = True
        to_sort = np.flatnonzero(needs_sort[group_ids])
        by_key = to_sort[np.argsort(keys[to_sort])]
        # Sorting packed integers is several times faster than a second, stable argsort.
        by_group = by_key[
            np.sort(group_ids[by_key] << 32 | np.arange(len(to_sort))) & 0xFFFFFFFF
        ]
        self.items[self.tied[to_sort]] = self.items[self.tied[by_group]]
        sorted_keys = keys[by_group]
        is_group_start[to_sort[1:][sorted_keys[1:] != sorted_keys[:-1]]] = True
        self.starts_group[self.tied] = is_group_start
        self.tied = self.tied[~(is_group_start & np.append(is_group_start[1:], True))]
