"""A compressed FM-index (Ferragina and Manzini, 2000) over the word sequences of one shard.

Only the Burrows-Wheeler transform is stored, as a wavelet matrix (Claude and Navarro, 2012), the
level-wise form of a wavelet tree. All operations are vectorised over batches of queries.
"""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """A symbol sequence stored as one bit vector per bit level, with precomputed ranks per 64-bit block."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for shift in reversed(range(int(symbols.max()).bit_length())):
            bits = (symbols >> shift & 1).astype(bool)
            blocks = np.packbits(
                np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
            ).view("<u8")
            popcounts = np.bitwise_count(blocks).astype(np.int32)
            block_ranks = np.cumsum(popcounts, dtype=np.int32) - popcounts
            self._levels.append(
                (shift, blocks, block_ranks, len(bits) - np.count_nonzero(bits))
            )
            symbols = np.concatenate((symbols.compress(~bits), symbols.compress(bits)))

    def descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each symbol's rank (occurrences before the given position) plus a constant per-symbol offset."""
        low_bit_masks = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)
        for shift, blocks, block_ranks, n_zeros in self._levels:
            block_indices = positions >> 6
            ranks = block_ranks.take(block_indices) + np.bitwise_count(
                blocks.take(block_indices) & low_bit_masks.take(positions & 63)
            )
            positions = np.where(
                symbols >> shift & 1, ranks + n_zeros, positions - ranks
            )
        return positions


class FMIndex:
    """An index over sequences of non-negative symbols, where sequence ``i`` is ``symbols[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray) -> None:
        self._end_mark = int(symbols.max(initial=0)) + 1
        # Terminate each sequence with a unique sentinel so suffix comparisons stop at sequence boundaries.
        text = np.insert(
            symbols.astype(np.int64),
            offsets[1:],
            self._end_mark + np.arange(len(offsets) - 1),
        )
        bwt = np.minimum(text[_build_suffix_array(text) - 1], self._end_mark).astype(
            np.int32
        )
        self._size = len(text)
        self._matrix = WaveletMatrix(bwt)
        counts = np.bincount(bwt)
        self._offsets = (
            np.cumsum(counts)
            - counts
            - self._matrix.descend(np.arange(len(counts)), np.zeros_like(counts))
        )

    def matching_statistics(
        self,
        query: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        min_counts: np.ndarray,
    ) -> np.ndarray:
        """Return the length of the longest suffix of each ``query[start:end]`` indexed at least ``min_counts`` times."""
        lengths = np.zeros(len(ends), np.int64)
        active = np.flatnonzero(ends > starts)
        intervals = np.tile([[0], [self._size]], len(active))
        match_length = 0
        while len(active):
            positions = ends[active] - match_length - 1
            symbols = np.minimum(query[positions], self._end_mark)
            intervals = (
                self._matrix.descend(symbols, intervals) + self._offsets[symbols]
            )
            is_match = (intervals[1] - intervals[0] >= min_counts[active]) & (
                symbols < self._end_mark
            )
            match_length += 1
            lengths[active[is_match]] = match_length
            can_extend = is_match & (positions > starts[active])
            active = active[can_extend]
            intervals = intervals.compress(can_extend, axis=1)
        return lengths

    def long_matches(
        self,
        query: np.ndarray,
        offsets: np.ndarray,
        min_counts: np.ndarray,
        min_length: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sequence index, start and end of every maximal match of at least ``min_length`` symbols.

        A match in sequence ``i`` must occur at least ``min_counts[i]`` times in the index. Match starts
        are non-decreasing in the end position, so end positions are bisected, and an interval is
        skipped once both of its endpoints have the same match start.
        """

        def find_and_record_matches(
            sequence_ids: np.ndarray, ends: np.ndarray
        ) -> np.ndarray:
            starts = ends - self.matching_statistics(
                query, offsets[sequence_ids], ends, min_counts[sequence_ids]
            )
            np.maximum.at(
                max_end_by_start, starts, np.where(ends - starts >= min_length, ends, 0)
            )
            return starts

        max_end_by_start = np.zeros(len(query) + 1, np.int64)
        sequence_ids = np.flatnonzero(np.diff(offsets) >= min_length)
        low_start = offsets[sequence_ids]
        high_end = offsets[sequence_ids + 1]
        intervals = np.stack(
            (
                sequence_ids,
                low_start,
                low_start,
                find_and_record_matches(sequence_ids, high_end),
                high_end,
            )
        )
        while True:
            _, low_start, low_end, high_start, high_end = intervals
            np.maximum(low_end, low_start + min_length - 1, out=low_end)
            intervals = intervals[
                :, (low_start < high_start) & (low_end + 1 < high_end)
            ]
            if not intervals.size:
                starts = np.flatnonzero(max_end_by_start)
                return (
                    np.searchsorted(offsets, starts, "right") - 1,
                    starts,
                    max_end_by_start[starts],
                )
            sequence_ids, low_start, low_end, high_start, high_end = intervals
            mid_end = (low_end + high_end) // 2
            mid_start = find_and_record_matches(sequence_ids, mid_end)
            lower = (sequence_ids, low_start, low_end, mid_start, mid_end)
            upper = (sequence_ids, mid_start, mid_end, high_start, high_end)
            intervals = np.hstack((lower, upper))


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by generalised prefix doubling, packing as many ranks as fit into each int64 sort key."""
    ranks, prefix_length = text, 1
    while True:
        bits_per_rank = max(int(ranks.max()).bit_length(), 1)
        keys = ranks.copy()
        ranks_per_key = 63 // bits_per_rank
        for i in range(1, ranks_per_key):
            shifted_ranks = ranks[i * prefix_length :]
            keys <<= bits_per_rank
            keys[: len(shifted_ranks)] |= shifted_ranks
        order = np.argsort(keys)
        keys = keys[order]
        is_new_key = keys[1:] != keys[:-1]
        if is_new_key.all():
            return order
        ranks = np.zeros_like(ranks)
        prefix_length = prefix_length * ranks_per_key
        ranks[order[1:]] = np.cumsum(is_new_key)
