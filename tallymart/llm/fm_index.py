"""A word-level FM-index over a single shard (Ferragina and Manzini, 2000).

All operations are vectorized over arrays of patterns or rows.
"""

from __future__ import annotations

import numpy as np

from tallymart.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
)

# Reserved symbols: the end-of-shard sentinel, and left padding for short patterns.
END, PADDING = 0, -1


def _sort_order(keys: np.ndarray, upper_bound: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and sorted keys. All ``keys`` must be below ``upper_bound``."""
    index_bits = len(keys).bit_length()
    if upper_bound << index_bits >= 1 << 63:
        order = np.argsort(keys)
        return order, keys[order]
    # Sorting keys with their indices packed into the low bits is much faster than argsort.
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed & (1 << index_bits) - 1, packed >> index_bits


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``symbols``. ``END`` must occur exactly once, as the last symbol.

    Uses prefix doubling, re-sorting only the suffixes that are still tied in each iteration.
    """
    size = len(symbols)
    alphabet_size = int(symbols.max()) + 1
    suffixes = np.empty(size, np.int64)
    rank = np.empty(size, np.int32)
    tied = slots = np.arange(size)
    keys = symbols.astype(np.int64) * alphabet_size + np.append(symbols[1:], END)
    prefix_length = 2
    upper_bound = alphabet_size * alphabet_size
    while len(tied):
        order, keys = _sort_order(keys, upper_bound)
        suffixes[slots] = tied = tied[order]
        group_starts = run_starts(keys)
        group_sizes = np.diff(group_starts, append=len(keys))
        new_ranks = np.repeat(slots[group_starts], group_sizes)
        rank[tied] = new_ranks
        unresolved_idx = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
        tied = tied[unresolved_idx]
        slots = slots[unresolved_idx]
        keys = new_ranks[unresolved_idx] * size + rank[tied + prefix_length]
        prefix_length = 2 * prefix_length
        upper_bound = size * size
    return suffixes


class RankBitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros(8 * (len(bits) // 64 + 1), np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        self._words = packed.view("<u8")
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and its rank (the number of set bits before it)."""
        words = self._words[positions >> 6]
        mask = np.uint64(1) << (positions & 63).astype(np.uint64)
        ranks = self._ones_before[positions >> 6] + np.bitwise_count(
            words & mask - np.uint64(1)
        )
        return words & mask != 0, ranks


class WaveletTree:
    """A wavelet tree stored as one bit vector per level (a wavelet matrix).

    It branches on the least significant bit first, so leaves are sorted by symbol. Descending from
    a position therefore yields the count of smaller symbols plus the symbol's rank at that
    position, which is the LF mapping of an FM-index.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the leaf positions for ``symbols``, which default to those at ``positions``."""
        for level, bit_vector in enumerate(self._levels):
            stored_bits, ranks = bit_vector.read(positions)
            go_right = stored_bits if symbols is None else symbols & (1 << level) != 0
            positions = np.where(go_right, bit_vector.zeros + ranks, positions - ranks)
        return positions


class FmIndex:
    """A substring index over positive integer ``symbols`` that does not retain the input array.

    One in ``sample_rate`` suffix positions is stored, so locating a match takes fewer than
    ``sample_rate`` steps.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16):
        symbols = np.append(symbols, END).astype(np.int32)
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % sample_rate == 0
        self._size = len(symbols)
        self._largest = symbols.max()
        self._preceding = WaveletTree(symbols[suffixes - 1])
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffixes.compress(is_sampled)

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward-search each row of ``patterns`` for its first suffix array row and match count.

        Short patterns are left-padded with ``PADDING``. ``END`` represents an unknown symbol.
        """
        intervals = np.tile([[0], [self._size]], len(patterns))
        intervals[1, ((patterns == END) | (patterns > self._largest)).any(axis=1)] = 0
        for symbols in patterns.T[::-1]:
            active = np.flatnonzero(
                (intervals[0] < intervals[1]) & (symbols != PADDING)
            )
            if not len(active):
                break
            intervals[:, active] = self._preceding.descend(
                intervals[:, active], symbols[active]
            )
        return intervals[0], intervals[1] - intervals[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text positions of suffix array ``rows`` by LF-mapping to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled, sample_idx = self._sampled.read(rows)
            positions[pending[is_sampled]] = (
                self._samples[sample_idx[is_sampled]] + steps
            )
            rows = self._preceding.descend(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps += 1
        return positions

    def occurrences(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern index and start position of every occurrence of ``patterns``."""
        first_rows, counts = self.search(patterns)
        return parent_indices(counts), self.locate(concat_ranges(first_rows, counts))
