"""A word-level FM-index over one shard of texts. All query methods are vectorised."""

from __future__ import annotations

import numpy as np

from tallywire.llm.arrays import sizes_to_offsets, run_starts

# Sentinel symbol that terminates each text. Words are encoded as positive symbols.
END = 0


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = sizes_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
            & np.uint64(1)
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )


class WaveletTree:
    """A sequence stored as one bit vector per symbol bit, with the nodes of each level concatenated."""

    def __init__(self, symbols: np.ndarray) -> None:
        max_symbol = int(symbols.max())
        self._levels = []
        for bit in reversed(range(max_symbol.bit_length())):
            is_set = symbols & (1 << bit) != 0
            self._levels.append((bit, RankBitVector(is_set)))
            symbols = np.concatenate(
                (symbols.compress(~is_set), symbols.compress(is_set))
            )
        leaf_starts = np.flatnonzero(run_starts(symbols))
        self._leaf_start = np.zeros(max_symbol + 1, np.int64)
        self._leaf_start[symbols[leaf_starts]] = leaf_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before the given position. Every symbol must occur in the sequence."""
        for bit, level in self._levels:
            positions = self._descend(level, positions, symbols >> bit & 1)
        return positions - self._leaf_start[symbols]

    def access(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank (the number of earlier occurrences)."""
        symbols = np.zeros_like(positions)
        for _, level in self._levels:
            is_set = level.get(positions)
            symbols = symbols << 1 | is_set
            positions = self._descend(level, positions, is_set)
        return symbols, positions - self._leaf_start[symbols]

    @staticmethod
    def _descend(
        level: RankBitVector, positions: np.ndarray, is_set: np.ndarray
    ) -> np.ndarray:
        ranks = level.rank(positions)
        return np.where(is_set, level.zeros + ranks, positions - ranks)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. An earlier ``END`` sorts before a later one.

    Each iteration doubles the prefix length and sorts only the suffixes that are still tied. Comparisons stop
    at the end of a text, so the iteration count depends on the length of duplicates, not their number.
    """
    size = len(symbols)
    end_positions = np.flatnonzero(symbols == END)
    codes = symbols.astype(np.int64) + len(end_positions)
    codes[end_positions] = np.arange(len(end_positions))
    bit_width = max(int(codes.max()).bit_length(), 1)
    prefix_length = 63 // bit_width
    keys = np.zeros(size, np.int64)
    padded = np.pad(codes, (0, prefix_length))
    for shift in range(prefix_length):
        keys = keys << bit_width | padded[shift : shift + size]

    order = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    slots = suffixes = np.arange(size)
    while len(slots):
        key_order = np.argsort(keys)
        suffixes = suffixes[key_order]
        is_start = run_starts(keys[key_order])
        order[slots] = suffixes
        rank[suffixes] = np.maximum.accumulate(slots * is_start)
        is_tied = ~(is_start & np.append(is_start[1:], True))
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return order


class FMIndex:
    """The Burrows-Wheeler transform of ``symbols`` stored in a wavelet tree, with a sampled suffix array.

    ``symbols`` holds one or more texts, each terminated by ``END``.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16) -> None:
        order = suffix_array(symbols)
        bwt = symbols[order - 1]
        self._tree = WaveletTree(bwt)
        self._first_row = sizes_to_offsets(np.bincount(symbols))
        is_sampled = (order % sample_rate == 0) | (bwt == END)
        self._sampled = RankBitVector(is_sampled)
        self._samples = order[is_sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array range matching each phrase, using backward search.

        A phrase is a row of symbols that occur in the index, right-padded with ``END``.
        """
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self._first_row[-1])
        for column in phrases.T[::-1]:
            active = np.flatnonzero((column != END) & (low < high))
            symbols = column[active]
            low[active] = self._first_row[symbols] + self._tree.rank(
                symbols, low[active]
            )
            high[active] = self._first_row[symbols] + self._tree.rank(
                symbols, high[active]
            )
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each suffix array row by following the LF mapping to a sampled row."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._tree.access(rows[~is_sampled])
            rows = self._first_row[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions
