"""A compressed FM-index over one shard, used to find the longest matches with earlier text.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000). The index
stores neither the text nor its suffix array. All methods are vectorized over arrays of
positions.
"""

import numpy as np

from churnlake.llm.arrays import (
    RaggedArray,
    factorize,
    lengths_to_offsets,
    concat_ranges,
)
from churnlake.llm.suffixes import FIRST_SYMBOL, joined, build_suffix_array


class BitVector:
    """A packed bit vector that supports rank queries (the number of ones before a position)."""

    def __init__(self, bits: np.ndarray):
        padded = np.concatenate([bits, np.zeros(64 - len(bits) % 64, bool)])
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.n_zeros = len(bits) - self._before[-1]

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        preceding_bits = self._words[word_indices] << (64 - (positions & 63)).view(
            np.uint64
        )
        return self._before[word_indices] + np.bitwise_count(preceding_bits)


class WaveletTree:
    """An integer sequence stored as one bit vector per bit position, most significant first.

    The nodes of a level are contiguous, with all left children before all right children (Claude
    and Navarro, "The Wavelet Matrix", 2012). Intervals are passed as two rows: starts and ends.
    """

    def __init__(self, values: np.ndarray):
        values, max_value = values.astype(np.int32), int(values.max())
        self._levels = []
        for bit_index in reversed(range(max_value.bit_length())):
            bits = (values & (1 << bit_index)) != 0
            self._levels.append((1 << bit_index, BitVector(bits)))
            values = np.concatenate([values.compress(~bits), values.compress(bits)])
        alphabet = np.arange(max_value + 1)
        self._leaf_starts = self._descend(alphabet, np.zeros_like(alphabet))

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def minimum(self, intervals: np.ndarray) -> np.ndarray:
        """Return the minimum value in each interval. Intervals must be non-empty."""
        minima = np.zeros(intervals.shape[1], np.int64)
        for bit_mask, level in self._levels:
            ones = level.ones_before(intervals)
            zeros = intervals - ones
            only_ones = zeros[0] == zeros[1]
            minima += only_ones * bit_mask
            intervals = zeros + only_ones * (level.n_zeros + ones - zeros)
        return minima

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for bit_mask, level in self._levels:
            ones = level.ones_before(positions)
            zeros = positions - ones
            positions = zeros + ((symbols & bit_mask) != 0) * (
                level.n_zeros + ones - zeros
            )
        return positions


class FMIndex:
    """An FM-index over rows of small integers.

    Symbol ``j`` of row ``i`` has the origin (source position) ``origins[i] + j``.
    """

    def __init__(self, rows: RaggedArray, origins: np.ndarray):
        text = joined(rows)
        suffix_array = build_suffix_array(text.values)
        self._symbol_starts = lengths_to_offsets(np.bincount(text.values))
        self._transform = WaveletTree(text.values[suffix_array - 1])
        self._origins, origin_codes = factorize(concat_ranges(origins, text.lengths))
        self._origin_numbers = WaveletTree(origin_codes[suffix_array])

    def matching_statistics(
        self,
        symbols: np.ndarray,
        origins: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Return the length of the longest suffix of each ``symbols[start:end]`` that occurs earlier.

        An occurrence is earlier if its origin is less than the suffix's own in ``origins``. Ranges
        must be non-empty, and no symbol may exceed the largest indexed symbol.
        """
        lengths = np.zeros(len(ends), np.int64)
        active = np.arange(len(ends))
        intervals = np.repeat([[0], [self._symbol_starts[-1]]], len(ends), axis=1)
        positions = ends - 1
        while len(active):
            targets = symbols[positions] + FIRST_SYMBOL
            prev_counts = intervals[1] - intervals[0]
            intervals = self._symbol_starts[targets] + self._transform.rank(
                targets, intervals
            )
            counts = intervals[1] - intervals[0]
            is_match = counts > 0
            # Only recheck narrowed intervals; the others still contain the earlier occurrence.
            narrowed = np.flatnonzero(is_match & (counts < prev_counts))
            earliest = self._origin_numbers.minimum(intervals.take(narrowed, axis=1))
            is_match[narrowed] = self._origins[earliest] < origins[positions[narrowed]]
            lengths[active] += is_match
            remaining = np.flatnonzero(is_match & (positions > starts[active]))
            active = active[remaining]
            positions = positions[remaining] - 1
            intervals = intervals.take(remaining, axis=1)
        return lengths
