"""Ragged arrays backed by flat NumPy buffers, and vectorized 64-bit hashing."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Constants from the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_arrow(
        cls, array: pa.Array | pa.ChunkedArray, dtype=np.uint8
    ) -> RaggedArray:
        """Read the bytes of an Arrow string or binary array as ``dtype``. Nulls become empty rows."""
        if len(array) == 0:
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        array = array.cast(pa.large_binary())
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        if array.null_count:
            array = array.fill_null(b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one element per row."""
        offsets = pa.array(self.offsets * self.values.itemsize).cast(pa.int32())
        data = pa.py_buffer(np.ascontiguousarray(self.values).view(np.uint8))
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets.buffers()[1], data]
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets, self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row indices of the values at ``positions``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def with_values(self, values: np.ndarray) -> RaggedArray:
        return RaggedArray(values, self.offsets)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean ``mask``, preserving the number of rows."""
        positions = np.flatnonzero(mask)
        return RaggedArray(
            self.values[positions], np.searchsorted(positions, self.offsets)
        )

    def take(self, rows: np.ndarray) -> RaggedArray:
        return RaggedArray.from_arrow(self.to_binary().take(rows), self.values.dtype)

    def slice(self, rows: slice) -> RaggedArray:
        offsets = self.offsets[rows.start : rows.stop + 1]
        return RaggedArray(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def padded(self, before, after, fill_value) -> RaggedArray:
        """Pad each row with ``fill_value``; ``before`` and ``after`` are scalar or per-row counts."""
        lengths = self.lengths
        offsets = lengths_to_offsets(lengths + before + after)
        values = np.full(offsets[-1], fill_value, self.values.dtype)
        values[concat_ranges(offsets[:-1] + before, lengths)] = self.values
        return RaggedArray(values, offsets)

    def distinct(self) -> tuple[RaggedArray, np.ndarray]:
        """Return the distinct rows in order of first appearance, and each row's index into them."""
        encoded = self.to_binary().dictionary_encode()
        return (
            RaggedArray.from_arrow(encoded.dictionary, self.values.dtype),
            encoded.indices.to_numpy(),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each row, computed over all of its bytes."""
        data = np.concatenate([self.values.view(np.uint8), np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        starts = self.starts * self.values.itemsize
        sizes = self.lengths * self.values.itemsize
        hashes = mix64(uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)])

        long_rows = np.flatnonzero(sizes > 8)
        n_tail_blocks = (sizes[long_rows] - 1) // 8
        block_rows = np.repeat(long_rows, n_tail_blocks)
        block_offsets = 8 * concat_ranges(1, n_tail_blocks)
        blocks = uint64_view[starts[block_rows] + block_offsets]
        blocks &= LOW_BYTE_MASKS[np.minimum(sizes[block_rows] - block_offsets, 8)]
        blocks = mix64(mix64(blocks) + block_offsets.astype(np.uint64))
        hashes[long_rows] += np.add.reduceat(
            blocks, lengths_to_offsets(n_tail_blocks)[:-1]
        )
        return mix64(hashes + sizes.astype(np.uint64) * GOLDEN_RATIO_64)


def release_memory() -> None:
    """Release unused memory to the OS, since an idle Python worker would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices that each fit ``budget``. An oversized item gets its own slice."""
    cumulative_costs = lengths_to_offsets(costs)
    start = 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_costs, cumulative_costs[start] + budget, "right"
                )
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[changes(values)]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values, and each input value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    order = np.argsort(distinct)
    return distinct[order], invert_permutation(order)[encoded.indices.to_numpy()]


def invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(permutation)
    inverse[permutation] = np.arange(len(permutation))
    return inverse


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` symbols, indexed by the window's start position."""
    hashes = symbols.astype(np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = (
            hashes[:-step] * pow(GOLDEN_RATIO_64, current_width, 1 << 64)
            + hashes[step:]
        )
        current_width += step
    return mix64(hashes + width)


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
