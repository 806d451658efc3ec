"""Suffix array construction for a single corpus shard."""

import numpy as np

from churnlake.llm.arrays import RaggedArray, changes

# Symbols below this value are reserved for the row separator and the end-of-text sentinel.
FIRST_SYMBOL = 2


def joined(rows: RaggedArray) -> RaggedArray:
    """Concatenate rows of small integers, adding ``FIRST_SYMBOL`` to each and terminating each row.

    The final terminator is smaller than all other symbols, so no suffix is a prefix of another.
    """
    text = rows.with_values(rows.values.astype(np.int32) + FIRST_SYMBOL).padded(0, 1, 1)
    text.values[-1:] = 0
    return text


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of the suffixes of a ``joined`` text, in lexicographic order.

    Suffixes are first sorted by as many symbols as can be packed into one integer. Remaining ties
    are resolved by prefix doubling (Larsson and Sadakane, "Faster Suffix Sorting").
    """
    size = len(text)
    symbol_bits = max(1, int(text.max()).bit_length())
    prefix_length = min(63 // symbol_bits, size)
    keys = text.astype(np.int64)
    for offset in range(1, prefix_length):
        keys <<= symbol_bits
        keys[:-offset] |= text[offset:]

    suffix_array = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    positions = tied_suffixes = np.arange(size)
    while len(tied_suffixes):
        order = np.argsort(keys)
        tied_suffixes = tied_suffixes[order]
        is_group_start = changes(keys[order])
        suffix_array[positions] = tied_suffixes
        group_ranks = np.maximum.accumulate(positions * is_group_start)
        ranks[tied_suffixes] = group_ranks
        unresolved = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        positions = positions[unresolved]
        tied_suffixes = tied_suffixes[unresolved]
        keys = group_ranks[unresolved] * size + ranks[tied_suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array
