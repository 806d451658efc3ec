"""Byte-level substring deduplication across documents using suffix arrays.

Adjacent suffixes in a suffix array start with the same window if their longest common prefix (LCP)
is at least the window length. LCP values are computed in increasing order from the Burrows-Wheeler
transform (BWT) alone, following Beller et al., "Computing the Longest Common Prefix Array Based on
the Burrows-Wheeler Transform" (2013). Interval expansion stops at the window length, so long
repeats cost no more than short ones.
"""

import numpy as np
from pyspark.sql import DataFrame

from churnlake.llm.arrays import RaggedArray, changes, invert_permutation, concat_ranges
from churnlake.llm.blocks import BLOCK_BYTES
from churnlake.llm.passages import (
    SPANS_SCHEMA,
    RepeatSearchStrategy,
    find_first_occurrences,
    remove_repeats,
)
from churnlake.llm.suffixes import joined, build_suffix_array

BYTE_DEDUP_SCHEMA = (
    f"doc_id long, n_bytes long, n_removed long, spans {SPANS_SCHEMA}, kept binary"
)


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every ``min_length``-byte window that also occurs in a document with a smaller id.

    Matching uses the original UTF-8 bytes, before any removal, and never crosses document
    boundaries. Returns one row per input row: ``spans`` holds the maximal removed ranges as
    end-exclusive offsets, and ``kept`` holds the remaining bytes. ``kept`` is binary because a span
    boundary can split a multi-byte character.

    Nothing is removed from null, empty or short texts. Repeats within a document are preserved, and
    rows with equal ids, or with null ids, are not deduplicated against each other.
    """
    strategy = RepeatSearchStrategy(
        symbols=lambda texts: texts,
        symbol_type=np.uint8,
        length=min_length,
        anchor_length=(min_length + 1) // 2,
        within_document=False,
        search=_find_repeated_windows,
        index_symbols=1 << 18,
    )
    return remove_repeats(
        docs, strategy, _remove_covered_bytes, BYTE_DEDUP_SCHEMA, block_bytes
    )


def compute_bounded_lcp(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``max_lcp``.

    In each iteration, an interval holds the suffixes that share a prefix of the current length.
    Prepending a symbol to that prefix gives an interval for the next iteration. If no earlier
    interval ended at the same position, the suffixes on either side of that boundary have an LCP of
    exactly the current length.
    """
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable")
    lf_mapping = invert_permutation(symbol_order).astype(np.int32)
    # For each BWT row, find the previous and next rows with the same symbol.
    is_group_start = changes(bwt[symbol_order])
    prev_row = np.where(is_group_start, -1, np.roll(symbol_order, 1)).astype(np.int32)[
        lf_mapping
    ]
    next_row = np.where(
        np.roll(is_group_start, -1), size, np.roll(symbol_order, -1)
    ).astype(np.int32)[lf_mapping]

    lcp = np.full(size + 1, max_lcp, np.min_scalar_type(max_lcp))
    lcp[[0, size]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for length in range(max_lcp):
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        first_rows = rows.compress(prev_row[rows] < np.repeat(starts, widths))
        last_rows = rows.compress(next_row[rows] >= np.repeat(ends, widths))
        # The new intervals don't overlap, so sorting pairs each start with its end.
        starts = np.sort(lf_mapping[first_rows])
        ends = np.sort(lf_mapping[last_rows]) + 1
        is_new = lcp[ends] == max_lcp
        starts = starts.compress(is_new)
        ends = ends.compress(is_new)
        lcp[ends] = length
    return lcp[:size]


def _find_repeated_windows(
    passages: RaggedArray, origins: np.ndarray, length: int
) -> np.ndarray:
    unique_passages, first_origins, inverse_indices = find_first_occurrences(
        passages, origins
    )
    text = joined(unique_passages)
    suffix_array = build_suffix_array(text.values)
    bwt = text.values.astype(np.uint16)[suffix_array - 1]
    group_starts = np.flatnonzero(compute_bounded_lcp(bwt, length) < length)

    group_origins = np.minimum.reduceat(
        np.repeat(first_origins, text.lengths)[suffix_array], group_starts
    )
    first_seen = np.empty(len(suffix_array), origins.dtype)
    first_seen[suffix_array] = np.repeat(
        group_origins, np.diff(group_starts, append=len(suffix_array))
    )
    n_windows = passages.lengths - length + 1
    return first_seen[
        concat_ranges(text.starts[inverse_indices], n_windows)
    ] < np.repeat(origins, n_windows)


def _remove_covered_bytes(texts: RaggedArray, covered: RaggedArray) -> dict:
    kept_bytes = [
        texts.values[start:end][~covered.values[start:end]].tobytes()
        for start, end in zip(texts.offsets, texts.offsets[1:])
    ]
    return {"n_bytes": texts.lengths, "kept": kept_bytes}
