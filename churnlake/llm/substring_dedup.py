"""Word-level substring deduplication using one FM-index per shard.

Documents are streamed through the indexes one passage at a time. Backward search computes each
position's matching statistic, the length of the longest earlier match that ends there. Matches
that reach the length threshold are removed.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from churnlake.llm.arrays import RaggedArray, factorize, concat_ranges
from churnlake.llm.blocks import BLOCK_BYTES
from churnlake.llm.fm_index import FMIndex
from churnlake.llm.passages import (
    SPANS_SCHEMA,
    RepeatSearchStrategy,
    find_first_occurrences,
    remove_repeats,
)
from churnlake.llm.texts import NON_WHITESPACE_CLASSES, split_words

WORD_DEDUP_SCHEMA = (
    f"doc_id long, n_words long, n_removed long, spans {SPANS_SCHEMA}, kept string"
)


def remove_repeated_words(
    docs: DataFrame, min_words: int = 20, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every word covered by a window of ``min_words`` words that also occurs earlier.

    An occurrence is earlier if it is in a document with a smaller id, or starts at a smaller offset
    in the same document. Words are split on ASCII whitespace and compared by 64-bit hash, without
    normalization. Matching uses the original texts, before any removal. Returns one row per input
    row: ``spans`` holds the maximal removed ranges as end-exclusive word offsets, and ``kept``
    holds the remaining words joined by single spaces.

    Nothing is removed from null, empty or short texts. Rows with equal ids, or with null ids, are
    ordered by word offset only, so duplicate rows don't remove each other.
    """
    strategy = RepeatSearchStrategy(
        symbols=lambda texts: split_words(texts, NON_WHITESPACE_CLASSES).hashes(),
        symbol_type=np.uint64,
        length=min_words,
        anchor_length=max(1, min_words // 3),
        within_document=True,
        search=_find_repeated_windows,
        index_symbols=1 << 18,
    )
    return remove_repeats(
        docs, strategy, _remove_covered_words, WORD_DEDUP_SCHEMA, block_bytes
    )


def _find_repeated_windows(
    passages: RaggedArray, origins: np.ndarray, length: int
) -> np.ndarray:
    passages = passages.with_values(factorize(passages.values)[1].astype(np.int32))
    unique_passages, first_origins, _ = find_first_occurrences(passages, origins)
    index = FMIndex(unique_passages, first_origins)
    words = passages.values
    starts = passages.starts
    sizes = passages.lengths
    word_origins = concat_ranges(origins, sizes)
    n_windows = sizes - length + 1

    # If an entire passage matches, so do all of its windows, so skip the per-window search.
    is_full_match = (
        index.matching_statistics(words, word_origins, starts, starts + sizes) == sizes
    )
    is_repeated = np.repeat(is_full_match, n_windows)
    starts = starts[~is_full_match]
    n_windows = n_windows[~is_full_match]
    match_lengths = index.matching_statistics(
        words,
        word_origins,
        np.repeat(starts, n_windows),
        concat_ranges(starts + length, n_windows),
    )
    is_repeated[~is_repeated] = match_lengths >= length
    return is_repeated


def _remove_covered_words(texts: RaggedArray, covered: RaggedArray) -> dict:
    words = split_words(texts, NON_WHITESPACE_CLASSES).spellings.to_binary()
    keep_mask = ~covered.values
    kept_words = pa.ListArray.from_arrays(
        covered.where(keep_mask).offsets, words.filter(keep_mask)
    )
    return {
        "n_words": covered.lengths,
        "kept": pc.binary_join(kept_words, b" ").view(pa.string()),
    }
