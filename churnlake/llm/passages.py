"""Shard a corpus so that all occurrences of a window are colocated in one small index.

An index of the whole corpus is too large for one machine, and searching every shard for every
document is quadratic, so the corpus is sharded by content. A window's *anchor* is its minimizer,
the minimum hash among its shorter substrings (Roberts et al., "Reducing Storage Requirements for
Biological Sequence Comparison", 2004), so equal windows have equal anchors. A *passage* is a run of
consecutive windows with the same anchor.

1. Count the anchors. A passage whose anchor occurs once contains no repeats and is not shuffled.
2. Each block deduplicates its remaining passages and sends them to their anchors' shards. To avoid
   skew, passages with a hot anchor are split into single windows and sharded by window hash.
3. Each shard indexes its passages and reports which of their windows have an earlier occurrence.
"""

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from churnlake.llm.arrays import (
    RaggedArray,
    changes,
    mix64,
    factorize,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
    rolling_min,
)
from churnlake.llm.blocks import Block, BlockedCorpus
from churnlake.llm.lookups import Lookup, MergedRequests, take, totals
from churnlake.llm.messages import Entries
from churnlake.llm.texts import select_doc_columns

SPANS_SCHEMA = "array<struct<start: long, end: long>>"

# Compute anchors in batches of this many windows so that the working set fits in the CPU cache.
WINDOWS_PER_BATCH = 1 << 15


class RepeatSearchStrategy(NamedTuple):
    """Defines what counts as a repeat and how to search for repeats within a shard.

    ``symbols`` converts texts into rows of ``symbol_type``, and a window is ``length`` consecutive
    symbols. ``search(passages, origins, length)`` returns, for each window of each passage, whether
    it also occurs at a smaller origin. An origin is a sort key that increases with the document id
    and, if ``within_document`` is set, by one with each symbol. Each index holds about
    ``index_symbols`` symbols.
    """

    symbols: Callable[[RaggedArray], RaggedArray]
    symbol_type: type
    length: int
    anchor_length: int
    within_document: bool
    search: Callable[[RaggedArray, np.ndarray, int], np.ndarray]
    index_symbols: int

    @property
    def reach(self) -> int:
        """The maximum number of windows that can share one occurrence of an anchor."""
        return self.length - self.anchor_length + 1


class _Passages(NamedTuple):
    """Runs of ``size`` windows, each at block offset ``start`` and document offset ``position``."""

    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    document: np.ndarray
    position: np.ndarray

    def take(self, rows: np.ndarray) -> "_Passages":
        return _Passages(*(column[rows] for column in self))

    def windows(self) -> np.ndarray:
        return concat_ranges(self.start, self.size)


class _DuplicatePassages(NamedTuple):
    """Passages that are not sent because they reuse the result of the equal one at ``source``."""

    start: np.ndarray
    size: np.ndarray
    source: np.ndarray
    is_later: np.ndarray


def remove_repeats(
    docs: DataFrame,
    method: RepeatSearchStrategy,
    remove_covered: Callable[[RaggedArray, RaggedArray], Mapping],
    schema: str,
    block_bytes: int,
) -> DataFrame:
    """Remove repeated windows from each document.

    Returns ``doc_id``, ``n_removed``, ``spans`` and the columns of ``remove_covered(texts, covered)``,
    where ``covered`` is a mask of the symbols in each text that fall inside a repeated window.
    """
    if method.length < 1:
        raise ValueError("a window needs at least one symbol")
    blocks = BlockedCorpus(select_doc_columns(docs), block_bytes)
    # Limit skew: no single anchor sends more than a quarter of a block to its shard.
    passage_bytes = (method.length + method.reach) * np.dtype(
        method.symbol_type
    ).itemsize
    hot_threshold = block_bytes // (4 * passage_bytes)

    def count_anchors(block: Block) -> Entries:
        symbols = method.symbols(block.texts)
        passages = _extract_passages(symbols, block.id_order, method)
        keys, codes = factorize(passages.anchor)
        weights = 1 + _may_have_internal_repeats(symbols, passages, method)
        return {"route": keys, "key": keys, "count": np.bincount(codes, weights)}

    def build_requests(block: Block, anchor_counts: Entries) -> Entries:
        symbols = method.symbols(block.texts)
        outgoing, _ = _select_outgoing_passages(
            symbols, block.id_order, anchor_counts["count"], hot_threshold, method
        )
        return {
            "route": outgoing.anchor,
            "bucket": outgoing.anchor,
            "document": outgoing.document,
            "position": outgoing.position,
            "symbols": _get_passage_contents(symbols, outgoing, method),
        }

    def build_output(
        block: Block, anchor_counts: Entries, search_results: Entries
    ) -> Mapping:
        symbols = method.symbols(block.texts)
        outgoing, duplicates = _select_outgoing_passages(
            symbols, block.id_order, anchor_counts["count"], hot_threshold, method
        )
        repeated = np.zeros(len(symbols.values), bool)
        repeated[outgoing.windows()] = search_results["repeated"].values
        for start, size, source, is_later in reversed(duplicates):
            source_repeated = repeated[concat_ranges(source, size)]
            repeated[concat_ranges(start, size)] = source_repeated | np.repeat(
                is_later, size
            )
        not_repeated = np.concatenate([np.ones(method.length - 1, bool), ~repeated])
        covered = symbols.with_values(~rolling_min(not_repeated, method.length))
        return {
            "doc_id": block.columns["doc_id"],
            **_mask_to_spans(covered),
            **remove_covered(block.texts, covered),
        }

    request_layout = {
        "bucket": np.uint16,
        "document": np.int64,
        "position": np.uint32,
        "symbols": list[method.symbol_type],
    }
    search = partial(_search_shard, method=method)
    shard_lookup = Lookup(
        request_layout, {"repeated": list[np.bool_]}, search, _merge_duplicate_requests
    )
    anchor_counts = blocks.ask(totals(np.uint32, "count"), count_anchors)
    search_results = blocks.ask(shard_lookup, build_requests, given=[anchor_counts])
    return blocks.apply(build_output, schema, given=[anchor_counts, search_results])


def find_first_occurrences(
    passages: RaggedArray, origins: np.ndarray
) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
    """Return the distinct passages, their minimum origins, and each passage's index into them."""
    distinct, codes = passages.distinct()
    min_origins = np.full(len(distinct), origins.max())
    np.minimum.at(min_origins, codes, origins)
    return distinct, min_origins, codes


def _extract_passages(
    symbols: RaggedArray, doc_ids: np.ndarray, method: RepeatSearchStrategy
) -> _Passages:
    """Split documents into passages that together contain every window exactly once."""
    n_windows = max(0, len(symbols.values) - method.length + 1)
    windows_end = np.maximum(symbols.offsets[1:] - method.length + 1, symbols.starts)
    is_doc_boundary = np.zeros(len(symbols.values) + 1, bool)
    is_doc_boundary[symbols.starts] = is_doc_boundary[windows_end] = True

    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    prev_minimizer = None
    for offset in range(0, n_windows, WINDOWS_PER_BATCH):
        batch = symbols.values[offset : offset + WINDOWS_PER_BATCH + method.length - 1]
        minimizers = rolling_min(
            rolling_hashes(batch, method.anchor_length), method.reach
        )
        is_run_start = changes(minimizers)
        is_run_start[0], prev_minimizer = (
            minimizers[0] != prev_minimizer,
            minimizers[-1],
        )
        run_starts = np.flatnonzero(
            is_run_start | is_doc_boundary[offset : offset + len(minimizers)]
        )
        starts.append(run_starts + offset)
        anchors.append(mix64(minimizers[run_starts]))

    start = np.concatenate(starts)
    row = symbols.rows_at(start)
    position = (start - symbols.starts[row]) * method.within_document
    size = np.diff(start, append=n_windows)
    runs = _Passages(start, size, np.concatenate(anchors), doc_ids[row], position)
    return _split_passages(runs.take(start < windows_end[row]), method.reach, method)


def _split_passages(
    passages: _Passages, max_windows: int, method: RepeatSearchStrategy
) -> _Passages:
    n_chunks = -(-passages.size // max_windows)
    chunks = passages.take(np.repeat(np.arange(len(n_chunks)), n_chunks))
    offsets = concat_ranges(0, n_chunks) * max_windows
    return chunks._replace(
        start=chunks.start + offsets,
        size=np.minimum(chunks.size - offsets, max_windows),
        position=chunks.position + offsets * method.within_document,
    )


def _may_have_internal_repeats(
    symbols: RaggedArray, passages: _Passages, method: RepeatSearchStrategy
) -> np.ndarray:
    """Flag passages in which two windows may share a prefix, if ``within_document`` is set."""
    if not method.within_document:
        return np.zeros(len(passages.start), bool)
    prefix_hashes = rolling_hashes(symbols.values, method.anchor_length).astype(
        np.uint32
    )
    has_repeat = np.zeros(len(prefix_hashes), bool)
    for distance in range(1, method.reach):
        has_repeat[:-distance] |= prefix_hashes[:-distance] == prefix_hashes[distance:]
    cumulative_repeats = lengths_to_offsets(has_repeat)
    return (
        cumulative_repeats[passages.start + passages.size]
        > cumulative_repeats[passages.start]
    )


def _get_passage_contents(
    symbols: RaggedArray, passages: _Passages, method: RepeatSearchStrategy
) -> RaggedArray:
    lengths = passages.size + method.length - 1
    width = int(lengths.max(initial=1))
    padded = np.concatenate([symbols.values, np.zeros(width, symbols.values.dtype)])
    # Copy fixed-width rows, split each into content and padding, then keep only the content.
    rows = sliding_window_view(padded, width)[passages.start]
    segments = RaggedArray.of_lengths(
        rows.ravel(), np.column_stack([lengths, width - lengths]).ravel()
    )
    return segments.take(np.arange(0, len(segments), 2))


def _deduplicate_passages(
    symbols: RaggedArray, passages: _Passages, method: RepeatSearchStrategy
) -> tuple[_Passages, _DuplicatePassages]:
    """Deduplicate passages by content, returning the first occurrences and their duplicates."""
    passages = passages.take(np.lexsort((passages.position, passages.document)))
    _, codes = _get_passage_contents(symbols, passages, method).distinct()
    is_first = changes(np.maximum.accumulate(codes))
    distinct = passages.take(is_first)
    duplicates = passages.take(~is_first)
    sources = distinct.take(codes[~is_first])
    is_later = (duplicates.document != sources.document) | (
        duplicates.position != sources.position
    )
    return distinct, _DuplicatePassages(
        duplicates.start, duplicates.size, sources.start, is_later
    )


def _select_outgoing_passages(
    symbols: RaggedArray,
    doc_ids: np.ndarray,
    anchor_counts: np.ndarray,
    hot_threshold: int,
    method: RepeatSearchStrategy,
) -> tuple[_Passages, list[_DuplicatePassages]]:
    """Return the passages to send, sorted by anchor, and the duplicates dropped in each pass."""
    passages = _extract_passages(symbols, doc_ids, method)
    anchors, codes = factorize(passages.anchor)
    candidates, duplicates = _deduplicate_passages(
        symbols, passages.take(anchor_counts[codes] > 1), method
    )
    is_hot = np.isin(candidates.anchor, anchors[anchor_counts > hot_threshold])
    hot, hot_duplicates = _deduplicate_passages(
        symbols, _split_passages(candidates.take(is_hot), 1, method), method
    )
    hot = hot._replace(anchor=_get_passage_contents(symbols, hot, method).hashes())
    outgoing = _Passages(*map(np.concatenate, zip(candidates.take(~is_hot), hot)))
    return outgoing.take(np.argsort(outgoing.anchor, kind="stable")), [
        duplicates,
        hot_duplicates,
    ]


def _origins(entries: Entries) -> np.ndarray:
    return (factorize(entries["document"])[1] << 32) + entries["position"]


def _merge_duplicate_requests(entries: Entries) -> MergedRequests:
    """Keep the first occurrence of each passage. Every window of a later occurrence is a repeat."""
    origins = _origins(entries)
    _, min_origins, codes = find_first_occurrences(entries["symbols"], origins)
    order = np.lexsort((origins, codes))

    def expand_responses(responses: Entries) -> Entries:
        source_repeated = responses["repeated"].take(codes)
        is_later = np.repeat(origins > min_origins[codes], source_repeated.lengths)
        return {
            "repeated": source_repeated.with_values(source_repeated.values | is_later)
        }

    return MergedRequests(take(entries, order[changes(codes[order])]), expand_responses)


def _search_shard(entries: Entries, method: RepeatSearchStrategy) -> Entries:
    passages = entries["symbols"]
    origins = _origins(entries)
    n_windows = passages.lengths - method.length + 1
    repeated = RaggedArray.of_lengths(np.zeros(n_windows.sum(), bool), n_windows)
    n_indexes = -(-len(passages.values) // method.index_symbols)
    index_ids = entries["bucket"].astype(np.int32) % n_indexes
    order = np.argsort(index_ids)
    for rows in np.split(order, np.flatnonzero(changes(index_ids[order]))[1:]):
        is_repeat = method.search(passages.take(rows), origins[rows], method.length)
        repeated.values[concat_ranges(repeated.starts[rows], n_windows[rows])] = (
            is_repeat
        )
    return {"repeated": repeated}


def _mask_to_spans(covered: RaggedArray) -> dict:
    """Return each row's maximal spans of covered symbols and their total length."""
    is_boundary = np.append(changes(covered.values), True)
    is_boundary[covered.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_covered = covered.values[boundaries[:-1]]
    starts = boundaries[:-1][is_covered]
    ends = boundaries[1:][is_covered]
    row_starts = covered.starts[covered.rows_at(starts)]
    spans = pa.StructArray.from_arrays(
        [starts - row_starts, ends - row_starts], ["start", "end"]
    )
    span_offsets = np.searchsorted(starts, covered.offsets)
    return {
        "spans": pa.ListArray.from_arrays(span_offsets, spans),
        "n_removed": np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
    }
