"""Find and remove training documents that overlap with a benchmark.

Each task splits its documents into shards and builds a suffix array over each shard's words. Every
suffix of every benchmark item is then binary-searched in every shard, extending the match one word
at a time. The documents are never shuffled. The benchmark's size is computed first, and it is then
broadcast in slices of bounded size, with one pass over the corpus per slice.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A benchmark
has ``item_id`` and ``text`` columns. Item ids are cast to strings, with null as the empty string,
and items that share an id count as one. An item without words matches nothing.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    array_union,
    coalesce,
    col,
    greatest,
    lit,
    min_by,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from churnlake.llm.arrays import (
    RaggedArray,
    concat_ranges,
    slice_by_budget,
    sorted_distinct,
)
from churnlake.llm.suffixes import FIRST_SYMBOL, joined, build_suffix_array
from churnlake.llm.texts import (
    ALPHANUMERIC_CLASSES,
    BATCH_BYTES,
    ROW_OVERHEAD_BYTES,
    id_order,
    select_doc_columns,
    lower_ascii,
    map_texts,
    split_words,
)
from churnlake.session import materialize

SLICE_BYTES = 16 << 20

HITS_SCHEMA = "struct<n_words: long, hit_words: array<long>, item_ids: array<string>, longest_match: long>"
MATCHES_SCHEMA = (
    "item_id string, item_word long, n_words long, doc_id long, doc_word long"
)


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Find each document's matches of ``window`` consecutive item words, or of a whole shorter item.

    Returns one row per row of ``docs``, with ``doc_id`` and ``n_words``. ``hit_words`` holds the
    word positions covered by any match, ``item_ids`` the sorted ids of the matched items, and
    ``longest_match`` the length of the longest match in words. A null or empty text has no words
    and no hits.
    """
    rows = _with_hits(
        select_doc_columns(docs), col("text"), benchmark, window, slice_bytes
    )
    return rows.select("doc_id", "hits.*")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Drop the rows of ``docs`` that have ``benchmark_hits``. An empty benchmark drops nothing."""
    rows = docs.select(struct("*").alias("row"))
    rows = _with_hits(rows, col("row.text"), benchmark, window, slice_bytes)
    return rows.where(col("hits.longest_match") == 0).select("row.*")


def longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 1,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return the longest verbatim corpus match starting at each word of each benchmark item.

    Each row is a match of ``n_words`` words between position ``item_word`` of an item and position
    ``doc_word`` of ``doc_id``. Ties go to the first match in the corpus. Positions with no match,
    or whose longest match has fewer than ``min_words`` words, are omitted.
    """
    docs = select_doc_columns(docs)
    slice_matches = (
        materialize(
            _select_best_matches(
                docs.mapInArrow(
                    partial(_find_longest_shard_matches, items, min_words),
                    MATCHES_SCHEMA,
                )
            )
        )
        for items in _broadcast_benchmark_slices(benchmark, slice_bytes)
    )
    return _select_best_matches(reduce(DataFrame.union, slice_matches))


class _BenchmarkSlice(NamedTuple):
    """A slice of the benchmark: its item ids, and each item encoded as indices into ``words``."""

    ids: pa.ChunkedArray
    words: pa.Array
    positions: np.ndarray
    offsets: np.ndarray


class _SuffixMatches(NamedTuple):
    """The item suffixes whose first ``n_words`` words match, with their suffix array ranges."""

    n_words: int
    suffixes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class _ShardIndex:
    """A suffix array over a shard of documents, with benchmark items encoded in its vocabulary."""

    def __init__(self, texts: RaggedArray, benchmark: Broadcast):
        words = split_words(lower_ascii(texts), ALPHANUMERIC_CLASSES)
        vocabulary, symbols = words.spellings.distinct()
        self.text = joined(RaggedArray(symbols, words.offsets))
        self.suffixes = build_suffix_array(self.text.values)

        items = _BenchmarkSlice(*benchmark.value)
        word_ids = pc.index_in(items.words, vocabulary.to_binary()).fill_null(
            len(vocabulary)
        )
        self.items = RaggedArray(
            word_ids.to_numpy()[items.positions] + FIRST_SYMBOL, items.offsets
        )
        self.item_ids = items.ids

    def search(self) -> Iterator[_SuffixMatches]:
        """Yield the matches of all item suffixes for each length, until no suffix can be extended."""
        item_ends = np.repeat(self.items.offsets[1:], self.items.lengths)
        active, depth = np.arange(len(item_ends)), 0
        starts = np.zeros_like(active)
        ends = np.full_like(active, len(self.suffixes))
        while len(active):
            targets = self.items.values[active + depth]
            starts = self._first_not_below(starts, ends, depth, targets)
            ends = self._first_not_below(starts, ends, depth, targets + 1)
            depth += 1
            found = starts < ends
            yield _SuffixMatches(depth, active[found], starts[found], ends[found])
            can_extend = found & (active + depth < item_ends[active])
            active = active[can_extend]
            starts = starts[can_extend]
            ends = ends[can_extend]

    def locate(
        self, matches: _SuffixMatches, mask: np.ndarray
    ) -> tuple[RaggedArray, np.ndarray]:
        """Return the text positions of each distinct match in ``mask``, and the inverse indices."""
        starts, first_indices, inverse = np.unique(
            matches.starts[mask], return_index=True, return_inverse=True
        )
        counts = matches.ends[mask][first_indices] - starts
        return (
            RaggedArray.of_lengths(
                self.suffixes[concat_ranges(starts, counts)], counts
            ),
            inverse,
        )

    def _first_not_below(
        self, low, high, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            is_below = self.text.values[self.suffixes[mid] + depth] < targets[active]
            low[active[is_below]] = mid[is_below] + 1
            high[active[~is_below]] = mid[~is_below]
            active = active[low[active] < high[active]]
        return low


def _broadcast_benchmark_slices(
    benchmark: DataFrame, slice_bytes: int
) -> Iterator[Broadcast]:
    """Collect and broadcast ``_BenchmarkSlice`` fields, about ``slice_bytes`` at a time."""
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    items = benchmark.select(item_id, col("text").cast("string")).dropna()
    item_bytes = octet_length("item_id") + octet_length("text") + 1
    n_slices = math.ceil((items.agg(F.sum(item_bytes)).first()[0] or 1) / slice_bytes)
    for slice_id in range(n_slices):
        slice_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(n_slices)) == slice_id
        )
        slice_items = slice_items.distinct().toArrow()
        words = split_words(
            lower_ascii(RaggedArray.from_arrow(slice_items["text"])),
            ALPHANUMERIC_CLASSES,
        )
        distinct_words, word_indices = words.spellings.distinct()
        fields = (
            slice_items["item_id"],
            distinct_words.to_binary(),
            word_indices,
            words.offsets,
        )
        yield benchmark.sparkSession.sparkContext.broadcast(fields)


def _with_hits(
    rows: DataFrame, text: Column, benchmark: DataFrame, window: int, slice_bytes: int
) -> DataFrame:
    if window < 1:
        raise ValueError("a window needs at least one word")

    def union_field(field: str) -> Column:
        return array_sort(array_union(f"hits.{field}", f"more.{field}")).alias(field)

    longest = greatest("hits.longest_match", "more.longest_match").alias(
        "longest_match"
    )
    merged = struct(
        "hits.n_words", union_field("hit_words"), union_field("item_ids"), longest
    )
    for slice_id, items in enumerate(
        _broadcast_benchmark_slices(benchmark, slice_bytes)
    ):
        hits = map_texts(partial(_find_shard_hits, items, window), text, HITS_SCHEMA)
        if slice_id == 0:
            rows = rows.withColumn("hits", hits)
        else:
            rows = materialize(rows).withColumn("more", hits)
            rows = rows.withColumn("hits", merged).drop("more")
    return rows


def _find_shard_hits(items: Broadcast, window: int, texts: RaggedArray) -> pa.Array:
    shard = _ShardIndex(texts, items)
    text = shard.text
    n_docs = len(texts)
    n_items = max(1, len(shard.items))
    item_indices = shard.items.row_numbers()
    min_lengths = np.minimum(shard.items.lengths, window)[item_indices]

    match_lengths = np.zeros(len(text.values), np.int64)
    doc_item_pairs = [np.empty(0, np.int64)]
    for matches in shard.search():
        occurrences, _ = shard.locate(
            matches, min_lengths[matches.suffixes] <= matches.n_words
        )
        match_lengths[occurrences.values] = matches.n_words
        is_window = min_lengths[matches.suffixes] == matches.n_words
        if is_window.any():
            # Pair each window's distinct documents with its distinct items.
            occurrences, window_ids = shard.locate(matches, is_window)
            doc_keys = sorted_distinct(
                occurrences.row_numbers() * n_docs + text.rows_at(occurrences.values)
            )
            docs_by_window = RaggedArray.of_lengths(
                doc_keys % n_docs, np.bincount(doc_keys // n_docs)
            )
            item_keys = sorted_distinct(
                window_ids * n_items + item_indices[matches.suffixes[is_window]]
            )
            pairs = docs_by_window.take(item_keys // n_items)
            doc_item_pairs.append(
                pairs.values * n_items + np.repeat(item_keys % n_items, pairs.lengths)
            )

    positions = np.arange(len(match_lengths))
    is_hit = np.maximum.accumulate(positions + match_lengths) > positions
    item_ids = [set() for _ in range(n_docs)]
    for pair in sorted_distinct(np.concatenate(doc_item_pairs)).tolist():
        item_ids[pair // n_items].add(shard.item_ids[pair % n_items].as_py())
    fields = {
        "n_words": text.lengths - 1,
        "hit_words": text.with_values(concat_ranges(0, text.lengths))
        .where(is_hit)
        .to_lists(),
        "item_ids": pa.array(map(sorted, item_ids), pa.list_(pa.string())),
        "longest_match": np.maximum.reduceat(match_lengths, text.starts),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _find_longest_shard_matches(
    items: Broadcast, min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.sort_by("doc_id")
        texts = RaggedArray.from_arrow(batch["text"])
        for rows in slice_by_budget(texts.lengths + ROW_OVERHEAD_BYTES, BATCH_BYTES):
            shard = _ShardIndex(texts.slice(rows), items)
            doc_ids = batch["doc_id"][rows]
            # Location keys sort by the first row with the same id, then by word position.
            first_rows = pc.index_in(doc_ids, doc_ids).to_numpy().astype(np.int64)
            location_keys = concat_ranges(first_rows << 32, shard.text.lengths)
            lengths, locations = np.zeros((2, len(shard.items.values)), np.int64)
            for matches in shard.search():
                if matches.n_words >= min_words:
                    occurrences, inverse = shard.locate(
                        matches, matches.starts < matches.ends
                    )
                    earliest = np.minimum.reduceat(
                        location_keys[occurrences.values], occurrences.starts
                    )
                    lengths[matches.suffixes] = matches.n_words
                    locations[matches.suffixes] = earliest[inverse]
            matched = np.flatnonzero(lengths)
            item_indices = shard.items.rows_at(matched)
            columns = {
                "item_id": shard.item_ids.take(item_indices),
                "item_word": matched - shard.items.starts[item_indices],
                "n_words": lengths[matched],
                "doc_id": doc_ids.take(locations[matched] >> 32),
                "doc_word": locations[matched] & 0xFFFFFFFF,
            }
            yield from pa.table(columns).to_batches()


def _select_best_matches(matches: DataFrame) -> DataFrame:
    sort_key = struct(-col("n_words"), id_order(), "doc_word")
    best = min_by(struct("n_words", "doc_id", "doc_word"), sort_key).alias("best")
    keys = ["item_id", "item_word"]
    return matches.groupBy(*keys).agg(best).select(*keys, "best.*")
