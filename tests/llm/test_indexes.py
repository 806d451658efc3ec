"""The structures that tasks build, against their definitions."""

import re
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from churnlake.llm import jaccard
from churnlake.llm.arrays import (
    RaggedArray,
    concat_ranges,
    slice_by_budget,
    rolling_hashes,
)
from churnlake.llm.fm_index import FMIndex, WaveletTree
from churnlake.llm.suffix_dedup import compute_bounded_lcp
from churnlake.llm.suffixes import joined, build_suffix_array
from churnlake.llm.texts import NON_WHITESPACE_CLASSES, split_words

fast_settings = settings(max_examples=60, deadline=None)
symbol_rows = st.lists(st.lists(st.integers(0, 3), max_size=30), min_size=1, max_size=6)


def make_ragged(rows: list[list[int]]) -> RaggedArray:
    return RaggedArray.of_lengths(
        np.array(sum(rows, []), np.int64), [len(row) for row in rows]
    )


@fast_settings
@given(st.lists(st.none() | st.text(" \n\x00añ", max_size=40)))
def test_words_never_cross_texts_and_equal_words_hash_alike(texts):
    words = split_words(
        RaggedArray.from_arrow(pa.array(texts, pa.string())), NON_WHITESPACE_CLASSES
    )
    spellings = words.spellings.to_binary().to_pylist()
    found = [
        spellings[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]
    assert found == [re.findall(rb"\S+", (text or "").encode()) for text in texts]
    hashes = words.hashes().values.tolist()
    assert len(set(zip(spellings, hashes))) == len(set(spellings)) == len(set(hashes))


@fast_settings
@given(st.lists(st.integers(0, 1), max_size=80), st.integers(1, 30))
def test_window_hashes_tell_windows_apart(symbols, width):
    windows = [
        tuple(symbols[at : at + width]) for at in range(len(symbols) - width + 1)
    ]
    hashes = rolling_hashes(np.array(symbols, np.uint8), width).tolist()
    assert len(hashes) == len(windows)
    assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))


def test_slices_keep_to_their_budget_but_lose_nothing():
    assert list(slice_by_budget(np.array([2, 3, 9, 1, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


@fast_settings
@given(symbol_rows, st.integers(1, 12))
def test_suffixes_and_their_common_prefixes(rows, limit):
    text = joined(make_ragged(rows * 2)).values
    suffixes = build_suffix_array(text)
    in_order = sorted(text[start:].tolist() for start in range(len(text)))
    assert [text[start:].tolist() for start in suffixes] == in_order
    shared = [
        min(len(commonprefix(pair)), limit) for pair in zip(in_order, in_order[1:])
    ]
    assert compute_bounded_lcp(text[suffixes - 1], limit).tolist() == [0, *shared]


@fast_settings
@given(st.lists(st.integers(0, 40), min_size=1, max_size=200), st.data())
def test_a_wavelet_tree_ranks_and_finds_minima(values, data):
    start = data.draw(st.integers(0, len(values) - 1))
    ends = np.arange(start + 1, len(values) + 1)
    symbol = values[start]
    tree = WaveletTree(np.array(values))
    ranks = tree.rank(np.full(len(ends), symbol), ends)
    assert ranks.tolist() == [values[:end].count(symbol) for end in ends]
    minima = tree.minimum(np.stack([np.full(len(ends), start), ends]))
    assert minima.tolist() == [min(values[start:end]) for end in ends]


@fast_settings
@given(symbol_rows)
def test_matching_statistics_are_the_longest_earlier_matches(rows):
    expected, texts = [], list(map(bytes, rows))
    for number, text in enumerate(texts):
        for end in range(1, len(text) + 1):
            earlier = [*texts[:number], text[: end - 1]]
            found = (
                n
                for n in range(end + 1)
                if any(text[end - n : end] in t for t in earlier)
            )
            expected.append(max(found))
    table = make_ragged(rows)
    origins = 100 * np.arange(len(rows))
    statistics = FMIndex(table, origins).matching_statistics(
        table.values,
        concat_ranges(origins, table.lengths),
        np.repeat(table.starts, table.lengths),
        np.arange(len(table.values)) + 1,
    )
    assert statistics.tolist() == expected


def test_the_sparse_product_counts_overlaps_in_dense_and_sparse_columns(monkeypatch):
    monkeypatch.setattr(jaccard, "CELLS_AT_ONCE", 300)
    random = np.random.default_rng(0)
    sets = [set(random.zipf(1.2, 40).tolist()) for _ in range(150)] + [set()]
    left, right = sets[:70], sets[60:]
    counts = jaccard.count_overlaps(
        make_ragged(list(map(list, left))), make_ragged(list(map(list, right)))
    )
    assert counts.tolist() == [[len(a & b) for b in right] for a in left]
