"""Compare byte- and word-level substring deduplication with a brute-force sliding-window reference."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from churnlake.llm import passages
from churnlake.llm.arrays import RaggedArray, factorize
from churnlake.llm.substring_dedup import remove_repeated_words
from churnlake.llm.suffix_dedup import remove_repeated_bytes
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    documents,
    make_edge_case_corpus,
    generate_text,
    rank,
    words_of,
)


def brute_force_repeats(
    rows, tokenize, join, length: int, within_document: bool
) -> list[tuple]:
    def iter_windows(doc_id, symbols):
        for offset in range(len(symbols) - length + 1):
            yield offset, tuple(symbols[offset : offset + length]), (
                rank(doc_id),
                offset * within_document,
            )

    first_seen, results = {}, []
    for doc_id, text in rows:
        for _, window, position in iter_windows(doc_id, tokenize(text)):
            first_seen[window] = min(position, first_seen.get(window, position))
    for doc_id, text in rows:
        symbols = tokenize(text)
        removed = [False] * len(symbols)
        for offset, window, position in iter_windows(doc_id, symbols):
            if first_seen[window] < position:
                removed[offset : offset + length] = [True] * length
        spans = [match.span() for match in re.finditer(b"\1+", bytes(removed))]
        deduped_text = join(
            [symbol for symbol, is_removed in zip(symbols, removed) if not is_removed]
        )
        results.append((doc_id, len(symbols), sum(removed), spans, deduped_text))
    return sorted(results, key=repr)


def outcome(result_df) -> list[tuple]:
    rows = (
        (*row[:3], list(map(tuple, row.spans)), row.kept) for row in result_df.collect()
    )
    return sorted(rows, key=repr)


def utf8(text: str | None) -> bytes:
    return (text or "").encode()


# Small block sizes turn many anchors into hot keys.
@pytest.mark.parametrize(
    "length, block_bytes", [(50, 10**7), (50, 6000), (7, 30_000), (1, 10**5)]
)
def test_byte_dedup_matches_brute_force(spark, length, block_bytes):
    rows = make_edge_case_corpus(seed=length)
    result = remove_repeated_bytes(documents(spark, rows), length, block_bytes)
    assert outcome(result) == brute_force_repeats(
        rows, utf8, bytes, length, within_document=False
    )


@pytest.mark.parametrize(
    "length, block_bytes", [(20, 10**7), (20, 6000), (4, 30_000), (1, 10**5)]
)
def test_word_dedup_matches_brute_force(spark, length, block_bytes):
    rows = make_edge_case_corpus(seed=length)
    result = remove_repeated_words(documents(spark, rows), length, block_bytes)
    assert outcome(result) == brute_force_repeats(
        rows, words_of, " ".join, length, within_document=True
    )


def test_matches_respect_document_boundaries_and_use_original_text(spark):
    rows = [(1, "abc"), (2, "def"), (3, "abcdef"), (4, "xbcdey cdef"), (5, "xbcd")]
    assert outcome(remove_repeated_bytes(documents(spark, rows), min_length=4)) == [
        (1, 3, 0, [], b"abc"),
        (2, 3, 0, [], b"def"),
        (3, 6, 0, [], b"abcdef"),
        (4, 11, 8, [(1, 5), (7, 11)], b"xy "),
        (5, 4, 4, [(0, 4)], b""),
    ]


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_words])
def test_handles_empty_input_and_null_text(spark, operator):
    assert operator(documents(spark, [])).collect() == []
    (row,) = operator(documents(spark, [(1, None)])).collect()
    assert (*row[:4], len(row.kept)) == (1, 0, 0, [], 0)


def test_three_passes_reuse_one_text_shuffle(spark):
    result = remove_repeated_bytes(documents(spark, [(1, "a")], clashing=False))
    result.collect()
    assert (
        get_physical_plan(result)
        .split("== Initial Plan ==")[0]
        .count("ArrowEvalPython")
        == 1
    )


def test_hot_anchor_passages_are_spread_across_shards():
    rng = random.Random(0)
    shared_line = " a line that all texts share "
    texts = [
        generate_text(rng, 9) + shared_line + generate_text(rng, 9) for _ in range(400)
    ]
    symbols = RaggedArray.from_arrow(pa.array(texts))
    ids = np.arange(len(texts))
    strategy = passages.RepeatSearchStrategy(None, np.uint8, 50, 12, False, None, 1000)
    counts = np.bincount(
        factorize(passages._extract_passages(symbols, ids, strategy).anchor)[1]
    )

    def max_group_size(hot_threshold: int) -> int:
        outgoing, _ = passages._select_outgoing_passages(
            symbols, ids, counts, hot_threshold, strategy
        )
        return np.bincount(factorize(outgoing.anchor)[1]).max()

    assert max_group_size(hot_threshold=10**6) > 100
    assert max_group_size(hot_threshold=20) <= 20
