"""Test benchmark contamination detection against a brute-force search."""

import random
import re
from os.path import commonprefix

import pytest

from churnlake.llm.decontamination import (
    benchmark_hits,
    drop_contaminated,
    longest_matches,
)
from churnlake.session import create_local_df
from tests.comparison import in_order, collect_sorted
from tests.llm.corpora import (
    documents,
    collect_retained_rows,
    lower,
    make_edge_case_corpus,
    generate_text,
    rank,
    with_conflicting_columns,
)

ROWS = make_edge_case_corpus(seed=3)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def items() -> list[tuple]:
    rng, texts = random.Random(0), []
    for n_words in (1, 2, 9, 10, 11, 25, 25, 40):
        source = words(rng.choice([text for _, text in ROWS if len(words(text)) > 45]))
        pos = rng.randrange(len(source) - n_words)
        texts.append(", ".join(source[pos : pos + n_words]).replace("ta", "TA"))
    texts += [
        f"{generate_text(rng, 4)} {texts[-1]} unseen",
        "la " * 30,
        "unseen",
        "",
        "?!",
        None,
    ]
    return [*enumerate(texts, start=2), (10, texts[4]), (2, texts[0]), (None, texts[5])]


def benchmark(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "item_id long, text string")
    )


def find_maximal_matches(text: str | None, item_words: list[str]):
    """Yield ``(item position, document position, length)`` for each right-maximal match."""
    doc_words, positions = words(text), {}
    for pos, word in enumerate(doc_words):
        positions.setdefault(word, []).append(pos)
    for start, word in enumerate(item_words):
        for pos in positions.get(word, []):
            yield start, pos, len(
                commonprefix(
                    [item_words[start:], doc_words[pos : pos + len(item_words)]]
                )
            )


def expected_hits(benchmark_items: list[tuple]) -> list[tuple]:
    results = []
    for doc_id, text in ROWS:
        hit_positions = set()
        matched_ids = set()
        max_length = 0
        for item_id, item in benchmark_items:
            for _, pos, length in find_maximal_matches(text, words(item)):
                if length >= min(10, len(words(item))):
                    hit_positions |= set(range(pos, pos + length))
                    matched_ids.add("" if item_id is None else str(item_id))
                    max_length = max(max_length, length)
        results.append(
            (
                doc_id,
                len(words(text)),
                sorted(hit_positions),
                sorted(matched_ids),
                max_length,
            )
        )
    return results


@pytest.mark.parametrize("slice_bytes", [1 << 20, 700])
def test_hits_match_brute_force_with_single_or_multiple_broadcasts(spark, slice_bytes):
    docs = documents(spark, ROWS)
    benchmark_df = benchmark(spark, items())
    expected = expected_hits(items())
    assert collect_sorted(
        benchmark_hits(docs, benchmark_df, slice_bytes=slice_bytes)
    ) == in_order(expected)
    clean_rows = [row for row, hits in zip(ROWS, expected) if not hits[2]]
    assert 0 < len(clean_rows) < len(ROWS)
    retained_df = drop_contaminated(docs, benchmark_df, slice_bytes=slice_bytes)
    assert collect_retained_rows(retained_df) == sorted(clean_rows, key=repr)


def test_returns_first_occurrence_of_longest_match_per_suffix(spark):
    best = {}
    for item_id, item in items():
        for doc_id, text in ROWS:
            for start, pos, length in find_maximal_matches(text, words(item)):
                key = ("" if item_id is None else str(item_id), start)
                result = ((-length, rank(doc_id), pos), doc_id)
                best[key] = min(
                    result, best.get(key, result), key=lambda match: match[0]
                )
    expected = [
        (*key, -n, doc_id, pos)
        for key, ((n, _, pos), doc_id) in best.items()
        if -n >= 2
    ]
    docs = documents(spark, ROWS)
    benchmark_df = benchmark(spark, items())
    result = longest_matches(docs, benchmark_df, min_words=2, slice_bytes=1000)
    assert collect_sorted(result) == in_order(expected)


def test_matches_do_not_cross_document_boundaries(spark):
    docs = documents(
        spark, [(1, "one two"), (2, "three"), (3, "One, two-three!")]
    ).coalesce(1)
    hits = benchmark_hits(docs, benchmark(spark, [(7, "one two three")]))
    assert collect_sorted(hits) == [
        (1, 2, [], [], 0),
        (2, 1, [], [], 0),
        (3, 3, [0, 1, 2], ["7"], 3),
    ]


def test_handles_empty_inputs(spark):
    empty_benchmark = benchmark(spark, [])
    nonempty_benchmark = benchmark(spark, [(1, "a")])
    assert collect_retained_rows(
        drop_contaminated(documents(spark, [(1, "a")]), empty_benchmark)
    ) == [(1, "a")]
    assert (
        longest_matches(documents(spark, [(1, "a")]), empty_benchmark).collect() == []
    )
    for operator in (benchmark_hits, drop_contaminated, longest_matches):
        assert operator(documents(spark, []), nonempty_benchmark).collect() == []
