"""Test exact and near-duplicate detection against brute-force pairwise comparison."""

import random
from fractions import Fraction
from hashlib import sha256

import pytest
from pyspark.sql.functions import length

from churnlake.llm import jaccard
from churnlake.llm.exact_dedup import drop_exact_copies, exact_copies, md5_bytes
from churnlake.llm.jaccard import drop_near_duplicates, near_duplicates
from tests.comparison import in_order, collect_sorted
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    collect_retained_rows,
    lower,
    make_edge_case_corpus,
    generate_text,
    rank,
    words_of,
)


def colliding_hash(content):
    return (length(content) % 2).cast("string").cast("binary")


def expected_exact_duplicates(
    rows, ignore_case: bool, keep_largest: bool
) -> list[tuple]:
    contents = [lower(text) if ignore_case else text or "" for _, text in rows]
    results = []
    for (doc_id, _), content in zip(rows, contents):
        ids = [
            other_id
            for (other_id, _), other_content in zip(rows, contents)
            if other_content == content
        ]
        keep_id = (max if keep_largest else min)(
            (i for i in ids if i is not None), default=None
        )
        digest = sha256(content.encode()).hexdigest()
        results.append((doc_id, keep_id, len(ids), doc_id == keep_id, digest))
    return in_order(results)


@pytest.mark.parametrize(
    "options",
    [(False, False, md5_bytes), (True, True, md5_bytes), (True, False, colliding_hash)],
)
def test_exact_dedup_matches_brute_force(spark, options):
    rows = make_edge_case_corpus()
    docs = documents(spark, rows)
    expected = expected_exact_duplicates(rows, *options[:2])
    assert collect_sorted(exact_copies(docs, *options)) == expected
    retained = collect_retained_rows(drop_exact_copies(docs, *options))
    assert set(retained) <= set(rows)
    groups = {
        (keep_id, keep_id, 1, True, digest) for _, keep_id, _, _, digest in expected
    }
    assert expected_exact_duplicates(retained, *options[:2]) == in_order(groups)


def test_ignore_case_applies_only_to_ascii(spark):
    docs = documents(spark, enumerate(["Añ", "añ", "aÑ", "añ "]))
    assert [row[1] for row in collect_sorted(exact_copies(docs, ignore_case=True))] == [
        0,
        0,
        2,
        3,
    ]


def test_exact_dedup_handles_skew_without_broadcast(spark, no_broadcasts):
    rows = [(n, "hot" if n % 3 else str(n // 6)) for n in range(900)]
    assert collect_sorted(
        exact_copies(documents(spark, rows))
    ) == expected_exact_duplicates(rows, False, False)


def expected_near_duplicates(
    rows, threshold: str, width: int
) -> tuple[list[tuple], set[frozenset]]:
    """Return the expected rows and the connected components as sets of row indices."""
    shingles = []
    for _, text in rows:
        words = words_of(lower(text))
        starts = range(max(1, len(words) - width + 1) if words else 0)
        shingles.append({tuple(words[pos : pos + width]) for pos in starts})
    min_similarity = Fraction(threshold)

    def is_similar(a: set, b: set) -> bool:
        overlap = len(a & b)
        return overlap > 0 and overlap >= min_similarity * (len(a) + len(b) - overlap)

    neighbors = [
        {j for j, b in enumerate(shingles) if is_similar(a, b)} - {i}
        for i, a in enumerate(shingles)
    ]
    results, components = [], set()
    for i, (doc_id, _) in enumerate(rows):
        visited = frontier = {i}
        while frontier := set().union(*(neighbors[j] for j in frontier)) - visited:
            visited = visited | frontier
        min_id = min((rows[j][0] for j in visited), key=rank)
        results.append((doc_id, len(shingles[i]), min_id, len(neighbors[i])))
        components.add(frozenset(visited))
    return in_order(results), components


@pytest.mark.parametrize(
    "threshold, width, band_rows, block_bytes",
    [("0.8", 5, 1024, 8 << 20), ("0.5", 2, 4, 20_000), ("1", 1, 2, 50_000)],
)
def test_near_duplicates_match_brute_force(
    spark, threshold, width, band_rows, block_bytes
):
    rows = make_edge_case_corpus(seed=width)
    docs = documents(spark, rows)
    result = near_duplicates(docs, float(threshold), width, band_rows, block_bytes)
    assert collect_sorted(result) == expected_near_duplicates(rows, threshold, width)[0]


def make_skewed_group_and_chain() -> list[tuple]:
    rng = random.Random(1)
    original = generate_text(rng, 100)
    chain = generate_text(rng, 400).split()
    texts = [apply_random_edits(rng, original, rng.randrange(4)) for _ in range(150)]
    texts += [" ".join(chain[pos : pos + 100]) for pos in range(0, 300, 10)]
    return list(zip(rng.sample(range(1000, 2000), len(texts)), texts))


def test_near_duplicates_handle_skew_and_long_chain_without_broadcast(
    spark, no_broadcasts
):
    rows = make_skewed_group_and_chain()
    result = near_duplicates(documents(spark, rows), band_rows=32, block_bytes=30_000)
    assert collect_sorted(result) == expected_near_duplicates(rows, "0.8", 5)[0]


def test_components_unchanged_when_count_links_is_disabled(spark):
    rows = make_edge_case_corpus(seed=3) + make_skewed_group_and_chain()
    result = near_duplicates(documents(spark, rows), band_rows=8, count_links=False)
    assert collect_sorted(result) == [
        row[:3] for row in expected_near_duplicates(rows, "0.8", 5)[0]
    ]


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g h i"),
        (2, "A b c d e f g h"),
        (3, "b c d e f g h"),
        (4, "a b"),
    ]
    assert collect_sorted(near_duplicates(documents(spark, rows))) == [
        (1, 5, 1, 1),
        (2, 4, 1, 1),
        (3, 3, 3, 0),
        (4, 1, 4, 0),
    ]


def test_keeps_one_row_per_component(spark):
    rows = make_edge_case_corpus(seed=2) + make_skewed_group_and_chain()
    retained = collect_retained_rows(
        drop_near_duplicates(documents(spark, rows), band_rows=8)
    )
    _, components = expected_near_duplicates(rows, "0.8", 5)
    min_ids = [min((rows[j][0] for j in members), key=rank) for members in components]
    assert sorted((doc_id for doc_id, _ in retained), key=rank) == sorted(
        min_ids, key=rank
    )
    assert all(any(rows[j] in retained for j in members) for members in components)


@pytest.fixture
def tile_rows(monkeypatch):
    """Return a callable that counts the output rows of all tile multiplications so far."""
    products, original = [], jaccard._multiply

    def multiply_spy(*args):
        products.append(original(*args))
        return products[-1]

    monkeypatch.setattr(jaccard, "_multiply", multiply_spy)
    return lambda: sum(df.count() for df in products)


def test_tile_output_is_linear_when_deduplicating_skewed_group(spark, tile_rows):
    text = generate_text(random.Random(0), 60)
    docs = documents(spark, [(n, f"{n % 25} {text} {n // 25}") for n in range(600)])
    assert collect_retained_rows(drop_near_duplicates(docs, band_rows=20)) == [
        (0, f"0 {text} 0")
    ]
    assert 600 <= tile_rows() <= 3 * 600


def test_counts_links_for_templated_texts_without_pairwise_product(spark, tile_rows):
    text = generate_text(random.Random(0), 60)
    docs = documents(spark, [(n, f"{text} {n}") for n in range(600)] + [(600, text)])
    assert collect_sorted(near_duplicates(docs)) == [
        (n, 56 + (n < 600), 0, 600) for n in range(601)
    ]
    assert tile_rows() == 2


@pytest.mark.parametrize(
    "operator", [exact_copies, drop_exact_copies, near_duplicates, drop_near_duplicates]
)
def test_handles_empty_input(spark, operator):
    assert operator(documents(spark, [])).collect() == []
