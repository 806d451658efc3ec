"""Test BPE encoding and decoding against the ``tokenizers`` library applied to whole texts."""

import random

import pytest
from tokenizers import Tokenizer

from churnlake.llm import bpe
from churnlake.llm.queries import TOKENIZER_FILE
from churnlake.session import changed_settings, create_local_df
from tests.comparison import in_order, get_physical_plan, collect_sorted
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    make_edge_case_corpus,
    with_conflicting_columns,
)

# Contractions, whitespace variants, special tokens, and letters newer than the JVM's Unicode version.
FRAGMENTS = [
    *"a Z 1 ² Ⅷ ' 's 'S 'll 're . é é 漢 \U0001f600 <|endoftext|> <|endoftext \x00 \x1c".split(
        " "
    ),
    *" \n\t\r\x0b\x85\xa0᠎  ​﻿",
    *[
        "  ",
        "ࡰ",
        "\U00011f04",
        "\U00011f50",
        "\U00031350",
        "\U00010d4a",
        "\U0010ffff",
        "͸",
    ],
]


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary(TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(vocabulary) -> Tokenizer:
    return Tokenizer.from_str(vocabulary.definition)


def test_encode_matches_reference_and_round_trips(spark, vocabulary, library):
    rng = random.Random(0)
    rows = make_edge_case_corpus() + [
        (n, "".join(rng.choices(FRAGMENTS, k=n % 60))) for n in range(600)
    ]
    encoded = bpe.encode(documents(spark, rows), vocabulary, block_bytes=100_000)
    expected = [
        (n, library.encode(text or "", add_special_tokens=False).ids)
        for n, text in rows
    ]
    assert collect_sorted(encoded) == in_order(expected)
    assert collect_sorted(bpe.decode(encoded, vocabulary)) == in_order(
        (n, t or "") for n, t in rows
    )


def test_decode_matches_reference_for_arbitrary_ids_across_batches(
    spark, vocabulary, library
):
    rng = random.Random(1)
    candidate_ids = [*range(300), *range(50_250, 50_260)]
    rows = [(n, rng.choices(candidate_ids, k=n % 23)) for n in range(100)] + [
        (100, None),
        (101, [None]),
    ]
    encoded = create_local_df(spark, rows, "doc_id long, ids array<int>")
    with changed_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        decoded = collect_sorted(bpe.decode(encoded, vocabulary))
    non_null_ids = [
        (n, [token_id for token_id in ids or [] if token_id is not None])
        for n, ids in rows
    ]
    assert decoded == [
        (n, library.decode(ids, skip_special_tokens=False)) for n, ids in non_null_ids
    ]


def test_decode_preserves_other_columns_without_shuffle(
    spark, vocabulary, no_broadcasts
):
    ids_df = create_local_df(spark, [([64, 65],)], "ids array<int>")
    assert bpe.decode(ids_df, vocabulary).collect() == [("ab",)]
    wide_df = with_conflicting_columns(ids_df.withColumnRenamed("ids", "text")).drop(
        "ids"
    )
    decoded = bpe.decode(wide_df.withColumn("ids", wide_df["text"]), vocabulary)
    assert "partitioning" not in get_physical_plan(decoded)
    assert decoded.collect() == [
        (*(name for name in CONFLICTING_COLUMN_NAMES if name != "ids"), "ab")
    ]


def test_handles_empty_input_and_null_text(spark, vocabulary):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )
    assert bpe.encode(documents(spark, [(1, None)]), vocabulary).collect() == [(1, [])]


def test_rejects_unsupported_pre_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        bpe.Vocabulary("word_bpe_49k.json")
