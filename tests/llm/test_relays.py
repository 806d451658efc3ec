"""Compare lookups routed through relays, as used for large corpora, with direct lookups."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from churnlake.llm import bpe
from churnlake.llm.blocks import FAN_OUT_CONFIG_KEY, BlockedCorpus
from churnlake.llm.jaccard import near_duplicates
from churnlake.llm.lm_scoring import cross_entropy_difference
from churnlake.llm.lookups import totals
from churnlake.llm.messages import build_messages, unpack_entries
from churnlake.llm.queries import TOKENIZER_FILE
from churnlake.llm.substring_dedup import remove_repeated_words
from churnlake.llm.suffix_dedup import remove_repeated_bytes
from churnlake.llm.texts import ROW_OVERHEAD_BYTES
from churnlake.session import changed_settings
from tests.llm.corpora import documents, make_edge_case_corpus


def scores(docs, **options):
    return cross_entropy_difference(docs, col("doc_id") % 3 == 0, **options)


def token_ids(docs, **options):
    return bpe.encode(docs, bpe.Vocabulary(TOKENIZER_FILE), **options)


@pytest.mark.parametrize(
    "operator",
    [scores, token_ids, near_duplicates, remove_repeated_bytes, remove_repeated_words],
)
def test_relayed_lookups_match_direct_lookups(spark, operator):
    rows = make_edge_case_corpus()
    direct = operator(documents(spark, rows), block_bytes=10_000).collect()
    with changed_settings(spark, {FAN_OUT_CONFIG_KEY: "0"}):
        relayed = operator(documents(spark, rows), block_bytes=10_000).collect()
        assert operator(documents(spark, [])).collect() == []
    assert len(relayed) == len(rows)
    assert sorted(relayed, key=repr) == sorted(direct, key=repr)


@pytest.mark.parametrize("max_fan_out, n_entries", [(64, 64), (63, math.isqrt(64))])
def test_hot_key_reaches_its_partition_once_per_relay(spark, max_fan_out, n_entries):
    count_lookup = totals(np.uint64, "count")

    def resolve(entries):
        n_received = len(entries["key"])
        return count_lookup.resolve(entries) | {
            "heard": np.full(n_received, n_received)
        }

    def build_requests(block):
        key = np.array([2**63], np.uint64)
        return {"route": key, "key": key, "count": np.array([len(block.texts)])}

    lookup = count_lookup._replace(
        answer=count_lookup.answer | {"heard": np.int64}, resolve=resolve
    )
    docs = documents(spark, [(n, "") for n in range(6400)], clashing=False)
    with changed_settings(spark, {FAN_OUT_CONFIG_KEY: str(max_fan_out)}):
        blocks = BlockedCorpus(docs, block_bytes=100 * ROW_OVERHEAD_BYTES)
    lookup_result = blocks.ask(lookup, build_requests)
    result = blocks.apply(
        lambda _, responses: responses, "count float, heard long", given=[lookup_result]
    )
    assert result.collect() == [(6400, n_entries)] * 64


def test_merged_counts_can_exceed_32_bits_and_short_keys_stay_in_their_partitions():
    lookup = totals(np.uint32, "count")
    entries = {
        "key": np.array([7, 7]),
        "count": np.array([2**31, 1]),
        "to": np.array([0, 1]),
    }
    requests = (
        build_messages(n, np.zeros(2), entries, lookup.relayed_question)
        for n in range(4)
    )
    messages = pa.concat_tables(map(pa.table, requests))
    forwarded = lookup.forward(messages)
    assert forwarded["part"].to_pylist() == [0, 1]
    replies = [
        lookup.behind_relays().reply(forwarded.slice(partition, 1))
        for partition in (1, 0)
    ]
    responses, _ = unpack_entries(
        lookup.hand_back(messages, pa.concat_tables(replies)), lookup.answer
    )
    assert responses["count"].tolist() == [2**33, 4] * 4
