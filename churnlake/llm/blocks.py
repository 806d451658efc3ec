"""Join the words of a corpus to corpus-wide lookup results without shuffling one row per word.

Documents are compressed and shuffled once into blocks of a few megabytes. Each block sends one
request per *distinct* key, so even the most frequent key costs one entry per block. All entries
for a key are routed to the same lookup partition (``part``), which computes the responses, and a
cogroup joins the responses back to the blocks. The entries exchanged between one block and one
partition are batched into a single row.

With more blocks than ``spark.churnlake.maxFanOut``, those rows would be tiny, and the partition of
a hot key would receive an entry from every block. Entries are then routed through a relay stage,
which limits each task's fan-in to the square root of the number of blocks. The results are the same.

Block assignment depends only on a document's id and text. Duplicates and hot sources are therefore
distributed evenly, and a retried task sees the same documents in the same order.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from churnlake.llm.arrays import RaggedArray, release_memory
from churnlake.llm.lookups import Lookup
from churnlake.llm.messages import (
    Entries,
    Layout,
    build_messages,
    message_schema,
    unpack_entries,
)
from churnlake.llm.texts import MAX_DOC_ID, ROW_OVERHEAD_BYTES, map_texts

BLOCK_BYTES = 8 << 20

# A small corpus is split into smaller blocks, down to this size, so that every core gets a block.
MIN_BLOCK_BYTES = 256 << 10

FAN_OUT_CONFIG_KEY = "spark.churnlake.maxFanOut"
DEFAULT_FAN_OUT = 16_384


class Block(NamedTuple):
    """The text bytes and remaining columns of a block's documents, sorted by id."""

    texts: RaggedArray
    columns: pa.Table

    @property
    def id_order(self) -> np.ndarray:
        return self.columns["doc_id"].fill_null(MAX_DOC_ID).to_numpy()


class LookupResponses(NamedTuple):
    rows: DataFrame
    layout: Layout


def text_bytes() -> Column:
    """Return a document's size within a block in bytes, including row overhead."""
    return octet_length("text") + ROW_OVERHEAD_BYTES


class BlockedCorpus:
    """A corpus hash-partitioned into blocks of about ``block_bytes`` of text.

    ``docs`` has ``doc_id``, ``text`` and any small columns needed when processing the blocks. If
    ``content`` is provided, it is stored instead of the text. Passing ``total_bytes``, the sum of
    the documents' ``text_bytes``, avoids an extra scan.
    """

    def __init__(
        self,
        docs: DataFrame,
        block_bytes: int = BLOCK_BYTES,
        content: Column | None = None,
        total_bytes: int | None = None,
    ):
        total_bytes = total_bytes or docs.agg(F.sum(text_bytes())).first()[0] or 1
        min_blocks = math.ceil(total_bytes / block_bytes)
        max_tasks = max(min_blocks, math.ceil(total_bytes / MIN_BLOCK_BYTES))
        conf = docs.sparkSession.conf
        self._max_fan_out = int(conf.get(FAN_OUT_CONFIG_KEY, str(DEFAULT_FAN_OUT)))
        self._n_tasks = min(max_tasks, int(conf.get("spark.sql.shuffle.partitions")))
        self._n_blocks = math.ceil(min_blocks / self._n_tasks) * self._n_tasks
        block_id = pmod(xxhash64("doc_id", "text"), lit(self._n_blocks)).cast("int")
        compressed = map_texts(
            _compress_texts, col("text") if content is None else content, "binary"
        )
        self._blocks = self._grouped(
            docs.withColumns({"block": block_id, "text": compressed}), "block"
        )

    def apply(
        self,
        func: Callable[..., Mapping],
        schema: str,
        given: Sequence[LookupResponses] = (),
    ) -> DataFrame:
        """Apply ``func(block, *responses)`` to each block and return its columns as a DataFrame."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        layouts = [responses.layout for responses in given]

        def apply_to_block(documents: pa.Table) -> pa.Table:
            return _table(func(_decode_block(documents)), arrow_schema)

        def apply_with_responses(documents: pa.Table, messages: pa.Table) -> pa.Table:
            responses = [
                unpack_entries(
                    messages.filter(pc.equal(messages["lookup"], n)).sort_by("part"),
                    layout,
                )[0]
                for n, layout in enumerate(layouts)
            ]
            return _table(func(_decode_block(documents), *responses), arrow_schema)

        if not given:
            return self._blocks.applyInArrow(apply_to_block, schema)
        tagged = (
            responses.rows.withColumn("lookup", lit(n))
            for n, responses in enumerate(given)
        )
        messages = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged
        )
        cogrouped = self._blocks.cogroup(self._grouped(messages, "block"))
        return cogrouped.applyInArrow(apply_with_responses, schema)

    def ask(
        self,
        lookup: Lookup,
        build_requests: Callable[..., Entries],
        given: Sequence[LookupResponses] = (),
    ) -> LookupResponses:
        """Run ``lookup`` on the entries ``build_requests(block, *responses)`` returns per block.

        The entries must be sorted by an additional ``route`` column, a 64-bit hash; entries with
        the same route go to the same partition. Each block receives its responses in request order.
        """
        n_partitions = self._n_blocks
        is_relayed = self._n_blocks > self._max_fan_out
        layout = lookup.relayed_question if is_relayed else lookup.question
        # Each relay connects this many consecutive blocks to as many consecutive partitions.
        span = math.isqrt(n_partitions - 1) + 1

        def route_requests(block: Block, *responses: Entries) -> Mapping:
            entries = build_requests(block, *responses)
            sender = block.columns["block"][0].as_py()
            partition_ids = ((entries["route"] >> 32) * n_partitions >> 32).astype(
                np.int32
            )
            receivers = (
                sender // span * span + partition_ids // span
                if is_relayed
                else partition_ids
            )
            return build_messages(
                sender, receivers, entries | {"to": partition_ids}, layout
            )

        requests = self._grouped(
            self.apply(route_requests, message_schema(layout), given), "part"
        )
        handle_requests = self._relay if is_relayed else self._answer
        return LookupResponses(handle_requests(lookup, requests), lookup.answer)

    def _answer(self, lookup: Lookup, partitions: GroupedData) -> DataFrame:
        return partitions.applyInArrow(
            lambda requests: lookup.reply(requests), message_schema(lookup.answer)
        )

    def _relay(self, lookup: Lookup, relays: GroupedData) -> DataFrame:
        """Run a lookup via relays, which act as partitions to blocks and as blocks to partitions."""
        merged_lookup = lookup.behind_relays()
        forwarded = relays.applyInArrow(
            lambda requests: lookup.forward(requests),
            message_schema(merged_lookup.question),
        )
        responses_df = self._answer(merged_lookup, self._grouped(forwarded, "part"))
        return relays.cogroup(self._grouped(responses_df, "block")).applyInArrow(
            lambda requests, responses: lookup.hand_back(requests, responses),
            message_schema(lookup.answer),
        )

    def _grouped(self, rows: DataFrame, partition_col: str) -> GroupedData:
        return rows.repartitionById(self._n_tasks, partition_col).groupBy(partition_col)


def _compress_texts(texts: RaggedArray) -> pa.Array:
    compress = zstandard.ZstdCompressor().compress
    return pa.array(map(compress, texts.to_binary().to_pylist()), pa.binary())


def _decode_block(documents: pa.Table) -> Block:
    other_cols = [name for name in documents.column_names if name != "doc_id"]
    documents = documents.sort_by(
        [(name, "ascending") for name in ("doc_id", *other_cols)]
    )
    texts = list(
        map(zstandard.ZstdDecompressor().decompress, documents["text"].to_pylist())
    )
    data = np.frombuffer(b"".join(texts), np.uint8)
    return Block(
        RaggedArray.of_lengths(data, list(map(len, texts))),
        documents.drop_columns("text"),
    )


def _table(columns: Mapping, schema: pa.Schema) -> pa.Table:
    release_memory()
    return pa.table({name: columns[name] for name in schema.names}).cast(schema)
