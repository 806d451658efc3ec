"""Corpus-wide lookups requested by document blocks, and the tasks that serve them.

Each partition (``part``) receives all requests for its subset of the keys. In a large corpus,
requests are routed through *relays*. A relay connects a group of blocks to a group of partitions
and deduplicates requests across its blocks. This keeps messages large and limits fan-in, so that no
task receives messages from every block.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from churnlake.llm.arrays import invert_permutation, factorize
from churnlake.llm.messages import (
    Entries,
    Layout,
    build_messages,
    build_replies,
    unpack_entries,
)


class MergedRequests(NamedTuple):
    """Deduplicated requests (``questions``). ``spread`` maps their responses back to the originals."""

    questions: Entries
    spread: Callable[[Entries], Entries]


class Lookup(NamedTuple):
    """The request (``question``) and response (``answer``) layouts of a lookup, and its handlers.

    ``resolve`` takes all requests for one partition and returns responses in the same order.

    ``merge`` combines requests at a relay. Its entries have an extra column ``to``, the destination
    partition, which it must preserve. ``widened`` lists the columns that need a wider type after
    merging.
    """

    question: Layout
    answer: Layout
    resolve: Callable[[Entries], Entries]
    merge: Callable[[Entries], MergedRequests]
    widened: Layout = {}

    @property
    def relayed_question(self) -> Layout:
        return self.question | {"to": np.uint32}

    def behind_relays(self) -> "Lookup":
        return self._replace(question=self.question | self.widened)

    def reply(self, messages: pa.Table) -> pa.Table:
        """Resolve a partition's request messages and return the replies."""
        entries, bounds = unpack_entries(messages, self.question)
        return build_replies(messages, self.resolve(entries), self.answer, bounds)

    def forward(self, messages: pa.Table) -> pa.Table:
        """Merge the requests from a relay's blocks into messages for its partitions."""
        entries, _ = unpack_entries(messages.sort_by("block"), self.relayed_question)
        requests = self.merge(entries).questions
        requests = take(requests, np.argsort(requests["to"], kind="stable"))
        relay_id = messages["part"][0].as_py()
        layout = self.behind_relays().question
        return pa.table(build_messages(relay_id, requests["to"], requests, layout))

    def hand_back(self, messages: pa.Table, partition_replies: pa.Table) -> pa.Table:
        """Build a relay's replies to the messages it forwarded, using its partitions' replies."""
        messages = messages.sort_by("block")
        entries, bounds = unpack_entries(messages, self.relayed_question)
        merged = self.merge(entries)
        responses, _ = unpack_entries(partition_replies.sort_by("part"), self.answer)
        responses = take(
            responses,
            invert_permutation(np.argsort(merged.questions["to"], kind="stable")),
        )
        return build_replies(messages, merged.spread(responses), self.answer, bounds)


def take(entries: Entries, rows: np.ndarray) -> Entries:
    return {name: column.take(rows) for name, column in entries.items()}


def deduplicate_requests(entries: Entries, codes: np.ndarray) -> MergedRequests:
    """Deduplicate entries by ``codes``. Entries with the same code get the same response."""
    _, first_indices = np.unique(codes, return_index=True)
    return MergedRequests(take(entries, first_indices), partial(take, rows=codes))


def totals(key_type: type, *count_columns: str) -> Lookup:
    """Build a lookup that sums ``count_columns`` by ``key`` across all blocks.

    The sums are returned as float32, so they are accurate to seven significant digits.
    """

    def sum_counts(entries: Entries, codes: np.ndarray) -> Entries:
        return {name: np.bincount(codes, entries[name]) for name in count_columns}

    def resolve(entries: Entries) -> Entries:
        _, codes = factorize(entries["key"])
        return take(sum_counts(entries, codes), codes)

    def merge(entries: Entries) -> MergedRequests:
        # A truncated key is only meaningful within its partition, so group by destination too.
        _, codes = factorize((factorize(entries["key"])[1] << 32) + entries["to"])
        requests, expand_responses = deduplicate_requests(entries, codes)
        return MergedRequests(requests | sum_counts(entries, codes), expand_responses)

    request_layout = {"key": key_type} | dict.fromkeys(count_columns, np.uint32)
    response_layout = dict.fromkeys(count_columns, np.float32)
    widened = dict.fromkeys(count_columns, np.uint64)
    return Lookup(request_layout, response_layout, resolve, merge, widened)
