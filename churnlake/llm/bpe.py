"""Byte-level BPE tokenization using a lookup table of the corpus's distinct words.

BPE merges never cross pre-tokenization word boundaries. Spark therefore splits the texts into
words, each distinct word in the corpus is encoded once, and the token ids are joined back by
position. The word table grows with the corpus and stays partitioned. Only the vocabulary, whose
size is fixed by the tokenizer, is broadcast.
"""

import json
import os
from collections.abc import Iterator
from functools import cache
from itertools import permutations
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    get,
    greatest,
    inline_outer,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructType
from tokenizers import Tokenizer, pre_tokenizers

from churnlake.llm.arrays import RaggedArray, invert_permutation
from churnlake.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus
from churnlake.llm.lookups import Lookup, MergedRequests, deduplicate_requests
from churnlake.llm.messages import Entries
from churnlake.llm.texts import select_doc_columns, split_words

# Words are delimited by a byte that never occurs in valid UTF-8.
WORD_DELIMITER = 0xFF
DELIMITER_BYTE_CLASSES = bytes(b != WORD_DELIMITER for b in range(256))

# The vocabulary maps printable Latin-1 bytes to themselves and the rest to U+0100 and up.
NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_TO_CODE_POINT = {b: b for b in range(256)} | {
    b: 256 + n for n, b in enumerate(NON_PRINTABLE_BYTES)
}
CHAR_TO_BYTE = {chr(code_point): b for b, code_point in BYTE_TO_CODE_POINT.items()}

# Decoding joins this many ids per row, since per-row overhead far exceeds the cost of a lookup.
IDS_PER_ROW = 8

# Unicode assigns letters and numbers only below this code point.
LETTER_CODE_POINT_LIMIT = 0x40000


class Vocabulary:
    """A byte-level BPE tokenizer, loaded from a JSON file in ``directory`` or ``$TOKENIZER_DIR``."""

    def __init__(self, file_name: str, directory: str | None = None):
        path = Path(directory or os.environ["TOKENIZER_DIR"], file_name)
        self.definition = path.read_text(encoding="utf-8")
        config = json.loads(self.definition)
        if not _supports_word_splitting(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        tokens = config["model"]["vocab"] | self.special_ids
        self.pieces = {
            token_id: _token_to_bytes(token) for token, token_id in tokens.items()
        }


def encode(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of the full text for each row of ``docs``.

    No tokens are added, and no truncation or padding is applied. A special token that appears
    literally in a text is encoded as its own id. A null or empty text produces no ids.
    """
    sc = docs.sparkSession.sparkContext
    model = sc.broadcast(Tokenizer.from_str(vocabulary.definition).model)
    special_ids = {
        token.encode(): token_id for token, token_id in vocabulary.special_ids.items()
    }
    id_type = np.min_scalar_type(max(vocabulary.pieces)).type

    def encode_words(entries: Entries) -> Entries:
        words, word_indices = entries["word"].distinct()
        tokenize = model.value.tokenize
        ids = []
        offsets = [0]
        for word in words.to_binary().to_pylist():
            if word in special_ids:
                ids.append(special_ids[word])
            else:
                byte_level_word = word.decode("latin-1").translate(BYTE_TO_CODE_POINT)
                ids += [token.id for token in tokenize(byte_level_word)]
            offsets.append(len(ids))
        return {
            "ids": RaggedArray(np.array(ids, id_type), np.array(offsets)).take(
                word_indices
            )
        }

    def join_ids(block: Block, responses: Entries) -> dict:
        _, word_indices = _build_word_table(block)
        ids_by_word = responses["ids"].take(word_indices.values)
        ids_by_text = RaggedArray(
            ids_by_word.values, ids_by_word.offsets[word_indices.offsets]
        )
        return {"doc_id": block.columns["doc_id"], "ids": ids_by_text.to_lists()}

    words = _pretokenize(col("text"), list(vocabulary.special_ids))
    blocks = BlockedCorpus(select_doc_columns(docs), block_bytes, content=words)
    lookup = Lookup(
        {"word": list[np.uint8]},
        {"ids": list[id_type]},
        encode_words,
        _deduplicate_words,
    )
    encoded = blocks.ask(lookup, lambda block: _build_word_table(block)[0])
    return blocks.apply(join_ids, "doc_id long, ids array<int>", given=[encoded])


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``encoded`` with the ``ids`` column replaced by the decoded ``text``.

    Special tokens are included, null and unknown ids are skipped, and invalid UTF-8 bytes become
    U+FFFD. Null or empty ``ids`` decode to an empty string. An existing ``text`` column is replaced.
    """
    pieces = encoded.sparkSession.createDataFrame(
        pa.table(
            {"id": list(vocabulary.pieces), "piece": list(vocabulary.pieces.values())}
        )
    )
    passthrough_schema = encoded.drop("ids", "text").schema
    passthrough = struct(
        *(col(f"`{name.replace('`', '``')}`") for name in passthrough_schema.names)
    )
    row = passthrough if passthrough_schema.names else lit(True)
    rows = encoded.select(row.alias("row"), coalesce("ids", array()).alias("ids"))
    starts = sequence(lit(1), greatest(size("ids"), lit(1)), lit(IDS_PER_ROW))

    def build_chunk(start: Column) -> Column:
        row_if_first = when(start == 1, col("row")).alias("row")
        return struct(row_if_first, F.slice("ids", start, IDS_PER_ROW).alias("ids"))

    # Broadcast joins keep each text's chunks of ids contiguous and in order, avoiding a shuffle.
    chunks = rows.select(inline_outer(transform(starts, build_chunk)))
    for n in range(IDS_PER_ROW):
        lookup_df = broadcast(pieces.toDF(f"id_{n}", f"piece_{n}"))
        chunks = chunks.join(lookup_df, get("ids", n) == col(f"id_{n}"), "left")
    chunk_bytes = concat(
        *(coalesce(f"piece_{n}", lit(b"")) for n in range(IDS_PER_ROW))
    )
    decoded_chunks = chunks.select("row", chunk_bytes.alias("piece"))
    schema = StructType([decoded_chunks.schema["row"]]).add("text", StringType())
    texts = decoded_chunks.mapInArrow(_concatenate_chunks, schema)
    return (
        texts.select("row.*", "text")
        if passthrough_schema.names
        else texts.select("text")
    )


def _supports_word_splitting(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    return (
        config["model"]["type"] == "BPE"
        and not config["model"].get("dropout")
        and not config["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
        and not any(
            a["content"] in b["content"] for a, b in permutations(added_tokens, 2)
        )
    )


def _token_to_bytes(token: str) -> bytes:
    if CHAR_TO_BYTE.keys() >= set(token):
        return bytes(map(CHAR_TO_BYTE.get, token))
    return token.encode()


def _pretokenize(text: Column, special_tokens: list[str]) -> Column:
    """Insert ``WORD_DELIMITER`` between words, treating each special token as a single word."""
    delimiter = lit(bytes([WORD_DELIMITER])).cast("string")

    def join_words(words: Column) -> Column:
        return call_function("array_join", words, delimiter)

    def delimit_words(segment: Column) -> Column:
        return join_words(regexp_extract_all(segment, lit(_build_word_pattern()), 0))

    if not special_tokens:
        return delimit_words(text)
    special_pattern = "|".join(f"\\Q{token}\\E" for token in special_tokens)
    segments = transform(
        split(text, f"(?<={special_pattern})|(?={special_pattern})"),
        lambda segment: when(segment.isin(special_tokens), segment).otherwise(
            delimit_words(segment)
        ),
    )
    return when(text.rlike(special_pattern), join_words(segments)).otherwise(
        delimit_words(text)
    )


@cache
def _build_word_pattern() -> str:
    """Build the byte-level BPE pre-tokenization regex in Java syntax."""
    letter = _build_char_class("a", "L")
    number = _build_char_class("1", "N")
    space = r"\x09-\x0D\x85\p{Z}"
    return (
        f"'(?:s|t|re|ve|m|ll|d)| ?(?:[{letter}]+|[{number}]+|[^{space}{letter}{number}]+)"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )


def _build_char_class(sample_char: str, category: str) -> str:
    """Build a regex character class for a Unicode category.

    Includes code points that the tokenizer recognizes but an older JVM treats as unassigned.
    """
    pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    ranges = "".join(
        f"\\x{{{ord(first):X}}}-\\x{{{ord(last):X}}}"
        for first, last in _get_char_class_ranges()
        if len(pre_tokenizer.pre_tokenize_str(sample_char + first)) == 1
    )
    return rf"\p{{{category}}}[\p{{Cn}}&&[{ranges}]]"


@cache
def _get_char_class_ranges() -> list[tuple[str, str]]:
    """Pre-tokenize the Unicode code points and return each word's first and last character."""
    characters = "".join(
        map(chr, [*range(0x100, 0xD800), *range(0xE000, LETTER_CODE_POINT_LIMIT)])
    )
    words = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str(
        characters
    )
    return [(characters[start], characters[end - 1]) for _, (start, end) in words]


def _build_word_table(block: Block) -> tuple[Entries, RaggedArray]:
    """Return a block's distinct words sorted by hash, and each text as indices into that table."""
    words = split_words(block.texts, DELIMITER_BYTE_CLASSES)
    distinct_words, word_indices = words.spellings.distinct()
    hashes = distinct_words.hashes()
    order = np.argsort(hashes, kind="stable")
    table = {"route": hashes[order], "word": distinct_words.take(order)}
    return table, RaggedArray(invert_permutation(order)[word_indices], words.offsets)


def _deduplicate_words(entries: Entries) -> MergedRequests:
    return deduplicate_requests(entries, entries["word"].distinct()[1])


def _concatenate_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive chunks into one row per text. A non-null ``row`` starts a new text."""

    def build_batch(rows: list[pa.Array], texts: list[bytearray]) -> pa.RecordBatch:
        decoded = pa.array(
            [text.decode(errors="replace") for text in texts], pa.string()
        )
        return pa.record_batch({"row": pa.concat_arrays(rows), "text": decoded})

    rows, texts = [], []
    for batch in batches:
        chunks = RaggedArray.from_arrow(batch["piece"])
        text_starts = np.flatnonzero(
            batch["row"].is_valid().to_numpy(zero_copy_only=False)
        )
        continuation, *new_texts = np.split(chunks.values, chunks.offsets[text_starts])
        if texts:
            texts[-1].extend(continuation.data)
        rows += [batch["row"].slice(start, 1) for start in text_starts]
        texts += [bytearray(text.data) for text in new_texts]
        if len(texts) > 1:
            yield build_batch(rows[:-1], texts[:-1])
            rows, texts = rows[-1:], texts[-1:]
    if texts:
        yield build_batch(rows, texts)
