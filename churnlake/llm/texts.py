"""Helpers for tokenizing and processing documents in batches of UTF-8 bytes."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from churnlake.llm.arrays import RaggedArray, changes, release_memory, slice_by_budget

MAX_DOC_ID = 2**63 - 1

# Byte budget for each ``map_texts`` batch. Every row adds a fixed overhead, even if it is empty.
BATCH_BYTES = 2 << 20
ROW_OVERHEAD_BYTES = 256

ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

WHITESPACE_BYTES = b" \t\n\x0b\x0c\r"
ALPHANUMERIC_BYTES = bytes(b for b in range(256) if b >= 0x80 or bytes([b]).isalnum())

# Byte class lookup tables. A word is a run of bytes with the same nonzero class.
NON_WHITESPACE_CLASSES = bytes(b not in WHITESPACE_BYTES for b in range(256))
ALPHANUMERIC_CLASSES = bytes(b in ALPHANUMERIC_BYTES for b in range(256))
WORD_AND_PUNCTUATION_CLASSES = bytes(
    NON_WHITESPACE_CLASSES[b] + ALPHANUMERIC_CLASSES[b] for b in range(256)
)


class Words(NamedTuple):
    """A tokenized batch. The words of text ``i`` start at row ``offsets[i]`` of ``spellings``."""

    spellings: RaggedArray
    offsets: np.ndarray

    def hashes(self) -> RaggedArray:
        """Return one row of word hashes per text."""
        return RaggedArray(self.spellings.hashes(), self.offsets)


def select_doc_columns(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` with nulls as empty strings, and ``extra_columns``."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *extra_columns
    )


def id_order() -> Column:
    """Return a sort key for ``doc_id`` that orders nulls last."""
    return coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID))


def lower_ascii(texts: RaggedArray) -> RaggedArray:
    return texts.with_values(np.frombuffer(texts.values.tobytes().lower(), np.uint8))


def split_words(texts: RaggedArray, byte_classes: bytes) -> Words:
    classes = np.frombuffer(
        texts.values.tobytes().translate(byte_classes) + b"\0", np.uint8
    )
    is_run_start = changes(classes)
    is_run_start[texts.offsets] = True
    runs = RaggedArray(texts.values, np.flatnonzero(is_run_start))
    word_indices = np.flatnonzero(classes[runs.starts] != 0)
    return Words(
        runs.take(word_indices),
        np.searchsorted(runs.starts[word_indices], texts.offsets),
    )


def map_texts(
    func: Callable[[RaggedArray], pa.Array], text: Column, result_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to batches of whole texts, passed as rows of UTF-8 bytes.

    By default Spark sends Arrow batches of up to 64 MB, which both the JVM and Python buffer
    several times. If the session has no explicit limit, this sets it to ``2 * BATCH_BYTES``.
    """
    conf = SparkSession.active().conf
    if conf.get(ARROW_BATCH_CONFIG_KEY, None) is None:
        conf.set(ARROW_BATCH_CONFIG_KEY, str(2 * BATCH_BYTES))

    def apply_in_batches(values: pa.Array) -> pa.Array:
        texts = RaggedArray.from_arrow(values)
        batches = slice_by_budget(texts.lengths + ROW_OVERHEAD_BYTES, BATCH_BYTES)
        results = pa.concat_arrays([func(texts.slice(rows)) for rows in batches])
        release_memory()
        return results

    return arrow_udf(apply_in_batches, result_type)(text.cast("string").cast("binary"))
