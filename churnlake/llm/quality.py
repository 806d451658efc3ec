"""Score document quality with k-nearest neighbours in a latent semantic analysis (LSA) space.

Each text is represented as a bag of hashed features: words, word shapes, and the distances between
repeated words and n-grams. A bounded sample of labelled texts is used to fit the IDF weights and a
truncated SVD. The sample's vectors are broadcast and every document is compared with all of them,
so scoring scans the corpus once and needs no shuffle.
"""

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from churnlake.llm.arrays import RaggedArray, changes, mix64, rolling_hashes
from churnlake.llm.texts import (
    NON_WHITESPACE_CLASSES,
    select_doc_columns,
    map_texts,
    split_words,
)

# Number of hash buckets for each feature type.
WORD_TERMS, SHAPE_TERMS, GAP_TERMS = 512, 448, 32
N_TERMS = WORD_TERMS + SHAPE_TERMS + 2 * GAP_TERMS
PHRASE_WORDS = 3

EXAMPLES_PER_BATCH = 1 << 10
SIMILARITIES_PER_BATCH = 1 << 20

# Cosine similarities that differ by less than this are treated as ties.
TIE_TOLERANCE = 1e-9

# Word-shape lookup: lowercase and non-ASCII bytes map to "a", uppercase to "A", and digits to "0".
BYTE_SHAPE_TABLE = np.arange(256, dtype=np.uint64)
BYTE_SHAPE_TABLE[ord("a") : ord("z") + 1] = BYTE_SHAPE_TABLE[0x80:] = ord("a")
BYTE_SHAPE_TABLE[ord("A") : ord("Z") + 1] = ord("A")
BYTE_SHAPE_TABLE[ord("0") : ord("9") + 1] = ord("0")


class QualityModel(NamedTuple):
    """The term-to-latent-space ``projection``, plus the training unit vectors and their labels."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000, dimensions: int = 64
) -> QualityModel:
    """Fit a model on the documents listed in ``labels`` (``doc_id``, ``label`` of 0 or 1).

    At most ``max_examples`` labelled ids are sampled by hash, so the model is deterministic and
    bounded in size. Null ids, null labels and texts without words are ignored. Multiple labels for
    an id are averaged, and if an id has multiple texts, only one of them is used.
    """
    sampled_labels = (
        labels.select(col("doc_id").cast("long"), col("label").cast("double"))
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = (
        select_doc_columns(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .withColumn("text", map_texts(_compress_term_weights, col("text"), "binary"))
        .toArrow()
        .sort_by("doc_id")
    )
    term_weights = np.empty((len(examples), N_TERMS), np.float32)
    for row, compressed in zip(term_weights, examples["text"]):
        row[:] = np.frombuffer(zlib.decompress(compressed.as_py()), np.float32)
    has_words = term_weights.any(axis=1)
    idf = 1 + np.log(
        (1 + len(term_weights)) / (1 + np.count_nonzero(term_weights, axis=0))
    )
    batches = np.array_split(term_weights, len(term_weights) // EXAMPLES_PER_BATCH + 1)
    tfidf_batches = (_normalize_rows(batch * idf) for batch in batches)
    _, eigenvectors = np.linalg.eigh(sum(batch.T @ batch for batch in tfidf_batches))
    projection = (
        idf[:, np.newaxis]
        * eigenvectors[:, ::-1][:, : min(dimensions, has_words.sum())]
    )
    vectors = _normalize_rows(np.concatenate([batch @ projection for batch in batches]))
    return QualityModel(
        projection, vectors[has_words], examples["label"].to_numpy()[has_words]
    )


def score_quality(
    docs: DataFrame, model: QualityModel, n_neighbours: int = 25
) -> DataFrame:
    """Return ``doc_id`` and a ``score`` between 0 and 1 for each row of ``docs``.

    The score is the mean label of the ``n_neighbours`` nearest examples, including ties, weighted
    by cosine similarity. It depends only on the text. Null texts and texts without words score 0.
    If no example is similar, as with a model fitted on empty input, the score is 0.5.
    """
    score = _quality_score(docs.sparkSession, model, n_neighbours)
    return select_doc_columns(docs).select("doc_id", score.alias("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float, n_neighbours: int = 25
) -> DataFrame:
    """Filter ``docs`` to the rows whose ``score_quality`` score is at least ``min_score``."""
    return docs.where(
        _quality_score(docs.sparkSession, model, n_neighbours) >= min_score
    )


def compute_term_weights(texts: RaggedArray) -> np.ndarray:
    """Return a document-term matrix of ``sqrt(term count / word count)``."""
    words = split_words(texts, NON_WHITESPACE_CLASSES)
    hashes = words.hashes()
    word_bytes = words.spellings
    doc_indices = hashes.row_numbers()
    first_shape = BYTE_SHAPE_TABLE[word_bytes.values[word_bytes.starts]]
    last_shape = BYTE_SHAPE_TABLE[word_bytes.values[word_bytes.offsets[1:] - 1]]
    shapes = mix64(
        first_shape << 16
        | last_shape << 8
        | _bit_length(word_bytes.lengths).astype(np.uint64)
    )
    ngrams = rolling_hashes(np.pad(hashes.values, (PHRASE_WORDS - 1, 0)), PHRASE_WORDS)
    # No complete n-gram ends at the first words of a text, so use their word hashes instead.
    is_partial = (
        np.arange(len(doc_indices)) - hashes.starts[doc_indices] < PHRASE_WORDS - 1
    )
    features = (
        (hashes.values >> 32, WORD_TERMS),
        (shapes >> 32, SHAPE_TERMS),
        (_bit_length(_repeat_distances(hashes.values, doc_indices)), GAP_TERMS),
        (
            _bit_length(
                _repeat_distances(
                    np.where(is_partial, hashes.values, ngrams), doc_indices
                )
            ),
            GAP_TERMS,
        ),
    )
    counts = [
        np.bincount(
            doc_indices * n_buckets + terms.astype(np.uint32) % n_buckets,
            minlength=len(texts) * n_buckets,
        )
        for terms, n_buckets in features
    ]
    counts = np.hstack(
        [block.reshape(len(texts), -1) for block in counts], dtype=np.float32
    )
    return np.sqrt(
        counts / np.maximum(hashes.lengths, 1, dtype=np.float32)[:, np.newaxis]
    )


def _compress_term_weights(texts: RaggedArray) -> pa.Array:
    return pa.array(
        [zlib.compress(row, 1) for row in compute_term_weights(texts)], pa.binary()
    )


def _bit_length(values: np.ndarray) -> np.ndarray:
    """Return the number of binary digits in each value."""
    return np.frexp(values.astype(np.float32))[1]


def _repeat_distances(hashes: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Return the distance to each hash's previous occurrence in its document, or 0 if none."""
    order = np.argsort(mix64(hashes + doc_indices.astype(np.uint64)), kind="stable")
    is_first = changes(hashes[order]) | changes(doc_indices[order])
    distances = np.empty_like(order)
    distances[order] = np.diff(order, prepend=0) * ~is_first
    return distances


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def _quality_score(
    spark: SparkSession, model: QualityModel, n_neighbours: int
) -> Column:
    if n_neighbours < 1:
        raise ValueError("a vote needs at least one neighbour")
    broadcast_model = spark.sparkContext.broadcast(tuple(model))

    def score_batch(texts: RaggedArray) -> pa.Array:
        projection, train_vectors, labels = broadcast_model.value
        term_weights = compute_term_weights(texts)
        scores = np.full(len(texts), 0.5)
        if len(labels):
            vectors = _normalize_rows(term_weights @ projection)
            step = SIMILARITIES_PER_BATCH // len(labels) + 1
            for start in range(0, len(texts), step):
                similarities = vectors[start : start + step] @ train_vectors.T
                scores[start : start + step] = _weighted_vote(
                    similarities, labels, n_neighbours
                )
        return pa.array(scores * term_weights.any(axis=1))

    return map_texts(score_batch, col("text"), "double")


def _weighted_vote(
    similarities: np.ndarray, labels: np.ndarray, n_neighbours: int
) -> np.ndarray:
    kth = len(labels) - min(n_neighbours, len(labels))
    thresholds = np.maximum(
        np.partition(similarities, kth, axis=1)[:, kth] - TIE_TOLERANCE, TIE_TOLERANCE
    )
    rows, neighbours = np.divmod(
        np.flatnonzero(similarities >= thresholds[:, np.newaxis]), len(labels)
    )
    weights = similarities[rows, neighbours]
    total_weight = np.bincount(rows, weights, len(similarities))
    positive_weight = np.bincount(rows, weights * labels[neighbours], len(similarities))
    return np.divide(
        positive_weight,
        total_weight,
        out=np.full(len(similarities), 0.5),
        where=total_weight > 0,
    )
