"""Score documents by cross-entropy difference between a target and a background language model.

The criterion is from Moore and Lewis, "Intelligent Selection of Language Model Training Data"
(2010). Neither model is ever collected on one machine: the counts stay partitioned across the
cluster, and each block of documents looks up the counts for its own n-grams.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from churnlake.llm.arrays import RaggedArray, factorize, concat_ranges, rolling_hashes
from churnlake.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus
from churnlake.llm.lookups import totals
from churnlake.llm.messages import Entries
from churnlake.llm.texts import (
    WORD_AND_PUNCTUATION_CLASSES,
    select_doc_columns,
    lower_ascii,
    split_words,
)

SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_unknown long, "
    "target_bits double, background_bits double, score double"
)

# Special tokens used alongside the word hashes. ANY counts all predicted tokens.
START, END, UNKNOWN, ANY = map(np.uint64, (1, 2, 3, 4))


class _NGrams(NamedTuple):
    """A block's tokens, with START and END around each text, and the n-grams ending at each token."""

    tokens: RaggedArray
    keys: np.ndarray
    slots: np.ndarray


def cross_entropy_difference(
    docs: DataFrame,
    in_target: Column,
    order: int = 2,
    min_count: int = 2,
    prior_weight: float = 500.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each document's bits per token under both models, and their difference as ``score``.

    A lower score means closer to the target. The target model is trained on the documents where
    ``in_target`` is true (null is treated as false), and the background model on all documents.
    Tokens are runs of letters and digits, with A-Z lowercased, and runs of punctuation.

    Both models use the same vocabulary: the tokens seen at least ``min_count`` times in the target.
    All other tokens map to a single unknown token. Both interpolate n-grams up to ``order`` with
    the next lower order, weighted as ``prior_weight`` observations, and finally with the corpus
    token frequencies. Scoring is leave-one-out: a document's own n-grams are subtracted, so it
    gains nothing from being in the training data. N-grams from its copies and duplicate rows are
    still counted.

    ``n_tokens`` includes an end token, so a null or empty text has one token and a finite score.
    If the target is empty, every word is unknown. Returns one row per row of ``docs``.
    """
    if order < 1 or min_count < 1 or prior_weight <= 0:
        raise ValueError("order, min_count and prior_weight must be positive")
    target_flag = coalesce(in_target, lit(False)).alias("in_target")
    blocks = BlockedCorpus(select_doc_columns(docs, target_flag), block_bytes)
    count_lookup = totals(np.uint64, "target", "background")

    def count_words(block: Block) -> Entries:
        words = _words(block)
        keys, codes = factorize(words.values)
        return _count_ngrams(block, _NGrams(words, keys, codes[np.newaxis]))

    def count_block_ngrams(block: Block, word_counts: Entries) -> Entries:
        return _count_ngrams(
            block, _extract_ngrams(block, word_counts["target"] >= min_count, order)
        )

    def score_documents(
        block: Block, word_counts: Entries, ngram_counts: Entries
    ) -> dict:
        ngrams = _extract_ngrams(block, word_counts["target"] >= min_count, order)
        return _score_block(block, ngrams, ngram_counts, prior_weight)

    vocabulary = blocks.ask(count_lookup, count_words)
    models = blocks.ask(count_lookup, count_block_ngrams, given=[vocabulary])
    return blocks.apply(score_documents, SCORES_SCHEMA, given=[vocabulary, models])


def _words(block: Block) -> RaggedArray:
    return split_words(lower_ascii(block.texts), WORD_AND_PUNCTUATION_CLASSES).hashes()


def _extract_ngrams(block: Block, in_vocabulary: np.ndarray, order: int) -> _NGrams:
    """Extract a block's n-grams. Row ``n`` of the returned ``slots`` indexes those of order ``n``.

    ``in_vocabulary`` has one flag per distinct word, in hash order.
    """
    words = _words(block)
    token_ids = np.where(
        in_vocabulary[factorize(words.values)[1]], words.values, UNKNOWN
    )
    padded = words.with_values(token_ids).padded(order, 1, START)
    padded.values[padded.offsets[1:] - 1] = END
    ends = concat_ranges(padded.starts + order - 1, words.lengths + 2)
    tokens = RaggedArray.of_lengths(padded.values[ends], words.lengths + 2)
    hashes = np.empty((order + 1, len(ends)), np.uint64)
    hashes[0] = np.where(tokens.values == START, START, ANY)
    for n in range(1, order + 1):
        hashes[n] = rolling_hashes(padded.values, n)[ends - (n - 1)]
    keys, codes = factorize(hashes.ravel())
    return _NGrams(tokens, keys, codes.reshape(hashes.shape))


def _target_token_mask(block: Block, tokens: RaggedArray) -> np.ndarray:
    return np.repeat(block.columns["in_target"].to_numpy(), tokens.lengths)


def _count_ngrams(block: Block, ngrams: _NGrams) -> Entries:
    target_codes = ngrams.slots.compress(
        _target_token_mask(block, ngrams.tokens), axis=1
    )
    return {
        "route": ngrams.keys,
        "key": ngrams.keys,
        "target": np.bincount(target_codes.ravel(), minlength=len(ngrams.keys)),
        "background": np.bincount(ngrams.slots.ravel(), minlength=len(ngrams.keys)),
    }


def _score_block(
    block: Block, ngrams: _NGrams, counts: Entries, prior_weight: float
) -> dict:
    tokens, _, codes = ngrams
    doc_index = tokens.row_numbers()
    training_masks = {"target": _target_token_mask(block, tokens), "background": True}
    unigram_probs = (
        counts["background"][codes[1]].astype(float) / counts["background"][codes[0]]
    )
    probs = dict.fromkeys(training_masks, unigram_probs)
    context_counts = {}
    for n, ngram_codes in enumerate(codes):
        _, doc_ngram_codes = factorize(doc_index * len(ngrams.keys) + ngram_codes)
        in_doc_counts = np.bincount(doc_ngram_codes)[doc_ngram_codes]
        for model, in_training in training_masks.items():
            adjusted_counts = np.maximum(
                counts[model][ngram_codes] - in_doc_counts * in_training, 0
            )
            if n > 0:
                prob = (adjusted_counts + prior_weight * probs[model]) / (
                    context_counts[model] + prior_weight
                )
                probs[model] = prob
            # Each n-gram is the context of the next token's (n+1)-gram. A unigram's context is ANY.
            context_counts[model] = (
                np.roll(adjusted_counts, 1) if n > 0 else adjusted_counts
            )

    n_tokens = tokens.lengths - 1
    cross_entropy = {
        model: np.bincount(doc_index, -np.log2(prob) * (tokens.values != START))
        / n_tokens
        for model, prob in probs.items()
    }
    return {
        "doc_id": block.columns["doc_id"],
        "n_tokens": n_tokens,
        "n_unknown": tokens.where(tokens.values == UNKNOWN).lengths,
        "target_bits": cross_entropy["target"],
        "background_bits": cross_entropy["background"],
        "score": cross_entropy["target"] - cross_entropy["background"],
    }
