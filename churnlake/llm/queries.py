"""Queries that run the operators with production settings, called as ``query(spark, folder)``.

The folder contains the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``pages``.
Results contain digests instead of full texts, so that runs are cheap to compare. A ``*_SQL``
constant next to a query is its DuckDB reference implementation; the tests compare the two.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    sha2,
    size,
    split_part,
    when,
)

from churnlake.llm import bpe, quality, warc
from churnlake.llm.decontamination import benchmark_hits
from churnlake.llm.exact_dedup import exact_copies
from churnlake.llm.jaccard import near_duplicates
from churnlake.llm.lm_scoring import cross_entropy_difference
from churnlake.llm.substring_dedup import remove_repeated_words
from churnlake.llm.suffix_dedup import remove_repeated_bytes
from churnlake.llm.texts import select_doc_columns
from churnlake.operators.joins import lookup_join
from churnlake.session import create_scratch_dir
from churnlake.sources.table_folder import TableFolder

TOKENIZER_FILE = "byte_bpe_50k.json"
MIN_QUALITY = 0.3

# Placeholder: the pages table has no fetch timestamp, but every WARC record requires a date.
UNKNOWN_FETCH_TIME = datetime(1970, 1, 1)

LOWER_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return TableFolder(spark, folder).raw(name)


def lm_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score documents by cross-entropy difference, using those labelled good as the target set."""
    good_ids = table(spark, folder, "labels").where(col("quality") == 1)
    good_ids = good_ids.select("doc_id", lit(True).alias("is_good")).distinct()
    docs = lookup_join(
        select_doc_columns(table(spark, folder, "documents")), good_ids, ["doc_id"]
    )
    return cross_entropy_difference(docs, col("is_good"))


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents, and summarize each result."""
    return remove_repeated_bytes(
        table(spark, folder, "documents"), min_length=50
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size(col("spans")).alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


BENCHMARK_HITS_SQL = rf"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all({LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item,
        regexp_extract_all({LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
        least(len(words), 10) AS width
    FROM benchmark
), windows AS (
    SELECT DISTINCT item, width,
        unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS quote
    FROM items WHERE width > 0
), positions AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), ahead AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next_words
    FROM positions
), hits AS (
    SELECT doc_id, item, unnest(range(place, place + width)) AS hit
    FROM ahead JOIN windows ON word = quote[1] AND next_words[1:width] = quote
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT hit) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark and the items it matches."""
    docs = table(spark, folder, "documents")
    benchmark = table(spark, folder, "benchmark")
    n_hit = _array_size(col("hit_words"))
    return benchmark_hits(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        _array_size(col("item_ids")).alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    vocabulary = bpe.Vocabulary(TOKENIZER_FILE)
    return compute_token_digests(
        bpe.encode(table(spark, folder, "documents"), vocabulary), vocabulary
    )


def compute_token_digests(
    encoded: DataFrame, vocabulary: bpe.Vocabulary, **extra_columns: Column
) -> DataFrame:
    """Decode ``bpe.encode`` output, hash the token ids and text, and append ``extra_columns``."""
    ids = col("ids")
    digest = sha2(array_join(ids.cast("array<string>"), ","), 256)
    with_digests = encoded.withColumns(
        {"n_tokens": _array_size(ids), "ids_sha256": digest} | extra_columns
    )
    return bpe.decode(with_digests, vocabulary).select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        sha2("text", 256).alias("decoded_sha256"),
        *extra_columns,
    )


EXACT_DUPLICATES_SQL = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, {LOWER_TEXT_SQL} AS content FROM documents)
WINDOW copies AS (PARTITION BY content)
"""


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the largest id in each as kept."""
    return exact_copies(
        table(spark, folder, "documents"), ignore_case=True, keep_largest=True
    )


ARCHIVED_PAGES_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    CASE WHEN payload_bytes >= 1000 AND page_id < newest THEN 'revisit' ELSE 'response' END
        AS record_type,
    CASE WHEN record_type = 'revisit' THEN newest END AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS newest
    FROM pages
)
"""


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC files, read them back, and return each record's metadata."""

    def parse_page_id(record_id_col: str) -> Column:
        return split_part(col(record_id_col), lit(":"), lit(3)).try_cast("long")

    def resolve_payload_field(declared_col: str, computed_col: str) -> Column:
        is_revisit = col("record_type") == "revisit"
        return (
            when(is_revisit, col(declared_col))
            .otherwise(col(computed_col))
            .alias(declared_col)
        )

    chunks = warc.build_page_chunks(table(spark, folder, "pages"), UNKNOWN_FETCH_TIME)
    archives = warc.write_archives(chunks, create_scratch_dir(spark))
    records = warc.read_archives(archives).where("is_last")
    return records.select(
        parse_page_id("record_id").alias("page_id"),
        resolve_payload_field("payload_bytes", "running_bytes"),
        resolve_payload_field("payload_digest", "running_digest"),
        "record_type",
        parse_page_id("refers_to").alias("refers_to"),
    )


def train_quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    """Train a model on ``labels.quality``, excluding the 20% of ids in the holdout set."""
    labels = table(spark, folder, "labels").where(~_is_held_out())
    labels = labels.select("doc_id", col("quality").alias("label"))
    return quality.fit_quality_model(table(spark, folder, "documents"), labels)


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scores = quality.score_quality(
        table(spark, folder, "documents"), train_quality_model(spark, folder)
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


WORDS_AFTER_DEDUP_SQL = r"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), positions AS (
    SELECT doc_id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM docs
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS content
    FROM positions
), judged AS (
    SELECT doc_id, place, word, place + 19 <= size
        AND row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 20-word sequences that occur earlier in the corpus, and summarize each result."""
    return remove_repeated_words(
        table(spark, folder, "documents"), min_words=20
    ).select("doc_id", "n_words", "n_removed", sha2("kept", 256).alias("kept_sha256"))


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate component and links (5-word shingles, Jaccard 0.8)."""
    return near_duplicates(
        table(spark, folder, "documents"), threshold=0.8, shingle_words=5
    )


def _array_size(array_col: Column) -> Column:
    return size(array_col).cast("long")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
