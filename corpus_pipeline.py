"""Filter, deduplicate and tokenize raw documents for training.

Each stage takes the previous stage's output and the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. All stages but the last filter rows and preserve the input
schema. Empty input produces empty output.

Usage: ``spark-submit corpus_pipeline.py TABLES OUTPUT``. Rerun the same command to resume an
interrupted run.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from churnlake.llm import bpe
from churnlake.llm.decontamination import drop_contaminated
from churnlake.llm.exact_dedup import drop_exact_copies
from churnlake.llm.jaccard import drop_near_duplicates
from churnlake.llm.quality import drop_low_quality
from churnlake.llm.queries import (
    MIN_QUALITY,
    TOKENIZER_FILE,
    train_quality_model,
    table,
    compute_token_digests,
)
from churnlake.session import build_session, create_scratch_dir
from churnlake.sources.files import HadoopFileSystem, join
from churnlake.sources.versioned import VersionedTable


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null texts and those with no words."""
    return drop_low_quality(docs, train_quality_model(spark, sf_dir), MIN_QUALITY)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest ID.

    Null text is treated as an empty string, and non-null IDs take precedence over null IDs.
    """
    return drop_exact_copies(docs, ignore_case=True, keep_largest=True)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest ID per near-duplicate cluster, and all texts with no words."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark. Null and empty texts never match."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"), window=10)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids`` (empty for null text) and digests of the IDs and decoded text.

    The IDs are written to Parquet before decoding so that no task needs two Python workers at once.
    """
    vocabulary = bpe.Vocabulary(TOKENIZER_FILE)
    ids_path = join(create_scratch_dir(spark), "ids")
    bpe.encode(docs, vocabulary).write.parquet(ids_path)
    return compute_token_digests(
        spark.read.parquet(ids_path), vocabulary, token_ids=col("ids")
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("jaccard_join", keep_one_near_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("bpe_round_trip", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to shared scratch storage."""
    *_, tokens_table = persist_stages(spark, sf_dir, create_scratch_dir(spark)).values()
    return tokens_table.read()


def persist_stages(
    spark: SparkSession, sf_dir: str, output: str
) -> dict[str, VersionedTable]:
    """Write each stage's result to ``output/<stage name>`` and return the tables by stage name.

    Stages completed by a previous call are skipped, so use a new ``output`` if the input tables
    change. Raises ``ValueError`` if ``output`` was built from a different source directory.
    """
    source = HadoopFileSystem(spark).qualified(sf_dir)
    docs = table(spark, sf_dir, "documents")
    results = {name: VersionedTable(spark, join(output, name)) for name, _ in STAGES}
    for name, stage in STAGES:
        if not results[name].exists():
            results[name].commit(stage(spark, docs, sf_dir), source=source)
        elif results[name].notes().get("source") != source:
            raise ValueError(
                f"{output} holds the results of other tables than {sf_dir}"
            )
        docs = results[name].read()
    return results


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "tables", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="the folder for the result of each stage")
    args = parser.parse_args()
    for name, result in persist_stages(
        build_session(), args.tables, args.output
    ).items():
        print(
            f"{name}: {result.read().count()} rows in {next(result.history()).folder}"
        )


if __name__ == "__main__":
    main()
