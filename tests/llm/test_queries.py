"""Tests for the built-in corpus queries and the pipeline, on sample and synthetic tables."""

import random
import zlib
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, size
from tokenizers import Tokenizer

import corpus_pipeline
from churnlake.llm import bpe, queries
from tests.comparison import assert_matches_sql, in_order, collect_sorted
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    collect_retained_rows,
    make_edge_case_corpus,
    generate_text,
)

QUERIES_WITH_SQL = {
    queries.benchmark_decontamination: queries.BENCHMARK_HITS_SQL,
    queries.exact_dedup: queries.EXACT_DUPLICATES_SQL,
    queries.warc_round_trip: queries.ARCHIVED_PAGES_SQL,
    queries.substring_dedup: queries.WORDS_AFTER_DEDUP_SQL,
}

CLEAN_TEXTS = [generate_text(random.Random(n), 120) for n in range(200)]
ROWS_WITH_DUPLICATES = [
    *enumerate(CLEAN_TEXTS),
    *((200 + n, text.replace(" ", " | ")) for n, text in enumerate(CLEAN_TEXTS[:60])),
    (300, CLEAN_TEXTS[1].replace("Ken", "ken")),
    (301, apply_random_edits(random.Random(0), CLEAN_TEXTS[2], 1) + " more"),
    (302, None),
]


@pytest.fixture(scope="module")
def sample_folder(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def planted_folder(tmp_path_factory) -> str:
    ids, texts = zip(*ROWS_WITH_DUPLICATES)
    tables = {
        "documents": {"doc_id": ids, "text": texts},
        "labels": {"doc_id": range(250), "quality": [int(n < 200) for n in range(250)]},
        "benchmark": {
            "item_id": [10, 9],
            "text": [" ".join(CLEAN_TEXTS[3].split()[5:17])] * 2,
        },
        "pages": {
            "page_id": range(5),
            "url": ["u"] * 5,
            "html": ["é" * 500, "a"] * 2 + [None],
        },
    }
    folder = tmp_path_factory.mktemp("planted")
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("tables", ["sample_folder", "planted_folder"])
@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, tables):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, folder), folder, QUERIES_WITH_SQL[query])


@pytest.mark.parametrize(
    "query", [queries.lm_scoring, queries.suffix_array_dedup, queries.jaccard_join]
)
def test_returns_one_row_per_document(spark, planted_folder, query):
    rows = query(spark, planted_folder).collect()
    assert sorted(row.doc_id for row in rows) == [
        doc_id for doc_id, _ in ROWS_WITH_DUPLICATES
    ]
    assert not any(None in tuple(row) for row in rows)


def test_token_digests_match_reference_tokenizer(spark, sample_folder):
    tokenizer = Tokenizer.from_str(bpe.Vocabulary(queries.TOKENIZER_FILE).definition)
    expected = []
    for row in pq.read_table(f"{sample_folder}/documents.parquet").to_pylist():
        ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        texts = ",".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (row["doc_id"], len(ids), *(sha256(t.encode()).hexdigest() for t in texts))
        )
    assert collect_sorted(queries.bpe_round_trip(spark, sample_folder)) == in_order(
        expected
    )


def test_classifier_accuracy_on_holdout_set(spark, data_root):
    folder = str(data_root / "sf0.01")
    result = queries.quality_classifier(spark, folder)
    rows = result.join(queries.table(spark, folder, "labels"), "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    is_correct = [row.predicted == row.quality for row in rows if row.held_out]
    assert sum(is_correct) / len(is_correct) > 0.9
    assert len(queries.train_quality_model(spark, folder).labels) == len(rows) - len(
        is_correct
    )


def test_pipeline_drops_only_injected_bad_documents(spark, planted_folder):
    result = corpus_pipeline.run(spark, planted_folder)
    assert sorted(row.doc_id for row in result.collect()) == [0, 2, *range(4, 200), 300]
    assert result.where(size("token_ids") != col("n_tokens")).isEmpty()


def test_pipeline_resumes_from_failed_stage(
    spark, planted_folder, sample_folder, tmp_path, monkeypatch
):
    def make_filter_stage(condition: str):
        return lambda spark, docs, folder: docs.where(condition)

    def run_stages(folder: str, first_stage, second_stage):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("first", first_stage), ("second", second_stage)],
        )
        return corpus_pipeline.persist_stages(spark, folder, str(tmp_path))

    failing_stage = make_filter_stage("assert_true(doc_id < 0, 'stopped') IS NULL")
    with pytest.raises(Exception, match="stopped"):
        run_stages(planted_folder, make_filter_stage("doc_id < 3"), failing_stage)
    results = run_stages(planted_folder, failing_stage, make_filter_stage("doc_id > 0"))
    assert collect_sorted(results["second"].read()) == ROWS_WITH_DUPLICATES[1:3]
    with pytest.raises(ValueError, match="other tables"):
        run_stages(sample_folder, failing_stage, failing_stage)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input_and_edge_cases(spark, planted_folder, name, stage):
    assert stage(spark, documents(spark, []), planted_folder).collect() == []
    rows = make_edge_case_corpus()
    result = stage(spark, documents(spark, rows), planted_folder)
    if stage is corpus_pipeline.tokenize:
        assert len(result.collect()) == len(rows)
    else:
        assert set() < set(collect_retained_rows(result)) <= set(rows)
