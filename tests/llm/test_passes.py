"""Scan counts and shuffle reuse of the text operators when no table is small enough to broadcast."""

import random
import re

import pytest
from pyspark.sql.functions import lit

from churnlake.llm.exact_dedup import drop_exact_copies, exact_copies
from churnlake.llm.jaccard import drop_near_duplicates, near_duplicates
from churnlake.llm.queries import UNKNOWN_FETCH_TIME
from churnlake.llm.warc import build_page_chunks
from tests.comparison import get_physical_plan
from tests.llm.corpora import documents, generate_text

ROWS = [(n, generate_text(random.Random(n % 40), 30)) for n in range(60)]


def chunks(docs):
    pages = docs.selectExpr("doc_id AS page_id", "'' AS url", "text AS html")
    return build_page_chunks(pages, UNKNOWN_FETCH_TIME)


@pytest.mark.parametrize(
    "operator, n_passes",
    [
        (exact_copies, 2),
        (drop_exact_copies, 2),
        (near_duplicates, 2),
        (drop_near_duplicates, 3),
        (chunks, 2),
    ],
)
def test_corpus_scan_count(spark, no_broadcasts, operator, n_passes):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = documents(spark, ROWS, clashing=False)
    assert operator(docs.mapInArrow(count_rows, docs.schema)).collect()
    assert rows_read.value == n_passes * len(ROWS)


@pytest.mark.parametrize("operator", [drop_exact_copies, drop_near_duplicates])
def test_unique_and_duplicate_rows_reuse_one_shuffle(spark, no_broadcasts, operator):
    deduped_df = operator(
        documents(spark, ROWS, clashing=False).withColumn("lang", lit("es"))
    )
    assert len(deduped_df.collect()) == 40
    assert re.search(
        r"ReusedExchange .*\nOutput .*\[row#", get_physical_plan(deduped_df)
    )
