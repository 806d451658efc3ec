"""Test that high-cardinality aggregations scale task count, not task size, with their input."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from churnlake.datasets import TRANSACTIONS
from churnlake.operators.quality import profile_columns
from churnlake.plans import get_query_registry
from churnlake.session import changed_settings
from tests.comparison import recorded_tasks

TASK_BYTES = 48 * 1024

# Lower the size thresholds so the sample tables count as large, with too few shuffle partitions.
SCALED_DOWN_SETTINGS = {
    "spark.churnlake.taskBytes": str(TASK_BYTES),
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.shuffle.partitions": "2",
}

QUERIES = [
    "churn_score_lift",
    "predict_churn",
    "predict_customer_amount",
    "predict_reactivation",
    "score_current_customers",
    "load_column_profile",
    "repeated_transactions",
]


@pytest.mark.parametrize("name", QUERIES)
def test_shuffle_read_per_task_stays_near_target_size(spark, data_root, name):
    with changed_settings(spark, SCALED_DOWN_SETTINGS), recorded_tasks(spark) as stages:
        settings_before = spark.conf.getAll
        assert get_query_registry()[name](spark, str(data_root / "sf0.01")).collect()
        assert spark.conf.getAll == settings_before
    shuffle_read_bytes = [
        [task.shuffleReadMetrics().localBytesRead() for task in stage]
        for stage in stages
    ]
    assert max(map(sum, shuffle_read_bytes)) > 4 * TASK_BYTES
    assert max(size for stage in shuffle_read_bytes for size in stage) < 2 * TASK_BYTES


def test_profiling_task_aggregates_one_column_per_row_group(spark, tmp_path):
    n_rows = 1000
    path = str(tmp_path / "transactions")
    value_cols = (col("id").cast("string").alias(name) for name in TRANSACTIONS.columns)
    load_date_col = lit(date(2024, 12, 15)).alias("fecha_rutina")
    spark.range(0, n_rows, numPartitions=1).select(
        *value_cols, load_date_col
    ).write.parquet(path)
    with recorded_tasks(spark) as stages:
        profile = profile_columns(spark.read.parquet(path), TRANSACTIONS).collect()
    assert [row.n_distinct for row in profile] == [n_rows] * len(TRANSACTIONS.columns)
    records_written = (
        task.shuffleWriteMetrics().recordsWritten()
        for stage in stages
        for task in stage
    )
    assert max(records_written) == n_rows
