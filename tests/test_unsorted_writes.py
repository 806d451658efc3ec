"""Test that partitioned writes do not buffer rows in a sort, even with Spark's default settings."""

import pytest

from churnlake.plans import get_query_registry
from churnlake.session import changed_settings
from tests.comparison import recorded_executions

MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

QUERIES = [
    "erase_customers",
    "catalog_schema_drift",
    "backfill_with_restart",
    "quarantine_transactions",
    "read_load_columns",
]


@pytest.mark.parametrize("name", QUERIES)
def test_partitions_are_written_without_a_sort(spark, data_root, name):
    with changed_settings(spark, {MAX_FILE_WRITERS_SETTING: "0"}), recorded_executions(
        spark
    ) as executions:
        spark.conf.unset(MAX_FILE_WRITERS_SETTING)
        get_query_registry()[name](spark, str(data_root / "sf0.001"))
    plans = [execution.physicalPlanDescription() for execution in executions]
    write_plans = [plan for plan in plans if "WriteFiles" in plan]
    assert write_plans and not any("Sort (" in plan for plan in write_plans)
