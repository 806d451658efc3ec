"""Task count must scale with input size, since a task that hits the file writer limit sorts."""

from contextlib import ExitStack
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from churnlake import tasks
from churnlake.plans import get_query_registry
from churnlake.session import MAX_FILE_WRITERS_SETTING, changed_settings
from tests.comparison import recorded_tasks

N_ROWS = 12_000
LOADS = [date(2024, 12, 15) - timedelta(days) for days in range(3)]

# Lower the thresholds so the test data counts as large and has more load dates than file writers.
SCALED_DOWN_SETTINGS = {
    tasks.TASK_BYTES_SETTING: "32k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    MAX_FILE_WRITERS_SETTING: "2",
}

# Expected row count for each query.
QUERIES = {
    "catalog_schema_drift": 2 * N_ROWS,
    "backfill_with_restart": N_ROWS,
    "quarantine_transactions": N_ROWS // 2,
    "read_load_columns": N_ROWS // len(LOADS),
}


@pytest.fixture(scope="module")
def history(tmp_path_factory) -> str:
    """Write synthetic transactions with interleaved load dates and every other amount null."""
    data_dir = tmp_path_factory.mktemp("history")
    rows = [
        {
            "id_cliente": f"C{i}",
            "fecha_transaccion": "2024-12-01",
            "tipo_transaccion": "compra",
            "monto": f"{i}.50" if i % 2 else None,
            "saldo_cuenta": f"{i}.25",
            "canal": "app",
            "fecha_rutina": LOADS[i % len(LOADS)],
        }
        for i in range(N_ROWS)
    ]
    for name in ("clientes_transacciones", "legacy_transacciones"):
        pq.write_table(
            pa.Table.from_pylist(rows), data_dir / f"{name}.parquet", row_group_size=500
        )
    return str(data_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_records_written_per_task_are_bounded(spark, history, name):
    with changed_settings(spark, SCALED_DOWN_SETTINGS), recorded_tasks(spark) as stages:
        original_settings = spark.conf.getAll
        assert get_query_registry()[name](spark, history).count() == QUERIES[name]
        assert spark.conf.getAll == original_settings
    row_counts = [
        task.outputMetrics().recordsWritten() for stage in stages for task in stage
    ]
    assert sum(row_counts) >= N_ROWS
    assert max(row_counts) <= N_ROWS / 4


def test_overlapping_writes_keep_partition_size_limits_until_last_exit(spark):
    original_settings = spark.conf.getAll
    with ExitStack() as first_write:
        first_write.enter_context(tasks.small_reads(spark))
        with tasks.small_reads(spark):
            first_write.close()
            limits = {
                int(spark.conf.get(name)) for name in tasks.PARTITION_SIZE_SETTINGS
            }
    assert limits == {tasks.DEFAULT_TASK_BYTES}
    assert spark.conf.getAll == original_settings
