"""Helpers for inspecting Spark results and comparing them against DuckDB."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def recorded_executions(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the SQL executions run inside the block."""
    store = spark._jsparkSession.sharedState().statusStore()
    bus = spark._jsc.sc().listenerBus()

    def get_last_id() -> int:
        bus.waitUntilEmpty()
        # Spark evicts old executions asynchronously, so the count may be stale by the next call.
        while count := store.executionsCount():
            if not (latest := store.executionsList(count - 1, 1)).isEmpty():
                return latest.head().executionId()
        return -1

    executions, previous_id = [], get_last_id()
    yield executions
    candidates = map(store.execution, range(previous_id + 1, get_last_id() + 1))
    executions += [execution.get() for execution in candidates if execution.isDefined()]


@contextmanager
def recorded_tasks(spark: SparkSession) -> Iterator[list[list]]:
    """Yield a list that is populated on exit with task metrics for each stage run in the block."""
    sc = spark._jsc.sc()
    tag = uuid.uuid4().hex
    stage_metrics = []
    sc.addJobTag(tag)
    try:
        yield stage_metrics
    finally:
        sc.removeJobTag(tag)
    sc.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, sc.statusTracker().getJobIdsForTag(tag))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        tasks = sc.statusStore().taskList(stage_id, 0, 10_000)
        metrics = (tasks.apply(i).taskMetrics() for i in range(tasks.size()))
        stage_metrics.append([option.get() for option in metrics if option.isDefined()])


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, sorted so that the order is independent of the execution plan."""
    return in_order(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def in_order(rows) -> list[tuple]:
    """Sort rows with nulls last. Floats may differ slightly, so the sort key excludes them."""

    def sort_key(row: tuple) -> list:
        return [(value is None, value) for value in row if not isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same columns and rows as the DuckDB query, ignoring row order."""
    relation = connect_duckdb(data_dir).sql(sql)
    assert df.columns == relation.columns
    actual = collect_sorted(df)
    expected = in_order(relation.fetchall())
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
