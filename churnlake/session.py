"""Helpers for Spark session setup, shared scratch storage and concurrent actions."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from churnlake.sources.files import HadoopFileSystem

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_CONCURRENT_ACTIONS = 8

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Each task writes only a few run date partitions, so one writer per partition avoids a sort.
    MAX_FILE_WRITERS_SETTING: "32",
    # Jobs share most of their generated code. These two settings avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression dominates short query runtimes.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's recommended settings. Any session also works."""
    builder = SparkSession.builder.appName("churnlake")
    if master:
        builder = builder.master(master)
    return builder.config(map=DEFAULT_SETTINGS | (settings or {})).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, which also stores Spark's checkpoints.

    On a cluster, it must be configured in ``spark.checkpoint.dir``. Only a local session, whose
    executors share one disk, falls back to a temporary directory.
    """
    context = spark.sparkContext
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
    )
    if not shared_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="churnlake-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory in shared storage that lasts until the application exits."""
    return HadoopFileSystem(spark).make_temporary_folder(shared_folder(spark))


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    spark = rows.sparkSession
    shared_folder(spark)
    checkpoint_df = rows.checkpoint()
    execution = checkpoint_df._jdf.queryExecution()
    if execution.analyzed().stats().sizeInBytes() < 2**63:
        return checkpoint_df
    # A checkpoint inherits its plan's size estimate, and joins multiply these estimates. In a loop
    # the digit count would grow exponentially and stall the planner, so drop the statistics.
    session = spark._jsparkSession
    jdf = session.internalCreateDataFrame(
        execution.toRdd(), checkpoint_df._jdf.schema(), False
    )
    return DataFrame(jdf, spark)


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and evaluate the aggregate ``metric`` in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def changed_settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, with size statistics available to the planner."""
    struct = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently so that small ones don't leave the cluster idle.

    Results are returned in input order. If one fails, the others finish before its error is raised.
    """
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
