"""Bound task input size for partitioned writes and high-cardinality aggregations.

A task's aggregation or sort buffers can take up to 20 times the size of its compressed input. With
Spark's default partition sizes, that amounts to gigabytes per task.
"""

import math
import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from churnlake.session import changed_settings, materialize
from churnlake.sources.files import HadoopFileSystem

TASK_BYTES_SETTING = "spark.churnlake.taskBytes"
DEFAULT_TASK_BYTES = 16 * 1024 * 1024

PARTITION_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Approximate ratio of shuffle size to Parquet size for the same rows.
SHUFFLE_EXPANSION_FACTOR = 4

# Maximum number of files sampled to estimate the input size.
MAX_SAMPLED_FILES = 100

# Per session: the ``small_reads`` reference count and the exit stack that restores its config.
_reader_counts: Counter[SparkSession] = Counter()
_restore_stacks: dict[SparkSession, ExitStack] = {}
_readers_lock = threading.Lock()


@contextmanager
def small_reads(spark: SparkSession) -> Iterator[None]:
    """Split files, and merge shuffle partitions, into tasks of ``spark.churnlake.taskBytes``.

    Threads may overlap here: the session gets its settings back when the last one leaves.
    """
    with _readers_lock:
        if not _reader_counts[spark]:
            limit = _get_conf_bytes(spark, TASK_BYTES_SETTING, DEFAULT_TASK_BYTES)
            overrides = {
                key: str(min(limit, _get_conf_bytes(spark, key, limit)))
                for key in PARTITION_SIZE_SETTINGS
            }
            _restore_stacks[spark] = ExitStack()
            _restore_stacks[spark].enter_context(changed_settings(spark, overrides))
        _reader_counts[spark] += 1
    try:
        yield
    finally:
        with _readers_lock:
            _reader_counts[spark] -= 1
            if not _reader_counts[spark]:
                del _reader_counts[spark]
                _restore_stacks.pop(spark).close()


@contextmanager
def small_tasks(rows: DataFrame) -> Iterator[None]:
    """Scale the task count of an action on ``rows`` with its input size, keeping tasks small.

    Each task reads about ``spark.churnlake.taskBytes`` of file or shuffle data, or less if the
    session sets a lower limit; Parquet row groups are never split. Not thread-safe, because it
    temporarily overrides the session config. This is a no-op if ``rows`` has no input files.
    """
    spark = rows.sparkSession
    input_bytes = _estimate_input_bytes(rows)
    if not input_bytes:
        yield
        return
    limit = _get_conf_bytes(spark, TASK_BYTES_SETTING, DEFAULT_TASK_BYTES)
    min_partitions = math.ceil(input_bytes * SHUFFLE_EXPANSION_FACTOR / limit)
    n_reducers = max(min_partitions, int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)))
    with small_reads(spark), changed_settings(
        spark, {SHUFFLE_PARTITIONS_SETTING: str(n_reducers)}
    ):
        yield


def materialize_in_small_tasks(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` with task sizes bounded by ``small_tasks``."""
    with small_tasks(rows):
        return materialize(rows)


def _estimate_input_bytes(rows: DataFrame) -> int:
    paths = sorted(rows.inputFiles())
    fs = HadoopFileSystem(rows.sparkSession)
    sampled_paths = paths[:: len(paths) // MAX_SAMPLED_FILES + 1]
    sizes = [file.size for path in sampled_paths if (file := fs.find(unquote(path)))]
    return sum(sizes) * len(paths) // len(sizes) if sizes else 0


def _get_conf_bytes(spark: SparkSession, key: str, default: int) -> int:
    value = spark.conf.get(key, str(default))
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(value)
