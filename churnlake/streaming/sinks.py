"""Idempotent micro-batch sinks: replaying a batch after a restart has no additional effect."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from churnlake.session import persisted
from churnlake.sources.files import HadoopFileSystem, join
from churnlake.sources.lake import Journal, Lake, overwrite_partitions
from churnlake.sources.versioned import VersionedTable


@dataclass(frozen=True)
class StreamJob:
    """Base streaming job. Its checkpoint and tables share one directory and must stay in sync.

    Starting a job on a previously used directory resumes from its checkpoint. Without a trigger
    ``interval``, such as ``"5 minutes"``, the job processes all available data and then stops.
    """

    name: ClassVar[str]

    spark: SparkSession
    folder: str
    interval: str | None = None

    @classmethod
    def in_lake(cls, lake: Lake, interval: str | None = None):
        """Create the job at its default location in a lake, to start it or read its tables."""
        return cls(lake.spark, lake.stream_folder(cls.name), interval)

    def path(self, name: str) -> str:
        return join(self.folder, name)

    def _start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", self.path("checkpoint"))
            .trigger(**trigger)
            .start()
        )


class AsOfStreamJob(StreamJob):
    """A job that retains rows dated after its ``as_of`` and is queried as of that date or later."""

    def _reach(self, as_of: date) -> None:
        Journal(self.spark, self.path("days")).record([as_of.isoformat()])

    def _reading_day(self, as_of: date | None) -> date:
        as_of_dates = Journal(self.spark, self.path("days")).entries()
        latest_as_of = max(map(date.fromisoformat, as_of_dates), default=date.min)
        if as_of and as_of < latest_as_of:
            raise ValueError(
                f"{self.name} has already added up the days until {latest_as_of}"
            )
        return as_of or latest_as_of


def is_batch_applied(table: VersionedTable, batch_id: int) -> bool:
    """Return whether the table's current version already includes the batch."""
    return table.notes().get("batch_id", -1) >= batch_id


def add_to_totals(
    table: VersionedTable, increments_df: DataFrame, keys: Sequence[str], batch_id: int
) -> None:
    """Add a batch's increments to the running totals, unless the batch was already applied."""
    if is_batch_applied(table, batch_id):
        return
    sum_exprs = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in increments_df.schema
        if field.name not in keys
    ]
    totals_df = (
        table.read_like(increments_df)
        .unionByName(increments_df)
        .groupBy(*keys)
        .agg(*sum_exprs)
    )
    table.commit(totals_df, batch_id=batch_id)


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table partitioned by batch ID. A replayed batch overwrites its partition."""

    spark: SparkSession
    path: str
    schema: str

    def read(self) -> DataFrame:
        return _read_if_present(self.spark, self.path, self.schema)

    def append(self, rows: DataFrame, batch_id: int | Column) -> None:
        rebalanced_df = rows.hint("rebalance").withColumn("batch_id", lit(batch_id))
        overwrite_partitions(rebalanced_df, self.path, ["batch_id"])


@dataclass(frozen=True)
class MergeOnReadTable:
    """A merge-on-read table for high-cardinality keys. Each batch writes only its changed rows.

    Reads merge the change log with the latest snapshot, written every ``batches_per_copy`` batches.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    batches_per_copy: int = 32

    @cached_property
    def _copy(self) -> VersionedTable:
        return VersionedTable(self.spark, join(self.path, "copies"))

    def read(self) -> DataFrame:
        snapshot = next(self._copy.history(), None)
        changelog_path = join(self.path, "changes")
        snapshot_batch_id = snapshot.notes["batch_id"] if snapshot else -1
        batch_dirs = HadoopFileSystem(self.spark).data_folders(changelog_path)
        change_paths = [
            join(changelog_path, name)
            for name in batch_dirs
            if int(name.partition("=")[2]) > snapshot_batch_id
        ]
        reader = self.spark.read.schema(f"{self.schema}, batch_id bigint")
        df = (
            reader.option("basePath", changelog_path) if change_paths else reader
        ).parquet(*change_paths)
        if snapshot:
            df = df.unionByName(
                self._copy.read(snapshot).withColumn("batch_id", lit(snapshot_batch_id))
            )
        columns = StructType.fromDDL(self.schema).names
        latest_values = [
            max_by(name, "batch_id").alias(name)
            for name in columns
            if name not in self.keys
        ]
        return df.groupBy(*self.keys).agg(*latest_values).select(*columns)

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Insert the rows of ``changes``, replacing existing rows with the same keys."""
        AppendOnlyTable(self.spark, join(self.path, "changes"), self.schema).append(
            changes, batch_id
        )
        if not is_batch_applied(self._copy, batch_id - self.batches_per_copy + 1):
            self._copy.commit(self.read(), batch_id=batch_id)


@dataclass(frozen=True)
class UpsertTable:
    """A copy-on-write table in which each batch rewrites only the affected partitions.

    The ``partition`` column must be determined by ``keys`` and have low cardinality, like a date.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    partition: str

    def read(self) -> DataFrame:
        return _read_if_present(self.spark, self.path, self.schema)

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Insert the rows of ``changes``, replacing existing rows with the same keys.

        A failure during the partition swap could lose unchanged rows, so the merged partitions are
        first committed in full to a staging table. A replay then publishes the staged data.
        """
        if not HadoopFileSystem(self.spark).exists(self.path):
            rebalanced_df = changes.hint("rebalance", self.partition)
            overwrite_partitions(rebalanced_df, self.path, [self.partition])
            return
        staging_table = VersionedTable(self.spark, join(self.path, ".staged"))
        with persisted(changes):
            affected_partitions = [
                value
                for (value,) in changes.select(self.partition).distinct().collect()
            ]
            if not affected_partitions:
                return
            if not is_batch_applied(staging_table, batch_id):
                existing_df = self.read().where(
                    col(self.partition).isin(affected_partitions)
                )
                join_condition = [
                    existing_df[key].eqNullSafe(changes[key]) for key in self.keys
                ]
                merged_df = existing_df.join(
                    changes, join_condition, "left_anti"
                ).unionByName(changes)
                staging_table.commit(
                    merged_df.hint("rebalance", self.partition), batch_id=batch_id
                )
        overwrite_partitions(staging_table.read(), self.path, [self.partition])
        staging_table.remove_own_versions()


def _read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    paths = [path] if HadoopFileSystem(spark).exists(path) else []
    return (
        spark.read.schema(schema)
        .parquet(*paths)
        .select(*StructType.fromDDL(schema).names)
    )
