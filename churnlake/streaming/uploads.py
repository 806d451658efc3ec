"""Streaming jobs over the upload notification stream.

Neither job uses a watermark, because notifications must be counted no matter how late they arrive.
At high volumes, configure the RocksDB state store to keep state on disk.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    hour,
    lit,
    timestamp_add,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from churnlake.datasets import CUSTOMERS, TRANSACTIONS, Dataset
from churnlake.functions.text import base_name
from churnlake.operators.events import validate_events
from churnlake.session import persisted
from churnlake.sources.lake import Lake
from churnlake.sources.versioned import VersionedTable
from churnlake.streaming.sinks import (
    AppendOnlyTable,
    StreamJob,
    UpsertTable,
    add_to_totals,
)


class UploadMonitor(StreamJob):
    """Counts distinct notifications per hour and outcome, and dead-letters the rejected ones."""

    name = "upload_monitor"

    @cached_property
    def hourly(self) -> VersionedTable:
        return VersionedTable(self.spark, self.path("hourly"))

    @cached_property
    def dead_letters(self) -> AppendOnlyTable:
        schema = (
            "event_id bigint, event_time timestamp_ntz, payload string, reason string"
        )
        return AppendOnlyTable(self.spark, self.path("dead_letters"), schema)

    def start(self, events: DataFrame) -> StreamingQuery:
        is_accepted = col("reason").isNull()
        validated_df = validate_events(events).select(
            "event_id",
            "event_time",
            when(~is_accepted, col("payload")).alias("payload"),
            "reason",
            when(is_accepted, col("size_bytes")).otherwise(0).alias("size_bytes"),
        )
        # The deduplication state holds only the event IDs seen so far.
        return self._start(validated_df.dropDuplicates(["event_id"]), self._store_batch)

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        day_start = col("event_time").cast("date").cast("timestamp_ntz")
        with persisted(batch_df):
            rejected_df = batch_df.where(col("reason").isNotNull())
            self.dead_letters.append(rejected_df.drop("size_bytes"), batch_id)
            increments = batch_df.select(
                timestamp_add("HOUR", hour("event_time"), day_start).alias(
                    "hour_start"
                ),
                coalesce("reason", lit("accepted")).alias("outcome"),
                lit(1).cast("bigint").alias("n_events"),
                col("size_bytes").alias("total_bytes"),
            )
            add_to_totals(self.hourly, increments, ["hour_start", "outcome"], batch_id)


class UploadReadiness(StreamJob):
    """Tracks arrival times of each bucket's two daily files. The model can run once both arrive."""

    name = "upload_readiness"

    @cached_property
    def readiness(self) -> UpsertTable:
        schema = (
            "bucket_name string, fecha_rutina date, transactions_at timestamp_ntz, "
            "customers_at timestamp_ntz, ready_at timestamp_ntz"
        )
        keys = ["bucket_name", "fecha_rutina"]
        return UpsertTable(
            self.spark, self.path("readiness"), schema, keys, "fecha_rutina"
        )

    def start(self, events: DataFrame) -> StreamingQuery:
        both_arrived = (
            col("transactions_at").isNotNull() & col("customers_at").isNotNull()
        )
        arrivals = (
            validate_events(events)
            .where(col("reason").isNull())
            .groupBy(
                "bucket_name", col("event_time").cast("date").alias("fecha_rutina")
            )
            .agg(
                _first_arrival(TRANSACTIONS).alias("transactions_at"),
                _first_arrival(CUSTOMERS).alias("customers_at"),
            )
            .withColumn(
                "ready_at",
                when(both_arrived, greatest("transactions_at", "customers_at")),
            )
        )
        return self._start(arrivals, self.readiness.upsert, output_mode="update")


def start_notification_streams(
    events: DataFrame, lake: Lake, interval: str | None = None
) -> list[StreamingQuery]:
    """Start or resume both jobs in their lake directories."""
    return [
        job.in_lake(lake, interval).start(events)
        for job in (UploadMonitor, UploadReadiness)
    ]


def _first_arrival(dataset: Dataset) -> Column:
    return F.min(
        when(base_name(col("object_key")) == dataset.file_name, col("event_time"))
    )
