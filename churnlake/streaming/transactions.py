"""Streaming jobs over the typed transactions stream.

None of these jobs uses a watermark. Records arrive months late and some are dated years ahead, so
a watermark would drop valid transactions. State is bounded by the number of customers or calendar
dates instead.
"""

from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_sub,
    lit,
    weekday,
    when,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from churnlake.functions.amounts import total
from churnlake.functions.dates import days_since
from churnlake.functions.metrics import customer_status
from churnlake.operators import activity, running
from churnlake.operators.joins import SizedTable, measure_table
from churnlake.sources.lake import Lake
from churnlake.sources.versioned import VersionedTable
from churnlake.streaming.alerts import AbandonmentAlerts, ReactivationAlerts
from churnlake.streaming.sinks import (
    AsOfStreamJob,
    MergeOnReadTable,
    StreamJob,
    UpsertTable,
    add_to_totals,
)


class CustomerStatus(AsOfStreamJob):
    """Maintains per-customer totals in the state store and upserts those each micro-batch updates.

    Status can also change while a customer is inactive, so it is derived at read time.
    """

    name = "customer_status"

    @cached_property
    def totals(self) -> MergeOnReadTable:
        schema = (
            "id_cliente string, due_on date, total_transacciones bigint, "
            "monto_total decimal(28,2), primera_transaccion date, ultima_transaccion date, "
            "last_load date"
        )
        return MergeOnReadTable(
            self.spark, self.path("totals"), schema, ["id_cliente", "due_on"]
        )

    def start(self, transactions: DataFrame, as_of: date) -> StreamingQuery:
        self._reach(as_of)
        totals = running.partial_totals(transactions, as_of)
        return self._start(totals, self.totals.upsert, output_mode="update")

    def statuses(self, as_of: date | None = None) -> DataFrame:
        """Return customer totals, inactive days and status as of the job's latest date or later."""
        as_of = self._reading_day(as_of)
        inactive_days = days_since("ultima_transaccion", as_of)
        return running.exclude_future_activity(
            running.settle_totals(self.totals.read(), as_of)
        ).select(
            "id_cliente",
            "total_transacciones",
            "monto_total",
            "ultima_transaccion",
            inactive_days.alias("dias_sin_transaccion"),
            customer_status(inactive_days).alias("estado_cliente"),
        )


class DailyChannelTotals(StreamJob):
    """Maintains totals per day and channel. Late records update their transaction date's totals."""

    name = "daily_channel_totals"

    @cached_property
    def totals(self) -> UpsertTable:
        schema = (
            "fecha date, canal string, n_transactions bigint, amount decimal(28,2), "
            "last_load date, year int"
        )
        return UpsertTable(
            self.spark, self.path("totals"), schema, ["fecha", "canal"], "year"
        )

    def start(self, transactions: DataFrame) -> StreamingQuery:
        daily_totals = (
            activity.filter_valid_dates(transactions)
            .groupBy(col("fecha_transaccion").alias("fecha"), "canal")
            .agg(
                count("*").alias("n_transactions"),
                total("monto").alias("amount"),
                F.max("fecha_rutina").alias("last_load"),
            )
            .withColumn("year", year("fecha"))
        )
        return self._start(daily_totals, self.totals.upsert, output_mode="update")


class SegmentVolume(AsOfStreamJob):
    """Maintains per-segment volume in four-week sliding windows that start every Monday.

    The customer table is fixed at job start. If it is too large to broadcast, each micro-batch is
    pre-aggregated by customer and week to avoid hot keys in the join. Transactions dated after
    ``as_of`` are stored in separate rows with that date as ``due_on``, and are included once that
    date is reached.
    """

    name = "segment_volume"

    @cached_property
    def windows(self) -> VersionedTable:
        return VersionedTable(self.spark, self.path("windows"))

    def start(
        self, transactions: DataFrame, customers: DataFrame, as_of: date
    ) -> StreamingQuery:
        self._reach(as_of)
        txn_date = col("fecha_transaccion")
        by_week = activity.filter_valid_transactions(transactions).select(
            "id_cliente",
            when(txn_date > as_of, txn_date).alias("due_on"),
            date_sub(txn_date, weekday(txn_date)).alias("monday"),
            lit(1).alias("n_transactions"),
            col("monto").alias("amount"),
        )
        segments = measure_table(customers.select("id_cliente", "segmento_cliente"))
        return self._start(by_week, partial(self._store_batch, segments))

    def volumes(self, as_of: date | None = None) -> DataFrame:
        """Return volume per window and segment as of the job's latest date or later."""
        is_due = col("due_on").isNull() | (col("due_on") <= self._reading_day(as_of))
        due_df = self.windows.read().where(is_due)
        return due_df.groupBy("window_start", "segmento_cliente").agg(
            F.sum("n_transactions").alias("n_transactions"),
            total("amount").alias("amount"),
        )

    def _store_batch(
        self, segments: SizedTable, batch_df: DataFrame, batch_id: int
    ) -> None:
        def aggregate_weekly(df: DataFrame, key: str) -> DataFrame:
            return df.groupBy(key, "monday", "due_on").agg(
                F.sum("n_transactions").alias("n_transactions"),
                total("amount").alias("amount"),
            )

        if segments.fits_in_memory():
            enriched = batch_df.join(broadcast(segments.rows), "id_cliente")
        else:
            enriched = aggregate_weekly(batch_df, "id_cliente").join(
                segments.rows, "id_cliente"
            )
        # Windows align to 1970-01-01, a Thursday, so a four-day offset starts them on Mondays.
        window = F.window(
            col("monday").cast("timestamp_ntz"), "28 days", "7 days", "4 days"
        )
        increments = (
            aggregate_weekly(enriched, "segmento_cliente")
            .withColumn("window_start", window["start"].cast("date"))
            .drop("monday")
        )
        keys = ["window_start", "segmento_cliente", "due_on"]
        add_to_totals(self.windows, increments, keys, batch_id)


def start_transaction_streams(
    transactions: DataFrame,
    customers: DataFrame,
    as_of: date,
    lake: Lake,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Start or resume the aggregation jobs and both alert jobs in their lake directories."""
    return [
        CustomerStatus.in_lake(lake, interval).start(transactions, as_of),
        ReactivationAlerts.in_lake(lake, interval).start(transactions),
        AbandonmentAlerts.in_lake(lake, interval).start(transactions),
        DailyChannelTotals.in_lake(lake, interval).start(transactions),
        SegmentVolume.in_lake(lake, interval).start(transactions, customers, as_of),
    ]


def close_loads(lake: Lake, through: date) -> None:
    """Evaluate both alerts for loads up to ``through``. Call after their streams have stopped."""
    for job_cls in (ReactivationAlerts, AbandonmentAlerts):
        job_cls.in_lake(lake).close_loads(through)
