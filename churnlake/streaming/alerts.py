"""Emit alerts exactly once from the stream of typed transactions.

Loads must arrive in order, but a load may span any number of micro-batches. Alerts are never
retracted, so a load is evaluated only once it is complete: when a later load starts or it is
explicitly closed. Rows that arrive after that emit no alerts but still count as activity.

The state holds each customer's last activity date and the activity dates of the open load. It is
stored in a table rather than in a per-group stateful function, so that rows for skewed accounts are
pre-aggregated before any shuffle and no Python UDF is needed.
"""

from datetime import date
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date, when
from pyspark.sql.streaming import StreamingQuery

from churnlake.functions.metrics import CHURN_DAYS
from churnlake.operators.activity import select_activity
from churnlake.operators.alerts import (
    abandonment_alerts,
    get_last_activity_dates,
    return_alerts,
    build_activity_intervals,
)
from churnlake.operators.loads import run_dates
from churnlake.session import persisted, create_local_df
from churnlake.sources.versioned import VersionedTable
from churnlake.streaming.sinks import AppendOnlyTable, StreamJob, is_batch_applied

ACTIVE_DAYS_SCHEMA = "id_cliente string, fecha_transaccion date, fecha_rutina date"


class AlertJob(StreamJob):
    """Base alert job. Writes a load's alerts before committing state, so replays are idempotent."""

    schema: ClassVar[str]

    @cached_property
    def alerts(self) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, self.path("alerts"), self.schema)

    @cached_property
    def active_days(self) -> VersionedTable:
        """Activity dates in open loads, plus each customer's last in the rest (null run date)."""
        return VersionedTable(self.spark, self.path("active_days"))

    def start(
        self,
        transactions_df: DataFrame,
        churn_days: int = CHURN_DAYS,
        whole_loads: bool = False,
    ) -> StreamingQuery:
        """Start the query. Set ``whole_loads`` to evaluate loads on arrival if none is split."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not is_batch_applied(self.active_days, batch_id):
                self._advance(
                    batch_df,
                    date.max if whole_loads else date.min,
                    churn_days,
                    batch_id,
                )

        activity_df = transactions_df.select(
            "id_cliente", "fecha_transaccion", "fecha_rutina"
        )
        return self._start(activity_df, process_batch)

    def close_loads(
        self, through: date = date.max, churn_days: int = CHURN_DAYS
    ) -> None:
        """Mark loads up to ``through`` complete. Call after the query has read them and stopped."""
        metadata = self.active_days.notes()
        if any(
            load_date <= through.isoformat()
            for load_date in metadata.get("open_loads", [])
        ):
            empty_df = create_local_df(self.spark, [], ACTIVE_DAYS_SCHEMA)
            self._advance(empty_df, through, churn_days, metadata["batch_id"])

    def _find(
        self,
        intervals_df: DataFrame,
        load_dates: list[date],
        previous_load_date: date | None,
        churn_days: int,
    ) -> DataFrame:
        """Return alerts for complete loads, given activity intervals and the previous load date."""
        raise NotImplementedError

    def _advance(
        self, batch_df: DataFrame, closed_through: date, churn_days: int, batch_id: int
    ) -> None:
        metadata = self.active_days.notes()
        load_date = col("fecha_rutina")
        evaluated_through = metadata.get("judged_through") and date.fromisoformat(
            metadata["judged_through"]
        )
        started_loads = {
            *map(date.fromisoformat, metadata.get("open_loads", [])),
            *run_dates(batch_df),
        }
        pending_loads = sorted(
            day for day in started_loads if day > (evaluated_through or date.min)
        )
        complete_loads = [
            day
            for day in pending_loads
            if day < pending_loads[-1] or day <= closed_through
        ]
        open_loads = pending_loads[len(complete_loads) :]

        state_df = self.active_days.read_like(
            create_local_df(self.spark, [], ACTIVE_DAYS_SCHEMA)
        )
        with persisted(
            state_df.union(select_activity(batch_df, as_of=load_date)).distinct()
        ) as activity_df:
            history_df = activity_df.where(
                load_date.isNull() | ~load_date.isin(pending_loads)
            )
            last_activity_df = get_last_activity_dates(
                history_df.withColumnRenamed("fecha_transaccion", "last_date")
            )
            if complete_loads:
                intervals_df = build_activity_intervals(
                    activity_df.where(load_date.isin(complete_loads)),
                    last_activity_df,
                    churn_days,
                )
                self.alerts.append(
                    self._find(
                        intervals_df, complete_loads, evaluated_through, churn_days
                    ),
                    unix_date(load_date),
                )
                evaluated_through = complete_loads[-1]
            is_open = load_date.isin(open_loads)
            new_state_df = activity_df.groupBy(
                "id_cliente",
                when(is_open, load_date).alias("fecha_rutina"),
                when(is_open, col("fecha_transaccion")),
            ).agg(F.max("fecha_transaccion").alias("fecha_transaccion"))
            self.active_days.commit(
                new_state_df.select(*activity_df.columns),
                batch_id=batch_id,
                judged_through=evaluated_through and evaluated_through.isoformat(),
                open_loads=[day.isoformat() for day in open_loads],
            )


class ReactivationAlerts(AlertJob):
    """Emits an alert when a load shows that a churned customer is active again."""

    name = "reactivation_alerts"
    schema = (
        "id_cliente string, fecha_reactivacion date, previous_date date, "
        "dias_abandono int, fecha_rutina date"
    )

    def _find(
        self,
        intervals_df: DataFrame,
        load_dates: list[date],
        previous_load_date: date | None,
        churn_days: int,
    ) -> DataFrame:
        return return_alerts(intervals_df, churn_days)


class AbandonmentAlerts(AlertJob):
    """Emits an alert at the first load where a customer's inactivity passes the churn threshold."""

    name = "abandonment_alerts"
    schema = "id_cliente string, ultima_transaccion date, dias_sin_transaccion int, fecha_rutina date"

    def _find(
        self,
        intervals_df: DataFrame,
        load_dates: list[date],
        previous_load_date: date | None,
        churn_days: int,
    ) -> DataFrame:
        return abandonment_alerts(
            intervals_df, load_dates, previous_load_date, churn_days
        )
