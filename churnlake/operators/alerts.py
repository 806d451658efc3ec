"""Generate reactivation and churn alerts from the data available as of each load.

Later loads never retract an alert. Rows dated after their own load date are ignored.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    date_add,
    datediff,
    first,
    floor,
    greatest,
    lead,
    lit,
    unix_date,
    when,
)

from churnlake.functions.metrics import CHURN_DAYS
from churnlake.operators.activity import customer_window, select_activity
from churnlake.operators.loads import build_load_calendar


def build_activity_intervals(
    transactions: DataFrame,
    last_activity_dates: DataFrame,
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Build each customer's activity intervals in load order, with the last previously known date.

    ``transactions`` holds the typed rows of complete loads. ``last_activity_dates`` holds each
    customer's ``last_date`` across all earlier loads; its rows have a null load date, so they sort
    first. An interval is too short to contain a churn gap, so only its first day can be a
    reactivation.
    """
    date_col = "fecha_transaccion"
    preceding_window = customer_window("fecha_rutina", "block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block = floor(unix_date(date_col) / churn_days).alias("block")
    return (
        select_activity(transactions, as_of=col("fecha_rutina"))
        .groupBy("id_cliente", "fecha_rutina", block)
        .agg(F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date"))
        .unionByName(last_activity_dates, allowMissingColumns=True)
        .withColumn("previous_date", F.max("last_date").over(preceding_window))
    )


def get_last_activity_dates(intervals: DataFrame) -> DataFrame:
    """Return each customer's last activity date, for the next ``build_activity_intervals`` call."""
    return intervals.groupBy("id_cliente").agg(F.max("last_date").alias("last_date"))


def return_alerts(intervals: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Emit a reactivation alert for each interval that follows a gap of ``churn_days`` or more."""
    return intervals.select(
        "id_cliente",
        col("first_date").alias("fecha_reactivacion"),
        "previous_date",
        datediff("first_date", "previous_date").alias("dias_abandono"),
        "fecha_rutina",
    ).where(col("dias_abandono") >= churn_days)


def abandonment_alerts(
    intervals: DataFrame,
    load_dates: Sequence[date],
    previous_load_date: date | None,
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Emit a churn alert for each load at which a customer is newly churned since the previous one.

    An interval's state is valid until the customer's next interval, so each raises at most one
    alert: at the first load in that span by which ``churn_days`` have elapsed.
    """
    load_date = col("fecha_rutina")
    last_activity = col("ultima_transaccion")
    load_window = Window.partitionBy("id_cliente", load_date).orderBy("block")
    spans = intervals.select(
        "id_cliente",
        load_date.alias("since"),
        lead(load_date).over(customer_window("fecha_rutina", "block")).alias("until"),
        greatest("last_date", "previous_date").alias("ultima_transaccion"),
        first("previous_date").over(load_window).alias("known_before"),
    )

    def is_before_span_end(day: Column) -> Column:
        return col("until").isNull() | (day < col("until"))

    due_date = greatest(date_add(last_activity, churn_days), "since")
    eligible_loads = F.filter(
        lit(list(load_dates)).cast("array<date>"), lambda day: day >= due_date
    )
    calendar = build_load_calendar(
        intervals.sparkSession,
        [previous_load_date, *load_dates] if previous_load_date else load_dates,
    )
    prior_last_activity = when(
        load_date == col("since"), col("known_before")
    ).otherwise(last_activity)
    was_churned = (
        datediff("previous_load", prior_last_activity) >= churn_days
    ).eqNullSafe(True)
    return (
        spans.where(is_before_span_end(due_date))
        .withColumn("fecha_rutina", array_min(eligible_loads))
        .join(calendar, "fecha_rutina")
        .where(is_before_span_end(load_date) & ~was_churned)
        .withColumn("dias_sin_transaccion", datediff(load_date, last_activity))
        .select("id_cliente", last_activity, "dias_sin_transaccion", load_date)
    )
