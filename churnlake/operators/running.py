"""Incremental aggregations for merge and streaming jobs, which process each row only once.

Each aggregation has two steps: one function computes partial aggregates from new rows, and a
``settle_`` function merges any number of those partials, along with its own previous output.

A transaction dated after ``as_of`` doesn't count as activity yet. Each future date is kept in a
separate row, with that date as ``due_on``, and is merged in once ``as_of`` reaches it.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, floor, unix_date, when

from churnlake.functions.amounts import total
from churnlake.functions.dates import days_since
from churnlake.functions.metrics import CHURN_DAYS
from churnlake.operators.activity import (
    customer_totals,
    filter_valid_transactions,
    customer_window,
)
from churnlake.operators.customers import ATTRIBUTES, select_preferred_attributes


def exclude_future_activity(aggregates: DataFrame) -> DataFrame:
    """Drop future-dated rows from merged totals or episodes."""
    return aggregates.where(col("due_on").isNull()).drop("due_on")


def partial_totals(transactions: DataFrame, as_of: date) -> DataFrame:
    """Compute ``customer_totals`` for a batch of typed transactions."""
    return customer_totals(
        filter_valid_transactions(transactions), _due_on("fecha_transaccion", as_of)
    )


def settle_totals(totals: DataFrame, as_of: date) -> DataFrame:
    """Merge each customer's ``partial_totals``."""
    return totals.groupBy("id_cliente", _due_on("due_on", as_of)).agg(
        F.sum("total_transacciones").alias("total_transacciones"),
        total("monto_total").alias("monto_total"),
        F.min("primera_transaccion").alias("primera_transaccion"),
        F.max("ultima_transaccion").alias("ultima_transaccion"),
        F.max("last_load").alias("last_load"),
    )


def partial_episodes(
    transactions: DataFrame, as_of: date, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Aggregate typed transactions into activity intervals too short to contain a churn gap."""
    date_col = "fecha_transaccion"
    block = floor(unix_date(date_col) / churn_days).alias("block")
    return (
        filter_valid_transactions(transactions)
        .groupBy("id_cliente", block, _due_on(date_col, as_of))
        .agg(
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
            count("*").alias("n_transactions"),
            total("monto").alias("amount"),
        )
        .drop("block", "due_on")
    )


def settle_episodes(
    stretches: DataFrame, as_of: date, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Merge ``partial_episodes`` intervals that overlap or are fewer than ``churn_days`` apart.

    New activity can merge episodes but never split one, so an episode's start date, end date and
    totals are the only state required.
    """
    date_window = customer_window("first_date")
    prev_max_date = F.max("last_date").over(
        date_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = datediff("first_date", prev_max_date)
    return (
        stretches.withColumn("gap_days", when(gap >= churn_days, gap))
        .withColumn("episode", (count("gap_days").over(date_window) + 1).cast("int"))
        .groupBy("id_cliente", "episode", _due_on("first_date", as_of))
        .agg(
            F.max("gap_days").alias("gap_days"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("n_transactions").alias("n_transactions"),
            total("amount").alias("amount"),
        )
        .withColumn("is_open", days_since("last_date", as_of) < churn_days)
    )


def listed_customers(snapshots: DataFrame) -> DataFrame:
    """Return the typed master snapshot rows with a non-null ID, tagged with their load date."""
    load_date = col("fecha_rutina")
    return snapshots.where(col("id_cliente").isNotNull()).select(
        "id_cliente",
        *ATTRIBUTES,
        load_date.alias("first_load"),
        load_date.alias("last_load")
    )


def settle_customers(listed: DataFrame, latest_load: date) -> DataFrame:
    """Deduplicate ``listed_customers`` by ID, keeping each customer's latest attributes."""
    return (
        listed.groupBy("id_cliente")
        .agg(
            select_preferred_attributes(-unix_date("last_load")).alias("chosen"),
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
        )
        .select("id_cliente", "chosen.*", "first_load", "last_load")
        .withColumn("is_current", col("last_load") == latest_load)
    )


def _due_on(date_col: str, as_of: date) -> Column:
    return when(col(date_col) > as_of, col(date_col)).alias("due_on")
