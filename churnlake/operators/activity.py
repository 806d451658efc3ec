"""Filter and aggregate transactions into per-customer activity.

Every operator here aggregates transactions to daily or coarser grain before windowing by customer.
Window partition size is therefore bounded by the date range, even for high-volume accounts.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    expr,
    lag,
    lit,
    min_by,
    pmod,
    unix_date,
)

from churnlake.functions.amounts import total
from churnlake.functions.dates import days_since
from churnlake.functions.metrics import CHURN_DAYS
from churnlake.functions.parsing import PARSED, evaluate_once

# A block's active days are stored as a bitmask in a single bigint.
MAX_BLOCK_DAYS = 64


def customer_window(*order_by: str) -> WindowSpec:
    """Return a window partitioned by customer and ordered by the given columns."""
    return Window.partitionBy("id_cliente").orderBy(*order_by)


def filter_valid_dates(transactions: DataFrame) -> DataFrame:
    """Return the typed transactions that have a valid date.

    Filters on a stored date are pushed down to the scan. Pushdown is blocked for a date parsed on
    read, which would otherwise be parsed twice.
    """
    transaction_date = col("fecha_transaccion")
    if transactions.schema["fecha_transaccion"].metadata.get(PARSED):
        transactions = transactions.withColumn(
            "fecha_transaccion", evaluate_once(transaction_date)
        )
    return transactions.where(transaction_date.isNotNull())


def filter_valid_transactions(transactions: DataFrame) -> DataFrame:
    """Return the typed transactions that have both a valid date and a customer id."""
    return filter_valid_dates(transactions).where(col("id_cliente").isNotNull())


def select_activity(transactions: DataFrame, as_of: date | Column) -> DataFrame:
    """Return the typed transactions with a customer id and a date on or before ``as_of``.

    Rows aren't deduplicated: with no transaction id, a duplicate looks like a second purchase.
    """
    return filter_valid_transactions(transactions).where(
        col("fecha_transaccion") <= as_of
    )


def customer_totals(activity: DataFrame, *extra_keys: Column) -> DataFrame:
    """Aggregate transaction count, amount, first and last date, and latest load per customer."""
    return activity.groupBy("id_cliente", *extra_keys).agg(
        count("*").alias("total_transacciones"),
        total("monto").alias("monto_total"),
        F.min("fecha_transaccion").alias("primera_transaccion"),
        F.max("fecha_transaccion").alias("ultima_transaccion"),
        F.max("fecha_rutina").alias("last_load"),
    )


def active_days(activity: DataFrame) -> DataFrame:
    """Return one row per customer and active day, with the gap since the previous active day."""
    return (
        activity.groupBy("id_cliente", col("fecha_transaccion").alias("fecha"))
        .agg(count("*").alias("n_transactions"), total("monto").alias("amount"))
        .withColumn("previous_date", lag("fecha").over(customer_window("fecha")))
        .withColumn("gap_days", datediff("fecha", "previous_date"))
    )


def aggregate_activity_blocks(activity: DataFrame, min_gap: int) -> DataFrame:
    """Aggregate activity by customer and calendar block, preserving gaps of ``min_gap`` or more.

    A block is at most ``min_gap`` days long, so such a gap can only occur between two blocks.
    Detecting gaps by block shuffles far fewer rows than doing so by day. ``gap_days`` is the gap
    before the block, and bit n of ``day_mask`` is set if ``block_start`` + n was an active day.
    """
    if min_gap < 1:
        raise ValueError("a gap is at least one day")
    offset = pmod(unix_date("fecha_transaccion"), lit(min(min_gap, MAX_BLOCK_DAYS)))
    previous_date = lag("last_date").over(customer_window("block_start"))
    return (
        activity.withColumn("offset", offset)
        .groupBy(
            "id_cliente", date_sub("fecha_transaccion", "offset").alias("block_start")
        )
        .agg(
            F.min("fecha_transaccion").alias("first_date"),
            F.max("fecha_transaccion").alias("last_date"),
            bit_or(expr("shiftleft(1L, offset)")).alias("day_mask"),
            count("*").alias("n_transactions"),
            F.sum("monto").alias("amount"),
        )
        .withColumn("gap_days", datediff("first_date", previous_date))
    )


def assign_episode_numbers(
    periods: DataFrame, order_by: str, churn_days: int
) -> DataFrame:
    """Add ``episode``, which starts at 1 and increments whenever ``gap_days`` >= ``churn_days``."""
    running_window = customer_window(order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    n_reactivations = count_if(col("gap_days") >= churn_days).over(running_window)
    return periods.withColumn("episode", (n_reactivations + 1).cast("int"))


def episodes(
    activity: DataFrame, as_of: date, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Sessionise each customer's activity into episodes, split at gaps of ``churn_days`` or more.

    ``gap_days`` is the gap before an episode, and is null for a customer's first episode.
    """
    blocks = assign_episode_numbers(
        aggregate_activity_blocks(activity, churn_days), "block_start", churn_days
    )
    return (
        blocks.groupBy("id_cliente", "episode")
        .agg(
            min_by("gap_days", "block_start").alias("gap_days"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum(bit_count("day_mask")).alias("active_days"),
            F.sum("n_transactions").alias("n_transactions"),
            total("amount").alias("amount"),
        )
        .withColumn("is_open", days_since("last_date", as_of) < churn_days)
    )


def aggregate_episode_totals(episodes_df: DataFrame) -> DataFrame:
    """Compute ``customer_totals``, except ``last_load``, from the output of ``episodes``."""
    return episodes_df.groupBy("id_cliente").agg(
        F.sum("n_transactions").alias("total_transacciones"),
        total("amount").alias("monto_total"),
        F.min("first_date").alias("primera_transaccion"),
        F.max("last_date").alias("ultima_transaccion"),
    )
