"""Late-arriving transactions and their effect on churn detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    when,
)

from churnlake.functions.metrics import CHURN_DAYS
from churnlake.operators.activity import customer_window
from churnlake.operators.joins import lookup_join


def profile_arrival_delays(
    transactions: DataFrame, load_calendar: DataFrame
) -> DataFrame:
    """Count undated, future-dated and late rows per load, with the median and maximum delay.

    A row is late if it is dated on or before the previous load. ``load_calendar`` comes from
    ``get_load_calendar``. The exact median uses a histogram of delays to avoid sorting the rows.
    """
    txn_date = col("fecha_transaccion")
    delay = col("delay")
    count = col("count")
    load_window = Window.partitionBy("fecha_rutina")

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    n_with_delay = count_where(delay.isNotNull())
    reaches_median = 2 * n_with_delay.over(
        load_window.orderBy(delay)
    ) >= n_with_delay.over(load_window)
    return (
        transactions.groupBy("fecha_rutina", txn_date)
        .count()
        .withColumn(
            "delay",
            when(txn_date <= col("fecha_rutina"), datediff("fecha_rutina", txn_date)),
        )
        .withColumn("past_half", reaches_median)
        .join(load_calendar, "fecha_rutina")
        .groupBy("fecha_rutina")
        .agg(
            F.sum(count).alias("n_rows"),
            count_where(txn_date.isNull()).alias("n_undated"),
            count_where(txn_date > col("fecha_rutina")).alias("n_future"),
            count_where(txn_date <= col("previous_load")).alias("n_late"),
            F.min(when(col("past_half"), delay)).alias("median_delay"),
            F.max(delay).alias("max_delay"),
        )
    )


def find_false_churn(
    activity: DataFrame, load_calendar: DataFrame, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Find runs where a customer appeared churned only because of late-arriving transactions.

    ``seen_last`` is the last activity date visible to the run and ``true_last`` is the actual one.
    ``corrected_on`` is the first load that showed the customer had been active.
    """
    txn_date = col("fecha_transaccion")
    load_date = col("fecha_rutina")
    run_date = col("run_date")
    lookback_dates_df = (
        load_calendar.select(load_date.alias("run_date"))
        .withColumn("days_before", explode(sequence(lit(0), lit(churn_days - 1))))
        .select(run_date, date_sub(run_date, "days_before").alias("fecha_transaccion"))
    )
    late_df = activity.join(load_calendar, "fecha_rutina").where(
        txn_date <= col("previous_load")
    )
    missed_df = (
        lookup_join(late_df, lookback_dates_df, ["fecha_transaccion"], "inner")
        .where(run_date < load_date)
        .select(
            "id_cliente",
            run_date,
            txn_date.alias("true_last"),
            load_date.alias("corrected_on"),
        )
    )
    # A row is visible to a run once both its transaction date and its load date are reached.
    visible_df = activity.select(
        "id_cliente",
        greatest(txn_date, load_date).alias("run_date"),
        txn_date.alias("seen_last"),
    )
    return (
        visible_df.unionByName(missed_df, allowMissingColumns=True)
        .groupBy("id_cliente", run_date)
        .agg(
            F.max("seen_last").alias("seen_last"),
            F.max("true_last").alias("true_last"),
            F.min("corrected_on").alias("corrected_on"),
        )
        .withColumn("seen_last", F.max("seen_last").over(customer_window("run_date")))
        .where(
            col("true_last").isNotNull()
            & (datediff(run_date, "seen_last") >= churn_days)
        )
    )
