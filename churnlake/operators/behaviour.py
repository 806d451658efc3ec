"""Compute channel usage, RFM scores and control group assignments for customers."""

from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    lit,
    min_by,
    rank,
    struct,
    try_mod,
    when,
    xxhash64,
)

from churnlake.functions.dates import days_since
from churnlake.functions.metrics import CHURN_DAYS
from churnlake.operators.joins import lookup_join
from churnlake.operators.ranking import with_row_number
from churnlake.session import materialize_with_metric

DIGITAL_CATEGORY = "digital"


def compute_channel_mix(
    activity: DataFrame, channel_categories: DataFrame
) -> DataFrame:
    """Compute each customer's channel count, main channel, digital share and last activity date."""
    channel, count = col("canal"), col("count")
    channel_usage = activity.groupBy("id_cliente", channel).agg(
        F.count("*").alias("count"), F.max("fecha_transaccion").alias("last_date")
    )
    per_channel = lookup_join(channel_usage, channel_categories, ["canal"])
    usage_sort_key = when(channel.isNotNull(), struct(-count, channel))
    digital_count = F.sum(
        when(col("categoria") == DIGITAL_CATEGORY, count).otherwise(0)
    )
    return per_channel.groupBy("id_cliente").agg(
        F.sum(count).alias("n_transactions"),
        F.count(channel).alias("n_channels"),
        min_by(channel, usage_sort_key).alias("main_channel"),
        (digital_count / F.sum(count)).alias("digital_share"),
        F.max("last_date").alias("last_date"),
    )


def churn_by_last_contact(
    activity: DataFrame,
    known_customers: DataFrame,
    as_of: date,
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Compute the churn rate by the channel and type of each customer's last transaction.

    Transactions have no time component, so a customer is counted under every channel and type
    combination they used on their last active day.
    """
    recency_window = Window.partitionBy("id_cliente").orderBy(desc("last_date"))
    return (
        activity.groupBy("id_cliente", "canal", "tipo_transaccion")
        .agg(F.max("fecha_transaccion").alias("last_date"))
        .withColumn("recency", rank().over(recency_window))
        .where(col("recency") == 1)
        .join(known_customers, "id_cliente")
        .groupBy("canal", "tipo_transaccion")
        .agg(
            F.count("*").alias("n_customers"),
            count_if(days_since("last_date", as_of) >= churn_days).alias("n_abandoned"),
        )
        .withColumn("churn_rate", col("n_abandoned") / col("n_customers"))
    )


def rfm_scores(customer_view: DataFrame, n_quantiles: int = 5) -> DataFrame:
    """Score each RFM measure from 1 to ``n_quantiles`` by the share of customers strictly below.

    A score depends only on which exact quantile cut points a value exceeds. These are found with
    a distributed sort, so scoring is a projection and needs no global window.
    """
    measures = {
        "recency_score": -col("dias_sin_transaccion"),
        "frequency_score": col("total_transacciones"),
        "amount_score": col("monto_total"),
    }
    rfm_values = customer_view.where(col("total_transacciones") > 0).select(
        "id_cliente",
        *(value.cast("decimal(28,2)").alias(name) for name, value in measures.items())
    )
    rfm_values, n_customers = materialize_with_metric(rfm_values, F.count("*"))
    cut_ranks = [
        ceil(quantile * n_customers / n_quantiles) for quantile in range(1, n_quantiles)
    ]
    unpivoted = rfm_values.unpivot("id_cliente", list(measures), "measure", "value")
    # Including the id in the sort key spreads common values across range partitions to avoid skew.
    cut_points = (
        with_row_number(unpivoted, ["measure", "value", "id_cliente"], "position")
        .withColumn("rank", try_mod(col("position") - 1, lit(n_customers)) + 1)
        .where(col("rank").isin(cut_ranks))
        .collect()
    )

    def score_measure(name: str) -> Column:
        increments = (
            when(col(name) > cut["value"], cut_ranks.count(cut["rank"])).otherwise(0)
            for cut in cut_points
            if cut["measure"] == name
        )
        return sum(increments, lit(1)).alias(name)

    return rfm_values.select("id_cliente", *map(score_measure, measures))


def assign_control_group(
    customers: DataFrame, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Mark exactly one in ``one_in`` customers of each segment, rounded up, as ``in_control``.

    The stratified sample orders customers by a seeded hash of their id, so it is deterministic for
    a given seed. The sort is range-partitioned, so a large segment is spread across many tasks.
    """
    sample_key = xxhash64(lit(seed), "id_cliente")
    ranked = with_row_number(
        customers.select("id_cliente", "segmento_cliente"),
        ["segmento_cliente", sample_key, "id_cliente"],
        "position",
    )
    # Wrap the join key in a struct to make the join null-safe.
    ranked = ranked.withColumn("segment", struct("segmento_cliente"))
    segments = ranked.groupBy("segment").agg(
        F.min("position").alias("first_position"),
        F.count("*").alias("segment_size"),
        F.ceil(F.count("*") / one_in).alias("control_size"),
    )
    return lookup_join(ranked, segments, ["segment"]).select(
        "id_cliente",
        "segmento_cliente",
        "segment_size",
        "control_size",
        (col("position") - col("first_position") < col("control_size")).alias(
            "in_control"
        ),
    )
