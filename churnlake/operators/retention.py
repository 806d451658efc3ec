"""Customer retention, survival and reactivation analysis."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    inline,
    lag,
    lead,
    lit,
    product,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
)

from churnlake.functions.amounts import total
from churnlake.functions.dates import days_since, month_index
from churnlake.functions.metrics import CHURN_DAYS
from churnlake.operators.activity import (
    aggregate_activity_blocks,
    active_days,
    assign_episode_numbers,
    customer_window,
)

SWEEP_THRESHOLDS = (30, 45, 60, 90, 120, 180)


def cohort_retention(activity: DataFrame, master: DataFrame, as_of: date) -> DataFrame:
    """Compute the share of each monthly sign-up cohort that transacted, by months since sign-up."""
    cohort_members = master.where(col("fecha_alta_cliente") <= as_of).select(
        "id_cliente", trunc("fecha_alta_cliente", "month").alias("cohort_month")
    )
    cohort_sizes = cohort_members.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    return (
        activity.select("id_cliente", month_index("fecha_transaccion").alias("month"))
        .distinct()
        .join(cohort_members, "id_cliente")
        .withColumn("months_since", col("month") - month_index("cohort_month"))
        .where(col("months_since") >= 0)
        .groupBy("cohort_month", "months_since")
        .agg(F.count("*").alias("n_active"))
        .join(cohort_sizes, "cohort_month")
        .select("cohort_month", "months_since", "cohort_size", "n_active")
        .withColumn("retention", col("n_active") / col("cohort_size"))
    )


def compare_reactivation_activity(
    activity: DataFrame,
    known_ids: DataFrame,
    as_of: date,
    days: int = 30,
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Compare the last ``days`` of activity before churn with the first after each reactivation."""
    if days > churn_days:
        raise ValueError(
            "the compared periods can't be longer than the absence between them"
        )
    activity_date = col("fecha")
    episode_window = Window.partitionBy("id_cliente", "episode")
    in_head = datediff(activity_date, "first_date") < days
    in_tail = datediff("last_date", activity_date) < days
    full_history_window = customer_window("fecha").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    episode_stats = (
        assign_episode_numbers(active_days(activity), "fecha", churn_days)
        .withColumn("longest_gap", F.max("gap_days").over(full_history_window))
        .where(col("longest_gap") >= churn_days)
        .withColumns(
            {
                "first_date": F.min(activity_date).over(episode_window),
                "last_date": F.max(activity_date).over(episode_window),
            }
        )
        .groupBy("id_cliente", "first_date", "last_date")
        .agg(
            F.sum(when(in_head, col("n_transactions"))).alias("head_count"),
            total(when(in_head, col("amount"))).alias("head_amount"),
            F.sum(when(in_tail, col("n_transactions"))).alias("tail_count"),
            total(when(in_tail, col("amount"))).alias("tail_amount"),
        )
    )

    def lag_by_episode(col_name: str) -> Column:
        return lag(col_name).over(customer_window("first_date"))

    return (
        episode_stats.select(
            "id_cliente",
            col("first_date").alias("fecha_reactivacion"),
            lag_by_episode("last_date").alias("left_on"),
            lag_by_episode("tail_count").alias("count_before"),
            lag_by_episode("tail_amount").alias("amount_before"),
            col("head_count").alias("count_after"),
            col("head_amount").alias("amount_after"),
            (days_since("first_date", as_of) >= days - 1).alias("is_complete"),
        )
        .where(col("left_on").isNotNull())
        .join(known_ids, "id_cliente")
    )


def sweep_churn_thresholds(
    activity: DataFrame,
    known_ids: DataFrame,
    as_of: date,
    thresholds: Sequence[int] = SWEEP_THRESHOLDS,
) -> DataFrame:
    """Count churned customers and reactivations for each churn threshold in a single pass."""
    customer_stats = (
        aggregate_activity_blocks(activity, min(thresholds))
        .groupBy("id_cliente")
        .agg(
            days_since(F.max("last_date"), as_of).alias("idle_days"),
            *(count_if(col("gap_days") >= t).alias(f"returns_{t}") for t in thresholds),
        )
        .join(known_ids, "id_cliente")
    )
    threshold_metrics = [
        struct(
            lit(t).alias("threshold_days"),
            count_if(col("idle_days") >= t).alias("n_abandoned"),
            coalesce(F.sum(f"returns_{t}"), lit(0)).alias("n_returns"),
            count_if(col(f"returns_{t}") > 0).alias("n_reactivated"),
        )
        for t in thresholds
    ]
    n_churn_events = col("n_returns") + col("n_abandoned")
    return (
        customer_stats.agg(array(*threshold_metrics).alias("outcomes"))
        .select(inline("outcomes"))
        .withColumn("return_rate", try_divide("n_returns", n_churn_events))
    )


def estimate_survival_curve(
    episodes: DataFrame, customers: DataFrame, as_of: date, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Estimate each segment's Kaplan-Meier survival curve for days until first churn.

    Customers are aggregated by duration first, so each window partition holds one row per day.
    """
    end_date = when(col("is_open"), lit(as_of)).otherwise(
        date_add("last_date", churn_days)
    )
    by_segment = Window.partitionBy("segmento_cliente")
    n_exits = col("n_abandoned") + col("n_censored")
    survival_rate = 1 - col("n_abandoned") / col("n_at_risk")
    return (
        episodes.where(col("episode") == 1)
        .join(customers, "id_cliente")
        .groupBy(
            "segmento_cliente", datediff(end_date, "first_date").alias("duration_days")
        )
        .agg(
            count_if(~col("is_open")).alias("n_abandoned"),
            count_if("is_open").alias("n_censored"),
        )
        .withColumn(
            "n_at_risk", F.sum(n_exits).over(by_segment.orderBy(desc("duration_days")))
        )
        .select(
            "segmento_cliente",
            "duration_days",
            "n_at_risk",
            "n_abandoned",
            "n_censored",
        )
        .withColumn(
            "survival", product(survival_rate).over(by_segment.orderBy("duration_days"))
        )
    )


def estimate_reactivation_probability(
    episodes: DataFrame,
    customers: DataFrame,
    as_of: date,
    churn_days: int = CHURN_DAYS,
    band_days: int = 30,
) -> DataFrame:
    """Estimate the probability of reactivation within ``band_days``, by segment and days inactive.

    Builds a life table over all inactivity gaps of at least ``churn_days``. An ongoing gap is
    right-censored: it is observed for only part of its last band, so it gets half weight there.
    """
    next_gap = lead("gap_days").over(customer_window("episode"))
    gap_length = coalesce("next_gap", days_since("last_date", as_of))
    last_band = (gap_length - (gap_length - churn_days) % band_days).alias("last_band")
    band_counts = (
        episodes.withColumn("next_gap", next_gap)
        .where(gap_length >= churn_days)
        .join(customers, "id_cliente")
        .groupBy("segmento_cliente", last_band)
        .agg(F.count("*").alias("n_ended"), F.count("next_gap").alias("n_returned"))
    )
    band_desc_window = Window.partitionBy("segmento_cliente").orderBy(desc("last_band"))
    # Each row also covers the bands immediately below it in which no gap ends.
    first_band = lead(col("last_band") + band_days, default=churn_days).over(
        band_desc_window
    )

    def zero_unless_last_band(count: Column) -> Column:
        return when(col("idle_days") == col("last_band"), count).otherwise(0)

    effective_at_risk = col("n_absences") - col("n_still_away") / 2
    return (
        band_counts.withColumns(
            {
                "first_band": first_band,
                "n_absences": F.sum("n_ended").over(band_desc_window),
            }
        )
        .withColumn(
            "idle_days", explode(sequence("first_band", "last_band", lit(band_days)))
        )
        .select(
            "segmento_cliente",
            "idle_days",
            zero_unless_last_band(col("n_returned")).alias("n_returned"),
            zero_unless_last_band(col("n_ended") - col("n_returned")).alias(
                "n_still_away"
            ),
            "n_absences",
        )
        .withColumn("return_chance", col("n_returned") / effective_at_risk)
    )
