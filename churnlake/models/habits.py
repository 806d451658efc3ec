"""Detect anomalies in each customer's recent behaviour relative to their own baseline."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cbrt,
    col,
    concat_ws,
    count_if,
    datediff,
    greatest,
    lit,
    log,
    log1p,
    lower,
    sqrt,
    trim,
    try_divide,
    when,
)

from churnlake.functions.dates import days_since
from churnlake.functions.metrics import CHURN_DAYS, INACTIVE_DAYS

# Minimum number of transactions needed to establish a baseline.
MIN_HISTORY = 10

# Idle time as a multiple of the mean gap. At a constant rate, about 5% of gaps are this long.
SILENCE_SCORE_THRESHOLD = 3.0

# Z-score at which a change in amounts or channels is flagged as anomalous.
CHANGE_SCORE_THRESHOLD = 3.0

# Variance floor for log amounts, so that a fixed payment can vary by a few percent unflagged.
MIN_LOG_VARIANCE = 0.01


def score_behaviour_anomalies(
    activity: DataFrame, as_of: date, recent_days: int = INACTIVE_DAYS
) -> DataFrame:
    """Score each customer's deviation from their baseline frequency, amounts and channels.

    ``silence_score`` is the idle time divided by the mean gap. ``amount_score`` and
    ``channel_score`` are z-scores comparing the last ``recent_days`` with all earlier activity.
    A score is null without enough history. ``flags`` lists the anomalies. ``early_warning`` marks
    flagged customers who haven't churned yet, unless the only anomaly is an increase in amounts.
    """
    stats = _aggregate_behaviour_stats(
        activity, days_since("fecha_transaccion", as_of) < recent_days
    )
    count = col("usual_count") + col("recent_count")
    # Dates have no time component, so the mean gap is at least one day even for busy accounts.
    mean_gap = greatest(
        try_divide(datediff("last_date", "first_date"), count - 1), lit(1)
    )
    baseline_gap = when(count >= MIN_HISTORY, mean_gap)
    idle_days = days_since("last_date", as_of)
    anomalies = {
        "rhythm": col("silence_score") >= SILENCE_SCORE_THRESHOLD,
        "amount": F.abs("amount_score") >= CHANGE_SCORE_THRESHOLD,
        "channel": col("channel_score") >= CHANGE_SCORE_THRESHOLD,
    }
    flags = concat_ws(
        ",", *(when(is_anomalous, name) for name, is_anomalous in anomalies.items())
    )
    is_at_risk = (
        anomalies["rhythm"]
        | anomalies["channel"]
        | (col("amount_score") <= -CHANGE_SCORE_THRESHOLD)
    )
    return (
        stats.select(
            "id_cliente",
            count.alias("n_transactions"),
            idle_days.alias("idle_days"),
            baseline_gap.alias("usual_gap_days"),
            (idle_days / baseline_gap).alias("silence_score"),
            _amount_score().alias("amount_score"),
            _channel_score().alias("channel_score"),
        )
        .withColumn("flags", flags)
        .withColumn(
            "early_warning",
            is_at_risk.eqNullSafe(True) & (col("idle_days") < CHURN_DAYS),
        )
    )


def _aggregate_behaviour_stats(activity: DataFrame, is_recent: Column) -> DataFrame:
    """Aggregate the per-customer statistics for all three scores in a single scan."""
    recent = col("is_recent")
    log_amount = col("log_amount")
    additive_aggs = {
        "usual_count": count_if(~recent),
        "recent_count": count_if(recent),
        "usual_amounts": F.count(when(~recent, log_amount)),
        "recent_amounts": F.count(when(recent, log_amount)),
        "usual_sum": F.sum(when(~recent, log_amount)),
        "recent_sum": F.sum(when(recent, log_amount)),
        "usual_squares": F.sum(when(~recent, log_amount * log_amount)),
    }
    per_channel = (
        activity.withColumns(
            {"is_recent": is_recent, "log_amount": log1p(F.abs("monto"))}
        )
        .groupBy("id_cliente", lower(trim("canal")))
        .agg(
            F.min("fecha_transaccion").alias("first_date"),
            F.max("fecha_transaccion").alias("last_date"),
            *(expr.alias(name) for name, expr in additive_aggs.items()),
        )
    )
    return per_channel.groupBy("id_cliente").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.count("*").alias("n_channels"),
        F.sum(_split_log_likelihood()).alias("likelihood_by_channel"),
        *(F.sum(name).alias(name) for name in additive_aggs),
    )


def _amount_score() -> Column:
    """Return the z-score of the change in mean log amount."""
    n_baseline = col("usual_amounts")
    n_recent = col("recent_amounts")
    baseline_mean = try_divide("usual_sum", n_baseline)
    variance = try_divide("usual_squares", n_baseline) - baseline_mean**2
    sample_size_factor = try_divide(lit(1), n_baseline) + try_divide(lit(1), n_recent)
    standard_error = sqrt(
        greatest(variance, lit(MIN_LOG_VARIANCE)) * sample_size_factor
    )
    mean_diff = try_divide("recent_sum", n_recent) - baseline_mean
    return when(n_baseline >= MIN_HISTORY, mean_diff / standard_error)


def _split_log_likelihood() -> Column:
    """Return the maximised binomial log-likelihood of a row's baseline and recent counts."""
    baseline = col("usual_count")
    recent = col("recent_count")
    return sum(
        when(n > 0, n * log(n / (baseline + recent))).otherwise(0)
        for n in (baseline, recent)
    )


def _channel_score() -> Column:
    """Return a likelihood-ratio test of recent vs. baseline channels as a Wilson-Hilferty z-score.

    Pearson's chi-square would flag even a single use of a rare channel as an anomaly.
    """
    chi_square = 2 * greatest(
        col("likelihood_by_channel") - _split_log_likelihood(), lit(0)
    )
    dof = greatest(col("n_channels") - 1, lit(1))
    variance = 2 / (9 * dof)
    score = (cbrt(chi_square / dof) - 1 + variance) / sqrt(variance)
    return when(col("usual_count") >= MIN_HISTORY, score)
