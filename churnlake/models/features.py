"""Build point-in-time customer snapshots with features and next-horizon labels."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_if,
    desc,
    exp,
    explode,
    expm1,
    floor,
    greatest,
    least,
    lit,
    log1p,
    pmod,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from churnlake.functions.amounts import total
from churnlake.functions.dates import days_since

PERIOD_DAYS = 30

# Length of the label window in periods, which is also the interval between snapshots.
HORIZON_PERIODS = 2
HORIZON = timedelta(days=HORIZON_PERIODS * PERIOD_DAYS)

# The self-service channels, whose share of a customer's transactions is a feature.
ONLINE_CHANNELS = ("app", "web")

# A horizon before the first load is assumed to contain only misdated rows if its transaction
# count is below this fraction of the busiest horizon's.
BACKLOG_SHARE = 0.01

# Lag offsets of the active horizons a snapshot reads, relative to the latest one before it.
HORIZON_LAGS = {"following": -1, "own": 0, "previous": 1, "second_previous": 2}


def count_history_horizons(activity: DataFrame, cutoff: date) -> int:
    """Return the number of horizons of history available before the cutoff.

    History extends back to the first load, plus any backlog included in that load. The minimum
    transaction date is unreliable, since one mistyped year could shift it by centuries.
    """
    horizon = floor(days_since("fecha_transaccion", cutoff) / HORIZON.days)
    history = activity.where(F.col("fecha_transaccion") <= cutoff)
    horizon_stats = (
        history.groupBy(horizon).agg(count("*"), F.min("fecha_rutina")).collect()
    )
    row_counts = {index: n_rows for index, n_rows, _ in horizon_stats}
    first_load = min([cutoff, *(load_date for _, _, load_date in horizon_stats)])
    n_horizons = (cutoff - first_load) // HORIZON + 1
    while row_counts.get(n_horizons, 0) > BACKLOG_SHARE * max(
        row_counts.values(), default=0
    ):
        n_horizons += 1
    return n_horizons


def build_behaviour_snapshots(
    activity: DataFrame,
    known_customers: DataFrame,
    cutoff: date,
    earlier_snapshots: int | None = None,
) -> DataFrame:
    """Return one row per known customer and ``snapshot``, from their first activity onwards.

    Snapshot 0 is taken at the cutoff and is used for scoring. Each subsequent snapshot is one
    horizon further back, so its labels, ``next_count`` and ``next_amount``, also precede the
    cutoff and training on it can't leak future data. ``earlier_snapshots`` defaults to
    ``count_history_horizons``, so that the labels cover the full history.

    Transactions are scanned once and aggregated to running totals per customer and horizon.
    Snapshots are derived row by row, so no task has to hold all of a customer's in memory.
    """
    if earlier_snapshots is None:
        earlier_snapshots = count_history_horizons(activity, cutoff)
    horizons = _aggregate_by_horizon(activity, cutoff).join(
        known_customers, "id_cliente", "left_semi"
    )
    # A horizon's running totals apply to every snapshot until the customer is active again.
    first_snapshot = greatest(F.col("following.horizon") + 1, lit(0))
    last_snapshot = least(F.col("own.horizon"), lit(earlier_snapshots))
    offset_days = F.col("snapshot") * HORIZON.days

    def get_horizon_metric(name: str, horizons_ago: int) -> Column:
        target = F.col("snapshot") + horizons_ago
        lags = range(min(horizons_ago, 0), horizons_ago + 1)
        candidates = (
            F.col(col_name) for col_name, lag in HORIZON_LAGS.items() if lag in lags
        )
        return coalesce(
            *(when(col["horizon"] == target, col[name]) for col in candidates), lit(0)
        )

    def get_horizon_amount(horizons_ago: int) -> Column:
        return get_horizon_metric("amount", horizons_ago)

    mean_log_amount = try_divide("log_amount", "amount_count")
    return (
        _compute_running_totals(horizons)
        .withColumn(
            "snapshot",
            explode(
                when(
                    first_snapshot <= last_snapshot,
                    sequence(first_snapshot, last_snapshot),
                )
            ),
        )
        .select(
            "id_cliente",
            "snapshot",
            (F.col("newest") - offset_days).alias("idle_days"),
            (F.col("oldest") - offset_days).alias("history_days"),
            "active_periods",
            "count",
            (F.col("online_count") / F.col("count")).alias("online_share"),
            coalesce(mean_log_amount, lit(0.0)).alias("mean_log_amount"),
            get_horizon_metric("latest_count", 0).alias("latest_count"),
            (
                get_horizon_metric("count", 0) - get_horizon_metric("latest_count", 0)
            ).alias("prior_count"),
            (get_horizon_metric("count", 1) + get_horizon_metric("count", 2)).alias(
                "older_count"
            ),
            array(*map(get_horizon_amount, range(3))).alias("past_amounts"),
            get_horizon_metric("count", -1).alias("next_count"),
            get_horizon_amount(-1).alias("next_amount"),
        )
    )


def engagement_features() -> list[Column]:
    """Return the features used to predict whether a customer will transact again."""
    idle_days = F.col("idle_days")
    return [
        idle_days / PERIOD_DAYS,
        log1p(idle_days),
        log1p("history_days"),
        log1p("count"),
        log1p("latest_count"),
        log1p("prior_count"),
        log1p("older_count"),
        log1p(_daily_rate() * PERIOD_DAYS),
        log1p(_daily_rate() * idle_days),
        F.col("active_periods") * PERIOD_DAYS / (_active_span_days() + PERIOD_DAYS),
        F.col("online_share"),
        F.col("mean_log_amount"),
    ]


def amount_features() -> list[Column]:
    """Return three estimates of a horizon's amount, each robust to a single outlier transaction.

    Each decays exponentially with idle time and the number of transactions expected in that time.
    """
    typical_amount = expm1("mean_log_amount")
    decay = exp(-F.col("idle_days") * (_daily_rate() / 4 + 1 / 120))
    estimates = [
        typical_amount * _daily_rate() * HORIZON.days,
        typical_amount * (F.col("latest_count") + F.col("prior_count")),
        sort_array("past_amounts")[1].cast("double"),
    ]
    return [estimate * decay for estimate in estimates]


def _aggregate_by_horizon(activity: DataFrame, cutoff: date) -> DataFrame:
    """Aggregate transactions by customer and ``horizon``. Horizon 0 ends on the cutoff."""
    days_ago = F.col("days_ago")
    return (
        activity.withColumn("days_ago", days_since("fecha_transaccion", cutoff))
        .groupBy(
            "id_cliente", floor(days_ago / HORIZON.days).cast("int").alias("horizon")
        )
        .agg(
            count("*").alias("count"),
            count_if(pmod(days_ago, HORIZON.days) < PERIOD_DAYS).alias("latest_count"),
            count_if(F.col("canal").isin(*ONLINE_CHANNELS)).alias("online_count"),
            count("monto").alias("amount_count"),
            total("monto").alias("amount"),
            F.sum(log1p(F.abs("monto"))).alias("log_amount"),
            F.min(days_ago).alias("newest"),
            F.max(days_ago).alias("oldest"),
        )
    )


def _compute_running_totals(horizons: DataFrame) -> DataFrame:
    """Compute running totals per customer and active horizon, with a struct per ``HORIZON_LAGS``."""
    window = Window.partitionBy("id_cliente").orderBy(desc("horizon"))
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_both_periods = F.col("latest_count").between(1, F.col("count") - 1)
    derived_columns = {
        "active_periods": when(in_both_periods, 2).otherwise(1),
        "alone": struct("horizon", "count", "latest_count", "amount"),
    }
    sum_columns = (
        "active_periods",
        "count",
        "online_count",
        "amount_count",
        "log_amount",
    )
    return horizons.withColumns(derived_columns).select(
        "id_cliente",
        "newest",
        F.max("oldest").over(running_window).alias("oldest"),
        *(F.sum(name).over(running_window).alias(name) for name in sum_columns),
        *(
            F.lag("alone", lag).over(window).alias(name)
            for name, lag in HORIZON_LAGS.items()
        ),
    )


def _active_span_days() -> Column:
    """Return the days from first to last transaction, plus one period to avoid a zero span."""
    return F.col("history_days") - F.col("idle_days") + PERIOD_DAYS


def _daily_rate() -> Column:
    return F.col("count") / _active_span_days()
