"""Monthly and daily time series reconstructed from transaction history."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    avg,
    bit_get,
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    element_at,
    explode,
    inline,
    lag,
    lead,
    least,
    lit,
    map_from_arrays,
    posexplode,
    sequence,
    struct,
    transform,
    trunc,
    unix_date,
    when,
)

from churnlake.datasets import AMOUNT
from churnlake.functions.amounts import total
from churnlake.functions.dates import last_closed_month, month_end, month_index
from churnlake.functions.metrics import (
    CHURN_DAYS,
    INACTIVE_DAYS,
    STATUSES,
    customer_status,
)
from churnlake.operators.activity import aggregate_activity_blocks, customer_window

NEW_CUSTOMER = "nuevo"

# Exceeds the largest possible difference between two balances.
BALANCE_UPPER_BOUND = Decimal(10**17)


def compute_monthly_status(
    activity: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Compute the status of ``customers`` at every month end since their first activity.

    The columns of ``customers`` are preserved. ``previous_status`` is the status at the previous
    month end, or ``nuevo`` in a customer's first month.
    """
    month_window = customer_window("month")
    active_months = (
        activity.groupBy("id_cliente", month_index("fecha_transaccion").alias("month"))
        .agg(
            F.count("*").alias("n_transactions"),
            F.max("fecha_transaccion").alias("last_date"),
        )
        .withColumns(
            {
                "total_transacciones": F.sum("n_transactions").over(month_window),
                "earlier_date": lag("last_date").over(month_window),
                "next_month": lead("month").over(month_window),
            }
        )
        .join(customers, "id_cliente")
    )
    prev_month_end = date_sub(trunc("month_end", "month"), 1)
    prev_last_date = when(
        col("last_date") <= prev_month_end, col("last_date")
    ).otherwise(col("earlier_date"))
    previous_status = when(prev_last_date.isNull(), NEW_CUSTOMER).otherwise(
        customer_status(datediff(prev_month_end, prev_last_date))
    )
    idle_days = datediff("month_end", "last_date")
    return _forward_fill_month_ends(active_months, as_of).select(
        *customers.columns,
        "month_end",
        "total_transacciones",
        idle_days.alias("dias_sin_transaccion"),
        customer_status(idle_days).alias("estado_cliente"),
        previous_status.alias("previous_status"),
    )


def month_end_balances(activity: DataFrame, as_of: date) -> DataFrame:
    """Return each account's last known balance at every month end.

    Transactions have no time of day, so a day's lowest balance is used as its closing balance.
    """
    transaction_date = col("fecha_transaccion")

    def encode_date(date_col: Column) -> Column:
        return unix_date(date_col) * lit(BALANCE_UPPER_BOUND)

    # Encode (latest date, lowest balance) as one number; a struct forces sort-based aggregation.
    max_sort_key = F.max(encode_date(transaction_date) - col("saldo_cuenta"))
    closing_balances = (
        activity.where(col("saldo_cuenta").isNotNull())
        .groupBy("id_cliente", month_index("fecha_transaccion").alias("month"))
        .agg(
            F.max(transaction_date).alias("balance_date"),
            (encode_date(F.max(transaction_date)) - max_sort_key)
            .cast(AMOUNT)
            .alias("saldo"),
        )
        .withColumn("next_month", lead("month").over(customer_window("month")))
    )
    return _forward_fill_month_ends(closing_balances, as_of).select(
        "id_cliente", "month_end", "balance_date", "saldo"
    )


def compute_volume_bridge(activity: DataFrame, as_of: date) -> DataFrame:
    """Break down each closed month's change in total amount by customer movement type.

    Relative to the previous month, a customer is classified as ``new``, ``resumed``, ``stopped``,
    ``grew``, ``shrank`` or ``level``. A month's ``amount_change`` values sum to its total change.
    """
    month = col("month")
    amount = col("amount")
    month_window = customer_window("month")
    months_since = month - lag(month).over(month_window)
    change = amount - when(months_since == 1, lag(amount).over(month_window)).otherwise(
        0
    )
    movement = (
        when(months_since.isNull(), "new")
        .when(months_since > 1, "resumed")
        .when(change > 0, "grew")
        .when(change < 0, "shrank")
        .otherwise("level")
    )
    is_inactive_next_month = ~lead(month).over(month_window).eqNullSafe(month + 1)

    def build_entry(period: Column, category: Column, delta: Column) -> Column:
        return struct(
            period.alias("month"), category.alias("movement"), delta.alias("change")
        )

    entries = array(
        build_entry(month, movement, change),
        when(is_inactive_next_month, build_entry(month + 1, lit("stopped"), -amount)),
    )
    return (
        activity.groupBy("id_cliente", month_index("fecha_transaccion").alias("month"))
        .agg(total("monto").alias("amount"))
        .select(entries.alias("entries"))
        .select(inline("entries"))
        .where(month <= last_closed_month(as_of))
        .groupBy(month_end(month).alias("month_end"), "movement")
        .agg(F.count("*").alias("n_customers"), total("change").alias("amount_change"))
    )


def compute_status_transitions(statuses: DataFrame) -> DataFrame:
    """Compute monthly status transition counts and rates from ``compute_monthly_status`` output."""
    from_status_window = Window.partitionBy("month_end", "from_status")
    return (
        statuses.groupBy(
            "month_end",
            col("previous_status").alias("from_status"),
            col("estado_cliente").alias("to_status"),
        )
        .agg(F.count("*").alias("n_customers"))
        .withColumn(
            "move_rate",
            col("n_customers") / F.sum("n_customers").over(from_status_window),
        )
    )


def project_statuses(statuses: DataFrame, as_of: date, months: int = 12) -> DataFrame:
    """Forecast monthly customer counts per segment and status using a Markov chain.

    ``statuses`` is ``compute_monthly_status`` output that includes ``segmento_cliente``. A single
    aggregation reduces each segment to one row with its transition matrix and current counts; the
    chain is then iterated within that row.
    """
    prev_status = col("previous_status")
    status = col("estado_cliente")
    is_current = month_index("month_end") == last_closed_month(as_of)

    def transition_prob(source: str, target: str) -> Column:
        observed_rate = avg(
            when(prev_status == source, (status == target).cast("double"))
        )
        return coalesce(observed_rate, lit(float(source == target)))

    def apply_transition(counts: Column) -> Column:
        return transform(
            "chances_into",
            lambda probs: sum(counts[i] * probs[i] for i in range(len(STATUSES))),
        )

    markov_chains = statuses.groupBy("segmento_cliente").agg(
        array(*(count_if(is_current & (status == s)) for s in STATUSES)).alias(
            "current"
        ),
        array(
            *(
                array(*(transition_prob(source, target) for source in STATUSES))
                for target in STATUSES
            )
        ).alias("chances_into"),
    )
    forecast = aggregate(
        array_repeat(lit(0), months),
        array(col("current").cast("array<double>")).cast("array<array<double>>"),
        lambda acc, _: array_append(acc, apply_transition(element_at(acc, -1))),
    )
    counts_by_status = map_from_arrays(lit(list(STATUSES)), "counts")
    return markov_chains.select(
        "segmento_cliente", posexplode(forecast).alias("months_ahead", "counts")
    ).select(
        "segmento_cliente",
        "months_ahead",
        explode(counts_by_status).alias("estado_cliente", "expected_customers"),
    )


def count_rolling_active_customers(activity: DataFrame, as_of: date) -> DataFrame:
    """Count active customers for each day over trailing 1-, 30- and 60-day windows.

    Avoids a distinct count per window. A customer enters an N-day window on the first active day
    after a gap of at least N days, and exits N days after the last active day before such a gap.
    Running totals of entries and exits then give exact counts from one row per calendar day.
    """
    window_sizes = (INACTIVE_DAYS, CHURN_DAYS)
    day = col("fecha")
    next_gap = lead("gap_days").over(customer_window("block_start"))
    customer_days = (
        aggregate_activity_blocks(activity, min(window_sizes))
        .withColumn("next_gap_days", next_gap)
        .withColumn("offset", explode(sequence(lit(0), lit(min(window_sizes) - 1))))
        .where(bit_get("day_mask", "offset") == 1)
        .withColumn("fecha", date_add("block_start", "offset"))
    )
    is_first_day = day == col("first_date")
    is_last_day = day == col("last_date")

    def is_gap_at_least(gap_col: str, days: int) -> Column:
        return coalesce(col(gap_col) >= days, lit(True))

    daily_counts = customer_days.groupBy(day).agg(
        F.count("*").alias("active_1d"),
        count_if(is_first_day & col("gap_days").isNull()).alias("newcomers"),
        *(
            count_if(is_first_day & is_gap_at_least("gap_days", w)).alias(f"enter_{w}")
            for w in window_sizes
        ),
        *(
            count_if(is_last_day & is_gap_at_least("next_gap_days", w)).alias(
                f"leave_{w}"
            )
            for w in window_sizes
        ),
    )

    def running_total(count_col: str, lag_days: int = 0) -> Column:
        cumulative_window = Window.orderBy(day).rowsBetween(
            Window.unboundedPreceding, -lag_days
        )
        return coalesce(F.sum(count_col).over(cumulative_window), lit(0))

    active_counts = {
        w: running_total(f"enter_{w}") - running_total(f"leave_{w}", lag_days=w)
        for w in window_sizes
    }
    return _fill_missing_days(daily_counts, as_of).select(
        day,
        "active_1d",
        *(count.alias(f"active_{w}d") for w, count in active_counts.items()),
        (running_total("newcomers") - active_counts[CHURN_DAYS]).alias("n_abandoned"),
    )


def _forward_fill_month_ends(monthly_df: DataFrame, as_of: date) -> DataFrame:
    """Forward-fill each row to every closed ``month_end`` in ``[month, next_month)``."""
    last_month = least(col("next_month") - 1, lit(last_closed_month(as_of)))
    month_range = when(col("month") <= last_month, sequence("month", last_month))
    return monthly_df.withColumn("covered", explode(month_range)).withColumn(
        "month_end", month_end(col("covered"))
    )


def _fill_missing_days(daily_counts: DataFrame, as_of: date) -> DataFrame:
    """Add a zero-filled row for each date missing from ``daily_counts``, up to ``as_of``."""
    fill_end_date = coalesce(
        date_sub(lead("fecha").over(Window.orderBy("fecha")), 1), lit(as_of)
    )
    count_cols = [name for name in daily_counts.columns if name != "fecha"]
    return (
        daily_counts.withColumn("idle_days", datediff(fill_end_date, "fecha"))
        .withColumn("offset", explode(sequence(lit(0), "idle_days")))
        .select(
            date_add("fecha", "offset").alias("fecha"),
            *(
                when(col("offset") == 0, col(c)).otherwise(0).alias(c)
                for c in count_cols
            ),
        )
    )
