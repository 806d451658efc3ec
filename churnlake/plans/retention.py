"""Customer retention and lifecycle queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from churnlake.operators import retention, timeline
from churnlake.plans.inputs import (
    RUN_DATE,
    RUN_DATE_SQL,
    VIEWS_SQL,
    load_run,
    status_sql,
)

STATUSES_SQL = f"""
past_days AS (
    SELECT unnest(generate_series(min(fecha), {RUN_DATE_SQL}, INTERVAL 1 DAY))::DATE AS past_day
    FROM active_days
),
month_ends AS (SELECT past_day AS month_end FROM past_days WHERE past_day = last_day(past_day)),
statuses AS (
    SELECT id_cliente, month_end, sum(n_transactions)::BIGINT AS total_transacciones,
           month_end - max(fecha) AS dias_sin_transaccion,
           {status_sql("dias_sin_transaccion")} AS estado_cliente
    FROM active_days SEMI JOIN master USING (id_cliente) JOIN month_ends ON fecha <= month_end
    GROUP BY id_cliente, month_end
)"""


def monthly_status_snapshots(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each customer's churn status at every month end up to the run date."""
    run = load_run(spark, folder, run_date)
    return timeline.compute_monthly_status(run.activity, run.known_ids, run_date).drop(
        "previous_status"
    )


MONTHLY_STATUS_SQL = f"WITH {VIEWS_SQL}, {STATUSES_SQL} SELECT * FROM statuses"


def month_end_balances(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each account's last known balance per month end, forward-filling inactive months."""
    return timeline.month_end_balances(
        load_run(spark, folder, run_date).activity, run_date
    )


MONTH_END_BALANCES_SQL = f"""
WITH {VIEWS_SQL}, {STATUSES_SQL}
SELECT id_cliente, month_end, max(fecha_transaccion) AS balance_date,
       first(saldo_cuenta ORDER BY fecha_transaccion DESC, saldo_cuenta) AS saldo
FROM activity JOIN month_ends ON fecha_transaccion <= month_end
WHERE saldo_cuenta IS NOT NULL GROUP BY id_cliente, month_end
"""


def status_transitions(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute month-over-month status transitions, including churn and reactivation rates."""
    run = load_run(spark, folder, run_date)
    statuses = timeline.compute_monthly_status(run.activity, run.known_ids, run_date)
    return timeline.compute_status_transitions(statuses)


STATUS_TRANSITIONS_SQL = f"""
WITH {VIEWS_SQL}, {STATUSES_SQL},
moves AS (
    SELECT month_end, estado_cliente AS to_status,
           lag(estado_cliente, 1, 'nuevo') OVER (PARTITION BY id_cliente ORDER BY month_end)
               AS from_status
    FROM statuses
)
SELECT month_end, from_status, to_status, count(*) AS n_customers,
       count(*) / sum(count(*)) OVER (PARTITION BY month_end, from_status) AS move_rate
FROM moves GROUP BY month_end, from_status, to_status
"""


def project_status_mix(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Forecast each segment's active, inactive and churned customer counts for twelve months."""
    run = load_run(spark, folder, run_date)
    segments = run.master.select("id_cliente", "segmento_cliente")
    statuses = timeline.compute_monthly_status(run.activity, segments, run_date)
    return timeline.project_statuses(statuses, run_date)


def rolling_active_customers(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count active customers for each day over trailing 1-, 30- and 60-day windows."""
    return timeline.count_rolling_active_customers(
        load_run(spark, folder, run_date).activity, run_date
    )


ROLLING_ACTIVE_SQL = f"""
WITH {VIEWS_SQL},
stretches AS (
    SELECT fecha,
           lead(fecha, 1, {RUN_DATE_SQL} + 1) OVER (PARTITION BY id_cliente ORDER BY fecha) - fecha
               AS length
    FROM active_days
)
SELECT fecha + idle::INTEGER AS fecha, count(*) FILTER (idle < 1) AS active_1d,
       count(*) FILTER (idle < 30) AS active_30d, count(*) FILTER (idle < 60) AS active_60d,
       count(*) FILTER (idle >= 60) AS n_abandoned
FROM (SELECT fecha, unnest(range(length)) AS idle FROM stretches) GROUP BY 1
"""


def cohort_retention(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the share of each monthly sign-up cohort that transacts, by months since sign-up."""
    run = load_run(spark, folder, run_date)
    return retention.cohort_retention(run.activity, run.master, run_date)


COHORT_RETENTION_SQL = f"""
WITH {VIEWS_SQL},
members AS (
    SELECT id_cliente, date_trunc('month', fecha_alta_cliente)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM master WHERE fecha_alta_cliente <= {RUN_DATE_SQL}
)
SELECT cohort_month, date_diff('month', cohort_month, fecha) AS months_since, cohort_size,
       count(DISTINCT id_cliente) AS n_active, n_active / cohort_size AS retention
FROM members JOIN active_days USING (id_cliente) WHERE fecha >= cohort_month GROUP BY 1, 2, 3
"""


def reactivation_before_after(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare the first 30 days of each reactivation with the 30 days before going inactive."""
    run = load_run(spark, folder, run_date)
    return retention.compare_reactivation_activity(
        run.activity, run.known_ids, run_date
    )


REACTIVATION_ACTIVITY_SQL = f"""
WITH {VIEWS_SQL}
SELECT id_cliente, fecha_reactivacion, left_on,
       count(*) FILTER (fecha_transaccion <= left_on) AS count_before,
       coalesce(sum(monto) FILTER (fecha_transaccion <= left_on), 0) AS amount_before,
       count(*) FILTER (fecha_transaccion > left_on) AS count_after,
       coalesce(sum(monto) FILTER (fecha_transaccion > left_on), 0) AS amount_after,
       fecha_reactivacion + 29 <= {RUN_DATE_SQL} AS is_complete
FROM (SELECT *, fecha_reactivacion - dias_abandono::INTEGER AS left_on FROM reactivations)
JOIN activity USING (id_cliente)
WHERE fecha_transaccion BETWEEN left_on - 29 AND fecha_reactivacion + 29
GROUP BY id_cliente, fecha_reactivacion, left_on
"""


def churn_threshold_sweep(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count churn and reactivations per threshold, as a sensitivity test of the 60-day rule."""
    run = load_run(spark, folder, run_date)
    return retention.sweep_churn_thresholds(run.activity, run.known_ids, run_date)


THRESHOLD_SWEEP_SQL = f"""
WITH {VIEWS_SQL},
gaps AS (SELECT * FROM active_days SEMI JOIN master USING (id_cliente)),
counts AS (
    SELECT threshold_days,
           (SELECT count(*) FROM customer_view WHERE dias_sin_transaccion >= threshold_days)
               AS n_abandoned,
           (SELECT count(*) FROM gaps WHERE gap_days >= threshold_days) AS n_returns,
           (SELECT count(DISTINCT id_cliente) FROM gaps WHERE gap_days >= threshold_days)
               AS n_reactivated
    FROM (SELECT unnest({list(retention.SWEEP_THRESHOLDS)}) AS threshold_days)
)
SELECT *, n_returns / nullif(n_returns + n_abandoned, 0) AS return_rate FROM counts
"""


def churn_survival_curve(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate each segment's Kaplan-Meier curve for days from first activity to first churn."""
    run = load_run(spark, folder, run_date)
    return retention.estimate_survival_curve(
        run.episodes, run.customer_dimension, run_date
    )


SURVIVAL_CURVE_SQL = f"""
WITH {VIEWS_SQL},
exits AS (
    SELECT segmento_cliente,
           if(is_open, {RUN_DATE_SQL}, last_date + 60) - first_date AS duration_days,
           sum(count(*)) OVER (PARTITION BY segmento_cliente ORDER BY duration_days DESC)::BIGINT
               AS n_at_risk,
           count(*) FILTER (NOT is_open) AS n_abandoned, count(*) FILTER (is_open) AS n_censored
    FROM episodes JOIN master USING (id_cliente) WHERE episode = 1 GROUP BY 1, 2
)
SELECT *, product(1 - n_abandoned / n_at_risk)
              OVER (PARTITION BY segmento_cliente ORDER BY duration_days) AS survival
FROM exits
"""


def return_chance_by_absence(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate reactivation probability by segment and days inactive to time win-back campaigns."""
    run = load_run(spark, folder, run_date)
    return retention.estimate_reactivation_probability(
        run.episodes, run.customer_dimension, run_date
    )


REACTIVATION_PROBABILITY_SQL = f"""
WITH {VIEWS_SQL},
absences AS (
    SELECT id_cliente, dias_abandono AS length, true AS is_over FROM reactivations
    UNION ALL SELECT id_cliente, dias_sin_transaccion, false FROM churn
)
SELECT segmento_cliente, idle_days,
       count(*) FILTER (length < idle_days + 30 AND is_over) AS n_returned,
       count(*) FILTER (length < idle_days + 30 AND NOT is_over) AS n_still_away,
       count(*) AS n_absences, n_returned / (n_absences - n_still_away / 2) AS return_chance
FROM (SELECT *, unnest(generate_series(60, length, 30)) AS idle_days FROM absences)
JOIN master USING (id_cliente) GROUP BY segmento_cliente, idle_days
"""


def monthly_volume_bridge(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Attribute each month's volume change to new, returning, lapsed and retained customers."""
    return timeline.compute_volume_bridge(
        load_run(spark, folder, run_date).activity, run_date
    )


VOLUME_BRIDGE_SQL = f"""
WITH {VIEWS_SQL},
months AS (
    SELECT id_cliente, last_day(fecha) AS month_end, sum(amount) AS amount
    FROM active_days GROUP BY ALL
),
months_before AS (
    SELECT id_cliente, last_day(month_end + 1) AS month_end, amount AS earlier FROM months
)
SELECT month_end,
       CASE WHEN month_end = last_day(primera_transaccion) THEN 'new'
            WHEN earlier IS NULL THEN 'resumed' WHEN amount IS NULL THEN 'stopped'
            WHEN amount > earlier THEN 'grew' WHEN amount < earlier THEN 'shrank'
            ELSE 'level' END AS movement,
       count(*) AS n_customers, sum(coalesce(amount, 0) - coalesce(earlier, 0)) AS amount_change
FROM months FULL JOIN months_before USING (id_cliente, month_end) JOIN totals USING (id_cliente)
WHERE month_end <= {RUN_DATE_SQL} GROUP BY ALL
"""
