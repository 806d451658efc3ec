"""Queries for customer profiling, approximate aggregation, sampling and identity resolution."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from churnlake.operators import behaviour, identity, sketches
from churnlake.plans.inputs import (
    RUN_DATE,
    VIEWS_SQL,
    read_categories,
    load_run,
    read_transactions,
)
from churnlake.sources.lake import Lake


def rfm_scores(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return behaviour.rfm_scores(load_run(spark, folder, run_date).customer_360)


RFM_SCORES_SQL = f"""
WITH {VIEWS_SQL}
SELECT id_cliente,
       1 + 5 * (rank() OVER (ORDER BY dias_sin_transaccion DESC) - 1) // count(*) OVER ()
           AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY total_transacciones) - 1) // count(*) OVER ()
           AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY monto_total) - 1) // count(*) OVER () AS amount_score
FROM customer_view WHERE total_transacciones > 0
"""


def customer_channel_mix(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute each customer's channel count, most-used channel and digital transaction share."""
    run = load_run(spark, folder, run_date)
    categories = read_categories(spark, folder)
    return behaviour.compute_channel_mix(run.activity, categories.channels).drop(
        "last_date"
    )


CHANNEL_MIX_SQL = f"""
WITH {VIEWS_SQL}
SELECT id_cliente, sum(uses)::BIGINT AS n_transactions, count(canal) AS n_channels,
       first(canal ORDER BY canal IS NULL, uses DESC, canal) AS main_channel,
       coalesce(sum(uses) FILTER (categoria = 'digital'), 0) / sum(uses) AS digital_share
FROM (SELECT id_cliente, canal, count(*) AS uses FROM activity GROUP BY ALL)
LEFT JOIN canal_categorias USING (canal) GROUP BY id_cliente
"""


def churn_by_last_channel(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the churn rate by the channel and type of customers' latest transactions."""
    run = load_run(spark, folder, run_date)
    return behaviour.churn_by_last_contact(run.activity, run.known_ids, run_date)


CHURN_BY_LAST_CONTACT_SQL = f"""
WITH {VIEWS_SQL}
SELECT canal, tipo_transaccion, count(DISTINCT id_cliente) AS n_customers,
       count(DISTINCT id_cliente) FILTER (estado_cliente = 'abandonado') AS n_abandoned,
       n_abandoned / n_customers AS churn_rate
FROM activity JOIN customer_view USING (id_cliente)
WHERE fecha_transaccion = ultima_transaccion GROUP BY canal, tipo_transaccion
"""


def approx_active_customers(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate distinct customers per month and channel, with totals, from persisted sketches."""
    layer = Lake.scratch(spark).model
    table_name = "resumen_clientes_activos"
    hll_sketches = sketches.customer_sketches(
        load_run(spark, folder, run_date).activity
    )
    layer.replace_run(table_name, hll_sketches, run_date)
    return sketches.estimate_active_customers(layer.read_run(table_name, run_date))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of amounts per transaction type and channel."""
    return sketches.amount_quantiles(read_transactions(spark, folder))


def approx_busiest_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Find the heavy-hitter accounts that skew each load's totals."""
    return sketches.find_heavy_hitters(read_transactions(spark, folder))


def sample_churned_by_segment(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE, seed: int = 0
) -> DataFrame:
    """Return churned customers, with a random 10% of each segment held out as a control group."""
    return behaviour.assign_control_group(
        load_run(spark, folder, run_date).churn_list, seed=seed
    )


def link_customer_identities(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Resolve each customer ID to a person, so that re-registration isn't mistaken for churn."""
    return identity.resolve_identities(load_run(spark, folder, run_date).customer_360)
