"""Queries for the customer 360 view and the star schema's dimension and fact tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from churnlake.datasets import DATASETS, TRANSACTIONS
from churnlake.functions.dates import MONTH_NAMES
from churnlake.jobs import model
from churnlake.jobs.reporting import StoredModel, reconcile_lake
from churnlake.operators import activity, star
from churnlake.plans.inputs import (
    RUN_DATE,
    VIEWS_SQL,
    read_categories,
    load_run,
    read_transactions,
)
from churnlake.run import Run
from churnlake.session import materialize, run_concurrently
from churnlake.sources.lake import Lake
from churnlake.sources.table_folder import TableFolder

STAR_SQL = f"""
days AS (
    SELECT strftime(fecha, '%Y%m%d')::INTEGER AS fecha_id, fecha, year(fecha) AS "año",
           month(fecha) AS mes, day(fecha) AS dia, {list(MONTH_NAMES)}[month(fecha)] AS nombre_mes
    FROM calendar
),
channels AS (
    SELECT row_number() OVER (ORDER BY min(fecha_rutina), canal) AS canal_id, canal,
           coalesce(categoria, 'otro') AS categoria
    FROM transactions LEFT JOIN canal_categorias AS listed USING (canal)
    WHERE canal IS NOT NULL GROUP BY canal, listed.categoria
),
kinds AS (
    SELECT row_number() OVER (ORDER BY min(fecha_rutina), tipo_transaccion) AS tipo_id,
           tipo_transaccion, coalesce(categoria, 'otro') AS categoria
    FROM transactions LEFT JOIN tipo_categorias AS listed USING (tipo_transaccion)
    WHERE tipo_transaccion IS NOT NULL GROUP BY tipo_transaccion, listed.categoria
),
control_totals(table_name, n_rows, n_customers, total_amount) AS (
    SELECT 'ddv_fact_transacciones', count(*), count(DISTINCT id_cliente), coalesce(sum(monto), 0)
    FROM transactions
    UNION ALL
    SELECT 'ddv_fact_abandono', count(*), count(DISTINCT id_cliente),
           coalesce(sum(monto_total_historico), 0)
    FROM churn
    UNION ALL
    SELECT 'ddv_fact_reactivacion', count(*), count(DISTINCT id_cliente),
           coalesce(sum(monto_post_reactivacion), 0)
    FROM reactivations
    UNION ALL SELECT 'ddv_dim_cliente', count(*), count(DISTINCT id_cliente), NULL FROM master
    UNION ALL SELECT 'ddv_dim_tiempo', count(*), NULL, NULL FROM days
    UNION ALL SELECT 'ddv_dim_canal', count(*), NULL, NULL FROM channels
    UNION ALL SELECT 'ddv_dim_tipo_transaccion', count(*), NULL, NULL FROM kinds
)"""


def customer_activity(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute each customer's transaction count, total and first and last date in one full scan."""
    return load_run(spark, folder, run_date).totals


CUSTOMER_TOTALS_SQL = f"WITH {VIEWS_SQL} SELECT * FROM totals"


def customer_360(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write and read back the customer 360 view: master data, activity, age, tenure and status."""
    layer = Lake.scratch(spark).typed
    model.build_customer_360(load_run(spark, folder, run_date), layer)
    return layer.read_run(model.CUSTOMER_360, run_date).drop("fecha_rutina")


CUSTOMER_360_SQL = f"WITH {VIEWS_SQL} SELECT * FROM customer_view"


def activity_gaps(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each customer's active days, with the gap in days since the previous one."""
    return activity.active_days(load_run(spark, folder, run_date).activity)


ACTIVE_DAYS_SQL = f"WITH {VIEWS_SQL} SELECT * FROM active_days"


def activity_episodes(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Sessionize each customer's activity into episodes, split at gaps of 60 days or more."""
    return load_run(spark, folder, run_date).episodes.drop("gap_days")


EPISODES_SQL = f"WITH {VIEWS_SQL} SELECT * EXCLUDE (gap_days) FROM episodes"


def dim_customer(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the customer dimension, with one row per customer ID."""
    return load_run(spark, folder, run_date).customer_dimension


CUSTOMER_DIMENSION_SQL = f"""
WITH {VIEWS_SQL} SELECT id_cliente, nombre_completo, edad, segmento_cliente FROM master
"""


def dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """Build the time dimension, covering every day of each month that has transactions."""
    return star.build_time_dimension(read_transactions(spark, folder))


TIME_DIMENSION_SQL = f"WITH {VIEWS_SQL}, {STAR_SQL} SELECT * FROM days"


def dim_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Build the channel dimension: a surrogate key and category per distinct raw label."""
    categories = read_categories(spark, folder).channels
    return star.label_dimension(
        read_transactions(spark, folder), star.CHANNEL, categories
    )


CHANNEL_DIMENSION_SQL = f"WITH {VIEWS_SQL}, {STAR_SQL} SELECT * FROM channels"


def dim_transaction_type(spark: SparkSession, folder: str) -> DataFrame:
    """Build the transaction type dimension: a surrogate key and category per distinct raw label."""
    transactions = read_transactions(spark, folder)
    categories = read_categories(spark, folder).types
    return star.label_dimension(transactions, star.TRANSACTION_TYPE, categories)


TYPE_DIMENSION_SQL = f"WITH {VIEWS_SQL}, {STAR_SQL} SELECT * FROM kinds"


def fact_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Build the transaction fact, replacing dates and labels with dimension keys."""
    transactions = read_transactions(spark, folder)
    return star.build_transaction_fact(transactions, *_build_label_keys(transactions))


def _build_label_keys(transactions: DataFrame) -> list[DataFrame]:
    """Assign surrogate keys to channels and transaction types from a single scan."""
    label_pairs = materialize(star.get_distinct_label_pairs(transactions))
    key_tasks = [partial(star.label_keys, label_pairs, label) for label in star.LABELS]
    return run_concurrently(label_pairs.sparkSession, key_tasks)


TRANSACTION_FACT_SQL = f"""
WITH {VIEWS_SQL}, {STAR_SQL}
SELECT id_cliente, strftime(fecha_transaccion, '%Y%m%d')::INTEGER AS fecha_id, canal_id, tipo_id,
       monto, saldo_cuenta AS saldo, fecha_rutina
FROM transactions LEFT JOIN channels USING (canal) LEFT JOIN kinds USING (tipo_transaccion)
"""


def fact_churn(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return customers with no transaction for 60 days or more, with their lifetime totals."""
    return load_run(spark, folder, run_date).churn_fact


CHURN_FACT_SQL = f"WITH {VIEWS_SQL} SELECT * FROM churn"


def fact_reactivation(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each reactivation after a gap of 60 days or more, with the activity that followed."""
    return load_run(spark, folder, run_date).reactivation_fact


REACTIVATION_FACT_SQL = f"WITH {VIEWS_SQL} SELECT * FROM reactivations"


def build_star_schema(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write and register the seven star schema tables and return their control totals."""
    layer = Lake.scratch(spark).model
    run = load_run(spark, folder, run_date)
    model.build_star_schema(run, read_categories(spark, folder), layer)
    return StoredModel(layer, run_date).control_totals()


CONTROL_TOTALS_SQL = f"WITH {VIEWS_SQL}, {STAR_SQL} SELECT * FROM control_totals"


def reconcile_layers(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Reconcile each load's row counts and amounts across the raw, typed and fact tables."""
    tables = TableFolder(spark, folder)
    lake = Lake.scratch(spark)
    raw_path = tables.path(TRANSACTIONS.name)
    lake.raw.register(
        TRANSACTIONS.name, TRANSACTIONS.raw_schema, partitions=(), path=raw_path
    )
    run_concurrently(
        spark, [partial(lake.typed.write, name, tables.read(name)) for name in DATASETS]
    )
    model.build_star_schema(
        Run(lake.typed, run_date), read_categories(spark, folder), lake.model
    )
    return reconcile_lake(lake, run_date)


RECONCILED_LOADS_SQL = f"""
WITH {VIEWS_SQL}
SELECT fecha_rutina, count(*) AS raw_rows, count(*) AS typed_rows, count(*) AS fact_rows,
       coalesce(sum(monto), 0) AS typed_amount, typed_amount AS fact_amount,
       0 AS unresolved_rows, true AS is_consistent
FROM transactions GROUP BY fecha_rutina
"""


def star_resolved_transactions(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Denormalize the transaction fact with the attributes of all four dimensions."""
    run = load_run(spark, folder, run_date)
    key_tables = (
        table.drop("first_load") for table in _build_label_keys(run.transactions)
    )
    channels, types = map(
        star.with_category, key_tables, star.LABELS, read_categories(spark, folder)
    )
    fact = star.build_transaction_fact(run.transactions, channels, types)
    return star.denormalize_fact(fact, run.customer_dimension, channels, types)


DENORMALIZED_TRANSACTIONS_SQL = f"""
WITH {VIEWS_SQL}, {STAR_SQL}
SELECT id_cliente, nombre_completo, edad, segmento_cliente, fecha, nombre_mes,
       canal, channels.categoria AS categoria_canal,
       tipo_transaccion, kinds.categoria AS categoria_tipo, monto, saldo_cuenta AS saldo
FROM transactions
LEFT JOIN master USING (id_cliente)
LEFT JOIN days ON fecha = fecha_transaccion
LEFT JOIN channels USING (canal)
LEFT JOIN kinds USING (tipo_transaccion)
"""


def star_volume_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up volume by year, month, channel category and type category, with subtotals."""
    return star.build_volume_rollup(
        read_transactions(spark, folder), read_categories(spark, folder)
    )


VOLUME_ROLLUP_SQL = f"""
WITH {VIEWS_SQL}, {STAR_SQL},
labelled AS (
    SELECT year(fecha_transaccion) AS tx_year, month(fecha_transaccion) AS tx_month,
           channels.categoria AS categoria_canal, kinds.categoria AS categoria_tipo,
           id_cliente, monto
    FROM transactions LEFT JOIN channels USING (canal) LEFT JOIN kinds USING (tipo_transaccion)
)
SELECT 4 - bit_count(grouping(tx_year, tx_month, categoria_canal, categoria_tipo)) AS depth,
       tx_year, tx_month, categoria_canal, categoria_tipo, count(*) AS n_transactions,
       count(DISTINCT id_cliente) AS n_customers, coalesce(sum(monto), 0) AS amount
FROM labelled GROUP BY ROLLUP (tx_year, tx_month, categoria_canal, categoria_tipo)
HAVING count(*) > 0
"""
