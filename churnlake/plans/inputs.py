"""Default run date, input readers and equivalent SQL views shared by the predefined queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from churnlake.datasets import CUSTOMERS, TRANSACTIONS
from churnlake.operators.star import CategoryLookups
from churnlake.run import Run
from churnlake.sources.table_folder import TableFolder

# Default run date for queries.
RUN_DATE = date(2024, 12, 15)


def load_run(spark: SparkSession, folder: str, run_date: date) -> Run:
    """Create a ``Run`` over both datasets, cast on read, using the run date's master snapshot."""
    return Run(TableFolder(spark, folder), run_date, master_date=run_date)


def read_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Read all transaction loads, cast to the typed schema."""
    return TableFolder(spark, folder).read(TRANSACTIONS.name)


def read_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Read all customer master snapshots, cast to the typed schema."""
    return TableFolder(spark, folder).read(CUSTOMERS.name)


def read_categories(spark: SparkSession, folder: str) -> CategoryLookups:
    """Read the category lookup tables for channels and transaction types."""
    tables = TableFolder(spark, folder)
    return CategoryLookups(
        tables.raw("canal_categorias"), tables.raw("tipo_categorias")
    )


RUN_DATE_SQL = f"DATE '{RUN_DATE}'"


def parse_date_sql(column: str) -> str:
    """Return a SQL expression that parses a string column as a date."""
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    well_formed = f"regexp_full_match({column}, '{pattern}') AND {column} >= '0001'"
    return f"CASE WHEN {well_formed} THEN TRY_CAST({column} AS DATE) END"


def parse_amount_sql(column: str) -> str:
    """Return a SQL expression that parses a string column as a decimal amount."""
    return f"TRY_CAST(regexp_replace({column}, '[^0-9.-]', '', 'g') AS DECIMAL(18, 2))"


def typed_transactions_sql(raw_relation: str) -> str:
    """Return a SQL query that casts raw transactions to the typed schema."""
    return f"""
    SELECT id_cliente::VARCHAR AS id_cliente, {parse_date_sql("fecha_transaccion")} AS fecha_transaccion,
           tipo_transaccion, {parse_amount_sql("monto")} AS monto,
           {parse_amount_sql("saldo_cuenta")} AS saldo_cuenta, canal, fecha_rutina
    FROM {raw_relation}"""


def typed_customers_sql(raw_relation: str) -> str:
    """Return a SQL query that casts raw customers to the typed schema."""
    return f"""
    SELECT id_cliente::VARCHAR AS id_cliente, nombre_completo,
           {parse_date_sql("fecha_nacimiento")} AS fecha_nacimiento, genero, ciudad, segmento_cliente,
           {parse_date_sql("fecha_alta_cliente")} AS fecha_alta_cliente, fecha_rutina
    FROM {raw_relation}"""


def views_sql(raw_transactions: str, raw_customers: str) -> str:
    """Return CTEs that mirror the views of a ``Run`` over two raw relations."""
    return f"""
transactions AS ({typed_transactions_sql(raw_transactions)}),
snapshots AS ({typed_customers_sql(raw_customers)}),
resolved AS (
    SELECT * FROM snapshots WHERE id_cliente IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id_cliente, fecha_rutina
        ORDER BY fecha_alta_cliente DESC NULLS LAST, nombre_completo NULLS LAST,
                 fecha_nacimiento NULLS LAST, genero NULLS LAST, ciudad NULLS LAST,
                 segmento_cliente NULLS LAST) = 1
),
master AS (
    SELECT * EXCLUDE (fecha_rutina),
           ({RUN_DATE:%Y%m%d} - strftime(fecha_nacimiento, '%Y%m%d')::INTEGER) // 10000 AS edad
    FROM resolved WHERE fecha_rutina = {RUN_DATE_SQL}
),
activity AS (
    SELECT * FROM transactions WHERE id_cliente IS NOT NULL AND fecha_transaccion <= {RUN_DATE_SQL}
),
totals AS (
    SELECT id_cliente, count(*) AS total_transacciones, coalesce(sum(monto), 0) AS monto_total,
           min(fecha_transaccion) AS primera_transaccion,
           max(fecha_transaccion) AS ultima_transaccion, max(fecha_rutina) AS last_load
    FROM activity GROUP BY id_cliente
),
active_days AS (
    SELECT id_cliente, fecha_transaccion AS fecha, count(*) AS n_transactions,
           coalesce(sum(monto), 0) AS amount,
           lag(fecha_transaccion) OVER by_day AS previous_date,
           fecha_transaccion - lag(fecha_transaccion) OVER by_day AS gap_days
    FROM activity GROUP BY id_cliente, fecha_transaccion
    WINDOW by_day AS (PARTITION BY id_cliente ORDER BY fecha_transaccion)
),
episodes AS (
    SELECT id_cliente, episode, max(gap_days) FILTER (gap_days >= 60) AS gap_days,
           min(fecha) AS first_date, max(fecha) AS last_date, count(*) AS active_days,
           sum(n_transactions)::BIGINT AS n_transactions, sum(amount) AS amount,
           {RUN_DATE_SQL} - max(fecha) < 60 AS is_open
    FROM (
        SELECT *, 1 + count(*) FILTER (gap_days >= 60)
                      OVER (PARTITION BY id_cliente ORDER BY fecha) AS episode
        FROM active_days
    )
    GROUP BY id_cliente, episode
),
customer_view AS (
    SELECT master.*, {RUN_DATE_SQL} - fecha_alta_cliente AS antiguedad_dias,
           coalesce(totals.total_transacciones, 0) AS total_transacciones,
           coalesce(totals.monto_total, 0) AS monto_total, ultima_transaccion,
           {RUN_DATE_SQL} - ultima_transaccion AS dias_sin_transaccion,
           {status_sql("dias_sin_transaccion")} AS estado_cliente,
           CASE WHEN antiguedad_dias IS NOT NULL
                THEN coalesce(totals.total_transacciones, 0) * 30 / greatest(antiguedad_dias, 30)
           END AS frecuencia_mensual
    FROM master LEFT JOIN totals USING (id_cliente)
),
calendar AS (
    SELECT unnest(generate_series(first_day, last_day(first_day), INTERVAL 1 DAY))::DATE AS fecha
    FROM (SELECT DISTINCT date_trunc('month', fecha_transaccion) AS first_day FROM transactions)
),
churn AS (
    SELECT id_cliente, dias_sin_transaccion, ultima_transaccion,
           total_transacciones AS transacciones_historicas, monto_total AS monto_total_historico
    FROM customer_view WHERE dias_sin_transaccion >= 60
),
reactivations AS (
    SELECT id_cliente, gap_days AS dias_abandono, first_date AS fecha_reactivacion,
           n_transactions AS transacciones_post_reactivacion, amount AS monto_post_reactivacion
    FROM episodes SEMI JOIN master USING (id_cliente) WHERE episode > 1
)"""


def status_sql(inactive_days: str) -> str:
    """Return a SQL expression that derives customer status from days of inactivity."""
    return (
        f"CASE WHEN {inactive_days} >= 60 THEN 'abandonado' "
        f"WHEN {inactive_days} < 30 THEN 'activo' ELSE 'inactivo' END"
    )


VIEWS_SQL = views_sql("clientes_transacciones", "maestra_clientes")
