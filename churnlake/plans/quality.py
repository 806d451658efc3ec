"""Data quality queries on the ingested data."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from churnlake.datasets import CUSTOMERS, DATASETS, TRANSACTIONS
from churnlake.jobs import typed
from churnlake.operators import drift, identity, lateness, quality
from churnlake.operators.loads import get_load_calendar
from churnlake.plans.events import dataset_sql
from churnlake.plans.inputs import (
    RUN_DATE,
    RUN_DATE_SQL,
    VIEWS_SQL,
    parse_amount_sql,
    parse_date_sql,
    load_run,
    read_transactions,
    status_sql,
)
from churnlake.sources.lake import Lake
from churnlake.sources.table_folder import TableFolder


def csv_shape_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each upload for bad headers and ragged or blank lines that permissive parsing hides."""
    tables = TableFolder(spark, folder)
    return quality.profile_csv_structure(
        tables.raw("landing_files"), tables.raw("landing_lines")
    )


CSV_STRUCTURE_SQL = rf"""
WITH layouts(dataset, header, width) AS (
    VALUES ('{TRANSACTIONS.name}', '{",".join(TRANSACTIONS.columns)}', 6),
           ('{CUSTOMERS.name}', '{",".join(CUSTOMERS.columns)}', 7)
),
measured AS (
    SELECT upload_id, line_no, line_text,
           CASE WHEN line_no = 1 THEN NULL WHEN trim(line_text, ' ') = '' THEN 0
                ELSE len(string_split(regexp_replace(line_text, '"(\\.|[^"\\])*"', '', 'g'), ','))
           END AS fields
    FROM landing_lines
)
SELECT upload_id, dataset,
       count(*) FILTER (line_no = 1 AND ltrim(line_text, chr(65279)) = header) > 0 AS header_ok,
       count(*) FILTER (fields = 0) AS n_blank,
       count(*) FILTER (fields BETWEEN 1 AND width - 1) AS n_short,
       count(*) FILTER (fields = width) AS n_full, count(*) FILTER (fields > width) AS n_long
FROM landing_files JOIN layouts ON dataset = {dataset_sql("object_key")}
LEFT JOIN measured USING (upload_id)
GROUP BY upload_id, dataset
"""


def quarantine_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine raw transactions that fail validation and return them with failure reasons."""
    layer = Lake.scratch(spark).typed
    typed.quarantine_transactions(
        TableFolder(spark, folder).raw(TRANSACTIONS.name), layer
    )
    return layer.read(typed.QUARANTINE).select(
        *TRANSACTIONS.raw_schema.names, "reasons"
    )


QUARANTINE_SQL = f"""
SELECT *, concat_ws(',',
    CASE WHEN coalesce(trim(id_cliente, ' '), '') = '' THEN 'missing_id' END,
    CASE WHEN {parse_date_sql("fecha_transaccion")} IS NULL THEN 'bad_date' END,
    CASE WHEN {parse_date_sql("fecha_transaccion")} > fecha_rutina THEN 'future_date' END,
    CASE WHEN {parse_amount_sql("monto")} IS NULL THEN 'bad_amount' END,
    CASE WHEN saldo_cuenta IS NOT NULL AND {parse_amount_sql("saldo_cuenta")} IS NULL
         THEN 'bad_balance' END) AS reasons
FROM clientes_transacciones WHERE reasons <> ''
"""


def load_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile null, distinct and unparseable counts and maximum length per column and load."""
    tables = TableFolder(spark, folder)
    profiles = (
        quality.profile_columns(tables.raw(name), ds) for name, ds in DATASETS.items()
    )
    return reduce(DataFrame.union, profiles)


COLUMN_PROFILE_SQL = f"""
WITH cells AS (
    SELECT '{TRANSACTIONS.name}' AS table_name, * FROM clientes_transacciones
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({", ".join(TRANSACTIONS.columns)}))
    UNION ALL
    SELECT '{CUSTOMERS.name}', * FROM maestra_clientes
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({", ".join(CUSTOMERS.columns)}))
)
SELECT table_name, fecha_rutina, column_name, count(*) AS n_rows, count(*) - count(cell) AS n_null,
       count(DISTINCT cell) AS n_distinct,
       count(cell) FILTER (
           starts_with(column_name, 'fecha') AND {parse_date_sql("cell")} IS NULL
           OR column_name IN ('monto', 'saldo_cuenta') AND {parse_amount_sql("cell")} IS NULL
       ) AS n_unreadable,
       max(length(cell)) AS max_length
FROM cells GROUP BY table_name, fecha_rutina, column_name
"""


def load_mix_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure drift in channel, type and amount distributions between consecutive loads."""
    return drift.compute_load_drift(read_transactions(spark, folder))


LOAD_DRIFT_SQL = f"""
WITH {VIEWS_SQL},
loads AS (
    SELECT fecha_rutina, count(*) AS n_rows, lag(count(*)) OVER in_order AS previous_rows,
           lead(fecha_rutina) OVER in_order AS next_load
    FROM transactions GROUP BY fecha_rutina WINDOW in_order AS (ORDER BY fecha_rutina)
),
cells AS (
    SELECT *, unnest(['canal', 'tipo_transaccion', 'monto']) AS column_name,
           unnest([canal, tipo_transaccion, floor(log10(greatest(abs(monto), 0.1)))::VARCHAR])
               AS cell
    FROM transactions JOIN loads USING (fecha_rutina)
),
differences AS (
    SELECT load AS fecha_rutina, column_name, sum(weight) AS difference, min(weight) > 0 AS is_new
    FROM (SELECT *, unnest([fecha_rutina, next_load]) AS load, unnest([1, -1]) / n_rows AS weight
          FROM cells)
    GROUP BY load, column_name, cell
)
SELECT fecha_rutina, column_name, n_rows, previous_rows, count(*) FILTER (is_new) AS n_new_values,
       sum(abs(difference)) / 2 AS drift, drift >= {drift.DRIFT_THRESHOLD} AS is_suspect
FROM differences JOIN loads USING (fecha_rutina) WHERE previous_rows > 0 GROUP BY 1, 2, 3, 4
"""


def amount_format_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count amounts by load and format, exposing those the parser nulls or silently misreads."""
    return quality.profile_amount_formats(
        TableFolder(spark, folder).raw(TRANSACTIONS.name)
    )


AMOUNT_FORMATS_SQL = f"""
SELECT fecha_rutina,
       CASE WHEN monto IS NULL THEN 'missing'
            WHEN {parse_amount_sql("monto")} IS NULL THEN 'unreadable'
            WHEN regexp_full_match(monto, '[0-9.-]*') THEN 'plain'
            WHEN contains(monto, '(') OR contains(monto, chr(8722)) THEN 'lost_sign'
            WHEN regexp_matches(monto, ',[0-9][0-9]?$') THEN 'decimal_comma'
            WHEN contains(monto, '/.') THEN 'currency_dot'
            WHEN regexp_matches(monto, '[0-9][eE][0-9]') THEN 'exponent'
            ELSE 'decorated' END AS amount_format,
       count(*) AS n_rows, coalesce(sum({parse_amount_sql("monto")}), 0) AS amount
FROM clientes_transacciones GROUP BY ALL
"""


def normalize_customer_text(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize case, whitespace and Unicode form in the raw customer master's text columns."""
    return quality.normalize_text_columns(
        TableFolder(spark, folder).raw(CUSTOMERS.name), CUSTOMERS
    )


def _normalized_sql(column: str) -> str:
    collapsed_sql = rf"regexp_replace({column}, '[\s\v\x85\p{{Z}}]+', ' ', 'g')"
    return f"nullif(nfc_normalize(upper(trim({collapsed_sql}, ' '))), '') AS {column}"


NORMALIZED_CUSTOMERS_SQL = f"""
SELECT {_normalized_sql("id_cliente")}, {_normalized_sql("nombre_completo")}, fecha_nacimiento,
       {_normalized_sql("genero")}, {_normalized_sql("ciudad")},
       {_normalized_sql("segmento_cliente")}, fecha_alta_cliente, fecha_rutina
FROM maestra_clientes
"""


def orphan_customer_ids(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find IDs that have transactions but no current master record, so reports omit them."""
    run = load_run(spark, folder, run_date)
    return quality.find_orphan_ids(run.totals, run.known_ids, run.snapshots)


ORPHAN_IDS_SQL = f"""
WITH {VIEWS_SQL}
SELECT id_cliente, total_transacciones AS n_transactions, monto_total AS amount,
       primera_transaccion AS first_date, ultima_transaccion AS last_date,
       (SELECT max(fecha_rutina) FROM snapshots WHERE snapshots.id_cliente = totals.id_cliente)
           AS last_master_load
FROM totals ANTI JOIN master USING (id_cliente)
"""


def misspelled_customer_ids(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find customers whose status and totals omit transactions due to ID padding or casing."""
    run = load_run(spark, folder, run_date)
    return identity.recover_id_variants(run.totals, run.known_ids, run_date)


MISSPELLED_IDS_SQL = f"""
WITH {VIEWS_SQL},
owners AS (
    SELECT *, upper(trim(id_cliente, ' ')) AS plain_id FROM customer_view
    QUALIFY count(*) OVER (PARTITION BY plain_id) = 1
),
strays AS (
    SELECT upper(trim(id_cliente, ' ')) AS plain_id, count(DISTINCT id_cliente) AS n_spellings,
           count(*) AS missed_transactions, coalesce(sum(monto), 0) AS missed_amount,
           {RUN_DATE_SQL} - max(fecha_transaccion) AS idle_days
    FROM activity ANTI JOIN master USING (id_cliente) GROUP BY plain_id
)
SELECT id_cliente, n_spellings, missed_transactions, missed_amount,
       estado_cliente AS reported_status,
       {status_sql("least(dias_sin_transaccion, idle_days)")} AS corrected_status
FROM owners JOIN strays USING (plain_id)
"""


def repeated_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate transactions. The model does not deduplicate, so it counts every copy."""
    return quality.find_duplicate_rows(
        TableFolder(spark, folder).raw(TRANSACTIONS.name), TRANSACTIONS
    )


DUPLICATE_TRANSACTIONS_SQL = """
SELECT * EXCLUDE (fecha_rutina), count(*) AS n_copies, count(DISTINCT fecha_rutina) AS n_loads,
       min(fecha_rutina) AS first_load, max(fecha_rutina) AS last_load
FROM clientes_transacciones GROUP BY ALL HAVING count(*) > 1
"""


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count late-arriving transactions per load and summarize arrival delays in days."""
    transactions = read_transactions(spark, folder)
    return lateness.profile_arrival_delays(
        transactions, get_load_calendar(transactions)
    )


ARRIVAL_PROFILE_SQL = f"""
WITH {VIEWS_SQL},
loads AS (
    SELECT fecha_rutina, lag(fecha_rutina) OVER (ORDER BY fecha_rutina) AS previous_load
    FROM transactions GROUP BY fecha_rutina
)
SELECT fecha_rutina, count(*) AS n_rows, count(*) - count(delay) AS n_undated,
       count(*) FILTER (delay < 0) AS n_future,
       count(*) FILTER (fecha_transaccion <= previous_load) AS n_late,
       quantile_disc(delay, 0.5) FILTER (delay >= 0) AS median_delay,
       max(delay) FILTER (delay >= 0) AS max_delay
FROM (SELECT *, fecha_rutina - fecha_transaccion AS delay FROM transactions)
JOIN loads USING (fecha_rutina) GROUP BY fecha_rutina
"""


def churn_undone_by_late_rows(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find customers wrongly reported as churned in a past run because of late-arriving data."""
    run = load_run(spark, folder, run_date)
    return lateness.find_false_churn(run.activity, get_load_calendar(run.transactions))


FALSE_CHURN_SQL = f"""
WITH {VIEWS_SQL}
SELECT id_cliente, run_date, max(fecha_transaccion) FILTER (fecha_rutina <= run_date) AS seen_last,
       max(fecha_transaccion) AS true_last,
       min(fecha_rutina) FILTER (run_date - fecha_transaccion < 60) AS corrected_on
FROM activity
JOIN (SELECT DISTINCT fecha_rutina AS run_date FROM transactions) ON fecha_transaccion <= run_date
GROUP BY id_cliente, run_date
HAVING run_date - seen_last >= 60 AND run_date - true_last < 60
"""
