"""Queries that run a streaming job over an input table and return the job's output table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from churnlake.datasets import TRANSACTIONS
from churnlake.operators.conform import cast_columns_on_read
from churnlake.plans.events import EVENT_VALIDATION_SQL
from churnlake.plans.inputs import (
    RUN_DATE,
    RUN_DATE_SQL,
    VIEWS_SQL,
    load_run,
    status_sql,
)
from churnlake.session import create_scratch_dir
from churnlake.sources.table_folder import TableFolder
from churnlake.streaming.alerts import AbandonmentAlerts, ReactivationAlerts
from churnlake.streaming.transactions import (
    CustomerStatus,
    DailyChannelTotals,
    SegmentVolume,
)
from churnlake.streaming.uploads import UploadMonitor, UploadReadiness


def stream_upload_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Count accepted and rejected upload events per hour, after deduplication."""
    job = UploadMonitor(spark, create_scratch_dir(spark))
    job.start(TableFolder(spark, folder).stream("upload_events")).awaitTermination()
    return job.hourly.read()


HOURLY_UPLOADS_SQL = f"""
WITH {EVENT_VALIDATION_SQL}
SELECT date_trunc('hour', event_time) AS hour_start, coalesce(reason, 'accepted') AS outcome,
       count(*) AS n_events, sum(if(reason IS NULL, size_bytes, 0))::BIGINT AS total_bytes
FROM (SELECT DISTINCT * FROM verdicts) GROUP BY ALL
"""


def stream_uploads_ready(spark: SparkSession, folder: str) -> DataFrame:
    """Track when each input file arrived and when both were ready, per bucket and day."""
    job = UploadReadiness(spark, create_scratch_dir(spark))
    job.start(TableFolder(spark, folder).stream("upload_events")).awaitTermination()
    return job.readiness.read()


UPLOAD_READINESS_SQL = f"""
WITH {EVENT_VALIDATION_SQL}
SELECT bucket_name, event_time::DATE AS fecha_rutina,
       min(event_time) FILTER (file_name = 'clientes_transacciones.csv') AS transactions_at,
       min(event_time) FILTER (file_name = 'maestra_clientes.csv') AS customers_at,
       if(count(DISTINCT file_name) = 2, greatest(transactions_at, customers_at), NULL) AS ready_at
FROM verdicts WHERE reason IS NULL GROUP BY 1, 2
"""


def stream_customer_status(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each customer's totals and churn status, updated incrementally from the stream."""
    job = CustomerStatus(spark, create_scratch_dir(spark))
    job.start(_read_transaction_stream(spark, folder), run_date).awaitTermination()
    return job.statuses()


CUSTOMER_STATUS_SQL = f"""
WITH {VIEWS_SQL}
SELECT id_cliente, total_transacciones, monto_total, ultima_transaccion,
       {RUN_DATE_SQL} - ultima_transaccion AS dias_sin_transaccion,
       {status_sql("dias_sin_transaccion")} AS estado_cliente
FROM totals
"""


def stream_reactivation_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert for each reactivation of a churned customer, in the load that contains it."""
    job = ReactivationAlerts(spark, create_scratch_dir(spark))
    job.start(
        _read_transaction_stream(spark, folder), whole_loads=True
    ).awaitTermination()
    return job.alerts.read()


REACTIVATION_ALERTS_SQL = f"""
WITH {VIEWS_SQL},
usable AS (
    SELECT DISTINCT id_cliente, fecha_transaccion AS fecha, fecha_rutina FROM transactions
    WHERE id_cliente IS NOT NULL AND fecha_transaccion <= fecha_rutina
)
SELECT id_cliente, fecha AS fecha_reactivacion,
       greatest(max(fecha) OVER earlier_loads, lag(fecha) OVER same_load) AS previous_date,
       fecha - previous_date AS dias_abandono, fecha_rutina
FROM usable
WINDOW same_load AS (PARTITION BY id_cliente, fecha_rutina ORDER BY fecha),
       earlier_loads AS (PARTITION BY id_cliente ORDER BY fecha_rutina
                         RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY dias_abandono >= 60
"""


def stream_abandonment_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert when a customer churns, in the first load where the churn is detected."""
    job = AbandonmentAlerts(spark, create_scratch_dir(spark))
    job.start(_read_transaction_stream(spark, folder)).awaitTermination()
    job.close_loads()
    return job.alerts.read()


ABANDONMENT_ALERTS_SQL = f"""
WITH {VIEWS_SQL}
SELECT id_cliente, max(fecha_transaccion) AS ultima_transaccion,
       run_date - ultima_transaccion AS dias_sin_transaccion, run_date AS fecha_rutina
FROM transactions
JOIN (SELECT DISTINCT fecha_rutina AS run_date FROM transactions)
    ON transactions.fecha_rutina <= run_date
WHERE id_cliente IS NOT NULL AND fecha_transaccion <= transactions.fecha_rutina
GROUP BY id_cliente, run_date
QUALIFY dias_sin_transaccion >= 60
    AND lag(dias_sin_transaccion, 1, 0) OVER (PARTITION BY id_cliente ORDER BY run_date) < 60
"""


def stream_daily_channel_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate totals by day and channel, counting late rows under their transaction date."""
    job = DailyChannelTotals(spark, create_scratch_dir(spark))
    job.start(_read_transaction_stream(spark, folder)).awaitTermination()
    return job.totals.read().drop("year")


DAILY_CHANNEL_TOTALS_SQL = f"""
WITH {VIEWS_SQL}
SELECT fecha_transaccion AS fecha, canal, count(*) AS n_transactions,
       coalesce(sum(monto), 0) AS amount, max(fecha_rutina) AS last_load
FROM transactions WHERE fecha_transaccion IS NOT NULL GROUP BY ALL
"""


def stream_segment_sliding_volume(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Aggregate each segment's volume over four-week sliding windows that start every Monday."""
    job = SegmentVolume(spark, create_scratch_dir(spark))
    customers = load_run(spark, folder, run_date).customer_dimension
    job.start(
        _read_transaction_stream(spark, folder), customers, run_date
    ).awaitTermination()
    return job.volumes()


SLIDING_SEGMENT_VOLUME_SQL = f"""
WITH {VIEWS_SQL}
SELECT window_start, segmento_cliente, count(*) AS n_transactions, coalesce(sum(monto), 0) AS amount
FROM (
    SELECT *, date_trunc('week', fecha_transaccion)::DATE - unnest([0, 7, 14, 21]) AS window_start
    FROM activity JOIN master USING (id_cliente)
)
GROUP BY ALL
"""


def _read_transaction_stream(spark: SparkSession, folder: str) -> DataFrame:
    return cast_columns_on_read(
        TableFolder(spark, folder).stream(TRANSACTIONS.name), TRANSACTIONS
    )
