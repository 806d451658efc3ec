"""Business report queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from churnlake.jobs.model import build_star_schema
from churnlake.jobs.reporting import save_business_reports
from churnlake.operators import reports
from churnlake.plans.inputs import (
    RUN_DATE,
    RUN_DATE_SQL,
    VIEWS_SQL,
    read_categories,
    load_run,
)
from churnlake.session import create_scratch_dir
from churnlake.sources.files import join
from churnlake.sources.lake import Lake
from churnlake.sources.results import read_result, save_result


def report_customer_preview(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the first ten customers ordered by ID."""
    return reports.customer_preview(
        load_run(spark, folder, run_date).customer_dimension
    )


CUSTOMER_PREVIEW_SQL = f"""
WITH {VIEWS_SQL}
SELECT id_cliente, nombre_completo, edad, segmento_cliente FROM master ORDER BY id_cliente LIMIT 10
"""


def report_segment_sizes(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count customers per segment, largest segment first."""
    return reports.segment_sizes(load_run(spark, folder, run_date).customer_dimension)


SEGMENT_SIZES_SQL = f"""
WITH {VIEWS_SQL} SELECT segmento_cliente, count(*) AS total_clientes FROM master GROUP BY ALL
"""


def export_churn_list(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Export all churned customers with their names and history to CSV and read the report back."""
    report = load_run(spark, folder, run_date).churn_list
    output_dir = join(create_scratch_dir(spark), "clientes_abandonados")
    save_result(report, output_dir)
    return read_result(spark, output_dir, report.schema)


CHURN_LIST_SQL = f"""
WITH {VIEWS_SQL}
SELECT id_cliente, nombre_completo, segmento_cliente, churn.* EXCLUDE (id_cliente)
FROM churn JOIN master USING (id_cliente)
"""


def report_top_churned(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the 20 churned customers who have been inactive the longest."""
    return reports.top_churned(load_run(spark, folder, run_date).churn_list)


TOP_CHURNED_SQL = (
    f"{CHURN_LIST_SQL} ORDER BY dias_sin_transaccion DESC, id_cliente LIMIT 20"
)


def report_churn_by_segment(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Rank segments by churned customers, with their average days inactive and lifetime amount."""
    return reports.churn_by_segment(load_run(spark, folder, run_date).churn_list)


CHURN_BY_SEGMENT_SQL = f"""
WITH {VIEWS_SQL}
SELECT segmento_cliente, count(*) AS clientes_abandonados,
       avg(dias_sin_transaccion) AS promedio_dias_abandono,
       avg(monto_total) AS promedio_monto_historico, min(ultima_transaccion) AS abandono_mas_antiguo
FROM customer_view WHERE estado_cliente = 'abandonado' GROUP BY ALL
"""


def report_churn_summary(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the churn count, average days inactive and the segment with the most churn."""
    return reports.churn_summary(load_run(spark, folder, run_date).churn_list)


CHURN_SUMMARY_SQL = f"""
WITH {VIEWS_SQL},
worst AS (
    SELECT segmento_cliente, count(*) AS customers FROM churn JOIN master USING (id_cliente)
    GROUP BY ALL ORDER BY customers DESC, segmento_cliente NULLS LAST LIMIT 1
)
SELECT count(*) AS clientes_abandonados, avg(dias_sin_transaccion) AS promedio_dias_abandono,
       (SELECT segmento_cliente FROM worst) AS segmento_mas_abandono,
       coalesce((SELECT customers FROM worst), 0) AS abandonados_segmento
FROM churn
"""


def report_reactivations(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the 20 latest reactivations that led to at least two transactions."""
    return reports.get_latest_reactivations(
        load_run(spark, folder, run_date).return_list
    )


LATEST_REACTIVATIONS_SQL = f"""
WITH {VIEWS_SQL}
SELECT id_cliente, nombre_completo, segmento_cliente, reactivations.* EXCLUDE (id_cliente)
FROM reactivations JOIN master USING (id_cliente)
WHERE transacciones_post_reactivacion >= 2
ORDER BY fecha_reactivacion DESC, id_cliente LIMIT 20
"""


def report_reactivation_summary(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Summarize reactivation counts, average days inactive and post-reactivation activity."""
    return reports.reactivation_summary(
        load_run(spark, folder, run_date).reactivation_fact
    )


REACTIVATION_SUMMARY_SQL = f"""
WITH {VIEWS_SQL}
SELECT count(DISTINCT id_cliente) AS clientes_reactivados, count(*) AS reactivaciones,
       avg(dias_abandono) AS promedio_dias_abandono,
       avg(transacciones_post_reactivacion) AS promedio_transacciones_post,
       avg(monto_post_reactivacion) AS promedio_monto_post
FROM reactivations
"""


def report_dashboard(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the five executive KPIs: customers, activity, churned, reactivated and amount."""
    run = load_run(spark, folder, run_date).in_one_pass()
    return reports.dashboard(
        run.customer_dimension,
        run.transactions,
        run.churn_fact,
        run.reactivation_fact,
        run_date,
    )


DASHBOARD_METRICS_SQL = f"""
latest_load AS (SELECT * FROM transactions WHERE fecha_rutina = {RUN_DATE_SQL}),
figures(metrica, valor) AS (
    VALUES ('Total Clientes', (SELECT count(*) FROM master)),
           ('Clientes Activos', (SELECT count(*) FROM latest_load)),
           ('Clientes Abandonados (60+ dias)', (SELECT count(*) FROM churn)),
           ('Clientes Reactivados', (SELECT count(DISTINCT id_cliente) FROM reactivations)),
           ('Monto Total Transaccionado (Dic 2024)', (SELECT sum(monto) FROM latest_load))
)"""

DASHBOARD_SQL = f"WITH {VIEWS_SQL}, {DASHBOARD_METRICS_SQL} SELECT * FROM figures"


def report_stored_model(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the six business reports on the registered star schema and read them back from CSV."""
    layer = Lake.scratch(spark).model
    build_star_schema(
        load_run(spark, folder, run_date), read_categories(spark, folder), layer
    )
    return save_business_reports(layer, run_date, create_scratch_dir(spark))


CHURN_SEGMENT_ORDER_SQL = "clientes_abandonados DESC, segmento_cliente"
METRIC_ORDER_SQL = f"list_position({reports.dashboard_labels(RUN_DATE)}, metrica)"
BUSINESS_REPORTS_SQL = "\nUNION ALL BY NAME\n".join(
    f"SELECT '{name}' AS report, row_number() OVER (ORDER BY {order}) AS row_no, * FROM ({query})"
    for name, query, order in (
        ("report_customer_preview", CUSTOMER_PREVIEW_SQL, "id_cliente"),
        (
            "report_segment_sizes",
            SEGMENT_SIZES_SQL,
            "total_clientes DESC, segmento_cliente",
        ),
        (
            "report_top_churned",
            TOP_CHURNED_SQL,
            "dias_sin_transaccion DESC, id_cliente",
        ),
        ("report_churn_by_segment", CHURN_BY_SEGMENT_SQL, CHURN_SEGMENT_ORDER_SQL),
        (
            "report_reactivations",
            LATEST_REACTIVATIONS_SQL,
            "fecha_reactivacion DESC, id_cliente",
        ),
        ("report_dashboard", DASHBOARD_SQL, METRIC_ORDER_SQL),
    )
)


def churn_rate_cube(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the churn rate for every combination of segment, city and age band."""
    return reports.churn_rate_cube(load_run(spark, folder, run_date).customer_360)


CHURN_RATE_CUBE_SQL = f"""
WITH {VIEWS_SQL}
SELECT grouping(segmento_cliente) = 0 AS by_segment, grouping(ciudad) = 0 AS by_city,
       grouping(age_band) = 0 AS by_age, segmento_cliente, ciudad, age_band,
       count(*) AS n_customers, count(*) FILTER (estado_cliente = 'abandonado') AS n_abandoned,
       n_abandoned / n_customers AS churn_rate
FROM (SELECT *, CASE WHEN edad >= 0 THEN edad // 10 * 10 END AS age_band FROM customer_view)
GROUP BY CUBE (segmento_cliente, ciudad, age_band) HAVING count(*) > 0
"""


def at_risk_customers(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each segment's 20 highest-value customers who are close to churning."""
    return reports.at_risk_customers(load_run(spark, folder, run_date).customer_360)


AT_RISK_CUSTOMERS_SQL = f"""
WITH {VIEWS_SQL}
SELECT id_cliente, segmento_cliente,
       row_number() OVER (PARTITION BY segmento_cliente ORDER BY monto_total DESC, id_cliente)
           AS segment_rank,
       monto_total, dias_sin_transaccion, ultima_transaccion + 60 AS abandons_on
FROM customer_view WHERE dias_sin_transaccion BETWEEN 30 AND 59
QUALIFY segment_rank <= 20
"""
