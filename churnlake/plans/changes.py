"""Queries for incremental merges into stored tables and for customer master history."""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from churnlake.datasets import CUSTOMERS, DATASETS
from churnlake.jobs import erasure, incremental
from churnlake.jobs.reporting import TRANSACTION_FACT
from churnlake.operators import master_history, star
from churnlake.operators.loads import run_dates
from churnlake.plans.inputs import (
    RUN_DATE,
    VIEWS_SQL,
    read_categories,
    load_run,
    read_snapshots,
    read_transactions,
)
from churnlake.plans.model import fact_transactions
from churnlake.session import run_concurrently, create_scratch_dir
from churnlake.sources.lake import Lake
from churnlake.sources.table_folder import TableFolder
from churnlake.sources.versioned import VersionedTable


def merge_reactivation_fact(
    spark: SparkSession,
    folder: str,
    run_date: date = RUN_DATE,
    earlier_run: date = date(2024, 11, 15),
) -> DataFrame:
    """Merge this run into an earlier run's reactivation fact and return each row's change type."""
    run = load_run(spark, folder, run_date)
    fact, episodes = (
        VersionedTable(spark, create_scratch_dir(spark)) for _ in range(2)
    )
    loads = incremental.immutable_load_versions(run_dates(run.transactions))
    prior_loads = incremental.immutable_load_versions(
        load for load in loads if load <= earlier_run
    )
    incremental.merge_reactivations(
        fact, episodes, replace(run, run_date=earlier_run), prior_loads
    )
    return incremental.merge_reactivations(fact, episodes, run, loads)


REACTIVATION_CHANGES_SQL = f"""
WITH {VIEWS_SQL},
old_days AS (
    SELECT id_cliente, fecha_transaccion AS fecha, count(*) AS n, coalesce(sum(monto), 0) AS amount,
           fecha - lag(fecha_transaccion) OVER (PARTITION BY id_cliente ORDER BY fecha) AS gap
    FROM activity WHERE greatest(fecha_rutina, fecha_transaccion) <= DATE '2024-11-15'
    GROUP BY id_cliente, fecha_transaccion
),
old_fact AS (
    SELECT id_cliente, max(gap) AS gap, min(fecha) AS fecha_reactivacion, sum(n)::BIGINT AS n,
           sum(amount) AS amount
    FROM (
        SELECT *, count(*) FILTER (gap >= 60) OVER (PARTITION BY id_cliente ORDER BY fecha) AS spell
        FROM old_days SEMI JOIN master USING (id_cliente)
    )
    WHERE spell > 0 GROUP BY id_cliente, spell
)
SELECT id_cliente, fecha_reactivacion,
       CASE WHEN gap IS NULL THEN 'insert' WHEN new.dias_abandono IS NULL THEN 'delete'
            WHEN gap = new.dias_abandono AND n = new.transacciones_post_reactivacion
                 AND amount = new.monto_post_reactivacion THEN 'keep'
            ELSE 'update' END AS change_type,
       coalesce(new.dias_abandono, gap) AS dias_abandono,
       coalesce(new.transacciones_post_reactivacion, n) AS transacciones_post_reactivacion,
       coalesce(new.monto_post_reactivacion, amount) AS monto_post_reactivacion
FROM old_fact FULL JOIN reactivations AS new USING (id_cliente, fecha_reactivacion)
"""


def upsert_customer_master(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the master snapshots one at a time and return every customer ever loaded."""
    snapshots = read_snapshots(spark, folder)
    table = VersionedTable(spark, create_scratch_dir(spark))
    batches = [
        incremental.immutable_load_versions([load]) for load in run_dates(snapshots)
    ]
    for batch in batches or [{}]:
        incremental.upsert_master(table, snapshots, batch)
    return table.read()


UPSERTED_MASTER_SQL = f"""
WITH {VIEWS_SQL}
SELECT * EXCLUDE (fecha_rutina), min(fecha_rutina) OVER (PARTITION BY id_cliente) AS first_load,
       fecha_rutina AS last_load,
       fecha_rutina = (SELECT max(fecha_rutina) FROM snapshots) AS is_current
FROM resolved QUALIFY fecha_rutina = max(fecha_rutina) OVER (PARTITION BY id_cliente)
"""


def extend_channel_dimension(
    spark: SparkSession, folder: str, first_build_before: date = date(2024, 1, 1)
) -> DataFrame:
    """Build the channel dimension from the older loads, then extend it with the newer ones."""
    transactions = read_transactions(spark, folder)
    categories = read_categories(spark, folder).channels
    table = VersionedTable(spark, create_scratch_dir(spark))
    is_older = col("fecha_rutina") < first_build_before
    for batch in (transactions.where(is_older), transactions.where(~is_older)):
        incremental.extend_dimension(table, batch, star.CHANNEL, categories)
    return table.read()


EXTENDED_CHANNELS_SQL = """
SELECT row_number() OVER (ORDER BY min(fecha_rutina), canal) AS canal_id, canal,
       coalesce(categoria, 'otro') AS categoria, min(fecha_rutina) AS first_load
FROM clientes_transacciones LEFT JOIN canal_categorias USING (canal)
WHERE canal IS NOT NULL GROUP BY canal, canal_categorias.categoria
"""


def master_snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive master snapshots."""
    return master_history.diff_snapshots(read_snapshots(spark, folder))


SNAPSHOT_PRESENCE_SQL = """
loads AS (
    SELECT fecha_rutina, lead(fecha_rutina) OVER (ORDER BY fecha_rutina) AS next_load,
           row_number() OVER (ORDER BY fecha_rutina) AS load_no
    FROM snapshots GROUP BY fecha_rutina
),
appearances AS (SELECT * FROM resolved JOIN loads USING (fecha_rutina))"""

SNAPSHOT_CHANGES_SQL = f"""
WITH {VIEWS_SQL}, {SNAPSHOT_PRESENCE_SQL}
SELECT coalesce(new.id_cliente, old.id_cliente) AS id_cliente,
       coalesce(new.fecha_rutina, old.next_load) AS fecha_rutina,
       CASE WHEN old.id_cliente IS NULL THEN 'insert'
            WHEN new.id_cliente IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       CASE WHEN change_type = 'update' THEN concat_ws(',',
           if(old.nombre_completo IS DISTINCT FROM new.nombre_completo, 'nombre_completo', NULL),
           if(old.fecha_nacimiento IS DISTINCT FROM new.fecha_nacimiento, 'fecha_nacimiento', NULL),
           if(old.genero IS DISTINCT FROM new.genero, 'genero', NULL),
           if(old.ciudad IS DISTINCT FROM new.ciudad, 'ciudad', NULL),
           if(old.segmento_cliente IS DISTINCT FROM new.segmento_cliente, 'segmento_cliente', NULL),
           if(old.fecha_alta_cliente IS DISTINCT FROM new.fecha_alta_cliente,
              'fecha_alta_cliente', NULL))
       END AS changed_columns
FROM (SELECT * FROM appearances WHERE next_load IS NOT NULL) AS old
FULL JOIN appearances AS new ON new.id_cliente = old.id_cliente AND new.fecha_rutina = old.next_load
WHERE changed_columns IS DISTINCT FROM ''
"""


def customer_history_versions(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write and read back the SCD Type 2 customer dimension, which tracks segment and city."""
    layer = Lake.scratch(spark).model
    table_name = "dim_cliente_historia"
    versions = master_history.build_scd2_history(read_snapshots(spark, folder))
    layer.replace_run(table_name, versions, run_date)
    return layer.read_run(table_name, run_date, versions.columns)


CUSTOMER_VERSIONS_SQL = f"""
WITH {VIEWS_SQL}, {SNAPSHOT_PRESENCE_SQL},
islands AS (
    SELECT *, load_no - row_number() OVER (
        PARTITION BY id_cliente, segmento_cliente, ciudad ORDER BY load_no) AS island
    FROM appearances
)
SELECT id_cliente, row_number() OVER (PARTITION BY id_cliente ORDER BY min(load_no)) AS version_no,
       segmento_cliente, ciudad, min(fecha_rutina) AS valid_from,
       last(next_load ORDER BY load_no) AS valid_to
FROM islands GROUP BY id_cliente, segmento_cliente, ciudad, island
"""


def volume_by_historic_segment(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Aggregate monthly volume by each customer's segment as of the transaction date."""
    run = load_run(spark, folder, run_date)
    return master_history.volume_by_point_in_time_segment(
        run.activity, run.snapshots, run_date
    )


HISTORIC_SEGMENT_VOLUME_SQL = f"""
WITH {VIEWS_SQL}
SELECT date_trunc('month', fecha_transaccion)::DATE AS month_start,
       resolved.id_cliente IS NOT NULL AS in_master, segmento_cliente, count(*) AS n_transactions,
       count(DISTINCT activity.id_cliente) AS n_customers, coalesce(sum(monto), 0) AS amount
FROM activity
ASOF LEFT JOIN (SELECT DISTINCT fecha_rutina AS in_force FROM snapshots)
    ON fecha_transaccion >= in_force
LEFT JOIN resolved ON resolved.id_cliente = activity.id_cliente AND resolved.fecha_rutina = in_force
GROUP BY ALL
"""


def erase_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Erase customers removed from the master and return audit counts per table and load."""
    tables = TableFolder(spark, folder)
    lake = replace(Lake.scratch(spark), prefixed=True)
    write_tasks = [
        lambda: lake.model.write(TRANSACTION_FACT, fact_transactions(spark, folder)),
        *(partial(lake.raw.write, name, tables.raw(name)) for name in DATASETS),
        *(partial(lake.typed.write, name, tables.read(name)) for name in DATASETS),
    ]
    run_concurrently(spark, write_tasks)
    removed_customers = erasure.find_removed_customers(lake.typed.read(CUSTOMERS.name))
    return erasure.erase_customers(lake, removed_customers).drop("database")


ERASURE_AUDIT_SQL = """
WITH stored AS (
    SELECT table_name, fecha_rutina, id_cliente,
           nullif(translate(trim(id_cliente, ' '), 'abcdefghijklmnopqrstuvwxyz',
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS folded
    FROM (
        SELECT unnest(['rdv_maestra_clientes', 'udv_maestra_clientes']) AS table_name,
               fecha_rutina, id_cliente
        FROM maestra_clientes
        UNION ALL
        SELECT unnest(['rdv_clientes_transacciones', 'udv_clientes_transacciones',
                       'ddv_fact_transacciones']), fecha_rutina, id_cliente
        FROM clientes_transacciones
    )
),
departed AS (
    SELECT folded, true AS erased FROM stored WHERE table_name = 'rdv_maestra_clientes'
    GROUP BY folded HAVING max(fecha_rutina) < (SELECT max(fecha_rutina) FROM maestra_clientes)
)
SELECT table_name, fecha_rutina, count(erased) AS rows_erased, count(*) - rows_erased AS rows_left,
       count(DISTINCT id_cliente) FILTER (erased IS NULL) AS ids_left
FROM stored LEFT JOIN departed USING (folded) GROUP BY table_name, fecha_rutina
"""
