"""Queries that cast raw tables to their typed schemas and write them to a lake."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from churnlake.datasets import CUSTOMERS, TRANSACTIONS
from churnlake.jobs import typed
from churnlake.operators import conform
from churnlake.plans.inputs import (
    RUN_DATE,
    RUN_DATE_SQL,
    VIEWS_SQL,
    typed_customers_sql,
    typed_transactions_sql,
)
from churnlake.session import run_concurrently
from churnlake.sources.lake import Lake
from churnlake.sources.table_folder import TableFolder

# Maps each raw table name to its dataset.
RAW_TABLES = {
    "clientes_transacciones": TRANSACTIONS,
    "maestra_clientes": CUSTOMERS,
    "legacy_transacciones": TRANSACTIONS,
    "legacy_clientes": CUSTOMERS,
}


def type_transactions_run(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the typing job and return the run's transactions with dates and decimal amounts."""
    return _run_typing_job(
        TableFolder(spark, folder), "clientes_transacciones", run_date
    )


TYPED_TRANSACTIONS_RUN_SQL = f"""
WITH {VIEWS_SQL} SELECT * FROM transactions WHERE fecha_rutina = {RUN_DATE_SQL}
"""


def type_customers_run(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the typing job and return the master snapshot with parsed birth and sign-up dates."""
    return _run_typing_job(TableFolder(spark, folder), "maestra_clientes", run_date)


TYPED_CUSTOMERS_RUN_SQL = f"""
WITH {VIEWS_SQL} SELECT * FROM snapshots WHERE fecha_rutina = {RUN_DATE_SQL}
"""


def type_alternate_date_layout(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Cast one run of legacy transactions, whose run date is the string column ``fecha``."""
    return _run_typing_job(TableFolder(spark, folder), "legacy_transacciones", run_date)


TYPED_LEGACY_TRANSACTIONS_SQL = typed_transactions_sql(
    f"(SELECT *, {RUN_DATE_SQL} AS fecha_rutina FROM legacy_transacciones "
    f"WHERE fecha = '{RUN_DATE}')"
)


def type_undated_layout(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Cast the legacy customer master and add ``run_date`` as its missing run date column."""
    return _run_typing_job(TableFolder(spark, folder), "legacy_clientes", run_date)


TYPED_LEGACY_CUSTOMERS_SQL = typed_customers_sql(
    f"(SELECT *, {RUN_DATE_SQL} AS fecha_rutina FROM legacy_clientes)"
)


def stage_row_counts(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count each raw table's rows in total, in the run, and as read back from the typed layer."""
    tables = TableFolder(spark, folder)

    def count_rows(name: str) -> DataFrame:
        raw = tables.raw(name)
        run_df = conform.select_run(raw, run_date)
        typed_df = _run_typing_job(tables, name, run_date)
        stage_counts = conform.count_rows_by_stage(
            table=raw, run=run_df, typed=typed_df
        )
        return stage_counts.select(lit(name).alias("table_name"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(spark, [partial(count_rows, n) for n in RAW_TABLES]),
    )


STAGE_ROW_COUNTS_SQL = f"""
WITH counts(table_name, in_table, in_run) AS (
    SELECT 'clientes_transacciones', count(*), count(*) FILTER (fecha_rutina = {RUN_DATE_SQL})
    FROM clientes_transacciones
    UNION ALL
    SELECT 'maestra_clientes', count(*), count(*) FILTER (fecha_rutina = {RUN_DATE_SQL})
    FROM maestra_clientes
    UNION ALL
    SELECT 'legacy_transacciones', count(*), count(*) FILTER (fecha = '{RUN_DATE}')
    FROM legacy_transacciones
    UNION ALL
    SELECT 'legacy_clientes', count(*), count(*) FROM legacy_clientes
)
SELECT table_name, unnest(['table', 'run', 'typed']) AS stage,
       unnest([in_table, in_run, in_run]) AS n_rows
FROM counts
"""


def backfill_with_restart(
    spark: SparkSession, folder: str, stop_before: date = date(2024, 1, 1)
) -> DataFrame:
    """Run a partial backfill, resume it, and return the full typed transaction history."""
    raw = TableFolder(spark, folder).raw(TRANSACTIONS.name)
    layer = Lake.scratch(spark).typed
    typed.backfill(raw, TRANSACTIONS, layer, before=stop_before)
    typed.backfill(raw, TRANSACTIONS, layer)
    return layer.read(TRANSACTIONS.name)


TYPED_HISTORY_SQL = typed_transactions_sql("clientes_transacciones")


def read_load_columns(
    spark: SparkSession,
    folder: str,
    run_date: date = RUN_DATE,
    table_name: str = " Clientes_Transacciones ",
) -> DataFrame:
    """Read two columns of one load from the registered typed table by an unnormalized name."""
    layer = Lake.scratch(spark).typed
    layer.write(TRANSACTIONS.name, TableFolder(spark, folder).read(TRANSACTIONS.name))
    return layer.read_run(table_name, run_date, ["id_cliente", "monto"])


LOAD_COLUMNS_SQL = f"SELECT id_cliente, monto FROM ({TYPED_TRANSACTIONS_RUN_SQL})"


def _run_typing_job(tables: TableFolder, name: str, run_date: date) -> DataFrame:
    """Register a raw table in place under its dataset name and run the typing job."""
    dataset = RAW_TABLES[name]
    lake = Lake.scratch(tables.spark)
    lake.raw.register(
        dataset.name, tables.raw(name).schema, partitions=(), path=tables.path(name)
    )
    typed.type_run(lake.raw.database, dataset.name, run_date, lake.typed)
    return lake.typed.read_run(dataset.name, run_date)
