"""Queries that write tables to demonstrate catalog crawling, statistics and schema evolution."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from churnlake.datasets import DATASETS, TRANSACTIONS
from churnlake.jobs import cataloging
from churnlake.plans.inputs import VIEWS_SQL, parse_date_sql
from churnlake.session import run_concurrently
from churnlake.sources.lake import Lake, overwrite_partitions
from churnlake.sources.table_folder import TableFolder


def catalog_crawl(spark: SparkSession, folder: str) -> DataFrame:
    """Crawl unregistered raw and typed copies of both datasets and return their column metadata."""
    tables = TableFolder(spark, folder)
    lake = Lake.scratch(spark)
    raw = replace(lake.raw, prefix="rdv_")
    typed = replace(lake.typed, prefix="udv_")
    write_tasks = [
        partial(overwrite_partitions, read(name), layer.path(name))
        for name in DATASETS
        for layer, read in ((raw, tables.raw), (typed, tables.read))
    ]
    run_concurrently(spark, write_tasks)
    crawl_results = run_concurrently(
        spark, [partial(cataloging.crawl, layer) for layer in (raw, typed)]
    )
    raw_columns, typed_columns = map(
        cataloging.describe_columns, (raw, typed), crawl_results
    )
    return raw_columns.union(typed_columns)


CRAWLED_COLUMNS_SQL = f"WITH {VIEWS_SQL}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{prefix}{name}' AS table_name, '{field.name}' AS column_name, {ordinal} AS ordinal,
               '{field.dataType.simpleString()}' AS data_type,
               {field.name == "fecha_rutina"} AS is_partition, count({field.name}) AS n_filled
        FROM {relation} HAVING count(*) > 0"""
    for name, view in zip(DATASETS, ("transactions", "snapshots"))
    for prefix, relation, schema in (
        ("rdv_", name, DATASETS[name].raw_schema),
        ("udv_", view, DATASETS[name].typed_schema),
    )
    for ordinal, field in enumerate(schema, start=1)
)


def catalog_partition_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the location, row count and size of each load partition as recorded in the catalog."""
    tables = TableFolder(spark, folder)
    layer = Lake.scratch(spark).raw
    run_concurrently(
        spark, [partial(layer.write, name, tables.raw(name)) for name in DATASETS]
    )
    return cataloging.record_statistics(layer, list(DATASETS))


def catalog_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Append transactions from two source systems with different schemas to one raw table.

    The legacy system has a different column order, numeric IDs and two extra columns.
    """
    tables = TableFolder(spark, folder)
    layer = Lake.scratch(spark).raw
    for source in ("clientes_transacciones", "legacy_transacciones"):
        cataloging.append_with_schema_evolution(
            layer, TRANSACTIONS.name, tables.raw(source), source
        )
    return layer.read(TRANSACTIONS.name)


MERGED_SCHEMAS_SQL = f"""
SELECT id_cliente, fecha_transaccion, tipo_transaccion, monto, saldo_cuenta, canal,
       NULL AS fecha, NULL AS lote, fecha_rutina, 'clientes_transacciones' AS origen
FROM clientes_transacciones
UNION ALL
SELECT id_cliente::VARCHAR, fecha_transaccion, tipo_transaccion, monto, saldo_cuenta, canal,
       fecha, lote, {parse_date_sql("fecha")}, 'legacy_transacciones'
FROM legacy_transacciones
"""
