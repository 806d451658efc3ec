"""Register Parquet directories as external tables and read their catalog metadata."""

import json
import re
from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from churnlake.sources.files import HadoopFileSystem

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class PartitionStatistics(NamedTuple):
    run_date: date
    location: str
    rows: int
    size_bytes: int


def qualified_name(database: str, table: str) -> str:
    """Return the quoted, qualified table name. The table part is trimmed and lowercased."""
    return f"{_quote_identifier(database)}.{_quote_identifier(table.strip().lower())}"


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION :location",
        args={"location": location},
    )


def register_table(
    spark: SparkSession,
    table: str,
    path: str,
    schema: StructType,
    partitions: Sequence[str],
    run_dates: Sequence[date | None] | None = None,
) -> None:
    """Create or update an external table over ``path`` without copying any data.

    Missing columns and partitions are added to an existing table, so downstream jobs can query
    every partition through the catalog once this returns. If only certain ``run_dates`` can be
    new, pass them to add just those partitions and avoid listing the whole table.
    """
    table_exists = spark.catalog.tableExists(table)
    if table_exists:
        _update_table(spark, table, path, schema)
    else:
        partition_by = (
            f"PARTITIONED BY ({', '.join(map(_quote_identifier, partitions))})"
            if partitions
            else ""
        )
        spark.sql(
            f"CREATE TABLE {table} ({schema.toNullable().toDDL()}) "
            f"USING parquet {partition_by} LOCATION :location",
            args={"location": HadoopFileSystem(spark).qualified(path)},
        )
    by_run_date_only = list(partitions) == ["fecha_rutina"]
    if (
        table_exists
        and by_run_date_only
        and run_dates is not None
        and None not in run_dates
    ):
        if run_dates:
            clauses = " ".join(
                _partition_clause({"fecha_rutina": day}) for day in run_dates
            )
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {clauses}")
    elif partitions and HadoopFileSystem(spark).exists(path):
        spark.catalog.recoverPartitions(table)


def list_partitions(spark: SparkSession, table: str) -> list[str]:
    """Return a table's registered partitions as Hive-style ``column=value`` paths."""
    return [name for (name,) in spark.sql(f"SHOW PARTITIONS {table}").collect()]


def drop_partition(
    spark: SparkSession, table: str, partition_spec: Mapping[str, object]
) -> None:
    """Drop a partition from the catalog without deleting its files."""
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {_partition_clause(partition_spec)}")


def describe_table(
    spark: SparkSession, table: str, partition_spec: Mapping[str, object] | None = None
) -> dict:
    """Return the catalog metadata for a table or one of its partitions."""
    clause = _partition_clause(partition_spec) if partition_spec else ""
    return json.loads(
        spark.sql(f"DESCRIBE EXTENDED {table} {clause} AS JSON").collect()[0][0]
    )


def analyze_table(spark: SparkSession, table: str) -> list[PartitionStatistics]:
    """Compute catalog statistics for a table and return each run date's row count and size."""
    spark.sql(f"ANALYZE TABLE {table} PARTITION (fecha_rutina) COMPUTE STATISTICS")
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS")
    statistics = []
    for partition in list_partitions(spark, table):
        run_date = date.fromisoformat(partition.removeprefix("fecha_rutina="))
        metadata = describe_table(spark, table, {"fecha_rutina": run_date})
        matches = re.findall(
            r"(\d+) (bytes|rows)", metadata.get("partition_statistics", "")
        )
        counts = {unit: int(number) for number, unit in matches}
        statistics.append(
            PartitionStatistics(
                run_date,
                metadata["location"],
                counts.get("rows", 0),
                counts.get("bytes", 0),
            )
        )
    return statistics


def _update_table(
    spark: SparkSession, table: str, path: str, schema: StructType
) -> None:
    metadata = describe_table(spark, table)
    fs = HadoopFileSystem(spark)
    if fs.qualified(metadata["location"]) != fs.qualified(path):
        raise ValueError(
            f"{table} is registered at {metadata['location']}, not at {path}"
        )
    existing_columns = {column["name"].lower() for column in metadata["columns"]}
    new_columns = StructType(
        [field for field in schema if field.name.lower() not in existing_columns]
    )
    if new_columns.fields:
        spark.sql(
            f"ALTER TABLE {table} ADD COLUMNS ({new_columns.toNullable().toDDL()})"
        )
    spark.catalog.refreshTable(table)
    if "statistics" in metadata:
        # SET LOCATION clears stale size statistics, which could make Spark broadcast a large table.
        spark.sql(
            f"ALTER TABLE {table} SET LOCATION :path",
            args={"path": metadata["location"]},
        )


def _partition_clause(partition_spec: Mapping[str, object]) -> str:
    def to_sql_literal(value: object) -> str:
        text = NULL_PARTITION if value is None else str(value)
        return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"

    values = ", ".join(
        f"{_quote_identifier(name)} = {to_sql_literal(value)}"
        for name, value in partition_spec.items()
    )
    return f"PARTITION ({values})"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
