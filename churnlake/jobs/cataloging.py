"""Keep the catalog in sync with the lake's files."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct

from churnlake.functions.parsing import parse_date
from churnlake.operators.conform import find_run_date_column
from churnlake.session import run_concurrently, create_local_df
from churnlake.sources import catalog
from churnlake.sources.files import HadoopFileSystem, join, literal
from churnlake.sources.lake import Layer

COLUMNS_SCHEMA = (
    "table_name string, column_name string, ordinal int, data_type string, "
    "is_partition boolean, n_filled bigint"
)
PARTITION_STATISTICS_SCHEMA = (
    "table_name string, fecha_rutina date, location string, n_columns int, "
    "n_rows bigint, table_rows bigint, size_bytes bigint"
)


def crawl(layer: Layer, only_unregistered: bool = False) -> list[str]:
    """Register each Parquet directory in a layer as an external table and return their names.

    Schemas and partitions are inferred from the files. Later crawls pick up new columns and
    partitions, reading only the files in the new partitions.
    """
    fs = HadoopFileSystem(layer.spark)
    partition_columns = {
        name: _infer_partition_columns(fs, layer.path(name))
        for name in fs.data_folders(layer.base)
        if not (only_unregistered and layer.has(name))
    }
    table_names = [
        name for name, columns in partition_columns.items() if columns is not None
    ]

    def register_table(name: str) -> None:
        paths = [layer.path(name)]
        if partition_columns[name] and layer.has(name):
            registered_partitions = catalog.list_partitions(
                layer.spark, layer.table(name)
            )
            partition_dirs = _list_partition_dirs(
                fs, layer.path(name), len(partition_columns[name])
            )
            paths = [
                join(layer.path(name), path)
                for path in partition_dirs
                if path not in registered_partitions
            ]
        reader = layer.spark.read.options(mergeSchema=True, basePath=layer.path(name))
        df = reader.parquet(*map(literal, paths)) if paths else layer.read(name)
        layer.register(name, df.schema, partition_columns[name])

    run_concurrently(
        layer.spark, [partial(register_table, name) for name in table_names]
    )
    return table_names


def describe_columns(layer: Layer, names: Sequence[str]) -> DataFrame:
    """Return column metadata and non-null counts for registered tables, scanning each once."""

    def profile_table(name: str) -> DataFrame:
        df = layer.read(name)
        partition_columns = catalog.describe_table(layer.spark, layer.table(name)).get(
            "partition_columns", []
        )
        column_stats = [
            struct(
                lit(field.name).alias("column_name"),
                lit(ordinal).alias("ordinal"),
                lit(field.dataType.simpleString()).alias("data_type"),
                lit(field.name in partition_columns).alias("is_partition"),
                count(df[ordinal - 1]).alias("n_filled"),
            )
            for ordinal, field in enumerate(df.schema, start=1)
        ]
        stats_df = df.agg(array(*column_stats).alias("columns"))
        return stats_df.select(
            lit(layer.prefix + name).alias("table_name"), inline("columns")
        )

    empty_df = create_local_df(layer.spark, [], COLUMNS_SCHEMA)
    return reduce(DataFrame.union, map(profile_table, names), empty_df)


def record_statistics(layer: Layer, names: Sequence[str]) -> DataFrame:
    """Record row counts and sizes in the catalog and return them for non-empty partitions."""
    base_path = join(HadoopFileSystem(layer.spark).qualified(layer.base), "")

    def collect_partition_stats(name: str) -> list[tuple]:
        partitions = catalog.analyze_table(layer.spark, layer.table(name))
        n_columns = len(layer.read(name).columns)
        table_rows = sum(partition.rows for partition in partitions)
        return [
            (
                layer.prefix + name,
                run_date,
                path.removeprefix(base_path),
                n_columns,
                n_rows,
                table_rows,
                size,
            )
            for run_date, path, n_rows, size in partitions
            if n_rows > 0
        ]

    stats_by_table = run_concurrently(
        layer.spark, [partial(collect_partition_stats, name) for name in names]
    )
    rows = [row for table_stats in stats_by_table for row in table_stats]
    return create_local_df(layer.spark, rows, PARTITION_STATISTICS_SCHEMA)


def append_with_schema_evolution(
    layer: Layer, name: str, batch_df: DataFrame, origin: str
) -> int:
    """Write a batch to a raw table with schema evolution and return the batch's row count.

    Columns are matched by name and stored as strings, so type conflicts between batches can't make
    files unreadable. New columns are added to the table and are null for other batches. The table
    is partitioned by run date and ``origen``, so a batch overwrites only rows from the same source.
    Rows with an unparseable run date are kept with a null run date.
    """
    string_df = batch_df.select(
        *(
            batch_df[i].cast("string").alias(c.lower())
            for i, c in enumerate(batch_df.columns)
        )
    )
    run_date_column = find_run_date_column(string_df)
    if run_date_column is None:
        raise ValueError(f"the delivery from {origin} has no run date column")
    if "origen" in string_df.columns:
        raise ValueError(
            f"the delivery from {origin} uses the reserved column name origen"
        )
    output_df = string_df.withColumns(
        {"fecha_rutina": parse_date(col(run_date_column)), "origen": lit(origin)}
    )
    return layer.write(name, output_df, partitions=("fecha_rutina", "origen"))


def _list_partition_dirs(fs: HadoopFileSystem, path: str, depth: int) -> list[str]:
    """Return the relative paths of the directories at ``depth`` that contain Parquet files."""
    if depth == 0:
        return [""] if any(name.endswith(".parquet") for name in fs.names(path)) else []
    return [
        join(name, subpath).rstrip("/")
        for name in fs.data_folders(path)
        for subpath in _list_partition_dirs(fs, join(path, name), depth - 1)
    ]


def _infer_partition_columns(fs: HadoopFileSystem, path: str) -> list[str] | None:
    """Infer partition columns from the first Parquet file's path. Return None if there is none."""
    if any(name.endswith(".parquet") for name in fs.names(path)):
        return []
    for name in fs.data_folders(path):
        column, is_partition, _ = name.partition("=")
        nested_columns = (
            _infer_partition_columns(fs, join(path, name)) if is_partition else None
        )
        if nested_columns is not None:
            return [column, *nested_columns]
    return None
