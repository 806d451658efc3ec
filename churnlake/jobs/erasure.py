"""Erase customers from every table and historical load in the lake's three layers.

Only partitions with a matching row are rewritten. Their retained rows are first staged in the
shared folder and recorded in the table's journal, so an interrupted swap loses no data: the next
erasure completes it. Run that recovery before any other job uses the lake. If the shared folder is
on the lake's file system, staged files are moved into place, so the rows are written only once.

The landing folder, the summaries under ``merged`` and the state under ``streams`` are not modified.
The summaries are rebuilt from the erased layers by their next job, but their old versions remain.
"""

import json
import logging
import string
import uuid
from collections import Counter
from contextlib import suppress
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    char_length,
    col,
    count_distinct,
    lit,
    nullif,
    octet_length,
    translate,
    trim,
    upper,
    when,
)

from churnlake.operators.joins import SizedTable, lookup_join, measure_table
from churnlake.operators.loads import run_dates
from churnlake.session import run_concurrently, shared_folder, create_local_df
from churnlake.sources import catalog
from churnlake.sources.files import HadoopFileSystem, join
from churnlake.sources.lake import (
    Lake,
    Layer,
    overwrite_partitions,
    create_table_writer,
)

logger = logging.getLogger(__name__)

ERASURE_AUDIT_SCHEMA = (
    "database string, table_name string, fecha_rutina date, "
    "rows_erased bigint, rows_left bigint, ids_left bigint"
)


def normalize_customer_id(customer_id: Column) -> Column:
    """Trim an ID and uppercase its ASCII letters. Blank IDs become null, so they never match."""
    trimmed = trim(customer_id)
    # upper() is much cheaper than translate(), but would also change non-ASCII letters.
    is_ascii = octet_length(customer_id) == char_length(customer_id)
    translated = translate(trimmed, string.ascii_lowercase, string.ascii_uppercase)
    return nullif(when(is_ascii, upper(trimmed)).otherwise(translated), lit(""))


def find_removed_customers(snapshots_df: DataFrame) -> DataFrame:
    """Return the normalized IDs present in an earlier master snapshot but not in the latest."""
    latest_run_date = max(run_dates(snapshots_df), default=None)
    return (
        snapshots_df.groupBy(
            normalize_customer_id(col("id_cliente")).alias("id_cliente")
        )
        .agg(F.max("fecha_rutina").alias("last_load"))
        .where(col("id_cliente").isNotNull() & (col("last_load") < latest_run_date))
        .select("id_cliente")
    )


def erase_customers(lake: Lake, ids: DataFrame) -> DataFrame:
    """Delete the rows whose ``id_cliente`` matches one of ``ids`` from every registered table.

    Returns an audit record for each table and run date that had rows, with the number of rows
    erased and the row and distinct ID counts read back afterwards. The erasure is idempotent.
    """
    ids_to_erase = (
        ids.select(normalize_customer_id(col("id_cliente")).alias("_id"))
        .dropna()
        .distinct()
    )
    ids_to_erase = measure_table(ids_to_erase.withColumn("_erased", lit(True)))
    tasks = [
        partial(_erase_from_table, layer, name, ids_to_erase)
        for layer in lake.layers
        for name in HadoopFileSystem(lake.spark).data_folders(layer.base)
        if layer.has(name) and "id_cliente" in layer.read(name).columns
    ]
    table_audits = run_concurrently(lake.spark, tasks)
    return create_local_df(
        lake.spark,
        [row for audit_rows in table_audits for row in audit_rows],
        ERASURE_AUDIT_SCHEMA,
    )


def _erase_from_table(layer: Layer, name: str, erased: SizedTable) -> list[tuple]:
    rewriter = _PartitionRewriter(layer, name)
    rewriter.finish_pending()
    df = layer.read(name)
    run_date_col = col("fecha_rutina") if "fecha_rutina" in df.columns else lit(None)
    run_date_col = run_date_col.try_cast("date").alias("run_date")
    partition_key = array(*(col(column).cast("string") for column in rewriter.columns))
    keyed_df = df.withColumn("_id", normalize_customer_id(col("id_cliente")))
    flagged_df = lookup_join(keyed_df, erased, ["_id"])
    partition_counts = (
        flagged_df.groupBy(run_date_col, *rewriter.columns)
        .agg(partition_key, F.count("*"), F.count("_erased"))
        .collect()
    )

    erased_by_date = Counter()
    retained_by_partition = Counter()
    for run_date, *_, values, n_rows, n_matches in partition_counts:
        erased_by_date[run_date] += n_matches
        retained_by_partition[tuple(values)] += n_rows - n_matches
    affected_partitions = {
        tuple(values) for *_, values, _, n_matches in partition_counts if n_matches
    }
    if affected_partitions:
        is_affected = partition_key.isin(
            [lit(list(key)).cast("array<string>") for key in affected_partitions]
        )
        retained_df = flagged_df.where(is_affected & col("_erased").isNull()).select(
            *df.columns
        )
        rewriter.swap(
            retained_df,
            emptied=[
                values
                for values in affected_partitions
                if not retained_by_partition[values]
            ],
        )
    logger.info("erased %d rows from %s", erased_by_date.total(), layer.table(name))

    remaining_counts_df = (
        layer.read(name)
        .groupBy(run_date_col)
        .agg(F.count("*"), count_distinct("id_cliente"))
    )
    remaining_by_date = {
        run_date: counts for run_date, *counts in remaining_counts_df.collect()
    }
    table_identifier = (layer.database, layer.prefix + name)
    return [
        (*table_identifier, run_date, count, *remaining_by_date.get(run_date, (0, 0)))
        for run_date, count in erased_by_date.items()
    ]


class _PartitionRewriter:
    """Overwrites table partitions with rows read from those same partitions, via staging."""

    def __init__(self, layer: Layer, name: str):
        self._spark = layer.spark
        self._table = layer.table(name)
        self._path = layer.path(name)
        self._files = HadoopFileSystem(layer.spark)
        self._journal = join(layer.base, ".erasures", name)
        self.columns = catalog.describe_table(self._spark, self._table).get(
            "partition_columns", []
        )

    def swap(self, rows: DataFrame, emptied: list[tuple]) -> None:
        """Overwrite the partitions present in ``rows`` and drop those listed in ``emptied``."""
        swap_id = uuid.uuid4().hex
        staging_path = join(shared_folder(self._spark), f"erasure-{swap_id}")
        self._files.make_folder(staging_path)
        create_table_writer(rows, self.columns).save(staging_path, mode="append")
        # This marker reaches the journal only if files can be moved from staging into the lake.
        movable_marker = f"{swap_id}.json.movable"
        self._files.touch(join(self._journal, f"{swap_id}.begun"))
        self._files.touch(join(staging_path, f"_{movable_marker}"))
        with suppress(OSError):
            self._files.move(
                join(staging_path, f"_{movable_marker}"),
                join(self._journal, movable_marker),
            )
        partition_specs = [
            dict(zip(self.columns, values)) for values in emptied if values
        ]
        partitions_to_drop = [
            (
                partition_spec,
                catalog.describe_table(self._spark, self._table, partition_spec)[
                    "location"
                ],
            )
            for partition_spec in partition_specs
        ]
        self._files.create_text(
            join(self._journal, f"{swap_id}.json"),
            json.dumps([staging_path, partitions_to_drop]),
        )
        self.finish_pending()
        self._files.remove_own_folder(staging_path)

    def finish_pending(self) -> None:
        journal_files = self._files.names(self._journal)
        for manifest in (
            n
            for n in journal_files
            if n.endswith(".json") and f"{n}.done" not in journal_files
        ):
            staging_path, partitions_to_drop = json.loads(
                self._files.read_text(join(self._journal, manifest))
            )
            staged_df = self._spark.read.schema(
                self._spark.table(self._table).schema
            ).parquet(staging_path)
            empty_df = staged_df.drop(*self.columns).limit(0)
            if f"{manifest}.movable" in journal_files:
                move_tasks = [
                    partial(self._move_in, staging_path, segments, empty_df)
                    for segments in self._folders(staging_path)
                ]
                run_concurrently(self._spark, move_tasks)
            else:
                overwrite_partitions(staged_df, self._path, self.columns)
            for partition_spec, location in partitions_to_drop:
                empty_df.write.parquet(location, mode="overwrite")
                catalog.drop_partition(self._spark, self._table, partition_spec)
            self._spark.catalog.refreshTable(self._table)
            self._files.touch(join(self._journal, f"{manifest}.done"))

    def _folders(self, staging_path: str) -> list[tuple[str, ...]]:
        """Return the path segments of each partition directory, relative to ``staging_path``."""
        partition_dirs = [()]
        for _ in self.columns:
            listings = (
                (segments, self._files.names(join(staging_path, *segments)))
                for segments in partition_dirs
            )
            partition_dirs = [
                (*segments, name)
                for segments, names in listings
                for name in names
                if "=" in name
            ]
        return partition_dirs

    def _move_in(
        self, staging_path: str, segments: tuple[str, ...], empty_df: DataFrame
    ) -> None:
        """Truncate a partition and move its staged files into it.

        A marker prevents a retry from truncating again once any file may have been moved.
        """
        source = join(staging_path, *segments)
        target = join(self._path, *segments)
        truncated_marker = join(source, "_emptied")
        if not self._files.exists(truncated_marker):
            overwrite_partitions(empty_df, target, partitions=())
            self._files.touch(truncated_marker)
        for name in self._files.names(source):
            if name.endswith(".parquet"):
                self._files.move(join(source, name), join(target, name))
