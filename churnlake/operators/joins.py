"""Joins that handle skewed keys."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from churnlake.session import materialize, materialize_with_metric, run_concurrently

BROADCAST_CONFIG_KEY = "spark.churnlake.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# A key is hot above this fraction of the rows, so at most 1 / HOT_KEY_THRESHOLD keys can be hot.
HOT_KEY_THRESHOLD = 0.002

# Per-field overhead in a broadcast hash table, on top of the value itself.
FIELD_OVERHEAD_BYTES = 16


class SizedTable(NamedTuple):
    rows: DataFrame
    size_bytes: int

    def fits_in_memory(self, n_partitions: int = 1) -> bool:
        """Return whether each of ``n_partitions`` equal partitions fits the broadcast limit."""
        limit = self.rows.sparkSession.conf.get(
            BROADCAST_CONFIG_KEY, str(DEFAULT_BROADCAST_BYTES)
        )
        return self.size_bytes <= int(limit) * n_partitions


def measure_table(table: DataFrame) -> SizedTable:
    """Materialize the table and conservatively estimate its size as string bytes plus overhead."""
    row_text = concat_ws("", *(table[name].cast("string") for name in table.columns))
    row_bytes = octet_length(row_text) + FIELD_OVERHEAD_BYTES * len(table.columns)
    return SizedTable(
        *materialize_with_metric(table, coalesce(F.sum(row_bytes), lit(0)))
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame | SizedTable,
    keys: Sequence[str],
    how: str = "left",
    stored_keys: DataFrame | None = None,
) -> DataFrame:
    """Join large, possibly skewed ``rows`` to a lookup ``table`` that has few rows per key.

    The table is materialized once and measured. If it fits ``spark.churnlake.broadcastBytes``, it
    is broadcast and ``rows`` aren't shuffled. Otherwise this falls back to ``salted_join``.
    Multiple joins to the same table can reuse the result of ``measure_table``.
    """
    sized_table = table if isinstance(table, SizedTable) else measure_table(table)
    return _join_by_size(rows, sized_table, keys, how, stored_keys)


def multi_lookup_join(rows: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Apply a left ``lookup_join`` per join key, materializing the lookup tables concurrently."""
    measure_tasks = [partial(measure_table, table) for table in tables.values()]
    for key, table in zip(tables, run_concurrently(rows.sparkSession, measure_tasks)):
        rows = _join_by_size(rows, table, [key], "left")
    return rows


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    stored_keys: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts the hot keys of ``rows`` across all shuffle partitions.

    Hot keys are detected in one pass with bounded memory, and only their rows in ``table`` are
    replicated. A row's salt is its target partition id. For hot keys it is derived from the
    source partition id, so task retries send every row to the same partition and even identical
    rows are distributed.

    If ``stored_keys`` provides the join keys of all rows, hot key detection scans it instead, so
    ``rows`` are computed only once.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is inner or left, not {how!r}")
    n_partitions = _get_shuffle_partitions(rows)
    # Equal keys only produce the same hash if they have the same type.
    key_hash = xxhash64(*(col(key).try_cast(rows.schema[key].dataType) for key in keys))
    keys_df = rows if stored_keys is None else stored_keys
    (hot_hashes,) = (
        keys_df.select(key_hash.alias("key"))
        .freqItems(["key"], HOT_KEY_THRESHOLD)
        .first()
    )
    is_hot = key_hash.isin(hot_hashes)
    hash_partition = pmod(key_hash, lit(n_partitions)).cast("int")
    all_partitions = sequence(lit(0), lit(n_partitions - 1))

    def repartition_by_salt(df: DataFrame, partition_id: Column) -> DataFrame:
        # A non-nullable salt avoids an inferred null filter, so all consumers reuse one shuffle.
        salt = coalesce(partition_id, lit(0))
        return df.withColumn("_salt", salt).repartitionById(n_partitions, "_salt")

    salted_df = repartition_by_salt(
        rows,
        when(is_hot, spark_partition_id() % n_partitions).otherwise(hash_partition),
    )
    salts = explode(when(is_hot, all_partitions).otherwise(array(hash_partition)))
    replicated_df = repartition_by_salt(table.withColumn("_salt", salts), col("_salt"))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def as_of_join(
    rows: DataFrame, history: DataFrame, keys: Sequence[str], at: str, since: str
) -> DataFrame:
    """Join each row to the latest ``history`` record for its key where ``since`` <= ``at``.

    Timestamp ties are broken by the greatest values in the remaining columns. Unmatched rows get
    nulls. Both time columns must be timestamps without a time zone.

    Both sides are unioned into one timeline instead of being joined pairwise. The timeline is
    bucketed by minute and each bucket is seeded with the record in effect before it, so a hot key
    is distributed across many tasks.
    """
    value_cols = [
        since,
        *(name for name in history.columns if name not in (*keys, since)),
    ]
    entries_df = history.select(
        *keys, col(since).alias("_time"), struct(*value_cols).alias("_entry")
    )
    timeline_df = materialize(
        rows.withColumns({"_time": col(at), "_is_row": lit(True)})
        .unionByName(entries_df, allowMissingColumns=True)
        .withColumn(
            "_minute", expr("timestampdiff(MINUTE, TIMESTAMP_NTZ '1970-01-01', _time)")
        )
    )
    prior_buckets_window = (
        Window.partitionBy(*keys)
        .orderBy("_minute")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_seeds_df = (
        timeline_df.groupBy(*keys, "_minute")
        .agg(F.max("_entry").alias("_entry"))
        .withColumn("_entry", F.max("_entry").over(prior_buckets_window))
    )
    bucket_window = Window.partitionBy(*keys, "_minute").orderBy(
        asc_nulls_first("_time")
    )
    return (
        timeline_df.unionByName(bucket_seeds_df, allowMissingColumns=True)
        .withColumn("_entry", F.max("_entry").over(bucket_window))
        .where("_is_row")
        .select(*rows.columns, "_entry.*")
    )


def _join_by_size(
    rows: DataFrame,
    table: SizedTable,
    keys: Sequence[str],
    how: str,
    stored_keys: DataFrame | None = None,
) -> DataFrame:
    if table.fits_in_memory():
        return rows.join(broadcast(table.rows), list(keys), how)
    # If each partition of the table fits in memory, a hash join avoids sorting the large side.
    strategy = (
        "shuffle_hash"
        if table.fits_in_memory(_get_shuffle_partitions(rows))
        else "merge"
    )
    return salted_join(rows, table.rows.hint(strategy), keys, how, stored_keys)


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
