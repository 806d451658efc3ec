"""Approximate aggregations using fixed-size sketches that are built map-side and merged."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    trunc,
    when,
    xxhash64,
)

from churnlake.datasets import AMOUNT
from churnlake.session import changed_settings, materialize

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_LOG_REGISTERS = 14

# A KLL sketch of this size has a rank error under 0.04% with 99% confidence.
KLL_SIZE = 8192

# A frequent-items sketch with this many counters has a maximum error of 0.035% of the row count.
FREQUENT_ITEM_COUNTERS = 10_000

# Per-task memory budget for sketches, and the maximum size of one sketch of each type.
TASK_SKETCH_BYTES = 256 << 20
HLL_SKETCH_BYTES = 1 << HLL_LOG_REGISTERS
KLL_SKETCH_BYTES = 3 * KLL_SIZE * 8

SORT_FALLBACK_THRESHOLD_SETTING = (
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
)

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def customer_sketches(activity: DataFrame) -> DataFrame:
    """Compute the transaction count and a mergeable customer HLL sketch per month and channel."""
    month = trunc("fecha_transaccion", "month").alias("month_start")
    sketches = activity.groupBy(month, "canal").agg(
        count("*").alias("n_transactions"),
        hll_sketch_agg(xxhash64("id_cliente"), HLL_LOG_REGISTERS).alias("customers"),
    )
    return _materialize_sketches(sketches, HLL_SKETCH_BYTES)


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers from HLL sketches over a cube of month and channel."""
    by_month = grouping("month_start") == 0
    by_channel = grouping("canal") == 0
    grain = (
        when(by_month & by_channel, "month_channel")
        .when(by_month, "month")
        .when(by_channel, "channel")
        .otherwise("all")
    )
    return (
        sketches.cube("month_start", "canal")
        .agg(
            grain.alias("grain"),
            F.sum("n_transactions").alias("n_transactions"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
        .select("grain", "month_start", "canal", "n_transactions", "approx_customers")
    )


def amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Compute the exact min and max and approximate quantiles of amounts per type and channel.

    Amounts are sketched as integer cents, so every estimate is an amount present in the data.
    """
    cents = (col("monto") * 100).cast("bigint")

    def estimate_quantile(rank: float) -> Column:
        estimate = kll_sketch_get_quantile_bigint("sketch", lit(rank))
        return (estimate.cast("decimal(20,0)") / 100).cast(AMOUNT)

    sketches = transactions.groupBy("tipo_transaccion", "canal").agg(
        count("monto").alias("n_amounts"),
        F.min("monto").alias("min_amount"),
        F.max("monto").alias("max_amount"),
        kll_sketch_agg_bigint(cents, KLL_SIZE).alias("sketch"),
    )
    return (
        _materialize_sketches(sketches, KLL_SKETCH_BYTES)
        .where(col("n_amounts") > 0)
        .withColumns(
            {name: estimate_quantile(rank) for name, rank in QUANTILES.items()}
        )
        .drop("sketch")
    )


def find_heavy_hitters(transactions: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find the accounts estimated to have at least ``min_share`` of a load's rows with an ID."""
    if min_share * FREQUENT_ITEM_COUNTERS < 10:
        raise ValueError(f"a share of {min_share} is too close to the sketch's error")
    # Counts can be overestimated, so over 1 / min_share IDs may qualify, but never twice as many.
    max_candidates = ceil(2 / min_share)
    top_k = expr(
        f"approx_top_k(id_cliente, {max_candidates}, {FREQUENT_ITEM_COUNTERS})"
    )
    return (
        transactions.where(col("id_cliente").isNotNull())
        .groupBy("fecha_rutina")
        .agg(count("*").alias("load_rows"), top_k.alias("busiest"))
        .withColumn("account", explode("busiest"))
        .select(
            "fecha_rutina",
            col("account.item").alias("id_cliente"),
            "load_rows",
            col("account.count").alias("approx_rows"),
        )
        .where(col("approx_rows") >= col("load_rows") * min_share)
    )


def _materialize_sketches(sketches: DataFrame, sketch_bytes: int) -> DataFrame:
    """Materialize grouped sketches, letting each task hold as many as fit in ``TASK_SKETCH_BYTES``.

    By default, a task falls back to sort-based aggregation for its remaining input at 128 groups.
    """
    conf_overrides = {
        SORT_FALLBACK_THRESHOLD_SETTING: str(TASK_SKETCH_BYTES // sketch_bytes)
    }
    with changed_settings(sketches.sparkSession, conf_overrides):
        return materialize(sketches)
