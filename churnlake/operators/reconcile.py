"""Reconcile the raw, typed and fact layers to detect missing, extra or stale data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from churnlake.functions.amounts import total


def reconcile_loads(
    raw_df: DataFrame,
    typed_df: DataFrame,
    fact_df: DataFrame,
    dimensions: Mapping[str, DataFrame],
) -> DataFrame:
    """Compare row counts and amounts across layers for each transaction load.

    ``dimensions`` maps each foreign key of the fact table to its dimension. A fact row is
    unresolved if any of its non-null keys is missing from or duplicated in its dimension.
    """
    raw_totals_df = raw_df.groupBy("fecha_rutina").agg(count("*").alias("raw_rows"))
    typed_totals_df = typed_df.groupBy("fecha_rutina").agg(
        count("*").alias("typed_rows"), total("monto").alias("typed_amount")
    )
    measures = ["raw_rows", "typed_rows", "fact_rows", "typed_amount", "fact_amount"]
    is_consistent = (
        (col("raw_rows") == col("typed_rows"))
        & (col("typed_rows") == col("fact_rows"))
        & (col("typed_amount") == col("fact_amount"))
        & (col("unresolved_rows") == 0)
    )
    return (
        raw_totals_df.join(typed_totals_df, "fecha_rutina", "full")
        .join(_summarize_fact_by_load(fact_df, dimensions), "fecha_rutina", "full")
        .select("fecha_rutina", *measures, "unresolved_rows")
        .fillna(0)
        .withColumn("is_consistent", is_consistent)
    )


def _summarize_fact_by_load(
    fact_df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Summarize the fact table per load, pre-aggregating by foreign keys before dimension joins."""
    agg_df = fact_df.groupBy("fecha_rutina", *dimensions).agg(
        count("*").alias("n_rows"), F.sum("monto").alias("amount")
    )
    is_resolved = lit(True)
    for key, dimension in dimensions.items():
        match_count_col = f"{key}_matches"
        agg_df = agg_df.join(
            dimension.groupBy(key).agg(count("*").alias(match_count_col)), key, "left"
        )
        is_resolved &= col(key).isNull() | col(match_count_col).eqNullSafe(1)
    return agg_df.groupBy("fecha_rutina").agg(
        F.sum("n_rows").alias("fact_rows"),
        total("amount").alias("fact_amount"),
        F.sum(when(is_resolved, 0).otherwise(col("n_rows"))).alias("unresolved_rows"),
    )
