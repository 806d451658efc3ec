"""Detect distribution drift between consecutive loads, which row-level validation can't catch."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    floor,
    greatest,
    lag,
    least,
    lit,
    log10,
    when,
)

from churnlake.session import create_local_df

# Loads with drift at or above this threshold should be reviewed before use.
DRIFT_THRESHOLD = 0.1


def compute_load_drift(
    transactions: DataFrame, threshold: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Measure each load's drift from the previous one in channel, type and amount magnitude.

    ``drift`` is the total variation distance: the fraction of rows that would have to change for
    the two distributions to match. ``n_new_values`` counts values absent from the previous load.
    Swapped columns, renamed labels and amounts sent in cents all produce a drift close to 1.
    """
    features = {
        "canal": col("canal"),
        "tipo_transaccion": col("tipo_transaccion"),
        "monto": floor(log10(greatest(F.abs("monto"), lit(0.1)))).cast("string"),
    }
    value_window = Window.partitionBy("column_name", "value").orderBy("fecha_rutina")
    was_present = lag("fecha_rutina").over(value_window) == col("previous_load")
    previous_share = when(was_present, lag("share").over(value_window)).otherwise(0)
    return (
        transactions.groupBy(
            "fecha_rutina", *(expr.alias(name) for name, expr in features.items())
        )
        .count()
        .unpivot(["fecha_rutina", "count"], list(features), "column_name", "value")
        .groupBy("fecha_rutina", "column_name", "value")
        .agg(F.sum("count").alias("count"))
        .join(_count_rows_per_load(transactions), "fecha_rutina")
        .withColumn("share", col("count") / col("n_rows"))
        .withColumn("earlier_share", previous_share)
        .where(col("previous_load").isNotNull())
        .groupBy("fecha_rutina", "column_name", "n_rows", "previous_rows")
        .agg(
            count_if(col("earlier_share") == 0).alias("n_new_values"),
            (1 - F.sum(least("share", "earlier_share"))).alias("drift"),
        )
        .withColumn("is_suspect", col("drift") >= threshold)
    )


def _count_rows_per_load(transactions: DataFrame) -> DataFrame:
    """Count rows per load, with a broadcast hint since there is at most one load per day."""
    counts = sorted(transactions.groupBy("fecha_rutina").count().collect())
    rows = [
        (*current, *previous)
        for current, previous in zip(counts, [(None, None), *counts])
    ]
    schema = (
        "fecha_rutina date, n_rows bigint, previous_load date, previous_rows bigint"
    )
    return broadcast(create_local_df(transactions.sparkSession, rows, schema))
