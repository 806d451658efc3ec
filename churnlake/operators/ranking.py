"""Assign global row numbers without shuffling all rows into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from churnlake.session import materialize


def with_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number, ordered by ``order_by``.

    Rows are range-partitioned, sorted and numbered within each partition. Only one summary row
    per partition is collected, to compute the offsets that make those numbers global.
    """
    sorted_df = materialize(
        rows.orderBy(*order_by).withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, min_row_id, count in partition_stats:
        offsets[partition_id] = next_row_number - min_row_id
        next_row_number += count
    row_number = col("_serial") + get(lit(offsets), "_range")
    return sorted_df.withColumn(output_col, row_number).drop("_range", "_serial")
