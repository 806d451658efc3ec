"""Rollup aggregation with exact distinct customer counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count_if,
    get,
    grouping,
    grouping_id,
    lag,
    row_number,
    when,
)

from churnlake.functions.amounts import total
from churnlake.operators.activity import customer_window


def rollup_with_customers(transactions: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Roll up transaction count, distinct customers and amount over low-cardinality ``levels``.

    ``depth`` is the number of levels grouped by, which distinguishes a subtotal from a null value.

    A distinct count inside a rollup would duplicate every customer's rows once per depth. Instead,
    each customer's cells (combinations of level values) are sorted by ``levels``, and a cell is
    flagged as starting a new group at every depth beyond the prefix it shares with the previous
    cell. These flags are additive, so only a small pre-aggregated table is rolled up.

    There are nearly as many per-customer cells as transactions, so they are shuffled without
    totals. Each cell's count and amount are stored in one extra row with a null customer ID.
    """
    level_window = customer_window(*levels)
    # Element n is true if the cell differs from the previous one at depth n.
    is_new_group = [row_number().over(level_window) == 1]
    for level in levels:
        is_new_group.append(
            is_new_group[-1] | ~col(level).eqNullSafe(lag(level).over(level_window))
        )
    group_start_flags = {
        f"opens_{depth}": flag for depth, flag in enumerate(is_new_group)
    }

    has_customer_id = col("id_cliente").isNotNull()
    customer_group_cols = [*levels, "id_cliente"]
    is_cell_total = grouping("id_cliente") == 1
    cell_totals = (
        transactions.groupingSets([customer_group_cols, levels], *customer_group_cols)
        .agg(
            count_if(is_cell_total).alias("n_transactions"),
            F.sum(when(is_cell_total, col("monto"))).alias("amount"),
        )
        .withColumns(group_start_flags)
        .groupBy(*levels)
        .agg(
            F.sum("n_transactions").alias("n_transactions"),
            F.sum("amount").alias("amount"),
            *(
                count_if(has_customer_id & col(name)).alias(name)
                for name in group_start_flags
            ),
        )
    )
    depth = len(levels) - bit_count(grouping_id())
    return (
        cell_totals.rollup(*levels)
        .agg(
            depth.alias("depth"),
            F.sum("n_transactions").alias("n_transactions"),
            get(array(*map(F.sum, group_start_flags)), depth).alias("n_customers"),
            total("amount").alias("amount"),
        )
        .select("depth", *levels, "n_transactions", "n_customers", "amount")
    )
