"""Tests for the volume rollup's shuffle size and edge-case results, using synthetic data."""

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import char, col, lit, pmod

from churnlake.operators import star
from tests.comparison import recorded_tasks, collect_sorted
from tests.samples import TODAY, make_df, transaction, make_typed_transactions


def measure_shuffle_bytes(spark, amount: Column, name_length: int = 1) -> int:
    """Return the rollup's shuffle write bytes when each customer has a single transaction."""
    labels = [chr(code_point) for code_point in range(ord("A"), ord("z"))]
    lookup_rows = [
        (label, "".join(labels[i:] + labels)[:name_length])
        for i, label in enumerate(labels)
    ]
    lookup_dfs = (
        make_df(spark, name, lookup_rows)
        for name in ("canal_categorias", "tipo_categorias")
    )
    label_col = char(ord("A") + pmod(F.hash("id"), lit(len(labels))))
    transactions_df = spark.range(0, 50_000, numPartitions=2).select(
        col("id").cast("string").alias("id_cliente"),
        lit(TODAY).alias("fecha_transaccion"),
        label_col.alias("canal"),
        label_col.alias("tipo_transaccion"),
        amount.cast("decimal(18,2)").alias("monto"),
    )
    with recorded_tasks(spark) as stages:
        assert star.build_volume_rollup(
            transactions_df, star.CategoryLookups(*lookup_dfs)
        ).collect()
    return sum(
        task.shuffleWriteMetrics().bytesWritten() for stage in stages for task in stage
    )


def test_amounts_are_not_shuffled_per_customer(spark):
    assert measure_shuffle_bytes(spark, F.hash("id")) < 1.1 * measure_shuffle_bytes(
        spark, lit(0)
    )


def test_category_names_are_not_shuffled_per_customer(spark):
    assert measure_shuffle_bytes(
        spark, lit(0), name_length=50
    ) < 1.1 * measure_shuffle_bytes(spark, lit(0))


@pytest.mark.parametrize("lists_are_large", [False, True])
def test_counts_are_exact_for_edge_case_labels_ids_and_lookups(
    spark, request, lists_are_large
):
    if lists_are_large:
        request.getfixturevalue("no_broadcasts")
        request.getfixturevalue("no_coalescing")
    channels = [("app", "digital"), ("web", "digital"), ("fax", "otro"), ("pos", None)]
    channels += [("twice", ""), ("twice", ""), (None, "unused")]
    lookup_dfs = make_df(spark, "canal_categorias", channels), make_df(
        spark, "tipo_categorias", []
    )
    rows = [
        transaction("C1", canal=label)
        for label in ("app", "app", "web", "fax", "pos", "APP")
    ]
    rows += [transaction(None), transaction("", canal="twice")]
    rows += [transaction(None, None, None, canal=None, tipo=None)]
    rollup_df = star.build_volume_rollup(
        make_typed_transactions(spark, rows), star.CategoryLookups(*lookup_dfs)
    )
    category_totals = [("", 2, 1, 2), ("digital", 4, 1, 4), ("otro", 3, 1, 3)]
    null_date_totals = (None, None, None, None, 1, 0, 0)
    assert collect_sorted(rollup_df) == [
        (0, None, None, None, None, 10, 2, 9),
        (1, 2024, None, None, None, 9, 2, 9),
        (1, *null_date_totals),
        (2, 2024, 12, None, None, 9, 2, 9),
        (2, *null_date_totals),
        *(
            (3, 2024, 12, category, None, *measures)
            for category, *measures in category_totals
        ),
        (3, *null_date_totals),
        *(
            (4, 2024, 12, category, "otro", *measures)
            for category, *measures in category_totals
        ),
        (4, *null_date_totals),
    ]
