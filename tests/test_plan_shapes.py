"""Tests for the physical plan properties that let queries scale to large tables."""

import re

import pytest
from pyspark.sql.functions import col, date_sub, lit

from churnlake.datasets import TRANSACTIONS
from churnlake.operators import activity, behaviour, retention, sketches, timeline
from churnlake.plans import model, reports
from churnlake.run import Run
from churnlake.sources.table_folder import TableFolder
from tests.comparison import get_physical_plan, recorded_executions
from tests.samples import TODAY, transaction, make_typed_transactions


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.001")


def test_churn_fact_prunes_columns_and_pushes_down_filter(spark, folder):
    plan = get_physical_plan(model.fact_churn(spark, folder))
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "id_cliente:string,fecha_rutina:date",
        "id_cliente:string,fecha_transaccion:string,monto:string",
    ]
    assert "EqualTo(fecha_rutina,2024-12-15)" in plan


def test_date_filter_is_pushed_down_to_typed_table_and_parses_strings_once(
    spark, folder, lake
):
    tables = TableFolder(spark, folder)
    assert (
        get_physical_plan(Run(tables, TODAY).totals).count("try_cast(fecha_transaccion")
        == 1
    )
    lake.typed.write(TRANSACTIONS.name, tables.read(TRANSACTIONS.name))
    plan = get_physical_plan(Run(lake.typed, TODAY).totals)
    assert "LessThanOrEqual(fecha_transaccion,2024-12-15)" in plan


def test_transaction_fact_collects_dimension_values_in_one_scan(spark, folder):
    with recorded_executions(spark) as executions:
        model.fact_transactions(spark, folder)
    assert (
        sum(
            "Scan parquet" in execution.physicalPlanDescription()
            for execution in executions
        )
        == 1
    )


@pytest.mark.parametrize(
    "operator", [sketches.amount_quantiles, sketches.customer_sketches]
)
def test_sketch_aggregation_avoids_sort_fallback_with_many_groups(spark, operator):
    df = make_typed_transactions(
        spark, [transaction(canal=str(n)) for n in range(700)]
    ).coalesce(2)
    with recorded_executions(spark) as executions:
        operator(df).collect()
    status_store = spark._jsparkSession.sharedState().statusStore()
    fallback_counts = []
    for execution in executions:
        values = status_store.executionMetrics(execution.executionId())
        metrics = execution.metrics().toString()
        for accumulator_id in re.findall(r"sort fallback tasks,(\d+)", metrics):
            fallback_counts += re.findall(
                rf"\b{accumulator_id} -> (\d+)", values.toString()
            )
    assert set(fallback_counts) == {"0"}


def test_top_n_report_shuffles_each_table_once_without_global_sort(
    spark, folder, no_broadcasts
):
    plan = get_physical_plan(reports.report_top_churned(spark, folder))
    assert re.findall(r"Arguments: (\w+partitioning)", plan) == ["hashpartitioning"] * 2
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "query", [model.fact_transactions, model.star_resolved_transactions]
)
def test_small_dimension_joins_do_not_shuffle_transactions(spark, folder, query):
    assert "hashpartitioning" not in get_physical_plan(query(spark, folder))


@pytest.mark.parametrize(
    "operator",
    [
        lambda df, known_ids_df: activity.active_days(df),
        lambda df, known_ids_df: activity.episodes(df, TODAY),
        lambda df, known_ids_df: behaviour.churn_by_last_contact(
            df, known_ids_df, TODAY
        ),
        lambda df, known_ids_df: retention.compare_reactivation_activity(
            df, known_ids_df, TODAY
        ),
        lambda df, known_ids_df: retention.sweep_churn_thresholds(
            df, known_ids_df, TODAY
        ),
        lambda df, known_ids_df: timeline.month_end_balances(df, TODAY),
        lambda df, known_ids_df: timeline.compute_monthly_status(
            df, known_ids_df, TODAY
        ),
        lambda df, known_ids_df: timeline.count_rolling_active_customers(df, TODAY),
    ],
    ids=[
        "days",
        "episodes",
        "contact",
        "returns",
        "sweep",
        "balances",
        "status",
        "rolling",
    ],
)
def test_hot_keys_are_pre_aggregated_before_shuffle(spark, no_broadcasts, operator):
    n_rows = 300_000
    amount = col("id").cast("decimal(18,2)")
    days_ago = ((col("id") % 100) ** 2).cast("int")
    df = spark.range(0, n_rows, numPartitions=4).withColumns(
        {
            "id_cliente": (col("id") % 3).cast("string"),
            "fecha_transaccion": date_sub(lit(TODAY), days_ago),
            "tipo_transaccion": lit("compra"),
            "monto": amount,
            "saldo_cuenta": amount,
            "canal": lit("app"),
        }
    )
    known_ids_df = spark.range(3).select(col("id").cast("string").alias("id_cliente"))
    result_df = operator(df, known_ids_df)
    assert result_df.collect()
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", get_physical_plan(result_df)
    )
    assert max(map(float, shuffle_row_counts)) < n_rows / 100
