"""Test that more snapshots per customer (a longer history) do not increase peak task memory."""

import math
from datetime import date, timedelta
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import col, date_sub, floor, lit, when

from churnlake.models import features, forecasts
from churnlake.session import changed_settings, materialize, create_local_df
from tests.comparison import recorded_tasks

CUTOFF = date(2024, 10, 16)
ACTIVITY_SCHEMA = (
    "id_cliente string, fecha_transaccion date, monto decimal(18,2), canal string"
)

FORECASTS = [
    forecasts.forecast_churn,
    forecasts.forecast_amount,
    forecasts.forecast_reactivation,
]


@pytest.mark.parametrize("forecast", FORECASTS)
def test_peak_task_memory_does_not_grow_with_snapshot_count(spark, tmp_path, forecast):
    row_id = col("id")
    is_first_transaction = col("id") % 2 == 0
    days_ago = when(is_first_transaction, 250).otherwise(row_id % 301 - 60).cast("int")
    activity_df = spark.range(0, 4000, numPartitions=1).select(
        floor(row_id / 2).cast("string").alias("id_cliente"),
        date_sub(lit(CUTOFF), days_ago).alias("fecha_transaccion"),
        (row_id % 97).cast("decimal(18,2)").alias("monto"),
        lit("app").alias("canal"),
    )
    customers_df = activity_df.select("id_cliente").distinct()
    small_df, large_df = (
        features.build_behaviour_snapshots(activity_df, customers_df, CUTOFF, n)
        for n in (2, 120)
    )
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        with recorded_tasks(spark) as baseline_stages:
            materialize(small_df)
        with recorded_tasks(spark) as forecast_stages:
            assert forecast(large_df, str(tmp_path)).quality["customers"]
    assert get_peak_task_memory(forecast_stages) <= 1.05 * get_peak_task_memory(
        baseline_stages
    )


def get_peak_task_memory(stages: list[list]) -> int:
    return max(task.peakExecutionMemory() for stage in stages for task in stage)


def test_features_match_reference_implementation_across_activity_gaps(spark):
    rng, rows, expected = Random(3), [], {}
    for customer_id in map(str, range(60)):
        amounts = rng.choices(
            [None, Decimal("-2.50"), Decimal("7.01")], k=rng.randint(1, 20)
        )
        boundary_days = [rng.randrange(-5, 20) * 30 - rng.randrange(2) for _ in amounts]
        transactions = list(
            zip(
                boundary_days,
                amounts,
                rng.choices(["app", "cajero", None], k=len(amounts)),
            )
        )
        rows += [
            (customer_id, CUTOFF - timedelta(days), *rest)
            for days, *rest in transactions
        ]
        for snapshot_index in range(7):
            shifted_transactions = [
                (days - 60 * snapshot_index, *rest) for days, *rest in transactions
            ]
            if any(days >= 0 for days, _, _ in shifted_transactions):
                expected[customer_id, snapshot_index] = expected_snapshot_features(
                    shifted_transactions
                )
    activity_df = create_local_df(spark, rows, ACTIVITY_SCHEMA)
    customers_df = activity_df.select("id_cliente").distinct()
    actual = features.build_behaviour_snapshots(
        activity_df, customers_df, CUTOFF, 6
    ).collect()
    assert len(actual) == len(expected)
    assert {row[:2]: row[2:] for row in actual} == expected


def expected_snapshot_features(transactions: list[tuple]) -> tuple:
    """Compute a snapshot's expected values from (days before snapshot, amount, channel) tuples."""

    def get_window_amounts(start: int, end: int) -> list:
        return [amount or 0 for days, amount, _ in transactions if start <= days < end]

    days, amounts, channels = zip(*(row for row in transactions if row[0] >= 0))
    log_amounts = [math.log1p(abs(amount)) for amount in amounts if amount is not None]
    return (
        min(days),
        max(days),
        len({day // 30 for day in days}),
        len(days),
        channels.count("app") / len(days),
        pytest.approx(sum(log_amounts) / max(len(log_amounts), 1)),
        len(get_window_amounts(0, 30)),
        len(get_window_amounts(30, 60)),
        len(get_window_amounts(60, 180)),
        [sum(get_window_amounts(start, start + 60)) for start in (0, 60, 120)],
        len(get_window_amounts(-60, 0)),
        sum(get_window_amounts(-60, 0)),
    )
