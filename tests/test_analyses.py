"""Tests for the analysis operators, using synthetic cases that can be verified by hand."""

from datetime import date

import pytest

from churnlake.operators import drift, identity, retention, timeline
from tests.comparison import collect_sorted
from tests.samples import (
    TODAY,
    ago,
    customer,
    make_run,
    transaction,
    make_typed_transactions,
)


def test_drift_flags_amounts_in_cents_but_not_row_count_growth(spark):
    def make_load(days: int, copies: int, factor: int = 1) -> list[tuple]:
        samples = [(20, "app"), (30, "app"), (2500, None), (300, "web")] * copies
        return [
            transaction(monto=str(m * factor), canal=c, load=ago(days))
            for m, c in samples
        ]

    drift_df = drift.compute_load_drift(
        make_typed_transactions(
            spark, make_load(2, 1) + make_load(1, 5) + make_load(0, 5, 100)
        )
    )
    assert drift_df.count() == 6
    assert collect_sorted(drift_df.where("drift > 0")) == [
        (TODAY, "monto", 20, 20, 2, 0.75, True)
    ]


def test_recovers_only_unambiguous_id_variants(spark):
    rows = [
        transaction("C1", ago(70)),
        transaction("c1", ago(5)),
        transaction(" C1 ", ago(9)),
    ]
    run = make_run(
        spark, [*rows, transaction("C2 ")], map(customer, ["C1", "C2", "c2"])
    )
    assert identity.recover_id_variants(run.totals, run.known_ids, TODAY).collect() == [
        ("C1", 2, 2, 2, "abandonado", "activo")
    ]


def test_censored_episode_has_half_weight_in_last_interval(spark):
    days_by_customer = {
        "back soon": [89, 0],
        "back late": [90, 0],
        "away": [75],
        "active": [59],
    }
    rows = [
        transaction(name, ago(n))
        for name, days_ago in days_by_customer.items()
        for n in days_ago
    ]
    run = make_run(spark, rows, map(customer, days_by_customer))
    assert collect_sorted(
        retention.estimate_reactivation_probability(run.episodes, run.master, TODAY)
    ) == [
        ("Premium", 60, 1, 1, 3, pytest.approx(1 / 2.5)),
        ("Premium", 90, 1, 0, 1, 1.0),
    ]


def test_volume_bridge_classifies_change_in_each_closed_month(spark):
    amounts = {"07-31": "10", "08-01": "4", "10-01": "7", "11-30": "7", "12-01": "99"}
    rows = [transaction("C1", f"2024-{day}", amount) for day, amount in amounts.items()]
    assert collect_sorted(
        timeline.compute_volume_bridge(make_run(spark, rows).activity, TODAY)
    ) == [
        (date(2024, 7, 31), "new", 1, 10),
        (date(2024, 8, 31), "shrank", 1, -6),
        (date(2024, 9, 30), "stopped", 1, -4),
        (date(2024, 10, 31), "resumed", 1, 7),
        (date(2024, 11, 30), "level", 1, 0),
    ]
