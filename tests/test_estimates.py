"""Tests that compare sketches, random samples and projections with exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal
from math import ceil

import numpy as np
import pytest

from churnlake.functions.metrics import STATUSES
from churnlake.operators import behaviour, sketches, timeline
from churnlake.session import create_local_df
from tests.comparison import collect_sorted
from tests.samples import (
    TODAY,
    ago,
    make_edge_case_bank_data,
    make_run,
    transaction,
    make_typed_transactions,
)


@pytest.fixture(scope="module")
def many_transactions(spark):
    """Return enough transactions to make every sketch approximate, with a third on one hot key."""
    rng = random.Random(0)
    rows = [
        transaction(
            rng.choices(
                ["hot", f"warm{rng.randrange(10)}", f"C{rng.randrange(60_000)}", None],
                weights=[33, 3, 63, 1],
            )[0],
            rng.choice([ago(0), ago(20), ago(50), ago(-9), None]),
            rng.choices([f"{rng.lognormvariate(4, 2) - 9:.2f}", None], weights=[50, 1])[
                0
            ],
            canal=rng.choice(["app", "app", "app", None]),
            load=rng.choices([TODAY, ago(30)], weights=[20, 1])[0],
        )
        for _ in range(60_000)
    ]
    rows += [
        transaction(monto="9999999999999999.99", tipo=None),
        transaction(monto=None, tipo=""),
    ]
    return make_typed_transactions(spark, rows).repartition(4).cache()


def test_approx_distinct_customers_are_within_tolerance_at_every_grain(
    many_transactions,
):
    activity_df = many_transactions.dropna(subset=["id_cliente", "fecha_transaccion"])
    ids_by_group = defaultdict(list)
    for id_cliente, day, _, _, _, channel, _ in collect_sorted(activity_df):
        month = day.replace(day=1)
        ids_by_group["month_channel", month, channel].append(id_cliente)
        ids_by_group["month", month, None].append(id_cliente)
        ids_by_group["channel", None, channel].append(id_cliente)
        ids_by_group["all", None, None].append(id_cliente)
    actual = sketches.estimate_active_customers(
        sketches.customer_sketches(activity_df)
    ).collect()
    assert {row[:3]: row[3:] for row in actual} == {
        group: (len(ids), pytest.approx(len(set(ids)), rel=0.03))
        for group, ids in ids_by_group.items()
    }


def test_quantiles_are_observed_amounts_within_rank_tolerance(many_transactions):
    amounts_by_group = defaultdict(list)
    for _, _, txn_type, amount, _, channel, _ in collect_sorted(
        many_transactions.dropna(subset="monto")
    ):
        amounts_by_group[txn_type, channel].append(amount)
    actual = {
        row[:2]: row for row in sketches.amount_quantiles(many_transactions).collect()
    }
    assert actual.keys() == amounts_by_group.keys()
    assert actual[None, "app"].p99 == Decimal("9999999999999999.99")
    for group, row in actual.items():
        amounts = sorted(amounts_by_group[group])
        assert row[2:5] == (len(amounts), amounts[0], amounts[-1])
        tolerance = 0.001 * len(amounts) + 1
        for name, quantile in sketches.QUANTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(amounts) <= max_rank + tolerance
            )


def test_finds_all_heavy_hitters_and_no_low_volume_accounts(many_transactions):
    keys = collect_sorted(
        many_transactions.select("fecha_rutina", "id_cliente").dropna()
    )
    exact_counts = Counter(keys)
    load_sizes = Counter(load for load, _ in keys)
    actual = {
        row[:2]: row for row in sketches.find_heavy_hitters(many_transactions).collect()
    }
    heavy_hitters = {
        key
        for key, count in exact_counts.items()
        if count >= 0.002 * load_sizes[key[0]]
    }
    assert len(heavy_hitters) > 10
    assert heavy_hitters <= actual.keys()
    for key, row in actual.items():
        assert row.load_rows == load_sizes[row.fecha_rutina]
        assert (
            abs(row.approx_rows - exact_counts[key])
            <= 0.001 * row.load_rows
            <= exact_counts[key]
        )


@pytest.fixture(scope="module")
def segments(spark):
    sizes = {"large": 4000, "ten": 10, "eleven": 11, "": 1, None: 25}
    rows = [
        (f"{name}{n:04}", name) for name, size in sizes.items() for n in range(size)
    ]
    return sizes, create_local_df(
        spark, rows, "id_cliente string, segmento_cliente string"
    )


def test_control_group_is_ten_percent_of_each_segment_in_any_row_order(
    segments, no_coalescing
):
    sizes, customers_df = segments
    assignments = collect_sorted(behaviour.assign_control_group(customers_df))
    assert len(assignments) == sum(sizes.values())
    assert {row[1:4] for row in assignments} == {
        (s, n, ceil(n / 10)) for s, n in sizes.items()
    }
    assert Counter(row[1] for row in assignments if row[4]) == {
        s: ceil(n / 10) for s, n in sizes.items()
    }
    assert (
        collect_sorted(behaviour.assign_control_group(customers_df.repartition(5)))
        == assignments
    )


def test_control_samples_are_independent_of_ids_and_across_seeds(segments):
    def sample_control_ids(seed: int) -> set[int]:
        assignments_df = behaviour.assign_control_group(segments[1], seed=seed)
        control_rows = assignments_df.where(
            "in_control AND segmento_cliente = 'large'"
        ).collect()
        return {int(row.id_cliente[-4:]) for row in control_rows}

    first_sample = sample_control_ids(1)
    second_sample = sample_control_ids(2)
    assert 20 <= len(first_sample & second_sample) <= 60
    assert 160 <= sum(number < 2000 for number in first_sample) <= 240


def test_status_projection_matches_transition_matrix_powers(spark):
    run = make_run(spark, *make_edge_case_bank_data(seed=2).values())
    customers_df = run.master.select("id_cliente", "segmento_cliente")
    statuses_df = timeline.compute_monthly_status(run.activity, customers_df, TODAY)
    transitions = defaultdict(lambda: np.zeros((3, 3)))
    current_counts = defaultdict(lambda: np.zeros(3))
    histories = defaultdict(list)
    for id_cliente, segment, _, _, _, status, _ in collect_sorted(statuses_df):
        histories[segment, id_cliente].append(STATUSES.index(status))
    for (segment, _), history in histories.items():
        current_counts[segment][history[-1]] += 1
        for transition in zip(history, history[1:]):
            transitions[segment][transition] += 1

    expected = {}
    for segment, counts in current_counts.items():
        transition_counts = transitions[segment] + np.diag(
            transitions[segment].sum(axis=1) == 0
        )
        transition_matrix = transition_counts / transition_counts.sum(
            axis=1, keepdims=True
        )
        for months in range(13):
            projected = counts @ np.linalg.matrix_power(transition_matrix, months)
            expected |= {(segment, months, s): n for s, n in zip(STATUSES, projected)}
    actual = timeline.project_statuses(statuses_df, TODAY).collect()
    assert {row[:3]: row[3] for row in actual} == pytest.approx(expected)
