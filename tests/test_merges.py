"""Tests that compare incremental merges with a full recompute."""

from dataclasses import replace
from functools import partial

import pytest

from churnlake.jobs import incremental
from churnlake.jobs.incremental import immutable_load_versions
from churnlake.operators import star
from churnlake.operators.loads import run_dates
from churnlake.operators.running import exclude_future_activity
from churnlake.sources.versioned import VersionedTable
from tests.comparison import collect_sorted
from tests.samples import (
    TODAY,
    ago,
    make_edge_case_bank_data,
    make_categories,
    customer,
    make_run,
    stopping_at,
    transaction,
    make_typed_customers,
    make_typed_transactions,
)


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    return VersionedTable(spark, str(tmp_path / "table"))


@pytest.fixture
def episodes(spark, tmp_path) -> VersionedTable:
    return VersionedTable(spark, str(tmp_path / "episodes"))


@pytest.fixture(scope="module")
def bank(spark):
    """Return a run and its loads in three out-of-order batches with increasing as-of dates."""
    run = make_run(spark, *make_edge_case_bank_data(seed=3).values(), master_date=TODAY)
    loads = run_dates(run.transactions)
    return run, [
        (ago(days), immutable_load_versions(loads[n::3]))
        for n, days in enumerate((200, 45, 0))
    ]


def test_incremental_totals_match_full_recompute(bank, table):
    run, batches = bank
    for as_of, loads in batches:
        assert incremental.merge_activity(
            table, run.transactions, loads, as_of
        ) == list(loads)
        assert incremental.merge_activity(table, run.transactions, loads, as_of) == []
    assert collect_sorted(exclude_future_activity(table.read())) == collect_sorted(
        run.totals
    )

    incremental.merge_activity(table, run.transactions, {}, ago(30))
    assert collect_sorted(exclude_future_activity(table.read())) == collect_sorted(
        replace(run, run_date=ago(30)).totals
    )


def test_incremental_reactivations_match_full_recompute_for_any_threshold(
    bank, table, episodes
):
    run, batches = bank
    for as_of, loads in batches:
        incremental.merge_reactivations(
            table, episodes, replace(run, run_date=as_of), loads
        )
    assert collect_sorted(table.read()) == collect_sorted(run.reactivation_fact) != []

    stricter_run = replace(run, churn_days=30)
    loads = immutable_load_versions(run_dates(run.transactions))
    incremental.merge_reactivations(table, episodes, stricter_run, loads)
    assert collect_sorted(table.read()) == collect_sorted(
        stricter_run.reactivation_fact
    )


def test_new_and_late_arriving_rows_insert_update_and_delete_reactivations(
    spark, table, episodes
):
    ids = ["cancelled", "changed", "kept"]
    rows = [transaction(i, ago(days), load=ago(30)) for i in ids for days in (140, 40)]
    rows += [transaction("added", ago(90), load=ago(30)), transaction("added")]
    rows += [transaction("cancelled", ago(90)), transaction("changed")]
    run = make_run(spark, rows, map(customer, ["added", *ids]))
    merge = partial(incremental.merge_reactivations, table, episodes, run)
    merge(immutable_load_versions([ago(30)]))
    with stopping_at(incremental, "merge_fact"):
        merge(immutable_load_versions([TODAY]))

    assert collect_sorted(merge(immutable_load_versions([TODAY]))) == [
        ("added", TODAY, "insert", 90, 1, 1),
        ("cancelled", ago(40), "delete", 100, 1, 1),
        ("changed", ago(40), "update", 100, 2, 2),
        ("kept", ago(40), "keep", 100, 1, 1),
    ]
    assert collect_sorted(table.read()) == collect_sorted(run.reactivation_fact)
    versions = list(table.history())
    assert {
        row.change_type for row in merge(immutable_load_versions([TODAY])).collect()
    } == {"keep"}
    assert list(table.history()) == versions


def test_correction_reprocesses_only_corrected_load_and_those_merged_after_it(
    spark, table
):
    def merge(loads: dict, *amounts: str) -> list:
        rows = [
            transaction(day=ago(9), monto=amount, load=ago(n))
            for n, amount in enumerate(amounts)
        ]
        return incremental.merge_activity(
            table, make_typed_transactions(spark, rows), loads, TODAY
        )

    for days in (2, 1, 0):
        merge({ago(days): "first"}, "1", "10", "100")
    assert merge({ago(1): "corrected"}, "1", "20", "100") == [ago(1), TODAY]
    assert table.read().first().monto_total == 121
    assert merge({ago(2): "corrected"}, "1", "20", "300") == [ago(2), ago(1), TODAY]
    assert table.read().first().monto_total == 321


@pytest.mark.parametrize("deliveries", [[[2], [1], [0]], [[], [0], [2, 1], [2]]])
def test_upsert_keeps_latest_snapshot_in_any_arrival_order(spark, table, deliveries):
    rows = [
        customer("left", load=ago(2)),
        customer("moved", city="Ica", joined="2023-01-01", load=ago(2)),
        customer("moved", city=None),
        customer("repeated", city="Puno", load=ago(1)),
        customer("repeated", city="Cusco", load=ago(1)),
        customer(None),
    ]
    snapshots_df = make_typed_customers(spark, rows)
    for batch in deliveries:
        incremental.upsert_master(
            table, snapshots_df, immutable_load_versions(map(ago, batch))
        )
    columns = ["id_cliente", "ciudad", "first_load", "last_load", "is_current"]
    assert collect_sorted(table.read().select(*columns)) == [
        ("left", "Lima", ago(2), ago(2), False),
        ("moved", None, ago(2), TODAY, True),
        ("repeated", "Cusco", ago(1), ago(1), False),
    ]


def test_extend_dimension_preserves_surrogate_keys(spark, table):
    newer_rows = [transaction(canal=channel) for channel in ("web", "cajero", None)]
    older_rows = [transaction(canal=channel, load=ago(9)) for channel in ("web", "app")]
    for rows in (newer_rows, older_rows, older_rows):
        load_df = make_typed_transactions(spark, rows)
        incremental.extend_dimension(
            table, load_df, star.CHANNEL, make_categories(spark).channels
        )
    assert collect_sorted(table.read().drop("first_load")) == [
        (1, "cajero", "otro"),
        (2, "web", "otro"),
        (3, "app", "digital"),
    ]
