"""Tests for full builds and incremental refreshes of the stored model."""

from functools import partial
from pathlib import Path

import pytest

from churnlake.datasets import CUSTOMERS, TRANSACTIONS
from churnlake.jobs import model
from churnlake.jobs.reporting import (
    CHANNEL_DIMENSION,
    CUSTOMER_DIMENSION,
    MODEL_TABLES,
    TRANSACTION_FACT,
    TYPE_DIMENSION,
    Build,
    StoredModel,
    reconcile_lake,
    save_business_reports,
)
from churnlake.operators import star
from churnlake.sources.lake import Lake
from tests.comparison import collect_sorted
from tests.samples import (
    TODAY,
    ago,
    make_edge_case_bank_data,
    make_categories,
    customer,
    list_data_files,
    make_run,
    transaction,
    make_typed_customers,
    make_typed_transactions,
)


def read_run_tables(lake: Lake, run_date=TODAY) -> dict[str, list[tuple]]:
    """Read a run's tables, replacing surrogate keys with labels since keys depend on load order."""
    stored_model = StoredModel(lake.model, run_date)
    tables = {
        name: stored_model.table(name).drop("canal_id", "tipo_id")
        for name in MODEL_TABLES
    }
    star_table_names = (
        TRANSACTION_FACT,
        CUSTOMER_DIMENSION,
        CHANNEL_DIMENSION,
        TYPE_DIMENSION,
    )
    tables["resolved"] = star.denormalize_fact(
        *map(stored_model.table, star_table_names)
    )
    tables[model.CUSTOMER_360] = lake.typed.read_run(model.CUSTOMER_360, run_date)
    return {name: collect_sorted(df) for name, df in tables.items()}


def test_incremental_refresh_skips_earlier_loads_and_matches_full_build(
    spark, lake, landing
):
    transactions, customers = make_edge_case_bank_data(seed=6).values()
    history_df = make_typed_transactions(spark, transactions)
    is_earlier_load = history_df.fecha_rutina <= ago(61)
    lake.typed.write(CUSTOMERS.name, make_typed_customers(spark, customers))
    lake.typed.write(TRANSACTIONS.name, history_df.where(is_earlier_load))
    model.refresh_lake(landing, lake, ago(61), make_categories(spark))

    for path in list_data_files(lake.typed.path(TRANSACTIONS.name)):
        path.write_text("deliberately corrupted for the test")
    lake.typed.write(TRANSACTIONS.name, history_df.where(~is_earlier_load))
    refreshed = model.refresh_lake(landing, lake, TODAY, make_categories(spark))

    run = make_run(spark, transactions, customers, last_load=TODAY)
    full_build = StoredModel(Lake.scratch(spark).model, TODAY)
    model.build_star_schema(run, make_categories(spark), full_build.layer)
    for name in MODEL_TABLES:
        assert collect_sorted(refreshed.table(name)) == collect_sorted(
            full_build.table(name)
        ), name
    customer_360_df = lake.typed.read_run(
        model.CUSTOMER_360, TODAY, run.customer_360.columns
    )
    assert collect_sorted(customer_360_df) == collect_sorted(run.customer_360)


def test_corrected_load_restates_affected_runs_and_preserves_surrogate_keys(
    spark, lake
):
    def write_transactions(*rows: tuple) -> None:
        lake.typed.write(TRANSACTIONS.name, make_typed_transactions(spark, rows))

    def read_channel_amounts(days_ago: int) -> list[tuple]:
        stored_model = StoredModel(lake.model, ago(days_ago))
        fact_df = stored_model.table(TRANSACTION_FACT)
        dim_df = stored_model.table(CHANNEL_DIMENSION)
        return collect_sorted(
            fact_df.join(dim_df, "canal_id", "full").select(
                "canal_id", "canal", "monto"
            )
        )

    def find_inconsistent_loads() -> list[tuple]:
        inconsistent_df = reconcile_lake(lake, TODAY).where("NOT is_consistent")
        return collect_sorted(inconsistent_df.select("fecha_rutina", "unresolved_rows"))

    lake.typed.write(
        CUSTOMERS.name, make_typed_customers(spark, [customer(load=ago(2))])
    )
    write_transactions(
        *(
            transaction(monto=str(n), canal=f"channel {n}", load=ago(n))
            for n in (2, 1, 0)
        )
    )
    typed_path = lake.typed.path(TRANSACTIONS.name)
    lake.raw.register(TRANSACTIONS.name, TRANSACTIONS.typed_schema, path=typed_path)
    update = partial(model.update_model, lake, make_categories(spark))
    for days_ago in (2, 1, 0):
        assert update(Build.as_of(ago(days_ago)))[ago(days_ago)][TRANSACTION_FACT] == 1
    unaffected_files = {
        path for path in list_data_files(lake.model.base) if str(ago(2)) in str(path)
    }
    unaffected_files |= list_data_files(
        f"{lake.model.path(TRANSACTION_FACT)}/fecha_rutina={TODAY}"
    )

    write_transactions(
        transaction(canal="a", load=ago(1)), transaction(canal="b", load=ago(1))
    )
    spark.catalog.refreshTable(lake.raw.table(TRANSACTIONS.name))
    assert find_inconsistent_loads() == [(ago(1), 0)]
    assert {day: counts[TRANSACTION_FACT] for day, counts in update().items()} == {
        ago(1): 2,
        TODAY: 0,
    }
    assert read_channel_amounts(2) == [(1, "channel 2", 2)]
    assert read_channel_amounts(1) == [(1, "channel 2", 2), (4, "a", 1), (5, "b", 1)]
    assert read_channel_amounts(0) == [
        (1, "channel 2", 2),
        (3, "channel 0", 0),
        (4, "a", 1),
        (5, "b", 1),
    ]
    files_after_restatement = list_data_files(lake.root)
    assert unaffected_files < files_after_restatement
    assert (update(), list_data_files(lake.root)) == ({}, files_after_restatement)

    empty_dim_df = StoredModel(lake.model, TODAY).table(CHANNEL_DIMENSION).limit(0)
    lake.model.replace_run(CHANNEL_DIMENSION, empty_dim_df, TODAY)
    assert find_inconsistent_loads() == [(ago(2), 1), (ago(1), 2), (TODAY, 1)]


def test_landing_files_are_ingested_once_per_overwrite(spark, lake, landing):
    def refresh_and_get_metrics(run_date) -> list:
        dashboard_df = model.refresh_lake(
            landing, lake, run_date, make_categories(spark)
        ).dashboard()
        return [row.valor for row in dashboard_df.collect()]

    transactions_path = Path(landing, TRANSACTIONS.file_name)
    Path(landing, CUSTOMERS.file_name).write_text("header\nC1,Ana\nC2,Eva")
    transactions_path.write_text("header\nC1,2024-01-05,compra,10,0,web")
    assert refresh_and_get_metrics(ago(1)) == [2, 1, 10, 1, 0]
    transactions_path.write_text(
        "header\nC1,2024-01-05,compra,10,0,web\nC1,2024-12-01,compra,5,0,web"
    )
    assert refresh_and_get_metrics(ago(1)) == [2, 2, 15, 0, 1]
    assert refresh_and_get_metrics(TODAY) == [2, 0, None, 0, 1]


def test_empty_run_reports_zeros_and_unbuilt_run_raises(spark, lake, landing, tmp_path):
    model.refresh_lake(landing, lake, TODAY, make_categories(spark))
    report_df = save_business_reports(lake.model, TODAY, str(tmp_path / "reports"))
    assert collect_sorted(report_df.select("row_no", "metrica", "valor")) == [
        (1, "Total Clientes", 0),
        (2, "Clientes Activos", 0),
        (3, "Clientes Abandonados (60+ dias)", 0),
        (4, "Clientes Reactivados", 0),
        (5, "Monto Total Transaccionado (Dic 2024)", None),
    ]
    assert len(list((tmp_path / "reports").iterdir())) == 6
    with pytest.raises(LookupError, match=f"no model was built for {ago(1)}"):
        StoredModel(lake.model, ago(1)).dashboard()
