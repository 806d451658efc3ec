"""Tests for the churn rules, using a synthetic bank dataset small enough to verify by hand."""

from datetime import date
from decimal import Decimal

import pytest

from churnlake.operators import reports, star
from tests.comparison import collect_sorted
from tests.samples import TODAY, ago, make_categories, customer, make_run, transaction

CUSTOMERS = [
    customer("C1", "Premium", born="1990-12-15", joined="2024-01-01"),
    customer("C2", "Estándar", born="1990-12-16", joined="2024-01-01"),
    customer("C3", "Estándar", born="2000-02-29", joined="2024-01-01"),
    customer("C4", "Premium", born=None, joined="2024-12-10"),
    customer("C5", "Premium", born="1985-06-01", joined="2024-01-01"),
]

TRANSACTIONS = [
    transaction("C1", "2024-01-10", "100.00"),
    transaction("C1", "2024-03-10", "50.00"),  # Reactivated after exactly 60 days.
    transaction("C1", "2024-03-10", "25.00"),
    transaction("C1", "2024-12-15", "10.00"),  # Reactivated again on the run date.
    transaction("C2", "2024-10-16", "200.00"),  # Inactive for exactly 60 days.
    transaction("C2", None, "3.00", canal=None),
    transaction("C3", "2024-08-19", "5.00"),
    transaction(
        "C3", "2024-10-17", None
    ),  # Follows a 59-day gap, then inactive for 59 days.
    transaction("C5", "2024-02-01", "40.00"),
    transaction("C5", "2024-06-01", "60.00"),  # Reactivated, then churned again.
    transaction("C5", "2024-12-20", "999.00"),  # After the run date.
    transaction("C9", "2024-12-01", "7.00", canal="APP"),  # Not in the customer master.
]


@pytest.fixture(scope="module")
def run(spark):
    return make_run(spark, TRANSACTIONS, CUSTOMERS)


def test_customer_360_includes_every_customer(run):
    measures = [
        "total_transacciones",
        "monto_total",
        "dias_sin_transaccion",
        "estado_cliente",
    ]
    assert collect_sorted(
        run.customer_360.select("id_cliente", "edad", "antiguedad_dias", *measures)
    ) == [
        ("C1", 34, 349, 4, 185, 0, "activo"),
        ("C2", 33, 349, 1, 200, 60, "abandonado"),
        ("C3", 24, 349, 2, 5, 59, "inactivo"),
        ("C4", None, 5, 0, 0, None, "inactivo"),
        ("C5", 39, 349, 2, 100, 197, "abandonado"),
    ]


def test_churn_and_reactivation_facts_use_inclusive_60_day_threshold(run):
    churned = [
        ("C2", 60, date(2024, 10, 16), 1, 200),
        ("C5", 197, date(2024, 6, 1), 2, 100),
    ]
    reactivations = [
        ("C1", 60, date(2024, 3, 10), 2, 75),
        ("C1", 280, TODAY, 1, 10),
        ("C5", 121, date(2024, 6, 1), 1, 60),
    ]
    for views in (run, run.in_one_pass()):
        assert [
            collect_sorted(views.churn_fact),
            collect_sorted(views.reactivation_fact),
        ] == [churned, reactivations]


@pytest.mark.parametrize(
    "churn_days, gaps",
    [(1, [59, 60, 121, 280]), (61, [121, 280]), (122, [280]), (281, [])],
)
def test_churn_threshold_is_configurable(spark, churn_days, gaps):
    fact = make_run(
        spark, TRANSACTIONS, CUSTOMERS, churn_days=churn_days
    ).reactivation_fact
    assert sorted(row.dias_abandono for row in fact.collect()) == gaps


def test_reports(run):
    assert [
        row.id_cliente for row in reports.top_churned(run.churn_list).collect()
    ] == ["C5", "C2"]
    assert reports.get_latest_reactivations(run.return_list).collect() == [
        ("C1", "Ana", "Premium", 60, date(2024, 3, 10), 2, 75)
    ]
    assert reports.churn_summary(run.churn_list).collect() == [
        (2, 128.5, "Estándar", 1)
    ]
    sizes = reports.segment_sizes(run.customer_dimension)
    assert sizes.collect() == [("Premium", 3), ("Estándar", 2)]


def test_reactivations_are_sorted_by_date_descending(run):
    reactivations = reports.get_latest_reactivations(
        run.return_list, min_transactions=1
    ).collect()
    dates = [row.fecha_reactivacion for row in reactivations]
    assert dates == [TODAY, date(2024, 6, 1), date(2024, 3, 10)]


def test_dashboard_counts_every_loaded_transaction_as_active(run):
    tables = (
        run.customer_dimension,
        run.transactions,
        run.churn_fact,
        run.reactivation_fact,
    )
    assert dict(reports.dashboard(*tables, TODAY).collect()) == {
        "Total Clientes": 5,
        "Clientes Activos": 12,
        "Clientes Abandonados (60+ dias)": 2,
        "Clientes Reactivados": 2,
        "Monto Total Transaccionado (Dic 2024)": Decimal("1499.00"),
    }


def test_denormalized_fact_matches_source_transactions(spark, run):
    values = run.dimension_values
    channels, types = map(
        star.label_dimension, [values] * 2, star.LABELS, make_categories(spark)
    )
    assert collect_sorted(channels) == [(1, "APP", "otro"), (2, "app", "digital")]
    time_dim = star.build_time_dimension(values)
    assert collect_sorted(time_dim)[9] == (
        20240110,
        date(2024, 1, 10),
        2024,
        1,
        10,
        "enero",
    )
    fact = star.build_transaction_fact(run.transactions, channels, types)
    denormalized_df = star.denormalize_fact(
        fact, run.customer_dimension, channels, types
    )
    actual_df = denormalized_df.select(
        "id_cliente", "fecha", "tipo_transaccion", "monto", "saldo", "canal"
    )
    assert collect_sorted(actual_df) == collect_sorted(
        run.transactions.drop("fecha_rutina")
    )


def test_sentinel_dates_add_only_their_months_and_join_to_time_dimension(spark):
    dates = [date.min, date(2024, 2, 29), date.max]
    run = make_run(spark, [transaction(day=day) for day in (*dates, None)])
    dates_by_key = dict(
        collect_sorted(
            star.build_time_dimension(run.dimension_values).select("fecha_id", "fecha")
        )
    )
    assert len(dates_by_key) == 31 + 29 + 31
    label_dims = list(
        map(
            star.label_dimension,
            [run.transactions] * 2,
            star.LABELS,
            make_categories(spark),
        )
    )
    fact = star.build_transaction_fact(run.transactions, *label_dims)
    assert [
        dates_by_key.get(key) for (key,) in collect_sorted(fact.select("fecha_id"))
    ] == [*dates, None]
    denormalized_df = star.denormalize_fact(
        fact, run.customer_dimension, *label_dims
    ).select("fecha", "nombre_mes")
    assert collect_sorted(denormalized_df) == [
        *zip(dates, ["enero", "febrero", "diciembre"]),
        (None, None),
    ]


def test_deduplicates_customers_by_latest_signup_then_smallest_values(spark):
    rows = [
        customer("C1", name="Abel", joined=None),
        customer("C1", name="Berta", joined="2020-01-01"),
        customer("C1", name=None, joined="2021-01-01"),
        customer("C1", name="Zoe", joined="2021-01-01"),
        customer("C1", name="ana", joined="2021-01-01"),
        customer(None),
    ]
    master = make_run(spark, customers=rows).master
    assert master.select("id_cliente", "nombre_completo").collect() == [("C1", "Zoe")]


def test_uses_latest_snapshot_as_of_run_date_unless_master_date_is_set(spark):
    rows = [customer(f"C{days}", load=ago(days)) for days in (-1, 3, 9)]
    assert collect_sorted(make_run(spark, customers=rows).known_ids) == [("C3",)]
    assert collect_sorted(
        make_run(spark, customers=rows, master_date=ago(9)).known_ids
    ) == [("C9",)]
    assert (
        collect_sorted(make_run(spark, customers=rows, master_date=TODAY).known_ids)
        == []
    )
