"""Test registered queries on synthetic bank data against hand-computed rows and schemas."""

from datetime import date, datetime

import pytest
from pyspark.sql.types import StructType

from churnlake.datasets import CUSTOMERS, TRANSACTIONS
from churnlake.plans import get_query_registry
from tests.comparison import collect_sorted
from tests.samples import (
    TODAY,
    make_categories,
    customer,
    make_df,
    transaction,
    write_parquet,
)


def day(month: int, day_of_month: int) -> date:
    return date(2024, month, day_of_month)


SEPTEMBER, NOVEMBER = day(9, 15), day(11, 15)

TABLES = {
    TRANSACTIONS.name: [
        # A reactivates after 91 days of inactivity.
        transaction("A", day(9, 1), "10", saldo="100", load=SEPTEMBER),
        transaction("A", day(12, 1), "20", saldo="80"),
        transaction("A", day(12, 10), "5", saldo="75", canal="web"),
        # B has been inactive for 40 days, but appeared churned in November due to late data.
        transaction("B", day(9, 10), "30", saldo="50", load=SEPTEMBER),
        transaction("B", day(9, 10), "1", saldo="49", load=SEPTEMBER),
        transaction("B", day(11, 5), "40", saldo="9"),
        # C, D and E have been inactive for 75, 65 and 101 days.
        transaction("C", day(10, 1), "100", saldo=None, load=NOVEMBER),
        transaction("D", day(10, 11), None, saldo=None, load=NOVEMBER),
        transaction("E", day(9, 5), "7", saldo=None, load=SEPTEMBER),
        transaction(None, "s/f", "2", canal=None),
    ],
    CUSTOMERS.name: [
        customer("A", "Joven", joined="2024-09-01", load=SEPTEMBER),
        customer("X", "Joven", load=SEPTEMBER),
        customer("E", "Joven", joined="2024-09-01", born=None),
        *(
            customer(customer_id, "Premium", joined="2024-09-01")
            for customer_id in "DCBA"
        ),
    ],
    "landing_files": [
        (1, "central", TRANSACTIONS.file_name, datetime(2024, 12, 15)),
        (2, "central", CUSTOMERS.file_name, datetime(2024, 12, 15)),
        (3, "central", "notas.csv", datetime(2024, 12, 15)),
    ],
    "landing_lines": [
        (1, line_number, line)
        for line_number, line in enumerate(
            [
                ",".join(TRANSACTIONS.columns),
                "",
                "  ",
                "a,b",
                'a,"b,c",d,e,f,',
                ",,,,,,",
            ],
            start=1,
        )
    ],
}


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    """Return a function that runs a query and asserts its column names and types."""
    data_dir = tmp_path_factory.mktemp("worked")
    tables = {name: make_df(spark, name, rows) for name, rows in TABLES.items()}
    tables["canal_categorias"], tables["tipo_categorias"] = make_categories(spark)
    for name, df in tables.items():
        write_parquet(df, data_dir / f"{name}.parquet")

    def run_query(query_name: str, schema: str):
        df = get_query_registry()[query_name](spark, str(data_dir))
        assert df.schema.simpleString() == StructType.fromDDL(schema).simpleString()
        return df

    return run_query


def test_customer_preview_is_sorted_by_id(result):
    schema = (
        "id_cliente string, nombre_completo string, edad int, segmento_cliente string"
    )
    assert result("report_customer_preview", schema).collect() == [
        *((customer_id, "Ana", 34, "Premium") for customer_id in "ABCD"),
        ("E", "Ana", None, "Joven"),
    ]


def test_churn_by_segment_is_sorted_by_churn_count_descending(result):
    schema = """segmento_cliente string, clientes_abandonados bigint,
        promedio_dias_abandono double, promedio_monto_historico double, abandono_mas_antiguo date"""
    assert result("report_churn_by_segment", schema).collect() == [
        ("Premium", 2, 70, 50, day(10, 1)),
        ("Joven", 1, 101, 7, day(9, 5)),
    ]


def test_reactivation_summary(result):
    schema = """clientes_reactivados bigint, reactivaciones bigint, promedio_dias_abandono double,
        promedio_transacciones_post double, promedio_monto_post double"""
    assert result("report_reactivation_summary", schema).collect() == [
        (1, 1, 91, 2, 25)
    ]


def test_volume_rollup(result):
    schema = """depth int, tx_year int, tx_month int, categoria_canal string,
        categoria_tipo string, n_transactions bigint, n_customers bigint, amount decimal(28,2)"""
    cells = [
        (2024, 9, "digital", 4, 3, 48),
        (2024, 10, "digital", 2, 2, 100),
        (2024, 11, "digital", 1, 1, 40),
        (2024, 12, "digital", 1, 1, 20),
        (2024, 12, "otro", 1, 1, 5),
        (None, None, None, 1, 0, 2),
    ]
    assert collect_sorted(result("star_volume_rollup", schema)) == [
        (0, None, None, None, None, 10, 5, 215),
        (1, 2024, None, None, None, 9, 5, 213),
        (1, None, None, None, None, 1, 0, 2),
        *((2, *cell[:2], None, None, *cell[3:]) for cell in cells[:3]),
        (2, 2024, 12, None, None, 2, 1, 25),
        (2, None, None, None, None, 1, 0, 2),
        *((3, *cell[:3], None, *cell[3:]) for cell in cells),
        *((4, *cell[:3], "consumo", *cell[3:]) for cell in cells),
    ]


def test_churn_rate_cube(result):
    schema = """by_segment boolean, by_city boolean, by_age boolean, segmento_cliente string,
        ciudad string, age_band int, n_customers bigint, n_abandoned bigint, churn_rate double"""
    cells = [
        (False, False, None, None, 5, 3, 0.6),
        (False, True, None, 30, 4, 2, 0.5),
        (False, True, None, None, 1, 1, 1.0),
        (True, False, "Premium", None, 4, 2, 0.5),
        (True, False, "Joven", None, 1, 1, 1.0),
        (True, True, "Premium", 30, 4, 2, 0.5),
        (True, True, "Joven", None, 1, 1, 1.0),
    ]
    assert set(collect_sorted(result("churn_rate_cube", schema))) == {
        (by_segment, city is not None, by_age, segment, city, *rest)
        for by_segment, by_age, segment, *rest in cells
        for city in ("Lima", None)
    }


def test_at_risk_customers(result):
    schema = """id_cliente string, segmento_cliente string, segment_rank int,
        monto_total decimal(28,2), dias_sin_transaccion int, abandons_on date"""
    expected = [("B", "Premium", 1, 71, 40, date(2025, 1, 4))]
    assert collect_sorted(result("at_risk_customers", schema)) == expected


def test_rfm_scores_count_strictly_lower_ranked_customers(result):
    schema = (
        "id_cliente string, recency_score int, frequency_score int, amount_score int"
    )
    expected = [
        ("A", 5, 4, 3),
        ("B", 4, 4, 4),
        ("C", 2, 1, 5),
        ("D", 3, 1, 1),
        ("E", 1, 1, 2),
    ]
    assert collect_sorted(result("rfm_scores", schema)) == expected


def test_rolling_active_counts_cover_every_day(result):
    schema = """fecha date, active_1d bigint, active_30d bigint, active_60d bigint,
        n_abandoned bigint"""
    counts = {
        row[0]: row[1:]
        for row in collect_sorted(result("rolling_active_customers", schema))
    }
    assert len(counts) == 106
    assert counts[day(9, 30)] == (0, 3, 3, 0)
    assert counts[day(10, 1)] == (1, 3, 4, 0)
    assert counts[day(10, 30)] == (0, 2, 5, 0)
    assert counts[day(10, 31)] == (0, 1, 4, 1)
    assert counts[TODAY] == (0, 1, 2, 3)


def test_churn_survival_curve(result):
    schema = """segmento_cliente string, duration_days int, n_at_risk bigint, n_abandoned bigint,
        n_censored bigint, survival double"""
    assert collect_sorted(result("churn_survival_curve", schema)) == [
        ("Joven", 60, 1, 1, 0, 0),
        ("Premium", 60, 4, 3, 0, pytest.approx(0.25)),
        ("Premium", 96, 1, 0, 1, pytest.approx(0.25)),
    ]


def test_cohort_retention(result):
    schema = """cohort_month date, months_since int, cohort_size bigint, n_active bigint,
        retention double"""
    expected = [
        (day(9, 1), n, 5, active, active / 5) for n, active in enumerate([3, 2, 1, 1])
    ]
    assert collect_sorted(result("cohort_retention", schema)) == expected


def test_balances_are_forward_filled_through_inactive_months(result):
    schema = "id_cliente string, month_end date, balance_date date, saldo decimal(18,2)"
    assert collect_sorted(result("month_end_balances", schema)) == [
        *(("A", end, day(9, 1), 100) for end in (day(9, 30), day(10, 31), day(11, 30))),
        *(("B", end, day(9, 10), 49) for end in (day(9, 30), day(10, 31))),
        ("B", day(11, 30), day(11, 5), 9),
    ]


def test_late_arriving_row_reverses_reported_churn(result):
    schema = "id_cliente string, run_date date, seen_last date, true_last date, corrected_on date"
    expected = [("B", NOVEMBER, day(9, 10), day(11, 5), TODAY)]
    assert collect_sorted(result("churn_undone_by_late_rows", schema)) == expected


def test_late_arrival_profile_reports_delays_per_load(result):
    schema = """fecha_rutina date, n_rows bigint, n_undated bigint, n_future bigint, n_late bigint,
        median_delay int, max_delay int"""
    assert collect_sorted(result("late_arrival_profile", schema)) == [
        (SEPTEMBER, 4, 0, 0, 0, 5, 14),
        (NOVEMBER, 2, 0, 0, 0, 35, 45),
        (TODAY, 4, 1, 0, 1, 14, 40),
    ]


def test_csv_audit_checks_headers_and_field_counts(result):
    schema = """upload_id bigint, dataset string, header_ok boolean, n_blank bigint,
        n_short bigint, n_full bigint, n_long bigint"""
    assert collect_sorted(result("csv_shape_audit", schema)) == [
        (1, TRANSACTIONS.name, True, 2, 1, 1, 1),
        (2, CUSTOMERS.name, False, 0, 0, 0, 0),
    ]


def test_snapshot_diff_detects_inserts_updates_and_deletes(result):
    schema = "id_cliente string, fecha_rutina date, change_type string, changed_columns string"
    assert collect_sorted(result("master_snapshot_changes", schema)) == [
        ("A", SEPTEMBER, "insert", None),
        ("A", TODAY, "update", "segmento_cliente"),
        *((customer_id, TODAY, "insert", None) for customer_id in "BCDE"),
        ("X", SEPTEMBER, "insert", None),
        ("X", TODAY, "delete", None),
    ]


def test_customer_history_builds_scd2_versions(result):
    schema = """id_cliente string, version_no int, segmento_cliente string, ciudad string,
        valid_from date, valid_to date"""
    assert collect_sorted(result("customer_history_versions", schema)) == [
        ("A", 1, "Joven", "Lima", SEPTEMBER, TODAY),
        ("A", 2, "Premium", "Lima", TODAY, None),
        *((customer_id, 1, "Premium", "Lima", TODAY, None) for customer_id in "BCD"),
        ("E", 1, "Joven", "Lima", TODAY, None),
        ("X", 1, "Joven", "Lima", SEPTEMBER, TODAY),
    ]


def test_volume_is_attributed_to_point_in_time_segment(result):
    schema = """month_start date, in_master boolean, segmento_cliente string,
        n_transactions bigint, n_customers bigint, amount decimal(28,2)"""
    assert collect_sorted(result("volume_by_historic_segment", schema)) == [
        (day(9, 1), False, None, 4, 3, 48),
        (day(10, 1), False, None, 2, 2, 100),
        (day(11, 1), False, None, 1, 1, 40),
        (day(12, 1), True, "Joven", 2, 1, 25),
    ]
