"""The value-level rules. The odd dates and amounts here are deliberately corrupted for the test."""

import re
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal
from itertools import product

import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from churnlake.datasets import (
    CUSTOMERS,
    TRANSACTIONS,
    get_dataset_for_file,
    get_dataset_for_table,
)
from churnlake.functions import dates, metrics
from churnlake.functions.amounts import mean, total
from churnlake.functions.parsing import parse_amount, parse_date
from churnlake.functions.text import dataset_name, normalize_text
from churnlake.session import changed_settings, create_local_df
from tests.samples import TODAY


def evaluate(spark, column_fn, values, data_type="string") -> dict:
    """Map each value to its result. The shuffle makes Spark use codegen, as it does for a table."""
    df = create_local_df(
        spark, [(value,) for value in values], f"value {data_type}"
    ).repartition(2)
    return dict(df.select("value", column_fn(col("value"))).collect())


def expected_date(text: str) -> date | None:
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.A)
            else None
        )
    except ValueError:
        return None


def expected_amount(text: str) -> Decimal | None:
    cleaned = "".join(character for character in text if character in "0123456789.-")
    if not re.fullmatch(r"-?(\d+\.?\d*|\.\d+)", cleaned):
        return None
    amount = Decimal(cleaned).quantize(
        Decimal("0.01"), ROUND_HALF_UP, Context(prec=200)
    )
    return amount if abs(amount) < 10**16 else None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_amount_examples(spark, ansi):
    examples = {
        "1234.50": "1234.50",
        "S/ 1,234.50": "1234.50",
        "$-20": "-20",
        "10.005": "10.01",
        "-10.005": "-10.01",
        "5.": "5",
        ".5": "0.5",
        "9999999999999999.99": "9999999999999999.99",
        "0" * 50 + "1." + "4" * 50: "1.44",
        "S/. 100": "0.10",
        "12,50": "1250",
        "(45.00)": "45",
        "1e3": "13",
        "１２3": "3",
    }
    unparseable = [
        "S/. 100.50",
        "45.00-",
        "--5",
        "N/A",
        "-",
        ".",
        "",
        "１２０",
        "9" * 50,
        None,
    ]
    unparseable += ["9999999999999999.995", "10000000000000000"]
    expected = {text: Decimal(value) for text, value in examples.items()}
    expected |= dict.fromkeys(unparseable)
    with changed_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, parse_amount, expected) == expected


def test_parse_amount_matches_reference_on_all_short_strings(spark):
    texts = ["".join(chars) for chars in product(["", *"05.-+eE ,d٣\t"], repeat=4)]
    assert evaluate(spark, parse_amount, set(texts)) == {
        t: expected_amount(t) for t in texts
    }


@search_settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("00123456799.-+e, $１", max_size=24), min_size=40))
def test_parse_amount_matches_reference_on_long_strings(spark, texts):
    assert evaluate(spark, parse_amount, texts) == {
        t: expected_amount(t) for t in texts
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_date_accepts_only_valid_iso_dates(spark, ansi):
    texts = {
        "",
        "2024-1-5",
        "20241005",
        "2024-10-05 10:30:00",
        " 2024-10-05",
        "2024-10-05\n",
    }
    texts |= {
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
        "2024-1-5T1",
        "2024      ",
    }
    for i, j in product(range(10), repeat=2):
        for char_i, char_j in product("0139-+ T/٣", repeat=2):
            characters = list("2024-02-29")
            characters[i], characters[j] = char_i, char_j
            texts.add("".join(characters))
    with changed_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, parse_date, texts) == {
            text: expected_date(text) for text in texts
        }


def test_status_changes_at_30_and_60_days(spark):
    expected = {
        0: "activo",
        29: "activo",
        30: "inactivo",
        59: "inactivo",
        60: "abandonado",
    }
    expected[None] = "inactivo"
    assert evaluate(spark, metrics.customer_status, expected, "int") == expected


@pytest.mark.parametrize(
    "born, as_of, years",
    [
        (date(1990, 12, 15), TODAY, 34),
        (date(1990, 12, 16), TODAY, 33),
        (date(2000, 2, 29), date(2023, 2, 28), 22),
        (date(2000, 2, 29), date(2023, 3, 1), 23),
        (date(2026, 6, 1), TODAY, -1),
        (None, TODAY, None),
    ],
)
def test_age_counts_completed_years(spark, born, as_of, years):
    assert evaluate(spark, lambda day: metrics.age(day, as_of), [born], "date") == {
        born: years
    }


def test_monthly_frequency_treats_short_tenure_as_one_month(spark):
    expected = {-5: 6.0, 0: 6.0, 30: 6.0, 90: 2.0, None: None}
    actual = evaluate(
        spark, lambda days: metrics.monthly_frequency(lit(6), days), expected, "int"
    )
    assert actual == expected


def test_month_is_closed_on_its_last_day(spark):
    days = [date(2024, 2, 28), date(2024, 2, 29), date(2024, 12, 31), date(2025, 1, 1)]
    month_indexes = list(map(dates.last_closed_month, days))
    month_ends = evaluate(spark, dates.month_end, month_indexes, "int")
    assert [str(month_ends[n]) for n in month_indexes] == [
        "2024-01-31",
        "2024-02-29",
        *["2024-12-31"] * 2,
    ]


def test_sums_are_exact_and_means_are_not_truncated(spark):
    rows = [
        ("a", Decimal("0.01")),
        ("a", Decimal(0)),
        ("a", Decimal(0)),
        ("a", None),
        ("b", None),
    ]
    amounts_df = create_local_df(spark, rows, "key string, amount decimal(18,2)")
    actual = sorted(
        amounts_df.groupBy("key").agg(total("amount"), mean("amount")).collect()
    )
    assert actual == [("a", Decimal("0.01"), 0.01 / 3), ("b", 0, None)]


def test_normalize_text_is_idempotent(spark):
    expected = {
        " estándar\t  plus　": "ESTÁNDAR PLUS",
        "Estandar": "ESTANDAR",
        "straße": "STRASSE",
        " \n": None,
        None: None,
    }
    assert evaluate(spark, normalize_text, expected) == expected
    assert evaluate(spark, normalize_text, expected.values()) == {
        v: v for v in expected.values()
    }


@pytest.mark.parametrize(
    "values", [[None], [None] * 4, [" ", "", "\t", " "], [None, " "]]
)
def test_normalize_text_returns_null_when_all_values_are_null_or_blank(spark, values):
    assert evaluate(spark, normalize_text, values) == dict.fromkeys(values)


def test_dataset_lookup_ignores_case_whitespace_directory_and_csv_suffix(spark):
    datasets_by_key = {
        " In/Maestra_Clientes.CSV\t": CUSTOMERS,
        "a.csv/clientes_transacciones": TRANSACTIONS,
        "clientes_transacciones.csv ": TRANSACTIONS,
    }
    assert {
        key: get_dataset_for_file(key) for key in datasets_by_key
    } == datasets_by_key
    assert evaluate(spark, dataset_name, datasets_by_key) == {
        key: d.name for key, d in datasets_by_key.items()
    }
    assert get_dataset_for_table(" Maestra_Clientes ") is CUSTOMERS


@pytest.mark.parametrize(
    "name", ["maestra_clientes.csv.csv", "maestra_clientes.csv/", "notas.txt"]
)
def test_dataset_lookup_rejects_unknown_file_names(name):
    with pytest.raises(ValueError, match="names no dataset"):
        get_dataset_for_file(name)
