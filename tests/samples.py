"""Test data builders and helpers. All customers, transactions and uploads are synthetic."""

import json
import random
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, spark_partition_id

from churnlake.datasets import CUSTOMERS, DATASETS, TRANSACTIONS
from churnlake.operators.conform import cast_columns
from churnlake.operators.star import CategoryLookups
from churnlake.run import Run
from churnlake.session import create_local_df
from churnlake.sources.files import create_file_stream_reader
from churnlake.sources.table_folder import SCHEMAS

TODAY = date(2024, 12, 15)


def ago(days: int) -> date:
    return TODAY - timedelta(days=days)


def transaction(
    id_cliente="C1",
    day=TODAY,
    monto="1.00",
    *,
    tipo="compra",
    saldo="0",
    canal="app",
    load=TODAY,
) -> tuple:
    """Build a raw transaction row."""
    return (id_cliente, day and str(day), tipo, monto, saldo, canal, load)


def customer(
    id_cliente="C1",
    segment="Premium",
    *,
    name="Ana",
    born="1990-01-01",
    gender="F",
    city="Lima",
    joined="2020-01-01",
    load=TODAY,
) -> tuple:
    """Build a raw customer master row."""
    return (id_cliente, name, born and str(born), gender, city, segment, joined, load)


def make_df(spark: SparkSession, table: str, rows) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the given input table."""
    schema = SCHEMAS[table]
    return create_local_df(
        spark, list(rows), schema if isinstance(schema, str) else schema.toDDL()
    )


def make_raw_transactions(spark: SparkSession, rows) -> DataFrame:
    return make_df(spark, TRANSACTIONS.name, rows)


def make_typed_transactions(spark: SparkSession, rows) -> DataFrame:
    return cast_columns(make_raw_transactions(spark, rows), TRANSACTIONS)


def make_typed_customers(spark: SparkSession, rows) -> DataFrame:
    return cast_columns(make_df(spark, CUSTOMERS.name, rows), CUSTOMERS)


def make_categories(spark: SparkSession) -> CategoryLookups:
    return CategoryLookups(
        make_df(spark, "canal_categorias", [("app", "digital"), ("correo", "remoto")]),
        make_df(spark, "tipo_categorias", [("compra", "consumo")]),
    )


class InMemoryTables:
    def __init__(self, spark: SparkSession, transactions, customers):
        self._tables = {
            TRANSACTIONS.name: make_typed_transactions(spark, transactions),
            CUSTOMERS.name: make_typed_customers(spark, customers),
        }

    def read(self, name: str) -> DataFrame:
        return self._tables[name]


def make_run(spark: SparkSession, transactions=(), customers=(), **options) -> Run:
    return Run(InMemoryTables(spark, transactions, customers), TODAY, **options)


def write_parquet(rows: DataFrame, path: Path) -> None:
    """Write a small DataFrame to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows.toArrow(), path)


class FileFeed:
    """Streaming file source for an input table, fed one Parquet file at a time."""

    def __init__(self, spark: SparkSession, folder: Path, table: str):
        self._spark = spark
        self._folder = folder
        self._table = table
        folder.mkdir()

    def add(self, rows) -> None:
        file_index = len(list(self._folder.iterdir()))
        write_parquet(
            make_df(self._spark, self._table, rows),
            self._folder / f"{file_index}.parquet",
        )

    def stream(self) -> DataFrame:
        return (
            create_file_stream_reader(self._spark)
            .schema(SCHEMAS[self._table])
            .parquet(str(self._folder))
        )


def payload(key, bucket="central", **object_fields) -> str:
    """Build the JSON payload of an S3 event notification with one record."""
    record = {
        "s3": {"bucket": {"name": bucket}, "object": {"key": key, **object_fields}}
    }
    return json.dumps({"Records": [record]})


def make_event(event_id: int, event_time: str, body: str | None) -> tuple:
    return (event_id, datetime.fromisoformat(event_time), body)


def with_failing_task(rows: DataFrame) -> DataFrame:
    """Return ``rows`` with a failure injected into one of its Spark tasks."""
    partition_check = assert_true(spark_partition_id() == 0, "simulated stop").isNull()
    return rows.coalesce(1).repartition(2).where(partition_check)


@contextmanager
def stopping_at(owner, step: str):
    """Patch ``step`` on a module or class to raise, and assert that the enclosed job fails there."""
    with patch.object(owner, step, side_effect=RuntimeError("simulated stop")):
        with pytest.raises(Exception, match="simulated stop"):
            yield


def list_data_files(folder: str) -> set[Path]:
    """List the Parquet part files under ``folder``. Every write produces new file names."""
    return set(Path(folder).rglob("part-*.parquet"))


def make_edge_case_bank_data(seed: int) -> dict[str, list[tuple]]:
    """Generate dirty transactions and customers with many ties and date gaps near every threshold."""
    rng = random.Random(seed)
    load_dates = [ago(days) for days in (0, 1, 30, 61, 90, 200, 400)] + [ago(-5)]
    ids = [f"C{n}" for n in range(60)] + [
        "c1",
        "C1 ",
        "",
        " ",
        "ｃ",
        "\U0001d402",
        None,
    ]
    amounts = [
        "1.00",
        "1.0",
        "-2.50",
        "S/ 1,000.005",
        "12,50",
        "N/D",
        None,
        "9999999999999999.99",
    ]
    labels = ["app", "app", "APP", "compra", " ", "", None, "é", "é"]
    transactions = []
    for id_cliente in ids:
        days = rng.choice([-3, 0, 15, 29, 30, 59, 60, 61, 150])
        for _ in range(rng.randrange(14)):
            day = (
                ago(days)
                if rng.random() < 0.9
                else rng.choice([None, "2024-02-30", "s/f"])
            )
            on_time_load = min(load for load in load_dates if load >= ago(days))
            row = transaction(
                id_cliente,
                day,
                rng.choice(amounts),
                tipo=rng.choice(labels),
                saldo=rng.choice([*amounts, "-9999999999999999.99"]),
                canal=rng.choice(labels),
                load=on_time_load if rng.random() < 0.6 else rng.choice(load_dates),
            )
            transactions += [row] * rng.choice([1, 1, 2])
            transactions += [
                (*row[:-1], rng.choice(load_dates))
                for _ in range(rng.choice([0, 0, 2]))
            ]
            days += rng.choice([0, 1, 1, 7, 29, 30, 31, 45, 59, 60, 61, 120])
    customers = [
        customer(
            id_cliente,
            rng.choice(["Premium", "Premium", "Premium", "premium", "", None]),
            name=rng.choice(["Ana", "Ana", ' Ana, "la"\nde  aquí ', "", None]),
            born=rng.choice(
                ["1990-12-15", "1990-12-16", "2000-02-29", "2030-01-01", "s/f"]
            ),
            gender=rng.choice(["F", None]),
            city=rng.choice(["Lima", "Lima", "Lima", "LIMA", None]),
            joined=rng.choice(
                ["2023-01-31", "2024-06-01", "2024-12-10", "2025-01-01", None]
            ),
            load=load,
        )
        for id_cliente in ids
        for load in (ago(-5), TODAY, ago(91), ago(300))
        for _ in range(rng.choice([0, 1, 1, 1, 3]))
    ]
    customers.append(customer(None, load=ago(200)))
    return dict(zip(DATASETS, (transactions, customers)))
