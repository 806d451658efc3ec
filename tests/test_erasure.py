"""Tests for erasing synthetic customers from a persisted data lake."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from churnlake.datasets import TRANSACTIONS
from churnlake.jobs import cataloging, erasure
from churnlake.session import create_local_df
from churnlake.sources.files import HadoopFileSystem
from tests.comparison import recorded_executions, recorded_tasks, collect_sorted
from tests.samples import (
    TODAY,
    ago,
    customer,
    list_data_files,
    make_raw_transactions,
    stopping_at,
    transaction,
    make_typed_customers,
)

TABLE_NAME = TRANSACTIONS.name
IDS_BY_LOAD = {
    ago(2): ["gone", " Gone "],
    ago(1): ["GONE", "stays", None, " ", "stays"],
    TODAY: ["stays"],
}
ROWS = [
    transaction(id_cliente, load=load)
    for load, ids in IDS_BY_LOAD.items()
    for id_cliente in ids
]
EXPECTED_REMAINING_ROWS = [
    (ago(1), " "),
    *[(ago(1), "stays")] * 2,
    (ago(1), None),
    (TODAY, "stays"),
]


@pytest.fixture
def erase(spark, lake):
    ids_df = create_local_df(
        spark, [("gone ",), ("gone",), (" ",), (None,)], "id_cliente string"
    )
    return lambda: collect_sorted(
        erasure.erase_customers(lake, ids_df).drop("database", "table_name")
    )


def read_stored_ids(layer, table_name: str = TABLE_NAME) -> list[tuple]:
    return collect_sorted(layer.read(table_name).select("fecha_rutina", "id_cliente"))


def test_rewrites_only_partitions_with_matching_rows(spark, lake, erase):
    lake.raw.write(TABLE_NAME, make_raw_transactions(spark, ROWS))
    untouched_files = list_data_files(
        f"{lake.raw.path(TABLE_NAME)}/fecha_rutina={TODAY}"
    )
    assert erase() == [(ago(2), 2, 0, 0), (ago(1), 1, 4, 2), (TODAY, 0, 1, 1)]
    assert read_stored_ids(lake.raw) == EXPECTED_REMAINING_ROWS
    assert spark.sql(f"SHOW PARTITIONS {lake.raw.table(TABLE_NAME)}").count() == 2

    files = list_data_files(lake.root)
    assert untouched_files < files
    parquet_tables = [
        pq.ParquetFile(path).read() for path in Path(lake.root).rglob("*.parquet")
    ]
    assert sum(map(len, parquet_tables)) == len(EXPECTED_REMAINING_ROWS)
    assert erase() == [(ago(1), 0, 4, 2), (TODAY, 0, 1, 1)]
    assert list_data_files(lake.root) == files


def test_rerun_recovers_partition_lost_in_failed_overwrite(spark, lake, erase):
    lake.typed.write(TABLE_NAME, make_raw_transactions(spark, ROWS))
    with stopping_at(erasure, "overwrite_partitions"):
        erase()
    for path in list_data_files(f"{lake.typed.path(TABLE_NAME)}/fecha_rutina={ago(1)}"):
        path.unlink()
    erase()
    assert read_stored_ids(lake.typed) == EXPECTED_REMAINING_ROWS


def test_retained_rows_are_written_once(spark, lake, erase):
    lake.raw.write(TABLE_NAME, make_raw_transactions(spark, ROWS))
    with recorded_tasks(spark) as stages:
        erase()
    rows_written = sum(
        task.outputMetrics().recordsWritten() for stage in stages for task in stage
    )
    assert rows_written == sum(load == ago(1) for load, _ in EXPECTED_REMAINING_ROWS)


def test_id_metrics_are_collected_once_for_all_tables(spark, lake, erase):
    for layer in lake.layers:
        layer.write(TABLE_NAME, make_raw_transactions(spark, ROWS))
    with recorded_executions(spark) as executions:
        erase()
    assert (
        sum(
            "CollectMetrics" in execution.physicalPlanDescription()
            for execution in executions
        )
        == 1
    )
    assert [read_stored_ids(layer) for layer in lake.layers] == [
        EXPECTED_REMAINING_ROWS
    ] * 3


def test_counts_rows_without_casting_partition_column(spark, lake, erase):
    lake.raw.write(TABLE_NAME, make_raw_transactions(spark, ROWS))
    with recorded_executions(spark) as executions:
        erase()
    plans = "".join(execution.physicalPlanDescription() for execution in executions)
    projections = re.findall(r"^Output .*", plans, re.MULTILINE)
    assert projections and not any(
        "cast(fecha_rutina" in columns for columns in projections
    )


@pytest.mark.parametrize("ids", [[], [(None,), ("",), (" ",)]], ids=["none", "blank"])
def test_empty_or_blank_ids_erase_nothing(spark, lake, ids):
    lake.raw.write(TABLE_NAME, make_raw_transactions(spark, ROWS))
    files = list_data_files(lake.root)
    report_df = erasure.erase_customers(
        lake, create_local_df(spark, ids, "id_cliente string")
    )
    partition_counts = collect_sorted(report_df.drop("database", "table_name"))
    assert partition_counts == [(ago(2), 0, 2, 2), (ago(1), 0, 5, 3), (TODAY, 0, 1, 1)]
    assert list_data_files(lake.root) == files


def test_failure_between_file_moves_loses_no_data(spark, lake, erase, monkeypatch):
    original_move = HadoopFileSystem.move

    def move_then_fail(fs: HadoopFileSystem, path: str, new_path: str) -> None:
        original_move(fs, path, new_path)
        if path.endswith(".parquet"):
            raise RuntimeError("simulated stop")

    lake.raw.write(
        TABLE_NAME,
        make_raw_transactions(spark, ROWS).repartitionByRange(8, "id_cliente"),
    )
    with monkeypatch.context() as patches, pytest.raises(
        RuntimeError, match="simulated stop"
    ):
        patches.setattr(HadoopFileSystem, "move", move_then_fail)
        erase()
    erase()
    assert read_stored_ids(lake.raw) == EXPECTED_REMAINING_ROWS


def test_copies_from_shared_folder_on_another_file_system(
    spark, lake, erase, tmp_path, monkeypatch
):
    mount_key = "fs.viewfs.mounttable.elsewhere.link./shared"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    monkeypatch.setattr(erasure, "shared_folder", lambda _: "viewfs://elsewhere/shared")
    lake.raw.write(TABLE_NAME, make_raw_transactions(spark, ROWS))
    assert erase() == [(ago(2), 2, 0, 0), (ago(1), 1, 4, 2), (TODAY, 0, 1, 1)]
    assert read_stored_ids(lake.raw) == EXPECTED_REMAINING_ROWS


def test_erases_from_tables_with_any_partitioning(spark, lake, erase):
    df = make_raw_transactions(spark, [*ROWS, transaction("gone", load=None)])
    cataloging.append_with_schema_evolution(lake.raw, TABLE_NAME, df, "the bank's core")
    lake.model.write("flat", df, partitions=())
    lake.model.write("no_customers", df.drop("id_cliente"))
    erase()
    assert (
        read_stored_ids(lake.raw)
        == read_stored_ids(lake.model, "flat")
        == EXPECTED_REMAINING_ROWS
    )
    assert lake.model.read("no_customers").count() == len(ROWS) + 1


@pytest.mark.parametrize("language", ["en", "tr"])
def test_id_normalization_only_trims_spaces_and_uppercases_ascii_in_any_locale(
    spark, language
):
    ids = [f" i{char} " for char in [*map(chr, range(128)), *"ñßıſｃ\u00a0\U0001d41c"]]
    expected = {text: text.strip(" ").encode().upper().decode() for text in ids}
    expected |= {None: None, "": None, "  ": None}
    df = create_local_df(
        spark, [(text,) for text in expected], "id string"
    ).repartition(2)
    java_locale = spark._jvm.java.util.Locale
    original_locale = java_locale.getDefault()
    java_locale.setDefault(java_locale.forLanguageTag(language))
    try:
        assert (
            dict(df.select("id", erasure.normalize_customer_id(col("id"))).collect())
            == expected
        )
    finally:
        java_locale.setDefault(original_locale)


def test_finds_customers_missing_from_latest_snapshot_by_normalized_id(spark):
    earlier_rows = [
        customer(raw_id, load=ago(9))
        for raw_id in ("left", "respelled", "ñ", " ", None)
    ]
    snapshots_df = make_typed_customers(
        spark, [*earlier_rows, customer(" RESPELLED"), customer("Ñ")]
    )
    assert collect_sorted(erasure.find_removed_customers(snapshots_df)) == [
        ("LEFT",),
        ("ñ",),
    ]
