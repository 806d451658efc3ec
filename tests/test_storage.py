"""Tests for lake tables, the catalog, saved results and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from churnlake.jobs import cataloging
from churnlake.session import (
    CHECKPOINT_DIR_SETTING,
    changed_settings,
    create_scratch_dir,
    shared_folder,
    create_local_df,
)
from churnlake.sources import catalog
from churnlake.sources.files import HadoopFileSystem
from churnlake.sources.lake import overwrite_partitions
from churnlake.sources.results import read_result, save_result
from churnlake.sources.table_folder import TableFolder
from churnlake.sources.versioned import VersionedTable
from tests.comparison import get_physical_plan, collect_sorted
from tests.samples import (
    TODAY,
    ago,
    list_data_files,
    with_failing_task,
    make_raw_transactions,
    transaction,
)

TABLE_NAME = "clientes_transacciones"


def loads(spark, **load_ages_by_id):
    """Build raw transactions with one row per customer ID and load age (days before TODAY)."""
    rows = [
        transaction(id_, load=ago(days))
        for id_, ages in load_ages_by_id.items()
        for days in ages
    ]
    return make_raw_transactions(spark, rows)


def read_stored_ids(layer) -> list[tuple]:
    return collect_sorted(layer.read(TABLE_NAME).select("fecha_rutina", "id_cliente"))


def test_write_overwrites_only_matching_partitions(spark, lake):
    assert lake.raw.write(TABLE_NAME, loads(spark, old=[1, 0, 0])) == 3
    untouched_files = list_data_files(
        f"{lake.raw.path(TABLE_NAME)}/fecha_rutina={ago(1)}"
    )
    versions_before = lake.raw.run_versions(TABLE_NAME)
    assert lake.raw.write(TABLE_NAME, loads(spark, new=[0])) == 1
    assert lake.raw.write(TABLE_NAME, loads(spark)) == 0

    assert read_stored_ids(lake.raw) == [(ago(1), "old"), (TODAY, "new")]
    assert untouched_files < list_data_files(lake.root)
    versions_after = lake.raw.run_versions(TABLE_NAME)
    assert [
        day for day in versions_after if versions_after[day] != versions_before[day]
    ] == [TODAY]
    assert (
        pq.read_metadata(untouched_files.pop()).row_group(0).column(0).compression
        == "SNAPPY"
    )


def test_failed_write_leaves_table_unchanged(spark, lake):
    lake.raw.write(TABLE_NAME, loads(spark, old=[0]))
    with pytest.raises(Exception, match="simulated stop"):
        lake.raw.write(TABLE_NAME, with_failing_task(loads(spark, new=[0, 0])))
    assert read_stored_ids(lake.raw) == [(TODAY, "old")]


def test_replace_run_with_empty_df_clears_partition(spark, lake):
    lake.model.write(TABLE_NAME, loads(spark, old=[1, 0]))
    assert lake.model.replace_run(TABLE_NAME, loads(spark), TODAY) == 0
    assert read_stored_ids(lake.model) == [(ago(1), "old")]


def test_read_run_prunes_partitions_and_columns(spark, lake):
    lake.raw.write(TABLE_NAME, loads(spark, old=[1], new=[0]))
    for path in list_data_files(f"{lake.raw.path(TABLE_NAME)}/fecha_rutina={ago(1)}"):
        path.write_text("deliberately corrupted for the test")
    pruned_df = lake.raw.read_run(
        " Clientes_Transacciones ", TODAY, ["id_cliente", "monto"]
    )
    assert "ReadSchema: struct<id_cliente:string,monto:string>" in get_physical_plan(
        pruned_df
    )
    assert pruned_df.collect() == [("new", "1.00")]


def test_table_folder_reads_layer_in_batch_and_streaming_modes(spark, lake, tmp_path):
    df = loads(spark, C1=[1, 0])
    lake.raw.write(TABLE_NAME, df)
    tables = TableFolder(spark, lake.raw.base)
    assert collect_sorted(tables.raw(TABLE_NAME)) == collect_sorted(df)
    streamed_rows = []
    writer = tables.stream(TABLE_NAME).writeStream.option(
        "checkpointLocation", str(tmp_path / "state")
    )
    writer = writer.foreachBatch(
        lambda batch_df, _: streamed_rows.extend(collect_sorted(batch_df))
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert streamed_rows == collect_sorted(df)


def test_register_rejects_new_location_for_existing_table(spark, lake, tmp_path):
    df = loads(spark, C1=[0])
    lake.raw.write(TABLE_NAME, df)
    with pytest.raises(ValueError, match="is registered at"):
        lake.raw.register(TABLE_NAME, df.schema, path=str(tmp_path / "elsewhere"))


def test_recrawl_discovers_new_partitions_and_columns(spark, lake):
    overwrite_partitions(loads(spark, old=[1]), lake.raw.path(TABLE_NAME))
    spark.range(2).write.parquet(lake.raw.path("plain"))
    Path(lake.raw.path("no_data")).mkdir()
    assert cataloging.crawl(lake.raw) == [TABLE_NAME, "plain"]
    assert read_stored_ids(lake.raw) == [(ago(1), "old")]

    overwrite_partitions(
        loads(spark, new=[0]).withColumn("lote", lit("L1")), lake.raw.path(TABLE_NAME)
    )
    files_before = list_data_files(lake.root)
    cataloging.crawl(lake.raw)
    evolved_df = lake.raw.read(TABLE_NAME).select("id_cliente", "lote")
    assert collect_sorted(evolved_df) == [("new", "L1"), ("old", None)]
    assert lake.raw.read("plain").count() == 2
    assert list_data_files(lake.root) == files_before

    for path in list_data_files(lake.raw.path(TABLE_NAME)):
        path.write_text("deliberately corrupted for the test")
    overwrite_partitions(loads(spark, newest=[-1]), lake.raw.path(TABLE_NAME))
    for _ in range(2):
        cataloging.crawl(lake.raw)
    assert lake.raw.read_run(TABLE_NAME, ago(-1), ["id_cliente", "lote"]).collect() == [
        ("newest", None)
    ]


def test_statistics_are_recorded_and_invalidated_on_write(spark, lake):
    lake.raw.write(TABLE_NAME, loads(spark, C1=[1, 0, 0]))
    expected = []
    for day, n_rows in [(ago(1), 1), (TODAY, 2)]:
        location = f"{TABLE_NAME}/fecha_rutina={day}"
        size_bytes = sum(
            path.stat().st_size for path in list_data_files(lake.raw.path(location))
        )
        expected.append((TABLE_NAME, day, location, 7, n_rows, 3, size_bytes))
    assert (
        collect_sorted(cataloging.record_statistics(lake.raw, [TABLE_NAME])) == expected
    )
    assert (
        catalog.describe_table(spark, lake.raw.table(TABLE_NAME))["statistics"][
            "num_rows"
        ]
        == 3
    )
    lake.raw.write(TABLE_NAME, loads(spark, C2=[2]))
    assert "statistics" not in catalog.describe_table(spark, lake.raw.table(TABLE_NAME))


def test_append_merges_different_schemas_into_one_table(spark, lake):
    legacy_df = create_local_df(
        spark,
        [("L1", 5, str(TODAY)), ("L2", None, "15/12/2024")],
        "lote string, ID_Cliente bigint, fecha string",
    )
    cataloging.append_with_schema_evolution(
        lake.raw, TABLE_NAME, loads(spark, C1=[0]), "core"
    )
    for _ in range(2):
        cataloging.append_with_schema_evolution(
            lake.raw, TABLE_NAME, legacy_df, "legacy"
        )
    merged_df = lake.raw.read(TABLE_NAME).select(
        "origen", "id_cliente", "canal", "lote", "fecha_rutina"
    )
    assert collect_sorted(merged_df) == [
        ("core", "C1", "app", None, TODAY),
        ("legacy", "5", None, "L1", TODAY),
        ("legacy", None, None, "L2", None),
    ]
    with pytest.raises(ValueError, match="no run date"):
        cataloging.append_with_schema_evolution(
            lake.raw, TABLE_NAME, legacy_df.drop("fecha"), "legacy"
        )


def test_saved_result_round_trips(spark, tmp_path):
    texts = [
        "",
        None,
        " ",
        " a, ñ ",
        '"',
        '""',
        '\\"',
        "\\",
        "a\nb",
        "a\r\nb",
        "\r",
        "#",
        "null",
    ]
    report_df = create_local_df(
        spark, [(t, 1, t) for t in texts], "first string, n int, last string"
    )
    output_dir = str(tmp_path / "result")
    save_result(report_df, output_dir)
    assert collect_sorted(
        read_result(spark, output_dir, report_df.schema)
    ) == collect_sorted(report_df)
    with pytest.raises(AnalysisException, match="already exists"):
        save_result(report_df, output_dir)


def test_failed_commit_leaves_previous_version_readable(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.commit(spark.range(2), step=1)
    with pytest.raises(Exception, match="simulated stop"):
        table.commit(with_failing_task(spark.range(5)), step=2)
    reopened = VersionedTable(spark, str(tmp_path))
    assert (reopened.read().count(), reopened.notes()) == (2, {"step": 1})
    reopened.commit(reopened.read().union(spark.range(1)), step=2)
    assert (reopened.read().count(), reopened.notes()) == (3, {"step": 2})


def test_writer_deletes_only_its_own_versions(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).commit(spark.range(1))
    table = VersionedTable(spark, str(tmp_path), keep=1)
    for n_rows in (2, 3):
        table.commit(spark.range(n_rows))
    assert HadoopFileSystem(spark).names(str(tmp_path)) == ["v00000001", "v00000003"]
    with pytest.raises(PermissionError):
        HadoopFileSystem(spark).remove_own_folder(str(tmp_path / "v00000001"))


def test_scratch_dir_is_created_under_configured_checkpoint_dir(spark, tmp_path):
    shared_folder(spark)
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    checkpoint_conf = {CHECKPOINT_DIR_SETTING: str(tmp_path)}
    with changed_settings(spark, allow_core_confs), changed_settings(
        spark, checkpoint_conf
    ):
        assert Path(create_scratch_dir(spark)).parent == tmp_path


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
