"""Test that streaming jobs match their reference SQL across micro-batches, restarts and replays."""

import random
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from churnlake.datasets import CUSTOMERS, TRANSACTIONS
from churnlake.operators.conform import cast_columns
from churnlake.plans import streams
from churnlake.session import create_local_df
from churnlake.sources.versioned import VersionedTable
from churnlake.streaming import sinks
from churnlake.streaming.alerts import AbandonmentAlerts, ReactivationAlerts
from churnlake.streaming.transactions import (
    CustomerStatus,
    DailyChannelTotals,
    SegmentVolume,
)
from churnlake.streaming.uploads import UploadMonitor, UploadReadiness
from tests.comparison import assert_matches_sql, in_order, collect_sorted
from tests.samples import (
    TODAY,
    FileFeed,
    ago,
    make_edge_case_bank_data,
    list_data_files,
    make_event,
    make_df,
    payload,
    make_run,
    stopping_at,
    transaction,
    write_parquet,
)

EVENTS_TABLE = "upload_events"


def make_notifications() -> list[tuple]:
    """Generate out-of-order upload notifications with many duplicate deliveries."""
    rng = random.Random(0)
    object_keys = [
        TRANSACTIONS.file_name,
        f"in/{CUSTOMERS.file_name}",
        "otro.csv",
        "notas.txt",
        None,
    ]
    events = [
        make_event(
            event_id,
            f"{ago(rng.choice([0, 1, 400]))} {rng.choice(['00:00', '00:59', '23:30'])}",
            payload(
                rng.choice(object_keys),
                rng.choice("abcd"),
                size=rng.choice([None, 5, 2**40]),
            ),
        )
        for event_id in range(80)
    ]
    events += [make_event(80, f"{TODAY} 12:00", None), *rng.choices(events, k=60)]
    return rng.sample(events, len(events))


TABLES = make_edge_case_bank_data(seed=4) | {EVENTS_TABLE: make_notifications()}


@pytest.fixture(scope="module")
def whole_tables(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("whole")
    for name, rows in TABLES.items():
        write_parquet(make_df(spark, name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture
def feed_in_parts(spark, lake, tmp_path):
    """Stream a table in batches, restarting the job for each one. The second batch is replayed."""

    def run_batches(
        table_name: str,
        start_query: Callable[[DataFrame], StreamingQuery],
        batches=None,
    ) -> None:
        feed = FileFeed(spark, tmp_path / "feed", table_name)
        stream_df = (
            feed.stream()
            if table_name == EVENTS_TABLE
            else cast_columns(feed.stream(), TRANSACTIONS)
        )
        for batch_id, rows in enumerate(
            batches or [TABLES[table_name][i::3] for i in range(3)]
        ):
            feed.add(rows)
            start_query(stream_df).awaitTermination()
            if batch_id == 1:
                delete_checkpoint_commit(lake.root, batch_id)

    return run_batches


def delete_checkpoint_commit(root_dir: str, batch_id: int) -> None:
    """Delete a batch's commit log entry to simulate a crash just after its output was written."""
    (commits_dir,) = Path(root_dir).rglob("commits")
    (commits_dir / str(batch_id)).unlink()
    (commits_dir / f".{batch_id}.crc").unlink()


def test_customer_status_matches_sql_as_run_date_advances(
    lake, feed_in_parts, whole_tables
):
    run_dates = iter([ago(100), ago(10), TODAY])
    feed_in_parts(
        TRANSACTIONS.name,
        lambda df: CustomerStatus.in_lake(lake).start(df, next(run_dates)),
    )
    statuses_df = CustomerStatus.in_lake(lake).statuses()
    assert_matches_sql(statuses_df, whole_tables, streams.CUSTOMER_STATUS_SQL)


@pytest.mark.parametrize(
    "job, sql",
    [
        (ReactivationAlerts, streams.REACTIVATION_ALERTS_SQL),
        (AbandonmentAlerts, streams.ABANDONMENT_ALERTS_SQL),
    ],
    ids=["returns", "abandonments"],
)
@pytest.mark.parametrize("whole_loads", [True, False])
def test_alerts_are_emitted_exactly_once(
    lake, feed_in_parts, whole_tables, job, sql, whole_loads
):
    rows = sorted(TABLES[TRANSACTIONS.name], key=lambda row: (row[-1], row[1] or ""))
    if whole_loads:
        date_ranges = [(ago(999), ago(90)), (ago(90), ago(1)), (ago(1), ago(-999))]
        batches = [
            [row for row in rows if start < row[-1] <= end]
            for start, end in date_ranges
        ]
    else:
        batch_size = len(rows) // 4 + 1
        batches = [
            rows[start : start + batch_size]
            for start in range(0, len(rows), batch_size)
        ]
    batches.insert(2, [])
    feed_in_parts(
        TRANSACTIONS.name,
        lambda df: job.in_lake(lake).start(df, 60, whole_loads),
        batches,
    )
    if not whole_loads:
        job.in_lake(lake).close_loads()
    assert_matches_sql(job.in_lake(lake).alerts.read(), whole_tables, sql)


@pytest.mark.parametrize(
    "job, alert",
    [
        (ReactivationAlerts, ("back", ago(5), ago(70), 65, TODAY)),
        (AbandonmentAlerts, ("gone", ago(70), 70, TODAY)),
    ],
    ids=["returns", "abandonments"],
)
def test_partial_load_emits_no_alerts(lake, feed_in_parts, job, alert):
    earlier_load = [
        transaction(name, ago(70), load=ago(30)) for name in ("back", "gone", "A", "B")
    ]
    first_half = [transaction("back", ago(5)), transaction("A", ago(1))]
    second_half = [transaction("A", ago(20)), transaction("B", ago(20))]
    batches = [earlier_load + first_half, second_half, []]
    feed_in_parts(TRANSACTIONS.name, lambda df: job.in_lake(lake).start(df), batches)
    job.in_lake(lake).close_loads(through=ago(1))
    assert job.in_lake(lake).alerts.read().collect() == []
    with stopping_at(VersionedTable, "commit"):
        job.in_lake(lake).close_loads(through=TODAY)
    job.in_lake(lake).close_loads(through=TODAY)
    assert job.in_lake(lake).alerts.read().collect() == [alert]


def test_late_arriving_rows_update_daily_totals(lake, feed_in_parts, whole_tables):
    feed_in_parts(
        TRANSACTIONS.name, lambda df: DailyChannelTotals.in_lake(lake).start(df)
    )
    totals_df = DailyChannelTotals.in_lake(lake).totals.read().drop("year")
    assert_matches_sql(totals_df, whole_tables, streams.DAILY_CHANNEL_TOTALS_SQL)


def test_sliding_windows_match_sql_as_run_date_advances(
    spark, lake, feed_in_parts, whole_tables
):
    customers_df = make_run(spark, customers=TABLES[CUSTOMERS.name]).customer_dimension
    job = SegmentVolume.in_lake(lake)
    run_dates = iter([ago(100), ago(40), ago(10)])
    feed_in_parts(
        TRANSACTIONS.name,
        lambda df: job.in_lake(lake).start(df, customers_df, next(run_dates)),
    )
    assert_matches_sql(
        job.volumes(TODAY), whole_tables, streams.SLIDING_SEGMENT_VOLUME_SQL
    )
    assert max(row.window_start for row in job.volumes().collect()) <= ago(10)
    with pytest.raises(ValueError, match="already added up"):
        job.volumes(ago(11))


def test_upload_monitor_deduplicates_notifications(lake, feed_in_parts, whole_tables):
    feed_in_parts(EVENTS_TABLE, lambda df: UploadMonitor.in_lake(lake).start(df))
    job = UploadMonitor.in_lake(lake)
    assert_matches_sql(job.hourly.read(), whole_tables, streams.HOURLY_UPLOADS_SQL)
    expected_dead_letters = {
        row for row in TABLES[EVENTS_TABLE] if "clientes" not in (row[2] or "")
    }
    assert collect_sorted(job.dead_letters.read().drop("reason")) == in_order(
        expected_dead_letters
    )


def test_upload_monitor_excludes_payloads_from_state_store(lake, feed_in_parts):
    large_payload = random.Random(0).randbytes(50_000).hex()
    batches = [[make_event(1, f"{TODAY} 12:00", large_payload)]]
    feed_in_parts(
        EVENTS_TABLE, lambda df: UploadMonitor.in_lake(lake).start(df), batches
    )
    assert (
        0
        < sum(path.stat().st_size for path in Path(lake.root).rglob("*.delta"))
        < 5_000
    )


def test_single_customer_batch_writes_one_row(lake, feed_in_parts):
    batches = [[transaction(f"C{n}", ago(70)) for n in range(50)], [transaction("C7")]]
    feed_in_parts(
        TRANSACTIONS.name,
        lambda df: CustomerStatus.in_lake(lake).start(df, TODAY),
        batches,
    )
    assert (
        sum(pq.read_metadata(path).num_rows for path in list_data_files(lake.root))
        == 51
    )
    read_statuses = CustomerStatus.in_lake(lake).statuses
    assert read_statuses().where("id_cliente = 'C7'").collect() == [
        ("C7", 2, 2, TODAY, 0, "activo")
    ]
    assert {row.estado_cliente for row in read_statuses(ago(-60)).collect()} == {
        "abandonado"
    }


def test_merge_on_read_skips_changes_before_last_compaction(spark, tmp_path):
    schema = "key string, value int"
    table = sinks.MergeOnReadTable(
        spark, str(tmp_path), schema, ["key"], batches_per_copy=2
    )
    assert table.read().collect() == []
    batches = [[("a", 1), (None, 1), ("b", 1)], [(None, 2)], [("a", None)]]
    for batch_id in (0, 1, 1, 2):
        table.upsert(create_local_df(spark, batches[batch_id], schema), batch_id)
    for path in list_data_files(f"{tmp_path}/changes/batch_id=0"):
        path.write_text("deliberately corrupted for the test")
    assert collect_sorted(table.read()) == [("a", None), ("b", 1), (None, 2)]


def test_readiness_uses_earliest_upload_per_file(lake, feed_in_parts, whole_tables):
    feed_in_parts(EVENTS_TABLE, lambda df: UploadReadiness.in_lake(lake).start(df))
    readiness_df = UploadReadiness.in_lake(lake).readiness.read()
    assert_matches_sql(readiness_df, whole_tables, streams.UPLOAD_READINESS_SQL)


def test_upsert_recovers_partition_lost_during_overwrite(spark, tmp_path):
    schema = "key string, value int, part int"
    table = sinks.UpsertTable(spark, str(tmp_path / "table"), schema, ["key"], "part")
    table.upsert(
        create_local_df(spark, [("a", 1, 1), (None, 1, 1), ("c", 1, 2)], schema), 0
    )
    untouched_files = list_data_files(f"{table.path}/part=2")

    updates_df = create_local_df(spark, [(None, 2, 1)], schema)
    with stopping_at(sinks, "overwrite_partitions"):
        table.upsert(updates_df, 1)
    for path in list_data_files(f"{table.path}/part=1"):
        path.unlink()
    table.upsert(updates_df, 1)
    assert collect_sorted(table.read()) == [("a", 1, 1), ("c", 1, 2), (None, 2, 1)]
    assert list_data_files(f"{table.path}/part=2") == untouched_files
