"""Build and write the customer 360 view and the star schema."""

import hashlib
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from churnlake.datasets import CUSTOMERS, DATASETS, TRANSACTIONS
from churnlake.jobs.incremental import extend_dimension, build_incremental_run
from churnlake.jobs.ingest import ingest_folder, ingest_landing
from churnlake.jobs.reporting import (
    CHANNEL_DIMENSION,
    CHURN_FACT,
    CUSTOMER_DIMENSION,
    REACTIVATION_FACT,
    TIME_DIMENSION,
    TRANSACTION_FACT,
    TYPE_DIMENSION,
    Build,
    BuildLog,
    StoredModel,
)
from churnlake.operators import reports, star
from churnlake.operators.customers import compare_statuses
from churnlake.operators.star import CategoryLookups, build_transaction_fact
from churnlake.run import Run
from churnlake.session import run_concurrently, create_local_df
from churnlake.sources.files import join
from churnlake.sources.lake import Lake, Layer
from churnlake.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)

CUSTOMER_360 = "clientes_360"

# Maps each dataset name to the ``Layer.run_versions`` of its typed table.
Versions = Mapping[str, Mapping[date, str]]


def build_customer_360(run: Run, target: Layer) -> int:
    """Write the customer 360 view as of the run date, and return the number of customers."""
    count = target.replace_run(CUSTOMER_360, run.customer_360, run.run_date)
    if count == 0:
        logger.warning("the master has no snapshot dated %s", run.snapshot_date)
    return count


def find_status_changes(layer: Layer, earlier_run: date, run_date: date) -> DataFrame:
    """Return the customers whose status differs between the stored 360 views of two runs."""
    views = {day: layer.read_run(CUSTOMER_360, day) for day in (earlier_run, run_date)}
    for day, view in views.items():
        if view.isEmpty():
            raise LookupError(f"{CUSTOMER_360} has no customers for {day}")
    comparison = compare_statuses(views[earlier_run], views[run_date])
    return comparison.where(~col("status_before").eqNullSafe(col("status_after")))


def build_star_schema(
    run: Run,
    categories: CategoryLookups,
    target: Layer,
    changed_loads: Sequence[date] | None = None,
    input_fingerprint: str = "",
) -> dict[str, int]:
    """Write and register the seven model tables, and return the row count written to each.

    The transaction fact is partitioned by load date and shared by all runs; the other tables are
    partitioned by run date. Channel and type surrogate keys are stable, so if ``changed_loads`` is
    given, only those transaction partitions are written. Once all tables are complete, the run is
    recorded in the ``BuildLog`` with its ``input_fingerprint``.
    """

    def write_table(name: str, df: DataFrame) -> int:
        if name != TRANSACTION_FACT:
            return target.replace_run(name, df, run.run_date)
        if changed_loads is not None:
            df = df.where(col("fecha_rutina").isin(list(changed_loads)))
        return target.replace_runs(name, df, lambda: changed_loads or [])

    def write_tables(tables: dict[str, DataFrame]) -> dict[str, int]:
        write_tasks = [partial(write_table, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(target.spark, write_tasks)))

    def write_customer_tables() -> dict[str, int]:
        single_pass_run = run.in_one_pass()
        return write_tables(
            {
                CUSTOMER_DIMENSION: single_pass_run.customer_dimension,
                CHURN_FACT: single_pass_run.churn_fact,
                REACTIVATION_FACT: single_pass_run.reactivation_fact,
            }
        )

    def write_transaction_tables() -> dict[str, int]:
        dimension_values = run.dimension_values
        build_dimension = partial(_build_keyed_dimension, target, dimension_values)
        channels, types = run_concurrently(
            target.spark,
            [partial(build_dimension, *args) for args in zip(star.LABELS, categories)],
        )
        return write_tables(
            {
                TRANSACTION_FACT: build_transaction_fact(
                    run.transactions, channels, types
                ),
                TIME_DIMENSION: star.build_time_dimension(dimension_values),
                CHANNEL_DIMENSION: channels,
                TYPE_DIMENSION: types,
            }
        )

    transaction_table_counts, customer_table_counts = run_concurrently(
        target.spark, [write_transaction_tables, write_customer_tables]
    )
    row_counts = transaction_table_counts | customer_table_counts
    BuildLog(target).record(
        Build(run.run_date, run.master_date, run.last_load, input_fingerprint)
    )
    logger.info("built the model for %s: %s", run.run_date, row_counts)
    return row_counts


def update_model(
    lake: Lake, categories: CategoryLookups, wanted: Build | None = None
) -> dict[date, dict[str, int]]:
    """Build the ``wanted`` run, and rebuild every stored run whose input loads have changed.

    A run consists of the customer 360 view and the star schema. Returns the row counts written for
    each run date. Other runs and the fact partitions of unchanged loads are left untouched, and
    calling again after an interruption completes the remaining work.
    """
    return _rebuild_stale_runs(
        lake, categories, _list_typed_versions(lake), [wanted] if wanted else []
    )


def sync_model_with_loads(
    lake: Lake, categories: CategoryLookups
) -> dict[date, dict[str, int]]:
    """Rebuild stale runs like ``update_model``, and ensure the latest load date has a run.

    Does nothing until both datasets have a load, or if no load has changed since the last call.
    """
    versions = _list_typed_versions(lake)
    if not all(versions.values()):
        return {}
    latest_load = max(max(loads) for loads in versions.values())
    is_built = BuildLog(lake.model).find(latest_load) is not None
    return _rebuild_stale_runs(
        lake, categories, versions, [] if is_built else [Build.as_of(latest_load)]
    )


def refresh_lake(
    landing: str,
    lake: Lake,
    run_date: date,
    categories: CategoryLookups,
    master_date: date | None = None,
    with_later_loads: bool = False,
) -> StoredModel:
    """Refresh each layer of the lake in order from a landing folder.

    The folder may contain one subfolder per upload, or the datasets' plain CSV files, which are
    loaded under the run date. Only new uploads are ingested and typed, and only their transactions
    are read; earlier history comes from stored aggregates. Loads after the run date are excluded
    unless ``with_later_loads`` is set. Safe to rerun, including after an interruption.
    """
    ingest_landing(landing, lake)
    ingest_folder(landing, lake, run_date)
    last_load = None if with_later_loads else run_date
    update_model(lake, categories, Build(run_date, master_date, last_load))
    return StoredModel(lake.model, run_date)


def get_latest_overview(lake: Lake) -> DataFrame:
    """Return ``reports.build_customer_overview`` for the latest run, or no rows if none exists."""
    build = max(BuildLog(lake.model).builds(), default=None)
    if build is None:
        return create_local_df(lake.spark, [], reports.OVERVIEW_SCHEMA)
    model = StoredModel(lake.model, build.run_date)
    table_names = (CUSTOMER_DIMENSION, TRANSACTION_FACT, CHURN_FACT, REACTIVATION_FACT)
    customer_360 = lake.typed.read_run(CUSTOMER_360, build.run_date)
    return reports.build_customer_overview(
        customer_360, *map(model.table, table_names), build.run_date
    )


def _build_keyed_dimension(
    target: Layer, values: DataFrame, label: star.LabelSpec, categories: DataFrame
) -> DataFrame:
    """Return the labels in ``values`` with their surrogate keys, persisted alongside the fact."""
    key_table = VersionedTable(
        target.spark, join(target.path(TRANSACTION_FACT), ".keys", label.column)
    )
    is_first_build = not key_table.exists()
    extend_dimension(key_table, values, label, categories)
    keys = (
        key_table.read()
        if is_first_build
        else key_table.read().join(values, label.column, "left_semi")
    )
    return keys.select(label.key, label.column, "categoria")


def _list_typed_versions(lake: Lake) -> Versions:
    listing_tasks = [partial(lake.typed.run_versions, name) for name in DATASETS]
    return dict(zip(DATASETS, run_concurrently(lake.spark, listing_tasks)))


def _get_build_loads(build: Build, versions: Versions) -> dict[date, str]:
    cutoff = build.last_load or date.max
    return {
        day: version
        for day, version in versions[TRANSACTIONS.name].items()
        if day <= cutoff
    }


def _fingerprint_inputs(build: Build, versions: Versions) -> str:
    """Return a hash that changes whenever any of the run's input loads changes."""
    snapshots = versions[CUSTOMERS.name]
    latest_snapshot = max(
        (day for day in snapshots if day <= build.run_date), default=None
    )
    input_versions = [
        snapshots.get(build.master_date or latest_snapshot, ""),
        *_get_build_loads(build, versions).values(),
    ]
    return hashlib.sha256(" ".join(sorted(input_versions)).encode()).hexdigest()


def _rebuild_stale_runs(
    lake: Lake, categories: CategoryLookups, versions: Versions, wanted: Sequence[Build]
) -> dict[date, dict[str, int]]:
    stale = [
        b
        for b in BuildLog(lake.model).builds()
        if b.inputs != _fingerprint_inputs(b, versions)
    ]
    pending = {build.run_date: build for build in (*stale, *wanted)}
    # Build in date order so that each run reuses the aggregates of the previous one.
    return {
        day: _build_run(lake, categories, versions, pending[day])
        for day in sorted(pending)
    }


def _build_run(
    lake: Lake, categories: CategoryLookups, versions: Versions, build: Build
) -> dict[str, int]:
    loads = _get_build_loads(build, versions)
    run = Run(lake.typed, build.run_date, build.master_date, last_load=build.last_load)
    run = build_incremental_run(lake, run, loads)
    build_customer_360(run, lake.typed)
    journal = lake.model.journal(TRANSACTION_FACT, "built_from")
    built_versions = set(journal.entries())
    changed_loads = [
        day for day, version in loads.items() if version not in built_versions
    ]
    row_counts = build_star_schema(
        run, categories, lake.model, changed_loads, _fingerprint_inputs(build, versions)
    )
    journal.record(loads[day] for day in changed_loads)
    return row_counts
