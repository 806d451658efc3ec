"""Incrementally merge new loads into stored tables instead of reprocessing the full history.

Every merge is idempotent and commits a new version of a ``VersionedTable``.
``loads`` maps each available run date to a content version, as returned by ``Layer.run_versions``.
A load that reappears with a different version is treated as a correction.
"""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from churnlake.datasets import CUSTOMERS, TRANSACTIONS
from churnlake.operators import running, star
from churnlake.run import Run
from churnlake.session import materialize_with_metric, run_concurrently
from churnlake.sources.files import join
from churnlake.sources.lake import Lake
from churnlake.sources.versioned import Version, VersionedTable

logger = logging.getLogger(__name__)

RUNNING_TOTALS = "actividad_clientes"
RUNNING_EPISODES = "episodios_clientes"
DIMENSION_VALUES = "meses_y_etiquetas"
REACTIVATIONS = "reactivaciones"
ALL_CUSTOMERS = "maestra_acumulada"

REACTIVATION_KEY = ("id_cliente", "fecha_reactivacion")
MIN_LOAD_DATE = date(1970, 1, 1)


def build_incremental_run(lake: Lake, run: Run, loads: Mapping[date, str]) -> Run:
    """Return ``run`` with its episodes and dimension values updated from only the new loads."""
    merge_tasks = [
        partial(merge_episodes, merged_table(lake, RUNNING_EPISODES), run, loads),
        partial(
            merge_dimension_values, merged_table(lake, DIMENSION_VALUES), run, loads
        ),
    ]
    episodes, dimension_values = run_concurrently(lake.spark, merge_tasks)
    return replace(
        run, stored_episodes=episodes, stored_dimension_values=dimension_values
    )


def merge_new_loads(lake: Lake, as_of: date) -> None:
    """Sync the running totals, reactivations and customer master with the lake's typed layer."""
    run = Run(lake.typed, as_of)
    get_table = partial(merged_table, lake)
    loads = lake.typed.run_versions(TRANSACTIONS.name)
    merge_activity(get_table(RUNNING_TOTALS), run.transactions, loads, as_of)
    merge_reactivations(
        get_table(REACTIVATIONS), get_table(RUNNING_EPISODES), run, loads
    )
    upsert_master(
        get_table(ALL_CUSTOMERS), run.snapshots, lake.typed.run_versions(CUSTOMERS.name)
    )


def merged_table(lake: Lake, name: str) -> VersionedTable:
    """Return the lake's incrementally merged table with the given name."""
    return VersionedTable(lake.spark, join(lake.root, "merged", name))


def immutable_load_versions(run_dates: Iterable[date]) -> dict[date, str]:
    """Build the ``loads`` mapping for a source whose loads are never corrected."""
    return dict.fromkeys(run_dates, "final")


def merge_activity(
    table: VersionedTable,
    transactions: DataFrame,
    loads: Mapping[date, str],
    as_of: date,
) -> list[date]:
    """Merge ``loads`` into stored per-customer totals, and return the run dates that were read.

    Applying ``running.exclude_future_activity`` to the table always gives the same totals as a
    full recompute over all merged loads.
    """
    aggregate = partial(running.partial_totals, as_of=as_of)
    combine = partial(running.settle_totals, as_of=as_of)
    return _merge_loads(table, transactions, loads, aggregate, combine, as_of)


def merge_episodes(
    table: VersionedTable, run: Run, loads: Mapping[date, str]
) -> DataFrame:
    """Merge ``loads`` into the stored activity episodes, and return those up to the run date."""
    episode_params = {"as_of": run.run_date, "churn_days": run.churn_days}
    aggregate = partial(running.partial_episodes, **episode_params)
    combine = partial(running.settle_episodes, **episode_params)
    # Include the churn threshold in each load version, so changing it invalidates earlier merges.
    load_versions = {
        load: f"{version} at {run.churn_days} days" for load, version in loads.items()
    }
    _merge_loads(
        table,
        run.transactions,
        load_versions,
        aggregate,
        combine,
        run.run_date,
        run.last_load,
    )
    return running.exclude_future_activity(table.read())


def merge_dimension_values(
    table: VersionedTable, run: Run, loads: Mapping[date, str]
) -> DataFrame:
    """Merge ``loads`` into the stored ``star.dimension_values``, and return the updated table."""
    aggregate = combine = star.dimension_values
    _merge_loads(
        table, run.transactions, loads, aggregate, combine, run.run_date, run.last_load
    )
    return table.read()


def merge_reactivations(
    fact: VersionedTable, episodes: VersionedTable, run: Run, loads: Mapping[date, str]
) -> DataFrame:
    """Update the stored reactivation fact for a run, and return the ``merge_fact`` change set.

    The loads are first merged into ``episodes``, from which the fact is derived. A late-arriving
    transaction within an inactivity gap can merge two episodes, which deletes a reactivation.
    """
    reactivations = star.reactivation_fact(
        merge_episodes(episodes, run, loads), run.known_ids
    )
    return merge_fact(fact, reactivations, REACTIVATION_KEY)


def upsert_master(
    table: VersionedTable, snapshots: DataFrame, loads: Mapping[date, str]
) -> list[date]:
    """Upsert snapshots into the cumulative customer master, and return the run dates that were read.

    Each customer takes the attributes of the latest snapshot that contains them, regardless of
    merge order. Customers missing from the latest snapshot are kept with ``is_current`` false.
    """
    merged_dates = map(date.fromisoformat, table.notes().get("loads", {}))
    latest_load = max([*merged_dates, *loads], default=MIN_LOAD_DATE)
    combine = partial(running.settle_customers, latest_load=latest_load)
    return _merge_loads(
        table, snapshots, loads, running.listed_customers, combine, latest_load
    )


def merge_fact(
    table: VersionedTable, fact: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Sync the stored table to ``fact``, and return the rows of both with their change type.

    ``change_type`` is ``insert``, ``update``, ``delete`` or ``keep``. Deleted rows carry their old
    measures and all others their new ones. An existing table is not rewritten if nothing changed.
    """
    measures = struct(*(name for name in fact.columns if name not in keys))
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .when(old != new, "update")
        .otherwise("keep")
    )
    changes = (
        table.read_like(fact)
        .select(*keys, measures.alias("old"))
        .join(fact.select(*keys, measures.alias("new")), list(keys), "full")
        .select(
            *keys,
            change_type.alias("change_type"),
            coalesce(new, old).alias("measures"),
        )
        .select(*keys, "change_type", "measures.*")
    )
    changes, n_changed = materialize_with_metric(
        changes, count_if(col("change_type") != "keep")
    )
    if n_changed or not table.exists():
        table.commit(
            changes.where(col("change_type") != "delete").select(*fact.columns)
        )
    logger.info("merged %d changes into %s", n_changed, table.path)
    return changes


def extend_dimension(
    table: VersionedTable,
    transactions: DataFrame,
    label: star.LabelSpec,
    categories: DataFrame,
) -> None:
    """Append new labels to a stored dimension and refresh its categories.

    New labels get surrogate keys above the current maximum, ordered by first load and then by label.
    Keys are never changed or reused, even if a correction removes their label from every load.
    """
    distinct_labels = star.get_distinct_labels(transactions, label)
    if table.exists():
        existing = table.read().drop("categoria")
        (max_key,) = existing.agg(coalesce(F.max(label.key), lit(0))).first()
        new_keys = star.assign_surrogate_keys(
            distinct_labels.join(existing, label.column, "left_anti"), label, max_key
        )
        keys = existing.unionByName(new_keys)
    else:
        keys = star.assign_surrogate_keys(distinct_labels, label)
    dimension = star.with_category(keys, label, categories)
    table.commit(dimension.select(label.key, label.column, "categoria", "first_load"))


def _merge_loads(
    table: VersionedTable,
    source: DataFrame,
    loads: Mapping[date, str],
    aggregate: Callable[[DataFrame], DataFrame],
    combine: Callable[[DataFrame], DataFrame],
    as_of: date,
    last_load: date | None = None,
) -> list[date]:
    """Aggregate the unmerged loads up to ``last_load``, and combine them with the stored rows.

    A load can't be retracted from an aggregate, so the merge starts from the table version with the
    most loads that has no superseded load, no load after ``last_load`` and no date after ``as_of``.
    If there is no such version, the table is rebuilt from scratch.
    """
    stored_metadata = table.notes()
    cutoff = (last_load or date.max).isoformat()
    all_loads = stored_metadata.get("loads", {}) | {
        load.isoformat(): version for load, version in loads.items()
    }
    target_loads = {
        load: version for load, version in all_loads.items() if load <= cutoff
    }
    metadata = {"loads": target_loads, "as_of": as_of.isoformat()}
    if metadata == stored_metadata:
        return []

    def is_valid_base(version: Version) -> bool:
        version_metadata = version.notes
        return (
            version_metadata["loads"].items() <= target_loads.items()
            and version_metadata["as_of"] <= metadata["as_of"]
        )

    valid_versions = filter(is_valid_base, table.history())
    base_version = max(
        valid_versions, key=lambda version: len(version.notes["loads"]), default=None
    )
    base_loads = base_version.notes["loads"] if base_version else {}
    missing_dates = sorted(
        date.fromisoformat(load) for load in target_loads if load not in base_loads
    )
    aggregates = aggregate(source.where(col("fecha_rutina").isin(missing_dates)))
    if base_version:
        aggregates = aggregates.unionByName(
            table.read(base_version).select(*aggregates.columns)
        )
    table.commit(combine(aggregates), **metadata)
    logger.info("merged %d loads into %s", len(missing_dates), table.path)
    return missing_dates
