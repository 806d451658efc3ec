"""Typed inputs and derived views of the data lake as of a given run date."""

from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from churnlake.datasets import CUSTOMERS, TRANSACTIONS
from churnlake.functions.metrics import CHURN_DAYS
from churnlake.operators import activity, customers, star
from churnlake.operators.loads import run_dates
from churnlake.operators.reports import CUSTOMER_LIST_COLUMNS
from churnlake.session import materialize


class TypedTableSource(Protocol):
    """Interface for reading all typed loads of a dataset, e.g. from a lake's typed layer."""

    def read(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class Run:
    """Composes the operators for one run date and exposes the results as lazy DataFrames.

    Ages and days inactive are computed as of the run date. Customers come from the master snapshot
    for ``master_date``, which defaults to the latest one on or before the run date. Transaction
    loads after ``last_load`` are excluded.

    Two optional precomputed aggregates avoid scanning the transaction history. The totals, the
    customer 360 view and both customer fact tables are derived from ``stored_episodes``. The time,
    channel and type dimensions are derived from ``stored_dimension_values``.
    """

    source: TypedTableSource
    run_date: date
    master_date: date | None = None
    churn_days: int = CHURN_DAYS
    last_load: date | None = None
    stored_episodes: DataFrame | None = None
    stored_dimension_values: DataFrame | None = None

    def in_one_pass(self) -> "Run":
        """Return this run with its episodes materialized, for reuse across several views."""
        if self.stored_episodes is not None:
            return self
        return replace(self, stored_episodes=materialize(self.episodes))

    @cached_property
    def transactions(self) -> DataFrame:
        """The transaction history: all loads, up to ``last_load`` if it is set."""
        loads = self.source.read(TRANSACTIONS.name)
        return (
            loads.where(col("fecha_rutina") <= self.last_load)
            if self.last_load
            else loads
        )

    @cached_property
    def snapshots(self) -> DataFrame:
        """All loads of the customer master. Each load is a full snapshot."""
        return self.source.read(CUSTOMERS.name)

    @cached_property
    def snapshot_date(self) -> date:
        if self.master_date:
            return self.master_date
        snapshots_to_date = self.snapshots.where(col("fecha_rutina") <= self.run_date)
        return max(run_dates(snapshots_to_date), default=self.run_date)

    @cached_property
    def master(self) -> DataFrame:
        return customers.get_master_snapshot(self.snapshots, self.snapshot_date)

    @cached_property
    def known_ids(self) -> DataFrame:
        return self.master.select("id_cliente")

    @cached_property
    def activity(self) -> DataFrame:
        return activity.select_activity(self.transactions, self.run_date)

    @cached_property
    def totals(self) -> DataFrame:
        if self.stored_episodes is not None:
            return activity.aggregate_episode_totals(self.stored_episodes)
        return activity.customer_totals(self.activity)

    @cached_property
    def episodes(self) -> DataFrame:
        if self.stored_episodes is not None:
            return self.stored_episodes
        return activity.episodes(self.activity, self.run_date, self.churn_days)

    @cached_property
    def customer_360(self) -> DataFrame:
        return customers.customer_360(
            self.master, self.totals, self.run_date, self.churn_days
        )

    @cached_property
    def customer_dimension(self) -> DataFrame:
        return star.customer_dimension(self.master, self.run_date)

    @cached_property
    def churn_fact(self) -> DataFrame:
        return star.churn_fact(
            self.totals, self.known_ids, self.run_date, self.churn_days
        )

    @cached_property
    def reactivation_fact(self) -> DataFrame:
        return star.reactivation_fact(self.episodes, self.known_ids)

    @cached_property
    def churn_list(self) -> DataFrame:
        """The churn fact table enriched with customer names and segments in a single join."""
        customer_details = self.master.select(*CUSTOMER_LIST_COLUMNS)
        return star.churn_fact(
            self.totals, customer_details, self.run_date, self.churn_days
        )

    @cached_property
    def return_list(self) -> DataFrame:
        """The reactivation fact table enriched with names and segments in a single join."""
        return star.reactivation_fact(
            self.episodes, self.master.select(*CUSTOMER_LIST_COLUMNS)
        )

    @cached_property
    def dimension_values(self) -> DataFrame:
        """Source values for the time, channel and type dimensions, computed in at most one scan."""
        if self.stored_dimension_values is not None:
            return self.stored_dimension_values
        return materialize(star.dimension_values(self.transactions))
