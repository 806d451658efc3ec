"""Query the stored star schema for reports and control totals, and publish it as SQL views."""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property, partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, count, count_distinct, lit

from churnlake.datasets import TRANSACTIONS
from churnlake.functions.amounts import total
from churnlake.operators import reports
from churnlake.operators.ranking import with_row_number
from churnlake.operators.reconcile import reconcile_loads
from churnlake.session import materialize, run_concurrently
from churnlake.sources.files import HadoopFileSystem, join
from churnlake.sources.lake import Lake, Layer
from churnlake.sources.results import read_result, save_result

CUSTOMER_DIMENSION = "dim_cliente"
TIME_DIMENSION = "dim_tiempo"
CHANNEL_DIMENSION = "dim_canal"
TYPE_DIMENSION = "dim_tipo_transaccion"
TRANSACTION_FACT = "fact_transacciones"
CHURN_FACT = "fact_abandono"
REACTIVATION_FACT = "fact_reactivacion"

DIMENSIONS = (CUSTOMER_DIMENSION, TIME_DIMENSION, CHANNEL_DIMENSION, TYPE_DIMENSION)
FACT_AMOUNTS = {
    TRANSACTION_FACT: "monto",
    CHURN_FACT: "monto_total_historico",
    REACTIVATION_FACT: "monto_post_reactivacion",
}
FACT_KEYS = {
    "fecha_id": TIME_DIMENSION,
    "canal_id": CHANNEL_DIMENSION,
    "tipo_id": TYPE_DIMENSION,
}
MODEL_TABLES = (*DIMENSIONS, *FACT_AMOUNTS)


class Build(NamedTuple):
    """The dates that define a ``Run`` of the model, and a fingerprint of its input loads."""

    run_date: date
    master_date: date | None
    last_load: date | None
    inputs: str = ""

    @classmethod
    def as_of(cls, run_date: date, master_date: date | None = None) -> "Build":
        """Create a point-in-time build that includes only loads up to its run date."""
        return cls(run_date, master_date, last_load=run_date)


class BuildLog:
    """Log of a model layer's completed builds. The latest record per run date takes precedence."""

    def __init__(self, layer: Layer):
        self._files = HadoopFileSystem(layer.spark)
        self._folder = join(layer.base, ".builds")

    def record(self, build: Build) -> None:
        filename = f"{len(self._records(build.run_date)):08d}.json"
        path = join(self._folder, str(build.run_date), filename)
        self._files.create_text(path, json.dumps(build._asdict(), default=str))

    def find(self, run_date: date) -> Build | None:
        record_paths = self._records(run_date)
        if not record_paths:
            return None
        *dates, input_fingerprint = json.loads(
            self._files.read_text(record_paths[-1])
        ).values()
        return Build(
            *(day and date.fromisoformat(day) for day in dates), input_fingerprint
        )

    def builds(self) -> Iterator[Build]:
        """Iterate over the recorded builds in run date order."""
        run_dates = map(date.fromisoformat, self._files.names(self._folder))
        return filter(None, map(self.find, run_dates))

    def _records(self, run_date: date) -> list[str]:
        folder = join(self._folder, str(run_date))
        return [
            join(folder, name)
            for name in self._files.names(folder)
            if name.endswith(".json")
        ]


@dataclass(frozen=True)
class StoredModel:
    """The registered star schema, as built for one run date.

    Reading a run that was never built raises ``LookupError`` instead of returning empty tables.
    """

    layer: Layer
    run_date: date

    @cached_property
    def build(self) -> Build:
        build = BuildLog(self.layer).find(self.run_date)
        if build is None:
            raise LookupError(
                f"no model was built for {self.run_date} in {self.layer.database}"
            )
        return build

    def table(self, name: str) -> DataFrame:
        """Read a table filtered to this run, since other runs' rows would cause join fan-out."""
        return self.layer.spark.sql(self._statement(name))

    def publish(self, database: str) -> None:
        """Create a view of each ``table`` in ``database``, so queries need no run date filter."""
        view_layer = replace(self.layer, database=database)
        view_layer.create_database()
        for name in MODEL_TABLES:
            ddl = f"CREATE OR REPLACE VIEW {view_layer.table(name)} AS {self._statement(name)}"
            self.layer.spark.sql(ddl)

    def churn_list(self) -> DataFrame:
        """Return the churned customers with their names and segments."""
        return reports.with_customer_details(
            self.table(CHURN_FACT), self.table(CUSTOMER_DIMENSION)
        )

    def return_list(self) -> DataFrame:
        """Return the reactivations with customer names and segments."""
        return reports.with_customer_details(
            self.table(REACTIVATION_FACT), self.table(CUSTOMER_DIMENSION)
        )

    def dashboard(self) -> DataFrame:
        """Return the five executive KPIs."""
        tables = (CUSTOMER_DIMENSION, TRANSACTION_FACT, CHURN_FACT, REACTIVATION_FACT)
        return reports.dashboard(*map(self.table, tables), self.run_date)

    def table_sizes(self) -> DataFrame:
        """Return each table's row count, using the dashboard's schema."""
        row_counts = (
            reports.aggregate_to_metric_rows(
                self.table(name), {self.layer.prefix + name: count("*")}
            )
            for name in MODEL_TABLES
        )
        return reduce(DataFrame.union, row_counts)

    def control_totals(self) -> DataFrame:
        """Return each table's row count, distinct customers and total amount for reconciliation."""
        return reduce(DataFrame.union, map(self._control_totals, MODEL_TABLES))

    def label_volumes(self) -> DataFrame:
        """Return ``reports.volume_by_channel_and_type`` for this run."""
        tables = (*FACT_AMOUNTS, CHANNEL_DIMENSION, TYPE_DIMENSION)
        volumes = reports.volume_by_channel_and_type(*map(self.table, tables))
        return volumes.select(lit(self.run_date).alias("run_date"), "*")

    def _statement(self, name: str) -> str:
        table = self.layer.table(name)
        last_load = self.build.last_load or date.max
        if name == TRANSACTION_FACT:
            return f"SELECT * FROM {table} WHERE fecha_rutina <= DATE '{last_load}'"
        partition_filter = f"fecha_rutina = DATE '{self.run_date}'"
        return f"SELECT * EXCEPT (fecha_rutina) FROM {table} WHERE {partition_filter}"

    def _control_totals(self, name: str) -> DataFrame:
        df = self.table(name)
        n_customers = (
            count_distinct("id_cliente") if "id_cliente" in df.columns else lit(None)
        )
        total_amount = (
            total(FACT_AMOUNTS[name], precision=38)
            if name in FACT_AMOUNTS
            else lit(None)
        )
        return df.agg(
            lit(self.layer.prefix + name).alias("table_name"),
            count("*").alias("n_rows"),
            n_customers.cast("bigint").alias("n_customers"),
            total_amount.cast("decimal(38,2)").alias("total_amount"),
        )


def reconcile_lake(lake: Lake, run_date: date) -> DataFrame:
    """Run ``reconcile_loads`` across the raw, typed and model layers for one run's loads."""
    model = StoredModel(lake.model, run_date)
    load_filter = col("fecha_rutina") <= (model.build.last_load or date.max)
    return reconcile_loads(
        lake.raw.read(TRANSACTIONS.name).where(load_filter),
        lake.typed.read(TRANSACTIONS.name).where(load_filter),
        model.table(TRANSACTION_FACT),
        {key: model.table(name) for key, name in FACT_KEYS.items()},
    )


REPORTS: dict[str, Callable[[StoredModel], DataFrame]] = {
    "customer-preview": lambda model: reports.customer_preview(
        model.table(CUSTOMER_DIMENSION)
    ),
    "segment-sizes": lambda model: reports.segment_sizes(
        model.table(CUSTOMER_DIMENSION)
    ),
    "churn-list": StoredModel.churn_list,
    "top-churned": lambda model: reports.top_churned(model.churn_list()),
    "churn-by-segment": lambda model: reports.churn_by_segment(model.churn_list()),
    "churn-summary": lambda model: reports.churn_summary(model.churn_list()),
    "reactivations": lambda model: reports.get_latest_reactivations(
        model.return_list()
    ),
    "reactivation-summary": lambda model: reports.reactivation_summary(
        model.table(REACTIVATION_FACT)
    ),
    "dashboard": StoredModel.dashboard,
}


def save_business_reports(layer: Layer, run_date: date, results_dir: str) -> DataFrame:
    """Build the six business reports for one run, and save each under ``results_dir``.

    Returns the union of the saved reports as read back from storage: the ``report`` name, the
    ``row_no`` within that report, and the columns of all six, null where a report lacks one.
    """
    model = StoredModel(layer, run_date)
    metric_labels = lit(reports.dashboard_labels(run_date))
    sort_orders = {
        "customer-preview": ["id_cliente"],
        "segment-sizes": reports.segment_sort_order("total_clientes"),
        "top-churned": reports.customer_sort_order("dias_sin_transaccion"),
        "churn-by-segment": reports.segment_sort_order("clientes_abandonados"),
        "reactivations": reports.customer_sort_order("fecha_reactivacion"),
        "dashboard": [array_position(metric_labels, col("metrica"))],
    }

    def save_report(name: str) -> DataFrame:
        report = materialize(REPORTS[name](model))
        numbered = with_row_number(report, sort_orders[name], "row_no")
        numbered = numbered.select(col("row_no").cast("int"), *report.columns)
        output_name = f"report_{name.replace('-', '_')}"
        save_result(numbered, join(results_dir, output_name))
        saved_report = read_result(
            layer.spark, join(results_dir, output_name), numbered.schema
        )
        return saved_report.select(lit(output_name).alias("report"), "*")

    saved_reports = run_concurrently(
        layer.spark, [partial(save_report, name) for name in sort_orders]
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), saved_reports
    )
