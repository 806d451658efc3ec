"""Customer master deduplication and the customer 360 view."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, unix_date

from churnlake.datasets import CUSTOMERS
from churnlake.functions.dates import days_since
from churnlake.functions.metrics import (
    CHURN_DAYS,
    age,
    customer_status,
    monthly_frequency,
)

ATTRIBUTES = [name for name in CUSTOMERS.columns if name != "id_cliente"]


def select_preferred_attributes(*priority_cols: Column) -> Column:
    """Build an aggregate expression that returns the top-ranked row's attributes as a struct.

    Rows are ranked by ``priority_cols`` ascending, then sign-up date descending, then the
    remaining attributes ascending. Nulls always sort last.
    """
    sort_keys = [
        *priority_cols,
        -unix_date("fecha_alta_cliente"),
        *(col(name) for name in ATTRIBUTES if name != "fecha_alta_cliente"),
    ]
    rank = struct(*(part for key in sort_keys for part in (key.isNull(), key)))
    return min_by(struct(*ATTRIBUTES), rank)


def deduplicate_customers(
    customers: DataFrame, within: Sequence[str] = ("fecha_rutina",)
) -> DataFrame:
    """Deduplicate the typed master by id and the ``within`` columns, dropping null ids.

    Uses an aggregation, so an id that is repeated millions of times is reduced map-side.
    """
    return (
        customers.where(col("id_cliente").isNotNull())
        .groupBy("id_cliente", *within)
        .agg(select_preferred_attributes().alias("chosen"))
        .select("id_cliente", "chosen.*", *within)
    )


def get_master_snapshot(customers: DataFrame, snapshot_date: date) -> DataFrame:
    """Return the typed master snapshot for ``snapshot_date``, deduplicated by id."""
    # Grouping by the id alone lets a later join on the id reuse this shuffle.
    return deduplicate_customers(
        customers.where(col("fecha_rutina") == snapshot_date), within=()
    )


def customer_360(
    master: DataFrame, totals: DataFrame, as_of: date, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Enrich each customer in ``master`` with activity totals, age, tenure and status."""
    transaction_count = coalesce("total_transacciones", lit(0))
    tenure = days_since("fecha_alta_cliente", as_of)
    idle_days = days_since("ultima_transaccion", as_of)
    return master.join(totals, "id_cliente", "left").select(
        *CUSTOMERS.columns,
        age("fecha_nacimiento", as_of).alias("edad"),
        tenure.alias("antiguedad_dias"),
        transaction_count.alias("total_transacciones"),
        coalesce("monto_total", lit(0)).alias("monto_total"),
        "ultima_transaccion",
        idle_days.alias("dias_sin_transaccion"),
        customer_status(idle_days, churn_days=churn_days).alias("estado_cliente"),
        monthly_frequency(transaction_count, tenure).alias("frecuencia_mensual"),
    )


def compare_statuses(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare status, transaction count and last transaction date across two customer 360 views."""
    measures = {
        "status": "estado_cliente",
        "count": "total_transacciones",
        "last": "ultima_transaccion",
    }
    comparison_cols = (
        col(f"{version}.{column}").alias(f"{name}_{version}")
        for name, column in measures.items()
        for version in ("before", "after")
    )
    joined_df = before.alias("before").join(after.alias("after"), "id_cliente", "full")
    return joined_df.select("id_cliente", *comparison_cols)
