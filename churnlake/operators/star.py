"""Star schema with four dimension tables and three fact tables."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    dayofmonth,
    explode_outer,
    last_day,
    lit,
    monotonically_increasing_id,
    sequence,
    trunc,
    unix_date,
    when,
    year,
)

from churnlake.functions.dates import date_key, date_from_key, days_since, month_name
from churnlake.functions.metrics import CHURN_DAYS, age
from churnlake.operators.joins import multi_lookup_join
from churnlake.operators.ranking import with_row_number
from churnlake.operators.rollup import rollup_with_customers
from churnlake.session import materialize

DEFAULT_CATEGORY = "otro"
DEFAULT_CATEGORY_KEY = -1


class LabelSpec(NamedTuple):
    """Column names for a transaction label: source text, fact key and denormalized category."""

    column: str
    key: str
    category: str


CHANNEL = LabelSpec("canal", "canal_id", "categoria_canal")
TRANSACTION_TYPE = LabelSpec("tipo_transaccion", "tipo_id", "categoria_tipo")
LABELS = (CHANNEL, TRANSACTION_TYPE)


class CategoryLookups(NamedTuple):
    """Manually maintained lookup tables mapping channels and transaction types to ``categoria``."""

    channels: DataFrame
    types: DataFrame


def customer_dimension(master: DataFrame, as_of: date) -> DataFrame:
    """Build the customer dimension with the attributes used in reports."""
    return master.select(
        "id_cliente",
        "nombre_completo",
        age("fecha_nacimiento", as_of).alias("edad"),
        "segmento_cliente",
    )


def dimension_values(transactions: DataFrame) -> DataFrame:
    """Reduce ``transactions`` to distinct channel, type and month combinations with first loads.

    The result yields the same time, channel and type dimensions, with one scan for all three.
    """
    month = trunc("fecha_transaccion", "month").alias("fecha_transaccion")
    return get_distinct_label_pairs(transactions, month)


def get_distinct_label_pairs(
    transactions: DataFrame, *extra_group_cols: Column
) -> DataFrame:
    """Return each channel and type pair with its first load, enough to build both dimensions."""
    grouped = transactions.groupBy(
        CHANNEL.column, TRANSACTION_TYPE.column, *extra_group_cols
    )
    return grouped.agg(F.min("fecha_rutina").alias("fecha_rutina"))


def build_time_dimension(transactions: DataFrame) -> DataFrame:
    """Build the time dimension with one row per day of each month that has a transaction.

    A sentinel date such as 9999-12-31 therefore adds only its own month, not centuries of rows.
    """
    months = transactions.select(
        trunc("fecha_transaccion", "month").alias("first")
    ).distinct()
    epoch_days = sequence(unix_date("first"), unix_date(last_day("first")))
    days = months.select(explode_outer(epoch_days).alias("number")).dropna()
    days = days.select(date_from_unix_date("number").alias("fecha"))
    return days.select(
        date_key("fecha").alias("fecha_id"),
        "fecha",
        year("fecha").alias("año"),
        F.month("fecha").alias("mes"),
        dayofmonth("fecha").alias("dia"),
        month_name("fecha").alias("nombre_mes"),
    )


def get_distinct_labels(transactions: DataFrame, label: LabelSpec) -> DataFrame:
    """Return each distinct non-null label value with the ``first_load`` it appears in."""
    return (
        transactions.where(col(label.column).isNotNull())
        .groupBy(label.column)
        .agg(F.min("fecha_rutina").alias("first_load"))
    )


def assign_surrogate_keys(
    labels: DataFrame, label: LabelSpec, key_offset: int = 0
) -> DataFrame:
    """Assign keys to ``get_distinct_labels`` output, starting at ``key_offset + 1``.

    Labels are ordered by first load and then by value, so a new load only appends keys and the
    facts stored for older loads stay valid.
    """
    numbered = with_row_number(labels, ["first_load", label.column], "position")
    key = (col("position") + key_offset).cast("int").alias(label.key)
    return numbered.select(key, label.column, "first_load")


def label_keys(transactions: DataFrame, label: LabelSpec) -> DataFrame:
    """Return the surrogate key and first load of each distinct label value."""
    return assign_surrogate_keys(get_distinct_labels(transactions, label), label)


def with_category(
    keys: DataFrame, label: LabelSpec, categories: DataFrame
) -> DataFrame:
    """Add ``categoria`` to a table of distinct labels."""
    return keys.join(categories, label.column, "left").select(
        *keys.columns, coalesce("categoria", lit(DEFAULT_CATEGORY)).alias("categoria")
    )


def label_dimension(
    transactions: DataFrame, label: LabelSpec, categories: DataFrame
) -> DataFrame:
    """Build the channel or type dimension with key, label and category columns."""
    return with_category(
        label_keys(transactions, label).drop("first_load"), label, categories
    )


def build_transaction_fact(
    transactions: DataFrame, channels: DataFrame, types: DataFrame
) -> DataFrame:
    """Build the fact table of typed transactions, replacing dates and labels with dimension keys."""
    key_lookups = {
        label.column: dimension.select(label.column, label.key)
        for label, dimension in zip(LABELS, (channels, types))
    }
    return multi_lookup_join(transactions, key_lookups).select(
        "id_cliente",
        date_key("fecha_transaccion").alias("fecha_id"),
        CHANNEL.key,
        TRANSACTION_TYPE.key,
        "monto",
        col("saldo_cuenta").alias("saldo"),
        "fecha_rutina",
    )


def churn_fact(
    totals: DataFrame, customers: DataFrame, as_of: date, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Return the ``customers`` inactive for at least ``churn_days``, with their lifetime totals."""
    idle_days = days_since("ultima_transaccion", as_of)
    return (
        totals.where(idle_days >= churn_days)
        .join(customers, "id_cliente")
        .select(
            *customers.columns,
            idle_days.alias("dias_sin_transaccion"),
            "ultima_transaccion",
            col("total_transacciones").alias("transacciones_historicas"),
            col("monto_total").alias("monto_total_historico"),
        )
    )


def reactivation_fact(episodes: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row per reactivation, with ``customers`` columns and activity until next churn."""
    return (
        episodes.where(col("episode") > 1)
        .join(customers, "id_cliente")
        .select(
            *customers.columns,
            col("gap_days").alias("dias_abandono"),
            col("first_date").alias("fecha_reactivacion"),
            col("n_transactions").alias("transacciones_post_reactivacion"),
            col("amount").alias("monto_post_reactivacion"),
        )
    )


def denormalize_fact(
    fact: DataFrame, customers: DataFrame, channels: DataFrame, types: DataFrame
) -> DataFrame:
    """Denormalize the transaction fact with all four dimensions into one row per transaction.

    The date is derived from the date key, so the time dimension needs no join.
    """
    transaction_date = date_from_key(col("fecha_id"))
    dimensions = {
        "id_cliente": customers,
        CHANNEL.key: channels.withColumnRenamed("categoria", CHANNEL.category),
        TRANSACTION_TYPE.key: types.withColumnRenamed(
            "categoria", TRANSACTION_TYPE.category
        ),
    }
    return multi_lookup_join(fact, dimensions).select(
        "id_cliente",
        "nombre_completo",
        "edad",
        "segmento_cliente",
        transaction_date.alias("fecha"),
        month_name(transaction_date).alias("nombre_mes"),
        "canal",
        "categoria_canal",
        "tipo_transaccion",
        "categoria_tipo",
        "monto",
        "saldo",
    )


def build_volume_rollup(
    transactions: DataFrame, categories: CategoryLookups
) -> DataFrame:
    """Aggregate volume by year, month, channel category and type category, with subtotals.

    Categories are shuffled as integer keys, and their names are joined onto the final result.
    """
    lookups = {
        label: _with_category_keys(lookup, label)
        for label, lookup in zip(LABELS, categories)
    }
    key_lookups = {
        label.column: lookup.select(label.column, label.key)
        for label, lookup in lookups.items()
    }
    levels = {
        "tx_year": year("fecha_transaccion"),
        "tx_month": F.month("fecha_transaccion"),
    }
    for label in LABELS:
        key = coalesce(label.key, lit(DEFAULT_CATEGORY_KEY))
        levels[label.category] = when(col(label.column).isNotNull(), key)
    keyed_transactions = multi_lookup_join(transactions, key_lookups).withColumns(
        levels
    )
    volumes = rollup_with_customers(keyed_transactions, list(levels))
    for label, lookup in lookups.items():
        volumes = _with_category_names(volumes, label, lookup)
    return volumes


def _with_category_keys(lookup: DataFrame, label: LabelSpec) -> DataFrame:
    """Add a unique ``entry`` ID to each lookup row and key each category by its lowest ID.

    The result is materialized so that all consumers see the same IDs.
    """
    # Assign IDs after the shuffle so they stay unique even if a task is retried.
    entries = lookup.repartition("categoria").withColumn(
        "entry", monotonically_increasing_id()
    )
    min_entry_id = F.min("entry").over(Window.partitionBy("categoria"))
    key = when(col("categoria") != DEFAULT_CATEGORY, min_entry_id)
    return materialize(
        entries.withColumn(label.key, key.otherwise(DEFAULT_CATEGORY_KEY))
    )


def _with_category_names(
    rows: DataFrame, label: LabelSpec, lookup: DataFrame
) -> DataFrame:
    """Replace the keys in a label's category column with the category names."""
    key = col(label.category)
    name = when(key.isNotNull(), coalesce("categoria", lit(DEFAULT_CATEGORY)))
    joined = rows.join(lookup, key == col("entry"), "left").withColumn(
        label.category, name
    )
    return joined.select(*rows.columns)
