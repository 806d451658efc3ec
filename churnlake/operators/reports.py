"""Business reports over the dimensional model and the customer 360 view.

Top-N reports break ties by customer id, so their results are deterministic.
"""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    grouping,
    inline,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from churnlake.functions.amounts import mean, total
from churnlake.functions.dates import MONTH_NAMES
from churnlake.functions.metrics import ABANDONED, CHURN_DAYS, INACTIVE_DAYS

# Columns shown for each customer in list reports.
CUSTOMER_LIST_COLUMNS = ("id_cliente", "nombre_completo", "segmento_cliente")

OVERVIEW_SCHEMA = (
    "id_cliente string, run_date date, segmento_cliente string, estado_cliente string, "
    "n_transactions bigint, amount decimal(28,2), dias_sin_transaccion int, n_returns bigint"
)


def customer_sort_order(measure_col: str) -> list[Column]:
    """Return sort keys for customer lists: ``measure_col`` descending, then customer id."""
    return [desc(measure_col), asc("id_cliente")]


def segment_sort_order(count_col: str) -> list[Column]:
    """Return sort keys for segment lists: ``count_col`` descending, then segment, nulls last."""
    return [desc(count_col), asc_nulls_last("segmento_cliente")]


def customer_preview(customers: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` customers ordered by id."""
    return customers.orderBy("id_cliente").limit(limit)


def segment_sizes(customers: DataFrame) -> DataFrame:
    """Count customers per segment, largest first."""
    return (
        customers.groupBy("segmento_cliente")
        .agg(count("*").alias("total_clientes"))
        .orderBy(segment_sort_order("total_clientes"))
    )


def with_customer_details(fact_df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add customer name and segment after the id in a churn or reactivation fact table."""
    return customers.select(*CUSTOMER_LIST_COLUMNS).join(fact_df, "id_cliente")


def top_churned(churn_list: DataFrame, limit: int = 20) -> DataFrame:
    """Return the churned customers with the most idle days."""
    return churn_list.orderBy(customer_sort_order("dias_sin_transaccion")).limit(limit)


def churn_by_segment(churn_list: DataFrame) -> DataFrame:
    """Summarize churn count, idle days and historical amount per segment, highest count first."""
    return (
        churn_list.groupBy("segmento_cliente")
        .agg(
            count("*").alias("clientes_abandonados"),
            avg("dias_sin_transaccion").alias("promedio_dias_abandono"),
            mean("monto_total_historico").alias("promedio_monto_historico"),
            F.min("ultima_transaccion").alias("abandono_mas_antiguo"),
        )
        .orderBy(segment_sort_order("clientes_abandonados"))
    )


def churn_summary(churn_list: DataFrame) -> DataFrame:
    """Return one row with the churn count, average idle days and the segment with most churn."""
    segment = col("segmento_cliente")
    segment_stats_df = churn_list.groupBy(segment).agg(
        count("*").alias("customers"), F.sum("dias_sin_transaccion").alias("idle_days")
    )
    sort_key = struct(-col("customers"), segment.isNull(), segment)
    return segment_stats_df.agg(
        coalesce(F.sum("customers"), lit(0)).alias("clientes_abandonados"),
        (F.sum("idle_days") / F.sum("customers")).alias("promedio_dias_abandono"),
        min_by(segment, sort_key).alias("segmento_mas_abandono"),
        coalesce(F.max("customers"), lit(0)).alias("abandonados_segmento"),
    )


def get_latest_reactivations(
    reactivation_list: DataFrame, min_transactions: int = 2, limit: int = 20
) -> DataFrame:
    """Return the latest reactivations that led to at least ``min_transactions`` transactions."""
    successful_df = reactivation_list.where(
        col("transacciones_post_reactivacion") >= min_transactions
    )
    return successful_df.orderBy(customer_sort_order("fecha_reactivacion")).limit(limit)


def reactivation_summary(reactivations: DataFrame) -> DataFrame:
    """Return one row of reactivation counts, average idle days and average subsequent activity."""
    return reactivations.agg(
        count_distinct("id_cliente").alias("clientes_reactivados"),
        count("*").alias("reactivaciones"),
        avg("dias_abandono").alias("promedio_dias_abandono"),
        avg("transacciones_post_reactivacion").alias("promedio_transacciones_post"),
        mean("monto_post_reactivacion").alias("promedio_monto_post"),
    )


def aggregate_to_metric_rows(df: DataFrame, metrics: dict[str, Column]) -> DataFrame:
    """Compute labelled aggregates in one scan and return them as ``metrica``/``valor`` rows."""
    metric_structs = [
        struct(lit(label).alias("metrica"), value.cast("decimal(38,2)").alias("valor"))
        for label, value in metrics.items()
    ]
    return df.agg(array(*metric_structs).alias("figures")).select(inline("figures"))


def dashboard_labels(run_date: date, churn_days: int = CHURN_DAYS) -> list[str]:
    """Return the labels of the five executive KPIs in display order."""
    month = f"{MONTH_NAMES[run_date.month - 1][:3].title()} {run_date.year}"
    return [
        "Total Clientes",
        "Clientes Activos",
        f"Clientes Abandonados ({churn_days}+ dias)",
        "Clientes Reactivados",
        f"Monto Total Transaccionado ({month})",
    ]


def dashboard(
    customers: DataFrame,
    transactions: DataFrame,
    churn: DataFrame,
    reactivations: DataFrame,
    run_date: date,
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Compute the five executive KPIs.

    Two labels are misleading but are kept because report users know them. "Clientes Activos"
    counts the transactions in the run's load, not customers. The monthly amount is the total of
    that same load, regardless of transaction dates.
    """
    customers_label, active_label, churned_label, reactivated_label, amount_label = (
        dashboard_labels(run_date, churn_days)
    )
    load_metrics = {active_label: count("*"), amount_label: F.round(F.sum("monto"), 2)}
    metric_dfs = [
        aggregate_to_metric_rows(customers, {customers_label: count("*")}),
        aggregate_to_metric_rows(
            transactions.where(col("fecha_rutina") == run_date), load_metrics
        ),
        aggregate_to_metric_rows(churn, {churned_label: count("*")}),
        aggregate_to_metric_rows(
            reactivations, {reactivated_label: count_distinct("id_cliente")}
        ),
    ]
    return reduce(DataFrame.union, metric_dfs)


def build_customer_overview(
    customer_view: DataFrame,
    customers: DataFrame,
    transactions: DataFrame,
    churn: DataFrame,
    reactivations: DataFrame,
    run_date: date,
) -> DataFrame:
    """Join the customer dimension to its customer 360 status and each fact table's measures."""
    volumes_df = transactions.groupBy("id_cliente").agg(
        count("*").alias("n_transactions"), total("monto").alias("amount")
    )
    measure_dfs = [
        customer_view.select("id_cliente", "estado_cliente"),
        volumes_df,
        churn.select("id_cliente", "dias_sin_transaccion"),
        reactivations.groupBy("id_cliente").agg(count("*").alias("n_returns")),
    ]
    overview_df = customers.select(
        "id_cliente", lit(run_date).alias("run_date"), "segmento_cliente"
    )
    for measure_df in measure_dfs:
        overview_df = overview_df.join(measure_df, "id_cliente", "left")
    zero_fill_cols = ("n_transactions", "amount", "n_returns")
    return overview_df.withColumns(
        {name: coalesce(name, lit(0)) for name in zero_fill_cols}
    )


def volume_by_channel_and_type(
    transactions: DataFrame,
    churn: DataFrame,
    reactivations: DataFrame,
    channels: DataFrame,
    transaction_types: DataFrame,
) -> DataFrame:
    """Aggregate volume and churned and reactivated customer counts per load, channel and type.

    Aggregating before each join keeps high-volume accounts and common channels from causing skew.
    """
    group_keys = ["fecha_rutina", "canal_id", "tipo_id"]

    def flag_customers(fact_df: DataFrame, flag_col: str) -> DataFrame:
        return fact_df.select("id_cliente", lit(True).alias(flag_col)).distinct()

    agg_df = (
        transactions.groupBy("id_cliente", *group_keys)
        .agg(count("*").alias("n_transactions"), F.sum("monto").alias("amount"))
        .join(flag_customers(churn, "left"), "id_cliente", "left")
        .join(flag_customers(reactivations, "back"), "id_cliente", "left")
        .groupBy(*group_keys)
        .agg(
            F.sum("n_transactions").alias("n_transactions"),
            total("amount").alias("amount"),
            count("left").alias("n_abandoned"),
            count("back").alias("n_reactivated"),
        )
    )
    return (
        agg_df.join(channels.drop("categoria"), "canal_id", "left")
        .join(transaction_types.drop("categoria"), "tipo_id", "left")
        .select("fecha_rutina", "canal", "tipo_transaccion", *agg_df.columns[1:])
    )


def churn_rate_cube(customer_view: DataFrame) -> DataFrame:
    """Compute the churn rate for every combination of segment, city and ten-year age band."""
    age = col("edad")
    dimensions = {
        "by_segment": "segmento_cliente",
        "by_city": "ciudad",
        "by_age": "age_band",
    }
    return (
        customer_view.withColumn("age_band", when(age >= 0, age - age % 10))
        .cube(*dimensions.values())
        .agg(
            *(
                (grouping(column) == 0).alias(flag)
                for flag, column in dimensions.items()
            ),
            count("*").alias("n_customers"),
            count_if(col("estado_cliente") == ABANDONED).alias("n_abandoned"),
        )
        .select(*dimensions, *dimensions.values(), "n_customers", "n_abandoned")
        .withColumn("churn_rate", col("n_abandoned") / col("n_customers"))
    )


def at_risk_customers(
    customer_view: DataFrame, limit: int = 20, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Return each segment's highest-value customers who are inactive but not yet churned.

    Spark applies the limit within each task before the shuffle, so large segments don't cause skew.
    """
    segment_window = Window.partitionBy("segmento_cliente").orderBy(
        desc("monto_total"), "id_cliente"
    )
    return (
        customer_view.where(
            col("dias_sin_transaccion").between(INACTIVE_DAYS, churn_days - 1)
        )
        .select(
            "id_cliente",
            "segmento_cliente",
            row_number().over(segment_window).alias("segment_rank"),
            "monto_total",
            "dias_sin_transaccion",
            date_add("ultima_transaccion", churn_days).alias("abandons_on"),
        )
        .where(col("segment_rank") <= limit)
    )
