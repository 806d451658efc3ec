"""Change data capture and SCD Type 2 history from full snapshots of the customer master."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    inline,
    lag,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    trunc,
    when,
)

from churnlake.functions.amounts import total
from churnlake.operators.activity import customer_window
from churnlake.operators.customers import ATTRIBUTES, deduplicate_customers
from churnlake.operators.joins import lookup_join
from churnlake.operators.loads import get_load_calendar

VERSIONED_ATTRIBUTES = ("segmento_cliente", "ciudad")


def diff_snapshots(snapshots: DataFrame) -> DataFrame:
    """Build a change feed of the inserts, updates and deletes between consecutive snapshots."""
    history_window = customer_window("fecha_rutina")
    changed_cols = (
        when(~col(name).eqNullSafe(lag(name).over(history_window)), name)
        for name in ATTRIBUTES
    )
    in_next_snapshot = (
        lead("fecha_rutina").over(history_window).eqNullSafe(col("next_load"))
    )
    diff_df = _build_snapshot_presence(snapshots).withColumns(
        {"differences": concat_ws(",", *changed_cols), "stays": in_next_snapshot}
    )
    upsert_event = when(
        ~col("was_present"), _change_struct("fecha_rutina", "insert")
    ).when(
        col("differences") != "",
        _change_struct("fecha_rutina", "update", col("differences")),
    )
    delete_event = when(~col("stays"), _change_struct("next_load", "delete"))
    changes_df = diff_df.select("id_cliente", inline(array(upsert_event, delete_event)))
    return changes_df.where(col("change_type").isNotNull())


def build_scd2_history(
    snapshots: DataFrame, attributes: tuple[str, ...] = VERSIONED_ATTRIBUTES
) -> DataFrame:
    """Collapse each customer's consecutive snapshots with equal ``attributes`` into one version.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null for the
    current version). A version is closed when the customer is missing from a snapshot.
    """
    history_window = customer_window("fecha_rutina")
    tracked_values = struct(*attributes)
    is_unchanged = col("was_present") & tracked_values.eqNullSafe(
        lag(tracked_values).over(history_window)
    )
    return (
        _build_snapshot_presence(snapshots)
        .withColumn("starts", ~is_unchanged)
        .withColumn("version_no", count_if("starts").over(history_window).cast("int"))
        .groupBy("id_cliente", "version_no", *attributes)
        .agg(
            F.min("fecha_rutina").alias("valid_from"),
            max_by("next_load", "fecha_rutina").alias("valid_to"),
        )
    )


def volume_by_point_in_time_segment(
    activity: DataFrame, snapshots: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate monthly volume by each customer's segment as of the transaction date.

    The effective snapshot depends only on the date, so it is looked up in a calendar. This turns
    a range join into an equi-join, which runs after aggregating transactions to customer-months.
    """
    effective_end_date = least(date_sub("next_load", 1), lit(as_of))
    snapshot_calendar_df = (
        get_load_calendar(snapshots)
        .where(col("fecha_rutina") <= as_of)
        .select(
            "fecha_rutina",
            explode(sequence("fecha_rutina", effective_end_date)).alias(
                "fecha_transaccion"
            ),
        )
    )
    month = trunc("fecha_transaccion", "month").alias("month_start")
    customer_months_df = (
        lookup_join(
            activity.drop("fecha_rutina"), snapshot_calendar_df, ["fecha_transaccion"]
        )
        .groupBy("id_cliente", "fecha_rutina", month)
        .agg(count("*").alias("n_transactions"), F.sum("monto").alias("amount"))
    )
    segments_df = deduplicate_customers(snapshots).select(
        "id_cliente", "fecha_rutina", "segmento_cliente", lit(True).alias("listed")
    )
    return (
        customer_months_df.join(segments_df, ["id_cliente", "fecha_rutina"], "left")
        .groupBy(
            "month_start",
            col("listed").isNotNull().alias("in_master"),
            "segmento_cliente",
        )
        .agg(
            F.sum("n_transactions").alias("n_transactions"),
            count_distinct("id_cliente").alias("n_customers"),
            total("amount").alias("amount"),
        )
    )


def _build_snapshot_presence(snapshots: DataFrame) -> DataFrame:
    """Deduplicate each snapshot and flag whether each id ``was_present`` in the previous one."""
    last_seen_load = lag("fecha_rutina").over(customer_window("fecha_rutina"))
    return (
        deduplicate_customers(snapshots)
        .join(get_load_calendar(snapshots), "fecha_rutina")
        .withColumn(
            "was_present", coalesce(last_seen_load == col("previous_load"), lit(False))
        )
    )


def _change_struct(
    load_col: str, change_type: str, changed_cols: Column | None = None
) -> Column:
    return struct(
        col(load_col).alias("fecha_rutina"),
        lit(change_type).alias("change_type"),
        lit(changed_cols).cast("string").alias("changed_columns"),
    )
