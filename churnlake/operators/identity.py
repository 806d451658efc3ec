"""Identity resolution: link customer ids that belong to the same person."""

from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    length,
    lit,
    lower,
    trim,
    upper,
    when,
)

from churnlake.functions.amounts import total
from churnlake.functions.dates import days_since
from churnlake.functions.metrics import customer_status
from churnlake.functions.text import normalize_whitespace
from churnlake.operators.components import connected_components
from churnlake.operators.joins import lookup_join
from churnlake.session import materialize

MIN_MATCHING_ATTRIBUTES = 3


def build_identity_edges(customers: DataFrame) -> DataFrame:
    """Build edges between customers matching on three of name, birth date, city and sign-up date.

    Each combination of three attributes is a match key. Customers that share a key are linked to
    its smallest id, giving the same connected components as all pairs with only one edge each.
    """
    attributes = {
        "name": normalize_whitespace(lower("nombre_completo"), space=" "),
        "born": col("fecha_nacimiento").cast("string"),
        "city": normalize_whitespace(lower("ciudad"), space=" "),
        "joined": col("fecha_alta_cliente").cast("string"),
    }
    # Prefix each value with its attribute name and length so concatenated keys can't collide.
    prefixed_cols = {
        name: concat(lit(name), length(value), lit(":"), value)
        for name, value in attributes.items()
    }
    match_keys = [
        concat(*cols) for cols in combinations(attributes, MIN_MATCHING_ATTRIBUTES)
    ]
    keyed_df = (
        customers.withColumns(prefixed_cols)
        .select("id_cliente", explode(array(*match_keys)).alias("match_key"))
        .dropna()
    )
    shared_keys_df = (
        keyed_df.groupBy("match_key")
        .agg(F.min("id_cliente").alias("neighbour"), count("*").alias("holders"))
        .where(col("holders") > 1)
    )
    matched_df = lookup_join(keyed_df, shared_keys_df, ["match_key"], "inner")
    return matched_df.select(col("id_cliente").alias("node"), "neighbour")


def resolve_identities(customer_view: DataFrame) -> DataFrame:
    """Map each customer to a person (the smallest linked id), with id count and minimum idle days.

    A customer who registered again appears churned under the old id, but not at the person level.
    """
    customer_view = materialize(customer_view)
    components_df = connected_components(build_identity_edges(customer_view)).toDF(
        "id_cliente", "person_id"
    )
    customers = customer_view.select("id_cliente", "dias_sin_transaccion").join(
        components_df, "id_cliente", "left"
    )
    person_stats_df = (
        customers.where(col("person_id").isNotNull())
        .groupBy("person_id")
        .agg(
            count("*").alias("n_ids"), F.min("dias_sin_transaccion").alias("idle_days")
        )
    )
    customers = customers.withColumn("person_id", coalesce("person_id", "id_cliente"))
    return lookup_join(customers, person_stats_df, ["person_id"]).select(
        "id_cliente",
        "person_id",
        coalesce("n_ids", lit(1)).alias("n_ids"),
        coalesce("idle_days", "dias_sin_transaccion").alias("person_idle_days"),
    )


def recover_id_variants(
    totals: DataFrame, known_ids: DataFrame, as_of: date
) -> DataFrame:
    """Find known customers with transactions under case or padding variants of their id.

    Returns the activity that reports miss for each, and their status without and with it.
    Variants that match more than one known id are ambiguous and are ignored.
    """
    is_known = col("listed").isNotNull()
    last_date = col("ultima_transaccion")

    def derive_status(activity_date: Column) -> Column:
        return customer_status(days_since(F.max(activity_date), as_of))

    return (
        totals.join(known_ids.withColumn("listed", lit(True)), "id_cliente", "full")
        .groupBy(upper(trim("id_cliente")).alias("plain_id"))
        .agg(
            count_if(is_known).alias("n_known"),
            F.max(when(is_known, col("id_cliente"))).alias("id_cliente"),
            count_if(~is_known).alias("n_spellings"),
            F.sum(when(~is_known, col("total_transacciones"))).alias(
                "missed_transactions"
            ),
            total(when(~is_known, col("monto_total"))).alias("missed_amount"),
            derive_status(when(is_known, last_date)).alias("reported_status"),
            derive_status(last_date).alias("corrected_status"),
        )
        .where((col("n_known") == 1) & (col("n_spellings") > 0))
        .drop("plain_id", "n_known")
    )
