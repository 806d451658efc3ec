"""Data quality checks for issues that permissive loading and type casting don't reject."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    char_length,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    count_if,
    create_map,
    expr,
    floor,
    lit,
    octet_length,
    regexp_replace,
    replace,
    trim,
    when,
)

from churnlake.datasets import CUSTOMERS, DATASETS, TEXT, TRANSACTIONS, Dataset
from churnlake.functions.amounts import total
from churnlake.functions.parsing import (
    NON_NUMERIC_PATTERN,
    evaluate_once,
    parse_amount,
    parse_as,
)
from churnlake.functions.text import dataset_name, normalize_text
from churnlake.operators.conform import build_cast_expressions
from churnlake.operators.loads import build_load_calendar, run_dates
from churnlake.tasks import materialize_in_small_tasks

# Amount formats that are parsed incorrectly, in the order they are checked.
MISPARSED_AMOUNT_PATTERNS = {
    "lost_sign": "[(\N{MINUS SIGN}]",
    "decimal_comma": r",[0-9]{1,2}\z",
    "currency_dot": r"/\.",
    "exponent": "[0-9][eE][0-9]",
}

# A double-quoted CSV field, in which a backslash escapes the next character.
QUOTED_FIELD_PATTERN = r'(?s)(?<![^,])"(?:[^"\\]++|\\.)*+"?'
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

MASK_BITS = 64


def split_by_validity(raw_transactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split transactions into typed valid rows and raw invalid rows with failure ``reasons``."""
    typed_names = [f"typed_{name}" for name in TRANSACTIONS.columns]
    txn_date = col("typed_fecha_transaccion")
    checks = {
        "missing_id": coalesce(trim("id_cliente"), lit("")) == "",
        "bad_date": txn_date.isNull(),
        "future_date": txn_date > col("fecha_rutina"),
        "bad_amount": col("typed_monto").isNull(),
        "bad_balance": col("saldo_cuenta").isNotNull()
        & col("typed_saldo_cuenta").isNull(),
    }
    is_invalid = reduce(or_, checks.values()).eqNullSafe(True)
    reasons = concat_ws(",", *(when(failed, name) for name, failed in checks.items()))
    typed_df = raw_transactions.withColumns(
        dict(zip(typed_names, build_cast_expressions(TRANSACTIONS)))
    )
    flagged_df = typed_df.withColumn("fails", evaluate_once(is_invalid))
    valid_df = flagged_df.where(~col("fails")).select(*typed_names, "fecha_rutina")
    return (
        valid_df.toDF(*TRANSACTIONS.typed_schema.names),
        flagged_df.where("fails").select(
            *raw_transactions.columns, reasons.alias("reasons")
        ),
    )


def compute_load_counts(df: DataFrame) -> DataFrame:
    """Count rows, null ids and distinct customers per load."""
    return df.groupBy("fecha_rutina").agg(
        F.count("*").alias("n_rows"),
        count_if(col("id_cliente").isNull()).alias("n_null_ids"),
        count_distinct("id_cliente").alias("n_customers"),
    )


def count_rows_by_customer_and_load(
    transactions: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Summarize both typed tables by load and customer, to locate differences between two lakes."""

    def summarize(
        df: DataFrame, dataset: Dataset, date_col: str, amount: Column
    ) -> DataFrame:
        name = lit(dataset.name).alias("dataset")
        return df.groupBy(name, "fecha_rutina", "id_cliente").agg(
            F.count("*").alias("n_rows"),
            F.max(date_col).alias("last_date"),
            total(amount).alias("amount"),
        )

    return summarize(
        transactions, TRANSACTIONS, "fecha_transaccion", col("monto")
    ).union(summarize(snapshots, CUSTOMERS, "fecha_alta_cliente", lit(0)))


def profile_csv_structure(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Validate each dataset upload's header and count its blank, short, full and long lines."""
    line = col("line_text")
    is_header = col("line_no") == 1
    unquoted = regexp_replace(line, QUOTED_FIELD_PATTERN, "")
    n_fields = octet_length(unquoted) - octet_length(replace(unquoted, lit(","))) + 1
    dataset_by_header = _literal_map(
        {",".join(d.columns): d.name for d in DATASETS.values()}
    )
    header = regexp_replace(line, rf"\A{BYTE_ORDER_MARK}", "")
    line_counts_df = lines.groupBy(
        "upload_id",
        when(is_header, dataset_by_header[header]).alias("header_of"),
        when(is_header, None)
        .when(trim(line) == "", 0)
        .otherwise(n_fields)
        .alias("n_fields"),
    ).count()

    actual = col("n_fields")
    expected = _literal_map({d.name: len(d.columns) for d in DATASETS.values()})[
        col("dataset")
    ]
    line_categories = {
        "n_blank": actual == 0,
        "n_short": (actual > 0) & (actual < expected),
        "n_full": actual == expected,
        "n_long": actual > expected,
    }
    return (
        uploads.select("upload_id", dataset_name(col("object_key")).alias("dataset"))
        .where(col("dataset").isin(*DATASETS))
        .join(line_counts_df, "upload_id", "left")
        .groupBy("upload_id", "dataset")
        .agg(
            bool_or(col("header_of").eqNullSafe(col("dataset"))).alias("header_ok"),
            *(
                F.sum(when(condition, col("count")).otherwise(0)).alias(name)
                for name, condition in line_categories.items()
            ),
        )
    )


def profile_columns(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Compute null, distinct and unparseable counts and maximum length per load and column.

    Values are counted first, so each distinct value is parsed and measured only once. Ids and
    amounts have high cardinality, so the profile is materialized eagerly in small tasks. Each task
    reads and counts one column, which parallelizes even a row group that can't be split by rows.
    """
    column_dfs = (
        raw_df.unpivot("fecha_rutina", c, "column_name", "value")
        for c in dataset.columns
    )
    name = col("column_name")
    value = col("value")
    count = col("count")
    is_unparseable = coalesce(
        *(
            when(
                name == column, value.isNotNull() & parse_as(value, data_type).isNull()
            )
            for column, data_type in dataset.types.items()
            if data_type != TEXT
        )
    )
    return materialize_in_small_tasks(
        reduce(DataFrame.union, column_dfs)
        .groupBy("fecha_rutina", name, value)
        .count()
        .groupBy(lit(dataset.name).alias("table_name"), "fecha_rutina", name)
        .agg(
            F.sum(count).alias("n_rows"),
            F.sum(when(value.isNull(), count).otherwise(0)).alias("n_null"),
            F.count(value).alias("n_distinct"),
            F.sum(when(is_unparseable, count).otherwise(0)).alias("n_unreadable"),
            F.max(char_length(value)).alias("max_length"),
        )
    )


def profile_amount_formats(raw_transactions: DataFrame) -> DataFrame:
    """Count rows and sum parsed amounts per load and ``monto`` format."""
    raw_amount = col("monto")
    amount_format = (
        when(raw_amount.isNull(), "missing")
        .when(col("typed").isNull(), "unreadable")
        .when(~raw_amount.rlike(NON_NUMERIC_PATTERN), "plain")
    )
    for name, pattern in MISPARSED_AMOUNT_PATTERNS.items():
        amount_format = amount_format.when(raw_amount.rlike(pattern), name)
    return (
        raw_transactions.withColumn("typed", parse_amount(raw_amount))
        .groupBy(
            "fecha_rutina", amount_format.otherwise("decorated").alias("amount_format")
        )
        .agg(F.count("*").alias("n_rows"), total("typed").alias("amount"))
    )


def normalize_text_columns(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Normalize the dataset's id and label columns, leaving date and amount strings unchanged."""
    text_cols = [name for name, data_type in dataset.types.items() if data_type == TEXT]
    return raw_df.withColumns({name: normalize_text(col(name)) for name in text_cols})


def find_orphan_ids(
    totals: DataFrame, known_ids: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Find transacting ids missing from ``known_ids``, with the last master load that had each."""
    last_seen_df = snapshots.groupBy("id_cliente").agg(
        F.max("fecha_rutina").alias("last_master_load")
    )
    return (
        totals.join(known_ids, "id_cliente", "left_anti")
        .join(last_seen_df, "id_cliente", "left")
        .select(
            "id_cliente",
            col("total_transacciones").alias("n_transactions"),
            col("monto_total").alias("amount"),
            col("primera_transaccion").alias("first_date"),
            col("ultima_transaccion").alias("last_date"),
            "last_master_load",
        )
    )


def find_duplicate_rows(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Find duplicate rows, with their copy count, load count, and first and last load.

    Loads are tracked in a bitmask. Counting bits needs one shuffle of the table, whereas a
    distinct count of loads would need two. Nearly every row forms its own group, so the result is
    materialized eagerly in small tasks.
    """
    load_dates = run_dates(raw_df)
    load_bit = expr(f"shiftleft(1L, load_no % {MASK_BITS})")
    bitmasks = (
        bit_or(
            when(floor(col("load_no") / MASK_BITS) == mask_index, load_bit).otherwise(0)
        )
        for mask_index in range(len(load_dates) // MASK_BITS + 1)
    )
    return materialize_in_small_tasks(
        raw_df.join(
            build_load_calendar(raw_df.sparkSession, load_dates), "fecha_rutina"
        )
        .groupBy(*dataset.columns)
        .agg(
            F.count("*").alias("n_copies"),
            sum(map(bit_count, bitmasks)).cast("bigint").alias("n_loads"),
            F.min("fecha_rutina").alias("first_load"),
            F.max("fecha_rutina").alias("last_load"),
        )
        .where(col("n_copies") > 1)
    )


def _literal_map(mapping: dict) -> Column:
    return create_map(*(lit(item) for entry in mapping.items() for item in entry))
