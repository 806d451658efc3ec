"""Filter a raw table to a single run and conform it to a dataset's schema."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from churnlake.datasets import DATE, Dataset
from churnlake.functions.parsing import PARSED, parse_as

# The columns that may hold a raw table's run date, in order of preference.
RUN_DATE_COLUMNS = ("fecha_rutina", "fecha")


def find_run_date_column(raw: DataFrame) -> str | None:
    """Return the name of the table's run date column, or None if it has none."""
    return next((name for name in RUN_DATE_COLUMNS if name in raw.columns), None)


def with_run_date(rows: DataFrame, run_date: date) -> DataFrame:
    """Return ``rows`` with ``fecha_rutina`` set to the run date."""
    return rows.withColumn("fecha_rutina", lit(run_date))


def select_run(raw: DataFrame, run_date: date) -> DataFrame:
    """Return the rows of one run, with ``fecha_rutina`` set to its date.

    String run dates must be formatted exactly as ``yyyy-MM-dd``. A table without a run date
    column is treated as a single snapshot, and all of its rows belong to the run.
    """
    date_col = find_run_date_column(raw)
    if date_col is None:
        return with_run_date(raw, run_date)
    if raw.schema[date_col].dataType == DATE:
        run_filter = col(date_col) == run_date
    else:
        run_filter = col(date_col).cast("string") == run_date.isoformat()
    return with_run_date(raw.where(run_filter), run_date)


def build_cast_expressions(dataset: Dataset) -> list[Column]:
    """Build an expression per dataset column that casts the raw column of the same name."""
    return [
        parse_as(col(name), data_type).alias(name)
        for name, data_type in dataset.types.items()
    ]


def cast_columns(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Select and cast the dataset's columns by name, then the run date. No rows are dropped."""
    return raw.select(*build_cast_expressions(dataset), "fecha_rutina")


def cast_columns_on_read(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Apply ``cast_columns`` to data queried in place, tagging dates with ``PARSED`` metadata."""
    typed = cast_columns(raw, dataset)
    for name in (
        name for name, data_type in dataset.types.items() if data_type == DATE
    ):
        typed = typed.withMetadata(name, {PARSED: True})
    return typed


def count_rows_by_stage(**stages: DataFrame) -> DataFrame:
    """Return ``stage`` and ``n_rows`` for each named stage of a job, for reconciliation."""
    counts = (
        df.agg(lit(stage).alias("stage"), count("*").alias("n_rows"))
        for stage, df in stages.items()
    )
    return reduce(DataFrame.union, counts)
