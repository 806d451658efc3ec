"""Run dates and load calendars. A table has at most one run date per day, regardless of size."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from churnlake.session import create_local_df


def run_dates(df: DataFrame) -> list[date]:
    """Return the distinct run dates in ascending order."""
    return sorted(
        run_date for (run_date,) in df.select("fecha_rutina").distinct().collect()
    )


def build_load_calendar(spark: SparkSession, load_dates: Sequence[date]) -> DataFrame:
    """Build a broadcast calendar of the sorted load dates with index, previous and next load."""
    rows = list(
        zip(
            load_dates,
            range(len(load_dates)),
            [None, *load_dates],
            [*load_dates[1:], None],
        )
    )
    schema = "fecha_rutina date, load_no int, previous_load date, next_load date"
    return broadcast(create_local_df(spark, rows, schema))


def get_load_calendar(df: DataFrame) -> DataFrame:
    """Return the load calendar for the run dates in ``df``. See ``build_load_calendar``."""
    return build_load_calendar(df.sparkSession, run_dates(df))
