"""Aggregate functions for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_divide


def total(amount: Column | str, precision: int = 28) -> Column:
    """Return the exact sum of the non-null amounts, or 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(f"decimal({precision},2)")


def mean(amount: Column | str) -> Column:
    """Return the mean as a double, since Spark's decimal ``avg`` would round to six places."""
    return try_divide(F.sum(amount).cast("double"), count(amount))
