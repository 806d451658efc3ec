"""Date arithmetic helpers."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    datediff,
    dayofmonth,
    get,
    last_day,
    lit,
    make_date,
    month,
    year,
)

# Spanish month names, January first.
MONTH_NAMES = (
    "enero",
    "febrero",
    "marzo",
    "abril",
    "mayo",
    "junio",
    "julio",
    "agosto",
    "septiembre",
    "octubre",
    "noviembre",
    "diciembre",
)


def date_key(date_col: Column | str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return year(date_col) * 10000 + month(date_col) * 100 + dayofmonth(date_col)


def date_from_key(key: Column) -> Column:
    """Convert a ``date_key`` value back to a date."""
    return make_date(
        (key / 10000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )


def month_name(date_col: Column | str) -> Column:
    """Return the Spanish month name, or null if the date is null."""
    return get(lit(list(MONTH_NAMES)), month(date_col) - 1)


def days_since(date_col: Column | str, as_of: date) -> Column:
    """Return the number of days from ``date_col`` to ``as_of``, negative for later dates."""
    return datediff(lit(as_of), date_col)


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month index in which consecutive months differ by one."""
    return year(date_col) * 12 + month(date_col) - 1


def month_end(number: Column) -> Column:
    """Return the last day of the month whose ``month_index`` is ``number``."""
    return last_day(make_date((number / 12).cast("int"), number % 12 + 1, lit(1)))


def last_closed_month(as_of: date) -> int:
    """Return the ``month_index`` of the latest month that ends on or before ``as_of``."""
    next_day = as_of + timedelta(days=1)
    return next_day.year * 12 + next_day.month - 2
