"""Parse raw strings into dates and decimal amounts. Invalid input yields null, never an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    char_length,
    coalesce,
    explode,
    octet_length,
    regexp_replace,
    substring,
    when,
)
from pyspark.sql.types import DataType

from churnlake.datasets import AMOUNT, DATE

# Characters stripped from an amount during cleaning.
NON_NUMERIC_PATTERN = "[^0-9.-]"

# Metadata key for columns that are parsed from strings on read rather than stored typed.
PARSED = "parsed"


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so that filtering on it does not evaluate it a second time.

    Predicate pushdown inlines the expressions that a filter references, which would parse every
    string twice. Spark can't push the filter below a single-element generator.
    """
    return explode(array(value))


def parse_date(text: Column) -> Column:
    """Parse ``text`` as a valid date in strict ``yyyy-MM-dd`` format, or return null.

    Spark's cast is several times faster than pattern-based parsing, but it also accepts signs,
    padding, single-digit fields and time components. Checking the length, the dashes and the first
    and last characters rejects those, and the cast then validates the digits and the calendar date.
    """

    def byte_at(position: int) -> Column:
        """Return the byte at ``position``. Byte indexing avoids decoding preceding characters."""
        return substring(text.cast("binary"), position, 1)

    is_well_formed = (
        (octet_length(text) == 10)
        & (text >= "0001")
        & (byte_at(5) == b"-")
        & (byte_at(8) == b"-")
        & byte_at(10).between(b"0", b"9")
    )
    return when(is_well_formed, text.try_cast("date"))


def clean_amount(text: Column) -> Column:
    """Strip all characters except ASCII digits, ``.`` and ``-`` from ``text``."""
    return regexp_replace(text, NON_NUMERIC_PATTERN, "")


def parse_amount(text: Column) -> Column:
    """Clean and parse an amount, rounding half away from zero to two decimal places.

    Cleaning removes currency symbols and comma thousands separators, but misparses some formats:
    ``12,50`` becomes 1250.00 and ``(45.00)`` loses its sign.
    ``operators.quality.profile_amount_formats`` measures how often that happens.
    """
    # Cleaning is more expensive than casting, so try a direct cast first. A successful cast gives
    # the same result unless the text has an exponent or non-ASCII digits.
    is_ascii = octet_length(text) == char_length(text)
    fast_path_text = when(is_ascii & ~text.contains("e") & ~text.contains("E"), text)
    decimal_type = AMOUNT.simpleString()
    return coalesce(
        fast_path_text.try_cast(decimal_type), clean_amount(text).try_cast(decimal_type)
    )


def parse_as(value: Column, data_type: DataType) -> Column:
    """Cast ``value`` to a string and parse it as one of the dataset column types."""
    text = value.cast("string")
    if data_type == DATE:
        return parse_date(text)
    if data_type == AMOUNT:
        return parse_amount(text)
    return text
