"""String parsing and normalization for names and labels."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    pandas_udf,
    regexp_replace,
    substring_index,
    trim,
)

WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def base_name(key: Column) -> Column:
    """Return the last path segment of an object key."""
    return substring_index(key, "/", -1)


def dataset_name(key: Column) -> Column:
    """Extract the dataset name from an object key, as ``datasets.get_dataset_for_file`` does."""
    trimmed = regexp_replace(
        key,
        rf"\A{WHITESPACE_PATTERN}+|(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}++\z",
        "",
    )
    return regexp_replace(base_name(lower(trimmed)), r"\.csv\z", "")


def normalize_whitespace(text: Column, space: str = WHITESPACE_PATTERN) -> Column:
    """Trim ``text`` and collapse runs of whitespace to one space. Blank strings become null."""
    return nullif(trim(regexp_replace(text, f"{space}+", " ")), lit(""))


def normalize_text(text: Column) -> Column:
    """Normalize whitespace, convert to uppercase and apply Unicode NFC normalization.

    Accents and punctuation are preserved. Spark has no NFC normalization and its uppercasing
    depends on the JVM locale, so both steps run in a pandas UDF, once per distinct value per batch.
    """

    @pandas_udf("string")
    def to_upper_nfc(values: pd.Series) -> pd.Series:
        distinct_values = values.dropna().unique()
        normalized = {
            value: unicodedata.normalize("NFC", value.upper())
            for value in distinct_values
        }
        # Without the cast, an all-null batch would get a numeric dtype.
        return values.map(normalized).astype(object)

    return to_upper_nfc(normalize_whitespace(text))
