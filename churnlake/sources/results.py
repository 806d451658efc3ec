"""Write and read reports as CSV with a lossless round trip."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Escape quotes by doubling, as spreadsheets expect. Null is an empty field; an empty string is "".
RESULT_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def save_result(report_df: DataFrame, path: str) -> None:
    """Write a report to a new directory, failing rather than overwriting an existing result."""
    report_df.write.options(**RESULT_CSV_OPTIONS).csv(path, mode="errorifexists")


def read_result(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a report written by ``save_result``."""
    # Use a random nullValue that matches no data, so only unquoted empty fields are read as null.
    reader = spark.read.options(
        **RESULT_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
    )
    return reader.csv(path, schema=schema)
