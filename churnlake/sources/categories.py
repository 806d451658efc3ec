"""Read the manually maintained category lookup tables for channels and transaction types."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_category_list(
    spark: SparkSession, path: str | None, key_column: str
) -> DataFrame:
    """Read a key-to-category CSV with a header, or return an empty lookup if ``path`` is unset.

    Duplicate keys resolve to the minimum category, so a data entry error cannot fan out fact rows
    in a join.
    """
    schema = f"{key_column} string, categoria string"
    lookup_df = spark.read.csv([path] if path else [], schema, header=True)
    return (
        lookup_df.dropna()
        .groupBy(key_column)
        .agg(F.min("categoria").alias("categoria"))
    )
