"""Tests that compare skew-resistant join and ranking operators with naive equivalents."""

import random
import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, desc, raise_error, spark_partition_id, when

from churnlake.operators.joins import (
    BROADCAST_CONFIG_KEY,
    as_of_join,
    lookup_join,
    salted_join,
)
from churnlake.operators.ranking import with_row_number
from churnlake.session import changed_settings, create_local_df
from tests.comparison import in_order, get_physical_plan, collect_sorted


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and a third have a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 7).when(row_id % 3 == 1, row_id % 1000)
    return spark.range(0, 6000, numPartitions=8).select("id", key.alias("key"))


@pytest.fixture
def table(spark):
    return spark.range(500).selectExpr("int(id) AS key", "id * 2 AS value")


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize(
    "limit, join",
    [
        ("1000000", "BroadcastHashJoin"),
        ("10000", "ShuffledHashJoin"),
        ("1000", "SortMergeJoin"),
    ],
)
def test_lookup_join_selects_strategy_by_broadcast_limit(
    spark, skewed, table, how, limit, join
):
    conf = {BROADCAST_CONFIG_KEY: limit, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with changed_settings(spark, conf):
        joined_df = lookup_join(skewed, table, ["key"], how)
        assert set(re.findall(r"\w+Join", get_physical_plan(joined_df))) == {join}
        assert collect_sorted(joined_df) == collect_sorted(
            skewed.join(table, "key", how)
        )


def test_salted_join_distributes_hot_and_null_keys(
    skewed, table, no_broadcasts, no_coalescing
):
    joined_df = salted_join(skewed, table, ["key"])
    partition_sizes = dict(joined_df.groupBy(spark_partition_id()).count().collect())
    assert max(partition_sizes.values()) < 1.25 * 6000 / 8
    assert get_physical_plan(joined_df).count(") Exchange") == 2


def test_stored_keys_avoid_extra_input_scan(
    spark, skewed, table, no_broadcasts, no_coalescing
):
    failing_df = spark.range(1).select(
        raise_error("read too early").cast("long").alias("key")
    )
    lookup_join(failing_df, table, ["key"], stored_keys=skewed)
    joined_df = lookup_join(skewed, table, ["key"], stored_keys=skewed.select("key"))
    partition_sizes = dict(joined_df.groupBy(spark_partition_id()).count().collect())
    assert max(partition_sizes.values()) < 1.25 * 6000 / 8
    assert collect_sorted(joined_df) == collect_sorted(
        skewed.join(table, "key", "left")
    )


def test_salted_join_rejects_unsupported_join_types(skewed, table):
    with pytest.raises(ValueError, match="inner or left"):
        salted_join(skewed, table, ["key"], "full")


def test_as_of_join_matches_brute_force_search(spark):
    rng = random.Random(0)

    def make_events(count: int, keys: str) -> list[tuple]:
        start = datetime(2024, 12, 14, 23, 55)
        return [
            (
                rng.choice(keys),
                start + timedelta(seconds=20 * rng.randrange(40)),
                number,
            )
            for number in range(count)
        ]

    rows = make_events(200, "aabc")
    history = make_events(30, "aabd")
    expected = []
    for key, at, number in rows:
        candidates = [
            (since, value) for k, since, value in history if k == key and since <= at
        ]
        expected.append((key, at, number, *max(candidates, default=(None, None))))
    joined_df = as_of_join(
        create_local_df(spark, rows, "key string, at timestamp_ntz, number int"),
        create_local_df(spark, history, "key string, since timestamp_ntz, value int"),
        ["key"],
        at="at",
        since="since",
    )
    assert collect_sorted(joined_df) == in_order(expected)


def test_row_numbers_are_consecutive_across_partitions(spark, no_coalescing):
    unsorted_df = spark.range(1000).select((col("id") * 37 % 1000).alias("value"))
    numbered_df = with_row_number(unsorted_df, [desc("value")], "position")
    assert numbered_df.select(spark_partition_id()).distinct().count() == 8
    assert collect_sorted(numbered_df) == [
        (value, 1000 - value) for value in range(1000)
    ]
