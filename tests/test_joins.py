"""Tests that skew-safe joins match plain joins and distribute hot keys across partitions."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from reelmart.operators.joins import (
    CountedHotKeys,
    HotKeys,
    fan_out_join,
    lookup_join,
    lookup_as_of,
    lookup_or_null_key,
)
from reelmart.operators.literals import create_small_df
from tests.support import assert_same_rows, get_physical_plan, salted_copies, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def create_skewed_df(spark, num_rows, value_column):
    key = F.when(F.col("id") % 3 == 0, 7).when(
        F.col("id") % 101 != 1, F.col("id") % 499
    )
    return spark.range(num_rows).select(
        key.alias("key"), F.col("id").alias(value_column)
    )


def get_max_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, at_scale, how):
    fact_df = create_skewed_df(spark, 3000, "fact")
    dimension_df = spark.range(400).selectExpr("int(id) AS key", "id * 2 AS attribute")
    joined_df = lookup_join(fact_df, dimension_df, "key", how)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, fact_df.join(dimension_df, "key", how))


def test_broadcasts_only_dimensions_within_size_threshold(spark):
    fact_df = create_skewed_df(spark, 10, "fact")
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(fact_df, spark.range(100).toDF("key"), "key")
    )
    assert "Broadcast" not in get_physical_plan(
        lookup_join(fact_df, spark.range(10**9).toDF("key"), "key")
    )


def test_lookup_distributes_hot_key_across_partitions(spark, at_scale):
    fact_df = create_skewed_df(spark, 30_000, "fact")
    dimension_df = spark.range(500).toDF("key")
    with settings(spark, NO_COALESCE_CONF):
        assert (
            get_max_partition_share(fact_df.join(dimension_df, "key", "left")) > 1 / 3
        )
        assert (
            get_max_partition_share(lookup_join(fact_df, dimension_df, "key")) < 1 / 6
        )


def test_aqe_splits_skewed_duplicate_rows_with_aggregated_dimension(spark, at_scale):
    fact_df = spark.range(30_000).selectExpr("least(id, 7) AS key")
    dimension_df = spark.range(500).groupBy(F.col("id").alias("key")).count()
    low_skew_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, low_skew_threshold_conf):
        joined_df = lookup_join(fact_df, dimension_df, "key")
        assert len(joined_df.collect()) == 30_000
        assert "skew=true" in get_physical_plan(joined_df)


def test_hot_key_count_is_bounded(spark):
    assert len(HotKeys(spark.range(100_000), "id").hashes) <= 200


@pytest.mark.parametrize("rows", [0, 1_000, 100_000])
def test_dimension_is_not_replicated_without_hot_keys(spark, at_scale, rows):
    with salted_copies() as added_row_counts:
        assert (
            lookup_join(spark.range(rows), spark.range(rows), "id", "inner").count()
            == rows
        )
    assert added_row_counts == [0]


@pytest.mark.parametrize("counted", [False, True])
def test_hot_key_replication_is_proportional_to_frequency(spark, at_scale, counted):
    fact_df = spark.range(20_000).selectExpr(
        "id", "if(id < 10000, 100, id % 100) AS key"
    )
    dimension_df = spark.range(500).selectExpr("id AS key", "-id AS value")
    hot_keys = (
        CountedHotKeys(fact_df.groupBy("key").count(), "key", "count")
        if counted
        else None
    )
    with salted_copies() as added_row_counts:
        joined_df = lookup_join(fact_df, dimension_df, "key", hot=hot_keys)
    assert 63 <= added_row_counts[0] <= 4 * 64
    assert_same_rows(joined_df, fact_df.selectExpr("id", "key", "-key"))


def test_detects_hot_key_just_above_threshold(spark):
    fact_df = spark.range(300_000).selectExpr("if(id % 190 = 0, -1, id) AS key")
    assert_same_rows(
        fact_df.filter(HotKeys(fact_df, "key").include("key")).distinct(), [(-1,)]
    )


def test_lookup_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="full"):
        lookup_join(spark.range(1), spark.range(1), "id", "full")


def test_unmatched_rows_are_retained_with_null_key(spark):
    fact_df = create_small_df(
        spark, [(1, "a"), (9, "b"), (None, "c")], "key bigint, fact string"
    )
    dimension_df = create_small_df(spark, [(1, "one")], "key bigint, name string")
    expected = [(1, "a", "one"), (None, "b", None), (None, "c", None)]
    assert_same_rows(lookup_or_null_key(fact_df, dimension_df, "key"), expected)


def test_as_of_lookup_includes_valid_from_and_excludes_valid_to(spark):
    days = [datetime(2023, 1, day) for day in range(1, 6)]
    fact_df = create_small_df(
        spark, [(1, day) for day in (None, *days)], "key bigint, at timestamp_ntz"
    )
    versions_df = create_small_df(
        spark,
        [(1, "old", days[1], days[3]), (1, "new", days[3], None)],
        "key bigint, name string, valid_from timestamp_ntz, valid_to timestamp_ntz",
    )
    names = [
        row.name
        for row in lookup_as_of(fact_df, versions_df, "key", "at")
        .orderBy("at")
        .collect()
    ]
    assert names == [None, None, "old", "old", "new", "new"]


@pytest.mark.parametrize("distinct_values", [1, 3, 10**6])
@pytest.mark.parametrize("left_rows, right_rows", [(600, 600), (6000, 12), (12, 6000)])
def test_fan_out_join_matches_plain_join_and_balances_partitions(
    spark, left_rows, right_rows, distinct_values
):
    left_df = create_skewed_df(spark, left_rows, "a").withColumn(
        "a", F.pmod(F.hash("a"), distinct_values)
    )
    right_df = create_skewed_df(spark, right_rows, "b").withColumn(
        "b", F.pmod(F.hash("b"), distinct_values)
    )
    joined_df = fan_out_join(left_df, right_df, "key")
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert get_max_partition_share(joined_df) < 0.3
