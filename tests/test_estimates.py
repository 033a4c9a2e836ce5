"""Tests that sketch estimates stay within their documented error bounds."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reelmart.operators.profiling import find_frequent_values, compute_approx_profiles
from reelmart.queries import estimates, estimates_sql, members_sql


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact) and (estimate == 0) == (
        exact == 0
    )


def test_column_cardinalities(spark, dataset):
    _, rows = dataset.run(spark, estimates.approx_column_cardinality)
    exact_counts = {
        row[:4]: row[4] for row in dataset.fetch(estimates_sql.EXACT_CARDINALITY)
    }
    assert sorted(row[:4] for row in rows) == sorted(exact_counts)
    assert all(is_close(row[4], exact_counts[row[:4]]) for row in rows)


def test_hot_keys(spark, dataset):
    _, rows = dataset.run(spark, estimates.approx_hot_keys)
    estimates_by_key = {row[:3]: row[3:] for row in rows}
    assert len(estimates_by_key) == len(rows)
    for *key, key_rows, table_rows in dataset.fetch(estimates_sql.EXACT_KEY_ROWS):
        if estimate := estimates_by_key.pop(tuple(key), None):
            assert key_rows >= 0.005 * table_rows
            assert (
                abs(estimate[0] - key_rows) <= 0.005 * table_rows
                and estimate[1] == table_rows
            )
        else:
            assert key_rows < 0.01 * table_rows
    assert not estimates_by_key


def test_value_quantiles(spark, dataset):
    _, rows = dataset.run(spark, estimates.approx_member_value_quantiles)
    values_by_plan = defaultdict(list)
    for _, plan, value, _ in dataset.fetch(members_sql.DISCOUNT_OFFERS):
        if value is not None:
            values_by_plan[plan].append(value)
    rows.sort()
    expected_keys = [
        (plan, percentile)
        for plan in sorted(values_by_plan)
        for percentile in (10, 25, 50, 75, 90, 99)
    ]
    assert [row[:2] for row in rows] == expected_keys
    assert rows == sorted(rows, key=lambda row: (row[0], row[3]))
    for plan, percentile, member_count, estimate in rows:
        assert (
            member_count == len(values_by_plan[plan])
            and estimate in values_by_plan[plan]
        )
        assert (
            100 * sum(value < estimate for value in values_by_plan[plan])
            <= (percentile + 1) * member_count
        )
        assert (
            100 * sum(value <= estimate for value in values_by_plan[plan])
            >= (percentile - 1) * member_count
        )


def test_genre_audience(spark, dataset):
    _, rows = dataset.run(spark, estimates.approx_genre_audience)
    exact_counts = {
        row[:2]: row[2] for row in dataset.fetch(estimates_sql.EXACT_GENRE_AUDIENCE)
    }
    assert sorted(row[:2] for row in rows) == sorted(exact_counts)
    assert all(is_close(row[2], exact_counts[row[:2]]) for row in rows)


def test_sketches_stay_accurate_at_high_cardinality(spark):
    key = (
        F.when(F.col("id") < 4000, -1)
        .when(F.col("id") >= 398_001, -2)
        .otherwise(F.col("id"))
    )
    df = spark.range(400_000).select(
        key.alias("key"), F.lit(None).cast("long").alias("nothing")
    )
    (hot_key,) = find_frequent_values(df, ["key"], share=0.01).collect()
    assert hot_key.key_value == -1 and abs(hot_key.rows_estimate - 4000) <= 200
    key_profile, null_profile = compute_approx_profiles({"numbers": df}).collect()
    assert is_close(key_profile.distinct_estimate, 394_003)
    assert (null_profile.null_count, null_profile.distinct_estimate) == (400_000, 0)


def test_rejects_frequency_threshold_within_sketch_error(spark):
    with pytest.raises(ValueError, match="error of the sketch"):
        find_frequent_values(spark.range(1), ["id"], share=0.0001)
