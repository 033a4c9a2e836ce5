"""Test ranking, interval and graph operators and column functions against brute-force or hand-calculated results."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from hashlib import md5

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelmart.functions.columns import surrogate_key
from reelmart.functions.numeric import exact_ratio, round_to_two_places, round_to_bigint
from reelmart.functions.temporal import days_between, timestamp_literal
from reelmart.functions.text import (
    default_if_empty,
    initials,
    lower_ascii,
    remove_chars,
)
from reelmart.mart.staging import stg_date
from reelmart.operators.calendars import Calendar
from reelmart.operators.components import connected_components
from reelmart.operators.intervals import compute_monthly_peak_concurrency
from reelmart.operators.literals import create_small_df
from reelmart.operators.ranking import (
    find_first_free_positions,
    add_position_within_group,
    top_n_per_group,
    top_n_rows,
)
from reelmart.operators.sets import exclude_tuples
from tests.support import assert_same_rows, get_physical_plan, collect_rows, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def evaluate_columns(spark, *columns):
    return list(spark.range(1).select(*columns).first())


def test_text_functions(spark):
    lit, null = F.lit, F.lit(None).cast("string")
    assert evaluate_columns(
        spark,
        initials(lit("𠮷田"), lit("é")),
        initials(lit("Ann"), null),
        initials(lit(""), lit("Lee")),
        remove_chars(lit('"a" “b” c\'s'), "\"'"),
        lower_ascii(lit("AÉ")),
        *[default_if_empty(value, "none") for value in (lit(""), null, lit(" "))],
    ) == ["𠮷é", None, "L", "a “b” cs", "aÉ", "none", "none", " "]


def test_surrogate_key_preserves_null_position(spark):
    one, two, null = F.lit(1), F.lit(2), F.lit(None)
    keys = evaluate_columns(
        spark,
        *[surrogate_key(*parts) for parts in ((one, two), (null, one), (one, null))],
    )
    assert keys[0] == md5(b"1-2").hexdigest() and keys[1] != keys[2]


def test_rounds_half_away_from_zero_without_precision_loss(spark):
    def build_ratio(numerator, denominator):
        return exact_ratio(F.lit(numerator), F.lit(denominator))

    assert evaluate_columns(
        spark,
        round_to_bigint(build_ratio(2300, 40)),
        round_to_bigint(build_ratio(-5, 2)),
        round_to_bigint(build_ratio(1, 0)),
        round_to_two_places(build_ratio(201, 200)),
        round_to_two_places(build_ratio(1_004_999_999_999, 10**12)),
    ) == [58, -3, None, Decimal("1.01"), Decimal("1.00")]


def test_days_between_counts_calendar_days(spark):
    start = timestamp_literal(datetime(2023, 1, 1, 23))
    end = timestamp_literal(datetime(2023, 1, 2, 1))
    assert evaluate_columns(
        spark, days_between(start, end), days_between(end, start)
    ) == [1, -1]


def test_calendar_generation_and_date_staging(spark):
    leap_year = Calendar(2024, 2024)
    days = collect_rows(leap_year.days(spark))
    months = collect_rows(leap_year.months(spark))
    assert len(days) == 366 and days[59] == (date(2024, 2, 29), "Thu", "Feb", 1, "2024")
    assert len(months) == 12 and months[5] == (2024, "Jun", 202406)
    exported_df = leap_year.days(spark).withColumn("year", F.lit("2,024"))
    last_day = [(date(2024, 12, 31), "Tue", "Dec", 4, "2024")]
    assert collect_rows(stg_date(exported_df, after=date(2024, 12, 30))) == last_day


def test_exclude_tuples_requires_all_columns_to_match(spark):
    rows = [(1, "a"), (1, None), (2, "a"), (3, None)]
    df = create_small_df(spark, rows, "id bigint, name string")
    excluded = [{"id": 1, "name": "a"}, {"id": 3, "name": None}]
    assert_same_rows(exclude_tuples(df, excluded), rows[1:3])
    assert_same_rows(exclude_tuples(df, []), rows)


def test_top_n_limits_apply_before_shuffle(spark):
    df = spark.range(100).withColumn("group", F.col("id") % 2)
    assert "TakeOrderedAndProject" in get_physical_plan(
        top_n_rows(df, [F.desc("id")], 3)
    )
    assert "Partial" in get_physical_plan(
        top_n_per_group(df, ["group"], [F.desc("id")], 3)
    )


def test_range_partitioned_positions_match_window_row_number(spark):
    df = spark.range(5000).selectExpr(
        "id", "least(id % 7, 3) AS shelf", "hash(id) % 5 AS score"
    )
    order_by = [F.desc("score"), F.asc("id")]
    position = F.row_number().over(Window.partitionBy("shelf").orderBy(*order_by)) - 1
    with settings(spark, NO_COALESCE_CONF):
        assert_same_rows(
            add_position_within_group(df, "shelf", order_by),
            df.withColumn("position", position),
        )


@pytest.mark.parametrize("count", [1, 5, 64])
def test_first_free_positions(spark, count):
    rng = random.Random(count)
    occupied = [
        set(),
        set(range(64)),
        set(range(640)),
        set(range(500)) - {63, 64, 200},
        {63, 10**12},
    ]
    occupied += [
        {p for p in range(400) if rng.random() < density}
        for density in (0.1, 0.9, 0.99)
    ]
    rows = [
        (group, position)
        for group, positions in enumerate(occupied)
        for position in positions
    ]
    result_df = find_first_free_positions(
        spark.range(len(occupied)),
        create_small_df(spark, rows * 2, "id bigint, position bigint"),
        count,
    )
    expected = [
        (group, rank, position)
        for group, positions in enumerate(occupied)
        for rank, position in enumerate(
            sorted(set(range(1000)) - positions)[:count], start=1
        )
    ]
    assert_same_rows(result_df, expected)


def test_peak_concurrency_counts_carried_over_loans_and_uses_half_open_intervals(spark):
    months = [datetime(2023, month, 1) for month in range(1, 6)]
    minute = timedelta(minutes=1)
    loans = [
        (1, months[0] + minute, months[1]),
        (1, months[0] + 2 * minute, months[0] + 3 * minute),
        (1, months[0] + 3 * minute, months[2] + minute),
        (1, months[3], months[3]),
        (1, months[3], months[0]),
        (1, None, months[3]),
        (1, months[4], None),
    ]
    peaks_df = compute_monthly_peak_concurrency(
        create_small_df(
            spark, loans, "id bigint, start timestamp_ntz, end timestamp_ntz"
        ),
        create_small_df(
            spark, [(1, month) for month in months], "id bigint, moment timestamp_ntz"
        ),
        "id",
    )
    assert [row.peak for row in peaks_df.orderBy("monthid").collect()] == [
        2,
        1,
        1,
        0,
        1,
    ]


def test_connected_components_spanning_multiple_batches(spark):
    nodes = list(range(-300, 900))
    random.Random(1).shuffle(nodes)
    chain = nodes[:600]
    star = nodes[600:1000]
    ring = nodes[1000:]
    edges = [*zip(chain, chain[1:]), *((max(star), node) for node in star)]
    edges += [*zip(ring, ring[1:] + ring[:1]), (5000, 5000)]
    with settings(
        spark,
        {**NO_COALESCE_CONF, "spark.sql.execution.arrow.maxRecordsPerBatch": "20"},
    ):
        roots_df = connected_components(
            create_small_df(spark, edges, "a bigint, b bigint"), 20
        )
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node > min(component)
    ]
    assert_same_rows(roots_df, expected)
