"""Tests that incremental jobs load exactly the new data, are idempotent and recover from interruptions."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from reelmart.operators.incremental import join_old_and_new
from reelmart.plans import increments
from reelmart.plans.keyed_table import KeyedTable
from reelmart.sources.tables import AppendTable
from tests.support import assert_same_rows, create_raw_table, stopped_at


def day(day_of_month, hour=0):
    return day_of_month and datetime(2023, 1, day_of_month, hour)


def reviews(spark, *member_days):
    rows = [
        dict(memberid=member_id, dvdid=1, reviewdate=day(day_of_month))
        for member_id, day_of_month in member_days
    ]
    return create_raw_table(spark, "dvdreview", *rows)


def catalogue(spark, *snapshot_rows):
    rows = [
        dict(dvdid=dvdid, dvdtitle=title, snapshot_ts=snapshot_ts)
        for dvdid, title, snapshot_ts in snapshot_rows
    ]
    return create_raw_table(spark, "dvd_history", *rows)


def test_dvd_staging_is_insert_only(spark, folder):
    table = AppendTable(folder)
    second_batch_df = catalogue(
        spark, (1, "filled", day(1)), (2, "second", day(4)), (2, "first", day(3))
    )
    increments.stage_new_dvds(table, catalogue(spark, (1, None, day(2))), "snapshot_ts")
    with stopped_at("run=2"):
        increments.stage_new_dvds(table, second_batch_df, "snapshot_ts")
    for _ in range(2):
        increments.stage_new_dvds(table, second_batch_df, "snapshot_ts")
    staged_df = table.read().select("dvdid", "dvdtitle", "ingestion_timestamp")
    assert_same_rows(staged_df, [(1, None, day(2)), (2, "first", day(3))])


def test_appends_reviews_at_or_after_high_water_mark(spark, folder):
    table = AppendTable(folder)
    initial_reviews = [(1, 10), (2, None)]
    increments.stage_new_reviews(table, reviews(spark))
    increments.stage_new_reviews(table, reviews(spark, *initial_reviews))
    new_reviews = [(3, 10), (3, 10), (1, 11)]
    for _ in range(2):
        increments.stage_new_reviews(
            table, reviews(spark, *initial_reviews, *new_reviews, (4, 9), (5, None))
        )
    expected = [
        (member_id, day(day_of_month))
        for member_id, day_of_month in initial_reviews + new_reviews
    ]
    assert_same_rows(table.read().select("memberid", "reviewdate"), expected)


def test_appends_all_dated_reviews_when_high_water_mark_is_null(spark, folder):
    table = AppendTable(folder)
    increments.stage_new_reviews(table, reviews(spark, (1, None)))
    increments.stage_new_reviews(table, reviews(spark, (1, None), (2, 1)))
    assert_same_rows(table.read().select("memberid"), [(1,), (2,)])


def test_daily_snapshot_overwrites_only_its_date_partition(spark, folder):
    initial_df = catalogue(
        spark, (1, "a", day(1)), (1, "a", day(2, 9)), (2, "gone", day(2, 9))
    )
    increments.store_daily_snapshots(folder, initial_df, "snapshot_ts")
    for _ in range(2):
        replacement_df = catalogue(
            spark, (3, "outdated", day(2, 12)), (1, "b", day(2, 23))
        )
        stored_df = increments.store_daily_snapshots(
            folder, replacement_df, "snapshot_ts"
        )
    expected = [(date(2023, 1, 1), 1, "a"), (date(2023, 1, 2), 1, "b")]
    assert_same_rows(stored_df.select("snapshot_date", "dvdid", "dvdtitle"), expected)


def test_restatement_rewrites_only_affected_months(spark, folder):
    fact = increments.RestatedReviewFact(folder)
    dvd_df = create_raw_table(spark, "dvd", dict(dvdid=1, genreid=1))
    genre_df = spark.range(2).toDF("genreid")

    def add_reviews(run, *month_ratings):
        rows = [
            dict(
                memberid=1,
                dvdid=1,
                starvalue=stars,
                reviewdate=datetime(2023, month, 1),
            )
            for month, stars in month_ratings
        ]
        fact.add(create_raw_table(spark, "dvdreview", *rows), dvd_df, genre_df, run)

    add_reviews(1, (1, 5), (1, 4), (2, None))
    with stopped_at("run=3"):
        add_reviews(3, (1, 1))
    add_reviews(3, (1, 1))
    add_reviews(3, (1, 1))
    add_reviews(1, (1, 5), (1, 4), (2, None))
    add_reviews(4)
    with pytest.raises(ValueError, match="can't follow"):
        add_reviews(2, (1, 1))
    stored_df = fact.read().select("monthid", "avg_rating", "written_by_run")
    assert_same_rows(stored_df, [(202301, Decimal("3.33"), 3), (202302, None, 1)])
    assert fact.table.superseded() == [f"{folder.path}/run=1/monthid=202301"]


def test_merge_is_atomic_and_writes_only_changed_rows(spark, folder):
    def create_rentals_df(return_days):
        rows = [
            dict(rentalid=i, memberid=1, dvdid=1, rentalreturneddate=day(n))
            for i, n in return_days.items()
        ]
        return create_raw_table(spark, "rental", *rows)

    def get_merge_results(run):
        actions_df = (
            increments.with_merge_actions(table, run)
            .filter("rentalid > 16")
            .orderBy("rentalid")
        )
        return [
            (row.rentalreturneddate, row.merge_action) for row in actions_df.collect()
        ]

    table = KeyedTable(folder)
    initial_df = create_rentals_df(dict.fromkeys(range(20), 1))
    updates_df = create_rentals_df({17: None, 18: 1, 20: 2})
    retained_row = (day(1), "kept")
    table.start(initial_df)
    with stopped_at("run=1"):
        table.merge(updates_df, 1)
    assert_same_rows(table.read(), initial_df)
    for run in (1, 1, 3):
        table.merge(updates_df, run)
    assert get_merge_results(1) == [
        (None, "updated"),
        (day(1), "unchanged"),
        retained_row,
        (day(2), "inserted"),
    ]
    assert get_merge_results(3) == [
        (None, "unchanged"),
        (day(1), "unchanged"),
        retained_row,
        (day(2), "unchanged"),
    ]
    assert (
        table.copies.runs() == [0]
        and table.changes.read().filter("new IS NOT NULL").count() == 2
    )
    with pytest.raises(ValueError, match="can't follow"):
        table.merge(updates_df, 2)


def test_merge_compacts_changes_and_reinserts_deleted_keys(spark, folder, at_scale):
    def create_df(id_range, value):
        return spark.range(*id_range).selectExpr("id", f"{value} AS value")

    table = KeyedTable(folder)
    table.start(create_df((0, 20), 0))
    table.merge(create_df((0, 1), 1), 1, surviving=spark.range(19))
    table.merge(create_df((1, 9), 2), 2)
    table.merge(create_df((19, 20), 3), 3)
    assert table.copies.runs() == [0, 2]
    assert [row.value for row in table.read().orderBy("id").collect()] == [1] + [
        2
    ] * 8 + [0] * 10 + [3]
    assert [table.tally(run)["rows"] for run in range(5)] == [20, 19, 19, 20, 20]


def test_payment_changes_are_logged_once_with_unique_ids(spark, folder):
    def create_payments_df(amounts):
        rows = [
            dict(paymentid=i, memberid=1, amountpaid=amount)
            for i, amount in amounts.items()
        ]
        return create_raw_table(spark, "payment", *rows)

    history = AppendTable(folder)
    old_df = create_payments_df({1: 20, 2: 20, 3: None})
    new_df = create_payments_df({2: 20, 3: 25, 4: None})
    for _ in range(2):
        increments.log_payment_changes(
            history, join_old_and_new(old_df, new_df, ["paymentid"]), day(1), run=1
        )
    change_log_df = history.read().select(
        "paymentid", "amountpaid", "amountpaid_new", "changetype"
    )
    assert_same_rows(
        change_log_df, [(1, 20, None, 3), (3, None, 25, 2), (4, None, None, 1)]
    )
    increments.log_payment_changes(
        history, join_old_and_new(new_df, old_df, ["paymentid"]), day(2), run=2
    )
    assert history.read().select("paymenthistoryid").distinct().count() == 6
