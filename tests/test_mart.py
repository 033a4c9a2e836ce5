"""Test the mart's business logic against hand-calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from reelmart.functions.numeric import RateTier
from reelmart.mart.inventory_fact import fact_inventory, inventory_month_end
from reelmart.mart.member_fact import fact_member, member_fact_rollup, member_measures
from reelmart.mart.members import add_member_value
from reelmart.mart.review_fact import fact_review
from reelmart.mart.staging import CALENDAR, stg_dvd
from reelmart.reports import dashboard
from tests.support import assert_same_rows, create_raw_table, collect_rows

TODAY = date(2023, 7, 31)
JANUARY = datetime(2023, 1, 31)
FEBRUARY = datetime(2023, 2, 1)


def member(member_id, membership_id, tenure_days):
    member_since = datetime(2023, 7, 31, 23) - timedelta(days=tenure_days)
    return dict(
        memberid=member_id,
        membershipid=membership_id,
        membershipsincedate=member_since,
        memberaddressid=1,
    )


def plans(spark):
    rows = [
        dict(membershipid=price, membershipmonthlyprice=Decimal(price))
        for price in (25, 30)
    ]
    return create_raw_table(spark, "membership", *rows)


def create_lookup_tables(spark):
    return create_raw_table(spark, "genre", dict(genreid=1)), create_raw_table(
        spark, "rating", dict(ratingid=1)
    )


def test_discounts_at_tier_boundaries(spark):
    cases = {
        (30, -1): (-1, "0.00"),
        (30, 99): (99, "0.00"),
        (30, 100): (100, "None"),
        (30, 199): (199, "None"),
        (30, 200): (200, "3.00"),
        (30, 299): (299, "3.00"),
        (30, 300): (300, "7.50"),
        (25, 359): (299, "None"),
        (25, 360): (300, "6.25"),
        (25, -3): (-3, "0.00"),
    }
    members_df = create_raw_table(
        spark, "member_extract", *(member(i, *case) for i, case in enumerate(cases))
    )
    rows = (
        add_member_value(members_df, plans(spark), F.lit(TODAY))
        .orderBy("memberid")
        .collect()
    )
    assert [(row.membervalue, str(row.discount)) for row in rows] == list(
        cases.values()
    )


def test_discount_tiers_are_configurable(spark):
    members_df = create_raw_table(spark, "member_extract", member(1, 30, 150))
    tiers = [RateTier(Decimal("0.5"), at_least=100), RateTier(Decimal("1"))]
    assert (
        add_member_value(members_df, plans(spark), F.lit(TODAY), tiers).first().discount
        == 15
    )


def test_member_fact_fans_out_over_rentals_and_payments_and_requires_both(spark):
    measures_df = member_measures(
        create_raw_table(
            spark, "member_extract", member(1, 30, 300), member(2, 30, 300)
        ),
        plans(spark),
        create_raw_table(spark, "zipcode", dict(zipcodeid=1, stateid=1)),
        create_raw_table(spark, "states", dict(stateid=1)),
        TODAY,
    )
    rentals = ((1, 1), (1, 1), (1, 9), (2, 1))
    activity_dfs = (
        create_raw_table(
            spark,
            "rental",
            *(dict(memberid=member_id, dvdid=dvd_id) for member_id, dvd_id in rentals)
        ),
        create_raw_table(spark, "dvd", dict(dvdid=1)),
        create_raw_table(
            spark, "payment", *(dict(paymentid=i, memberid=1) for i in range(3))
        ),
    )
    expected = [
        (1, 1, 1, i, 30, 20230731, 30, 300, Decimal("7.50")) for i in range(3)
    ] * 2
    assert_same_rows(fact_member(measures_df, *activity_dfs), expected)
    assert collect_rows(member_fact_rollup(measures_df, *activity_dfs)) == [
        (1, 1, 30, 6, 1800, 45)
    ]


def test_inventory_keeps_orphans_and_assigns_old_stock_to_run_year(spark):
    rows = [
        dict(
            dvdid=i,
            dvdtitle="Same",
            genreid=i,
            dvdquantityonhand=on_hand,
            dvdquantityonrent=on_rent,
        )
        for i, (on_hand, on_rent) in enumerate([(40, 17), (2, 5), (0, 1)])
    ]
    dvd_df = create_raw_table(
        spark, "dvd", *(row | dict(arrived_at=datetime(2019, 6, 15)) for row in rows)
    )
    fact_df = fact_inventory(stg_dvd(dvd_df), *create_lookup_tables(spark), TODAY)
    assert_same_rows(
        fact_df.select("genreid", "monthid", "dvdtotalquantity", "dvdpercentagestock"),
        [(None, 202306, 57, 58), (1, 202306, 7, -150), (None, 202306, 1, None)],
    )
    assert collect_rows(dashboard.top_titles_in_stock(fact_df, dvd_df)) == [
        (1, "Same", -92)
    ]


def test_month_end_uses_latest_snapshot_even_when_value_is_null(spark):
    snapshots = ((datetime(2023, 1, 30), 10), (JANUARY, None), (FEBRUARY, 7))
    rows = [
        dict(dvdid=1, snapshot_ts=snapshot_ts, dvdquantitylost=lost)
        for snapshot_ts, lost in snapshots
    ]
    fact_df = inventory_month_end(
        create_raw_table(spark, "dvd_history", *rows), *create_lookup_tables(spark)
    )
    assert_same_rows(
        fact_df.select("monthid", "dvdtotallost"), [(202301, None), (202302, 7)]
    )


def test_review_fact_uses_review_month_and_report_filters_by_member(spark):
    reviews = (
        (1, 5, JANUARY),
        (1, 1, FEBRUARY),
        (2, 3, FEBRUARY),
        (2, 4, datetime(2019, 6, 1)),
    )
    rows = [
        dict(memberid=member_id, dvdid=1, starvalue=stars, reviewdate=day)
        for member_id, stars, day in reviews
    ]
    genre_df, _ = create_lookup_tables(spark)
    fact_df = fact_review(
        create_raw_table(spark, "dvdreview", *rows),
        create_raw_table(spark, "dvd", dict(dvdid=1, genreid=1)),
        genre_df,
    )
    assert_same_rows(
        fact_df.filter("memberid = 1"), [(1, 1, 202301, 5), (1, 1, 202302, 1)]
    )
    members_df = spark.range(3).toDF("memberid")
    months_df = CALENDAR.months(spark)
    report_df = dashboard.member_genre_ratings(
        fact_df, members_df, genre_df, months_df, 2, years=(2019, 2022)
    )
    assert collect_rows(report_df) == [(2, 2019, "Jun", None, 4)]
