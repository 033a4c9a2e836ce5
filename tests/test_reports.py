"""Test reports and audits on a small dataset against manually calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from reelmart.cli import main
from reelmart.queries import get_all_jobs, members
from tests.support import assert_same_rows, write_raw_tables

MAY, JUNE, JULY = (datetime(2023, month, 1) for month in (5, 6, 7))


def member(
    memberid, first_name, last_name, membershipid, member_since, extracted_at=MAY
):
    profile = dict(
        memberfirstname=first_name, memberlastname=last_name, memberaddressid=1
    )
    return dict(
        memberid=memberid,
        **profile,
        membershipid=membershipid,
        membershipsincedate=member_since,
        extracted_at=extracted_at,
    )


def make_stock_row(dvdid, on_hand, on_rent, lost, **extra):
    return dict(
        dvdid=dvdid,
        dvdquantityonhand=on_hand,
        dvdquantityonrent=on_rent,
        dvdquantitylost=lost,
        **extra,
    )


def review(memberid, dvdid, stars, review_date, arrived_at):
    return dict(
        memberid=memberid,
        dvdid=dvdid,
        starvalue=stars,
        reviewdate=review_date,
        arrived_at=arrived_at,
    )


def payment(paymentid, memberid, amount, paid_date, paid_until):
    dates = dict(amountpaiddate=paid_date, amountpaiduntildate=paid_until)
    return dict(paymentid=paymentid, memberid=memberid, amountpaid=amount, **dates)


LOOKUP_TABLES = dict(
    genre=[dict(genreid=1, genrename="Drama")],
    rating=[dict(ratingid=1, ratingname="G")],
    states=[dict(stateid=1, statename="North")],
    zipcode=[dict(zipcodeid=1, stateid=1, cityid=1)],
    membership=[
        dict(membershipid=1, memmbershiptype="Basic", membershipmonthlyprice=30),
        dict(membershipid=2, memmbershiptype="Plus", membershipmonthlyprice=150),
    ],
)
# Landing files for one delivery, with synthetic data quality errors.
FILES = {
    "city/c.csv": ["h", "1,A", "1,B"],
    "genre/g.csv": ["h", "1,Drama", "1," + "x" * 257],
    "role/r.csv": ["1,Actor", "2,Director"],
    "movieperson/p.csv": ["h", "1,Old,Name,,", "1,Ida,Lee,,"],
    "moviepersonrole/c.csv": ["h", "1,1,10", "1,1,10", "1,1,20", "5,2,10", "1,2,99"],
    "rentalqueue/q.csv": ["1,20,,1", "3,20,,1", "3,20,,2", "8,20,,1", "1,10,,2"],
    "payment/p.csv": ["h", "7,8,20,,"],
}


@pytest.fixture(scope="module")
def business(tmp_path_factory):
    """Write the raw tables for a two-member dataset.

    Member 1 joined on 1 May at a daily rate of 1. Member 3 joined on 1 June at a daily rate of 5
    and later changed plan.
    """
    dvd_attrs = dict(genreid=1, ratingid=1, arrived_at=MAY)
    return write_raw_tables(
        tmp_path_factory.mktemp("business"),
        **LOOKUP_TABLES,
        member_extract=[
            member(1, "Ann", "Ash", 1, MAY),
            member(1, "Ann", "Oak", 1, MAY, JULY),
            member(3, "Bob", "Elm", 2, JUNE, JUNE),
            member(3, "Bob", "Elm", 1, JUNE, JULY),
        ],
        dvd=[
            make_stock_row(10, 8, 2, 3, **dvd_attrs),
            make_stock_row(20, 2, 2, 0, **dvd_attrs),
        ],
        dvd_history=[
            make_stock_row(10, 10, 1, 1, snapshot_ts=MAY),
            make_stock_row(10, 10, 9, 1, snapshot_ts=JUNE),
            make_stock_row(10, 10, 2, 3, snapshot_ts=datetime(2023, 6, 30)),
            make_stock_row(20, 2, 2, 0, snapshot_ts=JUNE),
        ],
        rental=[
            dict(
                rentalid=rentalid,
                memberid=memberid,
                dvdid=dvdid,
                rentalrequestdate=request_date,
            )
            for rentalid, memberid, dvdid, request_date in (
                (1, 1, 10, MAY),
                (1, 1, 10, MAY),
                (2, 1, 20, JULY),
                (3, 3, 99, JULY),
            )
        ],
        payment=[
            payment(1, 1, 20, MAY, JUNE),
            payment(2, 1, 25, JULY, datetime(2023, 8, 1)),
        ],
        dvdreview=[
            review(1, 10, 5, JUNE, JUNE),
            review(1, 20, 2, MAY, JULY),
            review(3, 10, 4, JULY, JULY),
        ],
        landing_lines=[
            dict(file_path=path, line_no=line_no, line_text=text)
            for path, lines in FILES.items()
            for line_no, text in enumerate(lines, start=1)
        ],
    )


RUN_TIME = datetime(2023, 7, 31, 23, 59, 59)
NO_CONTACT = (None, None, 1, None, None)

EXPECTED_ROWS = {
    "stg_member": [
        (1, "Ann", "Ash", *NO_CONTACT, 1, MAY, MAY, JULY, RUN_TIME, "N"),
        (1, "Ann", "Oak", *NO_CONTACT, 1, MAY, JULY, None, RUN_TIME, "Y"),
        (3, "Bob", "Elm", *NO_CONTACT, 2, JUNE, JUNE, None, RUN_TIME, "Y"),
    ],
    "discount_tier_outlook": [(1, 91, 0, 109, 3)],
    "payment_lapses": [(1, date(2023, 6, 2), date(2023, 6, 30), 29)],
    "member_value_backfill": [
        (202305, 1, 1, 30, 0),
        (202306, 1, 1, 60, 0),
        (202307, 1, 1, 91, 0),
        (202306, 3, 2, 145, None),
        (202307, 3, 2, 300, Decimal("37.5")),
    ],
    "member_cohort_value": [
        (202305, 202305, 0, 1, 1, 1, 20, 20),
        (202305, 202306, 1, 1, 0, 0, 0, 20),
        (202305, 202307, 2, 1, 1, 1, 25, 45),
        (202306, 202306, 0, 1, 0, 0, 0, 0),
        (202306, 202307, 1, 1, 1, 0, 0, 0),
    ],
    "cast_and_crew_report": [
        (1, 1, "Ida", "Lee", "Actor", 2, 2, 1.5, 3, Decimal("3.67")),
        (5, 2, None, None, "Director", 1, 1, 0.5, 2, Decimal("4.5")),
    ],
    "inventory_star_report": [("Drama", "G", 202305, 2, 14, 4, 3, 60)],
    "review_star_report": [("Drama", 2023, 2023, 3, 2, Decimal("3.67"))],
    "member_star_report": [("North", "Basic", 2023, None, 6, 1, 6 * 91, 0)],
    "overstocked_dvds": [(10, 2, 80, 10)],
    "dvds_lost_per_month": [(202305, 1, 1), (202306, 2, 1)],
    "queue_shortfall": [(20, 3, 3, None, 2, 1)],
    "unrented_review_audit": [(202305, 1, 0, 1), (202306, 1, 0, 0), (202307, 1, 1, 0)],
    "late_review_audit": [
        (JUNE.date(), None, 1, 0, 0, 0, 0),
        (JULY.date(), JUNE, 2, 0, 1, 0, 61),
    ],
    "member_change_summary": [
        (JULY, "memberlastname", True, 1, 0, 0),
        (JULY, "membershipid", False, 1, 0, 0),
    ],
    "member_untracked_drift": [(3, JUNE, JULY, 2, 1, 1, 1)],
    "staged_dvd_drift": [
        (
            10,
            "stale",
            "genreid,ratingid,dvdquantityonhand,dvdquantityonrent,dvdquantitylost",
            -2,
        ),
        (20, "stale", "genreid,ratingid", 0),
    ],
    "fact_member_coverage": [(1, "included", 3, 2, 6), (3, "no_rental", 0, 0, 0)],
}


@pytest.mark.parametrize("job", EXPECTED_ROWS)
def test_job_returns_expected_rows(spark, business, job):
    assert_same_rows(
        get_all_jobs()[job](spark, str(business.folder)), EXPECTED_ROWS[job]
    )


@pytest.mark.parametrize(
    ("job", "failing"),
    [
        (
            "check_file_only_tables",
            [
                ("city", "cityid_unique"),
                ("movieperson", "personid_unique"),
                ("moviepersonrole", "personid_known"),
                ("moviepersonrole", "dvdid_known"),
                ("rentalqueue", "memberid_known"),
            ],
        ),
        (
            "check_delivered_keys",
            [
                ("genre", "genreid_unique"),
                ("genre", "genrename_fits"),
                ("payment_history", "memberid_known"),
            ],
        ),
    ],
)
def test_each_injected_error_causes_one_check_violation(spark, business, job, failing):
    _, rows = business.run(spark, get_all_jobs()[job])
    assert_same_rows(
        [row[:3] for row in rows if not row[3]], [(*check, 1) for check in failing]
    )


def test_top_members_excludes_house_account_after_top_ten_limit(spark, tmp_path):
    member_ids = range(1, 12)
    member_since = datetime(2020, 1, 1)
    tables = write_raw_tables(
        tmp_path,
        **LOOKUP_TABLES,
        member_extract=[
            member(i, "House", "Account", 1, member_since) for i in member_ids
        ],
        dvd=[dict(dvdid=1, arrived_at=MAY)],
        rental=[
            dict(rentalid=100 * i + n, memberid=i, dvdid=1)
            for i in member_ids
            for n in range(12 - i)
        ],
        payment=[dict(paymentid=i, memberid=i) for i in member_ids],
    )
    _, rows = tables.run(spark, members.top_members_by_discount)
    assert_same_rows(
        rows,
        [
            (i, i, "House", "Account", (12 - i) * Decimal("7.5"))
            for i in member_ids[:10]
            if i != 2
        ],
    )


def test_member_genre_ratings_filters_by_member_and_year_range(spark, business, folder):
    def run_ratings_job(output_name, *options):
        output_path = (folder / output_name).path
        main(
            [
                "run",
                "member_genre_ratings",
                "--tables",
                str(business.folder),
                "--output",
                output_path,
                *options,
            ]
        )
        return spark.read.parquet(output_path)

    assert_same_rows(
        run_ratings_job("bob", "--member", "3", "--years", "2023", "2023"),
        [(3, 2023, "Jul", "Drama", 4)],
    )
    assert run_ratings_job("earlier", "--years", "2015", "2022").isEmpty()


@pytest.mark.parametrize("job", ["fact_member", "mart_daily_refresh"])
@pytest.mark.parametrize("run_date", [date(2015, 1, 1), date(2031, 1, 2)])
def test_rejects_run_date_outside_calendar(spark, business, job, run_date):
    with pytest.raises(ValueError, match="outside the calendar"):
        get_all_jobs()[job](spark, str(business.folder), run_date)
