"""Declarative data quality checks for the rental data."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.temporal import timestamp_literal
from reelmart.mart.sources import DELETION, LOOKUPS, STOCK_COUNTS
from reelmart.operators import quality
from reelmart.operators.quality import Check, RowCheck, Tables
from reelmart.operators.sets import union_by_name

# The only valid amounts for a membership payment.
MEMBERSHIP_FEES = (20, 25)

STAR_VALUES = (1, 2, 3, 4, 5)

UNIQUE_KEYS = {
    "dvd": ("dvdid",),
    "rental": ("rentalid",),
    "payment": ("paymentid",),
    "dvdreview": ("memberid", "dvdid"),
}

# (child table, foreign key column, parent table). The parent's key is its first column.
RELATIONSHIPS = (
    ("dvd", "genreid", "genre"),
    ("dvd", "ratingid", "rating"),
    ("dvdreview", "dvdid", "dvd"),
    ("dvdreview", "memberid", "member_extract"),
    ("rental", "dvdid", "dvd"),
    ("rental", "memberid", "member_extract"),
    ("payment", "memberid", "member_extract"),
    ("member_extract", "membershipid", "membership"),
    ("member_extract", "memberaddressid", "zipcode"),
    ("zipcode", "stateid", "states"),
)

REQUIRED_TEXT = (
    ("dvd", "dvdtitle"),
    ("member_extract", "memberaddres"),
    ("member_extract", "memberemail"),
)
REQUIRED_VALUES = (
    *REQUIRED_TEXT,
    ("payment", "amountpaid"),
    ("rental", "rentalrequestdate"),
)

# Declared maximum lengths of text columns, in code points.
TEXT_WIDTHS = (
    ("dvd", "dvdtitle", 256),
    ("dvdreview", "reviewcomment", 256),
    ("member_extract", "memberfirstname", 256),
    ("member_extract", "memberlastname", 256),
    ("member_extract", "memberinitial", 20),
    ("member_extract", "memberaddres", 256),
    ("member_extract", "memberemail", 256),
)


def is_invalid_fee() -> Column:
    """Flag payments whose amount does not match a membership fee to the cent. Nulls pass."""
    return quality.is_not_in("amountpaid", MEMBERSHIP_FEES)


def dvd_range_checks(table: str, run_time: datetime) -> list[RowCheck]:
    """Return checks that each DVD is in stock and its theater release is not after ``run_time``."""
    detail_cols = {
        name: F.col(name) for name in ("dvdquantityonhand", "theaterreleasedate")
    }
    is_out_of_stock = quality.is_out_of_range(
        "dvdquantityonhand", low=0, inclusive=False
    )
    is_future_release = quality.is_out_of_range(
        "theaterreleasedate", high=timestamp_literal(run_time)
    )
    return [
        RowCheck(
            table, "onhand_positive", is_out_of_stock, "dvdquantityonhand", detail_cols
        ),
        RowCheck(
            table,
            "theater_date_not_future",
            is_future_release,
            "theaterreleasedate",
            detail_cols,
        ),
    ]


def staging_checks(run_time: datetime) -> list[Check]:
    """Return the nine checks applied to the staging layer on every daily run."""
    return [
        quality.unique_check("stg_dvd", "dvdid"),
        RowCheck("stg_dvd", "dvdid_not_null", quality.is_missing("dvdid")),
        RowCheck("stg_dvd", "dvdtitle_not_empty", quality.is_blank("dvdtitle")),
        *dvd_range_checks("stg_dvd", run_time),
        RowCheck("stg_dvd", "stock_not_negative", quality.has_negative(STOCK_COUNTS)),
        RowCheck("stg_member", "memberid_not_null", quality.is_missing("memberid")),
        RowCheck(
            "stg_member", "memberaddres_not_empty", quality.is_blank("memberaddres")
        ),
        RowCheck("stg_payment", "membership_cost", is_invalid_fee()),
    ]


def file_only_checks() -> list[Check]:
    """Return key and length checks for the five file-based tables that have no downstream model."""
    length_limits = (
        ("city", "cityname", 100),
        ("role", "rolename", 256),
        ("movieperson", "personfirstname", 256),
        ("movieperson", "personlastname", 256),
        ("movieperson", "personinitial", 256),
    )
    return [
        quality.unique_check("city", "cityid"),
        quality.unique_check("role", "roleid"),
        quality.unique_check("movieperson", "personid"),
        quality.foreign_key_check("zipcode", "cityid", "city"),
        quality.foreign_key_check("moviepersonrole", "personid", "movieperson"),
        quality.foreign_key_check("moviepersonrole", "roleid", "role"),
        quality.foreign_key_check("moviepersonrole", "dvdid", "dvd"),
        quality.foreign_key_check("rentalqueue", "memberid", "member_extract"),
        quality.foreign_key_check("rentalqueue", "dvdid", "dvd"),
        *[_fits(*limit) for limit in length_limits],
    ]


def lookup_checks() -> list[Check]:
    """Return key and length checks for the five lookup tables, as their landed files enforce neither."""
    text_columns = (
        ("genre", "genrename"),
        ("membership", "memmbershiptype"),
        ("rating", "ratingname"),
        ("rating", "ratingdescription"),
        ("state", "statename"),
    )
    key_checks = [
        quality.unique_check(source.name, source.schema.names[0]) for source in LOOKUPS
    ]
    return key_checks + [_fits(table, column, 256) for table, column in text_columns]


def payment_history_checks() -> list[Check]:
    """Return key checks for the payment history. A payment may be missing if it is logged as deleted."""

    def find_missing_payments(tables: Tables) -> DataFrame:
        history_df = tables["payment_history"]
        known_payments_df = union_by_name(
            [tables["payment"], history_df.filter(F.col("changetype") == DELETION)]
        )
        return quality.find_orphan_keys(
            history_df, "paymentid", known_payments_df, "paymentid"
        )

    return [
        quality.unique_check("payment_history", "paymenthistoryid"),
        quality.foreign_key_check("payment_history", "memberid", "member_extract"),
        quality.TableCheck("payment_history", "paymentid_known", find_missing_payments),
    ]


def _fits(table: str, column: str, max_length: int) -> RowCheck:
    return RowCheck(table, f"{column}_fits", quality.is_longer_than(column, max_length))


def missing_value_checks() -> list[RowCheck]:
    """Return checks that required columns are not null and required text is not blank."""
    null_checks = [
        RowCheck(table, "not_null", quality.is_missing(column), column)
        for table, column in REQUIRED_VALUES
    ]
    blank_checks = [
        RowCheck(table, "not_empty", quality.is_blank(column), column)
        for table, column in REQUIRED_TEXT
    ]
    return null_checks + blank_checks


def width_checks() -> list[RowCheck]:
    """Return checks that text does not exceed its column's declared maximum length."""
    return [
        RowCheck(
            table,
            "max_length",
            quality.is_longer_than(column, max_length),
            column,
            {
                "max_length": F.lit(max_length).cast("long"),
                "actual_length": F.length(column).cast("long"),
            },
        )
        for table, column, max_length in TEXT_WIDTHS
    ]


def not_before(table: str, column: str, bound_col: str) -> RowCheck:
    """Return a project-defined check that ``column`` is not earlier than ``bound_col``. Nulls pass."""
    detail_cols = {"checked_value": F.col(column), "bound_value": F.col(bound_col)}
    return RowCheck(
        table, "not_before", F.col(column) < F.col(bound_col), column, detail_cols
    )


def chronology_checks() -> list[RowCheck]:
    """Return checks that rental, payment and release dates are in chronological order."""
    return [
        not_before("rental", "rentalshippeddate", "rentalrequestdate"),
        not_before("rental", "rentalreturneddate", "rentalshippeddate"),
        not_before("payment", "amountpaiduntildate", "amountpaiddate"),
        not_before("dvd", "dvdreleasedate", "theaterreleasedate"),
    ]


def duplicate_key_report(tables: Tables) -> DataFrame:
    """Report duplicate values of the ``UNIQUE_KEYS``, joining composite key parts with ``-``."""
    return union_by_name(
        quality.find_duplicate_keys(tables[table], keys).select(
            F.lit(table).alias("table_name"),
            F.concat_ws("-", *keys).alias("key_value"),
            "occurrences",
        )
        for table, keys in UNIQUE_KEYS.items()
    )


def orphan_key_report(tables: Tables) -> DataFrame:
    """Report foreign key values in ``RELATIONSHIPS`` that have no matching parent row."""
    return union_by_name(
        quality.find_orphan_keys(
            tables[child], column, tables[parent], tables[parent].columns[0]
        ).select(
            F.lit(child).alias("child_table"),
            F.lit(column).alias("child_column"),
            F.col(column).alias("missing_id"),
            F.col("occurrences").alias("orphan_rows"),
        )
        for child, column, parent in RELATIONSHIPS
    )
