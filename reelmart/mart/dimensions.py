"""Dimension models. Dimensions not defined here publish their staging table unchanged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.numeric import null_to_zero
from reelmart.functions.text import default_if_empty, initials
from reelmart.operators.joins import lookup_or_null_key

# Placeholder shown in reports when a member has no address.
DEFAULT_ADDRESS = "1 Null Road"

# Defined as SQL expressions because the date dimension is a view and the catalog stores its query text.
DIM_DATE_COLUMNS = (
    "year(fulldate) * 10000L + month(fulldate) * 100 + day(fulldate) AS dateid",
    "fulldate",
    "year(fulldate) * 100L + month(fulldate) AS monthid",
    "day",
    "month",
    "quarter",
    "year",
)


def dim_date(stg_date: DataFrame) -> DataFrame:
    """Build the date dimension with its ``dateid`` and ``monthid`` keys."""
    return stg_date.selectExpr(*DIM_DATE_COLUMNS)


def dim_members(stg_member: DataFrame) -> DataFrame:
    """Build the SCD2 member dimension, adding initials and defaults for a missing address or phone."""
    return stg_member.select(
        "memberid",
        "memberfirstname",
        "memberlastname",
        initials("memberfirstname", "memberlastname").alias("memberinitials"),
        default_if_empty("memberaddres", DEFAULT_ADDRESS).alias("memberaddress"),
        null_to_zero("memberphone").alias("memberphone"),
        "memberemail",
        "membershipsincedate",
        F.col("current_flag").alias("currentflag"),
        F.col("ingestion_timestamp").alias("effectivetimestamp"),
        "valid_from",
        "valid_to",
    )


def dim_membership(stg_membership: DataFrame) -> DataFrame:
    """Build the membership dimension with each plan's ID and name."""
    return stg_membership.select(
        "membershipid", F.col("memmbershiptype").alias("membershiptype")
    )


def dvd_catalogue(dvd: DataFrame, genre: DataFrame, stg_rating: DataFrame) -> DataFrame:
    """Enrich each DVD with its genre and age rating. Unmatched lookups yield nulls, including the ID."""
    with_genre = lookup_or_null_key(dvd, genre, "genreid")
    return lookup_or_null_key(with_genre, stg_rating, "ratingid").select(
        "dvdid",
        "dvdtitle",
        "genreid",
        "genrename",
        "ratingid",
        "ratingname",
        "ratingdescription",
    )
