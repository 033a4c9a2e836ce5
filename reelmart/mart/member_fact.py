"""Member fact table: value and discount at the grain of member, rental and payment.

A member's measures repeat for every combination of their rentals and payments, so the fact table
is many times larger than its inputs. Reports that only need sums use ``member_fact_rollup``, which
multiplies row counts to avoid the fan-out join.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.temporal import date_id
from reelmart.mart.members import join_member_state, add_member_value
from reelmart.mart.staging import require_calendar_date
from reelmart.operators.joins import CountedHotKeys, HotKeys, fan_out_join, lookup_join
from reelmart.sources.workspace import materialize

FACT_MEMBER_COLUMNS = (
    "memberid",
    "dvdid",
    "stateid",
    "paymentid",
    "membershipid",
    "dateid",
    "membershipcost",
    "membervalue",
    "discount",
)


def member_measures(
    members: DataFrame,
    membership: DataFrame,
    zipcode: DataFrame,
    states: DataFrame,
    run_date: date,
) -> DataFrame:
    """Compute the fact keys and measures for each current member with a known plan and state."""
    require_calendar_date(run_date)
    with_value = add_member_value(
        join_member_state(members, zipcode, states), membership, F.lit(run_date)
    )
    return with_value.select(
        "memberid",
        "stateid",
        "membershipid",
        date_id(F.lit(run_date)).alias("dateid"),
        "membershipcost",
        "membervalue",
        "discount",
    )


def filter_catalogued_rentals(
    rental: DataFrame, dvd: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return the rentals whose DVD is in the catalogue."""
    return lookup_join(rental, dvd.select("dvdid"), "dvdid", "left_semi", hot=hot_keys)


def fact_member(
    measures: DataFrame, rental: DataFrame, dvd: DataFrame, payment: DataFrame
) -> DataFrame:
    """Build one row per member, rental and payment. Duplicate input rows multiply the output.

    Rentals and payments are scanned twice: once for exact key counts to detect skew, then for the join.
    """
    key_counts = materialize(_count_rows_by_join_key(rental, payment), "key-counts")
    dvd_counts = key_counts.filter("memberid IS NULL")
    member_counts = key_counts.filter("dvdid IS NULL")
    hot_dvds = CountedHotKeys(dvd_counts, "dvdid", "left_rows")
    hot_payers = CountedHotKeys(member_counts, "memberid", "right_rows")
    rentals = filter_catalogued_rentals(
        rental.select("memberid", "dvdid"), dvd, hot_dvds
    )
    payments = lookup_join(
        payment.select("memberid", "paymentid"),
        measures,
        "memberid",
        "inner",
        hot=hot_payers,
    )
    return fan_out_join(rentals, payments, "memberid", member_counts).select(
        *FACT_MEMBER_COLUMNS
    )


def _count_rows_by_join_key(rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Count rentals (``left_rows``) and payments (``right_rows``) per member and, separately, per DVD."""
    join_keys = rental.select("memberid", "dvdid").union(
        payment.selectExpr("memberid", "NULL")
    )
    return join_keys.groupingSets([["memberid"], ["dvdid"]], "memberid", "dvdid").agg(
        F.count("dvdid").alias("left_rows"),
        F.count_if(F.isnull("dvdid")).alias("right_rows"),
    )


def count_rows_by_member(
    rental: DataFrame, dvd: DataFrame, payment: DataFrame
) -> DataFrame:
    """Count ``rental_rows`` (catalogued DVDs only) and ``payment_rows`` for each member in either table."""
    catalogued_dvds = dvd.select("dvdid", F.lit("rental").alias("kind"))
    rentals = lookup_join(
        rental.select("memberid", "dvdid"), catalogued_dvds, "dvdid"
    ).select("memberid", "kind")
    return (
        rentals.union(payment.select("memberid", F.lit("payment")))
        .groupBy("memberid")
        .agg(
            F.count_if(F.col("kind") == "rental").alias("rental_rows"),
            F.count_if(F.col("kind") == "payment").alias("payment_rows"),
        )
    )


def member_fact_rollup(
    measures: DataFrame, rental: DataFrame, dvd: DataFrame, payment: DataFrame
) -> DataFrame:
    """Compute the fact table's totals per member, with the row count as ``fact_rows``."""
    pair_count = F.col("rental_rows") * F.col("payment_rows")
    return (
        measures.join(count_rows_by_member(rental, dvd, payment), "memberid")
        .filter(pair_count > 0)
        .select(
            "memberid",
            "stateid",
            "membershipid",
            pair_count.alias("fact_rows"),
            (F.col("membervalue") * pair_count).alias("membervalue"),
            (F.col("discount") * pair_count).alias("discount"),
        )
    )
