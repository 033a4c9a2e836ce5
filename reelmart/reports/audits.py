"""Audits of data that the warehouse load rules exclude or leave stale."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.columns import any_of, differs
from reelmart.functions.numeric import null_to_zero
from reelmart.functions.temporal import date_of, days_between, month_id
from reelmart.mart.member_fact import count_rows_by_member
from reelmart.mart.members import MEMBER_SCD_CONFIG, get_current_members, drop_password
from reelmart.mart.sources import DVD
from reelmart.operators.incremental import join_old_and_new
from reelmart.operators.joins import lookup_or_null_key
from reelmart.operators.snapshots import get_latest_rows


def late_reviews(reviews: DataFrame) -> DataFrame:
    """Count reviews per arrival date that are older than the high-water mark of previous days.

    The high-water mark is a running maximum over one row per calendar day, which also bounds
    the broadcast size. The reviews are scanned twice and never shuffled.
    """
    arrivals = reviews.select(date_of("arrived_at").alias("arrival_date"), "reviewdate")
    prior_days_window = Window.orderBy("arrival_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    high_water_marks = (
        arrivals.groupBy("arrival_date")
        .agg(F.max("reviewdate").alias("newest"))
        .select(
            "arrival_date",
            F.max("newest").over(prior_days_window).alias("high_water_mark"),
        )
    )
    review_date = F.col("reviewdate")
    high_water_mark = F.col("high_water_mark")
    return (
        arrivals.join(F.broadcast(high_water_marks), "arrival_date")
        .groupBy("arrival_date", "high_water_mark")
        .agg(
            F.count("*").alias("arrived"),
            F.count_if(review_date.isNull()).alias("undated"),
            F.count_if(review_date < high_water_mark).alias("behind_mark"),
            F.count_if(review_date == high_water_mark).alias("at_mark"),
            F.max(days_between(review_date, "arrival_date")).alias("max_delay_days"),
        )
    )


def unrented_reviews(reviews: DataFrame, rental: DataFrame) -> DataFrame:
    """Count reviews per month whose author had not requested the DVD by the review date.

    Both sides are pre-aggregated by member and DVD so that hot keys do not skew the join.
    """
    join_keys = ["memberid", "dvdid"]
    review_counts = reviews.groupBy(*join_keys, date_of("reviewdate").alias("day")).agg(
        F.count("*").alias("rows")
    )
    rental_stats = rental.groupBy(*join_keys).agg(
        F.count("*").alias("rentals"),
        F.min(date_of("rentalrequestdate")).alias("first_request"),
    )
    conditions = {
        "reviews": F.lit(True),
        "never_rented": F.isnull("rentals"),
        "rented_later": F.col("first_request") > F.col("day"),
    }
    return (
        review_counts.join(rental_stats, join_keys, "left")
        .groupBy(month_id("day").alias("monthid"))
        .agg(
            *[
                null_to_zero(F.sum(F.when(cond, F.col("rows")))).alias(name)
                for name, cond in conditions.items()
            ]
        )
    )


def member_changes(extracts: DataFrame) -> DataFrame:
    """Count members whose value changed since their previous extract, per extract and attribute."""
    distinct_extracts = drop_password(extracts).distinct()
    attributes = [
        name
        for name in distinct_extracts.columns
        if name not in ("memberid", "extracted_at")
    ]
    previous_values = F.lag(F.struct(*attributes)).over(MEMBER_SCD_CONFIG.timeline())
    comparisons = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(name in MEMBER_SCD_CONFIG.tracked).alias("tracked"),
            differs(name, f"before.{name}").alias("differs"),
            F.isnull(name).alias("is_null"),
            F.isnull(f"before.{name}").alias("was_null"),
        )
        for name in attributes
    ]
    return (
        distinct_extracts.withColumn("before", previous_values)
        .filter(F.col("before") != F.struct(*attributes))
        .select("extracted_at", F.inline(F.array(*comparisons)))
        .filter("differs")
        .groupBy("extracted_at", "column_name", "tracked")
        .agg(
            F.count("*").alias("changed"),
            F.count_if("is_null").alias("to_null"),
            F.count_if("was_null").alias("from_null"),
        )
    )


def untracked_drift(
    extracts: DataFrame, columns: Sequence[str] = ("membershipid", "memberaddressid")
) -> DataFrame:
    """Return members whose current SCD version and latest extract differ in untracked columns."""
    stored = get_current_members(extracts).select(
        "memberid",
        "valid_from",
        *[F.col(name).alias(f"stored_{name}") for name in columns],
    )
    source = get_latest_rows(extracts, ["memberid"], "extracted_at").select(
        "memberid",
        F.col("extracted_at").alias("last_seen"),
        *[F.col(name).alias(f"source_{name}") for name in columns],
    )
    comparison_columns = [
        f"{prefix}_{name}" for name in columns for prefix in ("stored", "source")
    ]
    return (
        stored.join(source, "memberid")
        .filter(any_of(differs(f"stored_{name}", f"source_{name}") for name in columns))
        .select("memberid", "valid_from", "last_seen", *comparison_columns)
    )


def staged_dvd_drift(staged: DataFrame, dvd: DataFrame) -> DataFrame:
    """Return ``withdrawn``, ``not_staged`` and ``stale`` DVDs, with changed columns for stale ones."""
    columns = DVD.schema.names
    changed_columns = [
        F.when(differs(f"old.{name}", f"new.{name}"), name) for name in columns[1:]
    ]
    status = (
        F.when(F.isnull("new"), "withdrawn")
        .when(F.isnull("old"), "not_staged")
        .otherwise("stale")
    )
    return (
        join_old_and_new(staged, dvd.select(*columns), ["dvdid"])
        .filter(differs("old", "new"))
        .select(
            "dvdid",
            status.alias("status"),
            F.when(status == "stale", F.concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
            (F.col("new.dvdquantityonhand") - F.col("old.dvdquantityonhand")).alias(
                "onhand_change"
            ),
        )
    )


def member_fact_coverage(
    members: DataFrame,
    rental: DataFrame,
    dvd: DataFrame,
    payment: DataFrame,
    membership: DataFrame,
    zipcode: DataFrame,
    states: DataFrame,
) -> DataFrame:
    """Return the member fact row count, or the first exclusion reason, for every member ID seen."""
    member_keys = members.select(
        "memberid", "membershipid", "memberaddressid", F.lit(True).alias("known")
    )
    for dimension, key in (
        (membership.select("membershipid"), "membershipid"),
        (
            zipcode.select(F.col("zipcodeid").alias("memberaddressid"), "stateid"),
            "memberaddressid",
        ),
        (states.select("stateid"), "stateid"),
    ):
        member_keys = lookup_or_null_key(member_keys, dimension, key)
    rental_count = null_to_zero("rental_rows")
    payment_count = null_to_zero("payment_rows")
    status = (
        F.when(F.isnull("known"), "no_member")
        .when(F.isnull("membershipid"), "no_plan")
        .when(F.isnull("memberaddressid"), "no_zipcode")
        .when(F.isnull("stateid"), "no_state")
        .when(rental_count == 0, "no_rental")
        .when(payment_count == 0, "no_payment")
        .otherwise("included")
    )
    return member_keys.join(
        count_rows_by_member(rental, dvd, payment), "memberid", "full"
    ).select(
        "memberid",
        status.alias("status"),
        rental_count.alias("rental_rows"),
        payment_count.alias("payment_rows"),
        F.when(status == "included", rental_count * payment_count)
        .otherwise(0)
        .alias("fact_rows"),
    )
