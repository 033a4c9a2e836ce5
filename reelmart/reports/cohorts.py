"""Cohort analysis of member activity and revenue by signup month."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.numeric import exact_ratio, null_to_zero, round_to_two_places
from reelmart.functions.temporal import month_id
from reelmart.mart.staging import CALENDAR
from reelmart.operators.joins import NO_HOT_KEYS, lookup_join
from reelmart.operators.sets import union_by_name
from reelmart.sources.workspace import materialize

GRAIN = ["cohort_monthid", "monthid"]


def cohort_values(
    members: DataFrame, rental: DataFrame, payment: DataFrame, run_date: date
) -> DataFrame:
    """Return one row per cohort and month from signup through ``run_date``, including inactive months.

    Activity is pre-aggregated to one row per member and month to avoid skew from hot member keys.
    Downstream aggregates have at most one row per pair of calendar months.
    """
    signups = members.select(
        "memberid", month_id("membershipsincedate").alias("cohort_monthid")
    )
    in_date_range = F.col("cohort_monthid").between(
        month_id(F.lit(CALENDAR.start)), month_id(F.lit(run_date))
    )
    cohorts = materialize(signups.filter(in_date_range), "cohorts")

    activity = lookup_join(
        _monthly_activity(rental, payment),
        cohorts,
        "memberid",
        "inner",
        hot=NO_HOT_KEYS,
    )
    totals = activity.groupBy(*GRAIN).agg(
        F.count("rented").alias("renters"),
        F.count_if("paid").alias("payers"),
        F.sum("net").alias("net"),
    )
    cohort_start = F.make_date(
        F.expr("cohort_monthid div 100"), F.col("cohort_monthid") % 100, F.lit(1)
    )
    months = F.sequence(cohort_start, F.lit(run_date), F.expr("INTERVAL 1 MONTH"))
    month_spine = (
        cohorts.groupBy("cohort_monthid")
        .agg(F.count("*").alias("members"))
        .select("*", F.posexplode(months).alias("months_since", "month"))
        .withColumn("monthid", month_id("month"))
    )
    cumulative_revenue = F.sum(null_to_zero("net")).over(
        Window.partitionBy("cohort_monthid").orderBy("monthid")
    )
    return month_spine.join(totals, GRAIN, "left").select(
        *GRAIN,
        F.col("months_since").cast("long"),
        "members",
        null_to_zero("renters").alias("renters"),
        null_to_zero("payers").alias("payers"),
        round_to_two_places(null_to_zero("net")).alias("revenue"),
        round_to_two_places(exact_ratio(cumulative_revenue, "members")).alias(
            "value_per_member"
        ),
    )


def _monthly_activity(rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Return the ``rented`` and ``paid`` flags and the ``net`` amount paid per member and month."""
    requests = rental.select("memberid", month_id("rentalrequestdate").alias("monthid"))
    payments = payment.withColumn("monthid", month_id("amountpaiddate"))
    payments = payments.select(
        "paymentid", "memberid", "monthid", "amountpaid"
    ).distinct()
    return (
        union_by_name([requests.withColumn("rented", F.lit(True)), payments])
        .groupBy("memberid", "monthid")
        .agg(
            F.max("rented").alias("rented"),
            (F.max("amountpaid") > 0).alias("paid"),
            F.sum("amountpaid").alias("net"),
        )
    )
