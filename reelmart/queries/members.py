"""Member analytics queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelmart.queries.inputs import Inputs
from reelmart.queries.schedule import RUN_DATE
from reelmart.reports import cohorts, dashboard, members
from reelmart.sources.workspace import new_table


def member_value_by_state(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Sum member value from the member fact table by state name, for the dashboard map.

    Because of the fact table's grain, each member is weighted by rental count times payment count.
    """
    inputs = Inputs(spark, data_dir, run_date)
    return dashboard.member_value_by_state(inputs.member_fact_rollup, inputs["states"])


def top_members_by_discount(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Rank the top ten members by total discount in the member fact table.

    The house account is excluded after ranking, so the ranks may have a gap.
    """
    inputs = Inputs(spark, data_dir, run_date)
    return dashboard.top_members_by_discount(inputs.member_fact_rollup, inputs.members)


def member_star_report(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Aggregate the member fact table by state, plan, payment year and release year."""
    inputs = Inputs(spark, data_dir, run_date)
    return members.member_star_report(
        inputs.member_measures,
        inputs["rental"],
        inputs["dvd"],
        inputs["payment"],
        inputs.plans,
        inputs["states"],
    )


def most_valued_members(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Rank the top 100 members by member value, without weighting by rental or payment count."""
    inputs = Inputs(spark, data_dir)
    return members.most_valued_members(inputs.members, inputs["membership"], run_date)


def state_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the members in each state and rank the states by that count."""
    inputs = Inputs(spark, data_dir)
    return members.state_popularity(inputs.members, inputs["zipcode"], inputs["states"])


def discount_offers(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the member value and the discount available on request for each member with a known plan."""
    inputs = Inputs(spark, data_dir)
    return members.discount_offers(inputs.members, inputs["membership"], run_date)


def discount_tier_outlook(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each member's next discount tier and the number of days until they reach it."""
    inputs = Inputs(spark, data_dir)
    return members.tier_outlook(inputs.members, inputs["membership"], run_date)


def payment_lapses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between paid periods. The member value formula treats these gaps as paid."""
    return members.payment_lapses(Inputs(spark, data_dir)["payment"])


def member_value_backfill(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Backfill each member's value and discount for the last twelve month ends.

    Each month uses the member record as of that month end, so later changes don't affect historical values.
    """
    inputs = Inputs(spark, data_dir)
    monthly_values_df = members.month_end_values(
        inputs.member_history, inputs["membership"], run_date
    )
    return new_table(spark, "member_value_monthly").replace(
        monthly_values_df, partition_by="monthid"
    )


def member_overview(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare each member's computed value with their actual payments, rentals and reviews.

    A large absolute ``paid_minus_value`` means the value formula is inaccurate for that member.
    """
    inputs = Inputs(spark, data_dir)
    return members.member_overview(
        inputs.members,
        inputs["membership"],
        inputs["rental"],
        inputs["payment"],
        inputs["dvdreview"],
        run_date,
    )


def member_cohort_value(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Track renters, payers and cumulative revenue per member for each monthly signup cohort."""
    inputs = Inputs(spark, data_dir)
    return cohorts.cohort_values(
        inputs.members, inputs["rental"], inputs["payment"], run_date
    )


def linked_member_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components, linked by a shared phone number or email.

    This lets a member who signed up again be credited with their earliest signup date.
    """
    return members.linked_accounts(Inputs(spark, data_dir)["member_extract"])
