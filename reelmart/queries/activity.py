"""Jobs that report rental, payment and review activity over time."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.mart.dimensions import dim_date
from reelmart.mart.members import join_member_state
from reelmart.mart.sources import CREDIT, PERSON, ROLE
from reelmart.mart.staging import CALENDAR, stg_date
from reelmart.queries.inputs import Inputs
from reelmart.reports import activity
from reelmart.reports.credits import cast_and_crew
from reelmart.sources.csv_lines import checked_delivery, deduplicate_by_delivery_order
from reelmart.sources.landing import read_archived_lines
from reelmart.sources.workspace import new_table


def daily_activity_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rentals, payments and reviews by calendar day, zero-filling days with no activity."""
    inputs = Inputs(spark, data_dir)
    dates_df = dim_date(stg_date(CALENDAR.days(spark)))
    return activity.daily_activity(
        dates_df, inputs["rental"], inputs["payment"], inputs["dvdreview"]
    )


def genre_popularity_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genres by rental count within each month, with distinct renter counts and review metrics."""
    inputs = Inputs(spark, data_dir)
    return activity.genre_popularity(
        inputs["rental"], inputs["dvdreview"], inputs["dvd"], inputs["genre"]
    )


def monthly_revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and cumulative revenue by member home state, net of refunds."""
    inputs = Inputs(spark, data_dir)
    member_states_df = join_member_state(
        inputs.members, inputs["zipcode"], inputs["states"]
    )
    return activity.monthly_revenue(inputs["payment"], member_states_df)


def rental_member_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each rental to the member version that was valid at request time.

    The as-of join gives the original shipping address, even if the member has since moved.
    """
    inputs = Inputs(spark, data_dir)
    return activity.join_member_as_of(inputs["rental"], inputs.member_history)


def rental_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one denormalized row per rental with names and durations, so users can query without joins."""
    inputs = Inputs(spark, data_dir)
    members_df = activity.member_descriptions(
        inputs.members, inputs.plans, inputs["zipcode"], inputs["states"]
    )
    rentals_df = activity.wide_rentals(inputs["rental"], inputs.catalogue, members_df)
    return new_table(spark, "rental_wide").replace(rentals_df)


def cast_and_crew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rental and rating metrics per person and role in the delivered credits, with additive rental shares."""
    inputs = Inputs(spark, data_dir)
    with checked_delivery(
        read_archived_lines(inputs["landing_lines"]), [CREDIT, PERSON, ROLE]
    ) as delivery:
        people_df = deduplicate_by_delivery_order(delivery.accepted(PERSON), "personid")
        roles_df = deduplicate_by_delivery_order(delivery.accepted(ROLE), "roleid")
        source_dfs = inputs["dvd"], inputs["rental"], inputs["dvdreview"]
        report_df = cast_and_crew(
            delivery.accepted(CREDIT), people_df, roles_df, *source_dfs
        )
        return new_table(spark, "cast_and_crew").replace(report_df)
