"""Rating analytics queries."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.mart.staging import CALENDAR
from reelmart.queries.inputs import Inputs
from reelmart.reports import dashboard, ratings


def member_genre_ratings(
    spark: SparkSession,
    data_dir: str,
    memberid: int | None = None,
    years: tuple[int, int] = (CALENDAR.first_year, CALENDAR.last_year),
) -> DataFrame:
    """Return monthly ratings by genre name for each known member, optionally filtered to ``memberid``."""
    inputs = Inputs(spark, data_dir)
    member_ids_df = inputs["member_extract"].select("memberid").distinct()
    return dashboard.member_genre_ratings(
        inputs.fact_review,
        member_ids_df,
        inputs["genre"],
        CALENDAR.months(spark),
        memberid,
        years,
    )


def review_star_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the review fact table by genre name, review year and signup year."""
    inputs = Inputs(spark, data_dir)
    return ratings.review_star_report(
        inputs.fact_review, inputs.members, inputs["genre"], CALENDAR.months(spark)
    )


def member_genre_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the all-time average star rating per member and genre."""
    inputs = Inputs(spark, data_dir)
    return ratings.member_genre_average(inputs["dvdreview"], inputs["dvd"])


def preferred_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's highest-rated genre, for campaign targeting."""
    inputs = Inputs(spark, data_dir)
    return ratings.preferred_genre(inputs["dvdreview"], inputs["dvd"])


def genre_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the three top-rated DVDs in each member's preferred genre.

    Only in-stock DVDs that the member has not rented or reviewed are eligible.
    """
    inputs = Inputs(spark, data_dir)
    return ratings.genre_recommendations(
        inputs["dvdreview"], inputs["dvd"], inputs["rental"]
    )
