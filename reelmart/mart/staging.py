"""Staging models that lightly clean raw rows and add keys and ingestion timestamps.

Genres, plans, payments and states are staged unchanged, so they need no model.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.columns import surrogate_key
from reelmart.functions.temporal import timestamp_literal
from reelmart.functions.text import remove_chars, yes_no_flag
from reelmart.operators.calendars import Calendar

CALENDAR = Calendar(first_year=2015, last_year=2030)


def require_calendar_date(run_date: date) -> None:
    """Raise ``ValueError`` if the run date is not in the date dimension, as its facts would be orphaned."""
    if not CALENDAR.start < run_date < CALENDAR.end:
        raise ValueError(
            f"{run_date} is outside the calendar, {CALENDAR.first_year} to {CALENDAR.last_year}"
        )


def stg_date(days: DataFrame, after: date = CALENDAR.start) -> DataFrame:
    """Stage dates strictly after the cutoff. ``year`` is a string with thousands separators removed."""
    return days.filter(F.col("date") > after).select(
        F.col("date").alias("fulldate"),
        F.col("day_name_abv").alias("day"),
        F.col("month_name_abv").alias("month"),
        F.col("quarter_num").alias("quarter"),
        remove_chars("year", ",").alias("year"),
    )


def stg_dvd(dvd: DataFrame, timestamp_col: str = "arrived_at") -> DataFrame:
    """Stage catalogue rows, renaming ``timestamp_col`` to ``ingestion_timestamp``."""
    return dvd.withColumnRenamed(timestamp_col, "ingestion_timestamp")


def stg_dvdreview(reviews: DataFrame) -> DataFrame:
    """Prepend ``surrogate_id``, which is shared by all reviews with the same member and DVD."""
    return reviews.select(surrogate_key("memberid", "dvdid").alias("surrogate_id"), "*")


def stg_member(history: DataFrame, run_time: datetime) -> DataFrame:
    """Add the run timestamp and ``current_flag`` (Y for the current version) to every member version."""
    return history.withColumns(
        {
            "ingestion_timestamp": timestamp_literal(run_time),
            "current_flag": yes_no_flag(F.isnull("valid_to")),
        }
    )


def stg_rating(rating: DataFrame) -> DataFrame:
    """Strip the double quotes left in age rating descriptions by loading the CSV without quote handling."""
    return rating.withColumn(
        "ratingdescription", remove_chars("ratingdescription", '"')
    )
