"""Review fact table: average star rating per member, genre and month.

The average is derived from additive measures, so the same model supports full rebuilds,
restatements for late-arriving reviews and streaming.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.numeric import exact_ratio, round_to_two_places
from reelmart.functions.temporal import month_id
from reelmart.mart.staging import CALENDAR
from reelmart.operators.joins import HotKeys, lookup_join

GRAIN = ("memberid", "genreid", "monthid")
MEASURE_COLUMNS = ("reviews", "star_sum", "star_count")


def get_dvd_genres(dvd: DataFrame, genre: DataFrame) -> DataFrame:
    """Return ``dvdid`` and ``genreid`` for DVDs with a known genre."""
    return lookup_join(
        dvd.select("dvdid", "genreid"), genre.select("genreid"), "genreid", "left_semi"
    )


def add_genre_and_month(
    events: DataFrame,
    timestamp_col: str,
    dvd: DataFrame,
    genre: DataFrame,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add ``genreid`` and ``monthid``, keeping only events in the calendar range with a known genre."""
    with_month = events.filter(CALENDAR.covers(timestamp_col)).withColumn(
        "monthid", month_id(timestamp_col)
    )
    return lookup_join(
        with_month, get_dvd_genres(dvd, genre), "dvdid", "inner", hot=hot_keys
    )


def aggregate_reviews(
    reviews: DataFrame, dvd: DataFrame, genre: DataFrame
) -> DataFrame:
    """Compute ``MEASURE_COLUMNS`` at the fact grain. Duplicates and out-of-range ratings are included."""
    star_ratings = reviews.select("memberid", "dvdid", "starvalue", "reviewdate")
    return (
        add_genre_and_month(star_ratings, "reviewdate", dvd, genre)
        .groupBy(*GRAIN)
        .agg(
            F.count("*").alias("reviews"),
            F.sum("starvalue").alias("star_sum"),
            F.count("starvalue").alias("star_count"),
        )
    )


def avg_rating() -> Column:
    """Return the average star rating of an aggregated row, or null if none of its reviews has a rating."""
    return round_to_two_places(exact_ratio("star_sum", "star_count")).alias(
        "avg_rating"
    )


def add_totals(stored: DataFrame, more: DataFrame) -> DataFrame:
    """Sum two sets of review aggregates and recompute the average rating."""
    combined = stored.select(*GRAIN, *MEASURE_COLUMNS).unionByName(more)
    totals = combined.groupBy(*GRAIN).agg(
        *[F.sum(measure).alias(measure) for measure in MEASURE_COLUMNS]
    )
    return totals.select("*", avg_rating())


def fact_review(reviews: DataFrame, dvd: DataFrame, genre: DataFrame) -> DataFrame:
    """Build the full review fact table. Each review contributes only to its own month."""
    return aggregate_reviews(reviews, dvd, genre).select(*GRAIN, avg_rating())
