"""Reports on member ratings of genres and DVDs, and DVD recommendations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.numeric import exact_ratio, round_to_two_places
from reelmart.functions.temporal import year_of
from reelmart.operators.joins import NO_HOT_KEYS, HotKeys, lookup_join
from reelmart.operators.ranking import (
    join_ranking_by_position,
    find_first_free_positions,
    add_position_within_group,
    top_n_per_group,
)
from reelmart.operators.star import Dimension, star_query
from reelmart.sources.workspace import materialize


def _to_star_totals(reviews: DataFrame) -> DataFrame:
    """Convert each review to additive measures: ``reviews`` (1 if rated, else 0) and ``stars``."""
    measures = "int(starvalue IS NOT NULL) AS reviews", "starvalue AS stars"
    return reviews.selectExpr("memberid", "dvdid", *measures)


def _mean_ratings(totals: DataFrame, *keys: str) -> DataFrame:
    """Compute the ``reviews`` count and unrounded ``mean`` per key, ignoring unrated reviews."""
    mean = exact_ratio(F.sum("stars"), F.sum("reviews")).alias("mean")
    return (
        totals.filter("reviews > 0")
        .groupBy(*keys)
        .agg(F.sum("reviews").alias("reviews"), mean)
    )


def _mean_genre_ratings(
    totals: DataFrame, dvd: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    genres = dvd.select("dvdid", "genreid").filter(F.isnotnull("genreid"))
    return _mean_ratings(
        lookup_join(totals, genres, "dvdid", "inner", hot=hot_keys),
        "memberid",
        "genreid",
    )


def _ranking_order(tie_breaker: str) -> list[Column]:
    return [F.desc("mean"), F.desc("reviews"), F.asc(tie_breaker)]


def _format_genre_averages(means: DataFrame) -> DataFrame:
    return means.select(
        "memberid", "genreid", "reviews", round_to_two_places("mean").alias("avg_stars")
    )


def member_genre_average(reviews: DataFrame, dvd: DataFrame) -> DataFrame:
    """Return each member's all-time mean rating per genre, averaging reviews rather than monthly means."""
    return _format_genre_averages(_mean_genre_ratings(_to_star_totals(reviews), dvd))


def preferred_genre(reviews: DataFrame, dvd: DataFrame, count: int = 1) -> DataFrame:
    """Return each member's top-rated genres, breaking ties by most reviews, then lowest genre ID."""
    means = _mean_genre_ratings(_to_star_totals(reviews), dvd)
    return _format_genre_averages(
        top_n_per_group(means, ["memberid"], _ranking_order("genreid"), count)
    )


def genre_recommendations(
    reviews: DataFrame, dvd: DataFrame, rental: DataFrame, count: int = 3
) -> DataFrame:
    """Recommend top-rated, in-stock DVDs from each member's preferred genre that are new to them.

    DVDs are ranked once per genre. Each member gets the highest-ranked DVDs that they have neither
    rented nor reviewed, so the cost scales with rentals and reviews rather than members times DVDs.
    Rentals and reviews are scanned once and materialized as one row per member and DVD.
    """
    events = _to_star_totals(reviews).union(
        rental.selectExpr("memberid", "dvdid", "0", "NULL")
    )
    totals = [F.sum(name).alias(name) for name in ("reviews", "stars")]
    interactions = materialize(events.groupBy("memberid", "dvdid").agg(*totals), "had")
    hot_dvds = HotKeys(interactions, "dvdid")

    in_stock = (
        dvd.filter(F.col("dvdquantityonhand") > 0).select("dvdid", "genreid").dropna()
    )
    ranking = add_position_within_group(
        _mean_ratings(interactions, "dvdid").join(in_stock, "dvdid"),
        "genreid",
        _ranking_order("dvdid"),
    )
    top_genres = top_n_per_group(
        _mean_genre_ratings(interactions, dvd, hot_dvds),
        ["memberid"],
        _ranking_order("genreid"),
    )
    preferred_genres = materialize(top_genres.select("memberid", "genreid"), "tastes")
    positions = ranking.select("dvdid", "genreid", "position")
    ranked_interactions = lookup_join(
        interactions.select("memberid", "dvdid"),
        positions,
        "dvdid",
        "inner",
        hot=hot_dvds,
    )
    excluded_positions = lookup_join(
        ranked_interactions,
        preferred_genres.withColumnRenamed("genreid", "preferred"),
        "memberid",
        "left_semi",
        where=F.col("genreid") == F.col("preferred"),
        hot=HotKeys(interactions, "memberid"),
    )
    recommended_positions = find_first_free_positions(
        preferred_genres, excluded_positions, count
    )
    return join_ranking_by_position(
        recommended_positions, ranking, "genreid", count
    ).select(
        "memberid",
        "place",
        "genreid",
        "dvdid",
        round_to_two_places("mean").alias("dvd_avg_stars"),
    )


def review_star_report(
    fact_review: DataFrame, members: DataFrame, genre: DataFrame, months: DataFrame
) -> DataFrame:
    """Aggregate the review fact table by genre, year, and the year each current member joined."""
    joined_year = year_of("membershipsincedate").alias("joined_year")
    return star_query(
        fact_review,
        [
            Dimension(members, "memberid", [joined_year], hot=NO_HOT_KEYS),
            Dimension(genre, "genreid", ["genrename"]),
            Dimension(months, "monthid", ["year"]),
        ],
        by=["genrename", "year", "joined_year"],
        measures={
            "fact_rows": F.count("*"),
            "members": F.count_distinct("memberid"),
            "mean_rating": round_to_two_places(
                exact_ratio(F.sum("avg_rating"), F.count("avg_rating"))
            ),
        },
    )
