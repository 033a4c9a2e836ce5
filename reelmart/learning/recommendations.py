"""DVD recommendations based on rental history.

A member is modelled as choosing a genre by personal preference, then a DVD by its popularity within
that genre. The score is the probability of that choice:

    (member's DVDs in genre * DVD's genre share + SMOOTHING * DVD's overall share)
    / (member's DVDs + SMOOTHING)
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.numeric import null_to_zero
from reelmart.operators.joins import HotKeys, lookup_join
from reelmart.operators.ranking import (
    join_ranking_by_position,
    find_first_free_positions,
    add_position_within_group,
    top_n_per_group,
)
from reelmart.sources.workspace import materialize

# Pseudo-count of rentals used to smooth a member's preferences towards overall popularity.
SMOOTHING = 5

ALL_GENRES = "all"
NO_GENRE = "none"


def recommend_dvds(
    rental_df: DataFrame, dvd_df: DataFrame, top_n: int = 5
) -> DataFrame:
    """For each member with rentals, return the top DVDs by ``score`` that only others have rented.

    Within a genre, scores follow popularity for every member. A member's top DVDs are therefore among
    the most popular unseen ones in each genre they have rented, or in the whole catalogue.
    Scoring only those candidates gives exactly the same result as scoring every DVD.
    """
    genre = F.coalesce(F.col("genreid").cast("string"), F.lit(NO_GENRE)).alias("genre")
    rented_df = lookup_join(
        rental_df.select("memberid", "dvdid"),
        dvd_df.select("dvdid", genre),
        "dvdid",
        "inner",
    )
    history_df = materialize(rented_df.distinct(), "had")
    ranking_group = F.explode(F.array("genre", F.lit(ALL_GENRES))).alias("shelf")
    ranking_df = add_position_within_group(
        _compute_popularity(history_df).select("*", ranking_group),
        "shelf",
        [F.desc("overall_share"), F.asc("dvdid")],
    )
    counts_df = (
        history_df.select("memberid", ranking_group)
        .groupBy("memberid", "shelf")
        .count()
    )
    seen_df = lookup_join(
        history_df, ranking_df.select("dvdid", "shelf", "position"), "dvdid", "inner"
    )
    unseen_df = find_first_free_positions(
        counts_df.select("memberid", "shelf"), seen_df, top_n
    )
    candidates_df = join_ranking_by_position(
        unseen_df.join(counts_df, ["memberid", "shelf"]), ranking_df, "shelf", top_n
    )
    totals_df = counts_df.filter(F.col("shelf") == ALL_GENRES).select(
        "memberid", "count"
    )
    score = F.col("weight") / (F.col("count") + SMOOTHING)
    top_candidates_df = _select_top_candidates(candidates_df, top_n).join(
        totals_df, "memberid"
    )
    return top_candidates_df.select("memberid", "place", "dvdid", score.alias("score"))


def _select_top_candidates(candidates_df: DataFrame, top_n: int) -> DataFrame:
    """Return each member's top distinct candidates by ``weight``, the numerator of the score.

    Candidates from the overall ranking omit the genre preference term. If the member has rented that
    genre, the DVD is also a candidate from the genre ranking, where it gets its full weight.
    """
    genre_weight = F.when(
        F.col("shelf") != ALL_GENRES, F.col("count") * F.col("genre_share")
    )
    weight = null_to_zero(genre_weight) + SMOOTHING * F.col("overall_share")
    weighted_df = candidates_df.select("memberid", "dvdid", weight.alias("weight"))
    order_by = [F.desc("weight"), "dvdid"]
    shortlist_df = top_n_per_group(weighted_df, ["memberid"], order_by, 2 * top_n)
    deduplicated_df = shortlist_df.groupBy("memberid", "dvdid").agg(
        F.max("weight").alias("weight")
    )
    return top_n_per_group(deduplicated_df, ["memberid"], order_by, top_n)


def _compute_popularity(history_df: DataFrame) -> DataFrame:
    """Compute each DVD's share of distinct member-DVD pairs, within its genre and overall."""
    renter_counts_df = history_df.groupBy("dvdid", "genre").agg(
        F.count("*").alias("renters")
    )
    genre_totals_df = renter_counts_df.groupBy("genre").agg(
        F.sum("renters").alias("genre_renters")
    )
    return lookup_join(
        renter_counts_df, genre_totals_df, "genre", hot=HotKeys(history_df, "genre")
    ).select(
        "dvdid",
        "genre",
        (F.col("renters") / F.col("genre_renters")).alias("genre_share"),
        (
            F.col("renters") / genre_totals_df.select(F.sum("genre_renters")).scalar()
        ).alias("overall_share"),
    )
