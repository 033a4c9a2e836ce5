"""Rating models that estimate a star rating as the global mean plus DVD and member biases."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.numeric import null_to_zero
from reelmart.operators.joins import HotKeys, lookup_join, repeated_lookup
from reelmart.sources.workspace import materialize, scratch_folder

LOWEST_STARS, HIGHEST_STARS = 1, 5

# Regularization: each bias is shrunk towards 0 as if it had this many extra average reviews.
DAMPING = 5


@dataclass(frozen=True)
class RatingBiases:
    """The global mean rating and the per-DVD and per-member biases."""

    mean: float
    dvds: DataFrame
    members: DataFrame


def filter_valid_reviews(reviews_df: DataFrame) -> DataFrame:
    """Keep reviews whose star rating is within the valid range."""
    return reviews_df.filter(F.col("starvalue").between(LOWEST_STARS, HIGHEST_STARS))


def _aggregate_by_member_and_dvd(reviews_df: DataFrame) -> DataFrame:
    """Materialize review totals per member and DVD, so that fitting only scans the aggregates."""
    totals_df = reviews_df.groupBy("memberid", "dvdid").agg(
        F.count("*").alias("reviews"), F.sum("starvalue").alias("stars")
    )
    return materialize(totals_df, "pair-totals")


def _damped_residual(expected: Column) -> Column:
    return F.sum(F.col("stars") - F.col("reviews") * expected) / (
        F.sum("reviews") + DAMPING
    )


def _fit_biases(pairs_df: DataFrame, iterations: int) -> RatingBiases:
    """Fit DVD and member biases by alternating least squares, starting from 0.

    Each step is a lookup join that moves only biases, then a partial aggregation. Results are materialized
    to truncate lineage and limit recomputation after executor loss. Only the final biases are kept.
    """
    if iterations < 1:
        raise ValueError("fitting takes at least one pass")
    (mean,) = pairs_df.agg(F.sum("stars") / F.sum("reviews")).first()
    if mean is None:
        mean = (LOWEST_STARS + HIGHEST_STARS) / 2
    bias = _damped_residual(mean + F.col("offset")).alias("offset")
    biases = {}
    with (
        repeated_lookup(pairs_df, "dvdid") as join_on_dvd,
        repeated_lookup(pairs_df, "memberid") as join_on_member,
        scratch_folder(pairs_df.sparkSession) as scratch,
    ):
        df = pairs_df.withColumn("offset", F.lit(0.0))
        for remaining_iterations in reversed(range(iterations)):
            output_location = scratch if remaining_iterations else None
            for key, join_biases in (
                ("dvdid", join_on_dvd),
                ("memberid", join_on_member),
            ):
                biases[key] = materialize(
                    df.groupBy(key).agg(bias), "offsets", output_location
                )
                df = join_biases(biases[key])
    return RatingBiases(
        mean,
        biases["dvdid"].withColumnRenamed("offset", "dvd_offset"),
        biases["memberid"].withColumnRenamed("offset", "member_offset"),
    )


def compute_adjusted_ratings(reviews_df: DataFrame, iterations: int = 10) -> DataFrame:
    """Return each DVD's raw mean rating and its rating adjusted for member bias."""
    pairs_df = _aggregate_by_member_and_dvd(filter_valid_reviews(reviews_df))
    biases = _fit_biases(pairs_df, iterations)
    raw_means_df = pairs_df.groupBy("dvdid").agg(
        F.sum("reviews").alias("reviews"),
        (F.sum("stars") / F.sum("reviews")).alias("mean_stars"),
    )
    return raw_means_df.join(biases.dvds, "dvdid").select(
        *raw_means_df.columns,
        (biases.mean + F.col("dvd_offset")).alias("adjusted_stars"),
    )


def predicted_stars(
    train_df: DataFrame, target_df: DataFrame, dvd_df: DataFrame, iterations: int = 2
) -> DataFrame:
    """Train on reviews and predict a rating for each ``memberid`` and ``dvdid`` pair in ``target_df``.

    The prediction adds the member's genre preference to the mean and the two biases. Missing terms
    for a new member or DVD (cold start) default to zero.
    """
    pairs_df = _aggregate_by_member_and_dvd(filter_valid_reviews(train_df))
    biases = _fit_biases(pairs_df, iterations)
    dvd_features_df = biases.dvds.join(
        dvd_df.select("dvdid", "genreid"), "dvdid", "full"
    )
    hot_dvds = HotKeys(pairs_df, "dvdid")
    hot_members = HotKeys(pairs_df, "memberid")

    def add_baseline(df: DataFrame) -> DataFrame:
        enriched_df = lookup_join(df, dvd_features_df, "dvdid", hot=hot_dvds)
        enriched_df = lookup_join(
            enriched_df, biases.members, "memberid", hot=hot_members
        )
        baseline = (
            biases.mean + null_to_zero("dvd_offset") + null_to_zero("member_offset")
        )
        return enriched_df.withColumn("baseline", baseline)

    genre_bias_df = (
        add_baseline(pairs_df)
        .groupBy("memberid", F.col("genreid").alias("tasted"))
        .agg(_damped_residual(F.col("baseline")).alias("taste"))
    )
    prediction = F.col("baseline") + null_to_zero("taste")
    clipped = F.least(F.greatest(prediction, F.lit(LOWEST_STARS)), F.lit(HIGHEST_STARS))
    same_genre = F.col("genreid") == F.col("tasted")
    joined_df = lookup_join(
        add_baseline(target_df),
        genre_bias_df,
        "memberid",
        where=same_genre,
        hot=hot_members,
    )
    return joined_df.select("memberid", "dvdid", clipped.alias("predicted_stars"))
