"""Member segmentation by rented genres."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.mart.review_fact import get_dvd_genres
from reelmart.operators.joins import HotKeys, lookup_join
from reelmart.sources.workspace import materialize


def build_genre_profiles(
    rental_df: DataFrame, dvd_df: DataFrame, genre_df: DataFrame
) -> DataFrame:
    """Count each member's ``rentals`` with a known genre and compute the per-genre shares as ``profile``."""
    genre_ids = sorted(genreid for (genreid,) in genre_df.select("genreid").collect())
    distinct_df = rental_df.select("rentalid", "memberid", "dvdid").distinct()
    genre_shares = [
        F.expr(f"count_if(genreid = {genreid}) / count(*)") for genreid in genre_ids
    ]
    return (
        lookup_join(
            distinct_df,
            get_dvd_genres(dvd_df, genre_df),
            "dvdid",
            "inner",
            hot=HotKeys(rental_df, "dvdid"),
        )
        .groupBy("memberid")
        .agg(
            F.count("*").alias("rentals"),
            F.array(*genre_shares).cast("array<double>").alias("profile"),
        )
    )


def cluster_members(
    profiles_df: DataFrame, num_segments: int = 8, seed: int = 1
) -> DataFrame:
    """Assign each member a ``segment`` by k-means over all profiles. Identical profiles share a segment."""
    features_df = materialize(profiles_df, "profiles").withColumn(
        "features", array_to_vector(F.col("profile"))
    )
    if features_df.isEmpty():
        clustered_df = features_df.withColumn("prediction", F.lit(0))
    else:
        clustered_df = (
            KMeans(k=num_segments, seed=seed, tol=0.005)
            .fit(features_df)
            .transform(features_df)
        )
    return clustered_df.select(
        "memberid", "rentals", F.col("prediction").cast("long").alias("segment")
    )
