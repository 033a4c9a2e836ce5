"""Machine learning jobs. Predictive models train only on data from before the prediction period."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.functions.temporal import in_period
from reelmart.learning import demand, ratings, recommendations, segments
from reelmart.mart.sources import RawTables
from reelmart.queries.schedule import HOLDOUT_START_DATE, RUN_DATE


def bias_adjusted_dvd_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each DVD's rating, adjusted for reviewer bias.

    Ratings of DVDs with few reviews shrink toward the global mean.
    """
    return ratings.compute_adjusted_ratings(RawTables(spark, data_dir)["dvdreview"])


def star_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the star rating for each (member, DVD) pair with a review in the holdout period."""
    raw_tables = RawTables(spark, data_dir)
    reviews_df = ratings.filter_valid_reviews(raw_tables["dvdreview"])
    train_df = reviews_df.filter(in_period("reviewdate", None, HOLDOUT_START_DATE))
    holdout_df = reviews_df.filter(in_period("reviewdate", HOLDOUT_START_DATE, None))
    holdout_pairs_df = holdout_df.select("memberid", "dvdid").distinct()
    return ratings.predicted_stars(train_df, holdout_pairs_df, raw_tables["dvd"])


def dvd_recommendation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each member's five most likely next rentals, training on rentals before the holdout period."""
    raw_tables = RawTables(spark, data_dir)
    train_df = raw_tables["rental"].filter(
        in_period("rentalrequestdate", None, HOLDOUT_START_DATE)
    )
    return recommendations.recommend_dvds(train_df, raw_tables["dvd"])


def member_taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster members into eight segments by genre profile, one per campaign."""
    raw_tables = RawTables(spark, data_dir)
    return segments.cluster_members(
        segments.build_genre_profiles(
            raw_tables["rental"], raw_tables["dvd"], raw_tables["genre"]
        )
    )


def dvd_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast July rental requests per DVD from earlier requests, alongside June and July actuals.

    Buyers use the forecast to decide how many copies to stock.
    """
    raw_tables = RawTables(spark, data_dir)
    forecast_df = demand.forecast_demand(
        raw_tables["rental"], raw_tables["dvd"], RUN_DATE
    )
    return forecast_df.toDF("dvdid", "june_demand", "july_demand", "forecast")
