"""Sketch-based approximate aggregations for tables that are too large to count exactly."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.profiling import find_frequent_values, compute_approx_profiles
from reelmart.operators.sets import union_by_name
from reelmart.queries.inputs import Inputs
from reelmart.queries.schedule import RUN_DATE
from reelmart.reports import activity, members
from reelmart.sources.workspace import new_table


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the four largest tables with approximate distinct counts, in one scan each.

    Estimates have a standard error of 0.8%.
    """
    inputs = Inputs(spark, data_dir)
    table_names = ("rental", "dvdreview", "payment", "dvd_history")
    return compute_approx_profiles({name: inputs[name] for name in table_names})


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the DVDs and members that account for at least 1% of rentals or reviews.

    These are the keys that would skew a join.
    """
    inputs = Inputs(spark, data_dir)
    return union_by_name(
        find_frequent_values(inputs[name], ["dvdid", "memberid"], share=0.01).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in ("rental", "dvdreview")
    )


def approx_member_value_quantiles(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate six percentiles of member value for each plan.

    They show how many members would qualify for a discount tier.
    """
    inputs = Inputs(spark, data_dir)
    return members.value_quantiles(
        members.discount_offers(inputs.members, inputs["membership"], run_date)
    )


def approx_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each genre's distinct renters by month, by year and over all time.

    Rentals are scanned once to write monthly sketches, which are merged for longer periods.
    """
    inputs = Inputs(spark, data_dir)
    sketches = activity.monthly_audience_sketches(
        inputs["rental"], inputs["dvd"], inputs["genre"]
    )
    return activity.audience_estimates(
        new_table(spark, "genre_audience").replace(sketches)
    )
