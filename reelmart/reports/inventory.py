"""Inventory reports on stock levels, losses and supply versus demand.

``month_ends`` holds each DVD's last catalogue snapshot of each month, so it has few rows per DVD.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.numeric import (
    null_to_zero,
    round_to_two_places,
    round_to_bigint,
)
from reelmart.functions.temporal import month_start
from reelmart.mart.inventory_fact import stock_percentage
from reelmart.mart.sources import STOCK_COUNTS
from reelmart.operators.history import ScdConfig, build_scd2_history
from reelmart.operators.intervals import compute_monthly_peak_concurrency
from reelmart.operators.joins import HotKeys
from reelmart.operators.star import Dimension, star_query

STOCK_TRACKING = ScdConfig(
    keys=("dvdid",), copied_at="snapshot_ts", tracked=STOCK_COUNTS
)


def most_stocked_dvd(dvd: DataFrame) -> DataFrame:
    """Return the DVD with the most copies on hand, breaking ties by lowest ID."""
    return dvd.orderBy(F.desc_nulls_last("dvdquantityonhand"), "dvdid").limit(1)


def inventory_star_report(
    fact_inventory: DataFrame, genre: DataFrame, rating: DataFrame
) -> DataFrame:
    """Aggregate the inventory fact table by genre, age rating and month.

    The stock percentage is a ratio of sums, so the fact table must include ``dvdquantityonhand``.
    """
    on_hand = F.sum("dvdquantityonhand")
    on_rent = F.sum("dvdtotalrent")
    return star_query(
        fact_inventory,
        [
            Dimension(genre, "genreid", ["genrename"]),
            Dimension(rating, "ratingid", ["ratingname"]),
        ],
        by=["genrename", "ratingname", "monthid"],
        measures={
            "dvds": F.count("*"),
            "total_quantity": F.sum("dvdtotalquantity"),
            "total_rent": on_rent,
            "total_lost": F.sum("dvdtotallost"),
            "stock_percentage": round_to_two_places(stock_percentage(on_hand, on_rent)),
        },
    )


def stock_ranges(dvd_history: DataFrame) -> DataFrame:
    """Compact catalogue snapshots into SCD Type 2 ranges of unchanged stock."""
    counts = dvd_history.select("dvdid", *STOCK_COUNTS, "snapshot_ts")
    ranges = build_scd2_history(counts, STOCK_TRACKING, count_as="snapshots")
    return ranges.select("dvdid", "valid_from", "valid_to", *STOCK_COUNTS, "snapshots")


def dvds_lost_per_month(month_ends: DataFrame) -> DataFrame:
    """Sum monthly losses as the change in each DVD's cumulative lost count since its last known value."""
    previous_lost = F.lag("dvdquantitylost", default=0).over(
        Window.partitionBy("dvdid").orderBy("monthid")
    )
    return (
        month_ends.filter(F.isnotnull("dvdquantitylost"))
        .select("monthid", (F.col("dvdquantitylost") - previous_lost).alias("loss"))
        .groupBy("monthid")
        .agg(
            F.sum("loss").alias("copies_lost"),
            F.count_if(F.col("loss") > 0).alias("dvds_with_loss"),
        )
    )


def overstocked_dvds(month_ends: DataFrame, threshold: int = 80) -> DataFrame:
    """Return DVDs with at least ``threshold`` percent in stock at every month end with non-null counts."""
    is_overstocked = (F.col("dvdquantityonhand") > 0) & (
        F.col("percentage") >= threshold
    )
    return (
        month_ends.dropna(subset=["dvdquantityonhand", "dvdquantityonrent"])
        .withColumn("percentage", round_to_bigint(stock_percentage()))
        .groupBy("dvdid")
        .agg(
            F.count("*").alias("months"),
            F.min("percentage").alias("min_percentage"),
            F.max_by("dvdquantityonhand", "monthid").alias("latest_onhand"),
            F.bool_and(is_overstocked).alias("always_idle"),
        )
        .filter("always_idle")
        .drop("always_idle")
    )


def stock_against_demand(month_ends: DataFrame, rental: DataFrame) -> DataFrame:
    """Compute each DVD's monthly surplus: copies owned at month end minus peak concurrent rentals."""
    rental_intervals = rental.selectExpr(
        "rentalid", "dvdid", "rentalshippeddate AS start", "rentalreturneddate AS end"
    ).distinct()
    months = month_ends.select("dvdid", month_start("snapshot_ts").alias("moment"))
    copies = F.col("dvdquantityonhand") + F.col("dvdquantityonrent")
    peaks = compute_monthly_peak_concurrency(
        rental_intervals, months, "dvdid", HotKeys(rental, "dvdid")
    )
    return month_ends.join(peaks, ["dvdid", "monthid"], "left").select(
        "dvdid",
        "monthid",
        copies.alias("copies"),
        null_to_zero("peak").alias("peak_out"),
        (copies - null_to_zero("peak")).alias("surplus"),
    )


def queue_shortfall(queue: DataFrame, dvd: DataFrame) -> DataFrame:
    """Return DVDs with more waiting members than copies on hand."""
    demand = (
        queue.groupBy("dvdid", "memberid")
        .agg(
            F.bool_or(F.col("dvdqueueposition") == 1).alias("is_first"),
            F.min("dateaddedinqueue").alias("since"),
        )
        .groupBy("dvdid")
        .agg(
            F.count("*").alias("waiting"),
            F.count_if("is_first").alias("first_choice"),
            F.min("since").alias("oldest_request"),
        )
    )
    available_stock = dvd.select(
        "dvdid", F.greatest("dvdquantityonhand", F.lit(0)).alias("available")
    )
    return (
        demand.join(available_stock, "dvdid")
        .withColumn("shortfall", F.col("waiting") - F.col("available"))
        .filter(F.col("shortfall") > 0)
    )
