"""Inventory report queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelmart.mart.sources import QUEUE
from reelmart.mart.staging import stg_dvd
from reelmart.queries.inputs import Inputs
from reelmart.queries.schedule import RUN_DATE
from reelmart.reports import dashboard, inventory
from reelmart.sources.csv_lines import parse_with_quarantine
from reelmart.sources.landing import read_archived_lines
from reelmart.sources.workspace import new_table


def most_stocked_dvd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single DVD with the highest quantity on hand."""
    return inventory.most_stocked_dvd(stg_dvd(Inputs(spark, data_dir)["dvd"]))


def top_titles_in_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten titles by in-stock percentage, summed over DVDs with the same title."""
    return dashboard.top_titles_in_stock(
        Inputs(spark, data_dir).fact_inventory("dvdtitle")
    )


def inventory_star_report(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Aggregate the inventory fact by genre name, age rating and month."""
    inputs = Inputs(spark, data_dir, run_date)
    fact = inputs.fact_inventory("dvdquantityonhand")
    return inventory.inventory_star_report(fact, inputs["genre"], inputs["rating"])


def dvds_lost_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly losses from the cumulative lost counts in the month-end snapshots."""
    return inventory.dvds_lost_per_month(Inputs(spark, data_dir).month_ends)


def overstocked_dvds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the DVDs that were at least 80% in stock at every month end, as candidates to sell off."""
    return inventory.overstocked_dvds(Inputs(spark, data_dir).month_ends)


def stock_against_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each DVD's surplus copies at its monthly peak of concurrent rentals.

    A negative ``surplus`` means that more copies were on rent than the catalogue lists as owned.
    """
    inputs = Inputs(spark, data_dir)
    return inventory.stock_against_demand(inputs.month_ends, inputs["rental"])


def queue_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the additional copies of each DVD needed to fulfil the delivered rental queue."""
    inputs = Inputs(spark, data_dir)
    quarantine = new_table(spark, "quarantine")
    queue = parse_with_quarantine(
        read_archived_lines(inputs["landing_lines"]), QUEUE, quarantine
    )
    return inventory.queue_shortfall(queue, inputs["dvd"])
