"""Warehouse build jobs: staging, dimensions, facts and end-to-end refreshes."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.temporal import end_of_day
from reelmart.mart import dimensions, inventory_fact, member_fact, staging
from reelmart.plans import refresh
from reelmart.plans.delivery import process_delivery
from reelmart.plans.warehouse import DIMENSION_KEYS, STAGED_KEYS, VIEWS, Warehouse
from reelmart.queries.inputs import Inputs
from reelmart.queries.schedule import DELIVERY_TIME, RUN_DATE
from reelmart.reports.dashboard import combine_reports
from reelmart.sources.landing import Landing
from reelmart.sources.tables import publish_view
from reelmart.sources.workspace import new_folder, new_table, scratch_folder


def _new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(new_folder(spark, "warehouse"))


def staging_layer_build(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the staging layer of a new warehouse and return row and key counts per table."""
    staged = refresh.build_staging(
        Inputs(spark, data_dir), _new_warehouse(spark), run_date
    )
    return refresh.key_counts(staged, STAGED_KEYS)


def dimension_layer_build(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Publish the nine dimensions of a new warehouse and return row and key counts for each.

    Their staging dependencies are built first. ``dim_date`` is a view; the others are tables.
    """
    warehouse = _new_warehouse(spark)
    required_tables = tuple(name for name in STAGED_KEYS if name != "stg_dvdreview")
    staged = refresh.build_staging(
        Inputs(spark, data_dir), warehouse, run_date, only=required_tables
    )
    published = warehouse.build(refresh.dimension_steps(staged, warehouse))
    stored_as = F.when(F.col("table_name").isin(*VIEWS), "view").otherwise("table")
    return refresh.key_counts(published, DIMENSION_KEYS).select(
        "table_name", stored_as.alias("stored_as"), "row_count", "key_count"
    )


def stg_member(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write the member staging table: every version with its plan, zipcode and a current flag."""
    staged = staging.stg_member(
        Inputs(spark, data_dir).member_history, end_of_day(run_date)
    )
    return new_table(spark, "stg_member").replace(staged)


def dim_members(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write the member dimension, which provides names and addresses for reports.

    It has one row per version, so join on ``currentflag = 'Y'`` to avoid double-counting members.
    """
    staged = staging.stg_member(
        Inputs(spark, data_dir).member_history, end_of_day(run_date)
    )
    return new_table(spark, "dim_members").replace(dimensions.dim_members(staged))


def dvd_catalogue_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ``dvd_catalogue`` view for analysts, with each DVD's genre and age rating names."""
    return publish_view(Inputs(spark, data_dir).catalogue, "dvd_catalogue")


def fact_member(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write the member fact: value and discount for each of a member's (rental, payment) pairs.

    ``fact_member_coverage`` explains which members are excluded.
    """
    inputs = Inputs(spark, data_dir, run_date)
    fact = member_fact.fact_member(
        inputs.member_measures, inputs["rental"], inputs["dvd"], inputs["payment"]
    )
    return new_table(spark, "fact_member").replace(fact)


def fact_inventory(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write the inventory fact: each DVD's quantities, losses and in-stock percentage.

    The month key combines the DVD's arrival month with the year of the run date.
    """
    return new_table(spark, "fact_inventory").replace(
        Inputs(spark, data_dir, run_date).fact_inventory()
    )


def fact_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the review fact, which has one average rating per member, genre and month.

    Reviews with a null date, a date outside the calendar, or an unknown DVD or genre are excluded.
    """
    fact = Inputs(spark, data_dir).fact_review
    return new_table(spark, "fact_review").replace(fact, partition_by="monthid")


def inventory_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each DVD's actual stock levels from the last catalogue snapshot of every month."""
    inputs = Inputs(spark, data_dir)
    fact = inventory_fact.inventory_month_end(
        inputs["dvd_history"], inputs["genre"], inputs["rating"]
    )
    return new_table(spark, "inventory_month_end").replace(fact, partition_by="monthid")


def mart_daily_refresh(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Refresh one warehouse for the day before the run date and then for the run date.

    The second run builds on the first run's tables. Returns the control totals from both runs.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = _new_warehouse(spark)
    for run_date in (run_date - timedelta(days=1), run_date):
        refresh.refresh(inputs, warehouse, run_date)
    totals = warehouse.control_totals.read()
    return totals.select("run_date", "table_name", "row_count", "control_total")


def delivery_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery, refresh and validate a warehouse, and return its dashboard.

    The four reports are combined into one long-format table, identified by the ``report`` column.
    """
    inputs = Inputs(spark, data_dir)
    with scratch_folder(spark) as root:
        landing = Landing.from_archive(inputs["landing_lines"], root)
        return combine_reports(
            process_delivery(landing, inputs, _new_warehouse(spark), DELIVERY_TIME)
        )
