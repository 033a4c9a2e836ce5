"""Data-quality checks and profiles. A check that returns no rows has passed."""

from collections import ChainMap
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.temporal import end_of_day
from reelmart.mart import checks, staging
from reelmart.mart.members import drop_password
from reelmart.mart.sources import (
    CITY,
    CREDIT,
    LOOKUPS,
    PERSON,
    QUEUE,
    ROLE,
    STOCK_COUNTS,
)
from reelmart.operators.profiling import compute_exact_profiles
from reelmart.operators.quality import (
    find_failing_rows,
    has_negative,
    run_checks,
    find_unaccepted_values,
)
from reelmart.operators.sets import union_by_name
from reelmart.plans.increments import PAYMENT_SNAPSHOT_SOURCE
from reelmart.queries.increments import payment_change_log
from reelmart.queries.inputs import Inputs
from reelmart.queries.schedule import RUN_DATE
from reelmart.sources.csv_lines import checked_delivery
from reelmart.sources.landing import read_archived_lines
from reelmart.sources.workspace import new_table


def quality_check_suite(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return failure counts for the nine staging-layer checks that run during a refresh."""
    inputs = Inputs(spark, data_dir)
    staging_tables = {
        "stg_dvd": staging.stg_dvd(inputs["dvd"]),
        "stg_member": staging.stg_member(inputs.member_history, end_of_day(run_date)),
        "stg_payment": inputs["payment"],
    }
    return run_checks(staging_tables, checks.staging_checks(end_of_day(run_date)))


def check_file_only_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count constraint violations for the city, person, role, credit and rental queue tables."""
    inputs = Inputs(spark, data_dir)
    sources = (CITY, ROLE, PERSON, CREDIT, QUEUE)
    with checked_delivery(
        read_archived_lines(inputs["landing_lines"]), sources
    ) as delivery:
        tables = ChainMap(
            {source.name: delivery.accepted(source) for source in sources}, inputs
        )
        return new_table(spark, "check_results").replace(
            run_checks(tables, checks.file_only_checks())
        )


def check_delivered_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count constraint violations for the delivered lookup tables and the payment history."""
    inputs = Inputs(spark, data_dir)
    sources = (*LOOKUPS, PAYMENT_SNAPSHOT_SOURCE)
    history_tables = {"payment_history": payment_change_log(spark, data_dir)}
    with checked_delivery(
        read_archived_lines(inputs["landing_lines"]), sources
    ) as delivery:
        tables = ChainMap(
            {source.name: delivery.accepted(source) for source in sources},
            history_tables,
            inputs,
        )
        results_df = run_checks(
            tables, checks.lookup_checks() + checks.payment_history_checks()
        )
        return new_table(spark, "check_results").replace(results_df)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys, including the composite (member, DVD) key for reviews."""
    return checks.duplicate_key_report(Inputs(spark, data_dir))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphaned foreign key values, since inner joins drop their rows."""
    return checks.orphan_key_report(Inputs(spark, data_dir))


def check_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List nulls and blank strings in required columns."""
    failures_df = find_failing_rows(
        Inputs(spark, data_dir), checks.missing_value_checks()
    )
    return failures_df.select("table_name", "column_name", "check_name", "row_id")


def check_dvd_ranges(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """List DVDs that are out of stock or have a theater release date after the run date."""
    failures_df = find_failing_rows(
        Inputs(spark, data_dir), checks.dvd_range_checks("dvd", end_of_day(run_date))
    )
    return failures_df.selectExpr(
        "row_id AS dvdid", "check_name", "dvdquantityonhand", "theaterreleasedate"
    )


def check_max_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """List strings that exceed their column's maximum length in the operational database."""
    return find_failing_rows(Inputs(spark, data_dir), checks.width_checks()).drop(
        "check_name"
    )


def check_custom_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rows with out-of-order timestamps, using one custom rule applied to four columns."""
    return find_failing_rows(Inputs(spark, data_dir), checks.chronology_checks()).drop(
        "check_name"
    )


def check_membership_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """List payments with an amount other than 20 or 25, including refunds."""
    failures_df = Inputs(spark, data_dir)["payment"].filter(checks.is_invalid_fee())
    return failures_df.selectExpr("paymentid", "memberid", "amountpaid AS amount_paid")


def check_stock_not_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rows with a negative stock count in the current DVD table or its historical snapshots."""
    inputs = Inputs(spark, data_dir)
    combined_df = union_by_name(
        inputs[name].withColumn("table_name", F.lit(name))
        for name in ("dvd", "dvd_history")
    )
    failures_df = combined_df.filter(has_negative(STOCK_COUNTS))
    return failures_df.select("table_name", "dvdid", "snapshot_ts", *STOCK_COUNTS)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List star ratings outside the range 1 to 5, with their occurrence counts."""
    return find_unaccepted_values(
        Inputs(spark, data_dir)["dvdreview"], "starvalue", checks.STAR_VALUES
    )


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and distinct counts for each column of the five main raw tables.

    The password column is excluded.
    """
    inputs = Inputs(spark, data_dir)
    table_names = ("dvd", "dvdreview", "member_extract", "payment", "rental")
    return compute_exact_profiles(
        {name: drop_password(inputs[name]) for name in table_names}
    )
