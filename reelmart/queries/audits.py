"""Audits of data that the warehouse's load rules exclude or leave stale."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.operators.snapshots import get_earliest_rows
from reelmart.queries.inputs import Inputs
from reelmart.reports import audits


def late_review_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews that a review date watermark would skip during staging, by arrival date."""
    return audits.late_reviews(Inputs(spark, data_dir)["dvdreview"])


def unrented_review_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews from members who hadn't rented the DVD, by month."""
    inputs = Inputs(spark, data_dir)
    return audits.unrented_reviews(inputs["dvdreview"], inputs["rental"])


def member_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes to each member attribute between consecutive extracts.

    Untracked attributes that change often are candidates for SCD Type 2 tracking.
    """
    return audits.member_changes(Inputs(spark, data_dir)["member_extract"])


def member_untracked_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members whose plan or zipcode changed without creating a new SCD version.

    The fact tables still use the stale values for these members.
    """
    return audits.untracked_drift(Inputs(spark, data_dir)["member_extract"])


def staged_dvd_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find DVDs that are stale or missing in staging, or still staged after removal from the source.

    DVD staging is insert-only, so drift accumulates over time.
    """
    inputs = Inputs(spark, data_dir)
    staged_df = get_earliest_rows(inputs["dvd_history"], ["dvdid"], "snapshot_ts")
    return audits.staged_dvd_drift(staged_df, inputs["dvd"])


def fact_member_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's row count in the member fact table, or the first reason for their exclusion."""
    inputs = Inputs(spark, data_dir)
    table_names = ("rental", "dvd", "payment", "membership", "zipcode", "states")
    return audits.member_fact_coverage(
        inputs.members, **{name: inputs[name] for name in table_names}
    )
