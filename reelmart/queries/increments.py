"""Incrementally maintained tables: history, staging, upserts and change logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.temporal import in_period
from reelmart.mart.members import MEMBER_SCD_CONFIG, drop_password
from reelmart.mart.review_fact import GRAIN
from reelmart.mart.sources import RENTAL, RawTables
from reelmart.operators.incremental import join_old_and_new
from reelmart.operators.snapshots import select_daily_snapshots
from reelmart.plans import increments
from reelmart.plans.history import HistoryTable
from reelmart.plans.keyed_table import KeyedTable
from reelmart.queries.schedule import BACKFILL_CUTOFFS, DELIVERY_TIME, backfill_slices
from reelmart.reports.inventory import stock_ranges
from reelmart.sources.csv_lines import (
    checked_delivery,
    deduplicate_by_delivery_order,
    parse_with_quarantine,
)
from reelmart.sources.landing import read_archived_lines
from reelmart.sources.tables import AppendTable, Table
from reelmart.sources.workspace import new_folder, new_table


def member_history_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill SCD Type 2 member history from the extracts in three runs and return every version.

    Tracking history preserves a member's value when their name or contact details change.
    """
    extracts = drop_password(RawTables(spark, data_dir)["member_extract"])
    history = HistoryTable(new_folder(spark, "member_history"), MEMBER_SCD_CONFIG)
    for batch in backfill_slices(extracts, "extracted_at"):
        history.merge(batch)
    return history.read()


def stg_dvd_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the staged catalogue in three insert-only runs, keeping each DVD's first record."""
    table = AppendTable(new_folder(spark, "stg_dvd"))
    for batch in backfill_slices(
        RawTables(spark, data_dir)["dvd_history"], "snapshot_ts"
    ):
        increments.stage_new_dvds(table, batch, "snapshot_ts")
    return table.read()


def stg_review_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill staged reviews in three runs, using the latest staged review date as the watermark.

    This avoids reprocessing old reviews, but misses late-arriving ones.
    """
    reviews = RawTables(spark, data_dir)["dvdreview"]
    table = AppendTable(new_folder(spark, "stg_dvdreview"))
    for cutoff in (*BACKFILL_CUTOFFS, None):
        increments.stage_new_reviews(
            table, reviews.filter(in_period("arrived_at", None, cutoff))
        )
    return table.read()


def dvd_daily_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each day's earliest catalogue snapshot, then overwrite it with that day's latest.

    The second run rewrites only the days with more than one snapshot.
    """
    snapshots = RawTables(spark, data_dir)["dvd_history"]
    folder = new_folder(spark, "dvd_daily")
    earliest = select_daily_snapshots(snapshots, "snapshot_ts", F.col("earliest"))
    replacements = select_daily_snapshots(
        snapshots, "snapshot_ts", F.nullif("latest", "earliest")
    )
    increments.store_daily_snapshots(folder, earliest, "snapshot_ts")
    return increments.store_daily_snapshots(folder, replacements, "snapshot_ts")


def dvd_history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the catalogue snapshots into a table with one row per interval of unchanged stock.

    ``snapshots`` is the number of snapshots that each row covers.
    """
    ranges = stock_ranges(RawTables(spark, data_dir)["dvd_history"])
    return new_table(spark, "stock_ranges").replace(ranges)


def fact_review_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the review fact in three runs, restating earlier months for late-arriving reviews.

    ``written_by_run`` identifies the run that last wrote each month.
    """
    inputs = RawTables(spark, data_dir)
    fact = increments.RestatedReviewFact(new_folder(spark, "fact_review"))
    for run, reviews in enumerate(
        backfill_slices(inputs["dvdreview"], "arrived_at"), start=1
    ):
        fact.add(reviews, inputs["dvd"], inputs["genre"], run)
    return fact.read().select(*GRAIN, "avg_rating", "written_by_run")


def payment_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the inserts, updates and deletes between existing payments and the delivered snapshot.

    Each entry has the before and after values, so that payments can be audited.
    """
    inputs = RawTables(spark, data_dir)
    folder = new_folder(spark, "payments")
    history = AppendTable(folder / "payment_history")
    source = increments.PAYMENT_SNAPSHOT_SOURCE
    with checked_delivery(
        read_archived_lines(inputs["landing_lines"]), [source]
    ) as delivery:
        Table(folder / "quarantine").replace(delivery.rejected())
        delivered = deduplicate_by_delivery_order(
            delivery.accepted(source), "paymentid"
        )
        old_and_new = join_old_and_new(
            inputs["payment"].distinct(), delivered, ["paymentid"]
        )
        increments.log_payment_changes(history, old_and_new, DELIVERY_TIME, run=1)
    return history.read()


def rental_delivery_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load existing rentals, upsert the delivered ones and return each row with its merge action.

    Delivered rentals are deduplicated by ID, keeping the last line of the last file.
    """
    inputs = RawTables(spark, data_dir)
    folder = new_folder(spark, "rentals")
    table = KeyedTable(folder / "rental")
    table.start(inputs["rental"].distinct())
    valid_rows = parse_with_quarantine(
        read_archived_lines(inputs["landing_lines"]),
        RENTAL,
        Table(folder / "quarantine"),
    )
    table.merge(deduplicate_by_delivery_order(valid_rows, "rentalid"), run=1)
    return increments.with_merge_actions(table, run=1)
