"""Idempotent incremental loads that add one batch of rows to a stored table per run."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.columns import any_of, differs
from reelmart.functions.temporal import date_of, timestamp_literal
from reelmart.mart import review_fact, staging
from reelmart.mart.sources import (
    CORRECTION,
    DELETION,
    INSERTION,
    PAYMENT,
    PAYMENT_HISTORY,
)
from reelmart.operators.incremental import since_high_water_mark, filter_new_keys
from reelmart.operators.joins import NO_HOT_KEYS, lookup_join
from reelmart.operators.snapshots import select_daily_snapshots, get_earliest_rows
from reelmart.plans.keyed_table import KeyedTable
from reelmart.sources.location import Location
from reelmart.sources.tables import AppendTable, MergeTable, PartitionedTable

REVIEW_WATERMARK_COLUMNS = ("reviewdate", "arrived_at")
LOGGED_PAYMENT_COLUMNS = ("amountpaid", "amountpaiddate", "amountpaiduntildate")

# In a full snapshot, rejecting a whole file would make all of its payments look deleted.
PAYMENT_SNAPSHOT_SOURCE = replace(
    PAYMENT, format=replace(PAYMENT.format, whole_files=False)
)


def stage_new_dvds(
    table: AppendTable, dvd_df: DataFrame, timestamp_col: str, run: int | None = None
) -> None:
    """Insert the earliest record of each DVD that isn't staged yet. Staged DVDs are never updated."""
    if table.runs():
        dvd_df = filter_new_keys(dvd_df, table.read(), ["dvdid"])
    table.append(
        staging.stg_dvd(
            get_earliest_rows(dvd_df, ["dvdid"], timestamp_col), timestamp_col
        ),
        run,
    )


def stage_new_reviews(
    table: AppendTable, reviews_df: DataFrame, watermark_col: str = "reviewdate"
) -> None:
    """Append reviews at or after the high-water mark of ``watermark_col``.

    Using ``reviewdate`` skips late-arriving reviews; using ``arrived_at`` includes them.
    Each run saves the watermarks in its metadata to avoid scanning the table for them. If the
    table is empty, all reviews are loaded, including undated ones.
    """
    last_metadata = table.last_notes()
    if last_metadata.get("rows"):
        watermark = last_metadata[watermark_col] and datetime.fromisoformat(
            last_metadata[watermark_col]
        )
        reviews_df = since_high_water_mark(
            reviews_df, table.read(), watermark_col, watermark, ["memberid", "dvdid"]
        )

    def build_run_metadata(appended_df: DataFrame) -> dict:
        row_count, *max_timestamps = appended_df.agg(
            F.count("*"), *map(F.max, REVIEW_WATERMARK_COLUMNS)
        ).first()
        return {"rows": last_metadata.get("rows", 0) + row_count} | {
            name: max(
                filter(
                    None, [last_metadata.get(name), timestamp and timestamp.isoformat()]
                ),
                default=None,
            )
            for name, timestamp in zip(
                REVIEW_WATERMARK_COLUMNS, max_timestamps, strict=True
            )
        }

    table.append(staging.stg_dvdreview(reviews_df), notes=build_run_metadata)


def store_daily_snapshots(
    location: Location, snapshots_df: DataFrame, timestamp_col: str
) -> DataFrame:
    """Overwrite the ``snapshot_date`` partition of each input date with that date's latest snapshot."""
    latest_df = select_daily_snapshots(snapshots_df, timestamp_col, F.col("latest"))
    daily_df = latest_df.select(
        date_of(timestamp_col).alias("snapshot_date"), "*"
    ).drop(timestamp_col)
    return PartitionedTable(location, "snapshot_date").replace_partitions(
        daily_df.distinct()
    )


class RestatedReviewFact:
    """The review fact table and its totals, partitioned by month to support late-arriving reviews."""

    def __init__(self, location: Location):
        self.table = MergeTable(location, "monthid")

    def add(
        self, reviews_df: DataFrame, dvd_df: DataFrame, genre_df: DataFrame, run: int
    ) -> None:
        """Merge a run's reviews, including late arrivals, rewriting only the affected months."""
        self.table.merge(
            review_fact.aggregate_reviews(reviews_df, dvd_df, genre_df),
            review_fact.add_totals,
            run,
        )

    def read(self) -> DataFrame:
        """Return the fact table with its totals. ``written_by_run`` is the last run that restated each month."""
        return self.table.read(run_as="written_by_run")


def with_merge_actions(table: KeyedTable, run: int) -> DataFrame:
    """Return the rows after a merge, with the ``merge_action`` applied to each (``kept`` if unchanged)."""
    merged_df = table.read(run)
    join_key = merged_df.columns[0]
    actions_df = table.changes.read_run(run).select(
        join_key, F.col("action").alias("merge_action")
    )
    return lookup_join(merged_df, actions_df, join_key, hot=NO_HOT_KEYS).fillna(
        {"merge_action": "kept"}
    )


def detect_payment_changes(states_df: DataFrame) -> DataFrame:
    """Return payments whose ``old`` and ``new`` states differ, with both sets of values and ``changetype``."""
    is_changed = any_of(
        differs(f"old.{name}", f"new.{name}") for name in LOGGED_PAYMENT_COLUMNS
    )
    change_type = (
        F.when(F.isnull("old"), INSERTION)
        .when(F.isnull("new"), DELETION)
        .when(is_changed, CORRECTION)
    )
    value_cols = [
        F.col(f"{state}.{name}").alias(name + suffix)
        for name in LOGGED_PAYMENT_COLUMNS
        for state, suffix in (("old", ""), ("new", "_new"))
    ]
    member_id = F.coalesce("new.memberid", "old.memberid").alias("memberid")
    changes_df = states_df.filter(differs("old", "new") & change_type.isNotNull())
    return changes_df.select(
        member_id,
        "paymentid",
        *value_cols,
        change_type.cast("long").alias("changetype"),
    )


def log_payment_changes(
    history_table: AppendTable, states_df: DataFrame, logged_at: datetime, run: int
) -> None:
    """Append changes between the ``old`` and ``new`` payment states to the history table, once per run.

    New history IDs start above the current maximum. They are unique but not consecutive, so each
    task can generate them independently.
    """
    max_id = history_table.last_notes().get("highest", 0)
    changes_df = detect_payment_changes(states_df).withColumns(
        {
            "paymenthistoryid": F.monotonically_increasing_id() + max_id + 1,
            "time_stamp": timestamp_literal(logged_at),
        }
    )
    history_table.append(
        changes_df.select(*PAYMENT_HISTORY.names),
        run,
        lambda appended_df: {
            "highest": appended_df.agg(F.max("paymenthistoryid")).first()[0] or max_id
        },
    )
