"""Backfill queries that replay source data through the streaming jobs.

Each table is split into several batches of files. After each batch lands, the stream restarts
from its checkpoint, processes the available data and stops, simulating a file-arrival trigger.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.mart.members import drop_password
from reelmart.mart.review_fact import GRAIN
from reelmart.mart.sources import RENTAL, RawTables
from reelmart.queries.schedule import BACKFILL_RUNS, backfill_run_index
from reelmart.sources.csv_lines import is_in_source_folders
from reelmart.sources.landing import Landing
from reelmart.sources.workspace import new_folder, scratch_folder
from reelmart.streaming.arrivals import Replay, read_parquet_stream, run_replays
from reelmart.streaming.ingest import FileIngest
from reelmart.streaming.inventory import MonthEndStockStream
from reelmart.streaming.members import MemberHistoryStream
from reelmart.streaming.payments import PaymentChecks
from reelmart.streaming.reviews import (
    ReviewFactStream,
    PendingReviewBuffer,
    ReviewStaging,
)


def _create_replay_stream(
    rows: DataFrame, run_index: Column
) -> tuple[Replay, DataFrame]:
    replay = Replay.of_rows(
        rows, run_index, BACKFILL_RUNS, new_folder(rows.sparkSession, "arrivals")
    )
    return replay, read_parquet_stream(replay.inbox, rows.schema)


def _hash_run_index(by: Column) -> Column:
    return F.pmod(F.hash(by), F.lit(BACKFILL_RUNS))


def stream_review_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream reviews into staging. Unlike the batch job, this keeps all late-arriving reviews."""
    replay, reviews = _create_replay_stream(
        RawTables(spark, data_dir)["dvdreview"], backfill_run_index("arrived_at")
    )
    job = ReviewStaging(new_folder(spark, "review_staging"))
    run_replays(job.writer(reviews), replay)
    return job.read()


def stream_fact_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream reviews into the review fact table. The result matches a full rebuild."""
    tables = RawTables(spark, data_dir)
    replay, reviews = _create_replay_stream(
        tables["dvdreview"], backfill_run_index("arrived_at")
    )
    job = ReviewFactStream(
        new_folder(spark, "review_fact"), tables["dvd"], tables["genre"]
    )
    run_replays(job.writer(reviews), replay)
    return job.read().select(*GRAIN, "reviews", "avg_rating")


def stream_reviews_await_dvds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream reviews and DVDs together, buffering each review until its DVD is staged.

    Reviews whose DVD never arrives keep the ``waiting`` status.
    """
    tables = RawTables(spark, data_dir)
    review_replay, reviews = _create_replay_stream(
        tables["dvdreview"], backfill_run_index("arrived_at")
    )
    dvd_replay, dvds = _create_replay_stream(
        tables["dvd"], _hash_run_index(F.col("dvdid"))
    )
    job = PendingReviewBuffer(new_folder(spark, "awaiting_reviews"))
    review_ratings = reviews.select("memberid", "dvdid", "starvalue", "reviewdate")
    run_replays(job.writer(review_ratings, dvds), review_replay, dvd_replay)
    return job.read()


def stream_member_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream member extracts into the member history table, oldest first."""
    rows = drop_password(RawTables(spark, data_dir)["member_extract"])
    replay, extracts = _create_replay_stream(rows, backfill_run_index("extracted_at"))
    job = MemberHistoryStream(new_folder(spark, "member_history"))
    run_replays(job.writer(extracts), replay)
    return job.read().drop("version_id")


def stream_inventory_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream catalogue snapshots into the month-end stock table in arbitrary order."""
    rows = RawTables(spark, data_dir)["dvd_history"]
    replay, snapshots = _create_replay_stream(
        rows, _hash_run_index(F.col("snapshot_ts"))
    )
    job = MonthEndStockStream(new_folder(spark, "month_end_stock"))
    run_replays(job.writer(snapshots), replay)
    return job.read()


def stream_payment_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream payments through data quality checks and return the counts per payment date.

    A payment and its duplicate may arrive in different batches.
    """
    tables = RawTables(spark, data_dir)
    replay, payments = _create_replay_stream(
        tables["payment"], _hash_run_index(F.col("_metadata.row_index"))
    )
    job = PaymentChecks(new_folder(spark, "payment_checks"), tables["member_extract"])
    run_replays(job.writer(payments), replay)
    return job.read()


def stream_rental_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream rental files into a raw table of valid, deduplicated rows."""
    archive = RawTables(spark, data_dir)["landing_lines"].filter(
        is_in_source_folders([RENTAL])
    )
    job = FileIngest(new_folder(spark, "rental_ingest"), RENTAL)
    with scratch_folder(spark) as landing_dir:
        replay = Replay.of_archive(
            archive, _hash_run_index(F.col("file_path")), BACKFILL_RUNS, landing_dir
        )
        run_replays(job.writer(Landing(landing_dir)), replay)
    return job.read()
