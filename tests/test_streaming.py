"""Test that streaming jobs produce correct results, including after a mid-batch failure."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from reelmart.mart.members import drop_password
from reelmart.mart.sources import GENRE, RENTAL, RawTables
from reelmart.queries import streams, streams_sql
from reelmart.sources.landing import Landing
from reelmart.sources.location import Location
from reelmart.streaming import arrivals
from reelmart.streaming.arrivals import (
    Replay,
    read_parquet_stream,
    catch_up,
    run_replays,
)
from reelmart.streaming.ingest import FileIngest
from reelmart.streaming.members import MemberHistoryStream
from reelmart.streaming.payments import PaymentChecks
from reelmart.streaming.reviews import PendingReviewBuffer, ReviewStaging
from tests.support import Stopped, assert_same_rows, create_raw_table, write_files


@pytest.mark.parametrize(
    "name",
    [
        "stream_fact_review",
        "stream_reviews_await_dvds",
        "stream_member_history",
        "stream_inventory_month_end",
        "stream_payment_checks",
        "stream_rental_file_ingest",
    ],
)
def test_writes_exactly_once_despite_failures_before_and_after_commit(
    spark, small, name
):
    original_write_text = Location.write_text
    failed_paths = []

    def fail_before_and_after_commit(location, text):
        should_fail = (
            location.path.endswith("/run=1.json")
            and "/deliveries/" not in location.path
        )
        if not should_fail or location.path in failed_paths:
            original_write_text(location, text)
        if should_fail:
            failed_paths.append(location.path)
            raise Stopped

    def catch_up_with_retries(writer):
        try:
            catch_up(writer)
        except Exception as error:
            assert "Stopped" in str(error) and len(failed_paths) <= 6
            catch_up_with_retries(writer)

    with (
        mock.patch.object(Location, "write_text", fail_before_and_after_commit),
        mock.patch.object(arrivals, "catch_up", catch_up_with_retries),
    ):
        result = small.run(spark, getattr(streams, name))
    small.assert_matches(result, getattr(streams_sql, name.upper()))
    assert len(failed_paths) >= 2


def test_rerun_without_new_files_appends_no_rows(spark, small, folder):
    reviews_df = RawTables(spark, small.folder)["dvdreview"]
    reviews_df.repartition(3).write.parquet((folder / "inbox").path)
    job = ReviewStaging(folder / "job")
    for _ in range(2):
        catch_up(
            job.writer(
                read_parquet_stream(folder / "inbox", reviews_df.schema, max_bytes=1)
            )
        )
    assert_same_rows(job.read(), small.fetch(streams_sql.STREAM_REVIEW_APPEND))


def test_member_history_handles_extract_split_across_batches(spark, small, folder):
    extracts_df = drop_password(RawTables(spark, small.folder)["member_extract"])
    is_second_batch = F.expr(
        "(date(extracted_at), memberid) > (DATE '2023-02-28', 40L)"
    )
    replay = Replay.of_rows(extracts_df, is_second_batch.cast("int"), 2, folder)
    job = MemberHistoryStream(folder / "job")
    run_replays(
        job.writer(read_parquet_stream(replay.inbox, extracts_df.schema)), replay
    )
    assert_same_rows(
        job.read().drop("version_id"), small.fetch(streams_sql.STREAM_MEMBER_HISTORY)
    )


def test_review_is_buffered_until_dvd_arrives(spark, small, folder):
    job = PendingReviewBuffer(folder)
    dvd_df = RawTables(spark, small.folder)["dvd"]
    reviews_df = create_raw_table(
        spark, "dvdreview", dict(dvdid=7), dict(dvdid=7), dict(dvdid=-1)
    )
    job.apply(reviews_df, dvd_df.filter("dvdid <> 7"), 0)
    assert_same_rows(job.read().select("status"), [("waiting",)] * 3)
    job.apply(reviews_df.filter("false"), dvd_df, 1)
    expected = [(7, "released"), (7, "released"), (-1, "waiting")]
    assert_same_rows(job.read().select("dvdid", "status"), expected)
    assert job.staged_dvds.read().count() == dvd_df.count()


def test_duplicate_invalid_payment_is_quarantined_once(spark, folder):
    job = PaymentChecks(
        folder, create_raw_table(spark, "member_extract", dict(memberid=1))
    )
    valid_payment = dict(paymentid=1, memberid=1, amountpaid=20)
    invalid_payment = dict(paymentid=2, memberid=9)
    job.apply(
        create_raw_table(
            spark, "payment", valid_payment, invalid_payment, invalid_payment
        ),
        0,
    )
    job.apply(create_raw_table(spark, "payment", invalid_payment), 1)
    assert_same_rows(
        job.quarantine.read(), [(2, 9, None, None, None, False, True, True)]
    )
    assert_same_rows(job.read(), [(None, 2, 2, 0, 1, 1)])


def test_id_range_partitioning_is_fixed_by_first_non_empty_batch(spark, folder):
    job = PaymentChecks(folder, create_raw_table(spark, "member_extract"))
    for batch_id, ids in enumerate([[], [*range(1000), 10**15], [999, 1000]]):
        job.apply(
            create_raw_table(
                spark, "payment", *[dict(paymentid=i, memberid=1) for i in ids]
            ),
            batch_id,
        )
    assert len((job.checked.folder / "run=1").names("id_range")) == 11
    assert (job.checked.folder / "run=2").names("id_range") == ["id_range=9"]
    assert job.read().select("payments", "repeated_rows").first() == (1002, 1)


def test_ingest_quarantines_malformed_lines_and_deduplicates_across_batches(folder):
    job = FileIngest(folder / "job", RENTAL)
    landing = Landing(folder / "inbox")
    # The malformed line is synthetic test data.
    for files in (
        {"rental/a.csv": "1,1,1,,,\njunk\n"},
        {"rental/b.csv": "01,1,1,,,\n\n1,2,1,,,\n"},
    ):
        write_files(landing.root.path, files)
        catch_up(job.writer(landing))
    assert_same_rows(job.read().select("rentalid", "memberid"), [(1, 1), (1, 2)])
    assert_same_rows(
        job.quarantine.read(), [("rental", "rental/a.csv", "junk", "field_count")]
    )
    with pytest.raises(ValueError, match="whole files"):
        FileIngest(folder, GENRE)
