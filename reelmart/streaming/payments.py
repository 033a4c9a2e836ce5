"""Streaming data quality checks for payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from reelmart.functions.columns import any_of
from reelmart.functions.temporal import date_of
from reelmart.mart.checks import is_invalid_fee
from reelmart.operators.incremental import flag_new_rows
from reelmart.operators.joins import HotKeys, lookup_join
from reelmart.sources.location import Location
from reelmart.sources.tables import AppendTable
from reelmart.sources.workspace import materialize
from reelmart.streaming.arrivals import for_each_batch
from reelmart.streaming.id_ranges import IdRanges

FAILURE_COLUMNS = ("wrong_amount", "missing_amount", "unknown_member")
COUNT_COLUMNS = ("payments", "repeated_rows", *FAILURE_COLUMNS)


class PaymentChecks:
    """Validates each payment on first arrival and maintains counts by payment date.

    ``checked`` stores each batch's payments with their validation results, and later batches use
    it to detect duplicates. The quarantine and summary are derived from it, so replaying a batch
    that was interrupted between the three table writes completes the remaining ones.
    """

    def __init__(self, folder: Location, extracts_df: DataFrame):
        """Materialize the member IDs up front so that batches don't have to scan the extracts."""
        self.folder = folder
        self.checked = AppendTable(folder / "checked", partition_by="id_range")
        self.quarantine = AppendTable(folder / "quarantine")
        self._summaries = AppendTable(folder / "daily_summary")
        self._members = materialize(
            extracts_df.selectExpr("memberid", "true AS is_member").distinct(), "ids"
        )

    def writer(self, payments_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that calls ``apply`` on each micro-batch."""
        return for_each_batch(payments_df, self.apply, self.folder)

    def apply(self, payments_df: DataFrame, batch_id: int) -> None:
        """Validate a micro-batch, quarantine new failures, and write the updated summary."""
        if self._summaries.has_run(batch_id):
            return
        ranges = IdRanges.of_table(self.checked, payments_df, "paymentid")
        self.checked.append(
            self._verdicts(payments_df, ranges), batch_id, ranges.notes()
        )
        checked_df = self.checked.read_run(batch_id)
        failures_df = checked_df.filter(
            F.col("unseen") & any_of(map(F.col, FAILURE_COLUMNS))
        )
        self.quarantine.append(
            failures_df.drop("copies", "id_range", "unseen"), batch_id
        )
        self._summaries.append(self._updated_summary(checked_df), batch_id)

    def read(self) -> DataFrame:
        """Return the ``COUNT_COLUMNS`` totals per ``paid_date`` as of the latest batch."""
        return self._summaries.read_run(self._summaries.next_run() - 1)

    def _verdicts(self, payments_df: DataFrame, ranges: IdRanges) -> DataFrame:
        deduplicated_df = payments_df.groupBy(*payments_df.columns).agg(
            F.count("*").alias("copies")
        )
        incoming_df = deduplicated_df.select("*", ranges.of("paymentid"))
        existing_df = (
            self.checked.read().filter("unseen")
            if self.checked.runs()
            else incoming_df.filter("false")
        )
        flagged_df = flag_new_rows(incoming_df, existing_df, ["paymentid"], "id_range")
        return (
            lookup_join(
                flagged_df,
                self._members,
                "memberid",
                hot=HotKeys(payments_df, "memberid"),
            )
            .withColumns(
                {
                    "wrong_amount": is_invalid_fee(),
                    "missing_amount": F.isnull("amountpaid"),
                    "unknown_member": F.isnull("is_member"),
                }
            )
            .drop("is_member")
        )

    def _updated_summary(self, checked_df: DataFrame) -> DataFrame:
        is_new = F.col("unseen")
        counts_df = checked_df.select(
            date_of("amountpaiddate").alias("paid_date"),
            is_new.cast("long").alias("payments"),
            (F.col("copies") - is_new.cast("long")).alias("repeated_rows"),
            *[
                (is_new & F.col(name)).cast("long").alias(name)
                for name in FAILURE_COLUMNS
            ],
        )
        if self._summaries.runs():
            counts_df = counts_df.unionByName(self.read())
        return counts_df.groupBy("paid_date").agg(
            *[F.sum(name).alias(name) for name in COUNT_COLUMNS]
        )
