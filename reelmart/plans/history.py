"""Incremental maintenance of an SCD Type 2 history table from source snapshots."""

from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reelmart.functions.columns import surrogate_key
from reelmart.functions.temporal import timestamp_literal
from reelmart.operators.history import (
    ScdConfig,
    versions_to_snapshots,
    build_scd2_history,
)
from reelmart.sources.location import Location
from reelmart.sources.tables import OpenClosedTable


class SnapshotRejectedError(ValueError):
    """Raised when a snapshot would corrupt the history. The history is left unchanged."""


class HistoryTable:
    """An SCD Type 2 table where each row version has a deterministic ``version_id``.

    A merge reads and rewrites only the open versions. Closed versions are written once.
    """

    def __init__(self, location: Location, scd_config: ScdConfig):
        self.table = OpenClosedTable(location)
        self.tracking = scd_config

    def read(self) -> DataFrame:
        """Return all row versions."""
        return self.table.read()

    def newest_copy(self) -> datetime | None:
        """Return the timestamp of the latest merged snapshot, if any."""
        runs = self.table.runs()
        watermark = self.table.notes(runs[-1])["newest"] if runs else None
        return datetime.fromisoformat(watermark) if watermark else None

    def merge_newer(self, snapshots_df: DataFrame) -> None:
        """Merge from a source that retains old snapshots, reading only those after the latest merged one."""
        if watermark := self.newest_copy():
            snapshots_df = snapshots_df.filter(
                F.col(self.tracking.copied_at) > timestamp_literal(watermark)
            )
        self.merge(snapshots_df)

    def merge(self, snapshots_df: DataFrame) -> None:
        """Merge any number of snapshots, or additional rows for the latest one.

        Replaying an earlier run's exact input is a no-op. Any other snapshot older than the latest
        merged one is rejected, as is a snapshot with null or conflicting keys.
        """
        runs = self.table.runs()
        watermark = self.newest_copy()
        existing_df = snapshots_df.filter(F.lit(False))
        if runs:
            existing_df = versions_to_snapshots(
                self.table.read_open(), self.tracking, snapshots_df.columns
            )
        summary = self._examine(snapshots_df, existing_df, watermark)
        if summary.null_key:
            raise SnapshotRejectedError("a row has no key or no time")
        if summary.conflict:
            raise SnapshotRejectedError(
                "one copy holds different rows for the same key"
            )
        if runs and summary.oldest is None:
            return
        if watermark and summary.oldest <= watermark:
            if any(
                self.table.notes(run)["content"] == summary.content
                for run in reversed(runs)
            ):
                return
            if summary.oldest < watermark:
                raise SnapshotRejectedError(
                    f"the copy of {summary.oldest} is older than that of {watermark}"
                )
        merged_df = build_scd2_history(
            existing_df.unionByName(snapshots_df), self.tracking
        )
        self.table.advance(
            merged_df.select(
                *merged_df.columns[:-2],
                surrogate_key(*self.tracking.keys, "valid_from").alias("version_id"),
                "valid_from",
                "valid_to",
            ),
            F.isnull("valid_to"),
            max(runs, default=0) + 1,
            {
                "newest": summary.newest and summary.newest.isoformat(),
                "content": summary.content,
            },
        )

    def _examine(
        self,
        snapshots_df: DataFrame,
        existing_df: DataFrame,
        watermark: datetime | None,
    ) -> Row:
        """Summarize the incoming snapshots for validation, shuffling only keys and row hashes."""
        timestamp_col = self.tracking.copied_at
        key_cols = [*self.tracking.keys, timestamp_col]
        # xxhash64 skips nulls, so hash a null indicator for each column too.
        hash_inputs = ", ".join(
            f"`{name}`, `{name}` IS NULL" for name in snapshots_df.columns
        )
        projection = [*key_cols, f"xxhash64({hash_inputs}) AS hash"]
        hashes_df = snapshots_df.selectExpr(*projection, "true AS given")
        if watermark:
            latest_existing_df = existing_df.filter(
                F.col(timestamp_col) == timestamp_literal(watermark)
            )
            hashes_df = hashes_df.union(
                latest_existing_df.selectExpr(*projection, "false")
            )
        per_key_df = hashes_df.groupBy(*key_cols).agg(
            F.min("hash").alias("hash"),
            F.max("hash").alias("other"),
            F.max("given").alias("given"),
        )
        has_null = " OR ".join(f"`{name}` IS NULL" for name in key_cols)
        summary_df = per_key_df.filter("given").selectExpr(
            f"min(`{timestamp_col}`) AS oldest",
            f"max(`{timestamp_col}`) AS newest",
            f"bool_or({has_null}) AS null_key",
            "bool_or(hash <> other) AS conflict",
            "bit_xor(hash) AS content",
        )
        return summary_df.first()
