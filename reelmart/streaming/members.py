"""Streaming updates to the SCD Type 2 member history."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from reelmart.mart.members import MEMBER_SCD_CONFIG, drop_password
from reelmart.plans.history import HistoryTable
from reelmart.sources.location import Location
from reelmart.streaming.arrivals import for_each_batch


class MemberHistoryStream:
    """Merges micro-batches that arrive in time order. Each may contain multiple or partial extracts."""

    def __init__(self, folder: Location):
        self.folder = folder
        self._history = HistoryTable(folder / "members", MEMBER_SCD_CONFIG)

    def writer(self, extracts_df: DataFrame) -> DataStreamWriter:
        """Return the stream writer. The history table detects replays by content, so it needs no batch ID."""
        members_df = drop_password(extracts_df)
        return for_each_batch(
            members_df, lambda batch_df, _: self._history.merge(batch_df), self.folder
        )

    def read(self) -> DataFrame:
        """Return all member versions."""
        return self._history.read()
