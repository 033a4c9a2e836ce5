"""Streaming updates to month-end stock from catalogue snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from reelmart.mart.inventory_fact import get_month_end_snapshots
from reelmart.mart.sources import STOCK_COUNTS
from reelmart.operators.snapshots import get_latest_rows
from reelmart.sources.location import Location
from reelmart.sources.tables import MergeTable
from reelmart.streaming.arrivals import for_each_batch


def _merge_latest_snapshots(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    return get_latest_rows(
        stored.unionByName(arrived), ["dvdid", "monthid"], "snapshot_ts"
    )


class MonthEndStockStream:
    """Maintains the latest stock counts per DVD and month. Late snapshots never overwrite newer ones."""

    def __init__(self, folder: Location):
        self.folder = folder
        self.table = MergeTable(folder / "month_end_stock", "monthid")

    def writer(self, snapshots_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that passes only the required columns of each micro-batch to ``apply``."""
        counts_df = snapshots_df.select("dvdid", "snapshot_ts", *STOCK_COUNTS)
        return for_each_batch(counts_df, self.apply, self.folder)

    def apply(self, snapshots_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch of catalogue snapshots into the affected month partitions."""
        updates_df = get_month_end_snapshots(snapshots_df).select(
            "dvdid", "monthid", "snapshot_ts", *STOCK_COUNTS
        )
        self.table.merge(updates_df, _merge_latest_snapshots, batch_id)

    def read(self) -> DataFrame:
        """Return month-end stock, with one row per DVD and month."""
        return self.table.read()
