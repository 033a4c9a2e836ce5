"""ID range partitioning for streaming tables, so that a micro-batch scans only the partitions it needs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.sources.tables import VersionedTable

FIRST_BATCH_RANGES = 8


@dataclass(frozen=True)
class IdRanges:
    """Fixed-width ID ranges, numbered modulo ``count`` to bound the number of partitions."""

    width: int | None
    count: int = 4096

    @classmethod
    def of_table(
        cls, table: VersionedTable, batch_df: DataFrame, key: str
    ) -> "IdRanges":
        """Load the range width from run metadata, or estimate it from the first non-empty batch.

        The estimate uses the 10th and 90th ID percentiles, so outliers don't widen the ranges.
        """
        if width := table.last_notes().get("id_width"):
            return cls(width)
        (percentiles,) = batch_df.agg(F.percentile_approx(key, [0.1, 0.9])).first()
        return cls(
            percentiles and (percentiles[1] - percentiles[0]) // FIRST_BATCH_RANGES + 1
        )

    def notes(self) -> dict[str, int | None]:
        """Return the metadata every run must store to keep the ranges fixed for the table's lifetime."""
        return {"id_width": self.width}

    def of(self, key: str) -> Column:
        """Return the ``id_range`` partition column derived from ``key``."""
        return F.expr(f"pmod(`{key}` div {self.width or 1}, {self.count}) AS id_range")
