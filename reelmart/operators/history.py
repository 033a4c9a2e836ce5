"""SCD Type 2 history: convert table snapshots into versions with validity ranges."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelmart.functions.columns import differs


@dataclass(frozen=True)
class ScdConfig:
    """SCD2 settings: business keys, snapshot timestamp column and columns whose changes create a version."""

    keys: tuple[str, ...]
    copied_at: str
    tracked: tuple[str, ...]

    def timeline(self) -> WindowSpec:
        """Return a window partitioned by key and ordered by snapshot timestamp.

        Use it after deduplication, so that each key has at most one row per snapshot regardless of
        table size.
        """
        return Window.partitionBy(*self.keys).orderBy(self.copied_at)


def build_scd2_history(
    snapshots: DataFrame, config: ScdConfig, count_as: str | None = None
) -> DataFrame:
    """Build one row per version, valid from ``valid_from`` until ``valid_to`` (null if current).

    A version starts at a key's first row and whenever its tracked columns differ from the previous
    row, using null-safe comparison. It keeps all values from its first row and is not closed when the
    key is missing from a snapshot. ``count_as`` names an optional column counting each version's snapshots.
    """
    window = config.timeline()
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tracked = F.struct(*config.tracked)
    helper_cols = {"_opens": differs(tracked, F.lag(tracked).over(window))}
    output_cols = [
        *[name for name in snapshots.columns if name != config.copied_at],
        F.col(config.copied_at).alias("valid_from"),
        F.lead(config.copied_at).over(window).alias("valid_to"),
    ]
    if count_as:
        helper_cols["_number"] = F.row_number().over(window)
        helper_cols["_end"] = F.count("*").over(unbounded_window) + 1
        next_version_row = F.coalesce(F.lead("_number").over(window), "_end")
        output_cols.append((next_version_row - F.col("_number")).alias(count_as))
    return (
        _deduplicate_and_partition(snapshots, config)
        .withColumns(helper_cols)
        .filter("_opens")
        .select(*output_cols)
    )


def _deduplicate_and_partition(snapshots: DataFrame, config: ScdConfig) -> DataFrame:
    """Deduplicate rows and partition them by key in a single shuffle.

    Map-side aggregation drops duplicates first, so a heavily duplicated key can't overload one task.
    """
    values = F.struct(*[name for name in snapshots.columns if name not in config.keys])
    grouped = snapshots.groupBy(*config.keys).agg(F.collect_set(values).alias("_rows"))
    return grouped.select(*config.keys, F.inline("_rows"))


def get_current_versions(history: DataFrame) -> DataFrame:
    """Return the current version of each key."""
    return history.filter(F.col("valid_to").isNull())


def versions_to_snapshots(
    history: DataFrame, config: ScdConfig, columns: list[str]
) -> DataFrame:
    """Convert each version back to its first snapshot row, so it can be unioned with later snapshots."""
    return history.withColumnRenamed("valid_from", config.copied_at).select(*columns)
