"""Row selection from timestamped table snapshots.

Rows with the same key and timestamp must be exact duplicates. Selection uses aggregations, so
data is reduced before the shuffle and unused columns are pruned.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.temporal import date_of, month_id


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    agg_func: Callable[[str, str], Column],
) -> DataFrame:
    agg_exprs = [
        agg_func(name, timestamp_col).alias(name)
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs).select(*df.columns)


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], timestamp_col: str
) -> DataFrame:
    """Return the latest row for each key, preserving its null values."""
    return _select_row_per_key(df, keys, timestamp_col, F.max_by)


def get_earliest_rows(
    df: DataFrame, keys: Sequence[str], timestamp_col: str
) -> DataFrame:
    """Return the earliest row for each key, preserving its null values."""
    return _select_row_per_key(df, keys, timestamp_col, F.min_by)


def get_month_end_rows(
    df: DataFrame, keys: Sequence[str], timestamp_col: str
) -> DataFrame:
    """Return each key's latest row in every calendar month it appears in, adding ``monthid``."""
    return get_latest_rows(
        df.withColumn("monthid", month_id(timestamp_col)),
        [*keys, "monthid"],
        timestamp_col,
    )


def get_daily_snapshot_times(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Return the ``earliest`` and ``latest`` snapshot times, one row per day regardless of data volume."""
    by_day = df.groupBy(date_of(timestamp_col).alias("day"))
    return by_day.agg(
        F.min(timestamp_col).alias("earliest"), F.max(timestamp_col).alias("latest")
    )


def select_daily_snapshots(
    df: DataFrame, timestamp_col: str, selector: Column
) -> DataFrame:
    """Keep one snapshot per day. ``selector`` gives its time from ``get_daily_snapshot_times``, or null to skip."""
    selected_times_df = get_daily_snapshot_times(df, timestamp_col).select(
        selector.alias(timestamp_col)
    )
    return df.join(F.broadcast(selected_times_df), timestamp_col, "left_semi").select(
        *df.columns
    )
