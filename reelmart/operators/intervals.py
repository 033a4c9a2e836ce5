"""Concurrency counts for overlapping time intervals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.temporal import month_id
from reelmart.operators.joins import HotKeys


def compute_monthly_peak_concurrency(
    intervals: DataFrame,
    month_starts: DataFrame,
    key: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Compute ``peak``, the maximum number of concurrent intervals per key and ``monthid``.

    ``intervals`` has the key, ``start`` (inclusive) and ``end`` (exclusive, null if open-ended).
    ``month_starts`` has the key and ``moment``, the start timestamp of each requested month;
    only those months account for intervals already open at the start of the month.

    Concurrency is a running sum of +1 per start and -1 per end, computed within time buckets and then
    across bucket totals. Hot keys use hourly buckets to spread their rows across tasks; other keys
    use monthly buckets, which reduces them to one row per month.
    """
    start, end = F.col("start"), F.col("end")
    boundary_events = F.array(
        F.struct(start.alias("moment"), F.lit(1).alias("change")),
        F.struct(end.alias("moment"), F.lit(-1).alias("change")),
    )
    hour_of_month = F.dayofmonth("moment") * 24 + F.hour("moment")
    time_bucket = F.when(
        (hot_keys or HotKeys(intervals, key)).include(key), hour_of_month
    ).otherwise(0)
    deltas = (
        intervals.filter(start.isNotNull() & (end.isNull() | (end > start)))
        .select(key, F.inline(boundary_events))
        .filter(F.col("moment").isNotNull())
        .union(month_starts.select(key, "moment", F.lit(0)))
        .groupBy(key, "moment")
        .agg(F.sum("change").alias("change"))
        .withColumns({"monthid": month_id("moment"), "slice": time_bucket})
    )
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    bucket_window = (
        Window.partitionBy(key, "monthid", "slice")
        .orderBy("moment")
        .rowsBetween(*running_frame)
    )
    bucket_totals = (
        deltas.withColumn("rise", F.sum("change").over(bucket_window))
        .groupBy(key, "monthid", "slice")
        .agg(F.sum("change").alias("change"), F.max("rise").alias("rise"))
    )
    key_window = (
        Window.partitionBy(key).orderBy("monthid", "slice").rowsBetween(*running_frame)
    )
    starting_concurrency = F.sum("change").over(key_window) - F.col("change")
    return (
        bucket_totals.withColumn("peak", starting_concurrency + F.col("rise"))
        .groupBy(key, "monthid")
        .agg(F.max("peak").alias("peak"))
    )
