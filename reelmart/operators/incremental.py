"""New-row detection for incremental loads and change detection between two table snapshots."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.columns import all_of, differs
from reelmart.functions.temporal import timestamp_literal
from reelmart.operators.joins import HotKeys, lookup_join
from reelmart.operators.sizing import is_broadcastable

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
DELETED = "deleted"


def filter_new_keys(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return the source rows whose key isn't in ``target``, which must have one row per key."""
    return lookup_join(source, target.select(*keys), keys, "left_anti", hot=hot_keys)


def flag_new_rows(
    batch: DataFrame, target: DataFrame, columns: Sequence[str], partition_col: str
) -> DataFrame:
    """Add an ``unseen`` flag that is true for batch rows with no null-safe match in ``target`` on ``columns``.

    Both sides must be unique on ``columns``, which must determine the target's ``partition_col``.
    A large target is pruned to the batch's partitions. If the batch's keys are small enough, they
    are broadcast in a semi join to avoid shuffling the target.
    """
    join_condition = all_of(F.equal_null(name, f"_stored_{name}") for name in columns)
    existing = target.selectExpr(
        *[f"`{name}` AS `_stored_{name}`" for name in (*columns, partition_col)]
    )
    target_partition = F.col(f"_stored_{partition_col}")
    if not is_broadcastable(existing):
        batch_partitions = [
            value for (value,) in batch.select(partition_col).distinct().collect()
        ]
        existing = existing.filter(target_partition.isin(batch_partitions))
        if is_broadcastable(batch_keys := batch.select(*columns)):
            existing = existing.join(
                F.broadcast(batch_keys), join_condition, "left_semi"
            )
    joined = batch.join(existing, join_condition, "left")
    return joined.select(*batch.columns, target_partition.isNull().alias("unseen"))


def since_high_water_mark(
    source: DataFrame,
    target: DataFrame,
    timestamp_col: str,
    watermark: datetime | None,
    keys: Sequence[str],
) -> DataFrame:
    """Return source rows not yet loaded with a timestamp at or after ``watermark``, the target's maximum.

    The watermark is a literal, so the filter can be pushed down to both scans. Only target rows
    exactly at the watermark are compared on ``keys``. Rows with a null timestamp are excluded.
    """
    if watermark is None:
        return source.filter(F.col(timestamp_col).isNotNull())
    join_keys = [*keys, timestamp_col]
    boundary_keys = (
        target.filter(F.col(timestamp_col) == timestamp_literal(watermark))
        .select(*join_keys)
        .distinct()
    )
    return filter_new_keys(
        source.filter(F.col(timestamp_col) >= timestamp_literal(watermark)),
        boundary_keys,
        join_keys,
    )


def join_old_and_new(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join two snapshots on ``keys``, packing non-key columns into ``old`` and ``new`` structs.

    A struct is null if the key is missing from that snapshot. Each snapshot must have one row per key.
    """
    values = F.struct(*[name for name in new.columns if name not in keys])
    return old.select(*keys, values.alias("old")).join(
        new.select(*keys, values.alias("new")), list(keys), "full"
    )


@dataclass(frozen=True)
class AuditColumns:
    """Names of the optional columns that record when a row was created and last updated."""

    created: str | None = None
    changed: str | None = None


def compute_row_changes(
    target: DataFrame,
    source: DataFrame,
    active_keys: DataFrame | None = None,
    audit: AuditColumns = AuditColumns(),
) -> DataFrame:
    """Return the changes needed to merge ``source`` into ``target``: key, ``action``, ``old`` and ``new``.

    Both sides must be unique on the key, their first column. Source rows are upserted, overwriting all
    columns, even with nulls. Rows that match apart from the ``audit`` columns are reported as unchanged,
    without values. If ``active_keys`` is given, any key missing from it is deleted or not inserted.
    """
    key, *value_cols = source.columns
    old = target.select(key, F.struct(*value_cols).alias("old"))
    new = source.select(key, F.struct(*value_cols).alias("new"))
    if active_keys is None:
        if is_broadcastable(source):
            old = old.join(F.broadcast(source.select(key)), key, "left_semi")
        joined = new.join(old, key, "left").withColumn("stays", F.lit(True))
    else:
        active_flags = active_keys.select(key, F.lit(True).alias("stays")).distinct()
        joined = new.join(old, key, "full").join(active_flags, key, "left")
    if audit.created:
        created_at = F.coalesce(f"old.{audit.created}", f"new.{audit.created}")
        joined = joined.withColumn(
            "new", F.col("new").withField(audit.created, created_at)
        )
    comparison_cols = [F.col("old"), F.col("new")]
    if audit.changed:
        comparison_cols = [
            column.dropFields(audit.changed) for column in comparison_cols
        ]
    action = (
        F.when(F.isnull("stays"), F.when(F.isnotnull("old"), DELETED))
        .when(F.isnull("new"), None)
        .when(F.isnull("old"), INSERTED)
        .when(differs(*comparison_cols), UPDATED)
        .otherwise(UNCHANGED)
    )
    return (
        joined.withColumn("action", action)
        .dropna(subset=["action"])
        .select(
            key,
            "action",
            F.when(F.col("action").isin(UPDATED, DELETED), F.col("old")).alias("old"),
            F.when(F.col("action").isin(UPDATED, INSERTED), F.col("new")).alias("new"),
        )
    )
