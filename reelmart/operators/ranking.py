"""Top-N selection and ranking without sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.columns import ColumnOrName
from reelmart.operators.joins import NO_HOT_KEYS, HotKeys, lookup_join
from reelmart.sources.workspace import materialize

BLOCK_SIZE = 64


def top_n_rows(df: DataFrame, order_by: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the first ``n`` rows in the given order, with a 1-based rank in ``place``.

    Each task computes a local top N, so only those rows are merged and ranked.
    """
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn(
        "place", F.row_number().over(Window.orderBy(*order_by)).cast("long")
    )


def top_n_groups(
    df: DataFrame, group_col: str, measure: Column, measure_name: str, n: int
) -> DataFrame:
    """Return the top ``n`` groups by ``measure``, with ``place``. Nulls sort last; the lower key breaks ties."""
    totals_df = df.groupBy(group_col).agg(measure.alias(measure_name))
    return top_n_rows(
        totals_df, [F.desc_nulls_last(measure_name), F.asc_nulls_last(group_col)], n
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int = 1,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based rank in ``place``.

    Spark applies the limit in each task before the shuffle, so skewed groups stay small.
    """
    ranked_df = df.withColumn(
        "place", F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked_df.filter(F.col("place") <= n).withColumn(
        "place", F.col("place").cast("long")
    )


def add_position_within_group(
    df: DataFrame, group_col: str, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add a 0-based ``position`` within each non-null group. ``order_by`` must not produce ties.

    Rows are range-partitioned evenly, numbered within each partition, and then offset by the
    group's row count in preceding partitions. Range boundaries come from sampling, so the
    partitioned data is materialized before it is used twice.
    """
    partitioned_df = df.repartitionByRange(group_col, *order_by).sortWithinPartitions(
        group_col, *order_by
    )
    partitioned_df = materialize(
        partitioned_df.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        ),
        "ranges",
    )
    range_stats_df = partitioned_df.groupBy(group_col, "_range").agg(
        F.count("*").alias("size"), F.min("_serial").alias("first")
    )
    preceding_rows = F.sum("size").over(
        Window.partitionBy(group_col).orderBy("_range")
    ) - F.col("size")
    offsets_df = range_stats_df.select(
        group_col, "_range", (preceding_rows - F.col("first")).alias("_shift")
    )
    return lookup_join(
        partitioned_df, offsets_df, [group_col, "_range"], "inner", hot=NO_HOT_KEYS
    ).select(*df.columns, (F.col("_serial") + F.col("_shift")).alias("position"))


def find_first_free_positions(
    groups_df: DataFrame, occupied_df: DataFrame, n: int
) -> DataFrame:
    """Return each group's ``n`` lowest unoccupied ``position`` values (0-based), ranked in ``place``.

    This finds the top-ranked items a member hasn't had without a cross join against the full
    ranking. ``occupied_df`` has the columns of ``groups_df`` plus ``position``.

    Occupied positions are aggregated into one 64-bit mask per block, and the result comes from a
    group's first non-full blocks. An empty block only matters if it is the first, or follows a
    block with fewer than ``n`` free bits, which must have one of its lowest ``n`` bits set.
    """
    if not 1 <= n <= BLOCK_SIZE:
        raise ValueError(f"count must lie between 1 and {BLOCK_SIZE}")
    keys = groups_df.columns
    block_sql = f"struct(position div {BLOCK_SIZE} AS block, shiftleft(1L, int(position % {BLOCK_SIZE})) AS mask)"
    next_block_sql = f"struct(position div {BLOCK_SIZE} + 1 AS block, 0L AS mask)"
    candidates_sql = f"if(position % {BLOCK_SIZE} < {n}, array({block_sql}, {next_block_sql}), array({block_sql}))"
    blocks_df = (
        occupied_df.selectExpr(*keys, f"inline({candidates_sql})")
        .union(groups_df.selectExpr(*keys, "0L", "0L"))
        .groupBy(*keys, "block")
        .agg(F.bit_or("mask").alias("mask"))
        .withColumn("free", BLOCK_SIZE - F.bit_count("mask"))
        .filter("free > 0")
    )
    preceding_free_count = F.sum("free").over(
        Window.partitionBy(*keys).orderBy("block")
    ) - F.col("free")
    low_bits_sql = f"sequence(0, least(bit_count(mask) + {n}, {BLOCK_SIZE}) - 1)"
    free_bits_sql = (
        f"slice(filter({low_bits_sql}, i -> getbit(mask, i) = 0), 1, int({n} - found))"
    )
    return (
        top_n_per_group(blocks_df, keys, ["block"], n)
        .withColumn("found", preceding_free_count)
        .filter(f"found < {n}")
        .selectExpr(
            *keys, "block", "found", f"posexplode({free_bits_sql}) AS (index, bit)"
        )
        .selectExpr(
            *keys,
            "found + index + 1 AS place",
            f"block * {BLOCK_SIZE} + bit AS position",
        )
    )


def join_ranking_by_position(
    positions_df: DataFrame, ranking_df: DataFrame, group_col: str, n: int
) -> DataFrame:
    """Inner-join selected positions to a ranking produced by ``add_position_within_group``.

    Most lookups hit the first few positions of a group, so those are treated as hot keys.
    """
    join_keys = [group_col, "position"]
    hot_keys = HotKeys(ranking_df.filter(F.col("position") <= n), join_keys)
    return lookup_join(positions_df, ranking_df, join_keys, "inner", hot=hot_keys)
