"""Exact and sketch-based table profiling: null counts, cardinality and frequent values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.sets import union_by_name

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14
_SKETCH = f"hll_sketch_agg(nvl2(`{{0}}`, xxhash64(`{{0}}`), NULL), {SKETCH_BITS})"

# With this many counters, the frequent-items sketch has an error below 0.05% of the row count.
FREQUENT_ITEM_COUNTERS = 10_000


def distinct_sketch(column: str) -> Column:
    """Aggregate non-null values of any type into a mergeable HyperLogLog sketch."""
    return F.expr(_SKETCH.format(column))


def _profile_tables(tables: Mapping[str, DataFrame], cardinality_sql: str) -> DataFrame:
    """Profile every column. ``cardinality_sql`` is an aliased aggregate with ``{0}`` as the column placeholder."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        counts_sql = "'{0}' AS column_name, count(*) AS row_count, count_if(`{0}` IS NULL) AS null_count"
        structs_sql = ", ".join(
            f"struct({counts_sql}, {cardinality_sql})".format(name)
            for name in df.columns
        )
        stats_df = df.selectExpr(f"array({structs_sql}) AS columns")
        return stats_df.select(
            F.lit(table_name).alias("table_name"), F.inline("columns")
        )

    return union_by_name(
        profile_table(table_name, df) for table_name, df in tables.items()
    )


def compute_exact_profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count, null count and ``distinct_count`` per column in one scan of each table."""
    return _profile_tables(tables, "count(DISTINCT `{0}`) AS distinct_count")


def compute_approx_profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count, null count and ``distinct_estimate`` per column, shuffling only sketches."""
    return _profile_tables(
        tables, f"hll_sketch_estimate({_SKETCH}) AS distinct_estimate"
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Find values that make up at least ``share`` of a column, using one scan and bounded memory.

    All values at or above ``share`` are returned, and none below half of it. The output columns
    are ``column_name``, ``key_value``, ``rows_estimate`` and ``table_rows``.
    """
    if share < 20 / FREQUENT_ITEM_COUNTERS:
        raise ValueError(f"a share of {share} is within the error of the sketch")
    threshold = 0.75 * share
    top_k = F.lit(int(2 / share) + 1)
    sketches = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.call_function(
                "approx_top_k", F.col(column), top_k, F.lit(FREQUENT_ITEM_COUNTERS)
            ).alias("items"),
        )
        for column in columns
    ]
    return (
        df.agg(F.count("*").alias("table_rows"), F.array(*sketches).alias("sketches"))
        .select("table_rows", F.inline("sketches"))
        .select(
            "column_name",
            F.inline("items").alias("key_value", "rows_estimate"),
            "table_rows",
        )
        .filter(F.col("rows_estimate") >= threshold * F.col("table_rows"))
    )
