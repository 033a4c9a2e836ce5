"""Skew-resistant joins for data where one key accounts for a large share of the rows.

Salts are deterministic hashes of row content, so a task retried after an executor failure sends
every row to the same partition as before.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.sizing import is_broadcastable, get_shuffle_partitions
from reelmart.session import cached

HOT_SHARE = 0.005
MAX_SALTS = 8192

# With this many counters, the sketch overestimates a key's share by less than HOT_SHARE / 5.
SKETCH_COUNTERS = 3000

# Keys with this share of the fact rows get the maximum salt count; smaller keys get proportionally fewer.
FULLY_SALTED_SHARE = 0.25

# Buckets are hash-partitioned across tasks, which only balances well with several buckets per task.
PIECES_PER_TASK = 8


def _to_key_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


class HotKeys:
    """Keys that account for at least ``HOT_SHARE`` of a table's rows, detected lazily and cached."""

    def __init__(self, rows: DataFrame | None, keys: str | Sequence[str] = ()):
        self._rows = rows
        self._keys = _to_key_list(keys)

    @cached_property
    def shares(self) -> dict[int, float]:
        """Row share by hot key hash, estimated in one pass. Has at most ``1 / HOT_SHARE`` entries."""
        hashed_df = self._rows.select(F.xxhash64(*self._keys).alias("key"))
        sketch_sql = f"approx_top_k(key, {round(1 / HOT_SHARE)}, {SKETCH_COUNTERS})"
        top_keys, total_rows = hashed_df.selectExpr(sketch_sql, "count(*)").first()
        return {
            key: count / total_rows
            for key, count in top_keys
            if count >= total_rows * HOT_SHARE
        }

    @property
    def hashes(self) -> list[int]:
        """Hashes of the hot keys."""
        return list(self.shares)

    def hash_of(self, *columns: str) -> str:
        """Return SQL that hashes the given columns after casting them to the key's types."""
        dtypes = [self._rows.schema[key].dataType.simpleString() for key in self._keys]
        key_sql = ", ".join(
            f"try_cast(`{name}` AS {dtype})"
            for name, dtype in zip(columns, dtypes, strict=True)
        )
        return f"xxhash64({key_sql})"

    def include(self, *columns: str) -> Column:
        """Return a predicate matching hot keys in these columns. Keys just below the threshold may match too."""
        return F.expr(
            f"{self.hash_of(*columns)} IN ({', '.join(map(str, self.hashes))})"
            if self.hashes
            else "false"
        )


class CountedHotKeys(HotKeys):
    """Hot keys derived from precomputed row counts per key."""

    def __init__(self, counts_df: DataFrame, key: str, count: str):
        super().__init__(counts_df, key)
        self._count = count

    @cached_property
    def shares(self) -> dict[int, float]:
        """Exact row share by hot key hash. Has at most ``1 / HOT_SHARE`` entries."""
        share = F.try_divide(self._count, self._rows.agg(F.sum(self._count)).scalar())
        shares_df = self._rows.select(F.xxhash64(*self._keys), share.alias("share"))
        return dict(shares_df.filter(F.col("share") > HOT_SHARE).collect())


# Skips salting for facts that have few rows per key by design, such as one per member and month.
NO_HOT_KEYS = HotKeys(None)


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a fact table to a dimension that has one or a few rows per join key.

    The dimension is broadcast if it is small enough. Otherwise both sides are shuffled: fact rows
    with hot keys are salted, and only those keys' dimension rows are replicated, once per salt.
    Adaptive query execution (AQE) handles any remaining skew, such as many identical fact rows.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. ``where`` is an additional
    join condition. Hot keys are detected by scanning the join key of ``facts``; if ``facts`` is
    expensive to compute, pass ``hot`` built from its stored source table.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup can't be a {how} join")
    join_keys = _to_key_list(on)
    if is_broadcastable(dimension):
        dimension = F.broadcast(dimension)
    elif hot is not NO_HOT_KEYS:
        salts = _salt_count(facts, join_keys, hot or HotKeys(facts, join_keys))
        facts = _add_salt(facts, salts)
        dimension = _with_every_salt(dimension, salts)
        join_keys = [*join_keys, "_salt"]
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` = `{alias}`" for key, alias in aliases.items())
    )
    if where is not None:
        join_condition &= where
    joined_df = facts.join(dimension.withColumnsRenamed(aliases), join_condition, how)
    return joined_df.drop("_salt", *aliases.values())


@contextmanager
def repeated_lookup(
    facts: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that left-joins the same facts to any given dimension.

    The facts are salted, repartitioned, sorted and cached once, so each join only shuffles the dimension.
    """
    keys = [key, "_salt"]
    partitions = get_shuffle_partitions(facts)
    salts = _salt_count(facts, [key], HotKeys(facts, key))
    with cached(
        _add_salt(facts, salts)
        .repartition(partitions, *keys)
        .sortWithinPartitions(*keys)
    ) as salted_df:
        # Materialize the cache, since later plans can't see its partitioning until it is populated.
        salted_df.count()
        yield lambda dimension: salted_df.join(
            _with_every_salt(dimension, salts), keys, "left"
        ).drop("_salt")


def _salt_count(facts: DataFrame, keys: Sequence[str], hot: HotKeys) -> Column:
    """Return each key's salt count, scaled by row share so more hot keys don't increase replication."""
    max_salts = min(get_shuffle_partitions(facts) * PIECES_PER_TASK, MAX_SALTS)
    salt_counts = {
        key: ceil(max_salts * min(share / FULLY_SALTED_SHARE, 1))
        for key, share in hot.shares.items()
    }
    map_entries = ", ".join(f"{key}L, {count}" for key, count in salt_counts.items())
    key_salt_count = F.expr(
        f"cast(map({map_entries}) AS map<bigint, int>)[{hot.hash_of(*keys)}]"
    )
    return F.when(hot.include(*keys), key_salt_count).otherwise(1)


def _add_salt(facts: DataFrame, salts: Column) -> DataFrame:
    return facts.withColumn("_salt", F.pmod(F.hash(*facts.columns), salts))


def _with_every_salt(dimension: DataFrame, salts: Column) -> DataFrame:
    return dimension.withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1)))


def lookup_or_null_key(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Left-join a dimension and set the join key to null for unmatched rows."""
    joined_df = lookup_join(facts, dimension.withColumn("_known_key", F.col(key)), key)
    return joined_df.withColumn(key, F.col("_known_key")).drop("_known_key")


def lookup_as_of(
    facts: DataFrame,
    versions_df: DataFrame,
    key: str,
    timestamp_col: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left-join each fact to the version whose ``[valid_from, valid_to)`` contains its timestamp."""
    event_time = F.col(timestamp_col)
    is_valid = (event_time >= F.col("valid_from")) & (
        F.isnull("valid_to") | (event_time < F.col("valid_to"))
    )
    return lookup_join(facts, versions_df, key, where=is_valid, hot=hot)


def fan_out_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    counts_df: DataFrame | None = None,
) -> DataFrame:
    """Perform a many-to-many inner join, balancing partitions by output size.

    AQE only sees a join's input sizes, but a key with modest input can produce most of the
    output. Each skewed key is therefore split into a grid of tiles: a left row is assigned to one
    grid row and a right row to one grid column, so each pair is joined in exactly one tile.

    ``counts_df`` optionally provides precomputed, approximate ``left_rows`` and ``right_rows``
    per key. It only affects load balancing, never the result.
    """
    if counts_df is None:
        grouped = (
            left_df.selectExpr(key, "1 AS on_left")
            .union(right_df.selectExpr(key, "0"))
            .groupBy(key)
        )
        counts_df = grouped.agg(
            F.expr("sum(on_left) AS left_rows"),
            F.expr("sum(1 - on_left) AS right_rows"),
        )
    partitions = get_shuffle_partitions(left_df)
    grids_df = F.broadcast(
        _plan_tile_grids(counts_df, key, partitions * PIECES_PER_TASK)
    )
    left_tiles_df = _replicate_to_tiles(
        left_df, grids_df, key, "_row", "_column", partitions
    )
    right_tiles_df = _replicate_to_tiles(
        right_df, grids_df, key, "_column", "_row", partitions
    )
    joined_df = left_tiles_df.hint("merge").join(
        right_tiles_df, [key, "_row", "_column"]
    )
    return joined_df.drop("_row", "_column")


def _plan_tile_grids(counts_df: DataFrame, key: str, num_tiles: int) -> DataFrame:
    """Size a grid for each key with over ``1 / num_tiles`` of the work. Returns fewer than ``num_tiles`` rows.

    The grid's aspect ratio matches the key's left-to-right row ratio to minimize replication.
    """
    sizes_df = counts_df.selectExpr(
        key,
        "(left_rows + 1) / (right_rows + 1) AS shape",
        "cast(left_rows + 1 AS decimal(18,0)) * (right_rows + 1) AS work",
    )
    share = F.col("work").cast("double") / sizes_df.selectExpr("sum(work)").scalar()
    return (
        sizes_df.withColumn("tiles", F.ceil(share * num_tiles))
        .filter("tiles > 1")
        .selectExpr(key, "tiles", "least(ceil(sqrt(tiles * shape)), tiles) AS _rows")
        .selectExpr(key, "_rows", "ceil(tiles / _rows) AS _columns")
    )


def _replicate_to_tiles(
    df: DataFrame,
    grids_df: DataFrame,
    key: str,
    hash_axis: str,
    replica_axis: str,
    partitions: int,
) -> DataFrame:
    """Hash each row to one bucket on ``hash_axis`` and replicate it across ``replica_axis``.

    Duplicate rows would all hash to the same bucket, so they are aggregated into a count that is
    split evenly along the hash axis and exploded back into rows after the shuffle.
    """
    columns_sql = ", ".join(f"`{name}`" for name in df.columns)
    num_buckets = f"coalesce({hash_axis}s, 1)"
    num_replicas = f"coalesce({replica_axis}s, 1)"
    return (
        df.groupBy(*df.columns)
        .agg(F.expr("count(*) AS _copies"))
        .join(grids_df, key, "left")
        .selectExpr(
            "*", f"explode(sequence(1, least(_copies, {num_buckets}))) AS _hand"
        )
        .selectExpr(
            *df.columns,
            f"pmod(hash({columns_sql}) + _hand, {num_buckets}) AS {hash_axis}",
            f"explode(sequence(0, {num_replicas} - 1)) AS {replica_axis}",
            f"(_copies + {num_buckets} - _hand) div {num_buckets} AS _copies",
        )
        .repartition(partitions, key, "_row", "_column")
        .withColumn("_copies", F.expr("explode(sequence(1, _copies))"))
        .drop("_copies")
    )
