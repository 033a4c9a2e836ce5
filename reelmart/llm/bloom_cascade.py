"""Exact set membership as a column expression, using a Bloom filter cascade (Larisch et al., 2017).

The first filter contains the members. The second contains the first filter's false positives within
the key universe, the third the members that pass the second, and so on until a filter has no false
positives. A key is a member if it passes an odd number of filters before being rejected or reaching the end.
The result is exact for every key in the universe, takes a few bytes per member and needs no join.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.sources.workspace import materialize, scratch_folder

MAX_FILTER_BYTES = 64 << 20
LATER_LEVEL_HASHES = 4
WORD_BITS = 64


@dataclass(frozen=True)
class BloomFilter:
    """The bit array for one cascade level, built with ``hashes`` level-specific hash functions."""

    level: int
    hashes: int
    words: tuple[int, ...]

    def admits(self, key: Column) -> Column:
        """Return whether the filter might contain the key, i.e. all of the key's bits are set."""
        # A single string is cheap to send to the JVM, and the optimizer constant-folds it into an array.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<long>")

        def is_set(bit: Column) -> Column:
            return (
                F.getbit(F.get(words, _word_index(bit)), (bit % WORD_BITS).cast("int"))
                == 1
            )

        return F.forall(
            _bit_positions(key, self.level, self.hashes, len(self.words)), is_set
        )


@dataclass(frozen=True)
class Cascade:
    """A sequence of Bloom filters that alternately contain members and false-positive non-members."""

    filters: tuple[BloomFilter, ...]

    def contains(self, key: Column) -> Column:
        """Return whether a key is a member. The result is exact if the key belongs to the universe."""
        is_member = F.lit(False)
        for bloom_filter in reversed(self.filters):
            is_member = bloom_filter.admits(key) & ~is_member
        return is_member


def build_cascade(
    members_df: DataFrame,
    universe_df: DataFrame,
    universe_size: int,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> Cascade:
    """Build a cascade that separates the ``key`` values in ``members_df`` from the rest of ``universe_df``.

    Both may contain duplicates, and the universe may include members. It is scanned once, and only keys
    that pass the first filter are shuffled. ``universe_size``, a rough upper bound, sizes that filter to
    give about as many false positives as members. Raises ValueError if a filter exceeds ``max_filter_bytes``.
    """
    members_df = members_df.select("key").distinct()
    num_keys = members_df.count()
    if not num_keys:
        return Cascade(())
    num_hashes = max(1, math.ceil(math.log2(max(universe_size / num_keys, 1))))
    filters = [_build_filter(members_df, num_keys, 0, num_hashes, max_filter_bytes)]
    key = F.col("key")
    positives_df = universe_df.filter(filters[0].admits(key)).select(
        key, F.lit(False).alias("member")
    )
    labelled_df = (
        positives_df.union(members_df.select(key, F.lit(True)))
        .groupBy(key)
        .agg(F.max("member").alias("member"))
    )
    with scratch_folder(members_df.sparkSession) as scratch:
        remaining_df = materialize(labelled_df, "cascade-keys", scratch)
        while True:
            level = len(filters)
            false_positives_df = remaining_df.filter(
                F.col("member") == (level % 2 == 0)
            )
            if not (num_keys := false_positives_df.count()):
                return Cascade(tuple(filters))
            filters.append(
                _build_filter(
                    false_positives_df,
                    num_keys,
                    level,
                    LATER_LEVEL_HASHES,
                    max_filter_bytes,
                )
            )
            remaining_df = remaining_df.filter(filters[-1].admits(key))


def _bit_positions(key: Column, level: int, num_hashes: int, num_words: int) -> Column:
    def hash_to_bit(hash_index: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(level), hash_index, key), num_words * WORD_BITS)

    return F.transform(F.sequence(F.lit(1), F.lit(num_hashes)), hash_to_bit)


def _word_index(bit: Column) -> Column:
    return F.floor(bit / WORD_BITS).cast("int")


def _build_filter(
    keys_df: DataFrame, num_keys: int, level: int, num_hashes: int, max_bytes: int
) -> BloomFilter:
    """Build a Bloom filter with about half its bits set and a false positive rate of 2^-num_hashes."""
    num_words = math.ceil(num_keys * num_hashes / math.log(2) / WORD_BITS)
    if num_words * WORD_BITS > max_bytes * 8:
        raise ValueError(
            f"a filter for {num_keys} keys would exceed {max_bytes} bytes; split the list"
        )
    bits_df = keys_df.select(
        F.explode(_bit_positions(F.col("key"), level, num_hashes, num_words)).alias(
            "bit"
        )
    )
    bitmask = F.expr(f"bit_or(shiftleft(1L, int(bit % {WORD_BITS})))")
    words = dict(bits_df.groupBy(_word_index(F.col("bit"))).agg(bitmask).collect())
    return BloomFilter(
        level, num_hashes, tuple(words.get(index, 0) for index in range(num_words))
    )
