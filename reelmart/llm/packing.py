"""Pack documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

Each document is split into full-length pieces plus a shorter remainder. Pieces of equal length are
interchangeable, so the packing plan is built from a histogram of piece lengths, whose size depends only
on the sequence length. Spark then ranks the pieces of each length and assigns them to slots in the
plan. Packing is therefore global at any corpus size.

Some lengths cannot be combined efficiently, for example when a third of the corpus is duplicates of one
text. The resulting underfilled bins (windows) are concatenated and split again, so padding is bounded
for any length distribution.
"""

import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.llm.batches import Batches, to_binary_array, map_batches, iter_text_chunks
from reelmart.llm.documents import select_id_and_text
from reelmart.llm.tokenizing import ID_DTYPE, broadcast_vocabulary, text_encoder
from reelmart.operators.joins import NO_HOT_KEYS, lookup_join
from reelmart.operators.literals import create_small_df
from reelmart.sources.workspace import materialize

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary"
)
SLOT_SCHEMA = """length long, buckets long,
    slots array<struct<first_rank long, position long, per_window long, stride long>>"""


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    *,
    capacity: int = 1024,
    max_slack: float = 0.03,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens and return one row per document piece.

    The columns are ``doc_id``, ``start`` in the document, ``length``, ``ids_crc32``, ``doc_tokens``,
    ``ids`` (little-endian unsigned 32-bit integers), ``sequence_id`` and ``offset`` in the sequence.
    Each text is terminated with ``end_id``, each token belongs to exactly one piece, and sequences are
    numbered and filled contiguously from 0. Only the last sequence may leave more than ``max_slack`` of
    its capacity unused; with ``max_slack=1``, documents are split only as needed to fit the capacity.
    The result is independent of partitioning.

    Null or empty texts produce only ``end_id``, and texts are never truncated. All rows are packed,
    including duplicates and those with null ids. Other columns are ignored, and empty input returns
    no rows.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one id")
    spark = docs.sparkSession
    tokenized = map_batches(
        select_id_and_text(docs, id_col, text_col),
        _tokenize_and_split,
        PIECE_SCHEMA,
        vocabulary=broadcast_vocabulary(spark, tokenizer_file),
        end_id=end_id,
        capacity=capacity,
    )
    pieces = materialize(tokenized, "pieces", compression="zstd")
    histogram = dict(pieces.groupBy("length").count().collect())
    patterns = list(plan_windows(histogram, capacity))
    min_fill = (1 - max_slack) * capacity
    # Safe to broadcast: the plan has one row per length, so at most ``capacity`` rows.
    plan = F.broadcast(
        create_small_df(
            spark, _assign_slots_by_length(patterns, capacity, min_fill), SLOT_SCHEMA
        )
    )
    assigned = (
        _rank_within_length(pieces.join(plan.select("length", "buckets"), "length"))
        .join(plan.select("length", "slots"), "length")
        .withColumn(
            "slot",
            F.expr("element_at(filter(slots, slot -> slot.first_rank <= rank), -1)"),
        )
        .selectExpr("*", "slot.*", "rank - slot.first_rank AS turn")
        .withColumn(
            "onward",
            F.expr("turn div per_window * stride + turn % per_window * length"),
        )
        .selectExpr(*pieces.columns, "position + onward AS position")
    )
    if underfilled := {
        length
        for pattern, _ in patterns
        if sum(pattern.elements()) < min_fill
        for length in pattern
    }:
        assigned = _split_at_sequence_boundaries(
            assigned, sorted(underfilled), capacity
        )
    position_exprs = (
        f"position div {capacity} AS sequence_id",
        f"position % {capacity} AS offset",
    )
    return assigned.selectExpr(*pieces.columns, *position_exprs)


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 1024
) -> DataFrame:
    """Assemble ``pack_documents`` output into sequences with ``sequence_id``, ``piece_lengths`` and ``ids``.

    Each sequence is padded to ``capacity`` unless its length is a power of two. Trainers can use
    ``piece_lengths`` to build attention masks.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.expr("sort_array(collect_list(struct(offset, length, ids))) AS pieces"),
        F.expr(f"if(bit_count(sum(length)) = 1, sum(length), {capacity}) AS padded"),
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    num_bytes = (F.col("padded") * ID_DTYPE.itemsize).cast("int")
    padded_ids = F.rpad(
        concatenated_ids, num_bytes, F.lit(np.array(pad_id, ID_DTYPE).tobytes())
    )
    return sequences.select(
        "sequence_id",
        F.col("pieces.length").alias("piece_lengths"),
        padded_ids.alias("ids"),
    )


def plan_windows(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns (multisets of lengths) that cover the histogram, each with its window count.

    Each window is seeded with the longest remaining piece (Fleszar and Hindi, 2002), so long pieces are
    not left until last, then filled with the pieces that minimise slack. A pattern repeats while enough
    pieces remain, so the number of patterns is bounded by the capacity rather than the piece counts.
    """
    remaining = Counter(dict(sorted(histogram.items(), reverse=True)))
    while remaining := +remaining:
        longest = next(iter(remaining))
        pattern = find_best_fill(
            {**remaining, longest: remaining[longest] - 1}, capacity - longest
        )
        pattern[longest] += 1
        num_windows = min(
            remaining[length] // count for length, count in pattern.items()
        )
        remaining.subtract(
            {length: count * num_windows for length, count in pattern.items()}
        )
        yield pattern, num_windows


def find_best_fill(length_counts: Mapping[int, int], capacity: int) -> Counter:
    """Return the multiset of lengths with the largest sum within ``capacity``, preferring earlier entries.

    Solves bounded subset sum with a bitset in which bit s marks the sum s as reachable. Each count is
    split into groups of 1, 2, 4 and so on, and the bitset is saved before each group for backtracking.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    groups = []
    for length, count in length_counts.items():
        count = min(count, capacity // length)
        group_size = 1
        while count:
            group_size = min(group_size, count)
            groups.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & capacity_mask
            count = count - group_size
            group_size = group_size * 2
        if reachable >> capacity:
            break
    selected = Counter()
    total = reachable.bit_length() - 1
    for length, group_size, prev_reachable in reversed(groups):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def _assign_slots_by_length(
    patterns: list[tuple[Counter, int]], capacity: int, min_fill: float
) -> list[tuple]:
    """Return, for each length, the ranges of windows its pieces are assigned to, in rank order.

    Positions are global across sequences. Windows with fewer than ``min_fill`` tokens go last, with no gaps.
    """
    slots = defaultdict(list)
    assigned_counts = Counter()
    start = 0
    for pattern, num_windows in sorted(
        patterns, key=lambda entry: sum(entry[0].elements()) < min_fill
    ):
        num_tokens = sum(pattern.elements())
        position = start
        stride = num_tokens if num_tokens < min_fill else capacity
        for length, count in sorted(pattern.items(), reverse=True):
            slots[length].append((assigned_counts[length], position, count, stride))
            assigned_counts[length] += count * num_windows
            position += count * length
        start += stride * num_windows
    return [
        (length, math.isqrt(assigned_counts[length]), slot_ranges)
        for length, slot_ranges in slots.items()
    ]


def _split_at_sequence_boundaries(
    pieces: DataFrame, lengths: list[int], capacity: int
) -> DataFrame:
    """Split each piece that crosses a sequence boundary in two. Only pieces of the given ``lengths`` can cross."""
    remaining = f"({capacity} - position % {capacity})"
    bytes_per_id = ID_DTYPE.itemsize
    split_expr = (
        f"stack(2, 0L, {remaining}, {remaining}, length - {remaining}) AS (skip, size)"
    )
    updated_cols = {
        "start": F.expr("start + skip"),
        "length": F.col("size"),
        "ids": F.expr(
            f"substring(ids, skip * {bytes_per_id} + 1, size * {bytes_per_id})"
        ),
        "position": F.expr("position + skip"),
    }
    overflowing = pieces.filter(F.col("length").isin(lengths)).filter(
        f"length > {remaining}"
    )
    splits = (
        overflowing.selectExpr("*", split_expr)
        .withColumns(updated_cols)
        .withColumn("ids_crc32", F.crc32("ids"))
    )
    return pieces.filter(f"length <= {remaining}").union(splits.select(*pieces.columns))


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` to the pieces of each length.

    To avoid skew, the n pieces of a length are hashed into sqrt(n) ``buckets``, ranked per bucket and then
    offset. No window partition holds much more than sqrt(n) rows, even for the most common length.
    """
    order_cols = ["doc_id", "start", "ids_crc32", "doc_tokens"]
    bucket_keys = ["length", "bucket"]
    bucketed = pieces.withColumn("bucket", F.pmod(F.xxhash64(*order_cols), "buckets"))
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("bucket")
    ) - F.col("count")
    offsets = (
        bucketed.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, preceding_count.alias("shift"))
    )
    ranked = bucketed.withColumn(
        "place",
        F.row_number().over(Window.partitionBy(*bucket_keys).orderBy(*order_cols)),
    )
    return lookup_join(ranked, offsets, bucket_keys, hot=NO_HOT_KEYS).withColumn(
        "rank", F.expr("shift + place - 1")
    )


def _tokenize_and_split(
    batches: Batches, vocabulary: Broadcast, end_id: int, capacity: int
) -> Batches:
    for chunk in iter_text_chunks(batches):
        token_ids, doc_offsets = text_encoder(vocabulary.value).encode(
            chunk["text"], end_id
        )
        doc_tokens = np.diff(doc_offsets)
        piece_counts = -(-doc_tokens // capacity)
        row_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
        start = (
            np.arange(len(row_idx))
            - np.repeat(np.cumsum(piece_counts) - piece_counts, piece_counts)
        ) * capacity
        piece_offsets = np.append(doc_offsets[row_idx] + start, len(token_ids))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(row_idx),
                "start": start,
                "length": np.diff(piece_offsets),
                "ids_crc32": [
                    zlib.crc32(piece)
                    for piece in np.split(token_ids, piece_offsets[1:-1])
                ],
                "doc_tokens": doc_tokens[row_idx],
                "ids": to_binary_array(token_ids, piece_offsets),
            }
        )
