"""Exact top-k inner product search by no-random-access aggregation (Fagin, Lotem and Naor, 2001).

Each dimension has a list of candidates sorted by their value in that dimension. The lists are scanned
from both ends, because a query's weights can be positive or negative. Unread values lie between the
two frontiers, which gives a lower and an upper bound for every score. A query terminates once no
candidate outside its top k has an upper bound that reaches its k-th best lower bound.

Spark partitions queries and candidates into blocks, searches each tile (one query block and one
candidate block) independently, and merges the results.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.ranking import top_n_per_group
from reelmart.operators.sizing import get_shuffle_partitions
from reelmart.sources.workspace import materialize, ship_package

ROWS_PER_BLOCK = 4096
QUERIES_PER_STEP = 128
# Cumulative fraction of each list scanned at each update of the score bounds.
SCAN_FRACTIONS = (0.5, 0.75, 0.88, 0.96, 1.0)
MAX_LONG = 2**63 - 1
EXACT_DOUBLE_LIMIT = 2.0**52


def quantize(
    vectors: DataFrame,
    scale: float,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Quantize vectors to floor(scale * x) and materialize ``vec_id`` and ``vector`` for searching.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the greatest vector. Components are clamped to the int64 range.
    """
    vector = F.col(vector_col).cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    quantized = F.transform(vector, lambda x: F.floor(x * scale))
    valid_df = vectors.filter(F.col(id_col).isNotNull() & is_finite)
    valid_df = valid_df.select(
        F.col(id_col).cast("long").alias("vec_id"), quantized.alias("vector")
    )
    return materialize(
        valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector")), "vectors"
    )


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must come from ``quantize``, and other columns are ignored. A query never matches its
    own id, and ties go to the smaller id. Shorter vectors are treated as zero-padded. Scores are
    exact integers, clamped to the int64 range. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_package(queries.sparkSession)
    query_blocks = queries.count() // rows_per_block + 1
    candidate_blocks = candidates.count() // rows_per_block + 1

    def assign_tiles(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_col: str,
        num_other_blocks: int,
    ) -> DataFrame:
        return df.selectExpr(
            "vec_id",
            "vector",
            f"pmod(xxhash64(vec_id), {num_blocks}) AS {block_col}",
            f"explode(sequence(0L, {num_other_blocks - 1})) AS {other_col}",
        )

    # Tiles are small but compute-heavy, so set the partition count explicitly.
    tile_cols = ["query_block", "candidate_block"]
    num_partitions = get_shuffle_partitions(queries)
    query_tiles_df = assign_tiles(
        queries, tile_cols[0], query_blocks, tile_cols[1], candidate_blocks
    ).repartition(num_partitions, *tile_cols)
    candidate_tiles_df = assign_tiles(
        candidates, tile_cols[1], candidate_blocks, tile_cols[0], query_blocks
    ).repartition(num_partitions, *tile_cols)
    scores_df = (
        query_tiles_df.groupBy(*tile_cols)
        .cogroup(candidate_tiles_df.groupBy(*tile_cols))
        .applyInArrow(
            partial(_search_tile, k), "query_id long, vec_id long, score long"
        )
    )
    top_k_df = top_n_per_group(scores_df, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k_df.selectExpr("query_id", "int(place) AS rank", "vec_id", "score")


@dataclass(frozen=True)
class ScanState:
    """State after scanning the sorted lists to a given depth, with one row per dimension."""

    values: np.ndarray
    unread: np.ndarray
    lowest_unread: np.ndarray
    highest_unread: np.ndarray


class SortedLists:
    """One sorted list per dimension over a block of candidates, which must be ordered by id.

    All queries share the same lists, so each range is scanned on first use and cached.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids = ids
        self._owners = np.argsort(vectors.T, axis=1)
        self._entries = np.take_along_axis(vectors.T, self._owners, axis=1).astype(
            float
        )
        depths = np.ceil(np.array([0, *SCAN_FRACTIONS]) * len(ids) / 2).astype(int)
        self._stretches = list(pairwise(depths))
        self.readings: list[ScanState] = []

    def qualifiers(
        self, query_ids: np.ndarray, weights: np.ndarray, k: int
    ) -> np.ndarray:
        """Return a query-by-candidate mask of the candidates that may be in each query's top ``k``.

        To break ties, bounds are multiplied by the candidate count and the candidate's index is
        subtracted. Only ``k`` qualify, unless scores are large enough to need a floating-point tolerance.
        """
        count = len(self._ids)
        eligible = query_ids[:, None] != self._ids
        if count <= k:
            return eligible
        weights = weights.astype(float) * count
        score_bound = np.abs(weights) @ np.abs(self._entries[:, [0, -1]]).max(axis=1)
        tolerance = np.where(
            score_bound < EXACT_DOUBLE_LIMIT,
            0,
            4 * (weights.shape[1] + 4) * score_bound / EXACT_DOUBLE_LIMIT,
        )
        active = np.arange(len(weights))
        for step in range(len(self._stretches)):
            state = self._reading(step)
            active_weights = weights[active]
            partial_scores = np.where(
                eligible[active],
                active_weights @ state.values - np.arange(count),
                -np.inf,
            )
            frontiers = (
                active_weights * state.lowest_unread,
                active_weights * state.highest_unread,
            )
            lower = partial_scores + np.minimum(*frontiers) @ state.unread
            upper = partial_scores + np.maximum(*frontiers) @ state.unread
            threshold = np.partition(lower, -k, axis=1)[:, -k] - tolerance[active]
            eligible[active] = still_eligible = upper >= threshold[:, None]
            active = active[np.count_nonzero(still_eligible, axis=1) > k]
            if not len(active):
                break
        return eligible

    def _reading(self, step: int) -> ScanState:
        if step == len(self.readings):
            entries, count, (prev_depth, depth) = (
                self._entries,
                len(self._ids),
                self._stretches[step],
            )
            values = (
                self.readings[-1].values.copy() if step else np.zeros(entries.shape)
            )
            unread = self.readings[-1].unread.copy() if step else np.ones(entries.shape)
            for scan_range in (
                slice(prev_depth, depth),
                slice(count - depth, count - prev_depth),
            ):
                np.put_along_axis(
                    values, self._owners[:, scan_range], entries[:, scan_range], axis=1
                )
                np.put_along_axis(unread, self._owners[:, scan_range], 0, axis=1)
            self.readings.append(
                ScanState(values, unread, entries[:, depth - 1], entries[:, -depth])
            )
        return self.readings[step]


def _search_tile(k: int, queries: pa.Table, candidates: pa.Table) -> pa.Table:
    """Find each query's possible top-k candidates within one tile and compute their exact scores."""
    results = [np.empty((3, 0), np.int64)]
    if queries.num_rows and candidates.num_rows:
        query_ids, weights = _to_padded_matrix(queries)
        ids, vectors = _to_padded_matrix(candidates.sort_by("vec_id"))
        num_dims = min(weights.shape[1], vectors.shape[1])
        weights = weights[:, :num_dims]
        vectors = vectors[:, :num_dims]
        sorted_lists = SortedLists(ids, vectors)
        for start in range(0, len(query_ids), QUERIES_PER_STEP):
            batch = slice(start, start + QUERIES_PER_STEP)
            query_idx, candidate_idx = np.nonzero(
                sorted_lists.qualifiers(query_ids[batch], weights[batch], k)
            )
            scores = _compute_exact_scores(
                weights[batch], vectors, query_idx, candidate_idx
            )
            results.append(
                np.stack([query_ids[batch][query_idx], ids[candidate_idx], scores])
            )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _compute_exact_scores(
    weights: np.ndarray,
    vectors: np.ndarray,
    query_idx: np.ndarray,
    candidate_idx: np.ndarray,
) -> np.ndarray:
    """Compute each pair's exact score, using Python integers and clamping where int64 could overflow."""
    scores = np.empty(len(query_idx), np.int64)
    for start in range(0, len(query_idx), ROWS_PER_BLOCK):
        batch = slice(start, start + ROWS_PER_BLOCK)
        left = weights[query_idx[batch]]
        right = vectors[candidate_idx[batch]]
        scores[batch] = (left * right).sum(axis=1)
        may_overflow = np.abs(left * right.astype(float)).sum(axis=1) > MAX_LONG / 2
        exact_scores = (
            left[may_overflow].astype(object) * right[may_overflow].astype(object)
        ).sum(axis=1)
        scores[batch][may_overflow] = exact_scores.clip(-MAX_LONG - 1, MAX_LONG)
    return scores


def _to_padded_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and a matrix of the vectors, zero-padded to the same length."""
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return table["vec_id"].to_numpy(), matrix
