"""Tests that top-k search matches brute-force pairwise scoring and can stop scanning the sorted lists early."""

import math
import random

import numpy as np
import pytest

from reelmart.llm.queries import top_k_search
from reelmart.llm.queries_sql import TOP_INNER_PRODUCTS
from reelmart.llm.top_k import (
    SCAN_FRACTIONS,
    SortedLists,
    quantize,
    top_k_inner_products,
)
from reelmart.operators.literals import create_small_df
from tests.support import assert_same_rows

SCHEMA = "vec_id long, embedding array<double>"


def brute_force(vectors, k):
    results = []
    for query_id, query in vectors.items():
        scores = {
            vec_id: max(
                -(2**63),
                min(2**63 - 1, sum(a * b for a, b in zip(query, vector, strict=False))),
            )
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return results


@pytest.mark.parametrize("spread", [1, 100, 10**8])
@pytest.mark.parametrize("count", [1, 5, 6, 7, 200])
def test_selects_top_k_and_breaks_ties_by_smaller_id(count, spread):
    vectors = np.random.default_rng(count).integers(-spread, spread + 1, (count, 6))
    ids = np.arange(count)
    top_k_mask = SortedLists(ids, vectors).qualifiers(ids, vectors, 5)
    expected = {
        (row[0], row[2]) for row in brute_force(dict(enumerate(vectors.tolist())), 5)
    }
    assert set(zip(*np.nonzero(top_k_mask), strict=True)) == expected


def test_scan_stops_when_no_other_vector_can_enter_top_k():
    vectors = np.random.default_rng(0).integers(-5, 6, (500, 8))
    vectors[:3] = 100
    sorted_lists = SortedLists(np.arange(500), vectors)
    assert np.flatnonzero(
        sorted_lists.qualifiers(np.array([-1]), np.ones((1, 8), int), 3)
    ).tolist() == [0, 1, 2]
    assert len(sorted_lists.readings) == 1 < len(SCAN_FRACTIONS)


def test_matches_brute_force_across_tiles_with_edge_case_vectors(spark):
    rng = random.Random(0)
    rows = [
        (i, [0.5] * 4 if i % 3 == 0 else [rng.uniform(-1, 1) for _ in range(4)])
        for i in range(90)
    ]
    rows += [
        (-1, []),
        (100, [0.0] * 4),
        (101, [0.3]),
        (102, [0.1] * 6),
        (103, [1e13, -1e13, 1, 1]),
    ]
    rows += [(104, [-1e13] * 4), (105, [1e13] * 4), rows[1]]
    invalid_rows = [
        (200, None),
        (201, [None, 1.0]),
        (202, [math.nan]),
        (203, [-math.inf]),
        (None, [1.0]),
    ]
    embeddings_df = create_small_df(spark, rows + invalid_rows, SCHEMA).selectExpr(
        "*", "1 AS vector", "2 AS score"
    )
    vectors_df = quantize(embeddings_df, 256)
    expected = brute_force(
        {i: [math.floor(256 * x) for x in vector] for i, vector in rows}, 5
    )
    assert_same_rows(
        top_k_inner_products(vectors_df, vectors_df, 5, rows_per_block=30), expected
    )


def test_empty_input_returns_no_rows(spark):
    vectors_df = quantize(create_small_df(spark, [], SCHEMA), 256)
    assert top_k_inner_products(vectors_df, vectors_df, 5).isEmpty()


def test_job_matches_reference_sql(spark, small):
    small.assert_matches(small.run(spark, top_k_search), TOP_INNER_PRODUCTS)
