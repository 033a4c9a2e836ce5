"""Tests that SimHash fingerprints and index-based clustering match a brute-force reference."""

import random
import re
import string
from itertools import combinations

import pytest
import xxhash

from reelmart.llm.queries import simhash_dedup
from reelmart.llm.simhash import (
    drop_near_duplicates,
    link_similar_fingerprints,
    find_near_duplicates,
    choose_shard_bytes,
)
from reelmart.operators.literals import create_small_df
from tests.llm.corpus import SKEWED_ROWS, EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, collect_rows, salted_copies, settings

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
UINT64_MASK = 2**64 - 1
ROWS = [
    (i, f"{generate_text(i % 4, 40)} {i} {i * i}") for i in range(80)
] + EDGE_CASE_ROWS


def compute_reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    set_bit_counts = [bits.count("1") for bits in zip(*hashes, strict=True)]
    return int(
        "0" + "".join("01"[2 * count > len(hashes)] for count in set_bit_counts), 2
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def cluster_fingerprints(fingerprints, max_distance):
    return find_connected_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if hamming_distance(*pair) <= max_distance
        ),
    )


def hamming_distance(a, b):
    return ((a ^ b) & UINT64_MASK).bit_count()


def brute_force(rows):
    doc_fingerprints = [
        (doc_id, compute_reference_fingerprint(text)) for doc_id, text in set(rows)
    ]
    clusters = cluster_fingerprints(
        {fingerprint for _, fingerprint in doc_fingerprints}, 3
    )
    rows_with_id = [row for row in doc_fingerprints if row[0] is not None]
    return [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                (i for i, other in rows_with_id if other in clusters[fingerprint]),
                default=None,
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    ]


def test_shard_key_widens_before_shards_become_oversized():
    assert [choose_shard_bytes(count) for count in (0, 8 * 10**9, 3 * 10**10)] == [
        3,
        3,
        4,
    ]


@pytest.mark.parametrize(
    ("distance", "shard_bytes"), [(0, 3), (3, 3), (6, 3), (3, 4), (1, 5)]
)
def test_tiling_skewed_shard_preserves_connected_components(
    spark, distance, shard_bytes
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(30)]
    fingerprints = {
        (
            rng.choice(centres[: 1 if i % 2 else 30])
            ^ sum(1 << b for b in rng.sample(range(64), i % 7))
        )
        - 2**63
        for i in range(700)
    }
    fingerprints_df = create_small_df(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        edges = collect_rows(
            link_similar_fingerprints(
                fingerprints_df, distance, tile_side=16, shard_bytes=shard_bytes
            )
        )
    assert find_connected_components(fingerprints, edges) == cluster_fingerprints(
        fingerprints, distance
    )


def test_matches_brute_force_on_near_duplicates_and_edge_cases(spark, at_scale):
    expected = brute_force(ROWS)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert_same_rows(
        find_near_duplicates(documents(spark, ROWS)).drop("kept"), expected
    )


def test_salts_only_large_clusters(spark, at_scale):
    with salted_copies() as added_row_counts:
        result_df = find_near_duplicates(documents(spark, SKEWED_ROWS))
    assert 0 < max(added_row_counts) <= 4 * 64
    assert_same_rows(result_df.drop("kept"), brute_force(SKEWED_ROWS))


def test_drop_keeps_one_row_per_cluster_and_preserves_schema(spark):
    docs_df = documents(spark, ROWS)
    result_df = drop_near_duplicates(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    assert_same_rows(
        result_df.select("doc_id"),
        [row[:1] for row in brute_force(ROWS) if row[0] == row[2]],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, small):
    expected = brute_force(small.read("documents", "doc_id", "text"))
    assert_same_rows(simhash_dedup(spark, str(small.folder)).drop("kept"), expected)
