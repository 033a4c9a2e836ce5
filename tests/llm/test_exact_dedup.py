"""Tests for exact deduplication, which groups identical texts using a tree merge."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reelmart.llm import exact_dedup, queries
from reelmart.llm.exact_dedup import (
    DigestCollisionError,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from reelmart.llm.queries_sql import EXACT_DUPLICATES
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, get_physical_plan

# A third of the rows share one text.
ROWS = [
    (i, "hot" if i % 3 == 0 else f"text {i % 170}") for i in range(400)
] + EDGE_CASE_ROWS


def brute_force(rows, choose_id):
    ids_by_text = defaultdict(set)
    for doc_id, text in rows:
        ids_by_text[text or ""].add(doc_id)
    canonical_ids = {
        text: choose_id(ids - {None}, default=None) for text, ids in ids_by_text.items()
    }
    return [
        (
            doc_id,
            canonical_ids[text],
            len(ids),
            doc_id == canonical_ids[text],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]


@pytest.mark.parametrize(
    ("keep", "choose", "fan_in"), [("smallest", min, 2), ("largest", max, 4)]
)
def test_matches_brute_force_across_merge_rounds(spark, at_scale, keep, choose, fan_in):
    result_df = find_exact_duplicates(
        documents(spark, ROWS, partitions=7), keep=keep, fan_in=fan_in
    )
    assert_same_rows(result_df, brute_force(ROWS, choose))


def test_secondary_hash_resolves_digest_collisions(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "digest_of", lambda text: F.substring(text, 1, 1))
    result_df = find_exact_duplicates(documents(spark, ROWS), compare_texts=False).drop(
        "text_sha256"
    )
    assert_same_rows(result_df, [row[:-1] for row in brute_force(ROWS, min)])


def test_raises_when_distinct_texts_collide_on_both_hashes(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "digest_of", lambda text: F.substring(text, 1, 1))
    monkeypatch.setattr(exact_dedup, "witness_of", F.length)
    with pytest.raises(DigestCollisionError, match="2 and 1"):
        find_exact_duplicates(documents(spark, [(1, "ab"), (2, "ac")]))


def test_drop_keeps_one_row_per_text_and_preserves_schema(spark):
    docs_df = documents(spark, ROWS)
    result_df = drop_exact_duplicates(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    assert_same_rows(
        result_df.select("doc_id"),
        [row[:1] for row in brute_force(ROWS, min) if row[3]],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


def test_job_matches_reference_sql_without_python_udfs(spark, small):
    result = small.run(spark, queries.exact_dedup)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result[0]))
    small.assert_matches(result, EXACT_DUPLICATES)
