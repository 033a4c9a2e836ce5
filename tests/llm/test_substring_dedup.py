"""Tests that substring deduplication keeps only the first occurrence of each repeated sentence span."""

import random
import re

import pyarrow as pa
import pytest

from reelmart.llm.queries import substring_dedup
from reelmart.llm.substring_dedup import SpanRule, _hash_spans, remove_repeated_spans
from tests.llm.corpus import EDGE_CASE_ROWS, by_id, documents, generate_text
from tests.support import assert_same_rows, get_physical_plan

SENTENCE_PATTERN = re.compile(
    r"""(?:\S.*?)??(?:[.!?]["')]?\s+|\S\s*\n\s*|[。！？]\s*|\S\s*\Z)""", re.ASCII
)


def brute_force(rows, rule=SpanRule()):
    """Check every span of up to 40 sentences and remove previously seen spans that satisfy the rule."""
    seen, cleaned = set(), {}
    for doc_id, text in sorted(set(rows), key=by_id):
        sentences = SENTENCE_PATTERN.findall(text or "")
        duplicate_indexes = set()
        for first in range(len(sentences)):
            span, word_count = "", 0
            for last in range(first, min(first + 40, len(sentences))):
                span += "".join(sentences[last].split())
                word_count += len(sentences[last].encode().split())
                if word_count >= rule.long_words or (
                    last - first + 1 >= rule.sentences and word_count >= rule.min_words
                ):
                    if hash(span) in seen:
                        duplicate_indexes.update(range(first, last + 1))
                    seen.add(hash(span))
        remaining_text = "".join(
            sentence
            for i, sentence in enumerate(sentences)
            if i not in duplicate_indexes
        )
        cleaned[doc_id, text] = (
            re.match(r"\s*", text, re.ASCII)[0] + remaining_text
            if duplicate_indexes
            else text
        )
    return [(doc_id, cleaned[doc_id, text]) for doc_id, text in rows]


def test_keeps_duplicate_passage_only_in_lowest_id_document(spark):
    passage = "One two. Three four! Five six?"
    rows = [
        (7, f"Été seven. {passage}\nEnd."),
        (3, f"Own. {passage}"),
        (9, "One  two.\nThree four!  Five six?"),
    ]
    result_df = remove_repeated_spans(
        documents(spark, rows), SpanRule(3, 6, 30), removed_col="removed"
    )
    assert {
        row.doc_id: (row.text, list(map(tuple, row.removed)))
        for row in result_df.collect()
    } == {
        3: (f"Own. {passage}", []),
        7: ("Été seven. End.", [(13, 44)]),
        9: ("", [(0, 32)]),
    }


def test_keeps_short_duplicate_spans_but_removes_long_duplicate_sentence(spark):
    long_sentence = " ".join(f"w{i}" for i in range(30)) + "."
    cjk_text = "これは最初の長い文です。二番目の文です。三番目の文です。"
    rows = [
        (1, f"Yes. No. Yes. A. {long_sentence} B."),
        (2, f"Yes. No. Yes. C. {long_sentence} D."),
        (3, cjk_text),
        (4, f"前。{cjk_text}後。"),
    ]
    result_df = remove_repeated_spans(documents(spark, rows)).select("doc_id", "text")
    assert_same_rows(
        result_df, [rows[0], (2, "Yes. No. Yes. C. D."), rows[2], (4, "前。後。")]
    )


@pytest.mark.parametrize("rule", [SpanRule(), SpanRule(2, 1, 12)])
def test_matches_brute_force_with_frequent_passage_and_edge_cases(spark, rule):
    rng = random.Random(1)
    passages = [generate_text(f"passage {i}", rng.randint(1, 8)) for i in range(12)]
    rows = [
        (
            i,
            " ".join(
                [
                    generate_text(i, 3),
                    passages[0],
                    generate_text(-i - 1, 2),
                    *rng.choices(passages, k=3),
                ]
            ),
        )
        for i in rng.sample(range(500), 120)
    ] + EDGE_CASE_ROWS
    docs_df = documents(spark, rows, partitions=5)
    result_df = remove_repeated_spans(docs_df, rule)
    assert result_df.dtypes == docs_df.dtypes
    assert_same_rows(result_df.select("doc_id", "text"), brute_force(rows, rule))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).isEmpty()


def test_job_matches_brute_force_and_hashes_once(spark, small):
    result_df = substring_dedup(spark, str(small.folder))
    assert get_physical_plan(result_df).count("MapInArrow") == 1
    assert_same_rows(
        result_df.select("doc_id", "text"),
        brute_force(small.read("documents", "doc_id", "text")),
    )


def test_duplicate_rows_emit_spans_once_before_shuffle():
    def collect_spans(num_copies):
        row = {"_id": 1, "_variant": 2, "text": generate_text("hot", 20).encode()}
        batches = _hash_spans(
            [pa.RecordBatch.from_pylist([row] * num_copies)], SpanRule()
        )
        return sorted(
            tuple(span.values()) for batch in batches for span in batch.to_pylist()
        )

    assert collect_spans(500) == collect_spans(1) != []
