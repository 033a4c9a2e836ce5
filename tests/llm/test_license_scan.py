"""Tests that the license scan's join filters retain every block that meets the template overlap threshold."""

import random
import re
from itertools import pairwise

import pytest

from reelmart.llm.license_scan import STRIDE, join_labels, scan_licenses
from reelmart.llm.queries import LICENSE_PHRASES, license_scan
from reelmart.llm.queries_sql import LICENSE_PHRASE_COUNTS
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, collect_rows


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(text, phrases, templates, threshold):
    words = split_words(text)
    phrase_matches = [
        (i, label)
        for phrase, label in phrases.items()
        for phrase_words in [split_words(phrase)]
        for i in range(len(words))
        if words[i : i + len(phrase_words)] == phrase_words
    ]
    overlap_scores = {
        (
            start,
            label,
            len(template_bigrams & set(pairwise(words[start : start + 2 * STRIDE])))
            / len(template_bigrams),
        )
        for label, template in templates
        for template_bigrams in [set(pairwise(split_words(template)))]
        for start in range(0, len(words), STRIDE)
    }
    return (
        len(words),
        tuple(sorted(phrase_matches)),
        tuple(sorted(row for row in overlap_scores if row[2] >= threshold)),
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_matches_brute_force_on_repetitive_text(spark, threshold):
    rng = random.Random(0)

    def generate_random_text(num_words):
        return " ".join(rng.choices("abcdefghijklmné", range(1, 16), k=num_words))

    templates = [(f"t{i}", generate_random_text(rng.randint(3, 20))) for i in range(25)]
    phrases = {"é é": "twice", "N-M l": "three", "a": "one"}
    rows = [
        (i, generate_random_text(rng.randint(0, 300))) for i in range(60)
    ] + EDGE_CASE_ROWS
    actual = scan_licenses(
        documents(spark, rows), phrases, templates, threshold=threshold
    ).collect()
    expected = [
        (doc_id, *brute_force(text, phrases, templates, threshold))
        for doc_id, text in rows
    ]
    assert any(row[3] for row in expected)
    assert_same_rows(
        [(*row[:2], tuple(row.phrases), tuple(row.matches)) for row in actual], expected
    )


def test_labels_reworded_notices_but_not_scattered_keywords(spark):
    # These notices are synthetic test data and do not license anything.
    labels_by_text = {
        "Licensed under CC BY-NC 4.0. ALL RIGHTS\nRESERVED": "cc-by,cc-by-nc,reserved",
        "Permission is hereby granted, free of cost, to any person\n# obtaining a copy of this software "
        "and associated documentation files": "mit",
        "Mit dem Zug. Licensed under the Apache License": "apache",
        "the GNU Lesser General Public License": "gpl,lgpl",
        "The general took all public rights and reserved a license": "",
    }
    scanned_df = scan_licenses(
        documents(spark, list(enumerate(labels_by_text))), LICENSE_PHRASES
    )
    labels_df = scanned_df.select("doc_id", join_labels("phrases", "matches"))
    assert_same_rows(labels_df, list(enumerate(labels_by_text.values())))


def test_handles_empty_input_and_empty_patterns(spark):
    assert scan_licenses(documents(spark, []), LICENSE_PHRASES).isEmpty()
    assert collect_rows(scan_licenses(documents(spark, [(1, "a b")]), {}, [])) == [
        (1, 2, [], [])
    ]


def test_job_matches_reference_sql_and_adds_labels(spark, realistic):
    result_df = license_scan(spark, str(realistic.folder))
    rows = result_df.collect()
    realistic.assert_matches(
        (result_df.drop("labels", "score"), [row[:6] for row in rows]),
        LICENSE_PHRASE_COUNTS,
    )
    texts = dict(realistic.read("documents", "doc_id", "text"))
    for row in rows:
        labels = row.labels.split(",")
        assert not row.base_labels or set(row.base_labels.split(",")) <= set(labels)
        assert "mit" in labels or "under the MIT License" not in texts[row.doc_id]
        assert row.score == 0 or 0.8 <= row.score <= 1
