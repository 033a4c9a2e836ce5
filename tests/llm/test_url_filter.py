"""Tests for Bloom filter cascade membership and longest-match URL classification."""

import random
import re

import pytest
from pyspark.sql import functions as F

from reelmart.llm.bloom_cascade import build_cascade
from reelmart.llm.queries import URL_RULES, url_filter
from reelmart.llm.queries_sql import URL_VERDICTS
from reelmart.llm.url_filter import classify_urls
from reelmart.operators.literals import create_small_df
from tests.support import assert_same_rows, get_physical_plan

RULE_SCHEMA = "verdict string, host string, path string"

# All URLs are synthetic.
URL_VERDICT_CASES = [
    (
        "https://WWW.Example.ORG/es/a?x=/y#z",
        "www.example.org",
        "/es/a",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/15", "example.org", "/en/15", "example.org/en/1", "block"),
    ("http://example.org/en/25", "example.org", "/en/25", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("x://com/de/://org/", "com", "/de/://org/", "com/de/", "block"),
    ("http://É.com/fr/\n", "É.com", "/fr/\n", "com/fr/", "allow"),
    ("http://a.com/de", "a.com", "/de", None, "allow"),
    (
        "http://" + "a." * 9_000 + "com/de/",
        "a." * 9_000 + "com",
        "/de/",
        "com/de/",
        "block",
    ),
    ("example.com/de/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def pages(spark, urls):
    return create_small_df(spark, [(url,) for url in urls], "url string")


def test_cascade_membership_is_exact_for_known_keys(spark):
    universe_df = spark.range(20_000).selectExpr("id", "string(id) AS key")
    cascade = build_cascade(universe_df.filter("id % 10 = 0"), universe_df, 20_000)
    assert len(cascade.filters) >= 3
    assert sum(8 * len(bloom.words) for bloom in cascade.filters) < 2 * 2_000
    assert universe_df.filter(
        cascade.contains(F.col("key")) != F.expr("id % 10 = 0")
    ).isEmpty()
    with pytest.raises(ValueError, match="exceed"):
        build_cascade(universe_df, universe_df, 20_000, max_filter_bytes=100)


def test_classifies_edge_case_urls(spark):
    conflicting_columns_df = pages(
        spark, [row[0] for row in URL_VERDICT_CASES]
    ).selectExpr("url", "1 AS host", "2 AS key", "3 AS shape")
    result_df = classify_urls(
        conflicting_columns_df, create_small_df(spark, URL_RULES, RULE_SCHEMA)
    )
    assert_same_rows(
        result_df.select("url", "host", "path", "rule", "verdict"), URL_VERDICT_CASES
    )


@pytest.mark.parametrize("rules_per_pass", [300, 100])
def test_single_and_multi_pass_classification_match_brute_force(spark, rules_per_pass):
    rng = random.Random(0)

    def generate_host_and_path():
        path = "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))
        return ".".join(rng.choices("abcd", k=rng.randint(2, 4))), rng.choice(
            [path] * 9 + [""]
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(300)
    ]
    expected = []
    for host, path in (generate_host_and_path() for _ in range(2_000)):
        matches = [
            (len(suffix + prefix), len(suffix), suffix + prefix, verdict)
            for verdict, suffix, prefix in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        expected.append(
            (
                f"http://{host}{path}",
                host,
                path,
                *max(matches, default=(None, "block"))[-2:],
            )
        )
    urls_df = pages(spark, [row[0] for row in expected])
    result_df = classify_urls(
        urls_df,
        create_small_df(spark, rules, RULE_SCHEMA),
        "block",
        rules_per_pass=rules_per_pass,
    )
    assert_same_rows(result_df, expected)


def test_handles_empty_inputs_and_rejects_malformed_rules(spark):
    single_url_df = pages(spark, ["http://a.org/"])
    assert classify_urls(
        pages(spark, []), create_small_df(spark, URL_RULES, RULE_SCHEMA)
    ).isEmpty()
    assert classify_urls(
        single_url_df, create_small_df(spark, [], RULE_SCHEMA)
    ).first()[-2:] == (None, "allow")
    with pytest.raises(Exception, match="malformed rule"):
        classify_urls(
            single_url_df,
            create_small_df(spark, [("block", "a.org", "no-slash")], RULE_SCHEMA),
        )


def test_url_filter_matches_reference_sql_in_single_scan(spark, realistic):
    job_result = realistic.run(spark, url_filter)
    assert not re.search(
        "Join|Exchange|Python|Arrow|html", get_physical_plan(job_result[0])
    )
    realistic.assert_matches(job_result, URL_VERDICTS)
