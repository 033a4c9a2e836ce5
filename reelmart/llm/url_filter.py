"""URL allowlist and blocklist filtering by host and path, using only DataFrame functions.

A URL's lookup keys are the rules that could match it: a host suffix followed by a path prefix. The
keys of all pages form the universe of a Bloom filter cascade over the rules, so each page is
classified exactly during the scan, with no shuffle even if one host has a third of the pages.
The cascade is sent to every task, so large rule lists are hashed into buckets, one per pass.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.bloom_cascade import build_cascade
from reelmart.sources.workspace import materialize, scratch_folder

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
RULES_PER_PASS = 2_000_000


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    url_col: str = "url",
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Classify every row of ``pages``, adding ``host``, ``path``, ``rule`` and ``verdict`` columns.

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path``. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest rule wins, and ties go to the
    longer host. A rule listed as both allow and block is treated as block. If no rule matches,
    ``rule`` is null and the verdict is ``default``. A null rule path is treated as empty; any other
    malformed rule raises an error.

    The host runs from the first ``://`` to the next / ? or #, with A-Z lowercased, and the path
    continues up to ? or #. Both are empty if the URL is null or has no ``://``. URL length is
    unlimited. Duplicate rows get the same verdict, and empty input produces empty output. Existing
    columns pass through, except that the four output columns are overwritten. ``pages`` is read
    twice and must return the same URLs each time.

    The number of rules is unlimited, and ``rules_per_pass`` doesn't affect the result. Pages are
    materialized between passes, so drop unneeded wide columns if the rules require multiple passes.
    """
    if default not in (ALLOW, BLOCK) or rules_per_pass < 1:
        raise ValueError(
            f"the default verdict must be {ALLOW} or {BLOCK}, and a pass must take a rule"
        )
    valid_rules_df = materialize(_validate_rules(rules), "url-rules")
    page_count = pages.count()
    num_passes = -(-valid_rules_df.count() // rules_per_pass)
    url = F.coalesce(F.col(url_col).cast("string"), F.lit(""))
    classified_df = pages.withColumns(
        {
            "host": _lower_ascii(F.regexp_extract(url, HOST_AND_PATH, 1)),
            "path": F.regexp_extract(url, HOST_AND_PATH, 2),
            "rule": F.lit(None).cast("string"),
            "verdict": F.lit(default),
        }
    )
    with scratch_folder(pages.sparkSession) as scratch:
        for bucket in range(num_passes):
            if bucket:
                classified_df = materialize(
                    classified_df,
                    "judged-urls",
                    scratch if bucket < num_passes - 1 else None,
                )
            classified_df = _apply_rule_overrides(
                classified_df,
                valid_rules_df.filter(F.pmod(F.xxhash64("key"), num_passes) == bucket),
                page_count,
            )
    return classified_df


def _apply_rule_overrides(
    pages: DataFrame, rules: DataFrame, page_count: int
) -> DataFrame:
    """Update ``rule`` and ``verdict`` wherever a matching rule takes precedence over the current one."""
    # A shape is a distinct (host label count, path length) pair, which many rules can share.
    shapes, rule_count = rules.agg(
        F.collect_set(F.array("labels", "path_length")), F.count("*")
    ).first()
    keys = _keys(sorted(shapes))
    rule_cascade = build_cascade(
        rules, pages.select(F.explode(keys).alias("key")), page_count * len(shapes)
    )
    blocklist_cascade = build_cascade(rules.filter("blocks"), rules, rule_count)

    def build_precedence_key(key: Column) -> Column:
        is_new = ~key.eqNullSafe(F.col("rule"))
        lengths = F.length(key), F.length(F.substring_index(key, "/", 1))
        return F.struct(*lengths, key.alias("key"), is_new.alias("is_new"))

    matching_keys = F.array_append(F.filter(keys, rule_cascade.contains), F.col("rule"))
    best_match_df = pages.withColumn(
        "rule", F.array_max(F.transform(matching_keys, build_precedence_key))
    )
    rule = F.col("rule")
    rule_verdict = F.when(blocklist_cascade.contains(rule["key"]), BLOCK).otherwise(
        ALLOW
    )
    verdict = F.when(rule["is_new"], rule_verdict).otherwise(F.col("verdict"))
    return best_match_df.withColumn("verdict", verdict).withColumn("rule", rule["key"])


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _validate_rules(rules: DataFrame) -> DataFrame:
    """Validate each rule and return its key, shape and verdict.

    Keys are unambiguous because a non-empty path starts with / and a host never contains one.
    """
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    is_valid = (
        F.col("verdict").isin(ALLOW, BLOCK)
        & host.rlike("^[^/]+$")
        & path.rlike(r"^(/|\z)")
    )
    validation_error = F.expr(
        "raise_error('malformed rule ' || string(struct(verdict, host, path)))"
    )
    return rules.select(
        F.when(is_valid, F.concat(host, path)).otherwise(validation_error).alias("key"),
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
        (F.col("verdict") == BLOCK).alias("blocks"),
    )


def _keys(shapes: list[list[int]]) -> Column:
    """Build the lookup keys for a parsed URL, one per rule shape."""
    shapes_sql = ", ".join(
        f"array({labels}, {path_length})" for labels, path_length in shapes
    )
    return F.expr(
        f"""transform(cast(array({shapes_sql}) AS array<array<int>>),
            shape -> concat(substring_index(host, '.', -shape[0]), left(path, shape[1])))"""
    )
