"""Exact deduplication using a tree merge of sorted digest runs, with DataFrame functions only.

Each input partition produces a run of entries sorted by digest. Runs are merged up a binomial tree:
each round groups them by partition id divided by the fan-in, merges them, and keeps the preferred id
for each text. A run has one entry per text regardless of its duplicate count, so duplicate groups are
never collected in one place. Runs are hash-partitioned by digest into slices that are merged
independently, which avoids a bottleneck at the root.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.documents import (
    DOC_KEY_COLUMNS,
    select_id_and_text,
    identity,
    filter_documents,
)
from reelmart.operators.joins import HotKeys, lookup_join
from reelmart.sources.workspace import materialize, scratch_folder

ENTRIES_PER_SLICE = 128
SIGNATURE = ["digest", "witness"]

KeepStrategy = Literal["smallest", "largest"]


class DigestCollisionError(RuntimeError):
    """Raised when two different texts have the same digest and secondary hash (``witness``)."""


def find_exact_duplicates(
    docs: DataFrame,
    *,
    keep: KeepStrategy = "smallest",
    fan_in: int = 4,
    compare_texts: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Among byte-identical texts, the document with the smallest or largest id is kept. Each round merges
    ``fan_in`` runs, and entries with equal digests are combined only if an independent hash of the
    length and text also matches. With ``compare_texts``, a final pass compares each duplicate byte by
    byte with the retained text. This costs one shuffle of the texts and raises
    ``DigestCollisionError`` instead of dropping a different text.

    Null texts are treated as empty, and texts are hashed without truncation. Duplicate rows count as one
    document. A null id is kept only if no other id has the same text. Other columns are ignored, and
    empty input returns no rows.
    """
    groups = _build_duplicate_groups(
        docs, keep, fan_in, compare_texts, id_col, text_col
    )
    return groups.selectExpr(
        "doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    keep: KeepStrategy = "smallest",
    fan_in: int = 4,
    compare_texts: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row, with all input columns, for each document that ``find_exact_duplicates`` keeps."""
    groups = _build_duplicate_groups(
        docs, keep, fan_in, compare_texts, id_col, text_col
    )
    return filter_documents(docs, groups, id_col, text_col)


def digest_of(text: Column) -> Column:
    """Return the SHA-256 digest of a text as 32 bytes."""
    return F.unhex(F.sha2(text, 256))


def witness_of(text: Column) -> Column:
    """Return a secondary hash of a text and its length, independent of the digest."""
    return F.xxhash64(F.length(text), text)


def _build_duplicate_groups(
    docs: DataFrame,
    keep: KeepStrategy,
    fan_in: int,
    compare_texts: bool,
    id_col: str,
    text_col: str,
) -> DataFrame:
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")
    texts = select_id_and_text(docs, id_col, text_col, *identity(id_col, text_col))
    signatures = materialize(_compute_signatures(texts), "digests")
    doc_count, max_partition_id = signatures.agg(
        F.count("*"), F.coalesce(F.max("holder"), F.lit(0))
    ).first()

    sort_key = "doc_id" if keep == "smallest" else "~doc_id"
    candidate = F.expr(
        f"struct(doc_id IS NULL AS unnamed, {sort_key} AS preference, doc_id)"
    )
    runs = _build_sorted_runs(
        signatures, candidate, slices=doc_count // ENTRIES_PER_SLICE + 1
    )
    while max_partition_id:
        runs = _merge_sorted_runs(runs, fan_in)
        max_partition_id //= fan_in
    duplicates = materialize(
        runs.select(F.inline("run")).filter("group_size > 1"), "copied-texts"
    )

    hot_keys = HotKeys(signatures, SIGNATURE)
    groups = (
        lookup_join(signatures, duplicates, SIGNATURE, hot=hot_keys)
        .withColumns(
            {
                "keeper": F.coalesce("keeper", candidate),
                "group_size": F.expr("nvl(group_size, 1)"),
            }
        )
        .withColumn("kept", F.expr("doc_id <=> keeper.doc_id"))
    )
    if compare_texts:
        members = groups.filter("group_size > 1").select(
            *DOC_KEY_COLUMNS, *SIGNATURE, "kept"
        )
        with scratch_folder(docs.sparkSession) as scratch_dir:
            _require_equal_texts(
                materialize(
                    texts.join(members, DOC_KEY_COLUMNS), "copies", scratch_dir
                ),
                hot_keys,
            )
    return groups


def _compute_signatures(texts: DataFrame) -> DataFrame:
    """Compute each document's signature, row count (``n_rows``) and lowest input partition id (``holder``)."""
    text = F.col("text")
    signature_cols = {
        "digest": digest_of(text),
        "witness": witness_of(text),
        "holder": F.spark_partition_id(),
    }
    grouped = texts.withColumns(signature_cols).groupBy(
        "doc_id", *DOC_KEY_COLUMNS, *SIGNATURE
    )
    return grouped.agg(F.min("holder").alias("holder"), F.count("*").alias("n_rows"))


def _build_sorted_runs(signed: DataFrame, candidate: Column, slices: int) -> DataFrame:
    """Build a leaf run for each input partition and slice, with one entry per text, sorted by digest."""
    entries = signed.groupBy("holder", *SIGNATURE).agg(
        F.min(candidate).alias("keeper"), F.count("*").alias("group_size")
    )
    run = F.sort_array(
        F.collect_list(F.struct(*SIGNATURE, "keeper", "group_size"))
    ).alias("run")
    return entries.groupBy(
        "holder", F.pmod(F.xxhash64("digest"), slices).alias("slice")
    ).agg(run)


def _merge_sorted_runs(runs: DataFrame, fan_in: int) -> DataFrame:
    """Merge one level of the tree. ``sort_array`` is a natural merge sort, so it merges presorted runs.

    Entries for the same text end up adjacent, with the preferred id first, and are reduced to that entry.
    """
    merged_runs = runs.groupBy(F.expr(f"holder div {fan_in} AS holder"), "slice").agg(
        F.expr("sort_array(flatten(collect_list(run))) AS merged")
    )
    matches_previous = " AND ".join(
        f"merged[i].{name} <=> get(merged, i - 1).{name}" for name in SIGNATURE
    )
    group_starts = F.expr(
        f"filter(sequence(0, size(merged) - 1), i -> NOT ({matches_previous}))"
    )
    return merged_runs.withColumn("heads", group_starts).selectExpr(
        "holder",
        "slice",
        """transform(heads, (head, i) -> struct(
            merged[head].digest AS digest, merged[head].witness AS witness, merged[head].keeper AS keeper,
            aggregate(
                sequence(head, nvl(get(heads, i + 1), size(merged)) - 1),
                0L, (total, j) -> total + merged[j].group_size) AS group_size)) AS run""",
    )


def _require_equal_texts(members: DataFrame, hot: HotKeys) -> None:
    originals = members.filter("kept").selectExpr(
        *SIGNATURE, "doc_id AS keep_id", "text AS original"
    )
    pairs = lookup_join(
        members.filter("NOT kept"), originals, SIGNATURE, "inner", hot=hot
    )
    (mismatch,) = (
        pairs.filter("text != original")
        .agg(F.min(F.struct("doc_id", "keep_id")))
        .first()
    )
    if mismatch:
        raise DigestCollisionError(
            f"documents {mismatch.doc_id} and {mismatch.keep_id} differ, but their hashes don't"
        )
