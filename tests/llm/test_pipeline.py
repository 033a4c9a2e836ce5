"""Tests that each pipeline stage processes the previous stage's output and preserves clean documents."""

import pytest

from corpus_pipeline import STAGES, run
from reelmart.operators.literals import create_small_df
from reelmart.sources.workspace import materialize
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    SKEWED_ROWS,
    EDGE_CASE_ROWS,
    SYLLABLES,
    generate_text,
)
from tests.llm.test_simhash import brute_force
from tests.support import assert_same_rows, salted_copies

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN_DOCUMENTS = {
    i: (generate_text(i, 8, language), language)
    for i, language in enumerate([*SYLLABLES] * 20)
}
LONG_TEXT = generate_text("near", 300)
INJECTED_TEXTS = {
    100: "0123 4567",
    101: None,
    102: generate_text("copy", 8),
    103: generate_text("copy", 8),
    104: LONG_TEXT,
    105: LONG_TEXT.replace(" ", "  ", 1).upper(),
    106: f"{generate_text('own', 4)}\n{CLEAN_DOCUMENTS[0][0]}",
    107: CLEAN_DOCUMENTS[3][0] + "\n" + CLEAN_DOCUMENTS[6][0],
}


def create_corpus_df(spark, rows):
    df = create_small_df(
        spark,
        [(i, text, lang, None, text and len(text) or None) for i, text, lang in rows],
        SCHEMA,
    )
    return df.selectExpr(
        "*", *(f"'{name}' AS {name}" for name in (*CONFLICTING_COLUMNS, "language"))
    )


def test_each_stage_removes_expected_injected_documents(spark):
    rows = [(i, *row) for i, row in CLEAN_DOCUMENTS.items()] + [
        (i, text, None) for i, text in INJECTED_TEXTS.items()
    ]
    docs_df = input_df = create_corpus_df(spark, [*rows, rows[0]])
    ids, dropped_ids = {row[0] for row in rows}, {}
    for name, stage in STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, ""), name)
        assert docs_df.dtypes == input_df.dtypes
        output_rows = docs_df.collect()
        dropped_ids[name], ids = ids - {row.doc_id for row in output_rows}, {
            row.doc_id for row in output_rows
        }
    assert dropped_ids == {
        "language_id": {100, 101},
        "exact_dedup": {102},
        "simhash_dedup": {105},
        "substring_dedup": {107},
    }
    expected_texts = {i: text for i, text, _ in rows if i in ids} | {
        106: generate_text("own", 4) + "\n"
    }
    assert sorted((row.doc_id, row.text, row.n_chars) for row in output_rows) == [
        (i, text, len(text)) for i, text in expected_texts.items()
    ]
    assert all(row[name] == name for row in output_rows for name in CONFLICTING_COLUMNS)
    assert {row.doc_id for row in STAGES[-1][1](spark, docs_df, "").collect()} == ids


@pytest.mark.parametrize(
    ("name", "count"),
    [
        ("language_id", 16),
        ("exact_dedup", 17),
        ("simhash_dedup", 15),
        ("substring_dedup", 19),
    ],
)
def test_stage_handles_edge_cases_in_isolation(spark, name, count):
    docs_df = create_corpus_df(spark, [(*row, None) for row in EDGE_CASE_ROWS])
    assert len(dict(STAGES)[name](spark, docs_df, "").collect()) == count


def test_deduplicates_skewed_cluster_without_replicating_other_clusters(
    spark, at_scale
):
    docs_df = create_corpus_df(spark, [(*row, None) for row in SKEWED_ROWS])
    with salted_copies() as added_row_counts:
        deduplicated_df = dict(STAGES)["simhash_dedup"](spark, docs_df, "")
    assert 0 < max(added_row_counts) <= 4 * 64
    assert_same_rows(
        deduplicated_df.select("doc_id"), {row[2:] for row in brute_force(SKEWED_ROWS)}
    )


def test_packing_handles_edge_cases_in_isolation(spark, library_ids):
    pieces_df = dict(STAGES)["packing"](
        spark, create_corpus_df(spark, [(*row, None) for row in EDGE_CASE_ROWS]), ""
    )
    assert sum(piece.length for piece in pieces_df.collect()) == sum(
        len(library_ids(text)) + 1 for _, text in EDGE_CASE_ROWS
    )


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    create_corpus_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert run(spark, str(tmp_path)).isEmpty()
