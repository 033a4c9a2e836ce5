"""Tests for language identification, including accuracy and calibration on unseen texts."""

import zlib
from dataclasses import replace

import numpy as np
import pytest

from reelmart.llm import language_id, queries
from reelmart.llm.language_id import (
    TrainingConfig,
    count_ngrams,
    fit_language_model,
    identify_language,
    filter_by_language_score,
)
from reelmart.operators.literals import create_small_df
from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text
from tests.support import assert_same_rows, get_physical_plan

SCHEMA = "doc_id long, text string, lang string"
LABELLED_ROWS = [
    (i, generate_text(i, 4, lang), lang) for i, lang in enumerate([*SYLLABLES] * 40)
]
TRAINING = TrainingConfig(max_examples=90, feature_bits=14)


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(500, None, "xx"), (501, "123", "yy"), (None, "no label", None)]
    return fit_language_model(
        create_small_df(spark, LABELLED_ROWS + invalid_rows, SCHEMA), TRAINING
    )


def test_predicts_language_of_unseen_texts(model):
    assert model.languages == ("de", "en", "fr")
    for language in SYLLABLES:
        predicted, score = model.predict(generate_text("unseen", 3, language))
        assert predicted == language and 0.8 < score < 1


def test_idf_uses_all_texts_despite_sample_limit(model):
    doc_freqs = np.bincount(
        np.concatenate([count_ngrams(row[1], TRAINING)[0] for row in LABELLED_ROWS]),
        minlength=2**14,
    )
    assert np.allclose(
        model.idf, 1 + np.log((1 + len(LABELLED_ROWS)) / (1 + doc_freqs))
    )


def test_training_is_partition_independent_and_l1_increases_sparsity(spark, model):
    shuffled_df = create_small_df(spark, LABELLED_ROWS[::-1], SCHEMA).repartition(5)
    assert np.allclose(
        fit_language_model(shuffled_df, TRAINING).weights, model.weights, atol=1e-5
    )
    sparse_model = fit_language_model(shuffled_df, replace(TRAINING, l1=0.1))
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 2
    )


def test_chunking_preserves_ngram_counts(monkeypatch):
    text = generate_text("steps", 30)
    expected = count_ngrams(text, TRAINING)
    monkeypatch.setattr(language_id, "CHARACTERS_PER_STEP", 97)
    assert np.array_equal(count_ngrams(text, TRAINING), expected)


def test_scores_edge_cases_and_marks_only_texts_without_letters_undetermined(
    spark, model
):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    rows = identify_language(docs_df, model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert (
            (row.language.lang != "und")
            == any(map(str.isalpha, row.text or ""))
            == (row.language.score > 0)
        )
    filtered_df = filter_by_language_score(docs_df, model, min_score=0.9)
    assert (
        filtered_df.dtypes == docs_df.dtypes
        and get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    )
    assert_same_rows(
        filtered_df.select("doc_id"),
        [(row.doc_id,) for row in rows if row.language.score >= 0.9],
    )


def test_untrained_model_drops_only_texts_without_letters(spark):
    untrained_model = fit_language_model(create_small_df(spark, [], SCHEMA))
    assert untrained_model.predict("words") == ("und", 0)
    assert_same_rows(
        filter_by_language_score(
            documents(spark, [(1, "a"), (2, "1")]), untrained_model
        ).select("doc_id"),
        [(1,)],
    )


def test_held_out_labels_do_not_leak_into_training(spark):
    rows = [
        (i, text, "leak" if zlib.crc32(b"%d" % i) % 4 == 2 else lang)
        for i, text, lang in LABELLED_ROWS
    ]
    assert queries.fit_corpus_language_model(
        create_small_df(spark, rows, SCHEMA)
    ).languages == ("de", "en", "fr")


def test_job_is_accurate_and_calibrated_on_held_out_documents(spark, realistic):
    true_labels = dict(realistic.read("documents", "doc_id", "lang"))
    rows = queries.language_id(spark, str(realistic.folder)).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        i: zlib.crc32(b"%d" % i) % 4 == 2 for i in true_labels
    }
    held_out = [row for row in rows if row.held_out]
    accuracy = np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out])
    assert accuracy >= 0.98
    assert abs(np.mean([row.score for row in held_out]) - accuracy) < 0.02
