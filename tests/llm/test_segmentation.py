"""Tests that n-best search returns the top segmentations in score order and that each decodes to the input text."""

from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from reelmart.llm.queries import PIECE_MODEL, sentencepiece_nbest
from reelmart.llm.segmentation import Segmenter, decode_pieces, segment_texts, segmenter
from reelmart.llm.tokenizing import tokenizer_path
from reelmart.operators.literals import create_small_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows

# Appending these protobuf bytes to a serialized model sets its type to unigram.
UNIGRAM_MODEL_OVERRIDE = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


def compute_nbest_scores(processor, text, n):
    """Return the n best scores by trying every piece at every position and keeping the top n per prefix."""
    scores = {
        processor.id_to_piece(i): processor.get_score(i)
        for i in range(259, len(processor))
    }
    unknown_score = min(scores.values()) - 10
    normalized = processor.normalize(text)
    best_scores = [[0.0]]
    for end in range(1, len(normalized) + 1):
        edges = {
            start: scores.get(normalized[start:end])
            for start in range(max(end - 16, 0), end)
        }
        edges[end - 1] = scores.get(normalized[end - 1], unknown_score)
        totals = [
            total + score
            for start, score in edges.items()
            if score is not None
            for total in best_scores[start]
        ]
        best_scores.append(sorted(totals, reverse=True)[:n])
    return best_scores[-1]


@pytest.mark.parametrize("n", [1, 2, 5, 40])
@pytest.mark.parametrize(
    "text",
    [
        "",
        "a",
        "the the the",
        "aaaaaaaaaaaa",
        "  x\t日本𐍈!",
        generate_text("paths", 12, "fr"),
    ],
)
def test_paths_are_distinct_and_have_best_scores(model_file, library, text, n):
    (segmentations,) = segmenter(Path(model_file).read_bytes()).encode(
        [text.encode()], n
    )
    paths = [np.frombuffer(path, "<i4").tolist() for _, path in segmentations]
    assert [score for score, _ in segmentations] == compute_nbest_scores(
        library, text, n
    )
    assert len(set(map(tuple, paths))) == len(paths)
    assert all(library.decode(path) == text for path in paths)


def test_unigram_paths_match_sentencepiece(model_file):
    model = Path(model_file).read_bytes() + UNIGRAM_MODEL_OVERRIDE
    text = "Segmentations of unbelievable words"
    (segmentations,) = Segmenter(model).encode([text.encode()], 6)
    expected = SentencePieceProcessor(model_proto=model).nbest_encode_as_ids(text, 6)
    assert [
        np.frombuffer(path, "<i4").tolist() for _, path in segmentations
    ] == expected


def test_edge_cases_round_trip(spark, model_file):
    paths_df = segment_texts(
        documents(spark, [*EDGE_CASE_ROWS, (1, "a▁b")]), model_file, n_best=2
    )
    rows = decode_pieces(paths_df, model_file).collect()
    expected = [(doc_id, text or "", True) for doc_id, text in EDGE_CASE_ROWS] + [
        (1, "a b", False)
    ]
    assert_same_rows(
        [(row.doc_id, row.text, row.round_trip) for row in rows if row.rank == 1],
        expected,
    )
    assert {
        (row.doc_id, row.text, row.round_trip) for row in rows if row.rank == 2
    } < set(expected)


def test_decodes_edge_case_token_ids(spark, model_file, library):
    id_lists = [
        None,
        [],
        [1, *library.encode("a b"), 2],
        [264, None, -1, 99_999],
        [264, 3 + 0xFF],
    ]
    ids_df = create_small_df(
        spark, [(ids, "old") for ids in id_lists], "ids array<int>, text string"
    )
    expected = [None, "", "a b", library.decode([264, 0, 0, 0]), "a\ufffd"]
    assert [row.text for row in decode_pieces(ids_df, model_file).collect()] == expected


def test_empty_input_returns_no_rows(spark, model_file):
    assert segment_texts(documents(spark, []), model_file).isEmpty()


def test_job_returns_top_three_paths_per_document(spark, small, library):
    texts = dict(small.read("documents", "doc_id", "text"))
    rows = sentencepiece_nbest(spark, str(small.folder)).collect()
    assert {row.doc_id for row in rows} == set(texts)
    assert all(
        row.round_trip and library.decode(row.ids) == texts[row.doc_id] for row in rows
    )
    for doc_id in sorted(texts)[:10]:
        assert [
            row.score for row in rows if row.doc_id == doc_id
        ] == compute_nbest_scores(library, texts[doc_id], 3)
