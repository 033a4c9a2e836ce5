"""Tests that sequence packing assigns each token to exactly one position and needs little padding."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pytest

from reelmart.llm.packing import (
    find_best_fill,
    pack_documents,
    build_padded_sequences,
    plan_windows,
)
from reelmart.llm.queries import sequence_packing
from reelmart.operators.literals import create_small_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows


def expected_pieces(rows, library_ids, capacity):
    for doc_id, text in rows:
        ids = np.array([*library_ids(text), 0], "<u4")
        for start in range(0, len(ids), capacity):
            piece = ids[start : start + capacity]
            yield doc_id, start, len(piece), zlib.crc32(piece), len(ids)


def assert_pieces_cover_documents(pieces, rows, library_ids):
    """Assert that each document's pieces contain its token ids exactly once, in order."""
    ids_by_doc = {
        doc_id: np.array([*library_ids(text), 0], "<u4") for doc_id, text in rows
    }
    covered_lengths = dict.fromkeys(ids_by_doc, 0)
    for doc_id, start, length, checksum, doc_tokens in sorted(
        piece[:5] for piece in pieces
    ):
        assert (start, doc_tokens) == (covered_lengths[doc_id], len(ids_by_doc[doc_id]))
        assert length > 0 and checksum == zlib.crc32(
            ids_by_doc[doc_id][start : start + length]
        )
        covered_lengths[doc_id] += length
    assert covered_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }


def get_validated_sequence_lengths(pieces):
    """Assert that sequence ids and piece offsets are contiguous, then return the sequence lengths."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans), strict=True)
        assert offsets == (0, *accumulate(lengths[:-1]))
    return [sum(length for _, length in spans) for spans in sequences.values()]


@pytest.mark.parametrize("seed", range(30))
def test_best_fill_matches_brute_force_optimum(seed):
    rng = random.Random(seed)
    available = {length: rng.randint(0, 6) for length in rng.sample(range(3, 60), 4)}
    capacity = rng.randint(0, 150)
    sums = (
        np.dot(counts, list(available))
        for counts in product(*(range(n + 1) for n in available.values()))
    )
    selected = find_best_fill(available, capacity)
    assert selected <= Counter(available)
    assert sum(selected.elements()) == max(total for total in sums if total <= capacity)


def test_plan_fills_windows_that_first_fit_cannot():
    plan = list(plan_windows({5: 1, 4: 1, 3: 3, 2: 1}, 10))
    assert plan == [({5: 1, 3: 1, 2: 1}, 1), ({4: 1, 3: 2}, 1)]


def test_plan_size_is_independent_of_corpus_size():
    count = 10**12
    assert list(plan_windows({7: count, 3: 4 * count}, 10)) == [
        ({7: 1, 3: 1}, count),
        ({3: 3}, count),
    ]


def test_packs_all_tokens_with_edge_cases_and_skewed_lengths(
    spark, at_scale, tokenizer_file, library_ids
):
    rows = [
        (i, generate_text(i if i % 3 else "hot", 2)) for i in range(150)
    ] + EDGE_CASE_ROWS
    pieces = pack_documents(
        documents(spark, rows), tokenizer_file, 0, capacity=100, max_slack=1
    ).collect()
    assert_same_rows(
        [piece[:5] for piece in pieces], list(expected_pieces(rows, library_ids, 100))
    )
    assert all(zlib.crc32(piece.ids) == piece.ids_crc32 for piece in pieces)
    assert max(get_validated_sequence_lengths(pieces)) == 100
    repacked_df = pack_documents(
        documents(spark, rows[::-1], partitions=2),
        tokenizer_file,
        0,
        capacity=100,
        max_slack=1,
    )
    assert_same_rows(
        repacked_df.drop("ids"), [piece[:5] + piece[6:] for piece in pieces]
    )


def test_splits_poorly_fitting_duplicates_instead_of_padding(
    spark, tokenizer_file, library_ids
):
    rows = [(i, " a" * (59 if i < 50 else i)) for i in range(80)]
    pieces = pack_documents(
        documents(spark, rows), tokenizer_file, 0, capacity=100
    ).collect()
    assert_pieces_cover_documents(pieces, rows, library_ids)
    assert all(zlib.crc32(piece.ids) == piece.ids_crc32 for piece in pieces)
    assert sorted(get_validated_sequence_lengths(pieces)) == [65] + [100] * 49


def test_pads_sequences_unless_length_is_power_of_two(spark):
    placements = [(0, 1, [5, 6]), (0, 0, [4]), (1, 0, [1, 2, 3, 4])]
    rows = [
        (sequence_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        for sequence_id, offset, ids in placements
    ]
    pieces_df = create_small_df(
        spark, rows, "sequence_id long, offset long, length long, ids binary"
    )
    sequences = (
        build_padded_sequences(pieces_df, pad_id=9, capacity=6)
        .orderBy("sequence_id")
        .collect()
    )
    assert [
        (row.piece_lengths, np.frombuffer(row.ids, "<u4").tolist()) for row in sequences
    ] == [
        ([1, 2], [4, 5, 6, 9, 9, 9]),
        ([4], [1, 2, 3, 4]),
    ]


def test_empty_input_returns_no_rows(spark, tokenizer_file):
    assert pack_documents(documents(spark, []), tokenizer_file, 0).isEmpty()


def test_job_packs_corpus_with_under_one_percent_padding(spark, realistic, library_ids):
    pieces = sequence_packing(spark, str(realistic.folder)).collect()
    assert_pieces_cover_documents(
        pieces, realistic.read("documents", "doc_id", "text"), library_ids
    )
    lengths = get_validated_sequence_lengths(pieces)
    assert max(lengths) == 1024 and np.mean(lengths) > 0.99 * 1024
