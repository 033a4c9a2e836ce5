"""Tests that token ids are encoded and stored losslessly, with compression close to the entropy limit."""

import zlib
from itertools import accumulate

import numpy as np
import pytest

from reelmart.llm import queries
from reelmart.llm.rans import (
    MAX_LANES,
    STEPS_PER_SEGMENT,
    RansCoder,
    CorruptBlockError,
    scale_counts,
)
from reelmart.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import EDGE_CASE_ROWS, by_id, documents, generate_text
from tests.support import assert_same_rows

SEGMENT_SIZE = MAX_LANES * STEPS_PER_SEGMENT


def generate_skewed_symbols(count):
    symbols = np.random.default_rng(count).zipf(1.3, count) % 5_000
    return symbols, RansCoder(scale_counts(np.bincount(symbols, minlength=5_000)))


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize(
    "count", [0, 1, 511, 512, 513, 70_001, SEGMENT_SIZE, 2 * SEGMENT_SIZE + 5]
)
def test_block_round_trips(count):
    symbols, coder = generate_skewed_symbols(count)
    assert np.array_equal(coder.decode(coder.encode(symbols)), symbols)


@pytest.mark.parametrize("counts", [[9, 0], [10**15, 1, 1, 0]])
def test_handles_extreme_frequencies_and_rejects_zero_frequency_symbols(counts):
    coder = RansCoder(scale_counts(np.array(counts)))
    symbols = np.arange(3_000) % (len(counts) - 1)
    assert np.array_equal(coder.decode(coder.encode(symbols)), symbols)
    with pytest.raises(ValueError, match="no frequency"):
        coder.encode(symbols + 1)


def test_encoded_size_is_within_three_percent_of_entropy():
    symbols, coder = generate_skewed_symbols(SEGMENT_SIZE)
    counts = np.unique(symbols, return_counts=True)[1]
    assert (
        8 * len(coder.encode(symbols))
        < 1.03 * -(counts * np.log2(counts / SEGMENT_SIZE)).sum()
    )


def test_corruption_is_detected_and_isolated_to_one_segment():
    symbols, coder = generate_skewed_symbols(2 * SEGMENT_SIZE + 5)
    # Deliberately corrupt the first segment of the block.
    block = bytearray(coder.encode(symbols))
    block[len(block) // 4] ^= 0x10
    with pytest.raises(CorruptBlockError):
        coder.decode(block)
    assert np.array_equal(
        coder.decode(block, SEGMENT_SIZE + 3, 2 * SEGMENT_SIZE + 2),
        symbols[SEGMENT_SIZE + 3 : -3],
    )


def test_files_store_all_rows_in_id_order(spark, folder, tokenizer_file, library_ids):
    rows = [(i * 7 % 101, generate_text(i, 5)) for i in range(101)] + EDGE_CASE_ROWS
    write_token_files(
        documents(spark, rows), folder, tokenizer_file, 2, tokens_per_block=1_000
    )
    stored_rows = read_token_files(folder).orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == [
        doc_id for doc_id, _ in sorted(rows, key=by_id)
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]
    expected = [
        (doc_id, pack_token_ids([*library_ids(text), 2])) for doc_id, text in rows
    ]
    assert_same_rows([(row.doc_id, bytes(row.ids)) for row in stored_rows], expected)
    assert (
        read_token_files(folder, id_range=(40, 43)).orderBy("start").collect()
        == stored_rows[41:45]
    )
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), folder, tokenizer_file, 2)


def test_empty_input_round_trips(spark, folder, tokenizer_file):
    write_token_files(documents(spark, []), folder, tokenizer_file, 2)
    assert read_token_files(folder).isEmpty()


def test_job_matches_reference_tokenizer_across_shards(spark, small, library_ids):
    rows = sorted(small.read("documents", "doc_id", "text"))
    id_lists = [[*library_ids(text), 2] for _, text in rows]
    starts = accumulate(map(len, id_lists), initial=0)
    expected = [
        (row[0], start, len(ids), zlib.crc32(pack_token_ids(ids)))
        for row, ids, start in zip(rows, id_lists, starts, strict=False)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_same_rows(queries.token_files(session, str(small.folder)), expected)
