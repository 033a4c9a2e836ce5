"""Tests that word-by-word encoding produces the same token ids as the tokenizers library does for full texts."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelmart.llm.batches import FragmentCache, iter_text_chunks
from reelmart.llm.tokenizing import TextEncoder, text_encoder, tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*"ab sS1 ,.'\n\r\t\x1c\u0085\u00a0\u2003é×日😀", "'ll", "  ", "<|endoftext|>"]
)


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(
        pa.array([text.encode() for text in texts], pa.binary()), end_id=7
    )
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS).map("".join) | st.text(), min_size=1, max_size=5
    )
)
def test_splitting_at_word_boundaries_preserves_token_ids(
    tokenizer_file, library_ids, texts
):
    encoder = text_encoder(Path(tokenizer_file).read_bytes())
    assert encode_texts(encoder, texts) == [[*library_ids(text), 7] for text in texts]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    tokenizer_json = Path(tokenizer_path("word_bpe_49k.json")).read_bytes()
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    expected = Tokenizer.from_buffer(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert encode_texts(TextEncoder(tokenizer_json), texts) == [
        [*encoding.ids, 7] for encoding in expected
    ]


def test_cache_computes_only_misses_and_distinguishes_similar_fragments():
    miss_counts = []
    cache = FragmentCache(
        lambda missing: miss_counts.append(len(missing)) or pc.binary_reverse(missing),
        capacity=500,
    )
    same_affix_batches = [[b"12345678%d12345678" % digit] for digit in range(2)]
    oversized_batch = [b"%d" % number for number in range(600)]
    for fragments in (
        [b"a", b"b", b"a"],
        [b"b", b"c"],
        [b"c", b"a"],
        [],
        *same_affix_batches,
        oversized_batch,
        [b"a"],
    ):
        values, indexes = cache.resolve(pa.array(fragments, pa.binary()))
        assert values.take(indexes).to_pylist() == [key[::-1] for key in fragments]
    assert miss_counts == [2, 1, 1, 1, 600, 1]


def test_chunking_keeps_each_text_intact():
    batch = pa.record_batch({"text": [b"ab", b"", b"cd", b"e" * 9, b"f"]})
    chunks = iter_text_chunks([batch.slice(0, 0), batch], size=4)
    assert [chunk["text"].to_pylist() for chunk in chunks] == [
        [b"ab", b"", b"cd"],
        [b"e" * 9],
        [b"f"],
    ]
