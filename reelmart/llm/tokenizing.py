"""Encode full texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import os
import re
from array import array
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from reelmart.llm.batches import FragmentCache, to_binary_array, to_bytes_and_offsets

ID_DTYPE = np.dtype("<u4")
FRAGMENTS_PER_CALL = 64

# Words the byte-level pre-tokenizer never splits: an optional space, then Latin, Greek or Cyrillic letters.
PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+$"
# A byte-level vocabulary maps printable Latin-1 bytes to themselves and the rest to U+0100 onward.
_PRINTABLE = np.array(
    [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
)
BYTE_CHARACTERS = np.where(
    _PRINTABLE, np.arange(256), 255 + np.cumsum(~_PRINTABLE)
).astype("<u2")
SEPARATOR = chr(BYTE_CHARACTERS[0])


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(folder, name))


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file's contents, so the file only needs to exist on the driver."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


class TextEncoder:
    """Produces the same token ids as the library does for full texts, without adding special tokens.

    A byte-level tokenizer never merges a word with its trailing whitespace, so texts are split there
    and each distinct word is encoded once. Plain words need no pre-tokenization and are passed
    directly to the model in batches. Other tokenizer types receive the texts unsplit.
    """

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _is_plain_byte_level_bpe(json.loads(definition))
        self._model_alone = Tokenizer(self._tokenizer.model)
        self._cache = FragmentCache(self._encode_fragments)
        self.id_count = max(self._tokenizer.get_vocab().values()) + 1

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the text offsets."""
        data, offsets = to_bytes_and_offsets(texts)
        is_split = (
            _find_split_points(data)
            if self._by_words
            else np.zeros(len(data) + 1, bool)
        )
        is_split[offsets] = True
        split_points = np.flatnonzero(is_split)
        cached_ids, indexes = self._cache.resolve(to_binary_array(data, split_points))
        encoded, fragment_offsets = to_bytes_and_offsets(cached_ids.take(indexes))
        token_offsets = (
            fragment_offsets[np.searchsorted(split_points, offsets)]
            // ID_DTYPE.itemsize
        )
        return np.insert(
            encoded.view(ID_DTYPE), token_offsets[1:], end_id
        ), token_offsets + np.arange(len(token_offsets))

    def _encode_fragments(self, fragments: pa.Array) -> pa.Array:
        if not self._by_words:
            return self._encode_each(fragments)
        is_plain_word = pc.match_substring_regex(
            fragments.view(pa.string()), PLAIN_WORD
        )
        other_ids = self._encode_each(fragments.filter(pc.invert(is_plain_word)))
        word_ids = self._encode_words(fragments.filter(is_plain_word))
        return pa.concat_arrays([other_ids, word_ids]).take(
            np.argsort(pc.sort_indices(is_plain_word))
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in batches, joined by a separator byte that BPE never merges."""
        data, offsets = to_bytes_and_offsets(words)
        byte_level_text = (
            BYTE_CHARACTERS[np.insert(data, offsets[1:], 0)]
            .tobytes()
            .decode("utf-16-le")
        )
        starts = (offsets + np.arange(len(offsets)))[:-1:FRAGMENTS_PER_CALL]
        id_buffer = array("I")
        for start, stop in pairwise([*starts.tolist(), len(byte_level_text)]):
            id_buffer.fromlist(
                self._model_alone.encode_batch_fast([byte_level_text[start:stop]])[
                    0
                ].ids
            )
        ids = np.array(id_buffer, ID_DTYPE)
        word_ends = np.flatnonzero(ids == self._tokenizer.token_to_id(SEPARATOR))
        return to_binary_array(
            np.delete(ids, word_ends),
            np.append(0, word_ends - np.arange(len(word_ends))),
        )

    def _encode_each(self, fragments: pa.Array) -> pa.Array:
        texts = [
            text.decode(errors="replace")
            for text in fragments.to_numpy(zero_copy_only=False)
        ]
        ids, offsets = array("I"), [0]
        for start in range(0, len(texts), FRAGMENTS_PER_CALL):
            batch = texts[start : start + FRAGMENTS_PER_CALL]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                offsets.append(len(ids))
        return to_binary_array(np.array(ids, ID_DTYPE), np.array(offsets))


@lru_cache(maxsize=1)
def text_encoder(definition: bytes) -> TextEncoder:
    """Return the worker's encoder, whose word cache is reused across tasks.

    Tokenizer parallelism is off by default because each task has one core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition)


def _is_plain_byte_level_bpe(definition: dict) -> bool:
    """Return whether this is a plain byte-level BPE whose added tokens all have the form ``<|name|>``."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and [token for token in model["vocab"] if SEPARATOR in token] == [SEPARATOR]
        and all(
            re.fullmatch(r"<\|\w+\|>", token["content"])
            and not token["rstrip"]
            and not token["lstrip"]
            for token in definition.get("added_tokens", [])
        )
    )


def _find_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where the pre-tokenizer regex is guaranteed to split.

    It splits between a letter a-z and a comma or period, before a space or newline that follows a
    non-space character, and after such a newline if a non-space character follows. Only printable
    ASCII and two-byte characters from U+00C0 onward count as non-space, as none is whitespace.
    """
    is_lead_byte = (data >= 0xC3) & (data <= 0xDF)
    is_non_space = (data > ord(" ")) & (data <= ord("~")) | is_lead_byte
    is_non_space[1:] |= is_lead_byte[:-1]
    before, after = data[:-1], data[1:]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = is_non_space[:-1] & ((after == ord(" ")) | (after == ord("\n")))
    is_split[1:-1] |= is_split[:-2] & (before == ord("\n")) & is_non_space[1:]
    is_split[1:-1] |= (
        (before >= ord("a"))
        & (before <= ord("z"))
        & ((after == ord(",")) | (after == ord(".")))
    )
    return is_split
