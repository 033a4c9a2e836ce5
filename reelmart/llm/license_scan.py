"""License notice detection using exact phrase matching and a set-similarity join against templates.

Texts are split into overlapping blocks of words. Blocks and templates are represented as sets of
tokens, where each token is a word bigram. This tolerates rewording and line wrapping while remaining
sensitive to word order. A block matches if it contains a given fraction of a template's tokens.

The join follows Xiao et al. (2008), adapted for containment. Tokens are sorted by ascending corpus
frequency. Prefix filtering selects candidate pairs whose prefixes share a token, length and positional
filters prune those that cannot reach the required overlap, and the remaining pairs are verified.
"""

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.batches import (
    Batches,
    to_binary_array,
    to_bytes_and_offsets,
    map_batches,
    run_start_mask,
    iter_text_chunks,
)
from reelmart.llm.documents import DOC_KEY_COLUMNS, select_id_and_text, identity
from reelmart.llm.license_templates import TEMPLATES
from reelmart.operators.literals import create_small_df
from reelmart.sources.workspace import materialize

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Translation table that maps A-Z to a-z and non-word bytes to zero.
WORD_BYTES = bytes(
    byte if WORD.match(bytes([byte])) else 0 for byte in bytes(range(256)).lower()
)

# Blocks start every STRIDE words and span twice that, so any run of STRIDE words fits within some block.
STRIDE = 48
TEMPLATE_TOKENS = 31
MAX_PATTERN_WORDS = 200_000

SCAN_SCHEMA = """doc_id long, _id long, _variant long, n_words long,
    phrases array<struct<word long, label string>>, blocks array<struct<word long, tokens array<int>>>"""
INDEX_SCHEMA = "rank int, template int, place int, needed int, size int"


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str],
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    *,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Scan for license notices and return ``doc_id``, ``n_words``, ``phrases`` and ``matches`` per input row.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased, indexed from 0.
    The ``phrases`` argument maps phrases to labels, and the output column lists the start of each
    occurrence as ``(word, label)``. ``templates`` are ``(label, text)`` pairs; long ones are split into
    templates of at most ``TEMPLATE_TOKENS`` tokens. ``matches`` lists ``(word, label, containment)`` for
    each block whose containment of a template is at least ``threshold``, where ``word`` is the index of
    the block's first word. Both arrays are sorted.

    Null or empty texts produce zero words and empty arrays. Texts are read once, without truncation,
    and are never shuffled. Duplicate rows and null ids are scanned normally. Other columns are
    ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and be at most 1")
    patterns = Patterns.compile(phrases, templates)
    texts = select_id_and_text(docs, id_col, text_col, *identity(id_col, text_col))
    scanned = materialize(
        map_batches(texts, _scan_texts, SCAN_SCHEMA, patterns=patterns),
        "license-blocks",
    )
    matches = _containment_join(
        scanned.select(*DOC_KEY_COLUMNS, F.inline("blocks")), patterns, threshold
    )
    matches_by_doc = matches.groupBy(*DOC_KEY_COLUMNS).agg(
        F.expr("sort_array(collect_set(struct(word, label, containment))) AS matches")
    )
    return scanned.join(matches_by_doc, DOC_KEY_COLUMNS, "left").select(
        "doc_id",
        "n_words",
        "phrases",
        F.coalesce("matches", F.array()).alias("matches"),
    )


def join_labels(*array_cols: str) -> Column:
    """Return the sorted distinct labels from ``phrases``, ``matches`` or both as a comma-separated string."""
    labels = F.concat(*(F.col(name)["label"] for name in array_cols))
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


@dataclass(frozen=True, eq=False)
class Patterns:
    """Integer-encoded phrases and templates. Each token code combines the two word ids of a bigram."""

    words: list[bytes]
    token_codes: np.ndarray
    phrases: list[tuple[str, list[int]]]
    templates: list[tuple[str, list[int]]]

    @classmethod
    def compile(
        cls, phrases: Mapping[str, str], templates: Sequence[tuple[str, str]]
    ) -> "Patterns":
        """Assign ids to words and tokens. The word count is limited because patterns are sent to every task."""
        word_to_id: dict[bytes, int] = {}

        def encode_text(text: str, min_words: int) -> list[int]:
            words = WORD.findall(text.encode().lower())
            if len(words) < min_words:
                raise ValueError(f"{text!r} has fewer than {min_words} words")
            return [word_to_id.setdefault(word, len(word_to_id)) for word in words]

        encoded_phrases = sorted(
            (label, encode_text(text, 1)) for text, label in phrases.items()
        )
        encoded_templates = [(label, encode_text(text, 2)) for label, text in templates]
        if (
            sum(len(word_ids) for _, word_ids in encoded_phrases + encoded_templates)
            > MAX_PATTERN_WORDS
        ):
            raise ValueError(
                f"patterns may hold {MAX_PATTERN_WORDS} words; scan in several runs"
            )
        chunks = []
        for label, word_ids in encoded_templates:
            codes = [
                left * len(word_to_id) + right for left, right in pairwise(word_ids)
            ]
            chunks += [
                (label, chunk)
                for chunk in np.array_split(codes, -(-len(codes) // TEMPLATE_TOKENS))
            ]
        token_codes = np.unique(
            np.array([code for _, chunk in chunks for code in chunk], np.int64)
        )
        token_sets = [
            (label, token_codes.searchsorted(np.unique(chunk)).tolist())
            for label, chunk in chunks
        ]
        return cls(list(word_to_id), token_codes, encoded_phrases, token_sets)


def _containment_join(
    blocks: DataFrame, patterns: Patterns, threshold: float
) -> DataFrame:
    """Return block-template pairs that meet the threshold. Broadcast size is bounded by the patterns."""
    spark = blocks.sparkSession
    token_counts = dict(
        blocks.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    frequencies = [
        token_counts.get(token, 0) for token in range(len(patterns.token_codes))
    ]
    token_ranks = np.argsort(np.argsort(frequencies, stable=True))

    template_rows, postings = [], []
    for template_id, (label, tokens) in enumerate(patterns.templates):
        ranks = sorted(token_ranks[tokens].tolist())
        required_overlap = math.ceil(Fraction(str(threshold)) * len(ranks))
        template_rows.append((template_id, label, ranks, required_overlap))
        prefix = ranks[: len(ranks) - required_overlap + 1]
        postings += [
            (rank, template_id, pos, required_overlap, len(ranks))
            for pos, rank in enumerate(prefix)
        ]
    min_overlap = min(
        (required_overlap for *_, required_overlap in template_rows), default=1
    )

    rank_lookup = F.from_json(F.lit(str(token_ranks.tolist())), "array<int>")
    ranks = F.sort_array(F.transform("tokens", lambda token: rank_lookup[token]))
    ranked_blocks = blocks.filter(F.size("tokens") >= min_overlap).select(
        *DOC_KEY_COLUMNS, "word", ranks.alias("ranks")
    )
    block_prefix = f"slice(ranks, 1, size(ranks) - {min_overlap} + 1)"
    length_filter = "size(ranks) >= needed"
    positional_filter = "least(size(ranks) - probe, size - place) >= needed"
    candidates = (
        ranked_blocks.selectExpr("*", f"posexplode({block_prefix}) AS (probe, rank)")
        .join(F.broadcast(create_small_df(spark, postings, INDEX_SCHEMA)), "rank")
        .filter(f"{length_filter} AND {positional_filter}")
        .select(*ranked_blocks.columns, "template")
        .distinct()
    )
    templates = create_small_df(
        spark,
        template_rows,
        "template int, label string, wanted array<int>, needed int",
    )
    return (
        candidates.join(F.broadcast(templates), "template")
        .withColumn("overlap", F.size(F.array_intersect("ranks", "wanted")))
        .filter("overlap >= needed")
        .selectExpr(
            *DOC_KEY_COLUMNS, "word", "label", "overlap / size(wanted) AS containment"
        )
    )


def _scan_texts(batches: Batches, patterns: Patterns) -> Batches:
    vocabulary = pa.array(patterns.words, pa.binary())
    for chunk in iter_text_chunks(batches):
        word_ids, offsets = _encode_words(chunk["text"], vocabulary)
        yield pa.record_batch(
            {
                **{name: chunk[name] for name in ("doc_id", *DOC_KEY_COLUMNS)},
                "n_words": np.diff(offsets),
                "phrases": _find_phrases(word_ids, offsets, patterns),
                "blocks": _split_into_blocks(word_ids, offsets, patterns),
            }
        )


def _encode_words(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's vocabulary id (-1 if unknown) and the word offsets that delimit the texts."""
    data, byte_offsets = to_bytes_and_offsets(texts)
    normalised = data.tobytes().translate(WORD_BYTES)
    is_word_byte = np.frombuffer(normalised + b"\0", np.uint8) > 0
    is_continuation = is_word_byte & np.roll(is_word_byte, 1)
    is_continuation[byte_offsets] = False
    is_word_start = is_word_byte & ~is_continuation
    word_bytes = np.frombuffer(normalised.translate(None, b"\0"), np.uint8)
    words = to_binary_array(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
    )
    word_ids = pc.index_in(words, vocabulary).fill_null(-1).to_numpy()
    return word_ids, np.searchsorted(np.flatnonzero(is_word_start), byte_offsets)


def _find_phrases(
    word_ids: np.ndarray, offsets: np.ndarray, patterns: Patterns
) -> pa.Array:
    starts_by_phrase = []
    for _, phrase in patterns.phrases:
        starts = np.flatnonzero(word_ids == phrase[0])
        starts = starts[
            starts + len(phrase) <= offsets[np.searchsorted(offsets, starts, "right")]
        ]
        for i, word_id in enumerate(phrase):
            starts = starts[word_ids[starts + i] == word_id]
        starts_by_phrase.append(starts)
    starts = np.concatenate([np.empty(0, np.int64), *starts_by_phrase])
    order = np.argsort(starts, stable=True)
    phrase_ids = np.repeat(
        np.arange(len(starts_by_phrase)),
        np.array(list(map(len, starts_by_phrase)), np.int64),
    )
    labels = pa.array([label for label, _ in patterns.phrases], pa.string()).take(
        phrase_ids[order]
    )
    row_idx = np.searchsorted(offsets, starts[order], "right") - 1
    return _group_structs_by_row(
        row_idx, len(offsets) - 1, word=starts[order] - offsets[row_idx], label=labels
    )


def _split_into_blocks(
    word_ids: np.ndarray, offsets: np.ndarray, patterns: Patterns
) -> pa.Array:
    """Split each text into blocks, keeping only template tokens since no others contribute to overlap."""
    positions = np.flatnonzero((word_ids[:-1] >= 0) & (word_ids[1:] >= 0))
    codes = (
        word_ids[positions].astype(np.int64) * len(patterns.words)
        + word_ids[positions + 1]
    )
    row_idx = np.searchsorted(offsets, positions, "right") - 1
    is_valid = np.isin(codes, patterns.token_codes) & (
        positions + 1 < offsets[row_idx + 1]
    )
    row_idx = row_idx[is_valid]
    token_ids = np.searchsorted(patterns.token_codes, codes[is_valid])
    word_idx = positions[is_valid] - offsets[row_idx]

    start = word_idx - word_idx % STRIDE
    in_prev_block = (start > 0) & (word_idx + 1 < start + STRIDE)
    entries = np.hstack(
        [
            [row_idx, start, token_ids],
            np.stack([row_idx, start - STRIDE, token_ids])[:, in_prev_block],
        ]
    )
    entries = entries[:, np.lexsort(entries[::-1])]
    row_idx, start, token_ids = entries[:, run_start_mask(*entries)]
    first_idx = np.flatnonzero(run_start_mask(row_idx, start))
    tokens = pa.ListArray.from_arrays(
        np.append(first_idx, len(row_idx)).astype(np.int32), token_ids.astype(np.int32)
    )
    return _group_structs_by_row(
        row_idx[first_idx], len(offsets) - 1, word=start[first_idx], tokens=tokens
    )


def _group_structs_by_row(
    row_idx: np.ndarray, num_rows: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Group entries into one list of structs per row. Entries must already be sorted by row index."""
    entries = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(row_idx, np.arange(num_rows + 1)).astype(np.int32), entries
    )
