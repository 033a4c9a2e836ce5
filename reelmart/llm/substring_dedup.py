"""Substring deduplication using a sliding window of sentences.

Each span of consecutive sentences is hashed, a single shuffle groups the spans by hash, and every
occurrence after the first is marked for removal. The text itself is shuffled only once, to join it
with its removal ranges.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.llm.batches import (
    Batches,
    byte_lookup_table,
    to_bytes_and_offsets,
    map_batches,
    run_start_mask,
    iter_text_chunks,
)
from reelmart.llm.documents import DOC_KEY_COLUMNS, identity, text_bytes

WHITE_SPACE = byte_lookup_table(b" \t\n\v\f\r")
SENTENCE_TERMINATORS = byte_lookup_table(b".!?")
CLOSING_PUNCTUATION = byte_lookup_table(b"\"')]")
CJK_TERMINATORS = "。！？"
# UTF-8 lead bytes of kana and Han characters. Each such character counts as one word.
CJK_LEAD_BYTES = byte_lookup_table(range(0xE3, 0xEA))

SPANS_PER_GROUP = 1 << 19
SPAN_SCHEMA = (
    "high long, low long, _id long, _variant long, start int, end int, beaten boolean"
)


@dataclass(frozen=True)
class SpanRule:
    """Thresholds that determine which runs of sentences qualify as spans.

    A run of at least ``sentences`` sentences needs ``min_words`` words, because shorter runs
    ("Yes. No. Yes.") repeat by chance. A run of fewer sentences needs ``long_words`` words.
    """

    sentences: int = 3
    min_words: int = 15
    long_words: int = 30

    def __post_init__(self) -> None:
        if min(self.sentences, self.min_words, self.long_words) < 1:
            raise ValueError("a span needs at least one sentence and one word")


def remove_repeated_spans(
    docs: DataFrame,
    rule: SpanRule = SpanRule(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    removed_col: str | None = None,
) -> DataFrame:
    """Return every row of ``docs`` with duplicate spans removed, keeping each first occurrence.

    A sentence ends at a line break, at 。！？, or at . ! ? (plus an optional closing quote or
    bracket) followed by whitespace, and includes its trailing whitespace. Span comparison ignores
    whitespace. Occurrences are ordered by document id, then by position within the document. If set,
    ``removed_col`` holds the removed ``(start, end)`` byte ranges of the original text.

    Null, empty and duplicate-free texts are unchanged, and a fully duplicated text becomes blank.
    Long texts are not truncated. Duplicate rows are treated as one document and get the same result.
    Null ids sort last, and different texts with the same id are ordered by hash. Other columns pass
    through regardless of name, except that an existing ``removed_col`` is overwritten. Empty input
    produces empty output.
    """
    keyed_df = docs.select(
        *identity(id_col, text_col), text_bytes(text_col).alias("text")
    )
    removals_df = _merge_removal_ranges(
        _find_duplicate_spans(
            map_batches(keyed_df, _hash_spans, SPAN_SCHEMA, rule=rule)
        )
    )
    rows_df = docs.select(
        F.struct("*").withField(text_col, F.lit("")).alias("row"),
        F.col(text_col).cast("binary").alias("text"),
        *identity(id_col, text_col),
    )
    deduplicated_text = F.expr(
        """if(removed IS NULL, string(text), concat_ws('', zip_with(
            array_prepend(removed.end, 0), array_append(removed.start, length(text)),
            (start, end) -> string(substring(text, start + 1, end - start)))))"""
    )
    row = F.col("row").withField(text_col, deduplicated_text)
    if removed_col:
        row = row.withField(removed_col, F.coalesce("removed", F.array()))
    return (
        rows_df.join(removals_df, DOC_KEY_COLUMNS, "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def _find_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Return the spans that are not the first occurrence of their hash.

    Spans already flagged as local duplicates (``beaten``) need no ranking and are salted by document
    to avoid skew, so a very common span sends only one unsalted row per group to its task.
    """
    salt = F.when(F.col("beaten"), F.xxhash64(*DOC_KEY_COLUMNS))
    hash_window = Window.partitionBy("high", "low", salt).orderBy(
        *DOC_KEY_COLUMNS, "start"
    )
    return spans.withColumn("place", F.rank().over(hash_window)).filter(
        "beaten OR place > 1"
    )


def _merge_removal_ranges(duplicate_spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into ``removed`` ranges.

    Spans are never nested, so sorting by start also sorts by end.
    """
    ranges_df = duplicate_spans.groupBy(*DOC_KEY_COLUMNS).agg(
        F.expr("sort_array(collect_set(struct(start, end))) AS spans")
    )
    return ranges_df.selectExpr(
        *DOC_KEY_COLUMNS,
        """zip_with(
            filter(spans, (span, i) -> coalesce(span.start > get(spans, i - 1).end, true)),
            filter(spans, (span, i) -> coalesce(span.end < get(spans, i + 1).start, true)),
            (opening, closing) -> struct(opening.start AS start, closing.end AS end)) AS removed""",
    )


def _hash_spans(batches: Batches, rule: SpanRule) -> Batches:
    """Hash a partition's spans, flagging local duplicates in groups of about ``SPANS_PER_GROUP``."""
    parts = []
    for chunk in iter_text_chunks(batches):
        parts.append(_extract_spans(chunk, rule))
        if sum(len(part["start"]) for part in parts) >= SPANS_PER_GROUP:
            yield from _mark_local_duplicates(parts)
            parts = []
    if parts:
        yield from _mark_local_duplicates(parts)


def _mark_local_duplicates(parts: list[dict[str, np.ndarray]]) -> list[pa.RecordBatch]:
    spans = {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}
    is_local_duplicate, is_duplicate_row = _compare_spans(spans)
    return (
        pa.table({**spans, "beaten": is_local_duplicate})
        .filter(~is_duplicate_row)
        .to_batches(1 << 16)
    )


def _compare_spans(spans: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: spans that occur earlier in this group, and extra copies from duplicate rows."""
    order = np.argsort(spans["high"])
    matches_previous = ~run_start_mask(spans["high"][order])
    candidates = order[matches_previous | np.roll(matches_previous, -1)]
    keys = [
        spans[name][candidates] for name in ("high", "low", *DOC_KEY_COLUMNS, "start")
    ]
    order = np.lexsort(keys[::-1])
    keys = [key[order] for key in keys]
    is_new = run_start_mask(*keys)
    occurrence = np.cumsum(is_new)
    is_local_duplicate, is_duplicate_row = np.zeros((2, len(matches_previous)), bool)
    is_local_duplicate[candidates[order]] = occurrence > np.maximum.accumulate(
        occurrence * run_start_mask(*keys[:2])
    )
    is_duplicate_row[candidates[order]] = ~is_new
    return is_local_duplicate, is_duplicate_row


def _extract_spans(chunk: pa.RecordBatch, rule: SpanRule) -> dict[str, np.ndarray]:
    data, offsets = to_bytes_and_offsets(chunk["text"])
    is_space = WHITE_SPACE[data]
    starts, word_offsets = _find_sentence_boundaries(data, offsets, is_space)
    sentence_rows = np.searchsorted(offsets, starts[:-1], "right") - 1
    first, stop = _find_shortest_spans(word_offsets, sentence_rows, rule)
    stripped = data[~is_space].tobytes()
    stripped_starts = starts - np.searchsorted(np.flatnonzero(is_space), starts)
    bounds = zip(
        stripped_starts[first].tolist(), stripped_starts[stop].tolist(), strict=True
    )
    hashes = np.frombuffer(
        b"".join([xxhash.xxh3_128_digest(stripped[a:b]) for a, b in bounds]), "<i8"
    )
    row = sentence_rows[first]
    return {
        "high": hashes[::2],
        "low": hashes[1::2],
        **{name: chunk[name].to_numpy()[row] for name in DOC_KEY_COLUMNS},
        "start": (starts[first] - offsets[row]).astype(np.int32),
        "end": (np.minimum(starts[stop], offsets[row + 1]) - offsets[row]).astype(
            np.int32
        ),
    }


def _find_sentence_boundaries(
    data: np.ndarray, offsets: np.ndarray, is_space: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offset and word offset of each sentence, plus a final entry for the end."""
    padded = np.append(data, np.zeros(2, np.uint8))
    is_text_start = np.zeros(len(padded), bool)
    is_text_start[offsets] = True
    terminator_ends = np.flatnonzero(SENTENCE_TERMINATORS[data]) + 1
    terminator_ends += (
        CLOSING_PUNCTUATION[padded[terminator_ends]] & ~is_text_start[terminator_ends]
    )
    lead_offsets = np.flatnonzero(data >= 0xE3)
    characters = padded[lead_offsets[:, None] + np.arange(3)].view("S3").ravel()
    cjk_terminator_ends = (
        lead_offsets[np.isin(characters, [char.encode() for char in CJK_TERMINATORS])]
        + 3
    )

    is_word_start = is_text_start.copy()
    is_word_start[1:-1] |= is_space
    is_word_start[lead_offsets[CJK_LEAD_BYTES[data[lead_offsets]]]] = True
    is_word_start[cjk_terminator_ends] = True
    word_starts = np.append(np.flatnonzero(is_word_start[:-2] & ~is_space), len(data))

    ends_before_space = terminator_ends[WHITE_SPACE[padded[terminator_ends]]]
    breaks = np.concatenate(
        [
            offsets,
            ends_before_space,
            cjk_terminator_ends,
            np.flatnonzero(data == ord("\n")),
        ]
    )
    is_sentence_start = np.zeros(len(word_starts), bool)
    is_sentence_start[np.searchsorted(word_starts, breaks)] = True
    return word_starts[is_sentence_start], np.flatnonzero(is_sentence_start)


def _find_shortest_spans(
    word_offsets: np.ndarray, sentence_rows: np.ndarray, rule: SpanRule
) -> tuple[np.ndarray, np.ndarray]:
    """Find the shortest span starting at each sentence and the shortest span ending at it.

    Together these cover every sentence of any longer span, so longer spans need not be hashed.
    """
    index = np.arange(len(word_offsets))

    def search_forward(word_count: int) -> np.ndarray:
        return np.searchsorted(word_offsets, word_offsets + word_count)

    def search_backward(word_count: int) -> np.ndarray:
        return np.searchsorted(word_offsets, word_offsets - word_count, "right") - 1

    stops = np.minimum(
        np.maximum(index + rule.sentences, search_forward(rule.min_words)),
        search_forward(rule.long_words),
    )
    starts = np.maximum(
        np.minimum(index - rule.sentences, search_backward(rule.min_words)),
        search_backward(rule.long_words),
    )
    forward_mask = stops < len(word_offsets)
    backward_mask = (starts >= 0) & (stops[starts] != index)
    first = np.concatenate([index[forward_mask], starts[backward_mask]])
    stop = np.concatenate([stops[forward_mask], index[backward_mask]])
    in_same_doc = sentence_rows[first] == sentence_rows[stop - 1]
    return first[in_same_doc], stop[in_same_doc]
