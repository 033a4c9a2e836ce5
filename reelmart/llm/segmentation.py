"""N-best SentencePiece segmentation of full texts, and decoding of ids back to text.

If no vocabulary piece contains a pair of adjacent characters, every lattice path has a boundary
between them. Texts are split at those boundaries, and the forward pass runs once per distinct fragment.
A text's n best paths can differ from the best path only in the n - 1 fragments with the smallest score
margins, so the backward search is limited to those. The result is exact for any text length.
"""

import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reelmart.llm.batches import (
    Batches,
    FragmentCache,
    to_binary_array,
    to_bytes_and_offsets,
    map_batches,
    iter_text_chunks,
)
from reelmart.llm.documents import select_id_and_text
from reelmart.llm.piece_lattice import WORD_MARK, BatchViterbi, PieceLattice
from reelmart.llm.tokenizing import broadcast_vocabulary
from reelmart.sources.workspace import ship_package

SEGMENTATION_SCHEMA = (
    "doc_id long, rank int, score double, ids array<int>, round_trip boolean"
)
# A fragment's cache entry holds its best score, the margin over its second-best path, then its best ids.
SUMMARY = struct.Struct("<dd")
TEXT_BYTES_PER_STEP = 1 << 20
# Longer fragments are too rare to benefit from batching.
MAX_BATCHED_FRAGMENT_LENGTH = 24


def segment_texts(
    docs: DataFrame,
    model_file: str,
    n_best: int = 1,
    *,
    id_col: str = "doc_id",
    text_col: str = "text"
) -> DataFrame:
    """Return the ``n_best`` segmentations of each text (all if it has fewer), one row per segmentation.

    The columns are ``doc_id``, ``rank`` (1-based), ``score``, ``ids`` and ``round_trip``, which is true
    if the ids decode to exactly the original text. The score is the sum of the model's piece scores.
    For a unigram model that is the log-probability. A BPE model scores pieces by merge rank, so its
    best path is a valid encoding but may differ from the standard BPE output.

    A null or empty text has one segmentation, with no ids. Texts are never truncated.
    Tie-breaking is deterministic and depends only on the text and ``n_best``. A literal
    U+2581 decodes as a space, as in SentencePiece. Every row is encoded, including duplicates and
    rows with a null id. Other columns are ignored, and empty input returns no rows.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    vocabulary = broadcast_vocabulary(docs.sparkSession, model_file)
    texts = select_id_and_text(docs, id_col, text_col)
    return map_batches(
        texts,
        _segment_batches,
        SEGMENTATION_SCHEMA,
        vocabulary=vocabulary,
        n_best=n_best,
    )


def decode_pieces(
    df: DataFrame, model_file: str, *, ids_col: str = "ids", text_col: str = "text"
) -> DataFrame:
    """Decode each row's piece ids into ``text_col``, replacing the column if it exists.

    A null list decodes to null and an empty list to an empty string. Control pieces produce no text, null
    or out-of-vocabulary ids decode as the unknown piece, and invalid UTF-8 is replaced with U+FFFD.
    """
    ship_package(df.sparkSession)
    vocabulary = broadcast_vocabulary(df.sparkSession, model_file)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        texts = [
            text.decode(errors="replace")
            for text in segmenter(vocabulary.value).decode(ids)
        ]
        return pc.if_else(ids.is_valid(), pa.array(texts, pa.string()), None)

    return df.withColumn(text_col, decode(ids_col))


class Segmenter:
    """Encodes and decodes batches of texts with one SentencePiece model."""

    def __init__(self, model_bytes: bytes):
        self._model = SentencePieceProcessor(model_proto=model_bytes)
        self._lattice = PieceLattice(self._model)
        self._batch = BatchViterbi(self._lattice.pieces)
        self._cache = FragmentCache(self._summaries)
        self._spellings = pa.array(
            map(self._spelling, range(len(self._model))), pa.large_binary()
        )
        self._added_prefix = (
            b" " if self._model.normalize("a").startswith(WORD_MARK) else b""
        )
        # Lookup table of adjacent byte pairs: true if the pair can occur within a character or a piece.
        self._joined = np.zeros((256, 256), bool)
        self._joined[:, 0x80:0xC0] = True
        for pair in {
            pair for piece in self._lattice.pieces for pair in pairwise(piece.encode())
        }:
            self._joined[pair] = True

    def encode(
        self, texts: list[bytes], n_best: int
    ) -> Iterator[list[tuple[float, bytes]]]:
        """Yield each text's top segmentations as a list of (score, packed ids), best first."""
        data, offsets = to_bytes_and_offsets(
            pa.array(map(self._normalized, texts), pa.large_string())
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joined.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        summaries, indices = self._cache.resolve(to_binary_array(data, boundaries))
        headers = to_bytes_and_offsets(pc.binary_slice(summaries, 0, SUMMARY.size))[
            0
        ].view("<f8")
        scores = headers[::2].take(indices)
        margins = headers[1::2].take(indices)
        best_ids, id_offsets = to_bytes_and_offsets(
            pc.binary_replace_slice(summaries, 0, SUMMARY.size, b"").take(indices)
        )

        for first, stop in pairwise(np.searchsorted(boundaries, offsets).tolist()):
            search_idx = (
                first + _smallest_k_indices(margins[first:stop], n_best - 1)
            ).tolist()
            fragments = [
                data[boundaries[i] : boundaries[i + 1]].tobytes().decode()
                for i in search_idx
            ]
            fixed_ranges = zip(
                [first, *(i + 1 for i in search_idx)], [*search_idx, stop], strict=True
            )
            parts = [b""] * (2 * len(search_idx) + 1)
            parts[::2] = [
                best_ids[id_offsets[start] : id_offsets[end]]
                for start, end in fixed_ranges
            ]
            scores[search_idx] = 0
            fixed_score = scores[first:stop].sum()
            segmentations = []
            for score, ids_by_fragment in self._lattice.best_paths(fragments, n_best):
                parts[1::2] = ids_by_fragment
                segmentations.append((fixed_score + score, b"".join(parts)))
            yield segmentations

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        """Decode each list of ids to bytes, stripping the leading space added during encoding."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self._spellings))
        data, piece_offsets = to_bytes_and_offsets(
            self._spellings.take(np.where(in_vocab, flat_ids, self._model.unk_id()))
        )
        text_offsets = piece_offsets[
            np.append(0, np.cumsum(ids.value_lengths().fill_null(0)))
        ]
        return [
            text.removeprefix(self._added_prefix)
            for text in to_binary_array(data, text_offsets).to_pylist()
        ]

    def _normalized(self, text: bytes) -> str:
        return self._model.normalize(text.decode(errors="replace")).replace(
            WORD_MARK, " "
        )

    def _summaries(self, fragments: pa.Array) -> pa.Array:
        texts = fragments.view(pa.string())
        lengths = pc.utf8_length(texts).to_numpy()
        char_ids = self._batch.number(to_bytes_and_offsets(texts)[0].tobytes().decode())
        starts = lengths.cumsum() - lengths
        is_batchable = (lengths <= MAX_BATCHED_FRAGMENT_LENGTH) & (
            np.minimum.reduceat(char_ids, starts) >= 0
        )
        order = np.argsort(-lengths * is_batchable, kind="stable")
        batched_idx, unbatched_idx = np.split(order, [is_batchable.sum()])

        best, second_best, paths = self._batch.run(
            char_ids, starts[batched_idx], lengths[batched_idx]
        )
        headers = np.column_stack([best, best - second_best]).view("<i4")
        is_valid = np.hstack([np.ones(headers.shape, bool), paths >= 0])
        batched = to_binary_array(
            np.hstack([headers, paths])[is_valid],
            np.append(0, is_valid.sum(axis=1).cumsum()),
        )
        unbatched = pa.array(
            map(self._summary, texts.take(unbatched_idx).to_pylist()), pa.binary()
        )
        return pa.concat_arrays([batched, unbatched]).take(np.argsort(order))

    def _summary(self, fragment: str) -> bytes:
        best, second_best, ids = self._lattice.viterbi(fragment)
        return SUMMARY.pack(best[-1], best[-1] - second_best) + ids

    def _spelling(self, piece_id: int) -> bytes:
        piece = self._model.id_to_piece(piece_id)
        if self._model.is_byte(piece_id):
            return bytes([int(piece[1:-1], 16)])
        if self._model.is_control(piece_id) or self._model.is_unknown(piece_id):
            return self._model.decode([piece_id]).encode()
        return piece.replace(WORD_MARK, " ").encode()


@lru_cache(maxsize=1)
def segmenter(model_bytes: bytes) -> Segmenter:
    """Return the worker's cached segmenter, so its fragment cache is reused across tasks."""
    return Segmenter(model_bytes)


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` smallest values, sorted by index. Ties go to the lower index."""
    if not 0 < k < len(values):
        return np.arange(min(k, len(values)))
    candidates = np.flatnonzero(values <= np.partition(values, k - 1)[k - 1])
    return np.sort(candidates[np.argsort(values[candidates], kind="stable")[:k]])


def _segment_batches(batches: Batches, vocabulary: Broadcast, n_best: int) -> Batches:
    for chunk in iter_text_chunks(batches, TEXT_BYTES_PER_STEP):
        tokenizer, texts = segmenter(vocabulary.value), chunk["text"].to_pylist()
        row_indices, ranks, scores, paths = zip(
            *(
                (row_idx, rank, score, path)
                for row_idx, segmentations in enumerate(tokenizer.encode(texts, n_best))
                for rank, (score, path) in enumerate(segmentations, 1)
            ),
            strict=True,
        )
        offsets = pa.array(np.cumsum([0, *map(len, paths)]) // 4, pa.int32())
        ids = pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(paths), "<i4"))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(list(row_indices)),
                "rank": pa.array(ranks, pa.int32()),
                "score": pa.array(scores, pa.float64()),
                "ids": ids,
                "round_trip": [
                    texts[row_idx] == text
                    for row_idx, text in zip(
                        row_indices, tokenizer.decode(ids), strict=True
                    )
                ],
            }
        )
