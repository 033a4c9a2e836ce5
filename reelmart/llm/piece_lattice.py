"""SentencePiece lattice construction and n-best path search.

Nodes are character boundaries, and edges are the vocabulary pieces that match the text between two
nodes. A forward Viterbi pass computes the best score at each node. A backward A* search then uses
those scores as an exact heuristic, so it produces paths in score order without exploring dead ends
(Nagata, 1994).
"""

import math
import struct
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate, count

import numpy as np
from sentencepiece import SentencePieceProcessor

WORD_MARK = "▁"
UNKNOWN_PENALTY = 10
# Scores are quantized to multiples of this unit, so sums are exact and equal paths tie exactly.
SCORE_UNIT = 2.0**-20
NO_PATH = -math.inf

Edge = tuple[float, bytes]


def pack_id(piece_id: int) -> bytes:
    """Pack a piece id as a little-endian int32, the format used to store paths."""
    return struct.pack("<i", piece_id)


class PieceLattice:
    """Scores segmentations of normalised text in which ``WORD_MARK`` is replaced by a space.

    An out-of-vocabulary character falls back to byte pieces, or to the unknown piece if there are none.
    It scores ``UNKNOWN_PENALTY`` below the lowest-scoring piece, as in the SentencePiece library.
    """

    def __init__(self, model: SentencePieceProcessor):
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        self.pieces: dict[str, Edge] = {
            model.id_to_piece(i).replace(WORD_MARK, " "): (
                _quantize_score(model.get_score(i)),
                pack_id(i),
            )
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        }
        prefixes = (
            piece[:end] for piece in self.pieces for end in range(1, len(piece))
        )
        self._prefixes: dict[str, Edge | tuple[()]] = (
            dict.fromkeys(prefixes, ()) | self.pieces
        )
        self._longest = max(map(len, self.pieces))
        self._byte_ids = {
            int(model.id_to_piece(i)[1:-1], 16): pack_id(i)
            for i in range(len(model))
            if model.is_byte(i)
        }
        self._unknown_id = pack_id(model.unk_id())
        self._unknown_score = min(self.pieces.values())[0] - UNKNOWN_PENALTY

    def viterbi(self, text: str) -> tuple[list[float], float, bytes]:
        """Return the best score at each node, the second-best path's score, and the best path's ids."""
        length, lookup = len(text), self._prefixes.get
        best = [0] + [NO_PATH] * length
        second_best = [NO_PATH] * (length + 1)
        backpointers = [(0, b"")] * (length + 1)
        for start, char in enumerate(text):
            start_best = best[start]
            start_second_best = second_best[start]
            end = start + 1
            edge = lookup(char) or self._unknown(char)
            while edge is not None:
                if edge:
                    score = start_best + edge[0]
                    if score > best[end]:
                        alt_score = start_second_best + edge[0]
                        second_best[end] = (
                            alt_score if alt_score > best[end] else best[end]
                        )
                        best[end], backpointers[end] = score, (start, edge[1])
                    elif score > second_best[end]:
                        second_best[end] = score
                end += 1
                edge = lookup(text[start:end]) if end <= length else None
        node, path = length, []
        while node:
            node, ids = backpointers[node]
            path.append(ids)
        return best, second_best[length], b"".join(reversed(path))

    def best_paths(
        self, fragments: Sequence[str], n: int
    ) -> Iterator[tuple[float, list[bytes]]]:
        """Yield the ``n`` best joint segmentations of the fragments as (score, ids per fragment).

        The heuristic is exact, so the agenda can be pruned to as many hypotheses as there are
        paths left to find.
        """
        text = "".join(fragments)
        boundaries = [0, *accumulate(map(len, fragments))]
        forward_scores = [0]
        for fragment in fragments:
            forward_scores += [
                forward_scores[-1] + score for score in self.viterbi(fragment)[0][1:]
            ]
        tie_breaker = count()
        agenda = [(-forward_scores[-1], len(text), next(tie_breaker), 0, None)]
        while agenda:
            _, node, _, suffix_score, suffix = agenda.pop(0)
            if node:
                for start, (score, ids) in self._edges_into(text, boundaries, node):
                    new_score = suffix_score + score
                    agenda.append(
                        (
                            -forward_scores[start] - new_score,
                            start,
                            next(tie_breaker),
                            new_score,
                            (start, ids, suffix),
                        )
                    )
                agenda.sort()
            else:
                n -= 1
                yield suffix_score, _ids_by_fragment(suffix, boundaries)
            del agenda[n:]

    def _edges_into(
        self, text: str, boundaries: list[int], end: int
    ) -> Iterator[tuple[int, Edge]]:
        min_start = max(
            boundaries[bisect_right(boundaries, end - 1) - 1], end - self._longest
        )
        for start in range(min_start, end - 1):
            if edge := self.pieces.get(text[start:end]):
                yield start, edge
        yield end - 1, self.pieces.get(text[end - 1]) or self._unknown(text[end - 1])

    def _unknown(self, char: str) -> Edge:
        if not self._byte_ids:
            return self._unknown_score, self._unknown_id
        return self._unknown_score, b"".join(
            self._byte_ids[byte] for byte in char.encode()
        )


class BatchViterbi:
    """Vectorized ``PieceLattice`` forward pass over many short fragments, one character per step.

    Pieces are stored in a trie where node 0 is the dead state and node 1 is the root. Characters are
    assigned ids in descending order of frequency, which keeps each node's row of children short.
    """

    def __init__(self, pieces: dict[str, Edge]):
        alphabet = [
            char for char, _ in Counter("".join(pieces)).most_common() if char in pieces
        ]
        self._numbers = np.full(0x110000, -1, np.int32)
        self._numbers[list(map(ord, alphabet))] = range(len(alphabet))
        usable_pieces = [
            piece for piece in pieces if all(char in pieces for char in piece)
        ]
        prefixes = sorted(
            {piece[:end] for piece in usable_pieces for end in range(len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes, 1)}
        parents = [nodes[prefix[:-1]] for prefix in prefixes[1:]]
        last_char_ids = self.number("".join(prefix[-1:] for prefix in prefixes))
        self._widths = np.zeros(len(nodes) + 1, np.int32)
        np.maximum.at(self._widths, parents, last_char_ids + 1)
        self._rows = (np.cumsum(self._widths + 1) - self._widths - 1).astype(np.int32)
        self._children = np.zeros((self._widths + 1).sum(), np.int32)
        self._children[self._rows[parents] + last_char_ids] = range(2, len(nodes) + 1)
        edges = [
            pieces.get(prefix, (NO_PATH, pack_id(0))) for prefix in ["", *prefixes]
        ]
        scores, ids = zip(*edges, strict=True)
        self._scores = np.array(scores)
        self._ids = np.frombuffer(b"".join(ids), "<i4")

    def number(self, text: str) -> np.ndarray:
        """Map each character to its character id, or -1 if it is not a piece in the vocabulary."""
        return self._numbers[np.frombuffer(text.encode("utf-32-le"), "<u4")]

    def run(
        self, char_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the best scores, second-best scores and best paths. Fragments must be sorted longest first.

        The paths array has one row per fragment, with each piece's id at its end position and -1 elsewhere.
        """
        shape = (lengths.max(initial=0) + 1, len(lengths))
        batch_idx = np.arange(len(lengths))
        best = np.zeros(shape)
        second_best = np.full(shape, NO_PATH)
        backpointers = np.zeros(shape, np.int32)
        piece_ids = np.full(shape, -1, np.int32)
        trie_nodes = np.empty((0, len(lengths)), np.int32)
        for end in range(1, len(best)):
            n_active = np.count_nonzero(lengths >= end)
            trie_nodes = np.vstack(
                [trie_nodes[:, :n_active], np.ones(n_active, np.int32)]
            )
            child_offsets = np.minimum(
                char_ids[starts[:n_active] + end - 1], self._widths.take(trie_nodes)
            )
            trie_nodes = self._children.take(
                self._rows.take(trie_nodes) + child_offsets
            )
            trie_nodes = trie_nodes[trie_nodes.any(axis=1).argmax() :]
            min_start = end - len(trie_nodes)
            edge_scores = self._scores.take(trie_nodes)
            path_scores = best[min_start:end, :n_active] + edge_scores
            best_idx = path_scores.argmax(axis=0), batch_idx[:n_active]
            best[end, :n_active] = path_scores[best_idx]
            path_scores[best_idx] = (
                second_best[min_start:end][best_idx] + edge_scores[best_idx]
            )
            second_best[end, :n_active] = path_scores.max(axis=0)
            backpointers[end, :n_active], piece_ids[end, :n_active] = (
                min_start + best_idx[0],
                self._ids[trie_nodes[best_idx]],
            )
        paths = np.full(shape[::-1], -1, "<i4")
        node = lengths
        while node.any():
            paths[batch_idx, node] = piece_ids[node, batch_idx]
            node = backpointers[node, batch_idx]
        return best[lengths, batch_idx], second_best[lengths, batch_idx], paths


def _quantize_score(score: float) -> float:
    return round(score / SCORE_UNIT) * SCORE_UNIT


def _ids_by_fragment(path: tuple | None, boundaries: list[int]) -> list[bytes]:
    parts = [[] for _ in boundaries[1:]]
    while path:
        start, ids, path = path
        parts[bisect_right(boundaries, start) - 1].append(ids)
    return [b"".join(part) for part in parts]
