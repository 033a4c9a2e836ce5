"""Static range asymmetric numeral system (rANS) coder (Duda, 2013) with interleaved lanes (Giesen, 2014).

Symbol i of a block belongs to lane i mod lanes, so one NumPy step codes a symbol in every lane. The
lanes have 64-bit states and share one stream of 32-bit words. Periodic checkpoints store the states
and the stream offset, so each segment of a block can be decoded independently.

Block layout (little-endian): the symbol count and lane count (uint32 each); for each segment, its word
offset (uint32), the CRC-32 of its symbols (uint32) and the lane states (uint64); then the word stream.
"""

import zlib

import numpy as np

MAX_LANES = 2048
STEPS_PER_SEGMENT = 512
WORD_BITS = 32
STATE_LOWER_BOUND = 1 << 31
STATE_BITS = 63
# Log2 of the slot budget per observed symbol. Each gets one slot; the rest are proportional to the counts.
SPARE_BITS = 4
HEADER = np.dtype([("symbols", "<u4"), ("lanes", "<u4")])


class CorruptBlockError(ValueError):
    """Raised when a block does not decode to the original symbols."""


def scale_counts(counts: np.ndarray) -> np.ndarray:
    """Scale counts to frequencies that sum to a power of two. Nonzero counts stay nonzero."""
    n_observed = np.count_nonzero(counts)
    total = 1 << (int(n_observed).bit_length() + SPARE_BITS)
    frequencies = (counts > 0) + (
        counts / max(counts.sum(), 1) * (total - n_observed)
    ).astype(np.int64)
    frequencies[frequencies.argmax()] += total - frequencies.sum()
    return frequencies


def _checkpoint_dtype(n_lanes: int) -> np.dtype:
    return np.dtype([("word", "<u4"), ("crc32", "<u4"), ("states", "<u8", (n_lanes,))])


class RansCoder:
    """Encodes and decodes independent blocks using a shared frequency table from ``scale_counts``."""

    def __init__(self, frequencies: np.ndarray):
        self._bits = int(frequencies.sum()).bit_length() - 1
        self._widths = frequencies.astype(np.uint64)
        self._starts = np.cumsum(self._widths) - self._widths
        self._symbol_of_slot = np.repeat(
            np.arange(len(frequencies), dtype="<u4"), frequencies
        )

    def encode(self, symbols: np.ndarray) -> bytes:
        """Encode symbols into a block. They are processed in reverse so that they decode in order."""
        symbols = np.ascontiguousarray(symbols, "<u4")
        n_lanes = min(len(symbols) // STEPS_PER_SEGMENT + 1, MAX_LANES)
        segment_size = n_lanes * STEPS_PER_SEGMENT
        checkpoints = np.zeros(
            -(-len(symbols) // segment_size), _checkpoint_dtype(n_lanes)
        )
        states = np.full(n_lanes, STATE_LOWER_BOUND, np.uint64)
        words, n_written = [], 0
        for start in reversed(range(0, len(symbols), n_lanes)):
            step_symbols = symbols[start : start + n_lanes]
            state = states[: len(step_symbols)]
            freq = self._widths.take(step_symbols)
            if not freq.all():
                raise ValueError("a symbol has no frequency")
            (renorm_lanes,) = (state >> (STATE_BITS - self._bits) >= freq).nonzero()
            words.append(state[renorm_lanes].astype("<u4").tobytes())
            n_written += len(renorm_lanes)
            state[renorm_lanes] >>= WORD_BITS
            quotient, remainder = np.divmod(state, freq)
            state[:] = (
                (quotient << self._bits) + remainder + self._starts.take(step_symbols)
            )
            if start % segment_size == 0:
                checkpoints[start // segment_size] = (
                    n_written,
                    zlib.crc32(symbols[start : start + segment_size]),
                    states,
                )
        checkpoints["word"] = n_written - checkpoints["word"]
        header = np.array((len(symbols), n_lanes), HEADER)
        return b"".join([header.tobytes(), checkpoints.tobytes(), *reversed(words)])

    def decode(
        self, block: bytes, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Decode a block's symbols in ``[start, stop)``, reading only the segments that contain them."""
        n_symbols, n_lanes = np.frombuffer(block, HEADER, 1)[0].tolist()
        stop = n_symbols if stop is None else stop
        segment_size = n_lanes * STEPS_PER_SEGMENT
        checkpoints = np.frombuffer(
            block,
            _checkpoint_dtype(n_lanes),
            -(-n_symbols // segment_size),
            HEADER.itemsize,
        )
        words = np.frombuffer(block, "<u4", offset=HEADER.itemsize + checkpoints.nbytes)
        aligned_start = start - start % segment_size
        segments = [
            self._decode_segment(
                checkpoints[offset // segment_size],
                words,
                min(segment_size, n_symbols - offset),
            )
            for offset in range(aligned_start, stop, segment_size)
        ]
        return np.concatenate([np.empty(0, "<u4"), *segments])[
            start - aligned_start : stop - aligned_start
        ]

    def _decode_segment(
        self, checkpoint: np.void, words: np.ndarray, n_symbols: int
    ) -> np.ndarray:
        states = checkpoint["states"].astype(np.uint64)
        offset = int(checkpoint["word"])
        symbols = np.empty(n_symbols, "<u4")
        for start in range(0, n_symbols, len(states)):
            state = states[: n_symbols - start]
            slot = state & ((1 << self._bits) - 1)
            symbols[start : start + len(state)] = step_symbols = (
                self._symbol_of_slot.take(slot.view(np.int64))
            )
            state[:] = (
                self._widths.take(step_symbols) * (state >> self._bits)
                + slot
                - self._starts.take(step_symbols)
            )
            (renorm_lanes,) = (state < STATE_LOWER_BOUND).nonzero()
            if offset + len(renorm_lanes) > len(words):
                raise CorruptBlockError("a segment runs past the end of its block")
            state[renorm_lanes] = (
                state[renorm_lanes] << WORD_BITS
                | words[offset : offset + len(renorm_lanes)]
            )
            offset += len(renorm_lanes)
        if zlib.crc32(symbols) != checkpoint["crc32"]:
            raise CorruptBlockError("a segment's checksum doesn't match its symbols")
        return symbols
