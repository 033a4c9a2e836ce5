"""Utilities for processing Arrow batches of text within a task, in bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from reelmart.sources.workspace import ship_package

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6 << 20
CHUNK_BYTES = 2 << 20
MAX_CACHED_FRAGMENTS = 1 << 21
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Batches = Iterator[pa.RecordBatch]


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and cap the Arrow batch size unless already configured.

    A task holds several copies of each batch, all off-heap: in Arrow vectors, in the send
    buffer and in Python. Spark's default limit suits short rows, not whole documents.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def map_batches(
    df: DataFrame, map_fn: Callable[..., Batches], schema: str, **kwargs: Any
) -> DataFrame:
    """Apply ``map_fn(batches, **kwargs)`` to every partition."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(partial(map_fn, **kwargs), schema)


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the values' concatenated bytes and the n + 1 offsets delimiting them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at offsets given in elements, not bytes."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Batches:
    """Yield non-empty chunks of rows with about ``size`` bytes of ``text``. Texts are never split."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = to_bytes_and_offsets(batch["text"])
        start = 0
        while start < batch.num_rows:
            stop = max(
                start + 1,
                int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def byte_lookup_table(byte_values: Iterable[int]) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the given byte values."""
    return np.isin(np.arange(256), list(byte_values))


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of equal values in the sorted keys."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_run_start


class FragmentCache:
    """Memoizes an expensive function of short, non-empty text fragments, such as words.

    ``compute`` maps an array of fragments to an array of binary values. Entries are stored in flat,
    fixed-size arrays, with no per-fragment objects. Hash collisions overwrite the slot, every hit is
    verified against the full key, and the cache is cleared when it fills up.
    """

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        capacity: int = MAX_CACHED_FRAGMENTS,
    ):
        self._compute = compute
        self._slots = np.zeros(2 * capacity, np.int32)
        self._keys = _Arena(capacity, bytes_each=12)
        self._values = _Arena(capacity, bytes_each=24)

    def resolve(self, fragments: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the values for the distinct fragments and each input fragment's index into them."""
        encoded = fragments.dictionary_encode()
        slots = _hash_prefix_and_suffix(encoded.dictionary) % len(self._slots)
        entry_indices = self._slots[slots]
        values = self._values.take(entry_indices)
        is_miss = pc.not_equal(self._keys.take(entry_indices), encoded.dictionary)
        if is_miss.true_count:
            missing_keys = encoded.dictionary.filter(is_miss)
            computed = self._compute(missing_keys)
            values = pc.replace_with_mask(values, is_miss, computed)
            self._remember(
                slots[is_miss.to_numpy(zero_copy_only=False)], missing_keys, computed
            )
        return values, encoded.indices.to_numpy()

    def _remember(self, slots: np.ndarray, keys: pa.Array, values: pa.Array) -> None:
        start_index = self._keys.count
        if self._keys.extend(keys) and self._values.extend(values):
            self._slots[slots] = np.arange(start_index, self._keys.count)
        else:
            self._slots[:] = 0
            self._keys.count = self._values.count = 1


class _Arena:
    """Stores binary values contiguously in a fixed-size buffer. Index 0 is an empty "no entry" sentinel."""

    def __init__(self, capacity: int, bytes_each: int):
        self._data = np.empty(capacity * bytes_each, np.uint8)
        self._offsets = np.zeros(capacity + 2, np.int32)
        self.count = 1

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), self.count, buffers).take(indices)

    def extend(self, values: pa.Array) -> bool:
        """Append the values and return True, or return False if they do not fit."""
        data, offsets = to_bytes_and_offsets(values)
        used_bytes = int(self._offsets[self.count])
        new_count = self.count + len(values)
        if used_bytes + len(data) > len(self._data) or new_count >= len(self._offsets):
            return False
        self._data[used_bytes : used_bytes + len(data)] = data
        self._offsets[self.count : new_count + 1] = used_bytes + offsets
        self.count = new_count
        return True


def _hash_prefix_and_suffix(values: pa.Array) -> np.ndarray:
    """Compute a 32-bit hash of each value's length and its first and last eight bytes."""
    data, offsets = to_bytes_and_offsets(values)
    uint64_windows = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    lengths = np.diff(offsets)
    extra_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
    hashes = lengths.astype(np.uint64)
    for start in (offsets[:-1], np.maximum(offsets[:-1], offsets[1:] - 8)):
        hashes = (
            hashes
            ^ (hashes >> 32)
            ^ (uint64_windows[start] << extra_bits >> extra_bits)
        ) * HASH_MULTIPLIER
    return (hashes >> 32).astype(np.int64)
