"""Store a corpus as a single token stream, in entropy-coded blocks that can be decoded in parallel.

The output folder contains:

- ``blocks``: ``rans``-encoded blocks in uncompressed Parquet, each with its document ids and lengths.
- ``shards``: each shard's offset in the stream. A shard is a document id range written by one task.
- ``frequencies.json``: the frequency table shared by all blocks. It is written last, so a folder
  without it is incomplete.
"""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.llm.batches import (
    CHUNK_BYTES,
    Batches,
    to_binary_array,
    to_bytes_and_offsets,
    map_batches,
    iter_text_chunks,
)
from reelmart.llm.documents import select_id_and_text
from reelmart.llm.rans import RansCoder, scale_counts
from reelmart.llm.tokenizing import broadcast_vocabulary, text_encoder
from reelmart.operators.joins import NO_HOT_KEYS, lookup_join
from reelmart.sources.location import Location
from reelmart.sources.workspace import materialize, scratch_folder

TOKENS_PER_BLOCK = 3_000_000
FREQUENCIES_FILE = "frequencies.json"
BLOCK_SCHEMA = """shard int, first_token long, n_tokens long, lowest_id long, highest_id long,
    doc_ids array<long>, lengths array<long>, block binary"""
# Each row is several megabytes, so the writer must check its buffer size after every row.
BLOCK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame,
    folder: Location,
    tokenizer_file: str,
    end_id: int,
    *,
    tokens_per_block: int = TOKENS_PER_BLOCK,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write each text's token ids, followed by ``end_id``, to a new folder in document id order.

    Texts are tokenized once. Token counts over the whole corpus form the shared frequency table,
    then the documents are range-partitioned into shards and encoded. A block holds whole documents
    and is closed once it reaches ``tokens_per_block``.

    A null or empty text is stored as just ``end_id``, and long texts are not truncated. All rows are
    stored, including duplicates. Null document ids sort last, and rows with the same id are ordered
    by a hash of their token ids. Other columns are ignored. Empty input produces a folder that reads
    back as empty.
    """
    if folder.names():
        raise FileExistsError(f"{folder.path} is not empty")
    spark = docs.sparkSession
    tokenized_df = map_batches(
        select_id_and_text(docs, id_col, text_col),
        _tokenize,
        "doc_id long, n_tokens long, ids binary",
        vocabulary=broadcast_vocabulary(spark, tokenizer_file),
        end_id=end_id,
    )
    with scratch_folder(spark) as scratch:
        tokens_df = materialize(tokenized_df, "tokens", scratch, compression="zstd")
        frequencies = scale_counts(_count_ids(tokens_df))
        sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("ids")]
        blocks_df = map_batches(
            tokens_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
            _encode_shard,
            BLOCK_SCHEMA,
            frequencies=spark.sparkContext.broadcast(frequencies),
            tokens_per_block=tokens_per_block,
        )
        blocks_df.write.options(**BLOCK_FILE_OPTIONS).parquet((folder / "blocks").path)

    # The unpartitioned window is safe because there is only one row per write task.
    sizes_df = (
        _read_blocks(folder).groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    )
    shard_start = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    sizes_df.select("shard", shard_start.alias("shard_start")).write.parquet(
        (folder / "shards").path
    )
    (folder / FREQUENCIES_FILE).write_text(json.dumps(frequencies.tolist()))


def read_token_files(
    folder: Location, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read the stored rows as ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. ``id_range`` selects an inclusive range of
    document ids, and only their segments are decoded. A corrupt segment fails the read.
    """
    spark = folder.spark
    frequencies = np.array(json.loads((folder / FREQUENCIES_FILE).read_text()))
    blocks_df = _read_blocks(folder)
    if id_range:
        blocks_df = blocks_df.filter(
            (F.col("highest_id") >= id_range[0]) & (F.col("lowest_id") <= id_range[1])
        )
    shards_df = spark.read.schema("shard int, shard_start long").parquet(
        (folder / "shards").path
    )
    joined_df = lookup_join(blocks_df, shards_df, "shard", hot=NO_HOT_KEYS)
    return map_batches(
        joined_df.selectExpr(
            "shard_start + first_token AS start", "doc_ids", "lengths", "block"
        ),
        _decode_blocks,
        "doc_id long, start long, n_tokens long, ids binary",
        frequencies=spark.sparkContext.broadcast(frequencies),
        id_range=id_range,
    )


def _read_blocks(folder: Location) -> DataFrame:
    return folder.spark.read.schema(BLOCK_SCHEMA).parquet((folder / "blocks").path)


def _tokenize(batches: Batches, vocabulary: Broadcast, end_id: int) -> Batches:
    """Tokenize each text, packing the ids into the smallest integer type that fits the vocabulary."""
    for chunk in iter_text_chunks(batches):
        encoder = text_encoder(vocabulary.value)
        ids, offsets = encoder.encode(chunk["text"], end_id)
        packed_ids = to_binary_array(
            ids.astype(np.min_scalar_type(max(encoder.id_count - 1, end_id))), offsets
        )
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "n_tokens": np.diff(offsets), "ids": packed_ids}
        )


def _unpack_ids(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a batch from ``_tokenize`` into a flat array of token ids and its row offsets."""
    data, offsets = to_bytes_and_offsets(batch["ids"])
    bytes_per_id = len(data) // pc.sum(batch["n_tokens"]).as_py()
    return data.view(f"<u{bytes_per_id}"), offsets // bytes_per_id


def _count_ids(tokens: DataFrame) -> np.ndarray:
    """Count the occurrences of each token id, up to the highest id present."""
    partial_counts_df = map_batches(tokens, _count_partition_ids, "id long, count long")
    counts = (
        partial_counts_df.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(counts["id"].to_numpy(), counts["count"].to_numpy(), minlength=1)


def _count_partition_ids(batches: Batches) -> Batches:
    for batch in batches:
        ids, _ = _unpack_ids(batch)
        chunks = np.array_split(ids, len(ids) // CHUNK_BYTES + 1)
        counts = sum(
            np.bincount(chunk, minlength=int(ids.max()) + 1) for chunk in chunks
        )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )


def _iter_document_groups(
    batches: Batches, target_tokens: int
) -> Iterator[list[tuple[int | None, np.ndarray]]]:
    """Yield groups of consecutive (document id, token ids) pairs, flushing at ``target_tokens``."""
    group, token_count = [], 0
    for batch in batches:
        ids, offsets = _unpack_ids(batch)
        for doc_id, doc_tokens in zip(
            batch["doc_id"].to_pylist(), np.split(ids, offsets[1:-1]), strict=True
        ):
            group.append((doc_id, doc_tokens))
            token_count += len(doc_tokens)
            if token_count >= target_tokens:
                yield group
                group, token_count = [], 0
    if group:
        yield group


def _encode_shard(
    batches: Batches, frequencies: Broadcast, tokens_per_block: int
) -> Batches:
    coder = RansCoder(frequencies.value)
    first_token = 0
    for group in _iter_document_groups(batches, tokens_per_block):
        doc_ids, ids = zip(*group, strict=True)
        non_null_ids = [doc_id for doc_id in doc_ids if doc_id is not None]
        symbols = np.concatenate(ids)
        yield pa.record_batch(
            {
                "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "first_token": [first_token],
                "n_tokens": [len(symbols)],
                "lowest_id": pa.array([min(non_null_ids, default=None)], pa.int64()),
                "highest_id": pa.array([max(non_null_ids, default=None)], pa.int64()),
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "lengths": [list(map(len, ids))],
                "block": [coder.encode(symbols)],
            }
        )
        first_token += len(symbols)


def _decode_blocks(
    batches: Batches, frequencies: Broadcast, id_range: tuple[int, int] | None
) -> Batches:
    coder = RansCoder(frequencies.value)
    for batch in batches:
        for start, doc_ids, lengths, block in zip(*batch.columns, strict=True):
            first, stop = 0, len(doc_ids)
            if id_range:
                non_null_ids = pc.drop_null(doc_ids.values).to_numpy()
                first = non_null_ids.searchsorted(id_range[0])
                stop = non_null_ids.searchsorted(id_range[1], "right")
            if first >= stop:
                continue
            offsets = np.append(0, np.cumsum(lengths.values))[first : stop + 1]
            ids = coder.decode(block.as_buffer(), int(offsets[0]), int(offsets[-1]))
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values[first:stop],
                    "start": start.as_py() + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(ids, offsets - offsets[0]),
                }
            )
