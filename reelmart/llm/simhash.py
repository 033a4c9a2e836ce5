"""Near-duplicate clustering using 64-bit SimHash fingerprints and a byte-position inverted index.

Fingerprints within Hamming distance d match in at least 8 - d of their eight bytes. The index keeps
a posting list of fingerprints for each (position, byte). Pairs that share at least 8 - d posting
lists become candidates, which are then verified by exact Hamming distance.

A full posting list holds 1/256 of the corpus, too much for pairwise comparison. The index is therefore
sharded by the first three bytes a pair can share, and each shard indexes the positions after those. With
billions of fingerprints every shard would be oversized, so four bytes are used; the links are the same.
"""

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.batches import Batches, map_batches, run_start_mask, iter_text_chunks
from reelmart.llm.documents import (
    DOC_KEY_COLUMNS,
    select_id_and_text,
    identity,
    filter_documents,
)
from reelmart.operators.components import connected_components, build_star_links
from reelmart.operators.joins import HotKeys, lookup_join
from reelmart.sources.workspace import materialize

FINGERPRINT_BYTES = 8
SEED = 42
SHARD_BYTES = 3
TILE_SIDE = 256
PAIRS_PER_STEP = 1 << 20

BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)
POSTING_LIST_OFFSETS = np.arange(FINGERPRINT_BYTES) * 256


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``fingerprint`` (hex), ``component_id`` and ``kept``.

    Fingerprints within Hamming distance ``max_distance`` are linked, with no false negatives.
    ``component_id`` is the smallest id in the connected component, and that document is marked ``kept``.

    Null and blank texts have fingerprint zero and are linked like any other. Texts are never
    truncated. Duplicate rows count as one document. Null ids sort last, so ``component_id`` is null
    only if no member has an id; different texts with the same id are ordered by their hash. Other
    columns are ignored, and empty input returns no rows.
    """
    return _cluster_documents(
        docs, shingle_words, max_distance, id_col, text_col
    ).selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "leader.doc_id AS component_id",
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row, with all input columns, for each document that ``find_near_duplicates`` keeps."""
    clusters = _cluster_documents(docs, shingle_words, max_distance, id_col, text_col)
    return filter_documents(docs, clusters, id_col, text_col)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's signed SimHash. A bit is set if it is set in over half the shingles' XXH64 hashes.

    A-Z are lowercased and words are split on ASCII whitespace. A text shorter than a shingle counts as one.
    """
    words = text.lower().split()
    shifted_words = (words[i:] for i in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    byte_counts = np.bincount(
        (
            hashes.view(np.uint8).reshape(-1, FINGERPRINT_BYTES) + POSTING_LIST_OFFSETS
        ).ravel(),
        minlength=FINGERPRINT_BYTES * 256,
    )
    bit_counts = byte_counts.reshape(FINGERPRINT_BYTES, 256) @ BITS_OF_BYTE
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def choose_shard_bytes(n_fingerprints: int) -> int:
    """Choose a shard key length, in bytes, at which the average shard does not need tiling."""
    return next(
        n_bytes
        for n_bytes in range(SHARD_BYTES, FINGERPRINT_BYTES)
        if n_fingerprints <= 2 * TILE_SIDE * 256**n_bytes
    )


def link_similar_fingerprints(
    distinct_fingerprints: DataFrame,
    max_distance: int,
    tile_side: int = TILE_SIDE,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``(node, root)`` links with the connectivity of all fingerprint pairs within ``max_distance``.

    To handle skew, a shard with over ``2 * tile_side`` fingerprints is hashed into blocks, and each block
    pair forms a separately indexed tile. This spreads large clusters across tasks without missing a pair.
    """
    if not 0 <= max_distance < FINGERPRINT_BYTES:
        raise ValueError(f"max_distance must lie between 0 and {FINGERPRINT_BYTES - 1}")
    fixed = min(shard_bytes, FINGERPRINT_BYTES - max_distance - 1)
    masks = [
        sum(0xFF << 8 * i for i in positions)
        for positions in combinations(range(fixed + max_distance), fixed)
    ]
    shard_keys = ["mask", "bytes"]
    mask_array = F.array(*(F.lit(mask).cast("long") for mask in masks))
    entries = distinct_fingerprints.select(
        "fingerprint", F.explode(mask_array).alias("mask")
    )
    entries = entries.withColumn("bytes", F.expr("fingerprint & mask"))
    block_counts = entries.groupBy(*shard_keys).agg(
        F.ceil(F.count("*") / tile_side).alias("blocks")
    )
    skewed_shards = materialize(block_counts.filter("blocks > 2"), "crowded-shards")
    tile_ids = F.expr("""if(blocks IS NULL, array(0L), transform(
            array_remove(sequence(0, blocks - 1), block),
            other -> least(block, other) * blocks + greatest(block, other)))""")
    tiled_entries = (
        lookup_join(entries, skewed_shards, shard_keys)
        .withColumn("block", F.pmod(F.xxhash64("fingerprint"), "blocks"))
        .select(*shard_keys, F.explode(tile_ids).alias("tile"), "fingerprint")
        .repartition(*shard_keys, "tile")
        .sortWithinPartitions("bytes", "mask", "tile")
    )
    return map_batches(
        tiled_entries,
        _link_tiles,
        "node long, root long",
        max_distance=max_distance,
        fixed=fixed,
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    texts = select_id_and_text(docs, id_col, text_col, *identity(id_col, text_col))
    schema = "doc_id long, _id long, _variant long, fingerprint long"
    doc_fingerprints = map_batches(
        texts, _fingerprint_texts, schema, shingle_words=shingle_words
    )
    doc_fingerprints = materialize(
        doc_fingerprints.groupBy(*doc_fingerprints.columns).agg(
            F.count("*").alias("n_rows")
        ),
        "fingerprints",
    )
    min_doc_key = F.min(F.struct(*DOC_KEY_COLUMNS, "doc_id")).alias("first")
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(min_doc_key),
        "distinct-fingerprints",
    )

    links = link_similar_fingerprints(
        distinct_fingerprints,
        max_distance,
        shard_bytes=choose_shard_bytes(distinct_fingerprints.count()),
    )
    components = connected_components(links)
    members = distinct_fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = members.withColumn("root", F.coalesce("root", "fingerprint"))
    leaders = members.groupBy("root").agg(F.min("first").alias("leader"))
    clusters = lookup_join(
        members, leaders, "root", hot=HotKeys(components, "root")
    ).select("fingerprint", "leader")
    is_leader = F.expr("leader._id = _id AND leader._variant = _variant")
    return lookup_join(doc_fingerprints, clusters, "fingerprint").withColumn(
        "kept", is_leader
    )


def _fingerprint_texts(batches: Batches, shingle_words: int) -> Batches:
    for chunk in iter_text_chunks(batches):
        fingerprints = [
            fingerprint(text, shingle_words) for text in chunk["text"].to_pylist()
        ]
        yield chunk.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints, pa.int64())
        )


def _link_tiles(batches: Batches, max_distance: int, fixed: int) -> Batches:
    """Link fingerprints in sorted tiles. Each batch's last tile is buffered, as it may span batches."""
    buffered_rows = np.empty((4, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [buffered_rows, [column.to_numpy() for column in batch.columns]]
        )
        last_tile_start = np.flatnonzero(run_start_mask(*rows[:3])).max(initial=0)
        yield from _link_complete_tiles(rows[:, :last_tile_start], max_distance, fixed)
        buffered_rows = rows[:, last_tile_start:]
    yield from _link_complete_tiles(buffered_rows, max_distance, fixed)


def _link_complete_tiles(rows: np.ndarray, max_distance: int, fixed: int) -> Batches:
    """Link fingerprints in complete tiles, processing a bounded number of pairs per step."""
    masks, _, _, fingerprints = rows
    tile_ids = np.cumsum(run_start_mask(*rows[:3])) - 1
    tile_sizes = np.bincount(tile_ids)
    steps = np.where(
        tile_sizes > 1,
        np.cumsum(tile_sizes**2) * FINGERPRINT_BYTES // PAIRS_PER_STEP,
        -1,
    )[tile_ids]
    for step in np.unique(steps[steps >= 0]):
        in_step = steps == step
        yield build_star_links(
            _find_close_pairs(
                fingerprints[in_step],
                masks[in_step],
                tile_ids[in_step],
                max_distance,
                fixed,
            )
        )


def _find_close_pairs(
    fingerprints: np.ndarray,
    masks: np.ndarray,
    tile_ids: np.ndarray,
    max_distance: int,
    fixed: int,
) -> np.ndarray:
    """Index tiles by (position, byte), filter pairs by shared posting lists, and verify Hamming distance."""
    row_idx, position = np.nonzero(
        masks[:, None] >> 8 * np.arange(FINGERPRINT_BYTES) == 0
    )
    posting_keys = (tile_ids[row_idx] * FINGERPRINT_BYTES + position) * 256 + (
        fingerprints[row_idx] >> 8 * position & 0xFF
    )
    order = np.argsort(posting_keys, kind="stable")
    posting_keys = posting_keys[order]
    postings = row_idx[order]

    posting_idx = np.arange(len(posting_keys))
    n_following = np.searchsorted(posting_keys, posting_keys, "right") - posting_idx - 1
    left = np.repeat(posting_idx, n_following)
    right = (
        left
        + 1
        + np.arange(len(left))
        - np.repeat(np.cumsum(n_following) - n_following, n_following)
    )
    pairs, n_shared = np.unique(
        postings[left] * len(fingerprints) + postings[right], return_counts=True
    )

    candidates = pairs[fixed + n_shared >= FINGERPRINT_BYTES - max_distance]
    fingerprint_pairs = fingerprints[np.stack(np.divmod(candidates, len(fingerprints)))]
    return fingerprint_pairs[
        :,
        np.bitwise_count((fingerprint_pairs[0] ^ fingerprint_pairs[1]).view(np.uint64))
        <= max_distance,
    ]
