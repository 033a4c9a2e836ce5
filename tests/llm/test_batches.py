"""Tests for the size limit on Arrow batches passed to Python tasks."""

import pyarrow as pa

from reelmart.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    map_batches,
    prepare_workers,
)

TEXT_BYTES = 100_000


def test_limits_batch_size_without_truncating_long_texts(spark):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [sum(map(len, batch["text"].to_pylist()))]})

    texts_df = (
        spark.newSession()
        .range(200, numPartitions=1)
        .selectExpr(f"repeat('x', {TEXT_BYTES}) AS text")
    )
    sizes = [
        size
        for (size,) in map_batches(texts_df, measure_batch_sizes, "size long").collect()
    ]
    assert sum(sizes) == 200 * TEXT_BYTES
    assert max(sizes) <= BATCH_BYTES + TEXT_BYTES


def test_preserves_configured_batch_size_limit(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "32m")
    prepare_workers(session)
    assert session.conf.get(BATCH_BYTES_SETTING) == "32m"
