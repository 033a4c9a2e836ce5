"""Helpers for reading file streams, running them with ``availableNow``, and replaying tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from reelmart.sources.landing import Landing
from reelmart.sources.location import Location

# Input size limit per micro-batch. Remaining files are deferred to the next batch.
BATCH_BYTES = 64 << 30


def read_parquet_stream(
    inbox: Location, schema: StructType, max_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders in size-limited micro-batches."""
    reader = inbox.spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_bytes
    )
    return reader.schema(schema).parquet(inbox.make_folder().path)


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: Location,
) -> DataStreamWriter:
    """Return a checkpointed writer that calls ``process_batch`` with each micro-batch and its ID."""
    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", progress(folder)
    )


def progress(folder: Location) -> str:
    """Return the checkpoint path for the job that owns ``folder``."""
    return (folder / "progress").path


def catch_up(writer: DataStreamWriter) -> None:
    """Start a stream from its checkpoint, process all available data, and stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@dataclass(frozen=True)
class Replay:
    """Delivers stored data to an input folder in batches (waves) to backfill through a streaming job."""

    inbox: Location
    waves: int
    land: Callable[[int], None]

    @classmethod
    def of_rows(
        cls, rows: DataFrame, wave_col: Column, num_waves: int, folder: Location
    ) -> "Replay":
        """Stage the rows as Parquet files for replay. ``wave_col`` is each row's zero-based wave index.

        An empty wave is written as a file with no rows, so that every wave triggers a micro-batch.
        """
        pending = folder / "pending"
        inbox = folder / "inbox"
        rows.withColumn("wave", wave_col).write.partitionBy("wave").parquet(
            pending.path
        )
        partitions = [f"wave={wave}" for wave in range(num_waves)]
        for partition in set(partitions) - set(pending.names()):
            rows.filter(F.lit(False)).write.parquet((pending / partition).path)
        return cls(
            inbox,
            num_waves,
            lambda wave: (pending / partitions[wave]).move_to(inbox / partitions[wave]),
        )

    @classmethod
    def of_archive(
        cls, archive_df: DataFrame, wave_col: Column, num_waves: int, inbox: Location
    ) -> "Replay":
        """Replay archived lines as text files. ``wave_col`` is each file's zero-based wave index."""
        return cls(
            inbox,
            num_waves,
            lambda wave: Landing(inbox).receive(archive_df.filter(wave_col == wave)),
        )


def run_replays(writer: DataStreamWriter, *replays: Replay) -> None:
    """Deliver the waves in order, restarting the stream after each to process the available data."""
    for wave in range(replays[0].waves):
        for replay in replays:
            replay.land(wave)
        catch_up(writer)
