"""The landing zone: numbered deliveries of text files staged for loading.

Senders either drop plain files under the root, in one folder per source, or provide a table of lines.
Both are stored as an immutable delivery, so a file can be resent under the same name while a load is
running. Every file uses the same layout, regardless of its name or size:

    deliveries/run=<delivery>/file=<escaped path>/piece=<chunk number>/checksum=<chunk checksum>/part-*.txt

Chunks of a large file are written in parallel. The XOR of a file's chunk checksums depends only on
its lines and their order, so a directory listing is enough to detect whether the file has changed.
"""

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.operators.joins import NO_HOT_KEYS, lookup_join
from reelmart.operators.literals import create_empty_df
from reelmart.operators.sizing import get_shuffle_partitions
from reelmart.sources import drop_folder
from reelmart.sources.csv_lines import extract_source_name
from reelmart.sources.location import Location
from reelmart.sources.tables import AppendTable, VersionedTable
from reelmart.sources.workspace import new_folder

LINES_PER_CHUNK = 1_000_000
DELIVERIES = "deliveries"
BYTE_ORDER_MARK = "\ufeff"

# A line's chunk number, the byte offset of its input split, and its sequence number in that split.
POSITION_TYPE = "struct<piece:bigint,offset:bigint,serial:bigint>"

_LINES_SCHEMA = f"file_path string, line_position {POSITION_TYPE}, line_text string"
_FOLDER_COLUMNS = "run long, file string, piece long, checksum long"
_FILE_COLUMNS = {
    "text": "value string",
    "binaryFile": "path string, modificationTime timestamp, length long, content binary",
}


def read_archived_lines(archive: DataFrame) -> DataFrame:
    """Convert an archive table of ``file_path``, ``line_no`` and ``line_text`` to a line DataFrame."""
    return archive.select(
        "file_path", F.col("line_no").alias("line_position"), "line_text"
    )


class Landing(VersionedTable):
    """A landing zone under a root folder. ``file_path`` is always the sender's original path."""

    def __init__(self, root: Location):
        super().__init__(root / DELIVERIES)
        self.root = root
        self._dropped = AppendTable(self.folder / "dropped")

    @classmethod
    def from_archive(
        cls, archive: DataFrame, root: Location | None = None
    ) -> "Landing":
        """Create a landing zone, by default in a new folder, and ingest a table of lines."""
        landing = cls(root or new_folder(archive.sparkSession, "landing"))
        landing.receive(archive)
        return landing

    @property
    def identity(self) -> str | None:
        """The unique ID of this landing zone, or ``None`` before its first delivery."""
        return self.last_notes().get("zone")

    def receive(
        self, archive: DataFrame, lines_per_piece: int = LINES_PER_CHUNK
    ) -> None:
        """Store a table of ``file_path``, ``line_no`` and ``line_text`` as the next delivery."""
        self._store(archive, lines_per_piece, {})

    def deliveries(self) -> list[int]:
        """Ingest any new or modified plain files as a delivery, then return all delivery numbers."""
        entries = [name for name in self.root.names() if name != DELIVERIES]
        if entries:
            run = self.next_run()
            self._dropped.redo(drop_folder.list_files(self.root, entries), run)
            changed_files = self._dropped.read_run(run)
            if previous_run := self.last_notes().get("dropped"):
                changed_files = changed_files.subtract(
                    self._dropped.read_run(previous_run)
                )
            if not changed_files.isEmpty():
                self._store(
                    drop_folder.read_lines(self.root, changed_files),
                    LINES_PER_CHUNK,
                    {"dropped": run},
                )
        return self.runs()

    def contents(self, delivery: int) -> DataFrame:
        """Return ``file_path`` and ``checksum`` for each file in a delivery, without opening any."""
        if not self._has_files(delivery):
            return create_empty_df(self.root.spark, "file_path string, checksum long")
        chunks = (
            self._scan("binaryFile", [delivery])
            .select("file_path", "piece", "checksum")
            .distinct()
        )
        return chunks.groupBy("file_path").agg(F.bit_xor("checksum").alias("checksum"))

    def lines(self, delivery: int | None = None) -> DataFrame:
        """Read the lines of one delivery or, by default, of the latest version of every file."""
        runs = list(
            filter(self._has_files, [delivery] if delivery else self.deliveries())
        )
        if not runs:
            return create_empty_df(self.root.spark, _LINES_SCHEMA)
        position = F.struct(
            "piece", "_metadata.file_block_start", F.monotonically_increasing_id()
        )
        raw_lines = self._scan("text", runs).withColumn(
            "line_position", position.cast(POSITION_TYPE)
        )
        if len(runs) > 1:
            latest_versions = (
                self._scan("binaryFile", runs)
                .groupBy("file_path")
                .agg(F.max("run").alias("run"))
            )
            raw_lines = lookup_join(
                raw_lines, latest_versions, ["file_path", "run"], "left_semi"
            )
        return raw_lines.select(
            "file_path", "line_position", F.col("value").alias("line_text")
        )

    def listing(self) -> DataFrame:
        """Return ``file_path``, ``source``, ``size_bytes`` and ``line_count`` for each non-empty file.

        Sizes assume that every line ends with a single line feed.
        """
        lines_by_file = self.lines().groupBy("file_path")
        return lines_by_file.agg(
            extract_source_name("file_path").alias("source"),
            F.sum(F.octet_length("line_text") + 1).alias("size_bytes"),
            F.count("*").alias("line_count"),
        )

    def arriving_lines(self, source: str, max_bytes: int) -> DataFrame:
        """Stream one source's lines in size-limited micro-batches, with ``line_position`` set to 0.

        Plain files are ingested on this call, and whenever ``deliveries`` is called while the stream runs.
        """
        self.deliveries()
        reader = self.root.spark.readStream.options(
            recursiveFileLookup=True, maxBytesPerTrigger=max_bytes
        )
        raw_lines = reader.text((self.folder / "run=*" / f"file={source}%2F*").path)
        escaped_path = F.regexp_extract(
            "_metadata.file_path", "/file=([^/]*)%252F/piece=", 1
        )
        lines_with_path = raw_lines.withColumn(
            "file_path", _unescape_path(_unescape_path(escaped_path))
        )
        return lines_with_path.selectExpr(
            "file_path", "0 AS line_position", "value AS line_text"
        )

    def _has_files(self, delivery: int) -> bool:
        return self._run_folder(delivery).holds("file=*")

    def _scan(self, file_format: str, deliveries: list[int]) -> DataFrame:
        reader = self.root.spark.read.format(file_format).schema(
            f"{_FILE_COLUMNS[file_format]}, {_FOLDER_COLUMNS}"
        )
        files = reader.load(
            [self._run_folder(run).path for run in deliveries],
            basePath=self.folder.path,
        )
        return files.withColumn("file_path", F.expr("left(file, length(file) - 1)"))

    def _store(self, archive: DataFrame, lines_per_piece: int, metadata: dict) -> None:
        run = self.next_run()
        partition_columns = ["file", "piece", "checksum"]
        chunks = (
            _split_into_chunks(archive, lines_per_piece)
            .sortWithinPartitions(*partition_columns, "line_no")
            .drop("line_no")
        )
        writer = chunks.write.mode("overwrite").options(
            maxRecordsPerFile=0, partitionOverwriteMode="static"
        )
        writer.partitionBy(*partition_columns).text(
            self._run_folder(run).path, compression="none", lineSep="\n"
        )
        self._complete(
            run,
            chunks.schema,
            {"zone": uuid.uuid4().hex} | self.last_notes() | metadata,
        )


def _split_into_chunks(archive: DataFrame, lines_per_piece: int) -> DataFrame:
    """Assign each line to a chunk and return its text to write, with its partition columns."""
    chunk_keys = ["file_path", "piece"]
    lines = archive.withColumn("piece", F.expr(f"(line_no - 1) div {lines_per_piece}"))
    line_offset = F.sum("count").over(
        Window.partitionBy("file_path").orderBy("piece")
    ) - F.col("count")
    chunk_offsets = (
        lines.groupBy(*chunk_keys)
        .count()
        .select(*chunk_keys, line_offset.alias("earlier"))
    )
    lines_with_offset = lookup_join(
        lines.repartition(get_shuffle_partitions(lines), *chunk_keys),
        chunk_offsets,
        chunk_keys,
        hot=NO_HOT_KEYS,
    )
    chunk_window = Window.partitionBy(*chunk_keys)
    text = F.col("line_text")
    # Readers strip a BOM at the start of a file, so double it when it is part of the data.
    starts_with_bom = (F.col("turn") == 1) & text.startswith(BYTE_ORDER_MARK)
    return lines_with_offset.withColumn(
        "turn", F.row_number().over(chunk_window.orderBy("line_no"))
    ).select(
        # The trailing slash stops readers from skipping the partition or parsing its value as null.
        F.concat("file_path", F.lit("/")).alias("file"),
        "piece",
        F.bit_xor(F.xxhash64(F.col("earlier") + F.col("turn"), text))
        .over(chunk_window)
        .alias("checksum"),
        "line_no",
        F.when(starts_with_bom, F.concat(F.lit(BYTE_ORDER_MARK), text))
        .otherwise(text)
        .alias("value"),
    )


def _unescape_path(escaped_path: Column) -> Column:
    return F.url_decode(F.replace(escaped_path, F.lit("+"), F.lit("%2B")))
