"""Listing and reading of plain text files in a drop folder.

Spark's readers skip names that start with ``_`` or ``.`` and strip a leading BOM (U+FEFF), so they
can't account for every input line. Tasks therefore open these files with Arrow, which supports
local and mounted disks, HDFS, S3, Google Cloud Storage and Azure.
"""

import io
import re
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from reelmart.operators.literals import create_small_df
from reelmart.operators.sizing import get_shuffle_partitions
from reelmart.sources.location import Location
from reelmart.sources.workspace import ship_package

SPLIT_BYTES = 32 << 20
LINE_COLUMNS = ["file_path", "line_no", "line_text"]

# Hadoop's non-data files: success markers, checksums, and incomplete writes and uploads.
IGNORED_FILE_PATTERN = re.compile(
    r"(^|/)(_SUCCESS$|\.[^/]*\.crc$|_temporary/)|\._COPYING_$"
)

Batches = Iterator[pa.RecordBatch]


def list_files(root: Location, entries: Sequence[str]) -> DataFrame:
    """Recursively list the data files in ``entries``, which are files or folders under ``root``.

    Returns ``file_path``, ``size`` and ``modified``.
    """
    ship_package(root.spark)
    entries_df = create_small_df(
        root.spark, [(entry,) for entry in entries], "entry string"
    )
    return entries_df.mapInArrow(
        partial(_list_file_batches, root.uri),
        "file_path string, size long, modified long",
    )


def read_lines(
    root: Location, files: DataFrame, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the listed files in parallel splits as ``file_path``, ``line_no`` and ``line_text``.

    ``line_no`` increases monotonically within a file, with gaps between splits.
    """
    splits = files.filter("size > 0").selectExpr(
        "file_path", f"explode(sequence(0L, size - 1, {split_bytes})) AS start"
    )
    return splits.repartition(
        get_shuffle_partitions(splits), "file_path", "start"
    ).mapInArrow(
        partial(_read_splits, root.uri, split_bytes),
        "file_path string, line_no long, line_text string",
    )


def _open_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    filesystem, path = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
    return filesystem, path.rstrip("/") + "/"


def _list_file_batches(uri: str, batches: Batches) -> Batches:
    filesystem, root = _open_filesystem(uri)
    for batch in batches:
        for entry in filesystem.get_file_info(
            [root + name for name in batch["entry"].to_pylist()]
        ):
            selector = fs.FileSelector(entry.path, recursive=True)
            file_infos = (
                [entry] if entry.is_file else filesystem.get_file_info(selector)
            )
            files_by_path = {
                file.path.removeprefix(root): file
                for file in file_infos
                if file.is_file
            }
            rows = [
                {"file_path": file_path, "size": file.size, "modified": file.mtime_ns}
                for file_path, file in files_by_path.items()
                if not IGNORED_FILE_PATTERN.search(file_path)
            ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)


def _read_splits(uri: str, split_bytes: int, batches: Batches) -> Batches:
    """Read the lines that start within each split, including any that extend past its end."""
    filesystem, root = _open_filesystem(uri)
    for batch in batches:
        for file_path, start in zip(*batch.to_pydict().values(), strict=True):
            with io.BufferedReader(
                filesystem.open_input_file(root + file_path)
            ) as file:
                if start:
                    file.seek(start - 1)
                    file.readline()
                data = file.read(max(start + split_bytes - file.tell(), 0))
                if data and not data.endswith(b"\n"):
                    data += file.readline()
            if lines := [line.decode(errors="replace") for line in data.splitlines()]:
                line_numbers = pa.array(range(start + 1, start + 1 + len(lines)))
                yield pa.record_batch(
                    [[file_path] * len(lines), line_numbers, lines], LINE_COLUMNS
                )
