"""Paths on any file system accessible through the cluster's Hadoop configuration."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import SparkSession

# Archive for replaced folders. Spark's readers skip names that start with an underscore.
SUPERSEDED_FOLDER = "_superseded"


class _HadoopHandles:
    """JVM handles, resolved once and shared by all locations under the same root."""

    def __init__(self, spark: SparkSession, root: str):
        self.path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.files = self.path(root).getFileSystem(spark._jsc.hadoopConfiguration())


class Location:
    """A file or folder, such as ``hdfs:///warehouse`` or ``/data/landing``.

    Handles path operations and small marker files. Table data is always read and written by Spark.
    """

    def __init__(
        self, spark: SparkSession, path: str, hadoop: _HadoopHandles | None = None
    ):
        self.spark = spark
        self.path = path
        self._hadoop = hadoop or _HadoopHandles(spark, path)

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}", self._hadoop)

    @cached_property
    def _handle(self):
        return self._hadoop.path(self.path)

    @cached_property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI, as Spark reports it for files."""
        return self._hadoop.files.makeQualified(self._handle).toUri().toString()

    def split(self) -> tuple[Location, str]:
        """Split this path into its parent folder and base name."""
        qualified_path = self._hadoop.files.makeQualified(self._handle)
        return (
            Location(self.spark, qualified_path.getParent().toString(), self._hadoop),
            qualified_path.getName(),
        )

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._hadoop.files.exists(self._handle)

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names starting with ``prefix``, or ``[]`` if the folder is missing."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._hadoop.files.listStatus(self._handle)
        )
        return sorted(name for name in names if name.startswith(prefix))

    def holds(self, pattern: str) -> bool:
        """Return whether any entry matches the glob, without fetching names from the JVM."""
        return bool(self._hadoop.files.globStatus((self / pattern)._handle))

    def require_only(self, pattern: str) -> None:
        """Raise ``FileExistsError`` if any entry name doesn't fully match the regex."""
        for name in self.names():
            if not re.fullmatch(pattern, name):
                raise FileExistsError(
                    f"{self.path} holds {name}, which this job doesn't write"
                )

    def make_folder(self) -> Location:
        """Create this folder and its parents, if they are missing."""
        self._hadoop.files.mkdirs(self._handle)
        return self

    @contextmanager
    def temporary_folder(self) -> Iterator[Location]:
        """Yield a temporary subfolder that is deleted recursively when the context exits."""
        folder = (self / f"scratch-{uuid.uuid4().hex}").make_folder()
        try:
            yield folder
        finally:
            self._hadoop.files.delete(folder._handle, True)

    @contextmanager
    def replacements(self) -> Iterator[Location]:
        """Yield a staging location whose contents are moved into this folder if the block succeeds.

        Existing folders with the same names are archived under ``SUPERSEDED_FOLDER``, not deleted.
        """
        with (self / SUPERSEDED_FOLDER).temporary_folder() as scratch:
            staging = scratch / "drafts"
            archive = self / SUPERSEDED_FOLDER / uuid.uuid4().hex
            yield staging
            for name in sorted(set(staging.names()) - {"_SUCCESS"}):
                if (self / name).exists():
                    (self / name).move_to(archive / name)
                (staging / name).move_to(self / name)

    def move_to(self, target: Location) -> None:
        """Move this file or folder to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._hadoop.files.mkdirs(target._handle.getParent())
        if not self._hadoop.files.rename(self._handle, target._handle):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._hadoop.files.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, f"{self.path}.draft", self._hadoop)
        stream = self._hadoop.files.create(temp_file._handle, True)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)
