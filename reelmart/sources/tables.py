"""Parquet-backed tables with storage layouts that support restartable jobs.

Each run writes its own ``run=<n>`` folder, followed by a commit marker. Readers only see committed
runs, so an interrupted run has no effect and its retry reuses the same folder. Markers share one
folder so that a single listing finds them all. Each table supports one writer at a time.
"""

import json
import re
from collections.abc import Callable, Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reelmart.operators.literals import create_empty_df
from reelmart.operators.sizing import is_broadcastable
from reelmart.session import cached
from reelmart.sources.location import Location

RUN_COLUMN = "run"
MARKER_FOLDER = "_complete"
MARKER_NAME = re.compile(rf"{RUN_COLUMN}=(\d+)\.json")
SCHEMA_FILE = "_schema.json"

# Metadata to store with a run, or a function that computes it from the rows the run wrote.
RunMetadata = dict[str, Any] | Callable[[DataFrame], dict[str, Any]] | None


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register the DataFrame as a temporary view and return a DataFrame that reads from it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def _repartition_for_write(df: DataFrame, partition_by: str) -> DataFrame:
    """Repartition by the partition column to reduce the number of output files.

    Rebalancing splits a skewed partition across tasks. Small writes are dominated by the cost
    of opening files instead, so they are spread across the available cores.
    """
    if is_broadcastable(df):
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, partition_by
        )
    return df.hint("rebalance", partition_by)


def _restore_column_order(df: DataFrame, columns: list[str]) -> DataFrame:
    """Restore the column order, since Spark moves partition columns to the end on read."""
    return df if df.columns == columns else df.select(*columns)


def _read_with_schema(folder: Location, schema: StructType) -> DataFrame:
    return _restore_column_order(
        folder.spark.read.schema(schema).parquet(folder.path), schema.names
    )


class PartitionedTable:
    """A Parquet table with partition overwrites that are fully staged before being swapped in."""

    def __init__(self, folder: Location, partition_by: str):
        self.folder = folder
        self.partition_by = partition_by
        self._schema_file = folder / SCHEMA_FILE

    def read(self) -> DataFrame:
        """Read the table using its saved schema."""
        return _read_with_schema(
            self.folder, StructType.fromJson(json.loads(self._schema_file.read_text()))
        )

    def replace_partitions(self, df: DataFrame) -> DataFrame:
        """Overwrite only the partitions present in ``df`` and return the updated table.

        Replaced partitions are kept in ``_superseded`` for a retention policy to expire.
        """
        with self.folder.replacements() as staging:
            _repartition_for_write(df, self.partition_by).write.parquet(
                staging.path, partitionBy=self.partition_by
            )
        # Save the schema: partition folders don't record the column's type or position, and may not exist.
        if not self._schema_file.exists():
            self._schema_file.write_text(df.schema.json())
        return _read_with_schema(self.folder, df.schema)


class VersionedTable:
    """Base class for tables stored as numbered runs. Subclasses define which rows are current."""

    def __init__(self, folder: Location):
        self.folder = folder

    def runs(self) -> list[int]:
        """Return the committed run numbers in ascending order."""
        matches = (
            MARKER_NAME.fullmatch(name)
            for name in (self.folder / MARKER_FOLDER).names()
        )
        return sorted(int(match[1]) for match in matches if match)

    def has_run(self, run: int) -> bool:
        """Return whether the run has been committed."""
        return self._marker_file(run).exists()

    def next_run(self) -> int:
        """Return the latest committed run number plus one, or 1 if there are no runs."""
        return max(self.runs(), default=0) + 1

    def notes(self, run: int) -> dict[str, Any]:
        """Return the metadata committed with a run."""
        return self._marker(run)["notes"]

    def last_notes(self) -> dict[str, Any]:
        """Return the latest committed run's metadata, or an empty dict if there are no runs."""
        runs = self.runs()
        return self.notes(runs[-1]) if runs else {}

    def _marker_file(self, run: int) -> Location:
        return self.folder / MARKER_FOLDER / f"{RUN_COLUMN}={run}.json"

    def _run_folder(self, run: int) -> Location:
        return self.folder / f"{RUN_COLUMN}={run}"

    def _marker(self, run: int) -> dict[str, Any]:
        return json.loads(self._marker_file(run).read_text())

    def _write_rows(self, df: DataFrame, run: int, partition_by: str | None) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.parquet(self._run_folder(run).path, partitionBy=partition_by)

    def _complete(self, run: int, schema: StructType, notes: RunMetadata) -> None:
        if callable(notes):
            notes = notes(_read_with_schema(self._run_folder(run), schema))
        self._marker_file(run).write_text(
            json.dumps({"schema": schema.jsonValue(), "notes": notes or {}})
        )

    def _read_folders(
        self,
        folders: Iterable[Location],
        runs: Sequence[int],
        run_as: str | None = None,
    ) -> DataFrame:
        if not runs:
            raise FileNotFoundError(f"no complete run in {self.folder.path}")
        stored_schema = StructType.fromJson(self._marker(runs[-1])["schema"])
        schema = StructType(
            [*stored_schema.fields, StructField(RUN_COLUMN, LongType())]
        )
        spark = self.folder.spark
        if paths := [folder.path for folder in folders]:
            df = (
                spark.read.schema(schema)
                .option("basePath", self.folder.path)
                .parquet(*paths)
            )
        else:
            df = create_empty_df(spark, schema)
        df = _restore_column_order(df, schema.names)
        return (
            df.withColumnRenamed(RUN_COLUMN, run_as) if run_as else df.drop(RUN_COLUMN)
        )


class Table(VersionedTable):
    """A full-refresh table. Readers see the previous run until the new one is committed."""

    def published(self) -> Location:
        """Return the plain Parquet folder containing the current version of the table."""
        if not (runs := self.runs()):
            raise FileNotFoundError(f"no complete run in {self.folder.path}")
        return self._run_folder(runs[-1])

    def read(self) -> DataFrame:
        """Read the latest committed run."""
        return _read_with_schema(
            self.published(),
            StructType.fromJson(self._marker(self.runs()[-1])["schema"]),
        )

    def replace(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write ``df`` as a full refresh and return the updated table."""
        self.folder.require_only(rf"{RUN_COLUMN}=\d+|[_.].*")
        run = self.next_run()
        self._write_rows(
            _repartition_for_write(df, partition_by) if partition_by else df,
            run,
            partition_by,
        )
        self._complete(run, df.schema, None)
        return _read_with_schema(self._run_folder(run), df.schema)

    def superseded(self) -> list[str]:
        """Return the paths of superseded runs, for a retention policy to expire."""
        return [self._run_folder(run).path for run in self.runs()[:-1]]


class AppendTable(VersionedTable):
    """An append-only table, read as the union of all committed runs."""

    def __init__(self, folder: Location, partition_by: str | None = None):
        super().__init__(folder)
        self.partition_by = partition_by

    def read(
        self, after: int = -1, until: int | None = None, run_as: str | None = None
    ) -> DataFrame:
        """Read all runs or those in ``(after, until]``, optionally appending the run number as ``run_as``."""
        runs = self.runs()
        selected_runs = [
            run for run in runs if after < run and (until is None or run <= until)
        ]
        return self._read_folders(map(self._run_folder, selected_runs), runs, run_as)

    def read_run(self, run: int) -> DataFrame:
        """Read the rows appended by a single run."""
        return self._read_folders([self._run_folder(run)], [run])

    def append(
        self, df: DataFrame, run: int | None = None, notes: RunMetadata = None
    ) -> None:
        """Append ``df`` as the given run (by default the next one), unless it is already committed."""
        if run is None:
            run = self.next_run()
        if not self.has_run(run):
            self.redo(df, run, notes)

    def redo(self, df: DataFrame, run: int, notes: RunMetadata = None) -> None:
        """Write ``df`` as the given run, overwriting any earlier attempt, which must not have been read yet."""
        if self.partition_by:
            df = _repartition_for_write(df, self.partition_by)
        self._write_rows(df, run, self.partition_by)
        if not self.has_run(run):
            self._complete(run, df.schema, notes)


class MergeTable(VersionedTable):
    """A copy-on-write table in which each partition is read from the latest run that wrote it.

    ``partition_by`` must be a non-null, low-cardinality integer column, such as a month.
    """

    def __init__(self, folder: Location, partition_by: str):
        super().__init__(folder)
        self.partition_by = partition_by

    def read(self, run_as: str | None = None) -> DataFrame:
        """Read the current rows, optionally appending the run that wrote each one as ``run_as``."""
        runs = self.runs()
        return self._read_folders(self._folders(self._last_writers(runs)), runs, run_as)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        run: int | None = None,
    ) -> None:
        """Rewrite the affected partitions with ``merge_fn(existing_df, updates_df)``.

        This is a no-op if the run is already committed.
        """
        runs = self.runs()
        if run is None:
            run = max(runs, default=0) + 1
        if run in runs:
            return
        if not runs:
            self._write_partitions(
                merge_fn(updates_df.filter(F.lit(False)), updates_df), run, {}
            )
            return
        if run < runs[-1]:
            raise ValueError(
                f"run {run} can't follow run {runs[-1]} of {self.folder.path}"
            )
        partition_runs = self._last_writers(runs)
        with cached(updates_df):
            partition_values = updates_df.select(self.partition_by).distinct().collect()
            affected = {
                f"{self.partition_by}={value}" for (value,) in partition_values
            } & set(partition_runs)
            existing_df = self._read_folders(
                self._folders({name: partition_runs[name] for name in affected}), runs
            )
            self._write_partitions(
                merge_fn(existing_df, updates_df), run, partition_runs
            )

    def superseded(self) -> list[str]:
        """Return the paths of superseded partitions, for a retention policy to expire."""
        runs = self.runs()
        partition_runs = self._last_writers(runs)
        return [
            (self._run_folder(run) / name).path
            for run in runs
            for name in self._written_by(run)
            if partition_runs[name] != run
        ]

    def _last_writers(self, runs: Sequence[int]) -> dict[str, int]:
        """Map each partition to its latest run, using the latest marker to avoid listing older runs."""
        return self.notes(runs[-1]) if runs else {}

    def _folders(self, partition_runs: dict[str, int]) -> list[Location]:
        return [self._run_folder(run) / name for name, run in partition_runs.items()]

    def _written_by(self, run: int) -> list[str]:
        return self._run_folder(run).names(f"{self.partition_by}=")

    def _write_partitions(
        self, df: DataFrame, run: int, partition_runs: dict[str, int]
    ) -> None:
        self._write_rows(
            _repartition_for_write(df, self.partition_by), run, self.partition_by
        )
        self._complete(
            run, df.schema, partition_runs | dict.fromkeys(self._written_by(run), run)
        )


class OpenClosedTable(VersionedTable):
    """A table whose rows are mutable while open and immutable once settled.

    Each run appends newly settled rows and replaces the open ones, so its cost doesn't grow
    with the settled history.
    """

    def read(self) -> DataFrame:
        """Read all settled rows and the currently open rows."""
        runs = self.runs()
        folders = self._parts(runs, "settled") + self._parts(runs[-1:], "open")
        return self._read_folders(folders, runs).drop("row_state")

    def read_open(self) -> DataFrame:
        """Read only the currently open rows."""
        runs = self.runs()
        return self._read_folders(self._parts(runs[-1:], "open"), runs).drop(
            "row_state"
        )

    def advance(
        self,
        df: DataFrame,
        is_open: Column,
        run: int,
        notes: dict[str, Any] | None = None,
    ) -> None:
        """Write and commit a run. ``df`` must contain all open rows plus the newly settled ones."""
        df = df.withColumn("row_state", F.when(is_open, "open").otherwise("settled"))
        self._write_rows(df, run, "row_state")
        self._complete(run, df.schema, notes)

    def superseded(self) -> list[str]:
        """Return the paths of superseded open partitions, for a retention policy to expire."""
        return [folder.path for folder in self._parts(self.runs()[:-1], "open")]

    def _parts(self, runs: Sequence[int], state: str) -> list[Location]:
        folders = (self._run_folder(run) / f"row_state={state}" for run in runs)
        return [folder for folder in folders if folder.exists()]
