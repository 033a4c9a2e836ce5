"""The raw layer: idempotent ingestion of landing files, with a quarantine table and a file ledger."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.functions.numeric import null_to_zero
from reelmart.functions.temporal import timestamp_literal
from reelmart.operators.joins import lookup_join
from reelmart.operators.literals import create_empty_df, create_small_df
from reelmart.operators.sets import union_by_name
from reelmart.session import run_concurrently
from reelmart.sources.csv_lines import (
    CsvSource,
    checked_delivery,
    is_in_source_folders,
    extract_source_name,
)
from reelmart.sources.landing import POSITION_TYPE, Landing
from reelmart.sources.location import Location
from reelmart.sources.tables import AppendTable

log = logging.getLogger(__name__)

CREATION_RUN = 0
LOADED = "loaded"
FAILED = "failed"
SKIPPED = "skipped"

_LOAD_COLUMNS = (
    f"file_path string, line_position {POSITION_TYPE}, loaded_at timestamp_ntz"
)
_LEDGER_SCHEMA = """delivery bigint, file_path string, source string, status string, rows_loaded bigint,
    bad_lines bigint, checksum bigint, loaded_at timestamp_ntz, load bigint"""
_QUARANTINE_SCHEMA = "source string, file_path string, line_text string, reason string"


class RawLayer:
    """One table per source under a folder. Each row records its file path, line position and load timestamp.

    Each delivery is ingested as one numbered load, which writes its valid rows and rejected lines, then
    commits by writing its ledger entry. Readers only see committed loads, so an interrupted load
    stays invisible and is overwritten on retry.
    """

    def __init__(self, folder: Location):
        self.folder = folder
        self._ledger = AppendTable(folder / "loaded_files")
        self._quarantine = AppendTable(folder / "quarantine", partition_by="source")

    def table(self, name: str) -> AppendTable:
        """Return the raw table with the given name."""
        return AppendTable(self.folder / name)

    def create_tables(
        self, sources: Sequence[CsvSource], **extra_schemas: StructType
    ) -> None:
        """Create any missing tables as empty, typed tables. Jobs populate those in ``extra_schemas``."""
        spark = self.folder.spark
        metadata_schema = StructType.fromDDL(_LOAD_COLUMNS)
        schemas = {
            source.name: StructType([*source.schema, *metadata_schema])
            for source in sources
        } | extra_schemas

        def create_if_missing(name: str) -> None:
            if not self.table(name).runs():
                self.table(name).append(
                    create_empty_df(spark, schemas[name]), CREATION_RUN
                )

        run_concurrently(
            spark, {name: partial(create_if_missing, name) for name in schemas}
        )

    def load(
        self, landing: Landing, sources: Sequence[CsvSource], loaded_at: datetime
    ) -> None:
        """Load all pending deliveries for the given sources, oldest first.

        A file is skipped if the same path was already loaded with the same lines in the same order.
        Failed files are retried when redelivered, and modified files are reloaded in full.
        """
        delivery_ids = landing.deliveries()
        last_delivery_ids = (
            self._ledger.last_notes().get("zones", {}).get(landing.identity, {})
        )
        for delivery_id in delivery_ids:
            if pending_sources := [
                source
                for source in sources
                if last_delivery_ids.get(source.name, 0) < delivery_id
            ]:
                self._load_delivery(landing, delivery_id, pending_sources, loaded_at)
        self.create_tables(sources)

    def loads(self) -> list[int]:
        """Return the IDs of committed loads, oldest first."""
        return self._ledger.runs()

    def loaded_at(self, load_id: int) -> datetime:
        """Return the timestamp recorded for a load."""
        return datetime.fromisoformat(self._ledger.notes(load_id)["loaded_at"])

    def rows(self, name: str, after: int = 0, until: int | None = None) -> DataFrame:
        """Read a source's committed rows, optionally limited to the load range ``(after, until]``."""
        last_load_id = self._ledger.next_run() - 1 if until is None else until
        return self.table(name).read(
            after=self._last_run(name, after), until=self._last_run(name, last_load_id)
        )

    def brought(self, load_id: int, name: str) -> bool:
        """Return whether a load read any files for the given source."""
        return self._last_run(name, load_id) > self._last_run(name, load_id - 1)

    def files(self) -> DataFrame:
        """Read the ledger: each file's ``delivery``, ``status``, ``rows_loaded``, ``bad_lines`` and ``load``."""
        if not self.loads():
            return create_empty_df(self.folder.spark, _LEDGER_SCHEMA)
        return self._ledger.read(run_as="load")

    def quarantined(self) -> DataFrame:
        """Read the rejected lines of all committed loads, with their file paths and rejection reasons."""
        if not (load_ids := self.loads()):
            return create_empty_df(self.folder.spark, _QUARANTINE_SCHEMA)
        return self._quarantine.read(until=load_ids[-1])

    def summary(self, names: Sequence[str]) -> DataFrame:
        """Return ``files``, ``failed_files``, ``bad_lines`` and the stored row count (``rows_loaded``) per table."""
        names_df = create_small_df(
            self.folder.spark, [(name,) for name in names], "table_name string"
        )
        files_df = (
            self.files()
            .filter(F.col("source").isin(list(names)))
            .selectExpr(
                "source AS table_name",
                "1L AS files",
                f"bigint(status = '{FAILED}') AS failed_files",
                "bad_lines",
            )
        )
        tables = run_concurrently(
            self.folder.spark, {name: partial(self.rows, name) for name in names}
        )
        row_count_dfs = [
            tables[name].selectExpr(f"'{name}' AS table_name", "1L AS rows_loaded")
            for name in names
        ]
        metrics = ("files", "failed_files", "bad_lines", "rows_loaded")
        return (
            union_by_name([*row_count_dfs, files_df, names_df])
            .groupBy("table_name")
            .agg(*[null_to_zero(F.sum(metric)).alias(metric) for metric in metrics])
        )

    def _last_run(self, name: str, load_id: int) -> int:
        """Return the latest run of a source's table as of the given load."""
        return (
            self._ledger.notes(load_id)["runs"].get(name, CREATION_RUN)
            if load_id
            else CREATION_RUN
        )

    def _load_delivery(
        self,
        landing: Landing,
        delivery_id: int,
        sources: Sequence[CsvSource],
        loaded_at: datetime,
    ) -> None:
        sources_by_name = {source.name: source for source in sources}
        load_id = self._ledger.next_run()
        metadata = {"runs": {}, "zones": {}} | self._ledger.last_notes()
        files_df = landing.contents(delivery_id).filter(is_in_source_folders(sources))
        lines_df = landing.lines(delivery_id)
        if self.loads():
            already_loaded_df = files_df.join(
                self.files().filter(F.col("status") == LOADED),
                files_df.columns,
                "left_semi",
            )
            lines_df = lookup_join(
                lines_df,
                already_loaded_df.select("file_path"),
                "file_path",
                "left_anti",
            )

        audit_columns = {"loaded_at": timestamp_literal(loaded_at)}
        with checked_delivery(lines_df, sources) as validated:
            failure_counts = dict(
                validated.files.groupBy("source").agg(F.count_if("failed")).collect()
            )
            metadata["runs"] |= {
                name: metadata["runs"].get(name, CREATION_RUN) + 1
                for name in failure_counts
            }
            metadata["zones"].setdefault(landing.identity, {}).update(
                dict.fromkeys(sources_by_name, delivery_id)
            )
            metadata["loaded_at"] = loaded_at.isoformat()

            def write_source(name: str) -> None:
                self.table(name).redo(
                    validated.accepted(sources_by_name[name]).withColumns(
                        audit_columns
                    ),
                    metadata["runs"][name],
                )

            write_tasks = {name: partial(write_source, name) for name in failure_counts}
            write_tasks["quarantine"] = partial(
                self._quarantine.redo, validated.rejected(), load_id
            )
            run_concurrently(self.folder.spark, write_tasks)
            self._ledger.append(
                _entries(files_df, validated.files, delivery_id).withColumns(
                    audit_columns
                ),
                load_id,
                metadata,
            )
        if failed_count := sum(failure_counts.values()):
            log.warning(
                "%d files of delivery %d failed; see %s",
                failed_count,
                delivery_id,
                self._ledger.folder.path,
            )


def _entries(
    files_df: DataFrame, validation_df: DataFrame, delivery_id: int
) -> DataFrame:
    """Build the ledger entries for a delivery. Files with no validation result are marked as skipped."""
    is_failed = F.col("failed")
    return files_df.join(validation_df, "file_path", "left").select(
        F.lit(delivery_id).cast("long").alias("delivery"),
        "file_path",
        extract_source_name("file_path").alias("source"),
        F.when(is_failed, FAILED)
        .when(~is_failed, LOADED)
        .otherwise(SKIPPED)
        .alias("status"),
        F.when(~is_failed, F.col("good_lines")).otherwise(0).alias("rows_loaded"),
        null_to_zero("bad_lines").alias("bad_lines"),
        "checksum",
    )
