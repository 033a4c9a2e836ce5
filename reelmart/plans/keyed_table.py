"""A table with one row per primary key, supporting merges that write only the changed rows."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.incremental import (
    DELETED,
    INSERTED,
    UNCHANGED,
    UPDATED,
    AuditColumns,
    compute_row_changes,
    filter_new_keys,
)
from reelmart.operators.joins import NO_HOT_KEYS
from reelmart.operators.ranking import top_n_per_group
from reelmart.sources.location import Location
from reelmart.sources.tables import AppendTable

FIRST_RUN = 0
# Compact into a new snapshot once the change log exceeds this fraction of the rows or reaches this many runs.
COMPACTION_SHARE = 0.25
COMPACTION_RUNS = 50


class KeyedTable:
    """A merge-on-read table stored as a snapshot plus a change log. The first column is the primary key.

    Updates are spread across the key range, so copy-on-write would rewrite every file.
    Instead, merges append to the log, and reads apply the latest change per key to the snapshot.
    """

    def __init__(self, folder: Location, audit_columns: AuditColumns = AuditColumns()):
        self._stamps = audit_columns
        self.copies = AppendTable(folder / "copies")
        self.changes = AppendTable(folder / "changes")

    def start(self, df: DataFrame) -> None:
        """Write the initial snapshot if it doesn't exist yet. Keys must be unique."""
        self.copies.append(
            df, FIRST_RUN, lambda written_df: {"rows": written_df.count(), "logged": 0}
        )

    def read(self, until: int | None = None) -> DataFrame:
        """Read the table as of the latest merge, or as of run ``until`` if given."""
        snapshot_run = max(
            run for run in self.copies.runs() if until is None or run <= until
        )
        snapshot_df = self.copies.read_run(snapshot_run)
        change_runs = [
            run
            for run in self.changes.runs()
            if run > snapshot_run and (until is None or run <= until)
        ]
        if not change_runs:
            return snapshot_df
        key = snapshot_df.columns[0]
        changes_df = self.changes.read(snapshot_run, until, run_as="run").filter(
            F.col("action") != UNCHANGED
        )
        latest_df = (
            top_n_per_group(changes_df, [key], [F.desc("run")])
            if len(change_runs) > 1
            else changes_df
        )
        upserts_df = latest_df.filter(F.col("action") != DELETED).select(key, "new.*")
        return filter_new_keys(snapshot_df, latest_df, [key], NO_HOT_KEYS).unionByName(
            upserts_df
        )

    def merge(
        self, source_df: DataFrame, run: int, surviving: DataFrame | None = None
    ) -> None:
        """Log the output of ``compute_row_changes`` and compact if needed. Completed runs are not reapplied."""
        runs = self.changes.runs()
        if run not in runs:
            if run <= max(runs, default=FIRST_RUN):
                raise ValueError(
                    f"run {run} can't follow the runs of {self.changes.folder.path}"
                )
            previous_stats = self.tally(run - 1)
            previous_log_size = (
                0
                if self.copies.has_run(max(runs, default=FIRST_RUN))
                else previous_stats["logged"]
            )

            def compute_stats(changes_df: DataFrame) -> dict[str, int]:
                counts = Counter(dict(changes_df.groupBy("action").count().collect()))
                counts["rows"] = (
                    previous_stats["rows"] + counts[INSERTED] - counts[DELETED]
                )
                counts["logged"] = (
                    previous_log_size
                    + counts[INSERTED]
                    + counts[UPDATED]
                    + counts[DELETED]
                )
                return counts

            self.changes.append(
                compute_row_changes(self.read(), source_df, surviving, self._stamps),
                run,
                compute_stats,
            )
        stats = self.tally(run)
        uncompacted_runs = sum(
            run_id > self.copies.runs()[-1] for run_id in {*runs, run}
        )
        if uncompacted_runs and (
            stats["logged"] > COMPACTION_SHARE * stats["rows"]
            or uncompacted_runs >= COMPACTION_RUNS
        ):
            self.copies.append(self.read(run), run)

    def tally(self, run: int) -> Counter:
        """Return a run's row counts by action, and the total number of ``rows`` after it."""
        last_run = max(
            (run_id for run_id in self.changes.runs() if run_id <= run), default=None
        )
        metadata = (
            self.copies.notes(FIRST_RUN)
            if last_run is None
            else self.changes.notes(last_run)
        )
        return Counter(
            metadata
            if last_run == run
            else {name: metadata[name] for name in ("rows", "logged")}
        )
