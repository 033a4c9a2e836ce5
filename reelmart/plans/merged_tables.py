"""Source tables for the daily run, updated incrementally from the loaded deliveries."""

from collections.abc import Iterator, Mapping
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.temporal import in_period, timestamp_literal
from reelmart.mart.sources import ARRIVAL_COLUMNS, CSV_SOURCES, PARQUET_SCHEMAS
from reelmart.operators.incremental import DELETED, INSERTED, UPDATED, AuditColumns
from reelmart.operators.joins import lookup_join
from reelmart.operators.literals import create_small_df
from reelmart.operators.quality import Tables
from reelmart.operators.sets import union_by_name
from reelmart.operators.snapshots import get_latest_rows
from reelmart.plans.increments import log_payment_changes
from reelmart.plans.keyed_table import FIRST_RUN, KeyedTable
from reelmart.plans.raw_layer import LOADED, RawLayer
from reelmart.session import run_concurrently
from reelmart.sources.csv_lines import deduplicate_by_delivery_order
from reelmart.sources.tables import AppendTable

# Maps each source of the daily run to the table name the run reads it by.
TABLE_BY_SOURCE = {
    "rental": "rental",
    "payment": "payment",
    "member": "member_extract",
    "dvdreview": "dvdreview",
    "dvd": "dvd",
    "genre": "genre",
    "membership": "membership",
    "rating": "rating",
    "state": "states",
    "zipcode": "zipcode",
}
SOURCE_BY_TABLE = {name: source for source, name in TABLE_BY_SOURCE.items()}
REVIEW_TABLE = "dvdreview"
AUDIT_TIMESTAMPS = {
    "dvd": AuditColumns(created="arrived_at"),
    "member": AuditColumns(changed="extracted_at"),
}
MERGE_STATS_SCHEMA = "table_name string, inserted bigint, updated bigint, deleted bigint, row_count bigint"


class MergedTables(Mapping[str, DataFrame]):
    """Ten tables seeded from ``initial`` and updated by merging each raw layer load in order.

    Reviews are append-only; the other tables use full-row upserts. Deletes apply only to payments,
    when a load completes a full snapshot listed in ``payment_manifest``.
    Readers see all tables as of the last completed merge.
    """

    def __init__(self, raw_layer: RawLayer, initial: Tables):
        self._raw, self._initial = raw_layer, initial
        folder = raw_layer.folder / "merged"
        self._keyed = {
            name: KeyedTable(folder / name, AUDIT_TIMESTAMPS.get(name, AuditColumns()))
            for name in TABLE_BY_SOURCE
            if name != REVIEW_TABLE
        }
        self._reviews = AppendTable(folder / REVIEW_TABLE)
        self._merges = AppendTable(folder / "merges")

    def __getitem__(self, name: str) -> DataFrame:
        source = SOURCE_BY_TABLE[name]
        last_run = self._merges.runs()[-1]
        if source == REVIEW_TABLE:
            return self._reviews.read(until=last_run)
        if source != "member":
            return self._keyed[source].read(last_run)
        # Member history needs every version of a member, so read the change log instead of the merged state.
        extracts_df = self._initial[name]
        change_log = self._keyed[source].changes
        if not change_log.runs():
            return extracts_df
        versions_df = (
            change_log.read(until=last_run)
            .filter("new IS NOT NULL")
            .select("memberid", "new.*")
        )
        return extracts_df.unionByName(versions_df)

    def __iter__(self) -> Iterator[str]:
        return iter(TABLE_BY_SOURCE.values())

    def __len__(self) -> int:
        return len(TABLE_BY_SOURCE)

    def tallies(self) -> DataFrame:
        """Return inserted, updated, deleted and total row counts per ``load`` and ``table_name``."""
        return self._merges.read(run_as="load")

    def catch_up(self, run_date: date) -> None:
        """Merge all pending loads, resuming any interrupted merge.

        Rows get their load's timestamp, advanced if needed to just after the watermark: the previous merge's
        timestamp or, initially, the latest arrival through ``run_date``. This keeps incremental jobs
        from missing rows when a load is backdated.
        """
        spark = self._raw.folder.spark
        for load_id in range(
            self._merges.next_run(), max(self._raw.loads(), default=0) + 1
        ):
            if metadata := self._merges.last_notes():
                watermark = datetime.fromisoformat(metadata["stamp"])
            else:
                self._raw.create_tables(CSV_SOURCES)
                run_concurrently(
                    spark,
                    {
                        source: partial(self._start, source)
                        for source in TABLE_BY_SOURCE
                    },
                )
                watermark = self._newest_arrival(run_date)
            merge_ts = max(
                self._raw.loaded_at(load_id), watermark + timedelta(microseconds=1)
            )
            stats = run_concurrently(
                spark,
                {
                    name: partial(self._merge, name, load_id, merge_ts)
                    for name in TABLE_BY_SOURCE
                },
            )
            stats_df = create_small_df(
                spark,
                [(name, *counts) for name, counts in stats.items()],
                MERGE_STATS_SCHEMA,
            )
            self._merges.append(stats_df.coalesce(1), load_id, {"stamp": str(merge_ts)})

    def _start(self, source: str) -> None:
        df = self._initial[TABLE_BY_SOURCE[source]]
        if source == REVIEW_TABLE:
            self._reviews.append(
                df, FIRST_RUN, lambda written_df: {"rows": written_df.count()}
            )
        elif source == "member":
            self._keyed[source].start(
                get_latest_rows(df, ["memberid"], "extracted_at").select(*df.columns)
            )
        else:
            self._keyed[source].start(df.distinct())

    def _newest_arrival(self, run_date: date) -> datetime:
        arrival_dfs = [
            self._initial[name].select(column).toDF("at")
            for name, column in ARRIVAL_COLUMNS.items()
        ]
        (latest_ts,) = (
            union_by_name(arrival_dfs)
            .filter(in_period("at", None, run_date + timedelta(1)))
            .agg(F.max("at"))
            .first()
        )
        return latest_ts or datetime.min

    def _merge(
        self, source: str, load_id: int, merge_ts: datetime
    ) -> tuple[int, int, int, int]:
        """Merge one source's rows from a load and return inserted, updated, deleted and total row counts."""
        columns = PARQUET_SCHEMAS[TABLE_BY_SOURCE[source]].names
        batch_df = self._raw.rows(source, after=load_id - 1, until=load_id)
        if arrival_column := ARRIVAL_COLUMNS.get(TABLE_BY_SOURCE[source]):
            batch_df = batch_df.withColumn(arrival_column, timestamp_literal(merge_ts))
        if source == REVIEW_TABLE:
            count_before = self._reviews.notes(load_id - 1)["rows"]
            self._reviews.append(
                batch_df.select(*columns),
                load_id,
                lambda df: {"rows": count_before + df.count()},
            )
            count_after = self._reviews.notes(load_id)["rows"]
            return count_after - count_before, 0, 0, count_after
        table = self._keyed[source]
        if self._raw.brought(load_id, source):
            deduplicated_df = deduplicate_by_delivery_order(
                batch_df, columns[0]
            ).select(*columns)
            if source == "payment":
                table.merge(deduplicated_df, load_id, self._surviving_payments(load_id))
                history_table = self._raw.table("payment_history")
                log_payment_changes(
                    history_table, table.changes.read_run(load_id), merge_ts, load_id
                )
            else:
                table.merge(deduplicated_df, load_id)
        stats = table.tally(load_id)
        return stats[INSERTED], stats[UPDATED], stats[DELETED], stats["rows"]

    def _surviving_payments(self, load_id: int) -> DataFrame | None:
        """Return the payment IDs in the latest snapshot this load completes and in any newer snapshots.

        Returns None if the load completes no snapshot. A snapshot is complete once every part has a loaded file.
        """
        manifest_df = self._initial.get("payment_manifest")
        if manifest_df is None:
            return None
        loaded_files_df = self._raw.files().filter(
            (F.col("status") == LOADED) & (F.col("load") <= load_id)
        )
        files_by_part = manifest_df.join(loaded_files_df, "file_path", "left").groupBy(
            "copied_at", "pieceid"
        )
        snapshots_df = (
            files_by_part.agg(F.min("load").alias("load"))
            .groupBy("copied_at")
            .agg(
                F.min("load").alias("begun"),
                F.expr(
                    f"count(load) = count(*) AND max(load) = {load_id} AS completes"
                ),
            )
        )
        (snapshot_ts,) = (
            snapshots_df.filter("completes").agg(F.max("copied_at")).first()
        )
        if snapshot_ts is None:
            return None
        is_same_or_newer = F.col("copied_at") >= timestamp_literal(snapshot_ts)
        (first_load_id,) = (
            snapshots_df.filter(is_same_or_newer).agg(F.min("begun")).first()
        )
        payments_df = self._raw.rows(
            "payment", after=first_load_id - 1, until=load_id
        ).select("paymentid", "file_path")
        return lookup_join(
            payments_df,
            manifest_df.filter(is_same_or_newer).select("file_path"),
            "file_path",
            "left_semi",
        )
