"""Jobs that load CSV files from the landing zone and export tables."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from reelmart.mart.sources import (
    ARCHIVES,
    CSV_SOURCES,
    DVD,
    PAYMENT_HISTORY,
    PERSON,
    RENTAL,
    REVIEW,
    RawTables,
)
from reelmart.plans.cleaning import clean_column
from reelmart.plans.merged_tables import MergedTables
from reelmart.plans.raw_layer import RawLayer
from reelmart.queries.schedule import DELIVERY_TIME
from reelmart.sources.csv_export import export_tables, read_csv, write_csv
from reelmart.sources.csv_lines import (
    LENIENT,
    CsvSource,
    bad_lines,
    checked_delivery,
    is_in_source_folders,
    validate_lines,
)
from reelmart.sources.landing import Landing, read_archived_lines
from reelmart.sources.tables import PartitionedTable
from reelmart.sources.workspace import new_folder, new_table, scratch_folder

EXPORT_LIST = ("dvd", "payment", "payment_history", "rental", "genre")


@contextmanager
def _temp_landing_zone(
    spark: SparkSession, data_dir: str, sources: Sequence[CsvSource] = ()
) -> Iterator[Landing]:
    """Extract the delivery, optionally filtered to ``sources``, into a temporary landing zone.

    The files contain passwords, so they are deleted when the context exits.
    """
    archive_df = RawTables(spark, data_dir)["landing_lines"]
    with scratch_folder(spark) as root:
        yield Landing.from_archive(
            archive_df.filter(is_in_source_folders(sources)) if sources else archive_df,
            root,
        )


def _load_source(spark: SparkSession, data_dir: str, source: CsvSource) -> DataFrame:
    raw_layer = RawLayer(new_folder(spark, "raw"))
    with _temp_landing_zone(spark, data_dir, [source]) as landing:
        raw_layer.load(landing, [source], DELIVERY_TIME)
    return raw_layer.rows(source.name)


def _run_daily_loads(raw_tables: RawTables, raw_layer: RawLayer) -> Iterator[date]:
    """Load one delivery per day through a shared landing zone, yielding the date after each load."""
    with scratch_folder(raw_layer.folder.spark) as root:
        landing = Landing(root)
        for day_offset, archive_name in enumerate(ARCHIVES):
            landed_at = DELIVERY_TIME + timedelta(day_offset)
            landing.receive(raw_tables[archive_name])
            raw_layer.load(landing, CSV_SOURCES, landed_at)
            yield landed_at.date()


def raw_layer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the sixteen raw tables, load the delivery into them, and return a load summary.

    The summary has one row per table, with counts of files, failed files, invalid lines and loaded rows.
    """
    raw_layer = RawLayer(new_folder(spark, "raw"))
    raw_layer.create_tables(CSV_SOURCES, payment_history=PAYMENT_HISTORY)
    with _temp_landing_zone(spark, data_dir, CSV_SOURCES) as landing:
        raw_layer.load(landing, CSV_SOURCES, DELIVERY_TIME)
    return raw_layer.summary(
        [*(source.name for source in CSV_SOURCES), "payment_history"]
    )


def delivery_load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three daily deliveries and return each file's status: loaded, failed or skipped.

    A file is skipped only if the same path and content were loaded on an earlier day.
    """
    raw_layer = RawLayer(new_folder(spark, "raw"))
    list(_run_daily_loads(RawTables(spark, data_dir), raw_layer))
    return raw_layer.files().select(
        "delivery", "file_path", "source", "status", "rows_loaded", "bad_lines"
    )


def delivery_raw_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge three daily deliveries into the raw tables and return change counts per delivery and table.

    Payments are deleted only on the day a full payment snapshot is completed.
    """
    raw_tables = RawTables(spark, data_dir)
    raw_layer = RawLayer(new_folder(spark, "raw"))
    merged_tables = MergedTables(raw_layer, raw_tables)
    for load_date in _run_daily_loads(raw_tables, raw_layer):
        merged_tables.catch_up(load_date)
    return merged_tables.tallies().selectExpr("load AS delivery", "* EXCEPT (load)")


def landing_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each file in the landing zone with its source, size in bytes and line count.

    Use this to detect missing or truncated files before loading.
    """
    with _temp_landing_zone(spark, data_dir) as landing:
        return new_table(spark, "listing").replace(landing.listing())


def review_csv_load_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load reviews from files with no invalid lines, including the source file path.

    Files have a header and no quoting. Failed files are logged in the ledger and their invalid lines quarantined.
    """
    return _load_source(spark, data_dir, REVIEW).select(
        "file_path", *REVIEW.schema.names
    )


def dvd_csv_load_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load DVDs from files with no invalid lines, including the source file path.

    Fields may be enclosed in double quotes, since titles contain commas and quotes.
    """
    return _load_source(spark, data_dir, DVD).select("file_path", *DVD.schema.names)


def rental_csv_load_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid rental lines, even from files that contain invalid lines.

    Invalid lines, including headers, are quarantined so that one malformed line doesn't block the daily load.
    """
    return _load_source(spark, data_dir, RENTAL).select(*RENTAL.schema.names)


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines from all lenient sources, with their file path and rejection reason.

    The report is intended to be sent upstream for correction.
    """
    lines_df = read_archived_lines(RawTables(spark, data_dir)["landing_lines"])
    validated_df = validate_lines(
        lines_df, [source for source in CSV_SOURCES if source.format == LENIENT]
    )
    quarantine = PartitionedTable(new_folder(spark, "quarantine"), "source")
    return quarantine.replace_partitions(bad_lines(validated_df))


def csv_failed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that a strict or quoted load would reject, with the first invalid line of each.

    ``good_lines`` counts the valid lines blocked by the failure.
    """
    lines_df = read_archived_lines(RawTables(spark, data_dir)["landing_lines"])
    sources = [source for source in CSV_SOURCES if source.format.whole_files]
    with checked_delivery(lines_df, sources) as delivery:
        return new_table(spark, "failed_files").replace(delivery.failed_files())


def lake_export_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each table in ``EXPORT_LIST`` to the data lake as CSV and return its status and record count.

    ``payment_history`` has no Parquet table, demonstrating that one failed export doesn't affect the others.
    """
    return export_tables(
        RawTables(spark, data_dir), EXPORT_LIST, new_folder(spark, "lake")
    )


def review_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the reviews as CSV and read them back.

    The round trip preserves quotes, commas and line breaks. The only change is that empty comments become null.
    """
    reviews_df = RawTables(spark, data_dir)["dvdreview"]
    folder = new_folder(spark, "lake")
    write_csv(reviews_df, folder)
    return read_csv(folder, reviews_df.schema)


def person_name_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the person files to a new folder, removing apostrophes from last names.

    Source files are not modified, and files with invalid lines are skipped.
    """
    target = Landing(new_folder(spark, "cleaned"))
    with _temp_landing_zone(spark, data_dir, [PERSON]) as landing:
        return clean_column(landing, PERSON, "personlastname", "'", target)
