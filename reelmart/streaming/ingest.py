"""Streaming ingestion of CSV files from the landing zone."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from reelmart.operators.incremental import flag_new_rows
from reelmart.operators.literals import create_empty_df
from reelmart.session import cached
from reelmart.sources.csv_lines import (
    LENIENT,
    CsvSource,
    bad_lines,
    parse_valid_lines,
    validate_lines,
)
from reelmart.sources.landing import Landing
from reelmart.sources.location import Location
from reelmart.sources.tables import AppendTable
from reelmart.streaming.arrivals import BATCH_BYTES, for_each_batch
from reelmart.streaming.id_ranges import IdRanges


class FileIngest:
    """Ingests a lenient CSV source, deduplicating valid rows and quarantining invalid lines."""

    def __init__(self, folder: Location, source: CsvSource):
        """The source's first field must be a non-nullable ID, which is used for range partitioning."""
        if source.format != LENIENT:
            raise ValueError(
                f"{source.name} has rules about whole files; load it as a raw table"
            )
        self.folder = folder
        self.source = source
        self.table = AppendTable(folder / source.name, partition_by="id_range")
        self.quarantine = AppendTable(folder / "quarantine")

    def writer(
        self, landing: Landing, max_bytes: int = BATCH_BYTES
    ) -> DataStreamWriter:
        """Return a stream writer that calls ``apply`` on each micro-batch of the source's lines."""
        return for_each_batch(
            landing.arriving_lines(self.source.name, max_bytes), self.apply, self.folder
        )

    def apply(self, lines_df: DataFrame, batch_id: int) -> None:
        """Validate a micro-batch of lines and append the rows that have not been ingested yet."""
        with cached(validate_lines(lines_df, [self.source])) as validated_df:
            self.quarantine.append(bad_lines(validated_df), batch_id)
            columns = self.source.schema.names
            valid_df = parse_valid_lines(validated_df, self.source)
            ranges = IdRanges.of_table(self.table, valid_df, columns[0])
            deduplicated_df = valid_df.select(
                *columns, ranges.of(columns[0])
            ).distinct()
            if self.table.runs():
                flagged_df = flag_new_rows(
                    deduplicated_df, self.table.read(), columns, "id_range"
                )
                deduplicated_df = flagged_df.filter("unseen").drop("unseen")
            self.table.append(deduplicated_df, batch_id, ranges.notes())

    def read(self) -> DataFrame:
        """Return the ingested rows, or an empty DataFrame if nothing has been ingested yet."""
        if not self.table.runs():
            return create_empty_df(self.folder.spark, self.source.schema)
        return self.table.read().drop("id_range")
