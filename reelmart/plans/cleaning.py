"""Column cleaning for landing zone files, with the output written to new files."""

from pyspark.sql import DataFrame

from reelmart.functions.text import empty_to_null, remove_chars
from reelmart.sources.csv_export import landing_options, read_csv, write_csv
from reelmart.sources.csv_lines import LINEAGE_COLUMNS, CsvSource, checked_delivery
from reelmart.sources.landing import Landing


def clean_column(
    landing: Landing,
    source: CsvSource,
    column: str,
    chars_to_remove: str,
    target: Landing,
) -> DataFrame:
    """Copy a source's valid rows to another landing zone, removing the given characters from a column.

    Values left empty become null. The output keeps the source's format, so it can be loaded or
    cleaned again like the original files. Returns the data read back from the new files.
    """
    if (target.root / source.name).exists():
        raise FileExistsError(
            f"{(target.root / source.name).path} would be overwritten"
        )
    options = landing_options(source.format)
    with checked_delivery(landing.lines(), [source]) as delivery:
        valid_df = delivery.accepted(source).drop(*LINEAGE_COLUMNS)
        cleaned_df = valid_df.withColumn(
            column, empty_to_null(remove_chars(column, chars_to_remove))
        )
        write_csv(cleaned_df, target.root / source.name, options)
    return read_csv(target.root / source.name, source.schema, options)
