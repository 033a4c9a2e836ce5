"""Lossless CSV export of tables to a data lake."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from reelmart.operators.literals import create_small_df
from reelmart.session import run_concurrently
from reelmart.sources.csv_lines import CsvFormat
from reelmart.sources.location import Location

# Multiline CSV files aren't splittable on read, so cap the number of records per file.
RECORDS_PER_FILE = 1_000_000
# Matches everything a completed or interrupted export can leave in its folder.
EXPORT_FILE_PATTERN = r"_temporary|\.?(_SUCCESS|part-\d+-.+\.csv)(\.\w+)*"

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "multiLine": True,
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def landing_options(file_format: CsvFormat) -> dict:
    """Return CSV options for writing rows from landed files back in their original format."""
    # Spark's writer always uses a quote character. A carriage return is a safe placeholder
    # because no landed field can contain one.
    quote = '"' if file_format.quoted else "\r"
    return LOSSLESS_CSV_OPTIONS | {
        "header": file_format.header,
        "multiLine": False,
        "quote": quote,
        "escape": quote,
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    }


def write_csv(
    df: DataFrame, folder: Location, options: Mapping = LOSSLESS_CSV_OPTIONS
) -> None:
    """Write a DataFrame as CSV, by default with a header in each file and nulls as empty fields.

    An existing export is replaced only after the new one completes, and is archived in the sibling
    ``_superseded`` folder. Raises ``FileExistsError`` if the folder contains anything but an export.
    """
    folder.require_only(EXPORT_FILE_PATTERN)
    writer = df.write.options(maxRecordsPerFile=RECORDS_PER_FILE, **options)
    if not folder.names():
        writer.csv(folder.path, mode="append")
        return
    parent, name = folder.split()
    with parent.replacements() as staging:
        writer.csv((staging / name).path)


def read_csv(
    folder: Location, schema: StructType, options: Mapping = LOSSLESS_CSV_OPTIONS
) -> DataFrame:
    """Read the output of ``write_csv``, treating empty fields as null and failing on malformed records."""
    return (
        folder.spark.read.schema(schema)
        .options(**options)
        .csv(folder.path, mode="FAILFAST")
    )


def export_tables(
    tables: Mapping[str, DataFrame], table_names: Sequence[str], lake: Location
) -> DataFrame:
    """Export each named table to its own folder. A failed export doesn't stop the others.

    Returns ``table_name``, ``status``, the ``row_count`` read back from the files, and ``error``.
    Spark commits a job's output only when all its tasks succeed, so a failed write leaves no
    partial files and any previous export of that table is unchanged.
    """

    def export_table(name: str) -> tuple[str, str, int | None, str | None]:
        try:
            df = tables[name]
            write_csv(df, lake / name)
            return name, "ok", read_csv(lake / name, df.schema).count(), None
        except Exception as error:
            return (
                name,
                "failed",
                None,
                f"{type(error).__name__}: {error}".splitlines()[0],
            )

    results = run_concurrently(
        lake.spark, {name: partial(export_table, name) for name in table_names}
    )
    schema = "table_name string, status string, row_count bigint, error string"
    return create_small_df(lake.spark, list(results.values()), schema)
