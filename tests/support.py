"""Shared test helpers."""

from collections import Counter, defaultdict
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path
from unittest import mock

import duckdb
import pytest
from pyspark.sql import DataFrameWriter

from reelmart.mart.sources import PARQUET_SCHEMAS
from reelmart.operators import joins
from reelmart.operators.literals import create_small_df
from reelmart.sources.location import Location
from tests import awkward_tables

# Disable broadcast joins so small test tables exercise the same code paths as large ones.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

ARCHIVE_SCHEMA = "file_path string, line_no bigint, line_text string"

SPARK_TYPES = {"varchar": "string", "timestamp": "timestamp_ntz", "integer": "int"}


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopped_at(table):
    """Inject a failure between a table's data write and its commit, and assert that the block raises it."""
    write_text = Location.write_text

    def write_or_fail(location, text):
        if table in location.path:
            raise Stopped
        write_text(location, text)

    with mock.patch.object(Location, "write_text", write_or_fail), pytest.raises(
        Exception
    ) as exc_info:
        yield
    assert "Stopped" in exc_info.exconly()


@dataclass
class Dataset:
    """A directory of raw tables and the Spark session configuration for jobs that read it."""

    folder: Path
    session_settings: dict = field(default_factory=dict)

    @cached_property
    def duck(self):
        connection = duckdb.connect()
        for table_path in self.folder.glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return connection

    def fetch(self, sql):
        return self.duck.sql(sql).fetchall()

    def read(self, table, *columns):
        return self.fetch(f"SELECT {', '.join(columns)} FROM {table}")

    def run(self, spark, job):
        """Run the job in a new session and return its DataFrame and its rows as tuples."""
        session = spark.newSession()
        for key, value in self.session_settings.items():
            session.conf.set(key, value)
        result_df = job(session, str(self.folder))
        return result_df, collect_rows(result_df)

    def assert_matches(self, job_result, sql):
        """Assert that the result of ``run`` matches a DuckDB query's column names, types and rows."""
        result_df, rows = job_result
        expected = self.duck.sql(sql)
        duckdb_types = [str(dtype).lower() for dtype in expected.types]
        assert result_df.columns == expected.columns
        assert [dtype for _, dtype in result_df.dtypes] == [
            SPARK_TYPES.get(dtype, dtype) for dtype in duckdb_types
        ]
        assert_same_rows(rows, expected.fetchall())


def create_raw_table(spark, table_name, *rows):
    """Create a raw table DataFrame from dictionaries, filling missing columns with null."""
    schema = PARQUET_SCHEMAS[table_name].toNullable()
    return create_small_df(
        spark, [[row.get(column) for column in schema.names] for row in rows], schema
    )


def write_raw_tables(folder, **tables):
    """Write raw tables from dictionaries. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(exist_ok=True)
    columns_by_table = {table: PARQUET_SCHEMAS[table].names for table in tables}
    rows_by_table = {
        table: [tuple(map(row.get, columns_by_table[table])) for row in rows]
        for table, rows in tables.items()
    }
    awkward_tables.write(folder, rows_by_table)
    return Dataset(folder)


def create_archive_df(spark, files):
    """Create a delivery DataFrame with one row per line from a mapping of file paths to contents."""
    lines = [
        (path, *line)
        for path, text in files.items()
        for line in enumerate(text.splitlines(), start=1)
    ]
    return create_small_df(spark, lines, ARCHIVE_SCHEMA)


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual, expected):
    """Assert multiset equality, rounding floats to nine decimal places. Either side may be a DataFrame."""

    def to_multiset(rows):
        rows = collect_rows(rows) if hasattr(rows, "collect") else rows
        return Counter(
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in rows
        )

    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    unexpected = list((actual_counts - expected_counts).items())[:5]
    missing = list((expected_counts - actual_counts).items())[:5]
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected}\nmissing: {missing}"


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans():
    """Capture the physical plan of every Parquet write in the block, grouped by Spark session."""
    plans_by_session = defaultdict(list)
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans_by_session[writer._df.sparkSession].append(get_physical_plan(writer._df))
        return original_parquet(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", record_plan_and_write):
        yield plans_by_session


@contextmanager
def salted_copies():
    """Capture the number of dimension rows added by salting for each lookup join in the block."""
    added_row_counts = []
    with_every_salt = joins._with_every_salt

    def salt_and_count(dimension_df, salts):
        salted_df = with_every_salt(dimension_df, salts)
        added_row_counts.append(salted_df.filter("_salt > 0").count())
        return salted_df

    with mock.patch.object(joins, "_with_every_salt", salt_and_count):
        yield added_row_counts


def write_files(root, files):
    """Write text files under ``root`` from a mapping of relative paths to contents."""
    for relative_path, content in files.items():
        path = Path(root) / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())
