"""Tests for reading and writing CSV. All malformed lines are synthetic."""

import csv
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.mart.sources import PERSON
from reelmart.operators.literals import create_small_df
from reelmart.plans.cleaning import clean_column
from reelmart.sources.csv_export import export_tables, read_csv, write_csv
from reelmart.sources.csv_lines import (
    LENIENT,
    QUOTED,
    CsvSource,
    validate_lines,
    parse_valid_lines,
)
from reelmart.sources.landing import Landing
from reelmart.sources.workspace import new_folder
from tests.support import assert_same_rows, collect_rows, write_files

SPECIAL_TEXT = st.text(alphabet='a ,"\\\t#é😀\r\n', max_size=8)


def parse_csv_lines(spark, lines, schema, file_format=LENIENT):
    """Return the parsed values or rejection reason for each line."""
    source = CsvSource("s", StructType.fromDDL(schema), file_format)
    rows = [("s/file.csv", position, line) for position, line in enumerate(lines)]
    lines_df = create_small_df(
        spark, rows, "file_path string, line_position bigint, line_text string"
    )
    validated_df = validate_lines(lines_df, [source])
    results = {row.line_position: row.reason for row in validated_df.collect()}
    results |= {
        row[-1]: row[:-2]
        for row in collect_rows(parse_valid_lines(validated_df, source))
    }
    return [results[position] for position in range(len(lines))]


def test_reports_first_applicable_rejection_reason(spark):
    cases = {
        '1,"x"': (1, '"x"'),
        "1, x ": (1, " x "),
        "1,": (1, None),
        "": None,
        " ": "field_count",
        '2,"a,b"': "field_count",
        "id,name": "bad_value",
        '"1",x': "bad_value",
        ",y": "missing_required",
    }
    assert parse_csv_lines(
        spark, list(cases), "id bigint not null, name string"
    ) == list(cases.values())


def test_quoted_fields(spark):
    cases = {
        '"1","a,""b"""': (1, 'a,"b"'),
        '1,""': (1, None),
        '1,a"b\\': (1, 'a"b\\'),
        '1, "a"': (1, ' "a"'),
        '1,"' + '"",' * 50_000 + '"': (1, '",' * 50_000),
        '1,"a': "bad_quote",
        '1,"a"b': "bad_quote",
        '1,"a""': "bad_quote",
        '1,"a",': "field_count",
        '"",a': "missing_required",
    }
    assert parse_csv_lines(
        spark, list(cases), "id bigint not null, name string", QUOTED
    ) == [*cases.values()]


def test_accepts_only_integers_in_bigint_range(spark):
    boundary_values = {
        2**63 + sign * step * 10**power
        for power in range(20)
        for step in range(10)
        for sign in (1, -1)
    }
    numbers = sorted(boundary_values | {-number for number in boundary_values} | {0})
    lines = [f"{number:0{width}}" for number in numbers for width in (1, 30)]
    expected = [
        (int(line),) if -(2**63) <= int(line) < 2**63 else "bad_value" for line in lines
    ]
    assert parse_csv_lines(spark, lines, "number bigint") == expected


def test_accepts_only_valid_timestamps(spark):
    dates = [f"{year:04}-02-29" for year in range(10_000)]
    for year in (2023, 2024):
        dates += [
            f"{year}-{month:02}-{day:02}" for month in range(14) for day in range(33)
        ]
    lines = [f"{day} 00:00:00" for day in dates]
    lines += [f"2023-01-01 {n:02}:00:00" for n in range(62)]
    lines += [f"2023-01-01 00:{n:02}:{n:02}" for n in range(62)]

    def get_expected_result(line):
        try:
            return (datetime.strptime(line, "%Y-%m-%d %H:%M:%S"),)
        except ValueError:
            return "bad_value"

    assert parse_csv_lines(spark, lines, "moment timestamp_ntz") == [
        get_expected_result(line) for line in lines
    ]


def test_enforces_decimal_precision_and_scale(spark):
    valid_lines = ["9999999999.99", "-0.5", "20"]
    invalid_lines = ["10000000000", "1.234", "1.", ".5", "+1", "1e2"]
    expected = [(Decimal(line),) for line in valid_lines] + ["bad_value"] * len(
        invalid_lines
    )
    assert (
        parse_csv_lines(spark, valid_lines + invalid_lines, "amount decimal(12,2)")
        == expected
    )


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.tuples(SPECIAL_TEXT, SPECIAL_TEXT), min_size=60, max_size=120))
def test_export_round_trips_special_characters(spark, rows):
    df = create_small_df(spark, rows, "one string, other string")
    folder = new_folder(spark, "export")
    write_csv(df, folder)
    assert_same_rows(
        read_csv(folder, df.schema), [[text or None for text in row] for row in rows]
    )
    exported_rows = []
    for path in Path(folder.path).glob("part-*"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *data_rows = csv.reader(file)
        assert header == df.columns
        exported_rows += data_rows
    assert_same_rows(exported_rows, rows)


def test_failed_export_leaves_no_data_and_rerun_overwrites(spark, folder):
    tables = {
        "broken": spark.range(100).select(F.expr("1 div (id - 99)").alias("n")),
        "fine": spark.range(5).withColumn("day", F.lit(date(2023, 1, 1))),
    }
    for _ in range(2):
        export_results = collect_rows(
            export_tables(tables, ["broken", "absent", "fine"], folder)
        )
        assert [row[:3] for row in export_results] == [
            ("broken", "failed", None),
            ("absent", "failed", None),
            ("fine", "ok", 5),
        ]
        assert not (folder / "broken").names("part-")


def test_clean_column_is_idempotent_and_preserves_input(folder):
    content = "header\n1,D'Arcy,O'Neil,\"q\",1980-02-05 00:00:00\n2, a\\ ,'',,\n3,\"x,O’Hara \"',\0#,\n"
    write_files(folder.path, {"in/movieperson/people.csv": content})
    original, cleaned_once, cleaned_twice = (
        Landing(folder / name) for name in ("in", "once", "twice")
    )
    expected = [
        (1, "D'Arcy", "ONeil", '"q"', datetime(1980, 2, 5)),
        (2, " a\\ ", None, None, None),
        (3, '"x', 'O’Hara "', "\0#", None),
    ]
    assert_same_rows(
        clean_column(original, PERSON, "personlastname", "'", cleaned_once), expected
    )
    assert_same_rows(
        clean_column(cleaned_once, PERSON, "personlastname", "'", cleaned_twice),
        expected,
    )
    with pytest.raises(FileExistsError):
        clean_column(original, PERSON, "personlastname", "'", original)
    assert (folder / "in/movieperson/people.csv").read_text() == content
