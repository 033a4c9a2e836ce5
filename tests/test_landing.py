"""Test that the landing zone ingests data files regardless of name. Malformed lines are synthetic."""

import random
from datetime import datetime
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from reelmart.mart.sources import GENRE, RENTAL
from reelmart.operators.literals import create_small_df
from reelmart.plans.raw_layer import RawLayer
from reelmart.sources import drop_folder
from reelmart.sources.csv_lines import checked_delivery, deduplicate_by_delivery_order
from reelmart.sources.landing import Landing, read_archived_lines
from reelmart.sources.location import Location
from reelmart.streaming.arrivals import catch_up
from reelmart.streaming.ingest import FileIngest
from tests.support import (
    ARCHIVE_SCHEMA,
    create_archive_df,
    assert_same_rows,
    collect_rows,
    settings,
    write_files,
)

NOON = datetime(2023, 8, 1, 12)

EDGE_CASE_FILES = {
    "rental/_late.csv": "1,1,1,,,\n",
    "rental/.x.csv": "2,1,1,,,\n",
    "rental/r.csv": "3,1,1,,,\n",
    "rental/r.csv.part-1": "4,1,1,,,\n\n",
    "rental/_day=2/é +%41[1]*.csv": "\ufeff5,1,1,,,\n6,1,1,,,\n",
    "genre/g.csv": "id,name\n1,a\n",
    "genre/g.csv.part-1": "\ufeff\n2,b\n",
}


@pytest.mark.parametrize("sent_as", ["archive", "plain files"])
def test_files_with_special_names_or_bom_are_listed_loaded_and_streamed(
    spark, folder, sent_as
):
    landing = Landing(folder / "zone")
    raw = RawLayer(folder / "raw")
    if sent_as == "archive":
        landing.receive(create_archive_df(spark, EDGE_CASE_FILES))
    else:
        ignored_paths = (
            "rental/_SUCCESS",
            "rental/.r.csv.crc",
            "rental/a.csv._COPYING_",
            "rental/_temporary/0/p",
        )
        write_files(
            landing.root.path,
            EDGE_CASE_FILES | dict.fromkeys(ignored_paths, "9,1,1,,,\n"),
        )
    expected_listing = [
        (path, path.split("/")[0], len(text.encode()), text.count("\n"))
        for path, text in EDGE_CASE_FILES.items()
    ]
    assert_same_rows(landing.listing(), expected_listing)

    raw.load(landing, [RENTAL, GENRE], NOON)
    stream = FileIngest(folder / "stream", RENTAL)
    catch_up(stream.writer(landing, max_bytes=30))
    assert len(stream.table.runs()) > 1
    assert_same_rows(raw.rows("genre").select("genreid"), [(1,), (2,)])
    expected_rejects = [
        ("rental", "rental/_day=2/é +%41[1]*.csv", "\ufeff5,1,1,,,", "bad_value")
    ]
    for loaded_df, quarantine_df in (
        (raw.rows("rental"), raw.quarantined()),
        (stream.read(), stream.quarantine.read()),
    ):
        assert_same_rows(loaded_df.select("rentalid"), [(1,), (2,), (3,), (4,), (6,)])
        assert_same_rows(quarantine_df, expected_rejects)


def test_archive_extraction_preserves_lines_and_prevents_path_traversal(spark, folder):
    lines = [f"é {i}" if i % 9 else "" for i in range(5000)]
    rows = [
        ("a/../../b c%.csv", line_no, line)
        for line_no, line in enumerate(lines, start=1)
    ]
    random.Random(0).shuffle(rows)
    landing = Landing.from_archive(
        create_small_df(spark, rows, ARCHIVE_SCHEMA), folder / "zone"
    )
    (part_file,) = Path(folder.path).rglob("part-*.txt")
    assert part_file.read_text() == "".join(f"{line}\n" for line in lines)
    assert (
        folder.names() == ["zone"]
        and landing.listing().first().file_path == "a/../../b c%.csv"
    )


def test_large_file_is_split_into_parts_but_loaded_as_one_file(spark, folder):
    text = "\n\nid,name\n" + "".join(f"{i % 10},name {i}\n" for i in range(1200))
    landing = Landing(folder / "zone")
    raw = RawLayer(folder / "raw")
    landing.receive(
        create_archive_df(spark, {"genre/long.csv": text}), lines_per_piece=100
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        listing = collect_rows(landing.listing())
        raw.load(landing, [GENRE], NOON)
        raw.load(landing, [GENRE], NOON)
    assert len(list(Path(landing.root.path).rglob("part-*.txt"))) == 13
    assert listing == [("genre/long.csv", "genre", len(text), 1203)]
    assert collect_rows(raw.summary(["genre"])) == [("genre", 1, 0, 0, 1200)]
    latest_df = deduplicate_by_delivery_order(raw.rows("genre"), "genreid").drop(
        "loaded_at"
    )
    assert_same_rows(
        latest_df, [(genre_id, f"name {1190 + genre_id}") for genre_id in range(10)]
    )


def test_checksum_depends_on_line_order_but_not_part_boundaries(spark, folder):
    line_numbers_by_file = {
        "dense": [1, 2, 3, 4],
        "gaps": [1, 5, 6, 90],
        "swapped": [2, 1, 4, 3],
    }
    rows = [
        (path, *line)
        for path, line_numbers in line_numbers_by_file.items()
        for line in zip(line_numbers, "abba", strict=True)
    ]
    landing = Landing(folder)
    landing.receive(create_small_df(spark, rows, ARCHIVE_SCHEMA), lines_per_piece=3)
    checksums = dict(landing.contents(1).collect())
    assert checksums["dense"] == checksums["gaps"] != checksums["swapped"]


def test_plain_file_is_reingested_only_when_modified(folder):
    landing = Landing(folder)
    write_files(folder.path, {"genre/a.csv": "old\n", "genre/b.csv": "b\n"})
    assert landing.deliveries() == landing.deliveries() == [1]
    write_files(folder.path, {"genre/a.csv": "newer\n"})
    assert_same_rows(landing.lines().select("line_text"), [("newer",), ("b",)])
    assert_same_rows(landing.contents(2).select("file_path"), [("genre/a.csv",)])


@pytest.mark.parametrize("split_bytes", [1, 7])
def test_input_splits_read_each_line_exactly_once(folder, split_bytes):
    write_files(
        folder.path,
        {
            "a/b.csv": "one\r\n\ntwo é\nsixsix\n" + "x" * 30 + "\nlast",
            "a/empty.csv": "",
        },
    )
    lines_df = drop_folder.read_lines(
        folder, drop_folder.list_files(folder, ["a"]), split_bytes
    )
    assert [row.line_text for row in sorted(lines_df.collect())] == [
        "one",
        "",
        "two é",
        "sixsix",
        "x" * 30,
        "last",
    ]


def test_load_avoids_per_file_renames_and_driver_collects(spark, folder):
    column_exprs = (
        "'genre/' || id div 2 AS file_path",
        "id % 2 + 1 AS line_no",
        "'x' AS line_text",
    )
    archive_df = spark.range(4000).selectExpr(*column_exprs)
    raw = RawLayer(folder / "raw")
    original_collect = DataFrame.collect
    collect_results = []

    def spy_on_collect(df):
        collect_results.append(original_collect(df))
        return collect_results[-1]

    with (
        mock.patch.object(
            Location, "move_to", autospec=True, side_effect=Location.move_to
        ) as mock_move,
        mock.patch.object(DataFrame, "collect", spy_on_collect),
    ):
        raw.load(Landing.from_archive(archive_df, folder / "zone"), [GENRE], NOON)
    assert mock_move.call_count <= 4 and sum(map(len, collect_results)) == 1
    assert raw.files().filter("status = 'failed'").count() == 2000


def test_failed_file_line_counts_exclude_empty_lines(spark):
    archive_df = create_archive_df(
        spark,
        {"genre/a.csv": "\nid,name\n1,a\n\n\n\nx,b\n", "genre/fine.csv": "h\n1,a\n"},
    )
    with checked_delivery(read_archived_lines(archive_df), [GENRE]) as delivery:
        assert collect_rows(delivery.failed_files()) == [
            ("genre", "genre/a.csv", 1, 1, 7, "bad_value")
        ]
