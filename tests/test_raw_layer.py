"""Test idempotent loading of landing zone files. Malformed lines are synthetic."""

from datetime import datetime

import pytest

from reelmart.mart.sources import GENRE, STATE
from reelmart.plans.raw_layer import RawLayer
from reelmart.sources.landing import Landing
from tests.support import create_archive_df, assert_same_rows, stopped_at, write_files

NOON = datetime(2023, 8, 1, 12)


@pytest.fixture
def landing(folder):
    write_files(
        (folder / "landing").path,
        {
            "genre/good.csv": "\nid,name\r\n1,Drama\r\n2,Comedy",
            "genre/bad.csv": "id,name\n3,Noir\n4,a,b\n",
            "genre/_SUCCESS": "marker",
            "state/all.csv": "id,name\n1,North\n",
            "other/notes.txt": "ignored\n",
        },
    )
    return Landing(folder / "landing")


def test_malformed_line_rejects_whole_file_if_strict_and_only_line_if_lenient(
    folder, landing, caplog
):
    raw = RawLayer(folder / "raw")
    raw.load(landing, [GENRE, STATE], NOON)
    assert_same_rows(
        raw.rows("genre").select("genreid", "genrename"), [(1, "Drama"), (2, "Comedy")]
    )
    assert_same_rows(
        raw.summary(["genre", "state"]), [("genre", 2, 1, 1, 2), ("state", 1, 0, 1, 1)]
    )
    assert_same_rows(
        raw.quarantined(),
        [
            ("genre", "genre/bad.csv", "4,a,b", "field_count"),
            ("state", "state/all.csv", "id,name", "bad_value"),
        ],
    )
    assert_same_rows(
        raw.files().filter("status = 'failed'").select("file_path"),
        [("genre/bad.csv",)],
    )
    assert "1 files of delivery 1 failed" in caplog.text


def test_skips_only_files_already_loaded_with_same_path_and_content(spark, folder):
    raw = RawLayer(folder / "raw")
    landing_zone = Landing(folder / "zone")
    valid = "h\n1,a\n2,b\n"
    reordered = "h\n2,b\n1,a\n"
    malformed = "h\n1,a\nx\n"
    deliveries = [
        {"a": valid, "b": malformed},
        {"a": reordered, "b": malformed, "c": valid},
        {"a": valid, "b": valid},
    ]
    for files in deliveries:
        landing_zone.receive(
            create_archive_df(
                spark, {f"genre/{name}": text for name, text in files.items()}
            )
        )
    raw.load(landing_zone, [GENRE], NOON)
    raw.load(
        Landing.from_archive(
            create_archive_df(spark, {"genre/c": valid, "genre/d": "h"})
        ),
        [GENRE],
        NOON,
    )
    assert_same_rows(
        raw.files().select("load", "file_path", "status", "rows_loaded", "bad_lines"),
        [
            (1, "genre/a", "loaded", 2, 0),
            (1, "genre/b", "failed", 0, 1),
            (2, "genre/a", "loaded", 2, 0),
            (2, "genre/b", "failed", 0, 1),
            (2, "genre/c", "loaded", 2, 0),
            (3, "genre/a", "skipped", 0, 0),
            (3, "genre/b", "loaded", 2, 0),
            (4, "genre/c", "skipped", 0, 0),
            (4, "genre/d", "loaded", 0, 0),
        ],
    )
    assert raw.rows("genre").count() == 8


def test_rerun_loads_only_new_files(folder, landing):
    raw = RawLayer(folder / "raw")
    raw.load(landing, [GENRE, STATE], NOON)
    raw.create_tables([GENRE, STATE])
    raw.load(landing, [GENRE, STATE], NOON)
    write_files(landing.root.path, {"state/more.csv": "1,North\n"})
    raw.load(landing, [GENRE, STATE], NOON)
    assert_same_rows(
        raw.summary(["genre", "state"]), [("genre", 2, 1, 1, 2), ("state", 2, 0, 1, 2)]
    )
    assert raw.quarantined().count() == 2


def test_interrupted_load_exposes_no_rows_and_retry_adds_no_duplicates(folder, landing):
    raw = RawLayer(folder / "raw")
    with stopped_at("loaded_files"):
        raw.load(landing, [GENRE, STATE], NOON)
    assert raw.rows("genre").isEmpty() and raw.quarantined().isEmpty()
    raw.load(landing, [STATE], NOON)
    assert raw.rows("genre").isEmpty()
    raw.load(landing, [GENRE, STATE], NOON)
    assert_same_rows(
        raw.summary(["genre", "state"]), [("genre", 2, 1, 1, 2), ("state", 1, 0, 1, 1)]
    )
    assert raw.quarantined().count() == 2
