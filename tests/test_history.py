"""Tests for SCD Type 2 tables: merges, idempotency, failure recovery and snapshot validation."""

from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.operators.history import ScdConfig
from reelmart.operators.literals import create_small_df
from reelmart.plans.history import HistoryTable, SnapshotRejectedError
from reelmart.sources.workspace import new_folder
from tests.support import assert_same_rows, stopped_at

TRACKING = ScdConfig(keys=("id",), copied_at="at", tracked=("email",))
DAYS = [datetime(2023, 1, day) for day in range(1, 7)]

FIRST = [
    (1, "a", 1, DAYS[1]),
    (2, None, 1, DAYS[1]),
    (3, "c", 1, DAYS[1]),
    (4, "d", 1, DAYS[1]),
]
SECOND_SNAPSHOT = [
    (1, "A", 2, DAYS[3]),
    (2, "", 1, DAYS[3]),
    (3, "c", 2, DAYS[3]),
    (5, "e", 1, DAYS[3]),
]
EXPECTED_HISTORY = [
    (1, "a", 1, DAYS[1], DAYS[3]),
    (1, "A", 2, DAYS[3], None),
    (2, None, 1, DAYS[1], DAYS[3]),
    (2, "", 1, DAYS[3], None),
    (3, "c", 1, DAYS[1], None),
    (4, "d", 1, DAYS[1], None),
    (5, "e", 1, DAYS[3], None),
]


def copies(spark, rows):
    return create_small_df(
        spark, rows, "id bigint, email string, plan bigint, at timestamp_ntz"
    )


def stored(history):
    return history.read().drop("version_id")


@pytest.fixture(scope="module")
def history(spark):
    history = HistoryTable(new_folder(spark, "history"), TRACKING)
    history.merge(copies(spark, FIRST))
    history.merge(copies(spark, SECOND_SNAPSHOT * 2))
    return history


def test_versions_only_tracked_changes_and_keeps_missing_keys_current(history):
    assert_same_rows(stored(history), EXPECTED_HISTORY)
    assert history.read().select("version_id").distinct().count() == len(
        EXPECTED_HISTORY
    )


@pytest.mark.parametrize("rows", [FIRST, SECOND_SNAPSHOT, SECOND_SNAPSHOT[:1], []])
def test_merge_is_idempotent(spark, history, rows):
    history.merge(copies(spark, rows))
    assert_same_rows(stored(history), EXPECTED_HISTORY)


@pytest.mark.parametrize(
    "rows, complaint",
    [
        ([(9, "z", 1, DAYS[2])], "older"),
        ([(None, "z", 1, DAYS[4])], "no key"),
        ([(9, "z", 1, None)], "no time"),
        ([(9, "z", 1, DAYS[4]), (9, "z", None, DAYS[4])], "different rows"),
        ([(1, "other", 2, DAYS[3])], "different rows"),
    ],
)
def test_rejects_invalid_snapshot(spark, history, rows, complaint):
    with pytest.raises(SnapshotRejectedError, match=complaint):
        history.merge(copies(spark, rows))
    assert_same_rows(stored(history), EXPECTED_HISTORY)


def test_interrupted_merge_preserves_history_and_can_be_retried(spark, folder):
    history = HistoryTable(folder, TRACKING)
    history.merge(copies(spark, FIRST))
    with stopped_at("run=2"):
        history.merge(copies(spark, SECOND_SNAPSHOT))
    assert_same_rows(stored(history), [(*row, None) for row in FIRST])
    history.merge_newer(copies(spark, FIRST + SECOND_SNAPSHOT))
    assert_same_rows(stored(history), EXPECTED_HISTORY)
    assert history.table.superseded() == [f"{folder.path}/run=1/row_state=open"]


@settings(max_examples=4, deadline=None, database=None)
@given(
    st.dictionaries(
        st.tuples(st.sampled_from(DAYS), st.integers(0, 9)),
        st.tuples(st.sampled_from([None, "a", "b"]), st.integers(0, 2)),
        min_size=25,
    ),
    st.integers(0, 25),
)
def test_history_is_independent_of_batch_boundaries(
    spark, snapshot_records, split_index
):
    rows = [
        (key, *values, day) for (day, key), values in sorted(snapshot_records.items())
    ]
    history = HistoryTable(new_folder(spark, "history"), TRACKING)
    history.merge(copies(spark, rows[:split_index]))
    history.merge(copies(spark, rows[split_index:]))
    closed_versions, current_versions = [], {}
    for row in rows:
        key, email, _, day = row
        if key in current_versions and current_versions[key][1] != email:
            closed_versions.append((*current_versions.pop(key), day))
        current_versions.setdefault(key, row)
    assert_same_rows(
        stored(history),
        closed_versions + [(*row, None) for row in current_versions.values()],
    )
