"""Tests that dropping documents avoids unnecessary text shuffles and sorts, with the same result for every plan."""

import pytest

from reelmart.llm.exact_dedup import drop_exact_duplicates
from reelmart.llm.simhash import drop_near_duplicates
from reelmart.sources.workspace import materialize
from tests.llm.corpus import documents, generate_text
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    get_physical_plan,
    settings,
)

RETAINED_ROWS = [
    (1, generate_text("one", 6)),
    (2, generate_text("two", 6)),
    (None, generate_text("nameless", 6)),
    (5, None),
]
DUPLICATE_ROWS = [
    (3, generate_text("one", 6)),
    (None, generate_text("two", 6)),
    (6, ""),
]

parametrize_dedup_functions = pytest.mark.parametrize(
    "drop", [drop_exact_duplicates, drop_near_duplicates]
)


@parametrize_dedup_functions
def test_avoids_shuffle_and_sort_with_few_duplicates_and_no_identical_rows(spark, drop):
    result_df = drop(
        materialize(documents(spark, RETAINED_ROWS + DUPLICATE_ROWS), "documents")
    )
    assert "Sort" not in get_physical_plan(
        result_df
    ) and "hashpartitioning" not in get_physical_plan(result_df)
    assert_same_rows(result_df.select("doc_id", "text"), RETAINED_ROWS)


@parametrize_dedup_functions
@pytest.mark.parametrize("times", [1, 3])
def test_uses_window_only_when_identical_rows_exist(spark, drop, times):
    with settings(spark, NO_BROADCAST_CONF):
        result_df = drop(documents(spark, (RETAINED_ROWS + DUPLICATE_ROWS) * times))
        assert ("Window" in get_physical_plan(result_df)) == (times > 1)
        assert_same_rows(result_df.select("doc_id", "text"), RETAINED_ROWS)
