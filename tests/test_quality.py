"""Test that each data quality check detects injected errors and accepts valid boundary values."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reelmart.mart.checks import staging_checks
from reelmart.operators import quality
from reelmart.operators.literals import create_small_df
from reelmart.operators.quality import (
    RowCheck,
    TableCheck,
    find_failing_rows,
    run_checks,
)
from tests.support import assert_same_rows, get_physical_plan, create_raw_table


@pytest.mark.parametrize(
    "rule, kind, failing, passing",
    [
        (lambda: quality.is_missing("v"), "string", [None], [""]),
        (lambda: quality.is_blank("v"), "string", ["", "  "], [None, "\t", " a"]),
        (lambda: quality.is_longer_than("v", 2), "string", ["ab "], [None, "😀😀"]),
        (lambda: quality.is_not_in("v", [20, 25]), "bigint", [30], [None, 20, 25]),
        (lambda: quality.is_out_of_range("v", 0, 5), "bigint", [-1, 6], [None, 0, 5]),
        (
            lambda: quality.is_out_of_range("v", 0, 5, inclusive=False),
            "bigint",
            [0, 5],
            [None, 1],
        ),
        (lambda: quality.has_negative(["v"]), "bigint", [-1], [None, 0]),
    ],
)
def test_row_rules(spark, rule, kind, failing, passing):
    df = create_small_df(spark, [(value,) for value in failing + passing], f"v {kind}")
    assert_same_rows(df.filter(rule()), [(value,) for value in failing])


def test_null_keys_are_not_reported_as_duplicates_or_orphans(spark):
    child_df = create_small_df(
        spark, [(1,), (1,), (2,), (None,), (None,)], "key bigint"
    )
    parent_df = create_small_df(spark, [(2,), (2,), (None,)], "id bigint")
    assert_same_rows(quality.find_duplicate_keys(child_df, ["key"]), [(1, 2)])
    assert_same_rows(
        quality.find_orphan_keys(child_df, "key", parent_df, "id"), [(1, 2)]
    )
    assert_same_rows(quality.find_unaccepted_values(child_df, "key", [1]), [(2, 1)])


def test_all_staging_checks_detect_invalid_data(spark):
    staging_tables = {
        "stg_dvd": create_raw_table(
            spark,
            "dvd",
            dict(dvdid=1, dvdtitle=" ", dvdquantityonhand=0),
            dict(dvdid=1, theaterreleasedate=datetime(2023, 8, 1), dvdquantitylost=-1),
            dict(dvdid=None),
        ),
        "stg_member": create_raw_table(
            spark, "member_extract", dict(memberid=None, memberaddres="")
        ),
        "stg_payment": create_raw_table(
            spark, "payment", dict(amountpaid=Decimal("20.01"))
        ),
    }
    results_df = run_checks(staging_tables, staging_checks(datetime(2023, 7, 31)))
    assert_same_rows(results_df.select("failures", "passed"), [(1, False)] * 9)


def test_custom_checks_run_with_built_in_checks_and_share_one_scan(spark):
    tables = {"numbers": spark.range(10)}
    row_checks = [
        RowCheck("numbers", "small", quality.is_out_of_range("id", high=8)),
        RowCheck("numbers", "not_a_square", F.col("id").isin(4, 9)),
    ]
    table_check = TableCheck(
        "numbers",
        "few",
        lambda dfs: dfs["numbers"].groupBy().count().filter("count > 99"),
    )
    assert_same_rows(
        run_checks(tables, [*row_checks, table_check]).drop("table_name"),
        [("small", 1, False), ("not_a_square", 2, False), ("few", 0, True)],
    )
    failures_df = find_failing_rows(tables, row_checks).select("check_name", "row_id")
    assert get_physical_plan(failures_df).count("Range (") == 1
    assert_same_rows(
        failures_df, [("small", 9), ("not_a_square", 4), ("not_a_square", 9)]
    )
