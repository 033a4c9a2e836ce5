"""Test the physical plan properties that determine how jobs scale to large tables."""

import re
from unittest import mock

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from reelmart.mart.members import build_member_history
from reelmart.mart.sources import RawTables
from reelmart.operators.incremental import flag_new_rows
from reelmart.operators.joins import repeated_lookup
from reelmart.queries import (
    activity,
    audits,
    inventory,
    layers,
    members,
    quality,
    ratings,
)
from reelmart.sources.tables import AppendTable
from reelmart.streaming.id_ranges import IdRanges
from tests.support import assert_same_rows, get_physical_plan, settings, written_plans


@pytest.fixture
def plan_of(spark, small):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        yield lambda job: get_physical_plan(job(spark, str(small.folder)))


def find_table_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


def get_scanned_columns(scan):
    return re.findall(r"(\w+):", scan.partition("ReadSchema: struct<")[2])


@pytest.mark.parametrize(
    "job",
    [
        members.member_value_by_state,
        members.member_overview,
        ratings.review_star_report,
        ratings.genre_recommendations,
        activity.rental_member_as_of,
        inventory.stock_against_demand,
        audits.fact_member_coverage,
        quality.check_relationships,
    ],
)
def test_large_tables_avoid_broadcast_and_single_partition_exchanges(
    plan_of, at_scale, job
):
    plan = plan_of(job)
    assert "BroadcastExchange" not in plan and "SinglePartition" not in plan


def test_member_fact_report_reads_only_join_keys_and_excludes_password(plan_of):
    plan = plan_of(members.member_value_by_state)
    assert [get_scanned_columns(scan) for scan in find_table_scans(plan, "rental")] == [
        ["memberid", "dvdid"]
    ]
    assert [
        get_scanned_columns(scan) for scan in find_table_scans(plan, "payment")
    ] == [["memberid"]]
    assert "memberpassword" not in plan


def test_member_fact_scans_large_tables_twice_and_uses_tiled_join(
    spark, plan_of, at_scale
):
    with written_plans() as write_plans, mock.patch.object(
        DataFrame, "freqItems", autospec=True
    ) as mock_freq_items:
        mock_freq_items.return_value.first.return_value = [[]]
        plan_of(layers.fact_member)
    plans = "\n".join(
        write_plans[spark]
        + [get_physical_plan(call.args[0]) for call in mock_freq_items.call_args_list]
    )
    assert (
        len(find_table_scans(plans, "rental"))
        == len(find_table_scans(plans, "payment"))
        == 2
    )
    assert re.search(r"SortMergeJoin \[memberid#\d+L, _row#\d+L, _column", plans)


def test_member_fact_does_not_scan_large_tables_for_hot_keys(plan_of, at_scale):
    with mock.patch.object(
        DataFrame, "first", autospec=True, side_effect=DataFrame.first
    ) as mock_first:
        plan_of(layers.fact_member)
    plans = "\n".join(
        get_physical_plan(call.args[0]) for call in mock_first.call_args_list
    )
    assert "approx_top_k" in plans
    assert find_table_scans(plans, "rental") == find_table_scans(plans, "payment") == []


def test_member_history_uses_one_exchange(spark, small):
    assert (
        get_physical_plan(
            build_member_history(RawTables(spark, small.folder)["member_extract"])
        ).count("Exchange")
        == 1
    )


@pytest.mark.parametrize(
    "job", [inventory.top_titles_in_stock, inventory.inventory_star_report]
)
def test_inventory_reports_scan_dvd_table_once(plan_of, job):
    assert len(find_table_scans(plan_of(job), "dvd")) == 1


def test_repeated_lookup_shuffles_only_dimension_table(spark, at_scale):
    fact_df = spark.range(900).selectExpr("id", "least(id, 600) AS key")
    dimension_df = spark.range(700).toDF("key")
    with repeated_lookup(fact_df, "key") as look_up:
        joined_df = look_up(dimension_df.selectExpr("key", "-key AS value"))
        assert (
            "ENSURE_REQUIREMENTS"
            not in get_physical_plan(joined_df).partition("InMemoryTableScan")[0]
        )
        assert get_physical_plan(joined_df).count("ENSURE_REQUIREMENTS") == 1
        assert_same_rows(
            joined_df.select("id", "value"), fact_df.selectExpr("id", "-key")
        )


def test_month_end_report_prunes_unused_columns(plan_of):
    (scan,) = find_table_scans(plan_of(inventory.dvds_lost_per_month), "dvd_history")
    assert get_scanned_columns(scan) == ["dvdid", "dvdquantitylost", "snapshot_ts"]


def test_calendar_filter_is_pushed_down_to_scan(plan_of):
    (scan,) = find_table_scans(plan_of(ratings.member_genre_ratings), "dvdreview")
    assert (
        "GreaterThanOrEqual(reviewdate,2015" in scan
        and "LessThan(reviewdate,2031" in scan
    )
    assert "reviewcomment" not in scan


def test_row_checks_share_one_scan_per_table(plan_of):
    assert (
        len(find_table_scans(plan_of(quality.check_max_length), "member_extract")) == 1
    )


def test_flag_new_rows_prunes_target_partitions_and_uses_broadcast_semi_join(
    spark, folder
):
    id_range = IdRanges(width=10_000).of("id")
    table = AppendTable(folder, partition_by="id_range")
    table.append(spark.range(0, 50_000, 2).select("id", id_range))
    batch_df = spark.range(20_000, 20_002).select("id", id_range)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        flagged_df = flag_new_rows(batch_df, table.read(), ["id"], "id_range")
        assert re.search(
            r"PartitionFilters: \[.*id_range#\d+L = 2\)", get_physical_plan(flagged_df)
        )
        assert re.search("BroadcastHashJoin .* LeftSemi", get_physical_plan(flagged_df))
        assert_same_rows(flagged_df, [(20_000, 2, False), (20_001, 2, True)])
