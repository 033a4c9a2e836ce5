"""Test failure recovery, idempotency and the CLI for the daily refresh and delivery jobs."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reelmart.cli import main
from reelmart.mart.sources import RawTables
from reelmart.plans.raw_layer import RawLayer
from reelmart.plans.refresh import refresh
from reelmart.plans.warehouse import Warehouse
from reelmart.queries import (
    increments_sql,
    inventory_sql,
    layers_sql,
    members_sql,
    quality_sql,
)
from reelmart.reports.dashboard import combine_reports
from reelmart.sources.landing import Landing
from reelmart.sources.workspace import new_folder
from tests.support import assert_same_rows, stopped_at

SUNDAY = date(2023, 7, 30)
MONDAY = date(2023, 7, 31)


@pytest.fixture(scope="module")
def warehouse(spark, small):
    """Build a warehouse by interrupting, retrying and then rerunning each daily refresh."""
    sources = RawTables(spark, small.folder)
    warehouse = Warehouse(new_folder(spark, "warehouse"))
    for run_date, table in ((SUNDAY, "stg_dvdreview"), (MONDAY, "members")):
        with stopped_at(table):
            refresh(sources, warehouse, run_date)
        refresh(sources, warehouse, run_date)
    for run_date in (MONDAY, SUNDAY):
        refresh(sources, warehouse, run_date)
    return warehouse


def test_retries_and_reruns_preserve_control_totals(warehouse, small):
    totals_df = warehouse.control_totals.read()
    expected = small.duck.sql(layers_sql.MART_DAILY_REFRESH)
    assert_same_rows(totals_df.select(*expected.columns), expected.fetchall())


def test_stored_tables_match_single_full_build(warehouse, small):
    assert_same_rows(warehouse.read("dim_members"), small.fetch(layers_sql.DIM_MEMBERS))
    assert_same_rows(warehouse.read("fact_member"), small.fetch(layers_sql.FACT_MEMBER))
    assert_same_rows(
        warehouse.read("fact_inventory"), small.fetch(layers_sql.FACT_INVENTORY)
    )


def test_each_run_stores_all_quality_check_results(warehouse, small):
    results_df = warehouse.check_results.read()
    assert results_df.count() == 18
    monday_df = results_df.filter(results_df.run_date == MONDAY).drop("run_date")
    assert_same_rows(monday_df, small.fetch(quality_sql.QUALITY_CHECK_SUITE))


def test_parquet_files_exclude_password_column(warehouse):
    schemas = [
        pq.read_schema(path) for path in Path(warehouse.root.path).rglob("*.parquet")
    ]
    assert schemas and not any("memberpassword" in schema.names for schema in schemas)


def test_refresh_rejects_out_of_order_run_date(spark, warehouse, small):
    with pytest.raises(ValueError, match="can't go back"):
        refresh(RawTables(spark, small.folder), warehouse, date(2023, 7, 1))


def test_cli_runs_sql_query(spark, warehouse, small, folder):
    statement = "SELECT statename, sum(membervalue) v FROM fact_member JOIN dim_state USING (stateid)"
    output_path = (folder / "out").path
    main(
        [
            "sql",
            f"{statement} GROUP BY ALL",
            "--warehouse",
            warehouse.root.path,
            "--output",
            output_path,
        ]
    )
    assert_same_rows(
        spark.read.parquet(output_path), small.fetch(members_sql.MEMBER_VALUE_BY_STATE)
    )


def test_registered_catalog_tables_match_warehouse(spark, warehouse):
    for _ in range(2):
        main(["register", "rentals", "--warehouse", warehouse.root.path])
    for name in ("dim_date", "dim_members", "fact_review"):
        assert spark.table(f"rentals.{name}").dtypes == warehouse.read(name).dtypes
        assert_same_rows(spark.table(f"rentals.{name}"), warehouse.read(name))


def test_cli_lists_and_runs_jobs(spark, small, capsys):
    main(["list"])
    assert "most_stocked_dvd" in capsys.readouterr().out
    main(["run", "most_stocked_dvd", "--tables", str(small.folder)])
    assert small.fetch(inventory_sql.MOST_STOCKED_DVD)[0][1] in capsys.readouterr().out


def test_cli_overrides_run_date_only_for_jobs_that_accept_it(spark, small, folder):
    options = [
        "--tables",
        str(small.folder),
        "--date",
        "2024-02-29",
        "--output",
        (folder / "out").path,
    ]
    main(["run", "member_value_by_state", *options])
    expected = small.fetch(
        members_sql.MEMBER_VALUE_BY_STATE.replace("2023-07-31", "2024-02-29")
    )
    assert_same_rows(spark.read.parquet((folder / "out").path), expected)
    with pytest.raises(SystemExit, match="takes no date"):
        main(["run", "preferred_genre", *options])


def test_cli_exports_only_existing_tables(spark, small, folder):
    main(
        [
            "export",
            "genre",
            "absent",
            "--tables",
            str(small.folder),
            "--lake",
            folder.path,
        ]
    )
    assert folder.names() == ["genre"]


def test_delivery_updates_existing_warehouse_dashboard_after_two_interruptions(
    spark, small, folder
):
    landing = Landing.from_archive(RawTables(spark, small.folder)["landing_lines"])
    path_args = [
        "--landing",
        landing.root.path,
        "--tables",
        str(small.folder),
        "--warehouse",
        folder.path,
    ]
    refresh(RawTables(spark, small.folder), Warehouse(folder), MONDAY)
    command = ["deliver", *path_args, "--at", "2023-08-01T00:00"]
    for table in ("loaded_files", "stg_dvd/"):
        with stopped_at(table):
            main(command)
    main(command)
    mart_tables = {
        name: Warehouse(folder).read(name) for name in (folder / "mart").names()
    }
    assert_same_rows(
        combine_reports(mart_tables),
        small.fetch(layers_sql.dashboard_after_delivery(dvds_staged=True)),
    )
    payment_history_df = RawLayer(folder / "raw").table("payment_history").read()
    assert_same_rows(
        payment_history_df.drop("paymenthistoryid"),
        small.fetch(increments_sql.PAYMENT_CHANGES),
    )
