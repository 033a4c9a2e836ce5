"""End-to-end pipeline from CSV deliveries to the dashboard, restartable at any step."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.mart.member_fact import member_fact_rollup
from reelmart.mart.sources import CSV_SOURCES
from reelmart.mart.staging import require_calendar_date
from reelmart.operators.quality import Tables
from reelmart.plans.catalog import update_views
from reelmart.plans.merged_tables import MergedTables
from reelmart.plans.refresh import member_fact_inputs, refresh
from reelmart.plans.warehouse import Warehouse
from reelmart.reports import dashboard
from reelmart.session import cached
from reelmart.sources.landing import Landing


def run_daily_refresh(
    initial_tables: Tables, warehouse: Warehouse, run_date: date
) -> tuple[Tables, Tables]:
    """Refresh the warehouse from its raw tables, and return the raw and refreshed tables.

    ``initial_tables`` serve as the raw tables until the first delivery is loaded. After that, the
    warehouse's own raw tables are used, with every load merged in. Delivered reviews can be weeks
    old, so staging uses their arrival time as the watermark.
    """
    if not warehouse.raw.loads():
        return initial_tables, refresh(initial_tables, warehouse, run_date)
    merged_tables = MergedTables(warehouse.raw, initial_tables)
    merged_tables.catch_up(max([run_date, *warehouse.run_dates()]))
    return merged_tables, refresh(
        merged_tables, warehouse, run_date, review_mark="arrived_at"
    )


def publish_dashboard(
    source_tables: Tables, mart_tables: Tables, warehouse: Warehouse, run_date: date
) -> dict[str, DataFrame]:
    """Build and publish the four dashboard reports from a refreshed warehouse.

    The two reports that aggregate the member fact read its rollup, which is much smaller than the fact table.
    """
    members_df = mart_tables["dim_members"].filter(F.col("currentflag") == "Y")
    rollup_df = member_fact_rollup(
        *member_fact_inputs(source_tables, mart_tables, run_date)
    )
    report_builders = {
        "top_titles_in_stock": lambda: dashboard.top_titles_in_stock(
            mart_tables["fact_inventory"], mart_tables["dim_dvd"]
        ),
        "member_genre_ratings": lambda: dashboard.member_genre_ratings(
            mart_tables["fact_review"],
            members_df,
            mart_tables["dim_genre"],
            mart_tables["dim_month"],
        ),
        "member_value_by_state": lambda: dashboard.member_value_by_state(
            rollup_df, mart_tables["dim_state"]
        ),
        "top_members_by_discount": lambda: dashboard.top_members_by_discount(
            rollup_df, members_df
        ),
    }
    with cached(rollup_df):
        published_reports = warehouse.build(warehouse.rebuilding(report_builders))
    update_views(warehouse)
    return published_reports


def process_delivery(
    landing: Landing,
    initial_tables: Tables,
    warehouse: Warehouse,
    delivered_at: datetime,
) -> dict[str, DataFrame]:
    """Load and merge new files, refresh and validate the warehouse, and return the published dashboard.

    The run date is the later of the delivery date and the warehouse's last run date.
    """
    run_date = max([delivered_at.date(), *warehouse.run_dates()])
    require_calendar_date(run_date)
    warehouse.raw.load(landing, CSV_SOURCES, delivered_at)
    return publish_dashboard(
        *run_daily_refresh(initial_tables, warehouse, run_date), warehouse, run_date
    )
