"""The daily refresh: build history, staging, dimensions, facts and data quality results from raw tables.

Every step is idempotent: it either rebuilds its table or appends only missing rows, so an
interrupted run can simply be restarted.
"""

from collections import ChainMap
from collections.abc import Collection, Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.temporal import end_of_day, in_period
from reelmart.mart import dimensions, staging
from reelmart.mart.checks import staging_checks
from reelmart.mart.inventory_fact import fact_inventory
from reelmart.mart.member_fact import fact_member, member_measures
from reelmart.mart.members import drop_password
from reelmart.mart.review_fact import fact_review
from reelmart.mart.sources import ARRIVAL_COLUMNS
from reelmart.operators.history import get_current_versions
from reelmart.operators.quality import Tables, run_checks
from reelmart.operators.sets import union_by_name
from reelmart.plans.catalog import update_views
from reelmart.plans.increments import stage_new_dvds, stage_new_reviews
from reelmart.plans.warehouse import STAGED_KEYS, Builders, Warehouse
from reelmart.sources.tables import AppendTable, PartitionedTable, publish_view

# Expression summed over each table after a run, for reconciliation with other systems.
CONTROL_TOTALS = {
    "dim_members": "int(currentflag = 'Y')",
    "dim_dvd": "dvdquantityonhand",
    "fact_member": "membervalue",
    "fact_inventory": "dvdtotalquantity",
    "fact_review": "avg_rating",
}


def filter_arrived_by(sources: Tables, name: str, run_date: date) -> DataFrame:
    """Filter a timestamped source to the rows that arrived by the end of the run date."""
    return sources[name].filter(
        in_period(ARRIVAL_COLUMNS[name], None, run_date + timedelta(days=1))
    )


def build_staging(
    sources: Tables,
    warehouse: Warehouse,
    run_date: date,
    only: Collection[str] = tuple(STAGED_KEYS),
    review_mark: str = "reviewdate",
) -> dict[str, DataFrame]:
    """Update member history and write the staging tables, optionally limited to those in ``only``."""
    spark = warehouse.root.spark

    def stage_members() -> DataFrame:
        warehouse.member_history.merge_newer(drop_password(sources["member_extract"]))
        return staging.stg_member(warehouse.member_history.read(), end_of_day(run_date))

    def stage_dvds() -> DataFrame:
        table = AppendTable(warehouse.folder("stg_dvd"))
        stage_new_dvds(table, sources["dvd"], "arrived_at")
        return table.read()

    def stage_reviews() -> DataFrame:
        table = AppendTable(warehouse.folder("stg_dvdreview"))
        stage_new_reviews(table, sources["dvdreview"], review_mark)
        return table.read()

    steps = {
        "stg_dvdreview": stage_reviews,
        "stg_dvd": stage_dvds,
    } | warehouse.rebuilding(
        {
            "stg_member": stage_members,
            "stg_payment": lambda: sources["payment"],
            "stg_genre": lambda: sources["genre"],
            "stg_membership": lambda: sources["membership"],
            "stg_state": lambda: sources["states"],
            "stg_rating": lambda: staging.stg_rating(sources["rating"]),
            "stg_date": lambda: staging.stg_date(staging.CALENDAR.days(spark)),
            "stg_month": lambda: staging.CALENDAR.months(spark),
        }
    )
    return warehouse.build({name: step for name, step in steps.items() if name in only})


def dimension_steps(staged: Tables, warehouse: Warehouse) -> Builders:
    """Return the steps that write eight dimension tables and publish ``dim_date`` as a view."""
    tables = {
        "dim_members": lambda: dimensions.dim_members(staged["stg_member"]),
        "dim_payment": lambda: staged["stg_payment"],
        "dim_dvd": lambda: staged["stg_dvd"],
        "dim_genre": lambda: staged["stg_genre"],
        "dim_state": lambda: staged["stg_state"],
        "dim_rating": lambda: staged["stg_rating"],
        "dim_membership": lambda: dimensions.dim_membership(staged["stg_membership"]),
        "dim_month": lambda: staged["stg_month"],
    }
    views = {
        "dim_date": lambda: publish_view(
            dimensions.dim_date(staged["stg_date"]), "dim_date"
        )
    }
    return warehouse.rebuilding(tables) | views


def member_fact_inputs(
    sources: Tables, staged: Tables, run_date: date
) -> list[DataFrame]:
    """Return the inputs for the member fact table and its rollup. Rentals and zipcodes aren't staged."""
    measures_df = member_measures(
        get_current_versions(staged["stg_member"]),
        staged["stg_membership"],
        sources["zipcode"],
        staged["stg_state"],
        run_date,
    )
    return [measures_df, sources["rental"], staged["stg_dvd"], staged["stg_payment"]]


def fact_steps(
    sources: Tables, staged: Tables, warehouse: Warehouse, run_date: date
) -> Builders:
    """Return the steps that write the three fact tables."""
    dvd_df = staged["stg_dvd"]
    genre_df = staged["stg_genre"]
    return warehouse.rebuilding(
        {
            "fact_member": lambda: fact_member(
                *member_fact_inputs(sources, staged, run_date)
            ),
            "fact_review": lambda: fact_review(
                staged["stg_dvdreview"], dvd_df, genre_df
            ),
            "fact_inventory": lambda: fact_inventory(
                dvd_df, genre_df, staged["stg_rating"], run_date
            ),
        }
    )


def _compute_table_metrics(tables: Tables, aggregates: Mapping[str, str]) -> DataFrame:
    return union_by_name(
        tables[name].selectExpr(
            f"'{name}' AS table_name", "count(*) AS row_count", aggregate
        )
        for name, aggregate in aggregates.items()
    )


def key_counts(tables: Tables, keys: Mapping[str, str]) -> DataFrame:
    """Return each table's ``row_count`` and distinct ``key_count`` to verify a layer's build."""
    return _compute_table_metrics(
        tables,
        {name: f"count(DISTINCT {key}) AS key_count" for name, key in keys.items()},
    )


def control_totals(mart: Tables) -> DataFrame:
    """Return the ``row_count`` and ``control_total`` of each table in ``CONTROL_TOTALS``."""
    sum_template = "cast(coalesce(sum({}), 0) AS decimal(38,2)) AS control_total"
    return _compute_table_metrics(
        mart,
        {
            name: sum_template.format(measure)
            for name, measure in CONTROL_TOTALS.items()
        },
    )


def refresh(
    sources: Tables,
    warehouse: Warehouse,
    run_date: date,
    review_mark: str = "reviewdate",
) -> Tables:
    """Refresh the warehouse through the end of the run date, and record check results and control totals.

    Failed checks are recorded and don't stop the run. The latest date can be rerun, e.g. after a
    source correction. Rerunning an earlier completed date is a no-op. ``review_mark`` is the
    watermark column used to detect new reviews. Returns the stored tables by name.
    """
    staging.require_calendar_date(run_date)
    completed_dates = warehouse.run_dates()
    if completed_dates and run_date < completed_dates[-1]:
        if run_date in completed_dates:
            return warehouse.tables()
        raise ValueError(
            f"the warehouse is at {completed_dates[-1]} and can't go back to {run_date}"
        )

    def write_run_partition(table: PartitionedTable, df: DataFrame) -> DataFrame:
        return table.replace_partitions(df.withColumn("run_date", F.lit(run_date)))

    filtered_sources = {
        name: filter_arrived_by(sources, name, run_date) for name in ARRIVAL_COLUMNS
    }
    run_sources = ChainMap(filtered_sources, sources)
    staged = build_staging(run_sources, warehouse, run_date, review_mark=review_mark)
    checks = staging_checks(end_of_day(run_date))
    mart = warehouse.build(
        fact_steps(run_sources, staged, warehouse, run_date)
        | {
            "check_results": lambda: write_run_partition(
                warehouse.check_results, run_checks(staged, checks)
            )
        }
        | dimension_steps(staged, warehouse)
    )
    write_run_partition(warehouse.control_totals, control_totals(mart))
    update_views(warehouse)
    return staged | mart
