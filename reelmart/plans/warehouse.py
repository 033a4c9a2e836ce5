"""Warehouse storage layout and table access."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from reelmart.mart import dimensions
from reelmart.mart.members import MEMBER_SCD_CONFIG
from reelmart.operators.quality import Tables
from reelmart.plans.history import HistoryTable
from reelmart.plans.raw_layer import RawLayer
from reelmart.session import run_concurrently
from reelmart.sources.location import Location
from reelmart.sources.tables import AppendTable, PartitionedTable, Table

Builders = dict[str, Callable[[], DataFrame]]

STAGED_KEYS = {
    "stg_genre": "genreid",
    "stg_membership": "membershipid",
    "stg_payment": "paymentid",
    "stg_state": "stateid",
    "stg_rating": "ratingid",
    "stg_dvd": "dvdid",
    "stg_dvdreview": "surrogate_id",
    "stg_member": "memberid",
    "stg_date": "fulldate",
    "stg_month": "monthid",
}

DIMENSION_KEYS = {
    "dim_dvd": "dvdid",
    "dim_genre": "genreid",
    "dim_payment": "paymentid",
    "dim_state": "stateid",
    "dim_rating": "ratingid",
    "dim_membership": "membershipid",
    "dim_members": "memberid",
    "dim_date": "dateid",
    "dim_month": "monthid",
}

VIEWS = ("dim_date",)
PARTITIONS = {"fact_review": "monthid"}
INCREMENTAL_TABLES = ("stg_dvd", "stg_dvdreview")


class Warehouse:
    """The ``raw``, ``history``, ``staging``, ``mart`` and ``audit`` layers under one root folder."""

    def __init__(self, root: Location):
        self.root = root
        self.raw = RawLayer(root / "raw")
        self.member_history = HistoryTable(
            root / "history" / "members", MEMBER_SCD_CONFIG
        )
        self.check_results = PartitionedTable(
            root / "audit" / "check_results", "run_date"
        )
        self.control_totals = PartitionedTable(
            root / "audit" / "control_totals", "run_date"
        )

    def folder(self, name: str) -> Location:
        """Return the storage location of a staging, dimension or fact table."""
        return self.root / ("staging" if name in STAGED_KEYS else "mart") / name

    def table(self, name: str) -> Table:
        """Return the full-refresh table with the given name."""
        return Table(self.folder(name))

    def mart_names(self) -> list[str]:
        """List the materialized dimension, fact and report tables."""
        return [
            name for name in (self.root / "mart").names() if self.table(name).runs()
        ]

    def read(self, name: str) -> DataFrame:
        """Read a staging, dimension or fact table as of the latest run."""
        if name == "dim_date":
            return dimensions.dim_date(self.read("stg_date"))
        table_class = AppendTable if name in INCREMENTAL_TABLES else Table
        return table_class(self.folder(name)).read()

    def tables(self) -> Tables:
        """Return all staging tables, mart tables and views, keyed by name."""
        return {
            name: self.read(name) for name in (*STAGED_KEYS, *self.mart_names(), *VIEWS)
        }

    def run_dates(self) -> list[date]:
        """Return the dates of completed runs, oldest first."""
        partitions = self.control_totals.folder.names("run_date=")
        return [
            date.fromisoformat(name.removeprefix("run_date=")) for name in partitions
        ]

    def rebuilding(self, models: Builders) -> Builders:
        """Wrap each model in a step that materializes it with a full refresh."""

        def materialize(name: str) -> DataFrame:
            return self.table(name).replace(models[name](), PARTITIONS.get(name))

        return {name: partial(materialize, name) for name in models}

    def build(self, steps: Builders) -> dict[str, DataFrame]:
        """Run independent steps concurrently and return their outputs by name."""
        return run_concurrently(self.root.spark, steps)
