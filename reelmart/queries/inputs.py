"""Job inputs: the raw tables in a data directory and the models shared by the predefined jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelmart.mart import (
    dimensions,
    inventory_fact,
    member_fact,
    members,
    review_fact,
    staging,
)
from reelmart.mart.sources import RawTables
from reelmart.queries.schedule import RUN_DATE


class Inputs(RawTables):
    """Raw tables by name, plus properties for the models that a warehouse would materialise.

    Evaluation is lazy: nothing is computed until a job runs, and unused columns are pruned.
    """

    def __init__(self, spark: SparkSession, data_dir: str, run_date: date = RUN_DATE):
        super().__init__(spark, data_dir)
        self.run_date = run_date

    @property
    def member_history(self) -> DataFrame:
        """Every member version."""
        return members.build_member_history(self["member_extract"])

    @property
    def members(self) -> DataFrame:
        """Each member's current row."""
        return members.get_current_members(self["member_extract"])

    @property
    def plans(self) -> DataFrame:
        """The membership plan dimension."""
        return dimensions.dim_membership(self["membership"])

    @property
    def catalogue(self) -> DataFrame:
        """DVDs enriched with genre and age rating names."""
        return dimensions.dvd_catalogue(
            self["dvd"], self["genre"], staging.stg_rating(self["rating"])
        )

    @property
    def month_ends(self) -> DataFrame:
        """The latest catalogue snapshot per DVD and month."""
        return inventory_fact.get_month_end_snapshots(self["dvd_history"])

    @property
    def member_measures(self) -> DataFrame:
        """The member fact's keys and measures, one row per member."""
        return member_fact.member_measures(
            self.members,
            self["membership"],
            self["zipcode"],
            self["states"],
            self.run_date,
        )

    @property
    def member_fact_rollup(self) -> DataFrame:
        """The member fact summed per member."""
        return member_fact.member_fact_rollup(
            self.member_measures, self["rental"], self["dvd"], self["payment"]
        )

    def fact_inventory(self, *extra_columns: str) -> DataFrame:
        """Build the inventory fact, optionally including extra DVD columns."""
        staged = staging.stg_dvd(self["dvd"])
        return inventory_fact.fact_inventory(
            staged, self["genre"], self["rating"], self.run_date, extra_columns
        )

    @property
    def fact_review(self) -> DataFrame:
        """The review fact."""
        return review_fact.fact_review(self["dvdreview"], self["dvd"], self["genre"])
