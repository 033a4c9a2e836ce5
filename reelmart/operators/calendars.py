"""Generated calendars at day and month grain."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.columns import ColumnOrName
from reelmart.functions.temporal import in_period, month_id, year_of


@dataclass(frozen=True)
class Calendar:
    """A calendar of full years from ``first_year`` to ``last_year``, inclusive."""

    first_year: int
    last_year: int

    @property
    def start(self) -> date:
        """The start date (inclusive)."""
        return date(self.first_year, 1, 1)

    @property
    def end(self) -> date:
        """The end date (exclusive)."""
        return date(self.last_year + 1, 1, 1)

    def covers(self, timestamp_col: ColumnOrName) -> Column:
        """Return a range predicate that is equivalent to an inner join to the months but can be pushed down."""
        return in_period(timestamp_col, self.start, self.end)

    def days(self, spark: SparkSession) -> DataFrame:
        """Generate one row per day, with English day and month abbreviations, quarter, and year as a string."""
        day = F.date_add(F.lit(self.start), F.col("id").cast("int"))
        return spark.range(0, (self.end - self.start).days, numPartitions=1).select(
            day.alias("date"),
            F.dayname(day).alias("day_name_abv"),
            F.monthname(day).alias("month_name_abv"),
            F.quarter(day).cast("long").alias("quarter_num"),
            F.year(day).cast("string").alias("year"),
        )

    def months(self, spark: SparkSession) -> DataFrame:
        """Generate one row per month, with ``year``, ``month`` (English abbreviation) and ``monthid``."""
        first_day = F.add_months(F.lit(self.start), F.col("id").cast("int"))
        return spark.range(
            0, 12 * (self.end.year - self.first_year), numPartitions=1
        ).select(
            year_of(first_day).alias("year"),
            F.monthname(first_day).alias("month"),
            month_id(first_day).alias("monthid"),
        )
