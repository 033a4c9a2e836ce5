"""Date and time helpers. Timestamps are ``timestamp_ntz``, and nothing here depends on a time zone."""

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmart.functions.columns import ColumnOrName, to_column


def timestamp_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def end_of_day(day: date) -> datetime:
    """Return 23:59:59 on the given day, the timestamp used for daily runs."""
    return datetime.combine(day, time(23, 59, 59))


def date_of(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return to_column(timestamp).cast("date")


def year_of(timestamp: ColumnOrName) -> Column:
    """Extract the year as a bigint."""
    return F.year(timestamp).cast("long")


def month_id(timestamp: ColumnOrName) -> Column:
    """Return the month dimension key (yyyyMM)."""
    return year_of(timestamp) * 100 + F.month(timestamp)


def date_id(timestamp: ColumnOrName) -> Column:
    """Return the date dimension key (yyyyMMdd)."""
    return month_id(timestamp) * 100 + F.dayofmonth(timestamp)


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its month."""
    return F.trunc(date_of(timestamp), "month").cast("timestamp_ntz")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count calendar days from start to end: 23:00 to 01:00 the next day is 1."""
    return F.datediff(date_of(end), date_of(start)).cast("long")


def in_period(timestamp: ColumnOrName, start: date | None, end: date | None) -> Column:
    """Test ``start <= timestamp < end``, where ``None`` is unbounded. Supports Parquet predicate pushdown."""
    in_range = F.lit(True)
    if start is not None:
        in_range &= to_column(timestamp) >= timestamp_literal(start)
    if end is not None:
        in_range &= to_column(timestamp) < timestamp_literal(end)
    return in_range
