"""Fixed run dates for the built-in jobs. No job depends on the system clock."""

from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.temporal import in_period

RUN_DATE = date(2023, 7, 31)

# Load timestamp for the pending delivery in the landing zone.
DELIVERY_TIME = datetime(2023, 8, 1)

# These cutoff dates split a backfill into three runs.
BACKFILL_CUTOFFS = (date(2023, 1, 1), date(2023, 6, 1))
BACKFILL_RUNS = len(BACKFILL_CUTOFFS) + 1

# Models are trained on data before this date and evaluated on data from this date onward.
HOLDOUT_START_DATE = date(2023, 6, 1)


def backfill_slices(df: DataFrame, timestamp_col: str) -> list[DataFrame]:
    """Split ``df`` by ``timestamp_col`` into one incremental batch per backfill run."""
    bounds = pairwise((None, *BACKFILL_CUTOFFS, None))
    return [df.filter(in_period(timestamp_col, start, end)) for start, end in bounds]


def backfill_run_index(timestamp_col: str) -> Column:
    """Return the zero-based index of the backfill run that first includes each row."""
    return sum(
        (
            in_period(timestamp_col, cutoff, None).cast("int")
            for cutoff in BACKFILL_CUTOFFS
        ),
        F.lit(0),
    )
