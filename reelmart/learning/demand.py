"""Monthly rental demand forecasting per DVD.

Each DVD is modelled with its own request rate, which scales with overall market growth.
The rate is estimated as requests divided by time available, both exponentially decayed,
and is shrunk towards a prior (the typical DVD's rate) when data is sparse.
"""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.numeric import null_to_zero
from reelmart.functions.temporal import days_between, in_period
from reelmart.sources.workspace import materialize

# Age in days at which a request's weight decays to 1 / e.
DECAY_DAYS = 240

# Market growth is estimated by comparing the last two windows of this many days.
TREND_DAYS = 90

# Strength of the prior rate, as a pseudo-count of requests.
PRIOR_REQUESTS = 1.0


def _next_month(month: date) -> date:
    return (month + timedelta(days=31)).replace(day=1)


def _previous_month(month: date) -> date:
    return (month - timedelta(days=1)).replace(day=1)


def _build_demand_features(
    rental_df: DataFrame, dvd_df: DataFrame, month: date
) -> DataFrame:
    """Build one feature row per DVD. Only ``actual_demand`` uses requests made on or after ``month``."""
    request_date = F.col("rentalrequestdate")
    age_days = F.when(
        in_period(request_date, None, month), days_between(request_date, F.lit(month))
    )
    history_df = (
        rental_df.select("rentalid", "dvdid", request_date)
        .filter(in_period(request_date, None, _next_month(month)))
        .distinct()
        .groupBy("dvdid")
        .agg(
            F.count_if(in_period(request_date, _previous_month(month), month)).alias(
                "previous_demand"
            ),
            F.count_if(age_days.isNull()).alias("actual_demand"),
            F.count_if(age_days <= TREND_DAYS).alias("recent"),
            F.count_if(age_days.between(TREND_DAYS + 1, 2 * TREND_DAYS)).alias(
                "earlier"
            ),
            F.sum(F.exp(-(age_days - 0.5) / DECAY_DAYS)).alias("weight"),
            F.max(age_days).alias("first_request_age"),
        )
    )
    days_since_release = days_between("dvdreleasedate", F.lit(month))
    count_cols = ["previous_demand", "actual_demand", "recent", "earlier", "weight"]
    return dvd_df.join(history_df, "dvdid", "left").select(
        "dvdid",
        *[null_to_zero(name).alias(name) for name in count_cols],
        null_to_zero(F.greatest(days_since_release, "first_request_age")).alias(
            "days_available"
        ),
    )


def _exposure(growth_rate: float) -> Column:
    """Return the days a DVD has been available, weighted by time decay and market growth."""
    decay_rate = 1 / DECAY_DAYS + growth_rate
    return -F.expm1(-decay_rate * F.greatest("days_available", F.lit(0))) / decay_rate


def forecast_demand(rental_df: DataFrame, dvd_df: DataFrame, month: date) -> DataFrame:
    """Return each DVD's ``forecast`` for a month, with its ``previous_demand`` and ``actual_demand``.

    The forecast is the predicted median request count, which minimizes absolute error.
    """
    month = month.replace(day=1)
    days_in_month = (_next_month(month) - month).days
    features_df = materialize(
        _build_demand_features(rental_df, dvd_df, month), "demand"
    )
    established_df = features_df.filter(F.col("days_available") >= 2 * TREND_DAYS)
    recent_count, earlier_count = established_df.agg(
        F.sum("recent"), F.sum("earlier")
    ).first()
    growth_rate = (
        math.log(recent_count / earlier_count) / TREND_DAYS
        if recent_count and earlier_count
        else 0.0
    )
    growth_rate = max(growth_rate, -0.5 / DECAY_DAYS)

    exposure = _exposure(growth_rate)
    log_rate = F.when(F.col("weight") > 0, F.log(F.col("weight") / exposure))
    prior_rate = F.coalesce(
        features_df.select(F.exp(F.avg(log_rate))).scalar(), F.lit(0.0)
    )
    rate = (
        prior_rate
        * (F.col("weight") + PRIOR_REQUESTS)
        / (prior_rate * exposure + PRIOR_REQUESTS)
    )
    rentable_days = F.greatest(
        F.least(F.col("days_available"), F.lit(0)) + days_in_month, F.lit(0)
    )
    expected_requests = rate * rentable_days * math.exp(growth_rate * days_in_month / 2)
    poisson_median = F.floor(expected_requests + 1 / 3).cast("double")
    return features_df.select(
        "dvdid", "previous_demand", "actual_demand", poisson_median.alias("forecast")
    )
