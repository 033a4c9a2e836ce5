"""Inventory fact tables: stock per DVD and month."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.columns import ColumnOrName, to_column
from reelmart.functions.numeric import exact_ratio, round_to_bigint
from reelmart.operators.joins import lookup_or_null_key
from reelmart.operators.snapshots import get_month_end_rows


def stock_percentage(
    on_hand: ColumnOrName = "dvdquantityonhand",
    on_rent: ColumnOrName = "dvdquantityonrent",
) -> Column:
    """Return 100 * (on_hand - on_rent) / on_hand, unrounded. May be negative; null if on_hand is zero."""
    return exact_ratio(
        (to_column(on_hand).cast("decimal(20,0)") - to_column(on_rent)) * 100, on_hand
    )


def stock_measures() -> list[Column]:
    """Return the four stock measures for a catalogue row. Negative quantities are used as is."""
    return [
        (F.col("dvdquantityonhand") + F.col("dvdquantityonrent")).alias(
            "dvdtotalquantity"
        ),
        F.col("dvdquantitylost").alias("dvdtotallost"),
        F.col("dvdquantityonrent").alias("dvdtotalrent"),
        round_to_bigint(stock_percentage()).alias("dvdpercentagestock"),
    ]


def _conform_dimension_keys(
    df: DataFrame, genre: DataFrame, rating: DataFrame
) -> DataFrame:
    with_genre = lookup_or_null_key(df, genre.select("genreid"), "genreid")
    return lookup_or_null_key(with_genre, rating.select("ratingid"), "ratingid")


def fact_inventory(
    stg_dvd: DataFrame,
    genre: DataFrame,
    rating: DataFrame,
    run_date: date,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each staged DVD's stock at first ingestion, keyed by ingestion month and the run's year.

    Staging never updates a DVD, so this is not month-end stock; use ``inventory_month_end`` for that.
    ``extra_cols`` lists DVD columns to pass through so that reports can avoid a join.
    """
    monthid = (F.month("ingestion_timestamp") + run_date.year * 100).cast("long")
    return _conform_dimension_keys(stg_dvd, genre, rating).select(
        "dvdid",
        "genreid",
        "ratingid",
        monthid.alias("monthid"),
        *stock_measures(),
        *extra_cols
    )


def get_month_end_snapshots(dvd_history: DataFrame) -> DataFrame:
    """Return each DVD's latest snapshot for every month in which it has one, adding ``monthid``."""
    return get_month_end_rows(dvd_history, ["dvdid"], "snapshot_ts")


def inventory_month_end(
    dvd_history: DataFrame, genre: DataFrame, rating: DataFrame
) -> DataFrame:
    """Compute actual month-end stock per DVD from catalogue snapshots. Missing months aren't filled."""
    return _conform_dimension_keys(
        get_month_end_snapshots(dvd_history), genre, rating
    ).select("dvdid", "monthid", "genreid", "ratingid", *stock_measures())
