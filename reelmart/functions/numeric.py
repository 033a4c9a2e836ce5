"""Exact arithmetic for measures. Decimals avoid floating-point errors when rounding ties."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmart.functions.columns import ColumnOrName, to_column


def exact_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide an amount with up to two decimal places by an integer, to 16 places; null on division by zero."""
    return F.try_divide(
        to_column(numerator).cast("decimal(24,2)"),
        to_column(denominator).cast("decimal(20,0)"),
    )


def round_to_bigint(col: ColumnOrName) -> Column:
    """Round to a bigint, with ties rounded away from zero."""
    return F.round(col, 0).cast("long")


def round_to_two_places(col: ColumnOrName) -> Column:
    """Round to ``decimal(38,2)``, with ties rounded away from zero."""
    return F.round(col, 2).cast("decimal(38,2)")


def null_to_zero(col: ColumnOrName) -> Column:
    """Replace null with zero."""
    return F.coalesce(col, F.lit(0))


@dataclass(frozen=True)
class RateTier:
    """A rate and the range of values it applies to. A bound of ``None`` means unbounded."""

    rate: Decimal
    at_least: int | None = None
    at_most: int | None = None
    below: int | None = None

    def holds(self, value: Column) -> Column:
        """Return whether the value falls within this tier."""
        in_range = value.isNotNull()
        if self.at_least is not None:
            in_range &= value >= self.at_least
        if self.at_most is not None:
            in_range &= value <= self.at_most
        if self.below is not None:
            in_range &= value < self.below
        return in_range


def tiered_rate(value: ColumnOrName, tiers: Sequence[RateTier]) -> Column:
    """Return the rate of the first matching tier, or null if none matches."""
    return F.coalesce(
        *[F.when(tier.holds(to_column(value)), F.lit(tier.rate)) for tier in tiers]
    )
