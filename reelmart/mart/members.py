"""Member SCD2 history, member value and discount eligibility."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.numeric import (
    RateTier,
    tiered_rate,
    round_to_two_places,
    round_to_bigint,
)
from reelmart.functions.temporal import days_between
from reelmart.operators.history import (
    ScdConfig,
    get_current_versions,
    build_scd2_history,
)
from reelmart.operators.joins import lookup_join

# Changing only the plan, zipcode or first name does not create a new version.
MEMBER_SCD_CONFIG = ScdConfig(
    keys=("memberid",),
    copied_at="extracted_at",
    tracked=(
        "memberlastname",
        "memberinitial",
        "memberaddres",
        "memberphone",
        "memberemail",
    ),
)

DAYS_PER_MONTH = 30

# Discount rate on the monthly price, by member value. Values in [100, 200) and (299, 300)
# match no tier and get no discount offer.
DISCOUNT_TIERS = (
    RateTier(Decimal("0.25"), at_least=300),
    RateTier(Decimal("0.10"), at_least=200, at_most=299),
    RateTier(Decimal("0.00"), below=100),
)


def drop_password(extracts: DataFrame) -> DataFrame:
    """Drop the password column, which must not leave the raw layer."""
    return extracts.drop("memberpassword")


def build_member_history(extracts: DataFrame) -> DataFrame:
    """Rebuild the full SCD2 member history from all extracts, equivalent to the persisted history."""
    return build_scd2_history(drop_password(extracts), MEMBER_SCD_CONFIG)


def get_current_members(extracts: DataFrame) -> DataFrame:
    """Return each member's current version. Members missing from later extracts are retained."""
    return get_current_versions(build_member_history(extracts))


def add_member_value(
    members: DataFrame,
    membership: DataFrame,
    as_of: Column,
    tiers: Sequence[RateTier] = DISCOUNT_TIERS,
    how: str = "inner",
) -> DataFrame:
    """Add the ``exact_value``, ``membershipcost``, ``membervalue`` and ``discount`` columns.

    A member's value is their plan's daily price times their days of membership on the ``as_of``
    date. Multiplying before dividing keeps a value like 25 * 360 / 30 exactly on its tier
    boundary. Members with an unknown plan are dropped, or get nulls if ``how`` is ``left``.
    """
    price = F.col("membershipmonthlyprice")
    tenure_days = days_between("membershipsincedate", as_of).cast("int")
    with_price = lookup_join(
        members, membership.select("membershipid", price), "membershipid", how
    )
    return with_price.withColumn(
        "exact_value", price * tenure_days / DAYS_PER_MONTH
    ).withColumns(
        {
            "membershipcost": round_to_bigint(price),
            "membervalue": round_to_bigint("exact_value"),
            "discount": round_to_two_places(price * tiered_rate("exact_value", tiers)),
        }
    )


def join_member_state(
    members: DataFrame, zipcode: DataFrame, states: DataFrame
) -> DataFrame:
    """Add ``stateid`` by zipcode lookup, dropping members whose zipcode or state has no match."""
    addresses = lookup_join(
        zipcode, states.select("stateid"), "stateid", "left_semi"
    ).select(F.col("zipcodeid").alias("memberaddressid"), "stateid")
    return lookup_join(members, addresses, "memberaddressid", "inner")
