"""Reports on member identity, location and value.

``members`` must contain one current row per member.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.numeric import (
    RateTier,
    null_to_zero,
    tiered_rate,
    round_to_two_places,
)
from reelmart.functions.temporal import date_of, days_between, month_id, year_of
from reelmart.functions.text import empty_to_null, lower_ascii
from reelmart.mart.members import (
    DAYS_PER_MONTH,
    DISCOUNT_TIERS,
    join_member_state,
    add_member_value,
)
from reelmart.operators.components import connected_components
from reelmart.operators.joins import HotKeys, lookup_join
from reelmart.operators.ranking import top_n_rows
from reelmart.operators.star import Dimension, star_query

# Approximate percentiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def most_valued_members(
    members: DataFrame, membership: DataFrame, as_of: date, count: int = 100
) -> DataFrame:
    """Return the top members by unrounded value, counting each member once."""
    member_values = add_member_value(members, membership, F.lit(as_of)).filter(
        F.isnotnull("exact_value")
    )
    return top_n_rows(member_values, [F.desc("exact_value"), "memberid"], count).select(
        "memberid", "place", "memberfirstname", "memberlastname", "membervalue"
    )


def discount_offers(
    members: DataFrame, membership: DataFrame, as_of: date
) -> DataFrame:
    """Return the value and the single applicable discount for each member with a known plan."""
    member_values = add_member_value(members, membership, F.lit(as_of))
    return member_values.select("memberid", "membershipid", "membervalue", "discount")


def tier_outlook(
    members: DataFrame,
    membership: DataFrame,
    as_of: date,
    tiers: Sequence[RateTier] = DISCOUNT_TIERS,
) -> DataFrame:
    """Return the days until the next tier, and its discount, for each member below the top tier."""
    price = F.col("membershipmonthlyprice")
    value = F.col("exact_value")
    thresholds = sorted(tier.at_least for tier in tiers if tier.at_least is not None)
    next_threshold = F.coalesce(
        *[F.when(value < threshold, threshold) for threshold in thresholds]
    )
    days_needed = F.ceil(F.try_divide(next_threshold * DAYS_PER_MONTH, price)).cast(
        "int"
    )
    projected_value = price * F.col("days_needed") / DAYS_PER_MONTH
    return (
        add_member_value(members, membership, F.lit(as_of), tiers)
        .filter((price > 0) & (value < thresholds[-1]))
        .withColumn("days_needed", days_needed)
        .select(
            "memberid",
            "membervalue",
            "discount",
            (
                F.col("days_needed") - days_between("membershipsincedate", F.lit(as_of))
            ).alias("days_to_go"),
            round_to_two_places(price * tiered_rate(projected_value, tiers)).alias(
                "next_discount"
            ),
        )
    )


def payment_lapses(payment: DataFrame) -> DataFrame:
    """Find gaps between each member's paid periods, with inclusive start and end dates.

    A positive payment covers its payment date through its paid-until date. Payments are
    pre-aggregated to one row per member and day, so the date range bounds each window partition.
    """
    paid_on = date_of("amountpaiddate")
    paid_until = date_of("amountpaiduntildate")
    prior_days_window = (
        Window.partitionBy("memberid")
        .orderBy("paid_on")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        payment.filter((F.col("amountpaid") > 0) & (paid_until >= paid_on))
        .groupBy("memberid", paid_on.alias("paid_on"))
        .agg(F.max(paid_until).alias("until"))
        .withColumn("covered", F.max("until").over(prior_days_window))
        .select(
            "memberid",
            F.date_add("covered", 1).alias("first_day"),
            F.date_sub("paid_on", 1).alias("last_day"),
            (days_between("covered", "paid_on") - 1).alias("unpaid_days"),
        )
        .filter(F.col("unpaid_days") > 0)
    )


def state_popularity(
    members: DataFrame, zipcode: DataFrame, states: DataFrame
) -> DataFrame:
    """Rank all states by member count. The unpartitioned window has only one row per state."""
    member_counts = (
        join_member_state(members, zipcode, states).groupBy("stateid").count()
    )
    state_totals = states.join(member_counts, "stateid", "left").select(
        "stateid", "statename", null_to_zero("count").alias("members")
    )
    return state_totals.withColumn(
        "place", F.rank().over(Window.orderBy(F.desc("members"))).cast("long")
    )


def month_end_values(
    history: DataFrame, membership: DataFrame, last_month: date, months: int = 12
) -> DataFrame:
    """Compute value and discount at each trailing month end, using the member version valid that day."""
    first_day = F.lit(last_month.replace(day=1))
    month_ends = F.array(
        *[F.last_day(F.add_months(first_day, -offset)) for offset in range(months)]
    )
    month_end = F.col("month_end")
    is_effective = (date_of("valid_from") <= month_end) & (
        F.isnull("valid_to") | (date_of("valid_to") > month_end)
    )
    snapshots = history.withColumn("month_end", F.explode(month_ends)).filter(
        is_effective
    )
    return add_member_value(snapshots, membership, month_end).select(
        month_id(month_end).alias("monthid"),
        "memberid",
        "membershipid",
        "membervalue",
        "discount",
    )


def value_quantiles(
    offers: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of member value per plan using mergeable sketches."""
    fractions = [percentile / 100 for percentile in percentiles]
    plan_quantiles = (
        offers.filter(F.isnotnull("membervalue"))
        .groupBy("membershipid")
        .agg(
            F.count("*").alias("members"),
            F.percentile_approx("membervalue", fractions, QUANTILE_ACCURACY).alias(
                "value_estimate"
            ),
        )
        .withColumn("percentile", F.lit(list(percentiles)).cast("array<bigint>"))
    )
    estimates = F.inline(F.arrays_zip("percentile", "value_estimate"))
    return plan_quantiles.select("membershipid", "members", estimates).select(
        "membershipid", "percentile", "members", "value_estimate"
    )


def member_overview(
    members: DataFrame,
    membership: DataFrame,
    rental: DataFrame,
    payment: DataFrame,
    reviews: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return each member's computed value with their actual payment, rental and review totals.

    Each activity table is aggregated to one row per member before joining to avoid fan-out.
    """
    rental_stats = (
        rental.select("rentalid", "memberid", "rentalrequestdate")
        .distinct()
        .groupBy("memberid")
        .agg(
            F.count("*").alias("rentals"),
            F.max("rentalrequestdate").alias("last_rental"),
        )
    )
    payment_stats = (
        payment.select("paymentid", "memberid", "amountpaid")
        .distinct()
        .groupBy("memberid")
        .agg(F.count("*").alias("payments"), F.sum("amountpaid").alias("paid"))
    )
    review_stats = reviews.groupBy("memberid").agg(F.count("*").alias("reviews"))
    overview = add_member_value(members, membership, F.lit(as_of), how="left")
    for activity in (rental_stats, payment_stats, review_stats):
        overview = overview.join(activity, "memberid", "left")
    amount_paid = round_to_two_places(null_to_zero("paid"))
    value = round_to_two_places("exact_value")
    return overview.select(
        "memberid",
        *[
            null_to_zero(name).alias(name)
            for name in ("rentals", "payments", "reviews")
        ],
        "last_rental",
        amount_paid.alias("amount_paid"),
        value.alias("computed_value"),
        (amount_paid - value).alias("paid_minus_value"),
    )


def member_star_report(
    measures: DataFrame,
    rental: DataFrame,
    dvd: DataFrame,
    payment: DataFrame,
    plans: DataFrame,
    states: DataFrame,
) -> DataFrame:
    """Aggregate member facts by state, plan, payment year and DVD release year.

    A member's fact row count in each group is their rental count for the release year times their
    payment count for the payment year. Joining yearly counts avoids a row-level many-to-many join.
    """
    releases = dvd.select("dvdid", year_of("dvdreleasedate").alias("release_year"))
    rental_counts = (
        lookup_join(rental.select("memberid", "dvdid"), releases, "dvdid", "inner")
        .groupBy("memberid", "release_year")
        .agg(F.count("*").alias("rental_rows"))
    )
    payment_counts = payment.groupBy(
        "memberid", year_of("amountpaiddate").alias("payment_year")
    ).agg(F.count("*").alias("payment_rows"))
    fact_row_count = F.col("rental_rows") * F.col("payment_rows")
    return star_query(
        measures.join(payment_counts, "memberid").join(rental_counts, "memberid"),
        [
            Dimension(states, "stateid", ["statename"]),
            Dimension(plans, "membershipid", ["membershiptype"]),
        ],
        by=["statename", "membershiptype", "payment_year", "release_year"],
        measures={
            "fact_rows": F.sum(fact_row_count),
            "members": F.count("*"),
            "membervalue": F.sum(F.col("membervalue") * fact_row_count),
            "discount": F.sum(F.col("discount") * fact_row_count),
        },
    )


def linked_accounts(extracts: DataFrame) -> DataFrame:
    """Group accounts into connected components by any phone number or email they have ever shared.

    Accounts that share a contact are linked only to the lowest member ID among them, so a contact
    shared by n accounts produces n - 1 edges between distinct accounts.
    """
    phone = F.concat(F.lit("phone:"), F.nullif("memberphone", F.lit(0)).cast("string"))
    email = F.concat(F.lit("email:"), empty_to_null(lower_ascii(F.trim("memberemail"))))
    contacts = extracts.select(
        "memberid", F.explode(F.array(phone, email)).alias("contact")
    ).dropna()
    member_contacts = contacts.distinct()
    shared_contacts = (
        member_contacts.groupBy("contact")
        .agg(F.min("memberid").alias("lowest"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    edges = lookup_join(
        member_contacts,
        shared_contacts,
        "contact",
        "inner",
        hot=HotKeys(contacts, "contact"),
    )
    components = connected_components(edges.select("memberid", "lowest")).toDF(
        "memberid", "root"
    )
    accounts = (
        extracts.groupBy("memberid")
        .agg(F.min("membershipsincedate").alias("since"))
        .join(components, "memberid", "left")
        .select("memberid", F.coalesce("root", "memberid").alias("group_id"), "since")
    )
    groups = accounts.groupBy("group_id").agg(
        F.count("*").alias("accounts"), F.min("since").alias("customer_since")
    )
    return lookup_join(
        accounts.drop("since"), groups, "group_id", hot=HotKeys(components, "root")
    )
