"""Rental, payment and review activity over time and by dimension.

Rentals and payments can be delivered twice and are deduplicated here. Reviews are not.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.numeric import exact_ratio, null_to_zero, round_to_two_places
from reelmart.functions.temporal import date_id, date_of, days_between, month_id
from reelmart.mart.review_fact import add_genre_and_month
from reelmart.mart.staging import CALENDAR
from reelmart.operators.joins import HotKeys, lookup_join, lookup_as_of
from reelmart.operators.profiling import distinct_sketch
from reelmart.operators.sets import union_by_name
from reelmart.operators.star import Dimension, join_dimensions


def daily_activity(
    dates: DataFrame, rental: DataFrame, payment: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return zero-filled rental, payment and review totals for every day in the date dimension."""
    rental_events = rental.select(
        "rentalid", date_of("rentalrequestdate").alias("fulldate")
    )
    payment_events = payment.select(
        "paymentid", date_of("amountpaiddate").alias("fulldate"), "amountpaid"
    )
    review_events = reviews.select(
        date_of("reviewdate").alias("fulldate"), F.lit(1).alias("review")
    )
    totals = (
        union_by_name(
            [rental_events.distinct(), payment_events.distinct(), review_events]
        )
        .groupBy("fulldate")
        .agg(
            F.count("rentalid").alias("rentals"),
            F.count("paymentid").alias("payments"),
            F.sum("amountpaid").alias("amount_paid"),
            F.count("review").alias("reviews"),
        )
    )
    return dates.join(totals, "fulldate", "left").select(
        *dates.columns,
        null_to_zero("rentals").alias("rentals"),
        null_to_zero("payments").alias("payments"),
        round_to_two_places(null_to_zero("amount_paid")).alias("amount_paid"),
        null_to_zero("reviews").alias("reviews"),
    )


def genre_popularity(
    rental: DataFrame, reviews: DataFrame, dvd: DataFrame, genre: DataFrame
) -> DataFrame:
    """Rank genres by rentals within each month, with distinct renters and average star rating."""
    requests = rental.select("rentalid", "memberid", "dvdid", "rentalrequestdate")
    rental_counts = (
        add_genre_and_month(requests, "rentalrequestdate", dvd, genre)
        .groupBy("monthid", "genreid", "memberid")
        .agg(F.count_distinct("rentalid").alias("rentals"))
        .drop("memberid")
    )
    review_ratings = reviews.select("memberid", "dvdid", "starvalue", "reviewdate")
    genre_ratings = add_genre_and_month(
        review_ratings.filter(F.isnotnull("starvalue")), "reviewdate", dvd, genre
    )
    rental_rank = F.rank().over(
        Window.partitionBy("monthid").orderBy(F.desc("rentals"))
    )
    return (
        union_by_name(
            [rental_counts, genre_ratings.select("monthid", "genreid", "starvalue")]
        )
        .groupBy("monthid", "genreid")
        .agg(
            null_to_zero(F.sum("rentals")).alias("rentals"),
            F.count("rentals").alias("renters"),
            F.count("starvalue").alias("reviews"),
            round_to_two_places(
                exact_ratio(F.sum("starvalue"), F.count("starvalue"))
            ).alias("avg_stars"),
        )
        .withColumn("place", rental_rank.cast("long"))
    )


def monthly_revenue(payment: DataFrame, member_states: DataFrame) -> DataFrame:
    """Return revenue per state and month, with running totals. Unknown states are null.

    Payments are pre-aggregated by member and month so that hot member keys do not skew the join.
    """
    member_totals = (
        payment.filter(CALENDAR.covers("amountpaiddate"))
        .select(
            "paymentid",
            "memberid",
            "amountpaid",
            month_id("amountpaiddate").alias("monthid"),
        )
        .distinct()
        .groupBy("memberid", "monthid")
        .agg(F.count("*").alias("payments"), F.sum("amountpaid").alias("paid"))
    )
    cumulative_revenue = F.sum("revenue").over(
        Window.partitionBy("stateid").orderBy("monthid")
    )
    return (
        member_totals.join(
            member_states.select("memberid", "stateid"), "memberid", "left"
        )
        .groupBy("stateid", "monthid")
        .agg(
            F.sum("payments").alias("payments"),
            F.count("*").alias("payers"),
            round_to_two_places(null_to_zero(F.sum("paid"))).alias("revenue"),
        )
        .withColumn("revenue_to_date", cumulative_revenue)
    )


def join_member_as_of(rental: DataFrame, history: DataFrame) -> DataFrame:
    """Join each rental to the member's name, address and plan as of the request time."""
    member_columns = ["valid_from", "memberlastname", "memberaddres", "membershipid"]
    return lookup_as_of(
        rental.select("rentalid", "memberid", "rentalrequestdate").distinct(),
        history.select("memberid", *member_columns, "valid_to"),
        "memberid",
        "rentalrequestdate",
        hot=HotKeys(rental, "memberid"),
    ).drop("valid_to")


def member_descriptions(
    members: DataFrame, plans: DataFrame, zipcode: DataFrame, states: DataFrame
) -> DataFrame:
    """Look up each current member's plan and state names, leaving unmatched ones null."""
    addresses = zipcode.withColumnRenamed("zipcodeid", "memberaddressid")
    return join_dimensions(
        members,
        [
            Dimension(plans, "membershipid", ["membershiptype"]),
            Dimension(addresses, "memberaddressid", ["stateid"]),
            Dimension(states, "stateid", ["statename"]),
        ],
    ).select("memberid", "membershiptype", "statename")


def wide_rentals(
    rental: DataFrame, catalogue: DataFrame, descriptions: DataFrame
) -> DataFrame:
    """Return one denormalized row per rental with its dimension attributes.

    The small lookup tables are pre-joined to the DVDs and members, so rentals need only two joins.
    """
    distinct_rentals = rental.select(
        "rentalid",
        "memberid",
        "dvdid",
        date_id("rentalrequestdate").alias("dateid"),
        days_between("rentalrequestdate", "rentalshippeddate").alias("days_to_ship"),
        days_between("rentalshippeddate", "rentalreturneddate").alias("days_out"),
    ).distinct()
    titles = catalogue.select("dvdid", "dvdtitle", "genrename", "ratingname")
    with_member = lookup_join(
        distinct_rentals, descriptions, "memberid", hot=HotKeys(rental, "memberid")
    )
    return lookup_join(
        with_member, titles, "dvdid", hot=HotKeys(rental, "dvdid")
    ).select(
        "rentalid",
        "memberid",
        "dvdid",
        "dateid",
        "dvdtitle",
        "genrename",
        "ratingname",
        "membershiptype",
        "statename",
        "days_to_ship",
        "days_out",
    )


def monthly_audience_sketches(
    rental: DataFrame, dvd: DataFrame, genre: DataFrame
) -> DataFrame:
    """Build a mergeable HyperLogLog sketch (``audience``) of renters per genre and month."""
    requests = rental.select("memberid", "dvdid", "rentalrequestdate")
    return (
        add_genre_and_month(requests, "rentalrequestdate", dvd, genre)
        .groupBy("genreid", "monthid")
        .agg(distinct_sketch("memberid").alias("audience"))
    )


def audience_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct members per genre for each month, each year and all time (``all``)."""
    year = F.expr("string(monthid div 100)")
    month = F.format_string("%s-%02d", year, F.col("monthid") % 100)
    return (
        sketches.withColumn("period", F.explode(F.array(month, year, F.lit("all"))))
        .groupBy("genreid", "period")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("audience")).alias("members_estimate")
        )
    )
