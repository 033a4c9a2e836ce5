"""Rental and rating metrics for cast and crew, joined through the DVD-person bridge table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.numeric import exact_ratio, round_to_two_places
from reelmart.operators.joins import NO_HOT_KEYS, HotKeys, lookup_join
from reelmart.operators.sets import union_by_name
from reelmart.sources.workspace import materialize


def cast_and_crew(
    credits: DataFrame,
    people: DataFrame,
    roles: DataFrame,
    dvd: DataFrame,
    rental: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Return one row per person and role credited on a catalogued DVD.

    ``people`` and ``roles`` must be unique by ID. ``rentals`` attributes all of a DVD's rentals to each
    credit, so it is not additive across people. ``shared_rentals`` allocates them equally among the DVD's
    credits. Facts are aggregated per DVD before joining the bridge table to avoid fan-out.
    """
    bridge = materialize(
        credits.select("personid", "roleid", "dvdid").distinct(), "credits"
    )
    sources = [
        dvd.selectExpr("dvdid", "1 AS catalogued"),
        bridge.selectExpr("dvdid", "1 AS credit"),
        rental.select("dvdid", "rentalid").distinct(),
        reviews.select("dvdid", "starvalue"),
    ]
    dvd_totals = (
        union_by_name(sources)
        .groupBy("dvdid")
        .agg(
            F.count("catalogued").alias("catalogued"),
            F.count("credit").alias("credits"),
            F.count("rentalid").alias("rentals"),
            F.count("starvalue").alias("reviews"),
            F.sum("starvalue").alias("stars"),
        )
    )
    measures = {
        "dvds": F.count("*"),
        "rentals": F.sum("rentals"),
        "shared_rentals": F.sum(F.col("rentals") / F.col("credits")),
        "reviews": F.sum("reviews"),
        "avg_stars": round_to_two_places(exact_ratio(F.sum("stars"), F.sum("reviews"))),
    }
    totals = (
        lookup_join(
            bridge,
            dvd_totals.filter("catalogued > 0 AND credits > 0"),
            "dvdid",
            "inner",
        )
        .groupBy("personid", "roleid")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
    )
    with_names = lookup_join(totals, people, "personid", hot=NO_HOT_KEYS)
    return lookup_join(
        with_names, roles, "roleid", hot=HotKeys(bridge, "roleid")
    ).select(
        "personid", "roleid", "personfirstname", "personlastname", "rolename", *measures
    )
