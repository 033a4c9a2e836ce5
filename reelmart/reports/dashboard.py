"""The four dashboard reports.

``members`` must contain only current versions, so that joins do not fan out and inflate measures.
The member fact table can be row-level or pre-aggregated, since the reports only sum it.
"""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.mart.staging import CALENDAR
from reelmart.operators.joins import NO_HOT_KEYS
from reelmart.operators.ranking import top_n_groups
from reelmart.operators.sets import exclude_tuples, union_by_name
from reelmart.operators.star import Dimension, star_query, join_dimensions

# The company's internal account, which would top the member ranking if not excluded.
HOUSE_ACCOUNT = {"memberfirstname": "House", "memberid": 2, "memberlastname": "Account"}


def top_titles_in_stock(
    fact: DataFrame, dvd: DataFrame | None = None, count: int = 10
) -> DataFrame:
    """Return the top titles by summed stock percentage, combining DVDs that share a title.

    Pass ``dvd`` to look up titles if the inventory fact table does not include them.
    """
    if dvd is not None:
        fact = join_dimensions(
            fact, [Dimension(dvd, "dvdid", ["dvdtitle"], hot=NO_HOT_KEYS)]
        )
    top_titles = top_n_groups(
        fact, "dvdtitle", F.sum("dvdpercentagestock"), "stock_percentage", count
    )
    return top_titles.select("place", "dvdtitle", "stock_percentage")


def member_genre_ratings(
    fact_review: DataFrame,
    members: DataFrame,
    genre: DataFrame,
    months: DataFrame,
    memberid: int | None = None,
    years: tuple[int, int] = (CALENDAR.first_year, CALENDAR.last_year),
) -> DataFrame:
    """Sum monthly ratings by genre name for each known member, optionally filtered to ``memberid``."""
    if memberid is not None:
        fact_review = fact_review.filter(F.col("memberid") == memberid)
    return star_query(
        fact_review,
        [
            Dimension(members, "memberid", required=True, hot=NO_HOT_KEYS),
            Dimension(genre, "genreid", ["genrename"]),
            Dimension(months, "monthid", ["year", "month"]),
        ],
        by=["memberid", "year", "month", "genrename"],
        measures={"rating_sum": F.sum("avg_rating")},
        where=F.col("year").between(*years),
    )


def member_value_by_state(fact_member: DataFrame, states: DataFrame) -> DataFrame:
    """Sum member value from the member fact table by state name."""
    return star_query(
        fact_member.groupBy("stateid").agg(F.sum("membervalue").alias("membervalue")),
        [Dimension(states, "stateid", ["statename"])],
        by=["statename"],
        measures={"membervalue": F.sum("membervalue")},
    )


def top_members_by_discount(
    fact_member: DataFrame,
    members: DataFrame,
    count: int = 10,
    excluded: Iterable[Mapping[str, Any]] = (HOUSE_ACCOUNT,),
) -> DataFrame:
    """Return the top members by total discount. Excluded members leave gaps in the ranking."""
    offers = fact_member.filter(F.isnotnull("discount"))
    top_members = top_n_groups(
        offers, "memberid", F.sum("discount"), "total_discount", count
    )
    with_names = top_members.join(members, "memberid").select(
        "memberid", "place", "memberfirstname", "memberlastname", "total_discount"
    )
    return exclude_tuples(with_names, excluded)


def combine_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the four reports into one long-format table, with each report's measure as ``value``."""
    report_columns = {
        "top_titles_in_stock": ("stock_percentage", ["place", "dvdtitle AS label"]),
        "member_genre_ratings": (
            "rating_sum",
            ["memberid", "year", "month", "genrename AS label"],
        ),
        "member_value_by_state": ("membervalue", ["statename AS label"]),
        "top_members_by_discount": (
            "total_discount",
            [
                "place",
                "memberid",
                "concat_ws(' ', memberfirstname, memberlastname) AS label",
            ],
        ),
    }
    combined = union_by_name(
        reports[name].selectExpr(
            f"'{name}' AS report", *labels, f"cast({measure} AS decimal(38,2)) AS value"
        )
        for name, (measure, labels) in report_columns.items()
    )
    return combined.select(
        "report", "place", "memberid", "year", "month", "label", "value"
    )
