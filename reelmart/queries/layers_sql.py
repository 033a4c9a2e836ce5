"""DuckDB reference queries for the warehouse layers."""

from reelmart.queries import common_sql as common
from reelmart.queries.increments_sql import staged_reviews
from reelmart.queries.inventory_sql import TOP_TITLES_IN_STOCK
from reelmart.queries.members_sql import MEMBER_VALUE_BY_STATE, TOP_MEMBERS_BY_DISCOUNT
from reelmart.queries.ratings_sql import MEMBER_GENRE_RATINGS


def _key_counts(**tables: tuple[str, str]) -> str:
    return " UNION ALL ".join(f"""
        SELECT '{name}' AS table_name, count(*) AS row_count, count(DISTINCT {key}) AS key_count
        FROM {relation}""" for name, (relation, key) in tables.items())


def _control_totals(run_date: str, reviews: str) -> str:
    as_of = f"DATE '{run_date}'"
    dvd = f"(SELECT * FROM dvd WHERE arrived_at::DATE <= {as_of})"
    extracts = f"(SELECT * FROM member_extract WHERE extracted_at::DATE <= {as_of})"
    tables = {
        "dim_members": (
            f"({common.member_versions(extracts)})",
            "(valid_to IS NULL)::INT",
        ),
        "dim_dvd": (dvd, "dvdquantityonhand"),
        "fact_member": (f"({common.member_fact(extracts, dvd, as_of)})", "membervalue"),
        "fact_inventory": (dvd, "dvdquantityonhand + dvdquantityonrent"),
        "fact_review": (f"({common.review_fact(f'({reviews})', dvd)})", "avg_rating"),
    }
    return " UNION ALL ".join(f"""
        SELECT {as_of} AS run_date, '{name}' AS table_name, count(*) AS row_count,
               coalesce(sum({measure}), 0)::DECIMAL(38, 2) AS control_total
        FROM {relation}""" for name, (relation, measure) in tables.items())


def _latest_delivered_rows(source: str, key: str) -> str:
    return common.latest_line_per_key(common.loaded_lines(source), key)


def _upsert_cte(table: str, source: str, key: str, stays: str = "true") -> str:
    return f"""{table} AS (
        FROM (
            SELECT * FROM ({_latest_delivered_rows(source, key)})
            UNION BY NAME
            SELECT * FROM main.{table} WHERE {key} NOT IN (SELECT {key} FROM ({_latest_delivered_rows(source, key)})))
        WHERE {stays})"""


_STOCK_MEASURES = f"""
dvdquantityonhand + dvdquantityonrent AS dvdtotalquantity, dvdquantitylost AS dvdtotallost,
dvdquantityonrent AS dvdtotalrent, {common.stock_percentage()} AS dvdpercentagestock"""

_LATEST_COMPLETE_SNAPSHOT = f"""(
    SELECT max(copied_at) FROM payment_manifest WHERE copied_at NOT IN (
        SELECT copied_at FROM payment_manifest GROUP BY copied_at, pieceid
        HAVING NOT bool_or(file_path IN (
            SELECT file_path FROM landing_lines
            EXCEPT SELECT file_path FROM ({common.validated_lines("payment")}) WHERE reason IS NOT NULL))))"""

_PAYMENT_RETAIN_CONDITION = f"""{_LATEST_COMPLETE_SNAPSHOT} IS NULL OR paymentid IN (
    SELECT paymentid FROM ({common.loaded_lines("payment")}) JOIN payment_manifest USING (file_path)
    WHERE copied_at >= {_LATEST_COMPLETE_SNAPSHOT})"""

STAGING_LAYER_BUILD = _key_counts(
    stg_genre=("genre", "genreid"),
    stg_membership=("membership", "membershipid"),
    stg_payment=("payment", "paymentid"),
    stg_state=("states", "stateid"),
    stg_rating=("rating", "ratingid"),
    stg_dvd=("dvd", "dvdid"),
    stg_dvdreview=(f"({common.KEYED_REVIEWS})", "surrogate_id"),
    stg_member=(f"({common.MEMBER_VERSIONS})", "memberid"),
    stg_date=(f"({common.CALENDAR_DAYS})", "fulldate"),
    stg_month=(f"({common.CALENDAR_MONTHS})", "monthid"),
)

_DIMENSION_COUNTS = _key_counts(
    dim_dvd=("dvd", "dvdid"),
    dim_genre=("genre", "genreid"),
    dim_payment=("payment", "paymentid"),
    dim_state=("states", "stateid"),
    dim_rating=("rating", "ratingid"),
    dim_membership=("membership", "membershipid"),
    dim_members=(f"({common.MEMBER_VERSIONS})", "memberid"),
    dim_date=(f"({common.CALENDAR_DAYS})", "fulldate"),
    dim_month=(f"({common.CALENDAR_MONTHS})", "monthid"),
)

DIMENSION_LAYER_BUILD = f"""
SELECT table_name, if(table_name = 'dim_date', 'view', 'table') AS stored_as, row_count, key_count
FROM ({_DIMENSION_COUNTS})"""

STG_MEMBER = f"""
SELECT *, {common.RUN_TIME} AS ingestion_timestamp, if(valid_to IS NULL, 'Y', 'N') AS current_flag
FROM ({common.MEMBER_VERSIONS})"""

DIM_MEMBERS = f"""
SELECT memberid, memberfirstname, memberlastname,
       left(memberfirstname, 1) || left(memberlastname, 1) AS memberinitials,
       coalesce(nullif(memberaddres, ''), '1 Null Road') AS memberaddress,
       coalesce(memberphone, 0) AS memberphone, memberemail, membershipsincedate,
       if(valid_to IS NULL, 'Y', 'N') AS currentflag, {common.RUN_TIME} AS effectivetimestamp,
       valid_from, valid_to
FROM ({common.MEMBER_VERSIONS})"""

DVD_CATALOGUE_VIEW = """
SELECT dvdid, dvdtitle, g.genreid, genrename, r.ratingid, ratingname,
       replace(ratingdescription, '"', '') AS ratingdescription
FROM dvd d LEFT JOIN genre g ON g.genreid = d.genreid LEFT JOIN rating r ON r.ratingid = d.ratingid
"""

FACT_MEMBER = common.member_fact()

FACT_INVENTORY = f"""
SELECT dvdid, g.genreid, r.ratingid, 202300 + month(arrived_at) AS monthid, {_STOCK_MEASURES}
FROM dvd d LEFT JOIN genre g ON g.genreid = d.genreid LEFT JOIN rating r ON r.ratingid = d.ratingid
"""

FACT_REVIEW = f"SELECT * EXCLUDE (reviews) FROM ({common.review_fact()})"

INVENTORY_MONTH_END = f"""
SELECT dvdid, monthid, g.genreid, r.ratingid, {_STOCK_MEASURES}
FROM ({common.MONTH_END_SNAPSHOTS}) d
LEFT JOIN genre g ON g.genreid = d.genreid LEFT JOIN rating r ON r.ratingid = d.ratingid"""

MART_DAILY_REFRESH = f"""
{_control_totals("2023-07-30", staged_reviews("2023-07-31"))}
UNION ALL
{_control_totals("2023-07-31", staged_reviews("2023-07-31", "2023-08-01"))}"""

_FIRST_SEEN_DVDS = f"""dvd AS (
    FROM main.dvd
    UNION ALL BY NAME
    FROM ({_latest_delivered_rows("dvd", "dvdid")}) WHERE dvdid NOT IN (SELECT dvdid FROM main.dvd))"""


def dashboard_after_delivery(dvds_staged: bool) -> str:
    """Select the post-delivery dashboard as one table. Previously staged DVDs are not updated."""
    return f"""
WITH {_upsert_cte("genre", "genre", "genreid")},
{_upsert_cte("membership", "membership", "membershipid")},
{_upsert_cte("rental", "rental", "rentalid")},
{_upsert_cte("states", "state", "stateid")},
{_upsert_cte("zipcode", "zipcode", "zipcodeid")},
{_upsert_cte("payment", "payment", "paymentid", stays=_PAYMENT_RETAIN_CONDITION)},
{_FIRST_SEEN_DVDS if dvds_staged else _upsert_cte("dvd", "dvd", "dvdid")},
dvdreview AS (
    SELECT * EXCLUDE (arrived_at) FROM main.dvdreview
    UNION ALL
    SELECT * EXCLUDE (file_path, line_no) FROM ({common.loaded_lines("dvdreview")})),
member_extract AS (
    SELECT * FROM main.member_extract
    UNION ALL
    SELECT *, TIMESTAMP '2023-08-01' FROM ({_latest_delivered_rows("member", "memberid")}))
SELECT 'top_titles_in_stock' AS report, place, NULL::BIGINT AS memberid, NULL::BIGINT AS year,
       NULL::VARCHAR AS month, dvdtitle AS label, stock_percentage::DECIMAL(38, 2) AS value
FROM ({TOP_TITLES_IN_STOCK})
UNION ALL
SELECT 'member_genre_ratings', NULL, memberid, year, month, genrename, rating_sum
FROM ({MEMBER_GENRE_RATINGS})
UNION ALL
SELECT 'member_value_by_state', NULL, NULL, NULL, NULL, statename, membervalue
FROM ({MEMBER_VALUE_BY_STATE})
UNION ALL
SELECT 'top_members_by_discount', place, memberid, NULL, NULL,
       concat_ws(' ', memberfirstname, memberlastname), total_discount
FROM ({TOP_MEMBERS_BY_DISCOUNT})
""".replace(common.RUN_DATE, "DATE '2023-08-01'")


DELIVERY_TO_DASHBOARD = dashboard_after_delivery(dvds_staged=False)
