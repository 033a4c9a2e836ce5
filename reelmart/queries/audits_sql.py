"""DuckDB reference queries for the audit jobs."""

from reelmart.queries import common_sql as common

_TRACKED = (
    "memberlastname",
    "memberinitial",
    "memberaddres",
    "memberphone",
    "memberemail",
)
_UNTRACKED = (
    "memberfirstname",
    "memberaddressid",
    "membershipid",
    "membershipsincedate",
)
_DVD_ATTRIBUTES = (
    "dvdtitle",
    "genreid",
    "ratingid",
    "dvdreleasedate",
    "theaterreleasedate",
    "dvdquantityonhand",
    "dvdquantityonrent",
    "dvdquantitylost",
)
_CHANGED_NAMES = ", ".join(
    f"CASE WHEN s.{name} IS DISTINCT FROM d.{name} THEN '{name}' END"
    for name in _DVD_ATTRIBUTES
)

LATE_REVIEW_AUDIT = """
WITH reviews AS (SELECT arrived_at::DATE AS arrival_date, reviewdate FROM dvdreview),
marks AS (
    SELECT arrival_date,
           (SELECT max(reviewdate) FROM reviews WHERE arrival_date < d.arrival_date)
               AS high_water_mark
    FROM (SELECT DISTINCT arrival_date FROM reviews) d)
SELECT arrival_date, high_water_mark, count(*) AS arrived,
       count(*) FILTER (reviewdate IS NULL) AS undated,
       count(*) FILTER (reviewdate < high_water_mark) AS behind_mark,
       count(*) FILTER (reviewdate = high_water_mark) AS at_mark,
       max(arrival_date - reviewdate::DATE) AS max_delay_days
FROM reviews JOIN marks USING (arrival_date) GROUP BY ALL"""

UNRENTED_REVIEW_AUDIT = f"""
SELECT {common.month_of("reviewdate")} AS monthid, count(*) AS reviews,
       count(*) FILTER (rentals = 0) AS never_rented,
       count(*) FILTER (first_request::DATE > reviewdate::DATE) AS rented_later
FROM dvdreview v, LATERAL (
    SELECT count(*) AS rentals, min(rentalrequestdate) AS first_request
    FROM rental r WHERE r.memberid = v.memberid AND r.dvdid = v.dvdid)
GROUP BY ALL"""

MEMBER_CHANGE_SUMMARY = " UNION ALL ".join(
    f"""
    SELECT extracted_at, '{name}' AS column_name, {name in _TRACKED} AS tracked, count(*) AS changed,
           count(*) FILTER ({name} IS NULL) AS to_null, count(*) FILTER (was IS NULL) AS from_null
    FROM (
        SELECT *, lag({name}) OVER life AS was FROM (SELECT DISTINCT * FROM member_extract)
        WINDOW life AS (PARTITION BY memberid ORDER BY extracted_at)
        QUALIFY row_number() OVER life > 1)
    WHERE {name} IS DISTINCT FROM was GROUP BY extracted_at"""
    for name in (*_TRACKED, *_UNTRACKED)
)

MEMBER_UNTRACKED_DRIFT = f"""
SELECT memberid, valid_from, extracted_at AS last_seen,
       c.membershipid AS stored_membershipid, s.membershipid AS source_membershipid,
       c.memberaddressid AS stored_memberaddressid, s.memberaddressid AS source_memberaddressid
FROM ({common.CURRENT_MEMBERS}) c
JOIN (
    SELECT * FROM member_extract
    QUALIFY row_number() OVER (PARTITION BY memberid ORDER BY extracted_at DESC) = 1
) s USING (memberid)
WHERE c.membershipid IS DISTINCT FROM s.membershipid
   OR c.memberaddressid IS DISTINCT FROM s.memberaddressid"""

STAGED_DVD_DRIFT = f"""
SELECT * FROM (
    SELECT coalesce(s.dvdid, d.dvdid) AS dvdid,
           CASE WHEN d.dvdid IS NULL THEN 'withdrawn' WHEN s.dvdid IS NULL THEN 'not_staged'
                ELSE 'stale' END AS status,
           CASE WHEN status = 'stale' THEN concat_ws(',', {_CHANGED_NAMES}) END AS changed_columns,
           d.dvdquantityonhand - s.dvdquantityonhand AS onhand_change
    FROM ({common.FIRST_SNAPSHOTS}) s FULL JOIN dvd d ON d.dvdid = s.dvdid)
WHERE changed_columns IS DISTINCT FROM ''"""

FACT_MEMBER_COVERAGE = f"""
WITH counted AS (
    SELECT memberid,
           (SELECT count(*) FROM rental JOIN dvd USING (dvdid) WHERE memberid = m.memberid)
               AS rental_rows,
           (SELECT count(*) FROM payment WHERE memberid = m.memberid) AS payment_rows
    FROM (SELECT memberid FROM member_extract UNION SELECT memberid FROM rental
          UNION SELECT memberid FROM payment) m)
SELECT counted.memberid,
       CASE WHEN c.memberid IS NULL THEN 'no_member' WHEN p.membershipid IS NULL THEN 'no_plan'
            WHEN z.zipcodeid IS NULL THEN 'no_zipcode' WHEN s.stateid IS NULL THEN 'no_state'
            WHEN rental_rows = 0 THEN 'no_rental' WHEN payment_rows = 0 THEN 'no_payment'
            ELSE 'included' END AS status,
       rental_rows, payment_rows, if(status = 'included', rental_rows * payment_rows, 0) AS fact_rows
FROM counted LEFT JOIN ({common.CURRENT_MEMBERS}) c ON c.memberid = counted.memberid
LEFT JOIN membership p ON p.membershipid = c.membershipid
LEFT JOIN zipcode z ON z.zipcodeid = c.memberaddressid LEFT JOIN states s ON s.stateid = z.stateid"""
