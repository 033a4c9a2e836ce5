"""DuckDB SQL equivalents of the member queries."""

from reelmart.queries import common_sql as common

_VERSIONS_AT_MONTH_ENDS = f"""
SELECT * FROM ({common.MEMBER_VERSIONS})
JOIN (
    SELECT last_day(moment) AS month_end
    FROM generate_series(TIMESTAMP '2022-08-01', TIMESTAMP '2023-07-01', INTERVAL 1 MONTH) t(moment)
) ON valid_from::DATE <= month_end
QUALIFY row_number() OVER (PARTITION BY memberid, month_end ORDER BY valid_from DESC) = 1"""

MEMBER_VALUE_BY_STATE = f"""
SELECT statename, sum(membervalue)::BIGINT AS membervalue
FROM ({common.member_fact()}) JOIN states USING (stateid) GROUP BY ALL"""

TOP_MEMBERS_BY_DISCOUNT = f"""
SELECT memberid, place, memberfirstname, memberlastname, total_discount
FROM (
    SELECT memberid, sum(discount) AS total_discount,
           row_number() OVER (ORDER BY sum(discount) DESC, memberid) AS place
    FROM ({common.member_fact()}) WHERE discount IS NOT NULL GROUP BY memberid
) JOIN ({common.CURRENT_MEMBERS}) USING (memberid)
WHERE place <= 10
  AND NOT coalesce(memberfirstname = 'House' AND memberid = 2 AND memberlastname = 'Account', false)
"""

MEMBER_STAR_REPORT = f"""
SELECT statename, memmbershiptype AS membershiptype, year(amountpaiddate) AS payment_year,
       year(dvdreleasedate) AS release_year, count(*) AS fact_rows,
       count(DISTINCT memberid) AS members, sum(membervalue)::BIGINT AS membervalue,
       sum(discount) AS discount
FROM ({common.member_fact()})
JOIN states USING (stateid) JOIN membership USING (membershipid) JOIN dvd USING (dvdid)
JOIN (SELECT DISTINCT paymentid, amountpaiddate FROM payment) USING (paymentid)
GROUP BY ALL"""

MOST_VALUED_MEMBERS = f"""
SELECT memberid, row_number() OVER (ORDER BY worth DESC, memberid) AS place,
       memberfirstname, memberlastname, membervalue
FROM ({common.MEMBERS_WITH_VALUE}) WHERE worth IS NOT NULL QUALIFY place <= 100"""

STATE_POPULARITY = f"""
SELECT stateid, statename, count(memberid) AS members,
       rank() OVER (ORDER BY count(memberid) DESC) AS place
FROM states LEFT JOIN zipcode USING (stateid)
LEFT JOIN ({common.CURRENT_MEMBERS}) ON memberaddressid = zipcodeid
GROUP BY stateid, statename"""

DISCOUNT_OFFERS = f"""
SELECT memberid, membershipid, membervalue, discount FROM ({common.MEMBERS_WITH_VALUE})"""

DISCOUNT_TIER_OUTLOOK = f"""
WITH rising AS (
    SELECT memberid, membershipid, membershipsincedate, membervalue AS value_now,
           discount AS discount_now,
           (if(worth < 200 * 3000, 200, 300) * 3000 - worth + cents - 1) // cents AS days_to_go
    FROM ({common.MEMBERS_WITH_VALUE}) WHERE cents > 0 AND worth < 300 * 3000)
SELECT memberid, value_now AS membervalue, discount_now AS discount, days_to_go,
       later.discount AS next_discount
FROM ({common.with_member_value("FROM rising", f"{common.RUN_DATE} + days_to_go::INT")}) later"""

PAYMENT_LAPSES = """
WITH periods AS (
    SELECT DISTINCT memberid, amountpaiddate::DATE AS paid_on, amountpaiduntildate::DATE AS until
    FROM payment WHERE amountpaid > 0 AND until >= paid_on)
SELECT a.memberid, a.until + 1 AS first_day, min(b.paid_on) - 1 AS last_day,
       min(b.paid_on) - a.until - 1 AS unpaid_days
FROM periods a JOIN periods b ON b.memberid = a.memberid AND b.until > a.until
GROUP BY a.memberid, a.until HAVING unpaid_days > 0"""

MEMBER_VALUE_BACKFILL = f"""
SELECT {common.month_of("month_end")} AS monthid, memberid, membershipid, membervalue, discount
FROM ({common.with_member_value(_VERSIONS_AT_MONTH_ENDS, "month_end")})"""

MEMBER_OVERVIEW = f"""
SELECT *, (amount_paid - computed_value)::DECIMAL(38, 2) AS paid_minus_value
FROM (
    SELECT memberid,
           (SELECT count(DISTINCT rentalid) FROM rental WHERE memberid = m.memberid) AS rentals,
           (SELECT count(DISTINCT paymentid) FROM payment WHERE memberid = m.memberid) AS payments,
           (SELECT count(*) FROM dvdreview WHERE memberid = m.memberid) AS reviews,
           (SELECT max(rentalrequestdate) FROM rental WHERE memberid = m.memberid) AS last_rental,
           (SELECT coalesce(sum(amountpaid), 0) FROM (SELECT DISTINCT * FROM payment)
            WHERE memberid = m.memberid)::DECIMAL(38, 2) AS amount_paid,
           {common.divide_and_round("worth", "3000")} AS computed_value
    FROM (SELECT DISTINCT memberid FROM member_extract) m
    LEFT JOIN ({common.MEMBERS_WITH_VALUE}) USING (memberid)
)"""

LINKED_MEMBER_ACCOUNTS = """
WITH RECURSIVE contacts AS (
    SELECT DISTINCT memberid, nullif(memberphone, 0) AS phone,
           nullif(translate(trim(memberemail, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                            'abcdefghijklmnopqrstuvwxyz'), '') AS email
    FROM member_extract),
links AS (
    SELECT a.memberid AS one, b.memberid AS other FROM contacts a JOIN contacts b USING (phone)
    UNION
    SELECT a.memberid, b.memberid FROM contacts a JOIN contacts b USING (email)),
reach AS (
    SELECT memberid, memberid AS reached FROM contacts
    UNION
    SELECT memberid, other FROM reach JOIN links ON one = reached)
SELECT reach.memberid, min(reached) AS group_id, count(DISTINCT reached) AS accounts,
       min(membershipsincedate) AS customer_since
FROM reach JOIN member_extract e ON e.memberid = reached GROUP BY ALL"""

MEMBER_COHORT_VALUE = f"""
WITH cohorts AS (
    SELECT memberid, {common.month_of("membershipsincedate")} AS cohort_monthid
    FROM ({common.CURRENT_MEMBERS}) WHERE cohort_monthid BETWEEN 201501 AND 202307)
SELECT cohort_monthid, monthid, row_number() OVER life - 1 AS months_since, members,
       coalesce(renters, 0) AS renters, coalesce(payers, 0) AS payers,
       coalesce(net, 0)::DECIMAL(38, 2) AS revenue,
       {common.divide_and_round("sum(coalesce(net, 0)) OVER life", "members")} AS value_per_member
FROM (SELECT cohort_monthid, count(*) AS members FROM cohorts GROUP BY ALL)
JOIN ({common.CALENDAR_MONTHS}) ON monthid BETWEEN cohort_monthid AND 202307
LEFT JOIN (
    SELECT cohort_monthid, {common.month_of("rentalrequestdate")} AS monthid,
           count(DISTINCT memberid) AS renters
    FROM rental JOIN cohorts USING (memberid) GROUP BY ALL
) USING (cohort_monthid, monthid)
LEFT JOIN (
    SELECT cohort_monthid, {common.month_of("amountpaiddate")} AS monthid,
           count(DISTINCT memberid) FILTER (amountpaid > 0) AS payers, sum(amountpaid) AS net
    FROM (SELECT DISTINCT * FROM payment) JOIN cohorts USING (memberid) GROUP BY ALL
) USING (cohort_monthid, monthid)
WINDOW life AS (PARTITION BY cohort_monthid ORDER BY monthid)"""
