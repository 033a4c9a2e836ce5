"""DuckDB reference queries for the rental, payment and review activity jobs."""

from reelmart.queries import common_sql as common

_HOME_STATES = f"""
SELECT memberid, membershipid, s.stateid, statename FROM ({common.CURRENT_MEMBERS})
LEFT JOIN zipcode z ON zipcodeid = memberaddressid LEFT JOIN states s ON s.stateid = z.stateid"""

DAILY_ACTIVITY_CALENDAR = f"""
SELECT strftime(fulldate, '%Y%m%d')::BIGINT AS dateid, fulldate,
       {common.month_of("fulldate")} AS monthid, strftime(fulldate, '%a') AS day,
       strftime(fulldate, '%b') AS month, quarter(fulldate) AS quarter,
       strftime(fulldate, '%Y') AS year,
       (SELECT count(DISTINCT rentalid) FROM rental WHERE rentalrequestdate::DATE = fulldate)
           AS rentals,
       (SELECT count(DISTINCT paymentid) FROM payment WHERE amountpaiddate::DATE = fulldate)
           AS payments,
       (SELECT coalesce(sum(amountpaid), 0) FROM (SELECT DISTINCT * FROM payment)
        WHERE amountpaiddate::DATE = fulldate)::DECIMAL(38, 2) AS amount_paid,
       (SELECT count(*) FROM dvdreview WHERE reviewdate::DATE = fulldate) AS reviews
FROM ({common.CALENDAR_DAYS})"""

GENRE_POPULARITY_MONTHLY = f"""
WITH rented AS (
    SELECT {common.month_of("rentalrequestdate")} AS monthid, genreid,
           count(DISTINCT rentalid) AS rentals, count(DISTINCT memberid) AS renters
    FROM rental JOIN dvd USING (dvdid) JOIN genre USING (genreid)
    WHERE year(rentalrequestdate) BETWEEN 2015 AND 2030 GROUP BY ALL),
reviewed AS (
    SELECT {common.month_of("reviewdate")} AS monthid, genreid, count(*) AS reviews,
           {common.divide_and_round("sum(starvalue)", "count(*)")} AS avg_stars
    FROM dvdreview JOIN dvd USING (dvdid) JOIN genre USING (genreid)
    WHERE year(reviewdate) BETWEEN 2015 AND 2030 AND starvalue IS NOT NULL GROUP BY ALL)
SELECT monthid, genreid, coalesce(rentals, 0) AS rentals, coalesce(renters, 0) AS renters,
       coalesce(reviews, 0) AS reviews, avg_stars,
       rank() OVER (PARTITION BY monthid ORDER BY coalesce(rentals, 0) DESC) AS place
FROM rented FULL JOIN reviewed USING (monthid, genreid)"""

MONTHLY_REVENUE_BY_STATE = f"""
SELECT *, sum(revenue) OVER (PARTITION BY stateid ORDER BY monthid) AS revenue_to_date
FROM (
    SELECT stateid, {common.month_of("amountpaiddate")} AS monthid, count(*) AS payments,
           count(DISTINCT memberid) AS payers,
           coalesce(sum(amountpaid), 0)::DECIMAL(38, 2) AS revenue
    FROM (SELECT DISTINCT * FROM payment) LEFT JOIN ({_HOME_STATES}) USING (memberid)
    WHERE year(amountpaiddate) BETWEEN 2015 AND 2030 GROUP BY ALL)"""

RENTAL_MEMBER_AS_OF = f"""
SELECT rentalid, r.memberid, rentalrequestdate, valid_from, memberlastname, memberaddres,
       membershipid
FROM rental r
LEFT JOIN ({common.MEMBER_VERSIONS}) v ON v.memberid = r.memberid AND valid_from <= rentalrequestdate
QUALIFY row_number() OVER (PARTITION BY rentalid ORDER BY valid_from DESC) = 1"""

RENTAL_WIDE_TABLE = f"""
SELECT rentalid, memberid, dvdid, strftime(rentalrequestdate, '%Y%m%d')::BIGINT AS dateid, dvdtitle,
       genrename, ratingname, memmbershiptype AS membershiptype, statename,
       rentalshippeddate::DATE - rentalrequestdate::DATE AS days_to_ship,
       rentalreturneddate::DATE - rentalshippeddate::DATE AS days_out
FROM (SELECT DISTINCT * FROM rental)
LEFT JOIN dvd USING (dvdid) LEFT JOIN genre USING (genreid) LEFT JOIN rating USING (ratingid)
LEFT JOIN ({_HOME_STATES}) USING (memberid) LEFT JOIN membership USING (membershipid)"""

CAST_AND_CREW_REPORT = f"""
WITH credits AS (
    SELECT DISTINCT personid, roleid, dvdid FROM ({common.loaded_lines("moviepersonrole")})
    WHERE dvdid IN (SELECT dvdid FROM dvd)),
shares AS (SELECT *, 1 / count(*) OVER (PARTITION BY dvdid) AS share FROM credits)
SELECT personid, roleid, personfirstname, personlastname, rolename, dvds, coalesce(rentals, 0) AS rentals,
       coalesce(shared_rentals, 0) AS shared_rentals, coalesce(reviews, 0) AS reviews, avg_stars
FROM (SELECT personid, roleid, count(*) AS dvds FROM credits GROUP BY ALL)
LEFT JOIN (
    SELECT personid, roleid, count(*) AS rentals, fsum(share) AS shared_rentals
    FROM shares JOIN (SELECT DISTINCT rentalid, dvdid FROM rental) USING (dvdid) GROUP BY ALL
) USING (personid, roleid)
LEFT JOIN (
    SELECT personid, roleid, count(starvalue) AS reviews,
           {common.divide_and_round("sum(starvalue)", "count(starvalue)")} AS avg_stars
    FROM credits JOIN dvdreview USING (dvdid) GROUP BY ALL
) USING (personid, roleid)
LEFT JOIN ({common.latest_line_per_key(common.loaded_lines("movieperson"), "personid")}) USING (personid)
LEFT JOIN ({common.latest_line_per_key(common.loaded_lines("role"), "roleid")}) USING (roleid)"""
