"""DuckDB SQL equivalents of the rating queries."""

from reelmart.queries import common_sql as common


def _mean_stars(group_key: str) -> str:
    return f"""
    SELECT {group_key}, genreid, count(*) AS reviews,
           {common.divide_and_round("sum(starvalue)", "count(*)")} AS avg_stars,
           sum(starvalue)::DOUBLE / count(*) AS mean
    FROM dvdreview JOIN dvd USING (dvdid)
    WHERE starvalue IS NOT NULL AND genreid IS NOT NULL GROUP BY ALL"""


MEMBER_GENRE_RATINGS = f"""
SELECT memberid, monthid // 100 AS year, strftime(make_date(2000, monthid % 100, 1), '%b') AS month,
       genrename, sum(avg_rating) AS rating_sum
FROM ({common.review_fact()}) JOIN genre USING (genreid)
WHERE memberid IN (SELECT memberid FROM member_extract) GROUP BY ALL"""

REVIEW_STAR_REPORT = f"""
SELECT genrename, monthid // 100 AS year, year(membershipsincedate) AS joined_year,
       count(*) AS fact_rows, count(DISTINCT memberid) AS members,
       {common.divide_and_round("sum(avg_rating)", "count(avg_rating)")} AS mean_rating
FROM ({common.review_fact()}) JOIN genre USING (genreid)
LEFT JOIN ({common.CURRENT_MEMBERS}) USING (memberid) GROUP BY ALL"""

MEMBER_GENRE_AVERAGE = f"SELECT * EXCLUDE (mean) FROM ({_mean_stars('memberid')})"

PREFERRED_GENRE = f"""
SELECT * EXCLUDE (mean) FROM ({_mean_stars("memberid")})
QUALIFY row_number() OVER (PARTITION BY memberid ORDER BY mean DESC, reviews DESC, genreid) = 1"""

GENRE_RECOMMENDATIONS = f"""
SELECT memberid,
       row_number() OVER (PARTITION BY memberid ORDER BY mean DESC, d.reviews DESC, dvdid) AS place,
       genreid, dvdid, d.avg_stars AS dvd_avg_stars
FROM ({PREFERRED_GENRE}) JOIN ({_mean_stars("dvdid")}) d USING (genreid)
ANTI JOIN rental USING (memberid, dvdid) ANTI JOIN dvdreview USING (memberid, dvdid)
WHERE dvdid IN (SELECT dvdid FROM dvd WHERE dvdquantityonhand > 0)
QUALIFY place <= 3"""
