"""DuckDB SQL equivalents of the model outputs that have an exact definition."""

_ITERATION_CTES = ",".join(
    f"""
    dvds_{iteration} AS MATERIALIZED (
        SELECT dvdid, sum(starvalue - mean - shift) / (count(*) + 5) AS shift
        FROM stars JOIN members_{iteration - 1} USING (memberid) GROUP BY dvdid),
    members_{iteration} AS MATERIALIZED (
        SELECT memberid, sum(starvalue - mean - shift) / (count(*) + 5) AS shift
        FROM stars JOIN dvds_{iteration} USING (dvdid) GROUP BY memberid)"""
    for iteration in range(1, 11)
)

BIAS_ADJUSTED_DVD_RATINGS = f"""
WITH stars AS MATERIALIZED (
    SELECT memberid, dvdid, starvalue, avg(starvalue) OVER () AS mean
    FROM dvdreview WHERE starvalue BETWEEN 1 AND 5),
members_0 AS (SELECT DISTINCT memberid, 0::DOUBLE AS shift FROM stars),
{_ITERATION_CTES}
SELECT dvdid, count(*) AS reviews, avg(starvalue) AS mean_stars,
       any_value(mean + shift) AS adjusted_stars
FROM stars JOIN dvds_10 USING (dvdid) GROUP BY dvdid"""
