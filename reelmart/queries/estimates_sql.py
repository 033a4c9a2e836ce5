"""DuckDB reference queries for the exact values that the estimates approximate."""

from reelmart.queries.quality_sql import column_profiles

EXACT_CARDINALITY = column_profiles("rental", "dvdreview", "payment", "dvd_history")

EXACT_KEY_ROWS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS key_value,
           count(*) AS key_rows, (SELECT count(*) FROM {table}) AS table_rows
    FROM {table} GROUP BY {column}"""
    for table in ("rental", "dvdreview")
    for column in ("dvdid", "memberid")
)

EXACT_GENRE_AUDIENCE = """
SELECT genreid, period, count(DISTINCT memberid) AS members
FROM (
    SELECT genreid, memberid,
           unnest([strftime(rentalrequestdate, '%Y-%m'), strftime(rentalrequestdate, '%Y'), 'all'])
               AS period
    FROM rental JOIN dvd USING (dvdid) JOIN genre USING (genreid)
    WHERE year(rentalrequestdate) BETWEEN 2015 AND 2030)
GROUP BY ALL"""
