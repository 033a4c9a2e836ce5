"""DuckDB SQL equivalents of the load and export results."""

from reelmart.queries.common_sql import FILE_LAYOUTS, loaded_lines, validated_lines

RAW_LAYER_LOAD = " UNION ALL ".join(
    [
        *(
            f"""
            SELECT '{source}' AS table_name,
                   (SELECT count(DISTINCT file_path) FROM landing_lines
                    WHERE starts_with(file_path, '{source}/')) AS files,
                   count(DISTINCT file_path) FILTER ('{file_format}' <> 'lenient') AS failed_files,
                   count(*) AS bad_lines,
                   (SELECT count(*) FROM ({loaded_lines(source)})) AS rows_loaded
            FROM ({validated_lines(source)}) WHERE reason IS NOT NULL"""
            for source, (file_format, _) in FILE_LAYOUTS.items()
        ),
        "SELECT 'payment_history', 0, 0, 0, 0",
    ]
)

# The delivery number is appended to the path so that each delivery of a file is validated separately.
_FILE_VALIDATION_COUNTS = " UNION ALL ".join(
    f"""
    SELECT file_path AS sending, count(*) - count(reason) AS good, count(reason) AS bad,
           bad > 0 AND '{file_format}' <> 'lenient' AS failed
    FROM ({validated_lines(source, "sent")}) GROUP BY file_path"""
    for source, (file_format, _) in FILE_LAYOUTS.items()
)

DELIVERY_LOAD_LEDGER = f"""
WITH lines AS (
    SELECT 1::BIGINT AS delivery, * FROM landing_lines
    UNION ALL SELECT 2, * FROM landing_lines_2
    UNION ALL SELECT 3, * FROM landing_lines_3),
sent AS (SELECT file_path || delivery AS file_path, line_no, line_text FROM lines),
files AS (SELECT delivery, file_path, list(line_text ORDER BY line_no) AS content FROM lines GROUP BY ALL)
SELECT * EXCLUDE (good, bad), if(status = 'loaded', coalesce(good, 0), 0) AS rows_loaded,
       if(status = 'skipped', 0, coalesce(bad, 0)) AS bad_lines
FROM (
    SELECT delivery, file_path, regexp_extract(file_path, '^([^/]*)/', 1) AS source,
           CASE WHEN failed THEN 'failed'
                WHEN delivery > min(delivery) OVER (PARTITION BY file_path, content) THEN 'skipped'
                ELSE 'loaded' END AS status, good, bad
    FROM files LEFT JOIN ({_FILE_VALIDATION_COUNTS}) ON sending = file_path || delivery)
WHERE source IN {tuple(FILE_LAYOUTS)}"""

LANDING_FILE_LISTING = """
SELECT file_path, split_part(file_path, '/', 1) AS source,
       sum(strlen(line_text) + 1)::BIGINT AS size_bytes, count(*) AS line_count
FROM landing_lines GROUP BY ALL"""

REVIEW_CSV_LOAD_STRICT = (
    f"SELECT * EXCLUDE (line_no) FROM ({loaded_lines('dvdreview')})"
)

DVD_CSV_LOAD_QUOTED = f"SELECT * EXCLUDE (line_no) FROM ({loaded_lines('dvd')})"

RENTAL_CSV_LOAD_LENIENT = (
    f"SELECT * EXCLUDE (file_path, line_no) FROM ({loaded_lines('rental')})"
)

CSV_REJECT_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source, file_path, line_text, reason
    FROM ({validated_lines(source)}) WHERE reason IS NOT NULL"""
    for source, (file_format, _) in FILE_LAYOUTS.items()
    if file_format == "lenient"
)

CSV_FAILED_FILES = " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source, file_path, count(reason) AS bad_lines,
           count(*) - count(reason) AS good_lines,
           min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line,
           first(reason ORDER BY line_no) FILTER (reason IS NOT NULL) AS reason
    FROM ({validated_lines(source)}) GROUP BY file_path HAVING bad_lines > 0"""
    for source, (file_format, _) in FILE_LAYOUTS.items()
    if file_format != "lenient"
)

REVIEW_CSV_EXPORT = (
    "SELECT * REPLACE (nullif(reviewcomment, '') AS reviewcomment) FROM dvdreview"
)

PERSON_NAME_CLEAN = f"""
SELECT personid, personfirstname, nullif(replace(personlastname, '''', ''), '') AS personlastname,
       personinitial, persondateofbirth
FROM ({loaded_lines("movieperson")})"""
