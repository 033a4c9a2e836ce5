"""DuckDB SQL for the expected output of each streaming job after all input is processed."""

from reelmart.queries import common_sql as common

STREAM_REVIEW_APPEND = common.KEYED_REVIEWS

STREAM_FACT_REVIEW = common.review_fact()

STREAM_REVIEWS_AWAIT_DVDS = """
SELECT memberid, r.dvdid, starvalue, reviewdate, genreid,
       if(d.dvdid IS NULL, 'waiting', 'released') AS status
FROM dvdreview r LEFT JOIN dvd d ON d.dvdid = r.dvdid"""

STREAM_MEMBER_HISTORY = common.MEMBER_VERSIONS

STREAM_INVENTORY_MONTH_END = f"""
SELECT dvdid, monthid, snapshot_ts, dvdquantityonhand, dvdquantityonrent, dvdquantitylost
FROM ({common.MONTH_END_SNAPSHOTS})"""

STREAM_PAYMENT_CHECKS = """
SELECT amountpaiddate::DATE AS paid_date, count(DISTINCT paymentid) AS payments,
       count(*) - count(DISTINCT paymentid) AS repeated_rows,
       count(DISTINCT paymentid) FILTER (amountpaid <> 20 AND amountpaid <> 25) AS wrong_amount,
       count(DISTINCT paymentid) FILTER (amountpaid IS NULL) AS missing_amount,
       count(DISTINCT paymentid) FILTER (memberid NOT IN (SELECT memberid FROM member_extract))
           AS unknown_member
FROM payment GROUP BY paid_date"""

STREAM_RENTAL_FILE_INGEST = f"""
SELECT DISTINCT * EXCLUDE (file_path, line_no) FROM ({common.good_lines("rental")})"""
