"""DuckDB reference queries for the incrementally maintained tables."""

from reelmart.queries import common_sql as common


def staged_reviews(*cutoffs: str) -> str:
    """Select the staged reviews after one run per cutoff, each reading rows that arrived before it."""
    run_ctes = [f"run_0 AS ({common.KEYED_REVIEWS} WHERE false)"]
    for previous_run, cutoff in enumerate(cutoffs):
        previous_cte = f"run_{previous_run}"
        run_ctes.append(f"""run_{previous_run + 1} AS MATERIALIZED (
            SELECT * FROM {previous_cte}
            UNION ALL
            SELECT * FROM ({common.KEYED_REVIEWS}) r
            WHERE arrived_at < TIMESTAMP '{cutoff}' AND (
                NOT EXISTS (FROM {previous_cte})
                OR reviewdate >= (SELECT coalesce(max(reviewdate), '-infinity') FROM {previous_cte})
                AND NOT EXISTS (
                    FROM {previous_cte} s
                    WHERE s.memberid = r.memberid AND s.dvdid = r.dvdid
                      AND s.reviewdate = r.reviewdate)))""")
    return f"WITH {', '.join(run_ctes)} SELECT * FROM run_{len(cutoffs)}"


MEMBER_HISTORY_SNAPSHOT = f"""
SELECT * EXCLUDE (valid_from, valid_to), md5(memberid || '-' || valid_from) AS version_id,
       valid_from, valid_to
FROM ({common.MEMBER_VERSIONS})"""

STG_DVD_INCREMENTAL = f"""
SELECT * EXCLUDE (snapshot_ts), snapshot_ts AS ingestion_timestamp FROM ({common.FIRST_SNAPSHOTS})"""

STG_REVIEW_INCREMENTAL = staged_reviews("2023-01-01", "2023-06-01", "infinity")

DVD_DAILY_SNAPSHOT = """
SELECT DISTINCT snapshot_ts::DATE AS snapshot_date, * EXCLUDE (snapshot_ts) FROM dvd_history
QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY snapshot_ts::DATE)"""

DVD_HISTORY_COMPACTION = """
WITH copies AS (
    SELECT DISTINCT dvdid, snapshot_ts, dvdquantityonhand, dvdquantityonrent, dvdquantitylost
    FROM dvd_history),
streaks AS (
    SELECT *, row_number() OVER (PARTITION BY dvdid ORDER BY snapshot_ts) - row_number() OVER (
        PARTITION BY dvdid, dvdquantityonhand, dvdquantityonrent, dvdquantitylost
        ORDER BY snapshot_ts) AS streak
    FROM copies)
SELECT dvdid, min(snapshot_ts) AS valid_from,
       lead(min(snapshot_ts)) OVER (PARTITION BY dvdid ORDER BY min(snapshot_ts)) AS valid_to,
       dvdquantityonhand, dvdquantityonrent, dvdquantitylost, count(*) AS snapshots
FROM streaks GROUP BY dvdid, streak, dvdquantityonhand, dvdquantityonrent, dvdquantitylost"""

FACT_REVIEW_RESTATEMENT = f"""
SELECT * EXCLUDE (reviews) FROM ({common.review_fact()})
JOIN (
    SELECT {common.month_of("reviewdate")} AS monthid,
           max(CASE WHEN r.arrived_at < '2023-01-01' THEN 1
                    WHEN r.arrived_at < '2023-06-01' THEN 2 ELSE 3 END)::BIGINT AS written_by_run
    FROM dvdreview r JOIN dvd USING (dvdid) JOIN genre USING (genreid) GROUP BY ALL
) USING (monthid)"""

# The change log without ``paymenthistoryid``, which may be any unique number.
PAYMENT_CHANGES = f"""
SELECT coalesce(n.memberid, o.memberid) AS memberid, coalesce(n.paymentid, o.paymentid) AS paymentid,
       o.amountpaid, n.amountpaid AS amountpaid_new,
       o.amountpaiddate, n.amountpaiddate AS amountpaiddate_new,
       o.amountpaiduntildate, n.amountpaiduntildate AS amountpaiduntildate_new,
       CASE WHEN o.paymentid IS NULL THEN 1 WHEN n.paymentid IS NULL THEN 3 ELSE 2 END::BIGINT
           AS changetype,
       TIMESTAMP '2023-08-01' AS time_stamp
FROM (SELECT DISTINCT * FROM payment) o
FULL JOIN ({common.latest_line_per_key(common.good_lines("payment"), "paymentid")}) n
       ON n.paymentid = o.paymentid
WHERE o.paymentid IS DISTINCT FROM n.paymentid OR o.amountpaid IS DISTINCT FROM n.amountpaid
   OR o.amountpaiddate IS DISTINCT FROM n.amountpaiddate
   OR o.amountpaiduntildate IS DISTINCT FROM n.amountpaiduntildate"""

RENTAL_DELIVERY_UPSERT = f"""
WITH delivered AS ({common.latest_line_per_key(common.good_lines("rental"), "rentalid")})
SELECT DISTINCT *, 'kept' AS merge_action FROM rental ANTI JOIN delivered USING (rentalid)
UNION ALL
SELECT *, 'unchanged' FROM (FROM delivered INTERSECT FROM rental)
UNION ALL
SELECT *, if(rentalid IN (SELECT rentalid FROM rental), 'updated', 'inserted')
FROM (FROM delivered EXCEPT FROM rental)"""
