"""DuckDB reference queries for the inventory reports."""

from reelmart.queries import common_sql as common

_ON_HAND = "sum(dvdquantityonhand)"

MOST_STOCKED_DVD = """
SELECT * EXCLUDE (arrived_at), arrived_at AS ingestion_timestamp FROM dvd
ORDER BY dvdquantityonhand DESC NULLS LAST, dvdid LIMIT 1"""

TOP_TITLES_IN_STOCK = f"""
SELECT row_number() OVER (ORDER BY stock_percentage DESC NULLS LAST, dvdtitle NULLS LAST) AS place, *
FROM (
    SELECT dvdtitle, sum({common.stock_percentage()})::BIGINT AS stock_percentage
    FROM dvd GROUP BY ALL)
QUALIFY place <= 10"""

INVENTORY_STAR_REPORT = f"""
SELECT genrename, ratingname, 202300 + month(arrived_at) AS monthid, count(*) AS dvds,
       sum(dvdquantityonhand + dvdquantityonrent)::BIGINT AS total_quantity,
       sum(dvdquantityonrent)::BIGINT AS total_rent, sum(dvdquantitylost)::BIGINT AS total_lost,
       {common.divide_and_round(f"100 * ({_ON_HAND} - sum(dvdquantityonrent))", _ON_HAND)}
           AS stock_percentage
FROM dvd LEFT JOIN genre USING (genreid) LEFT JOIN rating USING (ratingid) GROUP BY ALL"""

DVDS_LOST_PER_MONTH = f"""
SELECT monthid, sum(loss)::BIGINT AS copies_lost, count(*) FILTER (loss > 0) AS dvds_with_loss
FROM (
    SELECT monthid, dvdquantitylost - coalesce(
               lag(dvdquantitylost) OVER (PARTITION BY dvdid ORDER BY monthid), 0) AS loss
    FROM ({common.MONTH_END_SNAPSHOTS}) WHERE dvdquantitylost IS NOT NULL)
GROUP BY ALL"""

OVERSTOCKED_DVDS = f"""
SELECT dvdid, count(*) AS months, min({common.stock_percentage()}) AS min_percentage,
       last(dvdquantityonhand ORDER BY monthid) AS latest_onhand
FROM ({common.MONTH_END_SNAPSHOTS})
WHERE dvdquantityonhand IS NOT NULL AND dvdquantityonrent IS NOT NULL
GROUP BY dvdid HAVING min(dvdquantityonhand) > 0 AND min_percentage >= 80"""

# Concurrent rentals can only peak at the start of a month or when a rental is shipped.
STOCK_AGAINST_DEMAND = f"""
WITH loans AS (
    SELECT DISTINCT rentalid, dvdid, rentalshippeddate AS shipped,
           coalesce(rentalreturneddate, 'infinity') AS returned
    FROM rental),
instants AS (
    SELECT dvdid, date_trunc('month', snapshot_ts)::TIMESTAMP AS moment FROM dvd_history
    UNION
    SELECT dvdid, shipped FROM loans),
levels AS (
    SELECT i.dvdid, moment, {common.month_of("moment")} AS monthid, count(*) AS loans_out
    FROM instants i JOIN loans l ON l.dvdid = i.dvdid AND shipped <= moment AND moment < returned
    GROUP BY ALL)
SELECT dvdid, monthid, dvdquantityonhand + dvdquantityonrent AS copies,
       coalesce(max(loans_out), 0) AS peak_out, copies - peak_out AS surplus
FROM ({common.MONTH_END_SNAPSHOTS}) LEFT JOIN levels USING (dvdid, monthid)
GROUP BY dvdid, monthid, copies"""

QUEUE_SHORTFALL = f"""
SELECT dvdid, count(DISTINCT memberid) AS waiting,
       count(DISTINCT memberid) FILTER (dvdqueueposition = 1) AS first_choice,
       min(dateaddedinqueue) AS oldest_request,
       if(dvdquantityonhand > 0, dvdquantityonhand, 0) AS available, waiting - available AS shortfall
FROM ({common.good_lines("rentalqueue")}) JOIN dvd USING (dvdid)
GROUP BY dvdid, available HAVING shortfall > 0"""
