"""DuckDB SQL equivalents of the data-quality checks and profiles."""

from reelmart.queries import common_sql as common
from reelmart.queries.increments_sql import PAYMENT_CHANGES

_NEGATIVE_STOCK = "least(dvdquantityonhand, dvdquantityonrent, dvdquantitylost) < 0"
_IN_FUTURE = f"theaterreleasedate > {common.RUN_TIME}"
_VERSIONS = f"({common.MEMBER_VERSIONS})"


def column_profiles(*tables: str) -> str:
    """Build SQL for the row, null and distinct counts of each column in ``tables``, except the password."""
    return " UNION ALL ".join(f"""
        SELECT '{table}' AS table_name, column_name, counts[1] AS row_count,
               counts[1] - counts[2] AS null_count, counts[3] AS distinct_count
        FROM (
            UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM {table})
            ON COLUMNS(*) INTO NAME column_name VALUE counts)
        WHERE column_name <> 'memberpassword'""" for table in tables)


def _failure_counts(checks: list[tuple[str, str, str]]) -> str:
    return " UNION ALL ".join(f"""
        SELECT '{table}' AS table_name, '{check_name}' AS check_name, count(*) AS failures,
               count(*) = 0 AS passed
        FROM {failing_rows_sql}""" for table, check_name, failing_rows_sql in checks)


QUALITY_CHECK_SUITE = _failure_counts(
    [
        (
            "stg_dvd",
            "dvdid_unique",
            "(SELECT dvdid FROM dvd GROUP BY dvdid HAVING count(dvdid) > 1)",
        ),
        ("stg_dvd", "dvdid_not_null", "dvd WHERE dvdid IS NULL"),
        ("stg_dvd", "dvdtitle_not_empty", "dvd WHERE trim(dvdtitle, ' ') = ''"),
        ("stg_dvd", "onhand_positive", "dvd WHERE dvdquantityonhand <= 0"),
        ("stg_dvd", "theater_date_not_future", f"dvd WHERE {_IN_FUTURE}"),
        ("stg_dvd", "stock_not_negative", f"dvd WHERE {_NEGATIVE_STOCK}"),
        ("stg_member", "memberid_not_null", f"{_VERSIONS} WHERE memberid IS NULL"),
        (
            "stg_member",
            "memberaddres_not_empty",
            f"{_VERSIONS} WHERE trim(memberaddres, ' ') = ''",
        ),
        (
            "stg_payment",
            "membership_cost",
            "payment WHERE amountpaid <> 20 AND amountpaid <> 25",
        ),
    ]
)

_FILE_ONLY_TABLES = ", ".join(
    f"{source} AS ({common.loaded_lines(source)})"
    for source in ("city", "role", "movieperson", "moviepersonrole", "rentalqueue")
)

CHECK_FILE_ONLY_TABLES = f"WITH {_FILE_ONLY_TABLES}" + _failure_counts(
    [
        (
            table,
            f"{key}_unique",
            f"(SELECT {key} FROM {table} GROUP BY ALL HAVING count(*) > 1)",
        )
        for table, key in (
            ("city", "cityid"),
            ("role", "roleid"),
            ("movieperson", "personid"),
        )
    ]
    + [
        (
            table,
            f"{key}_known",
            f"(SELECT {key} FROM {table} WHERE {key} IS NOT NULL EXCEPT SELECT {key} FROM {parent})",
        )
        for table, key, parent in (
            ("zipcode", "cityid", "city"),
            ("moviepersonrole", "personid", "movieperson"),
            ("moviepersonrole", "roleid", "role"),
            ("moviepersonrole", "dvdid", "dvd"),
            ("rentalqueue", "memberid", "member_extract"),
            ("rentalqueue", "dvdid", "dvd"),
        )
    ]
    + [
        (table, f"{column}_fits", f"{table} WHERE length({column}) > {max_length}")
        for table, column, max_length in (
            ("city", "cityname", 100),
            ("role", "rolename", 256),
            ("movieperson", "personfirstname", 256),
            ("movieperson", "personlastname", 256),
            ("movieperson", "personinitial", 256),
        )
    ]
)

_LOOKUPS = ("genre", "membership", "rating", "state", "zipcode")
_DELIVERED_LOOKUPS = ", ".join(
    f"{source} AS ({common.loaded_lines(source)})" for source in _LOOKUPS
)

CHECK_DELIVERED_KEYS = f"WITH {_DELIVERED_LOOKUPS}, changes AS ({PAYMENT_CHANGES})" + _failure_counts(
    [
        (
            table,
            f"{table}id_unique",
            f"(SELECT {table}id FROM {table} GROUP BY ALL HAVING count(*) > 1)",
        )
        for table in _LOOKUPS
    ]
    + [
        (table, f"{column}_fits", f"{table} WHERE length({column}) > 256")
        for table, column in (
            ("genre", "genrename"),
            ("membership", "memmbershiptype"),
            ("rating", "ratingname"),
            ("rating", "ratingdescription"),
            ("state", "statename"),
        )
    ]
    + [
        ("payment_history", "paymenthistoryid_unique", "changes WHERE false"),
        ("payment_history", "paymentid_known", "changes WHERE false"),
        (
            "payment_history",
            "memberid_known",
            "(SELECT memberid FROM changes EXCEPT SELECT memberid FROM member_extract)",
        ),
    ]
)

CHECK_UNIQUE_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, ({key})::VARCHAR AS key_value, count(*) AS occurrences
    FROM {table} GROUP BY key_value HAVING count(*) > 1"""
    for table, key in (
        ("dvd", "dvdid"),
        ("rental", "rentalid"),
        ("payment", "paymentid"),
        ("dvdreview", "memberid || '-' || dvdid"),
    )
)

CHECK_RELATIONSHIPS = " UNION ALL ".join(
    f"""
    SELECT '{child}' AS child_table, '{column}' AS child_column, {column} AS missing_id,
           count(*) AS orphan_rows
    FROM {child} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT #1 FROM {parent})
    GROUP BY {column}"""
    for child, column, parent in (
        ("dvd", "genreid", "genre"),
        ("dvd", "ratingid", "rating"),
        ("dvdreview", "dvdid", "dvd"),
        ("rental", "dvdid", "dvd"),
        ("dvdreview", "memberid", "member_extract"),
        ("rental", "memberid", "member_extract"),
        ("payment", "memberid", "member_extract"),
        ("member_extract", "membershipid", "membership"),
        ("member_extract", "memberaddressid", "zipcode"),
        ("zipcode", "stateid", "states"),
    )
)

CHECK_MISSING_VALUES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name,
           if({column} IS NULL, 'not_null', 'not_empty') AS check_name, #1 AS row_id
    FROM {table} WHERE {column} IS NULL OR trim({column}::VARCHAR, ' ') = ''"""
    for table, column in (
        ("dvd", "dvdtitle"),
        ("member_extract", "memberaddres"),
        ("member_extract", "memberemail"),
        ("payment", "amountpaid"),
        ("rental", "rentalrequestdate"),
    )
)

CHECK_DVD_RANGES = f"""
SELECT dvdid, 'onhand_positive' AS check_name, dvdquantityonhand, theaterreleasedate
FROM dvd WHERE dvdquantityonhand <= 0
UNION ALL
SELECT dvdid, 'theater_date_not_future', dvdquantityonhand, theaterreleasedate
FROM dvd WHERE {_IN_FUTURE}"""

CHECK_MAX_LENGTH = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, #1 AS row_id,
           {max_length}::BIGINT AS max_length, length({column}) AS actual_length
    FROM {table} WHERE length({column}) > {max_length}"""
    for table, column, max_length in (
        ("member_extract", "memberinitial", 20),
        ("dvd", "dvdtitle", 256),
        ("dvdreview", "reviewcomment", 256),
        ("member_extract", "memberfirstname", 256),
        ("member_extract", "memberlastname", 256),
        ("member_extract", "memberaddres", 256),
        ("member_extract", "memberemail", 256),
    )
)

CHECK_CUSTOM_RULE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, #1 AS row_id,
           {column} AS checked_value, {lower_bound_col} AS bound_value
    FROM {table} WHERE {column} < {lower_bound_col}"""
    for table, column, lower_bound_col in (
        ("rental", "rentalshippeddate", "rentalrequestdate"),
        ("rental", "rentalreturneddate", "rentalshippeddate"),
        ("payment", "amountpaiduntildate", "amountpaiddate"),
        ("dvd", "dvdreleasedate", "theaterreleasedate"),
    )
)

CHECK_MEMBERSHIP_COST = """
SELECT paymentid, memberid, amountpaid AS amount_paid FROM payment
WHERE amountpaid <> 20 AND amountpaid <> 25"""

CHECK_STOCK_NOT_NEGATIVE = f"""
SELECT 'dvd' AS table_name, dvdid, NULL::TIMESTAMP AS snapshot_ts, COLUMNS('dvdquantity.*')
FROM dvd WHERE {_NEGATIVE_STOCK}
UNION ALL
SELECT 'dvd_history', dvdid, snapshot_ts, COLUMNS('dvdquantity.*')
FROM dvd_history WHERE {_NEGATIVE_STOCK}"""

CHECK_ACCEPTED_VALUES = """
SELECT starvalue, count(*) AS occurrences FROM dvdreview
WHERE starvalue NOT BETWEEN 1 AND 5 GROUP BY ALL"""

PROFILE_TABLES = column_profiles(
    "dvd", "dvdreview", "member_extract", "payment", "rental"
)
