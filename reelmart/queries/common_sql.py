"""DuckDB SQL fragments shared by the reference queries.

The SQL favours clarity and uses none of the optimisations in the Spark jobs, so that it serves as
an independent check of their results.
"""

RUN_DATE = "DATE '2023-07-31'"
RUN_TIME = "TIMESTAMP '2023-07-31 23:59:59'"

# File format and schema of each source, with fields as name:type. A "!" marks a required field.
FILE_LAYOUTS = {
    "city": ("strict", "cityid:long! cityname:text"),
    "dvd": (
        "quoted",
        "dvdid:long! dvdtitle:text genreid:long ratingid:long dvdreleasedate:time"
        " theaterreleasedate:time dvdquantityonhand:long dvdquantityonrent:long"
        " dvdquantitylost:long",
    ),
    "dvdreview": (
        "strict",
        "memberid:long! dvdid:long! starvalue:long reviewdate:time reviewcomment:text",
    ),
    "genre": ("strict", "genreid:long! genrename:text"),
    "member": (
        "strict",
        "memberid:long! memberfirstname:text memberlastname:text memberinitial:text"
        " memberaddres:text memberaddressid:long memberphone:long memberemail:text"
        " memberpassword:text membershipid:long membershipsincedate:time",
    ),
    "membership": (
        "strict",
        "membershipid:long! memmbershiptype:text membershiplimitpermonth:long"
        " membershipmonthlyprice:money membershipmonthlytax:money membershipdvdlostprice:money"
        " dvdattime:long",
    ),
    "movieperson": (
        "strict",
        "personid:long! personfirstname:text personlastname:text personinitial:text"
        " persondateofbirth:time",
    ),
    "moviepersonrole": ("strict", "personid:long! roleid:long! dvdid:long!"),
    "payment": (
        "strict",
        "paymentid:long! memberid:long! amountpaid:money amountpaiddate:time"
        " amountpaiduntildate:time",
    ),
    "rating": ("lenient", "ratingid:long! ratingname:text ratingdescription:text"),
    "rental": (
        "lenient",
        "rentalid:long! memberid:long! dvdid:long! rentalrequestdate:time rentalshippeddate:time"
        " rentalreturneddate:time",
    ),
    "rentalqueue": (
        "lenient",
        "memberid:long! dvdid:long! dateaddedinqueue:time dvdqueueposition:long",
    ),
    "role": ("lenient", "roleid:long! rolename:text"),
    "state": ("lenient", "stateid:long! statename:text"),
    "zipcode": ("lenient", "zipcodeid:long! zipcode:long stateid:long cityid:long"),
}

_CONVERSIONS = {
    "text": "{0}",
    "long": "CASE WHEN regexp_full_match({0}, '-?[0-9]+') THEN try_cast({0} AS BIGINT) END",
    "money": (
        "CASE WHEN regexp_full_match({0}, '-?[0-9]{{1,10}}([.][0-9][0-9]?)?')"
        " THEN try_cast({0} AS DECIMAL(12, 2)) END"
    ),
    "time": (
        "CASE WHEN length({0}) = 19 AND try_cast({0} AS TIMESTAMP)::VARCHAR = {0}"
        " THEN try_cast({0} AS TIMESTAMP) END"
    ),
}


def whole(numerator: str, denominator: str) -> str:
    """Divide integers and round to an integer, half away from zero. Division by zero gives null."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"nullif({denominator}, 0)::HUGEINT"
    magnitude = f"(2 * abs({dividend}) + abs({divisor})) // (2 * abs({divisor}))"
    return f"(({magnitude}) * sign({dividend}) * sign({divisor}))::BIGINT"


def divide_and_round(numerator: str, denominator: str) -> str:
    """Divide a decimal (scale <= 2) by an integer and round to two places, half away from zero."""
    return f"({whole(f'100 * ({numerator})', denominator)} * 0.01)::DECIMAL(38, 2)"


def month_of(timestamp: str) -> str:
    """Convert a timestamp to a yyyyMM month key."""
    return f"(year({timestamp}) * 100 + month({timestamp}))"


def stock_percentage() -> str:
    """Compute the rounded in-stock percentage of a catalogue row."""
    return whole(
        "100 * (dvdquantityonhand::HUGEINT - dvdquantityonrent)", "dvdquantityonhand"
    )


def member_versions(extracts: str = "member_extract") -> str:
    """Select every member version with its validity interval (SCD Type 2)."""
    return f"""
    SELECT * EXCLUDE (extracted_at), extracted_at AS valid_from,
           lead(extracted_at) OVER (PARTITION BY memberid ORDER BY extracted_at) AS valid_to
    FROM (
        SELECT * FROM (SELECT DISTINCT * EXCLUDE (memberpassword) FROM {extracts})
        WINDOW life AS (PARTITION BY memberid ORDER BY extracted_at)
        QUALIFY row_number() OVER life = 1
             OR memberlastname IS DISTINCT FROM lag(memberlastname) OVER life
             OR memberinitial IS DISTINCT FROM lag(memberinitial) OVER life
             OR memberaddres IS DISTINCT FROM lag(memberaddres) OVER life
             OR memberphone IS DISTINCT FROM lag(memberphone) OVER life
             OR memberemail IS DISTINCT FROM lag(memberemail) OVER life
    )"""


def current_members(extracts: str = "member_extract") -> str:
    """Select the current version of each member."""
    return f"SELECT * FROM ({member_versions(extracts)}) WHERE valid_to IS NULL"


def with_member_value(members: str, as_of: str = RUN_DATE) -> str:
    """Select members with a known plan, adding value and discount. ``worth`` is value * 3000."""
    return f"""
    SELECT *, {whole("worth", "3000")} AS membervalue, {whole("cents", "100")} AS membershipcost,
           CASE WHEN worth >= 300 * 3000 THEN {divide_and_round("cents", "400")}
                WHEN worth BETWEEN 200 * 3000 AND 299 * 3000 THEN {divide_and_round("cents", "1000")}
                WHEN worth < 100 * 3000 THEN 0 END::DECIMAL(38, 2) AS discount
    FROM (
        SELECT m.*, memmbershiptype, (membershipmonthlyprice * 100)::BIGINT AS cents,
               cents * date_diff('day', membershipsincedate::DATE, {as_of}) AS worth
        FROM ({members}) m JOIN membership USING (membershipid)
    )"""


def member_fact(
    extracts: str = "member_extract", dvd: str = "dvd", as_of: str = RUN_DATE
) -> str:
    """Select the unaggregated member fact rows."""
    return f"""
    SELECT m.memberid, r.dvdid, s.stateid, p.paymentid, m.membershipid,
           strftime({as_of}, '%Y%m%d')::BIGINT AS dateid, membershipcost, membervalue, discount
    FROM ({with_member_value(current_members(extracts), as_of)}) m
    JOIN zipcode z ON z.zipcodeid = m.memberaddressid
    JOIN states s ON s.stateid = z.stateid
    JOIN rental r ON r.memberid = m.memberid
    JOIN {dvd} d ON d.dvdid = r.dvdid
    JOIN payment p ON p.memberid = m.memberid"""


def review_fact(reviews: str = "dvdreview", dvd: str = "dvd") -> str:
    """Select the review fact, with each group's review count as ``reviews``."""
    return f"""
    SELECT memberid, genreid, {month_of("reviewdate")} AS monthid, count(*) AS reviews,
           {divide_and_round("sum(starvalue)", "count(starvalue)")} AS avg_rating
    FROM {reviews} r JOIN {dvd} d USING (dvdid) JOIN genre USING (genreid)
    WHERE year(reviewdate) BETWEEN 2015 AND 2030
    GROUP BY ALL"""


def validated_lines(source: str, archive: str = "landing_lines") -> str:
    """Parse a source's data lines into typed fields, with a rejection ``reason`` if invalid."""
    file_format, layout = FILE_LAYOUTS[source]
    fields = [field.split(":") for field in layout.split()]
    raw_values = [
        f"nullif(parts[{position}], '')" for position in range(1, len(fields) + 1)
    ]
    cast_exprs = []
    bad_value_checks = []
    missing_checks = []
    for (name, field_type), raw_value in zip(fields, raw_values, strict=True):
        cast_exprs.append(
            f"{_CONVERSIONS[field_type.rstrip('!')].format(raw_value)} AS {name}"
        )
        bad_value_checks.append(f"({raw_value} IS NOT NULL AND {name} IS NULL)")
        if field_type.endswith("!"):
            missing_checks.append(f"{name} IS NULL")
    split_expr = "string_split(line_text, ',')"
    has_valid_quotes = "true"
    if file_format == "quoted":
        field_pattern = '("(?:[^"]|"")*"|[^",][^,]*|),'
        has_valid_quotes = (
            f"regexp_full_match(line_text || ',', '(?:{field_pattern})*')"
        )
        split_expr = f"""[CASE WHEN part LIKE '"%' THEN replace(part[2:-2], '""', '"') ELSE part END
                     FOR part IN regexp_extract_all(line_text || ',', '{field_pattern}', 1)]"""
    header_rows = 0 if file_format == "lenient" else 1
    return f"""
    SELECT * EXCLUDE (parts),
           CASE WHEN NOT {has_valid_quotes} THEN 'bad_quote'
                WHEN len(parts) <> {len(fields)} THEN 'field_count'
                WHEN {" OR ".join(bad_value_checks)} THEN 'bad_value'
                WHEN {" OR ".join(missing_checks)} THEN 'missing_required' END AS reason
    FROM (
        SELECT *, {", ".join(cast_exprs)}
        FROM (
            SELECT *, {split_expr} AS parts FROM {archive}
            WHERE starts_with(file_path, '{source}/') AND line_text <> ''
            QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY line_no) > {header_rows}
        )
    )"""


def good_lines(source: str, archive: str = "landing_lines") -> str:
    """Select a source's valid lines as ``file_path``, ``line_no`` and typed fields."""
    lines = validated_lines(source, archive)
    return f"SELECT * EXCLUDE (line_text, reason) FROM ({lines}) WHERE reason IS NULL"


def loaded_lines(source: str, archive: str = "landing_lines") -> str:
    """Select valid lines, excluding files with any invalid line unless the format is lenient."""
    if FILE_LAYOUTS[source][0] == "lenient":
        return good_lines(source, archive)
    return f"""
    SELECT * EXCLUDE (line_text, reason) FROM ({validated_lines(source, archive)})
    QUALIFY count(reason) OVER (PARTITION BY file_path) = 0"""


def latest_line_per_key(lines: str, key: str) -> str:
    """Deduplicate by key, keeping the typed fields of the last line in file and line order."""
    return f"""
    SELECT * EXCLUDE (file_path, line_no) FROM ({lines})
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY file_path DESC, line_no DESC) = 1"""


MEMBER_VERSIONS = member_versions()
CURRENT_MEMBERS = current_members()
MEMBERS_WITH_VALUE = with_member_value(CURRENT_MEMBERS)

MONTH_END_SNAPSHOTS = f"""
SELECT *, {month_of("snapshot_ts")} AS monthid FROM dvd_history
QUALIFY row_number() OVER (PARTITION BY dvdid, monthid ORDER BY snapshot_ts DESC) = 1"""

FIRST_SNAPSHOTS = """
SELECT * FROM dvd_history QUALIFY row_number() OVER (PARTITION BY dvdid ORDER BY snapshot_ts) = 1"""

CALENDAR_DAYS = """
SELECT moment::DATE AS fulldate
FROM generate_series(TIMESTAMP '2015-01-02', TIMESTAMP '2030-12-31', INTERVAL 1 DAY) t(moment)"""

CALENDAR_MONTHS = (
    f"SELECT DISTINCT {month_of('fulldate')} AS monthid FROM ({CALENDAR_DAYS})"
)

KEYED_REVIEWS = "SELECT md5(memberid || '-' || dvdid) AS surrogate_id, * FROM dvdreview"
