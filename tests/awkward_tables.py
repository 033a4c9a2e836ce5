"""Generators for small raw tables that cover edge cases.

All data is synthetic, including the passwords and the corrupted lines. Keys are skewed: one member
and one DVD account for a third of the activity, and one rental is heavily duplicated. Values cover
boundary cases for calendars, tiers, daylight saving time and the CSV formats.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from reelmart.mart.sources import CSV_SOURCES, PARQUET_SCHEMAS

MEMBER_IDS = [2, 0, -4, 2**62, *range(3, 40)]
DVD_IDS = [7, 0, -9, 2**62, *range(8, 100)]

TIMES = [
    datetime.fromisoformat(text)
    for text in (
        "1500-03-01 00:00:00",
        "1970-01-01 00:00:00",
        "2014-12-31 23:59:59.999999",
        "2015-01-01 00:00:00",
        "2015-01-02 00:00:00",
        "2018-02-17 23:30:00",
        "2018-11-04 00:30:00",
        "2020-02-29 12:00:00.000001",
        "2022-12-31 23:59:59.999999",
        "2023-01-01 00:00:00",
        "2023-03-01 00:00:00",
        "2023-03-12 02:30:00",
        "2023-06-01 00:00:00",
        "2023-07-01 00:00:00",
        "2023-07-30 23:59:59.5",
        "2023-07-31 00:00:00",
        "2023-07-31 23:59:59",
        "2023-07-31 23:59:59.000001",
        "2030-12-31 23:59:59",
        "2031-01-01 00:00:00",
        "9999-12-31 23:59:59",
    )
]
ARRIVAL_TIMES = TIMES[6:18]
MEMBER_DAYS = [
    -30,
    0,
    99,
    100,
    119,
    120,
    199,
    200,
    240,
    299,
    300,
    359,
    360,
    449,
    450,
    1000,
]

NAMES = [
    None,
    "",
    " ",
    "\t",
    "Ann",
    "ann",
    "Ann ",
    "É",
    "𠮷田",
    "～",
    "O'Neil",
    "x" * 257,
]
COMMENTS = [
    *NAMES,
    'a,"b"',
    '"',
    '""',
    "\\",
    '\\"',
    "a\nb",
    "\n",
    "a\r\nb",
    "\r",
    "#",
    "null",
    "😀" * 300,
]
AMOUNTS = [
    None,
    *map(Decimal, ("20", "25", "20", "25", "20.01", "0", "-25", "9999999999.99")),
]
COUNTS = [None, -2, 0, 0, 1, 2, 5, 8, 17, 40, 40, 200]

# Valid and invalid raw CSV values for each data type.
VALID_FIELDS = {
    "bigint": ["1", "1", "2", "3", "7", "007", "-0", "-9", "12", "4611686018427387904"],
    "decimal(12,2)": ["20", "25.00", "-25.5", "0000000020.0"],
    "timestamp_ntz": [
        "2023-07-01 00:00:00",
        "2020-02-29 23:59:59",
        "2018-11-04 00:30:00",
    ],
    "string": [
        "Ann",
        " Ann ",
        "O'Neil",
        "''",
        "O’Neil",
        'a"b"',
        "\\",
        "#",
        "𠮷",
        "\t",
        "a ",
    ],
}
INVALID_FIELD_VALUES = {
    "bigint": ["+1", " 1", "1 ", "1.0", "1e3", "-", "٣", "9223372036854775808", "1 "],
    "decimal(12,2)": ["20.", ".5", "20.001", "12345678901", "1e1", "NaN"],
    "timestamp_ntz": [
        "2023-02-29 00:00:00",
        "2023-7-01 00:00:00",
        "2023-07-01",
        "2023-07-01T00:00:00",
        "2023-07-01 24:00:00",
        "2023-07-01 00:00:60",
        "2023-07-01 00:00:00.0",
    ],
    "string": ["a,b"],
}
QUOTED_TITLES = ['"a,b"', '"say ""hi"""', '""', '""""', '" "', '"\\"']


def generate_raw_tables(seed):
    """Generate the rows of every raw table as tuples, keyed by table name."""
    rng = random.Random(seed)
    pick = rng.choice

    def pick_skewed(keys):
        return keys[0] if rng.random() < 1 / 3 else pick(keys)

    def pick_ts():
        recent = datetime(2023, 7, 31) - timedelta(hours=rng.randrange(24 * 240))
        return pick([recent, recent, recent, pick([None, *TIMES])])

    def add_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(rows)
        return rows

    def make_snapshots(row, make_row, timestamps):
        snapshots = []
        for timestamp in timestamps:
            row = tuple(
                new if rng.random() < 0.07 else old for old, new in zip(row, make_row())
            )
            if rng.random() < 0.8:
                snapshots.append((*row, timestamp))
        return snapshots

    def make_dvd(dvdid):
        attributes = (
            pick(NAMES),
            pick([None, 1, 1, 1, 2, 3, 4, 9]),
            pick([None, 1, 2, 3, 9]),
        )
        return (
            dvdid,
            *attributes,
            pick_ts(),
            pick_ts(),
            pick(COUNTS),
            pick(COUNTS[:7]),
            pick(COUNTS),
        )

    def make_member(memberid):
        names = ("House", "Account") if memberid == 2 else (pick(NAMES), pick(NAMES))
        phone = pick([None, 0, rng.randrange(150)])
        email = pick(
            [
                None,
                "",
                "  ",
                *(f"{user}{rng.randrange(60)}@x" for user in ("a", " A", "É", "é")),
            ]
        )
        since = datetime(2023, 7, 31, 23) - timedelta(days=pick(MEMBER_DAYS))
        contact = (
            pick(NAMES),
            pick(NAMES),
            pick([None, 1, 1, 2, 2, 3, 4, 5, 6, 9]),
            phone,
            email,
        )
        plan = pick([None, 1, 1, 2, 2, 3, 4, 5, 9])
        return (
            memberid,
            *names,
            *contact,
            "made-up",
            plan,
            pick([since, since, since, pick_ts()]),
        )

    def make_review():
        review_ts = pick([pick_ts(), pick(ARRIVAL_TIMES)])
        if review_ts and review_ts.year > 2023 and seed % 2 == 0:
            review_ts = None
        stars = pick([None, -1, 0, 1, 2, 3, 4, 5, 5, 10])
        return (
            pick_skewed(MEMBER_IDS),
            pick_skewed(DVD_IDS),
            stars,
            review_ts,
            pick(COMMENTS),
            pick(ARRIVAL_TIMES),
        )

    rentals = [
        (
            i - 5,
            pick_skewed(MEMBER_IDS),
            pick_skewed(DVD_IDS),
            pick_ts(),
            pick_ts(),
            pick_ts(),
        )
        for i in range(600)
    ]
    payments = [
        (i - 5, pick_skewed(MEMBER_IDS), pick(AMOUNTS), pick_ts(), pick_ts())
        for i in range(150)
    ]
    tables = {
        "genre": [(1, "Drama"), (2, "Drama"), (3, None), (4, "drama "), (5, "Unused")],
        "rating": [(1, "A", '"fine"'), (2, None, '""'), (3, "A", None)],
        "states": [(1, "North"), (2, "North"), (3, None), (4, "Empty")],
        "zipcode": [
            (1, 1, 1, 1),
            (2, 1, 2, None),
            (3, None, 3, 1),
            (4, 4, 9, 1),
            (5, 5, None, 1),
        ],
        "membership": [
            (plan, name, limit, price and Decimal(price), None, Decimal("19.99"), 2)
            for plan, name, limit, price in (
                (1, "Two", 2, "20"),
                (2, "Two", None, "25"),
                (3, None, 0, "30"),
                (4, "Odd", 1, "12.50"),
                (5, "Free", 3, None),
            )
        ],
        "dvd": [(*make_dvd(dvdid), pick(ARRIVAL_TIMES)) for dvdid in DVD_IDS[:-5]],
        "dvd_history": add_duplicates(
            [
                snapshot
                for dvdid in DVD_IDS[:30] + DVD_IDS[-2:]
                for snapshot in make_snapshots(
                    make_dvd(dvdid), lambda: make_dvd(dvdid), ARRIVAL_TIMES
                )
            ]
        ),
        "member_extract": add_duplicates(
            [
                snapshot
                for memberid in MEMBER_IDS[:-3]
                for snapshot in make_snapshots(
                    make_member(memberid), lambda: make_member(memberid), ARRIVAL_TIMES
                )
            ]
        ),
        "dvdreview": add_duplicates([make_review() for _ in range(500)]),
        "rental": add_duplicates(rentals) + [rentals[0]] * 300,
        "payment": add_duplicates(payments),
        "landing_lines": _generate_landing_lines(rng),
    }
    return tables | _generate_later_deliveries(rng, tables["landing_lines"])


def _generate_later_deliveries(rng, first_delivery):
    """Generate redelivered files, both modified and unchanged, and a manifest for two payment snapshots."""
    new_lines = _generate_landing_lines(rng)
    second_delivery = [
        line for line in first_delivery if line[0].endswith(("dirty.csv", "[1].csv"))
    ]
    second_delivery += [line for line in new_lines if line[0].endswith("/a.csv")]
    third_delivery = [
        (path, 3 * line_no, text)
        for path, line_no, text in first_delivery
        if path.endswith("/a.csv")
    ]
    third_delivery += [
        (path.replace("day=2/bare", "_fixed"), *rest)
        for path, *rest in new_lines
        if "bare" in path
    ]
    parts = [
        (1, 0, "a"),
        (2, 0, "header_only"),
        (1, 1, "dirty"),
        (1, 1, "_fixed"),
        (1, 2, "never"),
    ]
    manifest = [
        (part, ARRIVAL_TIMES[snapshot_index], f"payment/{name}.csv")
        for part, snapshot_index, name in parts
    ]
    return {
        "landing_lines_2": second_delivery,
        "landing_lines_3": third_delivery,
        "payment_manifest": manifest,
    }


def _generate_landing_lines(rng):
    pick = rng.choice

    def make_line(source, corrupt):
        dtypes = [field.dataType.simpleString() for field in source.schema]
        fields = [
            pick(
                VALID_FIELDS[dtype][: -1 if field.nullable else None]
                + [""] * field.nullable
            )
            for field, dtype in zip(source.schema, dtypes)
        ]
        if source.format.quoted and rng.random() < 0.5:
            fields[:2] = f'"{rng.randrange(200)}"', pick(QUOTED_TITLES)
        if not corrupt:
            return ",".join(fields)
        index = rng.randrange(len(fields))
        unparseable = [
            *fields[:index],
            pick(INVALID_FIELD_VALUES[dtypes[index]]),
            *fields[index + 1 :],
        ]
        misquoted = [pick(['"1', '"1"x', '""', '"1" ']), *fields[1:]]
        malformed_rows = [unparseable] * 4 + [
            misquoted,
            ["", *fields[1:]],
            fields[:-1],
            [*fields, ""],
            [" "],
        ]
        return ",".join(pick(malformed_rows))

    files = {
        "notes/readme.txt": ["not a source"],
        "loose.csv": ["1"],
        "rental/blank.csv": ["", ""],
    }
    for source in CSV_SOURCES:
        if source.name == "role":
            continue
        header = [",".join(source.schema.names).upper()]
        files[f"{source.name}/a.csv"] = [
            "",
            *header,
            *(make_line(source, False) for _ in range(4)),
            "",
        ]
        files[f"{source.name}/again 100%+[1].csv"] = files[f"{source.name}/a.csv"]
        files[f"{source.name}/header_only.csv"] = header
        if source.name not in ("genre", "membership", "rating", "state", "zipcode"):
            files[f"{source.name}/day=2/bare.csv"] = [
                make_line(source, False) for _ in range(30)
            ]
            files[f"{source.name}/dirty.csv"] = header + [
                make_line(source, i % 2) for i in range(80)
            ]
    rows = [
        (path, i + 1, text)
        for path, lines in files.items()
        for i, text in enumerate(lines)
    ]
    rng.shuffle(rows)
    return rows


def write(folder, tables):
    """Write every raw table as a Parquet file. Tables missing from ``tables`` are written empty."""
    for name, schema in PARQUET_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
