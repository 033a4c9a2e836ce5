"""Source table definitions for the rental business's operational system.

The misspelt column names ``memberaddres`` and ``memmbershiptype`` come from the source system.
The dimension models correct them.
"""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from reelmart.sources.csv_lines import LENIENT, QUOTED, STRICT, CsvSource
from reelmart.sources.location import Location

# Field specs as (data type, nullable).
ID = (LongType(), False)
NUMBER = (LongType(), True)
TEXT = (StringType(), True)
MONEY = (DecimalType(12, 2), True)
TIMESTAMP = (TimestampNTZType(), True)


def _schema(**fields: tuple[DataType, bool]) -> StructType:
    return StructType([StructField(name, *spec) for name, spec in fields.items()])


def _schema_with_timestamp(source: CsvSource, timestamp_col: str) -> StructType:
    return StructType(
        [*source.schema, StructField(timestamp_col, TimestampNTZType(), False)]
    )


CITY = CsvSource("city", _schema(cityid=ID, cityname=TEXT), STRICT)
DVD = CsvSource(
    "dvd",
    _schema(
        dvdid=ID,
        dvdtitle=TEXT,
        genreid=NUMBER,
        ratingid=NUMBER,
        dvdreleasedate=TIMESTAMP,
        theaterreleasedate=TIMESTAMP,
        dvdquantityonhand=NUMBER,
        dvdquantityonrent=NUMBER,
        dvdquantitylost=NUMBER,
    ),
    QUOTED,
)
REVIEW = CsvSource(
    "dvdreview",
    _schema(
        memberid=ID,
        dvdid=ID,
        starvalue=NUMBER,
        reviewdate=TIMESTAMP,
        reviewcomment=TEXT,
    ),
    STRICT,
)
GENRE = CsvSource("genre", _schema(genreid=ID, genrename=TEXT), STRICT)
MEMBER = CsvSource(
    "member",
    _schema(
        memberid=ID,
        memberfirstname=TEXT,
        memberlastname=TEXT,
        memberinitial=TEXT,
        memberaddres=TEXT,
        memberaddressid=NUMBER,
        memberphone=NUMBER,
        memberemail=TEXT,
        memberpassword=TEXT,
        membershipid=NUMBER,
        membershipsincedate=TIMESTAMP,
    ),
    STRICT,
)
MEMBERSHIP = CsvSource(
    "membership",
    _schema(
        membershipid=ID,
        memmbershiptype=TEXT,
        membershiplimitpermonth=NUMBER,
        membershipmonthlyprice=MONEY,
        membershipmonthlytax=MONEY,
        membershipdvdlostprice=MONEY,
        dvdattime=NUMBER,
    ),
    STRICT,
)
PERSON = CsvSource(
    "movieperson",
    _schema(
        personid=ID,
        personfirstname=TEXT,
        personlastname=TEXT,
        personinitial=TEXT,
        persondateofbirth=TIMESTAMP,
    ),
    STRICT,
)
CREDIT = CsvSource("moviepersonrole", _schema(personid=ID, roleid=ID, dvdid=ID), STRICT)
PAYMENT = CsvSource(
    "payment",
    _schema(
        paymentid=ID,
        memberid=ID,
        amountpaid=MONEY,
        amountpaiddate=TIMESTAMP,
        amountpaiduntildate=TIMESTAMP,
    ),
    STRICT,
)
RATING = CsvSource(
    "rating", _schema(ratingid=ID, ratingname=TEXT, ratingdescription=TEXT), LENIENT
)
RENTAL = CsvSource(
    "rental",
    _schema(
        rentalid=ID,
        memberid=ID,
        dvdid=ID,
        rentalrequestdate=TIMESTAMP,
        rentalshippeddate=TIMESTAMP,
        rentalreturneddate=TIMESTAMP,
    ),
    LENIENT,
)
QUEUE = CsvSource(
    "rentalqueue",
    _schema(memberid=ID, dvdid=ID, dateaddedinqueue=TIMESTAMP, dvdqueueposition=NUMBER),
    LENIENT,
)
ROLE = CsvSource("role", _schema(roleid=ID, rolename=TEXT), LENIENT)
STATE = CsvSource("state", _schema(stateid=ID, statename=TEXT), LENIENT)
ZIPCODE = CsvSource(
    "zipcode",
    _schema(zipcodeid=ID, zipcode=NUMBER, stateid=NUMBER, cityid=NUMBER),
    LENIENT,
)

LOOKUPS = (GENRE, MEMBERSHIP, RATING, STATE, ZIPCODE)

CSV_SOURCES = (
    CITY,
    DVD,
    REVIEW,
    GENRE,
    MEMBER,
    MEMBERSHIP,
    PERSON,
    CREDIT,
    PAYMENT,
    RATING,
    RENTAL,
    QUEUE,
    ROLE,
    STATE,
    ZIPCODE,
)

# This table has no source file; it is populated from the payment change log.
PAYMENT_HISTORY = _schema(
    paymenthistoryid=ID,
    memberid=NUMBER,
    paymentid=NUMBER,
    amountpaid=MONEY,
    amountpaid_new=MONEY,
    amountpaiddate=TIMESTAMP,
    amountpaiddate_new=TIMESTAMP,
    amountpaiduntildate=TIMESTAMP,
    amountpaiduntildate_new=TIMESTAMP,
    changetype=NUMBER,
    time_stamp=TIMESTAMP,
)

# ``changetype`` codes in the payment history.
INSERTION, CORRECTION, DELETION = 1, 2, 3

STOCK_COUNTS = ("dvdquantityonhand", "dvdquantityonrent", "dvdquantitylost")

# Raw-layer arrival timestamp column for each table that has one.
ARRIVAL_COLUMNS = {
    "dvd": "arrived_at",
    "dvdreview": "arrived_at",
    "member_extract": "extracted_at",
}

# Landing batches archived as tables of raw lines, in arrival order.
ARCHIVES = ("landing_lines", "landing_lines_2", "landing_lines_3")

PARQUET_SCHEMAS = {
    **dict.fromkeys(ARCHIVES, _schema(file_path=TEXT, line_no=ID, line_text=TEXT)),
    "dvd": _schema_with_timestamp(DVD, "arrived_at"),
    "dvd_history": _schema_with_timestamp(DVD, "snapshot_ts"),
    "dvdreview": _schema_with_timestamp(REVIEW, "arrived_at"),
    "genre": GENRE.schema,
    "member_extract": _schema_with_timestamp(MEMBER, "extracted_at"),
    "membership": MEMBERSHIP.schema,
    "payment": PAYMENT.schema,
    "payment_manifest": _schema(pieceid=ID, copied_at=TIMESTAMP, file_path=TEXT),
    "rating": RATING.schema,
    "rental": RENTAL.schema,
    "states": STATE.schema,
    "zipcode": ZIPCODE.schema,
}


class RawTables(Mapping[str, DataFrame]):
    """Mapping of raw tables stored as ``<folder>/<name>.parquet``, loaded lazily on first access."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in PARQUET_SCHEMAS:
            raise KeyError(f"there is no raw table {name}")
        if name not in self._opened:
            reader = self._spark.read.schema(PARQUET_SCHEMAS[name])
            self._opened[name] = reader.parquet(f"{self._folder}/{name}.parquet")
        return self._opened[name]

    def get(self, name: str, default: DataFrame | None = None) -> DataFrame | None:
        """Return an optional table, or ``default`` if its path does not exist."""
        return (
            self[name]
            if Location(self._spark, f"{self._folder}/{name}.parquet").exists()
            else default
        )

    def __iter__(self) -> Iterator[str]:
        return iter(PARQUET_SCHEMAS)

    def __len__(self) -> int:
        return len(PARQUET_SCHEMAS)
