"""Validation and parsing of CSV lines against a declared schema.

Spark's CSV reader is too permissive for a load that must account for every line: it accepts
``+5`` and ``2023-1-5``, drops lines containing only spaces, doesn't enforce required fields, and
validates only the columns that a query selects. Files are therefore read as text. Each line is
validated with a regex built from the schema, and only valid lines are split and cast.

Line DataFrames have the columns ``file_path`` (whose top-level folder is the source name),
``line_position`` (any value that sorts in file order) and ``line_text``.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from reelmart.functions.columns import differs
from reelmart.functions.numeric import null_to_zero
from reelmart.operators.joins import lookup_join
from reelmart.operators.ranking import top_n_per_group
from reelmart.session import cached
from reelmart.sources.tables import Table
from reelmart.sources.workspace import materialize, scratch_folder

LINEAGE_COLUMNS = ("file_path", "line_position")


@dataclass(frozen=True)
class CsvFormat:
    """CSV layout options, and whether an invalid line rejects the whole file or only that line."""

    header: bool
    quoted: bool
    whole_files: bool


STRICT = CsvFormat(header=True, quoted=False, whole_files=True)
QUOTED = CsvFormat(header=True, quoted=True, whole_files=True)
LENIENT = CsvFormat(header=False, quoted=False, whole_files=False)


@dataclass(frozen=True)
class CsvSource:
    """A folder of CSV files. Fields map to the schema by position; non-nullable ones are required."""

    name: str
    schema: StructType
    format: CsvFormat


def _bounded_integer_pattern(limit: int) -> str:
    """Build a regex matching the integers from 0 to ``limit``, with optional leading zeros.

    A match has fewer digits than the limit, is lower at the first differing digit, or equals it.
    """
    digits = str(limit)
    below_limit_patterns = [
        rf"{digits[:i]}[0-{int(digit) - 1}]\d{{{len(digits) - i - 1}}}"
        for i, digit in enumerate(digits)
        if digit != "0"
    ]
    return rf"0*(?:\d{{1,{len(digits) - 1}}}|{'|'.join(below_limit_patterns)}|{digits})"


# Patterns for a 64-bit integer and a calendar-valid timestamp in yyyy-MM-dd HH:mm:ss format.
_LONG_PATTERN = f"-?{_bounded_integer_pattern(2**63 - 1)}|-0*{2**63}"
_MONTH_DAY_PATTERN = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_LEAP_YEAR_PATTERN = (
    r"\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"
)
_TIMESTAMP_PATTERN = (
    rf"(?!0000)(?:\d{{4}}-(?:{_MONTH_DAY_PATTERN})|(?:{_LEAP_YEAR_PATTERN})-02-29)"
    r" (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
)
_PLAIN_FIELD_PATTERN = "[^,]*+"
_QUOTABLE_FIELD_PATTERN = '"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+'
_FIELD_END_PATTERN = r"(?:,|\z)"


def _value_pattern(data_type: DataType) -> str:
    if isinstance(data_type, LongType):
        return _LONG_PATTERN
    if isinstance(data_type, TimestampNTZType):
        return _TIMESTAMP_PATTERN
    if isinstance(data_type, DecimalType) and 0 < data_type.scale < data_type.precision:
        return rf"-?\d{{1,{data_type.precision - data_type.scale}}}(?:\.\d{{1,{data_type.scale}}})?"
    raise TypeError(f"CSV fields of type {data_type.simpleString()} aren't supported")


def _line_pattern(source: CsvSource, typed: bool, filled: bool) -> str:
    """Build a regex matching lines with the expected field count.

    ``typed`` also checks values against their data types; ``filled`` rejects empty required fields.
    """
    quoted = source.format.quoted
    field_patterns = []
    for field in source.schema:
        if typed and not isinstance(field.dataType, StringType):
            value_pattern = f"(?:{_value_pattern(field.dataType)})?"
            field_pattern = (
                f'{value_pattern}|"{value_pattern}"' if quoted else value_pattern
            )
        else:
            field_pattern = _QUOTABLE_FIELD_PATTERN if quoted else _PLAIN_FIELD_PATTERN
        empty_pattern = '(?:"")?' if quoted else ""
        required_guard = (
            f"(?!{empty_pattern}{_FIELD_END_PATTERN})"
            if filled and not field.nullable
            else ""
        )
        # The atomic group prevents backtracking, so invalid lines are rejected in linear time.
        field_patterns.append(
            f"{required_guard}(?>(?:{field_pattern})(?={_FIELD_END_PATTERN}))"
        )
    return ",".join(field_patterns)


def _quoting_pattern(source: CsvSource) -> str:
    """Build a regex matching correctly quoted lines, or any line if the format is unquoted."""
    return (
        f"(?:(?:{_QUOTABLE_FIELD_PATTERN}),)*+(?:{_QUOTABLE_FIELD_PATTERN})"
        if source.format.quoted
        else "(?s:.*)"
    )


def _matches_source_pattern(
    sources: Sequence[CsvSource], build_pattern: Callable[[CsvSource], str]
) -> Column:
    """Return a predicate that tests each line against its source's pattern.

    The source name selects a branch of a single regex. With one expression per source, the
    generated method would grow too large for the JVM to compile.
    """
    branches = "|".join(
        f"{re.escape(source.name)}/{build_pattern(source)}" for source in sources
    )
    return F.concat_ws("/", "source", "line_text").rlike(rf"\A(?:{branches})\z")


def extract_source_name(path_column: str) -> Column:
    """Extract the source name, which is the top-level folder of the file path."""
    return F.substring_index(path_column, "/", 1)


def is_in_source_folders(sources: Sequence[CsvSource]) -> Column:
    """Return a predicate for files in the source folders. Supports Parquet predicate pushdown."""
    return F.expr(
        " OR ".join(f"startswith(file_path, '{source.name}/')" for source in sources)
    )


def validate_lines(lines: DataFrame, sources: Sequence[CsvSource]) -> DataFrame:
    """Filter lines to the given sources and add ``source`` and a rejection ``reason``.

    The reason is the first failed check of ``bad_quote``, ``field_count``, ``bad_value`` and
    ``missing_required``. It is null for valid lines, and for empty lines, which count as neither
    valid nor invalid.
    """
    is_valid = _matches_source_pattern(
        sources, partial(_line_pattern, typed=True, filled=True)
    )
    reason = (
        F.when((F.col("line_text") == "") | is_valid, None)
        .when(~_matches_source_pattern(sources, _quoting_pattern), "bad_quote")
        .when(
            ~_matches_source_pattern(
                sources, partial(_line_pattern, typed=False, filled=False)
            ),
            "field_count",
        )
        .when(
            ~_matches_source_pattern(
                sources, partial(_line_pattern, typed=True, filled=False)
            ),
            "bad_value",
        )
        .otherwise("missing_required")
    )
    source_lines = lines.filter(is_in_source_folders(sources)).withColumn(
        "source", extract_source_name("file_path")
    )
    return source_lines.withColumn("reason", reason)


def bad_lines(validated: DataFrame) -> DataFrame:
    """Return the invalid lines in the quarantine table's schema."""
    return validated.filter(F.isnotnull("reason")).select(
        "source", "file_path", "line_text", "reason"
    )


def parse_valid_lines(validated: DataFrame, source: CsvSource) -> DataFrame:
    """Parse one source's valid lines into typed columns, followed by ``LINEAGE_COLUMNS``."""
    if source.format.quoted:
        terminated_line = F.concat("line_text", F.lit(","))
        fields = F.transform(
            F.regexp_extract_all(
                terminated_line, F.lit(rf"\G({_QUOTABLE_FIELD_PATTERN}),")
            ),
            _unquote,
        )
    else:
        fields = F.split("line_text", ",")
    cast_exprs = [
        f"try_cast(nullif(fields[{index}], '') AS {field.dataType.simpleString()}) AS `{field.name}`"
        for index, field in enumerate(source.schema)
    ]
    valid_lines = validated.filter(
        f"source = '{source.name}' AND line_text <> '' AND reason IS NULL"
    )
    return valid_lines.withColumn("fields", fields).selectExpr(
        *cast_exprs, *LINEAGE_COLUMNS
    )


def _unquote(field: Column) -> Column:
    inner_text = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner_text, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_with_quarantine(
    lines: DataFrame, source: CsvSource, quarantine: Table
) -> DataFrame:
    """Overwrite the quarantine with a lenient source's invalid lines and return its parsed rows."""
    if source.format != LENIENT:
        raise ValueError(
            f"{source.name} has rules about whole files; use checked_delivery"
        )
    validated = validate_lines(lines, [source])
    quarantine.replace(bad_lines(validated))
    return parse_valid_lines(validated, source)


def deduplicate_by_delivery_order(
    df: DataFrame, *keys: str, lineage_columns: Sequence[str] = LINEAGE_COLUMNS
) -> DataFrame:
    """Keep the last row per key, ordered by file and then line, and drop the lineage columns."""
    return top_n_per_group(df, keys, [F.desc(name) for name in lineage_columns]).drop(
        "place", *lineage_columns
    )


@dataclass(frozen=True)
class Delivery:
    """A validated delivery, with data lines in ``lines`` and per-file results in ``files``."""

    lines: DataFrame
    files: DataFrame

    def accepted(self, source: CsvSource) -> DataFrame:
        """Return the source's valid lines as typed rows, excluding failed files."""
        return parse_valid_lines(self.lines.filter("NOT failed"), source)

    def rejected(self) -> DataFrame:
        """Return all invalid lines, whether or not their file failed validation."""
        return bad_lines(self.lines)

    def failed_files(self) -> DataFrame:
        """Summarize each failed file with line counts and its first invalid line's position and reason.

        The line text is omitted to keep passwords out of a report intended for the file's sender.
        """
        invalid_position = F.when(F.isnotnull("reason"), F.col("line_position"))
        return (
            self.lines.filter("failed")
            .groupBy("source", "file_path")
            .agg(
                F.count("reason").alias("bad_lines"),
                F.count_if(F.isnull("reason") & (F.col("line_text") != "")).alias(
                    "good_lines"
                ),
                F.min(invalid_position).alias("first_bad_line"),
                F.min_by("reason", invalid_position).alias("reason"),
            )
        )


def _verdicts(validated: DataFrame, sources: Sequence[CsvSource]) -> DataFrame:
    """Compute each file's ``header`` position, ``bad_lines``, ``good_lines`` and ``failed`` flag.

    The line counts exclude the header.
    """
    source_column = F.col("source")
    has_header = source_column.isin(
        [source.name for source in sources if source.format.header]
    )
    rejects_whole_file = source_column.isin(
        [source.name for source in sources if source.format.whole_files]
    )
    header_candidate = F.when(
        has_header & (F.col("line_text") != ""), F.col("line_position")
    )
    invalid_flag = F.isnotnull("reason").cast("long")
    return (
        validated.groupBy("source", "file_path")
        .agg(
            F.min(header_candidate).alias("header"),
            (
                F.sum(invalid_flag)
                - null_to_zero(F.min_by(invalid_flag, header_candidate))
            ).alias("bad_lines"),
            F.count_if(F.col("line_text") != "").alias("good_lines"),
        )
        .withColumn(
            "good_lines", F.expr("good_lines - bad_lines - int(header IS NOT NULL)")
        )
        .withColumn("failed", rejects_whole_file & (F.col("bad_lines") > 0))
    )


@contextmanager
def checked_delivery(
    lines: DataFrame, sources: Sequence[CsvSource]
) -> Iterator[Delivery]:
    """Validate lines, apply file-level rules and yield the resulting ``Delivery``.

    Depending on the format, the first non-empty line is skipped as the header and any invalid line
    fails the file. Lines are validated once and cached until the context exits. Per-file results
    use partial aggregation and are joined back, so no file has to pass through a single task.
    """
    with cached(validate_lines(lines, sources)) as validated, scratch_folder(
        lines.sparkSession
    ) as scratch:
        file_results = materialize(_verdicts(validated, sources), "verdicts", scratch)
        flagged_lines = lookup_join(
            validated, file_results.select("file_path", "header", "failed"), "file_path"
        )
        data_lines = flagged_lines.filter(differs("line_position", "header")).drop(
            "header"
        )
        yield Delivery(data_lines, file_results.drop("header"))
