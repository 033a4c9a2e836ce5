"""Data quality checks. A check passes if it finds no violations.

Row-level rules are predicates that are true for failing rows, so any number of them can share
one table scan. Nulls pass every rule except ``is_missing``. Rules that span multiple rows or
tables are functions that return their violations. To add a custom rule, supply another
predicate or function.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.columns import any_of
from reelmart.operators.sets import union_by_name

Tables = Mapping[str, DataFrame]


def is_missing(column: str) -> Column:
    """Flag null values."""
    return F.isnull(column)


def is_blank(column: str) -> Column:
    """Flag strings that are empty or contain only spaces. Tabs and other whitespace pass."""
    return F.trim(column) == ""


def is_longer_than(column: str, max_length: int) -> Column:
    """Flag strings longer than ``max_length`` code points."""
    return F.length(column) > max_length


def is_not_in(column: str, accepted_values: Iterable[Any]) -> Column:
    """Flag non-null values that are not in ``accepted_values``."""
    return F.isnotnull(column) & ~F.col(column).isin(list(accepted_values))


def is_out_of_range(
    column: str, low: Any = None, high: Any = None, inclusive: bool = True
) -> Column:
    """Flag values outside the bounds, or equal to one unless ``inclusive``. Bounds may be expressions."""
    value = F.col(column)
    conditions = []
    if low is not None:
        conditions.append(value < low if inclusive else value <= low)
    if high is not None:
        conditions.append(value > high if inclusive else value >= high)
    return any_of(conditions)


def has_negative(columns: Iterable[str]) -> Column:
    """Flag rows where any of the columns is negative, even if another is null."""
    return any_of(F.col(column) < 0 for column in columns)


def _count_occurrences(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        df.dropna(subset=columns)
        .groupBy(*columns)
        .agg(F.count("*").alias("occurrences"))
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate non-null keys with their ``occurrences``."""
    return _count_occurrences(df, keys).filter(F.col("occurrences") > 1)


def find_unaccepted_values(
    df: DataFrame, column: str, accepted_values: Iterable[Any]
) -> DataFrame:
    """Return non-null values that are not in ``accepted_values``, with their ``occurrences``."""
    return _count_occurrences(df.filter(is_not_in(column, accepted_values)), [column])


def find_orphan_keys(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return non-null foreign key values missing from the parent table, with their ``occurrences``.

    Both sides are deduplicated by key first, so hot keys can't skew the join.
    """
    parent_keys_df = parent_df.select(F.col(parent_key).alias(foreign_key)).distinct()
    return _count_occurrences(child_df, [foreign_key]).join(
        parent_keys_df, foreign_key, "left_anti"
    )


@dataclass(frozen=True, eq=False)
class RowCheck:
    """A row-level check on a table. ``evidence`` holds named expressions to report for each failing row."""

    table: str
    name: str
    fails: Column
    column: str | None = None
    evidence: Mapping[str, Column] = field(default_factory=dict)


@dataclass(frozen=True)
class TableCheck:
    """A table-level check. ``violations`` takes all tables and returns the violations in ``table``."""

    table: str
    name: str
    violations: Callable[[Tables], DataFrame]


Check = RowCheck | TableCheck


def unique_check(table: str, key: str) -> TableCheck:
    """Build a uniqueness check that reports one failure per duplicated key value."""
    return TableCheck(
        table, f"{key}_unique", lambda tables: find_duplicate_keys(tables[table], [key])
    )


def foreign_key_check(table: str, key: str, parent_table: str) -> TableCheck:
    """Build a check that reports one failure per key value missing from the parent's column of the same name."""
    return TableCheck(
        table,
        f"{key}_known",
        lambda tables: find_orphan_keys(tables[table], key, tables[parent_table], key),
    )


def _group_by_table(checks: Iterable[RowCheck]) -> dict[str, list[RowCheck]]:
    checks_by_table: dict[str, list[RowCheck]] = {}
    for check in checks:
        checks_by_table.setdefault(check.table, []).append(check)
    return checks_by_table


def _label_columns(check: Check) -> list[Column]:
    return [
        F.lit(check.table).alias("table_name"),
        F.lit(check.name).alias("check_name"),
    ]


def find_failing_rows(tables: Tables, checks: Sequence[RowCheck]) -> DataFrame:
    """Return one row per check and failing row, scanning each table once.

    The output columns are ``table_name``, ``check_name``, ``column_name``, ``row_id`` (the table's
    first column) and the evidence columns, whose names and types must match across checks.
    """

    def build_result(check: RowCheck, id_col: str) -> Column:
        evidence_cols = [value.alias(name) for name, value in check.evidence.items()]
        location_cols = [
            F.lit(check.column).cast("string").alias("column_name"),
            F.col(id_col).alias("row_id"),
        ]
        return F.struct(
            check.fails.alias("_fails"),
            *_label_columns(check),
            *location_cols,
            *evidence_cols,
        )

    def find_violations(df: DataFrame, row_checks: list[RowCheck]) -> DataFrame:
        failing_df = df.filter(any_of(check.fails for check in row_checks))
        results = F.array(*[build_result(check, df.columns[0]) for check in row_checks])
        return failing_df.select(F.inline(results)).filter("_fails").drop("_fails")

    return union_by_name(
        find_violations(tables[table], row_checks)
        for table, row_checks in _group_by_table(checks).items()
    )


def run_checks(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with ``table_name``, ``check_name``, ``failures`` and ``passed``."""

    def build_result(check: Check, failure_count: Column) -> Column:
        return F.struct(*_label_columns(check), failure_count.alias("failures"))

    def aggregate_results(df: DataFrame, results: list[Column]) -> DataFrame:
        return df.agg(F.array(*results).alias("results")).select(F.inline("results"))

    row_checks_by_table = _group_by_table(
        check for check in checks if isinstance(check, RowCheck)
    )
    row_results = [
        aggregate_results(
            tables[table],
            [build_result(check, F.count_if(check.fails)) for check in row_checks],
        )
        for table, row_checks in row_checks_by_table.items()
    ]
    table_results = [
        aggregate_results(check.violations(tables), [build_result(check, F.count("*"))])
        for check in checks
        if isinstance(check, TableCheck)
    ]
    return union_by_name(row_results + table_results).withColumn(
        "passed", F.col("failures") == 0
    )
