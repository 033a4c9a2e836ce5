"""Helpers for referencing, combining and comparing columns."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

NULL_KEY_PART = "<null>"


def to_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Evaluates to false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Evaluates to true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def differs(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Test for null-safe inequality. Structs are compared field by field."""
    return ~F.equal_null(left, right)


def surrogate_key(*cols: ColumnOrName) -> Column:
    """Return the lowercase hex MD5 of the columns as strings joined by ``-``. Nulls use a placeholder."""
    key_parts = [
        F.coalesce(to_column(col).cast("string"), F.lit(NULL_KEY_PART)) for col in cols
    ]
    return F.md5(F.concat_ws("-", *key_parts))
