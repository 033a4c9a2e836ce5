"""Helpers for cleaning and deriving string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmart.functions.columns import ColumnOrName


def remove_chars(text: ColumnOrName, characters: str) -> Column:
    """Remove all occurrences of the given characters."""
    return F.translate(text, characters, "")


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null. Whitespace-only strings are unchanged."""
    return F.nullif(text, F.lit(""))


def default_if_empty(text: ColumnOrName, default: str) -> Column:
    """Replace null or empty strings with the default. Whitespace is not trimmed."""
    return F.coalesce(empty_to_null(text), F.lit(default))


def initials(*names: ColumnOrName) -> Column:
    """Concatenate the first code point of each name, or return null if any name is null."""
    return F.concat(*[F.substring(name, 1, 1) for name in names])


def lower_ascii(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def yes_no_flag(condition: Column) -> Column:
    """Return ``Y`` when the condition is true, otherwise ``N``."""
    return F.when(condition, "Y").otherwise("N")
