"""Set operations on DataFrames: union and exclusion."""

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.columns import all_of, any_of


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def exclude_tuples(df: DataFrame, exclusions: Iterable[Mapping[str, Any]]) -> DataFrame:
    """Drop rows that match all column values of any exclusion, using null-safe equality."""
    match_conditions = (
        all_of(F.col(name).eqNullSafe(value) for name, value in exclusion.items())
        for exclusion in exclusions
    )
    return df.filter(~any_of(match_conditions))
