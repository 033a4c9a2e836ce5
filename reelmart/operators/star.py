"""Star schema queries that slice a fact table by dimension attributes."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from reelmart.operators.joins import HotKeys, lookup_join


@dataclass(frozen=True)
class Dimension:
    """A dimension table with one row per key, and the attributes to select from it.

    Unmatched fact rows get null attributes, or are dropped if the dimension is ``required``.
    ``hot`` is passed to ``lookup_join``.
    """

    rows: DataFrame
    key: str
    attributes: Sequence[Column | str] = ()
    required: bool = False
    hot: HotKeys | None = None


def join_dimensions(fact_df: DataFrame, dimensions: Sequence[Dimension]) -> DataFrame:
    """Join the dimensions to the fact table in order. One dimension may supply the next one's join key."""
    for dimension in dimensions:
        dimension_df = dimension.rows.select(dimension.key, *dimension.attributes)
        how = "inner" if dimension.required else "left"
        fact_df = lookup_join(
            fact_df, dimension_df, dimension.key, how, hot=dimension.hot
        )
    return fact_df


def star_query(
    fact_df: DataFrame,
    dimensions: Sequence[Dimension],
    by: Sequence[str],
    measures: Mapping[str, Column],
    where: Column | None = None,
) -> DataFrame:
    """Aggregate a fact table by its own columns and its dimensions' attributes."""
    joined_df = join_dimensions(fact_df, dimensions)
    if where is not None:
        joined_df = joined_df.filter(where)
    return joined_df.groupBy(*by).agg(
        *[measure.alias(name) for name, measure in measures.items()]
    )
