"""Small helpers for composing column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def none_null(columns: Iterable[str]) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to the scan."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def or_zero(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def stable_max_by(value: str, order_col: str) -> Column:
    """Compute a deterministic ``max_by``, breaking ties by the smallest value."""
    # Unlike a plain negation, this can't overflow.
    return F.min(F.struct(-1 - F.col(order_col), value))[value]


def columns_or_nulls(
    df: DataFrame, column_types: Mapping[str, str]
) -> list[ColumnOrName]:
    """Return the named columns, substituting a typed null for any missing from ``df``."""
    existing_columns = df.columns
    return [
        (
            name
            if name in existing_columns
            else F.expr(f"CAST(NULL AS {data_type}) AS `{name}`")
        )
        for name, data_type in column_types.items()
    ]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
