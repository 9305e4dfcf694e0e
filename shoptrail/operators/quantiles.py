"""Exact integer percentiles, computed without collecting a group's values in one place."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import or_zero
from shoptrail.operators.running import with_running_aggregates, running_sum
from shoptrail.sources.scratch import stage


def histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the ``frequency`` of each value per group, staging the result for reuse."""
    return stage(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("frequency")), "histogram"
    )


def percentiles(
    frequencies: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
) -> DataFrame:
    """Return one row per group of a ``histogram``, with a column for each named percentile.

    Percentile p is the value at rank ceil(p * n / 100) among the group's n sorted non-null values.
    """
    non_null = frequencies.filter(F.col(value_col).isNotNull())
    group_sizes = non_null.groupBy(*keys).agg(F.sum("frequency").alias("size"))
    ranked = with_running_aggregates(
        non_null, keys, [value_col], below=running_sum("frequency")
    )
    cum_count = or_zero("below") + F.col("frequency")
    return (
        ranked.join(group_sizes, list(keys))
        .groupBy(*keys)
        .agg(
            *(
                F.min(
                    F.when(cum_count * 100 >= F.col("size") * percent, F.col(value_col))
                ).alias(name)
                for name, percent in percents.items()
            )
        )
    )
