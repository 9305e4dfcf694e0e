"""A global sort with consecutive row numbers that avoids a single-partition window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.sources.scratch import checkpoint

# The low 33 bits of ``monotonically_increasing_id`` are the row's position in its partition.
_POSITION_MASK = 2**33 - 1


def sort_and_number(
    df: DataFrame, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Sort the rows globally and prepend a row number column starting at 1.

    The sorted data is checkpointed, so partition boundaries stay stable even if executors are
    lost. Only the partition sizes are collected to the driver.
    """
    sorted_df = checkpoint(df.orderBy(*order_cols))
    sizes = dict(sorted_df.groupBy(F.spark_partition_id()).count().collect())
    ordered_sizes = (
        sizes.get(partition, 0) for partition in range(max(sizes, default=0))
    )
    offsets = F.lit(list(accumulate(ordered_sizes, initial=1))).cast("array<bigint>")
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    return sorted_df.select(
        (offsets[F.spark_partition_id()] + position).alias(output_col), "*"
    )
