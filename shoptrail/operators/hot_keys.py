"""Detect hot keys: skewed keys with too much work for a single task.

The hot key list only affects how work is partitioned, never the results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 100_000
# Caps the broadcast at this many fixed-width rows. A key excluded by the cap is not split, and
# accounts for less than 1 / _MAX_HOT_KEYS of the total work.
_MAX_HOT_KEYS = 10_000


def key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys).alias("_key")


def select_hot_keys(key_sizes: DataFrame, rows_per_task: int) -> DataFrame:
    """Return the top keys with ``_work`` above ``rows_per_task``, given one row per ``key_hash``."""
    hot_keys = key_sizes.filter(F.col("_work") > rows_per_task)
    return hot_keys.orderBy(F.desc("_work"), "_key").limit(_MAX_HOT_KEYS)


def mark_hot_keys(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame, how: str = "left"
) -> DataFrame:
    """Broadcast join ``select_hot_keys`` output to ``df``. By default, unmatched rows get nulls."""
    return (
        df.select("*", key_hash(keys))
        .join(F.broadcast(hot_keys), "_key", how)
        .drop("_key")
    )
