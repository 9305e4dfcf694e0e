"""Approximate metrics from fixed-size, mergeable sketches, which avoid shuffling ids.

``valid_views`` are raw views after ``operators.cleaning.filter_valid_rows``, so they still contain
duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.clock import utc_date

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB.
_REGISTER_BITS = 14
# Quantile rank error is at most 1/10,000 of the row count.
_QUANTILE_ACCURACY = 10_000
# Number of tasks that merge a metric's partial sketches before the final single-task merge.
_MERGE_TASKS = 256


def _hll_sketch(column: str) -> Column:
    """Build an HLL sketch of the column, hashing it first to avoid decoding strings."""
    return F.hll_sketch_agg(F.xxhash64(column), _REGISTER_BITS)


def estimate_page_reach(valid_views: DataFrame) -> DataFrame:
    """Count rows and estimate distinct users and session ids, per page and for ``ALL`` pages."""
    page_sketches = valid_views.groupBy("page").agg(
        F.count("*").alias("row_count"),
        _hll_sketch("user_id").alias("users"),
        _hll_sketch("session_id").alias("sessions"),
    )
    return (
        page_sketches.withColumn("page_num", F.explode(F.array("page", F.lit("ALL"))))
        .groupBy("page_num")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("visited"),
            F.hll_sketch_estimate(F.hll_union_agg("sessions")).alias("popularity"),
        )
    )


def daily_user_sketches(valid_views: DataFrame) -> DataFrame:
    """Return the row count and a mergeable ``users`` HLL sketch per page and day."""
    return valid_views.groupBy(utc_date("epoch_s").alias("view_date"), "page").agg(
        F.count("*").alias("row_count"), _hll_sketch("user_id").alias("users")
    )


def estimate_rolling_users(
    sketches: DataFrame, periods: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct users per page and day over trailing windows of ``daily_user_sketches``."""
    date_window = Window.partitionBy("page").orderBy(F.unix_date("view_date"))

    def estimate_users(days: int) -> Column:
        merged_sketch = F.hll_union_agg("users").over(
            date_window.rangeBetween(1 - days, 0)
        )
        return F.hll_sketch_estimate(merged_sketch).alias(f"users_{days}d")

    return sketches.select(
        "page", "view_date", "row_count", *map(estimate_users, periods)
    )


def estimate_minutes_quantiles(
    time_spent: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of minutes to purchase per start page."""
    quantiles = [percent / 100 for percent in percents]
    estimates = F.percentile_approx("date_diff_min", quantiles, _QUANTILE_ACCURACY)
    return time_spent.groupBy(F.col("page").alias("start_page")).agg(
        F.count("*").alias("sessions"),
        *(
            estimates[index].alias(f"p{percent}_minutes")
            for index, percent in enumerate(percents)
        ),
    )


def find_heavy_users(valid_views: DataFrame, k: int = 500) -> DataFrame:
    """Find heavy hitters (users with more than ``1 / k`` of all rows) with a frequent-items sketch.

    The sketch never undercounts, so there are no false negatives. It overcounts by less than a
    third of the threshold, so no user below two thirds of the threshold is reported.
    """
    max_items_tracked = F.lit(10 * k)
    partial_sketches = valid_views.groupBy(
        (F.spark_partition_id() % _MERGE_TASKS).alias("part")
    ).agg(
        F.call_function(
            "approx_top_k_accumulate", F.col("user_id"), max_items_tracked
        ).alias("sketch"),
        F.count("*").alias("rows"),
    )
    # Group by a constant so that empty input yields no rows rather than an empty sketch.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_users = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(2 * k))
    return merged_sketch.select(
        F.inline(top_users).alias("user_id", "estimated_rows"), "total_rows"
    ).filter(F.col("estimated_rows") * k > F.col("total_rows"))
