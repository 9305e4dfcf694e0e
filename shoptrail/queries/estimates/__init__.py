"""Approximate metrics computed from sketches."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import estimates
from shoptrail.operators.targets import time_spent
from shoptrail.queries.shop import ShopContext
from shoptrail.schemas import TableSpec

DAILY_USER_SKETCHES = TableSpec(
    "daily_user_sketches", "page string, view_date date, row_count bigint, users binary"
)


def approx_page_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and session IDs per page directly from the raw views."""
    return estimates.estimate_page_reach(ShopContext(spark, data_dir).valid_views)


def approx_rolling_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per page and day, then estimate rolling 1-, 7- and 28-day distinct users."""
    shop = ShopContext(spark, data_dir)
    sketches = shop.store(
        DAILY_USER_SKETCHES, estimates.daily_user_sketches(shop.valid_views)
    )
    return estimates.estimate_rolling_users(sketches)


def approx_minutes_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of time to purchase per start page."""
    return estimates.estimate_minutes_quantiles(
        time_spent(ShopContext(spark, data_dir).sessions)
    )


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (crawlers and shared accounts) with more than 0.2% of the raw views."""
    return estimates.find_heavy_users(ShopContext(spark, data_dir).valid_views)
