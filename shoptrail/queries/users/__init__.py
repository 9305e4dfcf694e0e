"""User profile, sessionization, retention and shared session ID queries."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import users
from shoptrail.queries.shop import ShopContext

OBSERVED_UNTIL = datetime(2025, 6, 2, tzinfo=timezone.utc)


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's activity, top page, time to purchase and time between purchases."""
    shop = ShopContext(spark, data_dir)
    return users.user_profiles(shop.views, shop.purchases)


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for weekly cohorts of new users."""
    return users.weekly_retention(ShopContext(spark, data_dir).views)


def user_visits_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize views by a 30-minute inactivity gap, for comparison with tracker session IDs."""
    return users.sessionize_by_gap(ShopContext(spark, data_dir).views)


def shared_session_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find session IDs shared by multiple users, which the popularity metrics count only once."""
    return users.shared_session_ids(ShopContext(spark, data_dir).views)


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of user IDs linked by shared session IDs."""
    return users.linked_user_groups(ShopContext(spark, data_dir).views)


def first_purchase_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a survival analysis of time from first visit to purchase, censoring non-purchasers."""
    shop = ShopContext(spark, data_dir)
    return users.first_purchase_survival(shop.views, shop.purchases, OBSERVED_UNTIL)
