"""Purchase journey and page attribution queries."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import attribution, journeys
from shoptrail.operators.cleaning import clean_for_keys
from shoptrail.queries.shop import ShopContext
from shoptrail.schemas import VIEWS
from shoptrail.sources.scratch import stage


def purchase_session_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each converting session passes or fails the timing rules."""
    shop = ShopContext(spark, data_dir)
    return journeys.diagnose_purchase_sessions(shop.views, shop.purchases)


def journey_step_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the views in each purchase journey and add the time since the previous view."""
    shop = ShopContext(spark, data_dir)
    return journeys.number_journey_steps(shop.views, shop.purchases)


def session_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count steps per converting session and average the minute component of their gaps."""
    shop = ShopContext(spark, data_dir)
    return journeys.session_steps(shop.views, shop.purchases)


def daily_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sessions, conversion and time to purchase, with a rolling 7-day rate."""
    shop = ShopContext(spark, data_dir)
    return journeys.daily_conversion(shop.views, shop.purchases)


def journey_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube journeys, buyers and average minutes by start page, end page and purchase type."""
    return journeys.journey_cube(ShopContext(spark, data_dir).sessions)


def time_to_purchase_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-to-purchase distribution per purchase type in one-minute bins."""
    return journeys.time_to_purchase_distribution(ShopContext(spark, data_dir).sessions)


def purchase_page_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last page viewed before each purchase."""
    shop = ShopContext(spark, data_dir)
    return attribution.last_view_before_purchase(shop.views, shop.purchases)


def top_purchase_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most common three-page conversion paths per purchase type."""
    shop = ShopContext(spark, data_dir)
    return attribution.top_purchase_paths(shop.views, shop.purchases)


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases to pages using first-touch, last-touch and linear models."""
    shop = ShopContext(spark, data_dir)
    return attribution.purchase_attribution(shop.views, shop.purchases)


def orphan_purchase_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match purchases in sessions without views to the same user's views in another session."""
    shop = ShopContext(spark, data_dir)
    orphans = stage(attribution.orphan_purchases(shop.views, shop.purchases), "orphans")
    views = stage(clean_for_keys(orphans, shop.raw(VIEWS), VIEWS, ["user_id"]), "views")
    return attribution.attribute_across_sessions(views, orphans)
