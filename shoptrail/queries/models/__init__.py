"""Prediction, user segmentation and bot detection queries."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import charts, forecast, predictions, robots, segments
from shoptrail.operators.cleaning import clean
from shoptrail.queries.shop import ShopContext
from shoptrail.schemas import VIEWS

# Sessions that start before this cutoff are used for training; the rest are held out for scoring.
TRAINING_CUTOFF = datetime(2025, 5, 12, tzinfo=timezone.utc)
FORECAST_START = datetime(2025, 5, 26, tzinfo=timezone.utc)


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each holdout session's purchase propensity from its first page views."""
    shop = ShopContext(spark, data_dir)
    return predictions.score_purchase_propensity(
        shop.views, shop.purchases, TRAINING_CUTOFF
    )


def minutes_to_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout journey's minutes to purchase from start page, end page and views."""
    return predictions.predict_minutes_to_purchase(
        ShopContext(spark, data_dir).sessions, TRAINING_CUTOFF
    )


def next_page_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the next page for each view in the holdout sessions."""
    return predictions.next_page(ShopContext(spark, data_dir).views, TRAINING_CUTOFF)


def page_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each page's hourly views in the final week with a forecast from prior weeks."""
    return forecast.hourly_forecast(ShopContext(spark, data_dir).views, FORECAST_START)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into four segments by their page view distribution."""
    return segments.user_segments(ShopContext(spark, data_dir).views)


def robot_session_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a bot score for each session from its length, view rate and page sequence."""
    shop = ShopContext(spark, data_dir)
    return robots.robot_scores(shop.views, shop.purchases)


def robot_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each session's bot probability for the storefront with labeled sessions."""
    shop = ShopContext(spark, data_dir)
    return robots.classify_sessions(
        clean(shop.reviewed_views(), VIEWS), shop.session_reviews()
    )


def page_metrics_without_robots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's three page metrics, excluding sessions scored as bots."""
    shop = ShopContext(spark, data_dir)
    human_views = robots.drop_robot_views(shop.views, shop.purchases)
    return charts.page_metrics_from_events(human_views, shop.purchases)
