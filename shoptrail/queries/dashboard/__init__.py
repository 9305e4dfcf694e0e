"""Queries for individual dashboard charts and the full dashboard refresh."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import charts
from shoptrail.operators import targets
from shoptrail.plans import dashboard
from shoptrail.queries.shop import ShopContext


def page_visited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users per page for the most visited pages chart."""
    return charts.page_visited(ShopContext(spark, data_dir).views)


def page_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct session IDs per page for the most popular pages chart."""
    return charts.page_popularity(ShopContext(spark, data_dir).views)


def page_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count converting session IDs by last page viewed."""
    return charts.page_transactions(
        targets.end_transactions(ShopContext(spark, data_dir).sessions)
    )


def page_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the three page metrics for the grouped bar chart."""
    shop = ShopContext(spark, data_dir)
    return charts.page_metrics_from_events(shop.views, shop.purchases)


def avg_time_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average minutes from first page view to purchase."""
    return charts.avg_time_to_purchase(
        targets.time_spent(ShopContext(spark, data_dir).sessions)
    )


def journey_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start page, duration in minutes and step count of each converting session.

    Incomplete journeys have no end page.
    """
    return charts.summarize_journeys(ShopContext(spark, data_dir).sessions)


def journey_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start page, end page, minutes and steps to purchase per completed journey."""
    return charts.journey_table(journey_outlines(spark, data_dir))


def start_end_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average minutes and steps to purchase by start page and end page."""
    return charts.start_end_summary(journey_outlines(spark, data_dir))
