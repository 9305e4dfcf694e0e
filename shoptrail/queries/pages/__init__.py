"""Page traffic, navigation and conversion queries."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import navigation, page_graph, patterns, traffic
from shoptrail.queries.shop import ShopContext


def entry_exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute entries, exits, bounces and conversion per page."""
    shop = ShopContext(spark, data_dir)
    return navigation.entry_exit_pages(shop.views, shop.purchases)


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize page-to-page transitions."""
    return navigation.page_transitions(ShopContext(spark, data_dir).views)


def page_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dwell time per page, with exact percentiles."""
    return navigation.dwell_times(ShopContext(spark, data_dir).views)


def page_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ordered session funnel: PAGE1, PAGE2, PAGE3, then purchase."""
    shop = ShopContext(spark, data_dir)
    return navigation.funnel(shop.views, shop.purchases)


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent sessions per hour."""
    return traffic.concurrent_sessions(ShopContext(spark, data_dir).views)


def page_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily views per page and flag anomalies against a trailing two-week baseline."""
    return traffic.traffic_anomalies(ShopContext(spark, data_dir).views)


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the graph of observed page transitions."""
    return page_graph.page_rank(ShopContext(spark, data_dir).views)


def page_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effect of removing each page on overall conversion."""
    shop = ShopContext(spark, data_dir)
    return page_graph.removal_effect(shop.views, shop.purchases)


def page_purchase_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine purchase association rules for page sets that occur in at least 1% of sessions."""
    shop = ShopContext(spark, data_dir)
    return patterns.mine_purchase_rules(shop.views, shop.purchases)


def frequent_page_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine two- and three-page sequences that occur in at least 2% of sessions."""
    return patterns.mine_frequent_sequences(ShopContext(spark, data_dir).views)
