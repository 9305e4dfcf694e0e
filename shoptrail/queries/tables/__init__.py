"""Queries that read and clean the feeds and build individual target tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shoptrail import schemas
from shoptrail.analytics import journeys
from shoptrail.operators import targets
from shoptrail.queries.shop import ShopContext
from shoptrail.schemas import PURCHASES, VIEWS, TableSpec
from shoptrail.sources.csv_files import read_feed_csv

VALID_TRANSACTIONS = replace(schemas.USER_TRANSACTIONS, name="valid_transactions")
SESSION_SUMMARY = TableSpec(
    "session_summary",
    "user_id string, session_id string, views bigint, distinct_pages bigint, purchases bigint, "
    "first_time timestamp, first_page string, last_time timestamp, last_page string, "
    "first_purchase_time timestamp",
    time_column="first_time",
    period_days=7,
)


def scan_view_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the page view CSV files, setting unparseable fields to null."""
    return read_feed_csv(spark, ShopContext(spark, data_dir).land_csv(VIEWS), VIEWS)


def scan_purchase_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the purchase CSV files, setting unparseable fields to null."""
    return read_feed_csv(
        spark, ShopContext(spark, data_dir).land_csv(PURCHASES), PURCHASES
    )


def clean_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated, valid purchases from which all purchase tables are derived."""
    return targets.to_purchase_rows(ShopContext(spark, data_dir).purchases)


def user_browsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated, valid page views."""
    shop = ShopContext(spark, data_dir)
    return shop.store(schemas.USER_BROWSING, targets.to_browsing_rows(shop.views))


def user_total_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each view to every purchase in the same session and write the result."""
    shop = ShopContext(spark, data_dir)
    journeys_df = targets.total_journeys(shop.views, shop.purchases)
    return shop.store(schemas.USER_TOTAL_JOURNEY, journeys_df)


def user_journey_to_buy_visited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first view and earliest purchase of each converting session."""
    shop = ShopContext(spark, data_dir)
    return shop.store(
        schemas.USER_JOURNEY_TO_BUY_VISITED, targets.first_touches(shop.sessions)
    )


def time_spend_per_ses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the minutes from first view to purchase for sessions that convert within a day."""
    shop = ShopContext(spark, data_dir)
    return shop.store(schemas.TIME_SPEND_PER_SES, targets.time_spent(shop.sessions))


def last_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each converting session's last view and earliest purchase, without timing rules."""
    return targets.last_touches(ShopContext(spark, data_dir).sessions)


def end_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each session's last view and minutes to purchase if one follows within a day."""
    shop = ShopContext(spark, data_dir)
    return shop.store(schemas.END_TRANSACTIONS, targets.end_transactions(shop.sessions))


def user_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the purchases not attributed to browsing within a one-day lookback window."""
    shop = ShopContext(spark, data_dir)
    unattributed_df = targets.unattributed_purchases(shop.purchases, shop.sessions)
    return shop.store(schemas.USER_TRANSACTIONS, unattributed_df)


def valid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the purchases attributed to browsing, i.e. those not in ``user_transactions``."""
    shop = ShopContext(spark, data_dir)
    attributed_df = targets.attributed_purchases(shop.purchases, shop.sessions)
    return shop.store(VALID_TRANSACTIONS, attributed_df)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one fact row per session, including sessions without a purchase."""
    shop = ShopContext(spark, data_dir)
    return shop.store(
        SESSION_SUMMARY, journeys.session_summary(shop.views, shop.purchases)
    )
