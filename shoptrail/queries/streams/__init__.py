"""Streaming jobs, each replaying the full archive with a restart between input batches."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.queries.shop import ShopContext
from shoptrail.schemas import FEEDS, VIEWS, Feed
from shoptrail.sources.scratch import new_scratch_path
from shoptrail.sources.tables import Warehouse
from shoptrail.streaming import (
    abandoned_visits,
    browsing,
    csv_ingest,
    hourly_views,
    journeys,
    page_totals,
    purchase_links,
)
from shoptrail.streaming.replay import replay_csv_files, replay_feeds
from shoptrail.streaming.runtime import Job, StreamContext


def _streams(shop: ShopContext) -> StreamContext:
    return StreamContext(new_scratch_path(shop.spark, "inbox"), shop.warehouse)


def _replay_to_warehouse(shop: ShopContext, job: Job, *feeds: Feed) -> Warehouse:
    replay_feeds(_streams(shop), {feed: shop.raw(feed) for feed in feeds}, job)
    return shop.warehouse


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest page view CSV files as they arrive and summarize the ingested rows per file."""
    shop = ShopContext(spark, data_dir)
    stream_ctx = _streams(shop)
    replay_csv_files(
        stream_ctx, shop.csv_lines(VIEWS), csv_ingest.CSV_FOLDER, csv_ingest.start
    )
    return csv_ingest.summarize_files(stream_ctx.appended(csv_ingest.INGESTED_VIEWS))


def stream_user_browsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned browsing table, deduplicating across micro-batches."""
    return browsing.read(
        _replay_to_warehouse(ShopContext(spark, data_dir), browsing.start, VIEWS)
    )


def stream_journey_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the steps-to-purchase table, updating it as late data arrives."""
    return journeys.read(
        _replay_to_warehouse(ShopContext(spark, data_dir), journeys.start, *FEEDS)
    )


def stream_page_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of rows, distinct users and distinct session IDs per page."""
    return _replay_to_warehouse(
        ShopContext(spark, data_dir), page_totals.start, VIEWS
    ).read(page_totals.PAGE_TOTALS)


def stream_hourly_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per page in hourly event-time windows, including only on-time events."""
    warehouse = _replay_to_warehouse(
        ShopContext(spark, data_dir), hourly_views.start, VIEWS
    )
    return warehouse.read(hourly_views.HOURLY_VIEWS)


def stream_view_purchase_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match purchases to same-session views in the prior 24 hours with a stream-stream join."""
    shop = ShopContext(spark, data_dir)
    stream_ctx = _streams(shop)
    replay_feeds(stream_ctx, shop.raw_feeds, purchase_links.start)
    return stream_ctx.appended(purchase_links.PURCHASE_LINKS)


def stream_abandoned_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect visits that time out after 30 minutes of inactivity without a purchase."""
    shop = ShopContext(spark, data_dir)
    stream_ctx = _streams(shop)
    replay_feeds(
        stream_ctx,
        shop.raw_feeds,
        abandoned_visits.start,
        at_end=abandoned_visits.mark_ended,
    )
    return stream_ctx.appended(abandoned_visits.ABANDONED_VISITS)
