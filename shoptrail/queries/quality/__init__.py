"""Table constraint checks and data quality audits of the raw feeds."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.analytics import quality
from shoptrail.functions.columns import union_all
from shoptrail.operators.targets import prepare_targets
from shoptrail.queries.shop import ShopContext
from shoptrail.schemas import (
    FEEDS,
    PURCHASES,
    TARGET_TABLES,
    USER_BROWSING,
    USER_TOTAL_JOURNEY,
    VIEWS,
    Feed,
    TableSpec,
)
from shoptrail.sources.scratch import Scratch

REJECTED_ROWS = TableSpec(
    "rejected_rows",
    "feed string, user_id string, session_id string, epoch_s bigint, payload string, reason string",
)
_STORED_BROWSING_TABLE = "stored_browsing"


def _union_with_labels(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        df.select(F.lit(label).alias(label_column), "*") for label, df in dfs.items()
    )


def _report_per_feed(
    shop: ShopContext, report_fn: Callable[[DataFrame, Feed], DataFrame]
) -> DataFrame:
    return _union_with_labels(
        "feed", {feed.name: report_fn(shop.raw(feed), feed) for feed in FEEDS}
    )


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw views and purchases dropped during cleaning, with the rejection reason."""
    shop = ShopContext(spark, data_dir)
    return shop.store(REJECTED_ROWS, _report_per_feed(shop, quality.rejected_rows))


def cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows dropped by each cleaning rule and the rows retained, per feed."""
    return _report_per_feed(ShopContext(spark, data_dir), quality.cleaning_losses)


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report keys with conflicting raw rows and whether deduplication drops a valid row."""
    return _report_per_feed(ShopContext(spark, data_dir), quality.key_conflicts)


def page_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each page value sent by the tracker and whether it passes page validation."""
    return quality.profile_page_values(ShopContext(spark, data_dir).raw(VIEWS))


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank, short, long and invalid lines in each input CSV file."""
    shop = ShopContext(spark, data_dir)
    error_counts = {
        label: quality.count_csv_errors(shop.csv_lines(feed), feed)
        for label, feed in (("views", VIEWS), ("purchases", PURCHASES))
    }
    return _union_with_labels("feed", error_counts)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delays by feed and arrival date, showing how long loads must wait for late data."""
    arrivals = _report_per_feed(
        ShopContext(spark, data_dir), lambda df, _: df.select("epoch_s", "received_s")
    )
    return quality.arrival_delays(arrivals)
