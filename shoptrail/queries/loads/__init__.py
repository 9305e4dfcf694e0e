"""End-to-end jobs that load the six target tables and deliver them downstream."""

from datetime import datetime, timezone
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.clock import utc_date
from shoptrail.functions.columns import union_all
from shoptrail.operators import targets
from shoptrail.plans import retention
from shoptrail.plans.concurrency import map_concurrently
from shoptrail.queries.shop import ShopContext
from shoptrail.schemas import (
    END_TRANSACTIONS,
    FEEDS,
    QUARANTINE,
    SESSION_KEY,
    TARGET_TABLES,
    USER_TOTAL_JOURNEY,
    Feed,
)
from shoptrail.sources.csv_files import read_csv_feeds
from shoptrail.sources.scratch import new_scratch_path
from shoptrail.sources.tables import Warehouse

SECOND_BATCH_START = datetime(2025, 5, 26, tzinfo=timezone.utc)
RETENTION_CUTOFF = datetime(2025, 4, 1, tzinfo=timezone.utc)


def _fill_missing_table_counts(counts: DataFrame) -> DataFrame:
    """Return counts by ``table_name``, filling in zeros for missing target tables."""
    table_name_col = F.explode(F.lit([spec.name for spec in TARGET_TABLES])).alias(
        "table_name"
    )
    tables = counts.sparkSession.range(1, numPartitions=1).select(table_name_col)
    return tables.join(counts, "table_name", "left").fillna(0)


def _split_into_two_batches(shop: ShopContext) -> list[dict[Feed, DataFrame]]:
    is_second_batch = F.col("received_s") >= int(SECOND_BATCH_START.timestamp())
    return [
        {feed: df.filter(predicate) for feed, df in shop.raw_feeds.items()}
        for predicate in (~is_second_batch, is_second_batch)
    ]
