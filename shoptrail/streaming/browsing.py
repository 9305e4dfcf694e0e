"""Maintain the cleaned browsing table, accepting arbitrarily late data.

The query is stateless: no watermark could ever evict a key, and min and count can be merged later.
Each batch appends its minimum page and row count per key, so cost depends only on batch size.
``read`` merges these partial aggregates and ``compact`` persists the result. A key whose minimum
page is invalid stays in storage so that it still overrides greater pages; ``read`` filters it out.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.rules import valid_page
from shoptrail.operators.cleaning import filter_valid_ids, deduplicate_events
from shoptrail.operators.targets import view_columns
from shoptrail.plans import merging
from shoptrail.schemas import EVENT_KEY, SESSION_KEY, VIEWS, TableSpec
from shoptrail.sources.tables import Warehouse
from shoptrail.streaming.runtime import StreamContext

LIVE_BROWSING = TableSpec(
    "live_user_browsing", f"{VIEWS.schema}, copies bigint", time_column="epoch_s"
)


def start(context: StreamContext) -> list[StreamingQuery]:
    table = context.warehouse.table(LIVE_BROWSING)

    def append_batch(batch_df: DataFrame, run_id: str) -> None:
        table.append(deduplicate_events(batch_df, VIEWS), run_id)

    return [
        context.maintain(
            table, filter_valid_ids(context.read(VIEWS), VIEWS), append_batch
        )
    ]


def read(warehouse: Warehouse, days: Collection[str] | None = None) -> DataFrame:
    """Read the cleaned views, optionally for given days. ``copies`` is the raw row count per key."""
    views = _merge_duplicates(warehouse.read(LIVE_BROWSING, days)).filter(
        valid_page("page")
    )
    return views.select(*SESSION_KEY, *view_columns(), "copies")


def compact(warehouse: Warehouse) -> None:
    """Compact daily partitions written by multiple batches. Run only while the job is stopped."""
    merging.compact(warehouse.table(LIVE_BROWSING), _merge_duplicates)


def _merge_duplicates(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*EVENT_KEY).agg(
        F.min("page").alias("page"), F.sum("copies").alias("copies")
    )
