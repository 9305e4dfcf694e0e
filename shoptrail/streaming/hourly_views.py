"""Count views per page and event-time hour, routing late and early rows to a separate table.

An hour's count is written on its first view and incremented by later batches. Each batch is
deduplicated against the stored views for the days it covers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.clock import HOUR, slot, slot_start, to_timestamp
from shoptrail.functions.rules import arrived_on_time
from shoptrail.operators.cleaning import filter_valid_rows
from shoptrail.operators.sieve import sift
from shoptrail.plans import merging
from shoptrail.schemas import VIEWS, TableSpec
from shoptrail.sources.scratch import Scratch
from shoptrail.sources.tables import Warehouse
from shoptrail.streaming.memory import (
    build_state_table_spec,
    store_batch_and_read_history,
)
from shoptrail.streaming.runtime import StreamContext

HOURLY_VIEWS = TableSpec(
    "hourly_page_views",
    "hour_start timestamp, page string, views bigint",
    key=("hour_start", "page"),
    time_column="hour_start",
    period_days=7,
)
OUT_OF_WINDOW_VIEWS = TableSpec("untimely_views", VIEWS.collected_schema)
COUNTED_VIEWS = build_state_table_spec("hourly_view_memory", VIEWS.schema)


def start(context: StreamContext) -> list[StreamingQuery]:
    table, state_table = map(context.warehouse.table, (HOURLY_VIEWS, COUNTED_VIEWS))

    def upsert_counts(batch_df: DataFrame, run_id: str) -> None:
        hour_start = to_timestamp(slot_start(slot("epoch_s", HOUR), HOUR)).alias(
            "hour_start"
        )
        views = store_batch_and_read_history(state_table, batch_df, run_id)
        counts = (
            sift(views, views.filter("is_new"), ["epoch_s"])
            .groupBy(*VIEWS.columns)
            .agg(F.bool_and("is_new").alias("is_new"))
            .filter("is_new")
            .groupBy(hour_start, "page")
            .agg(F.count("*").alias("views"))
        )
        with Scratch(context.spark) as scratch:
            merging.accumulate(
                table, scratch.stage(counts, "hours"), run_id, views=F.sum("views")
            )

    out_of_window_views = filter_valid_rows(context.read(VIEWS), VIEWS).filter(
        ~arrived_on_time()
    )
    return [
        context.maintain(table, context.read_on_time(VIEWS), upsert_counts),
        context.append_to(OUT_OF_WINDOW_VIEWS, out_of_window_views),
    ]


def compact(warehouse: Warehouse) -> None:
    """Compact the state table to one directory per day. Run only while the job is stopped."""
    merging.compact(warehouse.table(COUNTED_VIEWS))
