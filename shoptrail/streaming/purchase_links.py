"""Join purchases to their session's views from the preceding 24 hours, in any arrival order.

Most views never match a purchase, so the first query buffers events in a table and forwards each
once, when a purchase's attribution window overlaps an hour in which its session has views. The
second query runs a stream-stream join on session and hour, which distributes a crawler's views
across tasks. A watermark evicts the join state.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    seconds_between,
    add_seconds,
    slot,
    slot_start,
)
from shoptrail.functions.columns import union_all
from shoptrail.functions.rules import in_attribution_window
from shoptrail.operators.sieve import sift
from shoptrail.operators.targets import purchase_columns, view_columns
from shoptrail.plans import merging
from shoptrail.schemas import (
    FEEDS,
    PURCHASES,
    SESSION_KEY,
    USER_TOTAL_JOURNEY,
    VIEWS,
    Feed,
    TableSpec,
)
from shoptrail.sources.scratch import Scratch
from shoptrail.sources.tables import Warehouse
from shoptrail.streaming.memory import (
    build_state_table_spec,
    store_batch_and_read_history,
)
from shoptrail.streaming.runtime import StreamContext, with_event_time

PURCHASE_LINKS = TableSpec("purchase_links", USER_TOTAL_JOURNEY.schema)
BUFFERED_EVENTS = build_state_table_spec(
    "purchase_link_memory", f"{VIEWS.schema}, txn_type string"
)

# A session's views enter the state in time buckets short enough to keep even a crawler's rows small.
_VIEW_BUCKET_S = 10 * MINUTE
_SESSION_HOUR_KEY = [*SESSION_KEY, "hour"]
_JOIN_INPUT_SCHEMA = (
    "user_id string, session_id string, hour bigint, epoch_s bigint, txn_type string, "
    "views array<struct<view_s: bigint, page: string>>"
)
# The join's four state stores per partition would each preallocate megabytes of disk while empty.
_NO_PREALLOCATION_OPTIONS = {
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false"
}


def start(context: StreamContext) -> list[StreamingQuery]:
    buffer_table = context.warehouse.table(BUFFERED_EVENTS)

    def prepare_join_inputs(
        batch_df: DataFrame, run_id: str, scratch: Scratch
    ) -> DataFrame:
        is_replay = run_id in buffer_table.runs()
        observation = Observation()
        batch_df = batch_df.observe(observation, *map(_max_event_time, FEEDS))
        events = store_batch_and_read_history(
            buffer_table, batch_df, run_id, days_around=1
        )
        return _get_pending_join_inputs(
            events, {} if is_replay else observation.get, scratch
        )

    events = union_all(context.read_on_time(feed) for feed in FEEDS)
    buffer_query, join_inputs = context.relay(
        "purchase_link_events", events, prepare_join_inputs, _JOIN_INPUT_SCHEMA
    )
    view_buckets, purchases = (
        with_event_time(
            join_inputs.filter(F.col(payload).isNotNull()).select(
                *_SESSION_HOUR_KEY, "epoch_s", payload
            ),
            held_s=DAY + _VIEW_BUCKET_S,
        )
        for payload in ("views", "txn_type")
    )
    purchases = purchases.withColumnsRenamed(
        {"epoch_s": "purchase_s", "event_time": "purchase_time"}
    )
    # Spark needs this range condition on the watermarked columns to evict join state.
    time_range_condition = F.expr(
        "purchase_time >= event_time AND "
        f"purchase_time <= event_time + INTERVAL {DAY + _VIEW_BUCKET_S} SECONDS"
    )
    links = (
        view_buckets.join(purchases, _SESSION_HOUR_KEY)
        .filter(time_range_condition)
        .select(*SESSION_KEY, "purchase_s", "txn_type", F.inline("views"))
        .filter(in_attribution_window(seconds_between("view_s", "purchase_s")))
        .select(*SESSION_KEY, *view_columns("view_s"), *purchase_columns("purchase_s"))
    )
    return [
        buffer_query,
        context.append_to(PURCHASE_LINKS, links, _NO_PREALLOCATION_OPTIONS),
    ]


def compact(warehouse: Warehouse) -> None:
    """Compact the buffered events to one directory per day. Run only while the job is stopped."""
    merging.compact(warehouse.table(BUFFERED_EVENTS))


def _get_pending_join_inputs(
    events: DataFrame, max_event_times: dict[str, int | None], scratch: Scratch
) -> DataFrame:
    """Return the view buckets and per-hour purchase rows the join needs but has not yet received."""
    views, purchases = (
        events.filter(F.col(feed.payload).isNotNull()) for feed in FEEDS
    )
    view = F.struct(F.col("epoch_s").alias("view_s"), "page")
    is_new = F.col("is_new")
    view_buckets = scratch.stage(
        sift(views, purchases, SESSION_KEY)
        .groupBy(
            *SESSION_KEY,
            slot_start(slot("epoch_s", _VIEW_BUCKET_S), _VIEW_BUCKET_S).alias("pack_s"),
        )
        .agg(
            F.collect_set(view).alias("views"),
            F.collect_set(F.when(~is_new, view)).alias("old"),
        )
        .withColumn("hour", slot("pack_s", HOUR)),
        "packs",
    )
    expanded_purchases = scratch.stage(
        _expand_purchases_by_view_hour(view_buckets, purchases), "reached"
    )
    matched_hours = expanded_purchases.groupBy(*_SESSION_HOUR_KEY).agg(
        F.bool_and("is_new").alias("is_first_reached")
    )
    pending_views = F.when(F.col("is_first_reached"), F.col("views")).otherwise(
        F.array_except("views", "old")
    )
    pending_buckets = view_buckets.join(matched_hours, _SESSION_HOUR_KEY).select(
        *_SESSION_HOUR_KEY,
        F.col("pack_s").alias("epoch_s"),
        pending_views.alias("views"),
    )
    return union_all(
        [
            pending_buckets.filter(F.size("views") > 0),
            expanded_purchases.filter(is_new | F.col("is_new_hour")).drop(
                "is_new", "is_new_hour"
            ),
            _build_watermark_heartbeat(views, VIEWS, max_event_times)
            .withColumn("views", F.array(view))
            .drop("page"),
            _build_watermark_heartbeat(purchases, PURCHASES, max_event_times),
        ]
    )


def _expand_purchases_by_view_hour(
    view_buckets: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Pair each distinct purchase with every ``hour`` its session had views in the prior 24 hours."""
    view_hours = view_buckets.groupBy(*_SESSION_HOUR_KEY).agg(
        F.bool_and(F.size("old") == 0).alias("is_new_hour")
    )
    window_bounds = [add_seconds("epoch_s", -lookback_s) for lookback_s in (DAY - 1, 1)]
    return (
        purchases.groupBy(*PURCHASES.columns)
        .agg(F.bool_and("is_new").alias("is_new"))
        .withColumn(
            "day", F.explode(F.sequence(*(slot(bound, DAY) for bound in window_bounds)))
        )
        .join(
            view_hours.withColumn("day", slot("hour", DAY // HOUR)),
            [*SESSION_KEY, "day"],
        )
        .filter(F.col("hour").between(*(slot(bound, HOUR) for bound in window_bounds)))
        .drop("day")
    )


def _max_event_time(feed: Feed) -> Column:
    return F.max(F.when(F.col(feed.payload).isNotNull(), F.col("epoch_s"))).alias(
        feed.name
    )


def _build_watermark_heartbeat(
    events: DataFrame, feed: Feed, max_event_times: dict[str, int | None]
) -> DataFrame:
    """Build a heartbeat row that advances the watermark even when there are no purchases.

    The row has the feed's latest event time and sentinel IDs that never match in the join.
    ``events`` is scanned only if no max event time was observed for the feed during the batch write.
    """
    if (max_epoch_s := max_event_times.get(feed.name)) is None:
        heartbeat = events.agg(F.max("epoch_s").alias("epoch_s")).dropna()
    else:
        single_row_df = events.sparkSession.range(1, numPartitions=1)
        heartbeat = single_row_df.select(
            F.lit(max_epoch_s).cast("long").alias("epoch_s")
        )
    sentinel_columns = dict.fromkeys(feed.text_columns, F.lit(feed.name))
    return heartbeat.withColumns({**sentinel_columns, "hour": slot("epoch_s", HOUR)})
