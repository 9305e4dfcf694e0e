"""Detect abandoned visits: those with no purchase that end in 30 minutes of inactivity.

Visits are event-time session windows. Each is emitted once, when the watermark has passed its end
and no on-time event can extend it. An idle feed stalls the watermark; call ``mark_complete`` to
advance it.
"""

from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.clock import DAY, MINUTE, to_timestamp
from shoptrail.functions.columns import stable_max_by, or_zero, union_all
from shoptrail.functions.rules import VISIT_GAP_S
from shoptrail.schemas import FEEDS, SESSION_KEY, TableSpec
from shoptrail.streaming.runtime import StreamContext, with_event_time

ABANDONED_VISITS = TableSpec(
    "abandoned_visits",
    "user_id string, session_id string, start_time timestamp, end_time timestamp, "
    "last_page string, distinct_pages bigint",
)
_COMPLETENESS_MARKERS_FOLDER = "completeness_marks"
# Until compaction, session lookups scan past the tombstones of evicted visits, which dominate the
# state store after a backlog. The store holds only one day of data, so compact it on every batch.
_STATE_COMPACTION_OPTIONS = {
    "spark.sql.streaming.stateStore.rocksdb.compactOnCommit": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
}


def start(context: StreamContext) -> list[StreamingQuery]:
    markers = context.spark.readStream.schema("epoch_s bigint").parquet(
        context.folder(_COMPLETENESS_MARKERS_FOLDER)
    )
    # Make the column non-nullable, as in the feeds, to keep the state schema stable across batches.
    markers = markers.withColumn("epoch_s", or_zero("epoch_s"))
    # Each feed has its own watermark. Spark uses the minimum, so it waits for the slower feed.
    events = union_all(
        with_event_time(union_all([context.read_on_time(feed), markers]))
        for feed in FEEDS
    )
    # Timestamps are whole seconds, so the extra half second makes the gap threshold inclusive.
    visit_window = F.session_window("event_time", f"{VISIT_GAP_S}.5 seconds")
    abandoned_visits = (
        events.groupBy(*SESSION_KEY, visit_window)
        .agg(
            to_timestamp(F.min("epoch_s")).alias("start_time"),
            to_timestamp(F.max("epoch_s")).alias("end_time"),
            stable_max_by("page", "epoch_s").alias("last_page"),
            F.size(F.collect_set("page")).cast("long").alias("distinct_pages"),
            F.count("txn_type").alias("purchases"),
        )
        .filter((F.col("distinct_pages") > 0) & (F.col("purchases") == 0))
    )
    return [
        context.append_to(ABANDONED_VISITS, abandoned_visits, _STATE_COMPACTION_OPTIONS)
    ]


def mark_complete(context: StreamContext, received_s: int) -> None:
    """Signal that both feeds have delivered everything the collector received up to ``received_s``.

    With ``files_per_batch`` the marker may be read ahead of a backlog, so let the job catch up first.
    """
    marker = context.spark.range(received_s, received_s + 1, numPartitions=1).toDF(
        "epoch_s"
    )
    marker.write.parquet(context.folder(_COMPLETENESS_MARKERS_FOLDER), mode="append")


def mark_ended(context: StreamContext, last_received_s: int) -> None:
    """Signal the end of both feeds so that the job emits the visits that are still open."""
    mark_complete(context, last_received_s + DAY + VISIT_GAP_S + MINUTE)
