"""Maintain the steps-to-purchase table, accepting arbitrarily late data.

State holds the distinct events per session and day, which limits skew from crawler sessions. Every
changed day is re-aggregated and appended to a table. For each purchasing session in a batch, the
latest daily aggregates produce a new journey revision; one without an end page is a tombstone.
``read`` returns the latest revisions, and ``compact`` drops the rest.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.analytics.charts import filter_completed_journeys, summarize_journeys
from shoptrail.functions.clock import DAY, slot
from shoptrail.functions.columns import union_all
from shoptrail.operators.cleaning import filter_valid_ids
from shoptrail.operators.sessions import merge_view_aggregates
from shoptrail.operators.sieve import sift
from shoptrail.plans import merging
from shoptrail.plans.dashboard import JOURNEY_TABLE
from shoptrail.schemas import FEEDS, PURCHASES, SESSION_KEY, VIEWS, Feed, TableSpec
from shoptrail.sources.scratch import Scratch
from shoptrail.sources.tables import Table, Warehouse
from shoptrail.streaming.runtime import StreamContext

LIVE_JOURNEYS = replace(
    JOURNEY_TABLE,
    name="live_journey_table",
    schema=f"{JOURNEY_TABLE.schema}, revision bigint",
)
_DAILY_METRIC_FIELDS = (
    "views bigint, first_s bigint, first_page string, last_s bigint, last_page string, "
    "purchases bigint, purchase_s bigint, txn_type string"
)
JOURNEY_DAYS = TableSpec(
    "live_journey_days",
    f"user_id string, session_id string, day bigint, {_DAILY_METRIC_FIELDS}, "
    "has_bought boolean, revision bigint",
    key=(*SESSION_KEY, "day"),
    session_buckets=32,
)


def start(context: StreamContext) -> list[StreamingQuery]:
    table, daily_table = map(context.warehouse.table, (LIVE_JOURNEYS, JOURNEY_DAYS))

    def update_journeys(batch_df: DataFrame, run_id: str) -> None:
        with Scratch(context.spark) as scratch:
            updates = scratch.stage(batch_df, "days")
            _append_revision(daily_table, updates, run_id)
            daily_metrics = daily_table.read_for(updates)
            buyer_sessions = _filter_by_sessions(
                daily_metrics.filter("has_bought").select(*SESSION_KEY), updates
            )
            sessions = merge_view_aggregates(
                _get_latest_revisions(
                    _filter_by_sessions(
                        daily_metrics, scratch.stage(buyer_sessions, "buyers")
                    ),
                    JOURNEY_DAYS,
                ),
                F.sum("purchases").alias("purchases"),
                F.min("purchase_s").alias("purchase_s"),
                F.min_by("txn_type", "purchase_s").alias("txn_type"),
            )
            _append_revision(table, summarize_journeys(sessions), run_id)

    events = union_all(filter_valid_ids(context.read(feed), feed) for feed in FEEDS)
    return [context.maintain(table, _aggregate_session_days(events), update_journeys)]


def read(warehouse: Warehouse) -> DataFrame:
    """Read the latest revision of each completed journey."""
    return _get_current_journeys(warehouse.read(LIVE_JOURNEYS)).select(
        *JOURNEY_TABLE.columns
    )


def compact(warehouse: Warehouse) -> None:
    """Drop superseded revisions and deleted journeys. Run only while the job is stopped."""
    merging.compact(warehouse.table(LIVE_JOURNEYS), _get_current_journeys)
    merging.compact(
        warehouse.table(JOURNEY_DAYS),
        lambda df: _get_latest_revisions(df, JOURNEY_DAYS),
    )


def _append_revision(table: Table, df: DataFrame, run_id: str) -> None:
    table.append(df.withColumn("revision", F.lit(table.version()).cast("long")), run_id)


def _get_latest_revisions(revisions: DataFrame, spec: TableSpec) -> DataFrame:
    values = F.struct(*(name for name in spec.columns if name not in spec.key))
    latest = F.max_by(values, "revision").alias("last")
    return revisions.groupBy(*spec.key).agg(latest).select(*spec.key, "last.*")


def _get_current_journeys(revisions: DataFrame) -> DataFrame:
    return filter_completed_journeys(_get_latest_revisions(revisions, LIVE_JOURNEYS))


def _filter_by_sessions(df: DataFrame, sessions: DataFrame) -> DataFrame:
    return sift(df, sessions, SESSION_KEY).join(
        sessions, list(SESSION_KEY), "left_semi"
    )


def _aggregate_session_days(events: DataFrame) -> DataFrame:
    """Compute metrics per session and ``day``. ``has_bought`` also reflects invalid purchases."""

    def collect_events(feed: Feed) -> Column:
        event = F.when(
            F.col(feed.payload).isNotNull(), F.struct("epoch_s", feed.payload)
        )
        return F.sort_array(F.collect_set(event)).alias(feed.name)

    def clean_events(feed: Feed) -> Column:
        def should_keep(event: Column, index: Column) -> Column:
            is_min_payload = ~event["epoch_s"].eqNullSafe(
                F.get(feed.name, index - 1)["epoch_s"]
            )
            return is_min_payload & feed.accepts(event[feed.payload])

        return F.filter(feed.name, should_keep)

    first_view, last_view, first_purchase = (
        F.try_element_at(name, F.lit(index))
        for name, index in (("seen", 1), ("seen", -1), ("paid", 1))
    )
    metrics = F.struct(
        *(
            F.size("seen"),
            first_view["epoch_s"],
            first_view["page"],
            last_view["epoch_s"],
            last_view["page"],
        ),
        *(F.size("paid"), first_purchase["epoch_s"], first_purchase["txn_type"]),
    )
    return (
        events.groupBy(*SESSION_KEY, slot("epoch_s", DAY).alias("day"))
        .agg(*map(collect_events, FEEDS))
        .withColumns({"seen": clean_events(VIEWS), "paid": clean_events(PURCHASES)})
        .select(
            *SESSION_KEY,
            "day",
            metrics.cast(f"struct<{_DAILY_METRIC_FIELDS}>").alias("facts"),
            (F.size(PURCHASES.name) > 0).alias("has_bought"),
        )
        .select(*SESSION_KEY, "day", "facts.*", "has_bought")
    )
