"""Attribute purchases to page views without a per-session cross join of views and purchases."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.clock import (
    DAY,
    minutes,
    seconds_between,
    slot,
    slot_start,
    slots_of_next_day,
)
from shoptrail.functions.rules import in_attribution_window
from shoptrail.operators.joins import salted_join
from shoptrail.operators.running import last_n_non_null, with_running_aggregates
from shoptrail.operators.sessions import (
    TIMELINE_ORDER,
    build_timeline,
    as_of_join_views,
)
from shoptrail.operators.targets import purchase_columns, view_columns
from shoptrail.schemas import SESSION_KEY

_WEEK_SECONDS = 7 * DAY


def last_view_before_purchase(views: DataFrame, purchases: DataFrame) -> DataFrame:
    """Match each purchase to its latest preceding view, even if the session has later views."""
    matched = as_of_join_views(purchases, views, SESSION_KEY).filter(
        F.col("view").isNotNull()
    )
    return matched.select(
        *SESSION_KEY,
        *purchase_columns(),
        *view_columns("view.epoch_s", "view.page"),
        minutes(seconds_between("view.epoch_s", "epoch_s")).alias("minutes"),
    )


def top_purchase_paths(
    views: DataFrame, purchases: DataFrame, path_length: int = 3, top_n: int = 20
) -> DataFrame:
    """Return the most common page sequences immediately preceding a purchase, per purchase type."""
    events = with_running_aggregates(
        build_timeline(views, purchases),
        SESSION_KEY,
        TIMELINE_ORDER,
        pages=last_n_non_null("page", path_length),
    )
    paths = (
        events.filter(~F.col("is_view") & F.col("pages").isNotNull())
        .groupBy(
            F.col("txn_type").alias("transaction"),
            F.array_join(F.reverse("pages"), ">").alias("path"),
        )
        .agg(F.count("*").alias("purchases"))
    )
    # Spark applies the top-N limit per type within each task before this window's shuffle.
    rank_window = Window.partitionBy("transaction").orderBy(F.desc("purchases"), "path")
    rank = F.row_number().over(rank_window).alias("path_rank")
    return paths.select("transaction", rank, "path", "purchases").filter(
        F.col("path_rank") <= top_n
    )


def purchase_attribution(views: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute first-touch, last-touch and linear attribution to pages, with a one-day lookback.

    Purchases are bucketed by week together with the views eligible for attribution, so a window
    partition holds at most eight days of a session. Metrics are differences of running totals,
    which take a single pass, whereas a sliding frame would be rescanned for every row.
    """
    partition_cols = [*SESSION_KEY, "week", "txn_type"]
    weekly_purchases = purchases.withColumn("week", slot("epoch_s", _WEEK_SECONDS))
    weekly_views = views.withColumn(
        "week", F.explode(slots_of_next_day("epoch_s", _WEEK_SECONDS))
    ).join(weekly_purchases.select(*partition_cols).distinct(), [*SESSION_KEY, "week"])
    week_offset_s = seconds_between(slot_start("week", _WEEK_SECONDS), "epoch_s")
    time_window = Window.partitionBy(*partition_cols).orderBy("into_week")

    def aggregate_up_to(offset_s: int, aggregate: Column) -> Column:
        return aggregate.over(
            time_window.rangeBetween(Window.unboundedPreceding, offset_s)
        )

    is_view = F.col("is_view")
    view_count = F.count_if(is_view)
    purchase_count = F.count_if(~is_view)
    events = build_timeline(weekly_views, weekly_purchases).withColumn(
        "into_week", week_offset_s
    )
    events = events.withColumns(
        {
            "touches": aggregate_up_to(-1, view_count)
            - aggregate_up_to(-DAY, view_count),
            "page_before": aggregate_up_to(-1, F.last("page", ignorenulls=True)),
            "missed": aggregate_up_to(0, purchase_count),
            "reached": aggregate_up_to(DAY - 1, purchase_count),
        }
    )
    is_attributable = ~is_view & (F.col("touches") > 0)
    credit_sum = F.sum(F.when(is_attributable, 1 / F.col("touches")).otherwise(0.0))
    previous_reached = aggregate_up_to(-1, F.max(F.when(is_view, F.col("reached"))))
    attributed = events.withColumns(
        {
            "first_of": F.col("reached") - F.greatest("missed", previous_reached),
            "credit": aggregate_up_to(DAY - 1, credit_sum)
            - aggregate_up_to(0, credit_sum),
        }
    )
    return (
        attributed.filter(
            is_attributable | (is_view & (F.col("reached") > F.col("missed")))
        )
        .groupBy(
            F.coalesce("page", "page_before").alias("page"),
            F.col("txn_type").alias("transaction"),
        )
        .agg(
            F.sum(F.when(is_view, F.col("first_of"))).alias("first_touch"),
            F.count_if(~is_view).alias("last_touch"),
            F.sum(F.when(is_view, F.col("credit"))).alias("linear_credit"),
        )
    )


def orphan_purchases(views: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return purchases whose session has no views."""
    return salted_join(
        purchases, views.select(*SESSION_KEY).distinct(), SESSION_KEY, "left_anti"
    )


def attribute_across_sessions(views: DataFrame, purchases: DataFrame) -> DataFrame:
    """Left join each purchase to the user's latest view in any session, with a one-day lookback.

    Both sides are first deduplicated across sessions to one row per user and second.
    """
    join_keys = ["epoch_s", "user_id"]
    candidates = views.groupBy(*join_keys).agg(
        F.min("session_id").alias("session_id"),
        F.min_by("page", "session_id").alias("page"),
    )
    matches = as_of_join_views(
        purchases.select(*join_keys).distinct(), candidates, ["user_id"]
    )
    recent_matches = matches.filter(
        in_attribution_window(seconds_between("view.epoch_s", "epoch_s"))
    )
    return purchases.join(recent_matches, join_keys, "left").select(
        *SESSION_KEY,
        *purchase_columns(),
        F.col("view.session_id").alias("matched_session_id"),
        *view_columns("view.epoch_s", "view.page"),
    )
