"""Session-level aggregates and event timelines.

A session's first page, last page and earliest purchase come from aggregating each feed separately
and joining the results one to one. This is linear in the input regardless of session length,
whereas ranking the joined events would cost O(views * purchases) per session.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.clock import seconds_between
from shoptrail.functions.columns import ColumnOrName, union_all
from shoptrail.functions.rules import in_attribution_window
from shoptrail.operators.joins import salted_join
from shoptrail.operators.running import last_non_null, with_running_aggregates
from shoptrail.schemas import SESSION_KEY

# Timeline sort order. A purchase sorts before a view in the same second, so the rows preceding it
# are strictly earlier.
TIMELINE_ORDER = ("epoch_s", "is_view")


def aggregate_views(views: DataFrame, *extra_keys: ColumnOrName) -> DataFrame:
    """Compute the ``views`` count and first and last time and page per session and extra keys."""
    return views.groupBy(*SESSION_KEY, *extra_keys).agg(
        F.count("epoch_s").alias("views"),
        F.min("epoch_s").alias("first_s"),
        F.min_by("page", "epoch_s").alias("first_page"),
        F.max("epoch_s").alias("last_s"),
        F.max_by("page", "epoch_s").alias("last_page"),
    )


def merge_view_aggregates(partial_aggs: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Roll up partial ``aggregate_views`` results to session level, with any extra aggregates."""
    return partial_aggs.groupBy(*SESSION_KEY).agg(
        F.sum("views").alias("views"),
        F.min("first_s").alias("first_s"),
        F.min_by("first_page", "first_s").alias("first_page"),
        F.max("last_s").alias("last_s"),
        F.max_by("last_page", "last_s").alias("last_page"),
        *extra_aggs,
    )


def aggregate_purchases(purchases: DataFrame) -> DataFrame:
    """Compute the ``purchases`` count and the earliest purchase's time and type per session."""
    return purchases.groupBy(*SESSION_KEY).agg(
        F.count("*").alias("purchases"),
        F.min("epoch_s").alias("purchase_s"),
        F.min_by("txn_type", "epoch_s").alias("txn_type"),
    )


def aggregate_sessions(
    views: DataFrame, purchases: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join view and purchase aggregates, by default keeping only sessions that have both."""
    return aggregate_views(views).join(
        aggregate_purchases(purchases), list(SESSION_KEY), how
    )


def seconds_from_first_view() -> Column:
    return seconds_between("first_s", "purchase_s")


def seconds_from_last_view() -> Column:
    return seconds_between("last_s", "purchase_s")


def converts() -> Column:
    """Return whether the session's earliest purchase is within a day after its first view."""
    return in_attribution_window(seconds_from_first_view())


def completes_journey() -> Column:
    """Return whether the session's earliest purchase is within a day after its last view."""
    return in_attribution_window(seconds_from_last_view())


def view_purchase_pairs(
    views: DataFrame, purchases: DataFrame, view_aggs: DataFrame | None = None
) -> DataFrame:
    """Join each view to every purchase in its session, with the purchase time as ``purchase_s``.

    Pass stored ``aggregate_views`` output as ``view_aggs`` to scan the views once instead of twice.
    """
    counts = None if view_aggs is None else view_aggs.withColumnRenamed("views", "rows")
    purchases = purchases.withColumnRenamed("epoch_s", "purchase_s")
    return salted_join(views, purchases, SESSION_KEY, left_counts=counts)


def with_previous_view(views: DataFrame) -> DataFrame:
    """Add ``previous_page`` and the ``gap_s`` since it; both are null for a session's first view."""
    lagged = with_running_aggregates(
        views,
        SESSION_KEY,
        ["epoch_s"],
        previous_page=last_non_null("page"),
        previous_s=last_non_null("epoch_s"),
    )
    return lagged.withColumn("gap_s", seconds_between("previous_s", "epoch_s")).drop(
        "previous_s"
    )


def build_timeline(views: DataFrame, purchases: DataFrame) -> DataFrame:
    """Union views and purchases, adding an ``is_view`` flag."""
    return union_all(
        [
            views.withColumn("is_view", F.lit(True)),
            purchases.withColumn("is_view", F.lit(False)),
        ]
    )


def as_of_join_views(
    purchases: DataFrame, views: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """As-of join each purchase to the latest strictly earlier ``view`` with the same keys.

    ``view`` is a struct of the view's non-key columns, or null if there is no match. Each side must
    be unique per key and second. No view-purchase pairs are generated, so the cost is linear.
    """
    details = F.struct(*(name for name in views.columns if name not in keys))
    events = build_timeline(
        views.select(*keys, "epoch_s", details.alias("details")), purchases
    )
    enriched = with_running_aggregates(
        events, keys, TIMELINE_ORDER, view=last_non_null("details")
    )
    return enriched.filter(~F.col("is_view")).select(*purchases.columns, "view")
