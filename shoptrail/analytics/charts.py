"""Queries for the dashboard charts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.clock import whole_minutes
from shoptrail.functions.columns import union_all
from shoptrail.functions.rules import page_number
from shoptrail.operators.sessions import (
    completes_journey,
    aggregate_purchases,
    seconds_from_first_view,
)
from shoptrail.operators.targets import first_touches
from shoptrail.schemas import SESSION_KEY


def sort_by_page(df: DataFrame) -> DataFrame:
    """Sort by page number (PAGE2 before PAGE10), breaking ties bytewise by page name."""
    return df.orderBy(page_number("page_num").asc_nulls_last(), "page_num")


def _count_distinct_per_page(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Count distinct ids per page. Spark shuffles on (page, id), spreading hot pages over tasks."""
    return df.groupBy(F.col("page").alias("page_num")).agg(
        F.count_distinct(column).alias(alias)
    )


def page_visited(browsing: DataFrame) -> DataFrame:
    """Count distinct users per page."""
    return sort_by_page(_count_distinct_per_page(browsing, "user_id", "visited"))


def page_popularity(browsing: DataFrame) -> DataFrame:
    """Count distinct session ids per page. An id shared by several users counts once."""
    return sort_by_page(_count_distinct_per_page(browsing, "session_id", "popularity"))


def page_transactions(end_transactions: DataFrame) -> DataFrame:
    """Count distinct session ids by the last page viewed before purchase."""
    return sort_by_page(
        _count_distinct_per_page(end_transactions, "session_id", "transactions")
    )


def page_metrics(browsing: DataFrame, end_transactions: DataFrame) -> DataFrame:
    """Compute all three page metrics in a single aggregation. The result is unsorted."""
    end_pages = end_transactions.select("page", F.col("session_id").alias("buying_id"))
    return _aggregate_page_metrics(
        union_all([browsing.select("page", *SESSION_KEY), end_pages])
    )


def page_metrics_from_events(views: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute ``page_metrics``, sorted by page, in a single pass over the cleaned views.

    Views are pre-aggregated, so each session's window partition has only one row per page.
    """
    is_last_page = F.col("last_s") == F.max("last_s").over(
        Window.partitionBy(*SESSION_KEY)
    )
    session_pages = (
        views.groupBy(*SESSION_KEY, "page")
        .agg(F.max("epoch_s").alias("last_s"))
        .join(aggregate_purchases(purchases), list(SESSION_KEY), "left")
        .withColumn(
            "buying_id", F.when(is_last_page & completes_journey(), F.col("session_id"))
        )
    )
    return sort_by_page(_aggregate_page_metrics(session_pages))


def _aggregate_page_metrics(df: DataFrame) -> DataFrame:
    metric_names = {
        "user_id": "visited",
        "session_id": "popularity",
        "buying_id": "transactions",
    }
    distinct_ids = (
        df.unpivot("page", list(metric_names), "kind", "id").dropna().distinct()
    )
    return distinct_ids.groupBy(F.col("page").alias("page_num")).agg(
        *(
            F.count_if(F.col("kind") == id_col).alias(name)
            for id_col, name in metric_names.items()
        )
    )


def avg_time_to_purchase(time_spent: DataFrame) -> DataFrame:
    """Return one row with the mean minutes from first view to purchase (null if no conversions)."""
    return time_spent.agg(
        F.round(F.avg("date_diff_min"), 2).alias("time_spend_minutes")
    )


def _journey_summary_columns(elapsed_s: Column) -> list[Column | str]:
    return [
        "user_id",
        F.col("session_id").alias("sess"),
        F.col("browse_timestamp").alias("start_time"),
        F.col("transaction_timestamp").alias("end_time"),
        F.col("page").alias("start_page"),
        "end_page",
        whole_minutes(elapsed_s).cast("double").alias("diff_time_min"),
        "steps",
    ]


def summarize_journeys(sessions: DataFrame) -> DataFrame:
    """Summarize each purchasing session from its first view to its earliest purchase.

    Duration is in whole minutes. ``end_page`` is null unless the purchase follows the last view
    within a day. ``steps`` is the session's ``user_total_journey`` row count (views * purchases).
    """
    end_page = F.when(completes_journey(), F.col("last_page")).alias("end_page")
    steps = (F.col("views") * F.col("purchases")).alias("steps")
    journeys = first_touches(
        sessions, end_page, steps, seconds_from_first_view().alias("elapsed")
    )
    return journeys.select(*_journey_summary_columns(F.col("elapsed")))


def summarize_stored_journeys(
    first_touches: DataFrame, end_transactions: DataFrame, total_journeys: DataFrame
) -> DataFrame:
    """Compute the ``summarize_journeys`` result from three stored target tables."""
    end_pages = end_transactions.select(*SESSION_KEY, F.col("page").alias("end_page"))
    step_counts = total_journeys.groupBy(*SESSION_KEY).agg(F.count("*").alias("steps"))
    elapsed_s = F.unix_seconds("transaction_timestamp") - F.unix_seconds(
        "browse_timestamp"
    )
    return (
        first_touches.join(end_pages, list(SESSION_KEY), "left")
        .join(step_counts, list(SESSION_KEY), "left")
        .select(*_journey_summary_columns(elapsed_s))
    )


def filter_completed_journeys(journeys: DataFrame) -> DataFrame:
    return journeys.filter(F.col("end_page").isNotNull())


def journey_table(journeys: DataFrame) -> DataFrame:
    """Return completed journeys sorted by descending duration."""
    return filter_completed_journeys(journeys).orderBy(
        F.desc("diff_time_min"), "user_id", "sess"
    )


def start_end_summary(journeys: DataFrame) -> DataFrame:
    """Count completed journeys and average their minutes and steps, by start page and end page."""
    return (
        filter_completed_journeys(journeys)
        .groupBy("start_page", "end_page")
        .agg(
            F.count("*").alias("journeys"),
            F.avg("diff_time_min").alias("avg_minutes"),
            F.avg("steps").alias("avg_steps"),
        )
    )
