"""Clean and deduplicate raw feed events.

The rules apply in this order: upper-case the text, drop rows with nulls, deduplicate by session
and second, then validate. Deduplication keeps the row with the smallest payload in byte order, so
results don't depend on arrival order. If that payload is invalid, no event is kept for that
session and second, even if another of its rows was valid.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.clock import HOUR, slot
from shoptrail.functions.columns import none_null
from shoptrail.functions.rules import is_valid_session_id, is_valid_user_id
from shoptrail.schemas import EVENT_KEY, SESSION_KEY, Feed


def upper_case_text_columns(raw_df: DataFrame, feed: Feed) -> DataFrame:
    return raw_df.withColumns({name: F.upper(name) for name in feed.text_columns})


def filter_valid_ids(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Drop rows with nulls or invalid ids, and upper-case the text columns.

    Ids are part of the deduplication key, so validating them first gives the same result and
    keeps invalid rows out of the shuffle.
    """
    is_valid = (
        none_null(feed.columns)
        & is_valid_user_id("user_id")
        & is_valid_session_id("session_id")
    )
    return upper_case_text_columns(raw_df.filter(is_valid), feed)


def deduplicate_events(df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per session and second, with the input row count in ``copies``."""
    return (
        df.groupBy(*EVENT_KEY)
        .agg(F.min(feed.payload).alias(feed.payload), F.count("*").alias("copies"))
        .select(*feed.columns, "copies")
    )


def group_by_session_hour(
    df: DataFrame, time_column: str, *value_columns: str
) -> DataFrame:
    """Collect the sorted, distinct ``events`` and count the input ``rows`` per session and hour.

    Partial aggregation removes duplicates before the shuffle, and ids are shuffled once per hour
    rather than per event. Grouping by hour also splits up skewed sessions such as crawlers.
    """
    return df.groupBy(
        *SESSION_KEY, slot(F.col(time_column).cast("long"), HOUR).alias("hour")
    ).agg(
        F.sort_array(F.collect_set(F.struct(time_column, *value_columns))).alias(
            "events"
        ),
        F.count("*").alias("rows"),
    )


def deduplicate_by_session(df: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate like ``deduplicate_events``, but omit ``copies`` and cluster by session for storage.

    Clustering improves file and shuffle compression, and partial aggregation of per-session sums.
    """

    def is_first_in_second(event: Column, index: Column) -> Column:
        return ~event["epoch_s"].eqNullSafe(F.get("events", index - 1)["epoch_s"])

    session_hours = group_by_session_hour(df, "epoch_s", feed.payload)
    return session_hours.select(
        *SESSION_KEY, F.inline(F.filter("events", is_first_in_second))
    )


def accepted(df: DataFrame, feed: Feed) -> DataFrame:
    """Keep rows with a valid payload and select the feed's four columns."""
    return df.filter(feed.accepts(feed.payload)).select(*feed.columns)


def clean(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's valid, deduplicated events: ``user_id, session_id, epoch_s`` and the payload."""
    return accepted(deduplicate_events(filter_valid_ids(raw_df, feed), feed), feed)


def clean_by_session(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the same rows as ``clean``, clustered as in ``deduplicate_by_session``."""
    return accepted(deduplicate_by_session(filter_valid_ids(raw_df, feed), feed), feed)


def clean_for_keys(
    keys_df: DataFrame,
    raw_df: DataFrame,
    feed: Feed,
    join_keys: Sequence[str] = SESSION_KEY,
) -> DataFrame:
    """Return the clean events that match ``keys_df`` on ``join_keys``, any subset of the event key.

    If ``keys_df`` is staged and small, Spark filters out unmatched rows as they are read.
    """
    matched_df = filter_valid_ids(raw_df, feed).join(
        keys_df, list(join_keys), "left_semi"
    )
    return accepted(deduplicate_events(matched_df, feed), feed)


def filter_valid_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Apply the row-level rules without deduplicating. Requires no shuffle or state."""
    return filter_valid_ids(raw_df, feed).filter(feed.accepts(feed.payload))
