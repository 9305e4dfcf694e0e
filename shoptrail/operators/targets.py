"""Build the six target tables from clean events and aggregates of purchasing sessions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail import schemas
from shoptrail.functions.clock import minutes, to_timestamp
from shoptrail.functions.columns import columns_or_nulls
from shoptrail.operators.joins import salted_join
from shoptrail.operators.sessions import (
    completes_journey,
    converts,
    seconds_from_first_view,
    seconds_from_last_view,
    aggregate_sessions,
    view_purchase_pairs,
)
from shoptrail.operators.sieve import sift
from shoptrail.schemas import SESSION_KEY, TARGET_ROWS, TableSpec
from shoptrail.sources.scratch import Scratch


def view_columns(time_col: str = "epoch_s", page_col: str = "page") -> list[Column]:
    """Return the view time and page columns, aliased to their names in the target tables."""
    return [
        to_timestamp(time_col).alias("browse_timestamp"),
        F.col(page_col).alias("page"),
    ]


def purchase_columns(time_col: str = "epoch_s") -> list[Column]:
    """Return the purchase time and type columns, aliased to their names in the target tables."""
    return [
        to_timestamp(time_col).alias("transaction_timestamp"),
        F.col("txn_type").alias("transaction"),
    ]


def to_browsing_rows(views: DataFrame) -> DataFrame:
    return views.select(*SESSION_KEY, *view_columns())


def to_view_events(browsing: DataFrame) -> DataFrame:
    """Convert browsing rows back to view events; the inverse of ``to_browsing_rows``."""
    return browsing.select(
        *SESSION_KEY, F.unix_seconds("browse_timestamp").alias("epoch_s"), "page"
    )


def to_purchase_rows(purchases: DataFrame) -> DataFrame:
    return purchases.select(*SESSION_KEY, *purchase_columns())


def total_journeys(
    views: DataFrame, purchases: DataFrame, view_aggs: DataFrame | None = None
) -> DataFrame:
    """Join every view to every purchase in its session, regardless of event order."""
    pairs = view_purchase_pairs(views, purchases, view_aggs)
    return pairs.select(*SESSION_KEY, *view_columns(), *purchase_columns("purchase_s"))


def first_touches(sessions: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select each purchasing session's first view and earliest purchase."""
    first_view = view_columns("first_s", "first_page")
    return sessions.select(
        *SESSION_KEY, *first_view, *purchase_columns("purchase_s"), *extra_cols
    )


def last_touches(sessions: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select each purchasing session's last view (even if post-purchase) and earliest purchase."""
    last_view = view_columns("last_s", "last_page")
    return sessions.select(
        *SESSION_KEY, *last_view, *purchase_columns("purchase_s"), *extra_cols
    )


def time_spent(sessions: DataFrame) -> DataFrame:
    """Return first touches followed by their purchase within a day, with the elapsed minutes."""
    elapsed = minutes(seconds_from_first_view()).alias("date_diff_min")
    return first_touches(sessions.filter(converts()), elapsed)


def end_transactions(sessions: DataFrame) -> DataFrame:
    """Return last touches followed by their purchase within a day, with the elapsed minutes."""
    elapsed = minutes(seconds_from_last_view()).alias("date_diff_last_page")
    return last_touches(sessions.filter(completes_journey()), elapsed)


def attributed_purchases(purchases: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return all purchases of sessions that convert within a day, including later purchases."""
    converted_keys = sessions.filter(converts()).select(*SESSION_KEY)
    return to_purchase_rows(
        salted_join(purchases, converted_keys, SESSION_KEY, "left_semi")
    )


def unattributed_purchases(purchases: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return purchases whose session has no views or doesn't convert in the attribution window."""
    converted_keys = sessions.filter(converts()).select(*SESSION_KEY)
    return to_purchase_rows(
        salted_join(purchases, converted_keys, SESSION_KEY, "left_anti")
    )


def target_rows(
    spec: TableSpec,
    views: DataFrame,
    purchases: DataFrame,
    sessions: DataFrame,
    view_aggs: DataFrame | None = None,
) -> DataFrame:
    """Build one target table's rows. All but ``user_browsing`` need only purchasing sessions' views.

    Pass stored ``aggregate_views`` output as ``view_aggs`` to save a scan of the views when
    building ``user_total_journey``.
    """
    match spec:
        case schemas.USER_BROWSING:
            return to_browsing_rows(views)
        case schemas.USER_TOTAL_JOURNEY:
            filtered_aggs = (
                None if view_aggs is None else sift(view_aggs, purchases, SESSION_KEY)
            )
            return total_journeys(
                sift(views, purchases, SESSION_KEY), purchases, filtered_aggs
            )
        case schemas.USER_JOURNEY_TO_BUY_VISITED:
            return first_touches(sessions)
        case schemas.TIME_SPEND_PER_SES:
            return time_spent(sessions)
        case schemas.USER_TRANSACTIONS:
            return unattributed_purchases(purchases, sessions)
        case schemas.END_TRANSACTIONS:
            return end_transactions(sessions)
    raise ValueError(f"{spec.name} is no target table.")


def prepare_targets(
    views: DataFrame, purchases: DataFrame, scratch: Scratch
) -> Callable[[TableSpec], DataFrame]:
    """Stage shared session aggregates from stored events and return a per-table row builder."""
    sessions = scratch.stage(
        aggregate_sessions(sift(views, purchases, SESSION_KEY), purchases), "sessions"
    )
    return lambda spec: target_rows(spec, views, purchases, sessions)


def to_common_schema(spec: TableSpec, df: DataFrame, *extra_cols: str) -> DataFrame:
    """Align a target table to the ``TARGET_ROWS`` schema, filling missing columns with null."""
    renamed = df.withColumn("table_name", F.lit(spec.name)).withColumnsRenamed(
        {"date_diff_min": "minutes", "date_diff_last_page": "minutes"}
    )
    return renamed.select(*columns_or_nulls(renamed, TARGET_ROWS.types), *extra_cols)
