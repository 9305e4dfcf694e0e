"""Session summaries and journey metrics from first view to purchase."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.clock import (
    MINUTE,
    minute_field,
    minutes,
    seconds_between,
    to_timestamp,
    utc_date,
    whole_minutes,
)
from shoptrail.functions.columns import or_zero
from shoptrail.operators.running import (
    last_non_null,
    with_running_aggregates,
    running_sum,
)
from shoptrail.operators.sessions import (
    merge_view_aggregates,
    completes_journey,
    converts,
    aggregate_purchases,
    seconds_from_first_view,
    seconds_from_last_view,
    aggregate_sessions,
    view_purchase_pairs,
    with_previous_view,
)
from shoptrail.operators.targets import view_columns
from shoptrail.schemas import SESSION_KEY
from shoptrail.sources.scratch import stage


def session_summary(views: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return one row per session with its counts, first and last view, and first purchase."""
    page_stats = views.groupBy(*SESSION_KEY, "page").agg(
        F.count("*").alias("views"),
        F.min("epoch_s").alias("first_s"),
        F.max("epoch_s").alias("last_s"),
        *(F.col("page").alias(name) for name in ("first_page", "last_page")),
    )
    view_stats = merge_view_aggregates(page_stats, F.count("*").alias("distinct_pages"))
    return view_stats.join(
        aggregate_purchases(purchases), list(SESSION_KEY), "full"
    ).select(
        *SESSION_KEY,
        *(
            or_zero(name).alias(name)
            for name in ("views", "distinct_pages", "purchases")
        ),
        to_timestamp("first_s").alias("first_time"),
        "first_page",
        to_timestamp("last_s").alias("last_time"),
        "last_page",
        to_timestamp("purchase_s").alias("first_purchase_time"),
    )


def diagnose_purchase_sessions(views: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return each purchasing session's unfiltered durations and first violated timing rule."""
    status = (
        F.when(F.col("views").isNull(), "no_views")
        .when(seconds_from_first_view() <= 0, "not_after_first_view")
        .when(~converts(), "over_a_day")
        .when(seconds_from_last_view() <= 0, "viewed_after_purchase")
        .otherwise("complete")
    )
    return aggregate_sessions(views, purchases, "right").select(
        *SESSION_KEY,
        "purchases",
        "first_page",
        "last_page",
        minutes(seconds_from_first_view()).alias("date_diff_min"),
        minutes(seconds_from_last_view()).alias("date_diff_last_page"),
        status.alias("status"),
    )


def number_journey_steps(views: DataFrame, purchases: DataFrame) -> DataFrame:
    """Pair each purchase with its session's numbered views and their gaps to the previous view.

    View order is the same for every purchase, so views are numbered once before the join.
    """
    numbered_views = with_running_aggregates(
        views,
        SESSION_KEY,
        ["epoch_s"],
        earlier_views=running_sum(F.lit(1)),
        previous_s=last_non_null("epoch_s"),
    )
    return view_purchase_pairs(
        stage(numbered_views, "numbered_views"), purchases
    ).select(
        *SESSION_KEY,
        to_timestamp("purchase_s").alias("transaction_timestamp"),
        *view_columns(),
        (or_zero("earlier_views") + 1).cast("int").alias("b_order"),
        to_timestamp("previous_s").alias("previous_timestamp"),
        minute_field(seconds_between("previous_s", "epoch_s")).alias(
            "gap_minute_field"
        ),
    )


def session_steps(views: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return each purchasing session's step count and the mean minute field of its view gaps.

    The gaps are the same for every purchase, so they are computed once per session.
    """
    mean_gap = F.avg(minute_field("gap_s")).alias("avg_gap_minute_field")
    view_stats = (
        with_previous_view(views)
        .groupBy(*SESSION_KEY)
        .agg(F.count("*").alias("views"), mean_gap)
    )
    return view_stats.join(aggregate_purchases(purchases), list(SESSION_KEY)).select(
        *SESSION_KEY,
        (F.col("views") * F.col("purchases")).alias("steps"),
        "avg_gap_minute_field",
    )


def daily_conversion(views: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute session counts, conversion rate and time to purchase by date of first view.

    Includes a rolling seven-day conversion rate.
    """
    daily_stats = (
        aggregate_sessions(views, purchases, "left")
        .groupBy(utc_date("first_s").alias("date"))
        .agg(
            F.struct(
                F.count("*").alias("sessions"),
                F.count_distinct("user_id").alias("users"),
                F.count_if(converts()).alias("converted"),
                F.avg(F.when(converts(), seconds_from_first_view())).alias("seconds"),
            ).alias("day")
        )
    )
    # Explode each day into the seven rolling periods containing it to avoid a single-partition window.
    rolling_stats = (
        daily_stats.withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("date", "days_later").alias("session_date"))
        .agg(
            F.max(F.when(F.col("days_later") == 0, F.col("day"))).alias("own"),
            (F.sum("day.converted") / F.sum("day.sessions")).alias(
                "conversion_rate_7d"
            ),
        )
    )
    return rolling_stats.filter(F.col("own").isNotNull()).select(
        "session_date",
        "own.sessions",
        "own.users",
        "own.converted",
        (F.col("own.converted") / F.col("own.sessions")).alias("conversion_rate"),
        "conversion_rate_7d",
        (F.col("own.seconds") / MINUTE).alias("avg_minutes"),
    )


def journey_cube(sessions: DataFrame) -> DataFrame:
    """Cube completed journeys by start page, end page and type, labelling subtotals ``ALL``."""
    dimensions = {
        "first_page": "start_page",
        "last_page": "end_page",
        "txn_type": "transaction",
    }
    return (
        sessions.filter(completes_journey())
        .withColumnsRenamed(dimensions)
        .cube(*dimensions.values())
        .agg(
            F.count("*").alias("journeys"),
            F.count_distinct("user_id").alias("users"),
            F.avg(whole_minutes(seconds_from_first_view())).alias("avg_minutes"),
        )
        .fillna("ALL")
    )


def time_to_purchase_distribution(sessions: DataFrame) -> DataFrame:
    """Count converted sessions by type and whole minutes to purchase, with their cumulative share.

    Each window partition holds at most 1,440 rows.
    """
    counts = (
        sessions.filter(converts())
        .groupBy(
            F.col("txn_type").alias("transaction"),
            whole_minutes(seconds_from_first_view()).cast("int").alias("whole_minutes"),
        )
        .agg(F.count("*").alias("sessions"))
    )
    type_window = Window.partitionBy("transaction")
    running_total = F.sum("sessions").over(type_window.orderBy("whole_minutes"))
    return counts.withColumn(
        "cumulative_share", running_total / F.sum("sessions").over(type_window)
    )
