"""User-level analytics across sessions."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    period_start,
    seconds_between,
    slot,
    to_timestamp,
)
from shoptrail.functions.columns import stable_max_by, or_zero, union_all
from shoptrail.functions.rules import VISIT_GAP_S
from shoptrail.operators.components import connected_components
from shoptrail.operators.joins import salted_join
from shoptrail.operators.running import with_running_aggregates, running_sum
from shoptrail.operators.sessions import (
    converts,
    seconds_from_first_view,
    build_timeline,
)
from shoptrail.schemas import SESSION_KEY
from shoptrail.sources.scratch import stage


def user_profiles(views: DataFrame, purchases: DataFrame) -> DataFrame:
    """Summarize each user's activity, most viewed page, time to purchase and purchase interval."""
    purchase_time = F.when(~F.col("is_view"), F.col("epoch_s"))
    sessions = (
        build_timeline(views, purchases)
        .groupBy(*SESSION_KEY)
        .agg(
            F.count_if("is_view").alias("views"),
            F.count(purchase_time).alias("purchases"),
            F.min(F.when(F.col("is_view"), F.col("epoch_s"))).alias("first_s"),
            F.min(purchase_time).alias("purchase_s"),
            F.max(purchase_time).alias("last_purchase_s"),
        )
    )
    users = sessions.groupBy("user_id").agg(
        F.count("*").alias("sessions"),
        F.sum("views").alias("views"),
        F.sum("purchases").alias("purchases"),
        F.avg(F.when(converts(), seconds_from_first_view())).alias(
            "seconds_to_purchase"
        ),
        seconds_between(F.min("purchase_s"), F.max("last_purchase_s")).alias(
            "buying_span_s"
        ),
    )
    top_pages = (
        views.groupBy("user_id", "page")
        .count()
        .groupBy("user_id")
        .agg(stable_max_by("page", "count").alias("top_page"))
    )
    # The gaps between consecutive purchases sum to the total span, so no sort is needed.
    mean_gap_s = F.try_divide("buying_span_s", F.col("purchases") - 1)
    return users.join(top_pages, "user_id", "left").select(
        "user_id",
        "sessions",
        "views",
        "purchases",
        "top_page",
        (F.col("seconds_to_purchase") / MINUTE).alias("avg_minutes_to_purchase"),
        (mean_gap_s / DAY).alias("avg_days_between_purchases"),
    )


def weekly_retention(views: DataFrame) -> DataFrame:
    """Count the active users of each weekly cohort in its first week and each later week.

    A user's set of weeks is bounded by the date range, regardless of their view count.
    """
    user_weeks = views.groupBy("user_id").agg(
        F.collect_set(period_start("epoch_s", 7)).alias("mondays")
    )
    cohort_activity = (
        user_weeks.select(
            F.array_min("mondays").alias("cohort"), F.explode("mondays").alias("monday")
        )
        .groupBy(
            F.date_from_unix_date("cohort").alias("cohort_week"),
            ((F.col("monday") - F.col("cohort")) / 7).cast("int").alias("weeks_since"),
        )
        .agg(F.count("*").alias("active_users"))
    )
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return cohort_activity.withColumn("cohort_users", cohort_users).withColumn(
        "retention", F.col("active_users") / F.col("cohort_users")
    )


def sessionize_by_gap(views: DataFrame, gap_s: int = VISIT_GAP_S) -> DataFrame:
    """Group each user's views, across sessions, into visits split at gaps longer than ``gap_s``.

    No such gap fits inside a time slot of ``gap_s`` seconds, so views are pre-aggregated per slot.
    The per-user window then processes one row per slot, regardless of the user's view count.
    """
    session_slots = views.groupBy(
        *SESSION_KEY, slot("epoch_s", gap_s).alias("slot")
    ).agg(
        F.min("epoch_s").alias("start_s"),
        F.max("epoch_s").alias("end_s"),
        F.count("*").alias("views"),
    )
    session_slots = stage(session_slots, "visit_pieces")
    span_aggs = [F.min("start_s").alias("start_s"), F.max("end_s").alias("end_s")]
    user_window = Window.partitionBy("user_id").orderBy("slot")
    inactivity_s = seconds_between(F.lag("end_s").over(user_window), "start_s")
    visit_slots = (
        session_slots.groupBy("user_id", "slot")
        .agg(*span_aggs)
        .withColumn("after_pause", inactivity_s > gap_s)
        .select(
            "user_id",
            "slot",
            (F.count_if("after_pause").over(user_window) + 1).alias("visit_no"),
        )
    )
    return (
        salted_join(
            session_slots, stage(visit_slots, "visit_slots"), ["user_id", "slot"]
        )
        .groupBy("user_id", F.col("visit_no").cast("int").alias("visit_no"))
        .agg(
            to_timestamp(F.min("start_s")).alias("start_time"),
            to_timestamp(F.max("end_s")).alias("end_time"),
            F.sum("views").alias("views"),
            F.count_distinct("session_id").alias("session_ids"),
        )
    )


def shared_session_ids(views: DataFrame) -> DataFrame:
    """Return the session IDs shared by multiple users, each with its top user by view count."""
    per_user = views.groupBy(*SESSION_KEY).agg(
        F.count("*").alias("own_views"),
        F.min("epoch_s").alias("first_s"),
        F.max("epoch_s").alias("last_s"),
    )
    return (
        per_user.groupBy("session_id")
        .agg(
            F.count("*").alias("users"),
            F.sum("own_views").alias("views"),
            to_timestamp(F.min("first_s")).alias("first_time"),
            to_timestamp(F.max("last_s")).alias("last_time"),
            stable_max_by("user_id", "own_views").alias("top_user_id"),
        )
        .filter(F.col("users") > 1)
    )


def linked_user_groups(views: DataFrame) -> DataFrame:
    """Assign every user to a connected component of users linked by shared session IDs.

    Each user of a session ID is linked to its smallest user ID rather than to every other user, so
    a session ID with a million users produces only a million edges.
    """
    sessions = stage(views.select(*SESSION_KEY).distinct(), "sessions")
    shared_ids = (
        sessions.groupBy("session_id")
        .agg(F.min("user_id").alias("one"), F.count("*").alias("users"))
        .filter(F.col("users") > 1)
    )
    edges = (
        salted_join(
            sessions, stage(shared_ids, "shared_ids"), ["session_id"], left_rows="users"
        )
        .select("one", F.col("user_id").alias("other"))
        .filter(F.col("one") != F.col("other"))
        .distinct()
    )
    members = connected_components(edges).withColumnRenamed("node", "user_id")
    groups = members.groupBy("leader").agg(
        F.min("user_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return (
        sessions.select("user_id")
        .distinct()
        .join(
            salted_join(members, groups, ["leader"], left_rows="group_size"),
            "user_id",
            "left",
        )
        .select(
            "user_id",
            F.coalesce("group_id", "user_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def first_purchase_survival(
    views: DataFrame, purchases: DataFrame, observation_end: datetime
) -> DataFrame:
    """Compute the Kaplan-Meier curve of whole hours from a user's first view to their next purchase.

    Users with no such purchase before ``observation_end`` are right-censored at that time.
    """
    end_s = int(observation_end.timestamp())
    views, purchases = (
        df.filter(F.col("epoch_s") < end_s) for df in (views, purchases)
    )
    first_views = stage(
        views.groupBy("user_id").agg(F.min("epoch_s").alias("first_s")), "first_views"
    )
    user_purchases = salted_join(
        purchases.select("user_id", "epoch_s"), first_views, ["user_id"], "left"
    )
    stop_s = F.coalesce("purchase_s", F.lit(end_s))
    durations = (
        union_all(
            [first_views, user_purchases.filter(F.col("epoch_s") > F.col("first_s"))]
        )
        .groupBy("user_id", "first_s")
        .agg(F.min("epoch_s").alias("purchase_s"))
        .groupBy(slot(seconds_between("first_s", stop_s), HOUR).alias("hours"))
        .agg(F.count("*").alias("users"), F.count("purchase_s").alias("buyers"))
    )
    durations = stage(durations.withColumn("everyone", F.lit(True)), "durations")
    users = F.col("users")
    buyers = F.col("buyers")
    at_risk = F.col("at_risk")
    risk_table = with_running_aggregates(
        durations, ["everyone"], ["hours"], gone=running_sum(users)
    )
    risk_table = risk_table.withColumn(
        "at_risk", durations.agg(F.sum(users)).scalar() - or_zero("gone")
    )
    # Survival can reach zero only at the longest duration, so no later row needs that logarithm.
    log_survival = F.when(buyers < at_risk, F.log1p(-buyers / at_risk))
    risk_table = stage(risk_table, "risks")
    curve = with_running_aggregates(
        risk_table, ["everyone"], ["hours"], before=running_sum(log_survival)
    )
    bought_share = F.coalesce(1 - F.exp(or_zero("before") + log_survival), F.lit(1.0))
    return curve.select(
        "hours",
        at_risk,
        buyers,
        (users - buyers).alias("censored"),
        bought_share.alias("bought_share"),
    )
