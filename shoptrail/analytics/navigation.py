"""Site navigation metrics: entry and exit pages, transitions, dwell times and funnels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.clock import DAY, seconds_between, slot
from shoptrail.functions.columns import or_zero, union_all
from shoptrail.operators.quantiles import histogram, percentiles
from shoptrail.operators.sessions import aggregate_sessions, with_previous_view
from shoptrail.schemas import SESSION_KEY

PURCHASE_STEP = "PURCHASE"


def entry_exit_pages(views: DataFrame, purchases: DataFrame) -> DataFrame:
    """Count views, entries, exits, bounces and entries by purchasing sessions for each page."""
    sessions = aggregate_sessions(views, purchases, "left")
    has_purchase = F.col("purchases").isNotNull()
    entry_exit_counts = sessions.groupBy("first_page", "last_page").agg(
        F.count("*").alias("sessions"),
        F.count_if((F.col("views") == 1) & ~has_purchase).alias("bounces"),
        F.count_if(has_purchase).alias("buyers"),
    )
    endpoint_counts = entry_exit_counts.unpivot(
        ["sessions", "bounces", "buyers"], None, "end", "page"
    )
    view_counts = views.groupBy("page").agg(F.count("*").alias("views"))

    def sum_for_endpoint(endpoint: str, column: str) -> Column:
        return or_zero(F.sum(F.when(F.col("end") == endpoint, F.col(column))))

    page_stats = (
        union_all([view_counts, endpoint_counts])
        .groupBy("page")
        .agg(
            F.sum("views").alias("views"),
            sum_for_endpoint("first_page", "sessions").alias("entries"),
            sum_for_endpoint("last_page", "sessions").alias("exits"),
            sum_for_endpoint("first_page", "bounces").alias("bounces"),
            sum_for_endpoint("first_page", "buyers").alias("buying_entries"),
        )
    )
    return page_stats.withColumn(
        "conversion_rate", F.try_divide("buying_entries", "entries")
    )


def _page_transitions(views: DataFrame) -> DataFrame:
    return with_previous_view(views).filter(F.col("previous_page").isNotNull())


def page_transitions(views: DataFrame) -> DataFrame:
    """Count transitions and sessions per page pair, with its share of outgoing transitions."""
    counts = (
        _page_transitions(views)
        .groupBy(
            F.col("previous_page").alias("from_page"), F.col("page").alias("to_page")
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct(*SESSION_KEY).alias("sessions"),
        )
    )
    total_outgoing = F.sum("transitions").over(Window.partitionBy("from_page"))
    return counts.withColumn("share", F.col("transitions") / total_outgoing)


def dwell_times(views: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact p90 of seconds to the next view, per page."""
    dwells = _page_transitions(views).select(
        F.col("previous_page").alias("page"), "gap_s"
    )
    frequencies = histogram(dwells, ["page"], "gap_s")
    total_seconds = F.sum(F.col("gap_s").cast("double") * F.col("frequency"))
    means = frequencies.groupBy("page").agg(
        F.sum("frequency").alias("dwells"),
        (total_seconds / F.sum("frequency")).alias("mean_s"),
    )
    quantiles = percentiles(
        frequencies, ["page"], "gap_s", {"median_s": 50, "p90_s": 90}
    )
    return means.join(quantiles, "page")


def funnel(
    views: DataFrame,
    purchases: DataFrame,
    pages: Sequence[str] = ("PAGE1", "PAGE2", "PAGE3"),
) -> DataFrame:
    """Compute session counts and mean time to each funnel step: ``pages`` in order, then purchase.

    Other events may occur between steps. Every step has a row, even if no session reaches it.
    """
    steps = [*pages, PURCHASE_STEP]
    events = views.filter(F.col("page").isin(*pages)).unionByName(
        purchases.select(*SESSION_KEY, "epoch_s", F.lit(PURCHASE_STEP).alias("page"))
    )
    step_times = [F.get("reached", index) for index in range(len(steps))]
    step_metrics = [
        F.struct(
            F.lit(index + 1).alias("step_no"),
            F.lit(step).alias("step_name"),
            F.count(step_time).alias("sessions"),
            F.try_divide(F.count(step_time), F.count(previous_time)).alias(
                "share_of_previous"
            ),
            F.avg(seconds_between(step_times[0], step_time)).alias("avg_seconds"),
        )
        for index, (step, step_time, previous_time) in enumerate(
            zip(steps, step_times, [F.lit(None), *step_times])
        )
    ]
    return (
        _funnel_step_times(events, steps)
        .agg(F.array(*step_metrics).alias("rows"))
        .select(F.inline("rows"))
    )


def _funnel_step_times(events: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Return a ``reached`` array per session, holding the time of each completed funnel step.

    Each day of a session (at most 86,400 events per step) is pre-aggregated to the progress made
    from every possible starting step. The daily results are then combined in chronological order.
    """

    def compute_progress(start_index: int) -> Column:
        def append_next_step(acc: Column, event_times: Column) -> Column:
            later_times = F.filter(
                event_times, lambda time: time > F.element_at(acc, -1)
            )
            return F.array_append(acc, F.array_min(later_times))

        initial = F.array(F.array_min(F.get("times", start_index)))
        remaining_steps = F.slice("times", start_index + 2, len(steps))
        return F.array_compact(F.aggregate(remaining_steps, initial, append_next_step))

    times_by_step = (
        F.collect_list(F.when(F.col("page") == step, F.col("epoch_s")))
        for step in steps
    )
    progress = F.array(*(compute_progress(index) for index in range(len(steps) + 1)))
    daily_progress = (
        events.groupBy(*SESSION_KEY, slot("epoch_s", DAY).alias("day"))
        .agg(F.array(*times_by_step).alias("times"))
        .select(*SESSION_KEY, F.struct("day", progress.alias("progress")).alias("day"))
    )
    step_times = F.aggregate(
        F.sort_array(F.collect_list("day")),
        F.array().cast("array<bigint>"),
        lambda acc, day: F.concat(acc, day.progress[F.size(acc)]),
    )
    return daily_progress.groupBy(*SESSION_KEY).agg(step_times.alias("reached"))
