"""Models trained on sessions that start before a cutoff and applied to the later sessions.

The features are a few categorical columns, so each model is a table of grouped statistics: training
is an aggregation over all sessions and scoring is a join. Sparse groups are smoothed toward their
parent group's estimate. Models are staged, so Spark broadcasts one only once its size is known.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.clock import DAY, MINUTE, minutes, to_timestamp
from shoptrail.functions.columns import stable_max_by, or_zero
from shoptrail.functions.rules import page_number
from shoptrail.operators.running import (
    first_non_null,
    last_non_null,
    last_n_non_null,
    with_running_aggregates,
)
from shoptrail.operators.sessions import (
    completes_journey,
    converts,
    seconds_from_first_view,
)
from shoptrail.schemas import SESSION_KEY
from shoptrail.sources.scratch import stage

# Smoothing strength: the parent estimate has the weight of this many of a group's own rows.
_PRIOR_ROWS = 30
_FIRST_PAGE_COLUMNS = ("first_page", "second_page", "third_page")
_CONTEXT_COLUMNS = ("page_before", "page")
# Durations are quantized in 1% steps to limit the distinct values that a median has to track.
_STEPS_PER_LOG = 100


def score_purchase_propensity(
    views: DataFrame, purchases: DataFrame, cutoff: datetime
) -> DataFrame:
    """Estimate each post-cutoff session's purchase probability from its first three pages."""
    buyers = purchases.select(*SESSION_KEY).distinct().withColumn("bought", F.lit(True))
    sessions = stage(
        _session_first_pages(views)
        .join(buyers, list(SESSION_KEY), "left")
        .fillna(False),
        "openings",
    )
    is_training = F.col("first_s") < int(cutoff.timestamp())
    counts = stage(
        sessions.filter(is_training)
        .groupBy(*_FIRST_PAGE_COLUMNS)
        .agg(F.count("*").alias("sessions"), F.count_if("bought").alias("buyers")),
        "propensity_model",
    )
    base_rate = counts.agg(
        (or_zero(F.sum("buyers")) + 1) / (or_zero(F.sum("sessions")) + 2)
    )
    scored = sessions.filter(~is_training).withColumn("score", base_rate.scalar())
    prior_buyers = _PRIOR_ROWS * F.col("score")
    smoothed_score = (or_zero("buyers") + prior_buyers) / (
        or_zero("sessions") + _PRIOR_ROWS
    )
    for prefix_length in range(1, len(_FIRST_PAGE_COLUMNS) + 1):
        page_cols = list(_FIRST_PAGE_COLUMNS[:prefix_length])
        prefix_counts = (
            counts.groupBy(*page_cols)
            .sum("sessions", "buyers")
            .toDF(*page_cols, "sessions", "buyers")
        )
        scored = scored.join(prefix_counts, page_cols, "left").withColumn(
            "score", smoothed_score
        )
        scored = scored.drop("sessions", "buyers")
    return scored.select(*SESSION_KEY, "bought", "score")


def _session_first_pages(views: DataFrame) -> DataFrame:
    """Return each session's start time and first pages, with empty strings for missing pages.

    Filtering on the rank lets Spark limit each task to its first rows per session before the shuffle.
    """
    position = F.row_number().over(Window.partitionBy(*SESSION_KEY).orderBy("epoch_s"))
    page_aggs = (
        F.max(F.when(F.col("position") == rank, F.col("page")).otherwise("")).alias(
            name
        )
        for rank, name in enumerate(_FIRST_PAGE_COLUMNS, start=1)
    )
    return (
        views.withColumn("position", position)
        .filter(F.col("position") <= len(_FIRST_PAGE_COLUMNS))
        .groupBy(*SESSION_KEY)
        .agg(F.min("epoch_s").alias("first_s"), *page_aggs)
    )


def predict_minutes_to_purchase(sessions: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict each post-cutoff journey's minutes from its view count, start page and end page.

    The log duration is fitted with one pass of median polish: each factor in turn is fitted to the
    median residual, which makes the model robust to the few journeys that pause for hours.
    """
    duration_s = seconds_from_first_view()
    journeys = sessions.filter(converts() & completes_journey()).select(
        *SESSION_KEY,
        minutes(duration_s).alias("minutes"),
        F.when(F.col("first_s") < int(cutoff.timestamp()), F.log(duration_s)).alias(
            "observed"
        ),
        F.lit(0.0).alias("fitted"),
        F.lit(0).alias("overall"),
        F.floor(F.log2("views")).alias("length_class"),
        "views",
        page_number("first_page").alias("start_page"),
        page_number("last_page").alias("end_page"),
    )
    journeys = stage(journeys, "journeys")
    residual = F.round((F.col("observed") - F.col("fitted")) * _STEPS_PER_LOG)
    prior_rows = {"overall": 0, "length_class": 0}
    for factor in ("overall", "length_class", "views", "start_page", "end_page"):
        weight = F.count("*") / (F.count("*") + prior_rows.get(factor, _PRIOR_ROWS))
        effects = (
            journeys.filter(F.col("observed").isNotNull())
            .groupBy(factor)
            .agg((weight * F.median(residual) / _STEPS_PER_LOG).alias("effect"))
        )
        journeys = (
            journeys.join(stage(effects, f"{factor}_effects"), factor, "left")
            .withColumn("fitted", F.col("fitted") + or_zero("effect"))
            .drop("effect")
        )
    predicted = F.least(F.exp("fitted"), F.lit(DAY)) / MINUTE
    return journeys.filter(F.col("observed").isNull()).select(
        *SESSION_KEY, "minutes", predicted.alias("predicted_minutes")
    )


def next_page(views: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the next page for views in post-cutoff sessions from the current and previous pages.

    A page pair unseen in training backs off to the current page, then to the most common next page.
    """
    transitions = stage(_transitions_with_context(views, cutoff), "moves")
    training = transitions.filter("is_training").withColumn("votes", F.lit(1))
    counts = stage(_sum_votes(training, *_CONTEXT_COLUMNS), "next_page_counts")
    top_by_page = stage(
        _top_next_pages(_sum_votes(counts, "page"), "after_page", "page"), "after_page"
    )
    top_by_context = _top_next_pages(
        _smoothed_votes(counts, top_by_page), "after_both", *_CONTEXT_COLUMNS
    )
    predicted = F.coalesce(
        "after_both", "after_page", _top_next_pages(_sum_votes(counts), "any").scalar()
    )
    return (
        transitions.filter(~F.col("is_training"))
        .join(stage(top_by_context, "after_both"), list(_CONTEXT_COLUMNS), "left")
        .join(top_by_page, "page", "left")
        .withColumn("predicted_page", predicted)
        .select(*SESSION_KEY, "browse_timestamp", "page", "next_page", "predicted_page")
    )


def _transitions_with_context(views: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each view that has a ``next_page``, with its ``page_before`` or an empty string."""
    history = with_running_aggregates(
        views,
        SESSION_KEY,
        ["epoch_s"],
        pages=last_n_non_null("page", 2),
        previous_s=last_non_null("epoch_s"),
        first_s=first_non_null("epoch_s"),
    )
    return history.filter(F.col("pages").isNotNull()).select(
        *SESSION_KEY,
        to_timestamp("previous_s").alias("browse_timestamp"),
        F.coalesce(F.get("pages", 1), F.lit("")).alias("page_before"),
        F.get("pages", 0).alias("page"),
        F.col("page").alias("next_page"),
        (F.col("first_s") < int(cutoff.timestamp())).alias("is_training"),
    )


def _smoothed_votes(counts: DataFrame, top_by_page: DataFrame) -> DataFrame:
    """Smooth each context's votes, using its current page's transition probabilities as the prior.

    The candidates are the context's observed next pages plus the current page's most common one.
    """
    page_votes = _sum_votes(counts, "page")
    totals = page_votes.groupBy("page").agg(F.sum("votes").alias("all_votes"))
    priors = page_votes.join(totals, "page").select(
        "page", "next_page", (F.col("votes") / F.col("all_votes")).alias("share")
    )
    fallback_candidates = counts.join(top_by_page, "page").select(
        *_CONTEXT_COLUMNS,
        F.col("after_page").alias("next_page"),
        F.lit(0).alias("votes"),
    )
    return (
        _sum_votes(counts.unionByName(fallback_candidates), *_CONTEXT_COLUMNS)
        .join(priors, ["page", "next_page"])
        .withColumn("votes", F.col("votes") + _PRIOR_ROWS * F.col("share"))
    )


def _sum_votes(counts: DataFrame, *context_cols: str) -> DataFrame:
    return counts.groupBy(*context_cols, "next_page").agg(F.sum("votes").alias("votes"))


def _top_next_pages(votes: DataFrame, output_col: str, *context_cols: str) -> DataFrame:
    """Return the next page with the most votes per context; ties go to the first in byte order."""
    return votes.groupBy(*context_cols).agg(
        stable_max_by("next_page", "votes").alias(output_col)
    )
