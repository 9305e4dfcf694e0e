"""Markov chain models of observed page transitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import or_zero, union_all
from shoptrail.operators.running import last_non_null, with_running_aggregates
from shoptrail.operators.sessions import (
    TIMELINE_ORDER,
    build_timeline,
    with_previous_view,
)
from shoptrail.operators.walks import (
    compute_stationary_distribution,
    compute_expected_source_visits,
)
from shoptrail.schemas import SESSION_KEY
from shoptrail.sources.scratch import stage

# Sentinel states. They cannot collide with page names, which all start with PAGE.
_START, _BUY = "START", "BUY"


def _count_transitions(events: DataFrame, source: Column, target: Column) -> DataFrame:
    transitions = events.groupBy(source.alias("source"), target.alias("target"))
    return stage(transitions.agg(F.count("*").alias("weight")), "moves")


def page_rank(views: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each page's PageRank and weighted in- and out-degree in the transition graph."""
    edges = _count_transitions(
        with_previous_view(views), F.col("previous_page"), F.col("page")
    )
    has_source = F.col("source").isNotNull()
    out_weights = (
        edges.filter(has_source)
        .groupBy("source")
        .agg(F.sum("weight").alias("out_weight"))
    )
    pages = edges.groupBy(F.col("target").alias("state")).agg(
        or_zero(F.sum(F.when(has_source, F.col("weight")))).alias("in_weight")
    )
    transition_probs = edges.join(out_weights, "source").select(
        "source",
        "target",
        (damping * F.col("weight") / F.col("out_weight")).alias("chance"),
    )
    return (
        compute_stationary_distribution(pages.select("state"), transition_probs)
        .join(pages, "state")
        .join(out_weights.withColumnRenamed("source", "state"), "state", "left")
        .fillna(0)
        .withColumnsRenamed({"state": "page", "share": "score"})
    )


def _transitions_until_purchase(views: DataFrame, purchases: DataFrame) -> DataFrame:
    """Count transitions from START to BUY, or to the last view for sessions without a purchase."""
    events = with_running_aggregates(
        build_timeline(views, purchases),
        SESSION_KEY,
        TIMELINE_ORDER,
        previous_page=last_non_null("page"),
        earlier_purchase=last_non_null("txn_type"),
    )
    is_on_path = (
        F.col("earlier_purchase").isNull()
        & F.coalesce("previous_page", "page").isNotNull()
    )
    source = F.coalesce("previous_page", F.lit(_START))
    target = F.coalesce("page", F.lit(_BUY))
    return _count_transitions(events.filter(is_on_path), source, target)


def removal_effect(views: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute the chain's purchase probability, both overall and with each page removed.

    Entering a removed page ends the session, losing all conversions through it. Both probabilities
    derive from the full chain's expected visit counts, so it is solved once rather than per page.
    """
    counts = _transitions_until_purchase(views, purchases)
    source = F.col("source")
    target = F.col("target")
    weight = F.col("weight")
    # A page's outflow equals its inflow; outflow not covered by transitions is session exits.
    inflows = counts.select(target, weight).union(
        counts.filter(source == _START).drop("target")
    )
    outflows = inflows.groupBy(target.alias("source")).agg(
        F.sum(weight).alias("departures")
    )
    transition_probs = counts.join(outflows, "source").select(
        source, target, (weight / F.col("departures")).alias("chance")
    )
    states = outflows.select(source.alias("state"))
    placeholder_edges = (
        states.select(
            visited.alias("source"), origin.alias("target"), F.lit(0.0).alias("chance")
        )
        for origin, visited in (
            (F.lit(_START), F.col("state")),
            (F.col("state"), F.col("state")),
            (F.col("state"), F.lit(_BUY)),
        )
    )
    expected_visits = compute_expected_source_visits(
        union_all([transition_probs, *placeholder_edges])
    )

    def select_visits(condition: Column, page: Column, alias: str) -> DataFrame:
        return expected_visits.filter(condition).select(
            page.alias("page"), F.col("visits").alias(alias)
        )

    purchase_prob = (
        expected_visits.filter((source == _BUY) & (target == _START))
        .select("visits")
        .scalar()
    )
    prob_via_page = F.col("from_start") / F.col("from_itself") * F.col("buys_from_here")
    return (
        select_visits(target == _START, source, "from_start")
        .join(select_visits(target == source, source, "from_itself"), "page")
        .join(select_visits(source == _BUY, target, "buys_from_here"), "page")
        .filter(~F.col("page").isin(_START, _BUY))
        .select(
            "page",
            purchase_prob.alias("buy_probability"),
            F.greatest(
                F.least(purchase_prob - prob_via_page, purchase_prob), F.lit(0.0)
            ).alias("buy_probability_without"),
        )
    )
