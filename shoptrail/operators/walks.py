"""Random walks over an aggregated graph of ``source, target, chance`` transitions.

The shop has ten pages, but each accepted spelling is a separate state, so the graph size is
unbounded. It is solved with joins and aggregations, and only scalars are collected to the driver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import or_zero
from shoptrail.sources.scratch import Scratch, stage

_TRANSITION_KEY = ["source", "target"]
# Walks that continue with at most this probability are negligible at double precision.
_EPSILON = 1e-16


def _sum_transition_probabilities(transitions: DataFrame) -> DataFrame:
    return transitions.groupBy(*_TRANSITION_KEY).agg(F.sum("chance").alias("chance"))


def _with_self_loops(transitions: DataFrame, states: DataFrame) -> DataFrame:
    """Add zero-probability self-loops where missing, so that no state drops out of a join."""
    self_loops = states.select("state", "state", F.lit(0.0)).toDF(
        *_TRANSITION_KEY, "chance"
    )
    return _sum_transition_probabilities(transitions.unionByName(self_loops))


def compute_stationary_distribution(
    states: DataFrame,
    transitions: DataFrame,
    tolerance: float = 1e-10,
    steps_per_pass: int = 12,
) -> DataFrame:
    """Compute the stationary probability (``share``) of each ``state`` by power iteration.

    A state's outgoing probabilities sum to less than 1; with the remainder, the walk teleports to a
    uniformly random state. Each pass runs several steps in one job with the teleport mass held
    fixed. That is still a positive linear map with the same fixed point, so the passes converge.
    """
    with Scratch(states.sparkSession) as scratch:
        transitions = scratch.stage(_with_self_loops(transitions, states), "moves")
        shares = transitions.groupBy("source").agg((1 - F.sum("chance")).alias("jump"))
        shares = shares.withColumns({"share": F.lit(1.0), "before": F.lit(0.0)})
        while True:
            num_states, total_mass, teleport_mass, delta = shares.agg(
                F.count("*"),
                F.sum("share"),
                F.sum(F.col("share") * F.col("jump")),
                F.sum(F.abs(F.col("share") - F.col("before"))),
            ).first()
            if not num_states or delta <= tolerance * total_mass:
                result = shares.select("source", F.col("share") / (total_mass or 1))
                return stage(result.toDF("state", "share"), "shares")
            next_shares = shares
            for _ in range(steps_per_pass):
                inflow = (
                    F.sum(F.col("share") * F.col("chance")) + teleport_mass / num_states
                )
                next_shares = (
                    transitions.join(next_shares, "source")
                    .groupBy("target")
                    .agg(inflow)
                )
                next_shares = next_shares.toDF("source", "share")
            prev_shares = shares.select(
                "source", "jump", F.col("share").alias("before")
            )
            shares = scratch.stage(next_shares.join(prev_shares, "source"), "shares")


def compute_expected_source_visits(transitions: DataFrame) -> DataFrame:
    """Compute the expected ``visits`` to each transition's source on a walk from its target.

    A walk terminates with the probability left over by its state's transitions, and must eventually
    terminate with probability 1. To query another pair of states, add a zero-probability
    transition; self-loops are added automatically.

    Each pass eliminates the lowest-degree states and redistributes their transition probabilities,
    which removes any number of rare spellings in a pass or two. The remaining dense core is solved
    by repeatedly doubling the walk length. Visits for the eliminated states are then
    back-substituted from their neighbours, in reverse elimination order (Takahashi's equations).
    This avoids materialising every pair of states outside the core.
    """
    with Scratch(transitions.sparkSession) as scratch:
        states = transitions.select(F.explode(F.array(*_TRANSITION_KEY)).alias("state"))
        requested_pairs = transitions = scratch.stage(
            _with_self_loops(transitions, states), "moves"
        )
        eliminations = []
        while not _is_dense(transitions):
            eliminations.append(
                scratch.stage(_find_elimination_paths(transitions), "detours")
            )
            transitions = scratch.stage(
                _eliminate_states(transitions, eliminations[-1]), "moves"
            )
        visits = _compute_visits_by_doubling(transitions, scratch)
        for paths in reversed(eliminations):
            solved = visits.union(_back_substitute_visits(paths, visits))
            visits = scratch.stage(solved.hint("rebalance"), "visits")
        return stage(
            visits.join(requested_pairs, _TRANSITION_KEY, "left_semi"), "visits"
        )


def _is_dense(transitions: DataFrame) -> bool:
    """Check if at least half of all state pairs have a transition, so longer walks add few rows."""
    num_states, num_pairs = transitions.agg(
        F.count_if(F.col("source") == F.col("target")), F.count("*")
    ).first()
    return 2 * num_pairs >= num_states**2


def _compute_visits_by_doubling(transitions: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute expected visits by repeatedly squaring the transition matrix.

    Each row of ``walks`` holds the probability (``chance``) of being at its target after n steps
    and the expected ``visits`` before then. Each pass doubles n, so the number of passes is
    logarithmic in the walk length.
    """
    walks = transitions.withColumn(
        "visits", (F.col("source") == F.col("target")).cast("double")
    )
    for _ in range(64):
        if walks.filter(F.col("chance") > _EPSILON).isEmpty():
            transposed = walks.select("target", "source", "visits").toDF(
                *_TRANSITION_KEY, "visits"
            )
            return transitions.join(transposed, _TRANSITION_KEY, "left").select(
                *_TRANSITION_KEY, or_zero("visits").alias("visits")
            )
        first_half = walks.select(*_TRANSITION_KEY, "chance").toDF(
            "source", "via", "reach"
        )
        extended = first_half.join(
            walks.withColumnRenamed("source", "via"), "via"
        ).select(
            *_TRANSITION_KEY,
            *(
                (F.col("reach") * F.col(name)).alias(name)
                for name in ("chance", "visits")
            )
        )
        grouped = extended.unionByName(walks.withColumn("chance", F.lit(0.0))).groupBy(
            *_TRANSITION_KEY
        )
        walks = scratch.stage(
            grouped.sum("chance", "visits").toDF(*extended.columns), "walks"
        )
    raise ValueError("Some walks never end.")


def _find_elimination_paths(transitions: DataFrame) -> DataFrame:
    """Find paths through each ``state`` to eliminate, with ``enter`` and ``leave`` probabilities.

    A state is eliminated if its degree is lower than every neighbour's, with ties broken by hash,
    so adjacent states are never eliminated together. ``stay`` is the expected number of
    consecutive visits once the state is entered.
    """
    adjacency = transitions.selectExpr(
        "stack(2, source, target, target, source) AS (state, near)", "chance"
    )
    degrees = adjacency.groupBy("near").agg(F.count("*").alias("degree"))
    min_degree_state = F.min(F.struct("degree", F.xxhash64("near"), "near"))["near"]
    self_loop_prob = F.max(F.when(F.col("state") == F.col("near"), F.col("chance")))
    off_diagonal = transitions.filter(F.col("source") != F.col("target"))
    return (
        adjacency.join(degrees, "near")
        .groupBy("state")
        .agg(
            min_degree_state.alias("weakest"), (1 / (1 - self_loop_prob)).alias("stay")
        )
        .filter(F.col("state") == F.col("weakest"))
        .join(off_diagonal.toDF("source", "state", "enter"), "state", "left")
        .join(off_diagonal.toDF("state", "target", "leave"), "state", "left")
    )


def _eliminate_states(transitions: DataFrame, paths: DataFrame) -> DataFrame:
    """Remove the eliminated states, replacing each path through one with a direct transition."""
    eliminated = paths.select("state").distinct()
    for endpoint in _TRANSITION_KEY:
        transitions = transitions.join(eliminated.toDF(endpoint), endpoint, "left_anti")
    path_prob = F.col("enter") * F.col("stay") * F.col("leave")
    return _sum_transition_probabilities(
        transitions.unionByName(
            paths.dropna().select(*_TRANSITION_KEY, path_prob.alias("chance"))
        )
    )


def _back_substitute_visits(paths: DataFrame, visits: DataFrame) -> DataFrame:
    """Derive visits for eliminated states' transitions from the visits between their neighbours."""
    enter, stay, leave, neighbour_visits = (
        or_zero(name) for name in ("enter", "stay", "leave", "visits")
    )

    def build_term(source: str, target: str, value: Column, constant: Column) -> Column:
        endpoints = F.col(source).alias("from"), F.col(target).alias("to")
        return F.struct(*endpoints, value.alias("value"), constant.alias("constant"))

    terms = F.array(
        build_term("source", "state", stay * leave * neighbour_visits, F.lit(0.0)),
        build_term("state", "target", neighbour_visits * enter * stay, F.lit(0.0)),
        build_term(
            "state", "state", stay * leave * neighbour_visits * enter * stay, stay
        ),
    )
    return (
        paths.join(visits, _TRANSITION_KEY, "left")
        .select(F.inline(terms))
        .dropna()
        .groupBy("from", "to")
        .agg(F.sum("value") + F.max("constant"))
        .toDF(*_TRANSITION_KEY, "visits")
    )
