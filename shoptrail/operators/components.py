"""Connected components by randomised contraction, using only joins and min aggregations.

Each iteration assigns the nodes pseudo-random priorities. A node finds its minimum-priority
neighbour and that neighbour's own minimum-priority neighbour, and takes the lower of the two as its
leader. A star collapses in one iteration and a chain shrinks by a constant factor, so the number
of iterations is logarithmic in the size of the graph
(Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.joins import salted_join
from shoptrail.sources.scratch import Scratch, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``leader``, given undirected, non-null ``one, other`` edges.

    Two nodes share a leader if and only if they are connected. The leader belongs to the component.
    """
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.stage(edges.select("one", "other"), "edges")
        assignments = []
        for seed in count():
            assignments.append(scratch.stage(_assign_leaders(edges, seed), "leaders"))
            edges = scratch.stage(_contract(edges, assignments[-1]), "edges")
            if edges.isEmpty():
                break
        leaders = assignments.pop().drop("degree")
        for earlier_leaders in reversed(assignments):
            later_leaders = leaders.toDF("leader", "later")
            leaders = salted_join(
                earlier_leaders, later_leaders, ["leader"], "left"
            ).select("node", F.coalesce("later", "leader").alias("leader"))
        return stage(leaders, "components")


def _assign_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return each ``node`` with its ``leader`` and ``degree`` for one iteration."""

    def hash_priority(node_column: str) -> Column:
        return F.xxhash64(node_column, F.lit(seed))

    adjacency = edges.selectExpr("stack(2, one, other, other, one) AS (node, near)")
    first_hop = adjacency.groupBy("node").agg(
        F.min_by("near", hash_priority("near")).alias("near"),
        F.count("*").alias("degree"),
    )
    # A neighbour's degree is an upper bound on the number of nodes that can select it.
    second_hop = first_hop.toDF("near", "far", "followers")
    leader = F.when(
        hash_priority("far") < hash_priority("near"), F.col("far")
    ).otherwise(F.col("near"))
    return salted_join(first_hop, second_hop, ["near"], left_rows="followers").select(
        "node", leader.alias("leader"), "degree"
    )


def _contract(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    for endpoint in ("one", "other"):
        joined = salted_join(
            edges,
            leaders.withColumnRenamed("node", endpoint),
            [endpoint],
            left_rows="degree",
        )
        edges = joined.withColumn(endpoint, F.col("leader")).select("one", "other")
    return (
        edges.filter(F.col("one") != F.col("other"))
        .select(
            F.least("one", "other").alias("one"),
            F.greatest("one", "other").alias("other"),
        )
        .distinct()
    )
