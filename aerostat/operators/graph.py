"""Iterative graph algorithms over DataFrames of nodes and edges.

Each iteration is an ordinary join and aggregate.  After every iteration the
new state is checkpointed to the shared checkpoint folder, which cuts the
lineage (the plan would otherwise grow with every step) and lets a lost
executor recompute only the last step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerostat.session import checkpointed

DAMPING = 0.85
PAGERANK_MAX_ITERATIONS = 200
PAGERANK_TOLERANCE = 1e-6


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = DAMPING,
    tolerance: float = PAGERANK_TOLERANCE,
    max_iterations: int = PAGERANK_MAX_ITERATIONS,
) -> DataFrame:
    """Weighted PageRank by power iteration.

    ``nodes`` has ``node``; ``edges`` has ``src``, ``dst`` and ``weight``.
    A node's rank flows along its out-edges in proportion to their weight;
    the rank of nodes without out-edges is spread over all nodes.  Iteration
    stops when no rank changes by more than ``tolerance`` relative, and raises an
    error if that takes more than ``max_iterations``.
    Returns ``node`` and ``rank`` (summing to 1).
    """
    n = nodes.count()
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    shares = (
        edges.join(out_weight, "src")
        .select("src", "dst", (F.col("weight") / F.col("_out")).alias("_share"))
    )
    shares = checkpointed(shares)
    state = nodes.join(out_weight.withColumnRenamed("src", "node"), "node", "left").select(
        "node", F.lit(1.0 / n).alias("rank"), F.col("_out").isNull().alias("_dangling")
    )
    state = checkpointed(state)
    everything = Window.partitionBy()
    for _ in range(max_iterations):
        flows = (
            shares.join(state.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("_share")).alias("_in"))
        )
        dangling = F.sum(F.when(F.col("_dangling"), F.col("rank")).otherwise(0.0)).over(everything)
        new_state = (
            state.withColumn("_dangling_mass", dangling)
            .join(flows.withColumnRenamed("dst", "node"), "node", "left")
            .select(
                "node",
                (
                    (1.0 - damping) / n
                    + damping * (F.coalesce("_in", F.lit(0.0)) + F.col("_dangling_mass") / n)
                ).alias("rank"),
                "_dangling",
                F.col("rank").alias("_previous"),
            )
        )
        new_state = checkpointed(new_state)
        change = new_state.agg(
            F.max(F.abs(F.col("rank") - F.col("_previous")) / F.col("rank")).alias("c")
        ).first()["c"]
        state = new_state.drop("_previous")
        if change is None or change < tolerance:
            return state.select("node", "rank")
    raise RuntimeError(f"ranks still changed after {max_iterations} iterations")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node of its undirected component.

    Labels spread along edges in both directions, each node keeping the
    smallest label it has seen, until no label changes.  A node also takes over
    the label of the node that its own label names, so that labels cross long
    chains in few rounds.  Returns ``node`` and ``component``.
    """
    links = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"),
                                                           F.col("src").alias("dst")))
    links = checkpointed(links.where(F.col("src") != F.col("dst")).distinct())
    labels = checkpointed(nodes.select("node", F.col("node").alias("component")))
    while True:
        offers = (
            links.join(labels.select(F.col("node").alias("src"), "component"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min("component").alias("_offer"))
        )
        offered = labels.join(offers, "node", "left").select(
            "node", F.col("component").alias("_previous"), F.least("component", "_offer").alias("component")
        )
        further = labels.select(F.col("node").alias("component"), F.col("component").alias("_further"))
        updated = offered.join(further, "component").select(
            "node", F.col("_further").alias("component"), (F.col("_further") < F.col("_previous")).alias("_changed")
        )
        updated = checkpointed(updated)
        changed = updated.where(F.col("_changed")).limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            return labels


def breadth_first_hops(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Fewest directed hops from each source to every reachable node.

    ``sources`` has ``node`` and ``source``; ``edges`` has ``src`` and
    ``dst``.  Returns ``node``, ``source`` and ``hops`` (0 for the source).
    The frontier grows one hop per iteration and stops when it is empty.
    """
    links = checkpointed(edges.select("src", "dst").distinct())
    visited = checkpointed(sources.select("node", "source", F.lit(0).alias("hops")))
    frontier = visited
    hops = 0
    while True:
        hops += 1
        reached = (
            links.join(frontier.select(F.col("node").alias("src"), "source"), "src")
            .select(F.col("dst").alias("node"), "source")
            .distinct()
            .join(visited.select("node", "source"), ["node", "source"], "left_anti")
            .withColumn("hops", F.lit(hops))
        )
        frontier = checkpointed(reached)
        if frontier.limit(1).count() == 0:
            return visited
        visited = checkpointed(visited.unionByName(frontier))


def earliest_arrivals(sources: DataFrame, legs: DataFrame, change: int) -> DataFrame:
    """Earliest arrival at every node that timed legs reach from a source on the same day.

    ``sources`` has ``day`` and ``node``, where a journey may start at any time.  ``legs`` has ``day``,
    ``src``, ``dst``, ``departs`` and ``arrives``.  Every later leg leaves at least ``change`` after the
    arrival before it.  Returns ``day``, ``node``, ``arrives`` and ``legs``, the fewest that arrive then.

    Round after round extends the journeys that improved in the last one by a leg.  A better arrival
    takes the place of a worse one only in the next round, so the round that found it is its number of legs.
    """
    legs = legs.where(F.col("src") != F.col("dst")).groupBy("day", "src", "dst", "departs").agg(F.min("arrives").alias("arrives"))
    legs = legs.join(sources.select("day", F.col("node").alias("dst")), ["day", "dst"], "left_anti")
    legs = checkpointed(legs.repartition("day", "src"))
    taken = legs.join(sources.select("day", F.col("node").alias("src")), ["day", "src"], "left_semi")
    reached, legs_flown = None, 0
    while True:
        legs_flown += 1
        found = taken.groupBy("day", F.col("dst").alias("node")).agg(F.min("arrives").alias("arrives")).withColumn("legs", F.lit(legs_flown))
        if reached is not None:
            best = F.min(F.struct("arrives", "legs")).alias("best")
            found = reached.unionByName(found).groupBy("day", "node").agg(best).select("day", "node", "best.*")
        reached = checkpointed(found)
        improved = reached.where(F.col("legs") == legs_flown).select("day", F.col("node").alias("src"), F.col("arrives").alias("ready"))
        if improved.isEmpty():
            return reached
        taken = legs.join(improved, ["day", "src"]).where(F.col("departs") >= F.col("ready") + change)


def core_depths(edges: DataFrame) -> DataFrame:
    """How deep each node lies in the core of an undirected network without loops.

    A node's depth is the greatest k for which it belongs to a set of nodes that each have k neighbours
    within the set.  ``edges`` has ``src`` and ``dst``, one row per pair of neighbours.  Returns ``node``,
    ``neighbours`` and ``depth`` for the nodes with neighbours.

    Depths start at the number of neighbours.  In each round a node's depth becomes the greatest h for which
    at least h of its neighbours are h deep; once no depth falls any more, all are exact.
    """
    links = checkpointed(edges.select("src", "dst").union(edges.select("dst", "src")))
    depths = checkpointed(links.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("neighbours")).withColumn("depth", F.col("neighbours")))
    deepest_first = Window.partitionBy("src").orderBy(F.desc("depth"))  # a row per depth, not per neighbour
    while True:
        counts = links.join(depths.select(F.col("node").alias("dst"), "depth"), "dst").groupBy("src", "depth").agg(F.count(F.lit(1)).alias("n"))
        supported = counts.withColumn("at_least", F.sum("n").over(deepest_first)).groupBy(F.col("src").alias("node")).agg(
            F.max(F.least("depth", "at_least")).alias("_supported"))
        updated = checkpointed(depths.join(supported, "node").select(
            "node", "neighbours", F.least("depth", "_supported").alias("depth"), (F.col("_supported") < F.col("depth")).alias("_fell")))
        depths = updated.drop("_fell")
        if updated.where("_fell").isEmpty():
            return depths
