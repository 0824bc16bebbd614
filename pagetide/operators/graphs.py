"""Iterative graph algorithms on DataFrames.

Each pass is materialized to shared storage. This truncates lineage, lets jobs survive executor loss, and gives
every join inputs of known size, in which high-degree nodes can be detected and salted.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.operators.joins import skew_join
from pagetide.session import fits_broadcast, materialize

_JUMPS_WITHOUT_SHUFFLE = 7
_RANK_ITERATIONS_PER_PASS = 10
_HUB_SELF_LOOP_PROBABILITY = 0.5


def follow_pointers(pointers: DataFrame) -> DataFrame:
    """Resolve ``node -> target`` pointers (one row per node) to their terminal targets by pointer jumping.

    Returns ``node``, the terminal ``target`` and the number of ``hops``. The last two are null for nodes that lead
    into a cycle. Each pass at least doubles the distance covered, so a chain of n nodes takes log2(n) passes.
    """
    initial = pointers.select(
        "node",
        "target",
        F.lit(1).cast("long").alias("hops"),
        F.lit(False).alias("done"),
    )
    unresolved = materialize(initial, "pointers")
    resolved = unresolved.where(F.lit(False))
    while True:
        successors = unresolved.unionByName(resolved).select(
            F.col("node").alias("target"),
            F.struct("target", "hops", "done").alias("ahead"),
        )
        updated = unresolved
        for _ in range(_JUMPS_WITHOUT_SHUFFLE if fits_broadcast(successors) else 1):
            updated = _jump_pointers(updated, successors)
        updated = materialize(updated, "pointers")
        resolved = resolved.unionByName(updated.where("done"))
        unresolved = updated.where("NOT done")
        # Distances along a chain are contiguous, so if a pass resolves no nodes, all remaining ones lead into cycles.
        if not updated.agg(F.bool_or("done") & ~F.bool_and("done")).first()[0]:
            return resolved.drop("done").unionByName(
                unresolved.select("node"), allowMissingColumns=True
            )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each endpoint of the undirected edges ``(a, b)`` with ``component``, its smallest reachable node.

    Self-loops are ignored. Each phase merges every node into its smallest neighbor,
    which at least halves the number of nodes every two phases.
    """
    edges = materialize(_canonicalize_edges(edges), "edges")
    merges = edges.where(F.lit(False)).toDF("node", "target")
    while not edges.isEmpty():
        min_neighbors = edges.groupBy(F.col("a").alias("node")).agg(
            F.min("b").alias("target")
        )
        roots = follow_pointers(min_neighbors).select("node", "target")
        merges = merges.unionByName(roots)
        edges = materialize(
            _canonicalize_edges(
                _relabel_endpoint(_relabel_endpoint(edges, "a", roots), "b", roots)
            ),
            "edges",
        )
    labels = follow_pointers(merges).select("node", F.col("target").alias("component"))
    return labels.unionByName(
        labels.select("component").distinct().withColumn("node", F.col("component"))
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` from edges ``(source, target, weight)``.

    Teleportation and the scores of dangling nodes are routed through a virtual hub node that links to all
    nodes. Each iteration is then a single join and sum, with no total to collect in between. Dropping the hub
    from the converged scores and normalizing the rest to sum to 1 gives PageRank.
    """
    nodes = materialize(nodes.select("node"), "nodes")
    uniform_prob = 1.0 / max(nodes.count(), 1)
    transitions = materialize(
        _build_transitions(nodes, edges, damping, uniform_prob), "transitions"
    )
    transitions = (
        F.broadcast(transitions) if fits_broadcast(transitions) else transitions
    )
    scores = nodes.withColumn("score", F.lit(uniform_prob))
    # Each iteration shrinks the error by at least the damping factor, which bounds the number of passes.
    max_iterations = math.log(tolerance / 4) / math.log(
        max(damping, _HUB_SELF_LOOP_PROBABILITY)
    )
    for _ in range(math.ceil(max_iterations / _RANK_ITERATIONS_PER_PASS) + 1):
        previous_scores = scores
        for _ in range(_RANK_ITERATIONS_PER_PASS):
            scores = (
                scores.join(transitions, F.col("node").eqNullSafe(F.col("source")))
                .groupBy(F.col("target").alias("node"))
                .agg(F.sum(F.col("score") * F.col("chance")).alias("score"))
            )
        scores = materialize(scores, "scores")
        if _l1_distance(previous_scores, scores) < tolerance:
            break
    scores = scores.where(F.col("node").isNotNull())
    return scores.withColumn(
        "score", F.col("score") / scores.agg(F.sum("score")).scalar()
    )


def _jump_pointers(pointers: DataFrame, successors: DataFrame) -> DataFrame:
    """Advance each pointer to its target's current target, marking it done once it reaches a terminal node."""
    return skew_join(
        pointers, successors, ["target"], "left", spread_by="node"
    ).selectExpr(
        "node",
        "coalesce(ahead.target, target) AS target",
        "hops + coalesce(ahead.hops, 0) AS hops",
        "coalesce(ahead.done, true) AS done",
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge so that ``a > b``, and deduplicate."""
    non_loop_edges = edges.where(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()


def _relabel_endpoint(edges: DataFrame, endpoint: str, roots: DataFrame) -> DataFrame:
    """Replace each merged node in the ``endpoint`` column with the root it was merged into."""
    [other_endpoint] = edges.drop(endpoint).columns
    joined = skew_join(
        edges,
        roots.toDF(endpoint, "merged_into"),
        [endpoint],
        "left",
        spread_by=other_endpoint,
    )
    return joined.select(
        F.coalesce("merged_into", endpoint).alias(endpoint), other_endpoint
    )


def _build_transitions(
    nodes: DataFrame, edges: DataFrame, damping: float, uniform_prob: float
) -> DataFrame:
    """Build the transition probabilities (``chance``) from ``source`` to ``target``. The hub is the null node."""
    hub = F.lit(None).cast(nodes.schema["node"].dataType)
    out_weights = materialize(
        edges.groupBy("source").agg(F.sum("weight").alias("outflow")), "outflow"
    )
    teleport_prob = F.when(F.col("outflow").isNull(), 1.0).otherwise(1.0 - damping)
    transition_dfs = [
        edges.join(out_weights, "source").select(
            "source", "target", damping * F.col("weight") / F.col("outflow")
        ),
        nodes.toDF("source")
        .join(out_weights, "source", "left")
        .select("source", hub, teleport_prob),
        nodes.select(
            hub, "node", F.lit((1.0 - _HUB_SELF_LOOP_PROBABILITY) * uniform_prob)
        ),
        # A self-loop on the hub prevents scores from oscillating between the hub and dangling nodes.
        nodes.sparkSession.range(1, numPartitions=1).select(
            hub, hub, F.lit(_HUB_SELF_LOOP_PROBABILITY)
        ),
    ]
    return reduce(
        DataFrame.union,
        (df.toDF("source", "target", "chance") for df in transition_dfs),
    )


def _l1_distance(previous_scores: DataFrame, current_scores: DataFrame) -> float:
    signed_scores = current_scores.unionByName(
        previous_scores.withColumn("score", -F.col("score"))
    )
    deltas = signed_scores.groupBy("node").agg(F.abs(F.sum("score")).alias("change"))
    return deltas.agg(F.sum("change")).first()[0] or 0.0
