"""Distributed graph algorithms implemented as joins, without collecting the edge table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from tillbook.functions.numeric import sum_or_zero
from tillbook.operators.common.frames import null_safe_join
from tillbook.sources.scratch import materialize, release, replace

# Number of PageRank iterations planned as a single query between convergence checks.
_STEPS_PER_CHECK = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node of its component. Roots are omitted.

    ``edges`` must have two node columns and no self-loops. Uses the alternating large-star and
    small-star algorithm (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    It converges in few iterations even for long paths, and the edge count never grows.
    """
    node_cols = edges.columns
    links = edges.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("root")
    ).distinct()
    links = materialize(links, "links")
    while not _is_star_forest(links):
        links = replace(links, _small_star(_large_star(links)), "links")
    return links


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        links.groupBy("node").agg(F.min("root").alias("lowest")).toDF("root", "lowest")
    )
    # The root of a giant component is a hot key. Spark splits skewed partitions only if both sides
    # come directly from a shuffle; the null-safe join prevents reuse of the aggregate's shuffle.
    joined = null_safe_join(links, min_neighbours, ["root"], "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum among them."""
    min_neighbours = links.groupBy("node").agg(F.min("root").alias("lowest"))
    node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        links.join(min_neighbours, "node")
        .select(node, "lowest")
        .toDF("node", "root")
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = links.unpivot([], ["node", "root"], "end", "name")
    degrees = endpoints.groupBy("name").agg(
        count("*").alias("links"), bool_or(col("end") == "node").alias("has_lower")
    )
    return degrees.filter(col("has_lower") & (col("links") > 1)).isEmpty()


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute weighted PageRank on an undirected graph, as ``node``, ``degree`` and ``score``.

    ``edges`` must list each edge once, as two distinct nodes and a positive weight. Scores sum to
    1. Iteration stops once their total absolute change in one step is below ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    edges = materialize(edges.toDF("node", "target", "weight"), "edges")
    arcs = edges.union(edges.select("target", "node", "weight"))
    nodes = arcs.groupBy("node").agg(
        count("*").alias("degree"), F.sum("weight").alias("total")
    )
    probability = (col("weight") / col("total")).alias("share")
    # Zero-weight self-loops carry each node's previous score forward for the convergence check.
    self_loops = nodes.select("node", "node", lit(0.0))
    transitions = (
        arcs.join(nodes, "node").select("node", "target", probability).union(self_loops)
    )
    transitions = materialize(transitions, "shares")
    is_self_loop = col("node") == col("target")
    uniform_score = 1 / max(transitions.filter(is_self_loop).count(), 1)

    score = (1 - damping) * uniform_score + damping * F.sum(col("score") * col("share"))
    delta = F.abs(score - F.sum(when(is_self_loop, col("score"))))
    scores = transitions.filter(is_self_loop).select(
        "node", lit(uniform_score).alias("score")
    )
    while True:
        previous_scores = scores
        for _ in range(_STEPS_PER_CHECK):
            contributions = transitions.join(scores, "node").groupBy("target")
            scores = contributions.agg(score, delta).toDF("node", "score", "change")
        scores = replace(previous_scores, scores, "scores")
        if scores.agg(sum_or_zero("change")).first()[0] < tolerance:
            release(transitions)
            return nodes.join(scores, "node").select("node", "degree", "score")
