"""Graph algorithms implemented as joins and aggregations over edges ``(src, dst)``.

Each pass is materialized to shared storage, which truncates the lineage and limits recomputation after an executor
loss to one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.functions.arithmetic import null_to_zero
from mostrador.operators.selection import union_by_name
from mostrador.operators.skew import lookup_join
from mostrador.storage.scratch import materialize

_STEPS_PER_PASS = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, where the root is the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). Each pass roughly halves every path's length, and the number of edges never grows.
    """
    oriented_edges = edges.filter(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    )
    edges = materialize(oriented_edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("src").alias(node_col)).agg(F.min("dst").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that node's minimum neighbour, if it has a smaller one."""
    joined_edges = lookup_join(edges, _min_neighbours(edges, "dst"), ["dst"], ["src"])
    return joined_edges.select(
        "src", F.coalesce("lowest", "dst").alias("dst")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined_edges = lookup_join(edges, _min_neighbours(edges, "src"), ["src"], ["dst"])
    new_src = F.when(F.col("dst") == F.col("lowest"), F.col("src")).otherwise(
        F.col("dst")
    )
    return joined_edges.select(
        new_src.alias("src"), F.col("lowest").alias("dst")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("dst", "src")).alias("is_upper", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_upper").alias("is_upper"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("is_upper") == 1) & (F.col("edges") > 1)).isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-5
) -> DataFrame:
    """Return ``(node, score)``, the stationary probabilities of a random walk over edges ``(src, dst, weight)``.

    The scores are proportional to the solution of ``x = teleport + damping * flow(x)`` for any constant ``teleport``,
    which also handles dangling nodes. If an iteration changes no score by more than ``e * teleport``, each is within
    relative error ``e`` of that solution. Iteration stops once this bound guarantees ``tolerance`` for every node.
    """
    transitions = materialize(_build_transition_edges(nodes, edges, damping))
    score = F.col("score")
    teleport_prob = F.col("jumps")

    def update_scores(scores: DataFrame, teleport: float) -> DataFrame:
        # Scores are already partitioned by node and the transitions' shuffle is reused, so an iteration shuffles once.
        source_scores = scores.select(F.col("node").alias("src"), score).hint(
            "shuffle_hash"
        )
        contributions = transitions.join(source_scores, "src").groupBy(
            F.col("dst").alias("node")
        )
        return contributions.agg(
            (F.sum(score * F.col("share")) + teleport).alias("score"),
            F.max(F.when(teleport_prob.isNotNull(), score)).alias("before"),
            F.max(teleport_prob).alias("jumps"),
        )

    scores = transitions.dropna(subset="jumps").select(
        F.col("src").alias("node"), F.lit(1.0).alias("score")
    )
    (teleport,) = transitions.agg(null_to_zero(F.avg(teleport_prob))).first()
    while True:
        for _ in range(_STEPS_PER_PASS):
            scores = update_scores(scores, teleport)
        scores = materialize(scores)
        convergence_metrics = (
            F.max(F.abs(score - F.col("before"))),
            F.sum(score),
            F.avg(score * teleport_prob),
        )
        max_delta, total_score, next_teleport = scores.agg(*convergence_metrics).first()
        # Reserve half of the tolerance for the error introduced by normalization.
        if total_score is None or max_delta <= teleport * tolerance / 2:
            return scores.select("node", (score / F.lit(total_score)).alias("score"))
        # Redistributing exactly the teleported mass keeps the total constant, removing the slowest-decaying error term.
        teleport = next_teleport


def _build_transition_edges(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Return each edge with its damped transition probability in ``share``, plus a zero-weight self-loop per node.

    The self-loop keeps the node in every iteration and stores its teleport probability in ``jumps``.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outgoing"))
    transition_prob = damping * F.col("weight") / F.col("outgoing")
    teleport_prob = F.when(F.col("outgoing").isNull(), 1.0).otherwise(1 - damping)
    transitions = lookup_join(edges, out_weights, ["src"], ["dst"]).select(
        "src", "dst", transition_prob.alias("share")
    )
    self_loops = nodes.select(
        F.col("node").alias("src"), F.col("node").alias("dst")
    ).join(out_weights, "src", "left")
    return union_by_name(
        [
            transitions,
            self_loops.select(
                "src", "dst", F.lit(0.0).alias("share"), teleport_prob.alias("jumps")
            ),
        ]
    )
