"""PageRank and personalised PageRank, weighted by transfer amount (Page et al., 1999).

A dangling vertex, which has no outgoing flow, returns its rank to the restart distribution. This
only rescales the solution, so the iteration omits it and normalises once at the end. No iteration
needs a global sum, so several run in a single Spark job with one shuffle each.
"""

from collections import deque

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgerhound.distributed.joins import skew_join
from ledgerhound.distributed.scratch import checkpointed
from ledgerhound.errors import NotConverged
from ledgerhound.graph.blocks import EdgeBlocks
from ledgerhound.graph.indexed import IndexedGraph
from ledgerhound.rules import HIGH

DAMPING = 0.85
STEPS_PER_JOB = 6
# Extrapolate from iterates two jobs apart, first after this many steps and then periodically.
FIRST_EXTRAPOLATION_STEP = 24
EXTRAPOLATION_PERIOD = 36

# Floor for the relative-change denominator, as a fraction of one restart. Smaller ranks need not
# converge relative to their own size.
_EPSILON = 1e-15


def _build_transitions(
    graph: IndexedGraph, restarts: DataFrame, damping: float
) -> DataFrame:
    """Build damped transition probabilities, plus a self-loop per vertex for its restart weight."""
    outflows = graph.flows.groupBy("src").agg(
        F.sum("weight").cast("double").alias("paid")
    )
    prob = (col("weight") / col("paid") * damping).alias("share")
    transitions = skew_join(graph.flows, outflows, "src").select(
        "src", "dst", prob, lit(0.0)
    )
    self_loops = restarts.selectExpr("id AS src", "id AS dst", "0D AS share", "restart")
    return checkpointed(self_loops.union(transitions))


def _extrapolate_ranks(
    edges: EdgeBlocks, ranks: RDD, prev_ranks: RDD, damping: float
) -> RDD:
    """Accelerate convergence with power extrapolation (Haveliwala et al., 2003).

    The residual error in closed components decays by exactly the damping factor per step, so it
    can be estimated from two iterates. This is stable only if most of it decayed between them.
    """
    decay = damping ** (2 * STEPS_PER_JOB)
    if decay > 0.25:
        return ranks
    return edges.combine(
        lambda curr, prev: (curr - decay * prev).clip(0) / (1 - decay),
        ranks,
        prev_ranks,
    )


def _compute_stationary_distribution(
    graph: IndexedGraph,
    restarts: DataFrame,
    damping: float,
    tolerance: float,
    max_steps: int,
) -> DataFrame:
    """Compute each vertex's ``rank`` for a random walk restarting in proportion to ``restart``."""

    def summarize_block(rank: np.ndarray, previous: np.ndarray) -> tuple[float, float]:
        relative_change = abs(rank - previous) / np.maximum(rank, _EPSILON)
        return float(relative_change.max(initial=0)), float(rank.sum())

    history, n = deque(maxlen=3), graph.vertex_count
    with EdgeBlocks(
        _build_transitions(graph, restarts, damping), n, graph.edge_count + n
    ) as edges:
        ranks = edges.follow()
        for step in range(0, max_steps, STEPS_PER_JOB):
            current = ranks
            for _ in range(min(STEPS_PER_JOB, max_steps - step)):
                previous, current = current, edges.follow(current)
            ranks = edges.combine(np.asarray, current)
            changes, totals = zip(
                (0, 0), *edges.summaries(summarize_block, ranks, previous)
            )
            current.cleanShuffleDependencies()
            # The remaining error is a geometric series in the damping factor.
            if max(changes) * damping / (1 - damping) <= tolerance:
                normalised = (col("value") / (sum(totals) or 1.0)).alias("rank")
                return edges.rows(ranks).select("id", normalised)
            history.append(ranks)
            if (
                step + STEPS_PER_JOB
            ) % EXTRAPOLATION_PERIOD == FIRST_EXTRAPOLATION_STEP:
                ranks = _extrapolate_ranks(edges, ranks, history[0], damping)
    raise NotConverged(
        f"The ranks did not settle to {tolerance} within {max_steps} steps"
    )


def pagerank(
    graph: IndexedGraph,
    damping: float = DAMPING,
    tolerance: float = 5e-7,
    max_steps: int = 1000,
) -> DataFrame:
    """Compute weighted PageRank as ``id, pagerank``, normalised to sum to 1.

    ``tolerance`` is relative to each vertex's own rank, so it is independent of graph size.
    """
    restarts = graph.vertices.selectExpr("id", "1D AS restart")
    ranks = _compute_stationary_distribution(
        graph, restarts, damping, tolerance, max_steps
    )
    return ranks.withColumnRenamed("rank", "pagerank")


def propagate_risk(
    graph: IndexedGraph,
    scores: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 5e-7,
    max_steps: int = 1000,
) -> DataFrame:
    """Estimate exposure to funds from HIGH-risk accounts as ``account, is_seed, risk_share``.

    This is personalised PageRank seeded at those accounts. Unreachable vertices get exactly 0.
    """
    seeds = scores.filter(col("level") == HIGH).selectExpr("account", "true AS is_seed")
    vertices = graph.vertices.join(seeds, "account", "left").fillna({"is_seed": False})
    restarts = vertices.selectExpr("id", "IF(is_seed, 1D, 0D) AS restart")
    ranks = _compute_stationary_distribution(
        graph, restarts, damping, tolerance, max_steps
    )
    return vertices.join(ranks, "id").selectExpr(
        "account", "is_seed", "rank AS risk_share"
    )
