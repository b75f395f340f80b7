"""Compute graph metrics for each account and derive its network role."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bround, col, when

from ledgerhound import schemas
from ledgerhound.distributed.concurrency import run_concurrently
from ledgerhound.graph.brandes import Accuracy, betweenness_estimate
from ledgerhound.graph.build import degree_centrality
from ledgerhound.graph.indexed import IndexedGraph, index_graph
from ledgerhound.graph.louvain import detect_communities
from ledgerhound.graph.random_walks import pagerank
from ledgerhound.rules import (
    CENTRAL,
    CONSOLIDATOR,
    DEFAULT_ROLE_RULES,
    DISTRIBUTOR,
    HUB,
    STANDARD,
    RoleRules,
)

# Acceptable relative PageRank error for role assignment and the stored metrics table.
RANK_TOLERANCE = 5e-4


def first_matching_role(
    *,
    consolidator: Column,
    distributor: Column,
    hub: Column,
    central: Column,
    degree_ratio: int
) -> Column:
    """Return the first role whose condition is true.

    A consolidator's in-degree must also exceed ``degree_ratio`` times its out-degree, and vice
    versa for a distributor.
    """
    in_degree = col("in_degree")
    out_degree = col("out_degree")
    return (
        when((in_degree > out_degree * degree_ratio) & consolidator, CONSOLIDATOR)
        .when((out_degree > in_degree * degree_ratio) & distributor, DISTRIBUTOR)
        .when(hub, HUB)
        .when(central, CENTRAL)
        .otherwise(STANDARD)
    )


def network_role(rules: RoleRules = DEFAULT_ROLE_RULES) -> Column:
    """Derive the role from a row's degrees and its unrounded ``pagerank`` and ``betweenness``."""
    rank = col("pagerank")
    return first_matching_role(
        consolidator=rank > rules.consolidator_pagerank,
        distributor=rank > rules.distributor_pagerank,
        hub=col("betweenness") > rules.hub_betweenness,
        central=rank > rules.central_pagerank,
        degree_ratio=rules.degree_ratio,
    )


def assign_network_roles(
    graph: IndexedGraph, rules: RoleRules = DEFAULT_ROLE_RULES, refine: bool = True
) -> DataFrame:
    """Return the graph's vertices with ``pagerank``, ``betweenness`` and ``network_role``.

    Betweenness is estimated at the default accuracy. With ``refine``, more searches run until no
    role is ambiguous, which costs as much as exact betweenness if a vertex is on the threshold.
    """
    accuracy = Accuracy(threshold=rules.hub_betweenness if refine else None)
    ranks, betweenness = run_concurrently(
        graph.edges.sparkSession,
        lambda: pagerank(graph, tolerance=RANK_TOLERANCE),
        lambda: betweenness_estimate(graph, accuracy),
    )
    metrics = graph.vertices.join(ranks, "id").join(betweenness, "id")
    return metrics.withColumn("network_role", network_role(rules))


def compute_graph_metrics(
    vertices: DataFrame, edges: DataFrame, rules: RoleRules = DEFAULT_ROLE_RULES
) -> DataFrame:
    """Build the metrics table, one row per vertex. ``vertices`` must include the risk columns."""
    graph = index_graph(edges)
    roles, communities = run_concurrently(
        edges.sparkSession,
        lambda: assign_network_roles(graph, rules, refine=False),
        lambda: detect_communities(graph),
    )
    rounded_cols = {
        "degree_centrality": bround(degree_centrality(graph.vertex_count), 4),
        "pagerank": bround("pagerank", 6),
        "betweenness": bround("betweenness", 4),
    }
    metrics = (
        roles.join(communities, "id")
        .join(vertices, "account")
        .withColumns(rounded_cols)
    )
    return metrics.select(*schemas.parse_column_types(schemas.METRICS))
