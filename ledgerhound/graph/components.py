"""Weakly and strongly connected components of the transfer graph.

Both use minimum-label propagation with pointer jumping: each vertex also adopts its label's label,
which cuts the iterations for a long chain from linear to roughly logarithmic in its length.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, least, xxhash64

from ledgerhound.distributed.joins import skew_join
from ledgerhound.distributed.scratch import (
    checkpointed,
    release_tables,
    scratch_scope,
    stored,
)
from ledgerhound.graph.adjacency import Adjacency
from ledgerhound.graph.build import symmetrize_edges
from ledgerhound.graph.indexed import index_graph
from ledgerhound.graph.pieces import find_scc_in_small_subgraphs
from ledgerhound.graph.propagation import propagate_minimum


def propagate_min_labels(edges: DataFrame, symmetric: bool = False) -> DataFrame:
    """Label each vertex ``id`` with the smallest vertex that reaches it, as ``value``.

    A vertex counts as reaching itself. If the edges are symmetric, this labels the connected
    components, and ``symmetric`` can be set to enable hooking: a vertex also sends an improved
    label to the vertex that was its previous label (Shiloach and Vishkin, 1982).
    """
    candidates = edges.selectExpr(
        "stack(2, src, src, dst, least(src, dst)) AS (id, value)"
    )
    initial_labels = stored(candidates.groupBy("id").agg(F.min("value").alias("value")))
    with Adjacency(edges) as adjacency:

        def build_messages(state: DataFrame) -> DataFrame:
            frontier = state.filter("fresh")
            non_roots = state.filter("value <> id")
            pointer_jumps = skew_join(
                non_roots.selectExpr("id", "value AS label"),
                non_roots.selectExpr("id AS label", "value"),
                "label",
            )
            edge_messages = adjacency.follow(frontier).select("dst", "value")
            messages = pointer_jumps.select("id", "value").union(edge_messages)
            return (
                messages.union(frontier.select("held", "value"))
                if symmetric
                else messages
            )

        labels = propagate_minimum(initial_labels, build_messages, save=stored)
    release_tables(initial_labels)
    return labels


def _assign_group_ids(members: DataFrame) -> DataFrame:
    """Use the smallest account per ``label`` as ``group_id``, dropping single-account groups."""
    groups = members.groupBy("label").agg(
        F.min("account").alias("group_id"), count("*").alias("group_size")
    )
    return skew_join(members, groups.filter("group_size > 1"), "label").drop("label")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return the weakly connected components as ``account, group_id, group_size``."""
    labels = propagate_min_labels(checkpointed(symmetrize_edges(edges)), symmetric=True)
    return _assign_group_ids(labels.selectExpr("id AS account", "value AS label"))


def _min_ancestor_and_descendant(edges: DataFrame) -> DataFrame:
    """Find each vertex's smallest ``ancestor`` and ``descendant`` in a single propagation.

    Even ids encode the vertices of the original graph, and odd ids those of the reversed graph.
    """
    encoded = edges.selectExpr(
        "stack(2, 2 * src, 2 * dst, 2 * dst + 1, 2 * src + 1) AS (src, dst)"
    )
    return (
        propagate_min_labels(encoded)
        .selectExpr("id DIV 2 AS id", "value DIV 2 AS value", "id % 2 = 1 AS reversed")
        .groupBy("id")
        .agg(
            expr("min(value) FILTER (WHERE NOT reversed) AS ancestor"),
            expr("min(value) FILTER (WHERE reversed) AS descendant"),
        )
    )


def find_strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return the SCCs of two or more accounts as ``account, group_id, group_size``.

    Vertices in a strongly connected component (SCC) share their smallest ancestor and smallest
    descendant. If these are the same vertex, the component is resolved. Otherwise, edges whose
    endpoints differ in either label cannot be on a cycle and are removed. Subgraphs that are
    still large are processed together in the next iteration.
    """
    # Give high-degree vertices the lowest ids so the first pass finds the largest component.
    order = [least("in_degree", "out_degree").desc(), xxhash64("account"), "account"]
    graph = index_graph(edges, order)
    remaining = graph.edges.select("src", "dst")
    label_dfs = []
    with scratch_scope() as keep:
        while remaining is not None:
            min_labels = _min_ancestor_and_descendant(remaining)
            resolved = min_labels.filter("ancestor = descendant")
            unresolved = min_labels.filter("ancestor <> descendant")
            subgraphs = unresolved.select("id", array("ancestor", "descendant"))
            outgoing_edges = skew_join(remaining, subgraphs.toDF("src", "piece"), "src")
            inner_edges = skew_join(
                outgoing_edges, subgraphs.toDF("dst", "piece"), ["dst", "piece"]
            )
            labels, remaining = find_scc_in_small_subgraphs(inner_edges)
            label_dfs += [resolved.selectExpr("id", "ancestor AS label"), labels]
        members = graph.vertices.join(reduce(DataFrame.union, label_dfs), "id")
        return _assign_group_ids(keep(members.select("account", "label")))
