"""Queries for the transfer graph, graph metrics and the stored metrics table."""

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.distributed.scratch import new_scratch_path
from ledgerhound.graph import (
    brandes,
    build,
    components,
    louvain,
    metrics,
    random_walks,
    reach,
)
from ledgerhound.graph.indexed import IndexedGraph, index_graph
from ledgerhound.operators import network_review
from ledgerhound.plans.network import build_graph, refresh_metrics
from ledgerhound.sources.bundles import load_graph
from ledgerhound.sources.dataset import load, get_table_path, create_working_copy


def _build_indexed_graph(spark: SparkSession, data_dir: str) -> IndexedGraph:
    return index_graph(graph_edges(spark, data_dir))


def _save_scratch_graph(spark: SparkSession, data_dir: str) -> str:
    graph_path = new_scratch_path(spark, "graph")
    ledger_path = get_table_path(data_dir, "transfers")
    scores_path = get_table_path(data_dir, "stored_scores")
    build_graph(spark, ledger_path, scores_path, graph_path)
    return graph_path


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one weighted edge per sender-receiver pair, excluding self-transfers."""
    return build.build_edges(load(spark, data_dir, "transfers"))


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every account in the graph with its stored risk score and level."""
    accounts = build.build_vertices(
        build.transfer_pairs(load(spark, data_dir, "transfers"))
    )
    return build.attach_risk(accounts, load(spark, data_dir, "stored_scores"))


def undirected_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one undirected edge per pair of accounts with a transfer in either direction."""
    return build.to_undirected_edges(
        build.transfer_pairs(load(spark, data_dir, "transfers"))
    )


def graph_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the graph, then return its edges with source and destination risk."""
    return build.edges_with_risk(
        *load_graph(spark, _save_scratch_graph(spark, data_dir))
    )


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the graph's node count, edge count and density."""
    return build.summarize_graph(graph_edges(spark, data_dir))


def top_connected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five accounts by degree, with their risk level."""
    return build.top_connected(
        graph_edges(spark, data_dir), load(spark, data_dir, "stored_scores")
    )


def alerted_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts in the graph that have a stored alert."""
    return build.alerted_vertices(graph_vertices(spark, data_dir))


def account_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's in-degree, out-degree and degree centrality."""
    return build.account_degrees(graph_edges(spark, data_dir))


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank, weighted by transfer amount."""
    graph = _build_indexed_graph(spark, data_dir)
    return graph.by_account(random_walks.pagerank(graph))


def betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's exact betweenness centrality."""
    graph = _build_indexed_graph(spark, data_dir)
    return graph.by_account(brandes.betweenness(graph))


def betweenness_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate betweenness centrality from a sample of source vertices."""
    graph = _build_indexed_graph(spark, data_dir)
    return graph.by_account(brandes.betweenness_estimate(graph))


def communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of accounts with the Louvain algorithm."""
    graph = _build_indexed_graph(spark, data_dir)
    return graph.by_account(louvain.detect_communities(graph))


def network_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's in-degree, out-degree and network role."""
    roles = metrics.assign_network_roles(_build_indexed_graph(spark, data_dir))
    return roles.select("account", "in_degree", "out_degree", "network_role")


def graph_metrics_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current graph's metrics into a copy of the metrics table and return it."""
    metrics_table = create_working_copy(spark, data_dir, "stored_metrics")
    refresh_metrics(spark, _save_scratch_graph(spark, data_dir), metrics_table.location)
    return metrics_table.read()


def connected_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components of the transfer graph."""
    return components.find_connected_components(
        build.transfer_pairs(load(spark, data_dir, "transfers"))
    )


def circular_flow_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components in which funds can flow in a cycle."""
    return components.find_strongly_connected_components(graph_edges(spark, data_dir))


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's share of the risk propagated from HIGH-risk accounts."""
    scores = load(spark, data_dir, "stored_scores")
    return random_walks.propagate_risk(_build_indexed_graph(spark, data_dir), scores)


def hops_from_high_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reachable account's nearest upstream HIGH-risk account and hop count."""
    scores = load(spark, data_dir, "stored_scores")
    return reach.hops_from_high_risk(graph_edges(spark, data_dir), scores)


def fund_tracing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest transfer that could carry funds from a HIGH-risk account to each account."""
    scores = load(spark, data_dir, "stored_scores")
    return reach.trace_funds(load(spark, data_dir, "transfers"), scores)


def role_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts by stored network role."""
    return network_review.compute_role_distribution(
        load(spark, data_dir, "stored_metrics")
    )


def network_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with a prominent role but no alert in the stored metrics."""
    return network_review.find_network_blind_spots(
        load(spark, data_dir, "stored_metrics")
    )


def cross_signal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with a prominent stored role whose current score is low or missing."""
    stored_metrics = load(spark, data_dir, "stored_metrics")
    return network_review.detect_cross_signal_alerts(
        stored_metrics, load(spark, data_dir, "transfers")
    )


def percentile_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign roles by percentile rank across all accounts in the stored metrics table."""
    return network_review.assign_percentile_roles(
        load(spark, data_dir, "stored_metrics")
    )


def community_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize risky members and money flows for each stored community."""
    stored_metrics = load(spark, data_dir, "stored_metrics")
    scores = load(spark, data_dir, "stored_scores")
    return network_review.build_community_risk_profile(
        stored_metrics, scores, graph_edges(spark, data_dir)
    )
