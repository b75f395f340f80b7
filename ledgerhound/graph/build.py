"""Build the transfer graph as vertex and edge DataFrames, and compute non-iterative metrics.

There is one edge for each ordered pair of distinct accounts with a transfer. Vertices are derived
from the edge endpoints, so an account with only self-transfers is excluded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    bround,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    try_divide,
)

from ledgerhound.distributed.joins import skew_join
from ledgerhound.functions.conditions import is_between_distinct_accounts
from ledgerhound.operators.flows import build_flow_matrix
from ledgerhound.rules import NO_ALERT


def build_edges(transfers: DataFrame) -> DataFrame:
    """Build edges weighted by total transfer amount. A weight may be null, zero or negative."""
    return build_flow_matrix(transfers).selectExpr(
        "account_from AS src",
        "account_to AS dst",
        "total_flow AS weight",
        "txn_count",
        "avg_flow AS avg_amount",
    )


def transfer_pairs(transfers: DataFrame) -> DataFrame:
    """Return ``src, dst`` per transfer, avoiding a shuffle when duplicate edges are acceptable."""
    non_self_transfers = transfers.filter(is_between_distinct_accounts())
    return non_self_transfers.selectExpr("account_from AS src", "account_to AS dst")


def build_vertices(edges: DataFrame) -> DataFrame:
    """Return each distinct ``account`` that is the source or destination of an edge."""
    return edges.select(explode(array("src", "dst")).alias("account")).distinct()


def to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Return deduplicated undirected edges, with the smaller endpoint ``a`` and larger ``b``."""
    return edges.selectExpr(
        "least(src, dst) AS a", "greatest(src, dst) AS b"
    ).distinct()


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each undirected edge once in each direction, as ``src, dst``."""
    return to_undirected_edges(edges).selectExpr("stack(2, a, b, b, a) AS (src, dst)")


def attach_risk(accounts: DataFrame, scores: DataFrame) -> DataFrame:
    """Add ``risk_score`` and ``risk_level`` to rows that are unique by ``account``."""
    return accounts.join(
        scores.select("account", "score", "level"), "account", "left"
    ).select(
        *accounts.columns,
        coalesce("score", lit(0)).alias("risk_score"),
        coalesce("level", lit(NO_ALERT)).alias("risk_level"),
    )


def alerted_vertices(vertices: DataFrame) -> DataFrame:
    """Return the vertices with an alert at any risk level, including LOW."""
    return vertices.filter(col("risk_level") != NO_ALERT)


def edges_with_risk(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the risk score and level of both endpoints to each edge."""
    for side in ("src", "dst"):
        risk = vertices.selectExpr(
            f"account AS {side}",
            f"risk_score AS {side}_score",
            f"risk_level AS {side}_level",
        )
        edges = skew_join(edges, risk, side).select(*edges.columns, *risk.columns[1:])
    return edges


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Compute each vertex's in-degree (distinct payers) and out-degree (distinct payees)."""
    endpoints = edges.select(
        posexplode(array("src", "dst")).alias("incoming", "account")
    )
    return endpoints.groupBy("account").agg(
        expr("count_if(incoming = 1) AS in_degree"),
        expr("count_if(incoming = 0) AS out_degree"),
    )


def degree_centrality(vertex_count: Column | int) -> Column:
    """Return degree over ``vertex_count - 1``. Both directions count, so it can exceed 1."""
    return try_divide(expr("in_degree + out_degree"), lit(vertex_count) - 1)


def account_degrees(edges: DataFrame) -> DataFrame:
    """Return the output of :func:`compute_degrees` with a ``degree_centrality`` column."""
    degrees = compute_degrees(edges)
    vertex_count = degrees.agg(F.count("*")).scalar()
    return degrees.withColumn("degree_centrality", degree_centrality(vertex_count))


def summarize_graph(edges: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """Return the graph's vertex count, edge count and density.

    Pass the output of :func:`compute_degrees` as ``counted`` to avoid recomputing it.
    """
    counts = (counted or compute_degrees(edges)).agg(
        F.count("*").alias("node_count"),
        coalesce(F.sum("out_degree"), lit(0)).alias("edge_count"),
    )
    max_edges = col("node_count").cast("double") * (col("node_count") - 1)
    density = coalesce(bround(try_divide("edge_count", max_edges), 4), lit(0.0))
    return counts.withColumn("density", density)


def top_connected(
    edges: DataFrame,
    scores: DataFrame,
    count: int = 5,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Return the highest-degree vertices with their risk level, breaking ties by smallest account.

    Pass the output of :func:`compute_degrees` as ``counted`` to avoid recomputing it.
    """
    order = [desc("degree"), "account"]
    counted = counted or compute_degrees(edges)
    total_degrees = counted.selectExpr("account", "in_degree + out_degree AS degree")
    top_accounts = total_degrees.orderBy(*order).limit(count)
    top_scores = scores.join(broadcast(top_accounts), "account", "left_semi")
    return (
        attach_risk(top_accounts, top_scores)
        .drop("risk_score")
        .orderBy(*order)
        .limit(count)
    )
