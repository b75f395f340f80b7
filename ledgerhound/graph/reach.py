"""Downstream reachability from HIGH-risk accounts, with no hop limit."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from ledgerhound.distributed.scratch import checkpointed
from ledgerhound.functions.conditions import is_between_distinct_accounts
from ledgerhound.graph.adjacency import Adjacency
from ledgerhound.graph.build import build_vertices
from ledgerhound.graph.propagation import propagate_minimum
from ledgerhound.rules import HIGH


def multi_source_bfs(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Run a breadth-first search from all seeds at once, returning ``account, hops, nearest_seed``.

    Ties between equidistant seeds go to the smallest account. Unreachable vertices are omitted.
    """
    initial = seeds.selectExpr(
        "account AS id", "struct(0 AS hops, account AS nearest_seed) AS value"
    )
    next_hop = "struct(value.hops + 1 AS hops, value.nearest_seed) AS value"
    with Adjacency(edges.select("src", "dst")) as adjacency:

        def build_messages(state: DataFrame) -> DataFrame:
            return adjacency.follow(state.filter("fresh")).selectExpr(
                "dst AS id", next_hop
            )

        return propagate_minimum(initial, build_messages).selectExpr(
            "id AS account", "value.*"
        )


def hops_from_high_risk(edges: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute the hop count from the nearest HIGH-risk vertex to each reachable vertex."""
    pairs = checkpointed(edges.select("src", "dst"))
    high_risk = scores.filter(col("level") == HIGH)
    return multi_source_bfs(
        pairs, build_vertices(pairs).join(high_risk, "account", "left_semi")
    )


def trace_funds(transfers: DataFrame, scores: DataFrame) -> DataFrame:
    """Find the earliest transfer by which HIGH-risk funds could reach each other account.

    Funds propagate only through positive transfers made strictly after they arrived. An earlier
    arrival allows every path that a later one does, so only the earliest per account is kept and
    paths are never enumerated.
    """
    valid = transfers.filter(
        is_between_distinct_accounts() & expr("ts IS NOT NULL AND amount > 0")
    )
    edges = valid.selectExpr("account_from AS src", "account_to AS dst", "ts", "txn_id")
    # Source accounts hold the funds from the start. Their null timestamp sorts before any arrival.
    arrival_schema = (
        "struct<reached_ts: timestamp_ntz, via_txn_id: string, via_account: string>"
    )
    sources = scores.filter(col("level") == HIGH).selectExpr(
        "account AS id", f"CAST(struct(NULL, NULL, NULL) AS {arrival_schema}) AS value"
    )
    arrival_expr = (
        "struct(ts AS reached_ts, txn_id AS via_txn_id, src AS via_account) AS value"
    )
    with Adjacency(edges) as adjacency:

        def build_messages(state: DataFrame) -> DataFrame:
            return (
                adjacency.follow(state.filter("fresh").select("id", "value.reached_ts"))
                .filter("reached_ts IS NULL OR reached_ts < ts")
                .selectExpr("dst AS id", arrival_expr)
            )

        reached = propagate_minimum(sources, build_messages)
    return reached.selectExpr("id AS account", "value.*").filter(
        "reached_ts IS NOT NULL"
    )
